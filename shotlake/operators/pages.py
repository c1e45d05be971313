"""Stored report pages: payload sources, tables, shot elements, scripts and API requests.

Regular expressions and JSON functions run inside Spark; only the HTML
structure (tables and shot elements) needs a parser, which runs once per
page inside ``mapInPandas`` with Arrow batches and returns JSON that Spark
parses back into typed columns.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, functions as F

from shotlake.functions.metrics import variant_is_number
from shotlake.sources import html as html_reader
from shotlake.sources.html import read_page

PARSED_SCHEMA = ("page_id long, has_container boolean, data_report string, tables_json string, "
                 "elements_json string, parse_error string")
TABLES_TYPE = "array<struct<table_index:bigint,row_index:bigint,cells:map<string,string>>>"
ELEMENTS_TYPE = ("array<struct<pos:bigint,text:string,html:string,data_shot:string,data_id:string,"
                 "data_index:string>>")

# An http(s) link with 'api' inside, stopping at quotes: script links that look like API endpoints.
API_LINK_PATTERN = r"""https?://[^"']+api[^"']+"""
SCRIPT_BODY_PATTERN = r"(?is)<script[^>]*>(.*?)</script>"


def _parse_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        out = {"page_id": [], "has_container": [], "data_report": [], "tables_json": [], "elements_json": [],
               "parse_error": []}
        for page_id, html in zip(batch["page_id"], batch["html"]):
            found = read_page(html)
            out["page_id"].append(int(page_id))
            out["has_container"].append(found["has_container"])
            out["data_report"].append(found["data_report"])
            out["tables_json"].append(json.dumps(found["tables"]))
            out["elements_json"].append(json.dumps(found["elements"]))
            out["parse_error"].append(found["error"])
        yield pd.DataFrame(out)


def _ship_reader() -> None:
    # Executors need not have this package installed: the reader travels with the task.
    cloudpickle.register_pickle_by_value(html_reader)
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


def parse_pages(pages: DataFrame) -> DataFrame:
    """Per page: container flag, first ``data-report`` attribute, table rows and shot elements."""
    _ship_reader()
    parsed = pages.select("page_id", "html").mapInPandas(_parse_batches, PARSED_SCHEMA)
    return parsed.select("page_id", "has_container", "data_report",
                         F.from_json("tables_json", TABLES_TYPE).alias("tables"),
                         F.from_json("elements_json", ELEMENTS_TYPE).alias("elements"), "parse_error")


def page_tables(parsed: DataFrame) -> DataFrame:
    """Rows of every table: ``page_id, table_index, row_index, cells`` (header to cell text)."""
    return parsed.select("page_id", F.inline("tables"))


def shot_elements(parsed: DataFrame) -> DataFrame:
    """Shot elements in page order: text, inner markup and ``data-shot``, ``data-id``, ``data-index``."""
    return parsed.select("page_id", F.inline("elements"))


def json_truthy(text) -> Column:
    """True when JSON text holds a value that counts as present: a non-empty object, array or
    string, a non-zero number or true. Unparseable text counts as absent."""
    t = F.col(text) if isinstance(text, str) else text
    v = F.try_parse_json(t)
    kind = F.schema_of_variant(v)
    return F.coalesce(
        F.when(kind.startswith("OBJECT"), F.size(F.json_object_keys(t)) > 0)
        .when(kind.startswith("ARRAY"), F.json_array_length(t) > 0)
        .when(kind == "STRING", F.length(F.try_variant_get(v, "$", "string")) > 0)
        .when(kind == "BOOLEAN", F.try_variant_get(v, "$", "boolean"))
        .when(variant_is_number(v), F.try_variant_get(v, "$", "double") != 0)
        .otherwise(F.lit(False)), F.lit(False))


PAYLOAD_SOURCES = [
    ("window.reportData", "window_report_data"),
    ("window.data", "window_data"),
    ("window.shotData", "window_shot_data"),
    ("stored.reportData", "stored_report_data"),
    ("data-report", "data_report"),
]


def select_page_payload(pages: DataFrame, parsed: DataFrame) -> DataFrame:
    """Per page with a report container: the first present payload source and the payload.

    Order: page globals ``reportData``, ``data``, ``shotData``; stored
    ``reportData``; the ``data-report`` attribute; table rows; shot
    elements; the page source itself.
    """
    df = pages.join(parsed, "page_id").filter(F.col("has_container"))
    choices = [F.when(json_truthy(col), F.struct(F.lit(name).alias("source"), F.col(col).alias("payload")))
               for name, col in PAYLOAD_SOURCES]
    choices.append(F.when(F.size("tables") > 0, F.struct(F.lit("tables").alias("source"),
                                                         F.to_json(F.struct(F.col("tables"))).alias("payload"))))
    choices.append(F.when(F.size("elements") > 0, F.struct(
        F.lit("shot_elements").alias("source"), F.to_json(F.struct(F.col("elements").alias("shot_elements")))
        .alias("payload"))))
    choices.append(F.struct(F.lit("page_source").alias("source"), F.col("html").alias("payload")))
    picked = F.coalesce(*choices)
    return df.select("page_id", "url", picked["source"].alias("source"), picked["payload"].alias("payload"))


def filter_api_requests(pages: DataFrame) -> DataFrame:
    """Network requests of each page whose lower-cased name contains 'api', with their position."""
    return (pages.select("page_id", F.posexplode("request_names").alias("pos", "name"))
            .filter(F.lower("name").contains("api"))
            .withColumn("pos", F.col("pos").cast("bigint")))


def mine_page_scripts(pages: DataFrame) -> DataFrame:
    """Inline scripts defining ``var data`` and links that look like API endpoints, per page.

    ``kind`` is ``data_script`` (the whole script body) or ``api_url``;
    ``pos`` counts within page and kind.
    """
    bodies = F.filter(F.regexp_extract_all("html", F.lit(SCRIPT_BODY_PATTERN), 1), lambda b: b.contains("var data"))
    scripts = pages.select("page_id", F.lit("data_script").alias("kind"),
                           F.posexplode(bodies).alias("pos", "value"))
    links = pages.select("page_id", F.lit("api_url").alias("kind"),
                         F.posexplode(F.regexp_extract_all("html", F.lit(API_LINK_PATTERN), 0)).alias("pos", "value"))
    return scripts.unionByName(links).withColumn("pos", F.col("pos").cast("bigint"))


def extract_generic_shots(pages: DataFrame) -> DataFrame:
    """Shot objects from a page's ``data`` global: its ``shots`` list when non-empty, else ``data.shots``.

    Each object is kept as compact JSON text with keys in their original order.
    """
    parsed = F.from_json("window_data", "struct<shots: array<string>, data: struct<shots: array<string>>>")
    whole = F.try_parse_json("window_data")
    is_object = F.col("window_data").isNotNull() & F.coalesce(F.schema_of_variant(whole).startswith("OBJECT"), F.lit(False))
    # The same lists as variants tell an object from a string that holds JSON text.
    kinds = [F.try_variant_get(whole, path, "array<variant>") for path in ("$.shots", "$.data.shots")]
    kinds = F.when(F.size(parsed["shots"]) > 0, kinds[0]).otherwise(kinds[1])
    shots = F.when(F.size(parsed["shots"]) > 0, parsed["shots"]).otherwise(parsed["data"]["shots"])
    df = pages.filter(is_object).select("page_id", kinds.alias("_kinds"), F.posexplode(shots).alias("pos", "shot"))
    is_shot = F.coalesce(F.schema_of_variant(F.get("_kinds", F.col("pos"))).startswith("OBJECT"), F.lit(False))
    return (df.filter(is_shot).drop("_kinds")
            .withColumn("pos", F.col("pos").cast("bigint")))


def page_scrape(pages: DataFrame, parsed: DataFrame) -> DataFrame:
    """One summary row per page: payload source, API requests, table rows and script findings."""
    payload = select_page_payload(pages, parsed).select("page_id", "source")
    api = (filter_api_requests(pages).groupBy("page_id")
           .agg(F.sort_array(F.collect_list(F.struct("pos", "name"))).alias("_r"))
           .select("page_id", F.transform("_r", lambda x: x["name"]).alias("api_requests")))
    scripts = (mine_page_scripts(pages).groupBy("page_id")
               .agg(F.count_if(F.col("kind") == "data_script").alias("data_scripts"),
                    F.count_if(F.col("kind") == "api_url").alias("api_urls")))
    base = pages.select("page_id", "url").join(parsed.select(
        "page_id", "has_container", F.size("tables").cast("bigint").alias("table_rows"),
        F.size("elements").cast("bigint").alias("shot_elements"), "parse_error"), "page_id")
    out = base.join(payload, "page_id", "left").join(api, "page_id", "left").join(scripts, "page_id", "left")
    return out.select("page_id", "url", "has_container", "source",
                      F.coalesce("api_requests", F.array().cast("array<string>")).alias("api_requests"),
                      "table_rows", "shot_elements",
                      F.coalesce("data_scripts", F.lit(0)).cast("bigint").alias("data_scripts"),
                      F.coalesce("api_urls", F.lit(0)).cast("bigint").alias("api_urls"), "parse_error")
