"""Jobs over stored report page captures (table ``page_captures``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shotlake.operators import pages as pg
from shotlake.sources.tables import read_table


def captures(spark: SparkSession, folder: str) -> DataFrame:
    """The stored report page captures."""
    return read_table(spark, folder, "page_captures")


def filter_api_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Per page, the network requests whose name mentions api in any case."""
    return pg.filter_api_requests(captures(spark, folder))


def mine_page_scripts(spark: SparkSession, folder: str) -> DataFrame:
    """Inline scripts that define data and script links that look like API endpoints, per page."""
    return pg.mine_page_scripts(captures(spark, folder))


def extract_page_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Every HTML table row of the stored pages as a header-to-cell map."""
    return pg.page_tables(pg.parse_pages(captures(spark, folder)))


def extract_shot_elements(spark: SparkSession, folder: str) -> DataFrame:
    """Shot elements of the stored pages: text, inner markup and data attributes."""
    return pg.shot_elements(pg.parse_pages(captures(spark, folder)))


def select_page_payload(spark: SparkSession, folder: str) -> DataFrame:
    """Per page with a report container, the first non-empty source of the report payload."""
    p = captures(spark, folder)
    return pg.select_page_payload(p, pg.parse_pages(p))


def extract_generic_shots(spark: SparkSession, folder: str) -> DataFrame:
    """Shot objects from a page's data global, from ``shots`` or ``data.shots``."""
    return pg.extract_generic_shots(captures(spark, folder))


def page_scrape(spark: SparkSession, folder: str) -> DataFrame:
    """One summary row per stored page: payload source, API requests, table rows and script findings."""
    p = captures(spark, folder)
    return pg.page_scrape(p, pg.parse_pages(p))


# Requests whose lower-cased name mentions 'api', with their position in the page's list.
FILTER_API_REQUESTS_SQL = """
SELECT page_id, pos, name FROM (
  SELECT page_id, (generate_subscripts(request_names, 1) - 1)::BIGINT AS pos, unnest(request_names) AS name
  FROM page_captures)
WHERE contains(lower(name), 'api')
"""
