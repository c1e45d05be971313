"""Landed report documents: parsing, rejects and the current document per report.

A landed document is one JSON report as fetched from the launch monitor's
service. The same report can land many times (exact copies, later
revisions), so every job first picks the *current* document of each report:
the latest accepted landing, ties broken by the greatest file name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

_END = "end of document"
PAYLOAD_COLUMNS = ["landed_file", "report_id", "requested_kind", "landed_at", "payload"]


def landed_file_columns(raw: DataFrame, requested_kind: str = "regular") -> DataFrame:
    """Whole-file text rows (batch or streaming) in the payload table shape.

    The report id is the file name without its extension; the landing time
    is the file's modification time.
    """
    return raw.select(
        F.col("_metadata.file_path").alias("landed_file"),
        F.regexp_replace(F.col("_metadata.file_name"), r"\.[^.]*$", "").alias("report_id"),
        F.lit(requested_kind).alias("requested_kind"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        F.col("value").alias("payload"),
    )


def read_landed_files(spark: SparkSession, path: str, requested_kind: str = "regular") -> DataFrame:
    """Read landed JSON files, one document per file, into the payload table shape.

    Indented documents are read whole.
    """
    return landed_file_columns(spark.read.text(path, wholetext=True), requested_kind)


def with_document(payloads: DataFrame) -> DataFrame:
    """Add ``doc``: the payload as a variant, or NULL unless its whole text is one JSON value.

    The JSON parser stops after a first value. So the text is parsed as the
    first of two list elements: anything after it breaks the list or makes it longer.
    The parsed list is a column of its own, so the plan names the parse once.
    """
    both = F.col("_both")
    whole = (F.size(F.try_variant_get(both, "$", "array<variant>")) == 2) & (F.try_variant_get(both, "$[1]", "string") == _END)
    parsed = payloads.withColumn("_both", F.try_parse_json(F.concat(F.lit("["), F.col("payload"), F.lit(f',"{_END}"]'))))
    return parsed.withColumn("doc", F.when(whole, F.try_variant_get(both, "$[0]", "variant"))).drop("_both")


def is_accepted(doc: Column) -> Column:
    """True when the parsed document ``doc`` is a JSON object with at least one key.

    Empty text, garbage, truncated JSON, text after the object, ``{}``, arrays
    and ``null`` parse to NULL or to a non-object and are rejected.
    """
    return F.coalesce(F.size(F.try_variant_get(doc, "$", "map<string,variant>")) > 0, F.lit(False))


def with_acceptance(payloads: DataFrame) -> DataFrame:
    """Add ``accepted``: the payload is a JSON object with at least one key."""
    return with_document(payloads).withColumn("accepted", is_accepted(F.col("doc"))).drop("doc")


def read_reports(payloads: DataFrame) -> DataFrame:
    """One row per landed document: ``landed_file, report_key, accepted, num_groups``.

    ``report_key`` is the document's own ``Id`` when it is non-empty text,
    else the landing's report id. ``num_groups`` is the length of
    ``StrokeGroups`` (0 when absent) and NULL for rejects.
    """
    doc = F.col("doc")
    id_v = F.try_variant_get(doc, "$.Id", "variant")
    id_text = F.when(F.schema_of_variant(id_v) == F.lit("STRING"), F.try_variant_get(id_v, "$", "string"))
    groups = F.try_variant_get(doc, "$.StrokeGroups", "array<variant>")
    parsed = with_document(payloads.select("landed_file", "report_id", "payload"))
    return parsed.select(
        "landed_file",
        F.when(F.length(id_text) > 0, id_text).otherwise(F.col("report_id")).alias("report_key"),
        is_accepted(doc).alias("accepted"),
        F.when(is_accepted(doc), F.coalesce(F.size(groups).cast("bigint"), F.lit(0).cast("bigint")))
        .alias("num_groups"),
    )


def rejected_documents(payloads: DataFrame) -> DataFrame:
    """The landings that are not a non-empty JSON object, whole."""
    return with_acceptance(payloads).filter(~F.col("accepted")).drop("accepted")


def current_documents(payloads: DataFrame, per: list[Column] | None = None) -> DataFrame:
    """The current document of each report id, whole, with its parsed form ``doc``.

    Each landing is parsed once, before the shuffle on ``report_id``.
    Accepted landings rank first, so the top-1 window lets Spark drop losing
    landings before the exchange: a report landed many times costs no more
    network than one landed once. The acceptance test sits above the window,
    where the optimizer cannot copy the parse into a pushed-down filter, and
    filters that callers add on ``doc`` stay there too. With ``per``
    (expressions over the landings) a report has one such document for each of their values.
    """
    w = Window.partitionBy("report_id", *(per or [])).orderBy(F.col("accepted").desc(), F.col("landed_at").desc(),
                                                F.col("landed_file").desc())
    parsed = with_document(payloads.select(*PAYLOAD_COLUMNS))
    ranked = parsed.withColumn("accepted", is_accepted(F.col("doc"))).withColumn("_rn", F.row_number().over(w))
    return ranked.filter((F.col("_rn") == 1) & F.col("accepted")).select(*PAYLOAD_COLUMNS, "doc")


def latest_payloads(payloads: DataFrame) -> DataFrame:
    """The raw archive: the current document of each report id, payload text unchanged."""
    return current_documents(payloads).select("report_id", "landed_file", "landed_at",
                                              "requested_kind", "payload")
