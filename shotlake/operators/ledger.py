"""The import ledger and link queues as tables.

The ledger is the list of report links with their last import time and
status, one text line per link (no quoting, so a link holding a comma is
cut there). Reading, admitting links, setting statuses and resolving
links are joins and projections over these tables; nothing is edited in
place: each change produces a new ledger version.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from shotlake.functions.metrics import parse_local_time
from shotlake.functions.urls import (
    group_ids, harvest, host_of, report_id_of, strip_space, token_destination,
)

SUCCESS = "Success"
SUCCESS_COMBINE = "Success (Combine)"
REDIRECT_FAILED = "Error: Redirect failed"
NO_REPORT_ID = "Error: No report ID"
FETCH_FAILED_REGULAR = "Error: API fetch failed"
FETCH_FAILED_COMBINE = "Error: Failed to fetch data"
PENDING = "Pending"

# The host of links that notification mails put in front of report links.
TRACKING_HOST = "mail.example.test"


def read_url_queue(lines: DataFrame) -> DataFrame:
    """One link per queue line: stripped text, blanks and '#' comments dropped, repeats kept."""
    s = strip_space("line")
    return (lines.select("line_id", "queue", s.alias("url"))
            .filter((F.length("url") > 0) & ~F.col("url").startswith("#")))


def validate_urls(queue: DataFrame) -> DataFrame:
    """Mark each queued link valid when it starts with 'http'."""
    return queue.withColumn("is_valid", F.col("url").startswith("http"))


def read_ledger(lines: DataFrame) -> DataFrame:
    """Ledger lines as ``line_id, url, import_date, status``.

    A line is skipped when it is blank or starts with '#'. Fields are split
    on every comma of the stripped line; missing fields are NULL and extra
    ones ignored, so a title line keeps only ``url``.
    """
    kept = lines.filter(~F.col("line").startswith("#") & (F.length(strip_space("line")) > 0))
    parts = F.split(strip_space("line"), ",", -1)
    return kept.select("line_id", F.get(parts, 0).alias("url"), F.get(parts, 1).alias("import_date"),
                       F.get(parts, 2).alias("status"))


def pending_urls(ledger: DataFrame) -> DataFrame:
    """Ledger rows whose status is exactly 'Pending'; one row per line."""
    return ledger.filter(F.col("status") == F.lit(PENDING)).select("line_id", "url", "import_date")


def split_known_urls(queued: DataFrame, ledger: DataFrame, force: bool = False) -> DataFrame:
    """Each distinct valid queued link once, with ``known`` (in the ledger) and ``to_import``."""
    links = queued.filter("is_valid").select("url").distinct()
    known = ledger.select("url").distinct().withColumn("known", F.lit(True))
    out = links.join(known, "url", "left").withColumn("known", F.coalesce("known", F.lit(False)))
    return out.withColumn("to_import", ~F.col("known") | F.lit(force))


def register_urls(ledger: DataFrame, split: DataFrame, now: str) -> DataFrame:
    """The ledger plus one 'Pending' row per link to import, stamped ``now``; old rows unchanged."""
    new = split.filter("to_import").select("url", F.lit(now).alias("import_date"), F.lit(PENDING).alias("status"))
    return ledger.select("url", "import_date", "status").unionByName(new)


def latest_updates(updates: DataFrame) -> DataFrame:
    """Per link, the status update with the latest time (text compared as a timestamp)."""
    w = Window.partitionBy("url").orderBy(parse_local_time("at").desc_nulls_last(), F.col("at").desc_nulls_last(),
                                          F.col("status").desc_nulls_last())
    return (updates.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1")
            .select("url", F.col("status").alias("_new_status"), F.col("at").alias("_new_at")))


def apply_statuses(ledger: DataFrame, updates: DataFrame) -> DataFrame:
    """Set status and time on every ledger row of each updated link; unknown links are not added."""
    latest = latest_updates(updates)
    joined = ledger.join(latest, "url", "left")
    has = F.col("_new_status").isNotNull() | F.col("_new_at").isNotNull()
    return joined.select(
        "line_id", "url",
        F.when(has, F.col("_new_at")).otherwise(F.col("import_date")).alias("import_date"),
        F.when(has, F.col("_new_status")).otherwise(F.col("status")).alias("status"))


def ledger_outcomes(ledger: DataFrame) -> DataFrame:
    """Status updates recorded in the ledger itself: each line's link, status and time."""
    return ledger.filter(F.col("status").isNotNull()).select("url", "status", F.col("import_date").alias("at"))


def distinct_links(ledger: DataFrame, queued: DataFrame | None = None) -> DataFrame:
    """Distinct link texts of the ledger and of the valid queued links."""
    links = ledger.select("url").filter(F.col("url").isNotNull())
    if queued is not None:
        links = links.unionByName(queued.filter("is_valid").select("url"))
    return links.distinct()


def resolve_links(links: DataFrame, redirects: DataFrame, coalesce_failures: bool = False,
                  tracking_host: str = TRACKING_HOST) -> DataFrame:
    """Map each link to its report link as ``url, final_url``.

    A link resolved earlier takes its recorded result, which may be NULL
    (resolution failed) unless ``coalesce_failures`` lets such a link fall
    back to its token. Otherwise a link on ``tracking_host`` with a ``p``
    parameter takes the destination written in that token, NULL when it does
    not decode. Any other link passes through.
    """
    known = redirects.select("url", F.col("final_url").alias("_resolved"), F.lit(True).alias("_seen"))
    df = links.join(known, "url", "left")
    tracking = (host_of("url") == tracking_host) & F.col("url").rlike("[?&]p=")
    from_token = F.when(tracking, token_destination("url")).otherwise(F.col("url"))
    if coalesce_failures:
        final = F.coalesce(F.col("_resolved"), from_token)
    else:
        final = F.when(F.col("_seen"), F.col("_resolved")).otherwise(from_token)
    return df.select(*[c for c in links.columns], final.alias("final_url"))


def with_report_id(resolved: DataFrame) -> DataFrame:
    """Add the report id read from each resolved link."""
    return resolved.withColumn("report_id", report_id_of("final_url"))


def explode_group_ids(links: DataFrame) -> DataFrame:
    """One row per shot-group id named in each link, with its 0-based position."""
    return links.select("url", F.posexplode(group_ids("url")).alias("pos", "group_id")).withColumn(
        "pos", F.col("pos").cast("bigint"))


def harvest_urls(texts: DataFrame, id_col: str = "message_id", text_col: str = "body") -> DataFrame:
    """Every link in each text, in order, with its 0-based position; repeats kept."""
    return texts.select(id_col, F.posexplode(harvest(text_col)).alias("pos", "url")).withColumn(
        "pos", F.col("pos").cast("bigint"))


def requested_kind(final_url: Column) -> Column:
    """'combine' for skills-test links (a ``/combine`` path or a ``ReportId`` parameter), else 'regular'."""
    is_combine = final_url.rlike(r"^[^?#]*/combine([/?#]|$)") | final_url.rlike(r"[?&]ReportId=")
    return F.when(is_combine, F.lit("combine")).otherwise(F.lit("regular"))


def reconcile(ledger: DataFrame, redirects: DataFrame, stored: DataFrame) -> DataFrame:
    """What the ledger says about each report against what is stored, one row per report linked or stored.

    ``stored`` has ``report_id`` and ``is_combine`` of every stored report.
    Links are looked at without outer white space, and those that lead to no
    report take no part. ``finding`` is the first that applies: 'missing' (a link succeeded,
    nothing stored), 'unrecorded' (stored, no link succeeded), 'wrong kind'
    (stored, no link succeeded as the report's kind), else 'consistent'.
    """
    has = lambda status: F.coalesce(F.bool_or(F.col("status") == status), F.lit(False))
    # One row per link before links are resolved: a link may stand on any number of lines.
    links = (ledger.withColumn("url", strip_space("url")).filter(F.col("url").startswith("http"))
             .groupBy("url").agg(has(SUCCESS).alias("_regular"), has(SUCCESS_COMBINE).alias("_combine")))
    named = with_report_id(resolve_links(links, redirects)).filter("report_id is not null")
    named = named.groupBy("report_id").agg(F.count_distinct("url").alias("links"), F.bool_or("_regular").alias("_regular"),
                                           F.bool_or("_combine").alias("_combine"))
    both = named.join(stored, "report_id", "full").fillna(False, ["_regular", "_combine"]).fillna(0, ["links"])
    is_stored, succeeded = F.col("is_combine").isNotNull(), F.col("_regular") | F.col("_combine")
    finding = (F.when(~is_stored & succeeded, F.lit("missing"))
               .when(is_stored & ~succeeded, F.lit("unrecorded"))
               .when(is_stored & ~F.when(F.col("is_combine"), F.col("_combine")).otherwise(F.col("_regular")), F.lit("wrong kind"))
               .otherwise(F.lit("consistent")))
    return both.select("report_id", "links", "is_combine", finding.alias("finding"))


def import_outcomes(resolved: DataFrame, documents: DataFrame) -> DataFrame:
    """Status per requested link from the first failing stage, else success by report kind.

    ``resolved`` has ``url, final_url, report_id`` and ``requested_kind``;
    ``documents`` has ``report_id`` and ``is_combine`` for every report whose
    current document could be read. A skills-test request whose document
    is not a skills test is recorded as a regular import. The kind under
    which a document landed (``requested_kind`` of ``documents``) goes before the kind that the link suggests.
    """
    landed = F.lower("requested_kind") if "requested_kind" in documents.columns else F.lit(None).cast("string")
    docs = documents.select("report_id", F.col("is_combine").alias("_is_combine"), F.lit(True).alias("_found"),
                            landed.alias("_landed_kind"))
    df = resolved.join(docs, "report_id", "left").withColumn("requested_kind", F.coalesce("_landed_kind", "requested_kind"))
    combine_req = F.col("requested_kind") == F.lit("combine")
    status = (F.when(F.col("final_url").isNull(), F.lit(REDIRECT_FAILED))
              .when(F.col("report_id").isNull(), F.lit(NO_REPORT_ID))
              .when(F.col("_found").isNull() & combine_req, F.lit(FETCH_FAILED_COMBINE))
              .when(F.col("_found").isNull(), F.lit(FETCH_FAILED_REGULAR))
              .when(combine_req & F.col("_is_combine"), F.lit(SUCCESS_COMBINE))
              .otherwise(F.lit(SUCCESS)))
    return df.select("url", "final_url", "report_id", "requested_kind", status.alias("status"))
