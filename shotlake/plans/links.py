"""Jobs over the import ledger, link queues, resolved redirects and notification mails."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, functions as F

from shotlake.operators import flatten as fl
from shotlake.operators import ledger as lg
from shotlake.session import run_folder
from shotlake.sources import reports as rep
from shotlake.sources.fetch import fetch_reports as fetch_payloads
from shotlake.sources.tables import read_table, write_version


def ledger(spark: SparkSession, folder: str) -> DataFrame:
    """The import ledger as rows of link, import time and status."""
    return lg.read_ledger(read_table(spark, folder, "ledger_lines"))


def queue(spark: SparkSession, folder: str) -> DataFrame:
    """The link queues as one link per line, blanks and comments dropped."""
    return lg.read_url_queue(read_table(spark, folder, "queue_lines"))


def read_url_queue(spark: SparkSession, folder: str) -> DataFrame:
    """Every queued link in queue order, repeats kept, blank and comment lines dropped."""
    return queue(spark, folder)


def read_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """The import ledger parsed into link, import time and status; short and long lines are tolerated."""
    return ledger(spark, folder)


def validate_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Each queued link with ``is_valid``: its trimmed text starts with http."""
    return lg.validate_urls(queue(spark, folder)).select("line_id", "url", "is_valid")


def pending_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger rows still waiting to be imported."""
    return lg.pending_urls(ledger(spark, folder))


def split_known_urls(spark: SparkSession, folder: str, force: bool = False) -> DataFrame:
    """Queued links split into those the ledger already holds and new ones, each new link once."""
    return lg.split_known_urls(lg.validate_urls(queue(spark, folder)), ledger(spark, folder), force)


def register_urls(spark: SparkSession, folder: str, now: str | None = None) -> DataFrame:
    """Admit new queued links as Pending and write the ledger as a new version."""
    now = now or datetime.now().isoformat()
    led = ledger(spark, folder)
    split = lg.split_known_urls(lg.validate_urls(queue(spark, folder)), led)
    out = run_folder(spark, "ledger")
    path = write_version(lg.register_urls(led, split, now), out, 1)
    return spark.read.parquet(path)


def apply_statuses(spark: SparkSession, folder: str) -> DataFrame:
    """Bring every ledger row of a link to that link's latest recorded outcome."""
    led = ledger(spark, folder)
    return lg.apply_statuses(led, lg.ledger_outcomes(led))


def _links(spark: SparkSession, folder: str) -> DataFrame:
    return lg.distinct_links(ledger(spark, folder), lg.validate_urls(queue(spark, folder)))


def resolve_links(spark: SparkSession, folder: str) -> DataFrame:
    """Each e-mail tracking link mapped to the report link it redirects to; direct links pass through."""
    return lg.resolve_links(_links(spark, folder), read_table(spark, folder, "redirects"))


def with_report_id(spark: SparkSession, folder: str) -> DataFrame:
    """Resolved links with the report id read from the report link."""
    return lg.with_report_id(resolve_links(spark, folder))


def explode_group_ids(spark: SparkSession, folder: str) -> DataFrame:
    """The shot-group ids named in each report link, in the order they appear."""
    return lg.explode_group_ids(_links(spark, folder))


def harvest_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Every web link found in the notification mails, in order, repeats kept."""
    return lg.harvest_urls(read_table(spark, folder, "mail_texts"))


def _imported_links(spark: SparkSession, folder: str, coalesce_failures: bool = False) -> DataFrame:
    led = ledger(spark, folder).filter(F.col("url").startswith("http")).select("url").distinct()
    resolved = lg.resolve_links(led, read_table(spark, folder, "redirects"), coalesce_failures)
    return lg.with_report_id(resolved).withColumn("requested_kind", lg.requested_kind(F.col("final_url")))


def import_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Status of each ledger link as an import would record it, with no network."""
    docs = fl.classify_reports(rep.current_documents(read_table(spark, folder, "report_payloads")))
    return lg.import_outcomes(_imported_links(spark, folder), docs)


def fetch_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Payloads for the report ids named in the ledger, from the archive; ids not archived stay NULL."""
    ids = _imported_links(spark, folder).select("report_id").filter(F.col("report_id").isNotNull())
    archive = rep.latest_payloads(read_table(spark, folder, "report_payloads"))
    return fetch_payloads(ids, archive)


def ledger_refresh(spark: SparkSession, folder: str, now: str | None = None) -> DataFrame:
    """Admit queued links as Pending, then set every link's status from its import outcome.

    The refreshed ledger is written as a new version and returned.
    """
    now = now or datetime.now().isoformat()
    led = ledger(spark, folder)
    split = lg.split_known_urls(lg.validate_urls(queue(spark, folder)), led)
    admitted = lg.register_urls(led, split, now)
    links = admitted.filter(F.col("url").startswith("http")).select("url").distinct()
    resolved = lg.with_report_id(lg.resolve_links(links, read_table(spark, folder, "redirects")))
    resolved = resolved.withColumn("requested_kind", lg.requested_kind(F.col("final_url")))
    docs = fl.classify_reports(rep.current_documents(read_table(spark, folder, "report_payloads")))
    outcomes = lg.import_outcomes(resolved, docs).select("url", "status", F.lit(now).alias("at"))
    numbered = admitted.withColumn("line_id", F.monotonically_increasing_id())
    refreshed = lg.apply_statuses(numbered, outcomes).drop("line_id")
    out = run_folder(spark, "ledger")
    path = write_version(refreshed, out, 1)
    return spark.read.parquet(path)


def run_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Per imported link: both links, report id, presence flags and shot and group counts."""
    links = _imported_links(spark, folder, coalesce_failures=True)
    docs = rep.current_documents(read_table(spark, folder, "report_payloads"))
    counts = docs.select("report_id", *fl.document_counts(F.col("doc")))
    out = links.join(counts, "report_id", "inner")
    return out.select(F.col("url").alias("original_url"), "final_url", "report_id",
                      F.lit(True).alias("has_report_data"), (F.col("num_shots") > 0).alias("has_shot_data"),
                      (F.col("num_shot_groups") > 0).alias("has_shot_groups"), "num_shots", "num_shot_groups")


# Ledger lines split on commas after stripping; blank and '#' lines skipped.
READ_LEDGER_SQL = r"""
SELECT line_id, split_part(s, ',', 1) AS url,
  CASE WHEN len(string_split(s, ',')) >= 2 THEN string_split(s, ',')[2] END AS import_date,
  CASE WHEN len(string_split(s, ',')) >= 3 THEN string_split(s, ',')[3] END AS status
FROM (SELECT line_id, line, regexp_replace(line, '^\s+|\s+$', '', 'g') AS s FROM ledger_lines)
WHERE NOT starts_with(line, '#') AND length(s) > 0
"""

PENDING_URLS_SQL = f"SELECT line_id, url, import_date FROM ({READ_LEDGER_SQL}) WHERE status = 'Pending'"

READ_URL_QUEUE_SQL = r"""
SELECT line_id, queue, url FROM (
  SELECT line_id, queue, regexp_replace(line, '^\s+|\s+$', '', 'g') AS url FROM queue_lines)
WHERE length(url) > 0 AND NOT starts_with(url, '#')
"""

VALIDATE_URLS_SQL = f"SELECT line_id, url, starts_with(url, 'http') AS is_valid FROM ({READ_URL_QUEUE_SQL})"

SPLIT_KNOWN_URLS_SQL = f"""
WITH q AS (SELECT DISTINCT url FROM ({VALIDATE_URLS_SQL}) WHERE is_valid),
l AS (SELECT DISTINCT url FROM ({READ_LEDGER_SQL}))
SELECT q.url, l.url IS NOT NULL AS known, l.url IS NULL AS to_import FROM q LEFT JOIN l USING (url)
"""

HARVEST_URLS_SQL = r"""
SELECT message_id, (generate_subscripts(m, 1) - 1)::BIGINT AS pos, unnest(m) AS url
FROM (SELECT message_id, regexp_extract_all(body, 'https?://[!$-_a-z]+') AS m FROM mail_texts)
"""

# Distinct ledger links and valid queued links.
LINKS_SQL = f"""
SELECT DISTINCT url FROM (
  SELECT url FROM ({READ_LEDGER_SQL}) WHERE url IS NOT NULL
  UNION ALL SELECT url FROM ({VALIDATE_URLS_SQL}) WHERE is_valid)
"""

# Each non-empty group id after the literal marker, up to '&', in order, undecoded.
EXPLODE_GROUP_IDS_SQL = f"""
WITH ids AS (
  SELECT url, list_filter(list_transform(string_split(url, 'sgos%5B%5D=')[2:],
                                         lambda x: split_part(x, '&', 1)), lambda x: length(x) > 0) AS g
  FROM ({LINKS_SQL}))
SELECT url, (generate_subscripts(g, 1) - 1)::BIGINT AS pos, unnest(g) AS group_id FROM ids
"""

# Every ledger row of a link takes that link's latest recorded outcome (time read as a timestamp, then as text).
APPLY_STATUSES_SQL = f"""
WITH l AS ({READ_LEDGER_SQL}),
u AS (SELECT url, status, import_date AS at_text,
        CASE WHEN regexp_full_match(import_date,
          '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[T ][0-9]{{2}}:[0-9]{{2}}(:[0-9]{{2}}([.][0-9]+)?)?(Z|[+-][0-9]{{2}}:?[0-9]{{2}})?')
        THEN try_cast(regexp_replace(import_date, '(Z|[+-][0-9]{{2}}:?[0-9]{{2}})$', '') AS TIMESTAMP) END AS ts
      FROM l WHERE status IS NOT NULL),
best AS (SELECT url, status AS new_status, at_text AS new_at FROM (
  SELECT *, row_number() OVER (PARTITION BY url ORDER BY ts DESC NULLS LAST, at_text DESC NULLS LAST,
                                                       status DESC NULLS LAST) AS rn FROM u) WHERE rn = 1)
SELECT line_id, l.url, CASE WHEN best.url IS NOT NULL THEN new_at ELSE import_date END AS import_date,
  CASE WHEN best.url IS NOT NULL THEN new_status ELSE status END AS status
FROM l LEFT JOIN best ON l.url = best.url
"""
