"""Jobs over landed report documents (table ``report_payloads``).

Each job starts from the current document of every report id (the latest
accepted landing) and flattens it into shots or groups of either report
family: regular practice sessions or skills tests (Combine).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from shotlake.operators import combine as cmb
from shotlake.operators import dedup
from shotlake.operators import flatten as fl
from shotlake.operators.joins import bounded_broadcast
from shotlake.operators.union import union_evolving as union_by_name
from shotlake.session import run_folder, work_root
from shotlake.sources import reports as rep
from shotlake.sources.tables import read_table, write_version

REGULAR_GROUP_KEY = ["date", "club", "player_name"]


def payloads(spark: SparkSession, folder: str) -> DataFrame:
    """The landed report documents."""
    return read_table(spark, folder, "report_payloads")


def current(spark: SparkSession, folder: str) -> DataFrame:
    """The current document of every report id (latest accepted landing), parsed."""
    return rep.current_documents(payloads(spark, folder))


def read_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted and rejected landings; rejects are also written apart, whole, with their file name."""
    p = payloads(spark, folder)
    out = run_folder(spark, "rejected_reports")
    write_version(rep.rejected_documents(p), out, 1)
    return rep.read_reports(p)


def latest_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """The raw archive: the latest accepted document of every report id, text unchanged."""
    return rep.latest_payloads(payloads(spark, folder))


def classify_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Each current document marked Combine or regular, with a flag when it was requested as the other kind."""
    return fl.classify_reports(current(spark, folder))


def combine_header(spark: SparkSession, folder: str) -> DataFrame:
    """Score, handicap, test name, date and player of each current Combine report."""
    return fl.combine_header(current(spark, folder))


def flatten_shots(spark: SparkSession, folder: str) -> DataFrame:
    """One row per stroke of every current regular report, in the shot-row layout."""
    return fl.flatten_shots(current(spark, folder))


def flatten_groups(spark: SparkSession, folder: str) -> DataFrame:
    """One row per stroke group of every current regular report, with per-group metric statistics."""
    return fl.flatten_groups(current(spark, folder))


def group_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per regular group: mean, min and max of seven club and ball metrics over its strokes."""
    cols = ["report_id", "group_pos", "num_strokes"]
    g = fl.flatten_groups(current(spark, folder))
    stats = [c for c in g.columns if c.startswith(("avg_", "min_", "max_"))]
    return g.select(*cols, *stats)


def flatten_combine_shots(spark: SparkSession, folder: str) -> DataFrame:
    """One row per stroke of every current Combine report, with header, target, score and distance to pin."""
    return fl.flatten_combine_shots(current(spark, folder))


def flatten_combine_groups(spark: SparkSession, folder: str) -> DataFrame:
    """One row per group of every current Combine report, with target, player, header and score statistics."""
    return fl.flatten_combine_groups(current(spark, folder))


def combine_group_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per Combine group: metric means, minima and maxima, score totals and distance-to-pin statistics."""
    return fl.flatten_combine_groups(current(spark, folder))


def dedup_groups(spark: SparkSession, folder: str) -> DataFrame:
    """One regular group per (date, club, player), the fullest winning."""
    g = fl.flatten_groups(current(spark, folder))
    return dedup.keep_largest_groups(g, REGULAR_GROUP_KEY).select(
        *REGULAR_GROUP_KEY, "report_id", "group_pos", "num_strokes")


def audit_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every copy of each repeated regular group key with its rank and whether it is kept or removed."""
    g = fl.flatten_groups(current(spark, folder))
    return dedup.audit_duplicate_groups(g, REGULAR_GROUP_KEY).select(
        *REGULAR_GROUP_KEY, "rank", "copies", "action", "num_strokes", "report_id", "group_pos")


def _combine_payloads(spark: SparkSession, folder: str) -> DataFrame:
    return rep.current_documents(read_table(spark, folder, "combine_payloads"))


def audit_duplicate_combine_shots(spark: SparkSession, folder: str) -> DataFrame:
    """Every copy of each repeated Combine stroke id with its rank and whether the merge keeps or removes it."""
    shots = fl.flatten_combine_shots(_combine_payloads(spark, folder)).filter(F.col("stroke_id").isNotNull())
    ranked = dedup.rank_copies(shots, ["stroke_id"], dedup.shot_order("group_date"))
    return ranked.select("stroke_id", "rank", "copies", "action", "report_id", "group_pos", "stroke_pos", "group_date",
                         "target", F.col("stroke_club").alias("club"), "score", "distance_to_pin")


def audit_duplicate_combine_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every copy of each repeated Combine group key with its rank and whether the merge keeps or removes it."""
    groups = fl.flatten_combine_groups(_combine_payloads(spark, folder))
    return dedup.audit_duplicate_groups(groups, cmb.COMBINE_GROUP_KEY).select(
        *cmb.COMBINE_GROUP_KEY, "rank", "copies", "action", "num_strokes", "report_id", "group_pos")


def combine_shots(spark: SparkSession, folder: str) -> DataFrame:
    """The Combine strokes merged to one row per stroke id, the latest group date winning."""
    return cmb.merge_combine_shots(fl.flatten_combine_shots(current(spark, folder)))


def combine_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The Combine groups of every current report, before deduplication."""
    return fl.flatten_combine_groups(current(spark, folder))


def dedup_combine_shots(spark: SparkSession, folder: str) -> DataFrame:
    """One row per Combine stroke id, the latest group date winning; strokes without an id all stay."""
    return combine_shots(spark, folder)


def dedup_combine_groups(spark: SparkSession, folder: str) -> DataFrame:
    """One Combine group per date, target and player, the group with most strokes winning."""
    g = cmb.merge_combine_groups(combine_groups(spark, folder))
    return g.select(*cmb.COMBINE_GROUP_KEY, "report_id", "group_pos", "num_strokes")


def combine_analysis(spark: SparkSession, folder: str) -> DataFrame:
    """Per Combine target: shot count, speed and launch means, mean score and distance to pin."""
    return cmb.target_summary(combine_shots(spark, folder))


def target_club_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Shots per Combine target and club, most used first."""
    return cmb.target_club_usage(combine_shots(spark, folder))


def target_box_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Box statistics per Combine target label for ball and club speed in mph, launch angle and spin."""
    return cmb.target_box_stats(combine_shots(spark, folder))


def combine_score_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Mean Combine score per session date over the deduplicated Combine groups."""
    return cmb.combine_score_trend(combine_groups(spark, folder))


def available_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Which of five group averages exist and hold a value in the Combine groups."""
    return cmb.available_metrics(combine_groups(spark, folder))


def target_group_medians(spark: SparkSession, folder: str) -> DataFrame:
    """Box statistics and medians of Combine group averages per target label."""
    return cmb.target_group_medians(combine_groups(spark, folder))


def score_medians(spark: SparkSession, folder: str) -> DataFrame:
    """Exact median shot score per session date and target distance."""
    return cmb.score_medians(combine_shots(spark, folder))


def score_heatmap(spark: SparkSession, folder: str) -> DataFrame:
    """Target-by-date matrix of median Combine scores in long form, gaps NULL."""
    return cmb.score_heatmap(score_medians(spark, folder))


def thin_dates(spark: SparkSession, folder: str) -> DataFrame:
    """At most eight evenly spread session dates of the score medians, for a trend chart."""
    return cmb.thin_dates(score_medians(spark, folder))


def common_targets(spark: SparkSession, folder: str) -> DataFrame:
    """Targets present on at least 40% of the score dates, cut to nine."""
    return cmb.common_targets(score_medians(spark, folder))


def combine_score_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Median Combine scores restricted to the spread dates and the common targets."""
    return cmb.score_panel(score_medians(spark, folder))


def target_value(spark: SparkSession, folder: str) -> DataFrame:
    """Each Combine group target read as Driver, a yard number or the raw text."""
    return cmb.target_values(combine_groups(spark, folder))


def target_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Each Combine stroke's target distance: length to target, else the group's target code."""
    s = cmb.with_target_distance(fl.flatten_combine_shots(current(spark, folder)))
    return s.select("report_id", "group_pos", "stroke_pos", "target_distance")


def order_targets(spark: SparkSession, folder: str) -> DataFrame:
    """The distinct Combine targets in chart order: numbers ascending, then text labels."""
    labels = cmb.target_values(combine_groups(spark, folder))
    return cmb.order_labels(labels)


def replace_report_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the current regular documents to the earlier shot rows and publish the result.

    Each report with a current regular document loses all its earlier rows
    and gains one row per stroke of the document; other rows stay as they
    are. The new version is announced only after it is completely written.
    """
    rows = read_table(spark, folder, "shot_rows")
    docs = current(spark, folder)
    replaced = replace_rows(rows, docs)
    out = run_folder(spark, "shot_rows")
    path = write_version(replaced, out, 1)
    return spark.read.parquet(path)


def replace_rows(rows: DataFrame, docs: DataFrame, replacing: DataFrame | None = None) -> DataFrame:
    """Earlier rows of reports without a document in ``replacing``, plus the strokes of the regular ``docs``.

    By default regular documents replace. Their ids (one row per report) are
    checkpointed to the shared folder, then broadcast when their bounded
    count allows, so the earlier rows are filtered where they are read and
    a report holding many rows never lands in one task of a shuffle join.
    """
    work_root(rows.sparkSession)
    replacing = fl.regular_documents(docs) if replacing is None else replacing
    ids = replacing.select("report_id").checkpoint(eager=True)
    kept = rows.join(bounded_broadcast(ids), "report_id", "left_anti")
    return union_by_name([kept, fl.flatten_shots(docs)])


def union_evolving(spark: SparkSession, folder: str) -> DataFrame:
    """Earlier shot rows and the landed documents' strokes stacked by column name.

    A current document of either kind replaces all earlier rows of its report.
    """
    rows = read_table(spark, folder, "shot_rows")
    docs = current(spark, folder)
    return replace_rows(rows, docs, replacing=docs)


# Landings parsed as JSON objects with at least one key; report key from the document's Id.
READ_REPORTS_SQL = """
WITH p AS (
  SELECT landed_file, report_id, try_cast(payload AS JSON) AS j FROM report_payloads),
a AS (
  SELECT *, coalesce(json_type(j) = 'OBJECT' AND json_array_length(json_keys(j)) > 0, false) AS accepted FROM p)
SELECT landed_file,
  CASE WHEN accepted AND json_type(j, '$.Id') = 'VARCHAR' AND length(j ->> '$.Id') > 0
       THEN j ->> '$.Id' ELSE report_id END AS report_key,
  accepted,
  CASE WHEN accepted THEN coalesce(CASE WHEN json_type(j, '$.StrokeGroups') = 'ARRAY'
       THEN json_array_length(j, '$.StrokeGroups') END, 0)::BIGINT END AS num_groups
FROM a
"""

# The current document per report id: latest accepted landing, ties to the greatest file name.
LATEST_PAYLOADS_SQL = """
WITH p AS (SELECT *, try_cast(payload AS JSON) AS j FROM report_payloads),
a AS (SELECT * FROM p WHERE coalesce(json_type(j) = 'OBJECT' AND json_array_length(json_keys(j)) > 0, false)),
r AS (SELECT *, row_number() OVER (PARTITION BY report_id ORDER BY landed_at DESC, landed_file DESC) AS rn FROM a)
SELECT report_id, landed_file, landed_at, requested_kind, payload FROM r WHERE rn = 1
"""

# Combine when the key CombineScore exists, Kind says so, a group target is all digits or a group name says yards.
CLASSIFY_REPORTS_SQL = LATEST_PAYLOADS_SQL.replace(
    "SELECT report_id, landed_file, landed_at, requested_kind, payload FROM r WHERE rn = 1", """,
cur AS (SELECT report_id, requested_kind, j FROM r WHERE rn = 1),
g AS (
  SELECT report_id, bool_or(regexp_full_match(coalesce(e ->> 'Target', ''), '[0-9]+')) AS digit_target,
         bool_or(contains(lower(coalesce(e ->> 'Name', '')), 'yards')) AS yards_name
  FROM (SELECT report_id, unnest(CASE WHEN json_type(j, '$.StrokeGroups') = 'ARRAY'
                                     THEN json_extract(j, '$.StrokeGroups[*]') END) AS e FROM cur)
  GROUP BY report_id),
k AS (
  SELECT cur.report_id, requested_kind,
    list_contains(json_keys(j), 'CombineScore') OR coalesce(j ->> '$.Kind' = 'combineTestReport', false)
      OR coalesce(digit_target, false) OR coalesce(yards_name, false) AS is_combine
  FROM cur LEFT JOIN g USING (report_id))
SELECT report_id, is_combine, requested_kind,
  (lower(requested_kind) = 'combine' AND NOT is_combine) OR (lower(requested_kind) = 'regular' AND is_combine)
    AS mismatch
FROM k""")
