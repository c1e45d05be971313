"""Jobs over the regular shot rows of earlier imports (table ``shot_rows``).

Every analysis first merges the rows to one per stroke id (latest session
date wins, NULL ids all kept) and then aggregates; the SQL constants state
the same results in plain SQL over the same table for cross-checking.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from shotlake.operators import clubs, dedup, overlap
from shotlake.operators.distributions import histogram, kernel_density
from shotlake.operators.widen import widen_metrics as widen
from shotlake.session import run_folder
from shotlake.sources.tables import read_table, write_version


def shot_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The regular shot rows of earlier imports, before deduplication."""
    return read_table(spark, folder, "shot_rows")


def merged(spark: SparkSession, folder: str, metrics: list[str] | None = None) -> DataFrame:
    """The shot rows merged to one row per stroke id (see ``dedup_shots``), with only the named metrics if given."""
    return dedup.merge_shots(shot_rows(spark, folder), metrics=metrics)


def dedup_shots(spark: SparkSession, folder: str) -> DataFrame:
    """One whole row per stroke id, the most recent session winning."""
    return merged(spark, folder)


def merge_shot_history(spark: SparkSession, folder: str) -> DataFrame:
    """Merge all shot rows, write the merged table, its duplicate audit and counts as new versions.

    Returns the merged table as written.
    """
    rows = shot_rows(spark, folder)
    out = run_folder(spark, "merge_shot_history")
    path = write_version(dedup.merge_shots(rows), f"{out}/merged_shots", 1)
    write_version(dedup.audit_duplicate_shots(rows), f"{out}/duplicate_audit", 1)
    write_version(dedup.merge_counts(rows), f"{out}/merge_counts", 1)
    return spark.read.parquet(path)


def audit_duplicate_shots(spark: SparkSession, folder: str) -> DataFrame:
    """Every copy of each repeated stroke id with its rank and KEEPING or REMOVING."""
    return dedup.audit_duplicate_shots(shot_rows(spark, folder))


def merge_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Reports read, rows before and after the merge, rows removed and duplicated ids."""
    return dedup.merge_counts(shot_rows(spark, folder))


def club_analysis(spark: SparkSession, folder: str, club_name: str = "") -> DataFrame:
    """Per-club averages of the merged shots, optionally for one club."""
    return clubs.club_summary(merged(spark, folder, clubs.SUMMARY_KEYS), club_name)


def club_metric_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per club: mean, sample deviation, minimum and maximum of six shot metrics."""
    return clubs.club_metric_stats(merged(spark, folder, clubs.METRIC_STATS_KEYS))


def dataset_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Total merged shots and the range of session dates."""
    return clubs.dataset_overview(merged(spark, folder, []))


def club_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Per club: shot count and mean speeds, smash factor, carry, total, launch and spin."""
    return clubs.club_performance(merged(spark, folder, clubs.PERFORMANCE_KEYS))


def club_dispersion(spark: SparkSession, folder: str) -> DataFrame:
    """Per club: mean and sample deviation of carry side, mean club path and face angle."""
    return clubs.club_dispersion(merged(spark, folder, clubs.DISPERSION_KEYS))


def club_box_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Exact box statistics per club for ball speed in mph, carry, launch angle and spin rate."""
    return clubs.club_box_stats(merged(spark, folder, clubs.BOX_KEYS))


def club_box_stats_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Box statistics from quantile sketches: rank error at most 0.1% of each group."""
    return clubs.club_box_stats(merged(spark, folder, clubs.BOX_KEYS), approximate=True, accuracy=1000)


def _club_speeds_mph(spark: SparkSession, folder: str, club: str) -> DataFrame:
    shots = clubs.filter_club(merged(spark, folder, ["ClubSpeed"]), club)
    return shots.select(clubs.mph(clubs.m("ClubSpeed")).alias("club_speed_mph"))


def speed_histogram(spark: SparkSession, folder: str, club: str = "") -> DataFrame:
    """Histogram of club speed in mph for one club or all, with the mean."""
    return histogram(_club_speeds_mph(spark, folder, club), "club_speed_mph")


def speed_density(spark: SparkSession, folder: str, club: str = "") -> DataFrame:
    """Kernel density of club speed in mph, scaled to overlay the histogram."""
    return kernel_density(_club_speeds_mph(spark, folder, club), "club_speed_mph")


def dispersion_points(spark: SparkSession, folder: str) -> DataFrame:
    """Per merged shot: club, carry side and carry, the points of the dispersion chart."""
    return clubs.dispersion_points(merged(spark, folder, ["CarrySide", "Carry"]))


def path_face_points(spark: SparkSession, folder: str) -> DataFrame:
    """Per merged shot: club, club path and face angle, the points of the path-face chart."""
    return clubs.path_face_points(merged(spark, folder, ["ClubPath", "FaceAngle"]))


def club_outlier_shots(spark: SparkSession, folder: str) -> DataFrame:
    """The shots beyond the whiskers of the club box plots."""
    return clubs.club_outlier_shots(merged(spark, folder, clubs.BOX_KEYS))


def player_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Each player's carry and club speed with each club per day, and the change since the day before."""
    return clubs.player_progress(merged(spark, folder, ["Carry", "ClubSpeed"]))


def club_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Each player's clubs by carry, with the gap to the next shorter one."""
    return clubs.club_gaps(merged(spark, folder, ["Carry"]))


def report_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of reports that hold the same strokes, with the number shared and held."""
    return overlap.report_overlap(shot_rows(spark, folder))


def player_club_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Club averages split by player."""
    return clubs.player_club_summary(merged(spark, folder, clubs.PERFORMANCE_KEYS))


def club_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Per-shot speed, carry and smash factor series by club in time order, with a day index."""
    return clubs.club_trends(merged(spark, folder, ["BallSpeed", "ClubSpeed", "Carry", "SmashFactor"]))


def shot_sequence(spark: SparkSession, folder: str) -> DataFrame:
    """All merged shots numbered 0 to n-1 by their raw time text."""
    return clubs.shot_sequence(merged(spark, folder, []))


def clean_shots(spark: SparkSession, folder: str) -> DataFrame:
    """Every shot row with its parsed session date, stroke time and club category; no row is removed."""
    rows = clubs.clean_shots(shot_rows(spark, folder))
    return rows.select("report_id", "group_pos", "stroke_pos", "session_date", "stroke_ts", "club_category")


def club_category(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct club name mapped to its category."""
    return clubs.club_categories(shot_rows(spark, folder))


def with_mph(spark: SparkSession, folder: str) -> DataFrame:
    """Club and ball speed of every shot row in miles per hour."""
    rows = clubs.with_mph(shot_rows(spark, folder))
    return rows.select("report_id", "group_pos", "stroke_pos", "club_speed_mph", "ball_speed_mph")


def widen_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """One column per metric key found anywhere in the shot rows."""
    rows = shot_rows(spark, folder)
    return widen(rows, ["report_id", "group_pos", "stroke_pos"], {"measurement": "measurement_",
                                                                  "normalized": "normalized_"})


def text_report(spark: SparkSession, folder: str) -> DataFrame:
    """The plain-text performance report as ordered lines."""
    return clubs.report_lines(merged(spark, folder, [*clubs.PERFORMANCE_KEYS, *clubs.DISPERSION_KEYS]))


def _m(key: str) -> str:
    return f"(CASE WHEN isnan(measurement['{key}']) THEN NULL ELSE measurement['{key}'] END)"


# The order that ranks copies of one stroke id: latest session date, then report and positions,
# then the latest import of a repeated row and the remaining scalar columns.
SHOT_ORDER_SQL = ("try_cast(group_date AS DATE) DESC NULLS LAST, report_id, group_pos, stroke_pos, "
                  "imported_at DESC NULLS LAST, "
                  + ", ".join(f"{c} ASC NULLS LAST" for c in dedup.COPY_TIEBREAK))

# The merged shots: one row per non-NULL stroke id by latest session date, NULL ids all kept.
MERGED_SHOTS_SQL = f"""
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY stroke_id ORDER BY {SHOT_ORDER_SQL}) AS rn
  FROM shot_rows)
SELECT * EXCLUDE (rn) FROM ranked WHERE stroke_id IS NULL OR rn = 1
"""

DEDUP_SHOTS_SQL = MERGED_SHOTS_SQL

CLUB_ANALYSIS_SQL = f"""
WITH m AS ({MERGED_SHOTS_SQL})
SELECT stroke_club AS club, count(*) AS shots,
  avg({_m('AttackAngle')}) AS attack_angle, avg({_m('ClubPath')}) AS club_path,
  avg({_m('ClubSpeed')}) AS club_speed, avg({_m('ClubSpeed')}) * 2.23694 AS club_speed_mph,
  avg({_m('FaceAngle')}) AS face_angle, avg({_m('LaunchAngle')}) AS launch_angle,
  avg({_m('SpinRate')}) AS spin_rate
FROM m WHERE stroke_club IS NOT NULL GROUP BY stroke_club
"""

CLUB_METRIC_STATS_SQL = "WITH m AS (" + MERGED_SHOTS_SQL + ") SELECT stroke_club AS club, " + ", ".join(
    f"avg({_m(k)}) AS {k}_mean, stddev_samp({_m(k)}) AS {k}_std, min({_m(k)}) AS {k}_min, max({_m(k)}) AS {k}_max"
    for k in clubs.METRIC_STATS_KEYS) + " FROM m WHERE stroke_club IS NOT NULL GROUP BY stroke_club"

DATASET_OVERVIEW_SQL = f"""
WITH m AS ({MERGED_SHOTS_SQL})
SELECT count(*) AS total_shots, min(try_cast(group_date AS DATE)) AS first_date,
       max(try_cast(group_date AS DATE)) AS last_date FROM m
"""

CLUB_PERFORMANCE_SQL = f"""
WITH m AS ({MERGED_SHOTS_SQL})
SELECT stroke_club AS club, count(*) AS shots, avg({_m('BallSpeed')}) AS ball_speed,
  avg({_m('ClubSpeed')}) AS club_speed, avg({_m('SmashFactor')}) AS smash_factor, avg({_m('Carry')}) AS carry,
  avg({_m('Total')}) AS total, avg({_m('LaunchAngle')}) AS launch_angle, avg({_m('SpinRate')}) AS spin_rate
FROM m WHERE stroke_club IS NOT NULL GROUP BY stroke_club
"""

CLUB_DISPERSION_SQL = f"""
WITH m AS ({MERGED_SHOTS_SQL})
SELECT stroke_club AS club, avg({_m('CarrySide')}) AS carry_side_mean,
  stddev_samp({_m('CarrySide')}) AS carry_side_std, avg({_m('ClubPath')}) AS club_path,
  avg({_m('FaceAngle')}) AS face_angle
FROM m WHERE stroke_club IS NOT NULL GROUP BY stroke_club
"""

PLAYER_CLUB_SUMMARY_SQL = f"""
WITH m AS ({MERGED_SHOTS_SQL})
SELECT player_name, stroke_club AS club, count(*) AS shots, avg({_m('BallSpeed')}) AS ball_speed,
  avg({_m('ClubSpeed')}) AS club_speed, avg({_m('Carry')}) AS carry, avg({_m('LaunchAngle')}) AS launch_angle,
  avg({_m('SpinRate')}) AS spin_rate
FROM m WHERE stroke_club IS NOT NULL AND player_name IS NOT NULL GROUP BY player_name, stroke_club
"""

DISPERSION_POINTS_SQL = f"""
WITH m AS ({MERGED_SHOTS_SQL})
SELECT stroke_id, stroke_club AS club, {_m('CarrySide')} AS carry_side, {_m('Carry')} AS carry
FROM m WHERE stroke_club IS NOT NULL AND {_m('CarrySide')} IS NOT NULL AND {_m('Carry')} IS NOT NULL
"""

PATH_FACE_POINTS_SQL = f"""
WITH m AS ({MERGED_SHOTS_SQL})
SELECT stroke_id, stroke_club AS club, {_m('ClubPath')} AS club_path, {_m('FaceAngle')} AS face_angle
FROM m WHERE stroke_club IS NOT NULL AND {_m('ClubPath')} IS NOT NULL AND {_m('FaceAngle')} IS NOT NULL
"""

MERGE_COUNTS_SQL = """
WITH per AS (SELECT stroke_id, count(*) AS c FROM shot_rows GROUP BY stroke_id)
SELECT (SELECT count(DISTINCT report_id) FROM shot_rows)::BIGINT AS reports,
  sum(c)::BIGINT AS rows_before,
  (count(stroke_id) + coalesce(sum(c) FILTER (WHERE stroke_id IS NULL), 0))::BIGINT AS rows_after,
  (sum(c) - count(stroke_id) - coalesce(sum(c) FILTER (WHERE stroke_id IS NULL), 0))::BIGINT AS rows_removed,
  count(*) FILTER (WHERE stroke_id IS NOT NULL AND c > 1)::BIGINT AS duplicated_keys
FROM per
"""

AUDIT_DUPLICATE_SHOTS_SQL = f"""
WITH r AS (
  SELECT *, count(*) OVER (PARTITION BY stroke_id) AS copies,
    row_number() OVER (PARTITION BY stroke_id ORDER BY {SHOT_ORDER_SQL}) AS rank
  FROM shot_rows WHERE stroke_id IS NOT NULL)
SELECT stroke_id, rank::BIGINT AS rank, copies::BIGINT AS copies,
  CASE WHEN rank = 1 THEN 'KEEPING' ELSE 'REMOVING' END AS action, report_id, group_date, player_name
FROM r WHERE copies > 1
"""

WITH_MPH_SQL = f"""
SELECT report_id, group_pos, stroke_pos, {_m('ClubSpeed')} * 2.23694 AS club_speed_mph,
  {_m('BallSpeed')} * 2.23694 AS ball_speed_mph FROM shot_rows
"""

CLUB_BOX_STATS_SQL = f"""
WITH m AS ({MERGED_SHOTS_SQL}),
long AS (
  SELECT stroke_club AS club, 'BallSpeed_mph' AS metric, {_m('BallSpeed')} * 2.23694 AS v FROM m
  UNION ALL SELECT stroke_club, 'Carry', {_m('Carry')} FROM m
  UNION ALL SELECT stroke_club, 'LaunchAngle', {_m('LaunchAngle')} FROM m
  UNION ALL SELECT stroke_club, 'SpinRate', {_m('SpinRate')} FROM m),
vals AS (SELECT * FROM long WHERE club IS NOT NULL AND v IS NOT NULL),
q AS (SELECT club, metric, count(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
        quantile_cont(v, 0.75) AS q3 FROM vals GROUP BY club, metric),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lf, q3 + 1.5 * (q3 - q1) AS uf FROM q)
SELECT f.club, f.metric, n::BIGINT AS n, q1, median, q3,
  min(v) FILTER (WHERE v >= lf) AS whisker_low,
  max(v) FILTER (WHERE v <= uf) AS whisker_high,
  count(*) FILTER (WHERE v < lf OR v > uf)::BIGINT AS n_outliers
FROM f JOIN vals USING (club, metric) GROUP BY f.club, f.metric, n, q1, median, q3
"""

# All merged shots numbered 0..n-1 by raw time text (binary, NULL last), then id and positions.
SHOT_SEQUENCE_SQL = f"""
WITH m AS ({MERGED_SHOTS_SQL})
SELECT report_id, group_pos, stroke_pos, stroke_id, stroke_time,
  (row_number() OVER (ORDER BY stroke_time ASC NULLS LAST, stroke_id ASC NULLS LAST, report_id, group_pos,
                               stroke_pos) - 1)::BIGINT AS seq
FROM m
"""

# Per merged shot with a club: the calendar day written in its time and that day's rank among all days.
CLUB_TRENDS_SQL = f"""
WITH m AS ({MERGED_SHOTS_SQL}),
t AS (
  SELECT *, CAST(CASE WHEN regexp_full_match(stroke_time,
      '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[T ][0-9]{{2}}:[0-9]{{2}}(:[0-9]{{2}}([.][0-9]+)?)?(Z|[+-][0-9]{{2}}:?[0-9]{{2}})?')
    THEN try_cast(regexp_replace(stroke_time, '(Z|[+-][0-9]{{2}}:?[0-9]{{2}})$', '') AS TIMESTAMP) END AS DATE) AS day
  FROM m),
days AS (SELECT day, (row_number() OVER (ORDER BY day) - 1)::BIGINT AS day_index
         FROM (SELECT DISTINCT day FROM t WHERE day IS NOT NULL))
SELECT stroke_id, stroke_club AS club, stroke_time, t.day, day_index,
  {_m('BallSpeed')} * 2.23694 AS ball_speed_mph, {_m('Carry')} AS carry,
  {_m('ClubSpeed')} * 2.23694 AS club_speed_mph, {_m('SmashFactor')} AS smash_factor
FROM t LEFT JOIN days ON t.day = days.day WHERE stroke_club IS NOT NULL
"""

# Each distinct stroke club with its family by the first matching substring rule.
CLUB_CATEGORY_SQL = """
SELECT club, CASE WHEN club IS NULL THEN 'Unknown'
  WHEN contains(lower(club), 'driver') OR contains(lower(club), '1w') THEN 'Driver'
  WHEN contains(lower(club), 'w') THEN 'Fairway Woods'
  WHEN contains(lower(club), 'h') OR contains(lower(club), 'rescue') THEN 'Hybrids'
  WHEN contains(lower(club), 'i') THEN 'Irons'
  WHEN contains(lower(club), 'p') THEN 'Putter'
  ELSE 'Other' END AS club_category
FROM (SELECT DISTINCT stroke_club AS club FROM shot_rows)
"""

# Every shot row with ball speed and carry from its measurements and carry from its normalized values.
WIDEN_METRICS_SQL = f"""
SELECT report_id, group_pos, stroke_pos, {_m('BallSpeed')} AS measurement_BallSpeed,
  {_m('Carry')} AS measurement_Carry,
  (CASE WHEN isnan(normalized['Carry']) THEN NULL ELSE normalized['Carry'] END) AS normalized_Carry
FROM shot_rows
"""

# Per player, exact club text and day: shots, mean carry and club speed, and the change since the previous day with a row.
PLAYER_PROGRESS_SQL = f"""
WITH m AS ({MERGED_SHOTS_SQL}),
d AS (
  SELECT player_name, stroke_club AS club, try_cast(group_date AS DATE) AS day, count(*) AS shots,
    avg({_m('Carry')}) AS carry, avg({_m('ClubSpeed')} * 2.23694) AS club_speed_mph
  FROM m WHERE player_name IS NOT NULL AND stroke_club IS NOT NULL AND try_cast(group_date AS DATE) IS NOT NULL
  GROUP BY 1, 2, 3)
SELECT *, lag(day) OVER w AS previous_day, carry - lag(carry) OVER w AS carry_change,
  club_speed_mph - lag(club_speed_mph) OVER w AS club_speed_change
FROM d WINDOW w AS (PARTITION BY player_name, club ORDER BY day)
"""

# Values beyond the fences of their club and metric, one row per shot and metric.
CLUB_OUTLIER_SHOTS_SQL = f"""
WITH m AS ({MERGED_SHOTS_SQL}),
long AS (
  SELECT *, 'BallSpeed_mph' AS metric, {_m('BallSpeed')} * 2.23694 AS value FROM m
  UNION ALL SELECT *, 'Carry', {_m('Carry')} FROM m
  UNION ALL SELECT *, 'LaunchAngle', {_m('LaunchAngle')} FROM m
  UNION ALL SELECT *, 'SpinRate', {_m('SpinRate')} FROM m),
q AS (
  SELECT stroke_club AS club, metric, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3
  FROM long WHERE stroke_club IS NOT NULL AND value IS NOT NULL GROUP BY 1, 2)
SELECT club, q.metric, report_id, group_pos, stroke_pos, stroke_id, value,
  q1 - 1.5 * (q3 - q1) AS low_fence, q3 + 1.5 * (q3 - q1) AS high_fence
FROM long JOIN q ON club = stroke_club AND q.metric = long.metric
WHERE value < q1 - 1.5 * (q3 - q1) OR value > q3 + 1.5 * (q3 - q1)
"""

# Each player's clubs (lower case, no white space) from longest to shortest mean carry.
CLUB_GAPS_SQL = rf"""
WITH m AS ({MERGED_SHOTS_SQL}),
c AS (
  SELECT player_name, regexp_replace(lower(stroke_club), '\s+', '', 'g') AS club, {_m('Carry')} AS carry FROM m),
g AS (
  SELECT player_name, club, count(*) AS shots, avg(carry) AS carry FROM c
  WHERE player_name IS NOT NULL AND club <> '' AND carry IS NOT NULL GROUP BY 1, 2)
SELECT *, row_number() OVER w AS position, lead(club) OVER w AS next_club, carry - lead(carry) OVER w AS gap
FROM g WINDOW w AS (PARTITION BY player_name ORDER BY carry DESC, club)
"""

# Distinct common stroke ids per pair of reports, and the distinct ids of each.
REPORT_OVERLAP_SQL = """
WITH h AS (SELECT DISTINCT report_id, stroke_id FROM shot_rows WHERE stroke_id IS NOT NULL),
n AS (SELECT report_id, count(*) AS strokes FROM h GROUP BY report_id)
SELECT a.report_id AS report_a, b.report_id AS report_b, count(*) AS shared,
  any_value(na.strokes) AS strokes_a, any_value(nb.strokes) AS strokes_b
FROM h a JOIN h b ON a.stroke_id = b.stroke_id AND a.report_id < b.report_id
JOIN n na ON na.report_id = a.report_id JOIN n nb ON nb.report_id = b.report_id
GROUP BY a.report_id, b.report_id
"""
