"""Skills-test (Combine) analyses: per-target summaries, score medians and trend panels.

Strokes are first merged to one row per stroke id (latest group date),
groups to one per (date, target, player) keeping the fullest group. The
score panels work on the per-(date, target) medians, a table bounded by
the calendar times the number of targets, so ordering dates and targets
there is cheap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from shotlake.functions.metrics import metric, mph, parse_date
from shotlake.functions.targets import label_yards, target_distance, target_label, target_yards
from shotlake.operators.dedup import keep_largest_groups, keep_latest, shot_order
from shotlake.operators.quantiles import box_stats, exact_quantiles, unpivot_metrics

COMBINE_GROUP_KEY = ["date", "target", "player_name"]
GROUP_AVERAGES = ["Carry", "BallSpeed", "ClubSpeed", "SpinRate", "LaunchAngle"]


def m(key: str) -> Column:
    return metric("measurement", key)


def merge_combine_shots(shots: DataFrame, null_keys: str = "keep") -> DataFrame:
    """One stroke per non-NULL stroke id, the latest group date winning; NULL ids all kept."""
    return keep_latest(shots, "stroke_id", shot_order("group_date"), null_keys=null_keys)


def merge_combine_groups(groups: DataFrame) -> DataFrame:
    """One group per (date, target, player), NULL an ordinary value, most strokes winning."""
    return keep_largest_groups(groups, COMBINE_GROUP_KEY)


def target_values(targets: DataFrame, column: str = "target") -> DataFrame:
    """Each distinct target code (NULL included) with its label and yard number."""
    t = targets.select(F.col(column).alias("target")).distinct()
    return t.select("target", target_label("target").alias("target_label"),
                    target_yards("target").alias("target_yards"))


def order_labels(labels: DataFrame, column: str = "target_label") -> DataFrame:
    """Positions of distinct labels: numeric labels ascending by value, then text ascending."""
    d = labels.select(F.col(column).alias("target_label")).filter(F.col("target_label").isNotNull()).distinct()
    w = Window.orderBy(label_yards("target_label").asc_nulls_last(), F.col("target_label").asc())
    return d.withColumn("position", (F.row_number().over(w) - 1).cast("bigint"))


def with_target_distance(shots: DataFrame) -> DataFrame:
    """Add ``target_distance`` from length to target, the group code, or nothing."""
    return shots.withColumn("target_distance", target_distance(F.col("length_to_target"), F.col("target")))


def target_summary(shots: DataFrame) -> DataFrame:
    """Per raw target code (NULL its own group): shots and mean club metrics, score and distance to pin."""
    return shots.groupBy("target").agg(
        F.count(F.lit(1)).alias("shots"),
        F.avg(m("AttackAngle")).alias("attack_angle"),
        F.avg(m("ClubPath")).alias("club_path"),
        F.avg(m("ClubSpeed")).alias("club_speed"),
        F.avg(m("FaceAngle")).alias("face_angle"),
        F.avg(m("LaunchAngle")).alias("launch_angle"),
        F.avg(m("SpinRate")).alias("spin_rate"),
        F.avg("score").alias("score"),
        F.avg("distance_to_pin").alias("distance_to_pin"),
    )


def target_club_usage(shots: DataFrame) -> DataFrame:
    """Shots per (target, club), clubs ranked within each target by use, ties by name."""
    counts = (shots.filter(F.col("stroke_club").isNotNull())
              .groupBy(F.col("target"), F.col("stroke_club").alias("club"))
              .agg(F.count(F.lit(1)).alias("shots")))
    w = Window.partitionBy("target").orderBy(F.col("shots").desc(), F.col("club").asc())
    return counts.withColumn("rank", F.row_number().over(w).cast("bigint"))


TARGET_BOX_METRICS = {
    "BallSpeed_mph": lambda: mph(m("BallSpeed")),
    "ClubSpeed_mph": lambda: mph(m("ClubSpeed")),
    "LaunchAngle": lambda: m("LaunchAngle"),
    "SpinRate": lambda: m("SpinRate"),
}


def target_box_stats(shots: DataFrame) -> DataFrame:
    """Box statistics per target label for ball and club speed (mph), launch angle and spin."""
    df = shots.withColumn("target_label", target_label("target"))
    long = unpivot_metrics(df, ["target_label"], {k: f() for k, f in TARGET_BOX_METRICS.items()})
    return box_stats(long, ["target_label", "metric"], "value")


def combine_score_trend(groups: DataFrame) -> DataFrame:
    """Mean test score per date over merged groups: a report weighs by its surviving groups."""
    df = merge_combine_groups(groups).select(parse_date("date").alias("date"), "combine_score")
    df = df.filter(F.col("date").isNotNull() & F.col("combine_score").isNotNull())
    return df.groupBy("date").agg(F.avg("combine_score").alias("mean_score"),
                                  F.count(F.lit(1)).alias("groups"))


def available_metrics(groups: DataFrame) -> DataFrame:
    """For each of five group averages: whether any group holds a value."""
    aggs = [F.count(F.col(f"avg_{k}")).alias(k) for k in GROUP_AVERAGES]
    counts = groups.agg(*aggs)
    entries = F.array(*[F.struct(F.lit(k).alias("metric"), (F.col(k) > 0).alias("available"))
                        for k in GROUP_AVERAGES])
    return counts.select(F.inline(entries))


def target_group_medians(groups: DataFrame) -> DataFrame:
    """Box statistics of merged groups' stroke averages per target label (speeds in m/s)."""
    df = merge_combine_groups(groups).withColumn("target_label", target_label("target"))
    long = unpivot_metrics(df, ["target_label"], {k: F.col(f"avg_{k}") for k in GROUP_AVERAGES})
    return box_stats(long, ["target_label", "metric"], "value")


def score_medians(shots: DataFrame) -> DataFrame:
    """Exact median measured score and shot count per (session date, target distance).

    Uses the measurement's own score, not the result's. Rows without a
    score, a target distance or a parseable date are dropped.
    """
    df = with_target_distance(shots).select(
        parse_date("group_date").alias("session_date"), F.col("target_distance").alias("target"),
        F.col("measurement_score").alias("score"))
    df = df.filter(F.col("session_date").isNotNull() & F.col("target").isNotNull() & F.col("score").isNotNull())
    q = exact_quantiles(df, ["session_date", "target"], "score", [0.5])
    return q.select("session_date", "target", F.col("q0").alias("median_score"), F.col("n").alias("shots"))


def score_heatmap(medians: DataFrame) -> DataFrame:
    """Target-by-date matrix of median scores in long form; missing cells are NULL.

    Every target is paired with every date present: the distinct dates (a
    calendar-bounded list) are attached to each target as an array and
    exploded, then the medians are joined on.
    """
    all_dates = medians.select(F.array_sort(F.collect_set("session_date"))).scalar()
    targets = order_labels(medians.select(F.col("target").alias("target_label")))
    cells = targets.select(F.col("target_label").alias("target"), F.col("position").alias("target_position"),
                           F.explode(all_dates).alias("session_date"))
    out = cells.join(medians.select("target", "session_date", "median_score"), ["target", "session_date"], "left")
    return out.select("target", "target_position", "session_date",
                      F.date_format("session_date", "MM/dd/yy").alias("date_label"), "median_score")


def thin_dates(medians: DataFrame, keep: int = 8) -> DataFrame:
    """At most ``keep`` evenly spread dates: positions ``floor(i (n-1) / (keep-1))``.

    Works on the distinct dates only, a calendar-bounded table.
    """
    dates = medians.select("session_date").distinct()
    everything = Window.partitionBy()
    ranked = (dates.withColumn("position", (F.row_number().over(Window.orderBy("session_date")) - 1).cast("bigint"))
              .withColumn("_n", F.count(F.lit(1)).over(everything)))
    hit = F.exists(F.sequence(F.lit(0), F.lit(keep - 1)),
                   lambda i: F.floor(i * (F.col("_n") - 1) / F.lit(keep - 1)) == F.col("position"))
    return ranked.filter((F.col("_n") <= F.lit(keep)) | hit).select("session_date", "position")


def common_targets(medians: DataFrame, share: float = 0.4, limit: int = 9) -> DataFrame:
    """Targets present on at least ``share`` of all dates, cut to ``limit``.

    When more qualify and Driver is among them, the ``limit - 1`` shortest
    numeric targets plus Driver are kept; otherwise the ``limit`` targets
    seen on most dates, ties to the shorter.
    """
    per_target = medians.groupBy("target").agg(F.count_distinct("session_date").alias("dates"))
    total = medians.select(F.count_distinct("session_date")).scalar()
    q = per_target.filter(F.col("dates") >= F.lit(share) * total)
    n_q = q.select(F.count(F.lit(1))).scalar()
    has_driver = q.select(F.max((F.col("target") == F.lit("Driver")).cast("int"))).scalar() == F.lit(1)
    yards = label_yards("target")
    w_freq = Window.orderBy(F.col("dates").desc(), yards.asc_nulls_last(), F.col("target").asc())
    ranked = (q.withColumn("_short", F.when(yards.isNotNull(), F.row_number().over(
                 Window.partitionBy(yards.isNotNull()).orderBy(yards.asc(), F.col("target").asc()))))
               .withColumn("_freq", F.row_number().over(w_freq)))
    keep = (F.when(n_q <= F.lit(limit), F.lit(True))
            .when(has_driver, (F.col("target") == F.lit("Driver")) | (F.col("_short") <= F.lit(limit - 1)))
            .otherwise(F.col("_freq") <= F.lit(limit)))
    return ranked.filter(keep).select("target", F.col("dates").cast("bigint").alias("dates"))


def score_panel(medians: DataFrame) -> DataFrame:
    """Median scores restricted to the spread dates and the common targets."""
    dates = thin_dates(medians).select("session_date")
    targets = common_targets(medians).select("target")
    return (medians.join(dates, "session_date", "left_semi").join(targets, "target", "left_semi")
            .select("session_date", "target", "median_score"))
