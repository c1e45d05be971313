"""Club analyses over the merged regular shots.

All of them take the merged shot table (one row per stroke) and read
metrics from the ``measurement`` map: a missing key, NULL or NaN is NULL,
averages skip NULLs and shot counts include them. Grouping is by the exact
stroke club text; shots without a club are left out of per-club results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from shotlake.functions.metrics import (
    MPH_PER_MPS, club_category, metric, mph, parse_date, parse_local_time,
)
from shotlake.operators.joins import bounded_broadcast
from shotlake.operators.quantiles import box_stats, exact_quantiles, unpivot_metrics
from shotlake.operators.ranking import row_index
from shotlake.session import work_root


# The metrics that the analyses below read; a merge for one of them can leave out the others.
SUMMARY_KEYS = ["AttackAngle", "ClubPath", "ClubSpeed", "FaceAngle", "LaunchAngle", "SpinRate"]
METRIC_STATS_KEYS = ["BallSpeed", "ClubSpeed", "LaunchAngle", "SpinRate", "Carry", "Total"]
PERFORMANCE_KEYS = ["BallSpeed", "ClubSpeed", "SmashFactor", "Carry", "Total", "LaunchAngle", "SpinRate"]
DISPERSION_KEYS = ["CarrySide", "ClubPath", "FaceAngle"]
BOX_KEYS = ["BallSpeed", "Carry", "LaunchAngle", "SpinRate"]


def m(key: str) -> Column:
    return metric("measurement", key)


def club_column(shots: DataFrame) -> str:
    """The club column: ``stroke_club`` when the table has it, else ``group_club``."""
    return "stroke_club" if "stroke_club" in shots.columns else "group_club"


def filter_club(shots: DataFrame, club_name: str | None = None) -> DataFrame:
    """Keep one club's shots by exact, case-sensitive name; empty or None keeps all."""
    if not club_name:
        return shots
    return shots.filter(F.col(club_column(shots)) == F.lit(club_name))


def with_mph(shots: DataFrame) -> DataFrame:
    """Add ``club_speed_mph`` and ``ball_speed_mph`` from the m/s measurements."""
    return shots.withColumns({"club_speed_mph": mph(m("ClubSpeed")), "ball_speed_mph": mph(m("BallSpeed"))})


def clean_shots(shots: DataFrame) -> DataFrame:
    """Parse session dates and stroke times and add the club category; no row is removed.

    ``stroke_ts`` is the wall-clock time written in the text (an offset is
    dropped, not applied); invalid text gives NULL.
    """
    return shots.withColumns({
        "session_date": parse_date("group_date"),
        "stroke_ts": parse_local_time("stroke_time"),
        "club_category": club_category(F.col(club_column(shots))),
    })


def club_categories(shots: DataFrame) -> DataFrame:
    """Each distinct club name (NULL included) with its category."""
    club = club_column(shots)
    return shots.select(F.col(club).alias("club")).distinct().withColumn("club_category", club_category("club"))


def _by_club(shots: DataFrame, by: list[str] | None = None) -> tuple[DataFrame, list[str]]:
    club = club_column(shots)
    keys = list(by or []) + ["club"]
    df = shots.withColumn("club", F.col(club)).filter(F.col("club").isNotNull())
    for k in by or []:
        df = df.filter(F.col(k).isNotNull())
    return df, keys


def club_summary(shots: DataFrame, club_name: str | None = None, by: list[str] | None = None) -> DataFrame:
    """Per club: shot count and mean attack angle, club path, club speed (m/s and mph),
    face angle, launch angle and spin rate. ``by`` adds grouping columns such as the player."""
    df, keys = _by_club(filter_club(shots, club_name), by)
    agg = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("shots"),
        F.avg(m("AttackAngle")).alias("attack_angle"),
        F.avg(m("ClubPath")).alias("club_path"),
        F.avg(m("ClubSpeed")).alias("club_speed"),
        F.avg(m("FaceAngle")).alias("face_angle"),
        F.avg(m("LaunchAngle")).alias("launch_angle"),
        F.avg(m("SpinRate")).alias("spin_rate"),
    )
    return agg.select(*keys, "shots", "attack_angle", "club_path", "club_speed",
                      (F.col("club_speed") * F.lit(MPH_PER_MPS)).alias("club_speed_mph"),
                      "face_angle", "launch_angle", "spin_rate")


def club_metric_stats(shots: DataFrame) -> DataFrame:
    """Per club: mean, sample deviation, minimum and maximum of six metrics."""
    df, keys = _by_club(shots)
    aggs = []
    for k in METRIC_STATS_KEYS:
        aggs += [F.avg(m(k)).alias(f"{k}_mean"), F.stddev_samp(m(k)).alias(f"{k}_std"),
                 F.min(m(k)).alias(f"{k}_min"), F.max(m(k)).alias(f"{k}_max")]
    return df.groupBy(*keys).agg(*aggs)


def dataset_overview(shots: DataFrame) -> DataFrame:
    """Total shots (with or without a club) and the range of parseable session dates."""
    d = parse_date("group_date")
    return shots.agg(F.count(F.lit(1)).alias("total_shots"), F.min(d).alias("first_date"),
                     F.max(d).alias("last_date"))


def club_performance(shots: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Per club: shots and mean ball speed, club speed (m/s), smash factor as stored,
    carry, total, launch angle and spin rate."""
    df, keys = _by_club(shots, by)
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("shots"),
        F.avg(m("BallSpeed")).alias("ball_speed"),
        F.avg(m("ClubSpeed")).alias("club_speed"),
        F.avg(m("SmashFactor")).alias("smash_factor"),
        F.avg(m("Carry")).alias("carry"),
        F.avg(m("Total")).alias("total"),
        F.avg(m("LaunchAngle")).alias("launch_angle"),
        F.avg(m("SpinRate")).alias("spin_rate"),
    )


def club_dispersion(shots: DataFrame) -> DataFrame:
    """Per club: mean and sample deviation of carry side, mean club path and face angle."""
    df, keys = _by_club(shots)
    return df.groupBy(*keys).agg(
        F.avg(m("CarrySide")).alias("carry_side_mean"),
        F.stddev_samp(m("CarrySide")).alias("carry_side_std"),
        F.avg(m("ClubPath")).alias("club_path"),
        F.avg(m("FaceAngle")).alias("face_angle"),
    )


def player_club_summary(shots: DataFrame) -> DataFrame:
    """Per player and club: shots and mean ball speed, club speed, carry, launch and spin.

    A player holding a large share of all shots is just a bigger group: the
    aggregation is combined inside each task before the shuffle.
    """
    df, keys = _by_club(shots, ["player_name"])
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("shots"),
        F.avg(m("BallSpeed")).alias("ball_speed"),
        F.avg(m("ClubSpeed")).alias("club_speed"),
        F.avg(m("Carry")).alias("carry"),
        F.avg(m("LaunchAngle")).alias("launch_angle"),
        F.avg(m("SpinRate")).alias("spin_rate"),
    )


def dispersion_points(shots: DataFrame) -> DataFrame:
    """Per shot with a club, carry side and carry: the points of a dispersion chart."""
    club = club_column(shots)
    return shots.select("stroke_id", F.col(club).alias("club"), m("CarrySide").alias("carry_side"),
                        m("Carry").alias("carry")).dropna(subset=["club", "carry_side", "carry"])


def path_face_points(shots: DataFrame) -> DataFrame:
    """Per shot with a club, club path and face angle: the points of a path-face chart."""
    club = club_column(shots)
    return shots.select("stroke_id", F.col(club).alias("club"), m("ClubPath").alias("club_path"),
                        m("FaceAngle").alias("face_angle")).dropna(subset=["club", "club_path", "face_angle"])


BOX_METRICS = {"BallSpeed_mph": lambda: mph(m("BallSpeed")), "Carry": lambda: m("Carry"),
               "LaunchAngle": lambda: m("LaunchAngle"), "SpinRate": lambda: m("SpinRate")}


def club_box_stats(shots: DataFrame, approximate: bool = False, accuracy: int = 10_000) -> DataFrame:
    """Box statistics per club for ball speed in mph, carry, launch angle and spin rate.

    ``approximate=True`` swaps exact selection for quantile sketches with a
    rank error of at most ``n / accuracy``; counts stay exact.
    """
    df, keys = _by_club(shots)
    long = unpivot_metrics(df, keys, {name: f() for name, f in BOX_METRICS.items()})
    return box_stats(long, keys + ["metric"], "value", approximate=approximate, accuracy=accuracy)


def club_outlier_shots(shots: DataFrame) -> DataFrame:
    """Every value beyond the fences of its club's box plot, with the shot it belongs to.

    Fences lie 1.5 times the interquartile range beyond the quartiles; a
    value on a fence is no outlier. There are as many rows per club and metric as the box
    statistics count outliers. A shot can appear once per metric.
    """
    df, keys = _by_club(shots)
    places = ["report_id", "group_pos", "stroke_pos", "stroke_id"]
    work_root(shots.sparkSession)
    values = unpivot_metrics(df, keys + places, {name: f() for name, f in BOX_METRICS.items()}).checkpoint(eager=True)
    iqr = F.col("q1") - F.col("q0")
    # One row per club and metric, which meets the values where they are read.
    fences = bounded_broadcast(exact_quantiles(values, ["club", "metric"], "value", [0.25, 0.75]).select(
        "club", "metric", (F.col("q0") - 1.5 * iqr).alias("low_fence"), (F.col("q1") + 1.5 * iqr).alias("high_fence")))
    out = values.join(fences, ["club", "metric"]).filter("value < low_fence or value > high_fence")
    return out.select("club", "metric", *places, "value", "low_fence", "high_fence")


def player_progress(shots: DataFrame) -> DataFrame:
    """Per player, club and session day: shots, mean carry and club speed, and the change since the player's previous day.

    Shots without a player, club or readable date take no part. Shots are
    first reduced to one row per day inside each task, so a player with a large share of all shots stays small in the comparison.
    """
    daily = _by_club(shots.withColumn("day", parse_date("group_date")), ["player_name", "day"])[0].groupBy("player_name", "club", "day").agg(
        F.count(F.lit(1)).alias("shots"), F.avg(m("Carry")).alias("carry"), F.avg(mph(m("ClubSpeed"))).alias("club_speed_mph"))
    before = Window.partitionBy("player_name", "club").orderBy("day")
    return daily.select("player_name", "club", "day", "shots", "carry", "club_speed_mph", F.lag("day").over(before).alias("previous_day"),
                        (F.col("carry") - F.lag("carry").over(before)).alias("carry_change"),
                        (F.col("club_speed_mph") - F.lag("club_speed_mph").over(before)).alias("club_speed_change"))


def club_gaps(shots: DataFrame) -> DataFrame:
    """Each player's clubs from longest to shortest mean carry, with the next club and the gap to it.

    Clubs are told apart by their name in lower case without white space.
    Shots without a player, club or carry take no part. Equal carries are ordered by club; the last club has no next one.
    """
    club = F.regexp_replace(F.lower(club_column(shots)), r"(?U)\s+", "")
    carried = shots.select("player_name", club.alias("club"), m("Carry").alias("carry")).dropna().filter("club <> ''")
    clubs = carried.groupBy("player_name", "club").agg(F.count(F.lit(1)).alias("shots"), F.avg("carry").alias("carry"))
    # A player has few clubs, however many shots.
    order = Window.partitionBy("player_name").orderBy(F.desc("carry"), "club")
    return clubs.select("player_name", "club", "shots", "carry", F.row_number().over(order).cast("bigint").alias("position"),
                        F.lead("club").over(order).alias("next_club"), (F.col("carry") - F.lead("carry").over(order)).alias("gap"))


def trend_days(shots: DataFrame) -> DataFrame:
    """Each shot's calendar day as written in its stroke time, with the day's 0-based index.

    The index ranks the distinct days of all shots (with or without a club).
    Only the distinct days are ranked, a table bounded by the calendar, and
    joined back to the shots.
    """
    ts = parse_local_time("stroke_time")
    with_day = shots.withColumn("day", F.to_date(ts))
    days = with_day.select("day").filter(F.col("day").isNotNull()).distinct()
    ranked = days.withColumn("day_index", (F.row_number().over(Window.orderBy("day")) - 1).cast("bigint"))
    # A date column holds at most about 3.65 million distinct days (years 1 to 9999), some 45 MB as
    # (date, long) pairs and in practice a few thousand rows; broadcasting it keeps a busy day from
    # landing in one task of a shuffle join.
    return with_day.join(F.broadcast(ranked), "day", "left")


def club_trends(shots: DataFrame) -> DataFrame:
    """Per shot with a club, in time order: ball speed and club speed in mph, carry and smash factor.

    Nothing is averaged; ``day_index`` places each shot's day on a shared axis.
    """
    club = club_column(shots)
    df = trend_days(shots).filter(F.col(club).isNotNull())
    return df.select("stroke_id", F.col(club).alias("club"), "stroke_time", "day", "day_index",
                     mph(m("BallSpeed")).alias("ball_speed_mph"), m("Carry").alias("carry"),
                     mph(m("ClubSpeed")).alias("club_speed_mph"), m("SmashFactor").alias("smash_factor"))


SEQUENCE_ORDER = ["stroke_time", "stroke_id", "report_id", "group_pos", "stroke_pos"]


def shot_sequence(shots: DataFrame, partitions: int | None = None) -> DataFrame:
    """Number all shots 0..n-1 by raw time text (binary, NULL last), then id and positions.

    A distributed row index (see :mod:`shotlake.operators.ranking`): one busy
    day is split over several tasks by the range partitioning.
    """
    order = [F.col(c).asc_nulls_last() for c in SEQUENCE_ORDER]
    numbered = row_index(shots.select(*SEQUENCE_ORDER), order, "seq", partitions)
    return numbered.select("report_id", "group_pos", "stroke_pos", "stroke_id", "stroke_time", "seq")


def _fmt(value: Column, decimals: int) -> Column:
    return F.when(value.isNull(), F.lit("n/a")).otherwise(F.format_string(f"%.{decimals}f", value))


def report_lines(shots: DataFrame) -> DataFrame:
    """The plain-text performance report as ordered lines ``(section, club, line_no, text)``.

    Sections: an overview (total shots and the session date range), then per
    club the shot count and mean ball speed, club speed, smash factor, carry,
    total, launch and spin, then per club the carry-side mean and deviation
    and mean club path and face angle. One decimal, except smash factor (two)
    and spin (none). Speeds are m/s as stored.
    """
    # The merged shots are read three times; what the report needs of them is saved once.
    work_root(shots.sparkSession)
    shots = shots.select("group_date", club_column(shots), "measurement").checkpoint(eager=True)
    ov = dataset_overview(shots)
    overview = ov.select(F.lit("overview").alias("section"), F.lit(None).cast("string").alias("club"),
                         F.posexplode(F.array(
                             F.lit("GOLF SHOT ANALYSIS REPORT"),
                             F.concat(F.lit("Total shots analyzed: "), F.col("total_shots").cast("string")),
                             F.concat(F.lit("Date range: "),
                                      F.coalesce(F.col("first_date").cast("string"), F.lit("n/a")),
                                      F.lit(" to "), F.coalesce(F.col("last_date").cast("string"), F.lit("n/a"))),
                         )).alias("line_no", "text"))
    perf = club_performance(shots)
    perf_lines = perf.select(F.lit("club_performance").alias("section"), "club", F.posexplode(F.array(
        F.concat(F.col("club"), F.lit(" ("), F.col("shots").cast("string"), F.lit(" shots)")),
        F.concat(F.lit("  Ball speed: "), _fmt(F.col("ball_speed"), 1), F.lit(" m/s")),
        F.concat(F.lit("  Club speed: "), _fmt(F.col("club_speed"), 1), F.lit(" m/s")),
        F.concat(F.lit("  Smash factor: "), _fmt(F.col("smash_factor"), 2)),
        F.concat(F.lit("  Carry: "), _fmt(F.col("carry"), 1)),
        F.concat(F.lit("  Total: "), _fmt(F.col("total"), 1)),
        F.concat(F.lit("  Launch angle: "), _fmt(F.col("launch_angle"), 1), F.lit(" deg")),
        F.concat(F.lit("  Spin rate: "), _fmt(F.col("spin_rate"), 0), F.lit(" rpm")),
    )).alias("line_no", "text"))
    disp = club_dispersion(shots)
    disp_lines = disp.select(F.lit("dispersion").alias("section"), "club", F.posexplode(F.array(
        F.col("club"),
        F.concat(F.lit("  Carry side: "), _fmt(F.col("carry_side_mean"), 1), F.lit(" +/- "),
                 _fmt(F.col("carry_side_std"), 1)),
        F.concat(F.lit("  Club path: "), _fmt(F.col("club_path"), 1), F.lit(" deg")),
        F.concat(F.lit("  Face angle: "), _fmt(F.col("face_angle"), 1), F.lit(" deg")),
    )).alias("line_no", "text"))
    return (overview.unionByName(perf_lines).unionByName(disp_lines)
            .withColumn("line_no", F.col("line_no").cast("bigint")))
