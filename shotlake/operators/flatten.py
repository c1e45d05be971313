"""Flattening current report documents into shot and shot-group tables.

Every operator here is a narrow transformation (explodes and projections
over the parsed document), so flattening never shuffles: the only exchange
is the one that picks the current document per report.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from shotlake.functions.metrics import (
    numeric_bag, variant_field_number, variant_text,
)

# Stroke metrics summarised per regular group, and per skills-test group with Carry and Side.
GROUP_METRICS = ["BallSpeed", "ClubSpeed", "LaunchAngle", "SpinRate", "AttackAngle", "ClubPath", "FaceAngle"]
COMBINE_GROUP_METRICS = GROUP_METRICS + ["Carry", "Side"]


def _groups(doc: Column) -> Column:
    return F.try_variant_get(doc, "$.StrokeGroups", "array<variant>")


def _strokes(group: Column) -> Column:
    return F.try_variant_get(group, "$.Strokes", "array<variant>")


def _nonempty(c: Column) -> Column:
    return F.when(F.length(c) > 0, c)


def _nonzero(c: Column) -> Column:
    return F.when(c != F.lit(0.0), c)


def combine_flag(doc) -> Column:
    """True when a document is a skills-test (Combine) report.

    Any one of: the key ``CombineScore`` is present (even holding null),
    ``Kind`` is ``combineTestReport``, some group ``Target`` is all digits,
    or some group ``Name`` contains 'yards' in any case.
    """
    doc = F.col(doc) if isinstance(doc, str) else doc
    groups = _groups(doc)
    has_score_key = F.try_variant_get(doc, "$.CombineScore", "variant").isNotNull()
    kind = F.try_variant_get(doc, "$.Kind", "string") == F.lit("combineTestReport")
    # One pass over the groups: a group with an all-digit target or a name mentioning yards.
    marked_group = F.exists(groups, lambda g: (variant_text(g, "$.Target").rlike(r"^[0-9]+$")
                                               & ~variant_text(g, "$.Target").contains("\n"))
                            | F.lower(variant_text(g, "$.Name")).contains("yards"))
    return (F.coalesce(has_score_key, F.lit(False)) | F.coalesce(kind, F.lit(False))
            | F.coalesce(marked_group, F.lit(False)))


def with_combine_flag(current: DataFrame) -> DataFrame:
    """Add ``is_combine``, which the operators here then read instead of searching each document again."""
    return current if "is_combine" in current.columns else current.withColumn("is_combine", combine_flag("doc"))


def document_counts(doc) -> list[Column]:
    """``num_shot_groups`` and ``num_shots`` (strokes over all groups) of a parsed document."""
    groups = F.coalesce(_groups(doc), F.array().cast("array<variant>"))
    strokes = F.aggregate(groups, F.lit(0).cast("bigint"),
                          lambda acc, g: acc + F.coalesce(F.size(_strokes(g)), F.lit(0)).cast("bigint"))
    return [F.size(groups).cast("bigint").alias("num_shot_groups"), strokes.alias("num_shots")]


def classify_reports(current: DataFrame) -> DataFrame:
    """Per current document: ``report_id, is_combine, requested_kind, mismatch``.

    ``mismatch`` flags a report requested under the other kind.
    """
    df = with_combine_flag(current)
    kind = F.lower(F.col("requested_kind"))
    mismatch = ((kind == F.lit("combine")) & ~F.col("is_combine")) | ((kind == F.lit("regular")) & F.col("is_combine"))
    return df.select("report_id", "is_combine", "requested_kind", F.coalesce(mismatch, F.lit(False)).alias("mismatch"))


def _flag(current: DataFrame) -> Column:
    return F.col("is_combine") if "is_combine" in current.columns else combine_flag("doc")


def regular_documents(current: DataFrame) -> DataFrame:
    return current.filter(~_flag(current))


def combine_documents(current: DataFrame) -> DataFrame:
    return current.filter(_flag(current))


def _header_columns(doc: Column) -> list[Column]:
    avg_score = variant_field_number(doc, "$.TestResult.Statistics.AvgScore")
    score = F.coalesce(_nonzero(avg_score), variant_field_number(doc, "$.CombineScore"))
    name = F.coalesce(_nonempty(variant_text(doc, "$.Name")), variant_text(doc, "$.TestResult.Definition.Name"))
    time = variant_text(doc, "$.Time")
    return [
        score.alias("combine_score"),
        name.alias("combine_name"),
        F.when(time.isNotNull(), F.substring_index(time, "T", 1)).alias("combine_date"),
        variant_field_number(doc, "$.CombineHcp").alias("combine_hcp"),
        variant_text(doc, "$.Player.Name").alias("report_player_name"),
        variant_field_number(doc, "$.Player.Hcp").alias("report_player_hcp"),
        variant_text(doc, "$.Player.Gender").alias("report_player_gender"),
        variant_text(doc, "$.Player.Id").alias("report_player_id"),
    ]


def combine_header(current: DataFrame) -> DataFrame:
    """Header of each skills-test report.

    The score is the test's average score unless it is missing or 0, else
    ``CombineScore``; the name is ``Name`` unless empty, else the test
    definition's name; the player comes from the report's ``Player``. The
    date is ``Date`` unless empty, else ``Time`` up to the 'T'; a report
    without a ``Time`` key has none.
    """
    doc = F.col("doc")
    date = F.when(F.try_variant_get(doc, "$.Time", "variant").isNotNull(),
                  F.coalesce(_nonempty(variant_text(doc, "$.Date")), F.substring_index(variant_text(doc, "$.Time"), "T", 1)))
    df = combine_documents(current).select("report_id", *_header_columns(doc), date.alias("_date")).withColumn(
        "combine_date", F.col("_date"))
    return df.select(
        "report_id", "combine_score", "combine_name", "combine_date", "combine_hcp",
        F.col("report_player_name").alias("player_name"),
        F.col("report_player_hcp").alias("player_hcp"),
        F.col("report_player_gender").alias("player_gender"),
        F.col("report_player_id").alias("player_id"),
    )


def _explode_groups(docs: DataFrame, *extra: Column) -> DataFrame:
    return docs.select("report_id", "landed_at", "doc", *extra,
                       F.posexplode(_groups(F.col("doc"))).alias("group_pos", "g")
                       ).withColumn("group_pos", F.col("group_pos").cast("bigint"))


def _explode_strokes(groups: DataFrame) -> DataFrame:
    return groups.select("*", F.posexplode(_strokes(F.col("g"))).alias("stroke_pos", "s")
                         ).withColumn("stroke_pos", F.col("stroke_pos").cast("bigint"))


SHOT_COLUMNS = [
    "report_id", "group_pos", "stroke_pos", "group_date", "group_club", "group_ball", "group_target",
    "player_name", "player_hcp", "player_gender", "stroke_id", "stroke_time", "stroke_club", "stroke_ball",
    "impact_offset", "impact_height", "dynamic_lie", "measurement", "normalized", "imported_at",
]


def flatten_shots(current: DataFrame) -> DataFrame:
    """One row per stroke of each current regular report, in the shot-row layout.

    Group fields, the group's player, stroke fields, three impact fields and
    the numeric entries of ``Measurement`` and ``NormalizedMeasurement``.
    Groups without strokes give no rows. ``imported_at`` is the landing time.
    """
    strokes = _explode_strokes(_explode_groups(regular_documents(current)))
    g, s = F.col("g"), F.col("s")
    return strokes.select(
        "report_id", "group_pos", "stroke_pos",
        variant_text(g, "$.Date").alias("group_date"),
        variant_text(g, "$.Club").alias("group_club"),
        variant_text(g, "$.Ball").alias("group_ball"),
        variant_text(g, "$.Target").alias("group_target"),
        variant_text(g, "$.Player.Name").alias("player_name"),
        variant_field_number(g, "$.Player.Hcp").alias("player_hcp"),
        variant_text(g, "$.Player.Gender").alias("player_gender"),
        variant_text(s, "$.Id").alias("stroke_id"),
        variant_text(s, "$.Time").alias("stroke_time"),
        variant_text(s, "$.Club").alias("stroke_club"),
        variant_text(s, "$.Ball").alias("stroke_ball"),
        variant_field_number(s, "$.ImpactLocation.ImpactOffset").alias("impact_offset"),
        variant_field_number(s, "$.ImpactLocation.ImpactHeight").alias("impact_height"),
        variant_field_number(s, "$.ImpactLocation.DynamicLie").alias("dynamic_lie"),
        numeric_bag(s, "$.Measurement").alias("measurement"),
        numeric_bag(s, "$.NormalizedMeasurement").alias("normalized"),
        F.col("landed_at").alias("imported_at"),
    )


def _array_stats(vals: Column, name: str, prefix_avg="avg_", prefix_min="min_", prefix_max="max_") -> list[Column]:
    n = F.size(vals)
    total = F.aggregate(vals, F.lit(0.0), lambda acc, x: acc + x)
    return [
        F.when(n > 0, total / n).alias(f"{prefix_avg}{name}"),
        F.array_min(vals).alias(f"{prefix_min}{name}"),
        F.array_max(vals).alias(f"{prefix_max}{name}"),
    ]


def _numbers(strokes: Column, path: str) -> Column:
    return F.array_compact(F.transform(strokes, lambda s: variant_field_number(s, path)))


def _with_values(groups: DataFrame, paths: dict[str, str]) -> DataFrame:
    """Add, under each name of ``paths``, the numbers that the group's strokes hold there.

    As columns of their own they are read once, however many statistics use them; so is the list ``_strokes`` itself.
    """
    groups = groups.withColumn("_strokes", F.coalesce(_strokes(F.col("g")), F.array().cast("array<variant>")))
    return groups.withColumns({name: _numbers(F.col("_strokes"), path) for name, path in paths.items()})


def flatten_groups(current: DataFrame) -> DataFrame:
    """One row per stroke group of each current regular report, empty groups included.

    Carries the group's player and ``num_strokes``, plus per-group mean,
    minimum and maximum of seven club and ball metrics computed from the
    group's own strokes (before any deduplication).
    """
    groups = _with_values(_explode_groups(regular_documents(current)), {f"_{m}": f"$.Measurement.{m}" for m in GROUP_METRICS})
    g = F.col("g")
    stats = []
    for m in GROUP_METRICS:
        stats += _array_stats(F.col(f"_{m}"), m)
    return groups.select(
        "report_id", "group_pos",
        variant_text(g, "$.Date").alias("date"),
        variant_text(g, "$.Club").alias("club"),
        variant_text(g, "$.Ball").alias("ball"),
        variant_text(g, "$.Target").alias("target"),
        F.size("_strokes").cast("bigint").alias("num_strokes"),
        variant_text(g, "$.Player.Name").alias("player_name"),
        variant_field_number(g, "$.Player.Hcp").alias("player_hcp"),
        variant_text(g, "$.Player.Gender").alias("player_gender"),
        variant_text(g, "$.Player.Id").alias("player_id"),
        *stats,
    )


def _combine_groups(current: DataFrame) -> DataFrame:
    docs = combine_documents(current)
    return _explode_groups(docs, *_header_columns(F.col("doc")))


def _combine_player(g: Column) -> list[Column]:
    return [
        F.coalesce(_nonempty(variant_text(g, "$.Player.Name")), F.col("report_player_name")).alias("player_name"),
        F.coalesce(_nonzero(variant_field_number(g, "$.Player.Hcp")), F.col("report_player_hcp")).alias("player_hcp"),
        F.coalesce(_nonempty(variant_text(g, "$.Player.Gender")), F.col("report_player_gender")).alias("player_gender"),
        F.coalesce(_nonempty(variant_text(g, "$.Player.Id")), F.col("report_player_id")).alias("player_id"),
    ]


def flatten_combine_shots(current: DataFrame) -> DataFrame:
    """One row per stroke of each current skills-test report.

    Carries the header's score, handicap and name, the group's target and
    name, the player (group first, then report), the stroke's result score
    and distance to pin, and the measurement's own ``Score`` and
    ``LengthToTarget``, besides the numeric metric maps.
    """
    strokes = _explode_strokes(_combine_groups(current))
    g, s = F.col("g"), F.col("s")
    measurement = numeric_bag(s, "$.Measurement")
    return strokes.select(
        "report_id", "group_pos", "stroke_pos",
        variant_text(s, "$.Id").alias("stroke_id"),
        variant_text(s, "$.Time").alias("stroke_time"),
        variant_text(s, "$.Club").alias("stroke_club"),
        variant_text(s, "$.Ball").alias("stroke_ball"),
        variant_text(g, "$.Date").alias("group_date"),
        variant_text(g, "$.Target").alias("target"),
        variant_text(g, "$.Name").alias("group_name"),
        *_combine_player(g),
        "combine_score", "combine_hcp", "combine_name",
        variant_field_number(s, "$.Result.Score").alias("score"),
        variant_field_number(s, "$.Result.DistanceToPin").alias("distance_to_pin"),
        measurement.getItem("Score").alias("measurement_score"),
        measurement.getItem("LengthToTarget").alias("length_to_target"),
        variant_field_number(s, "$.ImpactLocation.X").alias("impact_x"),
        variant_field_number(s, "$.ImpactLocation.Y").alias("impact_y"),
        measurement.alias("measurement"),
        numeric_bag(s, "$.Normalized").alias("normalized"),
        numeric_bag(s, "$.Result").alias("result"),
        F.col("landed_at").alias("imported_at"),
    )


def flatten_combine_groups(current: DataFrame) -> DataFrame:
    """One row per group of each current skills-test report, empty groups included.

    ``date`` is the group's date, else the report time up to 'T'. Carries
    target, target name, player, header fields, and per-group statistics:
    mean/min/max of nine metrics, mean/total/max result score (total NULL
    when no score) and mean/min/max distance to pin.
    """
    paths = {f"_{m}": f"$.Measurement.{m}" for m in COMBINE_GROUP_METRICS}
    groups = _with_values(_combine_groups(current), paths | {"_scores": "$.Result.Score", "_to_pin": "$.Result.DistanceToPin"})
    g = F.col("g")
    stats = []
    for m in COMBINE_GROUP_METRICS:
        stats += _array_stats(F.col(f"_{m}"), m)
    scores = F.col("_scores")
    n_scores = F.size(scores)
    score_sum = F.aggregate(scores, F.lit(0.0), lambda acc, x: acc + x)
    stats += [
        F.when(n_scores > 0, score_sum / n_scores).alias("avg_score"),
        F.when(n_scores > 0, score_sum).alias("total_score"),
        F.array_max(scores).alias("max_score"),
    ]
    stats += _array_stats(F.col("_to_pin"), "distance_to_pin")
    return groups.select(
        "report_id", "group_pos",
        F.coalesce(_nonempty(variant_text(g, "$.Date")), F.col("combine_date")).alias("date"),
        variant_text(g, "$.Target").alias("target"),
        variant_text(g, "$.Name").alias("target_name"),
        F.size("_strokes").cast("bigint").alias("num_strokes"),
        *_combine_player(g),
        "combine_score", "combine_hcp", "combine_name",
        *stats,
    )
