"""Deduplication of overlapping reports: keep-best per key, audits and merge counts.

Strokes re-appear when a report is re-imported or when a later report of
the same player repeats them. Each table keeps one row per key by an
explicit, total order, so the result never depends on file or partition
order. Rows whose key is NULL are never merged with each other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F
from pyspark.sql.types import MapType

from shotlake.functions.metrics import metric, parse_date
from shotlake.operators.ranking import rank_within_groups, repeated_keys

SHOT_TIEBREAK = ["report_id", "group_pos", "stroke_pos"]


# Columns that settle the remaining ties between copies at the same report
# position (a repeat imported again, possibly with revised values), so the
# kept copy never depends on file or partition order.
COPY_TIEBREAK = ["stroke_time", "stroke_club", "group_club", "group_ball", "stroke_ball", "player_name",
                 "player_hcp", "player_gender", "impact_offset", "impact_height", "dynamic_lie"]
# Hashes that settle the last ties: of a copy's measurements, then of whatever else it holds.
_METRICS, _REST = "_metrics", "_rest"


def _with_hashes(rows: DataFrame, whole: bool = True, within: list[str] | None = None) -> DataFrame:
    """Add the hashes; without ``whole`` only that of the measurements, so other columns need not be read.

    Columns ``within`` which rows are merged stay out, so equal copies rank alike everywhere.
    """
    value = {f.name: F.sort_array(F.map_entries(f.name)) if isinstance(f.dataType, MapType) else F.col(f.name)
             for f in rows.schema.fields}
    settled = {*SHOT_TIEBREAK, *COPY_TIEBREAK, "imported_at", "stroke_id", "measurement", *(within or [])}
    if "measurement" in value:
        rows = rows.withColumn(_METRICS, F.xxhash64(value["measurement"]))
    rest = [c for name, c in value.items() if name not in settled]
    return rows.withColumn(_REST, F.xxhash64(*rest)) if whole and rest else rows


def shot_order(date_col: str = "group_date", columns: list[str] | None = None) -> list[Column]:
    """Latest session date first (NULL or unparseable last), then report and positions.

    With ``columns`` (the table's columns) the latest import of a repeated
    row wins, then the scalar columns decide.
    """
    order = [parse_date(date_col).desc_nulls_last()] + [F.col(c).asc_nulls_last() for c in SHOT_TIEBREAK]
    if columns is not None:
        if "imported_at" in columns:
            order.append(F.col("imported_at").desc_nulls_last())
        order += [F.col(c).asc_nulls_last() for c in [*COPY_TIEBREAK, _METRICS, _REST] if c in columns]
    return order


_NULL_KEY = "_null_key_row"


def _spread_null_keys(rows: DataFrame, key: str) -> DataFrame:
    # Rows with a NULL key are all kept: each gets a unique id as its own
    # window partition, which also spreads them over tasks. Whatever ids a
    # re-run assigns, every such row stays first in its own partition.
    return rows.withColumn(_NULL_KEY, F.when(F.col(key).isNull(), F.monotonically_increasing_id()))


def keep_latest(rows: DataFrame, key: str = "stroke_id", order: list[Column] | None = None,
                null_keys: str = "keep", within: list[str] | None = None) -> DataFrame:
    """One whole row per non-NULL ``key``: the first under ``order``.

    One shuffle on the key. The filter is a plain ``row_number = 1``, so
    Spark keeps only each key's best row within every input task before
    the shuffle: a key repeated across a third of the table still sends
    one row per task. Rows with a NULL key are all kept
    (``null_keys="keep"``) or collapse into one (``"collapse"``).
    With ``within`` (columns without NULL) each of their values is merged on its own.
    Idempotent, and independent of input order and partitioning when
    ``order`` is total.
    """
    order = order or shot_order(columns=rows.columns)
    within = within or []
    if null_keys == "collapse":
        w = Window.partitionBy(key, *within).orderBy(*order)
        return rows.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")
    w = Window.partitionBy(F.col(key), F.col(_NULL_KEY), *within).orderBy(*order)
    ranked = _spread_null_keys(rows, key).withColumn("_rn", F.row_number().over(w))
    return ranked.filter(F.col("_rn") == 1).drop("_rn", _NULL_KEY)


def merge_shots(rows: DataFrame, null_keys: str = "keep", within: list[str] | None = None,
                metrics: list[str] | None = None) -> DataFrame:
    """The merged regular shot table: one row per stroke id, latest session winning.

    ``metrics`` names all that the caller reads from ``measurement``; the
    merge then carries these numbers as a struct instead of whole metric maps, and drops ``normalized``. Which
    copy stays does not depend on it, but for columns that only differ in ways such callers don't see.
    """
    rows = _with_hashes(rows, whole=metrics is None, within=within)
    if metrics is not None:
        numbers = [metric("measurement", k).alias(k) for k in dict.fromkeys(metrics)]
        rows = rows.withColumn("measurement", F.struct(*numbers) if numbers else F.lit(None)).drop("normalized")
    return keep_latest(rows, "stroke_id", shot_order("group_date", rows.columns), null_keys, within).drop(_METRICS, _REST)


def merge_shots_by_batch(rows: DataFrame, start: str, end: str, into: str = "batch") -> DataFrame:
    """The merged regular shots of every batch, named in column ``into``.

    Each row takes part in the merges of the batches from ``start`` to ``end`` (columns without NULL, which
    are dropped). Rows are compared once and not once per batch: a copy is kept in those of its batches
    in which no better one takes part.
    """
    rows = _with_hashes(rows, within=[start, end])
    order = shot_order("group_date", rows.columns)
    # Of copies with the same batches only the best is ever kept, so few rows of a very frequent key are left.
    best = _spread_null_keys(keep_latest(rows, "stroke_id", order, within=[start, end]), "stroke_id")
    better = Window.partitionBy("stroke_id", _NULL_KEY).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    best = best.withColumn("_taken", F.collect_set(F.struct(F.col(start).alias("a"), F.col(end).alias("b"))).over(better))
    free = F.filter(F.sequence(start, end), lambda at: ~F.exists("_taken", lambda t: at.between(t["a"], t["b"])))
    return best.withColumn(into, F.explode(free)).drop(start, end, "_taken", _NULL_KEY, _METRICS, _REST)


def rank_copies(rows: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """Rows whose key repeats, with ``copies``, 1-based ``rank`` and ``action``.

    NULL is an ordinary key value here; filter NULL keys out first where
    they do not count as one key. Ranking is distributed, so a key whose
    copies fill a third of the table is still split over many tasks.
    """
    ranked = rank_within_groups(repeated_keys(rows, keys), keys, order)
    return ranked.withColumn("action", F.when(F.col("rank") == 1, F.lit("KEEPING")).otherwise(F.lit("REMOVING")))


def audit_duplicate_shots(rows: DataFrame) -> DataFrame:
    """Every copy of each repeated stroke id, ranked as the merge ranks it."""
    rows = _with_hashes(rows.filter(F.col("stroke_id").isNotNull()))
    ranked = rank_copies(rows, ["stroke_id"], shot_order("group_date", rows.columns))
    return ranked.select("stroke_id", "rank", "copies", "action", "report_id", "group_date", "player_name",
                         *[c for c in ("group_pos", "stroke_pos") if c in rows.columns])


def group_order() -> list[Column]:
    """Most strokes first, then report id and group position."""
    return [F.col("num_strokes").desc_nulls_last(), F.col("report_id").asc_nulls_last(),
            F.col("group_pos").asc_nulls_last()]


def keep_largest_groups(groups: DataFrame, keys: list[str]) -> DataFrame:
    """One group per key (NULL an ordinary key value): the one with most strokes.

    The top-1 window lets Spark keep only each key's best row per input
    partition before the shuffle, so a key shared by many groups stays cheap.
    """
    w = Window.partitionBy(*keys).orderBy(*group_order())
    return groups.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def audit_duplicate_groups(groups: DataFrame, keys: list[str]) -> DataFrame:
    """Every group whose key repeats, with copies, rank and KEEPING or REMOVING."""
    return rank_copies(groups, keys, group_order())


def merge_counts(rows: DataFrame, key: str = "stroke_id") -> DataFrame:
    """One row describing a merge: reports, rows before and after, rows removed, duplicated keys.

    A single aggregation per key (partially combined before the shuffle)
    gives every count; the distinct report count is a scalar subquery.
    """
    per_key = rows.groupBy(key).agg(F.count(F.lit(1)).alias("c"))
    reports = rows.select(F.count_distinct("report_id")).scalar()
    totals = per_key.agg(
        F.sum("c").alias("rows_before"),
        F.sum(F.when(F.col(key).isNull(), F.col("c"))).alias("null_rows"),
        F.count(key).alias("distinct_keys"),
        F.count_if(F.col(key).isNotNull() & (F.col("c") > 1)).alias("duplicated_keys"),
    )
    after = F.col("distinct_keys") + F.coalesce(F.col("null_rows"), F.lit(0))
    return totals.select(
        reports.cast("bigint").alias("reports"),
        F.coalesce(F.col("rows_before"), F.lit(0)).cast("bigint").alias("rows_before"),
        after.cast("bigint").alias("rows_after"),
        (F.coalesce(F.col("rows_before"), F.lit(0)) - after).cast("bigint").alias("rows_removed"),
        F.col("duplicated_keys").cast("bigint").alias("duplicated_keys"),
    )


def merge_counts_by_report(rows: DataFrame, merged: DataFrame, keys: list[str], null_is_key: bool = False) -> DataFrame:
    """What a merge of ``rows`` into ``merged`` did to each report: rows read, kept and removed, and duplicated keys.

    One row per report that had rows, and one with a NULL ``report_id`` for
    all of them together (zeros if there were none). ``duplicated_keys``
    counts the distinct keys of the covered rows that occur more than once in ``rows``;
    a report's copies of a key that another report holds count too. A NULL key counts only with ``null_is_key``.
    """
    n = F.count(F.lit(1))
    keyed = rows if null_is_key else rows.filter(F.col(keys[0]).isNotNull())
    repeated = repeated_keys(keyed, keys).select("report_id", *keys).distinct()
    per = (rows.groupBy("report_id").agg(n.alias("rows_read"))
           .join(merged.groupBy("report_id").agg(n.alias("rows_kept")), "report_id", "left")
           .join(repeated.groupBy("report_id").agg(n.alias("duplicated_keys")), "report_id", "left")
           .fillna(0, ["rows_kept", "duplicated_keys"]))
    in_all = repeated.select(*keys).distinct().select(n).scalar()
    total = per.agg(n.alias("reports"), *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("rows_read", "rows_kept")]).select(
        F.lit(None).cast("string").alias("report_id"), "reports", "rows_read", "rows_kept", in_all.alias("duplicated_keys"))
    both = per.withColumn("reports", F.lit(1)).unionByName(total)
    return both.select("report_id", *[F.col(c).cast("bigint").alias(c) for c in ("reports", "rows_read", "rows_kept")],
                       (F.col("rows_read") - F.col("rows_kept")).cast("bigint").alias("rows_removed"),
                       F.col("duplicated_keys").cast("bigint").alias("duplicated_keys"))
