"""Exact and approximate order statistics per group, without gathering a group in one task.

Exact quantiles are found by distributed selection. Each round buckets the
values that can still hold a wanted rank into equal-width buckets between
the current bounds, counts buckets with an ordinary partial aggregation,
and keeps only the bucket that holds the rank. A round shrinks the search
range about ``buckets``-fold; as soon as a wanted rank sits among at most
``exact_limit`` values (or all candidates are equal) those few values are
ranked directly. No task ever holds more than ``exact_limit`` values of a
group, however large or skewed the group is.

Bucket numbers are a monotone function of the value (subtraction, division
and multiplication by positive constants are monotone in IEEE arithmetic),
so the values of one bucket are exactly those between its minimum and
maximum, and the count below a bucket is exact.
"""

from __future__ import annotations

import sys

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window, functions as F

from shotlake.operators.joins import bounded_broadcast
from shotlake.session import work_root

_GROUP = "_grp"
LARGEST = sys.float_info.max


def _keyed(values: DataFrame, keys: list[str], value: str) -> tuple[DataFrame, list[str]]:
    df = values.select(*[F.col(k) for k in keys], F.col(value).cast("double").alias("_v")).filter(
        F.col("_v").isNotNull() & ~F.isnan("_v"))
    if not keys:
        df = df.withColumn(_GROUP, F.lit(0))
        keys = [_GROUP]
    return df, keys


def _checkpoint(df: DataFrame) -> DataFrame:
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)


def _null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], broadcast_right: bool = False) -> DataFrame:
    """Inner join on ``keys`` where NULL matches NULL, keeping the left key columns.

    The right side's keys are renamed first, so joining two frames derived
    from the same source never resolves to one ambiguous column. With
    ``broadcast_right`` a per-group right side is broadcast when its bounded
    count allows: the values of a hot group then meet it where they are read,
    instead of all crossing a shuffle into the one task that owns the group.
    """
    renamed = right.select(*[F.col(k).alias(f"_rk_{k}") for k in keys],
                           *[F.col(c) for c in right.columns if c not in keys])
    if broadcast_right:
        renamed = bounded_broadcast(renamed)
    cond = [F.col(k).eqNullSafe(F.col(f"_rk_{k}")) for k in keys]
    joined = left.join(renamed, cond, "inner")
    return joined.drop(*[f"_rk_{k}" for k in keys])


def select_ranks(values: DataFrame, keys: list[str], targets: DataFrame, buckets: int = 1024,
                 exact_limit: int = 200_000) -> DataFrame:
    """The value at 0-based rank ``rank`` of each group listed in ``targets``.

    ``values`` has ``keys`` and a double ``_v`` (no NULLs); ``targets`` has
    ``keys``, ``rank``, ``n``, ``lo``, ``hi`` (the group's minimum and
    maximum). Returns ``keys, rank, value``.
    """
    state = targets.select(*keys, "rank", F.col("lo"), F.col("hi"),
                           F.lit(0).cast("bigint").alias("below"), F.col("n").alias("cnt"))
    done_parts = []
    while True:
        settled = state.filter((F.col("lo") == F.col("hi")))
        done_parts.append(settled.select(*keys, "rank", F.col("lo").alias("value")))
        open_ = state.filter(F.col("lo") != F.col("hi"))
        large = open_.filter(F.col("cnt") > exact_limit)
        small = open_.filter(F.col("cnt") <= exact_limit)
        done_parts.append(_rank_directly(values, keys, small))
        if large.isEmpty():
            break
        state = _checkpoint(_refine(values, keys, large, buckets))
    result = done_parts[0]
    for part in done_parts[1:]:
        result = result.unionByName(part)
    return result


def _refine(values: DataFrame, keys: list[str], state: DataFrame, buckets: int) -> DataFrame:
    cand = _null_safe_join(values, state, keys, broadcast_right=True).filter(
        (F.col("_v") >= F.col("lo")) & (F.col("_v") <= F.col("hi")))
    # Infinite values have buckets of their own at both ends. Bounds too far apart for a double are halved.
    lo, hi = F.greatest("lo", F.lit(-LARGEST)), F.least("hi", F.lit(LARGEST))
    scale = F.when(hi / 2 - lo / 2 > LARGEST / 2, 0.5).otherwise(1.0)
    part = (F.col("_v") * scale - lo * scale) / (hi * scale - lo * scale)
    bucket = (F.when(F.col("_v") < -LARGEST, -1).when(F.col("_v") > LARGEST, buckets)
              .otherwise(F.least(F.floor(part * F.lit(float(buckets))), F.lit(buckets - 1))).cast("int"))
    counted = (cand.withColumn("_b", bucket)
               .groupBy(*keys, "rank", "below", "_b")
               .agg(F.count(F.lit(1)).alias("c"), F.min("_v").alias("bmin"), F.max("_v").alias("bmax")))
    w = Window.partitionBy(*keys, "rank").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    cum = counted.withColumn("before", F.col("below") + F.coalesce(F.sum("c").over(w), F.lit(0)))
    hit = cum.filter((F.col("before") <= F.col("rank")) & (F.col("rank") < F.col("before") + F.col("c")))
    return hit.select(*keys, "rank", F.col("bmin").alias("lo"), F.col("bmax").alias("hi"),
                      F.col("before").cast("bigint").alias("below"), F.col("c").cast("bigint").alias("cnt"))


def _rank_directly(values: DataFrame, keys: list[str], state: DataFrame) -> DataFrame:
    # Several wanted ranks of a group usually share one interval; rank each
    # distinct interval once and read every wanted rank from it.
    intervals = state.select(*keys, "lo", "hi", "below").distinct()
    cand = _null_safe_join(values, intervals, keys, broadcast_right=True).filter(
        (F.col("_v") >= F.col("lo")) & (F.col("_v") <= F.col("hi")))
    w = Window.partitionBy(*keys, "lo", "hi").orderBy("_v")
    ranked = cand.withColumn("_rank", F.col("below") + F.row_number().over(w) - 1)
    wanted = state.select(*keys, "lo", "hi", "rank")
    jk = keys + ["lo", "hi"]
    picked = _null_safe_join(ranked, wanted, jk, broadcast_right=True).filter(F.col("_rank") == F.col("rank"))
    return picked.select(*keys, "rank", F.col("_v").alias("value"))


def _interpolate(pos: Column, vf: Column, vc: Column) -> Column:
    # Equal neighbours need no step, which between infinite ones would be undefined.
    return F.when(vf == vc, vf).otherwise(vf + (vc - vf) * (pos - F.floor(pos)))


def _window_quantiles(vals: DataFrame, keys: list[str], probs: list[float]) -> DataFrame:
    """Quantiles of groups known to hold at most the per-task limit: one sort per group.

    Ranks and group sizes come from windows over one hash exchange on the
    keys; the final aggregation reuses that partitioning, so no second
    shuffle is needed.
    """
    by_key = Window.partitionBy(*keys)
    ranked = (vals.withColumn("_rn", F.row_number().over(by_key.orderBy("_v")) - 1)
              .withColumn("_n", F.count(F.lit(1)).over(by_key)))
    aggs = [F.first("_n").alias("n")]
    for i, p in enumerate(probs):
        pos = F.lit(p) * (F.col("_n") - 1)
        aggs += [F.max(F.when(F.col("_rn") == F.floor(pos), F.col("_v"))).alias(f"_f{i}"),
                 F.max(F.when(F.col("_rn") == F.ceil(pos), F.col("_v"))).alias(f"_c{i}")]
    g = ranked.groupBy(*keys).agg(*aggs)
    return g.select(*keys, F.col("n").cast("bigint").alias("n"),
                    *[_interpolate(F.lit(p) * (F.col("n") - 1), F.col(f"_f{i}"), F.col(f"_c{i}")).alias(f"q{i}")
                      for i, p in enumerate(probs)])


def _selection_quantiles(vals: DataFrame, keys: list[str], stats: DataFrame, probs: list[float],
                         buckets: int, exact_limit: int) -> DataFrame:
    pos_cols = [(F.lit(p) * (F.col("n") - 1)).alias(f"_pos{i}") for i, p in enumerate(probs)]
    with_pos = stats.select("*", *pos_cols)
    ranks = F.array_distinct(F.flatten(F.array(*[
        F.array(F.floor(F.col(f"_pos{i}")).cast("bigint"), F.ceil(F.col(f"_pos{i}")).cast("bigint"))
        for i in range(len(probs))])))
    targets = with_pos.select(*keys, "n", "lo", "hi", F.explode(ranks).alias("rank"))
    picked = select_ranks(vals, keys, targets, buckets, exact_limit)
    as_map = picked.groupBy(*keys).agg(F.map_from_entries(F.collect_list(F.struct("rank", "value"))).alias("_m"))
    out = _null_safe_join(with_pos, as_map, keys)
    qcols = []
    for i in range(len(probs)):
        pos = F.col(f"_pos{i}")
        vf = F.try_element_at(F.col("_m"), F.floor(pos).cast("bigint"))
        vc = F.try_element_at(F.col("_m"), F.ceil(pos).cast("bigint"))
        qcols.append(_interpolate(pos, vf, vc).alias(f"q{i}"))
    return out.select(*keys, F.col("n").cast("bigint").alias("n"), *qcols)


def _split_by_size(vals: DataFrame, keys: list[str], exact_limit: int):
    """Group sizes, and whether any group exceeds the per-task limit (one aggregation pass)."""
    stats = vals.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.min("_v").alias("lo"), F.max("_v").alias("hi"))
    big = stats.filter(F.col("n") > exact_limit)
    return stats, big, not big.isEmpty()


def _keyed_semi(vals: DataFrame, groups: DataFrame, keys: list[str], how: str) -> DataFrame:
    # The listed groups are those over the per-task limit: at most (all values / limit) of them.
    g = bounded_broadcast(groups.select(*[F.col(k).alias(f"_gk_{k}") for k in keys]))
    cond = [F.col(k).eqNullSafe(F.col(f"_gk_{k}")) for k in keys]
    return vals.join(g, cond, how)


def exact_quantiles(values: DataFrame, keys: list[str], value: str, probs: list[float],
                    buckets: int = 1024, exact_limit: int = 200_000) -> DataFrame:
    """Per group: ``n`` and the linear-interpolation quantile ``q0, q1, ...`` for each prob.

    The quantile at p is ``v[f] + (v[c] - v[f]) * (pos - f)`` with
    ``pos = p * (n - 1)``, ``f = floor(pos)``, ``c = ceil(pos)`` over the
    sorted non-NULL, non-NaN values (the usual 'linear' definition).

    Groups of at most ``exact_limit`` values are ranked directly in one
    sort; larger groups go through distributed selection. The result, one
    row per group, is checkpointed so callers can reuse it freely.
    """
    vals, gkeys = _keyed(values, keys, value)
    vals = vals.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        stats, big, has_big = _split_by_size(vals, gkeys, exact_limit)
        if not has_big:
            result = _window_quantiles(vals, gkeys, probs)
        else:
            small = _window_quantiles(_keyed_semi(vals, big, gkeys, "left_anti"), gkeys, probs)
            large = _selection_quantiles(_keyed_semi(vals, big, gkeys, "left_semi"), gkeys,
                                         _keyed_semi(stats, big, gkeys, "left_semi"), probs, buckets, exact_limit)
            result = small.unionByName(large)
        result = _checkpoint(result)
    finally:
        vals.unpersist()
    return result.drop(_GROUP) if not keys else result


def approx_quantiles(values: DataFrame, keys: list[str], value: str, probs: list[float],
                     accuracy: int = 10_000) -> DataFrame:
    """Per group: exact ``n`` and approximate quantiles with rank error at most ``n / accuracy``.

    Uses mergeable quantile summaries, so each task keeps a fixed-size
    sketch per group whatever the group's size.
    """
    vals, gkeys = _keyed(values, keys, value)
    agg = vals.groupBy(*gkeys).agg(F.count(F.lit(1)).alias("n"),
                                   F.percentile_approx("_v", list(probs), accuracy).alias("_q"))
    result = agg.select(*gkeys, F.col("n").cast("bigint").alias("n"),
                        *[F.col("_q").getItem(i).alias(f"q{i}") for i in range(len(probs))])
    return result.drop(_GROUP) if not keys else result


def _window_box(vals: DataFrame, keys: list[str]) -> DataFrame:
    """Box statistics of groups within the per-task limit in a single shuffle.

    Ranks, group size and quartiles are window values over one hash
    exchange on the keys; fences, whiskers and outliers follow in the
    aggregation on the same partitioning.
    """
    by_key = Window.partitionBy(*keys)
    ranked = (vals.withColumn("_rn", F.row_number().over(by_key.orderBy("_v")) - 1)
              .withColumn("_n", F.count(F.lit(1)).over(by_key)))
    quart = {}
    for name, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
        pos = F.lit(p) * (F.col("_n") - 1)
        vf = F.max(F.when(F.col("_rn") == F.floor(pos), F.col("_v"))).over(by_key)
        vc = F.max(F.when(F.col("_rn") == F.ceil(pos), F.col("_v"))).over(by_key)
        quart[name] = _interpolate(pos, vf, vc)
    with_q = ranked.withColumns(quart)
    iqr = F.col("q3") - F.col("q1")
    with_f = with_q.withColumns({"lf": F.col("q1") - 1.5 * iqr, "uf": F.col("q3") + 1.5 * iqr})
    g = with_f.groupBy(*keys).agg(
        F.first("_n").alias("n"), F.first("q1").alias("q1"), F.first("median").alias("median"),
        F.first("q3").alias("q3"),
        F.min(F.when(F.col("_v") >= F.col("lf"), F.col("_v"))).alias("_wl"),
        F.max(F.when(F.col("_v") <= F.col("uf"), F.col("_v"))).alias("_wh"),
        F.count_if((F.col("_v") < F.col("lf")) | (F.col("_v") > F.col("uf"))).alias("n_outliers"))
    return g.select(*keys, F.col("n").cast("bigint").alias("n"), "q1", "median", "q3",
                    F.col("_wl").alias("whisker_low"), F.col("_wh").alias("whisker_high"),
                    F.col("n_outliers").cast("bigint").alias("n_outliers"))


def _fenced_box(vals: DataFrame, keys: list[str], q: DataFrame) -> DataFrame:
    """Whiskers and outliers from given quartiles: one more partial aggregation over the values.

    The quartiles (one row per group) are checkpointed first, so sizing the
    broadcast of the fences does not compute them twice.
    """
    iqr = F.col("q3") - F.col("q1")
    fences = _checkpoint(q).select(*keys, "n", "q1", "median", "q3", (F.col("q1") - 1.5 * iqr).alias("lf"),
                                   (F.col("q3") + 1.5 * iqr).alias("uf"))
    joined = _null_safe_join(vals, fences.select(*keys, "lf", "uf"), keys, broadcast_right=True)
    ext = joined.groupBy(*keys).agg(
        F.min(F.when(F.col("_v") >= F.col("lf"), F.col("_v"))).alias("_wl"),
        F.max(F.when(F.col("_v") <= F.col("uf"), F.col("_v"))).alias("_wh"),
        F.count_if((F.col("_v") < F.col("lf")) | (F.col("_v") > F.col("uf"))).alias("n_outliers"))
    out = _null_safe_join(fences, ext, keys)
    return out.select(*keys, "n", "q1", "median", "q3", F.col("_wl").alias("whisker_low"), F.col("_wh").alias("whisker_high"),
                      F.col("n_outliers").cast("bigint").alias("n_outliers"))


def box_stats(values: DataFrame, keys: list[str], value: str, approximate: bool = False,
              accuracy: int = 10_000, exact_limit: int = 200_000, buckets: int = 1024) -> DataFrame:
    """Box-plot statistics per group: ``n, q1, median, q3, whisker_low, whisker_high, n_outliers``.

    Quartiles interpolate linearly. Fences lie 1.5 IQR beyond the quartiles;
    each whisker is the most extreme value inside its fence (inclusive);
    values beyond the fences are outliers.

    Exact statistics of groups within ``exact_limit`` values take one
    shuffle; larger groups use distributed selection for the quartiles and
    one partial aggregation for the whiskers, so no task holds more than
    ``exact_limit`` values of a group. ``approximate=True`` uses quantile
    sketches (rank error at most ``n / accuracy``) for every group.
    """
    vals, gkeys = _keyed(values, keys, value)
    vals = vals.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if approximate:
            q = approx_quantiles(vals, gkeys, "_v", [0.25, 0.5, 0.75], accuracy)
            q = q.select(*gkeys, "n", F.col("q0").alias("q1"), F.col("q1").alias("median"), F.col("q2").alias("q3"))
            result = _checkpoint(_fenced_box(vals, gkeys, q))
            return result.drop(_GROUP) if not keys else result
        stats, big, has_big = _split_by_size(vals, gkeys, exact_limit)
        if not has_big:
            result = _window_box(vals, gkeys)
        else:
            small = _window_box(_keyed_semi(vals, big, gkeys, "left_anti"), gkeys)
            big_vals = _keyed_semi(vals, big, gkeys, "left_semi")
            q = _selection_quantiles(big_vals, gkeys, _keyed_semi(stats, big, gkeys, "left_semi"),
                                     [0.25, 0.5, 0.75], buckets, exact_limit)
            q = q.select(*gkeys, "n", F.col("q0").alias("q1"), F.col("q1").alias("median"), F.col("q2").alias("q3"))
            result = small.unionByName(_fenced_box(big_vals, gkeys, q))
        result = _checkpoint(result)
    finally:
        vals.unpersist()
    return result.drop(_GROUP) if not keys else result


def unpivot_metrics(df: DataFrame, keys: list[str], metrics: dict[str, Column]) -> DataFrame:
    """Long form ``keys..., metric, value`` of several metric expressions, NULL values dropped."""
    entries = F.array(*[F.struct(F.lit(name).alias("metric"), expr.cast("double").alias("value"))
                        for name, expr in metrics.items()])
    return (df.select(*keys, F.inline(entries))
            .filter(F.col("value").isNotNull() & ~F.isnan("value")))
