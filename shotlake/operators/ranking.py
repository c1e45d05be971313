"""Row positions in a global order or within groups, without gathering a group in one task.

A range-partitioned sort spreads the rows evenly (sampled bounds split a
large group over several tasks); each row takes its position inside its
sorted partition; the numbered rows are checkpointed to the shared folder
so partition numbers and positions stay fixed if a task is re-run; and
small per-partition counts turn local positions into global ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from shotlake.operators.joins import spread_join
from shotlake.session import work_root

_LOCAL_BITS = 33


def _numbered_partitions(df: DataFrame, sort: list[Column], partitions: int | None) -> DataFrame:
    spark = df.sparkSession
    work_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    local = (df.repartitionByRange(n, *sort).sortWithinPartitions(*sort)
             .withColumn("_id", F.monotonically_increasing_id()))
    local = local.select("*", F.shiftright("_id", _LOCAL_BITS).alias("_part"),
                         F.col("_id").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)).alias("_local")).drop("_id")
    return local.checkpoint(eager=True)


def row_index(df: DataFrame, order: list[Column], name: str = "seq", partitions: int | None = None) -> DataFrame:
    """Add ``name``: the 0-based position of each row under ``order`` (make it total for a stable result)."""
    fixed = _numbered_partitions(df, order, partitions)
    counts = fixed.groupBy("_part").agg(F.count(F.lit(1)).alias("_c"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition: a table bounded by the partition count.
    offsets = counts.select("_part", F.coalesce(F.sum("_c").over(before), F.lit(0)).alias("_offset"))
    out = fixed.join(F.broadcast(offsets), "_part")
    return out.withColumn(name, (F.col("_offset") + F.col("_local")).cast("bigint")).drop(
        "_part", "_local", "_offset")


def rank_within_groups(df: DataFrame, keys: list[str], order: list[Column],
                       partitions: int | None = None) -> DataFrame:
    """Add ``copies`` (rows sharing the key) and ``rank`` (1-based under ``order``) per key.

    NULL is an ordinary key value. A key holding a large share of all rows
    is split over several sorted partitions; its rows are numbered there
    and offset by the counts of its earlier partitions.
    """
    sort = [F.col(k).asc_nulls_first() for k in keys] + order
    fixed = _numbered_partitions(df, sort, partitions)
    per = fixed.groupBy("_part", *keys).agg(F.count(F.lit(1)).alias("_c"), F.min("_local").alias("_first"))
    by_key = Window.partitionBy(*keys)
    before = by_key.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    per = per.select("_part", *[F.col(k).alias(f"_k_{k}") for k in keys], "_first",
                     F.coalesce(F.sum("_c").over(before), F.lit(0)).alias("_offset"),
                     F.sum("_c").over(by_key).alias("copies"))
    cond = [F.col("_part") == F.col("_p")] + [F.col(k).eqNullSafe(F.col(f"_k_{k}")) for k in keys]
    joined = fixed.join(per.withColumnRenamed("_part", "_p"), cond)
    rank = F.col("_offset") + F.col("_local") - F.col("_first") + F.lit(1)
    return (joined.withColumn("rank", rank.cast("bigint")).withColumn("copies", F.col("copies").cast("bigint"))
            .drop("_part", "_p", "_local", "_first", "_offset", *[f"_k_{k}" for k in keys]))


def repeated_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Rows whose key (NULL an ordinary value) occurs more than once.

    Key counts are combined inside each task before the shuffle, so a hot
    key costs one row per task there; the semi-join that keeps the rows deals those of a hot key to many tasks.
    """
    work_root(df.sparkSession)
    dup = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1).checkpoint(eager=True)
    return spread_join(df, dup, keys, "_n", "left_semi")
