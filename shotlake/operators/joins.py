"""Joins against a side whose size is checked before it is broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

# One million key rows (an id and a number each) stay well under 100 MB per executor.
BROADCAST_ROWS = 1_000_000


def bounded_broadcast(small: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """``small`` marked for broadcast when it holds at most ``max_rows`` rows, else unchanged.

    The count stops after ``max_rows + 1`` rows. Beyond the bound the join
    stays a shuffle join on its keys, so nothing unbounded is ever copied to
    every executor.
    """
    fits = small.limit(max_rows + 1).count() <= max_rows
    return F.broadcast(small) if fits else small


# Rows of one key that a join leaves to one task.
CROWDED_ROWS = 100_000
_SALT = "_salt"


def spread_join(rows: DataFrame, keyed: DataFrame, keys: list[str], count: str, how: str = "inner",
                crowded: int = CROWDED_ROWS) -> DataFrame:
    """Join ``rows`` with ``keyed``, which has one row per key and the number of its rows in column ``count``.

    NULL is an ordinary key value. A key with more than ``crowded`` rows is
    split: its row of ``keyed`` is repeated once per that many rows, and its rows are dealt to the
    repeats, so they spread over tasks. The list of such keys, at most one
    per ``crowded`` rows of the table, is broadcast within the usual bound.
    Columns of ``keyed`` other than the keys are added (not for a semi-join).
    """
    salts = F.expr(f"`{count}` div {crowded} + 1")
    names = [f"_key_{k}" for k in keys]
    renamed = keyed.select(*[F.col(k).alias(n) for k, n in zip(keys, names)], *[c for c in keyed.columns if c not in keys],
                           salts.alias("_salts"))
    same = [F.col(k).eqNullSafe(F.col(n)) for k, n in zip(keys, names)]
    many = bounded_broadcast(renamed.filter("_salts > 1").select(*names, "_salts"))
    dealt = rows.join(many, same, "left").drop(*names).withColumn(
        _SALT, F.when(F.col("_salts") > 1, F.monotonically_increasing_id() % F.col("_salts")).otherwise(F.lit(0))).drop("_salts")
    repeated = renamed.withColumn("_copy", F.explode(F.sequence(F.lit(0), F.col("_salts") - 1))).drop("_salts")
    return dealt.join(repeated, [*same, F.col(_SALT) == F.col("_copy")], how).drop(*names, _SALT, "_copy")
