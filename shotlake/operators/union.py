"""Stacking tables whose columns evolve over time."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import StringType


def union_evolving(frames: list[DataFrame]) -> DataFrame:
    """UNION ALL by column name; a column one side lacks is NULL there.

    Columns keep first-seen order. When the same column is text on one side
    and a number on the other, both sides are cast to text first, so a
    schema change never fails the union.
    """
    types: dict[str, object] = {}
    for df in frames:
        for f in df.schema.fields:
            prev = types.get(f.name)
            if prev is None:
                types[f.name] = f.dataType
            elif prev != f.dataType and (isinstance(prev, StringType) or isinstance(f.dataType, StringType)):
                types[f.name] = StringType()
    aligned = []
    for df in frames:
        cols = []
        for f in df.schema.fields:
            want = types[f.name]
            cols.append(F.col(f.name).cast(want).alias(f.name) if isinstance(want, StringType)
                        and not isinstance(f.dataType, StringType) else F.col(f.name))
        aligned.append(df.select(*cols))
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), aligned)
