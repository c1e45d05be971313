"""Histogram and kernel density of a metric, computed as distributed aggregations.

Only a handful of scalars (count, extremes, quartiles, deviation) travel to
the driver to fix the bin edges or the density grid; binning and kernel
sums run in the executors and are combined per task before any shuffle.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, functions as F

from shotlake.operators.quantiles import exact_quantiles
from shotlake.session import work_root

DENSITY_POINTS = 200


def _summary(values: DataFrame, value: str) -> tuple[DataFrame, dict]:
    """The column's values as ``v``, and their count, extremes, mean, sample deviation and quartiles.

    The values are written to the checkpoint folder, so the plan behind them
    (often a deduplication) runs once for the summary and the result.
    """
    work_root(values.sparkSession)
    v = values.select(F.col(value).cast("double").alias("v")).filter(F.col("v").isNotNull() & ~F.isnan("v")).checkpoint()
    basic = v.agg(F.count(F.lit(1)).alias("n"), F.min("v").alias("lo"), F.max("v").alias("hi"),
                  F.avg("v").alias("mean"), F.stddev_samp("v").alias("sd"))
    row = basic.first().asDict()
    qrow = exact_quantiles(v, [], "v", [0.25, 0.75]).first() if row["n"] else None
    row["q1"] = qrow["q0"] if qrow else None
    row["q3"] = qrow["q1"] if qrow else None
    return v, row


def bin_layout(n: int, lo: float, hi: float, q1: float, q3: float) -> tuple[float, float, int]:
    """Bin edges ``(first, last, k)``: width is the smaller of Freedman-Diaconis and Sturges.

    Freedman-Diaconis is ``2 IQR n^(-1/3)``, Sturges ``range / (log2 n + 1)``;
    with a zero IQR Sturges alone is used. Constant data gives one bin of
    width one centred on the value.
    """
    if lo == hi:
        return lo - 0.5, hi + 0.5, 1
    sturges = (hi - lo) / (math.log2(n) + 1.0)
    fd = 2.0 * (q3 - q1) * n ** (-1.0 / 3.0)
    width = min(fd, sturges) if fd else sturges
    k = int(math.ceil((hi - lo) / width)) if width else 1
    return lo, hi, max(k, 1)


def histogram(values: DataFrame, value: str) -> DataFrame:
    """Equal-width histogram with automatic bins: ``bin, low, high, count, mean``.

    Bins are 0-based; the last bin includes the maximum; empty bins are
    listed with count 0; ``mean`` is the mean of all values.
    """
    spark: SparkSession = values.sparkSession
    values, s = _summary(values, value)
    schema = "bin bigint, low double, high double, count bigint, mean double"
    if not s["n"]:
        return spark.createDataFrame([], schema)
    first, last, k = bin_layout(s["n"], s["lo"], s["hi"], s["q1"], s["q3"])
    step = (last - first) / k
    norm = k / (last - first)

    def edge(i):
        return F.when(i == F.lit(k), F.lit(last)).otherwise(F.lit(first) + i.cast("double") * F.lit(step))

    v = F.col("v")
    raw = F.least(F.greatest(F.floor((v - F.lit(first)) * F.lit(norm)), F.lit(0)), F.lit(k - 1)).cast("bigint")
    # Correct floating rounding against the edges themselves, as edge-based binning would.
    fixed = (F.when(v < edge(raw), raw - 1)
             .when((v >= edge(raw + 1)) & (raw != F.lit(k - 1)), raw + 1)
             .otherwise(raw))
    counts = (values.select(fixed.alias("bin"))
              .groupBy("bin").agg(F.count(F.lit(1)).alias("count")))
    bins = spark.range(k).select(F.col("id").alias("bin"))
    out = bins.join(counts, "bin", "left")
    return out.select("bin", edge(F.col("bin")).alias("low"), edge(F.col("bin") + 1).alias("high"),
                      F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
                      F.lit(s["mean"]).cast("double").alias("mean"))


def kernel_density(values: DataFrame, value: str, points: int = DENSITY_POINTS) -> DataFrame:
    """Gaussian kernel density on an even grid from min to max, scaled to histogram counts.

    Bandwidth is Scott's rule ``sd * n^(-1/5)``; the curve is multiplied by
    the histogram's bin width so it overlays the counts. Every task sums its
    values' kernels at all grid points, so one row per task is shuffled. No rows when there are fewer than two
    values or no spread.
    """
    spark: SparkSession = values.sparkSession
    schema = "point bigint, x double, density double"
    values, s = _summary(values, value)
    n = s["n"]
    if not n or n < 2 or not s["sd"]:
        return spark.createDataFrame([], schema)
    first, last, k = bin_layout(n, s["lo"], s["hi"], s["q1"], s["q3"])
    width = (last - first) / k
    h = s["sd"] * n ** (-0.2)
    lo, hi = s["lo"], s["hi"]
    step = (hi - lo) / (points - 1)
    grid = [hi if i == points - 1 else lo + i * step for i in range(points)]
    kernels = F.transform(F.array(*map(F.lit, grid)), lambda x: F.exp(-F.pow((x - F.col("v")) / F.lit(h), 2) / 2.0))
    sums = values.select(kernels.alias("k")).agg(F.array(*[F.sum(F.col("k")[i]) for i in range(points)]).alias("s"))
    scale = width / (h * math.sqrt(2 * math.pi))
    return sums.select(F.posexplode(F.arrays_zip(F.array(*map(F.lit, grid)).alias("x"), "s")).alias("point", "p")).select(
        F.col("point").cast("bigint").alias("point"), F.col("p.x").alias("x"), (F.col("p.s") * scale).alias("density"))
