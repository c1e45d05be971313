"""Reading the stored tables and publishing new versions of written ones."""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from pyspark.sql.types import MapType

from shotlake.operators.widen import widen_metrics

MARKER_SCHEMA = "version long, path string, published_at timestamp"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one Parquet table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def write_version(df: DataFrame, root: str, version: int, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as version ``version`` of the table at ``root`` and publish it.

    Each attempt writes a new folder and never replaces an existing one.
    Readers never see a half-written version: the version is announced in
    ``_versions`` only after its folder has committed, and a replayed
    version (say after a lost executor) simply publishes a newer attempt.
    """
    attempt = uuid.uuid4().hex[:12]
    path = f"{root}/v={version:012d}-{attempt}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    spark = df.sparkSession
    marker = spark.createDataFrame([(int(version), path, datetime.now(timezone.utc))], MARKER_SCHEMA)
    marker.coalesce(1).write.mode("errorifexists").json(f"{root}/_versions/{version:012d}-{attempt}")
    return path


def _markers(spark: SparkSession, root: str) -> DataFrame | None:
    try:
        return spark.read.schema(MARKER_SCHEMA).json(f"{root}/_versions/*")
    except AnalysisException:
        return None


def published_paths(spark: SparkSession, root: str) -> list[tuple[int, str]]:
    """``(version, path)`` of every published version, the newest attempt of each, oldest version first.

    One small row per published version reaches the driver.
    """
    markers = _markers(spark, root)
    if markers is None:
        return []
    w = Window.partitionBy("version").orderBy(F.col("published_at").desc(), F.col("path").desc())
    latest = markers.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1")
    return [(int(r["version"]), r["path"]) for r in latest.orderBy("version").select("version", "path").collect()]


def read_latest(spark: SparkSession, root: str) -> DataFrame | None:
    """Read the newest published version of the table at ``root``, or None."""
    paths = published_paths(spark, root)
    return spark.read.parquet(paths[-1][1]) if paths else None


def export_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV files with a header into the new folder ``path``.

    A map column becomes one column ``<name>_<key>`` per key. NULL becomes
    an empty cell and empty text a quoted one. Times are written in full and with their offset.
    """
    maps = {f.name: f"{f.name}_" for f in df.schema.fields if isinstance(f.dataType, MapType)}
    wide = widen_metrics(df, [c for c in df.columns if c not in maps], maps)
    # Keys may differ only in case, which Spark otherwise refuses to write.
    spark, setting = df.sparkSession, "spark.sql.caseSensitive"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        (wide.write.mode("errorifexists").option("header", True).option("escape", '"')
         .options(ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
         .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").csv(path))
    finally:
        spark.conf.set(setting, before)
