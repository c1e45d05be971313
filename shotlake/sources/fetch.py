"""Turning report ids into payloads: archived documents first, a fetch function for the rest."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, functions as F

FETCH_SCHEMA = "report_id string, payload string"


def fetch_reports(ids: DataFrame, archive: DataFrame,
                  fetch: Callable[[str], str | None] | None = None, partitions: int | None = None) -> DataFrame:
    """``report_id, payload, source`` for each distinct requested id.

    Ids present in the archive (``report_id, payload``) take the archived
    document (``source='archive'``). The others are spread over
    ``partitions`` tasks and passed, in Arrow batches, to ``fetch``, which
    returns the document text or None; a failing fetch gives a NULL payload
    (``source='missing'``) and never stops the job. Without ``fetch``
    nothing is requested from the network.
    """
    wanted = ids.select("report_id").filter(F.col("report_id").isNotNull()).distinct()
    found = wanted.join(archive.select("report_id", "payload"), "report_id", "left")
    archived = found.filter(F.col("payload").isNotNull()).withColumn("source", F.lit("archive"))
    missing = found.filter(F.col("payload").isNull()).select("report_id")
    if fetch is None:
        return archived.unionByName(missing.select("report_id", F.lit(None).cast("string").alias("payload"),
                                                   F.lit("missing").alias("source")))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for rid in batch["report_id"]:
                try:
                    out.append(fetch(rid))
                except Exception:
                    out.append(None)
            yield pd.DataFrame({"report_id": batch["report_id"], "payload": out})

    if partitions:
        missing = missing.repartition(partitions)
    fetched = missing.mapInPandas(run, FETCH_SCHEMA).withColumn(
        "source", F.when(F.col("payload").isNotNull(), F.lit("fetched")).otherwise(F.lit("missing")))
    return archived.unionByName(fetched)
