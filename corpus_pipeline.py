"""From raw documents to packed training sequences, in five stages.

Every stage takes the documents that the one before it kept, written as
Parquet, and all but the last return the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from shotlake.llm import decontamination, language_id, line_dedup, near_dedup, packing
from shotlake.llm.jobs import vocabulary
from shotlake.operators.joins import bounded_broadcast
from shotlake.session import run_folder

#: Percentage of common 5-word shingles from which documents count as near duplicates here.
NEAR_PERCENT = 80
#: Documents handed to Python at once while the stages run; whole texts make the usual batches of 10,000 rows large.
BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"
BATCH_ROWS = 1000


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a recognisable language; documents without ``lang`` get the predicted one.

    Where no document teaches a language, all texts with a letter stay, without ``lang``.
    """
    model = language_id.learn_languages(docs)
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    found = language_id.identify_language(docs, model, into="_found")
    found = found.filter(F.col("_found.lang") != language_id.UNKNOWN)
    return found.withColumn("lang", F.coalesce("lang", "_found.lang")).select(*docs.columns)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove lines that match an earlier one, and documents of which no word is left."""
    out = line_dedup.remove_repeated_lines(docs, removed="_removed")
    changed = F.size("_removed") > 0
    out = out.filter(~changed | F.col("text").rlike(r"\S"))
    return out.withColumn("n_chars", F.when(changed, F.length("text").cast("bigint")).otherwise(F.col("n_chars"))).select(*docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of every group of near duplicates."""
    groups = near_dedup.near_duplicates(docs, NEAR_PERCENT)
    return docs.join(bounded_broadcast(groups.filter("not kept").select("doc_id").distinct()), "doc_id", "left_anti").select(*docs.columns)


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    hits = decontamination.benchmark_hits(docs, spark.read.parquet(f"{folder}/benchmark.parquet"), into="_hits")
    return hits.filter(F.size("_hits.items") == 0).select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Places of all remaining tokens in training sequences."""
    return packing.pack_documents(docs, vocabulary("byte_bpe_50k.json"))


STAGES = [
    ("language", known_language),
    ("lines", without_repeated_lines),
    ("near_duplicates", without_near_duplicates),
    ("benchmark", without_benchmark_passages),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents; what each keeps is written to the session's shared folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    work = run_folder(spark, "corpus")
    before = spark.conf.get(BATCH_SETTING)
    spark.conf.set(BATCH_SETTING, BATCH_ROWS)
    try:
        for name, stage in STAGES:
            stage(spark, docs, folder).write.parquet(f"{work}/{name}")
            docs = spark.read.parquet(f"{work}/{name}")
    finally:
        spark.conf.set(BATCH_SETTING, before)
    return docs
