"""Corpus jobs over the tables of a folder: each reads whole tables and returns its full result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from shotlake.llm import (decontamination, language_id, line_dedup, near_dedup, packing, quality_rules, sharding,
                          span_dedup, token_counts, token_files, vector_search)
from shotlake.session import run_folder


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def vocabulary(name: str) -> str:
    """The path of a tokenizer's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share most of their 5-word shingles, and the one of each group to keep."""
    return near_dedup.near_duplicates(_documents(spark, folder))


def documents_without_repeated_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the passages that occur earlier in the corpus."""
    return span_dedup.remove_repeated_spans(_documents(spark, folder))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the lines that equal or resemble an earlier line of the corpus."""
    return line_dedup.remove_repeated_lines(_documents(spark, folder))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best inner products of every fiftieth vector with all others."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return vector_search.top_inner_products(vectors, F.col("vec_id") % 50 == 0)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document, a third of which taught the model nothing."""
    return language_id.held_out_languages(_documents(spark, folder))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's tokens lie in training sequences of 1024."""
    return packing.pack_documents(_documents(spark, folder), vocabulary("byte_bpe_50k.json"))


def token_file_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as binary token files and list what the files hold."""
    files = run_folder(spark, "token-files")
    token_files.write_token_files(_documents(spark, folder), files, vocabulary("word_bpe_49k.json"))
    return token_files.read_token_files(spark, files)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and which exceed a context of 4096."""
    return token_counts.count_tokens(_documents(spark, folder), vocabulary("piece_bpe_32k.model"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 24 shards of even bytes, copies together where they fit."""
    return sharding.shard_by_text(_documents(spark, folder))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats passages of the benchmark."""
    return decontamination.contamination(_documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics of every document, and whether a base rule and rules learned from labels keep it."""
    return quality_rules.judge_documents(_documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet"))
