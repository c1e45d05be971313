"""Text statistics against plain counts, and learned rules on labels they did not see. Built texts are made up."""

import os
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from shotlake.llm.quality_rules import COUNTS, MEASURES, cover, is_poor, judge_documents, learn_rules, text_statistics

SPACE = "[\x20\x09-\x0D]+"


def plain_counts(text):
    text = text or ""
    words = [w for w in re.split(SPACE, text) if w]
    lines = [line for line in text.split("\n") if re.sub(SPACE, "", line)]
    windows = Counter(zip(words, words[1:], words[2:]))
    repeated = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated))


def test_counts_equal_plain_counts(spark, data_root):
    odd = [(1, None), (2, ""), (3, " \n \n"), (4, "é é é\né é é\n\né é é"), (5, "a b c a b c"), (6, "## x\x0b<y> z"), (7, "long text " * 40_000)]
    built = spark.createDataFrame(odd, "doc_id long, text string")
    for docs in (built, built.limit(0), spark.read.parquet(os.path.join(data_root, "odd", "documents.parquet")).select("doc_id", "text")):
        out = text_statistics(docs).select("text", "statistics.*").collect()
        assert [tuple(r)[1:6] for r in out] == [plain_counts(r.text) for r in out]


def test_rules_hold_on_labels_they_did_not_see(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.1", "documents.parquet"))
    labels = spark.read.parquet(os.path.join(data_root, "sf0.1", "labels.parquet"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    rules = learn_rules(docs, labels.filter(~held_out))
    judged = text_statistics(docs.join(labels.filter(held_out), "doc_id")).withColumn("poor", is_poor(rules))
    found = {(r.quality, r.poor): r["count"] for r in judged.groupBy("quality", "poor").count().collect()}
    assert found[0, True] > 0.9 * (found[0, True] + found.get((0, False), 0))
    assert found.get((1, True), 0) < 0.01 * found[1, False]


def test_a_conjunction_is_learned():
    rng = np.random.default_rng(1)
    values = rng.random((3000, len(MEASURES)))
    poor = (values[:, 2] > 0.6) & (values[:, 5] < 0.5)
    rules = cover(values, poor)
    assert {(c.measure, c.above) for c in rules[0]} == {("symbols_per_word", True), ("digits_per_word", False)}
    assert not cover(values, np.zeros(3000, bool)) and not cover(values[:0], poor[:0])


def test_documents_are_kept_without_labels(spark):
    text = " ".join(f"word{i}" for i in range(50))
    docs = spark.createDataFrame([(1, text, "x"), (2, "few words", "x"), (3, None, None), (4, "a b c " * 30, "x")], "doc_id long, text string, kept string")
    labels = spark.createDataFrame([(None, 0), (1, None)], "doc_id long, quality int")
    out = {r.doc_id: (r.base_failed, r.kept) for r in judge_documents(docs, labels).collect()}
    assert out == {1: (False, True), 2: (True, False), 3: (True, False), 4: (True, False)}
    assert judge_documents(docs, labels).columns == ["doc_id", *COUNTS[:5], "base_failed", "kept"]
