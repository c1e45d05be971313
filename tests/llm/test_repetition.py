"""Repetition in texts against a plain search for every period; the texts are made up for the tests."""

import hashlib
import random

import numpy as np
import pytest

from shotlake.llm.minimal_hash import MinimalHash
from shotlake.llm.repetition import collapse_repetition, find_runs, repetition_digests


def plain_runs(words):
    found = {}
    for q in range(1, len(words) // 3 + 1):
        s = 0
        while s + q < len(words):
            if words[s] != words[s + q]:
                s += 1
                continue
            e = s
            while e + q < len(words) and words[e] == words[e + q]:
                e += 1
            if e + q - s >= max(24, 3 * q):
                found.setdefault((s, e + q - s), q)
            s = e + 1
    return sorted((s, q, n) for (s, n), q in found.items())


@pytest.mark.parametrize("seed", range(40))
def test_runs_equal_a_search_for_every_period(seed):
    rng = random.Random(seed)
    texts = []
    for _ in range(rng.randint(1, 8)):
        words = [rng.randrange(rng.choice([1, 2, 3, 60])) for _ in range(rng.choice([0, 1, 23, 24, 90, 300]))]
        if words and rng.random() < 0.6:
            a = rng.randrange(len(words))
            p = 1 + rng.randrange((len(words) - a) // 3 + 1)
            words = [words[i] if i < a else words[a + (i - a) % p] for i in range(len(words))]
        texts.append(words)
    bounds = np.cumsum([0, *map(len, texts)])
    text, start, length, period = find_runs(np.array(sum(texts, []), np.int64), bounds)
    for i, words in enumerate(texts):
        assert [(s, q, n) for t, s, q, n in zip(text, start, period, length) if t == i] == plain_runs(words)


def test_collapsed_texts_keep_one_period(spark):
    chorus = "la la di"
    rows = [(1, f"one  two {' '.join([chorus] * 9)} la end", "x"), (2, None, "x"), (3, " \n\t", None), (4, "a b c", "x"),
            (4, "a b c", "x"), (5, "Na " * 24, "x"), (6, "na " * 23, "x"), (7, "w " * 60_000, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    out = {(r.doc_id, r.runs): r.found for r in collapse_repetition(docs, into="found").collect()}
    assert [tuple(r) for r in out[1, "x"].runs] == [(2, 28, 3)]
    assert out[1, "x"].text == f"one two {chorus} end"
    assert out[2, "x"].text == "" and out[2, "x"].runs == [] and out[3, None].text == ""
    assert out[4, "x"].text == "a b c" and out[5, "x"].text == "Na" and out[6, "x"].text == "na " * 22 + "na"
    assert [tuple(r) for r in out[7, "x"].runs] == [(0, 60_000, 1)]
    assert collapse_repetition(docs.limit(0)).count() == 0


def test_digests_name_the_run_that_repeats_most(spark):
    text = " ".join(["a b"] * 12 + ["stop"] + ["c"] * 24 + ["stop"] + ["d"] * 24)
    row = repetition_digests(spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")).orderBy("doc_id").collect()
    assert tuple(row[0])[1:6] == (3, 25, 24, 1, 24_000)
    assert row[0].runs_sha256 == hashlib.sha256(b"0,24,2\n25,24,1\n50,24,1\n").hexdigest()
    assert row[0].collapsed_sha256 == hashlib.sha256(b"a b stop c stop d").hexdigest()
    assert tuple(row[1]) == (2, 0, None, None, None, None, hashlib.sha256(b"").hexdigest(), hashlib.sha256(b"").hexdigest())


@pytest.mark.parametrize("n", [0, 1, 2, 5000])
def test_minimal_hash_gives_every_key_its_own_slot(n):
    keys = np.random.default_rng(n).integers(0, 1 << 63, (n, 2), dtype=np.uint64)
    table = MinimalHash(keys)
    assert sorted(table.slots(keys)) == list(range(n))
    assert (table.slots(keys + np.uint64(1)) == -1).all()
