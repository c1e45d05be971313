"""Language, benchmark passages, vector search and shards."""

import math
import os
import zlib
from collections import Counter

from pyspark.sql import functions as F

from corpus_pipeline import known_language
from shotlake.llm.decontamination import benchmark_hits
from shotlake.llm.language_id import held_out_languages, identify_language, learn_languages
from shotlake.llm.sharding import shard_by_text
from shotlake.llm.vector_search import top_inner_products
from tests.llm.brute import ALNUM, SCHEMA, corpus, words


def test_languages_of_held_out_documents(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    found = held_out_languages(docs).filter("held_out").join(docs.select("doc_id", "lang"), "doc_id").collect()
    assert sum(r["lang"] == r["lang_pred"] for r in found) >= 0.98 * len(found) > 200


def test_texts_without_letters_or_without_a_model_are_undetermined(spark):
    docs = spark.createDataFrame([(1, None, "a"), (2, "12 !?", "a"), (3, "word", None), (4, "text", "a")], "doc_id int, text string, lang string")
    langs = lambda model: [r["p"]["lang"] for r in identify_language(docs, model, into="p").orderBy("doc_id").collect()]
    assert langs(learn_languages(docs)) == ["und", "und", "a", "a"]
    assert langs(learn_languages(docs.limit(0))) == ["und"] * 4


def test_copies_do_not_crowd_out_a_language(spark):
    rows = [("copied text", "a")] * 2000 + [(f"text {i}", "a") for i in range(5)] + [("word", "b")]
    assert learn_languages(spark.createDataFrame(rows, "text string, lang string"), texts=10).languages == ["a", "b"]


def test_documents_stay_when_no_language_is_known(spark):
    docs = spark.createDataFrame([(1, "some text", None), (2, None, None), (3, "12 !?", None), (4, "é", None)], "doc_id int, text string, lang string")
    assert sorted(tuple(r) for r in known_language(spark, docs, "").collect()) == [(1, "some text", None), (4, "é", None)]


def test_benchmark_passages(spark):
    rows = corpus(4)
    items = [(0, " ".join(words(rows[3][1])[2:17])), (1, "one TWO!"), (2, None), (3, "..."), (4, rows[7][1])]
    runs = {}
    for item, text in items:
        w = words(text, ALNUM)
        for i in range(max(1, len(w) - 9) if w else 0):
            runs.setdefault(tuple(w[i:i + 10]), set()).add(str(item))
    got = benchmark_hits(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(items, "item_id int, text string"), into="h").collect()
    for r in got:
        w, hit, found = words(r["text"], ALNUM), set(), set()
        for run, owners in runs.items():
            for i in range(len(w) - len(run) + 1):
                if tuple(w[i:i + len(run)]) == run:
                    hit |= set(range(i, i + len(run)))
                    found |= owners
        assert (r["h"]["n_words"], r["h"]["items"]) == (len(w), sorted(found))
        assert {k for s in r["h"]["spans"] for k in range(s["word"], s["until"])} == hit
        for s in r["h"]["spans"]:
            assert words(r["text"][s["start"]:s["end"]], ALNUM) == w[s["word"]:s["until"]]


def test_best_vectors_with_ties_and_unusable_rows(spark):
    rows = [(i, [math.sin(i * k) for k in range(1, 9)]) for i in range(300)] + [(900 + i, [0.5] * 8) for i in range(9)]
    odd = [(400, None), (401, [None] * 8), (402, [math.nan] * 8), (403, [math.inf] * 8), (None, [0.1] * 8), (404, [])]
    whole = {i: [math.floor(256 * x) for x in v] for i, v in rows}
    want = set()
    for q in whole:
        if q % 50 == 0:
            scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
            want |= {(q, rank + 1, i, -score) for rank, (score, i) in enumerate(scores[:5])}
    vectors = spark.createDataFrame(rows + odd + rows[:3], "vec_id bigint, embedding array<double>")
    assert {tuple(r) for r in top_inner_products(vectors, F.col("vec_id") % 50 == 0).collect()} == want


def test_shards_are_even_and_keep_copies_together(spark):
    rows = [(i, f"text {i} " * (1 + i % 7)) for i in range(900)] + [(900 + i, f"copy {i // 3}") for i in range(90)] + [(990, None), (991, "")]
    got = shard_by_text(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    texts, sizes, slots, homes = dict(rows), {}, {}, {}
    for r in got:
        assert r["size"] == len((texts[r["doc_id"]] or "").encode()) + 8
        sizes[r["shard"]] = sizes.get(r["shard"], 0) + r["size"]
        slots.setdefault(r["shard"], []).append(r["slot"])
        homes.setdefault(texts[r["doc_id"]], set()).add(r["shard"])
    assert len(got) == len(rows) and len(sizes) == 24 and max(sizes.values()) - min(sizes.values()) < 100
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sum(len(h) > 1 for h in homes.values()) <= 3


def test_rows_with_repeated_and_null_ids_get_a_slot_each(spark):
    rows = [(i, f"text {i}") for i in range(50)] + [(7, f"other {i}") for i in range(40)] + [(None, "none"), (None, "none"), (None, None)]
    got = shard_by_text(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert Counter((r["doc_id"], r["text_crc32"]) for r in got) == Counter((i, zlib.crc32((t or "").encode())) for i, t in rows)
    slots = {}
    for r in got:
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_large_and_empty_vectors_are_scored_exactly(spark):
    values = [(0, [70000.0, 1.0]), (1, [70000.0, 1.0]), (2, [-3e9, 0.25]), (3, [1e7, 1e7]), (4, [1e7, 1e7 + 1]), (50, []), (5, []), (6, []),
              (7, [1e300, 1.0]), (8, [1e307, 1.0])]
    whole = {i: [math.floor(256 * int(x)) if abs(x) > 1e15 else math.floor(256 * x) for x in v] for i, v in values if i != 8}
    want = set()
    for q in (0, 50):
        scores = sorted((-max(-2**63, min(2**63 - 1, sum(a * b for a, b in zip(whole[q], v)))), i)
                        for i, v in whole.items() if i != q and len(v) == len(whole[q]))
        want |= {(q, rank + 1, i, -score) for rank, (score, i) in enumerate(scores[:5])}
    vectors = spark.createDataFrame(values, "vec_id bigint, embedding array<double>")
    assert {tuple(r) for r in top_inner_products(vectors, F.col("vec_id") % 50 == 0).collect()} == want
    assert {tuple(r) for r in top_inner_products(vectors, F.col("vec_id") % 50 == 0, query_block=1).collect()} == want
    assert top_inner_products(vectors.limit(0), F.lit(True)).count() == 0


def test_code_lengths_are_those_of_a_plain_context_tree():
    import numpy as np
    import pyarrow as pa

    from shotlake.llm.language_id import ORDER, _codes, build_model

    def plain(taught, text):
        counts = {}
        data = lambda t: b" " * ORDER + t.encode()
        for t in taught:
            for i in range(ORDER, len(data(t))):
                for k in range(ORDER + 1):
                    follow = counts.setdefault(data(t)[i - k:i], Counter())
                    follow[data(t)[i]] += 1

        def chance(context, byte):
            shorter = chance(context[1:], byte) if context else 1 / 256
            follow = counts.get(context)
            return shorter if follow is None else (follow[byte] + len(follow) * shorter) / (sum(follow.values()) + len(follow))

        return sum(-math.log2(chance(data(text)[i - ORDER:i], data(text)[i])) for i in range(ORDER, len(data(text))))

    taught = {"el": ["αβα βγα", "γα"], "ru": ["бвб вгб"], "en": ["the cat, the hat"]}
    model = build_model({k: np.unique(_codes(pa.array(v))[0], return_counts=True) for k, v in taught.items()})
    texts = ["α", "б", "the", "", "αб unknown", "hat the"]
    found = model.code_lengths(pa.array(texts))
    assert np.allclose(found, [[plain(taught[k], t) for k in model.languages] for t in texts])
    # Both letters have a lead byte from the same range, and still count as different ones.
    assert found[0].argmin() == model.languages.index("el") and found[1].argmin() == model.languages.index("ru")
