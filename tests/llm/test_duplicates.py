"""Near duplicates, repeated lines and repeated spans against plain versions of their rules."""

import random
import re
from itertools import combinations

import numpy as np

from pyspark.sql import functions as F

from shotlake.llm import near_dedup
from shotlake.llm.components import components
from shotlake.llm.line_dedup import remove_repeated_lines
from shotlake.llm.near_dedup import near_duplicates
from shotlake.llm.span_dedup import remove_repeated_spans
from shotlake.llm.text_batches import ALNUM_WORDS, find_words
from tests.llm.brute import ALNUM, LOWER, SCHEMA, corpus, words


def groups_of(nodes, links):
    name = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            least = min(name[a], name[b])
            changed |= name[a] != least or name[b] != least
            name[a] = name[b] = least
    return name


def test_near_duplicates(spark):
    rows = corpus()
    sets = {}
    for i, text, *_ in rows:
        w = words(text)
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    links = [(a, b) for a, b in combinations(sets, 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    group = groups_of(sets, links)
    got = near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {tuple(r) for r in got} == {(i, len(sets[i]), group[i], group[i] == i) for i in sets}


def test_near_duplicates_within_a_family_of_similar_texts(spark):
    """All texts share four fifths of their shingles; two share a little more and sit behind other hubs in every bucket."""
    form = " ".join(f"form{i}" for i in range(170))
    own = lambda i, a, b: " ".join(f"own0x{i}x{k}" for k in range(a, b))
    rows = [(i, f"{form} {own(i, 0, 20)}") for i in range(600)]
    rows[3] = (3, f"{form} {own(2, 0, 6)} {own(3, 6, 20)}")
    got = near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string")).filter("not kept").collect()
    assert [(r["doc_id"], r["component_id"]) for r in got] == [(3, 2)]


def test_documents_are_looked_up_by_few_marks(spark, monkeypatch):
    """However many documents are compared again, a bounded table of marks is all that is broadcast for them."""
    monkeypatch.setattr(near_dedup, "MARK_BITS", 8)
    docs = spark.range(1000).select(F.col("id").alias("_id"), F.concat(F.lit("text "), "id").alias("_text"))
    wanted = docs.filter("_id % 3 = 0").select("_id")
    found = near_dedup._marked(docs, wanted)
    assert wanted.join(found, "_id", "left_anti").isEmpty() and found.count() < 1000
    assert {r["_id"] for r in near_dedup._sets(wanted, docs).collect()} == set(range(0, 1000, 3))
    assert near_dedup._marked(docs, wanted.limit(0)).isEmpty()


def test_components_of_a_path_and_of_nothing(spark):
    path = [(i, i + 1) for i in range(10, 60)] + [(5, 5), (1, 3), (3, 1), (None, 2)]
    got = {r["node"]: r["component"] for r in components(spark.createDataFrame(path, "a bigint, b bigint")).collect()}
    assert got == {**{i: 10 for i in range(10, 61)}, 1: 1, 3: 1}
    assert components(spark.createDataFrame([], "a bigint, b bigint")).count() == 0


def test_repeated_lines(spark):
    rows, seen, want = corpus(2), [], {}
    for i, text, *_ in rows:
        gone = []
        for k, line in enumerate((text or "").split("\n")):
            w = words(line)
            if w:
                w = set(w)
                if any(5 * len(w & x) >= 4 * len(w | x) for x in seen):
                    gone.append(k)
                seen.append(w)
        want[i] = (text and "\n".join(x for k, x in enumerate(text.split("\n")) if k not in gone), gone)
    got = remove_repeated_lines(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r["doc_id"]: (r["text"], r["removed_lines"]) for r in got} == want


def test_lines_of_rows_that_repeat_an_id(spark):
    rows = [(1, "first line of one\nsecond line of one"), (1, "first line of one\nsecond line of one"),
            (2, "a text under two\nwhich has two lines"), (2, "second line of one\nanother text under two"), (None, "first line of one")]
    got = remove_repeated_lines(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted((r["doc_id"] or 0, r["text"], r["removed_lines"]) for r in got) == [
        (0, "first line of one", []), (1, rows[0][1], []), (1, rows[0][1], []), (2, rows[2][1], []), (2, "another text under two", [0])]


def test_repeated_spans(spark):
    rows, seen, want = corpus(3), set(), {}
    for i, text, *_ in rows:
        sentences = [(m.start(), m.end(), words(m.group(), ALNUM)) for m in
                     re.finditer(r"(?:[^.!?\n]|[.!?](?![\x20\x09-\x0D]|\Z))*(?:[.!?]|\n|\Z)", text or "")]
        sentences = [s for s in sentences if s[2]]
        all_words = list(ALNUM.finditer((text or "").translate(LOWER)))
        raw = np.frombuffer((text or "").encode(), np.uint8)
        hashes = find_words(raw, np.array([0, len(raw)]), ALNUM_WORDS).hashes().tolist()
        chosen = sorted({min(range(k, k + 16), key=lambda w: (hashes[w], -w)) for k in range(len(hashes) - 15)})
        opens = [sum(len(s[2]) for s in sentences[:k]) for k in range(len(sentences) + 1)]
        spans = []
        for a in range(len(sentences)):
            b, n = a, 0
            while b < len(sentences) and (b - a < 2 or n < 15):
                n, b = n + len(sentences[b][2]), b + 1
            if b - a >= 2 and n >= 15:
                spans.append(("sentences", opens[a], opens[b]))
        for a in chosen:
            spans += [("words", a, b) for b in chosen if b >= a + 15][:1]
        gone = set()
        for kind, a, b in spans:
            key = (kind, *(w.group() for w in all_words[a:b]))
            gone |= set(range(a, b)) if key in seen else set()
            seen.add(key)
        left, at = "" if text is not None else None, 0
        for k in sorted(gone):
            if k - 1 not in gone:
                left += text[at:sentences[opens.index(k)][0] if k in opens else all_words[k].start()]
            at = sentences[opens.index(k + 1) - 1][1] if k + 1 in opens else all_words[k + 1].start()
        whole = sum(set(range(a, b)) <= gone for a, b in zip(opens, opens[1:]))
        want[i] = (None if text is None else left + text[at:], len(sentences), whole)
    got = remove_repeated_spans(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r["doc_id"]: (r["text"], r["n_sentences"], r["n_removed"]) for r in got} == want


def test_passages_inside_long_sentences(spark):
    """A passage of 50 words loses a part wherever it begins in a sentence and however it is punctuated."""
    passage = [f"word{k}" for k in range(50)]
    around = lambda i, n: " ".join(f"other{i}x{k}" for k in range(n))
    rows = [(0, f"{around(0, 9)} {' '.join(passage)} {around(1, 30)}.")]
    rows += [(i, f"{around(2 * i, 3 * i)} {' '.join(passage[:7 * i])}. {', '.join(passage[7 * i:])} {around(2 * i + 1, 20)}.") for i in range(1, 7)]
    got = remove_repeated_spans(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    left = {r["doc_id"]: words(r["text"], ALNUM) for r in got}
    assert left[0] == words(rows[0][1], ALNUM)
    for i, text in rows[1:]:
        assert len(set(left[i]) & set(passage)) <= 35 and set(words(text, ALNUM)) - set(left[i]) <= set(passage)


def test_empty_tables_give_empty_results(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert near_duplicates(none).count() == remove_repeated_lines(none).count() == remove_repeated_spans(none).count() == 0


def test_long_lines_that_share_rare_words_with_unlike_ones(spark):
    rng = random.Random(11)
    vocabulary = [f"w{int(3000 * rng.random() ** 3)}" for _ in range(20_000)]
    lines = [rng.sample(vocabulary, rng.choice([5, 12, 40, 70, 130])) for _ in range(500)]
    for line in rng.sample(lines, 150):
        copy = list(line)
        for _ in range(rng.randrange(1 + len(line) // 7)):
            copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
        lines.append(copy)
    rng.shuffle(lines)
    sets = [set(line) for line in lines]
    want = {i for i, a in enumerate(sets) if any(5 * len(a & b) >= 4 * len(a | b) for b in sets[:i])}
    docs = spark.createDataFrame([(i, " ".join(line)) for i, line in enumerate(lines)], "doc_id bigint, text string")
    found = {r["doc_id"] for r in remove_repeated_lines(docs, removed="gone").collect() if r["gone"]}
    assert found == want and len(want) > 50
