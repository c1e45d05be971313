"""Words of documents that repeat passages of benchmark items, found in one scan per text."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from shotlake.llm.text_batches import ALNUM_WORDS, find_words, frugal, slices, text_bytes

WINDOW_WORDS = 10
#: Benchmark text searched per automaton; a larger benchmark is searched in several scans.
AUTOMATON_BYTES = 64 << 20
_HITS = "array<struct<word: bigint, until: bigint, start: bigint, end: bigint>>"
_STATE = f"struct<n_words: bigint, spans: {_HITS}, items: array<string>>"
_built: dict[str, ahocorasick.Automaton] = {}


def _folded(text: bytes) -> str:
    """The words of a text, each between single spaces, one character per byte."""
    folded = ALNUM_WORDS[np.frombuffer(text, np.uint8)].tobytes()
    return (b" " + b" ".join(folded.split()) + b" ").decode("latin-1")


def build_automaton(items: list[tuple[str, str]], size: int) -> ahocorasick.Automaton:
    """An automaton over every run of ``size`` words of each ``(id, text)``; shorter items are one run."""
    owners: dict[str, tuple[int, set[str]]] = {}
    for item, text in items:
        words = _folded(text.encode()).split()
        for i in range(max(1, len(words) - size + 1) if words else 0):
            run = words[i:i + size]
            owners.setdefault(f" {' '.join(run)} ", (len(run), set()))[1].add(item)
    automaton = ahocorasick.Automaton()
    for run, (n, ids) in owners.items():
        automaton.add_word(run, (len(run), n, ids))
    if owners:
        automaton.make_automaton()
    return automaton


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for a, b in sorted(spans):
        if out and a <= out[-1][1]:
            out[-1] = (out[-1][0], max(b, out[-1][1]))
        else:
            out.append((a, b))
    return out


def scan(text: bytes, automaton: ahocorasick.Automaton, spans: list[tuple[int, int]],
         items: set[str]) -> tuple[int, list[dict], set[str]]:
    """Number of words, hit spans and hit items of a text, added to those of earlier scans.

    A span gives its first word and the word after it, and its place in the original text in characters.
    """
    folded = _folded(text)
    n_words = folded.count(" ") - 1 if len(folded) > 2 else 0
    found = list(automaton.iter(folded)) if n_words and len(automaton) else []
    if found:
        spaces = np.flatnonzero(np.frombuffer(folded.encode("latin-1"), np.uint8) == 32)
        first = np.searchsorted(spaces, [end - length + 1 for end, (length, _, _) in found]).tolist()
        spans = spans + [(a, a + n) for a, (_, (_, n, _)) in zip(first, found)]
        items = items.union(*(ids for _, (_, _, ids) in found))
    if not spans:
        return n_words, [], items
    raw = np.frombuffer(text, np.uint8)
    words = find_words(raw, np.array([0, len(raw)]), ALNUM_WORDS)
    chars = np.concatenate([[0], np.cumsum((raw & 0xC0) != 0x80)])
    return n_words, [{"word": a, "until": b, "start": int(chars[words.start[a]]), "end": int(chars[words.end[b - 1]])}
                     for a, b in _merged(spans)], items


def _scanner(shared, size: int) -> Callable:
    def scan_all(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        items = shared.value
        key = hashlib.sha256(repr((size, items)).encode()).hexdigest()
        if key not in _built:
            _built.clear()
            _built[key] = build_automaton(items, size)
        for texts, before in batches:
            rows, at = [], 0
            for part in slices(texts):
                data, bounds = text_bytes(part)
                for old, a, b in zip(before.slice(at, len(part)).to_pylist(), bounds[:-1].tolist(), bounds[1:].tolist()):
                    old = old or {"spans": [], "items": []}
                    n, spans, found = scan(data[a:b].tobytes(), _built[key],
                                           [(s["word"], s["until"]) for s in old["spans"]], set(old["items"]))
                    rows.append({"n_words": n, "spans": spans, "items": sorted(found)})
                at += len(part)
            yield pa.array(rows, _ARROW_STATE)

    return frugal(scan_all)


_ARROW_STATE = pa.struct([
    ("n_words", pa.int64()),
    ("spans", pa.list_(pa.struct([(c, pa.int64()) for c in ("word", "until", "start", "end")]))),
    ("items", pa.list_(pa.string())),
])


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, size: int = WINDOW_WORDS, text_col: str = "text",
                   into: str = "benchmark_hits") -> DataFrame:
    """Add column ``into``: ``n_words``, the hit ``spans`` and the ``items`` whose passages each text holds.

    Words are runs of letters, digits and non-ASCII characters, A-Z
    lower-cased. A passage is ``size`` consecutive words of an item, or all
    words of a shorter one. Spans are merged where they touch; each has its first word, the word
    after its last, and its characters in the original text. ``benchmark``
    has ``item_id`` and ``text``; its NULL or wordless texts match nothing, and item ids are sorted as
    text. A NULL or wordless document has no words and no hits. Rows and other columns of ``docs`` stay as they are;
    ``into`` must be a new name.

    The benchmark is cut into parts of bounded size. Each part is one automaton on every executor, and one scan.
    """
    items = benchmark.select(F.col("item_id").cast("string"), "text").filter("item_id is not null and text is not null")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = total // AUTOMATON_BYTES + 1
    docs = docs.withColumn(into, F.lit(None).cast(_STATE))
    for part in range(parts):
        rows = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).collect()
        shared = docs.sparkSession.sparkContext.broadcast(sorted(map(tuple, rows)))
        docs = docs.withColumn(into, F.arrow_udf(_scanner(shared, size), _STATE)(F.col(text_col), F.col(into)))
    return docs


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document: words, words inside benchmark passages, and a digest of the items found."""
    hits = benchmark_hits(docs.select("doc_id", "text"), benchmark, into="h").select("doc_id", "h.*")
    n_hit = F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, s: n + s["until"] - s["word"])
    return hits.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("bigint").alias("n_items"),
                       F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"),
                       "spans")
