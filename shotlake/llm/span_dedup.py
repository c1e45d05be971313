"""Passages that repeat within or across documents, by whole sentences and by places that the words choose."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from shotlake.llm.components import saved
from shotlake.llm.text_batches import ALNUM_WORDS, find_words, mix, segments, slices, text_bytes
from shotlake.operators.joins import bounded_broadcast

#: A span has at least this many sentences and words; it ends with the first sentence that reaches both.
LEAST_SENTENCES = 2
LEAST_WORDS = 15
#: Of so many consecutive words one is a place to cut. Passages of LEAST_WORDS and twice this many hold a whole span.
WINDOW = 16
_U = np.uint64
_MARKS = np.isin(np.arange(256), list(b".!?"))
_SPACES = np.isin(np.arange(256), [32, *range(9, 14)])
_STEP = 0xD1342543DE82EF95
_RESULT = ("struct<text: string, n_sentences: int, n_removed: int, spans: array<struct<start: bigint, end: bigint>>>")
_ARROW_RESULT = pa.struct([("text", pa.string()), ("n_sentences", pa.int32()), ("n_removed", pa.int32()),
                           ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))])


def chosen_words(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The words with the smallest hash (the last of equals) of any ``WINDOW`` consecutive words of a text."""
    if len(hashes) < WINDOW:
        return np.zeros(0, np.int64)
    windows = np.lib.stride_tricks.sliding_window_view(hashes, WINDOW)
    start = np.arange(len(windows))
    inside = start + WINDOW <= np.repeat(first[1:], np.diff(first))[:len(start)]
    return np.unique((start + WINDOW - 1 - windows[:, ::-1].argmin(axis=1))[inside])


class _Pieces:
    """Sentences with words, cut further at chosen words, and the spans over them.

    ``start`` and ``end`` are a piece's bytes, ``opens`` tells whether it begins a sentence, and ``texts`` is each text's range of
    pieces. A span has the pieces from ``begin`` to before ``stop`` and the hash ``spans``; ``spans_at`` is each text's range of spans.
    """

    def __init__(self, texts: pa.Array, least_sentences: int, least_words: int):
        raw, self.bounds = text_bytes(texts)
        bounds = self.bounds
        after = np.append(raw[1:], np.uint8(32)) if len(raw) else raw
        last = np.zeros(len(raw), bool)
        last[bounds[1:][np.diff(bounds) > 0] - 1] = True
        ends = np.flatnonzero((_MARKS[raw] & (_SPACES[after] | last)) | (raw == 10))
        cuts, texts_at = segments(bounds, ends)
        words = find_words(raw, cuts, ALNUM_WORDS)
        hashes, of_text = words.hashes(), words.first[texts_at]
        full = np.flatnonzero(np.diff(words.first) > 0)
        sentences, chosen = words.first[full], chosen_words(hashes, of_text)

        first = np.union1d(sentences, chosen).astype(np.int64)
        self.texts = np.searchsorted(first, of_text)
        self.opens = np.isin(first, sentences)
        self.start = words.start[first]
        self.start[self.opens] = cuts[full]
        self.end = np.append(self.start[1:], 0)[:len(first)]
        self.end[np.append(self.opens[1:], True)[:len(first)]] = cuts[full + 1]

        kinds = [_spans(np.append(sentences, len(hashes)), of_text, least_sentences, least_words), _spans(chosen, of_text, 1, least_words)]
        a, b = (np.concatenate(side) for side in zip(*kinds))
        # Spans of both kinds may have the same words at the same place, and are no repeats of each other.
        salt = np.repeat(np.array([0, 0x5BD1E995], _U), [len(k[0]) for k in kinds])
        order = np.argsort(a, kind="stable")
        a, b = a[order], b[order]
        self.spans = _span_hashes(hashes, a, b, salt[order])
        self.spans_at = np.searchsorted(a, of_text)
        self.begin, self.stop = np.searchsorted(first, a), np.searchsorted(first, b)


def _spans(places: np.ndarray, of_text: np.ndarray, least_places: int, least_words: int) -> tuple[np.ndarray, np.ndarray]:
    """From every place to the first one that is far enough behind it, as word numbers, where both are in one text."""
    stop = np.maximum(np.searchsorted(places, places + least_words), np.arange(len(places)) + least_places)
    a, b = places[stop < len(places)], places[stop[stop < len(places)]]
    whole = b <= of_text[np.searchsorted(of_text, a, "right")]
    return a[whole], b[whole]


def _span_hashes(hashes: np.ndarray, a: np.ndarray, b: np.ndarray, salt: np.ndarray) -> np.ndarray:
    """A hash of the words of every span, as if each were alone."""
    steps = np.full(len(hashes) + 1, _STEP, _U)
    steps[0] = 1
    powers = np.multiply.accumulate(steps)
    steps[1:] = pow(_STEP, -1, 1 << 64)
    sums = np.concatenate([np.zeros(1, _U), np.cumsum(hashes * powers[:-1], dtype=_U)])
    return mix(((sums[b] - sums[a]) * np.multiply.accumulate(steps)[a] + (b - a).astype(_U)) ^ salt)


def _hash_spans(sentences: int, words: int) -> Callable:
    def hash_all(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            parts = []
            for part in slices(texts):
                found = _Pieces(part, sentences, words)
                parts.append(pa.ListArray.from_arrays(pa.array(found.spans_at, pa.int32()), pa.array(found.spans.view(np.int64))))
            yield pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int64()))

    return hash_all


def _cut_spans(sentences: int, words: int) -> Callable:
    def cut(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, repeated in batches:
            rows, at = [], 0
            for part in slices(texts):
                found = _Pieces(part, sentences, words)
                for i, spans in enumerate(repeated.slice(at, len(part)).to_pylist()):
                    a, b = found.texts[i], found.texts[i + 1]
                    opens = np.flatnonzero(found.opens[a:b])
                    row = {"text": texts[at + i].as_py(), "n_sentences": len(opens), "n_removed": 0, "spans": []}
                    if spans:
                        gone, spans = np.zeros(b - a + 1, np.int64), found.spans_at[i] + np.array(spans)
                        np.add.at(gone, found.begin[spans] - a, 1)
                        np.add.at(gone, found.stop[spans] - a, -1)
                        gone = np.cumsum(gone[:-1]) > 0
                        row |= {"n_removed": int(np.logical_and.reduceat(gone, opens).sum())} | _without(
                            row["text"].encode(), found.start[a:b] - found.bounds[i], found.end[a:b] - found.bounds[i], gone)
                    rows.append(row)
                at += len(part)
            yield pa.array(rows, _ARROW_RESULT)

    return cut


def _without(text: bytes, start: np.ndarray, end: np.ndarray, gone: np.ndarray) -> dict:
    """The text without the marked pieces, and where the removed passages were, in characters."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], gone.astype(np.int8), [0]])))
    kept, spans, at, chars = [], [], 0, 0
    for a, b in zip(edges[::2].tolist(), edges[1::2].tolist()):
        kept.append(text[at:start[a]])
        chars += len(kept[-1].decode())
        spans.append({"start": chars, "end": chars + len(text[start[a]:end[b - 1]].decode())})
        chars, at = spans[-1]["end"], end[b - 1]
    return {"text": b"".join([*kept, text[at:]]).decode(), "spans": spans}


def remove_repeated_spans(docs: DataFrame, sentences: int = LEAST_SENTENCES, words: int = LEAST_WORDS,
                          id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Take out of the texts what belongs to a repeated span, except where the span occurs first.

    A span begins at every sentence and runs over the fewest sentences that
    are at least ``sentences`` and hold ``words`` words. Others begin and end, as many words apart, at places that the words alone
    choose, so that passages repeat wherever they lie in their sentences and however they are punctuated. A sentence ends at a line end, or at ``.``, ``!`` or ``?`` before white
    space. Spans are equal when their words (letters and digits, A-Z lower-cased) are. The first occurrence has the smallest
    document id, and in a document the first place.

    Returns one row per input row: the id, the remaining text, ``n_sentences`` before,
    ``n_removed`` (those that are gone as a whole), and the removed ``spans`` in characters of the original. NULL texts stay NULL, and texts without a whole span
    stay as they are. Rows with equal id and text count as one document; rows with a NULL id stay as they are. Other
    columns are ignored.

    Only hashes are shuffled, and only those that repeat come back to their documents.
    """
    rows = docs.select(F.col(id_col).cast("bigint").alias("doc"), F.col(text_col).alias("text"))
    hashes = F.arrow_udf(_hash_spans(sentences, words), "array<bigint>")
    spans = saved(rows.filter("doc is not null").select("doc", F.xxhash64("text").alias("version"), hashes("text").alias("h")))
    each = spans.select("doc", "version", F.posexplode("h").alias("place", "hash"))
    here = F.struct("doc", "version", "place")
    repeated = saved(each.groupBy("hash").agg(F.min(here).alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1")
                     .select("hash", "first"))
    later = each.join(repeated, "hash").filter(here != F.col("first"))
    later = saved(later.groupBy("doc", "version").agg(F.collect_set("place").alias("repeated")))
    marked = rows.withColumn("version", F.xxhash64("text")).join(bounded_broadcast(later), ["doc", "version"], "left")
    cut = F.arrow_udf(_cut_spans(sentences, words), _RESULT)
    return marked.select(F.col("doc").alias(id_col), cut("text", "repeated").alias("r")).select(id_col, "r.*")
