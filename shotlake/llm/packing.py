"""Documents packed into training sequences of a fixed number of tokens."""

from __future__ import annotations

import zlib
from bisect import bisect_right
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from shotlake.llm.components import saved
from shotlake.llm.encode import encode_texts
from shotlake.llm.text_batches import frugal

SEQUENCE_TOKENS = 1024
#: Documents packed together. Each group leaves at most a few sequences partly empty.
GROUP_DOCS = 10_000
#: Text encoded at once. A part needs about 40 times its size in memory; smaller parts repeat more work per word.
ENCODED_BYTES = 1 << 20
_PIECES = "array<struct<piece: int, start: bigint, length: bigint, ids_crc32: bigint>>"


class _Lengths:
    """Unpacked items by length, with the longest that fits a gap found in one step."""

    def __init__(self, lengths: np.ndarray, size: int):
        self.items: list[list[int]] = [[] for _ in range(size + 1)]
        for i in np.argsort(-lengths, kind="stable").tolist()[::-1]:
            self.items[lengths[i]].append(i)
        self.present = [n for n in range(size + 1) if self.items[n]]

    def fitting(self, gap: int) -> int:
        """The greatest length present of at most ``gap``, or 0."""
        at = bisect_right(self.present, gap)
        return self.present[at - 1] if at else 0

    def take(self, length: int) -> int:
        item = self.items[length].pop()
        if not self.items[length]:
            self.present.remove(length)
        return item

    def put(self, length: int, item: int) -> None:
        if not self.items[length]:
            self.present.insert(bisect_right(self.present, length), length)
        self.items[length].append(item)

    def best_two(self, room: int) -> tuple[int, int]:
        """Two lengths present whose sum comes closest to ``room`` from below, or zeros."""
        best, low, high = (0, 0), 0, bisect_right(self.present, room) - 1
        while low <= high:
            a, b = self.present[low], self.present[high]
            if a + b > room or low == high and len(self.items[a]) < 2:
                high -= 1
                continue
            if a + b > sum(best):
                best = (a, b)
                if a + b == room:
                    break
            low += 1
        return best


def best_two_fit(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin number and offset of every item (1 to ``size`` long).

    A bin is filled greedily with the longest item that fits. If a gap
    remains, its smallest item gives way to the two unpacked items that fill
    the widened gap best, when they fill it better.
    """
    left = _Lengths(lengths, size)
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    number = 0
    while left.present:
        held, gap = [], size
        while fit := left.fitting(gap):
            held.append((fit, left.take(fit)))
            gap -= fit
        if gap and left.present:
            smallest, item = held[-1]
            pair = left.best_two(gap + smallest)
            if sum(pair) > smallest:
                held[-1:] = [(n, left.take(n)) for n in pair]
                left.put(smallest, item)
        at = 0
        for n, item in held:
            bins[item], offsets[item] = number, at
            at += n
        number += 1
    return bins, offsets


def _cutter(tokenizer: str, end_id: int, size: int) -> Callable:
    def cut(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        end = np.array([end_id], np.uint32)
        for texts in batches:
            n_pieces, columns = [], ([], [], [], [])
            for _, ids, bounds in encode_texts(tokenizer, texts, ENCODED_BYTES):
                for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
                    doc = np.concatenate([ids[a:b], end])
                    # The first piece takes what is left over, so all others are full.
                    cuts = [0, *range((len(doc) - 1) % size + 1, len(doc) + 1, size)]
                    n_pieces.append(len(cuts) - 1)
                    for k, (p, q) in enumerate(zip(cuts, cuts[1:])):
                        for column, value in zip(columns, (k, p, q - p, zlib.crc32(doc[p:q].tobytes()))):
                            column.append(value)
            fields = [pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.int64(), pa.int64(), pa.int64()))]
            pieces = pa.StructArray.from_arrays(fields, ["piece", "start", "length", "ids_crc32"])
            yield pa.ListArray.from_arrays(pa.array(np.cumsum([0, *n_pieces]), pa.int32()), pieces)

    return frugal(cut)


def _packer(size: int) -> Callable:
    def pack(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["order", "piece", "ids_crc32"], kind="stable").reset_index(drop=True)
        bins, offsets = best_two_fit(rows["length"].to_numpy(), size)
        return rows.assign(sequence_id=key[0] + bins * key[1], offset=offsets).drop(columns=["order", "packed_in", "groups"])

    return pack


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 2, size: int = SEQUENCE_TOKENS,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Place the token ids of every text, each followed by ``end_id``, in sequences of at most ``size`` tokens.

    Returns a row per piece: the document's id, ``piece`` and ``start`` in
    its document, ``length``, ``ids_crc32`` (of its little-endian 32-bit
    ids), and ``sequence_id`` and ``offset`` where it lies. Only documents
    longer than a sequence are cut. A NULL or empty text is its end token.
    Repeated rows and rows with a NULL id are packed like others; other columns are ignored.

    Full pieces are sequences of their own. The rest is spread evenly over
    groups of about ``GROUP_DOCS`` documents by a hash, packed side by side.
    """
    groups = docs.count() // GROUP_DOCS + 1
    cut = F.arrow_udf(_cutter(tokenizer, end_id, size), _PIECES)
    docs = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    pieces = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("order"), F.explode(cut("text")).alias("p"))
    pieces = saved(pieces.select("doc_id", "order", "p.*"))
    # Equal rows are told apart by their place, which the saved table fixes.
    place = F.monotonically_increasing_id()
    full = pieces.filter(F.col("length") == size).select(
        "doc_id", "piece", "start", "length", "ids_crc32", (-1 - place).alias("sequence_id"), F.lit(0).cast("bigint").alias("offset"))
    rest = (pieces.filter(F.col("length") < size)
            .withColumn("packed_in", F.pmod(F.xxhash64(place), F.lit(groups)).cast("bigint"))
            .withColumn("groups", F.lit(groups).cast("bigint")))
    packed = rest.groupBy("packed_in", "groups").applyInPandas(
        _packer(size), "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, sequence_id bigint, offset bigint")
    return packed.unionByName(full).withColumnRenamed("doc_id", id_col)
