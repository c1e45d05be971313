"""Words and hashes of whole Arrow text batches, computed on the raw UTF-8 bytes."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import wraps

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = 32
SLICE_BYTES = 1 << 20
BLOCK_BYTES = 1 << 16
_U = np.uint64
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)
_STEP = _U(0xD1342543DE82EF95)


def byte_table(separators: bytes) -> np.ndarray:
    """A table that lower-cases A-Z and turns every separator byte into a space."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    table[list(separators)] = SPACE
    return table


#: Words are runs without white space: 0x20 and 0x09-0x0D.
PLAIN_WORDS = byte_table(bytes([0x20, *range(0x09, 0x0E)]))
#: Words are runs of letters and digits; every other ASCII character separates.
ALNUM_WORDS = byte_table(bytes([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on all bits."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=_U))
_BYTE_VALUES[SPACE] = 0
_POWERS: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    if len(_POWERS.get(base, ())) < n:
        steps = np.full(max(n, 1 << 16), base, _U)
        steps[0] = 1
        _POWERS[base] = np.multiply.accumulate(steps)
    return _POWERS[base][:n]


def give_back_memory() -> None:
    """Return to the system what Arrow and, where the C library can, NumPy have freed."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def frugal(work: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """``work`` on Arrow batches that ends by giving unused memory back: worker processes outlive their tasks."""
    @wraps(work)
    def run(batches):
        yield from work(batches)
        give_back_memory()

    return run


def slices(texts: pa.Array, most: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Consecutive parts of ``texts`` (NULL as empty) of about ``most`` bytes, one text at least."""
    texts = texts.fill_null("")
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))
    at = 0
    while at < len(texts):
        done = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, done + most, "right")))
        yield texts.slice(at, to - at)
        at = to


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and the bounds of each text in them."""
    wide = pa.types.is_large_string(texts.type)
    bounds = np.frombuffer(texts.buffers()[1], np.int64 if wide else np.int32)
    bounds = bounds[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = texts.buffers()[2]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[bounds[0]:bounds[-1]], bounds - bounds[0]


@dataclass
class Words:
    """Words of a batch: folded bytes, word bounds in them, and each text's range of words."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray  # word number at which each text begins, and the total

    def hashes(self) -> np.ndarray:
        """A 64-bit hash per word that depends on its bytes alone."""
        out, at = np.empty(len(self.start), _U), 0
        while at < len(out):
            # A block of words at a time: one number per byte of a long text would fill the memory.
            to = max(at + 1, int(np.searchsorted(self.end, self.start[at] + BLOCK_BYTES, "right")))
            low, high = self.start[at], self.end[to - 1]
            starts = self.start[at:to] - low
            sums = np.add.reduceat(_BYTE_VALUES[self.data[low:high]] * _powers(_BASE, high - low), starts)
            out[at:to] = sums * _powers(_INVERSE, high - low)[starts]
            at = to
        return mix(out)


def find_words(data: np.ndarray, bounds: np.ndarray, table: np.ndarray) -> Words:
    """Words of each part of ``data`` given by ``bounds``; no word crosses a bound."""
    data = table[data]
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = data != SPACE
    begins = inside[:-1].copy()
    begins[1:] &= ~inside[:-2]
    ends = inside[:-1] & ~inside[1:]
    cuts = bounds[(bounds > 0) & (bounds < len(data))]
    begins[cuts] |= inside[cuts]
    ends[cuts - 1] |= inside[cuts - 1]
    start = np.flatnonzero(begins)
    return Words(data, start, np.flatnonzero(ends) + 1, np.searchsorted(start, bounds))


def runs(hashes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` consecutive words within a text, and each text's range of runs.

    A text with fewer words, but not none, has one run of all its words.
    """
    counts = np.diff(first)
    n_runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    bounds = np.concatenate([[0], np.cumsum(n_runs)])
    at = np.arange(bounds[-1]) + np.repeat(first[:-1] - bounds[:-1], n_runs)
    stop = np.repeat(first[1:], n_runs)
    padded = np.concatenate([hashes, np.zeros(size, _U)])
    total = np.zeros(len(at), _U)
    for j in range(size):
        total = total * _STEP + np.where(at + j < stop, padded[at + j], _U(0))
    return mix(total), bounds


def distinct_sorted(values: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each part of ``values`` sorted and without repeats, with the new bounds."""
    values = values.copy()
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if b - a > 1:
            values[a:b].sort()
    new = np.ones(len(values), bool)
    new[1:] = values[1:] != values[:-1]
    new[bounds[:-1][np.diff(bounds) > 0]] = True
    return values[new], np.concatenate([[0], np.cumsum(new)])[bounds]


def part_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of each part of ``values``, modulo 2**64."""
    sums = np.concatenate([np.zeros(1, values.dtype), np.cumsum(values, dtype=values.dtype)])
    return sums[bounds[1:]] - sums[bounds[:-1]]


def segments(bounds: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cut texts after the positions in ``ends``: the bounds of all segments, and each text's range of them.

    Every text has one segment more than ends in it, the last of which may be empty.
    """
    counts = np.diff(np.searchsorted(ends, bounds)) + 1
    return np.sort(np.concatenate([bounds, ends + 1])), np.concatenate([[0], np.cumsum(counts)])
