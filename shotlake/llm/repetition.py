"""Passages that repeat themselves over and over, found with a grammar of the text.

Recompression turns the words of many texts into a run-length grammar: block
compression gives every run of one symbol a symbol of its own, pair
compression every pair of a left and a right symbol, in turn, until little is
left. Equal passages get equal symbols but for their edges, so the grammar
tells in a few steps how far two places of a text agree. A passage of period
``q`` that holds three periods agrees with itself at two neighbouring places
of the grid ``0, q, 2q, ...``. All these grids together have about
``n * log(n)`` places.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from shotlake.llm.text_batches import mix, slices
from shotlake.llm.word_numbers import number, number_words, split_words

#: Shorter passages are ordinary language.
LEAST_WORDS = 24
LEAST_PERIODS = 3
#: Grid places looked at together.
PLACES = 1 << 20
_RUN = "struct<start: bigint, length: bigint, period: bigint>"
_ARROW_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


@dataclass
class Level:
    """The symbols of one round, and how the next round groups them."""

    symbols: np.ndarray
    group: np.ndarray   # the next round's symbol that holds each symbol
    first: np.ndarray   # the first and the last symbol of every group
    last: np.ndarray
    blocks: bool        # groups are runs of one symbol, else pairs and single symbols


def _grouped(symbols: np.ndarray, begins: np.ndarray, blocks: bool) -> tuple[Level, np.ndarray]:
    first = np.flatnonzero(begins)
    last = np.append(first[1:], len(symbols)) - 1
    # Blocks are told apart by symbol and length, pairs by both symbols.
    second = last - first if blocks else np.where(last > first, symbols[last] + 1, 0)
    return (Level(symbols, np.cumsum(begins) - 1, first, last, blocks),
            number(symbols[first] * (len(symbols) + symbols.max() + 2) + second))


def build_grammar(symbols: np.ndarray, rest: int) -> list[Level]:
    """Block and pair compression in turn until at most ``rest`` symbols are left, which are the last level."""
    levels: list[Level] = []
    while len(symbols) > rest:
        begins = np.ones(len(symbols), bool)
        if len(levels) % 2 == 0:
            begins[1:] = symbols[1:] != symbols[:-1]
        else:
            left = mix(symbols.astype(np.uint64) + np.uint64(len(levels) << 40)) & np.uint64(1) == 0
            begins[1:] = ~(left[:-1] & ~left[1:])
        level, symbols = _grouped(symbols, begins, len(levels) % 2 == 0)
        levels.append(level)
    every = np.arange(len(symbols))
    return [*levels, Level(symbols, every, every, every, False)]


def agreement(levels: list[Level], a: np.ndarray, b: np.ndarray, step: int) -> np.ndarray:
    """How many words agree from the places ``a`` and ``b`` onwards (``step`` 1) or backwards (-1), both included.

    The words must end, and for -1 begin, with one that occurs nowhere else.

    Going up the levels, places move on to where the next group begins while
    their symbols agree. From the level where they differ the way leads down
    again, along the groups' equal beginnings.
    """
    near, far = (("first", "last") if step == 1 else ("last", "first"))
    at, other = a.copy(), b.copy()
    stopped: list[np.ndarray] = []
    moving = np.arange(len(a))
    for level in levels[:-1]:
        x, y = at[moving], other[moving]
        edge, end = getattr(level, near), getattr(level, far)
        gx, gy = level.group[x], level.group[y]
        inside = (edge[gx] != x) | (edge[gy] != y)
        same = level.symbols[x] == level.symbols[y]
        left_x, left_y = np.abs(end[gx] - x) + 1, np.abs(end[gy] - y) + 1
        move = np.where(inside & same, np.minimum(left_x, left_y), 0) * step
        at[moving], other[moving] = x + move, y + move
        up = ~inside | same & (left_x == left_y)
        stopped.append(moving[~up])
        moving = moving[up]
        at[moving], other[moving] = level.group[at[moving]], level.group[other[moving]]
    top, still = levels[-1].symbols, moving
    while len(still := still[top[at[still]] == top[other[still]]]):
        at[still] += step
        other[still] += step
    for level, joining in zip(levels[-2::-1], stopped[::-1]):
        edge, end = getattr(level, near), getattr(level, far)
        gx, gy = at[moving], other[moving]
        x, y = edge[gx], edge[gy]
        common = np.minimum(np.abs(end[gx] - x), np.abs(end[gy] - y)) + 1 if level.blocks else 1
        move = np.where(level.symbols[x] == level.symbols[y], common, 0) * step
        at[moving], other[moving] = x + move, y + move
        moving = np.concatenate([moving, joining])
    return np.abs(at - a)


def _grid(sizes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Text, period and place of all grid places with two whole periods behind them, about ``PLACES`` at once."""
    periods = sizes // LEAST_PERIODS
    text = np.repeat(np.arange(len(sizes)), periods)
    period = np.arange(len(text)) - np.repeat(np.cumsum(periods) - periods, periods) + 1
    places = sizes[text] // period - 1
    ends = np.cumsum(places)
    at = 0
    while at < len(text):
        done = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, done + PLACES, "right")))
        count = places[at:to]
        k = np.arange(ends[to - 1] - done) - np.repeat(ends[at:to] - done - count, count)
        q = np.repeat(period[at:to], count)
        yield np.repeat(text[at:to], count), q, k * q
        at = to


def _smallest_periods(found: np.ndarray) -> np.ndarray:
    """One column per text, start and length: a run is found once for every place in it and every multiple of its period."""
    text, start, length, q = found
    found = found[:, np.lexsort((q, length, start, text))]
    new = np.ones(found.shape[1], bool)
    new[1:] = (found[:3, 1:] != found[:3, :-1]).any(axis=0)
    return found[:, new]


def find_runs(words: np.ndarray, bounds: np.ndarray, least: int = LEAST_WORDS) -> tuple[np.ndarray, ...]:
    """Text, start, length and smallest period of every run in texts of numbered ``words``, in this order.

    A run is a stretch of at least ``least`` words and three periods that no neighbouring word extends.
    """
    sizes = np.diff(bounds)
    # A symbol that occurs once stands before, between and after the texts, so nothing agrees across them.
    line = np.full(len(words) + len(bounds), -1, np.int64)
    begin = bounds[:-1] + np.arange(1, len(bounds))
    line[np.arange(len(words)) + np.repeat(np.arange(1, len(bounds)), sizes)] = words
    walls = line == -1
    line[walls] = (words.max(initial=-1) + 1) + np.arange(walls.sum())
    levels = build_grammar(line, 4 * len(bounds))
    found: list[np.ndarray] = [np.zeros((4, 0), np.int64)]
    for text, q, place in _grid(sizes):
        at = begin[text] + place
        near = np.flatnonzero(line[at] == line[at + q])
        text, q, at = text[near], q[near], at[near]
        ahead = agreement(levels, at, at + q, 1)
        # The first grid place of a run has two more periods of it ahead.
        whole = ahead >= q
        text, q, at, ahead = text[whole], q[whole], at[whole], ahead[whole]
        behind = agreement(levels, at - 1, at + q - 1, -1)
        length = behind + q + ahead
        fits = length >= np.maximum(least, LEAST_PERIODS * q)
        found.append(_smallest_periods(np.stack([text, at - behind - begin[text], length, q])[:, fits]))
    text, start, length, q = found = _smallest_periods(np.concatenate(found, axis=1))
    return tuple(found[:, np.lexsort((q, start, text))])


def _collapse(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for texts in batches:
        runs, collapsed = [], []
        for part in slices(texts):
            words, bounds = split_words(part)
            text, start, length, period = find_runs(number_words(words), bounds)
            # Marks where dropped stretches begin and end; between them the sum is above zero.
            change = np.zeros(len(words) + 1, np.int64)
            np.add.at(change, bounds[text] + start + period, 1)
            np.add.at(change, bounds[text] + start + length, -1)
            dropped = np.cumsum(change[:-1]) > 0
            several = np.concatenate([[0], np.cumsum(dropped)])[bounds]
            for i, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
                kept = words[a:b]
                if several[i + 1] > several[i]:
                    kept = [word for word, gone in zip(kept, dropped[a:b].tolist()) if not gone]
                collapsed.append(b" ".join(kept).decode())
            fields = [pa.array(c, pa.int64()) for c in (start, length, period)]
            ends = pa.array(np.searchsorted(text, np.arange(len(bounds))), pa.int32())
            runs.append(pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays(fields, fields=list(_ARROW_RUN))))
        yield pa.StructArray.from_arrays(
            [pa.concat_arrays(runs) if runs else pa.array([], pa.list_(_ARROW_RUN)), pa.array(collapsed, pa.string())],
            ["runs", "text"])


def collapse_repetition(docs: DataFrame, text_col: str = "text", into: str = "repetition") -> DataFrame:
    """Add column ``into`` with the ``runs`` of every whole text, and its ``text`` with each run cut to its first period.

    Words are runs without white space, compared exactly. A run repeats its
    first ``period`` words at least three times over at least 24 words, and
    neither neighbour continues it; a part of a period may stand at its end.
    Runs have ``start`` (a word number from 0), ``length`` and ``period`` in words, ordered by start and period. In the new text
    the words that are left stand one space apart.

    A text that is NULL, empty or blank has no runs and an empty new text. Rows and other columns stay as they
    are; ``into`` must be a new name. A text is handled whole by one task, which needs some 400 bytes per word of it.
    """
    return docs.withColumn(into, F.arrow_udf(_collapse, f"struct<runs: array<{_RUN}>, text: string>")(F.col(text_col)))


def repetition_digests(docs: DataFrame) -> DataFrame:
    """Per ``doc_id``: the number of runs, the run that repeats most, and digests of all runs and of the collapsed text.

    The run that repeats most has the greatest exact ``length / period``, the
    first of them if several do; without runs its columns are NULL.
    """
    runs = F.col("repetition.runs")
    more = lambda best, run: F.when(best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"]), run).otherwise(best)
    best = F.aggregate(runs, F.lit(None).cast(_RUN), more)
    lines = F.transform(runs, lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    found = collapse_repetition(docs.select("doc_id", "text"), into="repetition")
    found = found.select("doc_id", F.size(runs).cast("bigint").alias("n_runs"), best.alias("best"),
                         F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
                         F.sha2(F.col("repetition.text"), 256).alias("collapsed_sha256"))
    exponent = F.floor(F.expr("1000 * best.length div best.period")).cast("bigint")
    return found.select("doc_id", "n_runs", "best.start", "best.length", "best.period", exponent.alias("exponent_milli"),
                        "runs_sha256", "collapsed_sha256")
