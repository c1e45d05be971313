"""Quality rules learned from labelled documents: an ordered list of readable threshold conditions.

Statistics of every text are measured once. From those of labelled documents,
sequential covering learns one rule after another: a rule grows by the
threshold that tells poor from good best, is pruned on documents that it
didn't grow on, and takes the documents that it covers out of the next rule's sight. The
list becomes one conditional expression over the statistics.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from shotlake.llm.text_batches import part_sums, slices, text_bytes
from shotlake.llm.word_numbers import number, number_words, split_words

SYMBOLS = b"#*$%&|<>"
#: Labelled documents learned from, those with the smallest hashes of their ids.
LABELLED_ROWS = 20_000
#: Share of poor documents that a rule must reach among those that it covers and didn't grow on.
LEAST_PRECISION = 0.9
LEAST_COVERED = 5
MOST_CONDITIONS = 4

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_commonest_word",
          "n_capitals", "n_digits", "n_marks"]
#: What rules look at, by name; a text without words counts as one of one word.
MEASURES = {
    "words": "n_words",
    "word_length": "word_chars / greatest(n_words, 1)",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "marks_per_word": "n_marks / greatest(n_words, 1)",
    "capitals_per_word": "n_capitals / greatest(n_words, 1)",
    "digits_per_word": "n_digits / greatest(n_words, 1)",
    "repeated_lines": "n_dup_lines / greatest(n_lines, 1)",
    "repeated_words": "n_repeat_words / greatest(n_words, 1)",
    "commonest_word": "n_commonest_word / greatest(n_words, 1)",
    "words_per_line": "n_words / greatest(n_lines, 1)",
}


def _byte_class(members: bytes) -> np.ndarray:
    table = np.zeros(256, np.int64)
    table[list(members)] = 1
    return table


_SPACE = bytes([0x20, *range(0x09, 0x0E)])
_BYTE_CLASSES = {
    # Every character has one byte outside 0x80-0xBF.
    "word_chars": 1 - _byte_class(bytes(range(0x80, 0xC0)) + _SPACE),
    "n_symbols": _byte_class(SYMBOLS),
    "n_capitals": _byte_class(bytes(range(0x41, 0x5B))),
    "n_digits": _byte_class(bytes(range(0x30, 0x3A))),
    "n_marks": _byte_class(bytes([*range(0x21, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x7F)])),
}


def _lines(text: str | None) -> tuple[int, int]:
    """Lines with a word, and those among them that equal an earlier one."""
    lines = [line for line in (text or "").encode().split(b"\n") if line and not line.isspace()]
    return len(lines), len(lines) - len(set(lines))


def _repeated_words(words: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Marks the words in windows of three that occur twice or more in their text."""
    at = np.flatnonzero(owner[2:] == owner[:-2])
    window = number(words[at] * (words.max(initial=0) + 1) + words[at + 1])
    window = number(window * (words.max(initial=0) + 1) + words[at + 2])
    window = number(window * (owner.max(initial=0) + 1) + owner[at])
    again = at[np.bincount(window, minlength=1)[window] > 1]
    marked = np.zeros(len(words), np.int64)
    for k in range(3):
        marked[again + k] = 1
    return marked


def _measure(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for texts in batches:
        parts = []
        for part in slices(texts):
            words, bounds = split_words(part)
            numbers, owner = number_words(words), np.repeat(np.arange(len(part)), np.diff(bounds))
            raw, ends = text_bytes(part)
            lines = np.array([_lines(text) for text in part.to_pylist()], np.int64).reshape(-1, 2)
            kinds = numbers.max(initial=0) + 1
            word_of_text, times = np.unique(owner * kinds + numbers, return_counts=True)
            commonest = np.zeros(len(part), np.int64)
            np.maximum.at(commonest, word_of_text // kinds, times)
            found = {name: part_sums(table[raw], ends) for name, table in _BYTE_CLASSES.items()}
            found |= {"n_words": np.diff(bounds), "n_lines": lines[:, 0], "n_dup_lines": lines[:, 1],
                      "n_commonest_word": commonest,
                      "n_repeat_words": part_sums(_repeated_words(numbers, owner), bounds)}
            parts.append(pa.StructArray.from_arrays([pa.array(found[name], pa.int64()) for name in COUNTS], COUNTS))
        yield pa.concat_arrays(parts) if parts else pa.array([], pa.struct([(name, pa.int64()) for name in COUNTS]))


def text_statistics(docs: DataFrame, text_col: str = "text", into: str = "statistics") -> DataFrame:
    """Add column ``into`` with the counts named in ``COUNTS`` for every whole text; all are 0 for a NULL text.

    Words are runs without white space. ``word_chars`` counts the characters in them, ``n_symbols`` the characters
    ``# * $ % & | < >``, ``n_dup_lines`` the lines with a word that equal an earlier line, and ``n_repeat_words`` the
    words in three-word windows that occur more than once in the text. ``n_commonest_word`` is how often the text's most
    frequent word occurs, ``n_capitals``, ``n_digits`` and ``n_marks`` count ASCII characters. ``into`` must be a new name.
    """
    kind = ", ".join(f"{name}: bigint" for name in COUNTS)
    return docs.withColumn(into, F.arrow_udf(_measure, f"struct<{kind}>")(F.col(text_col)))


@dataclass(frozen=True)
class Condition:
    """One threshold on a measure."""

    measure: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.measure} {'>=' if self.above else '<'} {self.threshold:.6g}"

    def column(self, statistics: str) -> Column:
        value = F.expr(re.sub("|".join(COUNTS), rf"{statistics}.\g<0>", MEASURES[self.measure]))
        return value >= self.threshold if self.above else value < self.threshold

    def covers(self, values: np.ndarray) -> np.ndarray:
        column = values[:, list(MEASURES).index(self.measure)]
        return column >= self.threshold if self.above else column < self.threshold


Rule = tuple[Condition, ...]


def _covered(rule: Rule, values: np.ndarray) -> np.ndarray:
    return reduce(np.logical_and, (c.covers(values) for c in rule), np.ones(len(values), bool))


def _best_condition(values: np.ndarray, poor: np.ndarray) -> tuple[float, Condition | None]:
    """The threshold with the greatest gain: poor rows kept, times the bits saved in telling each that it's poor."""
    best: tuple[float, Condition | None] = (1e-9, None)
    before = np.log2(poor.mean())
    for k, measure in enumerate(MEASURES):
        for above in (True, False):
            order = np.argsort(-values[:, k] if above else values[:, k], kind="stable")
            ranked, hits = values[order, k], np.cumsum(poor[order])
            # A cut is possible where the value changes, and lies in the middle.
            cuts = np.flatnonzero(ranked[1:] != ranked[:-1])
            share = hits[cuts] / (cuts + 1)
            gain = np.where(share > 0, hits[cuts] * (np.log2(np.maximum(share, 1e-9)) - before), 0)
            if len(cuts) and gain.max() > best[0]:
                at = cuts[gain.argmax()]
                best = (gain.max(), Condition(measure, above, float((ranked[at] + ranked[at + 1]) / 2)))
    return best


def _grow(values: np.ndarray, poor: np.ndarray) -> Rule:
    rule: Rule = ()
    while len(rule) < MOST_CONDITIONS and poor.any() and not poor.all():
        found = _best_condition(values, poor)[1]
        if found is None:
            break
        rule += (found,)
        inside = found.covers(values)
        values, poor = values[inside], poor[inside]
    return rule


def _prune(rule: Rule, values: np.ndarray, poor: np.ndarray) -> tuple[Rule, float]:
    """The beginning of the rule that is worth most on other rows, and its precision there."""
    best: tuple[float, Rule, float] = (-1.0, (), 0.0)
    for n in range(1, len(rule) + 1):
        inside = _covered(rule[:n], values)
        precision = poor[inside].mean() if inside.sum() >= LEAST_COVERED else 0.0
        # Worth: poor rows caught less good rows lost, as a share of all; a precision too low is worth nothing.
        worth = (2 * precision - 1) * inside.sum() / max(len(values), 1) if precision >= LEAST_PRECISION else -1.0
        best = max(best, (worth, rule[:n], precision), key=lambda b: b[0])
    return best[1], best[2]


def cover(values: np.ndarray, poor: np.ndarray) -> list[Rule]:
    """Rules for ``poor`` rows of measured ``values`` (in the order of ``MEASURES``), by sequential covering.

    Every third row is kept from growing and used for pruning. Learning ends when a rule covers too few of those or is
    right too rarely.
    """
    rules: list[Rule] = []
    held = np.arange(len(values)) % 3 == 2
    while poor[~held].any():
        rule, precision = _prune(_grow(values[~held], poor[~held]), values[held], poor[held])
        if not rule:
            break
        rules.append(rule)
        rest = ~_covered(rule, values)
        values, poor, held = values[rest], poor[rest], held[rest]
    return rules


def learn_rules(docs: DataFrame, labels: DataFrame, rows: int = LABELLED_ROWS) -> list[Rule]:
    """Learn from documents whose ``quality`` in ``labels`` is 0 (poor) or 1 (good), at most ``rows`` of them.

    Those with the smallest hashes of ``doc_id`` are taken. Labels without an id or a quality teach nothing; an id
    labelled both ways counts as good. No rule is learned without poor documents.
    """
    chosen = labels.filter("doc_id is not null and quality is not null").groupBy("doc_id").agg((F.max("quality") == 0).alias("poor"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    measured = text_statistics(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")).select("doc_id", "poor", "statistics.*")
    # Repeated ids could add rows without end.
    found = measured.select("doc_id", "poor", *[F.expr(e).cast("double").alias(m) for m, e in MEASURES.items()]).orderBy(
        F.xxhash64("doc_id"), *MEASURES).limit(rows).toArrow()
    values = np.column_stack([found.column(m).to_numpy() for m in MEASURES])
    return cover(values, found.column("poor").to_numpy().astype(bool))


def is_poor(rules: list[Rule], statistics: str = "statistics") -> Column:
    """The rules as one conditional expression: the first that holds makes a document poor, else it's good."""
    verdict = F
    for rule in rules:
        verdict = verdict.when(reduce(Column.__and__, (c.column(statistics) for c in rule)), F.lit(True))
    return verdict.otherwise(F.lit(False)) if rules else F.lit(False)


def judge_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Statistics of every document and whether it is ``kept``.

    A document fails the base rule (``base_failed``) with fewer than 50 words, or if more than half of them stand in repeated
    three-word windows. The others are judged by rules learned from ``labels``. NULL texts fail.
    """
    rules = learn_rules(docs, labels)
    found = text_statistics(docs.select("doc_id", "text"))
    failed = F.expr("statistics.n_words < 50 or 100 * statistics.n_repeat_words > 50 * statistics.n_words")
    return found.select("doc_id", *[f"statistics.{c}" for c in COUNTS[:5]], failed.alias("base_failed"),
                        (~failed & ~is_poor(rules)).alias("kept"))
