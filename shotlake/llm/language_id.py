"""Language identification by prediction by partial matching over bytes.

Each language has a tree of byte contexts with counts. The probability of a
byte comes from the longest context known; where a byte is new there, an
escape probability leads to the next shorter context. The language whose
frozen tree gives a text the shortest code is the answer.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window, functions as F

from shotlake.llm.text_batches import frugal, slices, text_bytes

UNKNOWN = "und"
#: Texts learned from per language, chosen by a hash of the text.
TRAINING_TEXTS = 4000
#: Sequences of ``ORDER + 1`` bytes kept per language, the most frequent ones; they take some 5 MB.
SEQUENCES = 1 << 18
ORDER = 3
_SCORE_BITS = 8.0
_SPACE = 32


def _folded() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    table[65:91] += 32
    table[9:14] = _SPACE
    return table


#: Bytes as they count: A-Z in lower case and white space as a space, all others as they are.
_BYTES = _folded()


def _codes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """For every byte, itself after the ``ORDER`` bytes before it, as one number; and the texts' bounds.

    A text begins as after spaces.
    """
    raw, bounds = text_bytes(texts)
    starts = bounds[:-1][np.diff(bounds) > 0]
    data = _BYTES[raw]
    codes = data.copy()
    for back in range(1, ORDER + 1):
        earlier = np.full(len(data), _SPACE, np.uint32)
        earlier[back:] = data[:-back]
        for near in range(back):
            at = starts + near
            earlier[at[at < len(data)]] = _SPACE
        codes |= earlier << np.uint32(8 * back)
    return codes, bounds


@frugal
def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lang = batch.column("lang")
        for name in pc.unique(lang).to_pylist():
            for part in slices(batch.column("text").filter(pc.equal(lang, name))):
                codes, n = np.unique(_codes(part)[0], return_counts=True)
                yield pa.RecordBatch.from_pydict({"lang": pa.array([name] * len(codes), pa.string()), "code": codes.astype(np.int64), "n": n})


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each wanted value stands among sorted keys, and whether it does."""
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


@dataclass
class Level:
    """Contexts of one length: code lengths in bits of the bytes seen in them, and of their escapes."""

    sequences: np.ndarray  # context and next byte, sorted
    bits: np.ndarray
    contexts: np.ndarray
    escapes: np.ndarray


def build_tree(codes: np.ndarray, counts: np.ndarray) -> list[Level]:
    """The context tree of a language from counted sequences, the empty context first.

    A byte seen ``n`` times among the ``t`` bytes of ``d`` kinds after a
    context gets ``n / (t + d)`` there, and the escape ``d / (t + d)`` is shared out by the context one byte shorter,
    in the end evenly among all bytes. Only contexts that occurred are stored.
    """
    tree: list[Level] = []
    for order in range(ORDER + 1):
        sequences, of = np.unique(codes.astype(np.int64) & ((1 << 8 * (order + 1)) - 1), return_inverse=True)
        n = np.bincount(of, counts)
        contexts, of = np.unique(sequences >> 8, return_inverse=True)
        total, kinds = np.bincount(of, n), np.bincount(of)
        shorter = 1 / 256 if not tree else np.exp2(-tree[-1].bits[np.searchsorted(tree[-1].sequences, sequences & ((1 << 8 * order) - 1))])
        chance = (n + kinds[of] * shorter) / (total + kinds)[of]
        tree.append(Level(sequences.astype(np.uint32), -np.log2(chance), contexts.astype(np.uint32), -np.log2(kinds / (total + kinds))))
    return tree


def code_bits(tree: list[Level], codes: np.ndarray) -> np.ndarray:
    """The code length of each sequence's last byte after the bytes before it."""
    bits, open_ = np.zeros(len(codes)), np.arange(len(codes))
    for order in range(ORDER, -1, -1):
        level, sequence = tree[order], codes[open_] & np.uint32((1 << 8 * (order + 1)) - 1)
        at, seen = _find(level.sequences, sequence)
        bits[open_[seen]] += level.bits[at[seen]]
        open_, context = open_[~seen], sequence[~seen] >> np.uint32(8)
        at, known = _find(level.contexts, context)
        bits[open_[known]] += level.escapes[at[known]]
    bits[open_] += 8
    return bits


@dataclass
class Model:
    """A frozen context tree per language."""

    languages: list[str]
    trees: list[list[Level]]

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Bits that each language's statistics need for each whole text."""
        codes, bounds = _codes(texts)
        out = np.zeros((len(texts), len(self.languages)))
        if len(codes):
            # A sequence is looked up once, however often it occurs.
            order = np.argsort(codes)
            new = np.concatenate([[True], np.diff(codes[order]) != 0])
            owner, of = np.repeat(np.arange(len(texts)), np.diff(bounds))[order], np.cumsum(new) - 1
            distinct = codes[order[new]]
            for k, tree in enumerate(self.trees):
                out[:, k] = np.bincount(owner, code_bits(tree, distinct)[of], len(texts))
        return out


def build_model(counts: dict[str, tuple[np.ndarray, np.ndarray]]) -> Model:
    """The frozen model of ``{language: (sequences, counts)}``."""
    languages = sorted(counts)
    return Model(languages, [build_tree(*counts[language]) for language in languages])


def learn_languages(labelled: DataFrame, texts: int = TRAINING_TEXTS) -> Model:
    """Learn from ``lang`` and whole ``text`` values of at most about ``texts`` different texts per language.

    Rows with a NULL text or language teach nothing, and copies teach once. The texts are those with the
    smallest hashes; a language with fewer texts gives all. Counting runs in
    the executors; at most ``SEQUENCES`` counts per language return.
    """
    rows = labelled.select("text", "lang").filter("text is not null and lang is not null")
    sizes = {r.lang: r["count"] for r in rows.select("lang", F.xxhash64("text")).distinct().groupBy("lang").count().collect()}
    share = F.lit(1.0)
    for lang, n in sizes.items():
        share = F.when(F.col("lang") == lang, texts / n).otherwise(share)
    chosen = rows.filter(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < share * (1 << 30)).distinct()
    found = chosen.mapInArrow(_count, "lang string, code bigint, n bigint").groupBy("lang", "code").agg(F.sum("n").alias("n"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "code"))
    table = found.withColumn("place", place).filter(F.col("place") <= SEQUENCES).drop("place").toArrow()
    lang = table.column("lang")
    parts = {name: table.filter(pc.equal(lang, name)) for name in pc.unique(lang).to_pylist()}
    return build_model({k: (t.column("code").to_numpy(), t.column("n").to_numpy()) for k, t in parts.items()})


def _predictor(shared) -> Callable:
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = shared.value
        names = np.array([*model.languages, UNKNOWN], object)
        for texts in batches:
            found, scores = [], []
            for part in slices(texts):
                lettered = pc.match_substring_regex(part, r"\p{L}").to_numpy(zero_copy_only=False)
                if not model.languages:
                    lettered[:] = False
                bits = model.code_lengths(part) if model.languages else np.zeros((len(part), 1))
                best = np.where(lettered, bits.argmin(1), len(model.languages))
                lead = np.exp2(-np.minimum((bits - bits.min(1, keepdims=True)) / _SCORE_BITS, 1000)).sum(1)
                found.append(names[best])
                scores.append(np.where(lettered, 1 / lead, 0.0))
            yield pa.StructArray.from_arrays([pa.array(np.concatenate([np.zeros(0, object), *found]), pa.string()),
                                              pa.array(np.concatenate([np.zeros(0), *scores]))], ["lang", "score"])

    return frugal(predict)


def identify_language(docs: DataFrame, model: Model, text_col: str = "text", into: str = "language") -> DataFrame:
    """Add column ``into`` with the predicted ``lang`` of every whole text and a ``score`` from 0 to 1.

    A text that is NULL or has no letter is ``und`` with score 0, as is every text when nothing was learned. The score
    is the share of the best language among all, with a bit of code length counted as an eighth. Ties go to the language first in
    the alphabet. Rows and other columns stay as they are; ``into`` must be a new name.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return docs.withColumn(into, F.arrow_udf(_predictor(shared), "struct<lang: string, score: double>")(F.col(text_col)))


def held_out_languages(docs: DataFrame) -> DataFrame:
    """Predict every document's language with a model learned from two thirds of the ids; mark the other third.

    Rows with a NULL id get a prediction, but teach nothing, and their mark is NULL.
    """
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = learn_languages(docs.filter(~held_out))
    return identify_language(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), F.col("language.lang").alias("lang_pred"), F.col("language.score").alias("score"))
