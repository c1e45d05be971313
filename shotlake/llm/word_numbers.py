"""Words of text batches as whole numbers, equal exactly where the words are."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def split_words(texts: pa.Array) -> tuple[list[bytes], np.ndarray]:
    """The words (runs without 0x20 and 0x09-0x0D) of all texts, NULL as empty, and each text's range of them."""
    parts = [(text or "").encode().split() for text in texts.to_pylist()]
    return [word for part in parts for word in part], np.concatenate([[0], np.cumsum([len(p) for p in parts], dtype=np.int64)])


def number(values: pa.Array | np.ndarray) -> np.ndarray:
    """A number from 0 for every different value, in the order in which they first occur."""
    return pa.array(values).dictionary_encode().indices.to_numpy().astype(np.int64)


def number_words(words: list[bytes]) -> np.ndarray:
    """The number of each word among the different ones."""
    return number(pa.array(words, pa.large_binary()))
