"""Token counts of whole texts, for budgets and length limits."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from shotlake.llm.encode import encode_texts, piece_counter
from shotlake.llm.encode import SLICE_BYTES
from shotlake.llm.text_batches import slices

LIMIT = 4096


def _counter(path: str) -> Callable:
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            if path.endswith(".model"):
                found = [piece_counter(path).count(part) for part in slices(texts, SLICE_BYTES)]
            else:
                found = [np.diff(bounds) for _, _, bounds in encode_texts(path, texts)]
            yield pa.array(np.concatenate([np.zeros(0, np.int64), *found]))

    return count


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = LIMIT, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """UTF-8 bytes and tokens of each text, and whether it has more than ``limit`` tokens.

    ``tokenizer`` is the path of a SentencePiece ``.model`` or a tokenizers
    ``.json`` that every executor can read. No begin, end or other special
    tokens are added, and texts are never cut. A NULL text counts as an empty one: no
    bytes, no tokens. Every row gives a row, repeats and NULL ids included; other columns are ignored.
    """
    n_tokens = F.arrow_udf(_counter(tokenizer), "bigint")
    text = F.coalesce(F.col(text_col), F.lit(""))
    return (docs.select(F.col(id_col), F.octet_length(text).cast("bigint").alias("n_bytes"), n_tokens(text).alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > limit))
