"""Exact nearest vectors by inner product, with most candidates ruled out by a table of pivot distances."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from shotlake.llm.components import saved

PIVOTS = 32
SCALE = 256
#: Queries sent to all tasks at once.
QUERY_BLOCK = 4096
_CHUNK = 512
#: Below it, sums of products of whole numbers are exact in doubles.
_EXACT = float(1 << 53)
_LONG = (1 << 63) - 1
_HITS = "query_id bigint, vec_id bigint, score bigint"


def _pivot_table(shared) -> Callable:
    """For each vector of whole numbers, its distance to every pivot of its length."""
    def measure(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pivots = {n: np.array(rows, np.float64).reshape(len(rows), n) for n, rows in shared.value.items()}
        for vectors in batches:
            with np.errstate(all="ignore"):
                rows = [np.sqrt(((pivots[len(v)] - np.array(v, np.float64)) ** 2).sum(1)) if len(v) in pivots else []
                        for v in vectors.to_pylist()]
            yield pa.array(rows, pa.list_(pa.float64()))

    return measure


def _by_length(rows: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Vectors of one length at a time: ids, vectors and pivot distances."""
    length = rows.column("n").to_numpy()
    for n in np.unique(length).tolist():
        part = rows.filter(pa.array(length == n))
        vectors, far = (np.array(part.column(c).to_pylist(), np.float64).reshape(len(part), -1) if n else np.zeros((len(part), 0)) for c in ("v", "far"))
        yield n, part.column("id").to_numpy(), vectors, far


def _scores(vectors: np.ndarray, sizes: np.ndarray, v: np.ndarray, size: float) -> np.ndarray:
    """Exact inner products with ``v``; ``sizes`` and ``size`` are the vectors' lengths. What exceeds a long is cut to its range."""
    # No partial sum exceeds the product of both lengths.
    safe = sizes * size < _EXACT
    out = np.zeros(len(vectors), np.int64)
    out[safe] = (vectors[safe] @ v).astype(np.int64)
    whole = [int(x) for x in v] if not safe.all() else []
    for i in np.flatnonzero(~safe):
        out[i] = max(-_LONG - 1, min(_LONG, sum(int(a) * b for a, b in zip(vectors[i], whole))))
    return out


def _search(shared, k: int) -> Callable:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The best ``k`` of the task's candidates for every query of the block, carried along from batch to batch."""
        queries = shared.value
        best = {n: [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(ids) for n, (ids, *_) in queries.items()}
        for batch in batches:
            for n, ids, vectors, table in _by_length(batch):
                if n in queries:
                    with np.errstate(all="ignore"):
                        best[n] = _better(best[n], queries[n], ids, vectors, table, k)
        for n, found in best.items():
            sizes = [len(f) for f, _ in found]
            yield pa.RecordBatch.from_pydict({
                "query_id": np.repeat(queries[n][0], sizes),
                "vec_id": np.concatenate([np.zeros(0, np.int64), *(f for f, _ in found)]),
                "score": np.concatenate([np.zeros(0, np.int64), *(s for _, s in found)])})

    return search


def _better(best: list, queries: tuple, ids: np.ndarray, vectors: np.ndarray, table: np.ndarray, k: int) -> list:
    norms, out = (vectors ** 2).sum(1), []
    sizes = np.sqrt(norms)
    for query, v, far, (best_ids, scores) in zip(*queries, best):
        norm = v @ v
        least = np.abs(table - far).max(1) if table.shape[1] else np.zeros(len(ids))
        # |q - x| >= least, so q.x <= (|q|^2 + |x|^2 - least^2) / 2; the margin covers rounding.
        most = (norms + norm - least ** 2) / 2 + 1e-9 * (norms + norm) + 0.5
        most[np.isnan(most)] = np.inf
        if len(scores) == k:
            open_ = np.flatnonzero((most >= scores[-1]) & (ids != query))
        else:
            open_ = np.flatnonzero(ids != query)
        open_ = open_[np.argsort(-most[open_], kind="stable")]
        for at in range(0, len(open_), _CHUNK):
            part = open_[at:at + _CHUNK]
            if len(scores) == k and most[part[0]] < scores[-1]:
                break
            best_ids, scores = np.concatenate([best_ids, ids[part]]), np.concatenate([scores, _scores(vectors[part], sizes[part], v, np.sqrt(norm))])
            # Scores are negated as ~s, which no long overflows.
            first = np.lexsort((best_ids, ~scores))[:k]
            best_ids, scores = best_ids[first], scores[first]
        out.append((best_ids, scores))
    return out


def top_inner_products(vectors: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id",
                       vector_col: str = "embedding", query_block: int = QUERY_BLOCK) -> DataFrame:
    """The ``k`` highest inner products of every query row with all other rows, ties to the smaller id.

    Components count as ``floor(256 * x)``. Returns ``query_id``, ``rank``
    (from 1), ``vec_id`` and ``score``; fewer rows when there are fewer
    others. Rows whose id, vector or any component is NULL take no part, nor do vectors with a
    component whose 256-fold isn't finite. Vectors are compared with those of their own length, empty ones too. Scores are exact and end
    at the range of a long. Rows that repeat an id count once, by their smallest vector. Other columns are ignored.

    Queries go to all tasks in blocks of bounded size, and the candidates stay where they are. There,
    candidates are scored in order of their upper bounds until no bound reaches the ``k``-th score so far.
    """
    x = F.col(vector_col)
    scaled = F.transform(x, lambda c: c.cast("double") * SCALE)
    usable = F.forall(scaled, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    # Doubles of 2**52 or more are whole numbers.
    whole = F.transform(scaled, lambda c: F.when(F.abs(c) < float(1 << 52), F.floor(c).cast("double")).otherwise(c))
    rows = vectors.select(F.col(id_col).cast("bigint").alias("id"), F.when(usable, whole).alias("v"),
                          F.coalesce(is_query, F.lit(False)).alias("asks")).filter("id is not null and v is not null")
    rows = saved(rows.groupBy("id").agg(F.min("v").alias("v"), F.max("asks").alias("asks")).withColumn("n", F.size("v")))

    place = F.row_number().over(Window.partitionBy("n").orderBy(F.xxhash64("id"), "id"))
    pivots: dict[int, list] = {}
    for r in rows.withColumn("place", place).filter(F.col("place") <= PIVOTS).limit(100 * PIVOTS).collect():
        pivots.setdefault(r.n, []).append(r.v)
    spark = vectors.sparkSession
    measure = F.arrow_udf(_pivot_table(spark.sparkContext.broadcast(pivots)), "array<double>")
    rows = saved(rows.withColumn("far", measure("v"))).select("id", "v", "far", "n", "asks")

    blocks = rows.filter("asks").count() // query_block + 1
    hits = []
    for b in range(blocks):
        asked = rows.filter("asks").filter(F.pmod(F.xxhash64("id"), F.lit(blocks)) == b).toArrow()
        queries = {n: columns for part in asked.combine_chunks().to_batches() for n, *columns in _by_length(part)}
        hits.append(saved(rows.mapInArrow(_search(spark.sparkContext.broadcast(queries), k), _HITS)))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    found = reduce(DataFrame.unionByName, hits).withColumn("rank", rank)
    return found.filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
