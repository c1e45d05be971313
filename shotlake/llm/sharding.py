"""Documents dealt to shards of even size that keep linked documents together."""

from __future__ import annotations

import heapq
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from shotlake.llm.components import saved
from shotlake.operators.ranking import rank_within_groups

SHARDS = 24
ROUNDS = 12
#: Documents levelled out together; each such block ends within about its smallest document of even.
BLOCK_DOCS = 10_000
_U32 = float(1 << 32)


def _chance(*salt) -> F.Column:
    """A number from 0 to 1 that depends on the document and ``salt`` only."""
    return F.pmod(F.xxhash64("id", *map(F.lit, salt)), F.lit(1 << 32)) / _U32


def _loads(labels: DataFrame, shards: int) -> np.ndarray:
    out = np.zeros(shards)
    for r in labels.groupBy("shard").agg(F.sum("size").alias("size")).collect():
        out[r.shard] = r["size"]
    return out


def _pick(values: list[float], index: F.Column) -> F.Column:
    return F.element_at(F.array(*[F.lit(float(v)) for v in values]), index + 1)


def _gather(linked: DataFrame, links: DataFrame, shards: int, share: float, rounds: int) -> DataFrame:
    """Label propagation: ``linked`` (``id``, ``size``) with the ``shard`` that most linked documents share.

    Every round, a document asks for the shard, among those with room, that
    holds most of the documents it is linked with. Requests are granted by
    lot, as many as fit the shard's quota.
    """
    labels = saved(linked.withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int")))
    for turn in range(rounds):
        room = np.maximum(share - _loads(labels, shards), 0)
        open_ = [float(r > 0.001 * share) for r in room]
        member = links.join(labels.select("id", "shard"), "id")
        held = member.groupBy("key").agg(*[F.count_if(F.col("shard") == s).alias(f"s{s}") for s in range(shards)])
        votes = links.join(held, "key").groupBy("id").agg(
            F.array(*[F.sum(f"s{s}") for s in range(shards)]).alias("votes"), F.min(F.xxhash64("key")).alias("turn"))
        # Linked documents break ties in the same order, so that they meet instead of changing places.
        claim = lambda v, i: F.struct(v.alias("n"), F.pmod(i + F.col("turn"), F.lit(shards)).alias("first"), i.alias("to"))
        wish = F.array_max(F.transform("votes", lambda v, i: claim(v * _pick(open_, i), i)))
        now = claim(F.element_at("votes", F.col("shard") + 1).cast("double"), F.col("shard"))
        asks = labels.join(votes, "id").withColumn("wish", wish).withColumn(
            "to", F.when((F.col("wish.n") > 0) & (F.col("wish") > now), F.col("wish.to")))
        asks = saved(asks.select("id", "size", "shard", "to"))
        asked = _loads(asks.filter("to is not null").select("size", F.col("to").alias("shard")), shards)
        if not asked.any():
            break
        granted = np.minimum(room / np.maximum(asked, 1), 1)
        moves = F.col("to").isNotNull() & (_chance("move", turn) < _pick(granted, F.coalesce("to", F.lit(0))))
        labels = saved(asks.select("id", "size", F.when(moves, F.col("to")).otherwise(F.col("shard")).alias("shard")))
    return labels


def _leveller(loads: list[float]) -> Callable:
    def level(rows: pd.DataFrame) -> pd.DataFrame:
        """Largest documents first, each to the shard with least so far."""
        rows = rows.sort_values(["size", "id"], ascending=[False, True])
        heap = [(load, s) for s, load in enumerate(loads)]
        heapq.heapify(heap)
        chosen = []
        for size in rows["size"].tolist():
            load, s = heap[0]
            chosen.append(s)
            heapq.heapreplace(heap, (load + size, s))
        return pd.DataFrame({"id": rows["id"], "size": rows["size"], "shard": np.array(chosen, np.int32)})

    return level


def assign_shards(docs: DataFrame, links: DataFrame, shards: int = SHARDS, rounds: int = ROUNDS) -> DataFrame:
    """``id, size, shard``: every row of ``docs`` (``id``, ``size`` > 0) in one of ``shards`` shards of near equal size.

    ``links`` has a row ``id, key`` for each key of a document; documents
    that share a key belong together. A key needs no fitting shard: its documents fill as many as they must. Rows that repeat
    an id are separate rows of the same document and may part. Rows without links, or with a NULL id, only fill up.

    Linked documents move first, by label propagation under quotas. What lies
    above an even share is released again, and with all other documents levels the shards out.
    """
    share = (docs.agg(F.sum("size")).first()[0] or 0) / shards
    several = links.filter("id is not null and key is not null").groupBy("key").count().filter("count > 1")
    links = saved(links.join(several.select("key"), "key").select("id", "key").distinct())
    bound = docs.join(links.select("id").distinct(), "id", "left_semi")
    free = docs.join(links.select("id").distinct(), "id", "left_anti").select("id", "size")
    placed = _gather(bound, links, shards, share, rounds)
    loads = _loads(placed, shards)
    keep = np.where(loads > share, 0.995 * share / np.maximum(loads, 1), 1.0)
    placed = saved(placed.withColumn("stays", _chance("stay") < _pick(keep, F.col("shard"))))
    kept = placed.filter("stays").select("id", "size", "shard")
    pool = saved(free.unionByName(placed.filter("not stays").select("id", "size")))
    blocks = pool.count() // BLOCK_DOCS + 1
    start = (_loads(kept, shards) / blocks).tolist()
    block = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(blocks))
    dealt = pool.groupBy(block).applyInPandas(_leveller(start), "id bigint, size bigint, shard int")
    return kept.unionByName(dealt)


def shard_by_text(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Shards of near equal bytes that keep documents of equal text together, with a gapless ``slot`` in each.

    A document counts its UTF-8 bytes (a NULL text none) and 8 more. Slots follow ``doc_id``. NULL texts are linked with nothing.
    Every row is a document of its own, also where ``doc_id`` is NULL or repeats.
    """
    text = F.coalesce("text", F.lit(""))
    rows = saved(docs.select(F.monotonically_increasing_id().alias("id"), F.col("doc_id").cast("bigint").alias("doc_id"),
                             (F.octet_length(text) + F.lit(8).cast("bigint")).alias("size"),
                             F.crc32(text).alias("text_crc32"), F.unhex(F.md5("text")).alias("key")))
    placed = assign_shards(rows.select("id", "size"), rows.select("id", "key"), shards)
    named = placed.join(rows.select("id", "doc_id", "text_crc32"), "id")
    ranked = rank_within_groups(named, ["shard"], [F.col("doc_id"), F.col("id")])
    return ranked.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                         (F.col("rank") - 1).alias("slot"), F.lit(None).cast("int").alias("grown_shard"))
