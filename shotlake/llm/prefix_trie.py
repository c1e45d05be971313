"""The trie of conversation beginnings: which conversations share their first turns, and what sharing them saves.

Every distinct sequence of first turns is a node, named by a digest that
chains the digests of its turns. Counts per node are ordinary aggregations. Sums over whole
subtrees are made in shards of conversations: a minimal perfect hash gives the nodes of a shard
slots in flat arrays, and values move from slot to parent slot, deepest
nodes first. The shards' sums are then added up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from shotlake.llm.components import saved
from shotlake.llm.minimal_hash import MinimalHash
from shotlake.operators.joins import bounded_broadcast

ROOT = bytes(16)
#: Turns whose nodes make one shard.
SHARD_TURNS = 200_000
#: Parents with more children are joined to them by broadcast.
CROWDED = 10_000
#: Conversation ids joined into one text before they are hashed.
IDS_TOGETHER = 1000
_STEP = "conv_id bigint, depth bigint, node binary, parent binary, weight bigint, ends boolean"


def _chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The node of every turn of conversations in order, and a root node for each conversation."""
    names = [field.split()[0] for field in _STEP.split(", ")]
    kinds = [pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.int64(), pa.bool_()]
    now, depth, node, steps = None, 0, ROOT, []
    for batch in batches:
        for conv, turn, weight in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "turn", "weight"))):
            if conv != now:
                if steps:
                    steps[-1][5] = True
                now, depth, node = conv, 0, ROOT
                steps.append([conv, 0, ROOT, None, 0, False])
            if turn is not None:
                parent, depth = node, depth + 1
                node = hashlib.blake2b(parent + turn, digest_size=16).digest()
                steps.append([conv, depth, node, parent, weight, False])
        # The last step waits until it is known whether its conversation goes on.
        if len(steps) > 1:
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*steps[:-1]), kinds)], names)
            steps = steps[-1:]
    if steps:
        steps[-1][5] = True
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*steps), kinds)], names)


def _keys(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint64).reshape(-1, 2)


def _subtree_sums(steps: pa.Table) -> pa.Table:
    """Sums of ``leaf`` and ``saved`` over the subtrees of all nodes of a shard."""
    nodes = steps.column("node").combine_chunks()
    distinct = nodes.unique()
    table = MinimalHash(_keys(distinct))
    slot = table.slots(_keys(nodes))
    size = len(distinct)
    depth, parent, sums = np.zeros(size, np.int64), np.zeros(size, np.int64), np.zeros((size, 2), np.int64)
    depth[slot] = steps.column("depth").to_numpy()
    parent[slot] = table.slots(_keys(steps.column("parent").combine_chunks().fill_null(ROOT)))
    # A node's own values come with one of its steps only, in one of the shards.
    for k, name in enumerate(["leaf", "saved"]):
        np.add.at(sums[:, k], slot, steps.column(name).to_numpy())
    order = np.argsort(-depth, kind="stable")
    cuts = np.flatnonzero(np.diff(depth[order])) + 1
    for level in np.split(order, cuts)[:-1]:
        np.add.at(sums, parent[level], sums[level])
    keys = np.ascontiguousarray(table.keys)
    return pa.table({"node": pa.array([k.tobytes() for k in keys], pa.binary()), "n_leaves": sums[:, 0], "saved": sums[:, 1]})


def _join_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ids of each node in order, comma-joined, up to ``IDS_TOGETHER`` in one text."""
    node, ids, out = None, [], []
    for batch in batches:
        for key, conv in zip(batch.column("node").to_pylist(), batch.column("conv_id").to_pylist()):
            if key != node or len(ids) == IDS_TOGETHER:
                if ids:
                    out.append((node, ids[0], ",".join(map(str, ids))))
                node, ids = key, []
            ids.append(conv)
        if out:
            yield _id_texts(out)
            out = []
    if ids:
        yield _id_texts([(node, ids[0], ",".join(map(str, ids)))])


def _id_texts(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), (pa.binary(), pa.int64(), pa.string()))], ["node", "first", "ids"])


def _hash_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The SHA-256 of each node's joined ids, fed text by text."""
    node, digest = None, None
    for batch in batches:
        done = []
        for key, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist()):
            if key == node:
                digest.update(b"," + ids.encode())
            else:
                if digest:
                    done.append((node, digest.hexdigest()))
                node, digest = key, hashlib.sha256(ids.encode())
        yield pa.RecordBatch.from_pydict({"node": pa.array([d[0] for d in done], pa.binary()), "ends_sha256": pa.array([d[1] for d in done], pa.string())})
    if digest:
        yield pa.RecordBatch.from_pydict({"node": pa.array([node], pa.binary()), "ends_sha256": [digest.hexdigest()]})


def ends_digest(ends: DataFrame) -> DataFrame:
    """Per ``node``: the SHA-256 of its ``conv_id`` values in ascending order, comma-joined.

    A node at which a large share of all conversations ends is split over tasks where its ids are
    joined into texts; only the hash itself reads these one after another.
    """
    joined = (ends.select("node", "conv_id").repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id")
              .mapInArrow(_join_ids, "node binary, first bigint, ids string"))
    return (joined.repartition("node").sortWithinPartitions("node", "first")
            .mapInArrow(_hash_ids, "node binary, ends_sha256 string"))


def conversation_steps(turns: DataFrame, conversations: DataFrame | None = None, weight: Column | None = None) -> DataFrame:
    """Every beginning of every conversation: ``conv_id, depth, node, parent, weight, ends``.

    Turns are ordered by ``turn`` (NULL first), ties by role and text; a NULL role or text counts as empty. Depth 0 is the root,
    which every conversation has. ``conversations`` may list ids of conversations without any turn.
    ``weight`` is a number per turn, by default the characters of its text. ``ends`` marks a conversation's last
    step. Rows without a conversation id are left out.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    digest = F.unhex(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256))
    rows = turns.select(F.col("conv_id").cast("bigint").alias("conv_id"), F.col("turn").alias("place"), digest.alias("turn"),
                        F.coalesce(weight if weight is not None else F.length(text), F.lit(0)).cast("bigint").alias("weight"),
                        role.alias("role"), F.xxhash64(text).alias("text"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("bigint").alias("conv_id")), allowMissingColumns=True)
    # The root of a conversation comes first; rows without a turn add nothing else.
    rows = rows.filter("conv_id is not null").repartition("conv_id").sortWithinPartitions("conv_id", "place", "role", "text", "turn")
    return rows.select("conv_id", "turn", "weight").mapInArrow(_chain, _STEP)


def prefix_trie(steps: DataFrame) -> DataFrame:
    """One row per node of the trie of :func:`conversation_steps` (a saved table).

    ``node``; ``conv_id``, its smallest conversation; ``depth``; ``parent_conv_id`` (NULL at the root); ``n_convs``,
    the conversations that begin with it; ``n_children``; ``n_leaves``, the nodes without children in its subtree,
    itself included; ``saved_tokens``, the sum over its subtree of ``(n_convs - 1) * weight``: what is saved by
    keeping shared turns once. No conversations make no rows.

    A shard holds whole conversations as numbers, about 100 bytes for a turn.
    """
    nodes = saved(steps.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.min("parent").alias("parent"),
        F.count(F.lit(1)).alias("n_convs"), F.min("weight").alias("weight")))
    children = nodes.filter("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = saved(nodes.join(children, "node", "left").fillna(0, ["n_children"]))

    # The smallest conversation of a node has a step there, which carries the node's own values.
    own = nodes.select("conv_id", "depth", (F.col("n_children") == 0).cast("bigint").alias("leaf"),
                       ((F.col("n_convs") - 1) * F.col("weight")).alias("saved"))
    paths = steps.join(nodes.select("conv_id").distinct(), "conv_id", "left_semi")
    paths = saved(paths.join(own, ["conv_id", "depth"], "left").select("conv_id", "depth", "node", "parent", "leaf", "saved").fillna(0))
    shard = F.pmod(F.xxhash64("conv_id"), F.lit(paths.count() // SHARD_TURNS + 1))
    sums = paths.withColumn("shard", shard).groupBy("shard").applyInArrow(_subtree_sums, "node binary, n_leaves bigint, saved bigint")
    sums = sums.groupBy("node").agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved").alias("saved_tokens"))

    # A parent may have a large share of all nodes as children.
    parents = nodes.filter("n_children > 0").select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"), "n_children")
    crowded = bounded_broadcast(parents.filter(F.col("n_children") > CROWDED).drop("n_children"))
    few = nodes.filter("parent is not null").join(crowded, "parent", "left_anti")
    named = few.join(parents.drop("n_children"), "parent").unionByName(nodes.join(crowded, "parent"))
    named = named.unionByName(nodes.filter("parent is null").withColumn("parent_conv_id", F.lit(None).cast("bigint")))
    return named.join(sums, "node").select("node", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")


def describe_nodes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """All nodes of the trie (see :func:`prefix_trie`) with a digest of the conversations that end at each."""
    steps = saved(conversation_steps(turns, conversations))
    found = prefix_trie(steps).join(ends_digest(steps.filter("ends")), "node", "left")
    return found.drop("node").withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)))
