"""The trie of conversation beginnings against one built in plain Python; the turns are made up for the tests."""

import hashlib
import random
from collections import defaultdict

import pytest

from shotlake.llm import prefix_trie
from shotlake.llm.prefix_trie import describe_nodes, ends_digest

SCHEMA = "conv_id long, turn long, role string, text string, node string"


def plain_trie(rows, ids=()):
    turns = defaultdict(list, {c: [] for c in ids if c is not None})
    for conv, turn, role, text, _ in rows:
        if conv is not None:
            turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    paths = {c: tuple(t[2:] for t in sorted(v)) for c, v in turns.items()}
    members, children = defaultdict(list), defaultdict(set)
    for conv, path in paths.items():
        for d in range(len(path) + 1):
            members[path[:d]].append(conv)
            if d:
                children[path[:d - 1]].add(path[:d])
    leaves, saved, out = {}, {}, []
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = sum(saved[c] for c in children[node]) + ((len(members[node]) - 1) * len(node[-1][1]) if node else 0)
    for node, convs in members.items():
        ends = ",".join(str(c) for c in sorted(convs) if paths[c] == node)
        out.append((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(children[node]), leaves[node],
                    saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


def found(turns, ids=None):
    return sorted((tuple(r) for r in describe_nodes(turns, ids).collect()), key=str)


@pytest.mark.parametrize("seed", range(2))
def test_equals_a_plain_trie(spark, monkeypatch, seed):
    monkeypatch.setattr(prefix_trie, "SHARD_TURNS", 40)
    monkeypatch.setattr(prefix_trie, "CROWDED", 2)
    rng = random.Random(seed)
    rows = [(c, t, rng.choice(["user", None]), rng.choice(["hi", "hé", "", None, "how are you"]), "x")
            for c in range(60) for t in range(rng.choice([1, 1, 2, 4]))]
    rows += [(100 + c, t, "user", "the same", "x") for c in range(40) for t in range(3)]
    rows += [(200, None, "user", "first", "x"), (200, 0, "user", "b", "x"), (200, 0, "user", "a", "x"), (None, 0, "user", "lost", "x")]
    rows += [(300, t, "user", "on and on", "x") for t in range(500)]
    ids = [(i,) for i in (0, 400, 401, None)]
    turns = spark.createDataFrame(rows, SCHEMA)
    assert found(turns, spark.createDataFrame(ids, "conv_id long")) == plain_trie(rows, [i for i, in ids])
    assert found(turns.repartition(7)) == plain_trie(rows)


def test_no_conversations_make_no_nodes(spark):
    assert found(spark.createDataFrame([], SCHEMA)) == []


def test_many_conversations_that_end_alike_are_hashed_in_order(spark):
    ends = spark.range(5000).selectExpr("binary(if(id % 5 = 0, 'a', 'b')) node", "id conv_id").repartition(8)
    out = {bytes(r.node): r.ends_sha256 for r in ends_digest(ends).collect()}
    for key, ids in {b"a": range(0, 5000, 5), b"b": (i for i in range(5000) if i % 5)}.items():
        assert out[key] == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
