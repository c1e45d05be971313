"""Near-duplicate documents by MinHash over word shingles.

One permutation of the shingle hashes fills all bins of a signature, empty
bins borrow from others (optimal densification), bands of bins make buckets,
and each bucket proposes links from a few hubs to its members. What crowded
buckets leave uncompared is joined exactly over the rarest shingles.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from shotlake.llm.components import components, saved
from shotlake.llm.line_dedup import SLOT_BITS, slot_rarity
from shotlake.llm.text_batches import PLAIN_WORDS, distinct_sorted, find_words, frugal, mix, part_sums, runs, slices, text_bytes

SHINGLE_WORDS = 5
BINS = 128
BAND_ROWS = 6
BANDS = BINS // BAND_ROWS
FIRST_HUBS = 4
#: Pairs looked at together.
PAIR_BLOCK = 1 << 20
#: Wanted documents are marked in so many places (2 ** MARK_BITS bits, 64 to a row).
MARK_BITS = 23
_U = np.uint64


def _shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = find_words(*text_bytes(texts), PLAIN_WORDS)
    return distinct_sorted(*runs(words.hashes(), words.first, SHINGLE_WORDS))


def signatures(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One row of ``BINS`` minima per set of sorted hashes; rows of empty sets are zero.

    The leading bits of a hash choose its bin. An empty bin takes the value
    of another bin, found by a random sequence that is the same for all sets.
    """
    n = len(bounds) - 1
    owner = np.repeat(np.arange(n), np.diff(bounds))
    place = owner * BINS + (hashes >> _U(64 - 7)).astype(np.int64)
    first = np.ones(len(place), bool)
    first[1:] = place[1:] != place[:-1]
    out, full = np.zeros(n * BINS, _U), np.zeros(n * BINS, bool)
    out[place[first]], full[place[first]] = hashes[first], True
    out, full = out.reshape(n, BINS), full.reshape(n, BINS)
    row, bin_ = np.nonzero(~full & full.any(axis=1)[:, None])
    attempt = 0
    while len(row):
        attempt += 1
        source = (mix(np.arange(BINS, dtype=_U) + _U(attempt * BINS)) % _U(BINS)).astype(np.int64)[bin_]
        found = full[row, source]
        out[row[found], bin_[found]] = out[row[found], source[found]]
        row, bin_ = row[~found], bin_[~found]
    return out


@frugal
def _fingerprint(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for texts in batches:
        parts = []
        for part in slices(texts):
            hashes, bounds = _shingle_sets(part)
            rows = signatures(hashes, bounds)
            bands = np.zeros((len(rows), BANDS), _U)
            for r in range(BAND_ROWS):
                bands = mix(bands + rows[:, r:BANDS * BAND_ROWS:BAND_ROWS])
            bands = mix(bands + np.arange(BANDS, dtype=_U))
            keys = [part_sums(mix(hashes ^ _U(salt)), bounds).view(np.int64) for salt in (0x5BD1E995, 0xC2B2AE3D27D4EB4F)]
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1) * BANDS, pa.int32()),
                                             pa.array(bands.reshape(-1).view(np.int64)))
            parts.append(pa.StructArray.from_arrays([pa.array(np.diff(bounds)), *map(pa.array, keys), lists],
                                                    ["n", "key_1", "key_2", "bands"]))
        yield pa.concat_arrays(parts) if parts else pa.array([], _FINGERPRINT_TYPE)


_FINGERPRINT_TYPE = pa.struct([("n", pa.int64()), ("key_1", pa.int64()), ("key_2", pa.int64()),
                               ("bands", pa.list_(pa.int64()))])


@frugal
def _shingles(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for texts in batches:
        parts = []
        for part in slices(texts):
            hashes, bounds = _shingle_sets(part)
            parts.append(pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(hashes.view(np.int64))))
        yield pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int64()))


def _marked(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``_id`` falls to the place of a ``wanted`` one: those, and few others.

    The marks are broadcast. However many documents are wanted, they are at most 2 ** (MARK_BITS - 6) rows.
    """
    place = F.shiftrightunsigned(F.xxhash64("_id"), 64 - MARK_BITS)
    bit = place.bitwiseAND(F.lit(63)).cast("int")
    one = F.expr("shiftleft(1L, _bit)")
    marks = (wanted.select(F.shiftright(place, 6).alias("_at"), bit.alias("_bit"))
             .groupBy("_at").agg(F.bit_or(one).alias("_marks")))
    found = docs.withColumn("_at", F.shiftright(place, 6)).join(F.broadcast(marks), "_at")
    return found.filter(F.getbit("_marks", bit) == 1).select(*docs.columns)


def _sets(wanted: DataFrame, docs: DataFrame) -> DataFrame:
    """The full shingle sets ``s`` of the documents in ``wanted`` (``_id``); only their texts are shuffled."""
    texts = _marked(docs, wanted).join(wanted, "_id", "left_semi")
    texts = texts.groupBy("_id").agg(F.min("_text").alias("_text"))
    return saved(texts.select("_id", F.arrow_udf(_shingles, "array<bigint>")("_text").alias("s")))


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full shingle sets are similar enough."""
    side = lambda c: sets.select(F.col("_id").alias(c), F.col("s").alias(f"s_{c}"))
    common = F.size(F.array_intersect("s_a", "s_b"))
    union = F.size("s_a") + F.size("s_b") - common
    return pairs.join(side("b"), "b").join(side("a"), "a").filter(100 * common >= percent * union).select("a", "b")


def _set_hashes(sets: pa.Array) -> Iterator[np.ndarray]:
    yield sets.flatten().to_numpy(zero_copy_only=False).view(_U)


def _rarest(shared, percent: int) -> Callable:
    def rarest(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        """Of each set the rarest shingles, in order, one of which every similar set must share."""
        for sets in batches:
            n = sets.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
            hashes = next(_set_hashes(sets))
            order = np.lexsort((hashes, shared.value[hashes >> _U(64 - SLOT_BITS)], np.repeat(np.arange(len(n)), n)))
            size = n + 1 + -percent * n // 100
            ends = np.concatenate([[0], np.cumsum(size)])
            at = np.arange(ends[-1]) + np.repeat(np.cumsum(n) - n - ends[:-1], size)
            yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(hashes[order[at]].view(np.int64)))

    return frugal(rarest)


def _crossing(percent: int) -> Callable:
    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Documents of different components with a common rare shingle whose sizes and places allow enough overlap.

        The shingle must be among the still fewer ones that the smaller set
        shares with every similar set of its size or more.
        """
        postings = [[c.to_numpy(zero_copy_only=False) for c in batch.columns] for batch in batches if len(batch)]
        if not postings:
            return
        shingle, id_, component, n, place = map(np.concatenate, zip(*postings))
        order = np.lexsort((component, shingle))
        shingle, id_, component, n, place = (c[order] for c in (shingle, id_, component, n, place))
        least = lambda both: -(-percent * both // (100 + percent))
        new = np.append(True, shingle[1:] != shingle[:-1])
        by_shingle = np.cumsum(new)
        by_component = np.cumsum(new | np.append(True, component[1:] != component[:-1]))
        small = np.flatnonzero(n - place >= least(2 * n))
        bound = lambda group, side: np.searchsorted(group[small], group, side)
        for low, high in ((bound(by_shingle, "left"), bound(by_component, "left")), (bound(by_component, "right"), bound(by_shingle, "right"))):
            ends, at = np.cumsum(high - low), 0
            while at < len(ends):
                done = ends[at - 1] if at else 0
                to = max(at + 1, int(np.searchsorted(ends, done + PAIR_BLOCK, "right")))
                count = (high - low)[at:to]
                x = np.repeat(np.arange(at, to), count)
                y = small[np.arange(len(x)) + np.repeat(low[at:to] - (np.cumsum(count) - count), count)]
                fits = (n[y] < n[x]) | ((n[y] == n[x]) & (id_[y] < id_[x]))
                fits &= np.minimum(n[x] - place[x], n[y] - place[y]) >= least(n[x] + n[y])
                a, b = id_[x[fits]], id_[y[fits]]
                yield pa.RecordBatch.from_pydict({"a": np.minimum(a, b), "b": np.maximum(a, b)})
                at = to

    return frugal(pairs)


def _similar(members: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """All similar pairs of ``members`` (``id``, ``component``) that lie in different components."""
    sets = _sets(members.select(F.col("id").alias("_id")), docs)
    shared = docs.sparkSession.sparkContext.broadcast(slot_rarity(sets.select("s"), _set_hashes))
    rare = sets.select(F.col("_id").alias("id"), F.size("s").alias("n"), F.arrow_udf(_rarest(shared, percent), "array<bigint>")("s").alias("rare"))
    postings = rare.join(members, "id").select("id", "component", "n", F.posexplode("rare").alias("place", "shingle"))
    pairs = postings.select("shingle", "id", "component", "n", "place").repartition("shingle").mapInArrow(_crossing(percent), "a bigint, b bigint")
    return _verified(saved(pairs.distinct()), sets, percent)


def _uncompared(members: DataFrame, groups: DataFrame | None, done: int) -> DataFrame:
    """``id, component`` of members behind the first ``done`` hubs of a bucket, where those hold several components."""
    place = F.row_number().over(Window.partitionBy("band").orderBy("rank_by"))
    rest = _labelled(members.filter(F.col("size") > done + 1), groups).withColumn("place", place).filter(F.col("place") > done)
    several = rest.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low < high")
    return rest.join(several, "band", "left_semi").select("id", "component").distinct()


def _labelled(rows: DataFrame, groups: DataFrame | None) -> DataFrame:
    """``rows`` with the component of their ``id``, which is the id itself while nothing links it."""
    if groups is None:
        return rows.withColumn("component", F.col("id"))
    found = groups.withColumnRenamed("node", "id")
    return rows.join(found, "id", "left").withColumn("component", F.coalesce("component", "id"))


def near_duplicates(docs: DataFrame, percent: int = 85, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose sets of 5-word shingles overlap by ``percent`` or more of their union.

    Returns one row per input row: the id, ``n_shingles``, ``component_id``
    (the smallest id reachable over links) and ``kept`` (true for that id).
    Words are runs without white space, A-Z lower-cased; a text of one to four
    words has one shingle. Texts without words and NULL texts are linked with
    nothing. Ids are integers. Rows that repeat an id are grouped each by its own text;
    rows with a NULL id are returned alone, with NULL in the last two columns.
    Other columns are ignored.

    Equal sets are joined by their hash first, so a huge group of copies is
    one row afterwards. In every bucket the members with most neighbours are
    hubs, and only hub-member pairs are compared. While a round finds links,
    the next one takes twice as many new hubs in buckets that still hold
    several components. When a round finds none, all members that are still
    uncompared with another component are joined exactly. A pair at exactly 85 % shares a bucket with a probability of 0.99995.
    """
    docs = docs.select(F.col(id_col).cast("bigint").alias("_id"), F.col(text_col).alias("_text"))
    fingerprint = F.arrow_udf(_fingerprint, "struct<n: bigint, key_1: bigint, key_2: bigint, bands: array<bigint>>")
    prints = saved(docs.select("_id", fingerprint("_text").alias("p")).select("_id", "p.*"))
    keyed = prints.filter("n > 0 and _id is not null")
    sets = keyed.groupBy("key_1", "key_2").agg(
        F.min(F.struct("_id", "n", "bands")).alias("m"), F.count(F.lit(1)).alias("copies"))
    sets = saved(sets.select("key_1", "key_2", "copies", "m.*"))

    members = sets.select(F.col("_id").alias("id"), "n", F.explode("bands").alias("band"))
    shared = members.groupBy("band").agg(F.count(F.lit(1)).alias("size")).filter("size > 1")
    members = saved(members.join(shared, "band"))
    mates = members.groupBy("id").agg(F.sum("size").alias("mates"))
    members = saved(members.join(mates, "id").withColumn("rank_by", F.struct(-F.col("mates"), "id")))

    links = sets.select(F.col("_id").alias("a"), F.col("_id").alias("b")).limit(0)
    done, hubs, groups = 0, FIRST_HUBS, None
    while True:
        open_ = _labelled(members.filter(F.col("size") > done + 1), groups)
        top = F.row_number().over(Window.partitionBy("band").orderBy("rank_by"))
        hub = open_.withColumn("place", top).filter(F.col("place") <= done + hubs).filter(F.col("place") > done)
        hub = hub.select("band", F.col("id").alias("a"), F.col("n").alias("n_a"), F.col("rank_by").alias("hub_rank"),
                         F.col("component").alias("component_a"))
        near_size = 100 * F.least("n", "n_a") >= percent * F.greatest("n", "n_a")
        pairs = (open_.join(hub, "band").filter((F.col("hub_rank") < F.col("rank_by")) & near_size
                                                & (F.col("component") != F.col("component_a")))
                 .select("a", F.col("id").alias("b")).distinct())
        pairs = saved(pairs)
        done, hubs = done + hubs, hubs * 2
        if pairs.isEmpty():
            break
        wanted = saved(pairs.select(F.explode(F.array("a", "b")).alias("_id")).distinct())
        found = saved(_verified(pairs, _sets(wanted, docs), percent))
        if found.isEmpty():
            break
        links = links.unionByName(found)
        groups = components(links)
    rest = saved(_uncompared(members, groups, done))
    if not rest.isEmpty():
        groups = components(links.unionByName(_similar(rest, docs, percent)))

    named = _labelled(sets.withColumnRenamed("_id", "id"), groups).select(
        "key_1", "key_2", F.col("component").alias("component_id"))
    grouped = keyed.select("_id", "n", "key_1", "key_2").join(named, ["key_1", "key_2"]).select("_id", "n", "component_id")
    alone = prints.filter("n = 0 or _id is null").select("_id", "n", F.col("_id").alias("component_id"))
    return grouped.unionByName(alone).select(
        F.col("_id").alias(id_col), F.col("n").alias("n_shingles"), "component_id",
        (F.col("_id") == F.col("component_id")).alias("kept"))
