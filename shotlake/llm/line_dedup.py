"""Repeated and nearly repeated lines, found by an exact set-similarity join over their words."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from shotlake.llm.components import saved
from shotlake.llm.text_batches import PLAIN_WORDS, distinct_sorted, find_words, frugal, mix, part_sums, segments, slices, text_bytes
from shotlake.llm.word_numbers import number
from shotlake.operators.joins import bounded_broadcast
from shotlake.session import run_folder

#: Lines with fewer words stay.
LEAST_WORDS = 1
SLOT_BITS, _BLOCK_BITS = 20, 14
#: Sets of more words have parities of their own in 64 * SKETCH places; 64 in all say little about them.
LONG_LINE, SKETCH = 32, 8
#: Words of lines are marked in so many places (2 ** _MARK_BITS bits).
_MARK_BITS = 24
_LINE = ("doc bigint, version bigint, line int, n int, key_1 bigint, key_2 bigint, bits bigint, prefix array<int>, "
         "sketch array<bigint>")
_U = np.uint64
#: The rarity of a slot that holds a single word of all texts.
_ONCE = _U(8)


def needed(n: np.ndarray) -> np.ndarray:
    """The fewest words that a set of ``n`` shares with any set of Jaccard similarity 0.8 or more."""
    return (4 * n + 4) // 5


def _lines(texts: pa.Array):
    """Words of each line, and each text's range of lines."""
    raw, bounds = text_bytes(texts)
    cuts, lines = segments(bounds, np.flatnonzero(raw == 10))
    return find_words(raw, cuts, PLAIN_WORDS), lines


def _word_hashes(texts: pa.Array) -> Iterator[np.ndarray]:
    return (_lines(part)[0].hashes() for part in slices(texts))


def _count_slots(hashes: Callable[[pa.Array], Iterator[np.ndarray]]) -> Callable:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << SLOT_BITS, np.int64)
        for batch in batches:
            for part in hashes(batch.column(0)):
                np.add.at(counts, (part >> _U(64 - SLOT_BITS)).astype(np.int64), 1)
        blocks = counts.reshape(-1, 1 << _BLOCK_BITS)
        yield pa.RecordBatch.from_pydict({"block": pa.array(range(len(blocks)), pa.int32()), "n": [b.tobytes() for b in blocks]})

    return frugal(count)


@frugal
def _add_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for block, n in zip(*(c.to_pylist() for c in batch.columns)):
            sums[block] = sums.get(block, 0) + np.frombuffer(n, np.int64)
    yield pa.RecordBatch.from_pydict({"block": pa.array(sums, pa.int32()), "n": pa.array([b.tobytes() for b in sums.values()], pa.binary())})


def slot_rarity(column: DataFrame, hashes: Callable[[pa.Array], Iterator[np.ndarray]]) -> np.ndarray:
    """How common the ``hashes`` of each slot (their leading bits) are in a column, from 0 to 255 by the logarithm of their count."""
    kind = "block int, n binary"
    blocks = column.mapInArrow(_count_slots(hashes), kind)
    total = np.zeros((1 << (SLOT_BITS - _BLOCK_BITS), 1 << _BLOCK_BITS), np.int64)
    for r in blocks.repartition(len(total), "block").mapInArrow(_add_blocks, kind).collect():
        total[r.block] = np.frombuffer(r.n, np.int64)
    return np.minimum(8 * np.log2(1 + total.reshape(-1)), 255).astype(np.uint8)


def _sketches(sets: np.ndarray, bounds: np.ndarray, take: np.ndarray) -> pa.Array:
    """For each set of ``take`` with more than ``LONG_LINE`` words, how often (even or odd) its words fall to each of many places."""
    long = np.flatnonzero(np.diff(bounds)[take] > LONG_LINE)
    size = np.diff(bounds)[take[long]]
    at = np.arange(size.sum()) + np.repeat(bounds[take[long]] - np.cumsum(size) + size, size)
    place = (mix(sets[at] ^ _U(0x2545F4914F6CDD1D)) % _U(64 * SKETCH)).astype(np.int64)
    odd = np.bincount(np.repeat(np.arange(len(long)), size) * 64 * SKETCH + place, minlength=len(long) * 64 * SKETCH) & 1
    packed = np.packbits(odd.astype(np.uint8)).view(np.int64)
    return pa.ListArray.from_arrays(pa.array(SKETCH * np.searchsorted(long, np.arange(len(take) + 1)), pa.int32()), pa.array(packed))


def _describe(shared, least: int) -> Callable:
    """Per line with enough words: its set's size, hash and parity bits, and the rarest words that a match must share."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rarity = shared.value
        for batch in batches:
            place, done = [batch.column(c).to_numpy() for c in ("doc", "version")], 0
            for part in slices(batch.column("text")):
                words, lines = _lines(part)
                hashes = words.hashes()
                ordered = rarity[hashes >> _U(64 - SLOT_BITS)].astype(_U) << _U(55) | hashes >> _U(9)
                sets, bounds = distinct_sorted(ordered, words.first)
                n = np.diff(bounds)
                take = np.flatnonzero((n >= 1) & (np.diff(words.first) >= least))
                parity = np.bitwise_xor.reduceat(np.append(_U(1) << (mix(sets) & _U(63)), _U(0)), bounds[:-1]) if len(n) else n
                # Sets of up to three words match equal sets only, which their hashes find.
                size = np.where(n[take] > 3, n[take] - needed(n[take]) + 1, 0)
                ends = np.concatenate([[0], np.cumsum(size)])
                at = np.arange(ends[-1]) + np.repeat(bounds[take] - ends[:-1], size)
                # A word that occurs once in all texts leads to no other line.
                common = sets[at] >> _U(55) > _ONCE
                at, ends = at[common], np.concatenate([[0], np.cumsum(common)])[ends]
                keys = [part_sums(mix(sets ^ _U(salt)), bounds)[take].view(np.int64) for salt in (0x5BD1E995, 0xC2B2AE3D27D4EB4F)]
                owner = np.searchsorted(lines, take, "right") - 1
                yield pa.RecordBatch.from_pydict({
                    "doc": place[0][done + owner], "version": place[1][done + owner], "line": (take - lines[owner]).astype(np.int32),
                    "n": n[take].astype(np.int32), "key_1": keys[0], "key_2": keys[1], "bits": parity[take].view(np.int64),
                    "prefix": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array((mix(sets[at]) >> _U(32)).astype(np.uint32).view(np.int32))),
                    "sketch": _sketches(sets, bounds, take)})
                done += len(part)

    return frugal(describe)


#: Where a line stands; the order of these columns is the order of lines.
_PLACE = ["doc", "version", "line"]
_POSTING = [("word", np.int32), ("doc", np.int64), ("version", np.int64), ("bits", np.uint64), ("line", np.int32), ("n", np.int32),
            ("place", np.int32), ("asks", np.int8)]


#: Lines whose postings are laid out together; small parts would compress badly.
POSTED_LINES = 100_000


def _gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= POSTED_LINES:
            yield pa.concat_batches(held)
            held = []
    if held:
        yield pa.concat_batches(held)


def _post(buckets: int, marked=None) -> Callable:
    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rare words of lines by bucket, column after column in one value, which compresses far better than rows.

        With ``marked`` (see :func:`_marked_words`) other words are left out.
        """
        for batch in _gathered(batches):
            prefix = batch.column("prefix")
            size = prefix.value_lengths().to_numpy()
            owner = np.repeat(np.arange(len(size)), size)
            columns = {name: batch.column(name).to_numpy(zero_copy_only=False)[owner] for name in ("doc", "version", "line", "n", "bits", "asks")}
            columns |= {"word": prefix.flatten().to_numpy(), "place": np.arange(len(owner)) - (np.cumsum(size) - size)[owner]}
            if marked is not None:
                slot = _slot(columns["word"], _size_class(columns["n"]))
                asked = marked.value[slot >> 6] >> (slot & 63).astype(_U) & _U(1) == 1
                columns = {name: column[asked] for name, column in columns.items()}
            bucket = (mix(columns["word"].astype(_U)) % _U(buckets)).astype(np.int32)
            order = np.argsort(bucket, kind="stable")
            present, starts = np.unique(bucket[order], return_index=True)
            parts = [order[a:b] for a, b in zip(starts, [*starts[1:], len(order)])]
            values = [_packed([columns[name][part].astype(kind) for name, kind in _POSTING]) for part in parts]
            yield pa.RecordBatch.from_pydict({"bucket": pa.array(present, pa.int32()), "postings": pa.array(values, pa.binary())})

    return frugal(post)


def _packed(columns: list[np.ndarray]) -> bytes:
    """The first bytes of all values of a column, then all second ones, and so on, compressed: most of them are alike."""
    planes = b"".join(c.view(np.uint8).reshape(len(c), -1).T.tobytes() for c in columns)
    return len(columns[0]).to_bytes(4, "little") + pa.compress(planes, "zstd", asbytes=True)


def _read_postings(values: list[bytes]) -> dict[str, np.ndarray]:
    width = sum(np.dtype(kind).itemsize for _, kind in _POSTING)
    columns: dict[str, list[np.ndarray]] = {name: [] for name, _ in _POSTING}
    for value in values:
        n, at = int.from_bytes(value[:4], "little"), 0
        planes = np.frombuffer(pa.decompress(value[4:], n * width, "zstd"), np.uint8).reshape(width, n)
        for name, kind in _POSTING:
            size = np.dtype(kind).itemsize
            columns[name].append(np.ascontiguousarray(planes[at:at + size].T).view(kind).reshape(n))
            at += size
    return {name: np.concatenate(parts) for name, parts in columns.items()}


def _propose(first_only: bool) -> Callable:
    def pairs(values: list[bytes]) -> Iterator[pa.RecordBatch]:
        """For each asking line, the earlier lines with a common rare word that pass the filters, or only the first per word.

        Only lines of the same size class and its neighbours are looked at.
        """
        columns = _read_postings(values)
        order = np.lexsort((columns["line"], columns["version"], columns["doc"]))
        columns = {name: column[order] for name, column in columns.items()}
        # Postings stand in the order of lines; by word and size class, and in this order within them, each has one number.
        group = number(columns["word"]) << 8 | _size_class(columns["n"])
        key = group * len(group) + np.arange(len(group))
        order = np.argsort(key)
        key, group = key[order], group[order]
        doc, version, bits, line, n, place, asks = (columns[name][order] for name, _ in _POSTING if name != "word")
        asking, answered = np.flatnonzero(asks), np.zeros(len(group), bool)
        for near in (0, -1, 1):
            asking = asking[~answered[asking]]
            first = (group[asking] + near) * len(group)
            at = np.searchsorted(key, first)
            end = np.searchsorted(key, first + key[asking] % len(group))
            # All lines look at the first line of the group, then at the second, and so on.
            later = asking
            while len(later):
                left = at < end
                later, at, end = later[left], at[left], end[left]
                both = n[at] + n[later]
                common = (4 * both + 8) // 9  # the overlap that a similarity of 0.8 asks for
                rest = np.minimum(n[at] - place[at], n[later] - place[later])
                # Two words of one line may share a hash; a line is no partner of its own.
                other = (doc[at] != doc[later]) | (version[at] != version[later]) | (line[at] != line[later])
                fits = other & (rest >= common) & (np.bitwise_count(bits[at] ^ bits[later]) <= both - 2 * common)
                if fits.any():
                    a, b = later[fits], at[fits]
                    yield pa.RecordBatch.from_pydict({"doc": doc[a], "version": version[a], "line": line[a],
                                                      "doc_2": doc[b], "version_2": version[b], "line_2": line[b]})
                if first_only:
                    answered[later[fits]] = True
                    later, at, end = later[~fits], at[~fits], end[~fits]
                at = at + 1

    def by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A task may get many buckets. They wait compressed, and one at a time is laid out: no word stands in two."""
        held: dict[int, list[bytes]] = {}
        for batch in batches:
            for bucket, value in zip(batch.column("bucket").to_pylist(), batch.column("postings").to_pylist()):
                held.setdefault(bucket, []).append(value)
        while held:
            yield from pairs(held.popitem()[1])

    return frugal(by_bucket)


def _size_class(n: np.ndarray) -> np.ndarray:
    """Similar sets fall to the same class or to neighbouring ones, as their sizes differ by a quarter at most."""
    return np.floor(np.log(n) / np.log(1.26)).astype(np.int64) + 1


def _slot(word: np.ndarray, size_class: np.ndarray) -> np.ndarray:
    return (mix(word.view(np.uint32).astype(_U) << _U(8) | size_class.astype(_U)) >> _U(64 - _MARK_BITS)).astype(np.int64)


@frugal
def _mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen = np.zeros(1 << _MARK_BITS, bool)
    for batch in batches:
        prefix = batch.column("prefix")
        of_line = np.repeat(_size_class(batch.column("n").to_numpy()), prefix.value_lengths().to_numpy())
        for near in (-1, 0, 1):
            seen[_slot(prefix.flatten().to_numpy(), of_line + near)] = True
    marked = np.packbits(seen, bitorder="little").view(_U)
    at = np.flatnonzero(marked)
    yield pa.RecordBatch.from_pydict({"at": at, "bits": marked[at].view(np.int64)})


def _marked_words(lines: DataFrame) -> np.ndarray:
    """Marks the rare words of ``lines``, each with the sizes of sets that may be similar: 2 MB, however many lines there are."""
    found = lines.select("n", "prefix").mapInArrow(_mark, "at bigint, bits bigint").groupBy("at").agg(F.bit_or("bits").alias("bits")).toArrow()
    marked = np.zeros(1 << (_MARK_BITS - 6), np.int64)
    marked[found.column("at").to_numpy()] = found.column("bits").to_numpy()
    return marked.view(_U)


def _both_lines(pairs: DataFrame) -> DataFrame:
    """Every line of a table of pairs, once."""
    earlier = F.struct(*[F.col(f"{c}_2").alias(c) for c in _PLACE])
    return saved(pairs.select(F.explode(F.array(F.struct(*_PLACE), earlier))).select("col.*").distinct())


def _not_ruled_out(pairs: DataFrame, lines: DataFrame) -> DataFrame:
    """Leave out pairs of long lines whose sketches differ in more places than similar sets do in words."""
    met = _both_lines(pairs)
    sketched = saved(lines.filter(F.size("sketch") > 0).select(*_PLACE, "n", "sketch").join(bounded_broadcast(met), _PLACE, "left_semi"))
    other = sketched.select(*[F.col(c).alias(f"{c}_2") for c in sketched.columns])
    both = F.col("n") + F.col("n_2")
    differ = F.aggregate(F.zip_with("sketch", "sketch_2", lambda a, b: F.bit_count(a.bitwiseXOR(b))), F.lit(0), lambda s, x: s + x)
    checked = pairs.join(sketched, _PLACE, "left").join(other, [f"{c}_2" for c in _PLACE], "left")
    return checked.filter(F.coalesce(differ <= both - 2 * F.expr("(4 * (n + n_2) + 8) div 9"), F.lit(True))).select(*pairs.columns)


def _matches(distinct: DataFrame, lines: DataFrame, docs: DataFrame, first_only: bool, marked=None) -> tuple[DataFrame, DataFrame]:
    """Proposed pairs of ``distinct`` ones among all ``lines``, and those of the pairs that are similar by their words themselves."""
    buckets = 2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    postings = distinct.select(*_PLACE, "n", "bits", "prefix", "asks").mapInArrow(_post(buckets, marked), "bucket int, postings binary")
    pairs = postings.repartition("bucket").mapInArrow(
        _propose(first_only), "doc bigint, version bigint, line int, doc_2 bigint, version_2 bigint, line_2 int")
    proposed = saved(pairs.distinct())
    pairs = saved(_not_ruled_out(proposed, lines))
    of_doc = _both_lines(pairs).groupBy("doc", "version").agg(F.collect_set("line").alias("lines"))
    upper, lower = (bytes(range(a, a + 26)).decode() for a in (65, 97))
    # Each row carries one line, never the whole text, so that long texts cost no more than their length.
    texts = docs.join(bounded_broadcast(of_doc), ["doc", "version"]).select(
        "doc", "version", "lines", F.posexplode(F.split("text", "\n", -1)).alias("line", "content"))
    texts = texts.filter(F.array_contains("lines", F.col("line")))
    split = F.split(F.translate("content", upper, lower), "[\\x09-\\x0D ]+")
    words = F.transform(F.array_distinct(F.array_remove(split, "")), lambda w: F.xxhash64(w))
    sets = saved(texts.select(*_PLACE, words.alias("words")))
    other = sets.select(*[F.col(c).alias(f"{c}_2") for c in (*_PLACE, "words")])
    common = F.size(F.array_intersect("words", "words_2"))
    alike = 5 * common >= 4 * (F.size("words") + F.size("words_2") - common)
    return proposed, saved(pairs.join(sets, _PLACE).join(other, [f"{c}_2" for c in _PLACE]).filter(alike)
                           .select(*_PLACE).distinct())


def repeated_lines(docs: DataFrame, least: int = LEAST_WORDS) -> DataFrame:
    """``doc, version, lines``: per document (``doc``, ``version``, ``text``) the numbers of lines that match an earlier line anywhere.

    Lines match when the sets of their words (runs without white space, A-Z
    lower-cased) have a Jaccard similarity of 0.8 or more. Earlier means a smaller document id, a smaller version of
    it, or a smaller line number in the same text. Lines of fewer than ``least`` words are left out. ``doc`` and ``version``
    are unique together.

    Equal sets are reduced to their first line. The others are joined over
    the rarest words of each set; length, position and parity filters leave
    few pairs, whose whole sets are compared. A line needs one match only, so each first proposes its
    earliest partner per word. Lines whose proposals fail are compared with all their partners, for which only
    the words that such lines hold are laid out again.
    """
    shared = docs.sparkSession.sparkContext.broadcast(slot_rarity(docs.select("text"), _word_hashes))
    lines = docs.select("doc", "version", "text").mapInArrow(_describe(shared, least), _LINE)
    # In columns, the largest table here takes half the room of a checkpoint.
    table = run_folder(docs.sparkSession, "lines")
    lines.write.parquet(table)
    lines = docs.sparkSession.read.parquet(table)
    keys = ["key_1", "key_2"]
    first = lines.groupBy(*keys).agg(F.min(F.struct(*_PLACE)).alias("first"), F.count(F.lit(1)).alias("copies"))
    first = saved(first.filter("copies > 1").select(*keys, "first"))
    copies = saved(lines.select(*_PLACE, *keys).join(bounded_broadcast(first), keys).filter(F.struct(*_PLACE) != F.col("first")).select(*_PLACE))
    distinct = lines.join(bounded_broadcast(copies), _PLACE, "left_anti")
    pairs, near = _matches(distinct.withColumn("asks", F.lit(True)), lines, docs, True)
    open_ = saved(pairs.select(*_PLACE).distinct().join(near, _PLACE, "left_anti"))
    if not open_.isEmpty():
        open_ = bounded_broadcast(open_.withColumn("open", F.lit(True)))
        marked = docs.sparkSession.sparkContext.broadcast(_marked_words(distinct.join(open_, _PLACE)))
        asks = distinct.join(open_, _PLACE, "left").withColumn("asks", F.coalesce("open", F.lit(False)))
        near = near.unionByName(_matches(asks, lines, docs, False, marked)[1])
    return copies.unionByName(near).groupBy("doc", "version").agg(F.collect_set("line").alias("lines"))


def remove_repeated_lines(docs: DataFrame, least: int = LEAST_WORDS, id_col: str = "doc_id", text_col: str = "text",
                          removed: str = "removed_lines") -> DataFrame:
    """Take lines out of the texts that match an earlier line of any document (see :func:`repeated_lines`).

    Adds the column ``removed`` (a new name) with their numbers, from 0, in order. All rows stay, with their other columns; a text
    may end up empty. NULL texts stay NULL. Rows with equal id and text count as one document and lose the same lines;
    different texts under one id are documents of their own. Rows with a NULL id stay as they are.
    """
    columns = docs.columns
    docs = docs.withColumn("_doc", F.col(id_col).cast("bigint")).withColumn("_version", F.lit(0).cast("bigint"))
    several = saved(docs.filter("_doc is not null").groupBy("_doc").count().filter("count > 1").select("_doc", F.lit(True).alias("_several")))
    repeats = not several.isEmpty()
    if repeats:
        docs = docs.join(bounded_broadcast(several), "_doc", "left").withColumn(
            "_version", F.when(F.col("_several"), F.xxhash64(text_col)).otherwise(F.col("_version")))
    read = lambda rows: rows.select(F.col("_doc").alias("doc"), F.col("_version").alias("version"), F.col(text_col).alias("text"))
    texts = read(docs.filter("_doc is not null"))
    if repeats:
        again = read(docs.filter("_several")).groupBy("doc", "version").agg(F.min("text").alias("text"))
        texts = read(docs.filter("_doc is not null and _several is null")).unionByName(saved(again))
    found = saved(repeated_lines(texts, least)).select(
        F.col("doc").alias("_doc"), F.col("version").alias("_version"), F.sort_array("lines").alias(removed))
    out = docs.join(bounded_broadcast(found), ["_doc", "_version"], "left").select(*columns, removed)
    kept = F.filter(F.split(text_col, "\n", -1), lambda _, i: ~F.array_contains(removed, i))
    return (out.withColumn(text_col, F.when(F.col(removed).isNull(), F.col(text_col)).otherwise(F.array_join(kept, "\n")))
            .withColumn(removed, F.coalesce(removed, F.array().cast("array<int>"))))
