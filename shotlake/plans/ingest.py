"""Importing landed report documents into an append-only table store.

Each import batch appends its own rows and never rewrites earlier ones:

* ``rejects``: landings that are not a non-empty JSON object, with their file;
* ``landings``: the accepted landings of the batch, whole (the raw archive);
* per-report rows ``shot_rows``, ``group_rows``, ``combine_shot_rows`` and
  ``combine_group_rows``, flattened from the new current document of every
  report the batch touched, that is every report whose newest landing is in
  the batch (a late landing older than an earlier batch's, or the same files
  landed again, touches nothing);
* ``report_versions``: the reports the batch touched, appended last, so a
  batch's per-report rows become visible together;
* ``ledger_updates``: the import outcome of every ledger link whose report
  the batch touched.

Reading assembles the current state: the archive is the latest accepted
landing of each report; a report's rows are those of the last batch that
touched it (a report's rows are replaced, never added to); the merged
tables deduplicate the current rows; the ledger is the first ledger with
each link's latest outcome applied. A batch reads only the key columns
(report id, landing time and file) of earlier landings and otherwise costs
work in proportion to its own size, and importing the same documents again
leaves every table as it was. ``publish_merged``
writes the four merged tables as versions when a materialised copy is
wanted; every row carries the batch version it came from in
``_import_version``, which reads drop.
"""

from __future__ import annotations

import threading
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from shotlake.operators import combine as cmb
from shotlake.operators import dedup
from shotlake.operators import flatten as fl
from shotlake.operators import ledger as lg
from shotlake.operators.joins import bounded_broadcast
from shotlake.session import run_folder
from shotlake.sources import reports as rep
from shotlake.sources.tables import export_csv, published_paths, read_latest, read_table, write_version

VERSION = "_import_version"
REGULAR_GROUP_KEY = ["date", "club", "player_name"]
PER_REPORT = {
    "shot_rows": fl.flatten_shots,
    "group_rows": fl.flatten_groups,
    "combine_shot_rows": fl.flatten_combine_shots,
    "combine_group_rows": fl.flatten_combine_groups,
}
MERGES = {
    "merged_shots": ("shot_rows", dedup.merge_shots),
    "merged_groups": ("group_rows", lambda g: dedup.keep_largest_groups(g, REGULAR_GROUP_KEY)),
    "merged_combine_shots": ("combine_shot_rows", cmb.merge_combine_shots),
    "merged_combine_groups": ("combine_group_rows", cmb.merge_combine_groups),
}

# Independent tables are written by concurrent Spark jobs.
WRITERS = 8
# Parts of a batch's documents per core: each part becomes a file of every table, whose opening and closing costs time.
PARTS_PER_CORE = 3
# Folder of the compacted bases, one table per subfolder.
COMPACTED = "_compacted"
# Sized per-report version tables kept per store object.
LATEST_STATES = 16


class ImportStore:
    """The folder of append-only tables that imports write and analyses read."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        # Published versions per folder, listed once and then kept current by
        # this store's own writes: one store object is the single writer.
        self._published: dict[str, dict[int, str]] = {}
        self._latest: dict[tuple[str, ...], DataFrame] = {}
        self._lock = threading.Lock()

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def _versions_at(self, root: str) -> dict[int, str]:
        with self._lock:
            known = self._published.get(root)
        if known is None:
            known = dict(published_paths(self.spark, root))
            with self._lock:
                known = self._published.setdefault(root, known)
        return known

    def _record(self, root: str, version: int, path: str) -> None:
        self._versions_at(root)
        with self._lock:
            self._published[root][version] = path

    def _base(self, table: str, as_of: int | None) -> tuple[int, str] | None:
        """The newest compacted state of ``table`` written at or before batch ``as_of``."""
        bases = self._versions_at(self.path(f"{COMPACTED}/{table}"))
        eligible = [v for v in bases if as_of is None or v <= as_of]
        return (max(eligible), bases[max(eligible)]) if eligible else None

    def _generation(self, table: str, base: int | None) -> str:
        """Folder of the segments written after the compaction at batch ``base`` (None: before any)."""
        return self.path(table) if base is None else f"{self.path(table)}/g={base:012d}"

    def _segment_paths(self, table: str, as_of: int | None = None) -> list[str]:
        base = self._base(table, as_of)
        start = base[0] if base else None
        segments = self._versions_at(self._generation(table, start))
        later = [segments[v] for v in sorted(segments)
                 if (start is None or v > start) and (as_of is None or v <= as_of)]
        return ([base[1]] if base else []) + later

    def append(self, table: str, df: DataFrame, version: int) -> DataFrame:
        """Publish ``df`` as the segment of batch ``version``; a replayed batch republishes its own segment.

        The segment goes to the generation of the newest compaction before
        ``version``, so readers list only that generation's segments. Rows of
        several batches written together bring their numbers, up to ``version``, in ``_import_version``.
        """
        base = self._base(table, version - 1)
        root = self._generation(table, base[0] if base else None)
        tagged = df if VERSION in df.columns else df.withColumn(VERSION, F.lit(version).cast("bigint"))
        path = write_version(tagged, root, version)
        self._record(root, version, path)
        return self.spark.read.parquet(path).drop(VERSION)

    def has(self, table: str) -> bool:
        """True once any batch (or a compaction) has written ``table``."""
        return bool(self._segment_paths(table))

    def last_batch(self, table: str) -> int:
        """The newest batch that wrote ``table``, even if it had no rows for it; 0 before any."""
        base = self._base(table, None)
        return max([*self._versions_at(self._generation(table, base and base[0])), base[0] if base else 0, 0])

    def segments(self, table: str, as_of: int | None = None) -> DataFrame | None:
        """The rows of a table up to batch ``as_of`` (all when None), with ``_import_version``.

        That is the newest compacted base at or before ``as_of`` plus the
        segments of later batches; each segment is its own folder, so later
        batches are not even listed.
        """
        paths = self._segment_paths(table, as_of)
        if not paths:
            return None
        return self.spark.read.option("mergeSchema", "true").parquet(*paths)

    def _latest_versions(self, as_of: int | None) -> DataFrame | None:
        """Each imported report's last batch, sized for broadcast once per state of the store."""
        paths = tuple(self._segment_paths("report_versions", as_of))
        if not paths:
            return None
        with self._lock:
            known = self._latest.get(paths)
        if known is None:
            touched = self.spark.read.option("mergeSchema", "true").parquet(*paths)
            # One row per imported report: broadcast when its size allows, so the rows are not shuffled.
            known = bounded_broadcast(touched.groupBy("report_id").agg(F.max(VERSION).alias("_latest")))
            with self._lock:
                if len(self._latest) >= LATEST_STATES:
                    self._latest.clear()   # a long-running stream keeps only recent states
                known = self._latest.setdefault(paths, known)
        return known

    def _current_tagged(self, table: str, as_of: int | None) -> DataFrame | None:
        rows = self.segments(table, as_of)
        if rows is None:
            return None
        latest = self._latest_versions(as_of)
        if latest is None:
            return rows.filter(F.col(VERSION) == 0)
        kept = rows.join(latest, "report_id", "left").filter(F.coalesce(F.col("_latest"), F.lit(0)) == F.col(VERSION))
        return kept.drop("_latest")

    def current(self, table: str, as_of: int | None = None) -> DataFrame | None:
        """The rows of each report from the last batch that touched it (batch 0 holds earlier rows)."""
        rows = self._current_tagged(table, as_of)
        return None if rows is None else rows.drop(VERSION)

    def lifetimes(self, table: str) -> DataFrame | None:
        """Every row that a per-report table has held, with the batches between which it did.

        ``_from`` is the batch that wrote the row and ``_until`` the first
        later batch that touched its report, NULL while the row is current.
        After a compaction, rows replaced before it are left out.
        """
        rows, touched = self.segments(table), self.segments("report_versions")
        if rows is None:
            return None
        rows = rows.withColumnRenamed(VERSION, "_from")
        if touched is None:
            return rows.withColumn("_until", F.lit(None).cast("bigint"))
        # Rows from before the first batch belong to batch 0.
        first = touched.select("report_id").distinct().withColumn(VERSION, F.lit(0).cast("bigint"))
        after = F.lead(VERSION).over(Window.partitionBy("report_id").orderBy(VERSION))
        spans = touched.select("report_id", VERSION).unionByName(first).distinct()
        spans = spans.select("report_id", F.col(VERSION).alias("_from"), after.alias("_until")).filter("_until is not null")
        return rows.join(bounded_broadcast(spans), ["report_id", "_from"], "left")

    def merged_shots_by_batch(self, first: int, last: int) -> DataFrame | None:
        """The merged regular shots as they stood after each batch from ``first`` to ``last``, with ``batch``.

        All states come from one reading of the stored rows: each row takes
        part in the merges of the batches that it lived through.
        """
        rows = self.lifetimes("shot_rows")
        if rows is None:
            return None
        start, end = F.greatest("_from", F.lit(first)), F.least(F.col("_until") - 1, F.lit(last))
        lived = rows.withColumns({"_start": start.cast("bigint"), "_end": end.cast("bigint")}).filter("_start <= _end")
        return dedup.merge_shots_by_batch(lived.drop("_from", "_until"), "_start", "_end")

    def compact(self, version: int) -> None:
        """Write each table's state after batch ``version`` as one compacted base.

        Per-report tables keep only their current rows, the landings only the
        latest landing of each report, the report versions only each
        report's last batch; rejects and ledger outcomes are kept whole.
        Every row keeps its batch number, so a base reads exactly like the
        segments it stands for, and a reader that sees it or not gets the same
        rows. Later batches write a new generation of segments; the earlier
        ones stay where they are but are no longer listed or read.
        """
        newest = Window.partitionBy("report_id").orderBy(F.col("landed_at").desc(), F.col("landed_file").desc())
        states: dict[str, DataFrame | None] = {t: self._current_tagged(t, version) for t in PER_REPORT}
        landings = self.segments("landings", version)
        states["landings"] = None if landings is None else (
            landings.withColumn("_rn", F.row_number().over(newest)).filter(F.col("_rn") == 1).drop("_rn"))
        touched = self.segments("report_versions", version)
        states["report_versions"] = None if touched is None else (
            touched.groupBy("report_id").agg(F.max(VERSION).alias(VERSION)))
        states["rejects"] = self.segments("rejects", version)
        states["ledger_updates"] = self.segments("ledger_updates", version)

        def write(table: str) -> None:
            root = self.path(f"{COMPACTED}/{table}")
            self._record(root, version, write_version(states[table], root, version))

        earlier = {t: self._base(t, version) for t in states}
        with ThreadPoolExecutor(max_workers=WRITERS) as pool:
            for done in [pool.submit(write, t) for t, df in states.items() if df is not None]:
                done.result()
        # The replaced generations are listed again only if a read as of an earlier batch needs them.
        with self._lock:
            for table, base in earlier.items():
                self._published.pop(self._generation(table, base[0] if base else None), None)

    def archive(self, as_of: int | None = None) -> DataFrame | None:
        """The current document of every report: its latest accepted landing, whole."""
        landings = self.segments("landings", as_of)
        return None if landings is None else rep.latest_payloads(landings.drop(VERSION))

    def merged(self, name: str, as_of: int | None = None) -> DataFrame | None:
        """One of the four merged tables, deduplicated from the current per-report rows."""
        source, merge = MERGES[name]
        rows = self.current(source, as_of)
        return None if rows is None else merge(rows)

    def ledger(self, as_of: int | None = None) -> DataFrame | None:
        """The first ledger with every link's latest recorded import outcome applied."""
        base = self.segments("ledger_base", as_of)
        if base is None:
            return None
        base = base.filter(F.col(VERSION) == 0).drop(VERSION)
        updates = self.segments("ledger_updates", as_of)
        return base if updates is None else lg.apply_statuses(base, updates.drop(VERSION))

    def rejects(self, as_of: int | None = None) -> DataFrame | None:
        """All rejected landings of every batch."""
        rows = self.segments("rejects", as_of)
        return None if rows is None else rows.drop(VERSION)

    def tables(self, as_of: int | None = None) -> Mapping[str, DataFrame]:
        """Every written table as it stood after batch ``as_of`` (the latest state when None).

        Each batch is thereby a version of every table, merged ones included,
        readable later without any table having been rewritten. A table's
        plan is built when it is first looked up.
        """
        readers = {"rejects": lambda: self.rejects(as_of), "archive": lambda: self.archive(as_of),
                   "ledger": lambda: self.ledger(as_of)}
        readers.update({t: (lambda t=t: self.current(t, as_of)) for t in PER_REPORT})
        readers.update({m: (lambda m=m: self.merged(m, as_of)) for m in MERGES})
        present = {t for t in ("rejects", "landings", "ledger_base", *PER_REPORT) if self._segment_paths(t, as_of)}
        needs = {"rejects": "rejects", "archive": "landings", "ledger": "ledger_base"}
        needs.update({t: t for t in PER_REPORT})
        needs.update({m: source for m, (source, _) in MERGES.items()})
        return _LazyTables({k: f for k, f in readers.items() if needs[k] in present})

    def publish_merged(self, version: int) -> dict[str, DataFrame]:
        """Write the four merged tables as they stood after batch ``version`` under ``published/``.

        This is the materialised copy for readers that want plain files; it
        rewrites the merged tables whole, so callers choose how often.
        Returns the tables as written.
        """
        def publish(name: str) -> DataFrame | None:
            merged = self.merged(name, as_of=version)
            if merged is None:
                return None
            return self.spark.read.parquet(write_version(merged, self.path(f"published/{name}"), version))

        with ThreadPoolExecutor(max_workers=len(MERGES)) as pool:
            written = dict(zip(MERGES, pool.map(publish, MERGES)))
        return {name: df for name, df in written.items() if df is not None}

    def export_merged(self, path: str) -> list[str]:
        """Export the newest published copy of each merged table as CSV under the new folder ``path``; returns their names.

        Every file has a header, and every metric a column of its own.
        """
        published = {name: self.read_published(name) for name in MERGES}
        names = [name for name, df in published.items() if df is not None]
        for name in names:
            export_csv(published[name], f"{path}/{name}")
        return names

    def read_published(self, name: str) -> DataFrame | None:
        """The newest published copy of merged table ``name``, or None before any publish."""
        return read_latest(self.spark, self.path(f"published/{name}"))


class _LazyTables(Mapping):
    """Named tables whose plans are built on first lookup; assigned entries override them."""

    def __init__(self, readers: dict[str, Callable[[], DataFrame | None]]):
        self._readers = readers
        self._built: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._built:
            if name not in self._readers:
                raise KeyError(name)
            self._built[name] = self._readers[name]()
        return self._built[name]

    def __setitem__(self, name: str, df: DataFrame) -> None:
        self._built[name] = df
        self._readers.setdefault(name, lambda: df)

    def __iter__(self):
        return iter(self._readers)

    def __len__(self) -> int:
        return len(self._readers)


def import_batch(store: ImportStore, landed: DataFrame, version: int, earlier_shot_rows: DataFrame | None = None,
                 ledger_lines: DataFrame | None = None, redirects: DataFrame | None = None,
                 now: str | None = None, record_missing: bool = True) -> Mapping[str, DataFrame]:
    """Import one batch of landings (the report payload table's columns) as batch ``version`` (1 or more).

    ``earlier_shot_rows`` seeds the regular shot rows and ``ledger_lines``
    the ledger the first time the store is used. Returns the current state
    of the store's tables, ``rejects`` holding this batch's rejects. With
    ``record_missing`` the ledger also records why a link gave no report; a
    stream, whose reports may still come, leaves such links alone.
    """
    now = now or datetime.now().isoformat()
    landed = landed.select(*rep.PAYLOAD_COLUMNS)
    # Judged once: the accepted landings are written first, and the rejects from what that left in the cache.
    judged = rep.with_acceptance(_spread(landed, "report_id", "landed_file")).persist(StorageLevel.MEMORY_AND_DISK)
    earlier = store.segments("landings")
    parts = PARTS_PER_CORE * store.spark.sparkContext.defaultParallelism
    batch_ids = docs = None
    with ThreadPoolExecutor(max_workers=WRITERS) as pool:
        try:
            writes = []
            if earlier_shot_rows is not None and not store.has("shot_rows"):
                writes.append(pool.submit(store.append, "shot_rows", earlier_shot_rows, 0))
            ledger_seed = None
            if ledger_lines is not None and not store.has("ledger_base"):
                ledger_seed = pool.submit(store.append, "ledger_base", lg.read_ledger(ledger_lines), 0)
            # The accepted landings are written first and read back by every later step, so
            # finding them costs one parse and the later steps' lineage ends at the files.
            written = store.append("landings", judged.filter("accepted").drop("accepted"), version)
            rejects = pool.submit(store.append, "rejects", judged.filter(~F.col("accepted")).drop("accepted"), version)
            # Reports whose current document changes: the batch's newest landing beats every
            # earlier batch's newest one. Only key columns are read, and a late, older landing
            # (or a replay of the same files) touches nothing.
            batch_ids = _fresh_reports(landed, written, earlier, version).coalesce(parts).persist(StorageLevel.MEMORY_AND_DISK)
            # The batch's current documents, parsed and classified once and shared by the flattening jobs.
            # These run together, so each would parse on its own what no job has finished before.
            docs = fl.with_combine_flag(rep.current_documents(written.join(batch_ids, "report_id", "left_semi")))
            docs = docs.coalesce(parts).persist(StorageLevel.MEMORY_AND_DISK)
            docs.count()
            writes += [pool.submit(store.append, t, flatten(docs), version) for t, flatten in PER_REPORT.items()]
            if ledger_seed is not None:
                ledger_seed.result()
            ledger = store.ledger()
            if ledger is not None:
                store.append("ledger_updates", _outcomes(ledger, docs, redirects, now, earlier, record_missing), version)
            for done in writes:
                done.result()
            # Publishing the touched reports last makes the batch's rows visible together.
            store.append("report_versions", batch_ids, version)
            batch_rejects = rejects.result()
        finally:
            for cached in (docs, batch_ids, judged):
                if cached is not None:
                    cached.unpersist()
    out = store.tables(as_of=version)
    out["rejects"] = batch_rejects
    return out


def _spread(rows: DataFrame, *keys: str) -> DataFrame:
    """``rows`` in parts of even size, cut by the hash of ``keys``.

    A file is read by as many tasks as it has row groups. Documents are few and large, so one group may hold them all and
    a single task would parse them, here and, as the stored files would be as uneven, in every later reading.
    """
    return rows.hint("rebalance", *keys)


def _fresh_reports(landed: DataFrame, accepted: DataFrame, earlier: DataFrame | None, version: int) -> DataFrame:
    """Report ids of ``accepted`` whose newest landing is newer than any landing of another batch.

    Landings order by time, then file name; both sides are reduced to one
    row per report before they meet, so a report landed many times costs
    one row on each side of the join.
    """
    newest = F.max(F.struct("landed_at", "landed_file"))
    new = accepted.groupBy("report_id").agg(newest.alias("_new"))
    if earlier is None:
        return new.select("report_id")
    # Earlier landings of the batch's reports only; with a batch of bounded size no landing is shuffled.
    # The ids of every landing of the batch (a superset needing no parse) serve as the filter.
    ids = bounded_broadcast(landed.select("report_id").distinct())
    old = (earlier.filter(F.col(VERSION) != F.lit(version)).join(ids, "report_id", "left_semi")
           .groupBy("report_id").agg(newest.alias("_old")))
    return (new.join(old, "report_id", "left")
            .filter(F.col("_old").isNull() | (F.col("_new") > F.col("_old")))
            .select("report_id"))


def _outcomes(ledger: DataFrame, docs: DataFrame, redirects: DataFrame | None, now: str, earlier: DataFrame | None,
              record_missing: bool) -> DataFrame:
    """Import outcomes, stamped ``now``, of the ledger links that this batch decides.

    These are the links whose report has a document in the batch and, with
    ``record_missing``, those that lead to no report landed so far.
    """
    links = ledger.filter(F.col("url").startswith("http")).select("url").distinct()
    if redirects is None:
        redirects = ledger.sparkSession.createDataFrame([], "url string, final_url string, resolved_at timestamp")
    resolved = lg.with_report_id(lg.resolve_links(links, redirects))
    resolved = resolved.withColumn("requested_kind", lg.requested_kind(F.col("final_url")))
    classified = fl.classify_reports(docs)
    if not record_missing:
        resolved = resolved.join(classified.select("report_id"), "report_id", "left_semi")
    elif earlier is not None:
        settled = earlier.select("report_id").distinct().join(classified.select("report_id"), "report_id", "left_anti")
        resolved = resolved.join(settled, "report_id", "left_anti")
    return lg.import_outcomes(resolved, classified).select("url", "status", F.lit(now).alias("at"))


def import_periods(store: ImportStore, payloads: DataFrame, ends: list[datetime], compact_after: int | None = None,
                   earlier_shot_rows: DataFrame | None = None) -> int:
    """Import landings period by period, one batch each: up to every time in ``ends``, then the rest.

    A period starts where the one before it ends; without landings its
    batch changes nothing. The store is compacted after batch ``compact_after``. Returns the last batch's number.
    """
    bounds = [None, *ends, None]
    for version, (start, end) in enumerate(zip(bounds, bounds[1:]), start=1):
        landed = payloads if start is None else payloads.filter(F.col("landed_at") >= F.lit(start))
        landed = landed if end is None else landed.filter(F.col("landed_at") < F.lit(end))
        import_batch(store, landed, version, earlier_shot_rows=earlier_shot_rows)
        if version == compact_after:
            store.compact(version)
    return version


def ingest_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Batch import of every landed document over the earlier shot rows; returns the merged shots.

    The store is written under the session's shared work folder and the
    merged tables are published once at the end.
    """
    store = ImportStore(spark, run_folder(spark, "import_store"))
    import_batch(store, read_table(spark, folder, "report_payloads"), version=1,
                 earlier_shot_rows=read_table(spark, folder, "shot_rows"),
                 ledger_lines=read_table(spark, folder, "ledger_lines"),
                 redirects=read_table(spark, folder, "redirects"))
    return store.publish_merged(1)["merged_shots"]
