"""Token ids as flat binary files that training jobs map into memory.

Each part has three files: ``.ids`` (unsigned 16-bit where the vocabulary
allows it, else 32-bit), ``.offsets``
(unsigned 64-bit, the start of every document in the part and the end of the
last) and ``.docs`` (signed 64-bit document ids), all little-endian. The
manifest has the type of the ids and lists the parts in order with the number
of ids before each.
"""

from __future__ import annotations

import json
import uuid
import zlib
from collections.abc import Callable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F

from shotlake.llm.encode import encode_texts, id_encoder

MANIFEST = "manifest.json"


def _open(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(folder) if ":/" in folder else (fs.LocalFileSystem(), folder)


def _writer(folder: str, tokenizer: str, end_id: int, dtype: str) -> Callable:
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _open(folder)
        # A new name per attempt: only files of tasks that succeeded reach the manifest.
        name, n_tokens, n_docs = f"part-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex[:8]}", 0, 0
        with (store.open_output_stream(f"{path}/{name}.ids") as ids_out,
              store.open_output_stream(f"{path}/{name}.offsets") as offsets_out,
              store.open_output_stream(f"{path}/{name}.docs") as docs_out):
            for batch in batches:
                docs_out.write(batch.column("doc_id").to_numpy(zero_copy_only=False).astype("<i8").tobytes())
                for _, ids, bounds in encode_texts(tokenizer, batch.column("text")):
                    ended = np.insert(ids, bounds[1:], end_id).astype(dtype)
                    starts = bounds[:-1] + np.arange(len(bounds) - 1)
                    ids_out.write(ended.tobytes())
                    offsets_out.write((starts + n_tokens).astype("<u8").tobytes())
                    n_tokens, n_docs = n_tokens + len(ended), n_docs + len(starts)
            offsets_out.write(np.array([n_tokens], "<u8").tobytes())
        yield pa.RecordBatch.from_pydict({"part": pa.array([TaskContext.get().partitionId()], pa.int32()), "name": [name],
                                          "n_docs": [n_docs], "n_tokens": [n_tokens]})

    return write


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 1, id_col: str = "doc_id",
                      text_col: str = "text") -> dict:
    """Write the ids of every text and ``end_id`` after each, in ascending id order, and return the manifest.

    ``folder`` is a new folder in a file system that all executors reach; the
    manifest is written last, so a folder with one is complete. A NULL text is an empty one. Rows that repeat
    an id follow each other, ordered by text; rows with a NULL id are left out, because the files can't name them. Other columns
    are ignored. Texts are sorted in ranges, so no task holds more than its share.
    """
    spark = docs.sparkSession
    store, path = _open(folder)
    store.create_dir(path, recursive=True)
    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    rows = rows.filter("doc_id is not null")
    dtype = "<u2" if max(end_id, len(id_encoder(tokenizer).widths) - 1) < 1 << 16 else "<u4"
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranges = rows.repartitionByRange(n, "doc_id").sortWithinPartitions("doc_id", "text")
    done = ranges.mapInArrow(_writer(folder, tokenizer, end_id, dtype), "part int, name string, n_docs bigint, n_tokens bigint")
    parts = [r.asDict() for r in sorted(done.collect()) if r.n_docs]  # one row per file
    bases = accumulate((p["n_tokens"] for p in parts), initial=0)
    manifest = {"ids": dtype, "parts": [p | {"first_token": base} for p, base in zip(parts, bases)]}
    with store.open_output_stream(f"{path}/{MANIFEST}") as out:
        out.write(json.dumps(manifest).encode())
    return manifest


def read_manifest(folder: str) -> dict:
    store, path = _open(folder)
    with store.open_input_stream(f"{path}/{MANIFEST}") as f:
        return json.loads(f.read())


def map_part(folder: str, part: dict, dtype: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, offsets and document ids of a part: mapped into memory where the folder is a local or mounted one."""
    store, path = _open(folder)

    def one(kind: str, stored: str) -> np.ndarray:
        file = f"{path}/{part['name']}.{kind}"
        if isinstance(store, fs.LocalFileSystem):
            return np.memmap(file, stored, "r")
        with store.open_input_file(file) as f:
            return np.frombuffer(f.read(), stored)

    return one("ids", dtype), one("offsets", "<u8").astype(np.int64), one("docs", "<i8")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document of the files: its id, the ids before it, their number and the CRC-32 of them as 32-bit ids."""
    manifest = read_manifest(folder)
    parts = manifest["parts"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in batch.column(0).to_pylist():
                ids, offsets, docs = map_part(folder, parts[i], manifest["ids"])
                sums = [zlib.crc32(ids[a:b].astype("<u4")) for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
                yield pa.RecordBatch.from_pydict({"doc_id": pa.array(docs), "start": offsets[:-1] + parts[i]["first_token"],
                                                  "n_tokens": np.diff(offsets), "ids_crc32": pa.array(sums, pa.int64())})

    n = max(1, len(parts))
    return spark.range(0, len(parts), 1, n).mapInArrow(read, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")
