"""Memory of worker processes between tasks."""

import os
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from shotlake.llm.line_dedup import _post, _propose
from shotlake.llm.packing import _cutter
from shotlake.llm.text_batches import frugal


def _resident_mb():
    with open("/proc/self/statm") as f:
        return int(f.read().split()[1]) * os.sysconf("SC_PAGE_SIZE") / 1e6


@pytest.mark.skipif(not os.path.exists("/proc/self/statm"), reason="resident memory can't be read here")
def test_arrays_that_a_task_freed_go_back_to_the_system():
    # Freeing one large array makes the C library keep arrays of this size in its own pool.
    np.ones(30_000_000, np.uint8)
    kept = []

    def work(batches):
        held = []
        for _ in batches:
            held.append(np.ones(1_000_000, np.uint8))
            kept.append(np.ones(20_000, np.uint8))
        yield _resident_mb()

    [at_most] = frugal(work)(iter(range(300)))
    assert _resident_mb() < at_most - 200


def test_a_task_with_many_buckets_of_words_lays_out_one_at_a_time():
    n, words = 20_000, np.random.default_rng(1).integers(0, 1 << 20, (20_000, 5), np.int32)
    lines = pa.RecordBatch.from_pydict({
        "doc": np.arange(n), "version": np.zeros(n, np.int64), "line": np.zeros(n, np.int32), "n": np.full(n, 20, np.int32),
        "bits": np.zeros(n, np.int64), "asks": np.ones(n, bool), "prefix": pa.ListArray.from_arrays(pa.array(5 * np.arange(n + 1), pa.int32()), words.ravel())})
    [posted] = _post(32)(iter([lines]))

    def propose(batches):
        tracemalloc.start()
        found = [tuple(row.values()) for batch in _propose(False)(iter(batches)) for row in batch.to_pylist()]
        peak = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        return sorted(found), peak

    apart = [propose([posted.slice(i, 1)]) for i in range(len(posted))]
    together, peak = propose([posted])
    assert len(apart) == 32 and together == sorted(pair for found, _ in apart for pair in found)
    assert peak < 8 * max(p for _, p in apart)


def test_packing_encodes_a_large_batch_of_texts_part_by_part():
    words = np.array(["table", "river", "under", "seven", "Light", "house"])  # made up for the test
    texts = pa.array([" ".join(words[np.random.default_rng(i).integers(0, 6, 10_000)]) for i in range(70)])
    cut = _cutter(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), 2, 1024)
    list(cut(iter([texts[:1]])))

    def peak(batch):
        tracemalloc.start()
        list(cut(iter([batch])))
        most = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        return most

    assert peak(texts) < 2 * peak(texts[:17])
