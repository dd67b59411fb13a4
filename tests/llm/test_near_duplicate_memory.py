"""What the near-duplicate join sends between tasks and holds in them."""

from __future__ import annotations

import random
import tracemalloc

import numpy as np
import pyarrow as pa

from sparkfolio.llm.near_duplicates import _compare, _segment_keys
from sparkfolio.llm.text_blocks import mix


def test_segment_keys_leave_two_bytes_empty():
    shingles = np.concatenate([np.sort(mix(np.arange(i * 1000, i * 1000 + 400, dtype=np.uint64))) for i in range(3)])
    keys, rows = _segment_keys(shingles, np.array([0, 400, 800, 1200]), np.array([26, 26, 26]), 80)
    assert len(keys) == len(np.unique(keys)) > 300 and set(rows) == {0, 1, 2}
    assert keys.max() < 1 << 48


def test_comparing_a_group_takes_little_more_than_its_sets():
    rng = random.Random(3)
    texts = [" ".join(str(rng.randrange(10**6)) for _ in range(500)) for _ in range(1000)]
    group = pa.table({"doc_id": range(2000), "text": [t for t in texts for _ in range(2)]})
    tracemalloc.start()
    links = _compare(group, 5, 80)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert sorted(zip(links["u"].to_pylist(), links["v"].to_pylist())) == [(i, i + 1) for i in range(0, 2000, 2)]
    assert peak < 4 * 8 * 496 * 2000
