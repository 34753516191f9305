"""Tasks take and keep little memory beside their rows, as they share an executor with others."""

import tracemalloc
from types import SimpleNamespace

import numpy as np
import pyarrow as pa

from orderlens.llm import batches, toxicity


def test_training_needs_little_beside_its_two_arrays():
    end = 2**toxicity.BITS
    examples = [(np.array([7 + label, 100 + i, end], np.uint32), label) for i in range(40) for label in (0, 1)]
    tracemalloc.start()
    at, value = toxicity.train_ftrl(examples, l1=0.1)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    weights = dict(zip(at.tolist(), value.tolist()))
    assert weights[7] < 0 < weights[8]
    assert peak < 1.5 * 2 * 8 * end


def test_memory_kept_for_batches_is_given_back_after_the_last(monkeypatch):
    events = []
    monkeypatch.setattr(pa, "default_memory_pool", lambda: SimpleNamespace(release_unused=lambda: events.append("released")))
    rows = pa.RecordBatch.from_pydict({"n": list(range(5))})
    for part in batches.small(iter([rows, rows]), 3):
        events.append(part.num_rows)
    assert events == [3, 2, 3, 2, "released"]
