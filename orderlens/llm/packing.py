"""Pack tokenised documents into as few fixed-length sequences as possible.

The lengths of all pieces form a histogram with at most one bin per token count.  Patterns
of two or three lengths that fill a sequence exactly are enumerated, and non-negative least
squares finds how often to repeat each so that together they use up the histogram.  The
repeats are rounded down; what remains is packed by taking, again and again, the largest
length left and the largest ones that still fit.  The plan is a short list of runs ("the
k-th to the m-th piece of this length go to these sequences"), so pieces find their place
by their number among the pieces of the same length, without meeting each other.
"""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.batches import add_columns, small, stored
from orderlens.llm.tokens import shared_encoder


def token_pieces(docs: DataFrame, tokenizer: str, max_tokens: int = 2048, end_id: int = 0,
                 id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per piece: id, ``piece`` (from 0), ``start``, ``length`` and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers; every document ends with
    ``end_id``, so a null or empty text gives one piece of one token.  Only documents of
    more than ``max_tokens`` are cut.
    """
    size = 4 * max_tokens

    def run(batches):
        encoder, end = shared_encoder(tokenizer), np.uint32(end_id).tobytes()
        for batch in small(batches):
            ids = [x + end for x in encoder.encode_all(batch.column(text))]
            rows = [(row, i // size, x[i:i + size]) for row, x in enumerate(ids) for i in range(0, len(x), size)]
            at, piece, part = zip(*rows) if rows else ((), (), ())
            piece = np.array(piece, np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(id_column).take(pa.array(at, pa.int64())), pa.array(piece), pa.array(piece * max_tokens),
                 pa.array([len(x) // 4 for x in part], pa.int64()), pa.array(part, pa.binary())],
                names=[id_column, "piece", "start", "length", "ids"])

    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(id_column, text).mapInArrow(
        run, f"`{id_column}` {kind}, piece bigint, start bigint, length bigint, ids binary")


def exact_patterns(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """All sets of two or three of the given lengths that add up to ``capacity``; 0 pads the pairs."""
    there = np.zeros(capacity + 1, bool)
    there[lengths] = True
    there[0] = True
    a, b = np.meshgrid(lengths, lengths, indexing="ij")
    c = capacity - a - b
    good = (a >= b) & (b >= c) & (c >= 0)
    good[good] = there[c[good]]
    return np.stack([a[good], b[good], c[good]], 1)


def fit_repeats(patterns: np.ndarray, counts: np.ndarray, steps: int = 200) -> np.ndarray:
    """Non-negative least squares of pattern repeats against the histogram, by multiplicative steps."""
    x = np.full(len(patterns), counts[1:].sum() / max(1, 3 * len(patterns)))
    counts = counts.astype(float)
    counts[0] = 0
    aim = counts[patterns].sum(1)
    for _ in range(steps):
        used = np.bincount(patterns.ravel(), np.repeat(x, 3), len(counts))
        used[0] = 0
        x *= aim / np.maximum(used[patterns].sum(1), 1e-12)
    return x


def plan_sequences(histogram: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Patterns (lengths of one sequence) and how many sequences follow each.

    The work depends on ``capacity``, not on the number of pieces.
    """
    left = np.zeros(capacity + 1, np.int64)
    for length, n in histogram.items():
        left[length] = n
    plan = [((capacity,), int(left[capacity]))] if left[capacity] else []
    left[capacity] = 0
    if len(lengths := np.flatnonzero(left)):
        patterns = exact_patterns(lengths, capacity)
        repeats = np.floor(fit_repeats(patterns, left)).astype(np.int64) if len(patterns) else np.zeros(0, np.int64)
        for i in np.argsort(-repeats, kind="stable")[:np.count_nonzero(repeats)]:
            slots = [int(v) for v in patterns[i] if v]
            n = int(min(repeats[i], *(left[v] // k for v, k in Counter(slots).items())))
            if n:
                plan.append((tuple(slots), n))
                np.subtract.at(left, slots, n)
    while left.any():
        slots, room, free = [], capacity, left.copy()
        while len(fits := np.flatnonzero(free[:room + 1])):
            length = int(fits[-1])
            n = int(min(room // length, free[length]))
            slots += [length] * n
            free[length] -= n
            room -= n * length
        need = Counter(slots)
        n = int(min(left[v] // k for v, k in need.items()))
        for v, k in need.items():
            left[v] -= n * k
        plan.append((tuple(slots), n))
    return plan


def runs_of(plan: list[tuple[tuple[int, ...], int]]) -> dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each length: first numbers of its runs, their first sequences and the offset in those."""
    used, runs, sequence = Counter(), defaultdict(list), 0
    for slots, n in plan:
        offset = 0
        for length in slots:
            runs[length].append((used[length], sequence, offset))
            used[length] += n
            offset += length
        sequence += n
    return {k: tuple(np.array(v, np.int64).T) for k, v in runs.items()}


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows that have a ``length`` of 1 to ``capacity``.

    Each row gets a place of its own; the rows of a sequence follow each other without
    gaps from offset 0.  Other columns pass through.  Equal rows are separate pieces; an
    empty table stays empty.
    """
    def number():
        task, seen = TaskContext.get().partitionId(), Counter()

        def work(batch):
            nth = []
            for length in batch.column("length").to_pylist():
                nth.append(seen[length])
                seen[length] += 1
            return [task] * len(nth), nth

        return work

    rows = stored(add_columns(pieces, number, "task int, nth bigint"))
    # At most one row per task and token count.
    counts = rows.groupBy("length", "task").count()
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    counts = stored(counts.withColumn("base", F.coalesce(F.sum("count").over(before), F.lit(0))))
    histogram = {r[0]: r[1] for r in counts.groupBy("length").agg(F.sum("count")).collect()}
    runs = rows.sparkSession.sparkContext.broadcast(runs_of(plan_sequences(histogram, capacity)))

    def place():
        def work(batch):
            length, nth = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("length", "nth"))
            sequence, offset = np.empty(len(nth), np.int64), np.empty(len(nth), np.int64)
            for v in np.unique(length):
                first, base, at = runs.value[int(v)]
                mine = length == v
                k = np.searchsorted(first, nth[mine], side="right") - 1
                sequence[mine], offset[mine] = base[k] + nth[mine] - first[k], at[k]
            return sequence, offset

        return work

    numbered = rows.join(counts.select("length", "task", "base"), ["length", "task"]).withColumn("nth", F.col("nth") + F.col("base"))
    placed = add_columns(numbered, place, "sequence_id bigint, offset bigint", drop=("task", "nth", "base"))
    return placed.select(*pieces.columns, "sequence_id", "offset")
