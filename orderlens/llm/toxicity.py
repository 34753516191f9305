"""Score texts for toxicity with a sparse linear model over hashed word features.

Features are a text's words, word beginnings, neighbouring words and words with one word
between them, hashed into a fixed range.  The model is logistic regression trained online
by FTRL-proximal: every coordinate has its own learning rate, and the L1 penalty leaves
few weights other than zero, so the model is small enough to send to every task.
"""

from __future__ import annotations

from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.batches import add_columns, raw_texts, stored
from orderlens.llm.decontamination import words

BITS = 22
BEGINNING = 5


def features(text: bytes) -> np.ndarray:
    """Hashed features of a text, with repeats: words, beginnings, 2-grams and 1-skip-2-grams."""
    found = words(text)
    whole = np.fromiter(map(crc32, found), np.uint32)
    begin = np.fromiter(map(crc32, [w[:BEGINNING] for w in found]), np.uint32)
    seen = np.concatenate([whole, begin ^ np.uint32(0x5BD1E995), whole[:-1] * np.uint32(3) + whole[1:], whole[:-2] * np.uint32(5) + whole[2:]])
    return seen * np.uint32(0x9E3779B1) >> np.uint32(32 - BITS)


def train_ftrl(examples: list[tuple[np.ndarray, int]], rate: float = 0.1, l1: float = 3.0, l2: float = 1.0,
               epochs: int = 3) -> tuple[np.ndarray, np.ndarray]:
    """Indices and values of the non-zero weights; index 2**BITS is the intercept, which has no penalty."""
    z, n = np.zeros(2**BITS + 1), np.zeros(2**BITS + 1)

    def weights(i):
        penalty = np.where(i == 2**BITS, 0, l1)
        return np.where(np.abs(z[i]) <= penalty, 0, (np.sign(z[i]) * penalty - z[i]) / ((1 + np.sqrt(n[i])) / rate + l2))

    for epoch in range(epochs):
        for k in np.random.default_rng(epoch).permutation(len(examples)):
            i, label = examples[k]
            w = weights(i)
            g = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - label
            more = np.sqrt(n[i] + g * g)
            z[i] += g - (more - np.sqrt(n[i])) / rate * w
            n[i] += g * g
    at = np.flatnonzero((z > l1) | (z < -l1))  # few; the others have no weight
    at = np.union1d(at, [2**BITS])
    final = weights(at)
    return at[final != 0], final[final != 0]


def train(docs: DataFrame, labels: DataFrame, label: str, max_rows: int = 12_000,
          id_column: str = "doc_id", text: str = "text") -> list[tuple[int, float]]:
    """Learn the model from at most about ``max_rows`` labelled documents.

    The sample is drawn by a hash of the id, so it is the same in every run.  Labels other
    than 0 and 1 are ignored; if an id has several, 1 wins.  With no labels, or labels of
    one kind, the model is its intercept or empty.
    """
    known = labels.where(F.col(label).isin(0, 1)).groupBy(id_column).agg(F.max(label).alias("label"))
    total = known.count()
    share = F.pmod(F.xxhash64(id_column, F.lit("sample")), F.lit(1_000_000)) < int(1_000_000 * min(1.0, max_rows / max(1, total)))
    # The sample's size is bounded, so it is sent to the documents, not the documents to it.
    sample = docs.select(id_column, text).join(F.broadcast(stored(known.where(share))), id_column)

    def prepare():
        def work(batch):
            return ([np.append(np.unique(features(t)), np.uint32(2**BITS)).tobytes() for t in raw_texts(batch, text)],)

        return work

    def learn(batches):
        # The features stay in the batches' own memory.
        rows = [(np.frombuffer(f.as_buffer(), np.uint32), y) for b in batches for f, y in zip(b.column(0), b.column(1).to_pylist())]
        at, value = train_ftrl(rows)
        yield pa.RecordBatch.from_arrays([pa.array(at, pa.int64()), pa.array(value)], names=["at", "value"])

    examples = add_columns(sample, prepare, "features binary", drop=(text,)).select("features", F.col("label").cast("int"), id_column)
    ordered = examples.repartition(1).sortWithinPartitions(id_column).select("features", "label")
    return [tuple(r) for r in ordered.mapInArrow(learn, "at bigint, value double").collect()]


def score(docs: DataFrame, model: list[tuple[int, float]], text: str = "text", drop: tuple = ()) -> DataFrame:
    """Add ``score``, the estimated probability of label 1.  Null and empty texts get the intercept's."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def prepare():
        table, weights = np.zeros(2**BITS + 1, np.float32), dict(shared.value)
        for at, value in weights.items():
            table[at] = value
        base = weights.get(2**BITS, 0.0)

        def one(t):
            seen = features(t)
            return base + float(table[np.unique(seen[table[seen] != 0])].sum())

        return lambda batch: (1 / (1 + np.exp(-np.clip([one(t) for t in raw_texts(batch, text)], -35.0, 35.0))),)

    return add_columns(docs, prepare, "score double", drop)


def is_toxic(threshold: float = 0.3) -> Column:
    return F.col("score") >= threshold
