"""A smoothed word-frequency model, the yardstick for better text models.

Tokens are words (runs without white space, A-Z in lower case) and one end per text.
Words are counted and looked up by their 64-bit hash.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.batches import raw_texts, small, stored

LOWER = bytes(range(256)).lower()
END = np.array([xxhash.xxh64_intdigest(b" ")], np.uint64)


def tokens(text: bytes) -> np.ndarray:
    """Hashes of a text's words, then of the end."""
    return np.append(np.fromiter(map(xxhash.xxh64_intdigest, text.translate(LOWER).split()), np.uint64), END).view(np.int64)


def count_tokens(docs: DataFrame, text: str = "text") -> DataFrame:
    """``token`` (hash) and ``n`` over all texts."""
    def run(batches):
        for batch in small(batches):
            token, n = np.unique(np.concatenate([tokens(p) for p in raw_texts(batch, text)]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(token), pa.array(n)], names=["token", "n"])

    return docs.select(text).mapInArrow(run, "token bigint, n bigint").groupBy("token").agg(F.sum("n").alias("n"))


def score_words(docs: DataFrame, training: DataFrame, smoothing: float = 0.1, frequent: int = 50_000,
                id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Per id: ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens`` and ``base_score``.

    ``base_score`` sums log10((c + s) / (N + s (V + 1))) over the tokens.  Tokens that make
    up at least one in ``frequent`` of the training text are few, so every task gets their
    counts; only the rarer ones are joined, and none of those is a hot key.  Null texts are
    empty.  Rows that repeat an id must repeat the text; they give one row.
    """
    counts = stored(count_tokens(training, text))
    total, kinds = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    top = counts.where(F.col("n") * frequent >= total).collect()
    shared = docs.sparkSession.sparkContext.broadcast((np.array([r[0] for r in top], np.int64), np.array([r[1] for r in top], np.int64)))
    base = float(np.log10(total + smoothing * (kinds + 1)))
    kind = docs.schema[id_column].dataType.simpleString()

    def run(batches):
        order = np.argsort(shared.value[0])
        keys, seen = np.append(shared.value[0][order], 0), np.append(shared.value[1][order], 0)
        for batch in small(batches):
            size, key, times, frequent = [], [], [], []
            for t in raw_texts(batch, text):
                token, n = np.unique(tokens(t), return_counts=True)
                at = np.searchsorted(keys[:-1], token)
                top = (keys[at] == token) & (seen[at] > 0)
                rare, known = token[~top], int(n[top].sum())
                # The first row sums up the frequent tokens; its key is made from the text and matches no token.
                size.append(len(rare) + 1)
                key += [[np.int64(xxhash.xxh64_intdigest(t, 1) >> 1)], rare]
                times += [[known], n[~top]]
                frequent += [[float((n[top] * np.log10(seen[at[top]] + smoothing)).sum())], np.full(len(rare), np.nan)]
            of = batch.column(id_column).take(pa.array(np.repeat(np.arange(len(size)), size)))
            yield pa.RecordBatch.from_arrays(
                [of, pa.array(np.concatenate(key), pa.int64()), pa.array(np.concatenate(times), pa.int64()),
                 pa.array(np.concatenate(frequent), from_pandas=True)], names=[id_column, "token", "times", "frequent"])

    rows = docs.select(id_column, text).mapInArrow(run, f"`{id_column}` {kind}, token bigint, times bigint, frequent double")
    found = rows.join(counts, "token", "left")
    score = F.coalesce("frequent", F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + smoothing))
    known = F.when(F.col("frequent").isNotNull() | F.col("n").isNotNull(), F.col("times")).otherwise(0)
    sums = found.groupBy(id_column).agg(
        F.sum("times").alias("times"), F.sum(known).alias("known"), F.sum(score).alias("score"), F.count("frequent").alias("rows"))
    return sums.select(
        id_column, (F.col("times") / F.col("rows")).cast("bigint").alias("n_tokens"), (F.col("known") / F.col("rows")).cast("bigint").alias("n_known"),
        F.lit(total).cast("bigint").alias("train_tokens"), ((F.col("score") - F.col("times") * base) / F.col("rows")).alias("base_score"))
