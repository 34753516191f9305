"""Quality of documents by co-training two views.

One classifier sees only the text's content (hashed words and character shapes), the other
only metadata of the page (language, length and layout).  Both start from the same labelled
documents.  In every round each labels the unlabelled documents that it is most sure of,
and the other learns from them.  At the end both are calibrated on labelled documents kept
aside, and the sum of their log-odds is the score.
"""

from __future__ import annotations

from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.batches import add_columns, stored

WORDS = 512


def content(text: str) -> np.ndarray:
    """Square roots of the shares of hashed words, then the text's character shares and word repetition."""
    words = text.lower().split()
    hashed = np.bincount(np.fromiter((crc32(w[:4].encode()) % WORDS for w in words), np.int64, len(words)), minlength=WORDS)
    n, codes = max(1, len(text)), np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
    letters = ((codes | 32) - 97 < 26).sum() + (codes > 191).sum()
    upper = (codes - 65 < 26).sum()
    shares = [letters / n, upper / n, (codes - 48 < 10).sum() / n, (codes < 33).sum() / n,
              len({*words}) / max(1, len(words)), min(len(words), 100) / 100, (codes == 33).sum() / n, (codes == 124).sum() / n]
    return np.concatenate([np.sqrt(hashed / max(1, len(words))), shares])


def metadata(text: str, lang: str | None, n_chars: int | None) -> np.ndarray:
    """Language (hashed), length on a log scale and layout: lines, their length, and repeated lines."""
    lines, one = text.split("\n"), np.zeros(16)
    one[crc32((lang or "").encode()) % 16] = 1
    size = np.log1p(max(0, len(text) if n_chars is None else n_chars)) / 12
    return np.concatenate([one, [size, size * size, np.log1p(len(lines)) / 6, np.log1p(len(text) / len(lines)) / 8, len({*lines}) / len(lines)]])


class Logistic:
    """Logistic regression with an L2 penalty, by Newton's method on standardised features."""

    def __init__(self, rows: np.ndarray, labels: np.ndarray, penalty: float = 1.0):
        self.mean, self.scale = rows.mean(0), rows.std(0) + 1e-3
        x, self.w = self.spread(rows), np.zeros(rows.shape[1] + 1)
        keep = penalty * np.eye(len(self.w))
        for _ in range(12):
            p = 1 / (1 + np.exp(-np.clip(x @ self.w, -30, 30)))
            self.w += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + keep, x.T @ (labels - p) - keep @ self.w)

    def spread(self, rows: np.ndarray) -> np.ndarray:
        return np.hstack([np.ones((len(rows), 1)), (rows - self.mean) / self.scale])

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        return np.clip(self.spread(rows) @ self.w, -30, 30)


def co_train(views: list[np.ndarray], labels: np.ndarray, rounds: int = 4, share: float = 0.1) -> tuple[list[Logistic], np.ndarray]:
    """Two classifiers and the weights of their log-odds (intercept first).

    ``labels`` are 0, 1, or -1 for unlabelled rows.  A fifth of the labelled rows calibrates.
    Each round hands over the ``share`` of unlabelled rows with the surest answer of each kind,
    if it is at least 95 % sure.
    """
    known = np.random.default_rng(0).permutation(np.flatnonzero(labels >= 0))
    aside, known = known[::5], np.delete(known, np.s_[::5])
    pool = np.flatnonzero(labels < 0)
    given = [labels.astype(float).copy() for _ in views]
    for _ in range(rounds + 1):
        models = [Logistic(v[rows], g[rows]) for v, g in zip(views, given) for rows in [np.concatenate([known, pool[g[pool] >= 0]])]]
        for k, model in enumerate(models):
            if len(pool):
                odds, n = model.log_odds(views[k][pool]), max(1, int(share * len(pool)))
                order = np.argsort(odds, kind="stable")
                for rows, label in ((order[:n], 0), (order[-n:], 1)):
                    sure = rows[np.abs(odds[rows]) >= np.log(19)]
                    given[1 - k][pool[sure[(odds[sure] > 0) == label]]] = label
    return models, Logistic(np.stack([m.log_odds(v[aside]) for m, v in zip(models, views)], 1), labels[aside]) if len({*labels[aside]}) == 2 else None


def _both(batch: pa.RecordBatch) -> list[np.ndarray]:
    text = [t or "" for t in batch.column("text").to_pylist()]
    about = zip(text, batch.column("lang").to_pylist(), batch.column("n_chars").to_pylist())
    return [np.stack([content(t) for t in text]), np.stack([metadata(*a) for a in about])]


def train(docs: DataFrame, labels: DataFrame, label: str = "quality", max_rows: int = 8_000):
    """Fit both views on about ``max_rows`` labelled and half as many unlabelled documents, chosen by a hash of their id.

    Labels other than 0 and 1 are ignored; if an id has several, the smaller one counts.
    Returns None if the sample does not hold both labels.
    """
    known = stored(labels.where(F.col(label).isin(0, 1)).groupBy("doc_id").agg(F.min(label).cast("int").alias("label")))
    draw, total, all_docs = F.pmod(F.xxhash64("doc_id", F.lit("quality")), F.lit(1_000_000)), known.count(), docs.count()
    chosen = known.where(draw < 1_000_000 * min(1.0, max_rows / max(1, total)))
    others = docs.select("doc_id").where(draw > 1_000_000 * (1 - min(1.0, max_rows / 2 / max(1, all_docs)))).join(known, "doc_id", "left_anti")
    ids = stored(chosen.unionByName(others.distinct().withColumn("label", F.lit(-1))))
    sample = docs.select("doc_id", "text", "lang", "n_chars").join(F.broadcast(ids), "doc_id")

    def prepare():
        return lambda batch: ([x.astype(np.float32).tobytes() for x in v] for v in _both(batch))

    rows = add_columns(sample, prepare, "content binary, page binary", drop=("text", "lang", "n_chars")).toPandas().sort_values("doc_id")
    given = rows["label"].to_numpy()
    if not {0, 1} <= {*given}:
        return None
    return co_train([np.stack([np.frombuffer(x, np.float32) for x in rows[c]]).astype(float) for c in ("content", "page")], given)


def score(docs: DataFrame, model, drop: tuple = ()) -> DataFrame:
    """Add ``score``, the probability of good quality, and each view's own: ``content_score`` and ``page_score``.

    Null texts count as empty.  Without a model every score is one half.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def prepare():
        def work(batch):
            if shared.value is None or not batch.num_rows:
                return [np.full(batch.num_rows, 0.5)] * 3
            models, final = shared.value
            odds = np.stack([m.log_odds(v) for m, v in zip(models, _both(batch))], 1)
            whole = final.log_odds(odds) if final else odds.sum(1)
            return [1 / (1 + np.exp(-x)) for x in (whole, *odds.T)]

        return work

    return add_columns(docs, prepare, "score double, content_score double, page_score double", drop)
