"""Identify a text's language by how well samples of each language help to compress it.

Every known language has a zstandard dictionary of raw text.  A text is compressed once
with each; the dictionary that shares most with it gives the shortest code.  Code lengths
also say how sure the answer is: a byte saved halves the odds of the other languages.
"""

from __future__ import annotations

import numpy as np
import zstandard as zstd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.batches import add_columns

UNKNOWN = "und"


def train_dictionaries(docs: DataFrame, rows_per_language: int = 200, chars_per_row: int = 2_000,
                       lang: str = "lang", text: str = "text", id_column: str = "doc_id") -> dict[str, bytes]:
    """Raw dictionary content for every non-null value of ``lang``.

    A bounded sample, of about ``rows_per_language`` documents per language chosen by a hash
    of the id, gives about ``chars_per_row`` characters each.  Of a longer text these are four
    pieces from places all over it, chosen by a hash too: what a page opens with need not be
    in its language.
    """
    known = docs.where(F.col(lang).isNotNull() & (F.length(F.trim(text)) > 0))
    totals = known.groupBy(lang).count()
    draw = F.pmod(F.xxhash64(id_column, F.lit("dictionary")), F.lit(1_000_000)) * F.col("count")
    sample = known.join(F.broadcast(totals), lang).where(draw <= 1_000_000 * rows_per_language)
    piece = chars_per_row // 4
    places = [F.pmod(F.xxhash64(id_column, F.lit(i)), F.length(text) - piece) + 1 for i in range(4)]
    pieces = F.concat_ws("\n", *(F.substring(text, place, F.lit(piece)) for place in places))
    parts = sample.select(lang, F.when(F.length(text) > chars_per_row, pieces).otherwise(F.col(text)), id_column).collect()
    found: dict[str, list[str]] = {}
    for name, part, _ in sorted(parts, key=lambda r: (r[0], str(r[2]))):
        found.setdefault(name, []).append(part)
    return {name: "\n".join(x).lower().encode() for name, x in found.items()}


class Classifier:
    """Languages by code length.  Case does not count.  Long texts are coded in blocks, so that they are judged by the
    dictionaries and not by their own beginning."""

    def __init__(self, dictionaries: dict[str, bytes], level: int = 6, block: int = 16_384):
        self.names, self.block = sorted(dictionaries), block
        self.coders = []
        for name in self.names:
            data = zstd.ZstdCompressionDict(dictionaries[name], dict_type=zstd.DICT_TYPE_RAWCONTENT)
            data.precompute_compress(level=level)
            self.coders.append(zstd.ZstdCompressor(dict_data=data, write_content_size=False, write_checksum=False, write_dict_id=False))

    def sizes(self, text: bytes) -> np.ndarray:
        """Bytes that the text takes with each dictionary."""
        parts = [text[i:i + self.block] for i in range(0, len(text), self.block)]
        return np.array([sum(len(c.compress(p)) for p in parts) for c in self.coders])

    def classify(self, text: str) -> tuple[str, float]:
        """The language and its share of the odds; ``und`` for a text without letters."""
        if not self.names or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        sizes = self.sizes(text.lower().encode("utf-8", "replace"))
        return self.names[int(sizes.argmin())], float(1 / (2.0 ** np.clip(sizes.min() - sizes, -60, 0)).sum())


def identify_languages(docs: DataFrame, dictionaries: dict[str, bytes], min_score: float = 0.6,
                       text: str = "text", drop: tuple = ()) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``rejected`` (the margin is too narrow to rely on).

    Null texts and texts without a letter are ``und`` with score 0, and rejected; ties go
    to the first language by name, with a score of at most one half.
    """
    shared = docs.sparkSession.sparkContext.broadcast(dictionaries)

    def prepare():
        classifier = Classifier(shared.value)

        def work(batch):
            found = [classifier.classify(t or "") for t in batch.column(text).to_pylist()]
            names, scores = [x[0] for x in found], [x[1] for x in found]
            return names, scores, [s < min_score for s in scores]

        return work

    return add_columns(docs, prepare, "lang_pred string, score double, rejected boolean", drop)
