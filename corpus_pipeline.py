"""Turn raw documents into packed training sequences, one stage after another.

Every stage reads what the one before it kept.  The first four return the columns of
``documents``; the last returns token pieces with their place in the packed sequences.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm import pii, toxicity
from orderlens.llm.batches import stored
from orderlens.llm.decontamination import find_benchmark_text
from orderlens.llm.packing import pack, token_pieces
from orderlens.llm.queries import tokenizer_path
from orderlens.llm.simhash import drop_near_duplicates as drop_near
from orderlens.sources.tables import read_table


def _aside(docs: DataFrame, *computed: str) -> tuple[DataFrame, list[Column]]:
    """Rename the table's own columns that are called like computed ones; also returns how to get all of them back."""
    names = {c: f"_own_{i}" if c.lower() in computed else c for i, c in enumerate(docs.columns)}
    return docs.select(*(F.col(c).alias(n) for c, n in names.items())), [F.col(n).alias(c) for c, n in names.items()]


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose estimated probability of being toxic is 0.3 or more.

    Null and empty texts are scored as texts without words; repeated rows all stay or all go.
    """
    model = toxicity.train(docs.select("doc_id", "text"), read_table(spark, sf_dir, "labels"), "toxic")
    rows, columns = _aside(docs, "score")
    return toxicity.score(rows, model).where(~toxicity.is_toxic()).select(columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group whose SimHash fingerprints differ in at most 4 bits.

    Of repeated rows one stays, also where they have no id.  Null and empty texts are copies of one another.
    """
    return drop_near(docs, shingle=4, radius=4)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least a twentieth of their words inside benchmark passages.

    Null and empty texts have no words and stay; repeated rows all stay or all go.
    """
    rows, columns = _aside(docs, "n_words", "hits", "items", "n_hit", "contaminated")
    found = find_benchmark_text(rows, read_table(spark, sf_dir, "benchmark"), window=13, words_per_hit=20)
    return found.where(~F.col("contaminated")).select(columns)


def mask_private_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace private data in the texts by its kind.

    All rows stay, repeated ones too; null and empty texts have nothing to mask.
    """
    return pii.mask_private_data(docs, pii.train(docs.select("doc_id", "text")))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise all documents and place their pieces in sequences of at most 2048 tokens.

    Every row gets its own pieces, repeated ones too; a null or empty text is its end token alone.
    """
    return pack(token_pieces(docs, tokenizer_path("word_bpe_49k.json"), 2048), 2048)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_text),
    ("private_data", mask_private_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table, each written as Parquet and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
