"""One function per job over a folder of tables: ``(spark, data_dir) -> DataFrame``.

Each applies its operator to the whole ``documents`` table and reports the outcome per
document in compact form.  Tokenizer files come from the folder in ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm import context_tree, language, phrases, pii, quality, toxicity
from orderlens.llm.batches import id_remainder
from orderlens.llm.decontamination import find_benchmark_text
from orderlens.llm.packing import pack, token_pieces
from orderlens.llm.simhash import near_duplicates
from orderlens.llm.token_counts import count_tokens
from orderlens.llm.wavelet import read_documents, write_shards
from orderlens.llm.word_model import score_words
from orderlens.session import checkpoint_path
from orderlens.sources.tables import read_table


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _sha256_of_list(items: Column) -> Column:
    return F.sha2(F.array_join(items, ",").cast("binary"), 256)


def token_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents' token ids as wavelet-matrix shards and read every document back from them."""
    path = checkpoint_path(spark, "llm", f"shards-{uuid.uuid4().hex}")
    write_shards(read_table(spark, data_dir, "documents"), path, tokenizer_path("byte_bpe_50k.json"))
    return read_documents(spark.read.parquet(path)).select(
        F.col("id").alias("doc_id"), "start", "n_tokens", F.crc32("tokens").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place the pieces of all tokenised documents in sequences of at most 2048 tokens."""
    pieces = token_pieces(read_table(spark, data_dir, "documents"), tokenizer_path("word_bpe_49k.json"), 2048)
    packed = pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), 2048)
    return packed.withColumn("piece", F.col("piece").cast("int"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that lie in 13-word windows of benchmark items."""
    found = find_benchmark_text(read_table(spark, data_dir, "documents").select("doc_id", "text"),
                                read_table(spark, data_dir, "benchmark"), window=13, words_per_hit=20)
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                        _sha256_of_list(F.col("items")).alias("items_sha256"), "contaminated")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose SimHash fingerprints differ in at most 4 of 64 bits."""
    found = near_duplicates(read_table(spark, data_dir, "documents"), shingle=4, radius=4)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def private_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and list each document's private data; ``base_sha256`` covers the strict patterns' spans."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = pii.find_private_data(docs, pii.train(docs), drop=("text",))

    def of(*kinds: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select(
        "doc_id", *(F.size(of(k)).cast("bigint").alias(f"n_{k}") for k in pii.KINDS),
        F.sha2(listed(of(*pii.KINDS)).cast("binary"), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def phrase_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint each document and a copy whose second half comes from the next document, and compare."""
    return phrases.compare_with_edited(read_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents for toxicity; a quarter of the ids, by hash, is held out from training."""
    docs, held_out = read_table(spark, data_dir, "documents").select("doc_id", "text"), id_remainder("doc_id", 4) == 2
    model = toxicity.train(docs, read_table(spark, data_dir, "labels").where(~held_out), "toxic")
    return toxicity.score(docs, model, drop=("text",)).select(
        "doc_id", held_out.alias("held_out"), "score", toxicity.is_toxic().cast("int").alias("predicted"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language; a quarter of the ids, by hash, is held out from training."""
    docs, held_out = read_table(spark, data_dir, "documents"), id_remainder("doc_id", 4) == 2
    known = language.train_dictionaries(docs.where(~held_out))
    return language.identify_languages(docs.select("doc_id", "text"), known, drop=("text",)).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")


def text_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of each text under the byte model and under word frequencies.

    A tenth of the ids, by hash, is held out from training both.
    """
    docs, held_out = read_table(spark, data_dir, "documents").select("doc_id", "text"), id_remainder("doc_id", 10) == 0
    training = docs.where(~held_out)
    scores = context_tree.score_texts(docs, context_tree.train(training), drop=("text",)).withColumn("held_out", held_out)
    words = score_words(docs, training)
    return scores.join(words, scores.doc_id.eqNullSafe(words.doc_id)).select(
        scores.doc_id, "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents for quality; a quarter of the ids, by hash, is held out from training."""
    docs, held_out = read_table(spark, data_dir, "documents"), id_remainder("doc_id", 4) == 2
    model = quality.train(docs.where(~held_out), read_table(spark, data_dir, "labels").where(~held_out))
    return quality.score(docs.select("doc_id", "text", "lang", "n_chars"), model, drop=("text", "lang", "n_chars")).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "content_score", "page_score")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and mark those of more than 4096 tokens."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    sized = docs.withColumn("n_bytes", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint"))
    return count_tokens(sized, tokenizer_path("piece_bpe_32k.model"), drop=("text",)).select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > 4096).alias("over_limit"))
