import os
import random

import pytest
import sentencepiece

from orderlens.llm.token_counts import TokenCounter, count_tokens


@pytest.fixture(scope="module")
def model():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library(model):
    return sentencepiece.SentencePieceProcessor(model_file=model)


def test_counts_equal_the_library(model, library, odd_texts):
    rng = random.Random(3)
    odd = ["".join(rng.choice(" \n\ta1'sÉé.,x　\x00\x1fć▁<>/日") for _ in range(rng.randint(1, 30))) for _ in range(3000)]
    made = [t or "" for t in odd_texts] + odd + ["</s> <s> <unk> <0x0A>", "a" * 300_000, " " * 999, "\n" * 999, "▁", " ▁ a"]
    counter = TokenCounter(model, {"river": len(library.encode("river"))}, remember=500)
    assert counter.separable
    for i in range(0, len(made), 50):
        assert counter.counts(made[i:i + 50]) == [len(library.encode(t)) for t in made[i:i + 50]]
    assert len(counter.met) < 1500


def test_every_row_is_counted(model, library, odd_docs, odd_texts, no_docs):
    rows = {r.doc_id: r for r in count_tokens(odd_docs.union(odd_docs).withColumn("N_TOKENS", odd_docs.score), model).collect()}
    assert count_tokens(odd_docs.union(odd_docs), model).count() == 2 * len(odd_texts)
    for i, text in enumerate(odd_texts):
        r = rows[i * 3 + 1]
        assert (r.text, r.score, r.n_tokens) == (text, "own", len(library.encode(text or "")))
    assert count_tokens(no_docs, model).count() == 0
