import os
import random
import zlib
from array import array
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from orderlens.llm.packing import pack, plan_sequences, token_pieces
from orderlens.llm.tokens import TextEncoder
from orderlens.llm.wavelet import WaveletMatrix, read_documents, to_bytes, write_shards
from tests.conftest import fresh_dir


def path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def plain_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids + [0]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_chunked_encoding_equals_the_library(name, odd_texts):
    tokenizer, encoder, rng = Tokenizer.from_file(path(name)), TextEncoder(path(name), remember=300), random.Random(2)
    odd = ["".join(rng.choice(" \n\ta1'sÉé.,x　\x1ć") for _ in range(rng.randint(1, 30))) for _ in range(1500)]
    for text in [t or "" for t in odd_texts] + odd:
        assert array("I", tokenizer.encode(text, add_special_tokens=False).ids).tobytes() == encoder.encode(text), repr(text)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_texts_encoded_together_equal_the_library(name, odd_texts, monkeypatch):
    tokenizer, encoder, rng = Tokenizer.from_file(path(name)), TextEncoder(path(name), remember=300), random.Random(3)
    odd = ["".join(rng.choice(" \n\ta1'sÉé.,x\u3000\x1c") for _ in range(rng.randint(1, 30))) for _ in range(1500)]
    texts = [None, "", "\n", "a\n b", *odd_texts, *odd]
    want = [array("I", tokenizer.encode(t or "", add_special_tokens=False).ids).tobytes() for t in texts]
    for at_once in (50, 1_000_000):
        assert encoder.encode_all(pa.array(texts, pa.string()), at_once) == want
    assert encoder.encode_all(pa.array([], pa.string())) == []
    looked_up, learn = [], encoder.learn
    monkeypatch.setattr(encoder, "learn", lambda chunks: looked_up.extend(chunks) or learn(chunks))
    encoder.encode_all(pa.array(["the cat sat on the mat"] * 100))
    assert sorted(looked_up) == ["cat", "mat", "on", "sat", "the"]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_words_before_closing_marks_are_looked_up_once(name, monkeypatch):
    tokenizer, encoder = Tokenizer.from_file(path(name)), TextEncoder(path(name))
    words = ["cat", "Été", "3", "it's", "日本", "e\u0301", "²", "x.", "", "'", "<|endoftext|>", "a\tb", "\ncat"]
    texts = [f"So {w}{mark} {w}{after}" for w in words for mark in ".,;:!?)'>" for after in ("", "\n.", " .", "., end")]
    want = [array("I", tokenizer.encode(t, add_special_tokens=False).ids).tobytes() for t in texts]
    assert encoder.encode_all(pa.array(texts)) == want
    looked_up, learn = [], encoder.learn
    monkeypatch.setattr(encoder, "learn", lambda chunks: looked_up.extend(chunks) or learn(chunks))
    encoder.encode_all(pa.array(["a cat, a cat. one cat; (no cat!) cat"]))
    assert sorted(looked_up) == ["(no", "a", "cat", "cat!)", "one"]


def test_wavelet_matrix_answers():
    rng = np.random.default_rng(1)
    for n, top in ((0, 1), (1, 1), (64, 2), (1000, 50257), (777, 5)):
        ids = rng.integers(0, top, n)
        m = WaveletMatrix(to_bytes(ids))
        assert (m.ids() == ids).all() and (m.access(np.arange(n)) == ids).all()
        for token in {*ids[:20].tolist(), 3, 70000}:
            assert m.occurrences(token).tolist() == np.flatnonzero(ids == token).tolist()
            assert m.count(token, n // 2) == np.count_nonzero(ids[:n // 2] == token)


def test_shards_give_back_every_document(spark, scratch, odd_docs, odd_texts, no_docs):
    tokenizer, start = Tokenizer.from_file(path("byte_bpe_50k.json")), 0
    for size in (500, 4_000_000):
        folder = fresh_dir(scratch, "shards") + "/x"
        write_shards(odd_docs, folder, path("byte_bpe_50k.json"), shard_tokens=size)
        rows, start = {r.id: r for r in read_documents(spark.read.parquet(folder)).collect()}, 0
        for i, text in enumerate(odd_texts):
            ids, r = plain_ids(tokenizer, text), rows.pop(i * 3 + 1)
            assert (r.start, r.n_tokens, bytes(r.tokens)) == (start, len(ids), array("I", ids).tobytes())
            start += len(ids)
        assert not rows
    folder = fresh_dir(scratch, "shards") + "/x"
    write_shards(no_docs, folder, path("byte_bpe_50k.json"))
    assert read_documents(spark.read.parquet(folder)).count() == 0


def test_packing_places_every_piece_once(odd_docs, odd_texts, no_docs):
    tokenizer = Tokenizer.from_file(path("word_bpe_49k.json"))
    rows = pack(token_pieces(odd_docs, path("word_bpe_49k.json"), 100), 100).collect()
    documents, sequences = defaultdict(dict), defaultdict(list)
    for r in rows:
        assert len(r.ids) == 4 * r.length and r.start == 100 * r.piece
        documents[r.doc_id][r.piece] = bytes(r.ids)
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(odd_texts):
        want = array("I", plain_ids(tokenizer, text)).tobytes()
        assert zlib.crc32(b"".join(v for _, v in sorted(documents[i * 3 + 1].items()))) == zlib.crc32(want)
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 100
    assert len(sequences) <= 1.1 * sum(r.length for r in rows) / 100 + 1
    assert pack(token_pieces(no_docs, path("word_bpe_49k.json"))).count() == 0


def test_plans_use_up_any_histogram():
    rng = random.Random(4)
    for capacity, lengths in ((2048, [int(min(2048, rng.lognormvariate(6, 1) + 1)) for _ in range(30_000)]), (8, [rng.randint(1, 8) for _ in range(99)]), (2048, [1] * 5000), (10, [7] * 9), (10, [])):
        histogram = {v: lengths.count(v) for v in set(lengths)}
        used = defaultdict(int)
        plan = plan_sequences(histogram, capacity)
        for slots, n in plan:
            assert n > 0 and sum(slots) <= capacity
            for v in slots:
                used[v] += n
        assert used == histogram
        if len(lengths) > 1000:
            assert sum(n for _, n in plan) <= 1.01 * sum(lengths) / capacity + 1
