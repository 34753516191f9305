"""Toxicity, language, quality and probability of texts.  All texts are made up for the tests."""

import functools
import math
import random

import numpy as np
from pyspark.sql import functions as F

from orderlens.llm import context_tree, language, quality, toxicity
from orderlens.llm.word_model import score_words
from tests.llm.conftest import sentence


def labelled(spark, n=400):
    """Documents of which every fourth holds the invented insult "blarg" and every fifth is junk."""
    rng, docs, labels = random.Random(7), [], []
    for i in range(n):
        words = sentence(rng, rng.randint(8, 60)).split()
        if i % 4 == 0:
            words.insert(rng.randrange(len(words)), "blarg")
        if i % 5 == 0:
            words = ["###", "!!"] * 20
        docs.append((i, " ".join(words), None if i % 9 == 0 else "en", "s", None if i % 7 == 0 else 10))
        labels.append((i, int(i % 5 != 0), int(i % 4 == 0 and i % 5 != 0)))
    labels += [(3, None, None), (None, 1, 1), (10**6, 1, 0)]
    return (spark.createDataFrame(docs, "doc_id bigint, text string, lang string, source string, n_chars bigint"),
            spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int"))


def test_toxicity_on_held_out_rows_and_odd_texts(spark, odd_docs, no_docs):
    docs, labels = labelled(spark)
    model = toxicity.train(docs, labels.where("doc_id % 2 = 0 OR doc_id % 3 = 0"), "toxic")
    held = toxicity.score(docs, model).join(labels, "doc_id").where("doc_id % 2 = 1 OR doc_id % 3 = 1").collect()
    assert sum((r.score >= 0.3) == r.toxic for r in held if r.toxic is not None) >= 0.97 * (len(held) - 1)
    scores = toxicity.score(odd_docs, model).collect()
    assert len(scores) == odd_docs.count() and all(0 <= r.score <= 1 for r in scores)
    assert toxicity.score(no_docs, toxicity.train(no_docs, labels, "toxic")).count() == 0


def test_languages(spark, odd_docs, no_docs):
    rng = random.Random(2)
    parts = {"aa": "ka lo mi tu re".split(), "bb": "schra wolt einz pfu gen".split()}
    rows = [(i, " ".join("".join(rng.choices(parts[k], k=2)) for _ in range(40)), k) for i in range(80) for k in parts]
    docs = spark.createDataFrame([(n, *r[1:]) for n, r in enumerate(rows)], "doc_id bigint, text string, lang string")
    known = language.train_dictionaries(docs.where("doc_id < 100"))
    got = language.identify_languages(docs.where("doc_id >= 100"), known)
    assert got.where("lang_pred <> lang OR rejected").count() == 0
    odd = {r.text: r for r in language.identify_languages(odd_docs, known).collect()}
    assert {odd[t].lang_pred for t in (None, "", " ", "1 2 3 4.5,6 !?")} == {"und"}
    assert all(0 <= r.score <= 1 for r in odd.values())
    assert language.train_dictionaries(no_docs) == {}
    assert {r.lang_pred for r in language.identify_languages(odd_docs, {}).collect()} == {"und"}


def test_quality(spark, odd_docs, no_docs):
    docs, labels = labelled(spark)
    model = quality.train(docs, labels.where("doc_id % 2 = 0"))
    held = quality.score(docs, model).join(labels, "doc_id").where("doc_id % 2 = 1 AND quality IS NOT NULL").collect()
    assert np.mean([(r.score >= 0.5) == r.quality for r in held]) >= 0.95
    assert all(0 <= r.score <= 1 for r in quality.score(odd_docs, model).collect())
    assert quality.train(no_docs, labels) is None
    assert {r.score for r in quality.score(odd_docs, None).collect()} == {0.5}


def test_byte_model_is_a_probability_and_learns(spark, odd_docs, no_docs):
    docs, _ = labelled(spark)
    model = context_tree.train(docs)
    scored = context_tree.score_texts(docs.where("doc_id % 5 > 0"), model).agg(F.avg("bits_per_byte")).first()[0]
    assert scored < 2.5
    odd = {r.text: r for r in context_tree.score_texts(odd_docs, model).collect()}
    assert odd[None].score == odd[""].score < 0 and len(odd) > 10
    untrained = context_tree.score_texts(odd_docs, context_tree.train(no_docs)).where("text = 'one'").first()
    assert math.isclose(untrained.bits_per_byte, 8, rel_tol=1e-6)


def test_byte_model_knows_rare_strings_of_a_large_corpus(spark, monkeypatch):
    rng = random.Random(8)
    name = "".join(rng.choices("bcdfghjkqvwxz", k=60))
    texts = [sentence(rng, 2_000) for _ in range(150)] + [f"{sentence(rng, 5)} {name}" for _ in range(8)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(3)
    asked = spark.createDataFrame([(0, name), (1, name[::-1]), (1, name), (None, texts[0]), (3, None)], "doc_id bigint, text string")
    model = context_tree.train(docs)
    scores = sorted(r.bits_per_byte for r in context_tree.score_texts(asked, model).where(F.col("text") == name).collect())
    assert len(scores) == 2 and scores[0] == scores[1] < 2.5
    monkeypatch.setattr(context_tree, "FREQUENT", 1_000)
    joined = context_tree.train(docs)
    assert 0 < len(joined.codes) < len(model.codes)
    both = [sorted(r.score for r in context_tree.score_texts(asked, m).collect()) for m in (model, joined)]
    assert np.allclose(*both, rtol=1e-5) and len(both[0]) == 5


def test_byte_scores_equal_brute_force(spark):
    """Weigh every context of every binary decision by recursion, and add up a text's decisions."""
    known, asked, depth = ["the river and the stone", "", "then there", None, "the river"] * 3, ["the rivet", "then there", "", "xyzé the", None], 4

    def seen(text):
        data = bytes(depth) + (text or "").encode() + b"\xff"
        for i in range(depth, len(data)):
            for k in range(8):
                yield data[i - depth:i], (k, data[i] >> 8 - k), data[i] >> 7 - k & 1

    counts = {}
    for context, node, one in (x for text in known for x in seen(text)):
        for d in range(depth + 1):
            counts.setdefault((context[depth - d:], node), [0, 0])[one] += 1

    @functools.cache
    def weighted(context, node):
        zeros, ones = counts.get((context, node), (0, 0))
        own = math.lgamma(zeros + 0.5) + math.lgamma(ones + 0.5) - math.lgamma(zeros + ones + 1) - math.log(math.pi)
        if len(context) == depth or not zeros + ones:
            return own, own
        below = sum(weighted(bytes([b]) + context, node)[1] for b in range(256) if (bytes([b]) + context, node) in counts)
        return own, np.logaddexp(own, below) - math.log(2)

    def probability(context, node, one, d=0):
        here = context[depth - d:]
        count = counts.get((here, node), (0, 0))
        estimate = (count[one] + 0.5) / (sum(count) + 1)
        if d == depth or (context[depth - d - 1:], node) not in counts:
            return estimate
        own, whole = weighted(here, node)
        trust = math.exp(own - math.log(2) - whole)
        return trust * estimate + (1 - trust) * probability(context, node, one, d + 1)

    docs = [spark.createDataFrame(list(enumerate(x)), "doc_id bigint, text string") for x in (known, asked)]
    rows = context_tree.score_texts(docs[1], context_tree.train(docs[0], depth)).collect()
    assert len(rows) == len(asked)
    for r in rows:
        assert math.isclose(r.score, sum(math.log10(probability(*x)) for x in seen(r.text)), rel_tol=1e-5)


def test_bytes_after_a_context_have_probabilities():
    code, n = np.unique(context_tree.grams([b"the river and the stone", b"", b"then there"] * 3, 5)[0], return_counts=True)
    pair, to = np.unique(code >> 32 << 8 | code & 255, return_inverse=True)
    bit, key, total = context_tree.sums_below(code, n, 5)
    short = context_tree.Short(pair, np.bincount(to, n).astype(np.int64), [(key[bit == b], total[bit == b]) for b in reversed(range(8))])
    every = np.unique(np.add.outer(code >> 8 << 8, np.arange(256)))
    counts = np.zeros(len(every), np.int64)
    counts[np.searchsorted(every, code)] = n
    assert np.allclose(np.exp2(-context_tree.code_lengths(every, counts, 5, short)).reshape(-1, 256).sum(1), 1)


def test_word_scores_equal_brute_force(spark, odd_docs, odd_texts, no_docs):
    def words(t):
        return ["".join(c.lower() if "A" <= c <= "Z" else c for c in w.decode()) for w in (t or "").encode().split()] + [None]

    training = [t for i, t in enumerate(odd_texts) if i % 3]
    counts = {}
    for w in (w for t in training for w in words(t)):
        counts[w] = counts.get(w, 0) + 1
    total = sum(counts.values())
    for frequent in (50_000, 20):
        rows = score_words(odd_docs, odd_docs.where("(doc_id - 1) % 9 > 0"), frequent=frequent).collect()
        assert len(rows) == len(odd_texts)
        for r in rows:
            found = words(odd_texts[(r.doc_id - 1) // 3])
            want = sum(math.log10((counts.get(w, 0) + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in found)
            assert (r.n_tokens, r.n_known, r.train_tokens) == (len(found), sum(w in counts for w in found), total)
            assert math.isclose(r.base_score, want, rel_tol=1e-9)
    assert score_words(no_docs, no_docs).count() == 0
