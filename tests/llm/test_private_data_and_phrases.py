"""Private data and phrase fingerprints.  Addresses, numbers and keys are made up for the tests."""

import random
import re
from hashlib import sha256

from orderlens.llm import phrases, pii


def brute_spans(text):
    def digits(s):
        return re.sub("[^0-9]", "", s)

    def luhn(s):
        doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(s))]
        return sum(v - 9 * (v > 9) for v in doubled) % 10 == 0

    rules = [("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
             ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
             ("card", r"[0-9]([\x20-]?[0-9])+", lambda s: 13 <= len(digits(s)) <= 19 and luhn(digits(s))),
             ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 9 <= len(digits(s)) <= 15)]
    return [(kind, *m.span()) for kind, rule, good in rules for m in re.finditer(rule, text) if good(m[0])]


def test_strict_spans_equal_plain_patterns():
    rng = random.Random(1)
    for _ in range(30_000):
        letters = "1234@@..ab- +()é%" if rng.random() < 0.7 else "00441111"
        text = "".join(rng.choice(letters) for _ in range(rng.randint(1, 45)))
        assert pii.strict_spans(text) == brute_spans(text), text


def test_spans_and_masks(spark, odd_docs, no_docs):
    rng = random.Random(3)
    texts = [f"we walk by call +1 (555) 555-{i:04d} or a.b{i}@mail.example and password={rng.getrandbits(72):018x} today" for i in range(200)]
    texts += [f"see page 12345{i:03d}4567 of the table" for i in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").selectExpr(
        "*", "'en' AS lang", "'s' AS source", "0L AS n_chars")
    weights = pii.train(docs)
    for r in pii.find_private_data(docs, weights).collect():
        spans = [(s.kind, s.start, s.end) for s in r.spans]
        assert [s for s in spans if s[0] != "other"] == brute_spans(r.text)
        assert any(r.text[a:b].startswith("password=") for _, a, b in spans) == (r.doc_id < 200)
    for r in pii.mask_private_data(docs, weights).collect():
        assert not brute_spans(r.text) and r.n_chars == len(r.text)
    assert pii.train(no_docs) == [] and pii.mask_private_data(no_docs, []).count() == 0
    assert pii.mask_private_data(odd_docs, weights).where("text IS NULL").count() == 1


def test_long_runs_take_linear_time():
    assert pii.strict_spans("a" * 10**6 + "@" + "1" * 10**6 + "@" * 10**5) == []


def test_equal_passages_share_names_at_any_offset():
    rng = random.Random(4)
    passage = "".join(rng.choice("abcdefgh ") for _ in range(3000))
    a, b = (phrases.phrase_names(phrases.np.frombuffer((x + passage).encode("utf-32-le"), phrases.np.uint32), phrases.np.array([0]), 3)[2][0] for x in ("", "shifted by this"))
    assert len({*a} & {*b}) > 0.95 * len(a)


def test_texts_read_together_keep_their_fingerprints(odd_texts):
    rng = random.Random(5)
    texts = [t or "" for t in odd_texts] + ["".join(rng.choice("ab c") for _ in range(n)) for n in (1, 2, 3, 40, 400_000, 50)] + ["a", "aa", ""]
    assert phrases.fingerprints(texts) == [phrases.fingerprint(t) for t in texts]


def test_a_small_common_passage_shows_in_long_texts():
    rng = random.Random(6)
    for n in (20_000, 200_000):
        for _ in range(8):
            passage, *own = ("".join(rng.choices("abcdefghijklmnopqrstuvwxyz ", k=k)) for k in (n // 25, n, n))
            a, b = (phrases.fingerprint(t[:n // 2] + passage + t[n // 2:]) for t in own)
            assert 0.01 < phrases.likeness(a, b) < 0.1
            assert phrases.likeness(*map(phrases.fingerprint, own)) < 0.01


def test_comparison_with_the_edited_copy(spark, odd_docs, odd_texts, no_docs):
    texts = [t or "" for t in odd_texts]
    rows = {r.doc_id: r for r in phrases.compare_with_edited(odd_docs).collect()}
    assert len(rows) == len(texts)
    for i, t in enumerate(texts):
        after, r, half = texts[(i + 1) % len(texts)], rows[i * 3 + 1], len(t) // 2
        edited = t[:len(t) - half] + after[:half]
        assert (r.n_chars, r.edited_sha256) == (len(t), sha256(edited.encode()).hexdigest())
        assert (r.fingerprint, r.edited_fingerprint) == (phrases.fingerprint(t), phrases.fingerprint(edited))
        assert 0 <= r.near_next <= 1 and 0 <= r.near_edited <= 1
    assert phrases.compare_with_edited(no_docs).count() == 0
    one = phrases.compare_with_edited(odd_docs.where("doc_id = 19")).collect()
    assert len(one) == 1 and one[0].near_next == 1


def test_pipeline_stages(spark, small_dir):
    import corpus_pipeline

    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, small_dir)
        assert kept.columns == docs.columns
    packed = corpus_pipeline.run(spark, small_dir)
    assert 0.5 * docs.count() < packed.select("doc_id").distinct().count() < docs.count()
