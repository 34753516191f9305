"""Spelling variants against a comparison of all words.  All words are made up for the test."""

import random
import re
from collections import Counter

from orderlens.llm.spelling import count_words, one_edit_apart, spelling_variants


def near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def test_pairs_equal_all_comparisons(spark):
    rng = random.Random(4)
    words = {"".join(rng.choice("abé") for _ in range(rng.randint(1, 7))) for _ in range(600)}
    words |= {"a" * n for n in range(1, 80)} | {"x" * 50 + "yz", "x" * 50 + "y", "x" * 51 + "y", "q" * 3000, "q" * 40 + "r", "q" * 40 + "s" * 9}
    table = spark.createDataFrame([(w, len(w)) for w in words], "word string, n bigint").repartition(3)
    rows = one_edit_apart(table).collect()
    found = Counter(tuple(sorted((r.a.word, r.b.word))) for r in rows)
    assert set(found) == {(a, b) for a in words for b in words if a < b and near(a, b)}
    assert set(found.values()) == {1} and all(r.a.n == len(r.a.word) and r.b.n == len(r.b.word) for r in rows)
    assert one_edit_apart(table.limit(0)).count() == 0


def test_forms_and_roots(spark, odd_docs, no_docs):
    counts = {"bridges": 700, "bridgess": 100, "bridgesss": 20, "bridgex": 5, "bridgey": 4, "Éclair": 50, "éclair": 9, "meadow": 30, "headow": 6, "readow": 30, "meadows": 7}
    texts = [" ".join([w.upper() if i % 2 and w.isascii() else w] * n) for i, (w, n) in enumerate(counts.items())] + [None, "", "1234567", "bridges"]
    docs = spark.createDataFrame([(t, "own") for t in texts], "text string, word string").repartition(4)
    counts["bridges"] += 1
    words = {w: n for w, n in counts.items() if n >= 5}
    rows = {r.word: r for r in spelling_variants(docs).collect()}
    assert rows.keys() == words.keys()
    forms = {}
    for w, n in words.items():
        others = sorted((v for v in words if near(v, w)), key=lambda v: (-words[v], v))
        forms[w] = others[0] if others and words[others[0]] >= 5 * n else None
        assert (rows[w].form, rows[w].n, rows[w].n_near, rows[w].form_n) == (forms[w], n, len(others), words.get(forms[w]))
    for w in words:
        last = w
        while forms[last]:
            last = forms[last]
        assert rows[w].root == last
    assert rows["bridgesss"].root == "bridges" != rows["bridgesss"].form
    assert spelling_variants(no_docs).count() == 0


def test_words_are_whole_runs(spark, odd_docs, odd_texts):
    upper = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    want = Counter(w for t in odd_texts for w in re.findall("[A-Za-zÀ-ÿ]+", (t or "").translate(upper)) if len(w) >= 4)
    assert {r.word: r.n for r in count_words(odd_docs, 4, 1).collect()} == want
