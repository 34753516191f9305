import random

import xxhash

from orderlens.llm.components import connected_components
from orderlens.llm.simhash import drop_near_duplicates, link_fingerprints, near_duplicates


def brute_fingerprint(text):
    w = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    if not w:
        return 0
    hashes = [xxhash.xxh64_intdigest(b" ".join(w[i:i + 4]), 42) for i in range(max(1, len(w) - 3))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_components(marks, radius):
    """marks: id -> fingerprint; every pair is compared."""
    root = {i: i for i in marks}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(marks)
    for i in ids:
        for j in ids:
            if i < j and (marks[i] ^ marks[j]).bit_count() <= radius:
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: find(i) for i in ids}


def test_equals_brute_force(odd_docs, odd_texts):
    marks = {i * 3 + 1: brute_fingerprint(t) for i, t in enumerate(odd_texts)}
    rows = near_duplicates(odd_docs).collect()
    assert {r.doc_id: r.fingerprint % 2**64 for r in rows} == marks
    assert {r.doc_id: r.component_id for r in rows} == brute_components(marks, 4)
    kept = drop_near_duplicates(odd_docs)
    assert {r.doc_id for r in kept.collect()} == set(brute_components(marks, 4).values())
    assert kept.columns == odd_docs.columns


def test_links_of_crowded_blocks(spark):
    """Many fingerprints around a few centres: hot blocks are cut into cells without losing links."""
    rng, marks = random.Random(3), {}
    for i in range(600):
        centre = rng.choice([0, 2**64 - 1, 0x0123456789ABCDEF])
        for _ in range(rng.randint(0, 7)):
            centre ^= 1 << rng.randrange(64)
        marks.setdefault(centre, i)
    nodes = spark.createDataFrame([(m - 2**64 if m >> 63 else m, i) for m, i in marks.items()], "fingerprint bigint, node bigint")
    want = brute_components({i: m for m, i in marks.items()}, 4)
    for cell in (20_000, 50):
        found = {r.node: r.component for r in connected_components(link_fingerprints(nodes, 4, cell)).collect()}
        assert {i: found.get(i, i) for i in want} == want


def test_components_of_a_chain_and_no_links(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(5, 5), (70, 71), (71, 70)], "a bigint, b bigint")
    assert {r.node: r.component for r in connected_components(chain).collect()} == {**{i: 0 for i in range(61)}, 70: 70, 71: 70}
    assert connected_components(chain.limit(0)).count() == 0


def test_empty_table_and_rows_without_id(spark, no_docs):
    assert near_duplicates(no_docs).count() == 0
    rows = spark.createDataFrame([(None, "a b c"), (None, "other"), (3, "a b c"), (3, "a b c")], "doc_id bigint, text string")
    assert sorted(r.component_id or -1 for r in near_duplicates(rows).collect()) == [-1, 3, 3, 3]


def test_copies_go_by_row_and_not_by_id(spark):
    rows = [(1, "a b c d e"), (1, "a b c d e"), (2, "a b c d e"), (2, "only here is this text"), (None, "a b c d e"), (None, "nor has this one any copy"), (7, None), (8, "")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").selectExpr("*", "'own' row_number").repartition(3)
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {(r.doc_id, r.text) for r in kept.collect()} == {(1, "a b c d e"), (2, "only here is this text"), (None, "nor has this one any copy"), (7, None)}
    assert kept.count() == 4
