import re

from orderlens.llm.decontamination import find_benchmark_text

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(text, items, window):
    found, hit, of = words(text), set(), set()
    for item, t in items:
        w = words(t)
        for i in range(max(1, len(w) - window + 1) if w else 0):
            part = w[i:i + window]
            for j in range(len(found) - len(part) + 1):
                if found[j:j + len(part)] == part:
                    hit.update(range(j, j + len(part)))
                    of.add(str(item))
    return len(found), len(hit), sorted(of)


def test_equals_brute_force_with_any_number_of_blocks(spark, odd_docs, odd_texts):
    items = [(1, " ".join(odd_texts[6].split()[10:40])), (2, "Two-WORDS"), (3, None), (4, ""), (5, "lines"), (6, "naïve, double"),
             (7, odd_texts[20]), (7, odd_texts[20]), (10, odd_texts[6])]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    want = {i * 3 + 1: brute_force(t, [x for x in items if x[1]], 13) for i, t in enumerate(odd_texts)}
    assert sum(w[1] > 0 for w in want.values()) > 5
    for block in (200_000, 40):
        rows = find_benchmark_text(odd_docs, benchmark, words_per_block=block).collect()
        assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in rows} == want
        assert all(r.contaminated == (r.n_hit > 0 and 20 * r.n_hit >= r.n_words) and r.score == "own" for r in rows)
    for r in rows:
        covered = " ".join(r.text[h.start:h.end] for h in r.hits) if r.hits else ""
        assert not r.hits or set(words(covered)) <= set(words(r.text))


def test_places_are_in_the_original_text(spark):
    docs = spark.createDataFrame([("Été: It's THE   answer, yes!",)], "text string")
    benchmark = spark.createDataFrame([(1, "the answer")], "item_id int, text string")
    hit = find_benchmark_text(docs, benchmark).first()
    assert [hit.text[h.start:h.end] for h in hit.hits] == ["THE   answer"]


def test_empty_tables(spark, no_docs, odd_docs):
    nothing = spark.createDataFrame([], "item_id bigint, text string")
    assert find_benchmark_text(no_docs, nothing).count() == 0
    assert not find_benchmark_text(odd_docs, nothing).where("contaminated OR n_hit > 0").count()


def test_items_without_an_id_are_hit(spark):
    docs = spark.createDataFrame([(1, "what is the answer"), (2, "something else")], "doc_id int, text string")
    benchmark = spark.createDataFrame([(None, "the answer"), (5, "what is the answer")], "item_id int, text string")
    for items, want in ((benchmark, ["5"]), (benchmark.where("item_id IS NULL"), [])):
        found = {r.doc_id: r for r in find_benchmark_text(docs, items).collect()}
        assert found[1].contaminated and found[1]["items"] == want and not found[2].contaminated
