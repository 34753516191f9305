"""Group spelling variants: frequent words one letter apart, and the common form of each.

The words form a trie whose edges are a distributed table.  Two words one edit apart share a
beginning, part at one node, and agree after the edit.  So the search starts at every node
with several edges: each pair of edges, with one letter replaced or left out, is a state of
two places in the trie.  Level by level, all states follow the edge table by one letter that
both places have.  States whose places both lead to a single word end there.  Words with the
same beginning share their states, so there are few of them, and no pair is found twice.
"""

from __future__ import annotations

import re
from collections import Counter
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.batches import raw_texts, small, stored

LETTERS = "a-zÀ-ÿ"  # after A-Z have become lower case
HELD_WORDS = 500_000  # distinct words that a task counts before it passes them on


def count_words(docs: DataFrame, min_length: int = 6, min_count: int = 5, text: str = "text") -> DataFrame:
    """Words of at least ``min_length`` letters that occur at least ``min_count`` times: ``word``, ``n``."""
    runs = re.compile(f"[{LETTERS}]{{{min_length},}}")

    def run(batches):
        def rows():
            return pa.RecordBatch.from_pydict({"word": pa.array(seen, pa.string()), "n": pa.array(seen.values(), pa.int64())})

        seen = Counter()
        for batch in small(batches):
            for raw in raw_texts(batch, text):
                seen.update(runs.findall(raw.lower().decode()))  # of bytes, lower() changes A-Z only
            if len(seen) > HELD_WORDS:
                yield rows()
                seen = Counter()
        yield rows()

    counts = docs.select(text).mapInArrow(run, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    return counts.where(F.col("n") >= min_count)


def trie_edges(words: DataFrame, block: int = 32) -> DataFrame:
    """Edges of the trie down to where a word is alone: ``parent`` (the letters so far), ``letter``, ``to``.

    ``to`` is a place: a ``node`` with several words below it, or the only ``word`` there with its
    ``n`` and the ``rest`` of its letters.  The end of a word is an edge with an empty letter.
    Letters are added in blocks, and only words that still share their beginning get another
    one, so a long word costs as much as it has in common with others.
    """
    found, start, left = [], 0, words
    while True:
        at = F.explode(F.sequence(F.lit(start), F.least(F.length("word"), F.lit(start + block - 1)))).alias("at")
        placed = left.select("word", "n", at)
        edges = placed.groupBy(F.expr("left(word, at)").alias("parent"), F.expr("substring(word, at + 1, 1)").alias("letter")).agg(
            F.count(F.lit(1)).alias("below"), F.min(F.struct("word", "n")).alias("one"))
        alone = F.col("below") == 1
        to = F.struct(F.when(~alone, F.concat("parent", "letter")).alias("node"), F.when(alone, F.col("one.word")).alias("word"),
                      F.when(alone, F.col("one.n")).alias("n"), F.when(alone, F.expr("substring(one.word, length(parent) + 2)")).alias("rest"))
        nodes = edges.groupBy("parent").agg(F.sum("below").alias("below"), F.collect_list(F.struct("letter", to.alias("to"))).alias("edges"))
        found.append(stored(nodes.where(F.col("below") > 1).select("parent", F.inline("edges"))))
        start += block
        shared = found[-1].where(F.length("to.node") == start).select(F.col("to.node").alias("node"))
        left = stored(left.where(F.length("word") >= start).join(shared, F.expr(f"left(word, {start})") == shared.node, "left_semi"))
        if left.isEmpty():
            return reduce(DataFrame.unionAll, found)


def _follow(states: DataFrame, edges: DataFrame, side: str) -> DataFrame:
    """Move one place of each state along the state's ``letter``; states without such an edge end."""
    place = F.col(side)
    step = edges.select(F.col("parent").alias("_parent"), F.col("letter").alias("_letter"), F.col("to").alias("_to"))
    others = [c for c in states.columns if c != side]
    inner = states.where(place["node"].isNotNull()).join(step, (place["node"] == F.col("_parent")) & (F.col("letter") == F.col("_letter")))
    alone = states.where(place["node"].isNull() & (F.substring(place["rest"], 1, 1) == F.col("letter")))
    return inner.select(*others, F.col("_to").alias(side)).unionByName(
        alone.select(*others, place.withField("rest", F.expr(f"substring({side}.rest, 2)")).alias(side)))


def one_edit_apart(words: DataFrame) -> DataFrame:
    """All pairs of words that differ by one letter replaced, added or left out, each pair once.

    ``words`` has distinct ``word`` and their ``n``; the pairs are ``a`` and ``b`` with both fields.
    """
    edges = trie_edges(words)
    fans = edges.groupBy("parent").agg(F.collect_list(F.struct("letter", "to")).alias("edges")).where(F.size("edges") > 1)
    forks = fans.select(F.explode("edges").alias("e"), "edges").select("e", F.explode("edges").alias("f")).where(
        (F.col("e.letter") != "") & (F.col("e.letter") != F.col("f.letter")))
    forks = stored(forks.select(F.col("e.letter").alias("other"), F.col("f.letter").alias("letter"), F.col("e.to").alias("a"), F.col("f.to").alias("b")))
    replaced = forks.where((F.col("letter") != "") & (F.col("other") < F.col("letter"))).select("a", "b")
    states = stored(replaced.unionByName(_follow(forks.drop("other"), edges, "a").select("a", "b")))
    pairs = []
    a, b = F.col("a"), F.col("b")
    while not states.isEmpty():
        met = a["node"].isNull() & b["node"].isNull()
        pairs.append(states.where(met & (a["rest"] == b["rest"])).select(*(F.struct(x["word"].alias("word"), x["n"].alias("n")).alias(name) for x, name in ((a, "a"), (b, "b")))))
        # From here on ``a`` is a node.  Where ``b`` is one word, that names the letter; otherwise every edge of ``a`` does.
        turn = a["node"].isNull()
        open_ = states.where(~met).select(F.when(turn, b).otherwise(a).alias("a"), F.when(turn, a).otherwise(b).alias("b"))
        one = open_.where(b["node"].isNull()).withColumn("letter", F.substring("b.rest", 1, 1))
        one = _follow(one, edges, "a").withColumn("b", b.withField("rest", F.expr("substring(b.rest, 2)")))
        both = open_.where(b["node"].isNotNull()).join(edges, a["node"] == F.col("parent")).select(F.col("to").alias("a"), "b", "letter")
        states = stored(one.select("a", "b").unionByName(_follow(both, edges, "b").select("a", "b")))
    return reduce(DataFrame.unionAll, pairs) if pairs else words.limit(0).select(F.struct("word", "n").alias("a"), F.struct("word", "n").alias("b"))


def _last_forms(forms: DataFrame) -> DataFrame:
    """Follow each word's form to the last one; every pass doubles the steps taken."""
    links = stored(forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved")))
    while not links.where("moved").isEmpty():
        further = links.select(F.col("word").alias("_word"), F.col("root").alias("_root"))
        links = stored(links.join(further, F.col("root") == F.col("_word"), "left").select(
            "word", F.coalesce("_root", "root").alias("root"), F.col("_root").isNotNull().alias("moved")))
    return links.select("word", "root")


def spelling_variants(docs: DataFrame, min_length: int = 6, min_count: int = 5, times: int = 5, text: str = "text") -> DataFrame:
    """Give every frequent word its common form and the root that its forms lead to.

    A word's form is its most frequent neighbour by one edit (the first in code-point order
    among equals), if that occurs at least ``times`` as often; else null.  ``root`` is the word
    itself where it has no form.  Returns ``word``, ``form``, ``root``, ``n``, ``n_near`` (neighbours)
    and ``form_n``.  Null and empty texts have no words; repeated rows count each time.
    """
    words = stored(count_words(docs, min_length, min_count, text))
    pairs = one_edit_apart(words)
    near = pairs.select(F.col("a").alias("w"), F.col("b").alias("v")).unionAll(pairs.select("b", "a"))
    best = near.groupBy("w.word", "w.n").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("v.n")).alias("less"), F.col("v.word").alias("form"))).alias("best"))
    common = -F.col("best.less") >= times * F.col("n")
    found = stored(best.select("word", "n_near", F.when(common, F.col("best.form")).alias("form"), F.when(common, -F.col("best.less")).alias("form_n")))
    roots = _last_forms(found.where(F.col("form").isNotNull()))
    return words.join(found, "word", "left").join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0).cast("bigint")).alias("n_near"), "form_n")
