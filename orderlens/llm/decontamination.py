"""Find benchmark questions and answers inside documents.

Both sides are normalised to words: ASCII letters in lower case, digits and every
non-ASCII character; all else separates words.  Each run of ``window`` consecutive words
of a benchmark item is a pattern of one Aho-Corasick automaton, whose alphabet is the
benchmark's vocabulary (one code point per word), so a document is scanned once, word by
word.  Hits are mapped back to places in the original text.
"""

from __future__ import annotations

import re
from itertools import repeat

import ahocorasick
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.batches import add_columns, raw_texts

#: The same words in a text of any case.
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
#: Lower-cases A-Z and turns every ASCII byte that is no letter or digit into a space.
NORMAL = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()
HIT = "array<struct<first:bigint,last:bigint,start:bigint,end:bigint>>"


def words(text: bytes) -> list[bytes]:
    return text.translate(NORMAL).split()


def build_automaton(items: list[tuple[str | None, bytes]], window: int) -> tuple[dict, ahocorasick.Automaton]:
    """The vocabulary (word to code point) and the automaton of all windows.

    An item of fewer than ``window`` words is one window; an item without words has none.
    Items without an id have windows, but are not listed as their owners.
    """
    letters: dict[bytes, str] = {}
    owners: dict[str, set[str]] = {}
    for item, text in items:
        coded = "".join(letters.setdefault(w, chr(len(letters) + 1)) for w in words(text))
        for i in range(max(1, len(coded) - window + 1) if coded else 0):
            owners.setdefault(coded[i:i + window], set()).add(item)
    automaton = ahocorasick.Automaton()
    for pattern, of in owners.items():
        automaton.add_word(pattern, (len(pattern), sorted(of - {None})))
    automaton.make_automaton()
    return letters, automaton


def scan(text: bytes, letters: dict, automaton: ahocorasick.Automaton) -> tuple[int, list, list]:
    """Word count, merged hits (first and last word, start and end in code points), item ids."""
    found = words(text)
    if not len(automaton):
        return len(found), [], []
    hits: list[list[int]] = []
    items: set[str] = set()
    # Matches come by their last word; one that starts earlier may swallow several before it.
    for last, (length, of) in automaton.iter("".join(map(letters.get, found, repeat("\0")))):
        first = last - length + 1
        items.update(of)
        while hits and hits[-1][1] >= first - 1:
            first = min(first, hits.pop()[0])
        hits.append([first, last])
    if not hits:
        return len(found), [], []
    places = [m.span() for m in WORD.finditer(text.decode("utf-8", "replace"))]
    return len(found), [(a, b, places[a][0], places[b][1]) for a, b in hits], sorted(items)


def _covered(hits: Column) -> Column:
    """Number of words in a set of possibly overlapping word ranges."""
    return F.aggregate(
        F.array_sort(hits),
        F.struct(F.lit(0).cast("bigint").alias("n"), F.lit(-1).cast("bigint").alias("last")),
        lambda acc, h: F.struct(
            (acc.n + F.greatest(F.lit(0), h.last - F.greatest(h["first"] - 1, acc.last))).alias("n"),
            F.greatest(acc.last, h.last).alias("last")),
        lambda acc: acc.n)


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame, window: int = 13,
                        words_per_hit: int = 20, text: str = "text",
                        words_per_block: int = 200_000) -> DataFrame:
    """Add to each document what it shares with the benchmark.

    New columns: ``n_words``, ``n_hit`` (words inside any benchmark window), ``hits``
    (word ranges and their places in the text), ``items`` (ids, as sorted strings) and
    ``contaminated`` (some hit, and at least one word in ``words_per_hit`` is hit).

    A null or wordless text has no words and is clean.  Items without words never occur;
    repeated items count once per id.  The words of an item without an id are hit like all
    others; only ``items`` cannot name it.  An automaton takes the items of one block, of
    about ``words_per_block`` words, so its memory is bounded; a benchmark of more words
    is scanned for in several blocks, one after another.
    """
    size = benchmark.agg(F.sum(F.size(F.split("text", r"\s+")))).first()[0] or 0
    blocks = int(size) // words_per_block + 1
    named = benchmark.where("text IS NOT NULL").select(
        F.col("item_id").cast("string"), F.col("text").cast("binary"))
    out = docs
    for k in range(blocks):
        rows = named.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).collect()
        shared = docs.sparkSession.sparkContext.broadcast([(r[0], bytes(r[1])) for r in rows])

        def prepare(shared=shared, first=k == 0):
            letters, automaton = build_automaton(shared.value, window)

            def work(batch):
                rows = [scan(t, letters, automaton) for t in raw_texts(batch, text)]
                hits, items = [r[1] for r in rows], [r[2] for r in rows]
                if not first:
                    hits = [[tuple(h.values()) for h in a] + b for a, b in zip(batch.column("hits").to_pylist(), hits)]
                    items = [sorted({*a, *b}) for a, b in zip(batch.column("items").to_pylist(), items)]
                keys = ("first", "last", "start", "end")
                return [r[0] for r in rows], [[dict(zip(keys, h)) for h in x] for x in hits], items

            return work

        out = add_columns(out, prepare, f"n_words bigint, hits {HIT}, items array<string>")
    out = out.withColumn("n_hit", _covered(F.col("hits")))
    return out.withColumn("contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") * words_per_hit >= F.col("n_words")))
