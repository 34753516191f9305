"""Score texts with a context-tree-weighting model of their bytes.

A byte is predicted from the bytes before it.  The tree holds every context seen in
training, and mixes the estimates of all depths; how far each depth is trusted follows from
how well it would have coded the training texts.  Texts end with a byte that UTF-8 never
uses, so scores are probabilities of whole texts.

Each byte is eight binary decisions.  Every context, from none to the longest, has a
Krichevsky-Trofimov estimate of each decision.  The tree grows with the corpus, so its counts
stay in a table on the cluster, grouped by the last three bytes.  Contexts of up to two bytes
are few whatever the size of the corpus; every task has them, with the sums of what longer
contexts made of the training texts.  Tasks also get the code lengths of frequent strings of
bytes; the others are joined.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.batches import add_columns, raw_texts, stored

END = b"\xff"
SLICE = 8_000_000
#: Strings of bytes that make up at least one in so many of the training texts are frequent.
FREQUENT = 2**22


class Short(NamedTuple):
    """Counts ``n`` of the codes of two-byte contexts, and ``below``.

    That has for each binary decision its keys after two bytes, and the log probability that
    longer contexts give to what followed in the training texts.
    """

    code: np.ndarray
    n: np.ndarray
    below: list[tuple[np.ndarray, np.ndarray]]


class Contexts(NamedTuple):
    """``counts`` has ``code`` and ``n`` of all training texts; ``codes`` are the frequent ones, with their ``bits``."""

    depth: int
    counts: DataFrame
    short: Short
    codes: np.ndarray
    bits: np.ndarray


def grams(parts: list[bytes], depth: int) -> tuple[np.ndarray, np.ndarray]:
    """For each text: its bytes and the end, each with the ``depth`` bytes before it (zeros at the start).

    Returns these as numbers and where each text's codes start.  The highest byte of a number
    is the nearest before, then the one before that; the lowest is the byte itself.
    """
    data = np.frombuffer(b"".join(bytes(depth) + p + END for p in parts), np.uint8)
    codes = data[depth:].astype(np.int64)
    for k in range(1, depth + 1):
        codes |= data[depth - k:len(data) - k].astype(np.int64) << 8 * (depth - k + 1)
    sizes = np.array([len(p) + 1 for p in parts])
    first = np.cumsum(sizes + depth) - sizes - depth
    keep = np.ones(len(codes), bool)
    for k in range(depth):
        keep[first[1:] - 1 - k] = False
    return codes[keep], np.cumsum(sizes) - sizes


def slices(parts: list[bytes]):
    """Groups of texts of a few megabytes each; a longer text is a group of its own."""
    group, size = [], 0
    for p in parts:
        if group and size + len(p) > SLICE:
            yield group
            group, size = [], 0
        group.append(p)
        size += len(p)
    if group:
        yield group


def count_grams(docs: DataFrame, depth: int, text: str = "text") -> DataFrame:
    """How often each code of :func:`grams` occurs in all texts: ``code`` and ``n``."""
    def run(batches):
        for batch in batches:
            for group in slices(raw_texts(batch, text)):
                code, n = np.unique(grams(group, depth)[0], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(code), pa.array(n)], names=["code", "n"])

    return docs.select(text).mapInArrow(run, "code bigint, n bigint").groupBy("code").agg(F.sum("n").alias("n"))


def log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series after a shift by four; exact to about 1e-8 for x >= 0.5."""
    y = x + 4
    series = (y - 0.5) * np.log(y) - y + 0.9189385332046727 + 1 / (12 * y) - 1 / (360 * y**3)
    return series - np.log(x * (x + 1) * (x + 2) * (x + 3))


HALVES, WHOLES = log_gamma(np.arange(1024) + 0.5), log_gamma(np.arange(1024) + 1.0)


def log_block(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log probability that the Krichevsky-Trofimov estimator gives to so many zeros and ones."""
    both = zeros + ones
    found = HALVES[np.minimum(zeros, 1023)] + HALVES[np.minimum(ones, 1023)] - WHOLES[np.minimum(both, 1023)]
    many = np.flatnonzero(both > 1023)
    found[many] = log_gamma(zeros[many] + 0.5) + log_gamma(ones[many] + 0.5) - log_gamma(both[many] + 1.0)
    return found - np.log(np.pi)


class Level(NamedTuple):
    """One binary decision in all contexts of one length, in groups of equal context and earlier decisions.

    ``up`` is each group's place among those of the contexts one byte shorter.
    """

    key: np.ndarray
    own: np.ndarray
    up: np.ndarray | None
    total: np.ndarray
    one: np.ndarray
    block: np.ndarray


def decisions(code: np.ndarray, n: np.ndarray, depth: int, least: int):
    """For each bit of the last byte, highest first: the bit, and a :class:`Level` for each length from ``least`` to ``depth``.

    ``code`` is sorted and without repeats.
    """
    pairs, above = [(code, n)], []
    for _ in range(least, depth):
        longer, count = pairs[-1]
        shorter, to = np.unique(longer >> 16 << 8 | longer & 255, return_inverse=True)
        pairs.append((shorter, np.bincount(to, count, len(shorter)).astype(np.int64)))
        above.append(to)
    for bit in reversed(range(8)):
        levels: list[Level] = []
        for i in reversed(range(len(pairs))):
            pair, count = pairs[i]
            key = pair >> bit + 1
            first = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
            own = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(key))))
            total, ones = np.add.reduceat(count, first), np.add.reduceat(count * (pair >> bit & 1), first)
            up = levels[-1].own[above[i][first]] if levels else None
            levels.append(Level(key[first], own, up, total, (ones + 0.5) / (total + 1), log_block(total - ones, ones)))
        yield bit, levels


def weigh(levels: list[Level], below: np.ndarray | None = None) -> tuple[np.ndarray, list[np.ndarray]]:
    """Mix each context's own estimate half and half with that of all contexts one byte longer.

    ``below`` is the log probability from contexts longer than the last level.  Returns the log
    probability of the first level, and for each level how far its own estimate is trusted.
    """
    trust, whole = [], below
    for i in reversed(range(len(levels))):
        block = levels[i].block
        whole = block if whole is None else np.logaddexp(block, whole) - np.log(2)
        trust.append(np.exp(block - np.log(2) - whole) if i < len(levels) - 1 or below is not None else np.ones(len(block)))
        if i:
            whole = np.bincount(levels[i].up, whole, len(levels[i - 1].total))
    return whole, trust[::-1]


def descend(levels: list[Level], trust: list[np.ndarray], state: tuple[np.ndarray, ...]) -> tuple[np.ndarray, ...]:
    """Follow the levels from short to long contexts.

    ``state`` of a context is the probability of a one that shorter contexts account for, the
    share left to longer ones, and the estimate of the longest context seen in training.
    """
    for level, own in zip(levels, trust):
        done, left, last = state if level.up is None else (x[level.up] for x in state)
        seen = level.total > 0
        own = np.where(seen, own, 0)
        state = done + left * own * level.one, left * (1 - own), np.where(seen, level.one, last)
    return state


def short_states(short: Short, asked: np.ndarray):
    """For each decision: its keys after two bytes, those of the codes ``asked`` included, and their states for :func:`descend`."""
    code = np.union1d(short.code, asked)
    n = np.zeros(len(code), np.int64)
    n[np.searchsorted(code, short.code)] = short.n
    for (_, levels), (key, total) in zip(decisions(code, n, 2, 0), short.below):
        below = np.zeros(len(levels[-1].key))
        below[np.searchsorted(levels[-1].key, key)] = total
        none = np.zeros(len(levels[0].key))
        yield levels[-1].key, descend(levels, weigh(levels, below)[1], (none, none + 1, none + 0.5))


def code_lengths(code: np.ndarray, n: np.ndarray, depth: int, short: Short) -> np.ndarray:
    """Bits that the last byte of each code takes.

    ``code`` is sorted and has all training codes, with their counts, of every three bytes
    that it touches; codes to be scored that training has not seen have count 0.
    """
    bits, after_two = np.zeros(len(code)), np.unique(code >> 8 * (depth - 1) << 8 | code & 255)
    for (bit, (two, *longer)), (key, state) in zip(decisions(code, n, depth, 2), short_states(short, after_two)):
        at = np.searchsorted(key, two.key)
        done, left, last = descend(longer, weigh(longer)[1], tuple(x[at] for x in state))
        one = np.clip(done + left * last, 1e-9, 1 - 1e-9)[longer[-1].own]
        bits -= np.log2(np.where(code >> bit & 1, one, 1 - one))
    return bits


def by_context(rows: DataFrame, depth: int, work, schema: str) -> DataFrame:
    """Run ``work`` on sorted codes, their counts and whether a row with count 0 asks for them.

    Codes that share the last three bytes come together; rows that repeat a code are added up.
    """
    shift = 8 * (depth - 2)

    def ready(code, n):
        first = np.flatnonzero(np.append(True, code[1:] != code[:-1]))
        return pa.RecordBatch.from_arrays([pa.array(x) for x in work(code[first], np.add.reduceat(n, first), np.minimum.reduceat(n, first) == 0)],
                                          names=[c.split()[0] for c in schema.split(", ")])

    def run(batches):
        code, n, size = [], [], 0
        for batch in batches:
            if not batch.num_rows:
                continue
            code.append(batch.column(0).to_numpy())
            n.append(batch.column(1).to_numpy())
            size += batch.num_rows
            if size >= 500_000 and code[-1][-1] >> shift != code[0][0] >> shift:
                code, n = np.concatenate(code), np.concatenate(n)
                cut = np.searchsorted(code, code[-1] >> shift << shift)  # the last three bytes may go on in the next batch
                yield ready(code[:cut], n[:cut])
                code, n, size = [code[cut:]], [n[cut:]], len(code) - cut
        if size:
            yield ready(np.concatenate(code), np.concatenate(n))

    return rows.select("code", "n").repartition(F.shiftright("code", shift)).sortWithinPartitions("code").mapInArrow(run, schema)


def code_bits(rows: DataFrame, depth: int, short: Short) -> DataFrame:
    """``bits`` of each code of ``rows``, its whole count, and whether a row with count 0 asks for it."""
    shared = rows.sparkSession.sparkContext.broadcast(short)
    return by_context(rows, depth, lambda code, n, asked: (code, n, asked, code_lengths(code, n, depth, shared.value)),
                      "code bigint, n bigint, asked boolean, bits double")


def sums_below(code: np.ndarray, n: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bit, key after two bytes, and log probability of the training texts from contexts of three and more bytes."""
    found = [(np.full(len(two.key), bit), two.key, np.bincount(longer[0].up, weigh(longer)[0], len(two.key)))
             for bit, (two, *longer) in decisions(code, n, depth, 2)]
    return tuple(np.concatenate(x) for x in zip(*found))


def train(docs: DataFrame, depth: int = 5, text: str = "text") -> Contexts:
    """Count all contexts of up to ``depth`` bytes (3 to 6) on the cluster, and weigh them.

    The driver gets sums for contexts of two bytes, at most 65,536 however large the corpus.
    """
    counts = stored(count_grams(docs, depth, text))
    after_two = F.shiftleft(F.shiftright("code", 8 * (depth - 1)), 8) + F.col("code") % 256
    pairs = counts.groupBy(after_two.alias("code")).agg(F.sum("n").alias("n")).toPandas().sort_values("code")
    sums = by_context(counts, depth, lambda code, n, asked: sums_below(code, n, depth), "bit bigint, key bigint, total double")
    sums = sums.groupBy("bit", "key").agg(F.sum("total").alias("total")).toPandas().sort_values("key")
    below = [tuple(sums.loc[sums["bit"] == bit, c].to_numpy() for c in ("key", "total")) for bit in reversed(range(8))]
    short = Short(pairs["code"].to_numpy(np.int64), pairs["n"].to_numpy(np.int64), below)
    least = max(1, int(short.n.sum()) / FREQUENT)
    top = code_bits(counts, depth, short).where(F.col("n") >= least).select("code", F.col("bits").cast("float")).toPandas().sort_values("code")
    return Contexts(depth, counts, short, top["code"].to_numpy(np.int64), top["bits"].to_numpy(np.float32))


class Lookup:
    """Finds the bits of frequent codes: most at once in a table by hash, the rest by bisection."""

    def __init__(self, codes: np.ndarray, bits: np.ndarray):
        self.codes, self.bits = np.append(codes, -1), np.append(bits, np.float32(0))
        self.at = np.full(2**22, len(codes), np.int32)
        self.at[self.slot(codes)] = np.arange(len(codes))

    @staticmethod
    def slot(codes: np.ndarray) -> np.ndarray:
        return (codes.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(42)).view(np.int64)

    def find(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bits of each code, 0 for those that are not frequent, and the places of these."""
        at = self.at[self.slot(codes)]
        other = np.flatnonzero(self.codes[at] != codes)
        at[other] = np.searchsorted(self.codes[:-1], codes[other])
        rare = other[self.codes[at[other]] != codes[other]]
        at[rare] = len(self.codes) - 1
        return self.bits[at], rare


def score_texts(docs: DataFrame, model: Contexts, text: str = "text", drop: tuple = ()) -> DataFrame:
    """Add ``score``, the log10 probability of each text, and ``bits_per_byte``, its end counted as a byte.

    A null text counts as empty; an empty text has the probability of ending at once.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model.codes, model.bits))
    depth = model.depth  # tasks cannot take the model, which holds a table

    def prepare():
        lookup, row = Lookup(*shared.value), TaskContext.get().partitionId() << 40

        def work(batch):
            nonlocal row
            known, size, rare = [], [], []
            for group in slices(raw_texts(batch, text)):
                found, first = grams(group, depth)
                each, other = lookup.find(found)
                known.append(np.add.reduceat(each, first, dtype=np.float64))
                size.append(np.diff(np.append(first, len(found))))
                rare += np.split(found[other], np.searchsorted(other, first[1:]))
            row += batch.num_rows
            return np.arange(row - batch.num_rows, row), np.concatenate([np.zeros(0), *known]), np.concatenate([np.zeros(0, np.int64), *size]), rare

        return work

    rows = stored(add_columns(docs, prepare, "_row bigint, _known double, _size bigint, _rare array<bigint>", (*drop, "score", "bits_per_byte")))
    rare = rows.select("_row", F.explode("_rare").alias("code"))
    asked = rare.select("code", F.lit(0).cast("bigint").alias("n")).distinct()
    found = code_bits(model.counts.union(asked), model.depth, model.short).where("asked").select("code", "bits")
    more = rare.join(found, "code").groupBy("_row").agg(F.sum("bits").alias("_more"))
    whole = F.col("_known") + F.coalesce("_more", F.lit(0.0))
    out = rows.join(more, "_row", "left").withColumns({"score": -whole * float(np.log10(2)), "bits_per_byte": whole / F.col("_size")})
    return out.drop("_row", "_known", "_size", "_rare", "_more")
