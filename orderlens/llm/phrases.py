"""Fingerprints of documents from locally consistent phrases.

A text is cut into short phrases by deterministic coin tossing: every symbol is compared
with its left neighbour, and the place and value of the lowest differing bit is its new,
shorter label.  After a few tosses labels are tiny, and local minima start a phrase.  Each
phrase gets a hash as its name, and the names are cut into longer phrases the same way.
Where a phrase starts depends on a few symbols around it, never on its offset: equal
passages get the same inner names wherever they stand.  A fingerprint keeps all names of a
few levels, or for long texts the smallest ones, whose number grows with the text; so shares
of common names tell shares of common text.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from orderlens.llm.batches import add_columns, small, texts

LEVELS = (2, 3, 4)
#: A level keeps at least so many names, if the text has them, and every name below ``ALWAYS``, a sixteenth of all.
LEAST = 512
ALWAYS = 2**28
#: Names that make a level fit for comparison.
ENOUGH = 12
TOSSES = 3
TOGETHER = 300_000
MIX = np.uint64(0x9E3779B97F4A7C15)
SHIFT = np.arange(256, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(31)) * MIX
    return x ^ x >> np.uint64(29)


def starts(names: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Places where phrases start, those of the texts included.  Equal neighbours must have been merged."""
    label = names
    for _ in range(TOSSES):
        one = label.dtype.type(1)
        differ = label[1:] ^ label[:-1]
        low = differ & (~differ + one)
        new = np.empty(len(label), np.uint8)
        new[1:] = np.bitwise_count(low - one) << 1 | ((label[1:] & low) != 0)
        new[first] = label[first] & one
        label = new
    least = np.zeros(len(names), bool)
    least[1:-1] = (label[1:-1] < label[:-2]) & (label[1:-1] < label[2:])
    least[first[1:] - 1] = False  # a text's last symbol has no right neighbour
    least[first] = True
    return np.flatnonzero(least)


def phrase_names(codes: np.ndarray, first: np.ndarray, levels: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Names of the phrases of each level, in text order, and where each text's names start.

    ``codes`` holds the symbols of several texts in a row, none of them empty; ``first`` says
    where each starts.  No phrase crosses texts.  A run of one symbol becomes one symbol first.
    """
    names, out = (codes + np.uint64(1)) * MIX, []
    for _ in range(levels):
        change = np.append(True, names[1:] != names[:-1])
        change[first] = True
        if not change.all():
            new = np.flatnonzero(change)
            run = np.diff(np.append(new, len(names)))
            names, first, long = names[new], np.searchsorted(new, first), np.flatnonzero(run > 1)
            names[long] = _mix(names[long] + run[long].astype(np.uint64))
        at = starts(names, first)
        # A phrase's name sums its symbols, each mixed with its place in the phrase.
        place = np.arange(len(names)) - np.repeat(at, np.diff(np.append(at, len(names))))
        names = _mix(np.add.reduceat(_mix(names + SHIFT[np.minimum(place, 255)]), at))
        first = np.searchsorted(at, first)
        out.append((names, first))
    return out


def smallest(names: np.ndarray) -> np.ndarray:
    """The distinct names that a fingerprint keeps, in order."""
    names = np.unique(names)
    return names[:max(LEAST, np.searchsorted(names, np.uint32(ALWAYS)))]


def fingerprints(parts: list[str]) -> list[str]:
    """For each text, the :func:`smallest` names of each of the ``LEVELS`` in hexadecimal, levels separated by dots.

    Equal texts have equal fingerprints; an empty text has no names.  Short texts are read
    together, ``TOGETHER`` code points at a time; that changes no fingerprint.
    """
    out, group, size = ["." * (len(LEVELS) - 1)] * len(parts), [], 0
    for i, t in enumerate(parts):
        if t:
            group.append(i)
            size += len(t)
        if group and (size >= TOGETHER or i == len(parts) - 1):
            codes = np.frombuffer("".join([parts[k] for k in group]).encode("utf-32-le", "replace"), np.uint32)
            ends = np.cumsum([len(parts[k]) for k in group])
            named = phrase_names(codes, np.append(0, ends[:-1]), max(LEVELS))
            levels = [((names >> np.uint64(32)).astype(np.uint32), np.append(first, len(names)).tolist()) for names, first in (named[k - 1] for k in LEVELS)]
            for n, k in enumerate(group):
                out[k] = ".".join([smallest(names[at[n]:at[n + 1]]).astype(">u4").tobytes().hex() for names, at in levels])
            group, size = [], 0
    return out


def fingerprint(text: str) -> str:
    """The fingerprint of one text, as in :func:`fingerprints`."""
    return fingerprints([text])[0]


def likeness(a: str, b: str) -> float:
    """Share of common phrases of two texts, 0 to 1; an estimate if a text has more names than its fingerprint.

    The longest phrases of which both texts have enough decide; two empty texts are alike.
    """
    if a == b:
        return 1.0
    for x, y in list(zip(a.split("."), b.split(".")))[::-1]:
        x, y = (np.frombuffer(bytes.fromhex(s), ">u4").astype(np.uint32) for s in (x, y))
        if min(len(x), len(y)) >= ENOUGH:
            break
    if not len(x) or not len(y):
        return 0.0
    # Up to this name, both fingerprints have all names of their texts.
    limit = min(max(int(s[-1]), ALWAYS - 1) if len(s) >= LEAST else 2**32 - 1 for s in (x, y))
    x, y = (s[:np.searchsorted(s, np.uint32(limit), "right")] for s in (x, y))
    return 2 * len(np.intersect1d(x, y, assume_unique=True)) / (len(x) + len(y))


def add_fingerprints(docs: DataFrame, text: str = "text", drop: tuple = ()) -> DataFrame:
    """Add ``fingerprint``; a null text counts as empty."""
    return add_columns(docs, lambda: lambda batch: (fingerprints(texts(batch, text)),), "fingerprint string", drop)


def in_order(docs: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Deal documents into ranges of ids, in order, each followed by the first document of the next range.

    Adds ``part`` and ``guest`` (true for the borrowed document; the last range borrows the
    very first), so every document meets its successor in one task.  Rows without an id
    come before all others.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = docs.agg(F.percentile_approx(id_column, [i / parts for i in range(parts)], 10_000)).first()[0] or []
    first = docs.agg(F.min(id_column)).first()[0]
    cuts = sorted({*cuts, first} - {None})
    if not cuts:
        return docs.withColumns({"part": F.lit(0), "guest": F.lit(False)})
    known = F.array(*map(F.lit, cuts))
    part = F.greatest(F.lit(0), F.size(F.filter(known, lambda c: c <= F.col(id_column))) - 1)
    own = F.struct(part.alias("part"), F.lit(False).alias("guest"))
    lent = F.struct(F.pmod(part - 1, F.lit(len(cuts))).alias("part"), F.lit(True).alias("guest"))
    places = F.when(F.array_contains(known, F.col(id_column)), F.array(own, lent)).otherwise(F.array(own))
    return docs.select("*", F.explode(places).alias("place")).select(*docs.columns, "place.*").repartition("part").sortWithinPartitions(
        "part", "guest", id_column)


def compare_with_edited(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint each text and an edited copy, to see how far fingerprints follow common text.

    The copy's last ``floor(n / 2)`` code points are replaced by as many from the start of the
    next document by id (or all it has); after the last document comes the first.  Returns id,
    ``n_chars``, ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``, and the likeness
    to the edited copy and to the next document.  Null texts are empty.
    """
    kind = docs.schema[id_column].dataType.simpleString()

    def run(batches):
        last = []
        for batch in small(batches):
            found = texts(batch, text)
            docs = last + list(zip(batch.column(0).to_pylist(), found, batch.column("part").to_pylist(), fingerprints(found), batch.column("guest").to_pylist()))
            pairs = [(a, b) for a, b in zip(docs, docs[1:]) if a[2] == b[2] and not a[4]]
            edited = [a[1][:len(a[1]) - len(a[1]) // 2] + b[1][:len(a[1]) // 2] for a, b in pairs]
            rows = [(a[0], len(a[1]), sha256(t.encode()).hexdigest(), a[3], other, likeness(a[3], other), likeness(a[3], b[3]))
                    for (a, b), t, other in zip(pairs, edited, fingerprints(edited))]
            last = docs[-1:]
            columns = list(zip(*rows)) or [()] * 7
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)

    types = [to_arrow_type(docs.schema[id_column].dataType), pa.int64(), *[pa.string()] * 3, *[pa.float64()] * 2]
    names = [id_column, "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    return in_order(docs.select(id_column, text), id_column).mapInArrow(
        run, f"`{id_column}` {kind}, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double")
