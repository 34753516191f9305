"""Near-duplicate documents by SimHash fingerprints, compared exactly in tiles.

A fingerprint has a bit set where more than half of the document's shingle hashes have it
set.  Distinct fingerprints are compared by exclusive-or and bit counts, tile against
tile; tiles whose population counts differ by more than the radius are skipped, as the
distance is at least that difference.  To spare comparisons that cannot succeed,
fingerprints first meet by blocks of bits: within ``radius`` differing bits, at least one
of ``radius + 1`` blocks is equal.  The result is the same as comparing all with all.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.batches import add_columns, raw_texts, stored
from orderlens.llm.components import connected_components

LOWER = bytes(range(256)).lower()
TILE = 512


def fingerprint(text: bytes, shingle: int) -> int:
    """SimHash of a text's word shingles; 0 if it has no words."""
    words = text.translate(LOWER).split()
    if not words:
        return 0
    ones, n = np.zeros(64, np.int64), max(1, len(words) - shingle + 1)
    for i in range(0, n, 50_000):
        part = words[i:i + 50_000 + shingle - 1]
        joined = map(b" ".join, zip(*(part[k:] for k in range(shingle)))) if len(words) >= shingle else [b" ".join(words)]
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, joined, repeat(42)), np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.uint64)[0])


def add_fingerprints(docs: DataFrame, shingle: int = 4, text: str = "text", drop: tuple = ()) -> DataFrame:
    """Add ``fingerprint`` (long, the 64 bits as a signed number)."""
    def prepare():
        return lambda batch: [np.array([fingerprint(t, shingle) for t in raw_texts(batch, text)], np.uint64).view(np.int64)]

    return add_columns(docs, prepare, "fingerprint bigint", drop)


def tile_links(a: np.ndarray, b: np.ndarray, near: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Few links that connect whatever the matrix ``near`` connects.

    Rows start as their own labels; columns and rows take the smallest label they touch
    until nothing changes.  A star of links per label replaces all pairs.
    """
    label, none = np.arange(len(a)), len(a)
    while True:
        of_b = np.where(near, label[:, None], none).min(0)
        new = np.minimum(label, np.where(near, of_b[None, :], none).min(1))
        if (new == label).all():
            break
        label = new
    i, j = np.flatnonzero(label != np.arange(len(a))), np.flatnonzero(of_b < none)
    return [(a[label[i]], a[i]), (a[of_b[j]], b[j])]


def compare_tiles(batches, radius: int):
    """Links among fingerprints that come sorted by (key, population count).

    Tiles of the current key stay as long as their population counts can be within the
    radius of what follows, so memory holds a band of a key, never a whole key.
    """
    kept: list[tuple] = []
    for batch in batches:
        keys = batch.column(0).to_numpy(zero_copy_only=False)
        marks = batch.column(1).to_numpy(zero_copy_only=False).view(np.uint64)
        nodes = batch.column(2).to_numpy(zero_copy_only=False)
        found = []
        for i in range(0, len(keys), TILE):
            k, f, n = keys[i:i + TILE], marks[i:i + TILE], nodes[i:i + TILE]
            bits = np.bitwise_count(f).astype(np.int64)
            low = bits[k == k[0]].min()
            kept = [x for x in kept if x[0] == k[0] and x[1] + radius >= low]
            for _, _, f2, n2 in [*kept, (0, 0, f, n)]:
                near = np.bitwise_count(f2[:, None] ^ f[None, :]) <= radius
                if near.any():
                    found += tile_links(n2, n, near)
            last = k == k[-1]
            if k[0] != k[-1]:
                kept = []
            kept.append((k[-1], bits[last].max(), f[last], n[last]))
        a = np.concatenate([x[0] for x in found]) if found else np.zeros(0, np.int64)
        b = np.concatenate([x[1] for x in found]) if found else np.zeros(0, np.int64)
        differ = a != b
        yield pa.RecordBatch.from_arrays([pa.array(a[differ], pa.int64()), pa.array(b[differ], pa.int64())], names=["a", "b"])


def link_fingerprints(marks: DataFrame, radius: int = 4, rows_per_cell: int = 20_000) -> DataFrame:
    """Links (``a``, ``b``) that connect all ``node`` whose ``fingerprint`` are within ``radius`` bits.

    Blocks of bits held by more than ``rows_per_cell`` fingerprints are cut into chunks,
    and every pair of chunks meets in a cell of its own, so no task gets a hot block whole.
    """
    blocks = radius + 1
    edges = [round(64 * i / blocks) for i in range(blocks + 1)]
    keys = F.array(*[F.shiftrightunsigned("fingerprint", a).bitwiseAND((1 << (b - a)) - 1) * blocks + i
                     for i, (a, b) in enumerate(zip(edges, edges[1:]))])
    rows = marks.select("fingerprint", "node", F.explode(keys).alias("key"))
    # One count per value of a block: 64 / (radius + 1) bits each, whatever the number of rows.
    chunks = rows.groupBy("key").count().where(F.col("count") > rows_per_cell).select(
        "key", F.ceil(F.col("count") / rows_per_cell).cast("int").alias("chunks"))
    chunk = F.pmod(F.xxhash64("node"), F.col("chunks")).cast("int")
    cells = F.when(F.col("chunks").isNull(), F.array(F.lit(0).cast("bigint"))).otherwise(F.transform(
        F.sequence(F.lit(0), F.col("chunks") - 1),
        lambda i: F.greatest(i, chunk).cast("bigint") * F.col("chunks") + F.least(i, chunk)))
    cut = rows.join(F.broadcast(chunks), "key", "left").select(
        "fingerprint", "node", "key", F.explode(cells).alias("cell"))
    cut = cut.select(F.xxhash64("key", "cell").alias("key"), "fingerprint", "node")
    dealt = cut.repartition("key").sortWithinPartitions("key", F.bit_count("fingerprint"))
    return dealt.mapInArrow(lambda batches: compare_tiles(batches, radius), "a bigint, b bigint")


def near_duplicates(docs: DataFrame, shingle: int = 4, radius: int = 4, id_column: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """One row per document: id, ``fingerprint`` and ``component_id``.

    Documents whose fingerprints differ in at most ``radius`` bits are linked;
    ``component_id`` is the smallest id reachable over links.  Case (A-Z) and white space
    do not count.  Null, empty and wordless texts have fingerprint 0.  A text of fewer
    than ``shingle`` words is one shingle.  Rows that repeat an id keep one row each; a
    row without an id gets the component of its fingerprint, or null if it has none.
    """
    marks = stored(add_fingerprints(docs.select(id_column, text), shingle, text, drop=(text,)))
    nodes = stored(marks.groupBy("fingerprint").agg(F.min(id_column).alias("node")))
    groups = connected_components(link_fingerprints(nodes.where("node IS NOT NULL"), radius))
    of = nodes.join(groups, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return marks.join(of, "fingerprint").select(id_column, "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 4, radius: int = 4) -> DataFrame:
    """Keep one row of each group of near-duplicates: that with the smallest ``doc_id``.

    Rows are told apart by numbers of their own, so repeated ids and rows without an id lose
    copies only: of exact repeats one stays, and a text that has no copy always does.  Null,
    empty and wordless texts are copies of one another.
    """
    row = "row_number"
    while row in {c.lower() for c in docs.columns}:
        row += "_"
    # Stored, because a second reading could number the rows otherwise.
    numbered = stored(docs.withColumn(row, F.monotonically_increasing_id()))
    found = near_duplicates(numbered, shingle, radius, id_column=row).select(row, "component_id")
    names = numbered.select(row, F.struct(F.col("doc_id").isNull(), "doc_id", row).alias("name"))
    first = found.join(names, row).groupBy("component_id").agg(F.min("name").getField(row).alias(row))
    return numbered.join(first, row, "left_semi").select(docs.columns)
