"""Token ids of a corpus in wavelet-matrix shards.

A shard holds the token ids of consecutive documents as bit-planes, the highest bit first.
After each plane, the ids with a 0 there move to the front, in order; that makes every
later question a walk through the planes with two counts each.  The planes take as many
bits as the largest id has.  From them alone a shard answers which id stands at a place,
how often an id occurs before a place, and where its k-th occurrence is.
"""

from __future__ import annotations

import struct

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.batches import small, stored
from orderlens.llm.tokens import shared_encoder

HEADER = struct.Struct("<4sqq")  # name of the format, number of ids, number of planes
NAME = b"WMX1"


def _narrowest(depth: int) -> type:
    """The smallest type for ids of so many bits; half the width takes half the memory traffic."""
    return np.uint16 if depth <= 16 else np.uint32


def to_bytes(ids: np.ndarray) -> bytes:
    """Serialise token ids: header, the number of zeros in each plane, then the planes in 64-bit words."""
    depth, pad = int(ids.max(initial=0)).bit_length(), -len(ids) % 64
    ids = ids.astype(_narrowest(depth))
    zeros, planes = np.zeros(depth, np.int64), []
    for k in range(depth):
        bit = ids & ids.dtype.type(1 << depth - 1 - k) != 0
        planes.append(np.packbits(np.pad(bit, (0, pad)), bitorder="little").tobytes())
        low = ids.compress(~bit)
        zeros[k] = len(low)
        ids = np.concatenate([low, ids.compress(bit)])
    return HEADER.pack(NAME, len(ids), depth) + zeros.tobytes() + b"".join(planes)


class WaveletMatrix:
    """Questions to one shard.  Places and ids may be numbers or arrays."""

    def __init__(self, data: bytes):
        name, self.size, self.depth = HEADER.unpack_from(data)
        if name != NAME:
            raise ValueError("not a wavelet matrix")
        self.zeros = np.frombuffer(data, np.int64, self.depth, HEADER.size)
        self.planes = np.frombuffer(data, np.uint64, offset=HEADER.size + 8 * self.depth).reshape(self.depth, -(-self.size // 64))
        ones = np.cumsum(np.bitwise_count(self.planes), axis=1, dtype=np.int64)
        self.before = np.pad(ones, ((0, 0), (1, 0)))  # ones before each word

    def ones(self, plane: int, place):
        """Number of ones among the first ``place`` bits of a plane."""
        word, bit = np.asarray(place) >> 6, np.asarray(place) & 63
        last = np.append(self.planes[plane], np.uint64(0))[word]
        return self.before[plane][word] + np.bitwise_count(last & ((np.uint64(1) << bit.astype(np.uint64)) - np.uint64(1)))

    def access(self, place):
        """The ids at the given places."""
        at, value = np.asarray(place, np.int64), np.zeros(np.shape(place), np.int64)
        for k in range(self.depth):
            bit = (self.planes[k][at >> 6] >> (at & 63).astype(np.uint64) & np.uint64(1)).astype(np.int64)
            one = self.ones(k, at)
            at = np.where(bit == 1, self.zeros[k] + one, at - one)
            value = value << 1 | bit
        return value

    def _descend(self, token: int, place):
        """Where a token's ids start after the last plane, and how many of them stand before ``place``."""
        low, high = np.int64(0), np.asarray(place, np.int64)
        for k in range(self.depth):
            if token >> self.depth - 1 - k & 1:
                low, high = self.zeros[k] + self.ones(k, low), self.zeros[k] + self.ones(k, high)
            else:
                low, high = low - self.ones(k, low), high - self.ones(k, high)
        return low, high - low

    def count(self, token: int, place: int | None = None) -> int:
        """Occurrences of ``token`` before ``place``, or in the whole shard."""
        if token < 0 or token >> self.depth:
            return 0
        return int(self._descend(token, self.size if place is None else place)[1])

    def occurrences(self, token: int) -> np.ndarray:
        """All places of ``token``, ascending."""
        n = self.count(token)
        at = np.arange(n) + (self._descend(token, 0)[0] if n else 0)
        for k in reversed(range(self.depth)):
            bits = self._bits(k)
            at = np.flatnonzero(bits)[at - self.zeros[k]] if token >> self.depth - 1 - k & 1 else np.flatnonzero(~bits)[at]
        return at

    def _bits(self, plane: int) -> np.ndarray:
        return np.unpackbits(self.planes[plane].view(np.uint8), count=self.size, bitorder="little").astype(bool)

    def ids(self) -> np.ndarray:
        """All ids in order, undone plane by plane from the last."""
        kind = _narrowest(self.depth)
        ids = np.zeros(self.size, kind)
        for k in reversed(range(self.depth)):
            bits, above = self._bits(k), np.empty_like(ids)
            # Places instead of masks: several times faster where zeros and ones alternate.
            above[np.flatnonzero(~bits)] = ids[:self.zeros[k]]
            above[np.flatnonzero(bits)] = ids[self.zeros[k]:] | kind(1 << self.depth - 1 - k)
            ids = above
        return ids.astype(np.uint32)


def write_shards(docs: DataFrame, path: str, tokenizer: str, end_id: int = 0, id_column: str = "doc_id",
                 text: str = "text", shard_tokens: int = 4_000_000) -> None:
    """Encode all documents and write their ids as shards under ``path``, in ascending id order.

    Every document ends with ``end_id``; a null or empty text is that id alone.  Each row
    of the Parquet files is one shard: ``shard`` (ascending), the ``ids`` and ``lengths``
    of its documents, and ``matrix``.  A shard ends after the document that fills it.
    """
    kind = docs.schema[id_column].dataType.simpleString()

    def run(batches):
        encoder, end = shared_encoder(tokenizer), np.uint32(end_id).tobytes()
        shard, names, held, size = TaskContext.get().partitionId() << 32, [], [], 0

        def full():
            return pa.RecordBatch.from_arrays(
                [pa.array([shard]), pa.array([[x for x in names]], pa.list_(id_type)), pa.array([[len(x) // 4 for x in held]], pa.list_(pa.int64())),
                 pa.array([to_bytes(np.frombuffer(b"".join(held), np.uint32))], pa.binary())], names=["shard", "ids", "lengths", "matrix"])

        for batch in small(batches):
            id_type = batch.column(id_column).type
            for name, ids in zip(batch.column(id_column).to_pylist(), encoder.encode_all(batch.column(text))):
                names.append(name)
                held.append(ids + end)
                size += len(held[-1]) // 4
                if size >= shard_tokens:
                    yield full()
                    shard, names, held, size = shard + 1, [], [], 0
        if held:
            yield full()

    ordered = docs.select(id_column, text).repartitionByRange(id_column).sortWithinPartitions(id_column)
    ordered.mapInArrow(run, f"shard bigint, ids array<{kind}>, lengths array<bigint>, matrix binary").write.parquet(path)


def read_documents(shards: DataFrame) -> DataFrame:
    """One row per document of the shards: ``id``, ``start`` (ids of all documents before it),
    ``n_tokens`` and ``tokens`` (little-endian unsigned 32-bit integers)."""
    kind = shards.schema["ids"].dataType.elementType.simpleString()

    def run(batches):
        for batch in batches:
            for shard, names, lengths, matrix in zip(*(batch.column(c) for c in ("shard", "ids", "lengths", "matrix"))):
                n = np.array(lengths.as_py(), np.int64)
                ends = np.cumsum(n)
                data = WaveletMatrix(matrix.as_py()).ids().tobytes()
                parts = [data[4 * (b - a):4 * b] for a, b in zip(n, ends)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([shard.as_py()] * len(n), pa.int64()), names.values, pa.array(ends - n), pa.array(n), pa.array(parts, pa.binary())],
                    names=["shard", "id", "local", "n_tokens", "tokens"])

    rows = shards.select("shard", "ids", "lengths", "matrix").mapInArrow(
        run, f"shard bigint, id {kind}, local bigint, n_tokens bigint, tokens binary")
    # One row per shard, that is per several million tokens.
    sizes = shards.select("shard", F.aggregate("lengths", F.lit(0).cast("bigint"), lambda a, b: a + b).alias("n"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = stored(sizes.select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base")))
    return rows.join(starts, "shard").select("id", (F.col("base") + F.col("local")).alias("start"), "n_tokens", "tokens")
