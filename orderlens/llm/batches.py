"""Shared helpers: run vectorised Python inside tasks, and keep intermediate tables."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from orderlens.session import checkpoint_path


def small(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """Cut batches, so that only the texts of a few rows become Python objects at a time.

    After the last one, the memory that Arrow keeps for more batches goes back to the system:
    a Python process waits for its next task beside others of the same executor.
    """
    for batch in batches:
        for i in range(0, batch.num_rows, rows):
            yield batch.slice(i, rows)
    batch = None
    pa.default_memory_pool().release_unused()


def add_columns(df: DataFrame, prepare: Callable[[], Callable], schema: str, drop: tuple = ()) -> DataFrame:
    """Append computed columns to every row of ``df``.

    ``prepare()`` runs once in each task and returns a function that maps an Arrow
    batch to one list (or array) per column of ``schema``.  Other columns pass through
    unchanged, except those in ``drop``; a column that has the name of a new one is
    replaced by it.
    """
    new = T.StructType.fromDDL(schema)
    gone = {x.lower() for x in (*drop, *new.names)}
    kept = [i for i, f in enumerate(df.schema.fields) if f.name.lower() not in gone]
    out = T.StructType([df.schema.fields[i] for i in kept] + new.fields)
    types = [to_arrow_type(f.dataType) for f in new.fields]
    names = out.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = prepare()
        for batch in small(batches):
            made = [pa.array(v, type=t) for v, t in zip(work(batch), types, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(i) for i in kept] + made, names=names)

    return df.mapInArrow(run, out)


def texts(batch: pa.RecordBatch, column: str = "text") -> list[str]:
    """The batch's texts; a null counts as an empty text."""
    return [x or "" for x in batch.column(column).to_pylist()]


def raw_texts(batch: pa.RecordBatch, column: str = "text") -> list[bytes]:
    """The batch's texts as UTF-8 bytes; a null counts as an empty text."""
    return [x or b"" for x in batch.column(column).cast(pa.binary()).to_pylist()]


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet into the shared checkpoint folder and read it back.

    This cuts the lineage: a lost executor costs a read of the table, not a new
    computation.  The files stay until the checkpoint folder is emptied.
    """
    spark = df.sparkSession
    path = checkpoint_path(spark, "llm", uuid.uuid4().hex)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def id_remainder(column: str, divisor: int) -> Column:
    """CRC-32 of an id's decimal text modulo ``divisor``; a null id counts as empty text."""
    return F.crc32(F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")) % divisor
