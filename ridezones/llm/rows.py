"""Helpers shared by the corpus operators: scratch tables, row keys, text batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridezones.session import scratch_path

# A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def store(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new table in the shared checkpoint folder and read it back.

    Cuts the lineage: a lost executor costs a re-read, not a recomputation.
    """
    return store_at(df, scratch_path(df.sparkSession, name))


def store_at(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def fold(id_col: str, n: int) -> Column:
    """``crc32`` of the id's text, modulo ``n``: the fold a document belongs to."""
    return F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit("")).cast("binary")) % n


def hash_share(n: int, of: int) -> int:
    """A limit under which about ``n`` of ``of`` 64-bit hashes lie, rather more than fewer."""
    share = min(1.0, (n + 6 * n ** 0.5 + 20) / max(1, of))
    return min((1 << 63) - 1, int(share * (1 << 64)) - (1 << 63))


def row_key(id_col: str, text_col: str) -> list[Column]:
    """Two hashes that identify a row by its id and text.

    Rows equal in both share the key, and therefore every result computed for it.
    """
    return [F.xxhash64(F.col(id_col)).alias("k1"), F.xxhash64(F.col(text_col)).alias("k2")]


def per_text(docs: DataFrame, carry: list[str], text_col: str, fields: list[T.StructField],
             make: Callable[[], Callable[[pa.Array], list]]) -> DataFrame:
    """One output row per row of ``docs``: the columns ``carry`` and the new ``fields``.

    ``make()`` runs once per task and returns a function from a batch of texts
    to one list or array per field.
    """
    schema = T.StructType([docs.schema[c] for c in carry] + fields)
    names = schema.fieldNames()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_type
        types = [to_arrow_type(f.dataType) for f in fields]
        compute = make()
        for batch in batches:
            for part in slices(batch):
                made = compute(part.column(len(carry)))
                yield pa.RecordBatch.from_arrays(
                    [part.column(i) for i in range(len(carry))]
                    + [pa.array(x, type=t) for x, t in zip(made, types, strict=True)], names)

    return docs.select(*carry, F.col(text_col).cast("string").alias("_text")).mapInArrow(run, schema)


def keep_texts(docs: DataFrame, text_col: str, make: Callable[[], Callable[[str | None], bool]]) -> DataFrame:
    """The rows of ``docs`` whose text passes a test, with all their columns.

    ``make()`` runs once per task and returns the test. Each row is judged where
    it lies: nothing is shuffled, and ids may be null or repeat.
    """
    at = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        passes = make()
        for batch in batches:
            for part in slices(batch):
                yield part.filter(pa.array([passes(t.as_py()) for t in part.column(at)], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def slices(batch: pa.RecordBatch, rows: int = 1024) -> Iterator[pa.RecordBatch]:
    """The batch in parts of at most ``rows`` rows, to bound a task's memory."""
    for start in range(0, batch.num_rows, rows):
        yield batch.slice(start, rows)
