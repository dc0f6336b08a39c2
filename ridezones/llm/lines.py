"""Repeated lines: a line found in many documents stays in one of them.

Two Bloom filters tell which lines may repeat: a line's bits are set in the first
filter when it is seen once, and in the second when they were set before. Every task
fills filters for its own documents; they are merged piece by piece. Only lines whose
bits are set in the second filter are shuffled and compared as text. Lines that occur
once, nearly all of them, never leave their task.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridezones.llm.rows import slices, store

PIECE = 1 << 16  # bits of a filter that travel together
MOST_BITS = 1 << 30  # a filter takes 128 MB at most; beyond that more lines are suspected, and none is missed
BITS_A_LINE = 4  # for the most lines that a text of this length may have; real lines are longer


def _keys(text: str | None, least: int) -> list[bytes | None]:
    """Each line's key, or None where it is too short: the line without white space at its ends, A-Z in lower case."""
    keys = [line.strip().lower() for line in (text or "").encode().split(b"\n")]
    return [k if len(k) >= least and (k.isascii() or len(k.decode()) >= least) else None for k in keys]


def _bits(keys: list[bytes], bits: int) -> np.ndarray:
    """The two bits of each key, a row each."""
    h = np.fromiter(map(xxhash.xxh3_64_intdigest, keys), np.uint64, len(keys))
    return np.stack([h & np.uint64(bits - 1), (h >> np.uint64(32)) & np.uint64(bits - 1)], axis=1).astype(np.int64)


def _are_set(bitmap: np.ndarray, at: np.ndarray) -> np.ndarray:
    return (bitmap[at >> 3] >> (7 - (at & 7)).astype(np.uint8)) & 1 == 1


def _set(bitmap: np.ndarray, at: np.ndarray) -> None:
    np.bitwise_or.at(bitmap, at >> 3, (128 >> (at & 7)).astype(np.uint8))


def _suspects(docs: DataFrame, text_col: str, least: int, bits: int) -> np.ndarray:
    """The second filter over all documents: bits that more than one document set."""
    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, twice = np.zeros(bits // 8, np.uint8), np.zeros(bits // 8, np.uint8)
        for batch in batches:
            for text in batch.column(0):
                at = np.unique(_bits(list({k for k in _keys(text.as_py(), least) if k}), bits))
                _set(twice, at[_are_set(once, at)])
                _set(once, at)
        for piece in np.flatnonzero(once.reshape(-1, PIECE // 8).any(axis=1)):
            part = slice(piece * PIECE // 8, (piece + 1) * PIECE // 8)
            yield pa.RecordBatch.from_arrays([pa.array([piece]), *[pa.array([zlib.compress(x[part], 1)], pa.binary()) for x in (once, twice)]],
                                             ["piece", "once", "twice"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Pieces come in order; what two tasks saw once each was seen twice."""
        now, once, twice = -1, np.zeros(PIECE // 8, np.uint8), np.zeros(PIECE // 8, np.uint8)

        def out() -> pa.RecordBatch:
            made = [(now, zlib.compress(twice, 1))] if twice.any() else []
            return pa.RecordBatch.from_arrays([pa.array([m[0] for m in made], pa.int64()), pa.array([m[1] for m in made], pa.binary())], ["piece", "twice"])
        for batch in batches:
            for piece, a, b in zip(*(c.to_pylist() for c in batch.columns)):
                if piece != now:
                    yield out()
                    now = piece
                    once[:], twice[:] = 0, 0
                a, b = (np.frombuffer(zlib.decompress(x), np.uint8) for x in (a, b))
                twice |= b | (once & a)
                once |= a
        yield out()

    pieces = docs.select(F.col(text_col).cast("string")).mapInArrow(fill, "piece long, once binary, twice binary")
    merged = pieces.repartition("piece").sortWithinPartitions("piece").mapInArrow(merge, "piece long, twice binary")
    found = np.zeros(bits // 8, np.uint8)
    for row in merged.collect():
        found[row["piece"] * PIECE // 8:(row["piece"] + 1) * PIECE // 8] = np.frombuffer(zlib.decompress(row["twice"]), np.uint8)
    return found


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: int = 20, documents: int = 3,
                        carry: tuple[str, ...] = ()) -> DataFrame:
    """``id_col, *carry, n_lines, n_dropped, kept_text`` of every document.

    A line of at least ``least`` characters that is found in ``documents`` documents
    or more loses all its occurrences except those in the document with the largest
    id. Lines are compared without white space at their ends and with A-Z in lower
    case. Null and empty texts have one empty line. Each row is a document: rows that
    share the largest id all keep the line, and a null id is smaller than any other.
    An empty table gives no rows.
    """
    # At most so many lines are long enough; their number sets the size of the filters.
    n = docs.agg(F.coalesce(F.sum(F.length(F.col(text_col).cast("string"))), F.lit(0))).first()[0] // least
    bits = int(min(MOST_BITS, max(PIECE, 1 << (BITS_A_LINE * n).bit_length())))
    suspects = _suspects(docs, text_col, least, bits)
    kept = [id_col, *carry]
    names = [f"_c{i}" for i in range(len(kept))]
    schema = T.StructType([T.StructField("row", T.LongType()), *[T.StructField(a, docs.schema[c].dataType) for a, c in zip(names, kept)],
                           T.StructField("text", T.StringType()), T.StructField("keys", T.ArrayType(T.BinaryType()))])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole)):
            found = []
            for text in batch.column(batch.num_columns - 1):
                keys = list({k for k in _keys(text.as_py(), least) if k})
                at = _bits(keys, bits)
                both = _are_set(suspects, at).all(axis=1)
                found.append([keys[i] for i in np.flatnonzero(both)])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.list_(pa.binary()))], schema.fieldNames())

    found = store(docs.select(F.monotonically_increasing_id().alias("row"), *[F.col(c).alias(a) for a, c in zip(names, kept)],
                              F.col(text_col).cast("string").alias("text")).mapInArrow(find, schema), "suspected-lines")
    lines = found.select("row", F.col("_c0").alias("id"), F.explode("keys").alias("key"))
    repeated = lines.groupBy("key").agg(F.count("*").alias("n"), F.max("id").alias("last")).where(F.col("n") >= documents)
    dropped = (lines.join(repeated, "key").where(~F.col("id").eqNullSafe(F.col("last")))
               .groupBy("row").agg(F.collect_list("key").alias("drop")))
    # Only texts with a suspected line meet the list of what they lose.
    clean = found.where("size(keys) = 0").withColumn("drop", F.lit(None).cast("array<binary>"))
    texts = clean.unionByName(found.where("size(keys) > 0").join(dropped, "row", "left")).select(*names, "text", "drop")
    out = T.StructType([*[docs.schema[c] for c in kept], T.StructField("n_lines", T.LongType()),
                        T.StructField("n_dropped", T.LongType()), T.StructField("kept_text", T.StringType())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole)):
            rows = []
            for text, drop in zip(batch.column(len(kept)), batch.column(len(kept) + 1)):
                lines, gone = (text.as_py() or "").split("\n"), set(drop.as_py() or ())
                left = [line for line, key in zip(lines, _keys(text.as_py(), least)) if key not in gone] if gone else lines
                rows.append((len(lines), len(lines) - len(left), "\n".join(left)))
            columns = list(zip(*rows)) or [()] * 3
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(kept)], *[pa.array(c, k) for c, k in zip(columns, (pa.int64(), pa.int64(), pa.string()))]], out.fieldNames())

    return texts.mapInArrow(cut, out)
