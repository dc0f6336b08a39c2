"""Removal of long repeated strings, by a logarithmic family of suffix arrays.

The suffixes kept are those that start at an anchor: the position with the least
hash among the ``gram``-byte strings inside a window of ``length`` bytes. Equal
windows have equal anchors, so each window is judged among the suffixes that begin
like its own, and one suffix per hundred-odd bytes stands for all of them. A suffix
array is a table of such suffixes in the order of their first bytes' hash, which
keeps equal beginnings together at 8 bytes each.

New batches get their own array and are merge-scanned against every level for
suffixes that begin alike. Two arrays of one level merge into the next level, so
``n`` batches leave at most ``log2(n) + 1`` arrays. Only suffixes with a match are
looked at again in the text, where every window is compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridezones.llm.rows import store, store_at
from ridezones.session import remove_scratch, scratch_path

PRIME = np.uint64((1 << 31) - 1)
BASES = (911_382_323, 972_663_749)
# Bytes hashed at once; bounds the arrays of a task.
CHUNK = 1 << 20
# Above so many different surroundings of one beginning, windows are compared by a
# distributed count instead of within one task.
TASK_CLASS = 2000


def _mod(x: np.ndarray) -> np.ndarray:
    x = (x & PRIME) + (x >> np.uint64(31))
    x = (x & PRIME) + (x >> np.uint64(31))
    return np.where(x == PRIME, np.uint64(0), x)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.ones(n, dtype=np.uint64)
    have, step = 1, base
    while have < n:
        more = min(have, n - have)
        out[have:have + more] = _mod(out[:more] * np.uint64(step))
        step, have = step * step % int(PRIME), have + more
    return out


class Hasher:
    """62-bit hashes of any substring of a buffer, from running sums."""

    _tables: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}

    def __init__(self, data: np.ndarray):
        size = 1 << max(10, int(len(data)).bit_length())
        if size not in self._tables:
            self._tables[size] = [(_powers(b, size), _powers(pow(b, -1, int(PRIME)), size)) for b in BASES]
        self.tables = self._tables[size]
        value = data.astype(np.uint64) + np.uint64(1)
        self.sums = [np.concatenate((np.zeros(1, np.uint64), np.cumsum(_mod(value * up[:len(data)]))))
                     for up, _ in self.tables]

    def half(self, start: np.ndarray, end: np.ndarray, i: int = 0) -> np.ndarray:
        return _mod(_mod(self.sums[i][end] - self.sums[i][start]) * self.tables[i][1][start])

    def full(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return ((self.half(start, end) << np.uint64(31)) | self.half(start, end, 1)).astype(np.int64)


def _sliding_argmin(values: np.ndarray, width: int) -> np.ndarray:
    """For each window of ``width`` values the position of its first smallest."""
    n = len(values) - width + 1
    rows = -(-len(values) // width)
    keyed = np.full(rows * width, np.iinfo(np.uint64).max, dtype=np.uint64)
    keyed[:len(values)] = (values << np.uint64(32)) | np.arange(len(values), dtype=np.uint64)
    keyed = keyed.reshape(rows, width)
    ahead = np.minimum.accumulate(keyed, axis=1).ravel()
    behind = np.minimum.accumulate(keyed[:, ::-1], axis=1)[:, ::-1].ravel()
    return (np.minimum(behind[:n], ahead[width - 1:width - 1 + n]) & np.uint64(0xFFFFFFFF)).astype(np.int64)


def _buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column end to end, and the offsets of its rows."""
    column = column.cast(pa.large_binary()) if column.type != pa.large_binary() else column
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    if data is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, dtype=np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def anchored(data: np.ndarray, offsets: np.ndarray, length: int, gram: int) -> Iterator[tuple[np.ndarray, ...]]:
    """The suffixes of the rows in ``data``, as arrays by chunk.

    Each covers ``windows`` consecutive windows of ``length`` bytes from ``start``
    on that share an anchor: (row, start, windows, key, content).
    """
    row_of = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    for lo in range(0, len(data) - length + 1, CHUNK):
        part = data[lo:lo + CHUNK + length - 1]
        hasher = Hasher(part)
        at = np.arange(len(part) - gram + 1)
        anchor = _sliding_argmin(hasher.half(at, at + gram), length - gram + 1)
        begin = np.arange(len(anchor))
        row = row_of[lo:lo + len(anchor)]
        begin = begin[begin + lo + length <= offsets[row + 1]]
        if not len(begin):
            continue
        row, anchor = row[begin], anchor[begin]
        new = np.flatnonzero(np.concatenate(([True], (anchor[1:] != anchor[:-1]) | (row[1:] != row[:-1]))))
        windows = np.diff(np.concatenate((new, [len(begin)])))
        start, row, anchor = begin[new], row[new], anchor[new]
        yield (row, start + lo - offsets[row], windows, hasher.full(anchor, anchor + gram),
               hasher.full(start, start + windows + length - 1))


def _with_key(docs: DataFrame, id_col: str, text_col: str, *more: str) -> DataFrame:
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    return docs.select(F.xxhash64(id_col).alias("k1"), F.hash(text).alias("k2"),
                       text.cast("binary").alias("_text"), *more)


def suffix_array(docs: DataFrame, id_col: str, text_col: str, length: int, gram: int) -> DataFrame:
    """The suffix array of one batch, in the order of its keys."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = _buffer(batch.column(2))
            k1, k2 = batch.column(0), batch.column(1)
            for row, start, windows, key, content in anchored(data, offsets, length, gram):
                rows = pa.array(row)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(key), pa.array(content), k1.take(rows), k2.take(rows),
                     pa.array(start.astype(np.int32)), pa.array(windows.astype(np.int32))],
                    ["key", "content", "k1", "k2", "start", "windows"])

    schema = "key long, content long, k1 long, k2 int, start int, windows int"
    return _with_key(docs, id_col, text_col).mapInArrow(run, schema).repartition("key").sortWithinPartitions("key")


class SuffixIndex:
    """A growing set of texts, held as one suffix array per occupied level."""

    def __init__(self, id_col: str = "doc_id", text_col: str = "text", length: int = 400, gram: int = 128):
        self.id_col, self.text_col, self.length, self.gram = id_col, text_col, length, gram
        self.levels: list[DataFrame | None] = []
        self.paths: list[str] = []
        self.shared: list[DataFrame] = []

    def add(self, batch: DataFrame) -> None:
        """Index ``batch``, note which beginnings it shares, and merge equal levels."""
        path = scratch_path(batch.sparkSession, "suffixes")
        array = store_at(suffix_array(batch, self.id_col, self.text_col, self.length, self.gram), path)
        keys = array.groupBy("key").agg(F.count("*").alias("n"))
        met = keys.where("n > 1").select("key")
        for level in self.levels:
            if level is not None:
                met = met.unionByName(keys.select("key").join(level.select("key").distinct(), "key"))
        self.shared.append(store(met.distinct(), "shared-beginnings"))
        depth = 0
        while depth < len(self.levels) and self.levels[depth] is not None:
            both, old = array.unionByName(self.levels[depth]), (path, self.paths[depth])
            path = scratch_path(batch.sparkSession, "suffixes")
            array = store_at(both.repartition("key").sortWithinPartitions("key"), path)
            self.levels[depth] = None
            for merged in old:
                remove_scratch(batch.sparkSession, merged)
            depth += 1
        if depth == len(self.levels):
            self.levels.append(None)
            self.paths.append("")
        self.paths[depth] = path
        self.levels[depth] = array

    def repeated(self, docs: DataFrame) -> DataFrame:
        """Spans ``(k1, k2, start, end)`` in which every byte lies in a repeated string.

        ``docs`` are all rows added so far.
        """
        arrays = [x for x in self.levels if x is not None]
        keys = reduce(DataFrame.unionByName, self.shared).distinct()
        alike = store(reduce(DataFrame.unionByName, arrays).join(keys, "key", "left_semi"), "alike")
        kinds = store(alike.groupBy("key", "content").agg(
            F.count("*").alias("n"), F.min(F.struct("k1", "k2", "start", "windows")).alias("one")), "kinds")
        end = (F.col("start") + F.col("windows") + self.length - 1).alias("end")
        whole = alike.join(kinds.where("n > 1").select("key", "content"), ["key", "content"]).select("k1", "k2", "start", end)
        # Suffixes that begin like another but go on differently: compare their windows.
        mixed = kinds.groupBy("key").agg(F.count("*").alias("kinds"), F.min("n").alias("least")).where("kinds > 1 and least = 1")
        ask = (kinds.join(mixed, "key").select("key", "one.*", (F.col("n") == 1).alias("open"), (F.col("kinds") > TASK_CLASS).alias("wide"))
               .groupBy("k1", "k2").agg(F.collect_list(F.struct("key", "start", "windows", "open", "wide")).alias("asked")))
        found = store(self._texts(docs, ask), "compared")
        return (whole.unionByName(self._within_tasks(found.where("not wide")))
                .unionByName(self._by_count(found.where("wide"))))

    def _texts(self, docs: DataFrame, ask: DataFrame) -> DataFrame:
        """The text of each suffix asked for; of wide classes a hash per window instead."""
        length = self.length
        schema = "key long, k1 long, k2 int, start int, open boolean, wide boolean, part binary"
        rows = _with_key(docs, self.id_col, self.text_col).join(ask, ["k1", "k2"])

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                out: list[tuple] = []
                for k1, k2, text, asked in zip(*(c.to_pylist() for c in batch.columns)):
                    for x in asked:
                        s, n = x["start"], x["windows"]
                        part = text[s:s + n + length - 1]
                        if not x["wide"]:
                            out.append((x["key"], k1, k2, s, x["open"], False, part))
                            continue
                        at = np.arange(n)
                        hashes = Hasher(np.frombuffer(part, np.uint8)).full(at, at + length)
                        out += [(h, k1, k2, s + i, x["open"], True, None) for i, h in enumerate(hashes.tolist())]
                    if len(out) > 20_000:
                        yield _batch(out, schema)
                        out = []
                yield _batch(out, schema)

        return rows.select("k1", "k2", "_text", "asked").mapInArrow(run, schema)

    def _within_tasks(self, found: DataFrame) -> DataFrame:
        """Compare the windows of suffixes that begin alike; they meet in one task."""
        length = self.length

        def judge(rows: pa.Table) -> pa.RecordBatch:
            data, offsets = _buffer(rows["part"].combine_chunks())
            counts = np.diff(offsets) - length + 1
            row = np.repeat(np.arange(len(counts)), counts)
            at = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
            position = at + offsets[row]
            hashes = np.zeros(len(row), dtype=np.int64)
            for a, b in _groups(offsets):
                mine = slice(*np.searchsorted(row, [a, b]))
                start = position[mine] - offsets[a]
                hashes[mine] = Hasher(data[offsets[a]:offsets[b]]).full(start, start + length)
            _, member, count = np.unique(hashes, return_inverse=True, return_counts=True)
            hit = np.flatnonzero((count[member] > 1) & rows["open"].to_numpy()[row])
            new = np.ones(len(hit), dtype=bool)
            new[1:] = (np.diff(hit) > 1) | (np.diff(row[hit]) > 0)
            first = np.flatnonzero(new)
            last = np.concatenate((first[1:], [len(hit)]))[:len(first)] - 1
            owner = row[hit[first]]
            start = rows["start"].to_numpy()[owner]
            return pa.RecordBatch.from_arrays(
                [pa.array(rows["k1"].to_numpy()[owner]), pa.array(rows["k2"].to_numpy()[owner]),
                 pa.array((start + at[hit[first]]).astype(np.int32)),
                 pa.array((start + at[hit[last]] + length).astype(np.int32))], ["k1", "k2", "start", "end"])

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            held: list[pa.RecordBatch] = []
            size = 0
            for batch in batches:
                if not batch.num_rows:
                    continue
                held.append(batch)
                size += batch.nbytes
                if size > 4 * CHUNK:
                    rows = pa.Table.from_batches(held)
                    keys = rows["key"].to_numpy()
                    cut = int(np.searchsorted(keys, keys[-1]))  # the last class may go on
                    if cut:
                        yield judge(rows.slice(0, cut))
                        held = rows.slice(cut).combine_chunks().to_batches()
                        size = sum(x.nbytes for x in held)
            if held:
                yield judge(pa.Table.from_batches(held))

        return (found.select("key", "k1", "k2", "start", "open", "part").repartition("key").sortWithinPartitions("key")
                .mapInArrow(run, "k1 long, k2 int, start int, end int"))

    def _by_count(self, found: DataFrame) -> DataFrame:
        again = found.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key")
        return found.where("open").join(again, "key").select("k1", "k2", "start", (F.col("start") + self.length).cast("int").alias("end"))


def _groups(offsets: np.ndarray) -> list[tuple[int, int]]:
    """Row ranges of about ``CHUNK`` bytes."""
    out, a = [], 0
    while a < len(offsets) - 1:
        b = max(a + 1, int(np.searchsorted(offsets, offsets[a] + CHUNK, "right")) - 1)
        out.append((a, b))
        a = b
    return out


def _batch(rows: list[tuple], ddl: str) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "int": pa.int32(), "boolean": pa.bool_(), "binary": pa.binary()}
    fields = [x.split() for x in ddl.split(", ")]
    columns = list(zip(*rows)) or [()] * len(fields)
    return pa.RecordBatch.from_arrays([pa.array(c, type=kinds[k]) for c, (_, k) in zip(columns, fields)],
                                      [n for n, _ in fields])


def _cut(text: bytes, starts: list[int], ends: list[int]) -> tuple[int, int, bytes]:
    """Bytes removed, maximal removed runs, and what is left."""
    spans: list[list[int]] = []
    for s, e in sorted(zip(starts, ends)):
        if spans and s <= spans[-1][1]:
            spans[-1][1] = max(e, spans[-1][1])
        else:
            spans.append([s, e])
    left, at = [], 0
    for s, e in spans:
        left.append(text[at:s])
        at = e
    left.append(text[at:])
    return sum(e - s for s, e in spans), len(spans), b"".join(left)


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 400,
                   gram: int = 128, batches: int = 4, carry: tuple[str, ...] = (), keep_text: bool = False) -> DataFrame:
    """Cut every byte covered by a ``length``-byte string that also starts elsewhere.

    ``gram`` bytes, fewer than ``length``, choose and name the suffixes compared.
    Texts are judged as UTF-8 on the whole input, all copies alike; matches stay
    within a document. Returns ``id_col``, the columns ``carry``, ``n_bytes``,
    ``n_removed``, ``n_spans``, ``kept_sha256`` and, if asked for, ``kept_text``
    (without characters cut in two). Null texts count as empty, texts shorter than
    ``length`` never lose anything, repeated rows are copies of each other, and an
    empty table gives no rows.
    """
    index = SuffixIndex(id_col, text_col, length, gram)
    part = F.pmod(F.xxhash64(id_col), F.lit(batches))
    for i in range(batches):
        index.add(docs.where(part == i) if batches > 1 else docs)
    spans = index.repeated(docs).groupBy("k1", "k2").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    names = [id_col, *carry]
    rows = (_with_key(docs, id_col, text_col, *[F.col(c).alias(f"_c{i}") for i, c in enumerate(names)])
            .join(spans, ["k1", "k2"], "left")
            .select(*[f"_c{i}" for i in range(len(names))], "_text", "spans.start", "spans.end"))
    made = ["n_bytes", "n_removed", "n_spans", "kept_sha256"] + ["kept_text"] * keep_text
    kinds = [T.LongType()] * 3 + [T.StringType()] * 2
    schema = T.StructType([T.StructField(n, docs.schema[n].dataType) for n in names]
                          + [T.StructField(n, k) for n, k in zip(made, kinds)])

    def run(batches_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches_:
            out = []
            for text, s, e in zip(*(batch.column(i).to_pylist() for i in range(len(names), len(names) + 3))):
                removed, runs, left = _cut(text, s or [], e or [])
                out.append((len(text), removed, runs, hashlib.sha256(left).hexdigest())
                           + ((left.decode(errors="ignore"),) if keep_text else ()))
            columns = list(zip(*out)) or [()] * len(made)
            types = [pa.int64()] * 3 + [pa.string()] * 2
            yield pa.RecordBatch.from_arrays(
                [batch.column(i) for i in range(len(names))] + [pa.array(c, type=t) for c, t in zip(columns, types)],
                names + made)

    return rows.mapInArrow(run, schema)
