"""Benchmark decontamination by q-gram counting and banded alignment.

If a document holds an item with at most ``k`` edits, the two share at least
``m - q + 1 - k * q`` of the item's ``m - q + 1`` q-grams, and all of them lie within
``k`` diagonals of each other. Shared q-grams are counted in overlapping bands of
diagonals; only bands that reach the bound are aligned, within the band.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridezones.llm.rows import keep_texts, slices

Q = 8  # bytes; a q-gram is one 64-bit number
FILTER_BITS = 22
# Bytes of documents searched at once, and of items held by a task at once.
CHUNK = 1 << 20
ITEM_BYTES = 1 << 21
HITS = 1 << 21  # q-gram matches counted at once


def _codes(data: np.ndarray) -> np.ndarray:
    """The q-gram that starts at each byte, as a number."""
    n = len(data) - Q + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.empty(n, dtype=np.uint64)
    for i in range(Q):
        whole = data[i:i + (len(data) - i) // Q * Q].view(np.uint64)
        out[i::Q] = whole[:len(out[i::Q])]
    return out


def _bucket(codes: np.ndarray) -> np.ndarray:
    return ((codes * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - FILTER_BITS)).astype(np.int64)


def _shorten(text: bytes, most: int) -> tuple[bytes, list[tuple[int, int]]]:
    """``text`` with each run of one byte cut to ``2 * most`` bytes, and how many are gone from where on.

    Whatever lies inside a longer run also lies in its first ``most`` bytes.
    """
    data = np.frombuffer(text, np.uint8)
    marks = np.flatnonzero(data[most::most] == data[:-most:most]) * most
    if not any((data[i:i + most] == data[i]).all() for i in marks):
        return text, []
    parts, gone, end, total = [], [], 0, 0
    for run in re.finditer(rb"(?s)(.)\1{%d,}" % (2 * most), text):
        parts += [text[end:run.start() + most]]
        end = run.end() - most
        removed = end - run.start() - most
        gone.append((run.start() + most - total, total + removed))
        total += removed
    return b"".join([*parts, text[end:]]), gone


class Items:
    """Benchmark items indexed by their q-grams."""

    def __init__(self, items: list[tuple], edit_rate: float):
        self.items = [(i, text.encode().lower()) for i, text in items]
        self.edits = np.array([int(len(t) * edit_rate) for _, t in self.items], dtype=np.int64)
        grams = [_codes(np.frombuffer(t, np.uint8).copy()) for _, t in self.items]
        # Too short for the bound to mean anything: allow fewer edits, down to none.
        sizes = np.array([len(g) for g in grams], dtype=np.int64)
        self.edits = np.maximum(0, np.minimum(self.edits, (sizes - 1) // Q))
        self.needed = np.maximum(1, sizes - self.edits * Q)
        codes = np.concatenate(grams) if grams else np.zeros(0, np.uint64)
        item = np.repeat(np.arange(len(grams)), sizes)
        place = np.concatenate([np.arange(n) for n in sizes]) if grams else np.zeros(0, np.int64)
        order = np.argsort(codes, kind="stable")
        self.codes, self.item, self.place = codes[order], item[order], place[order]
        self.maybe = np.zeros(1 << FILTER_BITS, dtype=bool)
        self.maybe[_bucket(self.codes)] = True
        # Items too short for a q-gram, by length: their bytes as sorted numbers, and which items they are.
        self.short: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for size in range(1, Q):
            same = [(int.from_bytes(t, "little"), i) for i, (_, t) in enumerate(self.items) if len(t) == size]
            if same:
                self.short[size] = tuple(np.array(x, np.uint64) for x in zip(*sorted(same)))

    def search(self, text: bytes) -> list[tuple]:
        """``(item, start, end, edits)`` in bytes, the best place of each item found."""
        best: dict[int, tuple] = {}
        longest = max((len(t) for _, t in self.items), default=0)
        overlap = 2 * longest + Q
        text, gone = _shorten(text, overlap)
        index = self.codes, self.item, self.place
        for lo in range(0, max(1, len(text)), CHUNK):
            part = text[lo:lo + CHUNK + overlap]
            for item, at in self._short_items(part):
                best.setdefault(item, (lo + at, lo + at + len(self.items[item][1]), 0))
            exact = [i for i, found in best.items() if not found[2]]
            if exact:  # no later place is better
                open_ = ~np.isin(index[1], exact)
                index = tuple(x[open_] for x in index)
            for item, band_start, width in self._bands(part, *index):
                if item in best and not best[item][2]:
                    continue
                found = self._align(part, item, band_start, width)
                if found and (item not in best or (found[2], found[0] + lo) < (best[item][2], best[item][0])):
                    best[item] = (found[0] + lo, found[1] + lo, found[2])

        def place(at: int) -> int:
            return at + max((n for start, n in gone if at > start), default=0)
        return [(self.items[i][0], place(best[i][0]), place(best[i][1]), best[i][2]) for i in sorted(best)]

    def _short_items(self, part: bytes) -> Iterator[tuple[int, int]]:
        """Items under ``Q`` bytes and where each first occurs."""
        if not self.short:
            return
        starts = _codes(np.frombuffer(part + bytes(Q - 1), np.uint8).copy())
        for size, (codes, items) in self.short.items():
            own, first = np.unique(starts[:max(0, len(part) - size + 1)] & np.uint64((1 << 8 * size) - 1), return_index=True)
            if len(own):
                at = np.minimum(np.searchsorted(own, codes), len(own) - 1)
                for i in np.flatnonzero(own[at] == codes):
                    yield int(items[i]), int(first[at[i]])

    def _bands(self, part: bytes, codes: np.ndarray, items: np.ndarray, places: np.ndarray) -> list[tuple[int, int, int]]:
        """``(item, first diagonal, width)`` of the bands with enough shared q-grams.

        Matches are counted in pieces of bounded size: where one character repeats,
        every place in a text matches many in an item.
        """
        own = _codes(np.frombuffer(part, np.uint8).copy())
        at = np.flatnonzero(self.maybe[_bucket(own)])
        low, high = (np.searchsorted(codes, own[at], side) for side in ("left", "right"))
        met = np.flatnonzero(high > low)
        at, low, n = at[met], low[met], (high - low)[met]
        offset = len(part) + 1
        keys, counts, held = [], [], 0
        ends = np.cumsum(n)
        start = 0
        while start < len(at):
            end = max(start + 1, int(np.searchsorted(ends, (ends[start - 1] if start else 0) + HITS, "right")))
            few = n[start:end]
            hit = np.repeat(low[start:end] - np.concatenate(([0], np.cumsum(few)[:-1])), few) + np.arange(few.sum())
            item, diagonal = items[hit], np.repeat(at[start:end], few) - places[hit]
            # Each band is two widths wide and starts every width, so any run of
            # edits + 1 diagonals lies within one band.
            band = np.floor_divide(diagonal, self.edits[item] + 1)
            both = np.concatenate((item * (4 * offset) + band + offset, item * (4 * offset) + band - 1 + offset))
            key, count = np.unique(both, return_counts=True)
            keys.append(key)
            counts.append(count)
            held += len(key)
            start = end
            if held > 2 * HITS or start == len(at):
                key, where = np.unique(np.concatenate(keys), return_inverse=True)
                keys, counts = [key], [np.bincount(where, np.concatenate(counts)).astype(np.int64)]
                held = len(key) if len(key) < HITS else 0
        if not keys:
            return []
        key, count = keys[0], counts[0]
        item, band = key // (4 * offset), key % (4 * offset) - offset
        full = count >= self.needed[item]
        return [(int(i), int(b * (self.edits[i] + 1)), int(2 * (self.edits[i] + 1))) for i, b in zip(item[full], band[full])]

    def _align(self, part: bytes, item: int, first: int, width: int) -> tuple[int, int, int] | None:
        """The item's best place with its start on the ``width`` diagonals from ``first`` on."""
        pattern, limit = self.items[item][1], int(self.edits[item])
        exact = part.find(pattern, max(0, first), max(0, first + width + len(pattern)))
        if exact >= 0:
            return exact, exact + len(pattern), 0
        if not limit:
            return None
        # cost[d]: edits to match the pattern so far, ending on diagonal first + d.
        far = limit + 1
        text = np.frombuffer(part, np.uint8)
        diagonals = first + np.arange(width)
        inside = (diagonals >= 0) & (diagonals <= len(text))
        cost, start = np.where(inside, 0, far), diagonals.copy()
        steps = np.arange(width)
        for j, byte in enumerate(pattern):
            at = diagonals + j
            valid = (at >= 0) & (at < len(text))
            same = np.zeros(width, dtype=bool)
            same[valid] = text[at[valid]] == byte
            step = np.where(valid, cost + ~same, far)
            skip = np.append(cost[1:], far) + 1  # the pattern's byte is missing in the text
            best = np.where(skip < step, skip, step)
            start = np.where(skip < step, np.append(start[1:], 0), start)
            # Extra bytes in the text move to higher diagonals at one edit each.
            level = best - steps
            low = np.minimum.accumulate(level)
            source = np.maximum.accumulate(np.where(level == low, steps, 0))
            cost, start = low + steps, start[source]
            if cost.min() > limit:
                return None
        end = int(cost.argmin())
        return max(0, int(start[end])), min(len(text), int(diagonals[end]) + len(pattern)), int(cost[end])


def _blocks(benchmark: DataFrame, item_col: str, text_col: str) -> Iterator[list[tuple]]:
    """The distinct items in blocks of at most ``ITEM_BYTES`` (or one item)."""
    rows = (benchmark.where(F.octet_length(text_col) > 0).select(item_col, text_col).distinct().orderBy(item_col, text_col))
    block, size = [], 0
    for item, text in rows.toLocalIterator():
        if block and size + len(text) > ITEM_BYTES:
            yield block
            block, size = [], 0
        block.append((item, text))
        size += len(text)
    if block:
        yield block


def leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          item_col: str = "item_id", item_text_col: str = "text", edit_rate: float = 0.08) -> DataFrame:
    """Benchmark items found in documents, one row per document and item.

    An item counts as found with edits (inserted, deleted or changed bytes, A-Z in
    lower case) for up to ``edit_rate`` of its length, and for at most one in every
    eight bytes after its first eight; shorter items must occur exactly, be it within a word. Returns ``id_col``, ``item_col``,
    ``start_byte``, ``end_byte`` and ``edits``. A benchmark of any size is searched in blocks
    of bounded size. Null and empty texts on either side match nothing; repeated documents repeat their rows; an empty table gives
    no rows.
    """
    schema = T.StructType([docs.schema[id_col], benchmark.schema[item_col], T.StructField("start_byte", T.LongType()),
                           T.StructField("end_byte", T.LongType()), T.StructField("edits", T.IntegerType())])
    rows = docs.where(F.octet_length(text_col) > 0).select(id_col, F.col(text_col).cast("string").alias("_text"))
    found = None
    for block in _blocks(benchmark, item_col, item_text_col):
        def run(batches: Iterator[pa.RecordBatch], block: list[tuple] = block) -> Iterator[pa.RecordBatch]:
            from pyspark.sql.pandas.types import to_arrow_schema
            items, kinds = Items(block, edit_rate), to_arrow_schema(schema)
            for batch in batches:
                for part in slices(batch):
                    out = [(i, *hit) for i, text in zip(part.column(0).to_pylist(), part.column(1))
                           for hit in items.search(text.as_py().encode().lower())]
                    columns = list(zip(*out)) or [()] * 5
                    yield pa.RecordBatch.from_arrays([pa.array(c, type=f.type) for c, f in zip(columns, kinds)], schema.fieldNames())
        one = rows.mapInArrow(run, schema)
        found = one if found is None else found.unionByName(one)
    if found is None:
        return docs.sparkSession.createDataFrame([], schema)
    return found


def without_leaks(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id",
                  item_text_col: str = "text", edit_rate: float = 0.08) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item, as :func:`leaks` finds them.

    Every row is judged by its own text, whatever its id; null and empty texts stay.
    An item of one letter or common word takes every document that holds it.
    """
    for block in _blocks(benchmark, item_col, item_text_col):
        def clean(block: list[tuple] = block) -> Callable[[str | None], bool]:
            items = Items(block, edit_rate)
            return lambda text: not text or not items.search(text.encode().lower())
        docs = keep_texts(docs, text_col, clean)
    return docs
