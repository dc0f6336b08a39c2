"""Periodic runs: stretches of words that repeat with a period, found exactly in each text.

Every run has a Lyndon word as its root, in one of two orders of the words. The
longest Lyndon word that begins at a position ends where a smaller suffix begins. So
each position gives one candidate per order, extended to both sides by the longest
common extensions. These are depths of lowest common ancestors in suffix trees of the
text and of its reversal, looked up in constant time on the trees' Euler tours.

A run of twelve words or more consists of six-word sequences that occur again in the
text. Words outside such sequences are left out of the trees.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridezones.llm.rows import slices

LEAST = 12  # words of a run; it spans two periods at least


@dataclass
class SuffixTree:
    """Suffixes of a sequence in both orders, and the longest common prefixes of any two."""

    rank: np.ndarray  # of each suffix, a shorter one before those that it begins
    reverse_rank: np.ndarray  # the same with greater symbols first
    first: np.ndarray  # where each suffix comes in the Euler tour
    table: list[np.ndarray]  # least depth over spans of 1, 2, 4, ... nodes of the tour

    def common(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Length of the longest common prefix of suffixes ``i`` and ``j``, which differ."""
        a, b = np.minimum(self.first[i], self.first[j]), np.maximum(self.first[i], self.first[j])
        level = np.frexp(b - a + 1)[1] - 1
        out = np.empty(len(i), np.int64)
        for k in np.unique(level):
            at = level == k
            out[at] = np.minimum(self.table[k][a[at]], self.table[k][b[at] - (1 << k) + 1])
        return out


def _grow(symbols: list[int]) -> tuple[list[int], list[int], list[dict[int, int]]]:
    """Ukkonen's construction: start and end of each node's edge, and its children by first symbol.

    The last symbol must occur nowhere else. Open edges end at the sequence's end.
    """
    n = len(symbols)
    start, end, link, children = [0], [0], [0], [{}]
    node, edge, length, left = 0, 0, 0, 0
    for i, symbol in enumerate(symbols):
        left += 1
        last = 0
        while left:
            if not length:
                edge = i
            below = children[node]
            child = below.get(symbols[edge])
            if child is None:
                below[symbols[edge]] = len(start)
                start.append(i)
                end.append(n)
                link.append(0)
                children.append(None)
                if last:
                    link[last] = node
                last = node
            else:
                begin = start[child]
                span = (end[child] if end[child] < i + 1 else i + 1) - begin
                if length >= span:
                    edge += span
                    length -= span
                    node = child
                    continue
                if symbols[begin + length] == symbol:
                    length += 1
                    if last:
                        link[last] = node
                    break
                middle = len(start)
                below[symbols[edge]] = middle
                start += [begin, i]
                end += [begin + length, n]
                link += [0, 0]
                children += [{symbols[begin + length]: child, symbol: middle + 1}, None]
                start[child] = begin + length
                if last:
                    link[last] = middle
                last = middle
            left -= 1
            if node:
                node = link[node]
            elif length:
                length -= 1
                edge = i - left + 1
    return start, end, children


def suffix_tree(symbols: list[int]) -> SuffixTree:
    """The tree of ``symbols``, whose last is smaller than all others and occurs once."""
    n = len(symbols)
    start, end, children = _grow(symbols)
    tour, order, reverse_order = [], [], []
    first = np.zeros(n, np.int64)
    stack = [(0, 0)]  # node and its depth; a negative node stands for a way back to a parent's depth
    while stack:
        node, depth = stack.pop()
        tour.append(depth)
        if node < 0:
            continue
        below = children[node]
        if below is None:
            first[n - depth] = len(tour) - 1
            order.append(n - depth)
            continue
        for symbol in sorted(below, reverse=True):
            child = below[symbol]
            stack.append((-1, depth))
            stack.append((child, depth + end[child] - start[child]))
    stack = [(0, 0)]
    while stack:
        node, depth = stack.pop()
        below = children[node]
        if below is None:
            reverse_order.append(n - depth)
            continue
        # The end mark stays smallest.
        for symbol in sorted(below, key=lambda s: s if s != symbols[-1] else n * n):
            child = below[symbol]
            stack.append((child, depth + end[child] - start[child]))
    table = [np.array(tour, np.int64)]
    while len(table[-1]) > 1 << (len(table) - 1):
        half = 1 << (len(table) - 1)
        table.append(np.minimum(table[-1][:-half], table[-1][half:]))
    ranks = []
    for suffixes in (order, reverse_order):
        rank = np.empty(n, np.int64)
        rank[suffixes] = np.arange(n)
        ranks.append(rank)
    return SuffixTree(*ranks, first, table)


def _next_smaller(rank: np.ndarray) -> np.ndarray:
    """The next position with a smaller rank, or the end."""
    after, waiting = [len(rank)] * len(rank), []
    for i, r in enumerate(rank.tolist()):
        while waiting and waiting[-1][0] > r:
            after[waiting.pop()[1]] = i
        waiting.append((r, i))
    return np.array(after)


def repetitions(symbols: np.ndarray, least: int = LEAST) -> np.ndarray:
    """All runs of at least ``least`` symbols and two periods: rows of ``start, length, period``, in order.

    ``symbols`` are whole numbers from zero on. Memory is some kilobyte per symbol.
    """
    n = len(symbols)
    if n < least:
        return np.empty((0, 3), np.int64)
    text = (symbols + 1).tolist()
    ahead, back = suffix_tree([*text, 0]), suffix_tree([*text[::-1], 0])
    found = []
    for rank in (ahead.rank, ahead.reverse_rank):
        i = np.arange(n)
        j = _next_smaller(rank)[:n]
        period = j - i
        right = ahead.common(i, j)  # the end mark is a suffix too
        left = np.where(i > 0, back.common(np.where(i > 0, n - i, 0), np.where(i > 0, n - j, 1)), 0)
        length = left + period + right
        ok = length >= np.maximum(least, 2 * period)
        found.append(np.stack([i - left, length, period], axis=1)[ok])
    runs = np.unique(np.concatenate(found), axis=0)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def runs_of_words(words: list[bytes], least: int = LEAST) -> np.ndarray:
    """All runs among ``words``, see :func:`repetitions`."""
    if len(words) < least:
        return np.empty((0, 3), np.int64)
    numbers: dict[bytes, int] = {}
    ids = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
    # Sequences of half a run's words, by a hash: one that occurs once is in no run.
    half = least // 2
    sums = np.zeros(len(ids) - half + 1, np.uint64)
    mixed = (ids.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(29)
    for k in range(half):
        sums = sums * np.uint64(0xBF58476D1CE4E5B9) + mixed[k:k + len(sums)]
    order = np.argsort(sums)
    same = sums[order][1:] == sums[order][:-1]
    again = np.zeros(len(sums), bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    edges = np.zeros(len(ids) + 1, np.int64)
    at = np.flatnonzero(again)
    np.add.at(edges, at, 1)
    np.add.at(edges, at + half, -1)
    inside = np.flatnonzero(np.diff(np.concatenate(([0], np.cumsum(edges[:-1]) > 0, [0])).astype(int))).reshape(-1, 2)
    pieces = inside[inside[:, 1] - inside[:, 0] >= least]
    if not len(pieces):
        return np.empty((0, 3), np.int64)
    # The pieces follow each other with marks between them that occur once.
    marked = [np.append(ids[a:b], len(numbers) + i) for i, (a, b) in enumerate(pieces)]
    place = np.concatenate([np.arange(a, b + 1) for a, b in pieces])
    _, dense = np.unique(np.concatenate(marked), return_inverse=True)
    runs = repetitions(dense, least)
    runs[:, 0] = place[runs[:, 0]]
    return runs


def collapse_runs(docs: DataFrame, carry: list[str], text_col: str = "text", least: int = LEAST) -> DataFrame:
    """The columns ``carry``, all ``runs`` of each text, and its ``kept_text`` without their repetitions.

    Words are split at ASCII white space. ``runs`` has ``start, length, period`` in
    words, by start and period. A word goes if any run contains it after the run's
    first period; the others are joined by a space. Null and empty texts have no runs
    and no words. Repeated rows are treated alike; an empty table gives no rows.
    """
    run_type = T.StructType([T.StructField(c, T.LongType()) for c in ("start", "length", "period")])
    schema = T.StructType([*[docs.schema[c] for c in carry], T.StructField("runs", T.ArrayType(run_type)), T.StructField("kept_text", T.StringType())])
    arrow = pa.list_(pa.struct([(c, pa.int64()) for c in ("start", "length", "period")]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole)):
            runs, texts = [], []
            for text in batch.column(batch.num_columns - 1):
                words = (text.as_py() or "").encode().split()
                found = runs_of_words(words, least)
                if len(found):
                    edges = np.zeros(len(words) + 1, np.int64)
                    np.add.at(edges, found[:, 0] + found[:, 2], 1)
                    np.add.at(edges, found[:, 0] + found[:, 1], -1)
                    words = [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]
                runs.append([dict(zip(("start", "length", "period"), r)) for r in found.tolist()])
                texts.append(b" ".join(words).decode())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(runs, arrow), pa.array(texts, pa.string())], schema.fieldNames())

    return docs.select(*carry, F.col(text_col).cast("string").alias("_text")).mapInArrow(run, schema)
