"""SimHash near-duplicates: fingerprints, a binary trie self-join, and groups.

Every text gets a 64-bit fingerprint of its word shingles. Two fingerprints link
when they differ in at most ``max_bits`` bits. The join cuts the 64 bits into
``max_bits + 1`` blocks: linked fingerprints agree in at least one of them, so
each block value is joined on its own. Within a task the sorted fingerprints are
a binary trie; pairs of its nodes are walked down together, their differing bits
add up, and a pair is dropped once it exceeds the budget.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridezones.llm.components import connected_components
from ridezones.llm.rows import per_text, store

# Node pairs walked at once; more wait on a stack, which bounds a task's memory.
FRONTIER = 1 << 19


def fingerprint(text: str | None, shingle: int = 4) -> int:
    """The SimHash of one text as a signed 64-bit number; 0 if it has no words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(b" ".join(words[i:i + shingle]), 42)
                       for i in range(max(1, len(words) - shingle + 1))], dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for i in range(0, len(hashes), 1 << 16):
        part = hashes[i:i + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle: int = 4) -> DataFrame:
    """One row per document: its id and ``fp``, a signed 64-bit fingerprint."""
    def make():
        return lambda texts: [[fingerprint(t, shingle) for t in texts.to_pylist()]]
    return per_text(docs, [id_col], text_col, [T.StructField("fp", T.LongType())], make)


def _roots(parent: np.ndarray) -> np.ndarray:
    while True:
        up = parent[parent]
        if np.array_equal(up, parent):
            return parent
        parent = up


def _join_labels(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the groups that the links ``a``-``b`` connect; labels are smallest members."""
    while True:
        x, y = label[a], label[b]
        apart = x != y
        if not apart.any():
            return label
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        parent = np.arange(len(label))
        np.minimum.at(parent, np.maximum(x, y), np.minimum(x, y))
        label = _roots(parent)[label]


def trie_groups(keys: np.ndarray, exact_bits: int, max_bits: int) -> np.ndarray:
    """Group sorted distinct 64-bit ``keys`` by links of at most ``max_bits`` bits.

    Only keys that agree in their first ``exact_bits`` bits are compared. Returns
    for each key the position of its group's first key.
    """
    n = len(keys)
    label = np.arange(n)
    if n < 2:
        return label
    # rank[b][i]: keys before i whose bit b is set; it splits a node into its children.
    stack = [(63, np.array([[0], [n], [0], [n], [0]], dtype=np.int64))]
    ranks: dict[int, np.ndarray] = {}

    def rank(bit: int) -> np.ndarray:
        if bit not in ranks:
            set_bits = ((keys >> np.uint64(bit)) & np.uint64(1)).astype(np.int32)
            ranks[bit] = np.concatenate(([0], np.cumsum(set_bits, dtype=np.int32)))
        return ranks[bit]

    while stack:
        bit, pairs = stack.pop()
        # A pair whose nodes lie wholly in one group can add nothing.
        run = np.concatenate(([0], np.cumsum(label[1:] != label[:-1])))
        a0, a1, b0, b1, _ = pairs
        done = (run[a0] == run[a1 - 1]) & (run[b0] == run[b1 - 1]) & (label[a0] == label[b0]) & (a1 - a0 + b1 - b0 > 2)
        pairs = pairs[:, ~done]
        while pairs.shape[1]:
            a0, a1, b0, b1, differ = pairs
            if 63 - bit >= exact_bits:
                leaf = (a1 - a0 == 1) & (b1 - b0 == 1)
                if leaf.any():
                    x, y = a0[leaf], b0[leaf]
                    near = np.bitwise_count(keys[x] ^ keys[y]) <= max_bits
                    label = _join_labels(label, x[near], y[near])
                    pairs = pairs[:, ~leaf]
                    a0, a1, b0, b1, differ = pairs
            if bit < 0 or not pairs.shape[1]:
                break
            if pairs.shape[1] > FRONTIER:
                half = pairs.shape[1] // 2
                stack += [(bit, pairs[:, half:]), (bit, pairs[:, :half])]
                break
            r = rank(bit)
            am, bm = a1 - (r[a1] - r[a0]), b1 - (r[b1] - r[b0])
            same = [np.stack([a0, am, b0, bm, differ]), np.stack([am, a1, bm, b1, differ])]
            if 63 - bit >= exact_bits:
                itself = a0 == b0
                same.append(np.stack([a0, am, bm, b1, differ + 1]))
                same.append(np.stack([am, a1, b0, bm, differ + 1])[:, ~itself])
            pairs = np.concatenate(same, axis=1)
            a0, a1, b0, b1, differ = pairs
            lone = (a0 == b0) & (a1 - a0 == 1)
            pairs = pairs[:, (a1 > a0) & (b1 > b0) & (differ <= max_bits) & ~lone]
            bit -= 1
    return label


def links(distinct: DataFrame, max_bits: int = 4) -> DataFrame:
    """Links ``(a, b)`` that connect all fingerprints ``fp`` within ``max_bits`` bits.

    Each task returns a spanning set of its links, at most one per fingerprint,
    never all pairs of a dense group.
    """
    n_blocks = max_bits + 1
    edges = [64 * i // n_blocks for i in range(n_blocks + 1)]
    widths = [hi - lo for lo, hi in zip(edges, edges[1:])]
    # Rotate each block to the top in turn; its value is the part's join key.
    turned = F.explode(F.array(*[
        F.struct(F.lit(i).alias("block"),
                 (F.shiftleft("fp", lo).bitwiseOR(F.shiftrightunsigned("fp", 64 - lo)) if lo else F.col("fp")).alias("turned"))
        for i, lo in enumerate(edges[:-1])]))
    parts = (distinct.select(turned.alias("t")).select("t.*")
             .repartition("block", F.shiftrightunsigned("turned", 64 - min(widths))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        got = [(b.column(0).to_numpy(), b.column(1).to_numpy()) for b in batches if b.num_rows]
        if not got:
            return
        block, turned_fp = (np.concatenate(x) for x in zip(*got))
        for i in np.unique(block):
            keys = np.unique(turned_fp[block == i].view(np.uint64))
            label = trie_groups(keys, widths[i], max_bits)
            linked = np.flatnonzero(label != np.arange(len(keys)))
            back, lo = keys, edges[i]
            if lo:
                back = (keys >> np.uint64(lo)) | (keys << np.uint64(64 - lo))
            yield pa.RecordBatch.from_arrays(
                [pa.array(back[linked].view(np.int64)), pa.array(back[label[linked]].view(np.int64))], ["a", "b"])

    return parts.mapInArrow(run, "a long, b long")


def _components(prints: DataFrame, id_col: str, max_bits: int) -> DataFrame:
    """``(fp, component, component_id)`` for every distinct fingerprint of ``prints``."""
    firsts = store(prints.groupBy("fp").agg(F.min(id_col).alias("first")), "distinct-fingerprints")
    groups = connected_components(links(firsts.select("fp"), max_bits))
    placed = firsts.join(groups, firsts["fp"] == groups["node"], "left").select(
        "fp", "first", F.coalesce("component", "fp").alias("component"))
    placed = store(placed, "placed-fingerprints")
    smallest = placed.groupBy("component").agg(F.min("first").alias("component_id"))
    return placed.join(smallest, "component").select("fp", "component", "component_id")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """Each document's fingerprint and near-duplicate group.

    Returns ``id_col``, ``fingerprint`` (16 hex digits) and ``component_id``, the
    smallest id in the group. Null, empty and wordless texts have fingerprint zero
    and group like any others; repeated rows fall into one group; an empty table
    gives no rows; null ids never name a group that has another id.
    """
    prints = store(fingerprints(docs, id_col, text_col, shingle), "fingerprints")
    return prints.join(_components(prints, id_col, max_bits), "fp").select(
        id_col, F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
             shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """One row of ``docs`` for each near-duplicate group: the one with the smallest id.

    Rows are told apart by id and text, so those with a null or a repeated id but
    another text are judged one by one. A null id is kept only if its group has no other.
    """
    key = F.xxhash64(text_col)
    rows = docs.select(F.col(id_col).alias("id"), key.alias("text_key"), F.col(text_col).alias("text"))
    prints = store(per_text(rows, ["id", "text_key"], "text", [T.StructField("fp", T.LongType())],
                            lambda: lambda texts: [[fingerprint(t, shingle) for t in texts.to_pylist()]]), "fingerprints")
    firsts = (prints.join(_components(prints, "id", max_bits), "fp").groupBy("component")
              .agg(F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "text_key")).alias("kept"))
              .select(F.col("kept.id").alias("kept_id"), F.col("kept.text_key").alias("kept_text")))
    # Columns go by place, so that no column of docs can clash with the key.
    plain = [f"c{i}" for i in range(len(docs.columns))]
    at_id = plain[docs.columns.index(id_col)]
    keyed = docs.select("*", key.alias("key")).toDF(*plain, "key")
    return (keyed.join(firsts, keyed[at_id].eqNullSafe(F.col("kept_id")) & (keyed["key"] == F.col("kept_text")), "left_semi")
            .dropDuplicates([at_id, "key"]).drop("key").toDF(*docs.columns))
