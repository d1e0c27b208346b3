"""Near-duplicate texts by SimHash fingerprints a few bits apart.

A fingerprint is embedded as the bit counts of its 32 two-bit segments.  The
Manhattan distance of two embeddings never exceeds the number of differing bits,
so fingerprints within ``MAX_BITS`` of each other also lie that close in the
embedding.  The join runs on grids over parts of the embedding: the segments form
six runs, of which a distance of three can touch only three, so near points share
a cell of at least one of the 20 grids over three runs.  Points that meet in a cell are
tested with the Manhattan bound, then by the exact number of differing bits.

A task that holds a cell keeps only links that join parts not yet connected, so a
dense cell of n fingerprints yields fewer than n links, not all its pairs.  Cells
above ``TILE`` fingerprints are cut into tiles, and each pair of tiles is a group of
its own that any task can take.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ownerlens.llm.components import connected_components
from ownerlens.llm.documents import read_documents
from ownerlens.llm.textbytes import (
    Texts, ascii_lower, find_words, join_words, sum_by_text, text_slices, xxh64,
)
from ownerlens.workspace import materialize

SHINGLE_WORDS = 3
MAX_BITS = 3
TILE = 4096
# Shingles whose bits are unpacked at once (64 bytes each).
BLOCK = 1 << 17

_ODD = np.uint64(0x5555555555555555)


def simhash(texts: Texts, width: int = SHINGLE_WORDS) -> np.ndarray:
    """Fingerprints of lower-cased texts: bits set in over half of the shingle hashes."""
    words = find_words(texts)
    count = np.diff(words.first)
    shingles = np.where(count > width, count - width + 1, np.minimum(count, 1))
    first = np.concatenate([[0], np.cumsum(shingles)])
    total = int(first[-1])
    votes = np.zeros((len(texts), 64), np.int64)
    if total:
        joined, starts, ends = join_words(texts, words)
        owner = np.repeat(np.arange(len(texts)), shingles)
        word = np.arange(total) - first[owner] + words.first[owner]
        last = np.minimum(word + width, words.first[owner + 1]) - 1
        hashes = xxh64(joined, starts[word], ends[last])
        for at in range(0, total, BLOCK):
            part = hashes[at : at + BLOCK]
            bits = np.unpackbits(part.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
            votes += sum_by_text(bits, np.clip(first - at, 0, len(part)))
    over = votes * 2 > shingles[:, None]
    return np.packbits(over, axis=1).view(">u8").ravel().astype(np.uint64)


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = SHINGLE_WORDS) -> DataFrame:
    """(id, fp) per row of ``docs``; fp is the fingerprint as a signed long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [
                simhash(Texts(ascii_lower(t.data), t.offsets), width)
                for _, t in text_slices(batch.column(1))
            ]
            if found:
                fp = pa.array(np.concatenate(found).view(np.int64))
                yield pa.RecordBatch.from_arrays([batch.column(0), fp], ["id", "fp"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col), F.col(text_col)).mapInArrow(run, f"id {kind}, fp bigint")


def embed(fp: np.ndarray) -> np.ndarray:
    """Bit counts (0 to 2) of the 32 two-bit segments, two bits each in one word."""
    return (fp & _ODD) + ((fp >> np.uint64(1)) & _ODD)


def _grids() -> list[np.uint64]:
    """Masks of the segments in each grid: every choice of three of six runs."""
    edges = [round(i * 32 / 6) for i in range(7)]
    runs = [sum(3 << (2 * s) for s in range(a, b)) for a, b in zip(edges, edges[1:])]
    return [np.uint64(sum(chosen)) for chosen in combinations(runs, len(runs) - MAX_BITS)]


def _cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(cell, fp) for each grid; the cell number mixes the grid and its segment counts."""
    grids = _grids()
    for batch in batches:
        fp = batch.column(0).to_numpy(zero_copy_only=False)
        at = embed(fp.view(np.uint64))
        with np.errstate(over="ignore"):
            cells = []
            for i, grid in enumerate(grids):
                x = (at & grid) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(i)
                x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
                cells.append(x ^ (x >> np.uint64(29)))
        columns = [np.concatenate(cells).view(np.int64), np.tile(fp, len(grids))]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["cell", "fp"])


def _close(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Which pairs differ in at most MAX_BITS bits; the Manhattan bound is tried first."""
    a, b = embed(x), embed(y)
    # Two-bit counts differ by 0, 1 or 2: one bit for each unit of distance.
    high, low = (a ^ b) & ~_ODD, (a ^ b) & _ODD
    apart = np.bitwise_count(low) + 2 * np.bitwise_count((high >> np.uint64(1)) & ~low)
    near = np.flatnonzero(apart <= MAX_BITS)
    out = np.zeros(len(x), bool)
    out[near] = np.bitwise_count(x[near] ^ y[near]) <= MAX_BITS
    return out


def _links(group: np.ndarray, fp: np.ndarray) -> list[tuple[int, int]]:
    """Links that connect the near fingerprints of each group (equal values in ``group``, sorted)."""
    parent: dict[int, int] = {}

    def root(i: int) -> int:
        while (up := parent.get(i, i)) != i:
            parent[i] = parent.get(up, up)
            i = up
        return i

    links = []
    rows = np.arange(len(fp))
    lag = 1
    while len(rows := rows[rows + lag < len(fp)]) and len(rows := rows[group[rows] == group[rows + lag]]):
        for i in rows[_close(fp[rows], fp[rows + lag])].tolist():
            a, b = root(i), root(i + lag)
            if a != b:
                parent[max(a, b)] = min(a, b)
                links.append((i, i + lag))
        lag += 1
    return links


def _link_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links within cells; rows arrive sorted by cell, and a cell may span batches."""
    held = [np.zeros(0, np.int64), np.zeros(0, np.int64)]

    def linked(cell: np.ndarray, fp: np.ndarray) -> Iterator[pa.RecordBatch]:
        pairs = np.array(_links(cell, fp.view(np.uint64)), np.int64).reshape(-1, 2)
        if len(pairs):
            yield pa.RecordBatch.from_arrays([pa.array(fp[pairs[:, k]]) for k in (0, 1)], ["a", "b"])

    for batch in batches:
        if not batch.num_rows:
            continue
        cell, fp = (
            np.concatenate([old, batch.column(i).to_numpy(zero_copy_only=False)]) for i, old in enumerate(held)
        )
        cut = int(np.searchsorted(cell, cell[-1]))
        yield from linked(cell[:cut], fp[:cut])
        held = [cell[cut:], fp[cut:]]
    yield from linked(*held)


def fingerprint_links(distinct: DataFrame) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints (fp) within MAX_BITS of each other."""
    cells = distinct.select("fp").mapInArrow(_cells, "cell bigint, fp bigint")
    large = materialize(
        cells.groupBy("cell").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > TILE), "large-cells"
    )
    tiles = F.ceil(F.col("n") / TILE).cast("long")
    own = F.pmod(F.xxhash64("fp"), tiles)
    pairs = F.transform(
        F.sequence(F.lit(0).cast("long"), tiles - 1),
        lambda other: F.xxhash64("cell", F.least(other, own), F.greatest(other, own)),
    )
    tiled = cells.join(large, "cell", "left").select(
        F.explode(F.when(F.col("n").isNull(), F.array("cell")).otherwise(pairs)).alias("cell"), "fp"
    )
    return tiled.repartition("cell").sortWithinPartitions("cell").mapInArrow(_link_cells, "a bigint, b bigint")


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, fingerprint, component_id) per document.

    Documents are linked when their fingerprints differ in at most MAX_BITS bits;
    component_id is the smallest id that links lead to, the own id included.  Texts
    without a word (null, empty, blank) have fingerprint zero and are linked like any other.
    Rows without an id get the component of their text; an empty table gives no rows.
    """
    marked = materialize(fingerprints(docs, id_col, text_col), "fingerprints")
    distinct = materialize(marked.groupBy("fp").agg(F.min("id").alias("first")), "distinct-fingerprints")
    groups = connected_components(fingerprint_links(distinct))
    named = distinct.join(groups.withColumnRenamed("node", "fp"), "fp", "left").select(
        "fp", "first", F.coalesce("component", "fp").alias("component")
    )
    named = materialize(named, "fingerprint-groups")
    smallest = named.groupBy("component").agg(F.min("first").alias("component_id"))
    # Written out, so that the last join can split the rows of a very common fingerprint.
    named = materialize(named.join(smallest, "component").select("fp", "component_id"), "named-fingerprints")
    return marked.join(named, "fp").select(
        F.col("id").alias(id_col),
        F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def document_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-copy groups of all documents."""
    return near_copies(read_documents(spark, tables_dir))
