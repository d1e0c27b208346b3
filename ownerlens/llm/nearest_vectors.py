"""Nearest vectors by inner product, found through an inverted multi-index.

Both halves of the vectors are quantised by codebooks of their own, so a few centroids
for each half make many cells.  A query visits cells in the order of their summed distance (the
inner products of its halves with the two centroids, negated), which a heap over the two
sorted lists of centroids yields one by one, until the visited cells hold a set share of all vectors.
Their entries are then ranked by the exact inner product.

How large the share must be depends on how clustered the vectors are, so it is measured: a
bounded sample of rows is searched among all rows by brute force, and the share is the one
that finds ``RECALL`` of their true neighbours.  The codebooks are fitted to a bounded sample as
well; the index itself holds every vector.

Queries with similar nearest cells form a group, and a group's task ranks the entries of
every cell that one of its queries visits.  Entries are dealt to several segments, so a task
holds ``GROUP`` queries and about ``SEGMENT`` entries at most, also where one vector or one cell
makes up much of the table.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ownerlens.llm.vectors import common_length, vector_blocks
from ownerlens.sources.tables import table_path
from ownerlens.workspace import materialize

NEIGHBOURS = 20
QUERY_EVERY = 20
CENTROIDS = 32
RECALL = 0.95
# Rows that codebooks are fitted to, and rows whose true neighbours set the visited share.
FIT_ROWS = 16384
TRIAL_ROWS = 256
GROUP = 1 << 16
SEGMENT = 1 << 18
# Groups at least, so that small query sets still make several tasks.
GROUPS = 8
# Scores held at once when queries meet entries.
SCORES = 1 << 21

_FOUND = "query bigint, query_id bigint, row bigint, id bigint, score double"


@dataclass
class Codebooks:
    """Centroids of the first and of the second half of the vectors."""

    halves: tuple[np.ndarray, np.ndarray]

    def split(self, vectors: np.ndarray) -> list[np.ndarray]:
        return np.split(vectors, [self.halves[0].shape[1]], axis=1)

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """The cell of each vector: its nearest centroids, as one number."""
        first, second = (_nearest(part, half) for part, half in zip(self.split(vectors), self.halves))
        return first * len(self.halves[1]) + second

    def distances(self, vectors: np.ndarray) -> list[np.ndarray]:
        return [-part @ half.T for part, half in zip(self.split(vectors), self.halves)]


def _nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmax(points @ centres.T - (centres**2).sum(axis=1) / 2, axis=1)


def _centroids(points: np.ndarray, count: int, rounds: int = 12) -> np.ndarray:
    """Lloyd's k-means from evenly spaced distinct points."""
    distinct = np.unique(points, axis=0)
    centres = distinct[np.linspace(0, len(distinct) - 1, min(count, len(distinct))).astype(int)]
    for _ in range(rounds):
        at = _nearest(points, centres)
        sums = np.zeros_like(centres)
        np.add.at(sums, at, points)
        sizes = np.bincount(at, minlength=len(centres))
        centres = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centres)
    return centres


def fit_codebooks(sample: np.ndarray, centroids: int = CENTROIDS) -> Codebooks:
    first, second = np.split(sample, [sample.shape[1] // 2], axis=1)
    return Codebooks((_centroids(first, centroids), _centroids(second, centroids)))


def visited_cells(first: np.ndarray, second: np.ndarray, sizes: np.ndarray, least: float) -> list[int]:
    """Cells by rising summed distance until they hold ``least`` vectors; ``sizes`` counts those of each cell."""
    a, b = np.argsort(first, kind="stable").tolist(), np.argsort(second, kind="stable").tolist()
    near, far = np.sort(first).tolist(), np.sort(second).tolist()
    heap, held, cells = [(near[0] + far[0], 0, 0)], 0, []
    while heap and held < least:
        _, i, j = heapq.heappop(heap)
        if j + 1 < len(b):
            heapq.heappush(heap, (near[i] + far[j + 1], i, j + 1))
        if j == 0 and i + 1 < len(a):
            heapq.heappush(heap, (near[i + 1] + far[0], i + 1, 0))
        cell = a[i] * len(b) + b[j]
        if sizes[cell]:
            cells.append(cell)
            held += sizes[cell]
    return cells


def _usable(rows: DataFrame, width: int) -> DataFrame:
    """(row, id, vector, asks) of the rows that take part; ``row`` names each, also where ids repeat."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, block in vector_blocks(batch.column(1), width):
                at = pa.array(at[block.any(axis=1)])
                yield pa.RecordBatch.from_arrays([c.take(at) for c in batch.columns], ["id", "vector", "asks"])

    kind = rows.schema["vector"].dataType.simpleString()
    found = rows.where("id IS NOT NULL").mapInArrow(run, f"id bigint, vector {kind}, asks boolean")
    return materialize(found.withColumn("row", F.monotonically_increasing_id()), "vectors")


def _sample(vectors: DataFrame, rows: int, width: int, salt: int) -> tuple[np.ndarray, np.ndarray]:
    """(row numbers, vectors) of ``rows`` rows, the same ones each time."""
    chosen = vectors.orderBy(F.xxhash64("row", F.lit(salt)), "row").limit(rows).toArrow().combine_chunks()
    at = chosen["row"].to_numpy()
    return at, np.concatenate([b for c in chosen["vector"].chunks for _, b in vector_blocks(c, width)])


class _Best:
    """The ``k`` best entries of each query so far, ties to smaller ids."""

    def __init__(self, rows: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int):
        self.rows, self.ids, self.vectors, self.k = rows, ids, vectors, k
        self.least = np.full(len(rows), -np.inf)
        none = np.zeros(0, np.int64)
        # Query, score, id and row of each entry kept.
        self.kept = (none, np.zeros(0), none, none)

    def meet(self, rows: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> None:
        order = np.lexsort((rows, ids))
        rows, ids, vectors = rows[order], ids[order], vectors[order]
        step = max(1, SCORES // max(len(ids), 1))
        close = [self._close(at, step, rows, vectors) for at in range(0, len(self.rows), step)]
        query, entry = (np.concatenate(x) for x in zip(*close))
        score = np.zeros(len(query))
        for at in range(0, len(query), 8192):
            part = slice(at, at + 8192)
            # Products are added in one order for all pairs, so that equal vectors tie.
            score[part] = (self.vectors[query[part]] * vectors[entry[part]]).sum(axis=1)
        found = (query, score, ids[entry], rows[entry])
        query, score, ids, rows = (np.concatenate(x) for x in zip(self.kept, found))
        order = np.lexsort((rows, ids, -score, query))
        query = query[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        order, query, place = (x[place < self.k] for x in (order, query, place))
        self.kept = (query, score[order], ids[order], rows[order])
        last = place == self.k - 1
        self.least[query[last]] = self.kept[1][last]

    def _close(self, at: int, step: int, rows: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs that may be among the best: above the least score needed, and of ties the first k."""
        scores = self.vectors[at : at + step] @ vectors.T
        _, own, entry = np.intersect1d(self.rows[at : at + step], rows, return_indices=True)
        scores[own, entry] = -np.inf
        # Matrix products of equal vectors may differ in the last bits.
        close = (scores >= _below(self.least[at : at + step])[:, None]) & (scores > -np.inf)
        crowded = np.flatnonzero(close.sum(axis=1) > 2 * self.k)
        if len(crowded):
            least = np.partition(scores[crowded], -self.k, axis=1)[:, -self.k]
            close[crowded] &= scores[crowded] >= _below(least)[:, None]
            for i, edge in zip(crowded, least):
                if close[i].sum() > 2 * self.k:
                    tied = np.flatnonzero(close[i] & (scores[i] <= 2 * edge - _below(edge)))
                    close[i, tied[self.k :]] = False
        query, entry = np.nonzero(close)
        return query + at, entry

    def batch(self) -> pa.RecordBatch:
        query, score, ids, rows = self.kept
        columns = [self.rows[query], self.ids[query], rows, ids, score]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["query", "query_id", "row", "id", "score"])


def _below(score: np.ndarray) -> np.ndarray:
    """Slightly less than each score, by more than a matrix product may be off."""
    return np.where(np.isfinite(score), score - 1e-12 * np.abs(score) - 1e-300, score)


def _visited_share(
    vectors: DataFrame, books: Codebooks, sizes: np.ndarray, width: int, neighbours: int, recall: float
) -> float:
    """The share of all vectors that a query's cells must hold to find ``recall`` of its neighbours."""
    rows, trials = _sample(vectors, TRIAL_ROWS, width, 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = _Best(rows, rows, trials, neighbours)
        for batch in batches:
            for at, block in vector_blocks(batch.column(1), width):
                # Entries go by the number of their cell.
                best.meet(batch.column(0).to_numpy()[at], books.cells(block), block)
        yield best.batch()

    found = _ranked(vectors.select("row", "vector").mapInArrow(run, _FOUND), neighbours).toPandas()
    if found.empty:
        return 1.0
    held = {}
    for row, first, second in zip(rows.tolist(), *books.distances(trials)):
        far = (first[:, None] + second).ravel()
        order = np.argsort(far, kind="stable")
        held[row] = np.empty(len(far))
        held[row][order] = np.cumsum(sizes[order])
    needed = [held[query][cell] for query, cell in zip(found["query"], found["id"])]
    return float(np.quantile(needed, recall) / sizes.sum())


def _ranked(found: DataFrame, neighbours: int) -> DataFrame:
    order = Window.partitionBy("query").orderBy(F.desc("score"), "id", "row")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= neighbours)


def _with_cells(vectors: DataFrame, books: Codebooks, width: int) -> DataFrame:
    kind = vectors.schema["vector"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [books.cells(block) for _, block in vector_blocks(batch.column(2), width)]
            if found:
                cell = pa.array(np.concatenate(found), pa.int32())
                yield pa.RecordBatch.from_arrays([*batch.columns, cell], ["row", "id", "vector", "cell"])

    return vectors.select("row", "id", "vector").mapInArrow(run, f"row bigint, id bigint, vector {kind}, cell int")


def _counts(cells: DataFrame, books: Codebooks) -> np.ndarray:
    """How many rows each cell has."""
    counts = np.zeros(len(books.halves[0]) * len(books.halves[1]), np.int64)
    for cell, count in cells.groupBy("cell").count().toLocalIterator():
        counts[cell] = count
    return counts


def _in_groups(queries: DataFrame, sizes: np.ndarray, groups: int) -> DataFrame:
    """``queries`` dealt to groups of about equal size that follow the order of cells."""
    starts = np.cumsum(sizes) - sizes

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, cell = (batch.column(i).to_numpy() for i in (0, 3))
            # Queries of one cell are spread over its range by their row number.
            spread = (row.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)).astype(float) / 2.0**64
            place = (starts[cell] + spread * sizes[cell]) / sizes.sum()
            group = pa.array(np.minimum(place * groups, groups - 1).astype(np.int32))
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], group], ["row", "id", "vector", "group"])

    kind = queries.schema["vector"].dataType.simpleString()
    return queries.mapInArrow(run, f"row bigint, id bigint, vector {kind}, group int")


def _visits(queries: DataFrame, books: Codebooks, sizes: np.ndarray, least: float, width: int) -> DataFrame:
    """(cell, group) for every cell that a query of the group visits."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = batch.column(1).to_numpy()
            seen: dict[int, set[int]] = {}
            for at, block in vector_blocks(batch.column(0), width):
                for group, first, second in zip(groups[at].tolist(), *books.distances(block)):
                    seen.setdefault(group, set()).update(visited_cells(first, second, sizes, least))
            pairs = np.array([(c, g) for g, cells in seen.items() for c in cells], np.int32).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["cell", "group"])

    return queries.select("vector", "group").mapInArrow(run, "cell int, group int").distinct()


def _best_of_tiles(rows: DataFrame, width: int, neighbours: int) -> DataFrame:
    """The nearest entries of each query within its tiles.

    ``rows`` come as (tile, entry, row, id, vector), sorted, the queries of a tile before its entries.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile, asked, best = None, [], None
        for batch in batches:
            tiles, entry, row, ids = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(4))
            edges = np.flatnonzero((np.diff(tiles) != 0) | (np.diff(entry.astype(np.int8)) != 0)) + 1
            for start, stop in zip([0, *edges], [*edges, len(tiles)]):
                if start == stop:
                    continue
                if tiles[start] != tile:
                    if best:
                        yield best.batch()
                    tile, asked, best = tiles[start], [], None
                for at, block in vector_blocks(batch.column(4).slice(start, stop - start), width):
                    at = at + start
                    if not entry[start]:
                        asked.append((row[at], ids[at], block))
                    elif asked:
                        best = best or _Best(*(np.concatenate(x) for x in zip(*asked)), neighbours)
                        best.meet(row[at], ids[at], block)
        if best:
            yield best.batch()

    return rows.mapInArrow(run, _FOUND)


def nearest_vectors(
    rows: DataFrame,
    is_query: Column,
    id_col: str = "vec_id",
    column: str = "embedding",
    neighbours: int = NEIGHBOURS,
    recall: float = RECALL,
) -> DataFrame:
    """(query_id, rank, id, score) of the nearest rows of each row for which ``is_query`` holds.

    Scores are inner products in double precision; of equal ones the smaller id comes first.  A
    row is never its own neighbour.  Rows that repeat an id each count and are each searched for.  Rows take no
    part if they have no id, or a vector that is null, zero, not finite throughout or of another
    length than most.  Empty tables and queries that stand alone give no rows.
    """
    spark = rows.sparkSession
    rows = rows.select(
        F.col(id_col).cast("long").alias("id"), F.col(column).alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks")
    )
    width = common_length(rows, "vector")
    vectors = _usable(rows, width)
    total = vectors.count()
    if total == 0:
        return spark.createDataFrame([], f"query_id bigint, rank int, `{id_col}` bigint, score double")
    books = fit_codebooks(_sample(vectors, FIT_ROWS, width, 0)[1])
    index = _with_cells(vectors, books, width)
    sizes = _counts(index, books)
    share = _visited_share(vectors, books, sizes, width, neighbours, recall)

    asking = _with_cells(vectors.where("asks"), books, width)
    asking_sizes = _counts(asking, books)
    groups = max(GROUPS, -(-int(asking_sizes.sum()) // GROUP))
    segments = -(-total // SEGMENT)
    asking = _in_groups(asking, asking_sizes, groups)
    visits = _visits(asking, books, sizes, share * total, width)
    segment = F.pmod(F.xxhash64("row"), F.lit(segments))
    entries = index.join(visits, "cell").select(
        (F.col("group") * segments + segment).alias("tile"), F.lit(True).alias("entry"), "row", "id", "vector"
    )
    every_segment = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(segments - 1).cast("long")))
    queries = asking.withColumn("segment", every_segment).select(
        (F.col("group") * segments + F.col("segment")).alias("tile"), F.lit(False).alias("entry"), "row", "id", "vector"
    )
    tiles = queries.unionByName(entries).repartition("tile").sortWithinPartitions("tile", "entry")
    return _ranked(_best_of_tiles(tiles, width, neighbours), neighbours).select(
        "query_id", "rank", F.col("id").alias(id_col), "score"
    )


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    rows = spark.read.parquet(table_path(tables_dir, "embeddings"))
    return nearest_vectors(rows, F.col("vec_id") % QUERY_EVERY == 0)
