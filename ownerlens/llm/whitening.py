"""Whitening of embedding vectors by shifted Cholesky QR.

Vectors are first put on a grid of 1/256, so that sums over them are exact and equal vectors
are one.  Components are found over the distinct grid vectors, each once: copies, however
many, don't bend them.

The centred vectors are the rows of a tall matrix A.  A pass over the table adds up the Gram
matrix of the rows, whose Cholesky factor turns the rows, by triangular solves, into nearly
orthogonal ones; the next pass does the same to those.  The first Gram matrix squares the condition of
A and may lose its definiteness to rounding, so a small multiple of the identity is added to
it.  The factors multiply to R with A = QR, and the singular values and vectors of R are those
of A, without the loss that an eigensolver on the covariance would have.  Only matrices of the vectors'
width squared leave the tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ownerlens.llm.vectors import common_length, summed, vector_blocks
from ownerlens.sources.tables import table_path
from ownerlens.workspace import materialize

GRID = 256
COMPONENTS = 4
MAX_PASSES = 8
# Grid values beyond this would not fit a long.
LARGEST = 2.0**62


@dataclass
class Whitener:
    """What it takes to whiten a vector: ``directions`` has a column for each component."""

    count: int
    sums: list[int]
    directions: np.ndarray
    scales: np.ndarray
    explained: np.ndarray
    # Largest entry of the covariance of whitened vectors, less the identity.
    identity_error: float = 0.0

    def centred(self, grid: np.ndarray) -> np.ndarray:
        """Grid vectors less the mean, whose whole part is taken off before anything is rounded."""
        whole = np.array([s // self.count for s in self.sums], np.int64)
        rest = np.array([s % self.count for s in self.sums], np.float64)
        return (grid.astype(np.int64) - whole) - rest / self.count

    def whitened(self, grid: np.ndarray) -> np.ndarray:
        return self.centred(grid) @ self.directions / self.scales

    def deviations(self, grid: np.ndarray) -> list[int]:
        """Squared distance from the sums over all rows, as if each vector stood in every row; exact."""
        n = self.count
        whole = np.array([s // n for s in self.sums], np.int64)
        rest = np.array([s % n for s in self.sums], np.int64)
        off = grid.astype(np.int64) - whole
        furthest = int(np.abs(off).max(initial=1))
        if furthest * max(furthest, n) * off.shape[1] >= 1 << 62:
            off, rest = off.astype(object), rest.astype(object)
        squares, cross = (off * off).sum(axis=1), (off * rest).sum(axis=1)
        last = sum(int(r) ** 2 for r in rest)
        return [n * n * int(s) - 2 * n * int(c) + last for s, c in zip(squares, cross)]


def _grid_blocks(column: pa.Array, width: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(row numbers, grid vectors) of usable rows."""
    for rows, block in vector_blocks(column, width):
        grid = np.floor(block * GRID)
        fits = (np.abs(grid) < LARGEST).all(axis=1)
        yield rows[fits], grid[fits].astype(np.int64)


def _on_grid(rows: DataFrame, column: str, width: int) -> DataFrame:
    """The grid vector (x) of every usable row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, grid in _grid_blocks(batch.column(0), width):
                ends = np.arange(len(grid) + 1, dtype=np.int32) * width
                yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(ends, grid.ravel())], ["x"])

    return rows.select(column).mapInArrow(run, "x array<bigint>")


def _sums(grid: np.ndarray) -> np.ndarray:
    """Per dimension the sums of the upper and lower halves of the values, and the number of rows."""
    x = grid.astype(np.int64)
    return np.stack([(x >> 32).sum(axis=0), (x & 0xFFFFFFFF).sum(axis=0), np.full(x.shape[1], len(x))])


def _orthogonal(centred: np.ndarray, factors: list[np.ndarray]) -> np.ndarray:
    """Rows, as columns, after a triangular solve with each factor so far."""
    q = centred.T
    for r in factors:
        q = np.linalg.solve(r.T, q)
    return q


def _next_factor(gram: np.ndarray, first: bool, n: int) -> np.ndarray:
    """Upper Cholesky factor of a Gram matrix, shifted where rounding may have made it indefinite."""
    width, eps = len(gram), np.finfo(float).eps
    shift = 0.0
    if first:
        shift = 11 * (n * width + width * (width + 1)) * eps * np.linalg.norm(gram, 2)
    elif np.linalg.eigvalsh(gram)[0] < 100 * width * eps:
        # Some direction has hardly any length, as when vectors vary in fewer dimensions than they have.
        shift = 100 * width * eps
    return np.linalg.cholesky(gram + shift * np.eye(width)).T


def fit_whitener(rows: DataFrame, column: str, width: int, components: int = COMPONENTS) -> Whitener | None:
    """Components of the distinct grid vectors by falling variance; None if the vectors don't vary.

    There are fewer than ``components`` where the vectors vary in fewer dimensions.
    """
    fit = materialize(_on_grid(rows, column, width).distinct(), "grid-vectors")
    high, low, counts = summed(fit, "x", width, _sums).tolist()
    n = counts[0]
    if n < 2:
        return None
    found = Whitener(n, [(h << 32) + v for h, v in zip(high, low)], np.eye(width), np.ones(1), np.ones(1))
    factors: list[np.ndarray] = []
    while True:

        def gram(grid: np.ndarray) -> np.ndarray:
            q = _orthogonal(found.centred(grid), factors)
            return q @ q.T

        met = summed(fit, "x", width, gram)
        # Done when every direction has length one, or none where vectors don't vary.
        if len(factors) == MAX_PASSES or (factors and np.abs(met @ met - met).max() < 1e-13 * width):
            break
        factors.append(_next_factor(met, not factors, n))
    r = np.linalg.multi_dot([*reversed(factors), np.eye(width)])
    # What the last pass found is left of each direction takes the shifts out again.
    left, turn = np.linalg.eigh(met)
    r = np.sqrt(np.maximum(left, 0))[:, None] * (turn.T @ r)
    _, lengths, directions = np.linalg.svd(r)
    keep = np.flatnonzero(lengths > lengths[0] * np.finfo(float).eps * max(n, width))[:components]
    directions = directions[keep].T
    # Of the two unit vectors of a component, the one whose largest entry is positive.
    directions = directions * np.sign(directions[np.abs(directions).argmax(axis=0), np.arange(len(keep))])
    found = Whitener(
        n, found.sums, directions, lengths[keep] / np.sqrt(n), lengths[keep] ** 2 / (lengths**2).sum()
    )

    def moments(grid: np.ndarray) -> np.ndarray:
        w = found.whitened(grid)
        return np.vstack([w.T @ w, w.sum(axis=0)])

    *products, sums = summed(fit, "x", width, moments) / n
    found.identity_error = float(np.abs(products - np.outer(sums, sums) - np.eye(len(keep))).max())
    return found


def whiten(
    rows: DataFrame, id_col: str = "vec_id", column: str = "embedding", components: int = COMPONENTS
) -> DataFrame:
    """(id, component, n, deviation, whitened, explained, identity_error) per row and component.

    ``n`` counts the distinct grid vectors; ``deviation`` is the squared length of n times the
    grid vector less the sum of all; ``whitened`` is the vector's place along the component in
    standard deviations; ``explained`` is the component's share of the variance.

    Left out are rows whose vector is null, has a null, NaN or infinite entry, an entry of 2^54 or
    more, or another length than most.  Repeated rows and rows without an id are all returned.
    Equal variances put their components in either order.  Vectors that don't vary, a single one
    among them, and empty tables give no rows.
    """
    kind = rows.schema[id_col].dataType.simpleString()
    schema = (
        f"`{id_col}` {kind}, component int, n bigint, deviation decimal(38,0), whitened double, "
        "explained double, identity_error double"
    )
    width = common_length(rows, column)
    found = fit_whitener(rows, column, width, components) if width else None
    if found is None:
        return rows.sparkSession.createDataFrame([], schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = len(found.scales)
        for batch in batches:
            for at, grid in _grid_blocks(batch.column(1), width):
                each = np.repeat(np.arange(len(at)), count)
                far = pa.array([Decimal(x) for x in found.deviations(grid)], pa.decimal128(38, 0))
                columns = [
                    batch.column(0).take(pa.array(at[each])),
                    pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(at))),
                    pa.array(np.full(len(each), found.count)),
                    far.take(pa.array(each)),
                    pa.array(found.whitened(grid).ravel()),
                    pa.array(np.tile(found.explained, len(at))),
                    pa.array(np.full(len(each), found.identity_error)),
                ]
                yield pa.RecordBatch.from_arrays(
                    columns, [id_col, "component", "n", "deviation", "whitened", "explained", "identity_error"]
                )

    return rows.select(id_col, column).mapInArrow(run, schema)


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first four whitened components of every embedding.

    ``deviation`` is null where it exceeds a long, which takes tens of millions of distinct vectors.
    """
    found = whiten(spark.read.parquet(table_path(tables_dir, "embeddings")))
    return found.withColumn("deviation", F.expr("try_cast(deviation AS bigint)"))
