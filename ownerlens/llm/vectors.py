"""Vectors of an Arrow list column as numpy blocks, and sums of matrices over a whole table."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Numbers in one block: 4 MB as doubles, however long the vectors are.
BLOCK = 1 << 19
# Tasks that add up what all others found; the driver adds up as many matrices.
MERGERS = 8


def common_length(rows: DataFrame, column: str) -> int:
    """The length that most vectors have (the longest of equally common ones); 0 without any."""
    sizes = rows.where(F.col(column).isNotNull()).groupBy(F.size(column).alias("n")).count()
    top = sizes.where("n > 0").orderBy(F.desc("count"), F.desc("n")).first()
    return top.n if top else 0


def vector_blocks(column: pa.Array, width: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(row numbers, vectors as doubles) of the rows whose vector is finite throughout.

    Null vectors, vectors of another length than ``width`` and those with a null, NaN
    or infinite entry are left out.
    """
    column = column.cast(pa.large_list(pa.float64()))
    offsets = np.asarray(column.offsets)
    entries = column.values.to_numpy(zero_copy_only=False)
    rows = np.flatnonzero(column.is_valid().to_numpy(zero_copy_only=False) & (np.diff(offsets) == width))
    step = max(1, BLOCK // max(width, 1))
    for at in range(0, len(rows), step):
        part = rows[at : at + step]
        found = entries[offsets[part][:, None] + np.arange(width)]
        whole = np.isfinite(found).all(axis=1)
        yield part[whole], found[whole]


def summed(rows: DataFrame, column: str, width: int, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``part(block)``, a matrix of fixed shape, over all blocks of vectors.

    Each task adds up its own blocks.  A few tasks then add up the rows of those matrices, one at a
    time, so nothing holds more than ``MERGERS`` matrices however many tasks read the table.
    Whole numbers stay exact.
    """
    shape = part(np.zeros((0, width)))
    kind = "bigint" if shape.dtype.kind == "i" else "double"

    def lines(total: np.ndarray) -> pa.RecordBatch:
        ends = np.arange(len(total) + 1, dtype=np.int32) * total.shape[1]
        cells = pa.ListArray.from_arrays(ends, total.ravel())
        return pa.RecordBatch.from_arrays([pa.array(np.arange(len(total), dtype=np.int32)), cells], ["line", "cells"])

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros_like(shape)
        for batch in batches:
            for _, block in vector_blocks(batch.column(0), width):
                total += part(block)
        yield lines(total)

    def added(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        total = np.zeros_like(shape)
        for batch in batches:
            cells = batch.column(1).flatten().to_numpy().reshape(-1, shape.shape[1])
            np.add.at(total, batch.column(0).to_numpy(), cells)
        return total

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield lines(added(batches))

    schema = f"line int, cells array<{kind}>"
    found = rows.select(column).mapInArrow(partial, schema).repartition(MERGERS).mapInArrow(merged, schema)
    return added(found.toArrow().to_batches())
