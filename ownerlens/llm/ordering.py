"""Positions in a total order, without sorting a whole table in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ownerlens.workspace import materialize


def numbered(rows: DataFrame, *order: Column) -> DataFrame:
    """``rows`` with their position (0, 1, ...) in the given order.

    Rows are range-partitioned and sorted; each partition numbers its own rows,
    and a running total over one row per partition gives the offsets.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    part = F.spark_partition_id()
    local = F.monotonically_increasing_id() - F.shiftleft(part.cast("long"), 33)
    placed = rows.repartitionByRange(parts, *order).sortWithinPartitions(*order)
    placed = materialize(placed.withColumns({"part": part, "local": local}), "numbered")
    sizes = placed.groupBy("part").agg(F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    offsets = sizes.select("part", F.coalesce(before, F.lit(0)).alias("offset"))
    # One row per shuffle partition.
    return placed.join(F.broadcast(offsets), "part").select(
        *rows.columns, (F.col("offset") + F.col("local")).alias("position")
    )
