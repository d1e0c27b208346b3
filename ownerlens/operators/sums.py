"""Totals of money per group that are exact whatever the size of the values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ownerlens.functions.numbers import exact, total_of_ranges, value_range


def grouped_totals(
    rows: DataFrame,
    keys: tuple[str, ...],
    value: str,
    total: str,
    counts: dict[str, Column],
    maxima: dict[str, str] | None = None,
) -> DataFrame:
    """``keys``, the ``total`` of ``value``, and counts and maxima, one row per group.

    Values are summed apart for each range of sizes.  Nearly all rows are in one range, so
    the second aggregation has hardly more rows to read than it returns.
    """
    maxima = maxima or {}
    ranged = rows.withColumn("__range", value_range(F.col(value)))
    parts = ranged.groupBy(*keys, "__range").agg(
        F.sum(exact(value, F.col("__range"))).alias("__part"),
        *[F.count(c).alias(n) for n, c in counts.items()],
        *[F.max(c).alias(n) for n, c in maxima.items()],
    )
    ranges = F.collect_list(F.struct(F.col("__range").alias("range"), F.col("__part").alias("part")))
    return parts.groupBy(*keys).agg(
        total_of_ranges(ranges).alias(total),
        *[F.sum(n).alias(n) for n in counts],
        *[F.max(n).alias(n) for n in maxima],
    )
