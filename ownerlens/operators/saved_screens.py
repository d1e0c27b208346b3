"""Many saved screens over one scored table, tested in a single pass.

Every scored row is tested against all screens at once and listed under each that keeps
it, so the scores are read once for any number of screens.  Rows are numbered best first
within their screen.  One screen may keep most of the table, so the numbering sorts by ranges of
(screen, order) in parallel and adds up how many rows of a screen the earlier ranges hold.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ownerlens.config import BOTTOM_TIER, ENTITY, INDIVIDUAL, TIERS
from ownerlens.operators.scoring import best_first_columns
from ownerlens.operators.screening import DEFAULT_MIN_SCORE, matches, selected
from ownerlens.workspace import materialize

ALL_TIERS = (*(label for _, label in TIERS), BOTTOM_TIER)


@dataclass(frozen=True)
class Screen:
    """A named choice of owner types, tiers, minimum score and search terms (regular expressions)."""

    name: str
    owner_types: Sequence[str] = (INDIVIDUAL, ENTITY)
    tiers: Sequence[str] = ALL_TIERS
    min_score: float = DEFAULT_MIN_SCORE
    person: str = ""
    company: str = ""
    ticker: str = ""


def screened_rows(scores: DataFrame, screens: Sequence[Screen]) -> DataFrame:
    """``screen``, ``position`` (from 1) and all score columns, for each screen that keeps a row.

    A row may be kept by several screens; a screen that keeps nothing has no rows.
    """
    kept = [
        F.when(
            selected(s.owner_types, s.tiers, s.min_score) & matches(s.person, s.company, s.ticker), F.lit(s.name)
        )
        for s in screens
    ]
    names = F.array_compact(F.array(*kept)) if kept else F.array().cast("array<string>")
    listed = scores.select(F.explode(names).alias("screen"), *scores.columns)

    ranges = int(scores.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = [F.col("screen"), *best_first_columns()]
    part = F.spark_partition_id()
    placed = listed.repartitionByRange(ranges, *order).sortWithinPartitions(*order)
    placed = materialize(
        placed.withColumns({"__part": part, "__row": F.monotonically_increasing_id()}), "screened-rows"
    )
    sizes = placed.groupBy("screen", "__part").agg(F.min("__row").alias("__first"), F.count(F.lit(1)).alias("__rows"))
    earlier = Window.partitionBy("screen").orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    # At most one row for each screen and range.
    starts = sizes.select("screen", "__part", "__first", F.coalesce(F.sum("__rows").over(earlier), F.lit(0)).alias("__before"))
    position = (F.col("__before") + F.col("__row") - F.col("__first") + 1).cast("long")
    return placed.join(starts, ["screen", "__part"]).select("screen", position.alias("position"), *scores.columns)
