"""The screen's summary figures for any choice of owner types, tiers and minimum score.

Scores are summarised once per owner type, tier and whole score: how many rows, the best score, and a
sketch each of the distinct owners and companies.  Summaries merge, so a choice is answered
from a few of them without reading the scores again, and those of new rows can be merged in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ownerlens.config import ENTITY, INDIVIDUAL
from ownerlens.operators.saved_screens import ALL_TIERS

# 2^14 registers: distinct counts are off by 0.8% as a rule.
SKETCH_BITS = 14
HIGHEST = 100


def score_summaries(scores: DataFrame) -> DataFrame:
    """One row per owner type, tier and whole score (``least``), at most 808 of them."""
    return scores.groupBy(
        "owner_type", "capacity_tier", F.floor("capacity_signal_score").cast("int").alias("least")
    ).agg(
        F.count(F.lit(1)).alias("records"),
        F.max("capacity_signal_score").alias("top_score"),
        F.hll_sketch_agg("person_name", SKETCH_BITS).alias("owners"),
        F.hll_sketch_agg("company_name", SKETCH_BITS).alias("companies"),
    )


def _merged(summaries: DataFrame, *keys: str) -> DataFrame:
    return summaries.groupBy(*keys).agg(
        F.sum("records").alias("records"),
        F.max("top_score").alias("top_score"),
        F.hll_union_agg("owners").alias("owners"),
        F.hll_union_agg("companies").alias("companies"),
    )


def choice_metrics(summaries: DataFrame) -> DataFrame:
    """(owner_types, tiers, minimum, records, unique_owners, unique_companies, top_score) of every choice.

    ``owner_types`` is one type or ``both``; ``tiers`` has the numbers of the chosen tiers, as in ``134``.
    Records and top score are exact, the distinct counts are estimates.  A choice without rows has
    zeros and no top score.
    """
    every = F.explode(F.sequence(F.lit(0), "least")).alias("minimum")
    parts = summaries.select("*", every).drop("least")
    from_minimum = _merged(parts, "owner_type", "capacity_tier", "minimum")

    types = [(ENTITY, [ENTITY]), (INDIVIDUAL, [INDIVIDUAL]), ("both", [ENTITY, INDIVIDUAL])]
    chosen = [[i for i in range(4) if mask >> i & 1] for mask in range(1, 16)]
    choices = [
        (name, "".join(str(i + 1) for i in tiers), owner_type, ALL_TIERS[i])
        for name, owner_types in types
        for tiers in chosen
        for owner_type in owner_types
        for i in tiers
    ]
    wanted = summaries.sparkSession.createDataFrame(
        choices, "owner_types string, tiers string, owner_type string, capacity_tier string"
    )
    minima = F.explode(F.sequence(F.lit(0), F.lit(HIGHEST))).alias("minimum")
    # A row for each part of each choice, most of them absent from the scores.
    held = wanted.select("*", minima).join(from_minimum, ["owner_type", "capacity_tier", "minimum"], "left")
    found = _merged(held, "owner_types", "tiers", "minimum")
    distinct = lambda sketch: F.when(F.col("records") > 0, F.hll_sketch_estimate(sketch)).otherwise(0).cast("long")
    return found.select(
        "owner_types", "tiers", F.col("minimum").cast("long").alias("minimum"),
        F.coalesce("records", F.lit(0)).cast("long").alias("records"),
        distinct("owners").alias("unique_owners"), distinct("companies").alias("unique_companies"), "top_score",
    )
