"""From rollup and percentiles to the 22-column scores table, and its order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ownerlens.config import DEFAULT_RULES, ScoringRules
from ownerlens.functions.scoring import (
    capacity_score,
    capacity_tier,
    entity_adjustment,
    why_surfaced,
)
from ownerlens.operators.ranking import approx_percentile_ranks, percentile_ranks
from ownerlens.operators.rollup import owner_company_rollup, with_large_values
from ownerlens.schemas import SCORE_COLUMNS
from ownerlens.workspace import materialize


def add_scores(ranked: DataFrame, rules: ScoringRules = DEFAULT_RULES) -> DataFrame:
    """Adjustment, score, tier and explanation on a ranked rollup."""
    with_adj = ranked.withColumn("owner_type_adjustment", entity_adjustment(F.col("owner_type"), rules))
    with_score = with_adj.withColumn(
        "capacity_signal_score",
        capacity_score(
            F.col("reported_value_pct"),
            F.col("open_market_value_pct"),
            F.col("max_transaction_pct"),
            F.col("activity_pct"),
            F.col("role_pct"),
            F.col("owner_type_adjustment"),
            rules,
        ),
    )
    return with_score.select(
        "*",
        capacity_tier(F.col("capacity_signal_score"), rules).alias("capacity_tier"),
        why_surfaced(
            F.col("owner_type"),
            F.col("total_reported_transaction_value"),
            F.col("max_transaction_value"),
            F.col("open_market_transaction_value"),
            F.col("role_score"),
            F.col("filing_count"),
            rules,
        ).alias("why_surfaced"),
    )


def written_rollup(
    submission: DataFrame,
    owners: DataFrame,
    trans: DataFrame,
    rules: ScoringRules = DEFAULT_RULES,
    by: tuple[str, ...] = (),
) -> DataFrame:
    """The rollup with all its sums, written out and read back."""
    tables = (submission, owners, trans, rules, tuple(by))
    rollup = materialize(owner_company_rollup(*tables), "rollup")
    summed = with_large_values(rollup, *tables)
    return rollup if summed is rollup else materialize(summed, "rollup")


def score_owner_companies(
    submission: DataFrame,
    owners: DataFrame,
    trans: DataFrame,
    rules: ScoringRules = DEFAULT_RULES,
    approximate: bool = False,
    by: tuple[str, ...] = (),
) -> DataFrame:
    """The scores table (unordered): rollup, percentiles, score, tier, why.

    With ``by`` (columns such as a quarter, see ``owner_company_rollup``), each group is scored
    as its own population in the same pass.
    """
    # Every ranking branch reads the rollup, each needing different columns,
    # so Spark could not share one computation of it: write it once.
    rollup = written_rollup(submission, owners, trans, rules, by)
    if approximate:
        ranked = approx_percentile_ranks(rollup)
    else:
        ranked = percentile_ranks(rollup, by=tuple(by))
    return add_scores(ranked, rules).select(*by, *SCORE_COLUMNS)


TIE_ORDER = ("person_name", "company_name", "ticker")


def best_first(scores: DataFrame) -> DataFrame:
    """Scores ordered best first; ties by person, company, ticker ascending."""
    return scores.orderBy(*best_first_columns())


def best_first_columns() -> list[Column]:
    """Sort order of scored rows: strongest first, then by name, company and ticker."""
    return [F.col("capacity_signal_score").desc(), *[F.col(c).asc() for c in TIE_ORDER]]


def rank_records(scores: DataFrame) -> DataFrame:
    """The four keys, score and a gap-free position 1..N in best-first order.

    A global ``row_number`` window would sort every row in one task.  Instead
    the rows are range-partitioned on the full sort key (unique per row, so
    partitions stay balanced however scores tie), sorted within partitions and
    numbered locally; that numbering is written once so it is stable, and each
    partition's offset comes from a window over the per-partition counts (one
    row per partition), broadcast back.
    """
    spark = scores.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    keyed = scores.select(
        "person_name", "owner_type", "company_name", "ticker", "capacity_signal_score"
    )
    ordered = keyed.repartitionByRange(parts, *best_first_columns()).sortWithinPartitions(
        *best_first_columns()
    )
    pid = F.spark_partition_id().cast("long")
    local = F.monotonically_increasing_id() - F.shiftleft(pid, 33)
    staged = materialize(
        ordered.select("*", pid.alias("__p"), local.alias("__i")), "rank_records"
    )
    counts = staged.groupBy("__p").agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.select(
        "__p",
        F.coalesce(
            F.sum("__n").over(Window.orderBy("__p").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("__off"),
    )
    return staged.join(F.broadcast(offsets), "__p").select(
        "person_name",
        "owner_type",
        "company_name",
        "ticker",
        "capacity_signal_score",
        (F.col("__off") + F.col("__i") + F.lit(1)).cast("long").alias("position"),
    )


def top_records(scores: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` best rows with all columns and their position (top-k sort)."""
    top = best_first(scores).limit(k)
    # At most k rows reach this window.
    w = Window.orderBy(*best_first_columns())
    return top.withColumn("position", F.row_number().over(w).cast("long"))


def write_scores_table(scores: DataFrame, path: str) -> None:
    """Replace the scores table at ``path``, stored best score first."""
    best_first(scores).write.mode("overwrite").parquet(path)


def read_scores_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)
