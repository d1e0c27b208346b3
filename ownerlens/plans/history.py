"""Per-quarter score history and quarter-over-quarter trend.

Each quarter (from the filing date of the submission) is scored as its own
population, all quarters in one pass: the quarter is one more grouping key of
the rollup and a partition key of the percentile ranking.  The history table
is partitioned by quarter and written with dynamic partition overwrite, so
rescoring a quarter replaces exactly that quarter's rows and a rerun gives the
same table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ownerlens import workspace
from ownerlens.operators.reports import parse_filing_date
from ownerlens.operators.scoring import score_owner_companies
from ownerlens.plans import sqlparts as sql
from ownerlens.plans.scoring import tables_key
from ownerlens.schemas import KEYS
from ownerlens.sources.tables import read_filing_tables

HISTORY_SCHEMA = T.StructType(
    [T.StructField(k, T.StringType()) for k in KEYS]
    + [
        T.StructField("capacity_signal_score", T.DoubleType()),
        T.StructField("capacity_tier", T.StringType()),
        T.StructField("quarter", T.StringType()),
    ]
)


def quarter_of(filing_date: Column) -> Column:
    """'YYYYQn' of a DD-MON-YYYY date; null when the date does not parse."""
    d = parse_filing_date(filing_date)
    return F.concat(F.year(d).cast("string"), F.lit("Q"), F.quarter(d).cast("string"))


def quarterly_scores(submission: DataFrame, owners: DataFrame, trans: DataFrame) -> DataFrame:
    """Scores of every quarter, each quarter ranked as its own population."""
    dated = submission.withColumn("quarter", quarter_of(F.col("filing_date"))).where(
        F.col("quarter").isNotNull()
    )
    scored = score_owner_companies(dated, owners, trans, by=("quarter",))
    return scored.select("quarter", *KEYS, "capacity_signal_score", "capacity_tier")


def merge_history(quarterly: DataFrame, path: str) -> None:
    """Replace the rescored quarters' partitions of the history table."""
    # No repartition by quarter first: one quarter may hold most rows, and
    # each task writes its own files into the quarter folders it touches.
    (
        quarterly.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("quarter")
        .parquet(path)
    )


def read_history(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(HISTORY_SCHEMA).parquet(path).select(
        "quarter", *KEYS, "capacity_signal_score", "capacity_tier"
    )


def history_path(spark: SparkSession, tables_dir: str) -> str:
    return f"{workspace.job_dir(spark, 'score_history')}/{tables_key(tables_dir)}"


def upsert_scores_history(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Rescore every quarter of the folder and merge it into the history."""
    t = read_filing_tables(spark, tables_dir)
    path = output or history_path(spark, tables_dir)
    merge_history(quarterly_scores(t.submission, t.reporting_owner, t.nonderiv_trans), path)
    return read_history(spark, path)


def score_trend(history: DataFrame) -> DataFrame:
    """Score change of each key between the two latest quarters present.

    The two quarters are scalar subqueries; the comparison is one join on the
    keys of two quarter slices.
    """
    later = history.select(F.max("quarter")).scalar()
    earlier = history.where(F.col("quarter") < later).select(F.max("quarter")).scalar()
    a = history.where(F.col("quarter") == earlier).select(
        *KEYS, F.col("capacity_signal_score").alias("earlier_score")
    )
    b = history.where(F.col("quarter") == later).select(
        *KEYS, F.col("capacity_signal_score").alias("later_score")
    )
    return a.join(b, list(KEYS)).select(
        *KEYS,
        "earlier_score",
        "later_score",
        (F.col("later_score") - F.col("earlier_score")).alias("change"),
    )


def quarter_score_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return score_trend(upsert_scores_history(spark, tables_dir))


# ---------------------------------------------------------------------------
# DuckDB statements of what the jobs above return.

UPSERT_SCORES_HISTORY_SQL = sql.with_scores(
    "SELECT quarter, person_name, owner_type, company_name, ticker, capacity_signal_score, "
    "capacity_tier FROM scores",
    by_quarter=True,
)

QUARTER_SCORE_TREND_SQL = sql.with_scores(
    """SELECT a.person_name, a.owner_type, a.company_name, a.ticker,
       a.capacity_signal_score AS earlier_score, b.capacity_signal_score AS later_score,
       b.capacity_signal_score - a.capacity_signal_score AS change
FROM scores a JOIN scores b
  ON a.person_name = b.person_name AND a.owner_type = b.owner_type
 AND a.company_name = b.company_name AND a.ticker = b.ticker
WHERE b.quarter = (SELECT max(quarter) FROM scores)
  AND a.quarter = (SELECT max(quarter) FROM scores WHERE quarter < (SELECT max(quarter) FROM scores))""",
    by_quarter=True,
)
