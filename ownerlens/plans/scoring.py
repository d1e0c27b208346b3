"""Scoring jobs over a folder of filing tables.

Each job takes a SparkSession and the folder holding ``submission``,
``reporting_owner`` and ``nonderiv_trans`` as Parquet, and returns a
DataFrame.  ``score_filings`` is the full build: it writes the scores table,
best score first, and returns it read back.
"""

from __future__ import annotations

import hashlib
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ownerlens import workspace
from ownerlens.config import DEFAULT_RULES, ScoringRules
from ownerlens.functions.classify import owner_type as owner_type_of
from ownerlens.functions.classify import role_score as role_score_of
from ownerlens.functions.classify import transaction_type as transaction_type_of
from ownerlens.functions.classify import value_buckets as value_buckets_of
from ownerlens.functions.numbers import lenient_number as lenient_number_of
from ownerlens.functions.numbers import transaction_value as transaction_value_of
from ownerlens.functions.scoring import entity_adjustment as entity_adjustment_of
from ownerlens.functions.scoring import why_surfaced as why_surfaced_of
from ownerlens.functions.text import display_name, display_ticker, missing
from ownerlens.operators import joins
from ownerlens.plans import sqlparts as sql
from ownerlens.operators.ranking import percentile_ranks as rank_percentiles
from ownerlens.operators.rollup import scored_keys
from ownerlens.operators.scoring import (
    rank_records as rank_records_of,
    score_owner_companies,
    top_records as top_records_of,
    write_scores_table,
    written_rollup,
)
from ownerlens.schemas import KEYS, PERCENTILES, SCORE_COLUMNS, SCORES, nullable
from ownerlens.sources.tables import read_filing_tables, read_table

log = logging.getLogger(__name__)


def tables_key(tables_dir: str) -> str:
    """Short stable id of an input folder, used to name its output folders."""
    return hashlib.sha1(tables_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]


def scores(spark: SparkSession, tables_dir: str, rules: ScoringRules = DEFAULT_RULES) -> DataFrame:
    """The 22-column scores of every owner-company pair (unordered)."""
    t = read_filing_tables(spark, tables_dir)
    return score_owner_companies(t.submission, t.reporting_owner, t.nonderiv_trans, rules)


def _rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_filing_tables(spark, tables_dir)
    return written_rollup(t.submission, t.reporting_owner, t.nonderiv_trans)


def report_scores(scored: DataFrame, k: int = 20) -> None:
    """Log the top rows and the owner-type and tier counts of a scores table."""
    for row in top_records_of(scored, k).collect():
        log.info("top %s: %s", row["position"], row.asDict())
    for row in scored.groupBy("owner_type").count().orderBy(F.desc("count")).collect():
        log.info("owner type %s: %s", row["owner_type"], row["count"])
    for row in scored.groupBy("capacity_tier").count().orderBy(F.desc("count")).collect():
        log.info("tier %s: %s", row["capacity_tier"], row["count"])


def score_filings(
    spark: SparkSession,
    tables_dir: str,
    output: str | None = None,
    report: bool = True,
    rules: ScoringRules = DEFAULT_RULES,
) -> DataFrame:
    """Score every owner-company pair and write the scores table.

    The table at ``output`` (by default a folder under the shared folder named
    for the input) is replaced, stored best score first, and returned read
    back.
    """
    path = output or f"{workspace.job_dir(spark, 'scores')}/{tables_key(tables_dir)}"
    write_scores_table(scores(spark, tables_dir, rules), path)
    written = spark.read.schema(nullable(SCORES)).parquet(path)
    if report:
        report_scores(written)
    return written


# ---------------------------------------------------------------------------
# Steps of the build, each over the whole input.


def join_owner_filings(spark: SparkSession, tables_dir: str) -> DataFrame:
    owners = read_table(spark, tables_dir, "reporting_owner")
    submission = read_table(spark, tables_dir, "submission")
    return joins.join_owner_filings(owners, submission)


def join_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_filing_tables(spark, tables_dir)
    owner_filings = joins.join_owner_filings(t.reporting_owner, t.submission)
    return joins.join_transactions(owner_filings, t.nonderiv_trans).select(*joins.JOINED_COLUMNS)


def owner_company_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _rollup(spark, tables_dir)


def percentile_ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rank_percentiles(_rollup(spark, tables_dir)).select(*KEYS, *PERCENTILES)


def capacity_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scores(spark, tables_dir).select(*KEYS, "capacity_signal_score")


def capacity_tier(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scores(spark, tables_dir).select(*KEYS, "capacity_signal_score", "capacity_tier")


def why_surfaced(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Why each row is listed, which takes its measures but no ranks."""
    measures = (
        "owner_type", "total_reported_transaction_value", "max_transaction_value",
        "open_market_transaction_value", "role_score", "filing_count",
    )
    return _rollup(spark, tables_dir).select(*KEYS, why_surfaced_of(*map(F.col, measures)).alias("why_surfaced"))


def _owner_companies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The keys of all scored rows; no transaction is read for them."""
    owners = read_table(spark, tables_dir, "reporting_owner")
    submission = read_table(spark, tables_dir, "submission")
    return scored_keys(submission, owners)


def entity_adjustment(spark: SparkSession, tables_dir: str) -> DataFrame:
    adjustment = entity_adjustment_of(F.col("owner_type")).alias("owner_type_adjustment")
    return _owner_companies(spark, tables_dir).select(*KEYS, adjustment)


def rank_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rank_records_of(scores(spark, tables_dir))


def top_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_records_of(scores(spark, tables_dir), 20).select(*SCORE_COLUMNS, "position")


def owner_type_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return (
        _owner_companies(spark, tables_dir)
        .groupBy("owner_type")
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.desc("count"), "owner_type")
    )


def tier_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return (
        scores(spark, tables_dir)
        .groupBy("capacity_tier")
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.desc("count"), "capacity_tier")
    )


# ---------------------------------------------------------------------------
# Column rules applied to the raw tables.


def lenient_number(spark: SparkSession, tables_dir: str) -> DataFrame:
    trans = read_table(spark, tables_dir, "nonderiv_trans")
    return trans.select(
        "nonderiv_trans_sk",
        lenient_number_of("trans_shares").alias("trans_shares_num"),
        lenient_number_of("trans_pricepershare").alias("trans_price_num"),
    )


def transaction_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    trans = read_table(spark, tables_dir, "nonderiv_trans")
    return trans.select(
        "nonderiv_trans_sk",
        transaction_value_of("trans_shares", "trans_pricepershare").alias("transaction_value"),
    )


def value_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    trans = read_table(spark, tables_dir, "nonderiv_trans")
    value = transaction_value_of("trans_shares", "trans_pricepershare")
    buckets = value_buckets_of("trans_code", value)
    return trans.select("nonderiv_trans_sk", *[c.alias(n) for n, c in buckets.items()])


def transaction_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    trans = read_table(spark, tables_dir, "nonderiv_trans")
    return trans.select(
        "nonderiv_trans_sk", "trans_code", transaction_type_of("trans_code").alias("transaction_type")
    )


def title_case_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct raw owner and issuer names with their grouping names."""
    owners = read_table(spark, tables_dir, "reporting_owner").select(
        F.lit("owner").alias("source"), F.col("rptownername").alias("raw")
    )
    issuers = read_table(spark, tables_dir, "submission").select(
        F.lit("issuer").alias("source"), F.col("issuername").alias("raw")
    )
    names = owners.unionByName(issuers).select(
        "source", F.when(~missing("raw"), F.col("raw")).alias("raw_name")
    )
    # Deduplicate first so each distinct name is title-cased once.
    return names.distinct().select("source", "raw_name", display_name("raw_name").alias("title_name"))


def upper_ticker(spark: SparkSession, tables_dir: str) -> DataFrame:
    submission = read_table(spark, tables_dir, "submission")
    return submission.select(
        "accession_number", "issuertradingsymbol", display_ticker("issuertradingsymbol").alias("ticker")
    )


def owner_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    owners = read_table(spark, tables_dir, "reporting_owner")
    names = owners.select(display_name("rptownername").alias("person_name")).distinct()
    return names.select("person_name", owner_type_of("person_name").alias("owner_type"))


def role_score(spark: SparkSession, tables_dir: str, rules: ScoringRules = DEFAULT_RULES) -> DataFrame:
    owners = read_table(spark, tables_dir, "reporting_owner")

    def opt(name: str):
        return F.col(name) if name in owners.columns else None

    return owners.select(
        "accession_number",
        "rptownercik",
        role_score_of(
            opt("rptowner_relationship"), opt("rptowner_title"), opt("rptowner_txt"), rules
        ).alias("role_score"),
    )


# ---------------------------------------------------------------------------
# DuckDB statements of what the jobs above return.

KEYS_SQL = "person_name, owner_type, company_name, ticker"

SCORE_FILINGS_SQL = sql.with_scores(f"SELECT {sql.SCORE_COLUMNS_SQL} FROM scores")

JOIN_OWNER_FILINGS_SQL = """
SELECT o.accession_number, o.rptownercik, o.rptownername, o.rptowner_relationship,
       o.rptowner_title, o.rptowner_txt, s.issuername, s.issuertradingsymbol
FROM reporting_owner o
LEFT JOIN submission s ON o.accession_number IS NOT DISTINCT FROM s.accession_number
"""

JOIN_TRANSACTIONS_SQL = """
SELECT o.accession_number, o.rptownername, s.issuername, s.issuertradingsymbol,
       o.rptowner_relationship, t.nonderiv_trans_sk, t.trans_code, t.trans_shares,
       t.trans_pricepershare
FROM reporting_owner o
LEFT JOIN submission s ON o.accession_number IS NOT DISTINCT FROM s.accession_number
LEFT JOIN nonderiv_trans t ON o.accession_number IS NOT DISTINCT FROM t.accession_number
"""

OWNER_COMPANY_ROLLUP_SQL = sql.with_scores(
    f"SELECT {KEYS_SQL}, total_reported_transaction_value, max_transaction_value, "
    "open_market_transaction_value, grant_award_value, option_exercise_value, gift_value, "
    "transaction_count, filing_count, role_score FROM rollup"
)

PERCENTILE_RANKS_SQL = sql.with_scores(
    f"SELECT {KEYS_SQL}, reported_value_pct, open_market_value_pct, max_transaction_pct, "
    "activity_pct, role_pct FROM ranked"
)

CAPACITY_SCORE_SQL = sql.with_scores(f"SELECT {KEYS_SQL}, capacity_signal_score FROM scores")
CAPACITY_TIER_SQL = sql.with_scores(
    f"SELECT {KEYS_SQL}, capacity_signal_score, capacity_tier FROM scores"
)
WHY_SURFACED_SQL = sql.with_scores(f"SELECT {KEYS_SQL}, why_surfaced FROM scores")
ENTITY_ADJUSTMENT_SQL = sql.with_scores(f"SELECT {KEYS_SQL}, owner_type_adjustment FROM scores")

RANK_RECORDS_SQL = sql.with_scores(
    f"SELECT {KEYS_SQL}, capacity_signal_score, row_number() OVER "
    "(ORDER BY capacity_signal_score DESC, person_name, company_name, ticker) AS position "
    "FROM scores"
)

TOP_RECORDS_SQL = sql.with_scores(
    f"SELECT * FROM (SELECT {sql.SCORE_COLUMNS_SQL}, row_number() OVER "
    "(ORDER BY capacity_signal_score DESC, person_name, company_name, ticker) AS position "
    "FROM scores) WHERE position <= 20"
)

OWNER_TYPE_DISTRIBUTION_SQL = sql.with_scores(
    "SELECT owner_type, count(*) AS count FROM scores GROUP BY owner_type"
)
TIER_DISTRIBUTION_SQL = sql.with_scores(
    "SELECT capacity_tier, count(*) AS count FROM scores GROUP BY capacity_tier"
)

LENIENT_NUMBER_SQL = (
    f"SELECT nonderiv_trans_sk, {sql.number('trans_shares')} AS trans_shares_num, "
    f"{sql.number('trans_pricepershare')} AS trans_price_num FROM nonderiv_trans"
)
TRANSACTION_VALUE_SQL = (
    f"SELECT nonderiv_trans_sk, {sql.value('trans_shares', 'trans_pricepershare')} "
    "AS transaction_value FROM nonderiv_trans"
)
_V = sql.value("trans_shares", "trans_pricepershare")
VALUE_BUCKETS_SQL = (
    f"SELECT nonderiv_trans_sk, {sql.bucket('trans_code', _V, sql.OPEN_MARKET)} AS open_market_value, "
    f"{sql.bucket('trans_code', _V, sql.GRANT)} AS grant_award_value, "
    f"{sql.bucket('trans_code', _V, sql.OPTION)} AS option_exercise_value, "
    f"{sql.bucket('trans_code', _V, sql.GIFT)} AS gift_value FROM nonderiv_trans"
)
TRANSACTION_TYPE_SQL = (
    f"SELECT nonderiv_trans_sk, trans_code, {sql.transaction_type('trans_code')} AS transaction_type "
    "FROM nonderiv_trans"
)
TITLE_CASE_NAMES_SQL = f"""
SELECT DISTINCT source, raw_name, {sql.display_name('raw_name')} AS title_name FROM (
  SELECT 'owner' AS source, CASE WHEN {sql.missing('rptownername')} THEN NULL ELSE rptownername END AS raw_name
  FROM reporting_owner
  UNION ALL
  SELECT 'issuer', CASE WHEN {sql.missing('issuername')} THEN NULL ELSE issuername END FROM submission
)
"""
UPPER_TICKER_SQL = (
    "SELECT accession_number, issuertradingsymbol, "
    f"{sql.display_ticker('issuertradingsymbol')} AS ticker FROM submission"
)
OWNER_TYPE_SQL = f"""
SELECT person_name, {sql.owner_type('person_name')} AS owner_type
FROM (SELECT DISTINCT {sql.display_name('rptownername')} AS person_name FROM reporting_owner)
"""
ROLE_SCORE_SQL = (
    "SELECT accession_number, rptownercik, "
    f"{sql.role_score('rptowner_relationship', 'rptowner_title', 'rptowner_txt')} AS role_score "
    "FROM reporting_owner"
)
