"""Report jobs over a tables folder: data quality and score summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ownerlens.operators import reports as ops
from ownerlens.plans import sqlparts as sql
from ownerlens.operators.scoring import score_owner_companies
from ownerlens.plans.scoring import scores
from ownerlens.sources.tables import read_filing_tables, read_table


def filings_without_owner(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_filing_tables(spark, tables_dir)
    return ops.filings_without_owner(t.submission, t.reporting_owner, t.nonderiv_trans)


def orphan_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_filing_tables(spark, tables_dir)
    return ops.orphan_transactions(t.submission, t.reporting_owner, t.nonderiv_trans)


def filings_without_submission(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_filing_tables(spark, tables_dir)
    return ops.filings_without_submission(t.submission, t.reporting_owner, t.nonderiv_trans)


def duplicate_row_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_filing_tables(spark, tables_dir)
    return ops.duplicate_row_report(t.submission, t.reporting_owner, t.nonderiv_trans)


def unparseable_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.unparseable_amounts(read_table(spark, tables_dir, "nonderiv_trans"))


def filing_fanout(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_filing_tables(spark, tables_dir)
    return ops.filing_fanout(t.submission, t.reporting_owner, t.nonderiv_trans)


def transaction_type_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.transaction_type_summary(read_table(spark, tables_dir, "nonderiv_trans"))


def company_signal_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.company_signal_summary(scores(spark, tables_dir))


def case_variant_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.case_variant_names(read_table(spark, tables_dir, "reporting_owner"))


def spacing_variant_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.spacing_variant_names(read_table(spark, tables_dir, "reporting_owner"))


def amendment_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_filing_tables(spark, tables_dir)
    return ops.amendment_report(t.submission, t.reporting_owner)


def filing_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_filing_tables(spark, tables_dir)
    return ops.filing_lag(t.nonderiv_trans, t.submission)


def joint_filing_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_filing_tables(spark, tables_dir)
    return ops.joint_filing_report(t.submission, t.reporting_owner, t.nonderiv_trans)


def owner_multi_company(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.owner_multi_company(scores(spark, tables_dir))


def issuer_identity_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.issuer_identity_variants(read_table(spark, tables_dir, "submission"))


def score_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.score_histogram(scores(spark, tables_dir))


def tier_by_owner_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.tier_by_owner_type(scores(spark, tables_dir))


def role_score_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.role_score_distribution(scores(spark, tables_dir))


def top_records_per_tier(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.top_records_per_tier(scores(spark, tables_dir))


def approx_percentile_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores with percentiles estimated from quantile sketches (within one
    point of exact), for very large populations."""
    t = read_filing_tables(spark, tables_dir)
    return score_owner_companies(
        t.submission, t.reporting_owner, t.nonderiv_trans, approximate=True
    )


def approx_value_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.approx_value_quantiles(read_table(spark, tables_dir, "nonderiv_trans"))


# ---------------------------------------------------------------------------
# DuckDB statements of what the jobs above return.

_V = sql.value("trans_shares", "trans_pricepershare")

FILINGS_WITHOUT_OWNER_SQL = """
SELECT s.accession_number, any_value(s.issuername) AS issuername,
       any_value(s.document_type) AS document_type,
       coalesce((SELECT count(*) FROM nonderiv_trans t WHERE t.accession_number = s.accession_number), 0)::BIGINT
         AS transactions
FROM submission s
WHERE NOT EXISTS (SELECT 1 FROM reporting_owner o WHERE o.accession_number = s.accession_number)
GROUP BY s.accession_number
"""

ORPHAN_TRANSACTIONS_SQL = f"""
SELECT t.accession_number, t.nonderiv_trans_sk, t.trans_code, {_V} AS transaction_value,
       EXISTS (SELECT 1 FROM submission s WHERE s.accession_number = t.accession_number) AS has_submission
FROM nonderiv_trans t
WHERE NOT EXISTS (SELECT 1 FROM reporting_owner o WHERE o.accession_number = t.accession_number)
"""

FILINGS_WITHOUT_SUBMISSION_SQL = """
SELECT o.accession_number, count(*)::BIGINT AS owner_rows,
       coalesce((SELECT count(*) FROM nonderiv_trans t WHERE t.accession_number = o.accession_number), 0)::BIGINT
         AS transactions
FROM reporting_owner o
WHERE NOT EXISTS (SELECT 1 FROM submission s WHERE s.accession_number = o.accession_number)
GROUP BY o.accession_number
"""

DUPLICATE_ROW_REPORT_SQL = """
SELECT 'submission' AS table_name, (SELECT count(*) FROM submission)::BIGINT AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM submission))::BIGINT AS distinct_rows,
       ((SELECT count(*) FROM submission) - (SELECT count(*) FROM (SELECT DISTINCT * FROM submission)))::BIGINT
         AS repeated_rows
UNION ALL
SELECT 'reporting_owner', (SELECT count(*) FROM reporting_owner),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM reporting_owner)),
       (SELECT count(*) FROM reporting_owner) - (SELECT count(*) FROM (SELECT DISTINCT * FROM reporting_owner))
UNION ALL
SELECT 'nonderiv_trans', (SELECT count(*) FROM nonderiv_trans),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM nonderiv_trans)),
       (SELECT count(*) FROM nonderiv_trans) - (SELECT count(*) FROM (SELECT DISTINCT * FROM nonderiv_trans))
"""

_BAD_SHARES = f"(NOT {sql.missing('trans_shares')} AND {sql.number('trans_shares')} IS NULL)"
_BAD_PRICE = f"(NOT {sql.missing('trans_pricepershare')} AND {sql.number('trans_pricepershare')} IS NULL)"
UNPARSEABLE_AMOUNTS_SQL = f"""
SELECT nonderiv_trans_sk, accession_number, trans_shares, trans_pricepershare,
       {_BAD_SHARES} AS bad_shares, {_BAD_PRICE} AS bad_price
FROM nonderiv_trans WHERE {_BAD_SHARES} OR {_BAD_PRICE}
"""

FILING_FANOUT_SQL = """
WITH o AS (SELECT accession_number, count(*) AS n FROM reporting_owner GROUP BY 1),
     t AS (SELECT accession_number, count(*) AS n FROM nonderiv_trans GROUP BY 1),
     s AS (SELECT accession_number, count(*) AS n FROM submission GROUP BY 1)
SELECT o.accession_number, o.n::BIGINT AS owner_rows, coalesce(t.n, 0)::BIGINT AS transactions,
       (o.n * greatest(coalesce(t.n, 0), 1) * greatest(coalesce(s.n, 0), 1))::BIGINT AS joined_rows
FROM o LEFT JOIN t USING (accession_number) LEFT JOIN s USING (accession_number)
"""

TRANSACTION_TYPE_SUMMARY_SQL = f"""
SELECT transaction_type, count(*)::BIGINT AS transactions, {sql.exact_sum('v')} AS total_value,
       max(v) AS max_value
FROM (SELECT {sql.transaction_type('trans_code')} AS transaction_type, {_V} AS v FROM nonderiv_trans)
GROUP BY transaction_type
"""

COMPANY_SIGNAL_SUMMARY_SQL = sql.with_scores(
    "SELECT company_name, ticker, count(*)::BIGINT AS owners, "
    "count(*) FILTER (WHERE owner_type = 'Individual')::BIGINT AS individuals, "
    f"max(capacity_signal_score) AS best_score, {sql.exact_sum('total_reported_transaction_value')} "
    "AS total_value, count(*) FILTER (WHERE capacity_tier = 'Tier 1: Very Strong Public Equity Signal')"
    "::BIGINT AS tier1_rows FROM scores GROUP BY company_name, ticker"
)

CASE_VARIANT_NAMES_SQL = f"""
WITH raw AS (
  SELECT rptownername, count(*)::BIGINT AS owner_rows, {sql.display_name('rptownername')} AS person_name
  FROM reporting_owner WHERE NOT {sql.missing('rptownername')} GROUP BY rptownername
)
SELECT person_name, rptownername, owner_rows FROM raw
WHERE person_name IN (SELECT person_name FROM raw GROUP BY person_name HAVING count(*) > 1)
"""

_SQUEEZE_CLASS = "[" + "".join(sql.chars_class_item(c) for c in sql.WHITESPACE) + "]+"
SPACING_VARIANT_NAMES_SQL = f"""
WITH named AS (
  SELECT {sql.display_name('rptownername')} AS person_name, count(*)::BIGINT AS owner_rows
  FROM reporting_owner GROUP BY 1
), squeezed AS (
  SELECT regexp_replace({sql.strip('person_name')}, '{_SQUEEZE_CLASS}', ' ', 'g') AS squeezed_name, *
  FROM named
)
SELECT squeezed_name, person_name, owner_rows FROM squeezed
WHERE squeezed_name IN (SELECT squeezed_name FROM squeezed GROUP BY 1 HAVING count(*) > 1)
"""

AMENDMENT_REPORT_SQL = """
SELECT s.accession_number, any_value(document_type) AS document_type,
       any_value(filing_date) AS filing_date, any_value(date_of_orig_sub) AS date_of_orig_sub,
       any_value(issuername) AS issuername,
       coalesce((SELECT count(*) FROM reporting_owner o WHERE o.accession_number = s.accession_number), 0)::BIGINT
         AS owner_rows
FROM submission s WHERE ends_with(document_type, '/A') GROUP BY s.accession_number
"""

_DATE_RE = "'^[0-9]{2}-(JAN|FEB|MAR|APR|MAY|JUN|JUL|AUG|SEP|OCT|NOV|DEC)-[0-9]{4}$'"
FILING_LAG_SQL = f"""
WITH filed AS (
  SELECT accession_number, min(try_strptime(filing_date, '%d-%b-%Y'))::DATE AS filed
  FROM submission WHERE regexp_matches(filing_date, {_DATE_RE})
    AND try_strptime(filing_date, '%d-%b-%Y') IS NOT NULL
  GROUP BY 1
)
SELECT t.nonderiv_trans_sk, t.accession_number,
       date_diff('day', try_strptime(t.trans_date, '%d-%b-%Y')::DATE, f.filed)::BIGINT AS lag_days,
       t.trans_timeliness
FROM nonderiv_trans t JOIN filed f USING (accession_number)
WHERE regexp_matches(t.trans_date, {_DATE_RE}) AND try_strptime(t.trans_date, '%d-%b-%Y') IS NOT NULL
"""

JOINT_FILING_REPORT_SQL = f"""
WITH o AS (SELECT accession_number, count(*)::BIGINT AS owner_rows FROM reporting_owner GROUP BY 1
           HAVING count(*) >= 2),
     v AS (SELECT accession_number, SUM(CAST({_V} AS DECIMAL(28,6))) AS total FROM nonderiv_trans GROUP BY 1)
SELECT o.accession_number, o.owner_rows,
       CAST(CAST(coalesce(v.total, 0) AS VARCHAR) AS DOUBLE) AS filing_value,
       CAST(CAST(coalesce(v.total, 0) * o.owner_rows AS VARCHAR) AS DOUBLE) AS credited_value
FROM o LEFT JOIN v USING (accession_number)
"""

OWNER_MULTI_COMPANY_SQL = sql.with_scores(
    "SELECT person_name, owner_type, count(*)::BIGINT AS companies, "
    "max(capacity_signal_score) AS best_score, "
    f"{sql.exact_sum('total_reported_transaction_value')} AS total_value FROM scores "
    "GROUP BY person_name, owner_type HAVING count(*) >= 2"
)

ISSUER_IDENTITY_VARIANTS_SQL = f"""
SELECT issuercik, count(DISTINCT {sql.display_name('issuername')})::BIGINT AS names,
       count(DISTINCT {sql.display_ticker('issuertradingsymbol')})::BIGINT AS tickers,
       count(DISTINCT accession_number)::BIGINT AS filings
FROM submission GROUP BY issuercik
HAVING count(DISTINCT {sql.display_name('issuername')}) > 1
    OR count(DISTINCT {sql.display_ticker('issuertradingsymbol')}) > 1
"""

SCORE_HISTOGRAM_SQL = sql.with_scores(
    "SELECT least(floor(capacity_signal_score / 10) * 10, 90)::BIGINT AS band_start, "
    "count(*)::BIGINT AS rows FROM scores GROUP BY 1"
)

TIER_BY_OWNER_TYPE_SQL = sql.with_scores(
    "SELECT capacity_tier, count(*) FILTER (WHERE owner_type = 'Individual')::BIGINT AS individuals, "
    "count(*) FILTER (WHERE owner_type = 'Entity')::BIGINT AS entities FROM scores GROUP BY 1"
)

ROLE_SCORE_DISTRIBUTION_SQL = sql.with_scores(
    "SELECT role_score, count(*)::BIGINT AS rows, any_value(role_pct) AS role_pct "
    "FROM scores GROUP BY role_score"
)

TOP_RECORDS_PER_TIER_SQL = sql.with_scores(
    "SELECT capacity_tier, tier_position, person_name, owner_type, company_name, ticker, "
    "capacity_signal_score FROM (SELECT *, row_number() OVER (PARTITION BY capacity_tier "
    "ORDER BY capacity_signal_score DESC, person_name, company_name, ticker) AS tier_position "
    "FROM scores) WHERE tier_position <= 5"
)
