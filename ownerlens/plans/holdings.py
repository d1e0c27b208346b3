"""Reported holdings of a folder of filing tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ownerlens.operators import holdings
from ownerlens.plans import sqlparts as sql
from ownerlens.sources.tables import read_filing_tables


def reported_holdings(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_filing_tables(spark, tables_dir)
    return holdings.reported_holdings(t.submission, t.reporting_owner, t.nonderiv_trans)


def _finite(x: str) -> str:
    return f"(CASE WHEN isfinite({sql.number(x)}) THEN {sql.number(x)} END)"


REPORTED_HOLDINGS_SQL = f"""
WITH filing AS (SELECT accession_number, min(issuercik) AS issuercik FROM submission GROUP BY 1),
owner AS (SELECT DISTINCT accession_number, rptownercik FROM reporting_owner),
trade AS (
  SELECT DISTINCT t.accession_number, f.issuercik, t.security_title, t.direct_indirect_ownership AS direct,
         t.nature_of_ownership AS nature, t.nonderiv_trans_sk AS sk,
         try_strptime(t.trans_date, '%d-%b-%Y')::DATE AS traded,
         {_finite('t.shrs_ownd_folwng_trans')} AS shares, {_finite('t.trans_pricepershare')} AS price
  FROM nonderiv_trans t JOIN filing f USING (accession_number)
  WHERE regexp_matches(t.trans_date, '^[0-9]{{2}}-(JAN|FEB|MAR|APR|MAY|JUN|JUL|AUG|SEP|OCT|NOV|DEC)-[0-9]{{4}}$')
    AND try_strptime(t.trans_date, '%d-%b-%Y') IS NOT NULL
),
position AS (
  SELECT * FROM (
    SELECT o.rptownercik, t.*, row_number() OVER (
      PARTITION BY o.rptownercik, issuercik, security_title, direct, nature ORDER BY traded DESC, sk DESC) AS n
    FROM trade t JOIN owner o USING (accession_number) WHERE shares IS NOT NULL
  ) WHERE n = 1
),
price AS (
  SELECT issuercik, security_title, price AS last_price FROM (
    SELECT *, row_number() OVER (PARTITION BY issuercik, security_title ORDER BY traded DESC, sk DESC) AS n
    FROM trade WHERE price > 0
  ) WHERE n = 1
)
SELECT p.rptownercik, p.issuercik, p.security_title, count(*)::BIGINT AS positions,
       {sql.exact_sum('p.shares')} AS shares_held, any_value(q.last_price) AS last_price,
       {sql.exact_sum('p.shares')} * any_value(q.last_price) AS holding_value
FROM position p LEFT JOIN price q ON p.issuercik = q.issuercik AND p.security_title = q.security_title
GROUP BY 1, 2, 3
"""
