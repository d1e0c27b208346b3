"""Every job with a DuckDB statement returns exactly the statement's rows.

The statements (DuckDB SQL built from the same rules) live beside the jobs;
here both run over the same Parquet tables and their row multisets are
compared, floats to a relative 1e-9.
"""

from __future__ import annotations

import pytest

from compare import duckdb_frame, mismatches
from ownerlens.plans import history, holdings, reports, scoring, screening
from ownerlens.plans.oracle import duckdb_sql
from ownerlens.streaming import filings

MODULES = (scoring, screening, reports, history, holdings, filings)


def job(name: str):
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn):
            return fn
    raise LookupError(name)


STATEMENTS = duckdb_sql()


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_job_matches_duckdb_statement(spark, sf_small, name):
    expected = duckdb_frame(sf_small, STATEMENTS[name])
    assert mismatches(job(name)(spark, sf_small), expected) == []


CORE = (
    "score_filings",
    "join_transactions",
    "owner_company_rollup",
    "percentile_ranks",
    "title_case_names",
    "lenient_number",
    "role_score",
    "default_screen",
    "profile_lookup",
    "duplicate_row_report",
    "filing_fanout",
    "stream_filing_values",
    "saved_screens",
    "reported_holdings",
)


@pytest.mark.parametrize("name", CORE)
def test_odd_tables_match_duckdb_statement(spark, odd_dir, name):
    """Tables with nulls, repeated rows and repeated keys."""
    expected = duckdb_frame(odd_dir, STATEMENTS[name])
    assert mismatches(job(name)(spark, odd_dir), expected) == []
