"""Corpus jobs whose result a DuckDB statement can state return exactly its rows."""

from __future__ import annotations

import pytest

from compare import duckdb_frame, mismatches
from ownerlens.llm import exact_copies, url_filter

JOBS = [
    (exact_copies.document_copies, exact_copies.EXACT_COPIES_SQL),
    (url_filter.page_verdicts, url_filter.URL_VERDICTS_SQL),
]


@pytest.mark.parametrize("job, statement", JOBS)
def test_job_matches_its_statement(spark, sf_small, job, statement):
    assert mismatches(job(spark, sf_small), duckdb_frame(sf_small, statement)) == []
