"""Streaming jobs converge to the batch result and survive a restart."""

from __future__ import annotations

import tempfile

from ownerlens.sources.tables import read_table
from ownerlens.streaming import filings


def test_restart_neither_loses_nor_double_counts(spark, sf_small):
    first = sorted(tuple(r) for r in filings.stream_filing_counts(spark, sf_small).collect())
    # Running again resumes from the checkpoint: no new files, same result.
    again = sorted(tuple(r) for r in filings.stream_filing_counts(spark, sf_small).collect())
    assert first == again
    batch = sorted(tuple(r) for r in filings.filing_counts(
        spark.read.schema(filings.TABLE_SCHEMAS["submission"]).parquet(f"{sf_small}/submission.parquet")
    ).collect())
    assert first == batch
    late_1 = sorted(r.accession_number for r in filings.stream_late_acceptances(spark, sf_small).collect())
    late_2 = sorted(r.accession_number for r in filings.stream_late_acceptances(spark, sf_small).collect())
    assert late_1 == late_2 and len(late_1) == len(set(late_1))


def test_value_stream_and_score_refresh_survive_a_rerun(spark, sf_small):
    from compare import duckdb_frame, mismatches
    from ownerlens.plans.scoring import SCORE_FILINGS_SQL

    values_1 = sorted(tuple(r) for r in filings.stream_filing_values(spark, sf_small).collect())
    values_2 = sorted(tuple(r) for r in filings.stream_filing_values(spark, sf_small).collect())
    assert values_1 == values_2
    assert len(values_1) == len({r[0] for r in values_1})
    expected = duckdb_frame(sf_small, SCORE_FILINGS_SQL)
    assert mismatches(filings.stream_scores_refresh(spark, sf_small), expected) == []
    assert mismatches(filings.stream_scores_refresh(spark, sf_small), expected) == []


def test_waiting_files_are_scored_once(spark, sf_small):
    folder = tempfile.mkdtemp(prefix="ownerlens-waiting-")
    for table in filings.FILING_TABLES:
        read_table(spark, sf_small, table).repartition(20).write.parquet(f"{folder}/{table}.parquet")
    refreshed = filings.stream_scores_refresh(spark, folder)
    published = spark.read.parquet(f"{filings._state_dir(spark, 'score_state', folder)}/published")
    assert published.count() == 1
    scored = filings.stream_scores_refresh(spark, sf_small)
    assert sorted(map(tuple, refreshed.collect())) == sorted(map(tuple, scored.collect()))
