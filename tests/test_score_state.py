"""Scores from stored counts and sums equal those from all raw rows, however these were delivered."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from ownerlens.operators.score_state import ScoreState
from ownerlens.operators.scoring import score_owner_companies
from ownerlens.sources.tables import read_filing_tables
from ownerlens.streaming import filings
from ownerlens.streaming.filings import ScoresRefresher, _union_columns
from test_large_values import tables


def rows(df):
    return sorted(map(tuple, df.collect()))


def test_deliveries_that_split_filings_add_up(spark, odd_dir):
    t = read_filing_tables(spark, odd_dir)
    whole = (t.submission, t.reporting_owner, t.nonderiv_trans)
    part = lambda df, i: df.where(F.pmod(F.xxhash64(*df.columns), F.lit(3)) == i)
    state = ScoreState(spark, tempfile.mkdtemp(prefix="ownerlens-state-"))
    for i in range(3):
        state.add(f"d{i}", *[part(df, i) for df in whole])
    # Delivered again after a stop.
    state.add("d1", *[part(df, 1) for df in whole])
    assert state.deliveries() == {"d0", "d1", "d2"}
    assert rows(state.scores(["d0", "d1", "d2"])) == rows(score_owner_companies(*whole))
    assert rows(state.scores(["d0"])) == rows(score_owner_companies(*[part(df, 0) for df in whole]))


def test_large_values_are_kept(spark):
    state = ScoreState(spark, tempfile.mkdtemp(prefix="ownerlens-state-"))
    state.add("all", *tables(spark))
    assert rows(state.scores(["all"])) == rows(score_owner_companies(*tables(spark)))


def test_several_batches_of_a_stream(spark, sf_small, monkeypatch):
    """Feeds the sink batch by batch, the last one twice, as after a stop."""
    monkeypatch.setattr(filings, "MERGED_BATCHES", 2)
    t = read_filing_tables(spark, sf_small)
    refresher = ScoresRefresher(spark, tempfile.mkdtemp(prefix="ownerlens-refresh-"))
    named = {"submission": t.submission, "reporting_owner": t.reporting_owner, "nonderiv_trans": t.nonderiv_trans}
    columns = [(f.name, f.dataType) for f in _union_columns()]
    for batch_id, i in ((0, 0), (1, 1), (2, 2), (2, 2)):
        batch = None
        for name, df in named.items():
            own = df.where(F.pmod(F.xxhash64("accession_number"), F.lit(3)) == i).select(
                F.lit(name).alias("table_name"),
                *[(F.col(c) if c in df.columns else F.lit(None)).cast(k).alias(c) for c, k in columns],
            )
            batch = own if batch is None else batch.unionByName(own)
        refresher(batch, batch_id)
    assert len(refresher.state.deliveries()) == 2
    assert rows(refresher.latest()) == rows(score_owner_companies(*named.values()))
