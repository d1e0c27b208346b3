"""Properties: results do not depend on partitioning or on which ranking
path runs; the pre-aggregated rollup equals the row-level one; approximate
percentiles stay within a point; positions are gap-free."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ownerlens.operators import joins, ranking
from ownerlens.operators.ranking import approx_percentile_ranks, percentile_ranks
from ownerlens.operators.rollup import owner_company_rollup, rollup_joined_rows
from ownerlens.operators.scoring import rank_records, score_owner_companies
from ownerlens.schemas import KEYS, PERCENTILES, ROLLUP_COLUMNS
from ownerlens.sources.tables import read_filing_tables


def rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


def brute_force_pct(values):
    n = len(values)
    out = []
    for v in values:
        below = sum(1 for x in values if x < v)
        ties = sum(1 for x in values if x == v)
        out.append((below + (ties + 1) / 2) / n * 100)
    return out


def test_percentiles_match_brute_force(spark):
    rng = random.Random(7)
    # A big tie at zero, a few repeated values, negatives and one huge value.
    values = [0.0] * 40 + [rng.choice([1.5, 2.5, -3.0, 7.0]) for _ in range(30)]
    values += [rng.uniform(-1e6, 1e6) for _ in range(60)] + [1e15]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id long, v double")
    ranked = percentile_ranks(df, (("p", "v"),))
    got = dict((r.id, r.p) for r in ranked.collect())
    expected = brute_force_pct(values)
    for i, e in enumerate(expected):
        assert got[i] == pytest.approx(e, rel=1e-12)


def test_percentile_examples(spark):
    df = spark.createDataFrame([(v,) for v in [0.0, 0.0, 5.0, 9.0]], "v double")
    got = sorted(r.p for r in percentile_ranks(df, (("p", "v"),)).collect())
    assert got == [37.5, 37.5, 75.0, 100.0]
    one = spark.createDataFrame([(3.0,)], "v double")
    assert [r.p for r in percentile_ranks(one, (("p", "v"),)).collect()] == [100.0]
    four = spark.createDataFrame([(1.0,)] * 4, "v double")
    assert [r.p for r in percentile_ranks(four, (("p", "v"),)).collect()] == [62.5] * 4


def test_grouped_percentiles_match_per_group(spark):
    data = [("a", 1.0), ("a", 1.0), ("a", 3.0), ("b", 5.0), ("b", 1.0)]
    df = spark.createDataFrame(data, "g string, v double")
    got = sorted((r.g, r.v, r.p) for r in percentile_ranks(df, (("p", "v"),), by=("g",)).collect())
    assert got == [("a", 1.0, 50.0), ("a", 1.0, 50.0), ("a", 3.0, 100.0), ("b", 1.0, 50.0), ("b", 5.0, 100.0)]


def test_bucket_never_decreases(spark):
    """The bucket function respects value order, including near powers of two,
    signed zeros, tiny and huge values."""
    import random

    rng = random.Random(3)
    values = [0.0, -0.0, 1e-300, -1e-300, 5e-324, 1.7e308, -1.7e308]
    for k in range(-60, 80):
        base = 2.0 ** k
        values += [base, base * (1 - 1e-16), base * (1 + 2e-16), -base, math.nextafter(base, 0)]
    values += [rng.uniform(-1e12, 1e12) for _ in range(2000)]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    from ownerlens.operators.ranking import value_bucket

    got = sorted((r.v, r.b) for r in df.select("v", value_bucket(F.col("v")).alias("b")).collect())
    buckets = [b for _, b in got]
    assert buckets == sorted(buckets)


def test_empty_population_gives_no_rows(spark):
    df = spark.createDataFrame([], "v double")
    assert percentile_ranks(df, (("p", "v"),)).count() == 0


@pytest.fixture(scope="module")
def small_tables(spark, sf_small):
    return read_filing_tables(spark, sf_small)


def test_rollup_routes_agree(small_tables):
    t = small_tables
    fast = owner_company_rollup(t.submission, t.reporting_owner, t.nonderiv_trans)
    joined = joins.join_transactions(
        joins.join_owner_filings(t.reporting_owner, t.submission), t.nonderiv_trans
    )
    slow = rollup_joined_rows(joined)
    assert rows(fast, ROLLUP_COLUMNS) == rows(slow, ROLLUP_COLUMNS)


def test_scores_do_not_depend_on_partitioning(small_tables):
    t = small_tables
    base = score_owner_companies(t.submission, t.reporting_owner, t.nonderiv_trans)
    shuffled = score_owner_companies(
        t.submission.repartition(7, F.rand(1)),
        t.reporting_owner.repartition(3, F.rand(2)),
        t.nonderiv_trans.repartition(11, F.rand(3)),
    )
    cols = [*KEYS, *PERCENTILES, "capacity_signal_score", "total_reported_transaction_value"]
    assert rows(base, cols) == rows(shuffled, cols)


def test_percentiles_average_and_range(small_tables):
    t = small_tables
    scored = score_owner_companies(t.submission, t.reporting_owner, t.nonderiv_trans)
    n = scored.count()
    stats = scored.agg(*[F.avg(p).alias(p) for p in PERCENTILES], *[F.min(p).alias("min_" + p) for p in PERCENTILES]).first()
    for p in PERCENTILES:
        assert stats[p] == pytest.approx(50 * (n + 1) / n)
        assert stats["min_" + p] > 0


def test_approximate_percentiles_within_one_point(small_tables):
    t = small_tables
    rollup = owner_company_rollup(t.submission, t.reporting_owner, t.nonderiv_trans).cache()
    exact = {tuple(r[k] for k in KEYS): r for r in percentile_ranks(rollup).collect()}
    for r in approx_percentile_ranks(rollup).collect():
        e = exact[tuple(r[k] for k in KEYS)]
        for p in PERCENTILES:
            assert abs(r[p] - e[p]) <= 1.0


def test_rank_positions_are_gap_free_and_ordered(small_tables):
    t = small_tables
    scored = score_owner_companies(t.submission, t.reporting_owner, t.nonderiv_trans)
    ranked = sorted(rank_records(scored).collect(), key=lambda r: r.position)
    assert [r.position for r in ranked] == list(range(1, len(ranked) + 1))
    keys = [(-r.capacity_signal_score, r.person_name, r.company_name, r.ticker) for r in ranked]
    assert keys == sorted(keys)


def test_filtering_leaves_scores_unchanged(small_tables):
    from ownerlens.operators import screening

    t = small_tables
    scored = score_owner_companies(t.submission, t.reporting_owner, t.nonderiv_trans)
    full = {tuple(r[k] for k in KEYS): r.capacity_signal_score for r in scored.collect()}
    for r in screening.default_screen(scored).collect():
        assert full[tuple(r[k] for k in KEYS)] == r.capacity_signal_score
        assert not math.isnan(r.capacity_signal_score)


def test_rows_of_a_common_value_are_spread(spark, monkeypatch):
    """Nine rows in ten share a value, and none of the tables joined by size is small enough to broadcast."""
    monkeypatch.setattr(ranking, "COMMON_ROWS", 1_000, raising=False)
    values = [0.0] * 9_000 + [float(i) for i in range(1, 1_001)]
    # Values are sorted, and only the first is repeated.
    expected = [(i, 45.005 if i < 9_000 else (i + 1) / 100) for i in range(10_000)]
    df = spark.createDataFrame(list(enumerate(values)), "id long, v double")
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        found = percentile_ranks(df, (("pct", "v"),), small_domain=()).withColumn("task", F.spark_partition_id()).collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert sorted((r.id, round(r.pct, 9)) for r in found) == expected
    assert max(Counter(r.task for r in found).values()) < 2_500
