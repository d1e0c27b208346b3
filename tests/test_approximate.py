"""Approximate jobs stay within their stated error of brute-force answers."""

from __future__ import annotations

import math

from ownerlens.functions.classify import transaction_type
from ownerlens.functions.numbers import transaction_value
from ownerlens.plans import reports, screening
from ownerlens.sources.tables import read_table


def test_value_quantiles_rank_within_one_percent(spark, sf_medium):
    trans = read_table(spark, sf_medium, "nonderiv_trans")
    values = trans.select(
        transaction_type("trans_code").alias("t"),
        transaction_value("trans_shares", "trans_pricepershare").alias("v"),
    ).toPandas()
    got = reports.approx_value_quantiles(spark, sf_medium).toPandas()
    assert set(got["transaction_type"]) == set(values["t"])
    for row in got.itertuples():
        group = sorted(values.loc[values["t"] == row.transaction_type, "v"])
        n = len(group)
        target = math.ceil(row.quantile * n)
        # 1-based ranks at which the reported value sits in the sorted group.
        first = next(i for i, x in enumerate(group, 1) if x >= row.value)
        last = max(i for i, x in enumerate(group, 1) if x <= row.value)
        nearest = min(abs(r - target) for r in (first, last)) if not first <= target <= last else 0
        assert nearest <= 0.01 * n + 1e-9, (row, n, first, last, target)


def test_approximate_screen_metrics_within_five_percent(spark, sf_medium):
    exact = screening.screen_metrics(spark, sf_medium).first()
    approx = screening.approx_screen_metrics(spark, sf_medium).first()
    assert approx.records == exact.records
    assert approx.top_score == exact.top_score
    for name in ("unique_owners", "unique_companies"):
        assert abs(approx[name] - exact[name]) <= 0.05 * exact[name]


def test_approximate_scores_within_stated_error(spark, sf_medium):
    from ownerlens.plans.scoring import scores
    from ownerlens.schemas import KEYS, PERCENTILES

    exact = {tuple(r[k] for k in KEYS): r for r in scores(spark, sf_medium).collect()}
    approx = reports.approx_percentile_scores(spark, sf_medium).collect()
    assert len(approx) == len(exact)
    for r in approx:
        e = exact[tuple(r[k] for k in KEYS)]
        for p in PERCENTILES:
            assert abs(r[p] - e[p]) <= 1.0
        assert abs(r.capacity_signal_score - e.capacity_signal_score) <= 1.05
        assert r.total_reported_transaction_value == e.total_reported_transaction_value
