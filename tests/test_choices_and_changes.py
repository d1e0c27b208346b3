"""Summary figures of every screen choice, and tier changes, against pandas over the scores."""

from __future__ import annotations

import pytest

from ownerlens.plans import scoring, screening


def test_every_choice_matches_a_recount(spark, sf_small):
    scores = scoring.scores(spark, sf_small).toPandas()
    number = scores.capacity_tier.str[5]
    found = screening.screen_choice_metrics(spark, sf_small).collect()
    assert len({(r.owner_types, r.tiers, r.minimum) for r in found}) == len(found) == 3 * 15 * 101
    for r in found:
        own = scores[number.isin(list(r.tiers)) & (scores.capacity_signal_score >= r.minimum)]
        if r.owner_types != "both":
            own = own[own.owner_type == r.owner_types]
        assert r.records == len(own)
        assert r.top_score == (own.capacity_signal_score.max() if len(own) else None)
        for estimate, column in ((r.unique_owners, "person_name"), (r.unique_companies, "company_name")):
            exact = own[column].nunique()
            assert abs(estimate - exact) <= max(1, 0.05 * exact)
