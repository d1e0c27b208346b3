"""A small filing set scored by hand: joins, rollup, ranks, score and screen."""

from __future__ import annotations

import pytest

from ownerlens.operators import screening
from ownerlens.operators.rollup import owner_company_rollup
from ownerlens.operators.scoring import score_owner_companies

# Filings, owners and transactions made up for the test.
SUBMISSION = [
    ("A1", "ACME CORP", "acme"),
    ("A2", "ACME CORP", "acme"),
    ("A3", "Acme Corp", "ACME"),
    ("A4", "O'NEIL-LABS INC", None),
    ("A5", "ACME CORP", "acme"),
    ("A9", "ORPHAN CO", "orph"),
]
OWNERS = [
    ("A1", "DOE JANE", "Director,Officer", "CEO", None),
    ("A2", "Doe Jane", "Officer", "CEO", None),
    ("A3", "doe jane", "Officer", None, None),
    ("A4", "ROE SAM", "Director", None, None),
    ("A4", "ROE FAMILY TRUST", "TenPercentOwner", None, None),
    ("A5", "AGNEW LEE", "Other", None, "Advisor"),
    ("A6", "POE KIM", None, None, None),
]
TRANS = [
    ("A1", "S", "10000", "100"),
    ("A1", "M", "1000", "10"),
    ("A2", "A", "500", None),
    ("A3", "G", "100", "50"),
    ("A3", "p", "10", "10"),
    ("A4", "P", "2000", "75"),
    ("A4", "F", "1,000", "75"),
    ("A4", "A", "100", "20"),
    ("A4", None, "inf", "1"),
    ("A8", "S", "1", "1"),
]


@pytest.fixture(scope="module")
def tables(spark):
    sub = spark.createDataFrame(
        SUBMISSION, "accession_number string, issuername string, issuertradingsymbol string"
    )
    own = spark.createDataFrame(
        OWNERS,
        "accession_number string, rptownername string, rptowner_relationship string, "
        "rptowner_title string, rptowner_txt string",
    )
    tr = spark.createDataFrame(
        TRANS,
        "accession_number string, trans_code string, trans_shares string, trans_pricepershare string",
    )
    return sub, own, tr


def test_rollup(tables):
    rows = {r.person_name: r for r in owner_company_rollup(*tables).collect()}
    assert set(rows) == {"Doe Jane", "Roe Sam", "Roe Family Trust", "Poe Kim", "Agnew Lee"}
    doe = rows["Doe Jane"]
    assert (doe.company_name, doe.ticker, doe.owner_type) == ("Acme Corp", "ACME", "Individual")
    assert doe.total_reported_transaction_value == 1015100.0
    assert doe.max_transaction_value == 1000000.0
    assert doe.open_market_transaction_value == 1000000.0
    assert (doe.grant_award_value, doe.option_exercise_value, doe.gift_value) == (0.0, 10000.0, 5000.0)
    assert (doe.transaction_count, doe.filing_count, doe.role_score) == (5, 3, 40)
    trust = rows["Roe Family Trust"]
    assert (trust.owner_type, trust.company_name, trust.ticker) == ("Entity", "O'Neil-Labs Inc", "NAN")
    assert trust.total_reported_transaction_value == 152000.0
    assert (trust.transaction_count, trust.filing_count, trust.role_score) == (3, 1, 25)
    poe = rows["Poe Kim"]
    assert (poe.company_name, poe.ticker, poe.transaction_count, poe.filing_count) == ("Nan", "NAN", 0, 1)
    assert rows["Agnew Lee"].owner_type == "Entity"
    assert rows["Agnew Lee"].role_score == 10


EXPECTED = {
    # person: (pcts..., adjustment, score, tier number, reasons)
    "Doe Jane": ((100, 100, 100, 100, 100), 0, 100.0, 1),
    "Roe Sam": ((70, 70, 70, 50, 70), 0, 68.0, 3),
    "Roe Family Trust": ((70, 70, 70, 50, 70), -5, 63.0, 3),
    "Poe Kim": ((30, 30, 30, 50, 20), 0, 30.5, 4),
    "Agnew Lee": ((30, 30, 30, 50, 40), -5, 28.5, 4),
}


def test_scores(tables):
    rows = {r.person_name: r for r in score_owner_companies(*tables).collect()}
    for person, (pcts, adj, score, tier) in EXPECTED.items():
        r = rows[person]
        got = (r.reported_value_pct, r.open_market_value_pct, r.max_transaction_pct,
               r.activity_pct, r.role_pct)
        assert got == pytest.approx(pcts)
        assert r.owner_type_adjustment == adj
        assert r.capacity_signal_score == score
        assert r.capacity_tier.startswith(f"Tier {tier}:")
    assert rows["Poe Kim"].why_surfaced.endswith("limited visible transaction signal.")
    assert "multiple SEC filings" in rows["Doe Jane"].why_surfaced


def test_default_screen_and_metrics(tables):
    scored = score_owner_companies(*tables)
    screened = screening.default_screen(scored)
    assert sorted(r.person_name for r in screened.collect()) == ["Doe Jane", "Roe Sam"]
    m = screening.screen_metrics(screened).first()
    assert (m.records, m.unique_owners, m.unique_companies, m.top_score) == (2, 2, 2, 100.0)


def test_empty_selection_and_empty_metrics(tables):
    scored = score_owner_companies(*tables)
    assert screening.screen_filter(scored, [], ["x"], 0).count() == 0
    nothing = screening.screen_filter(scored, ["Individual"], ["no such tier"], 0)
    m = screening.screen_metrics(nothing).first()
    assert (m.records, m.unique_owners, m.unique_companies, m.top_score) == (0, 0, 0, None)


def test_entities_only_default_screen(tables, spark):
    scored = score_owner_companies(*tables)
    entities = scored.where("owner_type = 'Entity'")
    kept = screening.default_screen(entities, min_score=60)
    assert [r.person_name for r in kept.collect()] == ["Roe Family Trust"]


def test_text_search(tables):
    scored = score_owner_companies(*tables)
    assert screening.text_search(scored, name="").count() == scored.count()
    assert [r.person_name for r in screening.text_search(scored, name="ROE s").collect()] == ["Roe Sam"]
    assert screening.text_search(scored, ticker="a.m").count() == 2
