"""Values far beyond ordinary money: scored, summed exactly enough and in any row order."""

from __future__ import annotations

import math
import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from ownerlens.functions.numbers import exact, value_range
from ownerlens.operators import reports
from ownerlens.operators.scoring import score_owner_companies, written_rollup
from ownerlens.streaming import filings

# Filings and values made up for the test: (filing, code, shares); every price is 1.
OWNERS = [("A1", "DOE JANE"), ("A1", "DOE JANE"), ("A1", "ROE SAM"), ("A2", "DOE JANE"), ("A3", "POE KIM"), (None, "COE ANN")]
TRANS = [
    *[("A1", "P", x) for x in ("1e23", "0.000001", "12345678901234567890", "-1e23", "7e22", "1e300", "-1e300")],
    *[("A2", "S", x) for x in ("3e22", "1180591620717411303424", "1e21", "0.5", "1.7e22")],
    *[("A3", "A", x) for x in ("10.25", "-3", "inf", "1e308")],
    *[("A3", "G", "1e308")] * 3,
    (None, "M", "4e40"),
]


def tables(spark, order=0):
    trans = [(a, c, s, "1") for a, c, s in TRANS]
    random.Random(order).shuffle(trans)
    return (
        spark.createDataFrame(
            [("A1", "ACME", "A"), ("A2", "ACME", "A"), ("A3", "OTHER", None)],
            "accession_number string, issuername string, issuertradingsymbol string",
        ),
        spark.createDataFrame(OWNERS, "accession_number string, rptownername string"),
        spark.createDataFrame(
            trans, "accession_number string, trans_code string, trans_shares string, trans_pricepershare string"
        ).repartition(1 + order),
    )


def expected_total(owner, codes="PSAMG"):
    total = Fraction(0)
    for a, name in OWNERS:
        if name == owner:
            total += sum(Fraction(float(s)) for f, c, s in TRANS if f == a and c in codes and s != "inf")
    try:
        return float(total)
    except OverflowError:
        return 1.7976931348623157e308


@pytest.mark.parametrize("order", [0, 1, 2])
def test_rollup_sums_large_values(spark, order):
    rows = {r.person_name: r for r in written_rollup(*tables(spark, order)).collect()}
    assert set(rows) == {"Doe Jane", "Roe Sam", "Poe Kim", "Coe Ann"}
    for name, row in rows.items():
        assert row.total_reported_transaction_value == pytest.approx(expected_total(name.upper()), rel=1e-15)
        assert row.open_market_transaction_value == pytest.approx(expected_total(name.upper(), "PS"), rel=1e-15)
        assert row.gift_value == pytest.approx(expected_total(name.upper(), "G"), rel=1e-15)
    assert rows["Doe Jane"].grant_award_value == 0.0 and rows["Doe Jane"].filing_count == 2


def test_scores_do_not_depend_on_row_order(spark):
    first, second = (
        sorted(map(tuple, score_owner_companies(*tables(spark, i)).collect())) for i in (1, 3)
    )
    assert first == second and len(first) == 4


def test_reports_sum_large_values(spark):
    submission, owners, trans = tables(spark)
    kinds = {r.transaction_type: r for r in reports.transaction_type_summary(trans).collect()}
    sale = sum(Fraction(float(s)) for _, c, s in TRANS if c == "S")
    assert kinds["Open Market Sale"].total_value == pytest.approx(float(sale), rel=1e-15)
    assert kinds["Gift"].total_value == 1.7976931348623157e308
    joint = {r.accession_number: r for r in reports.joint_filing_report(submission, owners, trans).collect()}
    untraded = reports.joint_filing_report(submission, owners, trans.where("accession_number = 'A2'")).collect()
    assert {(r.filing_value, r.credited_value) for r in untraded} == {(0.0, 0.0)}
    one = float(sum(Fraction(float(s)) for f, _, s in TRANS if f == "A1"))
    assert joint["A1"].filing_value == pytest.approx(one, rel=1e-15)
    assert joint["A1"].credited_value == pytest.approx(3 * one, rel=1e-15)
    scores = score_owner_companies(submission, owners, trans)
    assert reports.company_signal_summary(scores).count() == 3


def test_stream_aggregate_keeps_ranges_apart(spark):
    parts = filings.filing_values(tables(spark)[2]).where("accession_number = 'A2'").collect()
    assert {r.range for r in parts} == {0, 1} and sum(r.transactions for r in parts) == 5


def test_every_double_comes_back_from_its_range(spark):
    draw = random.Random(4)
    values = [draw.choice((-1, 1)) * draw.random() * 2.0 ** draw.randint(60, 1023) for _ in range(3000)]
    values += [2.0**k for k in range(60, 1024)] + [math.nextafter(2.0**k, 0) for k in range(60, 1024)]
    df = spark.createDataFrame([(v,) for v in values], "v double").withColumn("k", value_range(F.col("v")))
    for v, k, part in df.select("v", "k", exact("v", F.col("k"))).collect():
        assert float(part) * 2.0 ** (16 * k) == v and abs(part) < 2**71
