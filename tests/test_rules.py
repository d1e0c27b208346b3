"""Edge cases of each column rule, on small rows built here."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ownerlens.functions import classify, numbers, scoring, text


def one_column(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"x {dtype}")


def evaluate(spark, values, expr, dtype="string"):
    rows = one_column(spark, values, dtype).select(expr(F.col("x")).alias("y")).collect()
    return [r.y for r in rows]


def test_lenient_number(spark):
    values = [" 2.5 ", "1e3", "1,000", "$5", "1d", "1_000", "NaN", "", None, "inf", "-Infinity",
              ".5", "5.", "-4", "0x1p3", "+7E-2", "1.2.3"]
    got = evaluate(spark, values, numbers.lenient_number)
    expected = [2.5, 1000.0, None, None, None, None, None, None, None, float("inf"),
                float("-inf"), 0.5, 5.0, -4.0, None, 0.07, None]
    assert got == expected


def test_transaction_value(spark):
    df = spark.createDataFrame(
        [("inf", "1"), ("inf", "0"), ("5", None), ("-4", "2"), ("1,000", "3"), ("10", "2.5")],
        "s string, p string",
    )
    got = [r.v for r in df.select(numbers.transaction_value("s", "p").alias("v")).collect()]
    assert got == [0.0, 0.0, 0.0, -8.0, 0.0, 25.0]


def test_title_case_matches_python(spark):
    # Names made up for the test, covering apostrophes, digits, accents,
    # hyphens, tabs, doubled spaces and a ligature.
    names = ["O'BRIEN PAT", "MACY'S INC", "3M CO", "ZOË", "\tULPAR  CORP ", "mc-donald",
             "BJØRN ÅSA", "d'arcy-smith jr.", "ﬁne", "ǆemal"]
    got = evaluate(spark, names, text.title_case)
    assert got == [n.title() for n in names]


def test_missing_names_and_tickers(spark):
    assert evaluate(spark, [None, "", "acme"], text.display_name) == ["Nan", "Nan", "Acme"]
    assert evaluate(spark, [None, "", " abc", "N/A", "NONE", "xy.b"], text.display_ticker) == [
        "NAN", "NAN", " ABC", "N/A", "NONE", "XY.B"]


def test_owner_type(spark):
    entities = ["Acme L.P.", "Smith & Co", "Banks Pat", "Agnew Lee", "Roe Family Trust", "X Gmbh"]
    people = ["Cole Pat", "Fairbanks Pat", "Acme,Llc", "Nan", "Doe Jane"]
    got = evaluate(spark, entities + people, classify.owner_type)
    assert got == ["Entity"] * len(entities) + ["Individual"] * len(people)


@pytest.mark.parametrize(
    "rel,title,txt,score",
    [
        (None, None, None, 0),
        ("Brother", None, None, 10),
        ("Director", None, None, 25),
        ("Coordinator", None, None, 30),
        ("Director,Other", None, None, 35),
        ("Director,TenPercentOwner", None, None, 40),
        ("chief", None, "legal", 0),
        ("Officer", "", "", 30),
        ("x", "chief", "financial", 30),
    ],
)
def test_role_score(spark, rel, title, txt, score):
    df = spark.createDataFrame([(rel, title, txt)], "r string, t string, x string")
    got = df.select(classify.role_score(F.col("r"), F.col("t"), F.col("x")).alias("s")).first().s
    assert got == score


def test_role_text_fills_missing_fields_before_joining(spark):
    # Fields are joined by single spaces, a missing one reading "nan", so
    # "chief" and "financial" only meet when they are adjacent fields.
    df = spark.createDataFrame(
        [("a", "chief", "financial"), ("chief", None, "financial")], "r string, t string, x string"
    )
    got = [r.s for r in df.select(classify.role_text(F.col("r"), F.col("t"), F.col("x")).alias("s")).collect()]
    assert got == ["a chief financial", "chief nan financial"]


def test_transaction_type_and_buckets(spark):
    codes = [" p", "D", "J", None, "S", "s", "A", "M", "G", "F"]
    assert evaluate(spark, codes, classify.transaction_type) == [
        "Open Market Purchase", "Disposition to Issuer", "Other", "Other", "Open Market Sale",
        "Open Market Sale", "Grant/Award", "Option Exercise", "Gift", "Tax/Withholding"]
    df = spark.createDataFrame([(c,) for c in codes], "c string")
    buckets = classify.value_buckets(F.col("c"), F.lit(10.0))
    rows = df.select(*[v.alias(k) for k, v in buckets.items()]).collect()
    totals = [sum(r) for r in rows]
    assert totals == [0.0, 0.0, 0.0, 0.0, 10.0, 0.0, 10.0, 10.0, 10.0, 0.0]


def test_capacity_score_rounding(spark):
    raw = [84.85, 84.95, 3.3499999999999996, -2.0, 100.7]
    df = spark.createDataFrame([(x,) for x in raw], "x double")
    clipped = F.least(F.greatest(F.col("x"), F.lit(0.0)), F.lit(100.0))
    got = [r.y for r in df.select(scoring.round_half_even_1(clipped).alias("y")).collect()]
    assert got == [84.8, 85.0, 3.4, 0.0, 100.0]


def test_capacity_tier(spark):
    got = evaluate(spark, [85.0, 84.9, 70.0, 69.9, 50.0, 49.9], scoring.capacity_tier, "double")
    assert [g.split(":")[0] for g in got] == ["Tier 1", "Tier 2", "Tier 2", "Tier 3", "Tier 3", "Tier 4"]


def test_whole_dollars(spark):
    got = evaluate(spark, [2.5, 3.5, 1234.6, -1234.5, 0.0, 1234567.0], scoring.whole_dollars, "double")
    assert got == ["$2", "$4", "$1,235", "$-1,234", "$0", "$1,234,567"]


def test_why_surfaced(spark):
    df = spark.createDataFrame(
        [("Entity", 150000.0, 600000.0, 0.0, 25, 1), ("Individual", 0.0, 0.0, 0.0, 0, 1)],
        "t string, total double, mx double, om double, role long, filings long",
    )
    expr = scoring.why_surfaced(
        F.col("t"), F.col("total"), F.col("mx"), F.col("om"), F.col("role"), F.col("filings")
    )
    got = [r.w for r in df.select(expr.alias("w")).collect()]
    assert got == [
        "Surfaced because of reported owner appears to be an entity rather than an individual, "
        "meaningful reported transaction value, large single reported transaction.",
        "Surfaced because of appears in SEC insider data with limited visible transaction signal.",
    ]
