"""Data-quality and summary reports over the raw tables and the scores.

The scoring silently drops, merges or double counts some input (filings
without owners, repeated rows, unparseable amounts, joint filings, name
variants).  These reports make each of those visible.  All of them are
aggregations and joins keyed on accession, name or issuer; where a key can be
hot, partial aggregation collapses it before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ownerlens.config import ENTITY, INDIVIDUAL
from ownerlens.functions.classify import transaction_type
from ownerlens.functions.numbers import exact, total_of_ranges, transaction_value, unparseable, value_range
from ownerlens.functions.text import display_name, display_ticker, missing, squeeze_spaces
from ownerlens.operators.scoring import TIE_ORDER
from ownerlens.operators.sums import grouped_totals
from ownerlens.workspace import materialize

TIER_1 = "Tier 1: Very Strong Public Equity Signal"

# A DD-MON-YYYY date with the month in English capitals.
DATE_TEXT = r"^[0-9]{2}-(JAN|FEB|MAR|APR|MAY|JUN|JUL|AUG|SEP|OCT|NOV|DEC)-[0-9]{4}$"


def parse_filing_date(c) -> F.Column:
    """A DD-MON-YYYY text as a date; null when it does not parse."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col.rlike(DATE_TEXT), F.try_to_date(F.initcap(col), "dd-MMM-yyyy"))


def _count_per_accession(df: DataFrame, alias: str) -> DataFrame:
    return df.groupBy("accession_number").agg(F.count(F.lit(1)).alias(alias))


def filings_without_owner(submission: DataFrame, owners: DataFrame, trans: DataFrame) -> DataFrame:
    subs = submission.groupBy("accession_number").agg(
        F.first("issuername").alias("issuername"), F.first("document_type").alias("document_type")
    )
    lonely = subs.join(owners.select("accession_number").distinct(), "accession_number", "left_anti")
    counts = _count_per_accession(trans, "transactions")
    return lonely.join(counts, "accession_number", "left").select(
        "accession_number",
        "issuername",
        "document_type",
        F.coalesce("transactions", F.lit(0)).cast("long").alias("transactions"),
    )


def orphan_transactions(submission: DataFrame, owners: DataFrame, trans: DataFrame) -> DataFrame:
    known = owners.select("accession_number", F.lit(True).alias("owned"), F.lit(False).alias("filed")).unionByName(
        submission.select("accession_number", F.lit(False).alias("owned"), F.lit(True).alias("filed"))
    )
    # Written out, so that the join can split the transactions of a busy filing.
    filings = materialize(
        known.groupBy("accession_number").agg(F.max("owned").alias("owned"), F.max("filed").alias("filed")),
        "known-filings",
    )
    return trans.join(filings, "accession_number", "left").where(~F.coalesce("owned", F.lit(False))).select(
        "accession_number",
        "nonderiv_trans_sk",
        "trans_code",
        transaction_value("trans_shares", "trans_pricepershare").alias("transaction_value"),
        F.coalesce("filed", F.lit(False)).alias("has_submission"),
    )


def filings_without_submission(
    submission: DataFrame, owners: DataFrame, trans: DataFrame
) -> DataFrame:
    owner_rows = _count_per_accession(owners, "owner_rows")
    unfiled = owner_rows.join(
        submission.select("accession_number").distinct(), "accession_number", "left_anti"
    )
    return unfiled.join(_count_per_accession(trans, "transactions"), "accession_number", "left").select(
        "accession_number",
        "owner_rows",
        F.coalesce("transactions", F.lit(0)).cast("long").alias("transactions"),
    )


def duplicate_rows(df: DataFrame, name: str) -> DataFrame:
    """Rows, distinct rows over all columns (nulls equal), and repeats."""
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__n"))
    return per_row.agg(
        F.sum("__n").cast("long").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")
    ).select(
        F.lit(name).alias("table_name"),
        F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
        F.col("distinct_rows").cast("long"),
        (F.coalesce("rows", F.lit(0)) - F.col("distinct_rows")).cast("long").alias("repeated_rows"),
    )


def duplicate_row_report(submission: DataFrame, owners: DataFrame, trans: DataFrame) -> DataFrame:
    return (
        duplicate_rows(submission, "submission")
        .unionByName(duplicate_rows(owners, "reporting_owner"))
        .unionByName(duplicate_rows(trans, "nonderiv_trans"))
    )


def unparseable_amounts(trans: DataFrame) -> DataFrame:
    flagged = trans.select(
        "nonderiv_trans_sk",
        "accession_number",
        "trans_shares",
        "trans_pricepershare",
        unparseable("trans_shares").alias("bad_shares"),
        unparseable("trans_pricepershare").alias("bad_price"),
    )
    return flagged.where(F.col("bad_shares") | F.col("bad_price"))


def filing_fanout(submission: DataFrame, owners: DataFrame, trans: DataFrame) -> DataFrame:
    o = _count_per_accession(owners, "owner_rows")
    t = _count_per_accession(trans, "transactions")
    s = _count_per_accession(submission, "submission_rows")
    joined = o.join(t, "accession_number", "left").join(s, "accession_number", "left")
    tx = F.coalesce("transactions", F.lit(0)).cast("long")
    return joined.select(
        "accession_number",
        "owner_rows",
        tx.alias("transactions"),
        (
            F.col("owner_rows")
            * F.greatest(tx, F.lit(1))
            * F.greatest(F.coalesce("submission_rows", F.lit(0)), F.lit(1))
        ).cast("long").alias("joined_rows"),
    )


def transaction_type_summary(trans: DataFrame) -> DataFrame:
    typed = trans.select(
        transaction_type("trans_code").alias("transaction_type"),
        transaction_value("trans_shares", "trans_pricepershare").alias("v"),
    )
    found = grouped_totals(
        typed, ("transaction_type",), "v", "total_value", {"transactions": F.lit(1)}, {"max_value": "v"}
    )
    return found.select("transaction_type", "transactions", "total_value", "max_value")


def company_signal_summary(scores: DataFrame) -> DataFrame:
    found = grouped_totals(
        scores,
        ("company_name", "ticker"),
        "total_reported_transaction_value",
        "total_value",
        {
            "owners": F.lit(1),
            "individuals": F.when(F.col("owner_type") == F.lit(INDIVIDUAL), 1),
            "tier1_rows": F.when(F.col("capacity_tier") == F.lit(TIER_1), 1),
        },
        {"best_score": "capacity_signal_score"},
    )
    return found.select(
        "company_name", "ticker", "owners", "individuals", "best_score", "total_value", "tier1_rows"
    )


def case_variant_names(owners: DataFrame) -> DataFrame:
    raw = owners.where(~missing("rptownername")).groupBy("rptownername").agg(
        F.count(F.lit(1)).alias("owner_rows")
    )
    named = raw.withColumn("person_name", display_name("rptownername"))
    variants = named.groupBy("person_name").agg(F.count(F.lit(1)).alias("__raw_names")).where(
        F.col("__raw_names") > 1
    )
    return named.join(variants.select("person_name"), "person_name").select(
        "person_name", "rptownername", "owner_rows"
    )


def spacing_variant_names(owners: DataFrame) -> DataFrame:
    named = owners.groupBy(display_name("rptownername").alias("person_name")).agg(
        F.count(F.lit(1)).alias("owner_rows")
    )
    squeezed = named.withColumn("squeezed_name", squeeze_spaces("person_name"))
    shared = squeezed.groupBy("squeezed_name").agg(F.count(F.lit(1)).alias("__names")).where(
        F.col("__names") > 1
    )
    return squeezed.join(shared.select("squeezed_name"), "squeezed_name").select(
        "squeezed_name", "person_name", "owner_rows"
    )


def amendment_report(submission: DataFrame, owners: DataFrame) -> DataFrame:
    amended = (
        submission.where(F.col("document_type").endswith("/A"))
        .groupBy("accession_number")
        .agg(
            F.first("document_type").alias("document_type"),
            F.first("filing_date").alias("filing_date"),
            F.first("date_of_orig_sub").alias("date_of_orig_sub"),
            F.first("issuername").alias("issuername"),
        )
    )
    counts = _count_per_accession(owners, "owner_rows")
    return amended.join(counts, "accession_number", "left").select(
        "accession_number",
        "document_type",
        "filing_date",
        "date_of_orig_sub",
        "issuername",
        F.coalesce("owner_rows", F.lit(0)).cast("long").alias("owner_rows"),
    )


def filing_lag(trans: DataFrame, submission: DataFrame) -> DataFrame:
    # Written out, so that the join can split the transactions of a busy filing.
    filed = materialize(
        submission.select("accession_number", parse_filing_date("filing_date").alias("filed"))
        .where(F.col("filed").isNotNull())
        .groupBy("accession_number")
        .agg(F.min("filed").alias("filed")),
        "filing-dates",
    )
    t = trans.select(
        "nonderiv_trans_sk",
        "accession_number",
        parse_filing_date("trans_date").alias("traded"),
        "trans_timeliness",
    ).where(F.col("traded").isNotNull())
    return t.join(filed, "accession_number").select(
        "nonderiv_trans_sk",
        "accession_number",
        F.datediff("filed", "traded").cast("long").alias("lag_days"),
        "trans_timeliness",
    )


def joint_filing_report(submission: DataFrame, owners: DataFrame, trans: DataFrame) -> DataFrame:
    joint = _count_per_accession(owners, "owner_rows").where(F.col("owner_rows") >= 2)
    valued = trans.select("accession_number", transaction_value("trans_shares", "trans_pricepershare").alias("v"))
    ranged = valued.withColumn("range", value_range(F.col("v")))
    parts = ranged.groupBy("accession_number", "range").agg(F.sum(exact("v", F.col("range"))).alias("part"))
    values = parts.groupBy("accession_number").agg(F.collect_list(F.struct("range", "part")).alias("parts"))
    copies = F.col("owner_rows").cast("decimal(20,0)")
    credited = F.transform("parts", lambda p: F.struct(p["range"].alias("range"), (p["part"] * copies).alias("part")))
    return joint.join(values, "accession_number", "left").select(
        "accession_number",
        "owner_rows",
        F.coalesce(total_of_ranges(F.col("parts")), F.lit(0.0)).alias("filing_value"),
        F.coalesce(total_of_ranges(credited), F.lit(0.0)).alias("credited_value"),
    )


def owner_multi_company(scores: DataFrame) -> DataFrame:
    found = grouped_totals(
        scores,
        ("person_name", "owner_type"),
        "total_reported_transaction_value",
        "total_value",
        {"companies": F.lit(1)},
        {"best_score": "capacity_signal_score"},
    )
    return found.where("companies >= 2").select(
        "person_name", "owner_type", "companies", "best_score", "total_value"
    )


def issuer_identity_variants(submission: DataFrame) -> DataFrame:
    named = submission.select(
        "issuercik",
        "accession_number",
        display_name("issuername").alias("company_name"),
        display_ticker("issuertradingsymbol").alias("ticker"),
    )
    return (
        named.groupBy("issuercik")
        .agg(
            F.countDistinct("company_name").alias("names"),
            F.countDistinct("ticker").alias("tickers"),
            F.countDistinct("accession_number").alias("filings"),
        )
        .where((F.col("names") > 1) | (F.col("tickers") > 1))
    )


def score_histogram(scores: DataFrame) -> DataFrame:
    band = F.least(F.floor(F.col("capacity_signal_score") / F.lit(10.0)) * 10, F.lit(90))
    return scores.groupBy(band.cast("long").alias("band_start")).agg(
        F.count(F.lit(1)).alias("rows")
    )


def tier_by_owner_type(scores: DataFrame) -> DataFrame:
    return scores.groupBy("capacity_tier").agg(
        F.count(F.when(F.col("owner_type") == F.lit(INDIVIDUAL), 1)).alias("individuals"),
        F.count(F.when(F.col("owner_type") == F.lit(ENTITY), 1)).alias("entities"),
    )


def role_score_distribution(scores: DataFrame) -> DataFrame:
    """Rows per role score, with that value's percentile over all rows."""
    return scores.groupBy("role_score").agg(
        F.count(F.lit(1)).alias("rows"), F.max("role_pct").alias("role_pct")
    )


def top_records_per_tier(scores: DataFrame, k: int = 5) -> DataFrame:
    """First ``k`` rows of each tier in best-first order.  Spark computes the
    window with a partial per-partition top-k before the shuffle, so a large
    tier never lands whole in one task."""
    w = Window.partitionBy("capacity_tier").orderBy(
        F.col("capacity_signal_score").desc(), *[F.col(c).asc() for c in TIE_ORDER]
    )
    return (
        scores.withColumn("tier_position", F.row_number().over(w).cast("long"))
        .where(F.col("tier_position") <= k)
        .select(
            "capacity_tier",
            "tier_position",
            "person_name",
            "owner_type",
            "company_name",
            "ticker",
            "capacity_signal_score",
        )
    )


def approx_value_quantiles(
    trans: DataFrame, quantiles: tuple[float, ...] = (0.5, 0.9, 0.99), accuracy: int = 10_000
) -> DataFrame:
    """Approximate quantiles of transaction value per transaction category.

    ``percentile_approx`` keeps a bounded sketch per group and merges sketches
    across partitions, so a category holding most rows costs no more memory
    than a small one.
    """
    typed = trans.select(
        transaction_type("trans_code").alias("transaction_type"),
        transaction_value("trans_shares", "trans_pricepershare").alias("v"),
    )
    q = typed.groupBy("transaction_type").agg(
        F.percentile_approx("v", list(quantiles), accuracy).alias("__q")
    )
    pairs = F.arrays_zip(F.array(*[F.lit(float(x)) for x in quantiles]).alias("quantile"), F.col("__q").alias("value"))
    return q.select("transaction_type", F.explode(pairs).alias("__p")).select(
        "transaction_type", F.col("__p.quantile").alias("quantile"), F.col("__p.value").alias("value")
    )
