"""What each owner still holds, from the share counts that transactions report."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ownerlens.functions.numbers import lenient_number
from ownerlens.operators.reports import parse_filing_date
from ownerlens.operators.sums import grouped_totals
from ownerlens.workspace import materialize

POSITION = ("direct_indirect_ownership", "nature_of_ownership")


def _finite(text: str) -> Column:
    v = lenient_number(text)
    return F.when(F.abs(v) < F.lit(float("inf")), v)


def _latest(value: Column) -> Column:
    """The latest non-null value with its time: greatest date, then greatest transaction id."""
    return F.max(F.when(value.isNotNull(), F.struct("traded", "nonderiv_trans_sk", value.alias("value"))))


def reported_holdings(submission: DataFrame, owners: DataFrame, trans: DataFrame) -> DataFrame:
    """One row per owner, issuer and security with the shares held and their worth.

    A position is one way of holding a security (directly, or by a named trust, say); it holds what its
    latest transaction with a share count reports.  The price is that of the latest transaction in
    the security by anyone; without one, price and value are null.  Transactions count
    whose filing has a submission and whose date can be read.

    Taking the latest gives the same result for repeated rows, so none have to be removed, and
    lets Spark reduce a busy filing's transactions before they are shuffled or joined to its owners.
    """
    issuers = submission.groupBy("accession_number").agg(F.min("issuercik").alias("issuercik"))
    dated = trans.withColumn("traded", parse_filing_date("trans_date")).where("traded IS NOT NULL")
    shares, price = _finite("shrs_ownd_folwng_trans"), _finite("trans_pricepershare")
    filed = dated.groupBy("accession_number", "security_title", *POSITION).agg(
        _latest(shares).alias("held"), _latest(F.when(price > 0, price)).alias("price")
    )
    filed = materialize(filed.join(issuers, "accession_number"), "filed-positions")

    prices = filed.groupBy("issuercik", "security_title").agg(F.max("price")["value"].alias("last_price"))
    filers = owners.select("accession_number", "rptownercik").distinct()
    positions = (
        filed.where("held IS NOT NULL")
        .join(filers, "accession_number")
        .groupBy("rptownercik", "issuercik", "security_title", *POSITION)
        .agg(F.max("held")["value"].alias("shares"))
    )
    keys = ("rptownercik", "issuercik", "security_title")
    held = grouped_totals(positions, keys, "shares", "shares_held", {"positions": F.lit(1)})
    return held.join(prices, ["issuercik", "security_title"], "left").select(
        *keys, "positions", "shares_held", "last_price", (F.col("shares_held") * F.col("last_price")).alias("holding_value")
    )
