"""Row-level joins of owners, filings and transactions.

Both joins are left joins on ``accession_number`` where a null accession
matches a null accession (``eqNullSafe``), which still plans as an equi-join.
Repeated input rows are never removed: they multiply, exactly as the scoring
counts them.

One filing can hold a tenth of all transactions.  Adaptive execution cannot split the
right side of a left join, so the transactions of such a filing are dealt to parts here
and its few owner rows are copied to each part.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ownerlens.workspace import materialize

# Transactions of one filing that a single task should join.
PART_ROWS = 100_000

OWNER_FILING_COLUMNS = (
    "accession_number",
    "rptownercik",
    "rptownername",
    "rptowner_relationship",
    "rptowner_title",
    "rptowner_txt",
    "issuername",
    "issuertradingsymbol",
)

TRANSACTION_COLUMNS = ("nonderiv_trans_sk", "trans_code", "trans_shares", "trans_pricepershare")

JOINED_COLUMNS = (
    "accession_number",
    "rptownername",
    "issuername",
    "issuertradingsymbol",
    "rptowner_relationship",
    "nonderiv_trans_sk",
    "trans_code",
    "trans_shares",
    "trans_pricepershare",
)


def _with_optional(df: DataFrame, names: tuple[str, ...]) -> DataFrame:
    present = set(df.columns)
    return df.select(
        *[F.col(n) if n in present else F.lit(None).cast("string").alias(n) for n in names]
    )


def join_owner_filings(owners: DataFrame, submission: DataFrame) -> DataFrame:
    """Each owner row with the issuer fields of every submission row of its filing.

    An owner whose filing has no submission row appears once with null issuer
    fields; submissions without owners do not appear.
    """
    o = _with_optional(owners, OWNER_FILING_COLUMNS[:6]).alias("o")
    s = submission.select(
        F.col("accession_number").alias("s_accession"), "issuername", "issuertradingsymbol"
    )
    joined = o.join(s, F.col("o.accession_number").eqNullSafe(s["s_accession"]), "left")
    return joined.select(*OWNER_FILING_COLUMNS)


def join_transactions(owner_filings: DataFrame, trans: DataFrame, part_rows: int = PART_ROWS) -> DataFrame:
    """Every owner row of a filing with every transaction of that filing.

    An owner row without any transaction appears once with null transaction
    fields.  A filing of more than ``part_rows`` transactions is joined in parts of
    about that size, in different tasks; rows that repeat a transaction stay together.
    """
    t = trans.select(F.col("accession_number").alias("t_accession"), *TRANSACTION_COLUMNS)
    busy = materialize(
        t.groupBy(F.col("t_accession").alias("busy"))
        .agg(F.ceil(F.count(F.lit(1)) / part_rows).alias("parts"))
        .where("parts > 1"),
        "busy-filings",
    )
    part = F.pmod(F.xxhash64("nonderiv_trans_sk"), F.coalesce("parts", F.lit(1))).alias("t_part")
    dealt = t.join(busy, t["t_accession"].eqNullSafe(busy["busy"]), "left").select(*t.columns, part)
    # Only parts that hold a transaction, so that no copy of an owner row stays without one.
    filled = materialize(
        t.join(busy, t["t_accession"].eqNullSafe(busy["busy"])).select("busy", part.alias("part")).distinct(),
        "busy-filing-parts",
    )
    owners = owner_filings.join(
        filled, owner_filings["accession_number"].eqNullSafe(filled["busy"]), "left"
    ).select(*[owner_filings[c] for c in owner_filings.columns], F.coalesce("part", F.lit(0)).alias("part"))
    same = owners["accession_number"].eqNullSafe(dealt["t_accession"]) & (owners["part"] == dealt["t_part"])
    return owners.join(dealt, same, "left").drop("t_accession", "t_part", "part")
