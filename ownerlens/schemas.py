"""Declared schemas of the input tables and of the scores table.

Input tables keep every field as text, the way the tab-separated source holds
it; parsing happens in ``ownerlens.functions``.  Reading with a declared
schema avoids inference and makes a missing column fail loudly.
"""

from __future__ import annotations

from pyspark.sql import types as T


def _strings(*names: str) -> list[T.StructField]:
    return [T.StructField(n, T.StringType(), True) for n in names]


SUBMISSION = T.StructType(
    _strings(
        "accession_number", "filing_date", "period_of_report", "date_of_orig_sub",
        "document_type", "issuercik", "issuername", "issuertradingsymbol", "remarks",
        "aff10b5one",
    )
    + [T.StructField("accepted_at", T.TimestampType(), True)]
)

REPORTING_OWNER = T.StructType(
    _strings(
        "accession_number", "rptownercik", "rptownername", "rptowner_relationship",
        "rptowner_title", "rptowner_txt", "rptowner_city", "rptowner_state",
    )
)

NONDERIV_TRANS = T.StructType(
    _strings("accession_number")
    + [T.StructField("nonderiv_trans_sk", T.LongType(), True)]
    + _strings(
        "security_title", "trans_date", "trans_form_type", "trans_code",
        "equity_swap_involved", "trans_timeliness", "trans_shares", "trans_pricepershare",
        "trans_acquired_disp_cd", "shrs_ownd_folwng_trans", "direct_indirect_ownership",
        "nature_of_ownership",
    )
)

FILING_ARCHIVES = T.StructType(
    [
        T.StructField("path", T.StringType(), True),
        T.StructField("modification_time", T.TimestampType(), True),
        T.StructField("length", T.LongType(), True),
        T.StructField("content", T.BinaryType(), True),
    ]
)

# Columns the scoring needs from each table; anything else is optional.
REQUIRED_COLUMNS: dict[str, tuple[str, ...]] = {
    "submission": ("accession_number", "issuername", "issuertradingsymbol"),
    "reporting_owner": ("accession_number", "rptownername"),
    "nonderiv_trans": ("accession_number", "trans_code", "trans_shares", "trans_pricepershare"),
}

# Optional role text of an owner row; an absent column reads as empty text.
OPTIONAL_OWNER_COLUMNS = ("rptowner_relationship", "rptowner_title", "rptowner_txt")

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "submission": SUBMISSION,
    "reporting_owner": REPORTING_OWNER,
    "nonderiv_trans": NONDERIV_TRANS,
}

KEYS = ("person_name", "owner_type", "company_name", "ticker")

ROLLUP_MEASURES = (
    ("total_reported_transaction_value", T.DoubleType()),
    ("max_transaction_value", T.DoubleType()),
    ("open_market_transaction_value", T.DoubleType()),
    ("grant_award_value", T.DoubleType()),
    ("option_exercise_value", T.DoubleType()),
    ("gift_value", T.DoubleType()),
    ("transaction_count", T.LongType()),
    ("filing_count", T.LongType()),
    ("role_score", T.LongType()),
)

PERCENTILES = (
    "reported_value_pct",
    "open_market_value_pct",
    "max_transaction_pct",
    "activity_pct",
    "role_pct",
)

# (percentile column, ranked measure)
RANKED_MEASURES = (
    ("reported_value_pct", "total_reported_transaction_value"),
    ("open_market_value_pct", "open_market_transaction_value"),
    ("max_transaction_pct", "max_transaction_value"),
    ("activity_pct", "filing_count"),
    ("role_pct", "role_score"),
)

# Ranked measures with a proven bound on their distinct values.  role_score
# is an integer from 0 to 40.  filing_count: distinct positive counts c_1 <
# ... < c_d need c_1 + ... + c_d >= d(d+1)/2 owner-filing pairs, so there are
# at most sqrt(2 * pairs) of them (about 1.4 million for 10^12 pairs).
SMALL_DOMAIN_MEASURES = ("filing_count", "role_score")

SCORES = T.StructType(
    [T.StructField(k, T.StringType(), False) for k in KEYS]
    + [T.StructField(n, t, False) for n, t in ROLLUP_MEASURES]
    + [T.StructField(p, T.DoubleType(), False) for p in PERCENTILES]
    + [
        T.StructField("owner_type_adjustment", T.LongType(), False),
        T.StructField("capacity_signal_score", T.DoubleType(), False),
        T.StructField("capacity_tier", T.StringType(), False),
        T.StructField("why_surfaced", T.StringType(), False),
    ]
)

SCORE_COLUMNS = tuple(f.name for f in SCORES.fields)

ROLLUP_COLUMNS = KEYS + tuple(n for n, _ in ROLLUP_MEASURES)

# Columns shown by the screen, in display order.
DISPLAY_COLUMNS = (
    "person_name",
    "owner_type",
    "company_name",
    "ticker",
    "capacity_signal_score",
    "capacity_tier",
    "total_reported_transaction_value",
    "open_market_transaction_value",
    "max_transaction_value",
    "filing_count",
    "role_score",
    "why_surfaced",
)

# Money columns rendered as whole dollars in a profile.
MONEY_COLUMNS = (
    "total_reported_transaction_value",
    "max_transaction_value",
    "open_market_transaction_value",
    "grant_award_value",
    "option_exercise_value",
    "gift_value",
)


def nullable(schema: T.StructType) -> T.StructType:
    """The same schema with every field nullable (for reading files back)."""
    return T.StructType([T.StructField(f.name, f.dataType, True) for f in schema.fields])
