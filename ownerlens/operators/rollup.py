"""Roll owner-transaction activity up to one row per owner and company.

The scoring groups the owner x submission x transaction join by
(person_name, owner_type, company_name, ticker).  Materialising that join is
wasteful and skew-prone: a filing with m owner rows and n transactions makes
m * n rows, and one filing can hold a tenth of all transactions.  Sums,
counts and maxima compose, so ``owner_company_rollup`` instead

1. aggregates transactions per accession (map-side partial aggregation
   collapses the hot filing before any shuffle),
2. aggregates owner rows per (accession, person_name, owner_type) and
   submission rows per (accession, company_name, ticker), keeping counts so
   repeated rows still multiply,
3. joins the three one-row-per-key tables on the accession, and
4. aggregates to the final groups, scaling each filing's sums by the number
   of owner and submission rows that would have repeated them.

Sums are exact decimals, which hold all ordinary money.  A group with a larger value, a fault in the
source as a rule, gets no sums at first: ``with_large_values`` adds them up by ranges
of sizes for those groups alone, so that one such value neither stops nor slows the rest.

``rollup_joined_rows`` computes the same table from the row-level join and is
kept for row-level use and as a cross-check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ownerlens.config import DEFAULT_RULES, MISSING_NAME, MISSING_TICKER, MONEY_DECIMAL, ScoringRules
from ownerlens.functions.classify import owner_type, role_score, value_buckets
from ownerlens.functions.numbers import exact, total_of_ranges, transaction_value, value_range
from ownerlens.functions.text import display_name, display_ticker, missing
from ownerlens.schemas import KEYS, OPTIONAL_OWNER_COLUMNS, ROLLUP_COLUMNS

BUCKETS = ("open_market_value", "grant_award_value", "option_exercise_value", "gift_value")

# Summed measures of the rollup and the per-filing sums they come from.
SUMS = {
    "total_reported_transaction_value": "sum_value",
    "open_market_transaction_value": "sum_open_market_value",
    "grant_award_value": "sum_grant_award_value",
    "option_exercise_value": "sum_option_exercise_value",
    "gift_value": "sum_gift_value",
}


def _optional(df: DataFrame, name: str):
    return F.col(name) if name in df.columns else None


def enrich_owners(
    owners: DataFrame, rules: ScoringRules = DEFAULT_RULES, extra_keys: tuple[str, ...] = ()
) -> DataFrame:
    """Owner rows with person_name, owner_type and role_score.

    Classifying owners before the transaction join runs each classifier once
    per owner row instead of once per joined row.
    """
    rel, title, txt = (_optional(owners, c) for c in OPTIONAL_OWNER_COLUMNS)
    named = owners.select(
        "accession_number",
        *extra_keys,
        display_name("rptownername").alias("person_name"),
        role_score(rel, title, txt, rules).alias("role_score"),
    )
    return named.withColumn("owner_type", owner_type("person_name"))


def enrich_submissions(submission: DataFrame, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """Submission rows with the grouping company_name and ticker."""
    return submission.select(
        "accession_number",
        *extra_keys,
        display_name("issuername").alias("company_name"),
        display_ticker("issuertradingsymbol").alias("ticker"),
    )


def enrich_transactions(trans: DataFrame) -> DataFrame:
    """Transaction rows with transaction_value and the four value buckets."""
    value = transaction_value("trans_shares", "trans_pricepershare")
    with_value = trans.select(
        "accession_number", "trans_code", value.alias("transaction_value")
    )
    buckets = value_buckets("trans_code", F.col("transaction_value"))
    return with_value.select("*", *[c.alias(n) for n, c in buckets.items()])


def _valued_transactions(trans: DataFrame) -> DataFrame:
    value = transaction_value("trans_shares", "trans_pricepershare")
    return trans.select("accession_number", "trans_code", value.alias("transaction_value"))


def _exact_sums() -> list[Column]:
    """Sums of the rows' ``exact_value``, in all and by bucket.

    The value is converted to an exact decimal once per row; the buckets then
    pick that decimal or a decimal zero, so the conversion is not repeated
    for each bucket.
    """
    buckets = value_buckets("trans_code", F.col("exact_value"), F.lit(0).cast(MONEY_DECIMAL))
    return [F.sum("exact_value").alias("sum_value"), *[F.sum(buckets[b]).alias(f"sum_{b}") for b in BUCKETS]]


def transactions_per_filing(trans: DataFrame) -> DataFrame:
    """One row per accession: transaction rows, exact sums, maximum, codes.

    Sums leave out values too large for them, which ``large_values`` counts.
    """
    rows = _valued_transactions(trans).withColumn("exact_value", exact("transaction_value"))
    return rows.groupBy("accession_number").agg(
        F.count(F.lit(1)).alias("n_trans"),
        F.count(F.when(F.col("exact_value").isNull(), 1)).alias("large_values"),
        F.max("transaction_value").alias("max_value"),
        *_exact_sums(),
        F.count(F.when(~missing("trans_code"), F.lit(1))).alias("n_codes"),
    )


def transactions_per_range(trans: DataFrame) -> DataFrame:
    """Like ``transactions_per_filing``, but a row for each range of value sizes, and all sums exact."""
    ranged = _valued_transactions(trans).withColumn("range", value_range(F.col("transaction_value")))
    return ranged.withColumn("exact_value", exact("transaction_value", F.col("range"))).groupBy(
        "accession_number", "range"
    ).agg(
        F.count(F.lit(1)).alias("n_trans"),
        F.max("transaction_value").alias("max_value"),
        *_exact_sums(),
        F.count(F.when(~missing("trans_code"), F.lit(1))).alias("n_codes"),
    )


def owners_per_filing(
    owners: DataFrame, rules: ScoringRules = DEFAULT_RULES, extra_keys: tuple[str, ...] = ()
) -> DataFrame:
    """One row per accession and owner, with how many rows they have."""
    return (
        enrich_owners(owners, rules, extra_keys)
        .groupBy("accession_number", *extra_keys, "person_name", "owner_type")
        .agg(F.count(F.lit(1)).alias("owner_rows"), F.max("role_score").alias("role_score"))
    )


def companies_per_filing(submission: DataFrame, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """One row per accession and company, with how many rows they have."""
    return (
        enrich_submissions(submission, extra_keys)
        .groupBy("accession_number", *extra_keys, "company_name", "ticker")
        .agg(F.count(F.lit(1)).alias("submission_rows"))
    )


def filings_in_groups(o: DataFrame, s: DataFrame, extra_keys: tuple[str, ...] = (), how: str = "left") -> DataFrame:
    """Each filing once in every group it belongs to, from its owners and companies.

    ``copies`` says how many joined rows each transaction of the filing would appear in.
    """
    s = s.withColumnRenamed("accession_number", "s_accession")
    return o.join(s, o["accession_number"].eqNullSafe(s["s_accession"]), how).select(
        "accession_number",
        *extra_keys,
        "person_name",
        "owner_type",
        F.coalesce("company_name", F.lit(MISSING_NAME)).alias("company_name"),
        F.coalesce("ticker", F.lit(MISSING_TICKER)).alias("ticker"),
        "role_score",
        (F.col("owner_rows") * F.coalesce(F.col("submission_rows"), F.lit(1))).alias("copies"),
    )


def _grouped_filings(
    submission: DataFrame, owners: DataFrame, rules: ScoringRules, extra_keys: tuple[str, ...]
) -> DataFrame:
    owner_keys = tuple(k for k in extra_keys if k in owners.columns)
    filing_keys = tuple(k for k in extra_keys if k not in owner_keys)
    return filings_in_groups(
        owners_per_filing(owners, rules, owner_keys),
        companies_per_filing(submission, filing_keys),
        extra_keys,
        "inner" if filing_keys else "left",
    )


def scored_keys(submission: DataFrame, owners: DataFrame, rules: ScoringRules = DEFAULT_RULES) -> DataFrame:
    """The keys of the rollup's rows; transactions don't add any."""
    return _grouped_filings(submission, owners, rules, ()).select(*KEYS).distinct()


def _scaled(sum_col: str) -> Column:
    return F.col("copies").cast("decimal(20,0)") * F.coalesce(F.col(sum_col), F.lit(0).cast("decimal(38,6)"))


def owner_company_rollup(
    submission: DataFrame,
    owners: DataFrame,
    trans: DataFrame,
    rules: ScoringRules = DEFAULT_RULES,
    extra_keys: tuple[str, ...] = (),
) -> DataFrame:
    """One row per (person_name, owner_type, company_name, ticker) with the
    nine activity measures.

    The sums of a group with a value beyond ordinary money are null until
    ``with_large_values`` fills them in.

    ``extra_keys`` are columns (such as a quarter) added to the grouping.  They are the
    owners' where those have them.  Otherwise they are the submissions', and owner rows whose
    filing has no submission row are left out, since they cannot be placed in a group.
    """
    filings = _grouped_filings(submission, owners, rules, tuple(extra_keys))
    return rollup_filings(filings, transactions_per_filing(trans), tuple(extra_keys))


def rollup_filings(filings: DataFrame, t: DataFrame, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """The rollup from ``filings_in_groups`` and ``transactions_per_filing``."""
    t = t.withColumnRenamed("accession_number", "t_accession")
    joined = filings.join(t, filings["accession_number"].eqNullSafe(t["t_accession"]), "left")
    prepared = joined.select(
        "accession_number",
        *extra_keys,
        *KEYS,
        *[_scaled(source).alias(source) for source in SUMS.values()],
        F.coalesce("large_values", F.lit(0)).alias("large_values"),
        F.coalesce("max_value", F.lit(0.0)).alias("max_value"),
        (F.col("copies") * F.coalesce(F.col("n_codes"), F.lit(0))).alias("codes"),
        "role_score",
    )
    ordinary = F.max("large_values") == 0
    return prepared.groupBy(*extra_keys, *KEYS).agg(
        *[F.when(ordinary, F.sum(source)).cast("double").alias(name) for name, source in SUMS.items()],
        F.max("max_value").alias("max_transaction_value"),
        F.sum("codes").cast("long").alias("transaction_count"),
        # Rows are unique per (accession, group) here, so counting non-null
        # accessions counts distinct filings.
        F.count("accession_number").alias("filing_count"),
        F.max("role_score").cast("long").alias("role_score"),
    ).select(*extra_keys, *ROLLUP_COLUMNS)


def with_large_values(
    rollup: DataFrame,
    submission: DataFrame,
    owners: DataFrame,
    trans: DataFrame,
    rules: ScoringRules = DEFAULT_RULES,
    extra_keys: tuple[str, ...] = (),
) -> DataFrame:
    """A written ``rollup`` of the same tables with the sums that it lacks.

    Sums are taken for each range of sizes and then added in a fixed order, so they
    don't depend on the order of rows.  Without such groups the rollup is returned as it is.
    """
    filings = _grouped_filings(submission, owners, rules, tuple(extra_keys))
    return fill_large_sums(rollup, filings, transactions_per_range(trans), tuple(extra_keys))


def fill_large_sums(rollup: DataFrame, filings: DataFrame, t: DataFrame, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """``with_large_values`` from ``filings_in_groups`` and ``transactions_per_range``."""
    keys = [*extra_keys, *KEYS]
    unsummed = rollup.where(F.col("total_reported_transaction_value").isNull()).select(*keys)
    if unsummed.isEmpty():
        return rollup
    t = t.select(F.col("accession_number").alias("t_accession"), "range", *SUMS.values())
    filings = filings.join(unsummed, keys, "left_semi")
    parts = (
        filings.join(t, filings["accession_number"].eqNullSafe(t["t_accession"]))
        .groupBy(*keys, "range")
        .agg(*[F.sum(_scaled(source)).alias(source) for source in SUMS.values()])
    )
    ranges = {name: F.collect_list(F.struct("range", F.col(source).alias("part"))) for name, source in SUMS.items()}
    totals = parts.groupBy(*keys).agg(*[total_of_ranges(r).alias(f"all_{name}") for name, r in ranges.items()])
    filled = {name: F.coalesce(name, f"all_{name}") for name in SUMS}
    return rollup.join(totals, keys, "left").withColumns(filled).select(*rollup.columns)


def enrich_joined_rows(joined: DataFrame, rules: ScoringRules = DEFAULT_RULES) -> DataFrame:
    """Row-level join output with every derived column of the scoring."""
    rel, title, txt = (_optional(joined, c) for c in OPTIONAL_OWNER_COLUMNS)
    value = transaction_value("trans_shares", "trans_pricepershare")
    rows = joined.select(
        "*",
        display_name("rptownername").alias("person_name"),
        display_name("issuername").alias("company_name"),
        display_ticker("issuertradingsymbol").alias("ticker"),
        role_score(rel, title, txt, rules).alias("role_score"),
        value.alias("transaction_value"),
    ).withColumn("owner_type", owner_type("person_name"))
    buckets = value_buckets("trans_code", F.col("transaction_value"))
    return rows.select("*", *[c.alias(n) for n, c in buckets.items()])


def rollup_joined_rows(joined: DataFrame, rules: ScoringRules = DEFAULT_RULES) -> DataFrame:
    """The rollup computed directly from row-level joined rows; sums as in ``owner_company_rollup``."""
    rows = enrich_joined_rows(joined, rules)
    ordinary = F.count(F.when(exact("transaction_value").isNull(), 1)) == 0
    sources = ("transaction_value", *BUCKETS)
    return rows.groupBy(*KEYS).agg(
        *[F.when(ordinary, F.sum(exact(v))).cast("double").alias(name) for name, v in zip(SUMS, sources)],
        F.max("transaction_value").alias("max_transaction_value"),
        F.count(F.when(~missing("trans_code"), F.lit(1))).alias("transaction_count"),
        F.countDistinct("accession_number").alias("filing_count"),
        F.max("role_score").cast("long").alias("role_score"),
    ).select(*ROLLUP_COLUMNS)
