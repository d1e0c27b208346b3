"""Screening the finished scores: filters, search, summaries and profiles.

Screening never recomputes percentiles or scores: every operator here takes
the scores table as input and only filters, projects or summarises it.
Figures that depend on the whole input (whether any individual exists, the
summary numbers repeated on each row) are scalar subqueries, which Spark runs
once and merges, so no row set is crossed with another.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ownerlens.config import INDIVIDUAL
from ownerlens.functions.scoring import whole_dollars
from ownerlens.schemas import DISPLAY_COLUMNS, KEYS, MONEY_COLUMNS

LABEL_SEPARATOR = " — "
DEFAULT_MIN_SCORE = 50.0


def selected(owner_types: Iterable[str], tiers: Iterable[str], min_score: float) -> Column:
    """True where owner type and tier are among those chosen and the score reaches the minimum."""
    owner_types, tiers = list(owner_types), list(tiers)
    if not owner_types or not tiers:
        return F.lit(False)
    return (
        F.col("owner_type").isin(*owner_types)
        & F.col("capacity_tier").isin(*tiers)
        & (F.col("capacity_signal_score") >= F.lit(float(min_score)))
    )


def screen_filter(
    scores: DataFrame,
    owner_types: Iterable[str],
    tiers: Iterable[str],
    min_score: float,
) -> DataFrame:
    """Rows whose owner type and tier are selected and whose score reaches the
    minimum.  An empty selection keeps no row."""
    return scores.where(selected(owner_types, tiers, min_score))


def any_individual(scores: DataFrame) -> Column:
    """Scalar subquery: 1 when any row is an individual, else 0."""
    return scores.select(
        F.coalesce(
            F.max(F.when(F.col("owner_type") == F.lit(INDIVIDUAL), 1).otherwise(0)), F.lit(0)
        )
    ).scalar()


def default_screen(scores: DataFrame, min_score: float = DEFAULT_MIN_SCORE) -> DataFrame:
    """Individuals if any exist (else every owner type), every tier, score at
    least ``min_score``."""
    owner_ok = (F.col("owner_type") == F.lit(INDIVIDUAL)) | (any_individual(scores) == F.lit(0))
    return scores.where(
        owner_ok
        & F.col("capacity_tier").isNotNull()
        & (F.col("capacity_signal_score") >= F.lit(float(min_score)))
    )


def search_pattern(term: str) -> str:
    """A case-insensitive, Unicode-folding Java regular expression."""
    return "(?iu)" + term


def matches(name: str = "", company: str = "", ticker: str = "") -> Column:
    """True where every non-empty term matches its column (see ``text_search``)."""
    found = F.lit(True)
    for term, column in ((name, "person_name"), (company, "company_name"), (ticker, "ticker")):
        if term:
            found = found & F.coalesce(F.col(column).rlike(search_pattern(term)), F.lit(False))
    return found


def text_search(
    scores: DataFrame, name: str = "", company: str = "", ticker: str = ""
) -> DataFrame:
    """Rows where every non-empty term matches its column as a regular
    expression anywhere in the text, ignoring case.  A missing value never
    matches; an invalid pattern raises an error."""
    return scores.where(matches(name, company, ticker))


def display_projection(scores: DataFrame) -> DataFrame:
    """The twelve columns the screen displays, in display order."""
    return scores.select(*DISPLAY_COLUMNS)


def profile_label(person: Column, company: Column) -> Column:
    return F.concat(person, F.lit(LABEL_SEPARATOR), company)


def profile_labels(scores: DataFrame) -> DataFrame:
    return scores.select(
        *KEYS, profile_label(F.col("person_name"), F.col("company_name")).alias("label")
    )


def profile_lookup(scores: DataFrame) -> DataFrame:
    """For each label, the row its profile shows: best score, then smallest
    ticker.  Spark computes this window with a partial per-partition top-1
    before the shuffle, so large label groups never pile into one task."""
    labelled = scores.select(
        "*", profile_label(F.col("person_name"), F.col("company_name")).alias("label")
    )
    w = Window.partitionBy("label").orderBy(
        F.col("capacity_signal_score").desc(), F.col("ticker").asc()
    )
    return (
        labelled.withColumn("__rn", F.row_number().over(w))
        .where(F.col("__rn") == 1)
        .select("label", "ticker", "capacity_signal_score", "capacity_tier", "why_surfaced")
    )


def profile_details(scores: DataFrame) -> DataFrame:
    """Profile fields with the six money columns as whole dollars."""
    return scores.select(
        *KEYS,
        "capacity_signal_score",
        "capacity_tier",
        "role_score",
        "why_surfaced",
        "filing_count",
        *[whole_dollars(F.col(c)).alias(c) for c in MONEY_COLUMNS],
    )


def facet_values(scores: DataFrame) -> DataFrame:
    """Distinct non-null owner types and tiers offered as screen choices."""
    choices = [
        F.struct(F.lit(facet).alias("facet"), F.col(facet).alias("value"))
        for facet in ("owner_type", "capacity_tier")
    ]
    return scores.select(F.inline(F.array(*choices))).where(F.col("value").isNotNull()).distinct()


def screen_metrics(screened: DataFrame) -> DataFrame:
    """One row: records, distinct owners, distinct companies, top score (null
    when there are no rows)."""
    return screened.agg(
        F.count(F.lit(1)).alias("records"),
        F.countDistinct("person_name").alias("unique_owners"),
        F.countDistinct("company_name").alias("unique_companies"),
        F.max("capacity_signal_score").alias("top_score"),
    )


def approx_screen_metrics(screened: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Like ``screen_metrics`` with HyperLogLog distinct counts."""
    return screened.agg(
        F.count(F.lit(1)).alias("records"),
        F.approx_count_distinct("person_name", rsd).alias("unique_owners"),
        F.approx_count_distinct("company_name", rsd).alias("unique_companies"),
        F.max("capacity_signal_score").alias("top_score"),
    )


def with_metrics(screened: DataFrame) -> DataFrame:
    """The display columns plus the screen's summary figures on every row."""
    m = screen_metrics(screened)
    figures = [m.select(c).scalar().alias(c) for c in m.columns]
    return screened.select(*DISPLAY_COLUMNS, *figures)
