"""Classifiers: owner type, role score, transaction type and value buckets.

Each is a plain literal-substring or equality test written with built-in
expressions (``contains``, ``isin``, ``when``), so the keyword lists compile
once into the generated code instead of being rebuilt per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ownerlens.config import (
    DEFAULT_RULES,
    DIRECTOR_KEYWORDS,
    ENTITY,
    ENTITY_KEYWORDS,
    GIFT_CODES,
    GRANT_AWARD_CODES,
    INDIVIDUAL,
    OFFICER_KEYWORDS,
    OPEN_MARKET_CODES,
    OPTION_EXERCISE_CODES,
    OTHER_KEYWORDS,
    OTHER_TRANSACTION_TYPE,
    TEN_PERCENT_KEYWORDS,
    TRANSACTION_TYPES,
    ScoringRules,
)
from ownerlens.functions.text import strip


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def literal_alternation(keywords: tuple[str, ...]) -> str:
    """A regular expression matching any of the literal substrings.

    Keywords are grouped by their first character, so at most text positions
    the matcher rejects every group after one comparison.
    """
    groups: dict[str, list[str]] = {}
    for k in keywords:
        groups.setdefault(k[0], []).append(k[1:])
    parts = []
    for first, rests in groups.items():
        head = r"\Q" + first + r"\E"
        if any(r == "" for r in rests):
            parts.append(head)
        else:
            parts.append(head + "(?:" + "|".join(r"\Q" + r + r"\E" for r in rests) + ")")
    return "|".join(parts)


def contains_any(text: Column, keywords: tuple[str, ...]) -> Column:
    """True when the text contains any of the literal substrings.

    One precompiled regular expression per keyword family keeps the generated
    code small; a chain of dozens of ``contains`` calls compiles into methods
    too large for the JIT.
    """
    return text.rlike(literal_alternation(keywords))


def owner_type(person_name: Column | str) -> Column:
    """``Entity`` when the padded lower-case name holds an entity marker."""
    padded = F.concat(F.lit(" "), strip(F.lower(_col(person_name))), F.lit(" "))
    return F.when(contains_any(padded, ENTITY_KEYWORDS), F.lit(ENTITY)).otherwise(
        F.lit(INDIVIDUAL)
    )


def role_text(*fields: Column | None) -> Column:
    """Lower-cased role fields joined by single spaces.

    A missing value (null or empty) reads as ``nan``; an absent column (None)
    reads as empty text.  Fields are filled before joining so two fields can
    never run together into a keyword.
    """
    parts = []
    for f in fields:
        if f is None:
            parts.append(F.lit(""))
        else:
            parts.append(F.when(f.isNull() | (f == F.lit("")), F.lit("nan")).otherwise(F.lower(f)))
    return F.concat_ws(" ", *parts)


def role_score(
    relationship: Column | None,
    title: Column | None,
    remarks: Column | None,
    rules: ScoringRules = DEFAULT_RULES,
) -> Column:
    """Points for officer, director, ten-percent and other roles, capped."""
    text = role_text(relationship, title, remarks)

    def points(keywords: tuple[str, ...], value: int) -> Column:
        return F.when(contains_any(text, keywords), F.lit(value)).otherwise(F.lit(0))

    total = (
        points(OFFICER_KEYWORDS, rules.officer_points)
        + points(DIRECTOR_KEYWORDS, rules.director_points)
        + points(TEN_PERCENT_KEYWORDS, rules.ten_percent_points)
        + points(OTHER_KEYWORDS, rules.other_points)
    )
    return F.least(total, F.lit(rules.role_cap)).cast("long")


def transaction_type(code: Column | str) -> Column:
    """Readable category of a transaction code (stripped, upper-cased)."""
    normalised = F.upper(strip(_col(code)))
    expr = None
    for c, label in TRANSACTION_TYPES:
        cond = normalised == F.lit(c)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(OTHER_TRANSACTION_TYPE))


def bucket(
    code: Column | str, value: Column, codes: tuple[str, ...], zero: Column | None = None
) -> Column:
    """The value when the raw code is one of ``codes`` exactly, else zero
    (``0.0`` unless another zero of the value's type is given)."""
    return F.when(_col(code).isin(*codes), value).otherwise(F.lit(0.0) if zero is None else zero)


def value_buckets(code: Column | str, value: Column, zero: Column | None = None) -> dict[str, Column]:
    """The four value buckets keyed by output column name."""
    return {
        "open_market_value": bucket(code, value, OPEN_MARKET_CODES, zero),
        "grant_award_value": bucket(code, value, GRANT_AWARD_CODES, zero),
        "option_exercise_value": bucket(code, value, OPTION_EXERCISE_CODES, zero),
        "gift_value": bucket(code, value, GIFT_CODES, zero),
    }
