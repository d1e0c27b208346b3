"""Score arithmetic: adjustment, weighted score, tier, explanation, dollars."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ownerlens.config import (
    DEFAULT_RULES,
    ENTITY,
    WHY_ENTITY,
    WHY_FALLBACK,
    WHY_HIGH_TOTAL,
    WHY_LARGE_SINGLE,
    WHY_MEANINGFUL_TOTAL,
    WHY_MULTIPLE_FILINGS,
    WHY_OPEN_MARKET,
    WHY_PREFIX,
    WHY_ROLE,
    ScoringRules,
)


def entity_adjustment(owner_type: Column, rules: ScoringRules = DEFAULT_RULES) -> Column:
    """Points added for the owner type: negative for entities, else 0."""
    return F.when(owner_type == F.lit(ENTITY), F.lit(rules.entity_adjustment)).otherwise(
        F.lit(0)
    ).cast("long")


def round_half_even_1(x: Column) -> Column:
    """Scale by 10, round to the nearest integer with halves to even, scale back."""
    return F.rint(x * F.lit(10.0)) / F.lit(10.0)


def capacity_score(
    reported_value_pct: Column,
    open_market_value_pct: Column,
    max_transaction_pct: Column,
    activity_pct: Column,
    role_pct: Column,
    adjustment: Column,
    rules: ScoringRules = DEFAULT_RULES,
) -> Column:
    """Weighted percentiles plus adjustment, clipped to 0-100, one decimal.

    The terms are added as doubles from left to right in a fixed order, so the
    last bit of the result is the same in every engine that follows it.
    """
    raw = (
        F.lit(rules.reported_value_weight) * reported_value_pct
        + F.lit(rules.open_market_weight) * open_market_value_pct
        + F.lit(rules.max_transaction_weight) * max_transaction_pct
        + F.lit(rules.activity_weight) * activity_pct
        + F.lit(rules.role_weight) * role_pct
        + adjustment.cast("double")
    )
    clipped = F.least(F.greatest(raw, F.lit(0.0)), F.lit(100.0))
    return round_half_even_1(clipped)


def capacity_tier(score: Column, rules: ScoringRules = DEFAULT_RULES) -> Column:
    """Tier label of a rounded score."""
    expr = None
    for floor, label in rules.tiers:
        cond = score >= F.lit(floor)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(rules.bottom_tier))


def why_surfaced(
    owner_type: Column,
    total: Column,
    max_value: Column,
    open_market: Column,
    role: Column,
    filings: Column,
    rules: ScoringRules = DEFAULT_RULES,
) -> Column:
    """One sentence listing the reasons that apply, in a fixed order."""
    reasons = [
        F.when(owner_type == F.lit(ENTITY), F.lit(WHY_ENTITY)),
        F.when(total >= F.lit(rules.high_total), F.lit(WHY_HIGH_TOTAL)).when(
            total >= F.lit(rules.meaningful_total), F.lit(WHY_MEANINGFUL_TOTAL)
        ),
        F.when(max_value >= F.lit(rules.large_single), F.lit(WHY_LARGE_SINGLE)),
        F.when(open_market >= F.lit(rules.open_market_floor), F.lit(WHY_OPEN_MARKET)),
        F.when(role >= F.lit(rules.role_floor), F.lit(WHY_ROLE)),
        F.when(filings >= F.lit(rules.multiple_filings), F.lit(WHY_MULTIPLE_FILINGS)),
    ]
    listed = F.concat_ws(", ", *reasons)
    body = F.coalesce(F.nullif(listed, F.lit("")), F.lit(WHY_FALLBACK))
    return F.concat(F.lit(WHY_PREFIX), body, F.lit("."))


def whole_dollars(value: Column) -> Column:
    """``$`` and the value rounded half to even, with thousands separators."""
    return F.concat(F.lit("$"), F.format_number(value, 0))
