"""Column -> Column rules used by the operators."""

from ownerlens.functions.classify import (
    owner_type,
    role_score,
    transaction_type,
    value_buckets,
)
from ownerlens.functions.numbers import (
    lenient_number,
    transaction_value,
    unparseable,
)
from ownerlens.functions.scoring import (
    capacity_score,
    capacity_tier,
    entity_adjustment,
    whole_dollars,
    why_surfaced,
)
from ownerlens.functions.text import display_name, display_ticker, missing, title_case

__all__ = [
    "capacity_score",
    "capacity_tier",
    "display_name",
    "display_ticker",
    "entity_adjustment",
    "lenient_number",
    "missing",
    "owner_type",
    "role_score",
    "title_case",
    "transaction_type",
    "transaction_value",
    "unparseable",
    "value_buckets",
    "whole_dollars",
    "why_surfaced",
]
