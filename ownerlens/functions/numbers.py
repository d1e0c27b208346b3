"""Lenient number parsing and transaction value.

Share counts and prices arrive as free text.  A text is a number when, after
removing surrounding white space, it is an optional sign, decimal digits with
an optional fraction (or a fraction alone) and an optional exponent, or
``inf``/``infinity`` in any case.  Everything else is missing: thousands
separators, currency signs, ``NaN``, type suffixes such as ``1d``, hex floats
and underscores.  A regular expression guards the cast, because Spark's own
cast accepts some of those.
"""

from __future__ import annotations

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

from ownerlens.config import MONEY_DECIMAL, NUMBER_WHITESPACE

PLAIN_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
INFINITY = r"^(?i)[+-]?(inf|infinity)$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_number_text(c: Column | str) -> Column:
    """True where the text parses as a number (null for null input)."""
    t = F.btrim(_col(c), F.lit(NUMBER_WHITESPACE))
    return t.rlike(PLAIN_NUMBER) | t.rlike(INFINITY)


def lenient_number(c: Column | str) -> Column:
    """The number a text holds as a double, or null when it is not a number."""
    t = F.btrim(_col(c), F.lit(NUMBER_WHITESPACE))
    return F.when(t.rlike(PLAIN_NUMBER) | t.rlike(INFINITY), t.try_cast("double"))


def unparseable(c: Column | str) -> Column:
    """True where a text is present (not null, not empty) but not a number."""
    c = _col(c)
    return c.isNotNull() & (c != F.lit("")) & ~F.coalesce(is_number_text(c), F.lit(False))


def finite_or_zero(v: Column) -> Column:
    """The value when it is a finite number, else 0.0 (null, NaN and infinities)."""
    return F.when(F.abs(v) < F.lit(float("inf")), v).otherwise(F.lit(0.0))


def transaction_value(shares: Column | str, price: Column | str) -> Column:
    """Shares times price; missing or non-finite products count as zero."""
    return finite_or_zero(lenient_number(shares) * lenient_number(price))


# Money is summed as exact decimals, whose whole part has 22 digits.  Larger values are summed in
# ranges of their own, each scaled down by as many steps of 2^16 as bring it below 2^70.
# A power of two scales a double without rounding it, and its decimal is the shortest that reads
# back as the same double.
ORDINARY_BITS = 70
RANGE_BITS = 16


def value_range(v: Column) -> Column:
    """How many steps a value must be scaled down for an exact sum: 0 for all ordinary money."""
    steps = F.ceil((F.log2(F.abs(v)) - F.lit(ORDINARY_BITS)) / F.lit(RANGE_BITS))
    return F.when(F.abs(v) >= F.lit(2.0**ORDINARY_BITS), steps).otherwise(F.lit(0)).cast("int")


def _unit(value_range: Column) -> Column:
    return F.pow(F.lit(2.0), value_range * F.lit(RANGE_BITS))


def exact(v: Column | str, value_range: Column | None = None) -> Column:
    """A value as an exact decimal, for sums that don't depend on row order.

    Without ``value_range``, values beyond the ordinary are null.
    """
    v = _col(v)
    if value_range is not None:
        return (v / _unit(value_range)).cast(MONEY_DECIMAL)
    return F.when(F.abs(v) < F.lit(2.0**ORDINARY_BITS), v).cast(MONEY_DECIMAL)


def total_of_ranges(parts: Column) -> Column:
    """The sum as a double from (range, part) structs, added from the largest range down.

    A sum that no double can hold is given as the largest one of its sign.  Null stays null.
    """
    total = F.aggregate(
        F.sort_array(parts, asc=False),
        F.lit(0.0),
        lambda sofar, p: sofar + F.coalesce(p["part"].cast("double"), F.lit(0.0)) * _unit(p["range"]),
    )
    largest = F.lit(sys.float_info.max)
    return F.when(F.abs(total) <= largest, total).otherwise(F.signum(total) * largest)
