"""Text rules: missing values, title-cased names, upper-cased tickers, strip.

All functions map Columns to Columns with built-in expressions, so they stay
inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ownerlens.config import MISSING_NAME, MISSING_TICKER, STRIP_WHITESPACE

# Any character that is not a cased letter (upper, lower or title case).
_UNCASED = r"([^\p{Lu}\p{Ll}\p{Lt}])"
# Stand-in for a space while title-casing; assumed absent from names.
_SPACE_STAND_IN = "\u0001"
# One or more white-space characters (the same set ``strip`` removes).
_WHITESPACE_RUN = "[" + "".join(f"\\x{{{ord(ch):x}}}" for ch in STRIP_WHITESPACE) + "]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def missing(c: Column | str) -> Column:
    """True where a text field is missing: null or empty."""
    c = _col(c)
    return c.isNull() | (c == F.lit(""))


def blank_to_null(c: Column | str) -> Column:
    """The text, with an empty field turned into null."""
    c = _col(c)
    return F.when(~missing(c), c)


def strip(c: Column | str) -> Column:
    """Remove leading and trailing white space, tabs and line breaks included."""
    return F.btrim(_col(c), F.lit(STRIP_WHITESPACE))


def title_case(c: Column | str) -> Column:
    """Unicode title case: a cased letter at the start or after any character
    that is not a cased letter is title-cased, every other cased letter is
    lower-cased.  Nothing is trimmed.

    ``initcap`` only starts words after a space.  To make every uncased
    character a word boundary, spaces are parked on a stand-in character, a
    space is inserted after each uncased character, ``initcap`` runs, and the
    inserted spaces are dropped again.
    """
    # The title case of a word-initial sharp s is the two letters "Ss";
    # initcap keeps the single letter.  Lower-casing can turn a cased letter into
    # several characters, so words are told apart in the text as it came.
    started = F.regexp_replace(_col(c), "(^|" + _UNCASED[1:-1] + ")ß", "$1Ss")
    parked = F.translate(started, " ", _SPACE_STAND_IN)
    split = F.regexp_replace(parked, _UNCASED, "$1 ")
    capped = F.initcap(split)
    joined = F.regexp_replace(capped, " ", "")
    return F.translate(joined, _SPACE_STAND_IN, " ")


def display_name(c: Column | str) -> Column:
    """Grouping name of an owner or issuer: title case, missing as ``Nan``."""
    c = _col(c)
    return F.when(missing(c), F.lit(MISSING_NAME)).otherwise(title_case(c))


def display_ticker(c: Column | str) -> Column:
    """Grouping ticker: Unicode upper case without trimming, missing as ``NAN``."""
    c = _col(c)
    return F.when(missing(c), F.lit(MISSING_TICKER)).otherwise(F.upper(c))


def squeeze_spaces(c: Column | str) -> Column:
    """Strip surrounding white space and collapse inner runs to one space."""
    return F.regexp_replace(strip(c), _WHITESPACE_RUN, " ")
