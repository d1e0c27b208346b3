"""Randomised checks of the text rules against plain-Python statements of them."""

from __future__ import annotations

import math
import re

from hypothesis import HealthCheck, example, given, settings
from hypothesis import strategies as st

from ownerlens.functions import numbers, text

# Letters and marks seen in owner and issuer names, plus digits, punctuation
# and white space.
ALPHABET = "abcxyzABCXYZéÉøØåÅëËßıİĳǆǅǄ0123456789 '-.,&/\t "

names = st.lists(st.text(alphabet=ALPHABET, min_size=0, max_size=24), min_size=1, max_size=40)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=names)
@example(values=["Aİß", "İßß", "ß", "ßß-ßa ß", "1ß'ßS"])
def test_title_case_agrees_with_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    got = [r.y for r in df.select(text.title_case("x").alias("y")).collect()]
    for v, g in zip(values, got):
        assert g == v.title(), (v, g)


NUMBER = re.compile(r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?")
INFINITY = re.compile(r"[+-]?(inf|infinity)", re.IGNORECASE)


def rule_number(s):
    if s is None:
        return None
    t = s.strip(" \t\n\x0b\x0c\r")
    if re.fullmatch(NUMBER.pattern, t, re.ASCII):
        return float(t)
    if INFINITY.fullmatch(t):
        return -math.inf if t.startswith("-") else math.inf
    return None


number_texts = st.lists(
    st.one_of(
        st.none(),
        st.text(alphabet="0123456789.eE+-, $_dfxinIN \t", max_size=10),
        st.floats(allow_nan=True, allow_infinity=True).map(repr),
        st.integers(-10**12, 10**12).map(str),
    ),
    min_size=1,
    max_size=60,
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=number_texts)
def test_lenient_number_agrees_with_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    got = [r.y for r in df.select(numbers.lenient_number("x").alias("y")).collect()]
    for v, g in zip(values, got):
        expected = rule_number(v)
        if expected is None:
            assert g is None, (v, g)
        else:
            assert g == expected, (v, g)
