"""Id cleaning: fixed vectors and a property test against exact decimal arithmetic."""

from __future__ import annotations

from decimal import Decimal, InvalidOperation

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortcast.functions.ids import birth_month, canonical_id, number_cell_id, opt_out_key, strict_id, trim_ws

VECTORS = [
    (" 007 ", "7"), ("+5", "5"), ("\t12\n", "12"), ("12.9", "12"), ("-12.9", "-12"), ("1e3", "1000"),
    ("9007199254740993", "9007199254740993"), ("10000000137.0", "10000000137"), (" 010000000137", "10000000137"),
    ("1,234", None), ("abc", None), ("12d", None), ("0x1F", None), ("", None), ("NaN", None), (None, None),
    ("inf", None), ("1e30", None), ("n/a", None), ("1_000", None), ("-0.5", "0"), ("12.", "12"), (".5", "0"),
    ("9223372036854775807", "9223372036854775807"), ("9223372036854775808", None),
    ("-9223372036854775808", "-9223372036854775808"), ("1.5e2", "150"), ("12345e-2", "123"),
    ("0e999999999999", "0"), ("1e999999999999", None), ("1e-999999999999", "0"), ("  \r\n 42 \x0b", "42"),
]


def reference_canonical(text):
    """Exact decimal reading of an id text, for comparison (made-up inputs only)."""
    if text is None:
        return None
    t = text.strip(" \t\n\x0b\f\r")
    import re
    if not re.fullmatch(r"[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?", t):
        return None
    mant, _, exp = t.replace("E", "e").partition("e")
    if exp and abs(int(exp)) > 400:
        digits = mant.lstrip("+-").replace(".", "").strip("0")
        if not digits:
            return "0"
        return "0" if int(exp) < 0 else None
    try:
        value = Decimal(t)
    except InvalidOperation:
        return None
    whole = int(value)  # truncates toward zero
    if not -(2 ** 63) <= whole < 2 ** 63:
        return None
    return str(whole)


def _eval(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    return [r[0] for r in df.select(fn("x")).collect()]


def test_canonical_vectors(spark):
    got = _eval(spark, [v for v, _ in VECTORS], canonical_id)
    assert got == [e for _, e in VECTORS]


def test_reference_agrees_with_vectors():
    for text, expected in VECTORS:
        assert reference_canonical(text) == expected, text


number_texts = st.one_of(
    st.integers(min_value=-(2 ** 70), max_value=2 ** 70).map(str),
    st.decimals(allow_nan=False, allow_infinity=False, places=3, min_value=-10 ** 20, max_value=10 ** 20).map(str),
    st.from_regex(r"[ \t]?[+-]?[0-9]{0,22}(\.[0-9]{0,5})?([eE][+-]?[0-9]{1,3})?[ \n]?", fullmatch=True),
    st.text(alphabet="0123456789.,eE+- xn/a", max_size=12),
)


@settings(max_examples=60, deadline=None)
@given(st.lists(number_texts, min_size=1, max_size=40))
def test_canonical_matches_exact_decimal(spark, texts):
    got = _eval(spark, texts, canonical_id)
    assert got == [reference_canonical(t) for t in texts]


def test_trim_and_keys(spark):
    df = spark.createDataFrame([(" \t10,000,307,749 \n",), ("10.000.1 ",)], "x string")
    got = [tuple(r) for r in df.select(trim_ws("x"), opt_out_key("x")).collect()]
    assert got == [("10,000,307,749", "10000307749"), ("10.000.1", "10.000.1")]


def test_strict_id(spark):
    assert _eval(spark, [" 007 ", "12.9", "x", None], strict_id) == ["7", None, None, None]


@pytest.mark.parametrize("value,expected", [
    (19560826, 8), (19560026, 0), (None, None), (1950, None), (19501231, 12)])
def test_birth_month(spark, value, expected):
    df = spark.createDataFrame([(value,)], "b int")
    assert df.select(birth_month("b")).first()[0] == expected


def test_number_cells(spark):
    values = [10000000137.0, 10000000137.9, -3.7, float("nan"), float("inf"), 1e19, -1e30, None]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [r[0] for r in df.select(number_cell_id("v")).collect()]
    assert got == ["10000000137", "10000000137", "-3", None, None, "1" + 19 * "0", "-1" + 30 * "0", None]
