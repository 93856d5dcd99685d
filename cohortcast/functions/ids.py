"""Member-id cleaning as Column expressions.

Ids arrive dirty from every source: padded with blanks, tabs or newlines, with
thousands separators, written as floats ('10000000137.0') or with an extra
leading zero. All cleaning is done with built-in functions so it stays inside
whole-stage code generation; no Python runs per row.

``canonical_id`` is the single definition of "the same member id" used to
match workbooks, the mailbox and signals. It parses the text as an exact
decimal number (no floating point), truncates toward zero and renders the
integer without sign or leading zeros; anything that is not a number, or that
falls outside the signed 64-bit range, becomes NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space removed around ids: space, tab, LF, vertical tab, form feed, CR.
WHITE_SPACE_CHARS = " \t\n\x0b\f\r"
WHITE_SPACE_CLASS = r"[ \t\n\x0B\f\r]"
# A decimal number: optional sign, digits with an optional fraction, optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z"
# Zeros appended by an exponent beyond which any non-zero mantissa overflows
# 64 bits (2^63 has 19 digits).
_MAX_SHIFT = 20


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c: Column | str) -> Column:
    """Remove leading and trailing white space (``F.trim`` alone only strips blanks)."""
    return F.trim(_col(c), F.lit(WHITE_SPACE_CHARS))


def strip_commas(c: Column | str) -> Column:
    """Remove thousands separators written as commas ('10,000,307,749')."""
    return F.replace(_col(c), F.lit(","), F.lit(""))


def opt_out_key(c: Column | str) -> Column:
    """Key of a web signal's target: commas removed, then white space trimmed."""
    return trim_ws(strip_commas(c))


def _canonical_general(t: Column) -> Column:
    """Exact decimal reading of trimmed text ``t`` (any sign, fraction or exponent)."""
    sign = F.regexp_extract(t, r"^([+-]?)", 1)
    int_part = F.regexp_extract(t, r"^[+-]?([0-9]*)", 1)
    frac_part = F.regexp_extract(t, r"^[+-]?[0-9]*[.]?([0-9]*)", 1)
    exp_text = F.regexp_extract(t, r"[eE]([+-]?[0-9]+)$", 1)
    parts = F.struct(sign.alias("sign"), int_part.alias("ip"), F.concat(int_part, frac_part).alias("dg"),
                     exp_text.alias("et"))

    def value(p: Column) -> Column:
        # Exponent as an int; absurdly long exponents saturate instead of failing.
        exponent = F.coalesce(
            F.when(p["et"] == "", F.lit(0)).otherwise(p["et"].try_cast("int")),
            F.when(p["et"].startswith("-"), F.lit(-1_000_000)).otherwise(F.lit(1_000_000)))
        point = F.length(p["ip"]) + exponent          # digits before the decimal point
        # Shifting the point right pads with zeros; more than the mantissa plus
        # _MAX_SHIFT digits overflows 64 bits whatever the digits are (unless all zero).
        whole = F.when(point <= 0, F.lit("0")).otherwise(
            F.rpad(p["dg"], F.least(point, F.length(p["dg"]) + F.lit(_MAX_SHIFT + 1)), F.lit("0")))
        return F.concat(p["sign"], whole).try_cast("bigint").cast("string")

    return F.when(t.rlike(NUMBER_PATTERN), F.transform(F.array(parts), value)[0])


def canonical_id(c: Column | str) -> Column:
    """Canonical member id of a text id, or NULL when it is not a number.

    ' 007 ' -> '7', '+5' -> '5', '12.9' -> '12', '-12.9' -> '-12', '1e3' -> '1000',
    '10000000137.0' -> '10000000137'; 'n/a', '1,234', '0x1F', 'NaN', 'inf', '' and
    values beyond the 64-bit range -> NULL.

    Plain digit ids (the common case) take a cast; anything else is read
    exactly by ``_canonical_general``, with the trimmed text bound once.
    """
    t = trim_ws(_col(c).cast("string"))
    plain = t.rlike(r"^[0-9]{1,18}\z")
    general = F.transform(F.array(t), _canonical_general)[0]
    return F.when(plain, t.try_cast("bigint").cast("string")).otherwise(general)


def number_cell_id(c: Column | str) -> Column:
    """Id of a numeric workbook cell: truncated toward zero, up to 38 digits; NaN, infinity and longer numbers -> NULL."""
    v = _col(c).cast("double")
    whole = F.when(F.abs(v) < F.lit(9.2e18), v.try_cast("bigint").cast("string")).otherwise(v.try_cast("decimal(38,0)").cast("string"))
    return F.when(~F.isnan(v), whole)


def birth_month(c: Column | str) -> Column:
    """Characters 5-6 of a ``yyyyMMdd`` number's decimal text, as an int ('00' -> 0)."""
    return F.substring(_col(c).cast("string"), 5, 2).try_cast("int")


def strict_id(c: Column | str) -> Column:
    """Integer text only ('12.9' -> NULL), rendered without leading zeros."""
    return F.upper(trim_ws(_col(c).cast("string")).try_cast("bigint").cast("string"))


def flatten_id(c: Column | str, dtype) -> Column:
    """An id that may arrive in pieces: an array of texts is concatenated, anything else cast to text; then trimmed.

    ``dtype`` is the column's Spark type (from the schema), which decides the branch at plan time.
    """
    from pyspark.sql import types as T
    col = _col(c)
    text = F.array_join(col, "") if isinstance(dtype, T.ArrayType) else col.cast("string")
    return trim_ws(text)


def coerce_numeric(c: Column | str) -> Column:
    """Lenient number reading: a decimal number text (after trimming) as a double, anything else NULL.

    The guard matters: a bare cast would read '12d' as 12.
    """
    t = trim_ws(_col(c).cast("string"))
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))


def narrow_int(c: Column | str, dtype: str = "smallint") -> Column:
    """Cast to a small integer type ('smallint' or 'tinyint'); fails on junk, as a strict cast should."""
    if dtype not in ("smallint", "tinyint"):
        raise ValueError("dtype must be 'smallint' or 'tinyint'")
    return _col(c).cast(dtype)
