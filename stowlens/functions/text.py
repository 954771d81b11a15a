"""Column expressions for text cleanup, amounts, rounding and key text.

All helpers build JVM-side expressions, so they stay inside whole-stage codegen
and never move rows through Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space as Python's str.isspace sees it: Java's white-space class plus
# the four information separators U+001C..U+001F.
WHITESPACE_RUN = r"(?U)[\s\x{1c}-\x{1f}]+"

# An amount: optional dollar sign and spaces, optional minus, digits, and up to two
# decimals. Commas are removed before searching.
AMOUNT_PATTERN = r"\$?\s*(-?\d+(?:\.\d{1,2})?)"


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean(c: Column | str) -> Column:
    """Collapse white-space runs to one space, trim, and turn an empty result into NULL."""
    return F.nullif(F.trim(F.regexp_replace(col_(c), WHITESPACE_RUN, " ")), F.lit(""))


def blank_to_null(c: Column | str) -> Column:
    c = col_(c)
    return F.when(c == "", F.lit(None).cast("string")).otherwise(c)


def extract_or_null(c: Column, pattern: str, group: int = 1) -> Column:
    """First regex match group, NULL when the pattern does not match."""
    return F.nullif(F.regexp_extract(c, pattern, group), F.lit(""))


def amount(c: Column | str) -> Column:
    """First amount in the cleaned text with commas removed; NULL if none."""
    return first_amount(clean(c))


def first_amount(text: Column) -> Column:
    """First amount in a text with commas removed; NULL if none."""
    return F.regexp_extract(F.replace(text, F.lit(","), F.lit("")), AMOUNT_PATTERN, 1).try_cast("double")


def contains_any(text: Column, words) -> Column:
    """Plain substring test for any of the words; NULL text is false."""
    cond = F.lit(False)
    for word in words:
        cond = cond | text.contains(word)
    return F.coalesce(cond, F.lit(False))


def round_half_even_exact(x: Column, places: int) -> Column:
    """Round a double to `places` decimals the way Python's round() does: the result
    is the double nearest to the exact binary value rounded half-even.

    With y = |x| * 10^places, the product is split into its rounded value p and the
    exact rounding error e (Dekker's product, plain double arithmetic), so the side
    of the nearest half-integer that y lies on is decided exactly. From y = 2^53 on,
    doubles are further apart than such decimals, so the value stays.
    """
    scale = float(10 ** places)
    a = F.abs(x)
    p = a * F.lit(scale)
    split = F.lit(134217729.0) * a
    a_hi = split - (split - a)
    a_lo = a - a_hi
    err = (a_hi * F.lit(scale) - p) + a_lo * F.lit(scale)
    q = F.floor(p).cast("double")
    diff = ((p - q) - F.lit(0.5)) + err
    even = (q % F.lit(2.0)) == F.lit(0.0)
    rounded = F.when(diff > 0, q + 1).when(diff < 0, q).when(even, q).otherwise(q + 1)
    exact = F.when(x < 0, -rounded / F.lit(scale)).otherwise(rounded / F.lit(scale))
    return (
        F.when(x.isNull(), F.lit(None).cast("double"))
        .when(F.isnan(x) | (p >= F.lit(2.0 ** 53)), x)
        .otherwise(exact)
    )


def round_scaled_even(x: Column, places: int) -> Column:
    """Round like a pandas column: rint(x * 10^k) / 10^k, ties to even."""
    scale = float(10 ** places)
    return F.rint(x * F.lit(scale)) / F.lit(scale)


def python_float_text(x: Column) -> Column:
    """Text of a double as Python's str() prints it; NULL and 0 give the empty string.

    All use the shortest round-trip digits: Spark's own double-to-string where Java also
    prints plain notation (1e-3 to 1e7), and the same digits through an exact decimal where
    Python prints plain notation but Java would not (1e-4 to 1e-3, 1e7 to 1e16).
    Beyond that both print an exponent, Python's with a sign and two digits or more.
    """
    java, exponent = x.cast("string"), x.cast("string")
    for text, python in ((".0E", "E"), ("E", "e+"), ("+-", "-")):
        exponent = F.replace(exponent, F.lit(text), F.lit(python))
    a = F.abs(x)
    java_plain = (a >= F.lit(1e-3)) & (a < F.lit(1e7))
    python_plain = (a >= F.lit(1e-4)) & (a < F.lit(1e16))
    via_decimal = F.regexp_replace(x.cast("decimal(38,18)").cast("string"), r"(\.\d+?)0+$", "$1")
    return (
        F.when(x.isNull() | (x == 0), F.lit(""))
        .when(java_plain, java)
        .when(python_plain, via_decimal)
        .otherwise(F.regexp_replace(exponent, r"e-(\d)$", "e-0$1"))
    )


def python_bool_text(x: Column) -> Column:
    return F.when(x, F.lit("True")).otherwise(F.lit("False"))


def city_state(city: Column | str, state: Column | str) -> Column:
    """``City, ST``; NULL when either part is NULL or empty."""
    city, state = col_(city), col_(state)
    missing = city.isNull() | (city == "") | state.isNull() | (state == "")
    return F.when(missing, F.lit(None).cast("string")).otherwise(F.concat(city, F.lit(", "), state))


def title_case(c: Column | str) -> Column:
    """Python's str.title(): every run of letters starts upper case, the rest lower.

    Splits before each letter that follows a non-letter, so ``o'fallon`` becomes
    ``O'Fallon`` as in Python rather than ``O'fallon``.
    """
    c = col_(c)
    pieces = F.split(c, r"(?<=\P{L})(?=\p{L})")
    titled = F.transform(
        pieces,
        lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.lower(F.substring(p, 2, 1 << 30))),
    )
    return F.when(c.isNull(), F.lit(None).cast("string")).otherwise(F.array_join(titled, ""))


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(col_(ts)) / F.lit(86400)).cast("int"))
