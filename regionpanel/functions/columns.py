"""Column expressions shared by the jobs. Each returns a ``Column`` evaluated inside the JVM."""

from __future__ import annotations

import sys
import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Age bands of the population profile, as (label, column suffix, lowest age, highest age),
# both ends included; 18 falls in '<18' and 65 in '50-64'.
AGE_BANDS = [
    ("<18", "under_18", 0, 18),
    ("18-29", "18_29", 19, 29),
    ("30-49", "30_49", 30, 49),
    ("50-64", "50_64", 50, 65),
    ("65+", "65_plus", 66, 120),
]

# Share of each age band expected to buy, as exact decimal text.
USAGE_RATES = {"<18": "0", "18-29": "0.24", "30-49": "0.13", "50-64": "0.11", "65+": "0.06"}


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_space(c: str | Column) -> Column:
    """Removes leading and trailing white space, tabs and line breaks included."""
    return F.regexp_replace(col(c), r"^\s+|\s+$", "")


def strip_token(c: str | Column, token: str = "County") -> Column:
    """Removes every occurrence of ``token`` (case-sensitive), then surrounding white space."""
    return trim_space(F.replace(col(c), F.lit(token), F.lit("")))


@cache
def _unaccented() -> tuple[str, str]:
    """Letters that are one letter with accents, and those letters without them."""
    plain = {}
    for code in range(0x80, sys.maxunicode + 1):
        letter = chr(code)
        base = [c for c in unicodedata.normalize("NFD", letter) if not unicodedata.combining(c)]
        if len(base) == 1 and base[0] != letter:
            plain[letter] = base[0]
    return "".join(plain), "".join(plain.values())


def without_accents(c: str | Column) -> Column:
    """Removes accents, whether they are part of a letter or follow it as marks."""
    return F.regexp_replace(F.translate(col(c), *_unaccented()), r"\p{M}+", "")


def name_key(c: str | Column, token: str = "County") -> Column:
    """A key that is equal for spellings of one name.

    Case, accents, ``token``, white space at both ends and the kind and number of inner spaces don't matter.
    """
    folded = F.lower(F.upper(without_accents(F.regexp_replace(col(c), f"(?i){token}", ""))))
    return trim_space(F.regexp_replace(folded, r"[\s\p{Z}]+", " "))


def month_start(year: str | Column, month: str | Column) -> Column:
    """First day of (year, month) as a date; a month outside 1-12 fails the job."""
    y, m = col(year), col(month)
    return F.when(m.between(1, 12), F.make_date(y, m, F.lit(1))).otherwise(
        F.raise_error(F.concat(F.lit("month outside 1-12: "), m.cast("string")))
    )


def whole_amount(c: str | Column) -> Column:
    """Missing (null or NaN) becomes 0, then the amount is truncated toward zero to a long."""
    return F.coalesce(F.nanvl(col(c), F.lit(0.0)), F.lit(0.0)).cast("long")


def age_band(age: str | Column) -> Column:
    """Band label of an age, or null for ages outside 0-120."""
    a = col(age)
    expr = F.lit(None).cast("string")
    for label, _, lo, hi in reversed(AGE_BANDS):
        expr = F.when(a.between(lo, hi), F.lit(label)).otherwise(expr)
    return expr


def usage_rate(band: str | Column) -> Column:
    """Exact decimal usage rate of a band label."""
    b = col(band)
    expr = F.lit(None).cast("decimal(4,2)")
    for label, rate in USAGE_RATES.items():
        expr = F.when(b == label, F.lit(rate).cast("decimal(4,2)")).otherwise(expr)
    return expr


def exact_product(count: str | Column, rate_text: str) -> Column:
    """count times a decimal rate, computed exactly in decimal arithmetic."""
    return col(count).cast("decimal(20,0)") * F.lit(rate_text).cast("decimal(4,2)")


def parse_zip(text: str | Column) -> Column:
    """Integer zip of dirty text, 0 when unusable.

    The trimmed text must be digits, optionally followed by '.' and digits, with an integral value:
    '10012' and '10012.0' give 10012; '10012-0457', 'n/a', empty, null and '10012.5' give 0.
    """
    t = trim_space(text)
    whole = F.regexp_extract(t, r"^([0-9]+)(\.0+)?$", 1)
    return F.coalesce(F.when(whole != "", whole.try_cast("bigint")), F.lit(0).cast("bigint"))


def safe_ratio(num: str, den: str) -> Column:
    """Integer columns ``num`` divided by ``den``, truncated toward zero; 0 when ``den`` is 0."""
    return F.expr(f"coalesce(CASE WHEN `{den}` = 0 THEN 0 ELSE `{num}` div `{den}` END, 0)")


def row_sum(*cols: str | Column) -> Column:
    """Sum across columns, missing values counted as 0."""
    total = F.lit(0).cast("long")
    for c in cols:
        total = total + F.coalesce(col(c), F.lit(0))
    return total


def log_class(value: str | Column, lo: str | Column, hi: str | Column, classes: int = 6) -> Column:
    """One of ``classes`` log-scaled classes of a positive value on [lo, hi].

    ln(lo)..ln(hi) is cut into equal intervals, each closed below and the last also closed above.
    Null or non-positive values get null; when lo equals hi every positive value gets class 1.
    """
    v, lo, hi = col(value), col(lo), col(hi)
    raw = F.floor((F.log(v) - F.log(lo)) / (F.log(hi) - F.log(lo)) * classes) + 1
    bounded = F.least(F.greatest(raw, F.lit(1)), F.lit(classes)).cast("int")
    return (
        F.when(v.isNull() | (v <= 0), F.lit(None).cast("int"))
        .when(hi == lo, F.lit(1))
        .otherwise(bounded)
    )


def as_text(c: str | Column) -> Column:
    """A value as text: integers in plain decimal, doubles in shortest round-trip form."""
    return col(c).cast("string")


def zero_pad(c: str | Column, width: int = 2) -> Column:
    """Left-pads text with zeros to ``width``; longer text is kept whole (``lpad`` alone cuts it)."""
    t = col(c).cast("string")
    return F.when(F.length(t) >= width, t).otherwise(F.lpad(t, width, "0"))


def split_pick(c: str | Column, sep: str, index: int) -> Column:
    """The ``index``-th piece (1-based; negative counts from the end) of text split on ``sep``.

    Null when the piece does not exist.
    """
    pieces = F.split(col(c), sep)
    if index == 0:
        raise ValueError("index is 1-based")
    if index > 0:
        return F.get(pieces, index - 1)
    return F.when(F.size(pieces) >= -index, F.element_at(pieces, index))


def zero_non_finite(c: str | Column) -> Column:
    """Null, NaN and positive or negative infinity become 0; other values pass through."""
    v = col(c)
    bad = v.isNull() | F.isnan(v) | (F.abs(v) == F.lit(float("inf")))
    return F.when(bad, F.lit(0.0)).otherwise(v)


def recode(c: str | Column, mapping: dict) -> Column:
    """Rewrites the values named in ``mapping``; other values, and null, pass through."""
    v = col(c)
    expr = v
    for old, new in mapping.items():
        expr = F.when(v == F.lit(old), F.lit(new)).otherwise(expr)
    return expr
