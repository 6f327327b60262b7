"""Cleaning and comparison rules written as Spark column expressions.

The raw public files are all text with stray spaces, odd case, blanks and junk. These helpers state
each cleaning rule once so that staging, marts and checks agree on it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


# The Unicode space separators (category Zs): space, no-break space, ogham space mark, en quad
# through hair space, narrow no-break space, medium mathematical space, ideographic space.
SPACE_SEPARATORS = (
    "\u0020\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u202f\u205f\u3000"
)


def trim_spaces(c: str | Column) -> Column:
    """Trim Unicode space separators (ordinary and no-break spaces) from both ends; tabs stay."""
    return F.btrim(col(c), F.lit(SPACE_SEPARATORS))


def strip_ws(c: str | Column) -> Column:
    """Trim all Unicode whitespace, tabs and newlines included."""
    return F.regexp_replace(col(c), r"(?U)^\s+|\s+\z", "")


def text(c: str | Column) -> Column:
    """Trimmed text with the empty string as NULL."""
    t = trim_spaces(c)
    return F.when(t != "", t)


def state_code(c: str | Column) -> Column:
    """Upper-cased, trimmed state code."""
    return F.upper(trim_spaces(c))


def money(c: str | Column) -> Column:
    """Keep only digits, '.' and '-', then parse as double; NULL when that fails.

    The rule glues digits together on purpose: '$1,234.50' is 1234.5 and '$10 after 2 visits' is 102.
    """
    return F.regexp_replace(col(c), r"[^0-9.\-]", "").try_cast("double")


def whole_int(c: str | Column) -> Column:
    """Trimmed text as an int when it is a whole number ('15', '+7', '015'); else NULL ('3.5', '0-14')."""
    t = trim_spaces(c)
    return F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("int"))


def ymd_date(c: str | Column) -> Column:
    """Dates written year-month-day with '-' or '/' separators; anything else is NULL."""
    t = trim_spaces(c)
    shaped = t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$") | t.rlike(r"^[0-9]{4}/[0-9]{2}/[0-9]{2}$")
    return F.when(shaped, F.translate(t, "/", "-").try_cast("date"))


def timestamp_seconds(c: str | Column) -> Column:
    """'yyyy-MM-dd HH:mm:ss' as a zoneless timestamp; other shapes are NULL."""
    t = trim_spaces(c)
    return F.when(
        t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"), t.try_cast("timestamp_ntz")
    )


def iso_timestamp(c: str | Column) -> Column:
    """ISO timestamps without zone ('2024-02-02T19:37:25.000') as TIMESTAMP_NTZ; unparseable is NULL."""
    return col(c).try_cast("timestamp_ntz")


def or_blank(c: str | Column) -> Column:
    """A key part that may be NULL: NULL becomes ''."""
    return F.coalesce(col(c).cast("string"), F.lit(""))


def hashed_key(*parts: str | Column) -> Column:
    """Lower-case hex md5 of the parts joined by '|'; a NULL part is skipped with its separator.

    Wrap a part in ``or_blank`` to keep its position when it is NULL.
    """
    return F.md5(F.concat_ws("|", *[col(p).cast("string") for p in parts]))


# Group 1 is the number.
_NUMBER_TEXT = r"(?iU)^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:e[+-]?[0-9]+)?)\s*%?\s*\z"


def cell_number(c: str | Column) -> Column:
    """A result cell as a number: trim, drop '$' and ',', a trailing '%' divides by 100; else, and if not finite, NULL."""
    plain = F.regexp_replace(col(c), r"[$,]", "")
    value = F.regexp_extract(plain, _NUMBER_TEXT, 1).try_cast("double")
    parts = F.when(plain.rlike(r"(?U)%\s*\z"), 100.0).otherwise(1.0)
    return F.when(F.abs(value) < float("inf"), value / parts)


def cell_text(c: str | Column) -> Column:
    """Text form used when a cell is not a number: trimmed, lower-cased, NULL as 'none'."""
    return F.lower(strip_ws(F.coalesce(col(c), F.lit("None"))))


def numbers_close(a: Column, b: Column, rel: float = 1e-6, abs_tol: float = 1e-6) -> Column:
    """|a - b| <= max(rel * max(|a|, |b|), abs_tol), with equal infinities close and NaN never close."""
    bound = F.greatest(F.lit(rel) * F.greatest(F.abs(a), F.abs(b)), F.lit(abs_tol))
    same_inf = (a == b) & ~F.isnan(a)
    return same_inf | (F.abs(a - b) <= bound)


def cells_equal(a: str | Column, b: str | Column) -> Column:
    """Cell equality: numbers within tolerance when both parse, else equal trimmed lower-cased text."""
    an, bn = cell_number(a), cell_number(b)
    return F.when(an.isNotNull() & bn.isNotNull(), numbers_close(an, bn)).otherwise(
        cell_text(a) == cell_text(b)
    )
