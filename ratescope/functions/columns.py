"""Scalar column expressions used by the cleaning and unit-table operators.

All are built-in Spark expressions, so they stay inside whole-stage code
generation and never call Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode-aware white space (covers U+3000 ideographic space) for Java regex.
_WS = r"(?U)\s"


def remove_spaces(col: Column) -> Column:
    """Delete every ASCII space (U+0020); other white space and nulls are kept."""
    return F.translate(col, " ", "")


def unicode_trim(col: Column) -> Column:
    """Trim leading and trailing Unicode white space, U+3000 included."""
    return F.regexp_replace(col, rf"^{_WS}+|{_WS}+$", "")


def strip_code(col: Column) -> Column:
    """Remove a trailing ``(digits)`` code and the white space around it, then trim."""
    return unicode_trim(F.regexp_replace(col, rf"{_WS}*\(\d+\){_WS}*$", ""))


def split_tokens(col: Column) -> Column:
    """Split a trimmed label on runs of Unicode white space."""
    return F.split(col, rf"{_WS}+")


def parse_number(col: Column, default: float | None = 0.0) -> Column:
    """Digits with thousands commas to double; blank, null or bad text gives ``default``."""
    value = F.regexp_replace(col, ",", "").try_cast("double")
    return F.when(is_number(col), value).otherwise(F.lit(default))


def is_number(col: Column) -> Column:
    """True when the text is a finite number once thousands commas are removed."""
    text = F.regexp_replace(col, ",", "")
    plain = text.rlike(r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$")
    value = text.try_cast("double")
    return F.coalesce(plain & value.isNotNull() & (F.abs(value) != F.lit(float("inf"))), F.lit(False))


def parse_local_timestamp(col: Column) -> Column:
    """Text ``YYYY-MM-DD HH:MM:SS`` to ``timestamp_ntz``; null or invalid text gives null.

    One regular-expression test checks the layout; the fields then sit at fixed
    positions and are cut out with ``substring`` (much cheaper than one regex
    extraction per field) and rebuilt with ``try_make_timestamp_ntz``, so the
    result never depends on the session time zone and a malformed value (such
    as 2021-02-30) gives null instead of failing the job.
    """
    pattern = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"

    def part(pos: int, length: int) -> Column:
        return F.substring(col, pos, length).cast("int")

    return F.when(
        col.rlike(pattern),
        F.try_make_timestamp_ntz(
            part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2),
            F.substring(col, 18, 2).cast("decimal(8,6)"),
        ),
    )


def rate_per(num: Column, den: Column, scale: float = 100000.0, digits: int | None = 2) -> Column:
    """``num / den * scale``, null when the denominator is null or not positive."""
    rate = F.when(den > 0, num / den * F.lit(scale))
    return F.round(rate, digits) if digits is not None else rate


def ends_with(col: Column, suffix: str) -> Column:
    """Suffix test on the last character(s) of a name; null stays null."""
    return col.endswith(suffix)


def suffix_class(col: Column, rules: list[tuple[str, str]], default: str) -> Column:
    """Ordered suffix rules: the first matching suffix gives the class, else ``default``.

    A null name gives a null class.
    """
    expr = None
    for suffix, label in rules:
        cond = col.endswith(suffix)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    expr = expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)
    return F.when(col.isNotNull(), expr)


def indicator(cond: Column) -> Column:
    """0/1 integer column from a predicate; null predicates give 0."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0)).cast("int")


def in_months(ts: Column, months: tuple[int, ...] = (12, 1, 2)) -> Column:
    """Membership of the calendar month of ``ts`` in ``months`` (null time: null)."""
    return F.month(ts).isin(*months)


def row_key(cols: list[str]) -> Column:
    """SHA-256 of the row's values written as JSON, nulls included.

    Equal rows give equal keys and, at 256 bits, distinct rows collide with
    negligible probability; a key is 32 bytes whatever the width of the row,
    which keeps deduplication state small.
    """
    return F.unhex(F.sha2(F.to_json(F.struct(*cols), {"ignoreNullFields": "false"}), 256))


def short_row_key(cols: list[str]) -> Column:
    """The first 16 bytes of :func:`row_key`: half the volume, and still no collision to expect among 10^12 rows."""
    return F.substring(row_key(cols), 1, 16)
