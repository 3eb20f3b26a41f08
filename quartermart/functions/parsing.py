"""Parsers that turn raw snapshot text into typed values.

Every parser returns NULL for text it cannot read, so a bad value never fails a job
and never drops its row. They are plain Spark expressions: they stay inside
whole-stage code generation and push no work through Python.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Integer text: optional sign, digits, then an optional fraction that is truncated away.
INTEGER_TEXT = r"^([+-]?[0-9]+)([.][0-9]*)?$"

# Blank characters trimmed from both ends of integer and date text.
BLANKS = " \t\n\r"

# Decimal text: sign, digits with an optional fraction (or a bare fraction), optional
# exponent; or NaN, or a signed infinity, in any case.
DECIMAL_TEXT = r"^([+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?|(?i:nan)|[+-]?(?i:inf|infinity))$"

# Date text: a four-digit year, then optionally a one- or two-digit month and day, then
# optionally a space or 'T' followed by anything (a time part, which is ignored).
DATE_TEXT = r"^[0-9]{4}(-[0-9]{1,2}(-[0-9]{1,2}([ T].*)?)?)?$"

# Room-type rules: the first needle found, case-insensitively, anywhere in the text wins.
ROOM_TYPE_RULES: tuple[tuple[str, str], ...] = (
    ("entire", "Entire place"),
    ("private", "Private room"),
    ("shared", "Shared room"),
    ("hotel", "Hotel room"),
)


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_money(c: ColumnOrName) -> Column:
    """Price text such as ``$1,234.50`` to double; every ``$`` and ``,`` is removed first."""
    return parse_double(F.regexp_replace(_col(c), "[$,]", ""))


def parse_double(c: ColumnOrName) -> Column:
    """Decimal text to double (blanks trimmed), NULL when it is not decimal text."""
    trimmed = F.trim(_col(c), F.lit(BLANKS))
    return F.when(trimmed.rlike(DECIMAL_TEXT), trimmed.try_cast("double"))


def parse_int(c: ColumnOrName) -> Column:
    """Integer text to int: trimmed, optional sign and fraction, truncated, NULL outside int range.

    Plain integer text, the common case, is read by a strict cast; only text the cast
    rejects goes through the regular expression that strips a fraction.
    """
    trimmed = F.trim(_col(c), F.lit(BLANKS))
    return F.coalesce(trimmed.try_cast("int"), F.regexp_extract(trimmed, INTEGER_TEXT, 1).try_cast("int"))


def parse_date(c: ColumnOrName) -> Column:
    """Year-month-day text to date.

    One- or two-digit months and days are accepted, a bare year or year-month means the
    first day, and a trailing time part is ignored; anything else is NULL.
    """
    trimmed = F.trim(_col(c), F.lit(BLANKS))
    # Spark's date cast already enforces DATE_TEXT except that it also takes a signed year
    # or one of more than four digits; two cheap character tests rule those out.
    four_digit_year = F.substring(trimmed, 1, 1).between("0", "9") & (
        (F.length(trimmed) == 4) | (F.substring(trimmed, 5, 1) == "-")
    )
    return F.when(four_digit_year, trimmed.try_cast("date"))


def parse_flag(c: ColumnOrName, true: str = "t", false: str = "f") -> Column:
    """Exact, case-sensitive, untrimmed match of the two flag spellings; anything else is NULL."""
    c = _col(c)
    return F.when(c == true, F.lit(True)).when(c == false, F.lit(False)).otherwise(F.lit(None).cast("boolean"))


def normalize_category(c: ColumnOrName, rules: Sequence[tuple[str, str]] = ROOM_TYPE_RULES) -> Column:
    """Map free text to a canonical category by the first rule whose needle it contains.

    Needles are matched case-insensitively anywhere in the text; text matching no rule,
    and NULL, pass through unchanged.
    """
    c = _col(c)
    lowered = F.lower(c)
    expr = None
    for needle, label in rules:
        cond = lowered.contains(needle.lower())
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return c if expr is None else expr.otherwise(c)


def flag_positive(c: ColumnOrName) -> Column:
    """True when the value is greater than zero; NULL counts as false."""
    return F.coalesce(_col(c) > 0, F.lit(False))


def flag_inverted_range(lo: ColumnOrName, hi: ColumnOrName) -> Column:
    """True when both bounds are present and the lower one exceeds the upper one."""
    return F.coalesce(_col(lo) > _col(hi), F.lit(False))


def flag_parsed(c: ColumnOrName) -> Column:
    """True when a parsed value is present."""
    return _col(c).isNotNull()
