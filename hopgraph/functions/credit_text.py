"""Column expressions that read a credit line of a list file.

A credit is one tab-separated field of a list record, e.g.
``Alpha (2012) (TV)  (voice)  [Lead]  <3>`` or ``"Show" (2012) {Pilot (#1.1)}``.
Every rule here is a built-in Spark expression (Java regex), so cleaning stays
inside whole-stage code generation and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A series credit: after any leading characters U+0000..U+0020 (what Java's
# String.trim strips), the first character is a double quote.
SERIES_PATTERN = r'^[\x00-\x20]*"'

# The year token: the first space-delimited token that opens with "(" and four
# ASCII digits and whose last character is ")", ending at a space or at the very
# end of the credit (\z, so a token ending in a newline does not qualify).
YEAR_PATTERN = r"(?:^| )\(([0-9]{4})[^ ]*\)(?= |\z)"

# Default group key: the credit up to and including the first ")" after its
# first "(", which drops role, billing and other notes.
FIRST_PAREN_TITLE_PATTERN = r"^([^(]*\([^)]*\))"

# Alternative group key: the credit up to and including its year token.
YEAR_CUT_TITLE_PATTERN = r"^((?s:.*?)(?:^| )\([0-9]{4}[^ ]*\))(?= |\z)"

# Leading or trailing characters U+0000..U+0020.
OUTER_CONTROL_PATTERN = r"^[\x00-\x20]+|[\x00-\x20]+\z"

TITLE_CUTS = ("first_paren", "year")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_series(credit: str | Column) -> Column:
    """True when the credit is a TV series line (first visible char is '"')."""
    return _col(credit).rlike(SERIES_PATTERN)


def credit_year(credit: str | Column) -> Column:
    """Year of the first qualifying year token, NULL when there is none."""
    digits = F.regexp_extract(_col(credit), YEAR_PATTERN, 1)
    return F.when(digits != "", digits.cast("int"))


def credit_title(credit: str | Column, cut: str = "first_paren") -> Column:
    """Group key of a kept credit.

    ``cut="first_paren"`` keeps the text through the first parenthesised part;
    ``cut="year"`` keeps it through the year token, so titles that carry inner
    parentheses stay apart.
    """
    if cut == "first_paren":
        pattern = FIRST_PAREN_TITLE_PATTERN
    elif cut == "year":
        pattern = YEAR_CUT_TITLE_PATTERN
    else:
        raise ValueError(f"unknown title cut {cut!r}; expected one of {TITLE_CUTS}")
    title = F.regexp_extract(_col(credit), pattern, 1)
    return F.when(title != "", title)


def trim_control(text: str | Column) -> Column:
    """Remove leading and trailing characters U+0000..U+0020."""
    return F.regexp_replace(_col(text), OUTER_CONTROL_PATTERN, "")


def in_year_window(year: str | Column, first_year: int | Column, last_year: int | Column) -> Column:
    """first_year <= year <= last_year; NULL years are outside every window."""
    y = _col(year)
    lo = first_year if isinstance(first_year, Column) else F.lit(first_year)
    hi = last_year if isinstance(last_year, Column) else F.lit(last_year)
    return y.isNotNull() & (y >= lo) & (y <= hi)
