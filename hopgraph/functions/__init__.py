"""Scalar column functions (built-in Spark expressions only)."""

from hopgraph.functions.credit_text import (
    FIRST_PAREN_TITLE_PATTERN,
    SERIES_PATTERN,
    TITLE_CUTS,
    YEAR_CUT_TITLE_PATTERN,
    YEAR_PATTERN,
    credit_title,
    credit_year,
    in_year_window,
    is_series,
    trim_control,
)

__all__ = [
    "FIRST_PAREN_TITLE_PATTERN",
    "SERIES_PATTERN",
    "TITLE_CUTS",
    "YEAR_CUT_TITLE_PATTERN",
    "YEAR_PATTERN",
    "credit_title",
    "credit_year",
    "in_year_window",
    "is_series",
    "trim_control",
]
