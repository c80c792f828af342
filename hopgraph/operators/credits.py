"""Credit cleaning: list records -> credit fields -> kept film credits.

The list rules, applied column-wise over a whole table:

* a record is split at every tab; field 0 is the person's name, every later
  non-empty field is one credit, kept exactly as written (a credit that is not
  its record's last keeps its trailing newline);
* a credit is a TV series when its first visible character is a double quote;
* its year is read from the first qualifying year token (see
  :mod:`hopgraph.functions.credit_text`); credits outside the year window, or
  without a year, are dropped;
* its group title is the text through the first parenthesised part (or,
  optionally, through the year token).

Everything is a narrow transformation (split, posexplode, regex), so the whole
chain runs in one pipelined stage per input split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopgraph.functions.credit_text import (
    credit_title,
    credit_year,
    in_year_window,
    is_series,
    trim_control,
)

DEFAULT_FIRST_YEAR = 2011
DEFAULT_LAST_YEAR = 2016


def split_records(records: DataFrame, value_col: str = "value", field_sep: str = "\t") -> DataFrame:
    """(…, name, credits): field 0 as the name, later non-empty fields as credits.

    A record without a separator is all name and no credits; a record of only
    separators has the empty name.
    """
    fields = F.split(F.col(value_col), field_sep, -1)
    credits = F.filter(F.slice(fields, 2, F.greatest(F.size(fields) - 1, F.lit(0))), lambda c: c != "")
    others = [c for c in records.columns if c != value_col]
    return records.select(*others, F.get(fields, 0).alias("name"), credits.alias("credits"))


def credit_fields(split: DataFrame) -> DataFrame:
    """One row per credit field with its 1-based position in the record."""
    others = [c for c in split.columns if c != "credits"]
    return split.select(*others, F.posexplode("credits").alias("position", "credit")).withColumn(
        "position", (F.col("position") + 1).cast("int")
    )


def trim_credits(fields: DataFrame) -> DataFrame:
    """Trim U+0000..U+0020 from both ends of each credit; drop fields left empty."""
    return fields.withColumn("credit", trim_control("credit")).where(F.length("credit") > 0)


def drop_series(fields: DataFrame) -> DataFrame:
    """Remove TV series credits; (TV), (V) and (VG) markers do not make a series."""
    return fields.where(~is_series("credit"))


def with_year(fields: DataFrame) -> DataFrame:
    return fields.withColumn("year", credit_year("credit"))


def filter_year_window(
    df: DataFrame, first_year: int = DEFAULT_FIRST_YEAR, last_year: int = DEFAULT_LAST_YEAR
) -> DataFrame:
    """Keep credits whose year lies in [first_year, last_year]; NULL years drop."""
    return df.where(in_year_window("year", first_year, last_year))


def with_title(df: DataFrame, cut: str = "first_paren") -> DataFrame:
    return df.withColumn("title", credit_title("credit", cut))


def film_credits(records: DataFrame, *, trim: bool = False, value_col: str = "value") -> DataFrame:
    """Non-series credit fields of list records, with their year."""
    fields = credit_fields(split_records(records, value_col))
    if trim:
        fields = trim_credits(fields)
    return with_year(drop_series(fields))


def kept_credits(
    records: DataFrame,
    *,
    first_year: int = DEFAULT_FIRST_YEAR,
    last_year: int = DEFAULT_LAST_YEAR,
    cut: str = "first_paren",
    trim: bool = False,
    value_col: str = "value",
) -> DataFrame:
    """(record_no, position, cohort, name, credit, year, title) of kept credits."""
    films = film_credits(records, trim=trim, value_col=value_col)
    return with_title(filter_year_window(films, first_year, last_year), cut)


def clean_credit_rows(
    credits: DataFrame,
    *,
    first_year: int | str = DEFAULT_FIRST_YEAR,
    last_year: int | str = DEFAULT_LAST_YEAR,
    cut: str = "first_paren",
) -> DataFrame:
    """Apply the series, year, window and title rules to a table that already
    has one credit per row (``credit`` column), such as a credit feed.

    ``first_year``/``last_year`` may name columns, for per-row windows.
    """
    lo = F.col(first_year) if isinstance(first_year, str) else first_year
    hi = F.col(last_year) if isinstance(last_year, str) else last_year
    out = with_year(drop_series(credits))
    out = out.where(in_year_window("year", lo, hi))
    return with_title(out, cut)


def active_members(kept: DataFrame) -> DataFrame:
    """(name, cohort, titles, n_credits): members with at least one kept credit.

    The per-name partial aggregate runs map-side, so a name with many credits
    reaches the shuffle as one row per input partition.
    """
    return kept.groupBy("name", "cohort").agg(
        F.sort_array(F.collect_set("title")).alias("titles"),
        F.count(F.lit(1)).alias("n_credits"),
    )
