"""Record- and credit-level jobs over the credit list records table.

Each job takes the session and the folder holding the tables and returns a
DataFrame. The ``*_SQL`` constants state the same results in DuckDB SQL over
the raw tables (registered as views under their names); the test suite runs
both and compares them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hopgraph.operators import credits as C
from hopgraph.plans.build import list_credit_records

# --- reference SQL building blocks (DuckDB) --------------------------------

_SPLIT_CTE = """
split AS (
  SELECT r.record_no, c.cohort, f[1] AS name,
         list_filter(f[2:], lambda x: x <> '') AS credits, r.body
  FROM (SELECT record_no, list_name, body, string_split(body, chr(9)) AS f FROM credit_records) r
  JOIN cohort_lists c USING (list_name)
)"""

_FIELDS_CTE = _SPLIT_CTE + """,
fields AS (
  SELECT record_no, CAST(generate_subscripts(credits, 1) AS INTEGER) AS position, cohort, name,
         unnest(credits) AS credit
  FROM split
)"""

# Year token test on one space-separated token, and the year-cut title.
_YEAR_TOKEN = r"regexp_full_match(t, '(?s)\([0-9]{4}.*\)')"

_YEARS_CTE = _FIELDS_CTE + f""",
films AS (
  SELECT * FROM fields WHERE NOT regexp_matches(credit, '^[\\x00-\\x20]*"')
),
years AS (
  SELECT *, CAST(substr(list_filter(string_split(credit, ' '), lambda t: {_YEAR_TOKEN})[1], 2, 4) AS INTEGER) AS year
  FROM films
)"""

_TITLES_CTE = _YEARS_CTE + r""",
titles AS (
  SELECT *, regexp_extract(credit, '^([^(]*\([^)]*\))', 1) AS title
  FROM years WHERE year BETWEEN 2011 AND 2016
)"""

SPLIT_RECORDS_SQL = "WITH " + _SPLIT_CTE + "\nSELECT record_no, cohort, name, credits FROM split"
CREDIT_FIELDS_SQL = "WITH " + _FIELDS_CTE + "\nSELECT record_no, position, cohort, name, credit FROM fields"
FILM_CREDITS_SQL = "WITH " + _YEARS_CTE + "\nSELECT record_no, position, cohort, name, credit FROM films"
CREDIT_YEARS_SQL = "WITH " + _YEARS_CTE + "\nSELECT record_no, position, cohort, name, credit, year FROM years"
WINDOW_CREDITS_SQL = (
    "WITH " + _YEARS_CTE
    + "\nSELECT record_no, position, cohort, name, credit, year FROM years WHERE year BETWEEN 2011 AND 2016"
)
CREDIT_TITLES_SQL = (
    "WITH " + _TITLES_CTE + "\nSELECT record_no, position, cohort, name, credit, year, title FROM titles"
)
CREDIT_TITLES_YEAR_CUT_SQL = "WITH " + _YEARS_CTE + f""",
toks AS (
  SELECT *, string_split(credit, ' ') AS tk FROM years WHERE year BETWEEN 2011 AND 2016
)
SELECT record_no, position, cohort, name, credit, year,
       array_to_string(tk[1:list_position(list_transform(tk, lambda t: {_YEAR_TOKEN}), true)], ' ') AS title
FROM toks"""

TRIMMED_KEPT_CREDITS_SQL = "WITH " + _SPLIT_CTE + r""",
fields AS (
  SELECT record_no, CAST(generate_subscripts(credits, 1) AS INTEGER) AS position, cohort, name,
         unnest(credits) AS raw
  FROM split
),
trimmed AS (
  SELECT record_no, position, cohort, name,
         regexp_replace(raw, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS credit
  FROM fields
),
films AS (SELECT * FROM trimmed WHERE credit <> '' AND NOT starts_with(credit, '"')),
years AS (
  SELECT *, CAST(substr(list_filter(string_split(credit, ' '), lambda t: regexp_full_match(t, '(?s)\([0-9]{4}.*\)'))[1], 2, 4) AS INTEGER) AS year
  FROM films
)
SELECT record_no, position, cohort, name, credit, year,
       regexp_extract(credit, '^([^(]*\([^)]*\))', 1) AS title
FROM years WHERE year BETWEEN 2011 AND 2016"""

ACTIVE_MEMBERS_SQL = "WITH " + _TITLES_CTE + """
SELECT name, cohort, list_sort(list_distinct(list(title))) AS titles, count(*) AS n_credits
FROM titles GROUP BY name, cohort"""

CREDITS_PER_YEAR_SQL = "WITH " + _YEARS_CTE + """
SELECT cohort, year, count(*) AS credits, count(DISTINCT name) AS names
FROM years WHERE year IS NOT NULL GROUP BY cohort, year"""

REPEATED_NAMES_SQL = "WITH " + _SPLIT_CTE + """,
withc AS (SELECT * FROM split WHERE len(credits) > 0),
dup AS (SELECT name, body, count(*) AS k FROM withc GROUP BY name, body)
SELECT w.name, count(*) AS records, list_sort(list_distinct(list(w.cohort))) AS cohorts,
       CAST(sum(CASE WHEN d.k > 1 THEN 1 ELSE 0 END) AS BIGINT) AS identical
FROM withc w JOIN dup d ON w.name = d.name AND w.body = d.body
GROUP BY w.name HAVING count(*) >= 2"""

MERGED_TITLES_SQL = "WITH " + _YEARS_CTE + f""",
toks AS (
  SELECT *, string_split(credit, ' ') AS tk,
         regexp_extract(credit, '^([^(]*\\([^)]*\\))', 1) AS title
  FROM years WHERE year BETWEEN 2011 AND 2016
),
both_cuts AS (
  SELECT name, title,
         array_to_string(tk[1:list_position(list_transform(tk, lambda t: {_YEAR_TOKEN}), true)], ' ') AS year_title
  FROM toks
)
SELECT title, list_sort(list_distinct(list(year_title))) AS variants,
       count(DISTINCT year_title) AS n_variants, count(DISTINCT name) AS members
FROM both_cuts GROUP BY title HAVING count(DISTINCT year_title) >= 2"""

LINE_END_DROPPED_CREDITS_SQL = "WITH " + _TITLES_CTE + r""",
trimmed AS (
  SELECT record_no, position, name, credit AS raw,
         regexp_replace(credit, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS credit
  FROM fields
),
tyears AS (
  SELECT *, CAST(substr(list_filter(string_split(credit, ' '), lambda t: regexp_full_match(t, '(?s)\([0-9]{4}.*\)'))[1], 2, 4) AS INTEGER) AS year
  FROM trimmed WHERE credit <> '' AND NOT starts_with(credit, '"')
),
tkept AS (
  SELECT record_no, position, name, raw, regexp_extract(credit, '^([^(]*\([^)]*\))', 1) AS title
  FROM tyears WHERE year BETWEEN 2011 AND 2016
)
SELECT k.record_no, k.position, k.name, k.raw AS credit, k.title
FROM tkept k ANTI JOIN titles t ON k.record_no = t.record_no AND k.position = t.position"""

CREDIT_LIST_VALIDATION_SQL = "WITH " + _YEARS_CTE + """,
recs AS (
  SELECT s.cohort, count(*) AS records,
         CAST(sum(CASE WHEN len(s.credits) = 0 THEN 1 ELSE 0 END) AS BIGINT) AS no_credit
  FROM split s GROUP BY s.cohort
),
rep AS (
  SELECT c.cohort, count(*) AS repeated
  FROM (SELECT list_name, body, record_no,
               row_number() OVER (PARTITION BY list_name, body ORDER BY record_no) AS k
        FROM credit_records) r JOIN cohort_lists c USING (list_name)
  WHERE k > 1 GROUP BY c.cohort
),
fl AS (
  SELECT f.cohort, count(*) AS fields,
         CAST(sum(CASE WHEN y.record_no IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS series,
         CAST(sum(CASE WHEN y.record_no IS NOT NULL AND y.year IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS no_year,
         CAST(sum(CASE WHEN y.year IS NOT NULL AND y.year NOT BETWEEN 2011 AND 2016 THEN 1 ELSE 0 END) AS BIGINT) AS out_of_window,
         CAST(sum(CASE WHEN y.year BETWEEN 2011 AND 2016 THEN 1 ELSE 0 END) AS BIGINT) AS kept
  FROM fields f LEFT JOIN years y ON f.record_no = y.record_no AND f.position = y.position
  GROUP BY f.cohort
)
SELECT c.cohort, coalesce(recs.records, 0) AS records, coalesce(recs.no_credit, 0) AS no_credit,
       coalesce(rep.repeated, 0) AS repeated, coalesce(fl.fields, 0) AS fields,
       coalesce(fl.series, 0) AS series, coalesce(fl.no_year, 0) AS no_year,
       coalesce(fl.out_of_window, 0) AS out_of_window, coalesce(fl.kept, 0) AS kept
FROM cohort_lists c LEFT JOIN recs USING (cohort) LEFT JOIN rep USING (cohort) LEFT JOIN fl USING (cohort)"""


# --- jobs -------------------------------------------------------------------

_FIELD_COLS = ["record_no", "position", "cohort", "name", "credit"]


def split_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record as (record_no, cohort, name, credits[])."""
    return C.split_records(list_credit_records(spark, tables_dir)).select("record_no", "cohort", "name", "credits")


def credit_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per non-empty credit field, with its 1-based position."""
    return C.credit_fields(C.split_records(list_credit_records(spark, tables_dir))).select(*_FIELD_COLS)


def film_credits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credit fields that are not TV series."""
    fields = C.credit_fields(C.split_records(list_credit_records(spark, tables_dir)))
    return C.drop_series(fields).select(*_FIELD_COLS)


def credit_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Film credits with the year of their first year token (NULL if none)."""
    return C.film_credits(list_credit_records(spark, tables_dir)).select(*_FIELD_COLS, "year")


def window_credits(
    spark: SparkSession, tables_dir: str, first_year: int = C.DEFAULT_FIRST_YEAR, last_year: int = C.DEFAULT_LAST_YEAR
) -> DataFrame:
    """Film credits whose year lies in [first_year, last_year]."""
    films = C.film_credits(list_credit_records(spark, tables_dir))
    return C.filter_year_window(films, first_year, last_year).select(*_FIELD_COLS, "year")


def credit_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept credits with their group title (cut after the first parenthesised part)."""
    return C.kept_credits(list_credit_records(spark, tables_dir)).select(*_FIELD_COLS, "year", "title")


def credit_titles_year_cut(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept credits with the group title cut at the year token."""
    return C.kept_credits(list_credit_records(spark, tables_dir), cut="year").select(*_FIELD_COLS, "year", "title")


def trimmed_kept_credits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept credits when each credit field is trimmed before the rules apply."""
    return C.kept_credits(list_credit_records(spark, tables_dir), trim=True).select(*_FIELD_COLS, "year", "title")


def active_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Members with kept credits, per cohort, with their sorted distinct titles."""
    kept = C.kept_credits(list_credit_records(spark, tables_dir))
    return C.active_members(kept).select("name", F.col("cohort").cast("int").alias("cohort"), "titles", "n_credits")


def credits_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Film credits and distinct names per (cohort, year), all years."""
    films = C.film_credits(list_credit_records(spark, tables_dir)).where(F.col("year").isNotNull())
    return films.groupBy("cohort", "year").agg(
        F.count(F.lit(1)).alias("credits"), F.count_distinct("name").alias("names")
    )


def repeated_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names written in two or more records that hold a credit field.

    ``identical`` counts the records whose whole body repeats another of the
    name's records (the merge of such copies must not double any count).
    """
    split = C.split_records(tables_withbody(spark, tables_dir)).where(F.size("credits") > 0)
    per_body = split.groupBy("name", "body").agg(
        F.count(F.lit(1)).alias("_k"), F.collect_set("cohort").alias("_cohorts")
    )
    return (
        per_body.groupBy("name")
        .agg(
            F.sum("_k").cast("long").alias("records"),
            F.sort_array(F.array_distinct(F.flatten(F.collect_list("_cohorts")))).alias("cohorts"),
            F.sum(F.when(F.col("_k") > 1, F.col("_k")).otherwise(0)).cast("long").alias("identical"),
        )
        .where(F.col("records") >= 2)
    )


def tables_withbody(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List records that keep their raw body next to the split fields."""
    return list_credit_records(spark, tables_dir).withColumn("body", F.col("value"))


def merged_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Default-cut titles that join credits of different year-cut titles."""
    films = C.filter_year_window(C.film_credits(list_credit_records(spark, tables_dir)))
    both = films.select(
        "name",
        C.credit_title("credit", "first_paren").alias("title"),
        C.credit_title("credit", "year").alias("year_title"),
    )
    return (
        both.groupBy("title")
        .agg(
            F.sort_array(F.collect_set("year_title")).alias("variants"),
            F.count_distinct("name").alias("members"),
        )
        .withColumn("n_variants", F.size("variants").cast("long"))
        .where(F.col("n_variants") >= 2)
        .select("title", "variants", "n_variants", "members")
    )


def line_end_dropped_credits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credits kept only when fields are trimmed: their year token ended a line.

    Both cleanings run over the same field rows in one pass: a field is
    reported when its trimmed form is kept and its raw form is not.
    """
    fields = C.credit_fields(C.split_records(list_credit_records(spark, tables_dir)))
    raw_year = C.credit_year("credit")
    raw_kept = ~C.is_series("credit") & C.in_year_window(raw_year, C.DEFAULT_FIRST_YEAR, C.DEFAULT_LAST_YEAR)
    trimmed = C.trim_control("credit")
    t_kept = (
        (F.length(trimmed) > 0)
        & ~C.is_series(trimmed)
        & C.in_year_window(C.credit_year(trimmed), C.DEFAULT_FIRST_YEAR, C.DEFAULT_LAST_YEAR)
    )
    return fields.where(t_kept & ~raw_kept).select(
        "record_no", "position", "name", "credit", C.credit_title(trimmed).alias("title")
    )


def credit_list_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per cohort: records, records without credits, repeated records and the
    credit fields lost to each cleaning rule (fields = series + no_year +
    out_of_window + kept)."""
    from hopgraph.operators.stats import cohort_codes
    from hopgraph.sources.tables import cohort_lists

    records = tables_withbody(spark, tables_dir)
    split = C.split_records(records)
    rec = split.groupBy("cohort").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.size("credits") == 0).alias("no_credit"),
    )
    # A record repeats when an earlier record of the same list has its body:
    # per (cohort, body) that is every copy but the first.
    rep = (
        records.groupBy("cohort", "body")
        .agg(F.count(F.lit(1)).alias("_k"))
        .groupBy("cohort")
        .agg(F.sum(F.col("_k") - 1).alias("repeated"))
    )
    fields = C.with_year(C.credit_fields(split))
    series = C.is_series("credit")
    in_window = C.in_year_window("year", C.DEFAULT_FIRST_YEAR, C.DEFAULT_LAST_YEAR)
    fl = fields.groupBy("cohort").agg(
        F.count(F.lit(1)).alias("fields"),
        F.count_if(series).alias("series"),
        F.count_if(~series & F.col("year").isNull()).alias("no_year"),
        F.count_if(~series & F.col("year").isNotNull() & ~in_window).alias("out_of_window"),
        F.count_if(~series & in_window).alias("kept"),
    )
    codes = cohort_codes(cohort_lists(spark, tables_dir))
    frame = spark.range(1).select(F.explode(F.array(*[F.lit(c) for c in codes])).alias("cohort"))
    out = frame.join(rec, "cohort", "left").join(rep, "cohort", "left").join(fl, "cohort", "left")
    counts = ["records", "no_credit", "repeated", "fields", "series", "no_year", "out_of_window", "kept"]
    return out.select(
        F.col("cohort").cast("int").alias("cohort"), *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts]
    )
