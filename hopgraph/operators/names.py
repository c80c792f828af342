"""Names that are written in several ways: repairing them, and finding the ones that are almost equal."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from hopgraph.functions.credit_text import trim_control

#: Names count as similar up to so many added, removed or replaced characters.
MAX_EDITS = 2
#: Up to this length, names meet through their forms with characters left out; the number of these grows with the square of the length.
SHORT_NAME = 40


@F.pandas_udf(StringType())
def _composed(names: pd.Series) -> pd.Series:
    return names.map(lambda name: unicodedata.normalize("NFC", name), na_action="ignore")


def name_form(name: str | Column) -> Column:
    """What equal names have in common: canonically composed, lower case, and one space for each run of white space and
    control characters, with none at the ends."""
    name = F.col(name) if isinstance(name, str) else name
    composed = F.coalesce(_composed(F.when(~name.rlike(r"^[\x00-\x7f]*\z"), name)), name)  # ASCII is composed
    return F.btrim(F.regexp_replace(F.lower(composed), r"[\x00-\x20]+", " "))


def repair_reports(reports: DataFrame, listed: DataFrame, lists: DataFrame) -> DataFrame:
    """``reports`` (name, credit, list_name and any others) as the lists would write them, with ``repaired`` and ``reason``.

    ``listed`` holds the (list_name, name) of list records, ``lists`` the list_name of every list. Names and credits are
    trimmed. A name that no list has becomes the listed name of the same form, if there is exactly one. A missing or unknown
    list becomes the one that has the name, if exactly one does. ``repaired`` tells whether any of the three changed, and
    ``reason`` why a report still can't be used; it is null for all others.
    """
    lists = F.broadcast(lists.select(F.col("list_name").alias("_list")).distinct())
    in_lists = listed.join(lists, F.col("list_name") == F.col("_list"), "left_semi")
    names = in_lists.groupBy(trim_control("name").alias("_listed")).agg(
        F.when(F.min("list_name") == F.max("list_name"), F.min("list_name")).alias("_only")
    )
    same_form = names.groupBy(name_form("_listed").alias("_form")).agg(
        F.count(F.lit(1)).alias("_names"), F.first("_listed").alias("_spelling"), F.first("_only").alias("_spelling_only")
    ).where("_names = 1").drop("_names")

    tidy = reports.withColumns({"_name": trim_control("name"), "_credit": trim_control("credit")})
    known = tidy.join(names, F.col("_name") == F.col("_listed"), "left")
    # All others get a key that no form equals, each its own, so that they don't meet in one task.
    no_form = F.concat(F.lit("\x00"), F.xxhash64(*reports.columns).cast("string"))
    unknown_form = F.coalesce(F.when(F.col("_listed").isNull(), name_form("_name")), no_form)
    found = known.withColumn("_unknown", unknown_form).join(same_form, F.col("_unknown") == F.col("_form"), "left")
    found = found.join(lists, F.col("list_name") == F.col("_list"), "left")
    new = {
        "name": F.coalesce("_listed", "_spelling", "_name"),
        "credit": F.col("_credit"),
        "list_name": F.coalesce("_list", "_only", "_spelling_only", "list_name"),
    }
    same = [column.eqNullSafe(F.col(name)) for name, column in new.items()]
    no_list = F.coalesce("_list", "_only", "_spelling_only").isNull()
    reason = (
        F.when(F.coalesce(new["name"], F.lit("")) == "", "no_name").when(no_list, "no_list")
        .when(F.coalesce("_credit", F.lit("")) == "", "no_credit")
    )
    return found.select(*[new.get(c, F.col(c)).alias(c) for c in reports.columns], (~(same[0] & same[1] & same[2])).alias("repaired"), reason.alias("reason"))


def _left_out(stem: Column, numeral: Column) -> Column:
    """Keys of ``stem`` with up to two characters left out. Names at most two edits apart share one."""
    without = lambda text, at: F.concat(F.left(text, at - 1), F.substr(text, at + 1))
    twice = lambda text, start: F.transform(F.sequence(start, F.length(text) + 1), lambda at: F.xxhash64(numeral, without(text, at)))
    return F.flatten(F.transform(F.sequence(F.lit(1), F.length(stem) + 1), lambda at: twice(without(stem, at), at)))


def _thirds(stem: Column, numeral: Column, slack: int) -> Column:
    """Keys of the thirds of ``stem``. Two edits leave a third as it is, so with ``slack`` for
    the length and place of the other name's thirds, names at most so many edits apart share one."""
    keys, moves = [], range(-slack, slack + 1)
    for length in (F.length(stem) + more for more in moves):
        for k in range(3):
            start, end = F.floor(length * k / 3).cast("int"), F.floor(length * (k + 1) / 3).cast("int")
            keys += [F.xxhash64(numeral, length, F.lit(k), F.substr(stem, start + 1 + by, end - start)) for by in moves]
    return F.array(*keys)


def similar_names(asked: DataFrame, listed: DataFrame) -> DataFrame:
    """(form, listed_form, edits): for each ``form`` of ``asked`` that ``listed`` lacks, the closest of its forms, all of
    them if several are as close, up to ``MAX_EDITS`` characters away.

    A numeral in brackets at the end, which tells namesakes apart, must be the same. Null and empty forms match nothing.
    Forms meet through an index of what is left when characters are left out (of thirds, for long names), so only those
    that are nearly equal are compared.
    """
    numeral, size = F.regexp_extract("form", r"(?s)^.*( \(.*\))\z", 1), F.length("stem")
    parted = lambda forms: forms.select("form").where("form != ''").distinct().withColumn("numeral", numeral).withColumn(
        "stem", F.left("form", F.length("form") - F.length("numeral"))
    )
    stem, ending, none = F.col("stem"), F.col("numeral"), F.array().cast("array<bigint>")
    ask = F.when(size <= SHORT_NAME, _left_out(stem, ending)).otherwise(_thirds(stem, ending, MAX_EDITS))
    answer = F.concat(
        F.when(size <= SHORT_NAME + MAX_EDITS, _left_out(stem, ending)).otherwise(none),
        F.when(size > SHORT_NAME - MAX_EDITS, _thirds(stem, ending, 0)).otherwise(none),
    )
    keyed = lambda forms, keys: forms.select("form", "numeral", F.explode(F.array_distinct(keys)).alias("key"))
    questions = keyed(parted(asked).join(listed.select("form"), "form", "left_anti"), ask)
    answers = keyed(parted(listed), answer).withColumnRenamed("form", "listed_form")
    edits = F.levenshtein("form", "listed_form", MAX_EDITS)
    # Every name has hundreds of keys, which its table's size does not show: too many to broadcast.
    near = questions.join(answers.hint("merge"), ["key", "numeral"]).select("form", "listed_form").distinct().withColumn("edits", edits).where("edits >= 0")
    closest = Window.partitionBy("form").orderBy("edits")
    return near.withColumn("_rank", F.rank().over(closest)).where("_rank = 1").drop("_rank")
