"""Credit rules on single credit strings: series test, year token, title cuts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from hopgraph.functions import credit_title, credit_year, is_series, trim_control

# (credit, series, year, kept in 2011..2016, default title, year-cut title)
CASES = [
    ("Alpha (2012)  [Lead]  <1>\n", False, 2012, True, "Alpha (2012)", "Alpha (2012)"),
    ("Alpha (2012)\n", False, None, False, None, None),
    ("Alpha (2012)", False, 2012, True, "Alpha (2012)", "Alpha (2012)"),
    ("Alpha (2012/II)  [X]", False, 2012, True, "Alpha (2012/II)", "Alpha (2012/II)"),
    ("Alpha (2012) (TV)  [X]", False, 2012, True, "Alpha (2012)", "Alpha (2012)"),
    ('"Show" (2012) {Pilot (#1.1)}', True, 2012, False, None, None),
    (' "Show" (2012)', True, 2012, False, None, None),
    ("Old (2010)", False, 2010, False, None, None),
    ("Edge (2011)", False, 2011, True, "Edge (2011)", "Edge (2011)"),
    ("Edge (2016)", False, 2016, True, "Edge (2016)", "Edge (2016)"),
    ("New (2017)", False, 2017, False, None, None),
    ("Lost (????)", False, None, False, None, None),
    ("Big (Bad) Day (2014)  [X]", False, 2014, True, "Big (Bad)", "Big (Bad) Day (2014)"),
    ("(500) Nights (2013)", False, 2013, True, "(500)", "(500) Nights (2013)"),
    ("Class (1984) Redux (2014)", False, 1984, False, None, None),
    ("Glued(2012)", False, None, False, None, None),
    ("Odd (20123)", False, 2012, True, "Odd (20123)", "Odd (20123)"),
    ("Lost (????)  (2013)", False, 2013, True, "Lost (????)", "Lost (????)  (2013)"),
    ("Tab\r (2012)\r", False, None, False, None, None),
]


@pytest.fixture(scope="module")
def evaluated(spark):
    df = spark.createDataFrame([(c[0],) for c in CASES], "credit string")
    kept = (~is_series("credit")) & credit_year("credit").between(2011, 2016)
    out = df.select(
        "credit",
        is_series("credit").alias("series"),
        credit_year("credit").alias("year"),
        F.coalesce(kept, F.lit(False)).alias("kept"),
        F.when(kept, credit_title("credit")).alias("title"),
        F.when(kept, credit_title("credit", "year")).alias("year_title"),
    ).collect()
    return {r["credit"]: r for r in out}


@pytest.mark.parametrize("case", CASES, ids=[repr(c[0]) for c in CASES])
def test_credit_rule(evaluated, case):
    credit, series, year, kept, title, year_title = case
    got = evaluated[credit]
    assert got["series"] == series
    assert got["year"] == year
    assert got["kept"] == kept
    assert got["title"] == title
    assert got["year_title"] == year_title


def test_trim_control_strips_only_outer_control_characters(spark):
    df = spark.createDataFrame([("\t\r\n Alpha (2012)  [X]\n\x00",), ("  ",)], "t string")
    got = [r[0] for r in df.select(trim_control("t")).collect()]
    assert got == ["Alpha (2012)  [X]", ""]


def test_unknown_title_cut_is_rejected():
    with pytest.raises(ValueError):
        credit_title("credit", "middle")
