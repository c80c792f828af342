"""A small hand-built pair of list files through the whole list job.

All names and credits here are made up for the test.
"""

from __future__ import annotations

import gzip
import os

import pytest
from pyspark.sql import functions as F

from hopgraph.operators import credits as C
from hopgraph.operators import stats as S
from hopgraph.plans import report as R
from hopgraph.plans.build import CreditGraph
from hopgraph.sources.text import attach_record_numbers, read_records, write_records

SOURCE = "Root, Sam (I)"

LIST1 = [
    ("Root, Sam (I)", ["Film A (2011)  [x]", '"Show" (2012)  [x]', "Old (2010)  [x]"]),
    ("Two, Bo", ["Film B (2012)  [x]", "Film C (2013)"]),
    ("Four, Di", ["Film D (2014)  [x]", "Film E (2015)"]),
    ("Six, Fa", ["Film F (2016)  [x]", "Film G (2016/I)"]),
    ("Solo, Hu", ["Film S (2013)"]),
    ("Isle, Io", ["Film I (2014)"]),
    ("Tube, Ty", ['"Show" (2012)']),
]
LIST2 = [
    ("One, Al", ["Film A (2011)  [x]", "Film B (2012)"]),
    ("Twin, Ta", ["Film A (2011)  [x]", "Film B (2012) (TV)"]),
    ("Three, Cy", ["Film C (2013)  [x]", "Film D (2014)"]),
    ("Five, Ed", ["Film E (2015)  [x]", "Film F (2016)"]),
    ("Six, Fi", ["Film F (2016)"]),
    ("Seven, Gu", ["Film A (2011)", "Film G (2016/I)"]),
    ("Isle, Ia", ["Film I (2014)"]),
    ("Past, Pa", ["Old (2010)  [x]", "New (2017)"]),
]

EXPECTED = {
    "Root, Sam (I)": 0, "Two, Bo": 2, "Four, Di": 4, "Six, Fa": 6, "Isle, Io": None,
    "One, Al": 1, "Twin, Ta": 1, "Three, Cy": 3, "Five, Ed": 5, "Six, Fi": 6,
    "Seven, Gu": None, "Isle, Ia": None,
}


def _write(path: str, people, compress: bool = False) -> str:
    text = "".join(name + "\t\t" + "\n\t\t\t".join(credits) + "\n\n" for name, credits in people)
    if compress:
        path += ".gz"
        with gzip.open(path, "wt", encoding="utf-8") as fh:
            fh.write(text)
    else:
        with open(path, "w", encoding="utf-8") as fh:
            fh.write(text)
    return path


@pytest.fixture(scope="module")
def files(tmp_path_factory):
    d = tmp_path_factory.mktemp("lists")
    return {1: _write(str(d / "actors.list"), LIST1), 2: _write(str(d / "actresses.list"), LIST2)}


@pytest.fixture(scope="module")
def cohorts(spark):
    return spark.createDataFrame(
        [("actors", 1, "male actors"), ("actresses", 2, "female actors (actresses)")],
        "list_name string, cohort int, label string",
    )


@pytest.fixture(scope="module")
def graph(spark, files):
    kept = C.kept_credits(read_records(spark, files))
    return CreditGraph(kept.select("name", "cohort", "title"))


def test_sizes(graph):
    assert graph.kept.count() == 20
    assert graph.ids.count() == 13
    assert graph.memberships.select("title").distinct().count() == 9
    assert graph.pairs.count() == 28
    assert graph.edges.count() == 26


def test_distances(graph):
    got = {r["name"]: r["distance"] for r in graph.labelled(SOURCE).collect()}
    assert got == EXPECTED


def test_histogram_and_reach(spark, graph, cohorts):
    lab = graph.labelled(SOURCE)
    hist = {(r["cohort"], r["distance"]): r["n"] for r in S.distance_histogram(lab, cohorts).collect()}
    assert [hist[(1, d)] for d in range(1, 7)] == [0, 1, 0, 1, 0, 1]
    assert [hist[(2, d)] for d in range(1, 7)] == [2, 0, 1, 0, 1, 1]
    reach = {r["cohort"]: (r["reached"], r["total"]) for r in S.reach_ratios(lab, cohorts).collect()}
    assert reach == {None: (8, 12), 1: (3, 5), 2: (5, 7)}
    totals = {r["cohort"]: round(r["pct"], 4) for r in S.cohort_totals(lab, cohorts).collect()}
    assert totals == {1: 41.6667, 2: 58.3333}


def test_lists_each_cohort_its_own(graph):
    lab = graph.labelled(SOURCE)
    rows = [(r["cohort"], r["position"], r["name"]) for r in S.members_at_distance(lab, 6).orderBy("cohort").collect()]
    assert rows == [(1, 1, "Six, Fa"), (2, 1, "Six, Fi")]


def test_trimmed_credits_recover_line_end_years(spark, files):
    kept = C.kept_credits(read_records(spark, files), trim=True)
    g = CreditGraph(kept.select("name", "cohort", "title"))
    got = {r["name"]: r["distance"] for r in g.labelled(SOURCE).collect()}
    assert got["Seven, Gu"] == 1 and got["Six, Fa"] == 2
    assert got["Five, Ed"] == 3 and got["Six, Fi"] == 3


def test_longer_hop_limit_reaches_seventh(graph):
    got = {r["name"]: r["distance"] for r in graph.labelled(SOURCE, 7).collect()}
    assert got["Seven, Gu"] == 7


def test_isolated_members_join_population_on_request(graph):
    every = S.label_distances(graph.distances_with_isolated(SOURCE), graph.directory)
    assert every.count() == 13


def test_report_file(spark, files, cohorts, tmp_path):
    out = str(tmp_path / "report")
    lines = R.separation_report(spark, files, cohorts, SOURCE, out)
    text = [r["line"] for r in lines.orderBy("line_no").collect()]
    assert text[0] == (
        "Total number of actors = 12, out of which 5 (41.6667%) are males while 7 (58.3333%) are females."
    )
    assert text[1] == "Total number of movies = 9"
    assert text[3] == "There are 0 (0.0000%) actors and 2 (28.5714%) actresses at distance 1"
    assert text[15] == "Total number of actors from distance 1 to 6 = 8, ratio = 0.6667"
    assert text[16] == "Total number of male actors from distance 1 to 6 = 3, ratio = 0.6000"
    assert text[19:] == [
        "List of male actors at distance 6:", "1. Six, Fa", "",
        "List of female actors (actresses) at distance 6:", "1. Six, Fi",
    ]
    written = [f for f in os.listdir(out) if f.startswith("part-")]
    assert len(written) == 1
    with open(os.path.join(out, written[0]), encoding="utf-8") as fh:
        assert fh.read().split("\n")[: len(text)] == text
    nums = [r["line_no"] for r in lines.orderBy("line_no").collect()]
    assert nums == list(range(1, len(nums) + 1))


def test_absent_source_fails(graph):
    with pytest.raises(ValueError, match="Nobody"):
        graph.distances("Nobody, Here")


def test_isolated_source_reaches_nobody(graph):
    d = graph.distances("Solo, Hu")
    assert d.where(F.col("distance").isNotNull()).count() == 0


def test_gzip_and_split_sizes_give_same_records(spark, tmp_path):
    people = [(f"Person {i:05d}", [f"Film {i % 97} (2012)  [x]", f"Film {i % 89} (2013)"]) for i in range(5000)]
    plain = _write(str(tmp_path / "a.list"), people)
    zipped = _write(str(tmp_path / "b.list"), people, compress=True)
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
        small = read_records(spark, {1: plain})
        many = sorted((r["record_index"], r["value"]) for r in small.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    whole = sorted((r["record_index"], r["value"]) for r in read_records(spark, {1: zipped}).collect())
    assert len(many) == 5001 and many[-1][1] == ""  # the file ends with a blank line
    assert many == whole
    assert [v for _, v in many][:2] == [
        "Person 00000\t\tFilm 0 (2012)  [x]\n\t\t\tFilm 0 (2013)",
        "Person 00001\t\tFilm 1 (2012)  [x]\n\t\t\tFilm 1 (2013)",
    ]


@pytest.mark.parametrize("last", ["end", "end\n", "", "\n", "\n\n", " \n\n\n"])
def test_records_equal_a_plain_split(spark, tmp_path, last):
    text = "\n\n".join([*("x" * (i % 5) + "\n" * (i % 4) for i in range(120)), last])
    (tmp_path / "runs.list").write_text(text)
    with gzip.open(tmp_path / "runs.list.gz", "wt") as out:
        out.write(text)
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for size, name in (("37", "runs.list"), ("1000", "runs.list"), (old, "runs.list"), (old, "runs.list.gz")):
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            got = read_records(spark, {1: str(tmp_path / name)}).orderBy("record_index").collect()
            assert [r["value"] for r in got] == text.split("\n\n")
            assert [r["record_index"] for r in got] == list(range(len(got)))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)


@pytest.mark.parametrize("text", ["\n", "A", "A\n", "A\n\n", "A\n\n\n", "\n\n\n\n"])
def test_short_files(spark, tmp_path, text):
    (tmp_path / "a.list").write_text(text)
    (tmp_path / "b.list").write_text("B\n")
    got = read_records(spark, {1: [str(tmp_path / "a.list"), str(tmp_path / "b.list")]}).orderBy("record_index").collect()
    assert [r["value"] for r in got] == [*text.split("\n\n"), "B\n"]


@pytest.mark.parametrize("last", ["end", "é", "end\n", ""])
@pytest.mark.parametrize("compression", ["none", "gzip"])
def test_written_parts_are_read_back(spark, tmp_path, last, compression):
    values = [*("x" * (i % 5) + "\n" * (i % 4) for i in range(60)), last]
    rows = spark.createDataFrame(list(enumerate(values)), "n int, value string").repartition(5)
    paths = write_records(rows, "n", str(tmp_path / "out"), compression=compression)
    read = gzip.open if compression == "gzip" else open
    files = [os.path.join(p, f) for p in paths for f in sorted(os.listdir(p)) if f.startswith("part-")]
    text = b"".join(read(f, "rb").read() for f in files).decode()
    assert text == "\n\n".join(values)
    got = read_records(spark, {1: paths}, parts=True).orderBy("record_index").collect()
    assert [r["value"] for r in got] == text.split("\n\n")


def test_three_newlines_and_crlf(spark, tmp_path):
    p = tmp_path / "odd.list"
    p.write_bytes("A\tX (2012)\n\n\nB\tY (2012)\r\n\r\nC\tZ (2012)".encode())
    got = [r["value"] for r in read_records(spark, {1: str(p)}).orderBy("record_index").collect()]
    assert got == ["A\tX (2012)", "\nB\tY (2012)\r\n\r\nC\tZ (2012)"]


def test_latin1_names(spark, tmp_path):
    p = tmp_path / "latin.list"
    p.write_bytes("Müller, Zoë\tFilm (2012)".encode("ISO-8859-1"))
    got = read_records(spark, {1: str(p)}, encoding="ISO-8859-1").first()["value"]
    assert got == "Müller, Zoë\tFilm (2012)"


def test_records_past_the_last_number_stay(spark, tmp_path):
    """Two newlines where bodies meet make an empty record between them, so the text has one record more."""
    bodies = ["A\tX (2012)\n", "\nB\tY (2012)", "C\tZ (2012)"]
    rows = spark.createDataFrame([(10 + i, b) for i, b in enumerate(bodies)], "record_no long, value string")
    paths, keys = write_records(rows, "record_no", str(tmp_path / "list")), rows.select(F.lit(1).alias("cohort"), "record_no")
    got = attach_record_numbers(read_records(spark, {1: paths}, parts=True), keys)
    assert {(r.record_no, r.value) for r in got.collect()} == {(10, "A\tX (2012)"), (11, ""), (12, "B\tY (2012)"), (None, "C\tZ (2012)")}
    more = keys.union(keys.select("cohort", F.col("record_no") + 10))
    with pytest.raises(Exception, match="fewer records"):
        attach_record_numbers(read_records(spark, {1: paths}, parts=True), more).collect()


def test_ingest_keeps_records_without_a_number(spark, tmp_path):
    """The last two records have no number: one has a credit, the other is set aside."""
    (tmp_path / "a.list").write_text("A\tX (2012)\n\n\n\nB\tY (2013)\n\nnobody")
    keys = spark.createDataFrame([(1, 10), (1, 11)], "cohort int, record_no long")
    credits = R.ingest_credit_lists(spark, {1: str(tmp_path / "a.list")}, keys, str(tmp_path / "out")).collect()
    assert {(r.record_no, r.name, r.year) for r in credits} == {(10, "A", 2012), (None, "B", 2013)}
    aside = spark.read.parquet(str(tmp_path / "out/quarantine")).collect()
    assert {(r.record_no, r.value) for r in aside} == {(11, ""), (None, "nobody")}
