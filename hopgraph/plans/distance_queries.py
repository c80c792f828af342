"""Distance jobs: hop distances from a source over the co-member graph and the
statistics reported on them.

All searches run on the bipartite member–group graph (see
:mod:`hopgraph.operators.traversal`); the projected edge list is built only
by the jobs that report on edges. Reference SQL for DuckDB sits beside the
jobs; the distance parts use recursive CTEs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hopgraph.operators import stats as S
from hopgraph.operators import traversal as T
from hopgraph.operators.components import connected_components as components_of
from hopgraph.plans.build import DEFAULT_MAX_HOPS, DEFAULT_SOURCE, CreditGraph, list_graph
from hopgraph.plans.credit_queries import _TITLES_CTE, TRIMMED_KEPT_CREDITS_SQL
from hopgraph.plans.graph_queries import GRAPH_CTE
from hopgraph.sources.tables import cohort_lists

# --- reference SQL ----------------------------------------------------------


def _graph_cte_from(titles_cte: str) -> str:
    """The graph CTE chain over another definition of ``titles``."""
    return GRAPH_CTE.replace(_TITLES_CTE, titles_cte)


def _distance_cte(graph_cte: str = GRAPH_CTE, max_hops: int | None = DEFAULT_MAX_HOPS) -> str:
    limit = f"AND w.d < {max_hops}" if max_hops is not None else ""
    return graph_cte + f""",
pop AS (SELECT DISTINCT src AS id FROM edges),
walk(v, d) USING KEY (v) AS (
  SELECT id, 0 FROM ids WHERE name = '{DEFAULT_SOURCE}'
  UNION
  SELECT e.dst, min(w.d + 1) FROM walk w JOIN edges e ON e.src = w.v
  WHERE e.dst NOT IN (SELECT v FROM recurring.walk) {limit}
  GROUP BY e.dst
),
dist AS (SELECT p.id, CAST(w.d AS INTEGER) AS distance FROM pop p LEFT JOIN walk w ON w.v = p.id),
labelled AS (SELECT d.id, d.name, d.cohort, x.distance FROM directory d JOIN dist x USING (id))"""


_HIST_BODY = """
SELECT c.cohort, CAST(h.distance AS INTEGER) AS distance,
       CAST(count(l.name) AS BIGINT) AS n,
       100.0 * count(l.name) / nullif((SELECT count(*) FROM labelled p WHERE p.cohort = c.cohort), 0) AS pct
FROM cohort_lists c CROSS JOIN range(1, 7) h(distance)
LEFT JOIN labelled l ON l.cohort = c.cohort AND l.distance = h.distance
GROUP BY c.cohort, h.distance"""

DIST_CTE = _distance_cte()

BOUNDED_DISTANCES_SQL = "WITH RECURSIVE " + DIST_CTE + "\nSELECT id, distance FROM dist"
INITIAL_DISTANCES_SQL = "WITH RECURSIVE " + DIST_CTE + f"""
SELECT p.id, CAST(CASE WHEN i.name = '{DEFAULT_SOURCE}' THEN 0 END AS INTEGER) AS distance
FROM pop p JOIN ids i USING (id)"""
BOUNDED_DISTANCES_WITH_ISOLATED_SQL = "WITH RECURSIVE " + DIST_CTE + """
SELECT i.id, CAST(w.d AS INTEGER) AS distance FROM ids i LEFT JOIN walk w ON w.v = i.id"""
UNBOUNDED_DISTANCES_SQL = "WITH RECURSIVE " + _distance_cte(max_hops=None) + "\nSELECT id, distance FROM dist"
LABELLED_DISTANCES_SQL = "WITH RECURSIVE " + DIST_CTE + "\nSELECT name, cohort, distance FROM labelled"
COHORT_DISTANCES_SQL = LABELLED_DISTANCES_SQL + " WHERE cohort = 2"
COHORT_TOTALS_SQL = "WITH RECURSIVE " + DIST_CTE + """,
per AS (SELECT c.cohort, count(l.name) AS n FROM cohort_lists c LEFT JOIN labelled l USING (cohort) GROUP BY c.cohort)
SELECT cohort, n, sum(n) OVER () AS total, 100.0 * n / nullif(sum(n) OVER (), 0) AS pct FROM per"""
DISTANCE_HISTOGRAM_SQL = "WITH RECURSIVE " + DIST_CTE + _HIST_BODY
REACH_RATIOS_SQL = "WITH RECURSIVE " + DIST_CTE + """
SELECT c.cohort, count(l.distance) FILTER (WHERE l.distance BETWEEN 1 AND 6) AS reached,
       count(l.name) AS total,
       count(l.distance) FILTER (WHERE l.distance BETWEEN 1 AND 6) / nullif(count(l.name), 0) AS ratio
FROM cohort_lists c LEFT JOIN labelled l USING (cohort) GROUP BY c.cohort
UNION ALL
SELECT NULL, count(*) FILTER (WHERE distance BETWEEN 1 AND 6), count(*),
       count(*) FILTER (WHERE distance BETWEEN 1 AND 6) / nullif(count(*), 0)
FROM labelled"""
MEMBERS_AT_DISTANCE_SQL = "WITH RECURSIVE " + DIST_CTE + """
SELECT cohort, row_number() OVER (PARTITION BY cohort ORDER BY name) AS position, name
FROM labelled WHERE distance = 6"""
TRIMMED_DISTANCE_HISTOGRAM_SQL = "WITH RECURSIVE " + _distance_cte(
    _graph_cte_from(
        TRIMMED_KEPT_CREDITS_SQL.removeprefix("WITH ").replace(
            "\nSELECT record_no, position, cohort, name, credit, year,\n"
            "       regexp_extract(credit, '^([^(]*\\([^)]*\\))', 1) AS title\nFROM years WHERE year BETWEEN 2011 AND 2016",
            ",\ntitles AS (\n  SELECT *, regexp_extract(credit, '^([^(]*\\([^)]*\\))', 1) AS title\n"
            "  FROM years WHERE year BETWEEN 2011 AND 2016\n)",
        )
    )
) + _HIST_BODY
YEAR_CUT_DISTANCE_HISTOGRAM_SQL = "WITH RECURSIVE " + _distance_cte(
    _graph_cte_from(
        _TITLES_CTE.replace(
            "SELECT *, regexp_extract(credit, '^([^(]*\\([^)]*\\))', 1) AS title\n  FROM years",
            "SELECT * EXCLUDE (tk), array_to_string(tk[1:list_position(list_transform(tk, lambda t: "
            "regexp_full_match(t, '(?s)\\([0-9]{4}.*\\)')), true)], ' ') AS title\n"
            "  FROM (SELECT *, string_split(credit, ' ') AS tk FROM years)",
        )
    )
) + _HIST_BODY
ISOLATED_INCLUSIVE_TOTALS_SQL = "WITH RECURSIVE " + DIST_CTE + """,
every AS (SELECT d.name, d.cohort, w.d AS distance FROM directory d LEFT JOIN walk w ON w.v = d.id)
SELECT c.cohort, count(l.distance) FILTER (WHERE l.distance BETWEEN 1 AND 6) AS reached,
       count(l.name) AS total,
       count(l.distance) FILTER (WHERE l.distance BETWEEN 1 AND 6) / nullif(count(l.name), 0) AS ratio
FROM cohort_lists c LEFT JOIN every l USING (cohort) GROUP BY c.cohort
UNION ALL
SELECT NULL, count(*) FILTER (WHERE distance BETWEEN 1 AND 6), count(*),
       count(*) FILTER (WHERE distance BETWEEN 1 AND 6) / nullif(count(*), 0)
FROM every"""
_COMPONENTS_CTE = DIST_CTE + """,
reach(v, r) AS (
  SELECT id, id FROM pop
  UNION
  SELECT c.v, e.dst FROM reach c JOIN edges e ON e.src = c.r
),
comp AS (SELECT v AS id, min(r) AS component FROM reach GROUP BY v),
comps AS (SELECT id, component, count(*) OVER (PARTITION BY component) AS size FROM comp)"""
CONNECTED_COMPONENTS_SQL = "WITH RECURSIVE " + _COMPONENTS_CTE + "\nSELECT id, component, size FROM comps"
COMPONENT_SIZE_DISTRIBUTION_SQL = "WITH RECURSIVE " + _COMPONENTS_CTE + f"""
SELECT size, count(DISTINCT component) AS components,
       bool_or(component = (SELECT c.component FROM comps c JOIN ids i USING (id) WHERE i.name = '{DEFAULT_SOURCE}'))
         IS TRUE AS has_source
FROM comps GROUP BY size"""
UNREACHED_MEMBERS_SQL = "WITH RECURSIVE " + _COMPONENTS_CTE + f"""
SELECT l.id, l.name, l.cohort, c.size AS component_size,
       c.component = (SELECT c2.component FROM comps c2 JOIN ids i USING (id) WHERE i.name = '{DEFAULT_SOURCE}')
         IS TRUE AS in_source_component
FROM labelled l JOIN comps c USING (id) WHERE l.distance IS NULL"""
SOURCE_ECCENTRICITY_SQL = "WITH RECURSIVE " + _distance_cte(max_hops=None) + """
SELECT CAST(coalesce(max(distance), 0) AS INTEGER) AS eccentricity,
       count(*) FILTER (WHERE distance >= 1) AS reached,
       count(*) AS population,
       count(*) FILTER (WHERE distance > 6) AS beyond_limit
FROM dist"""
SOURCE_NEIGHBORS_SQL = "WITH RECURSIVE " + DIST_CTE + f""",
src AS (SELECT id FROM ids WHERE name = '{DEFAULT_SOURCE}'),
nb AS (SELECT e.dst AS id FROM edges e WHERE e.src = (SELECT id FROM src)),
shared AS (
  SELECT m.id, list_sort(list(m.title)) AS shared, count(*) AS n_shared
  FROM ms m WHERE m.id IN (SELECT id FROM nb)
    AND m.title IN (SELECT title FROM ms WHERE id = (SELECT id FROM src))
  GROUP BY m.id
)
SELECT d.id, d.name, d.cohort, s.shared, s.n_shared FROM directory d JOIN shared s USING (id)"""
TITLE_DISTANCES_SQL = "WITH RECURSIVE " + DIST_CTE + """
SELECT m.title, min(x.distance) AS min_distance, max(x.distance) AS max_distance,
       count(x.distance) AS reached, count(*) AS n_members
FROM ms m LEFT JOIN dist x USING (id) GROUP BY m.title"""
TOP_LINKED_MEMBERS_SQL = "WITH RECURSIVE " + DIST_CTE + """
SELECT CAST(row_number() OVER (ORDER BY a.degree DESC, i.name) AS INTEGER) AS rank, a.id, i.name, a.degree, x.distance
FROM adjacency a JOIN ids i USING (id) JOIN dist x USING (id)
QUALIFY rank <= 20"""
# --- jobs -------------------------------------------------------------------


def _cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohort_lists(spark, tables_dir)


def bounded_distances(
    spark: SparkSession, tables_dir: str, source: str = DEFAULT_SOURCE, max_hops: int = DEFAULT_MAX_HOPS,
    state_dir: str | None = None,
) -> DataFrame:
    """(id, distance) for every member with a neighbour: fewest links from the
    source, NULL when unreachable or beyond ``max_hops``. Pass the same
    ``state_dir`` again to resume a stopped run from its last finished round."""
    return list_graph(spark, tables_dir).distances(source, max_hops, state_dir)


def bounded_distances_with_isolated(
    spark: SparkSession, tables_dir: str, source: str = DEFAULT_SOURCE, max_hops: int = DEFAULT_MAX_HOPS
) -> DataFrame:
    """Bounded distances for every member, members without a link as NULL."""
    return list_graph(spark, tables_dir).distances_with_isolated(source, max_hops)


def unbounded_distances(
    spark: SparkSession, tables_dir: str, source: str = DEFAULT_SOURCE, state_dir: str | None = None
) -> DataFrame:
    """Distances with no hop limit: rounds run until no member is newly reached."""
    return list_graph(spark, tables_dir).distances(source, None, state_dir)


def initial_distances(spark: SparkSession, tables_dir: str, source: str = DEFAULT_SOURCE) -> DataFrame:
    """Seed distances: 0 for the source, NULL for every other linked member."""
    g = list_graph(spark, tables_dir)
    return T.initial_distances(g.population, g.source_id(source))


def _distances_after(g: CreditGraph, source: str, rounds: int) -> DataFrame:
    if rounds == 0:
        return T.initial_distances(g.population, g.source_id(source))
    return g.distances(source, rounds)


def frontier_candidates(
    spark: SparkSession, tables_dir: str, source: str = DEFAULT_SOURCE, rnd: int = 1
) -> DataFrame:
    """One round's candidate bag over the projected edges: every member keeps
    its distance and members reached in round rnd-1 offer rnd to neighbours."""
    if rnd < 1:
        raise ValueError("round must be at least 1")
    g = list_graph(spark, tables_dir)
    return T.frontier_candidates(g.edges, _distances_after(g, source, rnd - 1), rnd)


def round_distances(spark: SparkSession, tables_dir: str, source: str = DEFAULT_SOURCE, rnd: int = 1) -> DataFrame:
    """Distances after round ``rnd``: the smallest candidate per member."""
    return T.min_distance(frontier_candidates(spark, tables_dir, source, rnd))


def labelled_distances(spark: SparkSession, tables_dir: str, source: str = DEFAULT_SOURCE) -> DataFrame:
    """(name, cohort, distance) for the population (members with a neighbour)."""
    lab = list_graph(spark, tables_dir).labelled(source)
    return lab.select("name", F.col("cohort").cast("int").alias("cohort"), "distance")


def cohort_distances(spark: SparkSession, tables_dir: str, source: str = DEFAULT_SOURCE, cohort: int = 2) -> DataFrame:
    """(name, cohort, distance): one cohort's members, those not reached included."""
    return S.filter_cohort(labelled_distances(spark, tables_dir, source), cohort)


def cohort_totals(spark: SparkSession, tables_dir: str, source: str = DEFAULT_SOURCE) -> DataFrame:
    """(cohort, n, total, pct): population per cohort and its share."""
    lab = list_graph(spark, tables_dir).labelled(source)
    return S.cohort_totals(lab, _cohorts(spark, tables_dir)).select(
        F.col("cohort").cast("int").alias("cohort"), "n", "total", "pct"
    )


def distance_histogram(spark: SparkSession, tables_dir: str, source: str = DEFAULT_SOURCE) -> DataFrame:
    """(cohort, distance, n, pct) at distances 1..6, zero cells included."""
    lab = list_graph(spark, tables_dir).labelled(source)
    return S.distance_histogram(lab, _cohorts(spark, tables_dir))


def reach_ratios(spark: SparkSession, tables_dir: str, source: str = DEFAULT_SOURCE) -> DataFrame:
    """(cohort, reached, total, ratio) per cohort and overall (cohort NULL)."""
    lab = list_graph(spark, tables_dir).labelled(source)
    return S.reach_ratios(lab, _cohorts(spark, tables_dir))


def members_at_distance(
    spark: SparkSession, tables_dir: str, source: str = DEFAULT_SOURCE, distance: int = 6
) -> DataFrame:
    """(cohort, position, name): numbered members at exactly ``distance``."""
    lab = list_graph(spark, tables_dir).labelled(source)
    return S.members_at_distance(lab, distance)


def _histogram_for(g: CreditGraph, spark: SparkSession, tables_dir: str, source: str) -> DataFrame:
    return S.distance_histogram(g.labelled(source), _cohorts(spark, tables_dir))


def trimmed_distance_histogram(spark: SparkSession, tables_dir: str, source: str = DEFAULT_SOURCE) -> DataFrame:
    """Distance histogram when credit fields are trimmed before cleaning."""
    return _histogram_for(list_graph(spark, tables_dir, trim=True), spark, tables_dir, source)


def year_cut_distance_histogram(spark: SparkSession, tables_dir: str, source: str = DEFAULT_SOURCE) -> DataFrame:
    """Distance histogram when group titles are cut at the year token."""
    return _histogram_for(list_graph(spark, tables_dir, cut="year"), spark, tables_dir, source)


def isolated_inclusive_totals(spark: SparkSession, tables_dir: str, source: str = DEFAULT_SOURCE) -> DataFrame:
    """Reach per cohort and overall when members without neighbours count too."""
    g = list_graph(spark, tables_dir)
    every = S.label_distances(g.distances_with_isolated(source), g.directory)
    return S.reach_ratios(every, _cohorts(spark, tables_dir))


def connected_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(id, component, size): smallest reachable id labels each linked member."""
    g = list_graph(spark, tables_dir)
    return components_of(g.memberships, g.population)


def _source_component(comps: DataFrame, source_id: int) -> DataFrame:
    return comps.where(F.col("id") == F.lit(source_id)).select(F.col("component").alias("_src_component"))


def component_size_distribution(spark: SparkSession, tables_dir: str, source: str = DEFAULT_SOURCE) -> DataFrame:
    """(size, components, has_source): how the linked graph breaks into pieces."""
    g = list_graph(spark, tables_dir)
    sid = g.source_id(source)
    comps = components_of(g.memberships, g.population)
    per = comps.groupBy("component", "size").agg(F.min("id").alias("_any"))
    src = F.broadcast(_source_component(comps, sid))
    flagged = per.join(src, per["component"] == src["_src_component"], "left")
    return flagged.groupBy("size").agg(
        F.count(F.lit(1)).alias("components"),
        F.coalesce(F.max(F.col("_src_component").isNotNull()), F.lit(False)).alias("has_source"),
    )


def unreached_members(spark: SparkSession, tables_dir: str, source: str = DEFAULT_SOURCE) -> DataFrame:
    """Linked members not reached within six hops, with their component size."""
    g = list_graph(spark, tables_dir)
    sid = g.source_id(source)
    comps = components_of(g.memberships, g.population)
    lab = g.labelled(source).where(F.col("distance").isNull())
    src = F.broadcast(_source_component(comps, sid))
    out = lab.join(comps, "id").join(src, F.col("component") == F.col("_src_component"), "left")
    return out.select(
        "id", "name", F.col("cohort").cast("int").alias("cohort"),
        F.col("size").alias("component_size"),
        F.col("_src_component").isNotNull().alias("in_source_component"),
    )


def source_eccentricity(spark: SparkSession, tables_dir: str, source: str = DEFAULT_SOURCE) -> DataFrame:
    """Largest finite distance from the source and how many it reaches."""
    d = list_graph(spark, tables_dir).distances(source, None)
    return d.agg(
        F.coalesce(F.max("distance"), F.lit(0)).cast("int").alias("eccentricity"),
        F.count_if(F.col("distance") >= 1).alias("reached"),
        F.count(F.lit(1)).alias("population"),
        F.count_if(F.col("distance") > 6).alias("beyond_limit"),
    )


def source_neighbors(spark: SparkSession, tables_dir: str, source: str = DEFAULT_SOURCE) -> DataFrame:
    """The source's co-members with the titles each shares with it.

    Computed from memberships alone: the source's titles (few) are broadcast
    and matched against every membership, so no pair list is built.
    """
    g = list_graph(spark, tables_dir)
    sid = g.source_id(source)
    own = g.memberships.where(F.col("id") == F.lit(sid)).select("title")
    shared = (
        g.memberships.where(F.col("id") != F.lit(sid))
        .join(F.broadcast(own), "title", "left_semi")
        .groupBy("id")
        .agg(F.sort_array(F.collect_list("title")).alias("shared"), F.count(F.lit(1)).alias("n_shared"))
    )
    return g.directory.join(shared, "id").select(
        "id", "name", F.col("cohort").cast("int").alias("cohort"), "shared", "n_shared"
    )


def title_distances(spark: SparkSession, tables_dir: str, source: str = DEFAULT_SOURCE) -> DataFrame:
    """Nearest and farthest member distance per group title."""
    g = list_graph(spark, tables_dir)
    d = g.distances(source)
    return g.memberships.join(d, "id", "left").groupBy("title").agg(
        F.min("distance").alias("min_distance"),
        F.max("distance").alias("max_distance"),
        F.count("distance").alias("reached"),
        F.count(F.lit(1)).alias("n_members"),
    )


def top_linked_members(
    spark: SparkSession, tables_dir: str, source: str = DEFAULT_SOURCE, limit: int = 20
) -> DataFrame:
    """The ``limit`` members with most distinct co-members, with their distance."""
    from hopgraph.plans.graph_queries import _top

    g = list_graph(spark, tables_dir)
    ranked = _top(g.adjacency.select("id", "degree").join(g.ids, "id"), [F.desc("degree"), F.asc("name")], limit)
    return ranked.join(g.distances(source), "id", "left").select("rank", "id", "name", "degree", "distance")


FRONTIER_CANDIDATES_SQL = "WITH RECURSIVE " + DIST_CTE + f""",
init AS (
  SELECT p.id, CAST(CASE WHEN i.name = '{DEFAULT_SOURCE}' THEN 0 END AS INTEGER) AS distance
  FROM pop p JOIN ids i USING (id)
)
SELECT id, distance FROM init
UNION ALL
SELECT e.dst AS id, 1 AS distance FROM edges e JOIN init i ON i.id = e.src WHERE i.distance = 0"""
ROUND_DISTANCES_SQL = "WITH RECURSIVE " + DIST_CTE + f""",
init AS (
  SELECT p.id, CAST(CASE WHEN i.name = '{DEFAULT_SOURCE}' THEN 0 END AS INTEGER) AS distance
  FROM pop p JOIN ids i USING (id)
),
cand AS (
  SELECT id, distance FROM init
  UNION ALL
  SELECT e.dst AS id, 1 AS distance FROM edges e JOIN init i ON i.id = e.src WHERE i.distance = 0
)
SELECT id, CAST(min(distance) AS INTEGER) AS distance FROM cand GROUP BY id"""

SEPARATION_BY_YEAR_SQL = "WITH RECURSIVE " + GRAPH_CTE + f""",
yms AS (SELECT DISTINCT t.year, i.id, t.title FROM titles t JOIN ids i USING (name)),
ydir AS (SELECT DISTINCT t.year, i.id, i.name, t.cohort FROM titles t JOIN ids i USING (name)),
yedges AS (
  SELECT DISTINCT a.year, a.id AS src, b.id AS dst
  FROM yms a JOIN yms b ON a.year = b.year AND a.title = b.title AND a.id <> b.id
),
ypop AS (SELECT DISTINCT year, src AS id FROM yedges),
ysrc AS (SELECT DISTINCT m.year, m.id FROM yms m JOIN ids i USING (id) WHERE i.name = '{DEFAULT_SOURCE}'),
ywalk(y, v, d) USING KEY (y, v) AS (
  SELECT year, id, 0 FROM ysrc
  UNION
  SELECT w.y, e.dst, min(w.d + 1) FROM ywalk w JOIN yedges e ON e.year = w.y AND e.src = w.v
  WHERE w.d < 6 AND NOT EXISTS (SELECT 1 FROM recurring.ywalk r WHERE r.y = w.y AND r.v = e.dst)
  GROUP BY w.y, e.dst
),
ylab AS (
  SELECT p.year, d.cohort, d.name, w.d AS distance
  FROM ypop p JOIN ydir d ON d.year = p.year AND d.id = p.id
  LEFT JOIN ywalk w ON w.y = p.year AND w.v = p.id
)
SELECT CAST(s.year AS INTEGER) AS year, c.cohort, CAST(h.distance AS INTEGER) AS distance,
       CAST(count(l.name) AS BIGINT) AS n,
       100.0 * count(l.name) / nullif((SELECT count(*) FROM ylab p WHERE p.year = s.year AND p.cohort = c.cohort), 0) AS pct
FROM (SELECT DISTINCT year FROM ysrc) s CROSS JOIN cohort_lists c CROSS JOIN range(1, 7) h(distance)
LEFT JOIN ylab l ON l.year = s.year AND l.cohort = c.cohort AND l.distance = h.distance
GROUP BY s.year, c.cohort, h.distance"""


def shortest_path_to_source(
    spark: SparkSession, tables_dir: str, source: str = DEFAULT_SOURCE, max_hops: int = DEFAULT_MAX_HOPS
) -> DataFrame:
    """For each reached member (distance >= 1): one shortest chain back to the
    source. ``path`` lists member ids from the member to the source; ``via[i]``
    is a title shared by ``path[i]`` and ``path[i+1]``."""
    g = list_graph(spark, tables_dir)
    sid = g.source_id(source)
    reached = g.search(source, max_hops)
    paths = T.shortest_paths(g.memberships, reached, sid, max_hops=max_hops)
    names = g.ids
    return paths.join(names, "id").select("id", "name", "distance", "path", "via")


def separation_by_year(spark: SparkSession, tables_dir: str, source: str = DEFAULT_SOURCE) -> DataFrame:
    """Distance histogram of each single film year's graph (2011 to 2016).

    All six year graphs are searched at once, keyed by year, over one
    membership table; years in which the source holds no kept credit have
    no seed and so no rows.
    """
    from hopgraph.operators import graph as G

    g = list_graph(spark, tables_dir)
    kept = g.kept.select("name", "cohort", "title", "year")
    enc = kept.join(g.ids, "name")
    ms = enc.select("year", "id", "title").distinct()
    directory = enc.select("year", "id", "name", "cohort").distinct()
    pop = G.linked_members(ms, keys=("year",))
    seeds = ms.join(g.ids.where(F.col("name") == F.lit(source)).select("id"), "id", "left_semi").select(
        "year", "id"
    ).distinct()
    reached = T.frontier_search(ms, seeds, graph_keys=("year",), max_hops=DEFAULT_MAX_HOPS)
    lab = (
        directory.join(pop, ["year", "id"], "inner")
        .join(reached.select("year", "id", "distance"), ["year", "id"], "left")
        .join(seeds.select("year").distinct(), "year", "left_semi")
    )
    codes = F.explode(F.array(*[F.lit(c) for c in S.cohort_codes(_cohorts(spark, tables_dir))])).alias("cohort")
    frame = seeds.select("year").distinct().select("year", codes)
    return S.distance_histogram(lab, _cohorts(spark, tables_dir), keys=["year"], key_frame=frame).select(
        F.col("year").cast("int").alias("year"), "cohort", "distance", "n", "pct"
    )
