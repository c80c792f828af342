"""The member–group graph and its projection onto members.

* ``memberships(id, title)`` is the bipartite graph: who holds a credit in
  which group. It is the working form for everything that scales (traversal,
  components, population), because its size is linear in the credits.
* ``co_member_pairs`` / ``member_edges`` / ``adjacency_lists`` materialise the
  projected member graph. A group of k members yields k(k-1) pairs, so these
  are produced only where a result is defined over pairs, and large groups are
  split into parts by their size rather than left in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopgraph.operators.numbering import dense_index

# Members of a group that one task handles at most, on average. Larger groups are split.
PART_SIZE = 1_000


def member_ids(kept: DataFrame, name_col: str = "name") -> DataFrame:
    """(id, name): dense 0-based ids in binary name order over all cohorts."""
    names = kept.select(F.col(name_col).alias("name")).distinct()
    return dense_index(names, ["name"], index_col="id").select("id", "name")


def encode_members(kept: DataFrame, ids: DataFrame) -> DataFrame:
    """(id, name, cohort, title, n_credits) for each distinct (name, cohort, title).

    Repeated credits collapse map-side before the join on name.
    """
    distinct_titles = kept.groupBy("name", "cohort", "title").agg(F.count(F.lit(1)).alias("n_credits"))
    return distinct_titles.join(ids, "name", "inner")


def memberships(encoded: DataFrame) -> DataFrame:
    """(id, title, n_credits): one row per member and group it holds."""
    return encoded.groupBy("id", "title").agg(F.sum("n_credits").cast("long").alias("n_credits"))


def member_directory(encoded: DataFrame) -> DataFrame:
    """(id, name, cohort): one row per member and cohort it appears in."""
    return encoded.select("id", "name", "cohort").distinct()


def cast_lists(ms: DataFrame) -> DataFrame:
    """(title, members, n_members, n_credits): each group with its sorted ids."""
    return ms.groupBy("title").agg(
        F.sort_array(F.collect_list("id")).alias("members"),
        F.count(F.lit(1)).alias("n_members"),
        F.sum("n_credits").cast("long").alias("n_credits"),
    )


def group_sizes(ms: DataFrame, group: str = "title", member: str = "id", keys: tuple[str, ...] = ()) -> DataFrame:
    """(keys…, group, n_members) with a map-side partial count per group."""
    return ms.groupBy(*keys, group).agg(F.count(F.lit(1)).alias("n_members"))


def count_groups(ms: DataFrame) -> DataFrame:
    """(n_groups): exact number of distinct titles, single-member ones included."""
    return ms.agg(F.count_distinct("title").cast("long").alias("n_groups"))


def split_groups(
    ms: DataFrame, *, member: str = "id", group: str = "title", keys: tuple[str, ...] = (), part_size: int = PART_SIZE
) -> DataFrame:
    """(keys…, member, group, parts, part): each group's rows dealt into as many parts as its size asks for.

    Joins on (group, part) then keep every task to about ``part_size`` members
    of a group, whatever the group's size.
    """
    parts = F.ceil(F.col("n_members") / F.lit(part_size)).cast("int")
    sizes = group_sizes(ms, group, member, keys).select(*keys, group, parts.alias("parts"))
    part = F.pmod(F.xxhash64(member), F.col("parts")).cast("int")
    return ms.join(sizes, [*keys, group]).select(*keys, member, group, "parts", part.alias("part"))


def co_member_pairs(ms: DataFrame, *, part_size: int = PART_SIZE) -> DataFrame:
    """(title, src, dst): every ordered pair of different members of a group.

    Groups are split by size and every two parts of a group are joined on their
    own, so no task builds more than about ``part_size`` squared pairs at once. No group is capped or skipped.
    """
    rows = split_groups(ms.select("title", "id").distinct(), part_size=part_size)
    every_part = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    left = rows.select("title", F.col("id").alias("src"), F.col("part").alias("_a"), every_part.alias("_b"))
    right = rows.select("title", F.col("id").alias("dst"), F.col("part").alias("_b"), every_part.alias("_a"))
    return left.join(right, ["title", "_a", "_b"]).where(F.col("src") != F.col("dst")).select("title", "src", "dst")


def member_edges(pairs: DataFrame) -> DataFrame:
    """(src, dst, n_shared): distinct directed edges, both directions."""
    return pairs.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n_shared"))


def adjacency_lists(edges: DataFrame) -> DataFrame:
    """(id, neighbors, degree) for members with at least one neighbour."""
    return edges.groupBy(F.col("src").alias("id")).agg(
        F.sort_array(F.collect_list("dst")).alias("neighbors"),
        F.count(F.lit(1)).alias("degree"),
    )


def linked_members(ms: DataFrame, *, member: str = "id", group: str = "title", keys: tuple[str, ...] = ()) -> DataFrame:
    """(keys…, member): members sharing a group with someone else.

    Equal to the ids of ``adjacency_lists`` but computed from group sizes, so
    no pairs are built: a member is linked iff one of its groups has two or
    more distinct members.
    """
    sizes = group_sizes(ms, group, member, keys).where(F.col("n_members") >= 2).select(*keys, group)
    return ms.join(sizes, [*keys, group], "left_semi").select(*keys, member).distinct()


def isolated_members(directory: DataFrame, ms: DataFrame, linked: DataFrame) -> DataFrame:
    """(id, name, cohort, n_titles): members who share no group with anyone."""
    n_titles = ms.groupBy("id").agg(F.count(F.lit(1)).alias("n_titles"))
    return directory.join(linked, "id", "left_anti").join(n_titles, "id", "inner")


def lookup_member(ids: DataFrame, name: str) -> int:
    """Id of ``name`` (exact match). Raises ValueError naming it when absent."""
    row = ids.where(F.col("name") == F.lit(name)).select("id").limit(1).collect()
    if not row:
        raise ValueError(f"source {name!r} holds no kept credit")
    return int(row[0]["id"])
