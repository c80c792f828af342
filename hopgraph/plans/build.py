"""Shared building blocks of the jobs: kept credits -> member graph -> distances.

A job usually needs several views of one graph (ids, memberships, directory,
population). :class:`CreditGraph` builds them once from a table of kept
credits, persists the ones that are reused, and hands them to the operators.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hopgraph.operators import credits as C
from hopgraph.operators import graph as G
from hopgraph.operators import traversal as T
from hopgraph.sources import tables

# The person the credit lists conventionally measure separation from.
DEFAULT_SOURCE = "Halloran-Vesk, Ambrose (I)"
DEFAULT_MAX_HOPS = 6


def list_credit_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(record_no, cohort, value) of the credit list records table."""
    return tables.list_records(spark, tables_dir)


def kept_list_credits(
    spark: SparkSession,
    tables_dir: str,
    *,
    first_year: int = C.DEFAULT_FIRST_YEAR,
    last_year: int = C.DEFAULT_LAST_YEAR,
    cut: str = "first_paren",
    trim: bool = False,
) -> DataFrame:
    return C.kept_credits(
        list_credit_records(spark, tables_dir), first_year=first_year, last_year=last_year, cut=cut, trim=trim
    )


@dataclass
class CreditGraph:
    """Member graph views derived from kept credits (name, cohort, title)."""

    kept: DataFrame

    @cached_property
    def ids(self) -> DataFrame:
        return G.member_ids(self.kept)

    @cached_property
    def encoded(self) -> DataFrame:
        return G.encode_members(self.kept, self.ids).persist(StorageLevel.MEMORY_AND_DISK)

    @cached_property
    def memberships(self) -> DataFrame:
        return G.memberships(self.encoded).persist(StorageLevel.MEMORY_AND_DISK)

    @cached_property
    def directory(self) -> DataFrame:
        return G.member_directory(self.encoded)

    @cached_property
    def population(self) -> DataFrame:
        """(id): members with at least one neighbour."""
        return G.linked_members(self.memberships).persist(StorageLevel.MEMORY_AND_DISK)

    @cached_property
    def pairs(self) -> DataFrame:
        return G.co_member_pairs(self.memberships)

    @cached_property
    def edges(self) -> DataFrame:
        return G.member_edges(self.pairs).persist(StorageLevel.MEMORY_AND_DISK)

    @cached_property
    def adjacency(self) -> DataFrame:
        return G.adjacency_lists(self.edges)

    def source_id(self, source: str) -> int:
        return G.lookup_member(self.ids, source)

    def search(self, source: str, max_hops: int | None = DEFAULT_MAX_HOPS, state_dir: str | None = None) -> DataFrame:
        """(id, distance) of members reached from ``source`` (source included)."""
        sid = self.source_id(source)
        seeds = self.kept.sparkSession.range(1).select(F.lit(sid).cast("long").alias("id"))
        return T.frontier_search(self.memberships, seeds, max_hops=max_hops, state_dir=state_dir)

    def distances(self, source: str, max_hops: int | None = DEFAULT_MAX_HOPS, state_dir: str | None = None) -> DataFrame:
        """(id, distance) for every population member; NULL = not reached."""
        reached = self.search(source, max_hops, state_dir)
        return T.population_distances(self.population, reached)

    def distances_with_isolated(self, source: str, max_hops: int | None = DEFAULT_MAX_HOPS) -> DataFrame:
        """(id, distance) for every member; members without a link are NULL,
        except an isolated source, which is 0."""
        reached = self.search(source, max_hops)
        return self.ids.select("id").join(reached, "id", "left").select("id", "distance")

    def labelled(self, source: str, max_hops: int | None = DEFAULT_MAX_HOPS, state_dir: str | None = None) -> DataFrame:
        from hopgraph.operators.stats import label_distances

        return label_distances(self.distances(source, max_hops, state_dir), self.directory)


def list_graph(spark: SparkSession, tables_dir: str, **options) -> CreditGraph:
    return CreditGraph(kept_list_credits(spark, tables_dir, **options))
