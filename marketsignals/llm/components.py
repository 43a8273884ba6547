"""Connected components of a link table too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import Workspace


def connected_components(links: DataFrame, work: Workspace) -> DataFrame:
    """``node`` and ``root`` (the smallest node reachable) for every node of ``links`` (a, b).

    Alternates two steps until nothing changes: every node hands its smallest
    neighbour to its larger ones, then to its smaller ones. The links shrink
    to stars around the smallest nodes in a logarithmic number of rounds. Each
    round is written, so a restart never replays earlier rounds.
    """
    edges = work.stage(_downward(links.select("a", "b")), "edges")
    before = None
    while (state := _signature(edges)) != before:
        before = state
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        # Written first, so that the joins can split a node with very many links.
        least = work.stage(both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low")), "least")
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = work.stage(_downward(larger), "larger")
        least = work.stage(edges.groupBy("a").agg(F.min("b").alias("low")), "least")
        smaller = edges.join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        own = least.select("a", F.col("low").alias("b"))
        edges = work.stage(_downward(smaller.unionByName(own)), "smaller")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    )


def _downward(edges: DataFrame) -> DataFrame:
    """Distinct links that point from the larger to the smaller node."""
    return edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()


def _signature(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
