"""Connected components of a link table, as Spark joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.tables import saved, spread_for_join


def connected_components(links: DataFrame) -> DataFrame:
    """Rows (node, component) for every node linked to another one by links (a, b).

    component is the smallest node id reachable. Alternates two steps until
    nothing changes: every node hangs its larger neighbours on its smallest
    neighbour, then every node hangs itself and its smaller neighbours on the
    smallest of them. Links keep their number or fewer, and rounds grow with the
    logarithm of the longest chain. Links with a null end or two equal ends are
    ignored.
    """
    pairs = saved(_downhill(links.select("a", "b")).distinct(), "links")
    state = _state(pairs)
    while state[0]:
        pairs = saved(_small_star(_large_star(pairs)).distinct(), "links")
        before, state = state, _state(pairs)
        if state == before:
            break
    roots = pairs.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)


def _downhill(links: DataFrame) -> DataFrame:
    """Links from the larger node a to the smaller node b."""
    return links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))


def _large_star(pairs: DataFrame) -> DataFrame:
    both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    return _downhill(both.where("b > a").join(spread_for_join(least), "a")
                     .select(F.col("b").alias("a"), F.col("least").alias("b")))


def _small_star(pairs: DataFrame) -> DataFrame:
    least = pairs.groupBy("a").agg(F.min("b").alias("least"))
    moved = pairs.join(spread_for_join(least), "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return _downhill(moved.unionByName(least.select("a", F.col("least").alias("b"))))


def _state(pairs: DataFrame) -> tuple:
    """A digest that changes when the links do."""
    digest = F.xxhash64("a", "b")
    return tuple(pairs.select(F.count("*"), F.sum(digest.cast("decimal(38,0)"))).first())
