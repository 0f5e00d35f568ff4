"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import written


def _hooked(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Links the neighbours of every node to the smallest node among them and itself."""
    both = edges if larger_only is False else edges.union(edges.select("b", "a"))
    least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    joined = both.join(least, "a")
    if larger_only:
        moved = joined.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = joined.select(F.col("b").alias("a"), F.col("least").alias("b")).union(least)
    return moved.where(F.col("a") != F.col("b")).distinct()


def components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node with an edge; ``component`` is its smallest node.

    ``edges`` has two long columns; order, repeats and loops don't matter.  Rounds of
    linking larger neighbours, then smaller ones, to the smallest one known turn every
    component into a star, in about as many rounds as the logarithm of its width."""
    a, b = edges.columns
    state = written(
        edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a != b").distinct(), "edges"
    )
    mark = None
    while True:
        found = state.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if found == mark or not found[0]:
            break
        mark = found
        state = written(_hooked(_hooked(state, True), False), "edges")
    return state.select(F.col("a").alias("node"), F.col("b").alias("component")).union(state.select("b", "b").distinct())
