"""Connected components of an edge table, in few rounds and without a round limit."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _is_star_forest(edges: DataFrame) -> bool:
    """True if each node hangs on one root and no root hangs on another node."""
    ends = edges.select(F.col("hi").alias("n"), F.lit(1).alias("up"), F.lit(0).alias("down")).unionAll(
        edges.select("lo", F.lit(0), F.lit(1))
    )
    seen = ends.groupBy("n").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return seen.filter((F.col("up") + F.col("down")) > 1).isEmpty()


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node, component`` for every node that an edge joins to another one.

    The component is its least node. Each round hooks the larger neighbours of a node to
    its least neighbour, then the smaller ones, which shortens a chain by a constant
    factor; it ends when only stars are left. All steps are hash aggregates and joins on
    edges, so no component is ever held in one task. Edges with a null end and loops are
    ignored.
    """
    e = edges.filter(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")
    ).distinct().checkpoint()
    while not _is_star_forest(e):
        both = e.select(F.col("hi").alias("u"), F.col("lo").alias("v")).unionAll(e.select("lo", "hi"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.join(least, "u").filter("v > u").select(F.col("v").alias("hi"), F.col("m").alias("lo")).distinct()
        large = large.checkpoint()
        roots = large.groupBy("hi").agg(F.min("lo").alias("m"))
        small = large.join(roots, "hi").filter("lo > m").select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
        e = small.unionAll(roots.select("hi", F.col("m").alias("lo"))).distinct().checkpoint()
    hung = e.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
    return hung.unionAll(e.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct())
