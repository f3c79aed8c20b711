"""Connected components of a graph held as a table of links.

Large-star and small-star steps in turn: each node's neighbours are linked to the smallest
node next to it, until every component is a star around its smallest node. Smallest
neighbours come from aggregates with a partial step, so a node with very many links is
never gathered in one place. Each round is written to the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.operators.common import materialize


def _star(links: DataFrame, larger_only: bool) -> DataFrame:
    """Links from each neighbour (the larger ones, or the smaller ones) to the smallest."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    least = least.select("a", F.least("a", "least").alias("least"))
    moved = links.join(least, "a")
    if larger_only:
        moved = moved.filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = moved.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
            least.select("a", F.col("least").alias("b"))
        )
    return moved.filter("a != b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for every linked node.

    ``links`` has two columns of one orderable type. Links of a node to itself, repeated
    links and links with a null end add nothing; nodes without other links are left out.
    """
    a, b = links.columns
    stars = materialize(
        links.filter(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct()
    )
    state = None
    while True:
        before, state = state, stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if before == state:
            break
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        stars = materialize(_star(_star(both, larger_only=True), larger_only=False))
    nodes = stars.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return nodes.unionByName(stars.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
