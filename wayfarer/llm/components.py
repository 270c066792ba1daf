"""Connected groups of a graph given as links, by large-star and small-star steps.

Each step only regroups links by one end, so no node's neighbours are ever
gathered in one place, and the number of steps grows with the logarithm of the
longest chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfarer.llm.common import stage_rows


def connected(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` for each linked node that isn't itself the root.

    ``links`` has two columns of one ordered type; the root is the smallest
    node of a group.  Links from a node to itself are ignored.
    """
    a, b = links.columns
    edges = stage_rows(
        links.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root"))
        .distinct()
    )
    before = None
    while (now := _digest(edges)) != before:
        before = now
        edges = stage_rows(_small_star(_large_star(edges)))
    return edges


def _digest(edges: DataFrame) -> tuple:
    """Differs between two sets of links but for a chance of 2**-64."""
    mark = F.xxhash64("node", "root")
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(mark), F.min(mark)).first())


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest of node and neighbours."""
    both = edges.union(edges.select("root", "node"))
    least = both.groupBy("node").agg(F.min("root").alias("least"))
    return (
        both.join(least, "node")
        .where("root > node")
        .select(F.col("root").alias("node"), F.least("node", "least").alias("root"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("node").agg(F.min("root").alias("least"))
    passed_on = (
        edges.join(least, "node").where("root > least").select(F.col("root").alias("node"), F.col("least").alias("root"))
    )
    return passed_on.union(least).distinct()
