"""Connected components of an undirected graph given as an edge table.

Alternating star contraction: a node's neighbours are re-linked to the
smallest node next to it, first the larger neighbours, then the smaller ones.
Every step is an aggregation and a join, rounds grow with the logarithm of the
longest path, and each round's edges are written to the shared folder, which
cuts lineage and lets skewed joins on a hub node split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.common import saved


def _is_stars(edges: DataFrame) -> bool:
    """True when every node hangs below exactly one root and no root hangs below another node."""
    per_node = edges.groupBy(F.col("hi").alias("node")).agg(F.count("*").alias("n"))
    roots = edges.select(F.col("lo").alias("node")).distinct().withColumn("n", F.lit(0).cast("long"))
    both = per_node.unionByName(roots).groupBy("node").agg(F.count("*").alias("roles"), F.max("n").alias("n"))
    return both.where("roles > 1 or n > 1").isEmpty()


def components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """Rows (node, component) for every node of ``edges``; component is its smallest reachable node.

    Self links and repeated edges are ignored; an edge with a null end links nothing.
    """
    links = saved(
        edges.select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo"))
        .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b)))
        .distinct(),
        "links",
    )
    while not _is_stars(links):
        ends = links.select(F.col("lo").alias("node"), F.col("lo").alias("low")).unionByName(
            links.select(F.col("hi").alias("node"), F.col("lo").alias("low"))
        )
        low = saved(ends.groupBy("node").agg(F.min("low").alias("low")), "links-low")
        large = saved(
            links.join(low, links.lo == low.node).select("hi", F.col("low").alias("lo")).distinct(), "links-large"
        )
        root = saved(large.groupBy(F.col("hi").alias("node")).agg(F.min("lo").alias("low")), "links-root")
        small = large.join(root, large.hi == root.node).where(F.col("lo") != F.col("low"))
        links = saved(
            small.select(F.col("lo").alias("hi"), F.col("low").alias("lo"))
            .unionByName(root.select(F.col("node").alias("hi"), F.col("low").alias("lo")))
            .distinct(),
            "links",
        )
    children = links.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
    roots = links.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct()
    return children.unionByName(roots)
