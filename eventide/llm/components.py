"""Connected components of a link table, computed on the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.common import cut_lineage


def _to_least(links: DataFrame, towards_larger: bool) -> DataFrame:
    """One star step: point each node's neighbours at the least node among them.

    ``towards_larger`` moves the neighbours above the node; otherwise the node
    itself and the neighbours below it are moved. Only minima are grouped, with
    map-side combining, so a node with very many links is never one task's group.
    """
    both = links.union(links.select(F.col("b"), F.col("a"))).toDF("node", "near")
    near = both if towards_larger else both.where("near < node")
    least = near.groupBy("node").agg(F.min("near").alias("least"))
    least = least.select("node", F.least("node", "least").alias("least"))
    moved = near.where("near > node") if towards_larger else near
    out = moved.join(least, "node").select(F.col("least").alias("a"), F.col("near").alias("b"))
    if not towards_larger:
        out = out.union(least.select("least", "node"))
    return out.where("a < b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Label each linked node with the least node it can reach.

    ``links`` has two columns of one orderable type. Returns (node, component),
    one row per node that has a link. Alternates the large-star and small-star
    steps (Kiveris et al., 2014) until every node points at its component's
    least node; each round is checkpointed.
    """
    a, b = links.columns
    links = cut_lineage(links.select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b"))
                        .where("a < b").distinct())
    while True:
        # Finished once no node has two parents and no parent has one itself.
        parents = links.groupBy("b").agg(F.count("*").alias("n"))
        chained = links.select("a").distinct().join(links.select(F.col("b").alias("a")), "a", "left_semi")
        if parents.where("n > 1").isEmpty() and chained.isEmpty():
            break
        links = cut_lineage(_to_least(_to_least(links, True), False))
    stars = links.select(F.col("b").alias("node"), F.col("a").alias("component"))
    return stars.union(stars.select("component", "component").distinct())
