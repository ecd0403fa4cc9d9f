"""Connected components of a graph of links between documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topupflow.llm.tables import staged


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each node: columns ``node`` and ``component``.

    ``links`` has columns ``a`` and ``b``, in either order and possibly
    repeated. Each round, a node takes the smallest label among its neighbours
    and then that label's own label, which halves long chains. Minima are
    pre-aggregated in each task, so a node with very many links costs one row
    a task. Rounds end when no label falls any more.
    """
    both = links.select("a", "b").union(links.select("b", "a")).where("a is not null and b is not null")
    loops = both.select("a", F.col("a").alias("b"))
    edges = staged(both.union(loops).distinct(), "links")
    labels = staged(edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component")), "labels")
    total = None
    while True:
        now = labels.agg(F.sum(F.col("component").cast("decimal(38,0)"))).first()[0]
        if now == total:
            return labels
        total = now
        near = (edges.join(labels, edges.b == labels.node)
                .groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near")))
        onward = labels.select(F.col("node").alias("near"), "component")
        labels = staged(near.join(onward, "near").select("node", "component"), "labels")
