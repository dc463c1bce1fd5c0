"""Connected components of a large graph by alternating star contractions.

The graph stays a distributed edge table throughout.  A contraction links each
node's neighbours to the smallest of them; it keeps the components and shortens
every path, so long chains collapse in a logarithmic number of steps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import stored


def _contract(edges: DataFrame, larger: bool) -> DataFrame:
    """Link the neighbours of each node u to the smallest node m around it.

    ``larger``: neighbours above u, over edges in both directions; otherwise
    those below u, and u itself.  Edges come and go as (u, v) with u > v.
    """
    if larger:
        edges = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = edges.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    around = edges.join(least, "u")
    if larger:
        linked = around.where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    else:
        linked = around.select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(
            least.select("u", F.col("m").alias("v")))
    return linked.where("u > v").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Take links (a, b) between ids; return (node, component) for every linked
    node that isn't the smallest of its component.

    Repeated links, both directions of a link and self-links are fine.
    """
    edges = links.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    seen = None
    while True:
        edges = stored(_contract(_contract(edges, larger=True), larger=False), "edges")
        # Finished when a contraction changes nothing; then every edge leads to the smallest node.
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == seen:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
        seen = now
