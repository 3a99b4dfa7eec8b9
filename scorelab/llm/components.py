"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorelab.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest reachable node of every linked node.

    ``links`` has the long columns a and b; direction, repeats and self-links
    don't matter.  Returns one row per node that has a link to another node:
    node, component.

    Alternates two steps until nothing changes: every node hands its smallest
    neighbour first to its larger, then to its smaller neighbours.  The links
    of each pass are written to the shared folder, so lineage stays short and a
    lost executor only re-reads files.  No node's neighbours are ever gathered
    in one place: minima are aggregated before the shuffle, and the join back
    is one that adaptive execution can split when a node holds many links.
    """
    def summary(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    links = materialize(links.where("a <> b").select(F.greatest("a", "b").alias("a"),
                                                     F.least("a", "b").alias("b")).distinct(),
                        "components", spread=False)
    before = summary(links)
    while before[0]:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        larger = (both.join(least, "a").where("b > a")
                  .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())
        larger = materialize(larger, "components", spread=False)
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        links = (larger.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .unionByName(least.select("a", F.col("m").alias("b")))
                 .where("a <> b").distinct())
        links = materialize(links, "components", spread=False)
        now = summary(links)
        if now == before:
            break
        before = now
    roots = links.select(F.col("b").alias("node")).distinct()
    return (links.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionByName(roots.select("node", F.col("node").alias("component"))))
