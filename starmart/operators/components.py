"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.session import reliable_checkpoint


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (``src``, ``dst``); component is the least node reachable.

    Alternates two steps until nothing changes.  In the first, every node links
    its larger neighbours to the least node it knows; in the second, its
    smaller ones.  Paths shrink by about half each time, so long chains take
    few rounds, and no step gathers a node's neighbours in one place.  An edge
    with a null end is ignored.  Each round's edges go to the shared checkpoint
    folder, so a lost executor costs one round at most.
    """
    ordered = edges.where("src is not null and dst is not null").select(
        F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")
    )
    given = reliable_checkpoint(ordered.distinct())
    links = given.where("src <> dst")
    before = None
    while (now := _signature(links)) != before:
        before = now
        links = reliable_checkpoint(_link_smaller(_link_larger(links)))
    roots = links.select(F.col("dst").alias("node"), F.col("dst").alias("component"))
    members = links.select(F.col("src").alias("node"), F.col("dst").alias("component"))
    alone = given.where("src = dst").select(F.col("src").alias("node"), F.col("dst").alias("component"))
    return members.unionByName(roots).unionByName(alone).groupBy("node").agg(F.min("component").alias("component"))


def _signature(links: DataFrame) -> tuple:
    return tuple(links.select(F.count(F.lit(1)), F.bit_xor(F.xxhash64("src", "dst"))).first())


def _link_larger(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    least = both.groupBy("src").agg(F.min(F.least("src", "dst")).alias("least"))
    return both.where("dst > src").join(least, "src").select(F.col("dst").alias("src"), F.col("least").alias("dst")).distinct()


def _link_smaller(links: DataFrame) -> DataFrame:
    least = links.groupBy("src").agg(F.min("dst").alias("least"))
    moved = links.join(least, "src").where("dst <> least").select(F.col("dst").alias("src"), F.col("least").alias("dst"))
    return moved.unionByName(least.withColumnRenamed("least", "dst")).distinct()
