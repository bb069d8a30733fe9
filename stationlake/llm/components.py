"""Connected components of a link table, by repeated rewiring towards the smallest node."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlake.session import checkpoint_root

#: A node's links are spread over this many join keys, so that a hub does not fill one task.
HUB_SLICES = 16


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each node that has a link: ``node, root``.

    ``links`` has the long columns ``a`` and ``b``; direction, repeats and self links do not matter.
    Nodes without a link to another node are not returned. Each pass connects every node's larger
    neighbours, then its smaller ones, to the smallest neighbour, so the number of passes grows with
    the logarithm of the longest chain. Links stay in the cluster; the driver sees two numbers a pass.
    """
    checkpoint_root(links.sparkSession)
    edges = (
        links.where("a <> b")
        .select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other"))
        .distinct()
        .checkpoint()
    )
    before = None
    while (now := _state(edges)) != before:
        before = now
        edges = _join_smaller(_join_larger(edges)).distinct().checkpoint()
    return edges.select("node", F.col("other").alias("root")).union(edges.select("other", "other").distinct())


def _state(edges: DataFrame) -> tuple:
    digest = F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))
    return tuple(edges.agg(F.count("*"), digest).first())


def _with_lowest(edges: DataFrame) -> DataFrame:
    """Each row with ``lowest``, the smallest ``other`` of its node."""
    slices = F.explode(F.sequence(F.lit(0), F.lit(HUB_SLICES - 1)))
    lowest = edges.groupBy("node").agg(F.min("other").alias("lowest")).select("node", "lowest", slices.alias("slice"))
    sliced = edges.withColumn("slice", F.pmod(F.xxhash64("other"), F.lit(HUB_SLICES)).cast("int"))
    return sliced.join(lowest, ["node", "slice"])


def _join_larger(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("other", "node"))
    return _with_lowest(both).where("other > node").select(F.col("other").alias("node"), F.least("node", "lowest").alias("other"))


def _join_smaller(edges: DataFrame) -> DataFrame:
    rows = _with_lowest(edges.distinct())
    ends = F.explode(F.array("node", "other"))
    return rows.select(ends.alias("node"), F.col("lowest").alias("other")).where("node <> other")
