"""Connected components of a graph given as pairs of ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import stored


def _lowest(pairs: DataFrame) -> DataFrame:
    """Every node's lowest neighbour or itself, stored so that a join with it can split a node with many neighbours."""
    return stored(pairs.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low")), "lowest")


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest id of its component, for every node but the roots themselves.

    ``edges`` has two id columns, ``a`` and ``b``. Two steps take turns until
    the edges stay the same: every node's larger neighbours are linked to
    its lowest neighbour, then its smaller ones are. A component of any size
    becomes a star in a number of rounds that grows with the logarithm of its
    size, and no step gathers a node's neighbours in one place.
    """
    edges = stored(edges.select("a", "b").where("a != b").distinct(), "edges")
    print_of = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = both.join(_lowest(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        down = large.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        lowest = _lowest(down)
        small = (
            down.join(lowest, "a")
            .select(F.col("b").alias("a"), F.col("low").alias("b"))
            .unionByName(lowest.select("a", F.col("low").alias("b")))
            .where("a != b")
            .distinct()
        )
        edges = stored(small, "edges")
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == print_of:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        print_of = state
