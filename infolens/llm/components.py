"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from infolens.session import checkpoint_root


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest node reachable from each node: ``node, component``.

    ``edges`` has columns ``a`` and ``b``. Each round links a node's neighbours to
    the smallest of them, first the larger neighbours and then the smaller ones, until
    every component is a star around its smallest node. The number of rounds grows with the
    logarithm of the graph's size. Nulls and loops are ignored. A component's smallest node
    has no row of its own.
    """
    checkpoint_root(edges.sparkSession)
    pairs = (edges.where("a <> b").select(F.greatest("a", "b").alias("a"),
                                          F.least("a", "b").alias("b")).distinct().checkpoint())
    before = None
    while True:
        both = pairs.union(pairs.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = (both.join(least, "a").where("b > a").select(F.col("b").alias("a"),
                                                            F.col("m").alias("b"))).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        linked = large.join(least, "a").where("b <> m").select(F.col("b").alias("a"),
                                                              F.col("m").alias("b"))
        pairs = linked.union(least.select("a", "m")).distinct().checkpoint()
        state = pairs.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(a, b))")).first()
        if state == before:
            return pairs.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state
