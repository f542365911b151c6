"""Which events of the source never reached the feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from infolens.streaming import changes as CH

SOURCE = ["topic", "source_partition"]
# Offsets are kept in blocks of 2**10, and blocks compared in groups of 2**10.
BLOCK_BITS = 10


def held_offsets(messages: DataFrame) -> DataFrame:
    """The distinct source offsets that the feed holds, one row per block of neighbouring offsets.
    As an ``update``-mode aggregate, a late message changes its own block."""
    return (CH.source_places(messages)
            .groupBy(*SOURCE, F.shiftright("source_offset", BLOCK_BITS).alias("block"))
            .agg(F.collect_set("source_offset").alias("offsets")))


def missing_ranges(held: DataFrame) -> DataFrame:
    """All stretches of offsets between two neighbouring held ones.

    Gaps are looked for within blocks, between the blocks of a group and between groups. One task
    thus never sorts all offsets of a partition, only one row for about a million of them.
    """
    blocks = held.select(*SOURCE, "block", F.array_sort("offsets").alias("o"))
    neighbours = F.transform("o", lambda after, i: F.struct(F.get("o", i - 1).alias("before"), after.alias("after")))
    wide = F.filter(neighbours, lambda p: p["before"] < p["after"] - 1)
    pairs = blocks.select(*SOURCE, F.inline(wide))
    spans = blocks.select(*SOURCE, "block", F.array_min("o").alias("first"), F.array_max("o").alias("last"))
    group = F.shiftright("block", BLOCK_BITS)
    groups = spans.groupBy(*SOURCE, group.alias("block")).agg(F.min("first").alias("first"), F.max("last").alias("last"))
    for rows, keys in ((spans.withColumn("_group", group), [*SOURCE, "_group"]), (groups, SOURCE)):
        before = F.lag("last").over(Window.partitionBy(*keys).orderBy("block"))
        pairs = pairs.unionByName(rows.select(*SOURCE, before.alias("before"), F.col("first").alias("after")))
    gaps = pairs.where("before IS NOT NULL").where(F.col("before") + 1 < F.col("after"))
    last = F.col("after") - 1
    return gaps.select(*SOURCE, (F.col("before") + 1).alias("first_offset"), last.alias("last_offset"),
                       F.try_subtract(last, F.col("before")).alias("n_missing"))
