"""Sessions of work: a contributor's changes without a long pause between them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Seconds of one contributor's history that one window group covers.
BLOCK_SECONDS = 86_400


def _numbered(rows: DataFrame, keys: list[str], pause: int) -> DataFrame:
    """Number the stretches ``started..ended`` of each group: those at most ``pause`` apart share a number."""
    order = Window.partitionBy(*keys).orderBy("started")
    apart = F.try_subtract(F.col("started"), F.lag("ended").over(order)) > pause
    # Without a predecessor there is no gap; a gap too large for a long is one.
    opens = F.when(F.lag("ended").over(order).isNull(), 0).otherwise(F.coalesce(apart, F.lit(True)).cast("int"))
    return rows.withColumn("_opens", opens).withColumn("_n", F.sum("_opens").over(order)).drop("_opens")


def edit_sessions(changes: DataFrame, pause: int = 3600) -> DataFrame:
    """One row per session: ``user, started, ended, n_changes, n_pages``.

    ``changes`` has ``user, timestamp`` (epoch seconds), ``wiki, title``; it is read twice.     A user's change belongs to the session of the one before it if they are at most ``pause``
    seconds apart. Sessions are found in two steps, so that no task holds all changes of a busy
    user: first on the distinct seconds of each user and day, then on the few stretches that
    remain of each day. Pages are counted after every second knows its session.
    """
    hits = changes.groupBy("user", "timestamp", "wiki", "title").agg(F.count(F.lit(1)).alias("n"))
    seconds = hits.select("user", F.col("timestamp").alias("started"), F.col("timestamp").alias("ended"),
                          F.expr(f"timestamp div {BLOCK_SECONDS}").alias("_block")).distinct()
    in_block = _numbered(seconds, ["user", "_block"], pause)
    stretches = in_block.groupBy("user", "_block", "_n").agg(F.min("started").alias("started"),
                                                             F.max("ended").alias("ended"))
    joined = _numbered(stretches.withColumnRenamed("_n", "_stretch"), ["user"], pause)
    whole = Window.partitionBy("user", "_n")
    sessions = joined.select("user", "_block", F.col("_stretch").alias("_n"),
                             F.min("started").over(whole).alias("first"), F.max("ended").over(whole).alias("last"))
    member = in_block.join(sessions, ["user", "_block", "_n"]).select(
        "user", F.col("started").alias("timestamp"), "first", "last")
    pages = hits.join(member, ["user", "timestamp"]).groupBy("user", "first", "last", "wiki", "title").agg(
        F.sum("n").alias("n"))
    is_page = F.col("wiki").isNotNull() & F.col("title").isNotNull()
    return (pages.groupBy("user", F.col("first").alias("started"), F.col("last").alias("ended"))
            .agg(F.sum("n").alias("n_changes"), F.count_if(is_page).alias("n_pages")))
