"""Windowed counts that also put out the events they drop as late.

Spark drops an event when the watermark has passed the end of its window, and tells only how many
rows that were. Here the counts and the events themselves go through one query, so both see
the same micro-batches. The largest event time up to each batch is stored beside the output; from
it follows which events of a later batch the count has dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from infolens.streaming.runner import is_complete, numbered, numbers, start_batches
from infolens.streaming.windows import window_counts

SEEN = "_seen"
COLUMNS = ("win_start long, win_end long, wiki string, cnt long, "
           "partition int, offset long, timestamp long, is_late boolean")


def counts_and_events(events: DataFrame, size: str = "3 seconds", delay: str = "1 second") -> DataFrame:
    """Closed windows as :func:`window_counts` gives them, and every event with its window.
    ``events`` has ``partition``, ``offset``, ``timestamp``, ``wiki`` and ``event_time``."""
    counts = window_counts(events, size, delay).withColumn("event_ms", F.lit(None).cast("long"))
    placed = events.where("event_time IS NOT NULL").select(
        F.window("event_time", size).alias("window"), "wiki", "partition", "offset", "timestamp",
        F.unix_millis("event_time").alias("event_ms"))
    return counts.unionByName(placed.select(
        F.unix_millis("window.start").alias("win_start"), F.unix_millis("window.end").alias("win_end"),
        "wiki", "partition", "offset", "timestamp", "event_ms"), allowMissingColumns=True)


def start_counts_with_late(events: DataFrame, path: str, checkpoint: str, size: str = "3 seconds",
                           delay: str = "1 second", available_now: bool = False, trigger_seconds: int | None = 60,
                           partitions: int | None = None) -> StreamingQuery:
    """Write closed windows and late events, each micro-batch under ``path/batch_id=<n>``.

    A repeated batch overwrites its own folder, and a restarted query goes on from the stored event
    times. :func:`closed_windows` and :func:`late_events` read the table.
    """
    spark = events.sparkSession
    delay_ms = F.expr(f"unix_millis(timestamp '1970-01-01 00:00:00Z' + interval {delay})")

    def seen_until(batch_id: int) -> int:
        """The largest event time in a batch and all before it; at first the epoch, as for Spark."""
        if batch_id < 0:
            return 0
        return spark.read.schema("seen long").parquet(numbered(path + SEEN, "batch_id", batch_id)).first()[0]

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # An event may lag one batch behind: Spark judges it by the watermark of the batch before.
        watermark = F.greatest(F.lit(seen_until(batch_id - 2)) - delay_ms, F.lit(0))
        is_late = F.col("event_ms").isNotNull()
        newest = Observation()
        rows = (batch.observe(newest, F.max("event_ms").alias("seen"))
                .where(~is_late | (F.col("win_end") <= watermark)).withColumn("is_late", is_late))
        rows.drop("event_ms").write.mode("overwrite").parquet(numbered(path, "batch_id", batch_id))
        seen = max(seen_until(batch_id - 1), newest.get["seen"] or 0)
        spark.range(1).select(F.lit(seen).cast("long").alias("seen")).write.mode("overwrite").parquet(
            numbered(path + SEEN, "batch_id", batch_id))

    return start_batches(counts_and_events(events, size, delay), write_batch, checkpoint, "append",
                         available_now, trigger_seconds, partitions)


def _read(spark: SparkSession, path: str) -> DataFrame:
    whole = [numbered(path, "batch_id", n) for n in numbers(spark, path, "batch_id")
             if is_complete(spark, numbered(path, "batch_id", n))]
    return spark.read.schema(COLUMNS).parquet(*whole) if whole else spark.createDataFrame([], COLUMNS)


def closed_windows(spark: SparkSession, path: str) -> DataFrame:
    """The closed windows: ``win_start, win_end, wiki, cnt``."""
    return _read(spark, path).where("NOT is_late").select("win_start", "win_end", "wiki", "cnt")


def late_events(spark: SparkSession, path: str) -> DataFrame:
    """The dropped events, with the window that each came too late for."""
    return _read(spark, path).where("is_late").select(
        "partition", "offset", "wiki", "timestamp", "win_start", "win_end")


def window_completeness(spark: SparkSession, path: str) -> DataFrame:
    """Per closed window and wiki: events counted, and events that came too late to be.
    A window of which every event was late has a count of 0."""
    return (_read(spark, path).groupBy("win_start", "win_end", "wiki")
            .agg(F.coalesce(F.sum("cnt"), F.lit(0)).alias("cnt"), F.count_if("is_late").alias("n_late")))
