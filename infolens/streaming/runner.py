"""Starting streaming jobs and running them over what is available.

Every sink writes through a checkpoint folder, so a stopped job resumes from
its last committed micro-batch: file sinks commit each batch once in their
metadata log, and batch-keyed table writes overwrite the batch's own folder
on a replay.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from infolens.sources.tables import CSV_WRITE

# Snapshots of an update table lie in a folder of its name with this ending.
SNAPSHOTS = "_snapshots"
COMPACT_EVERY = 20


@contextmanager
def _shuffle_partitions(spark: SparkSession, partitions: int | None):
    """Start a query with ``partitions`` shuffle (and state) partitions. A new
    query copies the session's settings when it starts, and a restarted one
    keeps the count recorded in its checkpoint, so the setting is restored."""
    if not partitions:
        yield
        return
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(partitions))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def start_file_sink(stream: DataFrame, path: str, checkpoint: str, fmt: str = "csv",
                    trigger_seconds: int | None = 60, available_now: bool = False,
                    query_name: str | None = None, partitions: int | None = None) -> StreamingQuery:
    """Append ``stream`` to a folder of files (CSV with header, or Parquet).

    With a processing-time trigger a new set of files is started about every
    ``trigger_seconds``; ``available_now`` processes what is there and stops.
    ``partitions`` sets the shuffle and state partitions of a new query.
    """
    writer = (stream.writeStream.format(fmt).outputMode("append")
              .option("checkpointLocation", checkpoint))
    if fmt == "csv":
        writer = writer.options(**CSV_WRITE)
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif trigger_seconds:
        writer = writer.trigger(processingTime=f"{trigger_seconds} seconds")
    with _shuffle_partitions(stream.sparkSession, partitions):
        return writer.start(path)


def start_console(stream: DataFrame, checkpoint: str, mode: str = "append",
                  truncate: bool = False, available_now: bool = False) -> StreamingQuery:
    """Print rows to the console as they arrive."""
    writer = (stream.writeStream.format("console").outputMode(mode)
              .option("truncate", truncate).option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def start_topic_sink(records: DataFrame, bootstrap_servers: str, topic: str,
                     checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Write ``key, value, headers`` records to a Kafka topic (needs the connector)."""
    writer = (records.writeStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("topic", topic).option("includeHeaders", "true")
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def start_update_table(stream: DataFrame, path: str, checkpoint: str,
                       available_now: bool = False, partitions: int | None = None,
                       keys: list[str] | None = None, compact_every: int = COMPACT_EVERY) -> StreamingQuery:
    """Write each micro-batch of an ``update``-mode aggregate under
    ``path/batch_id=<n>``; replays overwrite their own batch folder.

    With ``keys``, every ``compact_every`` batches the current row of each key is also written to
    a snapshot beside the table. :func:`latest_updates` then reads the newest snapshot and the few
    batches after it, so its cost follows the number of keys, not that of batches. A batch
    that is replayed finds its snapshot complete, or writes it again.
    """
    spark = stream.sparkSession

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(numbered(path, "batch_id", batch_id))
        if keys and (batch_id + 1) % compact_every == 0 and batch_id not in _snapshots(spark, path):
            rows = latest_updates(spark, path, keys, stream.schema)
            rows.write.mode("overwrite").parquet(numbered(path + SNAPSHOTS, "upto", batch_id))

    return start_batches(stream, write_batch, checkpoint, "update", available_now, partitions=partitions)


def start_batches(stream: DataFrame, write_batch: Callable[[DataFrame, int], None], checkpoint: str,
                  mode: str, available_now: bool = False, trigger_seconds: int | None = None,
                  partitions: int | None = None) -> StreamingQuery:
    """Hand each micro-batch and its number to ``write_batch``, which must bear repetition."""
    writer = (stream.writeStream.outputMode(mode).foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif trigger_seconds:
        writer = writer.trigger(processingTime=f"{trigger_seconds} seconds")
    with _shuffle_partitions(stream.sparkSession, partitions):
        return writer.start()


def numbered(path: str, name: str, n: int) -> str:
    """The folder ``<name>=<n>`` within a folder."""
    return os.path.join(path, f"{name}={n}")


def numbers(spark: SparkSession, path: str, name: str) -> list[int]:
    """The numbers of the folders ``<name>=<n>`` in a folder, on any file system Spark can reach."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [f.getPath().getName() for f in fs.listStatus(folder)] if fs.exists(folder) else []
    return sorted(int(n.removeprefix(f"{name}=")) for n in names if n.startswith(f"{name}="))


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Whether the job that wrote a folder has finished."""
    mark = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(os.path.join(folder, "_SUCCESS"))
    return bool(mark.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(mark))


def _snapshots(spark: SparkSession, path: str) -> list[int]:
    """Batches after which a complete snapshot of an update table was taken."""
    return [n for n in numbers(spark, path + SNAPSHOTS, "upto")
            if is_complete(spark, numbered(path + SNAPSHOTS, "upto", n))]


def start_whole_table(stream: DataFrame, path: str, checkpoint: str, available_now: bool = False,
                      partitions: int | None = None) -> StreamingQuery:
    """Write all rows of a running aggregate after each micro-batch, by turns into two copies.

    The stored table is thus never larger than two copies of the result, however many batches
    there were, and one copy stays whole while the other is written. A repeated batch
    overwrites its own copy. :func:`read_whole_table` reads the newer one.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
        rows.write.mode("overwrite").parquet(numbered(path, "copy", batch_id % 2))

    return start_batches(stream, write_batch, checkpoint, "complete", available_now, partitions=partitions)


def read_whole_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The newer complete copy of a table of :func:`start_whole_table`; empty before the first batch."""
    with_batch = T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())])
    newest, table = -1, spark.createDataFrame([], schema)
    for n in numbers(spark, path, "copy"):
        if is_complete(spark, numbered(path, "copy", n)):
            rows = spark.read.schema(with_batch).parquet(numbered(path, "copy", n))
            one = rows.select("batch_id").first()
            if one and one[0] > newest:
                newest, table = one[0], rows.drop("batch_id")
    return table


def latest_updates(spark: SparkSession, path: str, keys: list[str],
                   schema: T.StructType | None = None) -> DataFrame:
    """Current row per key of an update table: that of the latest batch holding the key.
    A table without any batch yet needs a ``schema``."""
    upto = max(_snapshots(spark, path), default=-1)
    batches = numbers(spark, path, "batch_id")
    newer = [n for n in batches if n > upto]
    schema = schema or spark.read.parquet(numbered(path, "batch_id", batches[-1])).schema
    parts = [spark.read.schema(schema).parquet(numbered(path + SNAPSHOTS, "upto", upto))
             .withColumn("batch_id", F.lit(upto).cast("long"))] if upto >= 0 else []
    if newer:
        with_batch = T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())])
        parts.append(spark.read.schema(with_batch).option("basePath", path)
                     .parquet(*[numbered(path, "batch_id", n) for n in newer]))
    if not parts:
        return spark.createDataFrame([], schema)
    rows = reduce(DataFrame.unionByName, parts)
    values = [c for c in schema.fieldNames() if c not in keys]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("_latest"))
    return latest.select(*[F.col(c) if c in keys else F.col(f"_latest.{c}").alias(c)
                           for c in schema.fieldNames()])


def run_to_end(query: StreamingQuery) -> StreamingQuery:
    """Wait for an ``availableNow`` query and re-raise its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    return query


def rows_dropped_late(query: StreamingQuery) -> int:
    """Rows the stateful operators dropped as too late, over the recent progress. Spark counts
    them after partial aggregation; :func:`late_event_count` gives the number of events."""
    total = 0
    for progress in query.recentProgress:
        for op in progress.get("stateOperators", []) or []:
            total += int(op.get("numRowsDroppedByWatermark", 0) or 0)
    return total


def late_event_count(events: DataFrame, counts: DataFrame, checkpoint: str,
                     wikis: list[str] | None = None) -> int:
    """Events that a stopped windowed count dropped as late, since its checkpoint began.

    Every event that is neither in a written window (``counts``) nor in one still open in the
    checkpoint's state was dropped. ``events`` are all events with an event time that the
    count has read. With ``wikis``, only theirs are looked at.
    """
    if events.isEmpty():  # then there may be no state yet
        return 0
    state = events.sparkSession.read.format("statestore").load(checkpoint)
    wiki = state.schema["key"].dataType.fieldNames()[1]  # the key is (window, wiki)
    still_open = state.select(F.col("key")[wiki].alias("wiki"), F.col("value.count").alias("cnt"))
    if wikis:
        events, counts, still_open = (df.where(F.col("wiki").isin(wikis))
                                      for df in (events, counts, still_open))
    counted = counts.select("cnt").unionByName(still_open.select("cnt"))
    return events.count() - (counted.agg(F.sum("cnt")).first()[0] or 0)
