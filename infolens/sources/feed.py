"""Streaming sources for the recent-change feed.

Both sources yield the same columns as the stored feed table:
``partition, offset, arrived, key, value`` with ``value`` the message body
as text, so every downstream transform works on either.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from infolens import schemas


def feed_file_stream(spark: SparkSession, path: str, fmt: str = "parquet",
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Read stored feed messages as a stream.

    ``path`` is a folder of files, or a single file (its folder is watched,
    filtered to that file name).
    """
    reader = spark.readStream.schema(schemas.FEED_MESSAGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if not any(ch in path for ch in "*?[") and _is_file(spark, path):
        reader = reader.option("pathGlobFilter", os.path.basename(path))
        path = os.path.dirname(path) or "."
    return reader.format(fmt).load(path)


def _is_file(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is a single file on any file system Spark can reach."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isFile())


def topic_stream(spark: SparkSession, bootstrap_servers: str, topic: str,
                 starting_offsets: str = "latest", min_partitions: int | None = None) -> DataFrame:
    """Read the change topic from a Kafka broker as a stream.

    Needs the Kafka connector on the classpath. Keys and values are decoded
    as UTF-8; the broker timestamp becomes ``arrived``. ``min_partitions``
    splits topic partitions into more tasks without a shuffle.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets))
    if min_partitions:
        reader = reader.option("minPartitions", min_partitions)
    raw = reader.load()
    return raw.select(
        F.col("partition").cast("int").alias("partition"),
        F.col("offset").cast("bigint").alias("offset"),
        F.col("timestamp").alias("arrived"),
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
    )
