"""Batch sources and sinks.

Inputs are read with declared schemas, never inferred: a dump with millions
of files must not be sampled twice, and undeclared keys are ignored. A table
is found either as ``<folder>/<name>.parquet`` (a file or a folder of parts),
or under an explicit path.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from infolens import schemas


# Extensions tried, in order, when a table is looked up by name in a folder.
TABLE_FORMATS = [("parquet", "parquet"), ("jsonl", "json"), ("json", "json"), ("csv", "csv")]


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` in a folder of Parquet tables."""
    return os.path.join(data_dir, f"{name}.parquet")


def exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def find_table(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str]:
    """``(path, format)`` of table ``name`` in ``data_dir``: ``name.parquet``,
    ``name.jsonl``, ``name.json`` or ``name.csv`` (a file or a folder of parts),
    on any file system Spark can reach."""
    for ext, fmt in TABLE_FORMATS:
        path = os.path.join(data_dir, f"{name}.{ext}")
        if exists(spark, path):
            return path, fmt
    raise FileNotFoundError(f"no table {name!r} in {data_dir}")


# Headered CSV that keeps text as it is: outer spaces, quotes, back slashes and line breaks. An
# empty text is written in quotes and NULL as nothing.
CSV_WRITE = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False,
             "ignoreTrailingWhiteSpace": False}
# Reading tells the two apart by giving NULL a name that no text is expected to have.
CSV_READ = {**CSV_WRITE, "multiLine": True, "nullValue": "\u0000", "emptyValue": ""}


def read_table(spark: SparkSession, path: str, schema: T.StructType,
               fmt: str = "parquet", mode: str = "PERMISSIVE") -> DataFrame:
    """Read a table with a declared schema.

    ``fmt`` is ``parquet``, ``json`` (one JSON document per line) or ``csv``
    (headered). Columns of the file that the schema does not declare are not
    read; declared columns missing from a JSON record are null. For JSON,
    ``mode`` decides what a malformed line becomes: a row of NULLs
    (``PERMISSIVE``, Spark's default) or nothing (``DROPMALFORMED``).
    """
    reader = spark.read.schema(schema)
    if fmt == "parquet":
        return reader.parquet(path)
    if fmt == "json":
        return reader.option("mode", mode).json(path)
    if fmt == "csv":
        return reader.options(**CSV_READ).csv(path)
    raise ValueError(f"unknown format {fmt!r}")


def read_articles(spark: SparkSession, path: str, fmt: str = "parquet",
                  schema: T.StructType = schemas.ARTICLE, mode: str = "PERMISSIVE") -> DataFrame:
    """The article dump, as nested records with the declared partial schema."""
    return read_table(spark, path, schema, fmt, mode)


def read_countries(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Country reference: code, english, french."""
    return read_table(spark, path, schemas.COUNTRY, fmt)


def read_requested_cities(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Kept list of commune ids to report on: id, name."""
    return read_table(spark, path, schemas.REQUESTED_CITY, fmt)


def read_feed_messages(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Recent-change messages as stored off the topic (batch read)."""
    return read_table(spark, path, schemas.FEED_MESSAGE, fmt)


def write_table(df: DataFrame, path: str, fmt: str = "csv") -> None:
    """Overwrite a folder of headered CSV (or Parquet) parts with ``df``."""
    writer = df.write.mode("overwrite")
    if fmt == "csv":
        writer.options(**CSV_WRITE).csv(path)
    elif fmt == "parquet":
        writer.parquet(path)
    else:
        raise ValueError(f"unknown format {fmt!r}")


def write_single_csv(df: DataFrame, path: str) -> None:
    """Write a small, already bounded result as exactly one headered CSV file.

    Only for results whose size is fixed by the query (a top-n extract or a
    summary); the single partition is the final, ordered stage.
    """
    df.coalesce(1).write.mode("overwrite").options(**CSV_WRITE).csv(path)


def register_tables(spark: SparkSession, tables: dict[str, DataFrame]) -> None:
    """Expose DataFrames as temporary views so SQL can build on earlier results."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
