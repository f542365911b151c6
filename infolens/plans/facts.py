"""All infobox fields of the dump as one plain table, stored by infobox type."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

FACT = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("name", T.StringType()),
    T.StructField("infobox_no", T.IntegerType()), T.StructField("infobox", T.StringType()),
    T.StructField("section_no", T.IntegerType()), T.StructField("section", T.StringType()),
    T.StructField("field_no", T.IntegerType()), T.StructField("label", T.StringType()),
    T.StructField("value", T.StringType()),
])
STORED_FACT = T.StructType([*FACT.fields, T.StructField("infobox_key", T.StringType())])


def _key(infobox: Column) -> Column:
    """A folder name for an infobox type, whose own name may be missing, very long or hold any character."""
    return F.concat(F.lit("t"), F.hex(F.xxhash64(infobox)))


def infobox_facts(articles: DataFrame) -> DataFrame:
    """One row per field of every section of every infobox, with their places from 1, and ``infobox_key``.

    Missing list elements give no row but count in the numbering. Rows of one infobox type are
    brought together while they are still whole infoboxes; Spark splits
    the types that are too large for one task and joins the small ones.
    """
    infoboxes = articles.select("identifier", "name", F.posexplode("infoboxes").alias("i", "box")).select(
        "identifier", "name", "i", "box", _key(F.col("box.name")).alias("infobox_key"))
    sections = infoboxes.hint("rebalance", "infobox_key").select(
        "identifier", "name", "i", F.col("box.name").alias("infobox"), "infobox_key",
        F.posexplode("box.has_parts").alias("s", "part"))
    fields = sections.select("*", F.posexplode("part.has_parts").alias("f", "field")).where("field IS NOT NULL")
    return fields.select(
        F.col("identifier").alias("id"), "name", (F.col("i") + 1).alias("infobox_no"), "infobox",
        (F.col("s") + 1).alias("section_no"), F.col("part.name").alias("section"),
        (F.col("f") + 1).alias("field_no"), F.col("field.name").alias("label"), F.col("field.value").alias("value"),
        "infobox_key")


def write_facts(articles: DataFrame, path: str) -> None:
    """Write :func:`infobox_facts` with one folder per infobox type, overwriting."""
    infobox_facts(articles).write.mode("overwrite").partitionBy("infobox_key").parquet(path)


def read_facts(spark: SparkSession, path: str, infobox: str | None = None) -> DataFrame:
    """The stored facts; with ``infobox`` those of one type, read from its folder alone."""
    facts = spark.read.schema(STORED_FACT).parquet(path)
    if infobox is not None:
        key = spark.range(1).select(_key(F.lit(infobox))).first()[0]
        facts = facts.where((F.col("infobox_key") == key) & (F.col("infobox") == infobox))
    return facts.select(*FACT.fieldNames())
