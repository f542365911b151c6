"""Corpus-wide jobs: staging, infobox counts, size statistics, creation timeline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from infolens import schemas
from infolens.operators.broadcast import checked_broadcast
from infolens.operators.buckets import bucket_index
from infolens.functions.dates import quarter_label
from infolens.functions.infobox import entity_type, first_section_fields, with_typed_parts

COMMUNE = "Infobox Commune de France"


def with_entity_type(articles: DataFrame) -> DataFrame:
    """Add ``infobox1_name`` unless the (staged) table already carries it."""
    if "infobox1_name" in articles.columns:
        return articles
    return articles.withColumn("infobox1_name", entity_type("infoboxes"))


def of_type(articles: DataFrame, type_name: str) -> DataFrame:
    """Articles whose first infobox is named exactly ``type_name``.

    On a staged table the test is on the top-level ``infobox1_name`` column,
    which Parquet row-group statistics can use to skip data.
    """
    if "family" in articles.columns:
        # A listed type sits in its own folder; any other type in "other".
        kept = articles.where((F.col("family") == type_name)
                              | ((F.col("family") == "other") & (F.col("infobox1_name") == type_name)))
    elif "infobox1_name" in articles.columns:
        kept = articles.where(F.col("infobox1_name") == type_name)
    else:
        kept = articles.where(entity_type("infoboxes") == type_name)
    # Sections kept as JSON text are parsed only for the articles of this type.
    return with_typed_parts(kept)


def stage_articles(articles: DataFrame) -> DataFrame:
    """Columnar form of the dump: the type lifted to a column, characters flattened."""
    articles = with_typed_parts(articles)
    n_chars = (F.col("n_chars") if "n_chars" in articles.columns
               else F.col("version.number_of_characters"))
    return with_entity_type(articles).select(
        "identifier", "name", "infobox1_name", "date_created", "date_modified",
        n_chars.cast("int").alias("n_chars"), "infoboxes")


def report_articles(articles: DataFrame, types: list[str]) -> DataFrame:
    """The staged table without what the report does not read: infoboxes of other types."""
    wanted = F.when(F.col("infobox1_name").isin(types), F.slice("infoboxes", 1, 1))
    return stage_articles(articles).withColumn("infoboxes", wanted)


def write_staged(articles: DataFrame, path: str, families: list[str] | None = None) -> None:
    """Write the staged table, overwriting, with rows of one type kept together.

    Sorting within each task (no shuffle) by type clusters each type into few
    row groups, so a later filter on ``infobox1_name`` skips the rest. With
    ``families``, the table is also partitioned into one folder per listed type
    plus ``other``, so jobs on those types read only their folder; a few
    families, not one folder per type, keeps the file count bounded.
    """
    staged = stage_articles(articles)
    writer_df = staged.sortWithinPartitions("infobox1_name", "identifier")
    if families:
        family = F.when(F.col("infobox1_name").isin(families), F.col("infobox1_name")).otherwise("other")
        (writer_df.withColumn("family", family)
         .write.mode("overwrite").option("compression", "zstd").partitionBy("family").parquet(path))
    else:
        writer_df.write.mode("overwrite").option("compression", "zstd").parquet(path)


def read_staged(spark: SparkSession, path: str, families: bool = False) -> DataFrame:
    """Read a staged table; with ``families`` the ``family`` folder column is kept."""
    if families:
        schema = T.StructType(schemas.STAGED_ARTICLE.fields + [T.StructField("family", T.StringType())])
        return spark.read.schema(schema).parquet(path)
    return spark.read.schema(schemas.STAGED_ARTICLE).parquet(path)


def infobox_counts(articles: DataFrame) -> DataFrame:
    """Articles per first-infobox name, largest first; no infobox is the NULL group.

    The hot groups (no infobox, communes) are pre-aggregated map-side, so the
    shuffle carries one partial count per group and task.
    """
    return (with_entity_type(articles)
            .groupBy("infobox1_name").agg(F.count(F.lit(1)).alias("n_articles"))
            .orderBy(F.desc("n_articles"), F.asc_nulls_first("infobox1_name")))


def infoboxes_per_article(articles: DataFrame) -> DataFrame:
    """Article rows by number of infoboxes, NULL first: articles without a list."""
    length = F.when(F.col("infoboxes").isNotNull(), F.size("infoboxes"))
    return (articles.groupBy(length.alias("infobox_len"))
            .agg(F.count(F.lit(1)).alias("n_articles")).orderBy(F.asc_nulls_first("infobox_len")))


def corpus_stats(articles: DataFrame) -> DataFrame:
    """Total and mean characters, and the number of article rows."""
    n_chars = (F.col("n_chars") if "n_chars" in articles.columns
               else F.col("version.number_of_characters"))
    return articles.agg(
        F.sum(n_chars.cast("bigint")).alias("total_char"),
        F.avg(n_chars).alias("avg_char_per_article"),
        F.count(F.lit(1)).alias("n_articles"),
    )


def creation_timeline(articles: DataFrame, fallback_to_modified: bool = False) -> DataFrame:
    """Articles per creation quarter (``2024-Q3``); undated ones in the ``""`` bucket.

    With ``fallback_to_modified`` the modification date stands in for a
    missing creation date.
    """
    instant = F.col("date_created")
    if fallback_to_modified:
        instant = F.coalesce(instant, F.col("date_modified"))
    return (articles.groupBy(quarter_label(instant).alias("q_created"))
            .agg(F.count(F.lit(1)).alias("n_articles"))
            .orderBy("q_created"))


def entity_index(articles: DataFrame, type_name: str = COMMUNE, sort: bool = True) -> DataFrame:
    """``id, name`` of the articles of one type, by name then id when sorted."""
    out = of_type(articles, type_name).select(F.col("identifier").alias("id"), "name")
    return out.orderBy("name", "id") if sort else out


def label_coverage(articles: DataFrame) -> DataFrame:
    """Per (type, label): articles whose first section carries the label, and
    how many of those have a value in the label's first field.

    Each article's distinct labels are computed inside the row (array
    functions, no shuffle); only the (type, label) counts are aggregated.
    """
    typed = with_typed_parts(with_entity_type(articles).where(F.col("infobox1_name").isNotNull()))
    fields = first_section_fields("infoboxes")
    labels = F.array_distinct(F.filter(fields.getField("name"), lambda x: x.isNotNull()))
    per_label = F.transform(labels, lambda label: F.struct(
        label.alias("label"),
        F.get(fields.getField("value"),
              F.array_position(fields.getField("name"), label) - 1).isNotNull().alias("has_value"),
    ))
    exploded = typed.select("infobox1_name", F.explode(per_label).alias("l"))
    return (exploded.groupBy("infobox1_name", F.col("l.label").alias("label"))
            .agg(F.count(F.lit(1)).alias("n_articles"),
                 F.count(F.when(F.col("l.has_value"), 1)).alias("n_with_value"))
            .orderBy("infobox1_name", F.desc("n_articles"), "label"))


def latest_revisions(articles: DataFrame) -> DataFrame:
    """One row per identifier: its latest revision (greatest ``date_modified``,
    then character count and name), with ``n_rows`` the rows it had.

    Few identifiers repeat. They are found from the identifiers alone, and only their articles
    are shuffled; all others go straight from the scan to the result. Among repeated ones the
    choice is a keyed maximum, not a window: each task keeps one candidate per
    identifier before the shuffle, so a heavily repeated identifier never gathers
    all its rows in one task. Articles without an identifier count as copies of one.
    """
    n_chars = (F.col("n_chars") if "n_chars" in articles.columns
               else F.col("version.number_of_characters"))
    others = [c for c in articles.columns if c != "identifier"]
    repeated = checked_broadcast(articles.groupBy(F.col("identifier").alias("_repeated"))
                                 .agg(F.count(F.lit(1)).alias("n_rows")).where("n_rows > 1").drop("n_rows"))
    is_repeated = F.col("identifier").eqNullSafe(F.col("_repeated"))
    single = articles.join(repeated, is_repeated, "left_anti").withColumn("n_rows", F.lit(1).cast("long"))
    ranked = articles.join(repeated, is_repeated, "left_semi").select(
        "identifier",
        F.struct(F.col("date_modified").alias("_m"), n_chars.alias("_c"), F.col("name").alias("_n"),
                 F.struct(*others).alias("_row")).alias("_key"))
    best = ranked.groupBy("identifier").agg(F.max("_key").alias("_best"),
                                            F.count(F.lit(1)).alias("n_rows"))
    latest = best.select("identifier", *[F.col(f"_best._row.{c}").alias(c) for c in others], "n_rows")
    return single.select(latest.columns).union(latest)


def repeated_articles(articles: DataFrame) -> DataFrame:
    """Identifiers present more than once: rows, distinct revisions (by
    modification date and character count) and the latest modification date."""
    n_chars = (F.col("n_chars") if "n_chars" in articles.columns
               else F.col("version.number_of_characters"))
    per_revision = (articles.groupBy("identifier", "date_modified", n_chars.alias("n_chars"))
                    .agg(F.count(F.lit(1)).alias("n")))
    return (per_revision.groupBy("identifier")
            .agg(F.sum("n").alias("n_rows"), F.count(F.lit(1)).alias("n_revisions"),
                 F.max("date_modified").alias("latest_modified"))
            .where(F.col("n_rows") > 1)
            .orderBy(F.desc("n_rows"), "identifier"))


def size_distribution(articles: DataFrame, max_power: int = 31) -> DataFrame:
    """Articles per power-of-two range of character count: ``size_from`` ≤ n <
    ``size_to`` (the first range starts at 0), with counts and percent share;
    articles without a count form the NULL range. Exact integer comparisons,
    and one partial aggregation."""
    n_chars = (F.col("n_chars") if "n_chars" in articles.columns
               else F.col("version.number_of_characters"))
    cuts = [2 ** k for k in range(1, max_power + 1)]
    bucket = F.when(n_chars.isNotNull(), bucket_index(n_chars, cuts))
    counts = articles.groupBy(bucket.alias("_b")).agg(F.count(F.lit(1)).alias("n_articles"))
    total = F.sum("n_articles").over(Window.partitionBy())
    return (counts.select(
        F.when(F.col("_b") > 0, F.pow(F.lit(2), F.col("_b"))).when(F.col("_b") == 0, F.lit(0))
        .cast("bigint").alias("size_from"),
        F.pow(F.lit(2), F.col("_b") + 1).cast("bigint").alias("size_to"),
        "n_articles",
        F.round(100.0 * F.col("n_articles") / total, 3).alias("pct"))
        .orderBy(F.asc_nulls_first("size_from")))
