"""A training corpus from raw documents: five stages, each working on what the last one kept.

``run(spark, data_dir)`` reads ``documents`` and ``labels`` from a folder of tables and returns the
encoded corpus. Each stage's result is written under ``spark.checkpoint.dir`` and read again, so
a lost executor costs no more than the current stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from infolens.llm import queries
from infolens.llm.columns import with_computed
from infolens.llm.line_dedup import dropped_lines, kept_text
from infolens.llm.near_duplicates import group_near_duplicates
from infolens.llm.piece_codec import encode_documents
from infolens.llm.quality_model import score_quality
from infolens.llm.source_mixing import mix_sources
from infolens.session import work_folder

# How often the mix may take a document. Later epochs teach a model next to nothing.
MAX_EPOCHS = 16


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects. The documents' own columns stay as they are."""
    plain = docs.toDF(*[f"_{c}" for c in docs.columns])
    scored = score_quality(plain, queries.quality_model(spark, data_dir), text="_text")
    kept = scored.where(F.col("quality_score") >= queries.QUALITY_THRESHOLD)
    return kept.select(*[F.col(f"_{c}").alias(c) for c in docs.columns])


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take lines that three or more documents hold out of all but the last; no document goes.

    A document that would lose over half of its text this way is a copy rather than one with
    repeated lines. It stays whole, so that the next stage can tell what it is a copy of.
    """
    marks = dropped_lines(docs).select(F.col("doc_id").alias("_id"), F.col("kept_lines").alias("_kept_lines"))
    left = kept_text(F.col("text"), F.col("_kept_lines"))
    cut = with_computed(docs.join(marks, F.col("doc_id") == F.col("_id"), "left"), _left=left)
    text = F.when(2 * F.length("_left") >= F.length("text"), F.col("_left")).otherwise(F.col("text"))
    return cut.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long")).select(
        *docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document of smallest id in each group of near duplicates.

    Rows that repeat a kept id and its text become one; different texts of one id stay. Rows
    without an id belong to no group and all stay.
    """
    kept = group_near_duplicates(docs).where("kept").select("doc_id").distinct()
    named = docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return named.select(*docs.columns).union(docs.where(F.col("doc_id").isNull()))


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add ``copies``, how often the corpus takes each document to meet the target weights; an
    input's own column of this name is replaced.

    Kinds of source, and languages within them, have weights. The one with most text for its
    weight is taken once, the others more often, so no document with words is lost.
    Sources of one kind and language keep their shares. Weights that would need more than
    ``MAX_EPOCHS`` epochs are met as far as these go.
    """
    docs = docs.drop("copies")
    kinds = docs.withColumn("_kind", queries.source_kind(F.col("source")))
    mixed = mix_sources(kinds, ["_kind", "lang"], total_share=None, max_epochs=MAX_EPOCHS,
                        weights=queries.mix_weights(spark))
    return mixed.where("copies > 0").select(*docs.columns, "copies")


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Turn each text into piece ids, check that they decode to it, and write it ``copies`` times."""
    encoded = encode_documents(docs.select("doc_id", "text", "copies"), queries.piece_model())
    return encoded.select("doc_id", "piece_ids", "round_trip",
                          F.explode(F.sequence(F.lit(1), "copies")).alias("copy")).drop("copy")


STAGES = [
    ("quality classifier", keep_good_quality),
    ("line deduplication", drop_repeated_lines),
    ("near-duplicate removal", keep_one_of_near_duplicates),
    ("source mixing", mix_to_weights),
    ("piece encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    folder = work_folder(spark, "corpus-pipeline")
    docs = queries.table(spark, data_dir, "documents")
    for k, (_, stage) in enumerate(STAGES):
        path = os.path.join(folder, str(k))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
