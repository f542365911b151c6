"""The operators applied to a folder of tables: one function ``(spark, data_dir)`` each."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from infolens.llm.line_dedup import dropped_lines, kept_text
from infolens.llm.columns import lines
from infolens.llm.filter_audit import filter_interactions
from infolens.llm.near_duplicates import group_near_duplicates
from infolens.llm.language_id import identify_language, learn_profiles
from infolens.llm.piece_codec import Pieces, encode_documents, load_pieces
from infolens.llm.quality_model import (
    QualityModel, draw_labelled, score_quality, train_quality_model)
from infolens.llm.quality_rules import apply_rules
from infolens.llm.secret_scan import scan_secrets, span_list
from infolens.llm.source_mixing import mix_sources
from infolens.llm.substring_dedup import remove_passages, repeated_passages
from infolens.llm.token_counts import token_counter


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def _sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts per pattern and all spans, for redaction."""
    found = scan_secrets(table(spark, data_dir, "documents").select("doc_id", "text"))
    base, extra = F.col("pattern_spans"), F.col("entropy_spans")

    def count(kind: str) -> Column:
        return F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    every = F.array_sort(F.concat(base, extra), lambda a, b: a["start"] - b["start"])
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        _sha256(span_list(base)).alias("base_sha256"),
                        span_list(every).alias("spans"), F.size(extra).alias("n_entropy"))


def repeated_lines_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that a later document also holds, as counts and a digest."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    marked = docs.join(dropped_lines(docs), "doc_id", "left")
    return marked.select(
        "doc_id", F.size(lines(F.col("text"))).cast("long").alias("n_lines"),
        F.coalesce("n_dropped", F.lit(0)).cast("long").alias("n_dropped"),
        _sha256(kept_text(F.col("text"), F.col("kept_lines"))).alias("kept_sha256"))


# Shares of the training mix by kind of source, then by language.
MIX_WEIGHTS = {"web": 3.0, "news": 2.0, "reference": 1.0}
LANGUAGE_WEIGHTS = {"en": 4.0, "de": 2.0, "fr": 2.0, "es": 2.0}


def source_kind(source: Column) -> Column:
    """The kind of a source, by its number: the tables name sources without saying what they are."""
    number = F.regexp_extract(source, "([0-9]+)$", 1).try_cast("int")
    return F.when(number % 3 == 0, "web").when(number % 3 == 1, "news").otherwise("reference")


def mix_weights(spark: SparkSession) -> DataFrame:
    rows = [(kind, w) for kind, w in MIX_WEIGHTS.items()]
    rows += [(f"{kind}/{lang}", w) for kind in MIX_WEIGHTS for lang, w in LANGUAGE_WEIGHTS.items()]
    return spark.createDataFrame(rows, "path string, weight double")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each document enters a training mix of half the corpus's tokens."""
    docs = table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", "source", source_kind(F.col("source")).alias("kind"))
    mixed = mix_sources(docs, ["kind", "lang", "source"], weights=mix_weights(spark))
    return mixed.select("doc_id", "kind", "lang", "source", "n_tokens", "copies")


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of every document and whether the quality rules keep it."""
    return apply_rules(table(spark, data_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document; each group keeps its smallest id."""
    return group_near_duplicates(table(spark, data_dir, "documents"), shingle_words=4)


def _remainder(by: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % by


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of them are kept out of learning."""
    docs = table(spark, data_dir, "documents")
    profiles = learn_profiles(docs.where(_remainder(4) != 2))
    return identify_language(docs, profiles).select(
        "doc_id", (_remainder(4) == 2).alias("held_out"), "lang_pred", "score")


# Documents that score lower are of too little use for training.
QUALITY_THRESHOLD = 0.3


def quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """The classifier learned from four fifths of the labels, with word vectors from all documents."""
    labels = table(spark, data_dir, "labels").select("doc_id", "quality")
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    drawn = draw_labelled(docs, labels.where(_remainder(5) != 0))
    return train_quality_model(drawn, corpus=docs, drawn=True)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; the labels of a fifth of them are kept out of learning."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    scored = score_quality(docs, quality_model(spark, data_dir))
    return scored.select("doc_id", (_remainder(5) == 0).alias("held_out"),
                         F.col("quality_score").alias("score"),
                         (F.col("quality_score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"))


def repeated_passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages of 20 words that occur earlier in the corpus."""
    docs = table(spark, data_dir, "documents")
    cut = remove_passages(docs, repeated_passages(docs))
    return cut.select("doc_id", "n_words", "n_removed", _sha256(F.col("kept")).alias("kept_sha256"))


def piece_model(folder: str | None = None) -> Pieces:
    """The vocabulary of pieces in ``folder``, by default the one that TOKENIZER_DIR names."""
    return load_pieces(os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as piece ids, with a check that they decode to the same text."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return encode_documents(docs, piece_model()).select(
        "doc_id", F.size("piece_ids").cast("long").alias("n_pieces"), "piece_ids", "round_trip")


# Documents with more tokens do not fit a training sequence.
SEQUENCE_TOKENS = 512


def byte_tokenizer(folder: str | None = None) -> str:
    """The byte-level vocabulary in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than a training sequence."""
    docs = table(spark, data_dir, "documents")
    counted = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                          token_counter(byte_tokenizer())(F.col("text")).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > SEQUENCE_TOKENS)


def filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five document filters remove per source, in every order, and what each removes alone."""
    return filter_interactions(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))
