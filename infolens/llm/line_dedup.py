"""Line deduplication: which lines of which documents to keep, as bitmaps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from infolens.llm.columns import key128, let, line_keys, lines
from infolens.session import checkpoint_root

# A line's occurrences are first dealt over this many sub-groups, so that a line
# found in a large part of all documents is spread over as many tasks.
SALTS = 64


def dropped_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                  min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """Per document that loses lines: ``doc_id``, ``kept_lines`` (bitmap), ``n_dropped``.

    Lines are compared without outer white space and case of A-Z. A line of at
    least ``min_chars`` characters that at least ``min_docs`` documents hold is
    kept only in the largest ``doc_id`` holding it, there at each place. The
    bitmap has a bit for each line, set if the line is kept, in words of 64 lines. Words
    that keep every line are left out: each element has the number of such words
    ``skip``-ped before it and its own ``bits``. Rows that share an id count as one
    document; rows without an id neither count nor lose lines.

    Only hashes travel. They are range-partitioned by hash and sub-group, and sorted
    by document and position, so one pass meets each sub-group's first occurrence.
    """
    keyed = F.filter(F.transform(line_keys(F.col(text)), lambda s, i: F.struct(
        s.alias("key"), i.alias("at"))), lambda s: F.length(s["key"]) >= min_chars)
    checkpoint_root(docs.sparkSession)
    places = docs.where(F.col(doc_id).isNotNull()).select(
        F.col(doc_id).alias("doc"), F.explode_outer(keyed).alias("line")).where(
        "line is not null").select(
        "doc", key128(F.col("line.key")).alias("line"), F.col("line.at").alias("at"),
        F.pmod(F.xxhash64("doc"), F.lit(SALTS)).cast("int").alias("salt")).checkpoint()
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = places.repartitionByRange(parts, "line", "salt")

    group = Window.partitionBy("line", "salt").orderBy(F.desc("doc"), "at")
    firsts = (ranged.withColumn("before", F.lag("doc").over(group))
              .where(F.col("before").isNull() | (F.col("before") != F.col("doc")))
              .groupBy("line", "salt").agg(F.count(F.lit(1)).alias("n"), F.max("doc").alias("doc")))
    common = (firsts.groupBy("line")
              .agg(F.sum("n").alias("n"), F.max("doc").alias("keeper"),
                   F.collect_list("salt").alias("salts"))
              .where(F.col("n") >= min_docs)
              .select("line", "keeper", F.explode("salts").alias("salt")))
    bits = (places.join(common, ["line", "salt"]).where(F.col("doc") < F.col("keeper"))
            .groupBy("doc", F.shiftright("at", 6).alias("word"))
            .agg(F.bit_or(F.expr("shiftleft(1L, at & 63)")).alias("bits")))
    bitmap = let(F.array_sort("words"), lambda words: F.transform(words, lambda w, i: F.struct(
        (w["word"] - F.coalesce(F.get(words, i - 1)["word"], F.lit(-1)) - 1).alias("skip"),
        F.bitwise_not(w["bits"]).alias("bits"))))
    return (bits.groupBy(F.col("doc").alias(doc_id))
            .agg(F.collect_list(F.struct("word", "bits")).alias("words"),
                 F.sum(F.bit_count("bits")).alias("n_dropped"))
            .select(doc_id, bitmap.alias("kept_lines"), "n_dropped"))


def kept_text(text: Column, kept_lines: Column) -> Column:
    """The lines of a text that a bitmap of :func:`dropped_lines` keeps; null keeps the text whole."""
    all_kept = F.lit(-1).cast("long")
    every_word = F.flatten(F.transform(kept_lines, lambda w: F.concat(
        F.array_repeat(all_kept, w["skip"]), F.array(w["bits"]))))

    def is_kept(words: Column, i: Column) -> Column:
        word = F.coalesce(F.get(words, F.shiftright(i, 6)), all_kept)
        return F.call_function("shiftright", word, i.bitwiseAND(63)).bitwiseAND(1) == 1

    kept = let(every_word, lambda words: F.filter(lines(text), lambda _, i: is_kept(words, i)))
    return F.when(kept_lines.isNull(), F.coalesce(text, F.lit(""))).otherwise(F.array_join(kept, "\n"))
