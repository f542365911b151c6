"""Quality rules: repetition within a document, and lines that recur across a host."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from infolens.llm.columns import WORD, key128, let, line_keys, lines, words
from infolens.session import checkpoint_root

# Marks whose frequency betrays markup and noise.
SYMBOLS = "#*$%&|<>"


WINDOW = 8


def repeated_words(all_words: Column) -> Column:
    """Number of words inside windows of 8 words that occur at least twice in the text."""
    def paired(hashes: Column, step: int) -> Column:
        """Hashes of twice the length: each joined with the one ``step`` words on."""
        return F.when(F.size(hashes) > step, F.zip_with(
            F.slice(hashes, F.lit(1), F.size(hashes) - step),
            F.slice(hashes, F.lit(step + 1), F.size(hashes) - step),
            lambda a, b: F.xxhash64(a, b))).otherwise(F.array().cast("array<bigint>"))

    def repeats(hashes: Column) -> Column:
        return F.size(F.array_distinct(hashes)) < F.size(hashes)

    def covered(found: Column) -> Column:
        # Sorted by hash, equal windows are neighbours.
        ordered = F.array_sort(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twice = let(ordered, lambda a: F.transform(F.filter(a, lambda x, k: (
            F.get(a, k - 1)["h"].eqNullSafe(x["h"]) | F.get(a, k + 1)["h"].eqNullSafe(x["h"]))),
            lambda x: x["i"]))
        zero = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))
        return F.aggregate(F.array_sort(twice), zero, lambda s, i: F.struct(
            (i + WINDOW).alias("end"),
            (s["n"] + i + WINDOW - F.greatest(s["end"], i)).alias("n")), lambda s: s["n"])

    # Windows repeat only where their halves do, which few texts have.
    ones = F.transform(all_words, lambda w: F.xxhash64(w))
    return let(let(ones, lambda h: paired(h, 1)), lambda twos: let(paired(twos, 2), lambda fours: F.when(
        repeats(fours), let(paired(fours, 4), covered)).otherwise(0))).cast("long")


def document_counts(text: Column) -> Column:
    """Counts of one text: ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words``.

    ``n_dup_lines`` counts lines with a word that equal an earlier line. Null text
    has zeros throughout.
    """
    body = F.coalesce(text, F.lit(""))
    filled = F.filter(lines(text), lambda s: F.regexp_like(s, F.lit(WORD)))
    repeats = let(filled, lambda a: F.size(a) - F.size(F.array_distinct(a)))
    return let(words(text), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.length(F.translate(body, " \t\n\x0b\f\r", "")).cast("long").alias("word_chars"),
        (F.length(body) - F.length(F.translate(body, SYMBOLS, ""))).cast("long")
        .alias("n_symbols"),
        repeats.cast("long").alias("n_dup_lines"), repeated_words(w).alias("n_repeat_words")))


def apply_rules(docs: DataFrame, host: str = "source", text: str = "text",
                keep: tuple[str, ...] = ("doc_id",), min_words: int = 20,
                max_repeat_percent: int = 30, line_docs: int = 20, min_left: float = 0.5) -> DataFrame:
    """Judge documents by their own counts and by what their host's common lines leave of them.

    A line is common on a host when at least ``line_docs`` of the host's distinct texts hold
    it, however large the host is. Copies of a text count once, so that copying a document
    does not turn its lines into boilerplate. Common lines are removed; a document left
    with less than ``min_left`` of its words is rejected.

    Returns the ``keep`` columns, the counts of :func:`document_counts`, ``n_common_words``
    (words in common lines), ``base_failed`` (fewer than ``min_words`` words, or more than
    ``max_repeat_percent`` percent of them repeated) and ``kept``. A null host is one host.
    """
    checkpoint_root(docs.sparkSession)
    line_rows = F.transform(F.filter(line_keys(F.col(text)), lambda s: s != ""), lambda s: F.struct(
        key128(s).alias("line"), F.regexp_count(s, F.lit(WORD)).alias("words")))
    rows = docs.select(
        *[F.col(c).alias(f"keep_{c}") for c in keep],
        F.coalesce(F.col(host).cast("string"), F.lit("")).alias("host"),
        key128(F.coalesce(F.col(text), F.lit(""))).alias("content"),
        document_counts(F.col(text)).alias("counts"), line_rows.alias("lines"),
        F.monotonically_increasing_id().alias("row")).checkpoint()

    texts = rows.groupBy("host", "content").agg(F.any_value("lines").alias("lines"))
    common = (texts.select("host", F.explode(F.array_distinct("lines.line")).alias("line"))
              .groupBy("host", "line").agg(F.count(F.lit(1)).alias("n"))
              .where(F.col("n") >= line_docs).select("host", "line"))
    lost = (rows.select("row", "host", F.inline_outer("lines")).join(common, ["host", "line"])
            .groupBy("row").agg(F.sum("words").alias("lost")))

    n = F.col("counts.n_words")
    base_failed = (n < min_words) | (100 * F.col("counts.n_repeat_words") > max_repeat_percent * n)
    n_common = F.coalesce(F.col("lost"), F.lit(0)).cast("long")
    return (rows.join(lost, "row", "left")
            .select(*[F.col(f"keep_{c}").alias(c) for c in keep], "counts.*",
                    n_common.alias("n_common_words"), base_failed.alias("base_failed"),
                    (~base_failed & (n - n_common >= min_left * n)).alias("kept")))
