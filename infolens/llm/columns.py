"""Column helpers shared by the operators built from Spark functions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The characters that separate words and are stripped from lines: space and U+0009 to U+000D.
SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row.

    Naming an intermediate column does not guarantee that: the optimizer may
    inline it at every use, even inside a lambda that runs per element.
    """
    return F.transform(F.array(value), body)[0]


def with_computed(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that later steps may use many times but that are computed once.

    They come out of a generator, which the optimizer does not inline. It is an outer
    one, here and wherever an array is exploded: for others Spark first filters on
    the array's size and so computes it twice.
    """
    return df.select("*", F.inline_outer(F.array(F.struct(*[c.alias(n) for n, c in columns.items()]))))


def words(text: Column) -> Column:
    """The words of a text; an empty array for null or blank text."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), SPACE + "+"), lambda w: w != "")


def lines(text: Column) -> Column:
    r"""The text split at ``\n``; null and empty text give one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_keys(text: Column) -> Column:
    r"""For each line of a text, the form in which lines are compared: white space
    stripped at both ends, A-Z lower-cased. Null text is one empty line."""
    body = F.coalesce(text, F.lit(""))
    # lower() is much faster than translate() but also changes letters beyond A-Z.
    folded = F.when(F.length(body) == F.octet_length(body), F.lower(body)).otherwise(
        F.translate(body, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))
    # Trimming looks at each character once; a pattern would start anew at every space.
    return F.transform(F.split(folded, "\n", -1), lambda line: F.btrim(line, F.lit(" \t\x0b\f\r")))


def key128(value: Column) -> Column:
    """A 128-bit hash as two longs, wide enough to stand for the value in any corpus."""
    return F.struct(F.xxhash64(value).alias("a"), F.xxhash64(F.lit(7), value).alias("b"))
