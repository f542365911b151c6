"""How document filters interact: what each removes in any order, and what it removes alone.

The filters are applied to whole texts; a word is a run of characters other than space and U+0009 to
U+000D. A document fails

A. with under 50 words,
B. if its distinct words are under 65 % of its words,
C. if more than 5 % of its characters are in A-Z,
D. if it holds one of ``#$%&*|``,
E. if its text is that of a document of smaller id.

Null text is empty text. A document without an id neither fails E nor makes another fail it.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import permutations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from infolens.llm.columns import let, words
from infolens.operators.buckets import find_bucket

FILTERS = "ABCDE"
DUPLICATE = 1 << FILTERS.index("E")

# A trie is emptied when its texts exceed this many characters.
TRIE_CHARS = 1 << 24
BATCH_ROWS = 512

# Texts sampled for each range, and the characters of them looked at first.
SAMPLES_PER_RANGE = 30
PREFIX_CHARS = 24
# Prefixes are no longer extended when those sampled would exceed this on Spark's driver.
PREFIX_BYTES = 1 << 26


def failed_filters(text: Column) -> Column:
    """Bits of the filters A to D that a text fails."""
    body = F.coalesce(text, F.lit(""))
    by_words = let(words(body), lambda w: F.when(F.size(w) < 50, 1).otherwise(0)
                   + F.when(100 * F.size(F.array_distinct(w)) < 65 * F.size(w), 2).otherwise(0))
    capitals = F.length(F.regexp_replace(body, "[^A-Z]+", ""))
    return (by_words + F.when(100 * capitals > 5 * F.length(body), 4).otherwise(0)
            + F.when(body.rlike("[#$%&*|]"), 8).otherwise(0))


class Trie:
    """A compressed trie of texts. A node is ``[label, children by first character, value]``."""

    def __init__(self) -> None:
        self.root: list = ["", {}, None]
        self.chars = 0

    def node(self, text: str) -> list:
        """The node where a text ends, added if there is none."""
        node, at = self.root, 0
        while at < len(text):
            child = node[1].get(text[at])
            if child is None:
                self.chars += len(text) - at
                child = node[1][text[at]] = [text[at:], {}, None]
                return child
            label = child[0]
            if not text.startswith(label, at):
                # Split the edge behind the characters that both share, found by halving.
                low, high = 1, min(len(label), len(text) - at)
                while low < high:
                    half = (low + high + 1) // 2
                    low, high = (half, high) if text.startswith(label[:half], at) else (low, half - 1)
                lower = [label[low:], child[1], child[2]]
                child[:] = [label[:low], {label[low]: lower}, None]
            node, at = child, at + len(child[0])
        return node

    def texts(self) -> Iterator[tuple[str, object]]:
        """Each text with its value."""
        below = [("", self.root)]
        while below:
            before, (label, children, value) = below.pop()
            text = before + label
            if value is not None:
                yield text, value
            below += [(text, child) for child in children.values()]


def text_ranges(texts: DataFrame, text: str, n: int) -> list[str]:
    """At most ``n - 1`` text prefixes that cut distinct texts into ranges of about equal size.

    They come from a sample, which decides where texts meet but not what is found. Prefixes shared by
    more than a range's part of the sample are extended until they tell the texts apart.
    """
    rows = texts.count()
    sample = texts.sample(min(1.0, SAMPLES_PER_RANGE * n / max(rows, 1)), seed=11)
    length, found, shared = PREFIX_CHARS, {}, None
    while shared is None or (shared and length * len(found) < PREFIX_BYTES):
        part = sample
        if shared:
            part = sample.where(F.left(text, F.lit(length)).isin(shared))
            length *= 8
        found |= {h: (head, size) for h, head, size in part.select(
            F.xxhash64(text), F.left(text, F.lit(length)), F.length(text) + 1).collect()}
        sizes, texts_with = Counter(), Counter(head for head, _ in found.values())
        for head, size in found.values():
            sizes[head] += size
        most = sum(sizes.values()) / n
        shared = [h for h, size in sizes.items()
                  if size > most and len(h) == length and texts_with[h] > 1]
    cuts, filled = [], 0
    for head in sorted(sizes):
        if filled >= most:
            cuts.append(head)
            filled = 0
        filled += sizes[head]
    return cuts


ROW = "doc_id long, part string, failed int, n long, text string"


def _mark_duplicates(rows: DataFrame, final: bool) -> DataFrame:
    """Put texts into tries that hold the least id, and set the bit E of rows with a larger one.

    Rows that are decided have no text. Unless ``final``, the others keep theirs. Then the tries
    hold any part of a task's rows; at last they hold all rows of a text, which come sorted.
    """
    fields = to_arrow_schema(StructType.fromDDL(ROW))

    def marked(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        trie, before = Trie(), None

        def emptied() -> Iterator[tuple]:
            for text, (doc_id, failed, parts) in trie.texts():
                for part, n in parts.items():
                    yield doc_id, part, failed, n, None if final else text

        for batch in batches:
            for doc_id, part, failed, n, text in zip(*[c.to_pylist() for c in batch.columns]):
                if text is None or doc_id is None:
                    yield doc_id, part, failed, n, None
                    continue
                if trie.chars > TRIE_CHARS and text != before:
                    yield from emptied()
                    trie = Trie()
                before = text
                node = trie.node(text)
                least = node[2]
                if least is None or doc_id < least[0]:
                    node[2] = doc_id, failed, Counter({part: n})
                    if least is not None:
                        for other, count in least[2].items():
                            yield least[0], other, failed | DUPLICATE, count, None
                elif doc_id == least[0]:
                    least[2][part] += n
                else:
                    yield doc_id, part, failed | DUPLICATE, n, None
        yield from emptied()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        some: list[tuple] = []
        for row in marked(batches):
            some.append(row)
            if len(some) == BATCH_ROWS:
                yield _batch(some, fields)
                some = []
        if some:
            yield _batch(some, fields)

    return rows.mapInArrow(run, ROW)


def _batch(rows: list[tuple], fields: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(c, t) for c, t in zip(zip(*rows), fields.types)], schema=fields)


def filter_masks(docs: DataFrame) -> DataFrame:
    """Documents as ``doc_id, part`` (the source, null as empty text), ``failed`` (bits of the
    filters A to E) and ``n``, the number of rows that are equal in these and their text.

    Each task first merges the copies that it reads, so a text of any number of copies reaches its
    range once per task. Only distinct texts are shuffled, to ranges between adaptive prefixes.
    """
    spark = docs.sparkSession
    text = F.coalesce("text", F.lit(""))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = text_ranges(docs.select(text.alias("text")), "text", parts)
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("source", F.lit("")).alias("part"),
                       failed_filters(F.col("text")).alias("failed"), F.lit(1).cast("long").alias("n"),
                       text.alias("text"))
    place = F.when(F.col("text").isNull(), F.pmod(F.xxhash64("doc_id"), F.lit(parts)).cast("int")).otherwise(
        find_bucket(F.col("text"), cuts))
    ranged = _mark_duplicates(rows, final=False).repartitionById(parts, place).sortWithinPartitions("text")
    return _mark_duplicates(ranged, final=True).drop("text")


def filter_interactions(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """For every order of the filters and each step in it, what the step removes from each part.

    Columns: ``part, filter_order, step``, documents ``kept`` after the step, ``removed`` by it,
    ``redundant`` (fail its filter but were removed before), ``unique_fails`` (fail no other
    filter), ``good_lost`` and ``toxic_lost`` (removed here though of quality 1, or toxic), and
    ``shapley`` (removed by this filter, summed over all orders). ``labels`` has ``doc_id, quality,
    toxic``; of repeated labels the greatest counts.

    All follows from the number of documents per part and set of failed filters, 32 at most.
    """
    marks = labels.groupBy(F.col("doc_id").alias("id")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"),
        F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    masks = filter_masks(docs)
    counts = masks.join(marks, F.col("doc_id") == F.col("id"), "left").groupBy("part", "failed").agg(
        F.sum("n").alias("n"), F.sum(F.col("n") * F.coalesce("good", F.lit(0))).alias("good"),
        F.sum(F.col("n") * F.coalesce("toxic", F.lit(0))).alias("toxic"))

    steps = [(order, k + 1, 1 << FILTERS.index(letter), sum(1 << FILTERS.index(x) for x in order[:k]))
             for order in map("".join, permutations(FILTERS)) for k, letter in enumerate(order)]
    table = F.from_json(F.lit("[" + ",".join(
        f'{{"o":"{o}","k":{k},"own":{own},"before":{before}}}' for o, k, own, before in steps) + "]"),
        F.lit("array<struct<o string, k int, own int, before int>>"))

    def total(value: str, where: Column) -> Column:
        return F.sum(F.when(where, F.col(value)).otherwise(0))

    failed, own, before = F.col("failed"), F.col("own"), F.col("before")
    fails, earlier = failed.bitwiseAND(own) != 0, failed.bitwiseAND(before) != 0
    return (counts.select("*", F.inline(table)).groupBy("part", F.col("o").alias("filter_order"),
                                                        F.col("k").alias("step"))
            .agg(total("n", ~fails & ~earlier).alias("kept"), total("n", fails & ~earlier).alias("removed"),
                 total("n", fails & earlier).alias("redundant"), total("n", failed == own).alias("unique_fails"),
                 total("good", fails & ~earlier).alias("good_lost"),
                 total("toxic", fails & ~earlier).alias("toxic_lost"),
                 # A document goes in an equal number of orders by each filter that it fails.
                 F.sum(F.when(fails, F.col("n") * (F.lit(120) / F.bit_count(failed)).cast("long")).otherwise(0))
                 .alias("shapley")))
