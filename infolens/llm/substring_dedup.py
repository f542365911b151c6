"""Removal of passages that occur earlier in the corpus, by seed and extend."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from infolens.llm.word_hashes import chunks, hash_words, mix, texts_of, windows
from infolens.session import checkpoint_root

# Words in a seed. Every passage of the length threshold has one seed of its own.
SEED = 8
# A seed in many different contexts would gather them in one task. Seeds that a sample of the
# documents shows in at least LEAST_SAMPLED contexts, and in HOT_SHARE of all such ones, skip that
# step: their stretches are compared passage by passage. Both ways give the same result.
SAMPLE, HOT_SHARE, LEAST_SAMPLED = 0.02, 0.0005, 20
# A passage's occurrences are first dealt over this many sub-groups.
SALTS = 64
_BASE = np.uint64(0x9E3779B97F4A7C15)


def seeds_of(hashes: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Seeds of one document: ``(seed, context, start, end)``.

    The seed of a passage of ``length`` words is the least hash among its runs of ``SEED``
    words, the first if equal. It depends on the passage alone, so equal passages have equal
    seeds wherever they stand. Neighbouring passages share seeds. Their union,
    words ``start:end``, is the seed extended both ways as far as it rules, and
    ``context`` is the hash of those words.
    """
    grams = windows(hashes, SEED)
    span = length - SEED + 1
    if len(grams) < span:
        return (np.zeros(0, np.uint64),) * 2 + (np.zeros(0, np.int64),) * 2
    at = np.lib.stride_tricks.sliding_window_view(grams, span).argmin(axis=1) + np.arange(
        len(grams) - span + 1)
    first = np.flatnonzero(np.diff(at, prepend=-1))
    end = np.append(first[1:], len(at)) - 1 + length
    # A polynomial hash of each stretch, from running sums.
    power = np.full(len(hashes) + 1, _BASE, np.uint64)
    power[0] = 1
    power = np.cumprod(power)
    sums = np.concatenate(([np.uint64(0)], np.cumsum(hashes * power[:-1])))
    # The place of a stretch shows as a power of the base; bring all to the same one.
    stretch = (sums[end] - sums[first]) * power[len(hashes) - first]
    stretch *= np.uint64(pow(int(_BASE), -len(hashes), 1 << 64))
    return grams[at[first]], mix(stretch + (end - first).astype(np.uint64)), first, end


def _find_seeds(batches: Iterator[pa.RecordBatch], length: int,
                hot: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Seeds of all documents. Of equal contexts in a chunk only the first stays undecided;
    it is ``open`` at once, to be compared passage by passage, if its seed is a ``hot`` one."""
    for batch in chunks(batches, 1):
        ids = batch.column(0).to_numpy(zero_copy_only=False)
        hashes, bounds, _, _ = hash_words(texts_of(batch.column(1)))
        found = [seeds_of(hashes[a:b], length) for a, b in zip(bounds[:-1], bounds[1:])]
        seed, context, start, end = (np.concatenate(c) for c in zip(*found))
        if not len(seed):
            continue
        doc = np.repeat(ids, [len(f[0]) for f in found])
        order = np.lexsort((start, doc, context, seed))
        seed, context, doc, start, end = (c[order] for c in (seed, context, doc, start, end))
        new = np.concatenate(([True], (seed[1:] != seed[:-1]) | (context[1:] != context[:-1])))
        leader = np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))
        repeated = (doc != doc[leader]) | (start != start[leader])
        opened = ~repeated & np.isin(seed, hot)
        decided = repeated | opened
        # Decided rows need no company: they travel under random keys.
        seed = np.where(decided, mix(mix(doc.astype(np.uint64)) + start.astype(np.uint64)), seed)
        yield pa.RecordBatch.from_arrays(
            [pa.array(seed.view(np.int64)), pa.array(context.view(np.int64)), pa.array(doc),
             pa.array(start << 24 | (end - start) << 2 | decided << 1 | opened)],
            ["seed", "context", "id", "place"])


def _judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Read seeds sorted by seed, context and place; tell repeated stretches from open ones.

    A context's later occurrences are repeated as a whole. Its first one is open if the
    seed also stands in another context, since single passages may then still be
    shared. Only the first rows of the current seed and context are remembered.
    """
    held: list[np.ndarray] | None = None  # first row of the current seed, then of its context
    told = False  # whether the held seed's first row has been returned as open
    for batch in batches:
        *columns, place = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
        start = place >> 24
        columns += [start, start + (place >> 2 & (1 << 22) - 1), (place & 1).astype(bool)]
        decided = (place & 2).astype(bool)
        fixed = [c[decided] for c in columns[2:]]
        columns = [c[~decided] for c in columns[:5]]
        old = 0 if held is None else len(held[0])
        if old:
            columns = [np.concatenate(pair) for pair in zip(held, columns)]
        seed, context, doc, start, end = columns
        opened = np.zeros(len(seed), bool)
        repeated = np.zeros(len(seed), bool)
        if len(seed):
            rows = np.arange(len(seed))
            new_seed = np.concatenate(([True], seed[1:] != seed[:-1]))
            new = new_seed | np.concatenate(([True], context[1:] != context[:-1]))
            top = np.maximum.accumulate(np.where(new_seed, rows, 0))
            leader = np.maximum.accumulate(np.where(new, rows, 0))
            repeated = (doc != doc[leader]) | (start != start[leader])
            second = new & ~new_seed
            opened = second.copy()
            opened[top[second]] = True
            last_top, last = top[-1], leader[-1]
            was_told = told and last_top == 0 and old > 0
            if told:
                opened[0] = False
            opened[1:old] = False  # returned when first met
            told = bool(was_told or opened[last_top])
            kept = [last_top] if last_top == last else [last_top, last]
            held = [c[kept] for c in columns]
        out = opened | repeated
        out[:old] &= opened[:old]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate((c[out], f)).astype(t)) for c, f, t in zip(
                (doc, start, end, opened), fixed, (np.int64, np.int32, np.int32, bool))],
            ["id", "start", "end", "open"])


def _passages(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Every passage of the open stretches, as a 128-bit hash with its place."""
    for batch in chunks(batches, 1):
        hashes, bounds, _, _ = hash_words(texts_of(batch.column(1)))
        again = mix(hashes + np.uint64(1))
        ids, at, one, two = [], [], [], []
        stretches = batch.column(2).to_pylist()
        for i, doc in enumerate(batch.column(0).to_pylist()):
            for stretch in stretches[i]:
                a, b = bounds[i] + stretch["start"], bounds[i] + stretch["end"]
                one.append(windows(hashes[a:b], length))
                two.append(windows(again[a:b], length))
                at.append(np.arange(stretch["start"], stretch["start"] + len(one[-1])))
                ids.append(np.full(len(one[-1]), doc))
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate(ids)), pa.array(np.concatenate(at).astype(np.int32)),
             pa.array(np.concatenate(one).view(np.int64)), pa.array(np.concatenate(two).view(np.int64))],
            ["id", "start", "one", "two"])


# ``place`` is a stretch's first word, its length in 22 bits, and whether it is decided and open.
# There are many such rows, so they are kept short.
SEED_COLUMNS = "seed long, context long, id long, place long"


def _hot_seeds(source: DataFrame, length: int) -> np.ndarray:
    """Seeds that stand in very many contexts; fewer than ``1 / HOT_SHARE`` of them."""
    none = np.zeros(0, np.uint64)
    counts = (source.sample(SAMPLE, seed=1)
              .mapInArrow(lambda it: _find_seeds(it, length, none), SEED_COLUMNS).where("place & 2 = 0")
              .groupBy("seed").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= LEAST_SAMPLED)
              .checkpoint())
    total = counts.agg(F.sum("n")).first()[0] or 0
    found = counts.where(F.col("n") > HOT_SHARE * total).select("seed").collect()
    return np.array([r["seed"] for r in found], np.int64).view(np.uint64)


def _known_texts(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """``id, text`` of documents with an id; null text is empty. Finding and removing passages both
    join on this, so that Spark shuffles the texts once for a query that does both."""
    return docs.where(F.col(doc_id).isNotNull()).select(
        F.col(doc_id).cast("long").alias("id"), F.coalesce(text, F.lit("")).alias("text"))


def repeated_passages(docs: DataFrame, length: int = 20, doc_id: str = "doc_id",
                      text: str = "text") -> DataFrame:
    """Words of passages that occur earlier: ``doc_id, spans``, for documents that have any.

    A passage is ``length`` words in a row, white space aside. It is repeated if the same words
    also start in a document of smaller id, or earlier in the same one. ``spans`` is an array of
    ``(start, end)`` in words, end exclusive, unordered and overlapping. ``doc_id`` must be a whole
    number. Rows with equal ids are taken for the same document; rows without an id, or with
    fewer words, neither have nor make repeats.

    Documents meet on seeds. Where the whole stretch around a seed has been seen before, it is
    settled by its hash. Only the edges of shared text are compared passage by passage, and so
    are all stretches of seeds found in very many contexts.
    """
    checkpoint_root(docs.sparkSession)
    source = _known_texts(docs, doc_id, text)
    hot = _hot_seeds(source, length)
    judged = (source.mapInArrow(lambda it: _find_seeds(it, length, hot), SEED_COLUMNS)
              .repartition("seed").sortWithinPartitions("seed", "context", "id", "place")
              .mapInArrow(_judge, "id long, start int, end int, open boolean").checkpoint())

    span = F.struct("start", "end")
    stretches = judged.where("open").groupBy("id").agg(F.collect_set(span).alias("stretches"))
    passages = source.join(stretches, "id").select("id", "text", "stretches").mapInArrow(
        lambda it: _passages(it, length), "id long, start int, one long, two long")
    # The earliest of each sub-group, then the earliest of those: no task meets all occurrences.
    # The others stay in their sub-groups. One plan without a branch computes each passage once.
    place = F.rank().over(Window.partitionBy("one", "two", "salt").orderBy("id", "start"))
    salted = passages.withColumn("salt", F.pmod(F.xxhash64("id"), F.lit(SALTS))).withColumn("place", place)
    firsts = salted.withColumn("salt", F.when(F.col("place") > 1, F.col("salt")).otherwise(-1))
    later = (firsts.withColumn("among_firsts", place).where("place > 1 or among_firsts > 1")
             .select("id", "start", (F.col("start") + length).cast("int").alias("end")))
    return (judged.where("not open").select("id", "start", "end").union(later)
            .groupBy(F.col("id").alias(doc_id)).agg(F.collect_set(span).alias("spans")))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in chunks(batches, 1):
        total, gone, kept = [], [], []
        for value, spans in zip(texts_of(batch.column(1)), batch.column(2).to_pylist()):
            found = value.split()
            steps = np.zeros(len(found) + 1, np.int64)
            for s in spans or ():
                steps[s["start"]] += 1
                steps[min(s["end"], len(found))] -= 1
            keep = np.cumsum(steps)[:-1] == 0
            total.append(len(found))
            gone.append(int(len(found) - keep.sum()))
            kept.append(b" ".join(w for w, k in zip(found, keep) if k) if gone[-1] else b" ".join(found))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(total, pa.int64()), pa.array(gone, pa.int64()),
             pa.array(kept, pa.binary()).cast(pa.string())], ["id", "n_words", "n_removed", "kept"])


def remove_passages(docs: DataFrame, spans: DataFrame, doc_id: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """Documents without the words in ``spans``: ``doc_id, n_words, n_removed, kept``.

    ``kept`` is the remaining words joined by single spaces; null text has no words.
    """
    kind = docs.schema[doc_id].dataType.simpleString()
    found = spans.select(F.col(doc_id).cast("long").alias("id"), "spans")
    nameless = docs.where(F.col(doc_id).isNull()).select(
        F.lit(None).cast("long").alias("id"), F.col(text).alias("text"),
        F.lit(None).cast(found.schema["spans"].dataType).alias("spans"))
    return (_known_texts(docs, doc_id, text).join(found, "id", "left").union(nameless)
            .mapInArrow(_cut, "id long, n_words long, n_removed long, kept string")
            .select(F.col("id").cast(kind).alias(doc_id), "n_words", "n_removed", "kept"))
