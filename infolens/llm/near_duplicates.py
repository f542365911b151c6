"""Near-duplicate groups: MinHash signatures joined by Hamming distance."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from infolens.llm.components import connected_components
from infolens.llm.word_hashes import _random, chunks, hash_words, mix, texts_of, windows
from infolens.session import checkpoint_root

# A signature has SLOTS symbols, one per hash function. The first CHUNKS * WIDTH of
# them are cut into chunks. Two signatures that differ in at most 2 * CHUNKS - 1 of
# these agree in some chunk but for one symbol, so a chunk is indexed once for each
# symbol left out. At a similarity of 0.8 a pair is missed in 4 of 100,000 cases.
SLOTS, CHUNKS, WIDTH = 256, 6, 4
# Low byte of each symbol, kept to estimate the similarity of pairs that meet. The estimate's
# standard deviation at 0.8 is 0.025; pairs beyond MARGIN below the threshold are dropped.
MARGIN = 0.1
# Members of one index entry are compared in blocks of about this many.
BLOCK = 1024
# Sets up to this size travel with the members, so that links are told where they meet. Larger
# ones meet by their estimated similarity alone.
LONG = 4096


def shingle_set(hashes: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct shingles of a document's word hashes.

    With fewer than ``size`` words the whole sequence is one shingle; without words
    there is none.
    """
    if 0 < len(hashes) < size:
        return windows(hashes, len(hashes)) + np.uint64(len(hashes))
    return np.unique(windows(hashes, size))


def _sign(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    factors = _random(SLOTS, 977)[:, None]
    left_out = np.array([[k for k in range(WIDTH) if k != out] for out in range(WIDTH)])
    salts = _random(CHUNKS * WIDTH, 5)
    for batch in chunks(batches, 1):
        texts = [t.lower() for t in texts_of(batch.column(1))]
        hashes, bounds, _, _ = hash_words(texts)
        counts, digests, sketches, keys = [], [], [], []
        for i in range(len(texts)):
            found = shingle_set(hashes[bounds[i]:bounds[i + 1]], size)
            counts.append(len(found))
            if not len(found):
                digests.append(None), sketches.append(None), keys.append(None)
                continue
            low = np.full(SLOTS, np.iinfo(np.uint64).max, np.uint64)
            for k in range(0, len(found), 4096):
                np.minimum(low, (found[k:k + 4096] * factors).min(axis=1), out=low)
            symbols = mix(low)
            digests.append(hashlib.blake2b(found.tobytes(), digest_size=16).digest())
            sketches.append(symbols.astype(np.uint8).tobytes())
            parts = symbols[:CHUNKS * WIDTH].reshape(CHUNKS, WIDTH)[:, left_out]
            joined = (parts * _random(WIDTH - 1, 31)).sum(axis=2, dtype=np.uint64).ravel()
            keys.append(mix(joined + salts).view(np.int64))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(counts, pa.int64()), pa.array(digests, pa.binary()),
             pa.array(sketches, pa.binary()), pa.array(keys, pa.list_(pa.int64()))],
            ["id", "n_shingles", "digest", "sketch", "keys"])


def _deal(grouped: DataFrame, block: int) -> DataFrame:
    """Deal the members of index entries that span several groups over cells of bounded size.

    ``grouped`` has ``key, id, grp``. Members of an entry's largest group answer only; all others
    also ask. An entry becomes a grid of cells, one for each block of askers and block of
    members, so every two members of different groups share a cell. A large group with
    few outsiders costs one row per member.
    """
    entries = (grouped.groupBy("key", "grp").agg(F.count(F.lit(1)).alias("n"))
               .groupBy("key").agg(F.max_by("grp", F.struct("n", "grp")).alias("main"),
                                   F.sum("n").alias("n"), F.max("n").alias("most"))
               .where("n > most")
               .select("key", "main", F.ceil(F.col("n") / block).cast("int").alias("columns"),
                       F.ceil((F.col("n") - F.col("most")) / block).cast("int").alias("rows")))

    def cell(row: Column, column: Column, asks: Column, answers: bool) -> Column:
        return F.struct(row.cast("int").alias("row"), column.cast("int").alias("column"),
                        asks.alias("asks"), F.lit(answers).alias("answers"))

    outside = F.col("grp") != F.col("main")
    own_row, own_column = (F.pmod(F.xxhash64("id"), F.col(c)) for c in ("rows", "columns"))
    answers = F.transform(F.sequence(F.lit(0), F.col("rows") - 1),
                          lambda r: cell(r, own_column, F.lit(False), True))
    asks = F.transform(F.sequence(F.lit(0), F.col("columns") - 1),
                       lambda c: cell(own_row, c, F.lit(True), False))
    cells = (F.when(F.col("columns") == 1, F.array(cell(F.lit(0), F.lit(0), outside, True)))
             .when(outside, F.concat(answers, asks)).otherwise(answers))
    return grouped.join(entries, "key").select("key", "id", "grp", F.inline(cells))


def _alike(x: np.ndarray, y: np.ndarray, percent: int) -> bool:
    common = len(np.intersect1d(x, y, assume_unique=True))
    return 100 * common >= percent * (len(x) + len(y) - common)


def _meet(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Links ``a, b`` that join the different groups of each cell; rows come sorted by cell.

    A link merges its groups within the cell, so a cell gives fewer links than it has members.
    Pairs with a set too large to travel are returned if they look alike, and merge nothing.
    """
    least = percent / 100 - MARGIN

    def edges_of(table: pa.Table) -> np.ndarray:
        cell = np.stack([table.column(c).to_numpy() for c in ("key", "row", "column")])
        return np.flatnonzero((np.diff(cell) != 0).any(axis=0)) + 1

    def links(table: pa.Table) -> Iterator[pa.RecordBatch]:
        ids, groups = table.column("id").to_numpy(), table.column("grp").to_numpy().copy()
        asks, answers = (table.column(c).to_numpy() for c in ("asks", "answers"))
        sketches = np.frombuffer(b"".join(table.column("sketch").to_pylist()),
                                 np.uint8).reshape(-1, SLOTS)
        sets = [None if x is None else np.frombuffer(x, np.uint64)
                for x in table.column("shingles").to_pylist()]
        edges, found = edges_of(table), set()
        for start, stop in zip([0, *edges], [*edges, len(ids)]):
            label = groups[start:stop]
            others = start + np.flatnonzero(answers[start:stop])
            for i in start + np.flatnonzero(asks[start:stop]):
                same = (sketches[others] == sketches[i]).mean(axis=1)
                near = np.flatnonzero((same >= least) & (groups[others] != groups[i]))
                for j in others[near[np.argsort(-same[near], kind="stable")]]:
                    if groups[i] == groups[j]:
                        continue
                    sure = sets[i] is not None and sets[j] is not None
                    if sure and not _alike(sets[i], sets[j], percent):
                        continue
                    found.add((min(ids[i], ids[j]), max(ids[i], ids[j])))
                    if sure:
                        label[label == groups[j]] = groups[i]
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], ["a", "b"])

    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        held = table if held is None else pa.concat_tables([held, table])
        edges = edges_of(held)
        if len(edges):
            yield from links(held.slice(0, edges[-1]))
            held = held.slice(edges[-1])
    if held is not None and held.num_rows:
        yield from links(held)


def _sets(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in chunks(batches, 1):
        hashes, bounds, _, _ = hash_words([t.lower() for t in texts_of(batch.column(1))])
        found = [shingle_set(hashes[a:b], size).tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.binary())],
                                         ["id", "shingles"])


def _confirm(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Keep the pairs whose whole shingle sets are similar enough."""
    for batch in batches:
        sets = [[np.frombuffer(x, np.uint64) for x in batch.column(c).to_pylist()]
                for c in ("left", "right")]
        keep = [_alike(x, y, percent) for x, y in zip(*sets)]
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def group_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                          shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of near-duplicate documents: ``doc_id, n_shingles, component_id, kept``.

    A document's set holds its distinct runs of ``shingle_words`` words, A-Z lower-cased.
    Two documents are linked when ``100 * common >= percent * union``. A group is what links
    connect; ``component_id`` is its smallest id, which alone has ``kept``. Documents
    without words are their own groups. ``doc_id`` must be a whole number; rows with equal
    ids are separate rows of one group, and rows without an id are left out.

    Equal sets are merged first, so copies cost one row each. Index entries first give
    each document its best partner among the entries' smallest ids. Only members still in
    different groups then meet within their entries, in blocks of bounded size. Links count
    once confirmed on whole sets.
    """
    checkpoint_root(docs.sparkSession)
    source = docs.where(F.col(doc_id).isNotNull()).select(
        F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"))
    signed = source.mapInArrow(
        lambda it: _sign(it, shingle_words),
        "id long, n_shingles long, digest binary, sketch binary, keys array<long>").checkpoint()
    classes = signed.where("digest is not null").groupBy("digest").agg(F.min("id").alias("rep"))
    firsts = (signed.join(classes, (signed.digest == classes.digest) & (signed.id == classes.rep))
              .select("id", "sketch", "keys").dropDuplicates(["id"]))

    entries = firsts.select("id", F.explode_outer("keys").alias("key"))
    shared = (entries.groupBy("key").agg(F.min("id").alias("pivot"), F.count(F.lit(1)).alias("n"))
              .where("n > 1").drop("n"))
    members = entries.join(shared, "key").checkpoint()
    sketches = firsts.select("id", "sketch").join(members.select("id").distinct(), "id").checkpoint()
    sets = (source.join(sketches.select("id"), "id", "left_semi").dropDuplicates(["id"])
            .mapInArrow(lambda it: _sets(it, shingle_words), "id long, shingles binary").checkpoint())

    def confirmed(pairs: DataFrame) -> DataFrame:
        left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("left"))
        right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("right"))
        return pairs.join(left, "a").join(right, "b").select("a", "b", "left", "right").mapInArrow(
            lambda it: _confirm(it, percent), "a long, b long").checkpoint()

    # A document's best pivot: the one it shares most entries with.
    stars = (members.where("id <> pivot").groupBy("id", "pivot").agg(F.count(F.lit(1)).alias("n"))
             .groupBy("id").agg(F.max_by("pivot", F.struct("n", -F.col("pivot"))).alias("pivot"))
             .select(F.col("id").alias("a"), F.col("pivot").alias("b")))
    links = confirmed(stars)
    groups = connected_components(links)

    grouped = members.join(groups, members.id == groups.node, "left").select(
        "key", "id", F.coalesce("component", "id").alias("grp"))
    small = sets.select("id", F.when(F.octet_length("shingles") <= 8 * LONG, F.col("shingles"))
                        .alias("shingles"))
    met = (_deal(grouped, BLOCK).join(sketches, "id").join(small, "id")
           .repartition("key", "row", "column").sortWithinPartitions("key", "row", "column")
           .select("key", "row", "column", "id", "grp", "asks", "answers", "sketch", "shingles")
           .mapInArrow(lambda it: _meet(it, percent), "a long, b long").distinct())
    groups = connected_components(links.union(confirmed(met)))

    by_class = classes.join(groups, classes.rep == groups.node, "left").select(
        "digest", F.coalesce("component", "rep").alias("component_id"))
    component = F.coalesce("component_id", "id")
    return signed.join(by_class, "digest", "left").select(
        F.col("id").alias(doc_id), "n_shingles", component.alias("component_id"),
        (F.col("id") == component).alias("kept"))
