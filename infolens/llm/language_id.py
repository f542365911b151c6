"""Language identification by rank-order profiles of character n-grams."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from infolens.llm.word_hashes import chunks

# N-grams in a profile, and those of a document that are looked up in it.
PROFILE = 400
UNDETERMINED = "und"


def ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of one to three characters, as numbers, with their counts.

    Letters are lower-cased; everything else counts as one space between words. A number
    holds the characters' code points, 21 bits each, so different n-grams never collide.
    """
    points = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)
    letters = _letters(points)
    if not letters.any():
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    marked = np.concatenate(([0], np.where(letters, points, 0), [0])).astype(np.uint64)
    marked = marked[np.concatenate(([True], (marked[1:] != 0) | (marked[:-1] != 0)))]
    one = marked[marked != 0]
    two = marked[:-1] << np.uint64(21) | marked[1:]
    three = (two[:-1] << np.uint64(21) | marked[2:])[marked[1:-1] != 0]
    return np.unique(np.concatenate((one, two, three)), return_counts=True)


def _letters(points: np.ndarray) -> np.ndarray:
    """Which code points are letters, asking Python once per distinct character."""
    ascii_letter = (points >= 97) & (points <= 122)
    other = points > 127
    if other.any():
        kinds, place = np.unique(points[other], return_inverse=True)
        ascii_letter[other] = np.array([chr(c).isalpha() for c in kinds])[place]
    return ascii_letter


def most_frequent(grams: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    """The ``size`` most frequent n-grams in order; ties go to the smaller number."""
    return grams[np.lexsort((grams, -counts))[:size]]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """N-gram counts per language, summed over each chunk of documents."""
    for batch in chunks(batches, 1):
        by_language: dict[str, list] = {}
        for language, text in zip(*(c.to_pylist() for c in batch.columns)):
            by_language.setdefault(language, []).append(text or "")
        for language, texts in by_language.items():
            grams, counts = ngrams("\n".join(texts))
            yield pa.RecordBatch.from_arrays(
                [pa.array([language] * len(grams)), pa.array(grams.view(np.int64)),
                 pa.array(counts, pa.int64())], ["language", "gram", "n"])


def learn_profiles(labelled: DataFrame, language: str = "lang", text: str = "text",
                   size: int = PROFILE) -> dict[str, np.ndarray]:
    """Each language's most frequent n-grams, in order.

    Learned from all documents, so that a rare language has its profile in a corpus of any size.
    Rows without text or language are ignored. N-grams are counted in the tasks; the result
    holds ``size`` numbers per language, whatever the corpus.
    """
    known = labelled.where(F.col(language).isNotNull() & F.col(text).isNotNull())
    counted = (known.select(language, text)
               .mapInArrow(_count, "language string, gram long, n long")
               .groupBy("language", "gram").agg(F.sum("n").alias("n")))
    place = F.row_number().over(Window.partitionBy("language").orderBy(F.desc("n"), "gram"))
    top = counted.withColumn("place", place).where(F.col("place") <= size)
    profiles: dict[str, list] = {}
    for row in sorted(top.collect(), key=lambda r: (r["language"], r["place"])):
        profiles.setdefault(row["language"], []).append(row["gram"])
    return {k: np.array(v, np.int64).view(np.uint64) for k, v in profiles.items()}


def identify_language(docs: DataFrame, profiles: dict[str, np.ndarray], doc_id: str = "doc_id",
                      text: str = "text") -> DataFrame:
    """Language of each document: ``doc_id, lang_pred, score``.

    A document's n-grams are ranked by frequency. For each language the ranks' distances
    from the profile's are summed, an n-gram missing there counting as the profile's
    size. The least sum wins; ties go to the first language by name. ``score`` is the
    share of the largest possible distance that the winner leaves, plus its lead over
    the second, halved. Text without letters, and null, is ``und`` with score 0,
    as is every text when there are no profiles.
    """
    languages = sorted(profiles)
    tables = [(np.sort(profiles[k]), np.argsort(profiles[k])) for k in languages]

    def distance(found: np.ndarray, table: tuple) -> float:
        grams, ranks = table
        at = np.minimum(np.searchsorted(grams, found), len(grams) - 1)
        away = np.abs(ranks[at] - np.arange(len(found)))
        return np.where(grams[at] == found, np.minimum(away, PROFILE), PROFILE).sum() / (
            PROFILE * len(found))

    def predict(value: str | None) -> tuple[str, float]:
        grams, counts = ngrams(value or "")
        if not len(grams) or not languages:
            return UNDETERMINED, 0.0
        found = most_frequent(grams, counts, PROFILE)
        away = np.array([distance(found, t) for t in tables])
        best = int(away.argmin())
        second = np.delete(away, best).min() if len(away) > 1 else 1.0
        return languages[best], float(np.clip((1 - away[best] + second - away[best]) / 2, 0, 1))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, 1):
            found = [predict(t) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([f[0] for f in found]), pa.array([f[1] for f in found])],
                ["id", "lang_pred", "score"])

    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).mapInArrow(
        score, f"id {kind}, lang_pred string, score double").withColumnRenamed("id", doc_id)
