"""Quality classifier: random-indexing word vectors and a small network."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from infolens.llm.word_hashes import _random, chunks, hash_words, texts_of
from infolens.session import checkpoint_root

# Words fall into TERMS hash buckets. Each bucket has a sparse random index vector of
# DIMENSIONS numbers, and its word vector sums those of its neighbours in the corpus.
TERMS, DIMENSIONS, NEIGHBOURS = 1 << 14, 48, 2
# Labelled documents used for training, at most about this many.
TRAINING_ROWS = 12_000
HIDDEN, EPOCHS, BATCH = 32, 60, 256
# Kinds of characters noted in a word's shape: lower case, upper case, digits, and three of marks.
_KINDS = np.zeros(256, np.uint8)
for _k, _chars in enumerate((b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
                             b"0123456789", b".,;:'\"-()", b"!?", b"#*$%&|<>=_/\\[]{}@~^+")):
    _KINDS[list(_chars)] = 1 << _k
_KINDS[128:] = 1
SHAPES = 64


def index_vectors() -> np.ndarray:
    """A sparse vector of -1, 0 and 1 for every term."""
    bits = _random(TERMS * DIMENSIONS, 41).reshape(TERMS, DIMENSIONS) >> np.uint64(40)
    return (bits % 12 == 0).astype(np.float32) - (bits % 12 == 1).astype(np.float32)


def _terms(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(20)).astype(np.int64) % TERMS


def _learn_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of the neighbours' index vectors per term, over one task's documents."""
    vectors, total = index_vectors(), np.zeros((TERMS, DIMENSIONS))
    for batch in chunks(batches, 0):
        hashes, bounds, _, _ = hash_words(texts_of(batch.column(0)))
        terms, owner = _terms(hashes), np.repeat(np.arange(batch.num_rows), np.diff(bounds))
        found = []
        for gap in range(1, NEIGHBOURS + 1):
            same = owner[gap:] == owner[:-gap]
            found.append((terms[:-gap][same] * TERMS + terms[gap:][same]).astype(np.uint32))
        pairs, n = np.unique(np.concatenate(found), return_counts=True)
        left, right = pairs // TERMS, pairs % TERMS
        order = np.argsort(right, kind="stable")
        for x, y, times in ((left, right, n), (right[order], left[order], n[order])):
            starts = np.flatnonzero(np.diff(x.astype(np.int64), prepend=-1))
            if len(starts):
                total[x[starts]] += np.add.reduceat(
                    vectors[y] * times[:, None].astype(np.float32), starts, axis=0)
    yield from _rows_of(total)


def _add_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the tasks' sums. They are whole numbers, so their order does not matter."""
    total = np.zeros((TERMS, DIMENSIONS))
    for batch in batches:
        np.add.at(total, batch.column(0).to_numpy(), _matrix(batch.column(1)))
    yield from _rows_of(total)


def _rows_of(total: np.ndarray) -> Iterator[pa.RecordBatch]:
    used = np.flatnonzero(total.any(axis=1))
    yield pa.RecordBatch.from_arrays(
        [pa.array(used, pa.int64()), pa.array([row.tobytes() for row in total[used]], pa.binary())],
        ["term", "vector"])


def _matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(vectors.to_pylist())).reshape(-1, DIMENSIONS)


def word_vectors(docs: DataFrame, text: str = "text") -> np.ndarray:
    """Each term's vector of length 1, from its neighbours in all documents; zeros if it has none."""
    form = "term long, vector binary"
    summed = (docs.select(F.coalesce(F.col(text), F.lit(""))).mapInArrow(_learn_vectors, form)
              .repartition("term").mapInArrow(_add_vectors, form).toArrow())
    vectors, found = np.zeros((TERMS, DIMENSIONS), np.float32), _matrix(summed["vector"])
    lengths = np.maximum(1e-6, np.linalg.norm(found, axis=1, keepdims=True))
    vectors[summed["term"].to_numpy()] = found / lengths
    return vectors


def features(texts: list[bytes], vectors: np.ndarray) -> np.ndarray:
    """Pooled word vectors of documents, with the shares of word shapes and of repeated words."""
    hashes, bounds, starts, data = hash_words(texts)
    out = np.zeros((len(texts), DIMENSIONS + SHAPES + 3), np.float32)
    if not len(hashes):
        return out
    # Bytes between words are white space, which has no kind.
    shapes = np.bitwise_or.reduceat(_KINDS[data], starts)
    terms = _terms(hashes)
    for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])):
        if b > a:
            n = b - a
            kinds, counts = np.unique(terms[a:b], return_counts=True)
            out[i, :DIMENSIONS] = counts.astype(np.float32) @ vectors[kinds] / n
            out[i, DIMENSIONS:DIMENSIONS + SHAPES] = np.bincount(shapes[a:b], minlength=SHAPES) / n
            out[i, -3:] = len(kinds) / n, np.log1p(n) / 10, (terms[a + 1:b] == terms[a:b - 1]).mean() \
                if n > 1 else 0
    return out


class QualityModel:
    """A trained classifier: word vectors, scaling, two layers and a temperature."""

    def __init__(self, vectors: np.ndarray, x: np.ndarray, y: np.ndarray, seed: int = 0):
        self.vectors = vectors
        self.prior = float(y.mean()) if len(y) else 0.5
        self.trained = bool(len(y) >= 10 and 0 < self.prior < 1)
        if not self.trained:
            return
        rng = np.random.default_rng(seed)
        order = rng.permutation(len(y))
        held, used = order[:max(2, len(y) // 5)], order[max(2, len(y) // 5):]
        self.mean, self.scale = x[used].mean(axis=0), x[used].std(axis=0) + 1e-3
        x = (x - self.mean) / self.scale
        self.w1 = rng.normal(0, x.shape[1] ** -0.5, (x.shape[1], HIDDEN)).astype(np.float32)
        self.b1, self.b2 = np.zeros(HIDDEN, np.float32), np.zeros(1, np.float32)
        self.w2 = rng.normal(0, HIDDEN ** -0.5, HIDDEN).astype(np.float32)
        self._fit(x[used], y[used], rng)
        self.temperature = self._calibrate(self._logits(x[held]), y[held])

    def _logits(self, x: np.ndarray) -> np.ndarray:
        return np.maximum(x @ self.w1 + self.b1, 0) @ self.w2 + self.b2

    def _fit(self, x: np.ndarray, y: np.ndarray, rng: np.random.Generator) -> None:
        """Adam on the log loss, with both classes weighing the same in total."""
        names = ("w1", "b1", "w2", "b2")
        first, second = ({n: np.zeros_like(getattr(self, n)) for n in names} for _ in range(2))
        step = 0
        for _ in range(EPOCHS):
            order = rng.permutation(len(y))
            for k in range(0, len(y), BATCH):
                rows = order[k:k + BATCH]
                step += 1
                hidden = np.maximum(x[rows] @ self.w1 + self.b1, 0)
                error = (_sigmoid(hidden @ self.w2 + self.b2) - y[rows]).astype(np.float32) / len(rows)
                back = np.outer(error, self.w2) * (hidden > 0)
                slopes = {"w1": x[rows].T @ back + 1e-4 * self.w1, "b1": back.sum(axis=0),
                          "w2": hidden.T @ error + 1e-4 * self.w2, "b2": error.sum(keepdims=True)}
                for n, g in slopes.items():
                    first[n] = 0.9 * first[n] + 0.1 * g
                    second[n] = 0.999 * second[n] + 0.001 * g * g
                    rate = 0.003 * np.sqrt(1 - 0.999 ** step) / (1 - 0.9 ** step)
                    setattr(self, n, getattr(self, n) - rate * first[n] / (np.sqrt(second[n]) + 1e-8))

    @staticmethod
    def _calibrate(logits: np.ndarray, y: np.ndarray) -> float:
        """The temperature of least log loss on documents kept out of training."""
        def loss(t: float) -> float:
            p = np.clip(_sigmoid(logits / t), 1e-6, 1 - 1e-6)
            return -float(np.mean(np.where(y == 1, np.log(p), np.log(1 - p))))
        return min(np.geomspace(0.25, 8, 41), key=loss)

    def score(self, texts: list[bytes]) -> np.ndarray:
        """Probability of quality label 1 for each text; the labels' mean if there was nothing to learn."""
        if not self.trained:
            return np.full(len(texts), self.prior)
        x = (features(texts, self.vectors) - self.mean) / self.scale
        return _sigmoid(self._logits(x) / self.temperature).astype(np.float64)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def draw_labelled(docs: DataFrame, labels: DataFrame, label: str = "quality", text: str = "text",
                  rows: int = TRAINING_ROWS, doc_id: str = "doc_id") -> DataFrame:
    """Texts and labels of about ``rows`` documents that ``labels`` (``doc_id`` and label) covers.

    They are drawn by a hash of the text, and copies with the same label count once. Labels meet only
    these hashes. The texts of the few documents drawn are then picked out where they are read.
    """
    checkpoint_root(docs.sparkSession)
    digest = F.xxhash64(F.coalesce(F.col(text), F.lit("")))
    known = labels.where(F.col(label).isin(0, 1)).select(doc_id, label)
    different = (docs.select(doc_id, digest.alias("_digest")).join(known, doc_id)
                 .groupBy("_digest", label).agg(F.min(doc_id).alias(doc_id)).checkpoint())
    share = min(1.0, rows / max(1, different.count()))
    drawn = different.where(F.pmod("_digest", F.lit(1_000_000)) < int(share * 1_000_000))
    return docs.select(doc_id, text).join(F.broadcast(drawn), doc_id).where(
        digest == F.col("_digest")).select(text, label)


def train_quality_model(labelled: DataFrame, label: str = "quality", text: str = "text",
                        rows: int = TRAINING_ROWS, corpus: DataFrame | None = None,
                        drawn: bool = False) -> QualityModel:
    """Learn from about ``rows`` labelled documents, drawn by a hash of their text.

    Rows whose label is not 0 or 1 are ignored; null text counts as empty. Copies with the same label
    count once. Rows that :func:`draw_labelled` has chosen are ``drawn`` and all used. Word vectors
    need no labels and come from all of ``corpus``, by default the labelled documents. They are
    summed in the tasks. What reaches the driver is bounded by ``rows`` and the number of terms.
    """
    vectors = word_vectors(labelled if corpus is None else corpus, text)
    known = labelled.where(F.col(label).isin(0, 1)).select(
        F.coalesce(F.col(text), F.lit("")).alias("text"), F.col(label).cast("double").alias("y"))
    if not drawn:
        different = known.select(F.xxhash64("text"), "y").distinct().count()
        share = min(1.0, rows / max(1, different))
        known = known.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < int(share * 1_000_000))

    def featurise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, 0):
            x = features(texts_of(batch.column(0)), vectors)
            yield pa.RecordBatch.from_arrays(
                [pa.array([row.tobytes() for row in x], pa.binary()), batch.column(1)], ["x", "y"])

    learned = known.dropDuplicates(["text", "y"]).mapInArrow(featurise, "x binary, y double").toArrow()
    x = np.frombuffer(b"".join(learned["x"].to_pylist()), np.float32).reshape(
        -1, DIMENSIONS + SHAPES + 3)
    order = np.lexsort(x.T[-8:])  # the same order on every run, whatever the tasks' order
    return QualityModel(vectors, x[order], learned["y"].to_numpy()[order])


def score_quality(docs: DataFrame, model: QualityModel, text: str = "text") -> DataFrame:
    """Add ``quality_score``, the probability of quality label 1. Null text counts as empty."""
    docs = docs.drop("quality_score")
    names = [f"c{i}" for i in range(len(docs.columns))]
    at = docs.columns.index(text)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, at):
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(model.score(texts_of(batch.column(at))), pa.float64())],
                [*names, "quality_score"])

    schema = ", ".join(f"{n} {f.dataType.simpleString()}" for n, f in zip(names, docs.schema))
    return docs.toDF(*names).mapInArrow(score, schema + ", quality_score double").toDF(
        *docs.columns, "quality_score")
