"""Vectorised word hashing for the operators that work on Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are scanned in chunks of about this many bytes, which bounds a task's memory.
CHUNK_BYTES = 1 << 21


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on every other."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _random(n: int, seed: int) -> np.ndarray:
    return mix(np.arange(1, n + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
               + np.uint64(seed)) | np.uint64(1)


def chunks(batches: Iterator[pa.RecordBatch], text: int) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``CHUNK_BYTES`` of column ``text``, one row at least."""
    for batch in batches:
        if not batch.num_rows:
            continue
        lengths = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(
            zero_copy_only=False)
        ends = np.cumsum(lengths)
        start = 0
        while start < batch.num_rows:
            base = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, base + CHUNK_BYTES, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def hash_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words of several texts: ``(hashes, bounds, starts, data)``.

    Words are runs of bytes other than space and U+0009 to U+000D. Text *i* has the words
    ``bounds[i]:bounds[i + 1]``; ``starts`` are their places in ``data``, the joined bytes.
    A word's hash depends on its bytes alone.
    """
    raw = b"\n".join(texts) + b"\n"
    data = np.frombuffer(raw, np.uint8)
    inside = (data > 32) | (data < 9) | ((data > 13) & (data < 32))
    edges = np.flatnonzero(np.diff(np.concatenate(([False], inside)).view(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    offsets = np.concatenate(([0], np.cumsum([len(t) + 1 for t in texts])))
    bounds = np.searchsorted(starts, offsets)
    if not len(starts):
        return np.zeros(0, np.uint64), bounds, starts, data
    lengths = ends - starts
    weights = _random(int(lengths.max()), 17)
    first = np.cumsum(lengths) - lengths
    place = np.arange(int(lengths.sum())) - np.repeat(first, lengths)
    values = _random(256, 3)[data[inside]] * weights[place]
    return mix(np.add.reduceat(values, first)), bounds, starts, data


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash for every ``size`` consecutive words; it has ``size - 1`` fewer elements."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for k, factor in enumerate(_random(size, 101)):
        total += hashes[k:k + n] * factor
    return mix(total)


def texts_of(column: pa.Array) -> list[bytes]:
    """A string column's values as UTF-8 bytes; null gives no bytes."""
    return [t or b"" for t in column.cast(pa.large_binary()).to_pylist()]
