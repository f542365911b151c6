"""Encoding text with a SentencePiece vocabulary, by suffix-array matching, and decoding it."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from infolens.llm.word_hashes import chunks

BAR = "▁"  # stands for a space in pieces
# A unit is what pieces never reach beyond: a run of spaces with the text up to the next.
_UNIT = re.compile(f"{BAR}+[^{BAR}]*|[^{BAR}]+")
# Characters indexed at once, and units whose pieces a task remembers.
INDEX_CHARS, REMEMBERED = 1 << 20, 1 << 19
# Units with more characters are merged with a heap.
LONG_UNIT = 256
_NONE = np.iinfo(np.int32).max


@dataclass
class Pieces:
    """A vocabulary. ``rank`` orders merges: lower first; special pieces have none."""

    text: list[str]
    rank: np.ndarray
    data: list[bytes]
    first_byte: int

    @property
    def longest(self) -> int:
        return max(len(t) for t in self.text if t)


def load_pieces(path: str) -> Pieces:
    """Read a SentencePiece model of kind BPE with byte fallback.

    Only this process needs the file and the ``sentencepiece`` package.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    n = len(model)
    plain = [not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)) for i in range(n)]
    text = [model.id_to_piece(i) if plain[i] else "" for i in range(n)]
    first_byte = next(i for i in range(n) if model.is_byte(i))
    data = [bytes([i - first_byte]) if model.is_byte(i) else t.replace(BAR, " ").encode()
            for i, t in enumerate(text)]
    scores = np.array([model.get_score(i) if plain[i] else -np.inf for i in range(n)])
    _, rank = np.unique(-scores, return_inverse=True)
    return Pieces(text, rank.astype(np.int32), data, first_byte)


class Encoder:
    """Encodes units, each distinct one once."""

    def __init__(self, pieces: Pieces):
        self.pieces, self.width = pieces, pieces.longest
        alphabet = sorted({c for t in pieces.text for c in t})
        self.codes = {c: i + 1 for i, c in enumerate(alphabet)}
        used = [i for i, t in enumerate(pieces.text) if t]
        self.ids = np.array(used, np.int32)
        self.lengths = np.array([len(pieces.text[i]) for i in used])
        self.table = np.zeros((len(used), self.width), np.int32)
        for row, i in enumerate(used):
            self.table[row, :self.lengths[row]] = [self.codes[c] for c in pieces.text[i]]
        self._forget()

    def _forget(self) -> None:
        """Start without known units. A known unit has a number ``k``; its pieces are
        ``found[bounds[k]:bounds[k + 1]]``."""
        self.known: dict[str, int] = {}
        self.found, self.bounds = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of all texts and their bounds: text ``i`` has ``ids[bounds[i]:bounds[i + 1]]``.

        Null and empty texts have none.
        """
        units = [_UNIT.findall(BAR + t.replace(" ", BAR)) if t else [] for t in texts]
        every = list(chain.from_iterable(units))
        new = set(every) - self.known.keys()
        if len(self.known) + len(new) > REMEMBERED:
            self._forget()
            new = set(every)
        batch, size = [], 0
        for unit in sorted(new):
            batch.append(unit)
            size += len(unit) + 1
            if size >= INDEX_CHARS:
                self._learn(batch)
                batch, size = [], 0
        if batch:
            self._learn(batch)
        number = np.fromiter(map(self.known.__getitem__, every), np.int64, len(every))
        first = self.bounds[number]
        ends = np.concatenate(([0], np.cumsum(self.bounds[number + 1] - first)))
        place = np.arange(ends[-1]) + np.repeat(first - ends[:-1], np.diff(ends))
        return self.found[place], ends[np.cumsum([0, *map(len, units)])]

    def _learn(self, units: list[str]) -> None:
        ids, counts = self._encode_units(units)
        self.known.update(zip(units, range(len(self.known), len(self.known) + len(units))))
        self.bounds = np.concatenate((self.bounds, len(self.found) + np.cumsum(counts)))
        self.found = np.concatenate((self.found, ids))

    def _edges(self, codes: np.ndarray) -> np.ndarray:
        """``edges[k, i]``: the id of the piece of ``k + 1`` characters that starts at ``i``, or -1.

        A suffix array orders the text's places by what follows, as far as a piece can
        reach. Each piece's occurrences are then one range of it, found by binary search.
        """
        n, width = len(codes), self.width
        padded = np.concatenate((codes, np.zeros(width, codes.dtype)))
        order = padded.astype(np.int64)
        reach = 1
        while reach < width:
            ahead = np.concatenate((order[reach:], np.zeros(reach, np.int64)))
            _, order = np.unique(order * (int(order.max()) + 1) + ahead, return_inverse=True)
            reach *= 2
        suffixes = np.argsort(order[:n], kind="stable")
        columns, rows = np.arange(width), np.arange(len(self.ids))
        inside = columns < self.lengths[:, None]

        def bound(after: bool) -> np.ndarray:
            low, high = np.zeros(len(rows), np.int64), np.full(len(rows), n)
            while (active := low < high).any():
                middle = (low + high) // 2
                at = suffixes[np.minimum(middle, n - 1)]
                differ = np.where(inside, padded[at[:, None] + columns] - self.table, 0)
                sign = differ[rows, (differ != 0).argmax(axis=1)]
                right = active & ((sign <= 0) if after else (sign < 0))
                low = np.where(right, middle + 1, low)
                high = np.where(active & ~right, middle, high)
            return low

        first, last = bound(False), bound(True)
        edges = np.full((width, n + width), -1, np.int32)
        for row in np.flatnonzero(last > first):
            edges[self.lengths[row] - 1, suffixes[first[row]:last[row]]] = self.ids[row]
        return edges

    def _merge_long(self, edges: np.ndarray, first: int, last: int) -> tuple[np.ndarray, np.ndarray]:
        """Starts and lengths of the pieces of one long unit, from a heap of possible merges.

        The rounds for short units make one merge each, which would take time with the square of
        a unit's length.
        """
        n = last - first
        length, before = [1] * n, list(range(-1, n - 1))
        heap: list[tuple[int, int, int]] = []

        def offer(at: int) -> None:
            after = at + length[at]
            if after < n and (size := length[at] + length[after]) <= self.width:
                piece = edges[size - 1, first + at]
                if piece >= 0 and (rank := self.pieces.rank[piece]) < _NONE:
                    heappush(heap, (int(rank), at, size))

        for at in range(n):
            offer(at)
        while heap:
            _, at, size = heappop(heap)
            after = at + length[at]
            # A merge offered before one of its pieces changed no longer fits.
            if not length[at] or after >= n or length[at] + length[after] != size:
                continue
            length[at], length[after] = size, 0
            if at + size < n:
                before[at + size] = at
                offer(at)
            if before[at] >= 0:
                offer(before[at])
        sizes = np.array(length)
        start = np.flatnonzero(sizes)
        return start + first, sizes[start]

    def _encode_units(self, units: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Merge neighbouring pieces in each unit, best rank first, leftmost if equal.

        Returns the pieces' ids, unit after unit, and how many each unit has.
        """
        joined = "".join(u + "\n" for u in units)  # a line end is no piece, so none spans units
        points = np.frombuffer(joined.encode("utf-32-le", "replace"), np.uint32)
        kinds, place = np.unique(points, return_inverse=True)
        codes = np.array([self.codes.get(chr(c), len(self.codes) + 1) for c in kinds], np.int32)[place]
        edges = self._edges(codes)
        ends = np.cumsum([len(u) + 1 for u in units]) - 1
        owner = np.repeat(np.arange(len(units)), np.diff(ends, prepend=-1))
        live = np.ones(len(codes), bool)
        live[ends] = False
        done = []
        for k in np.flatnonzero(np.diff(ends, prepend=-1) > LONG_UNIT):
            first = ends[k - 1] + 1 if k else 0
            done.append(self._merge_long(edges, int(first), int(ends[k])))
            live[first:ends[k]] = False
        start = np.flatnonzero(live)
        unit = owner[start]
        while len(start):
            # The end of a piece is the next one's start, or the unit's end.
            end = np.append(start[1:], 0)
            last = np.append(unit[1:] != unit[:-1], True)
            end[last] = ends[unit[last]]
            length = np.append(end[1:], 0) - start
            fits = ~last & (length <= self.width)
            merged = np.where(fits, edges[np.where(fits, length, 1) - 1, start], -1)
            rank = np.where(merged >= 0, self.pieces.rank[merged], _NONE)
            heads = np.flatnonzero(np.diff(unit, prepend=-1))
            best = np.minimum.reduceat(rank, heads)
            sizes = np.diff(np.append(heads, len(start)))
            settled = np.repeat(best == _NONE, sizes)
            done.append((start[settled], end[settled] - start[settled]))
            hits = np.flatnonzero((rank == np.repeat(best, sizes)) & ~settled)
            hits = hits[np.diff(unit[hits], prepend=-1) != 0]
            keep = ~settled
            keep[hits + 1] = False
            start, unit = start[keep], unit[keep]
        start, length = (np.concatenate(c) for c in zip(*done))
        order = np.argsort(start)
        start, length = start[order], length[order]
        ids = edges[length - 1, start]
        # Characters without a piece are spelt in bytes.
        counts = np.ones(len(ids), np.int64)
        unknown = np.flatnonzero(ids < 0)
        spelt = [chr(points[start[i]]).encode("utf-8", "replace") for i in unknown]
        counts[unknown] = [len(s) for s in spelt]
        out = np.repeat(ids, counts)
        if spelt:
            out[out < 0] = np.frombuffer(b"".join(spelt), np.uint8) + self.pieces.first_byte
        per_unit = np.bincount(owner[start], weights=counts, minlength=len(units)).astype(np.int64)
        return out.astype(np.int32), per_unit


def decode(ids: np.ndarray, pieces: Pieces) -> str:
    """The text of piece ids, without the space that encoding puts in front."""
    text = b"".join([pieces.data[i] for i in ids.tolist()]).decode("utf-8", "replace")
    return text[1:] if text.startswith(" ") else text


def encode_documents(docs: DataFrame, pieces: Pieces, text: str = "text") -> DataFrame:
    """Add ``piece_ids`` (array of int) and ``round_trip`` (decoding them gives the text back).

    Ids equal those of the model's own encoder. Null and empty texts have no ids. A text
    that holds U+2581, which pieces use for the space, does not come back unchanged. Columns
    of the new names are replaced.
    """
    docs = docs.drop("piece_ids", "round_trip")
    names = [f"c{i}" for i in range(len(docs.columns))]
    at = docs.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(pieces)
        for batch in chunks(batches, at):
            texts = batch.column(at).to_pylist()
            found, bounds = encoder.encode(texts)
            same = [decode(found[a:b], pieces) == (t or "")
                    for a, b, t in zip(bounds, bounds[1:], texts)]
            ids = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(found))
            yield pa.RecordBatch.from_arrays([*batch.columns, ids, pa.array(same)],
                                             [*names, "piece_ids", "round_trip"])

    schema = ", ".join(f"{n} {f.dataType.simpleString()}" for n, f in zip(names, docs.schema))
    return docs.toDF(*names).mapInArrow(
        run, schema + ", piece_ids array<int>, round_trip boolean").toDF(
        *docs.columns, "piece_ids", "round_trip")
