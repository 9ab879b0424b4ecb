"""Packing of documents into training windows while they are being tokenized.

Each document goes into an open window at once. Windows are kept by their level, the number of ids
they hold, and a document moves one from its level to a higher one. It takes the level that leaves
the smallest sum of squared numbers of open windows over all levels: that keeps all levels in
stock, so that most later documents find a window which they fill exactly.

Windows that are still open at the end are laid end to end and cut anew, so nothing is padded.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type

from attrforge.llm.word_tokens import encoded

MOST_OPEN = 4096
ROWS_AT_ONCE = 5000
PLACED = "start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


class Piece(NamedTuple):
    """Ids of a document from ``start`` on, and the number of all its ids."""

    doc_id: int | None
    start: int
    ids: np.ndarray
    doc_tokens: int


Window = list[Piece]


def cut_anew(pieces: Iterable[Piece], sizes: Iterable[int]) -> Iterator[Window]:
    """Lay pieces end to end and cut them into windows of the given sizes."""
    rest = iter(pieces)
    piece = None
    for size in sizes:
        window: Window = []
        while size:
            piece = piece or next(rest)
            part = piece.ids[:size]
            window.append(piece._replace(ids=part))
            size -= len(part)
            piece = piece._replace(start=piece.start + len(part), ids=piece.ids[len(part):]) if len(part) < len(piece.ids) else None
        yield window


class WindowPacker:
    """Places documents into windows of ``size`` ids and hands out each window once it is full."""

    def __init__(self, size: int):
        self.size = size
        self.open: dict[int, list[Window]] = defaultdict(list)
        self.n_open = 0
        # What one more window adds to the sum of squares at a level, and what one less takes off.
        # A new window leaves level 0, which costs nothing; neither does a full one.
        self._more = np.ones(size + 1)
        self._more[size] = 0
        self._less = np.full(size + 1, -np.inf)
        self._less[0] = 0

    def _change(self, level: int, by: int) -> None:
        if 0 < level < self.size:
            self.n_open += by
            count = len(self.open[level])
            self._more[level] = 2 * count + 1
            self._less[level] = 2 * count - 1 if count else -np.inf

    def _put(self, window: Window, level: int) -> None:
        self.open[level].append(window)
        self._change(level, 1)

    def _take(self, level: int) -> Window:
        window = self.open[level].pop() if level else []
        self._change(level, -1)
        return window

    def add(self, doc_id: int | None, ids: np.ndarray) -> Iterator[Window]:
        """Place a document. Only one with more ids than a window is cut, into full windows first."""
        whole = len(ids) - len(ids) % self.size
        for start in range(0, whole, self.size):
            yield [Piece(doc_id, start, ids[start:start + self.size], len(ids))]
        length = len(ids) - whole
        if not length:
            return
        growth = self._more[length:] - self._less[:self.size + 1 - length]
        level = len(growth) - 1 - int(growth[::-1].argmin())
        window = self._take(level)
        # A copy, as the window may stay open long after the batch of ids is done with.
        window.append(Piece(doc_id, whole, ids[whole:].copy(), len(ids)))
        if level + length == self.size:
            yield window
        else:
            self._put(window, level + length)
            if self.n_open > MOST_OPEN:
                yield from self.settle()

    def settle(self, last: bool = False) -> Iterator[Window]:
        """Make full windows of all open ones. What is left stays open or, at the end, goes into
        windows whose sizes are powers of two."""
        levels = [level for level in sorted(self.open, reverse=True) for _ in self.open[level]]
        pieces = [piece for level in levels for piece in self._take(level)]
        full, left = divmod(sum(levels), self.size)
        sizes = [self.size] * full
        rest = [1 << bit for bit in reversed(range(left.bit_length())) if left >> bit & 1] if last else [left] * (left > 0)
        windows = cut_anew(pieces, sizes + rest)
        yield from windows if last else islice(windows, full)
        for window in windows:
            self._put(window, left)


def _rows(windows: Iterator[Window], first_id: int, kind: pa.DataType) -> Iterator[pa.RecordBatch]:
    columns = defaultdict(list)

    def batch() -> pa.RecordBatch:
        out = pa.RecordBatch.from_pydict({"doc_id": pa.array(columns.pop("doc_id"), kind), **columns})
        columns.clear()
        return out

    for number, window in enumerate(windows, first_id):
        offset = 0
        for piece in window:
            row = (piece.doc_id, piece.start, len(piece.ids), piece.ids.astype("<u4", copy=False).tobytes(), piece.doc_tokens, number, offset)
            for name, value in zip(("doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"), row, strict=True):
                columns[name].append(value)
            offset += len(piece.ids)
        if len(columns["doc_id"]) >= ROWS_AT_ONCE:
            yield batch()
    if columns["doc_id"]:
        yield batch()


def pack_windows(docs: DataFrame, tokenizer: str, end_id: int, size: int = 1024) -> DataFrame:
    """Pack all documents into windows of ``size`` token ids, without padding.

    Needs doc_id and text; ``tokenizer`` is a file of the tokenizers library that every executor can
    read. A document is its ids and ``end_id``. Returns one row per piece: doc_id, start (ids of the
    document before it), length, ids (little-endian, 4 bytes each), doc_tokens (ids of the document),
    sequence_id and offset (its place in the window).

    Every task packs the documents it reads, in order and in one pass. All windows are full but for at
    most one of each smaller power of two per task. A null or empty text is the end id alone, repeated
    rows are packed each, and an empty table gives an empty result.
    """
    docs = docs.select("doc_id", "text")
    kind = docs.schema["doc_id"].dataType
    arrow_kind = to_arrow_type(kind)

    def pack(batches):
        from pyspark import TaskContext

        packer = WindowPacker(size)

        def windows() -> Iterator[Window]:
            for batch, ids, offsets in encoded(batches, tokenizer, end_id):
                for doc_id, start, end in zip(batch["doc_id"].to_pylist(), offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
                    yield from packer.add(doc_id, ids[start:end])
            yield from packer.settle(last=True)

        yield from _rows(windows(), TaskContext.get().partitionId() << 40, arrow_kind)

    return docs.mapInArrow(pack, f"doc_id {kind.simpleString()}, {PLACED}")
