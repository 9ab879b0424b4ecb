"""Packing of tokenized documents into training sequences of a fixed length.

Pieces are dealt at random to groups that one task packs: best fit first, longest piece
first, then a local search over the sequences that still have room. It moves a piece, or
exchanges one piece against one or two others, whenever that makes the fuller sequence
fuller still; the sum of squared fills grows with each step until sequences run empty.
The few sequences left half full in each group are packed again together.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attrforge.llm.storage import stored
from attrforge.llm.word_tokens import encoded

GROUP_ROWS = 20_000
ROUNDS = 3


def best_fit(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Bins of item numbers: each item, longest first, goes where it leaves the least room."""
    rooms: dict[int, list[int]] = defaultdict(list)
    open_rooms = 0
    bins: list[list[int]] = []
    sizes = lengths.tolist()
    for item in np.argsort(-lengths, kind="stable").tolist():
        size = sizes[item]
        fitting = open_rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            at = rooms[room].pop()
            if not rooms[room]:
                open_rooms ^= 1 << room
        else:
            room, at = capacity, len(bins)
            bins.append([])
        bins[at].append(item)
        left = room - size
        if not rooms[left]:
            open_rooms |= 1 << left
        rooms[left].append(at)
    return bins


class _Stock:
    """Items that lie in bins emptier than the one being filled, by length."""

    def __init__(self, bins: list[list[int]], sizes: list[int]):
        self._sizes, self._items = sizes, defaultdict(list)
        self.bin_of, self._count, self._present = {}, defaultdict(int), 0
        for number, items in enumerate(bins):
            for item in items:
                self.put(item, number)

    def put(self, item: int, number: int) -> None:
        size = self._sizes[item]
        self.bin_of[item] = number
        self._items[size].append(item)
        self._count[size] += 1
        self._present |= 1 << size

    def take(self, size: int) -> int:
        """One item of a length; items that were dropped meanwhile are passed over."""
        item = self._items[size].pop()
        while item not in self.bin_of:
            item = self._items[size].pop()
        self.drop(item)
        return item

    def drop(self, item: int) -> None:
        size = self._sizes[item]
        self._count[size] -= 1
        if not self._count[size]:
            self._present ^= 1 << size
        self.left = self.bin_of.pop(item)

    def longest(self, most: int) -> int:
        """The greatest length up to ``most`` that is in stock, 0 if there is none."""
        return max(0, (self._present & ((2 << most) - 1)).bit_length() - 1)

    def has(self, one: int, other: int) -> bool:
        return one != other or self._count[one] > 1


def _exchanges(own: list[int], room: int, stock: _Stock):
    """Ways to fill a bin further: lengths that leave it and lengths that come in from the stock.

    What leaves always fits where the first of those that come in was.
    """
    yield (), (stock.longest(room),)
    for a in own:
        yield (a,), (stock.longest(a + room),)
    for i, a in enumerate(own):
        for b in own[i:]:
            if b != a or own.count(a) > 1:
                yield (a, b), (stock.longest(a + b + room),)
    for a in own:
        first = stock.longest(a + room)
        while first > a:
            second = stock.longest(a + room - first)
            if second and stock.has(first, second):
                yield (a,), (first, second)
            first = stock.longest(first - 1)


def _fill_up(bins: list[list[int]], sizes: list[int], capacity: int) -> bool:
    """Fill each bin, the fullest first, from emptier ones. True if anything moved."""
    bins.sort(key=lambda b: -sum(sizes[i] for i in b))
    stock, moved = _Stock(bins, sizes), False
    for number, items in enumerate(bins):
        for item in items:
            stock.drop(item)
        room = capacity - sum(sizes[i] for i in items)
        while room:
            gain, leave, come = 0, (), ()
            own = sorted(sizes[i] for i in items)
            own = [size for k, size in enumerate(own) if own[max(0, k - 2):k] != [size, size]]  # two of a length will do
            for out, into in _exchanges(own, room, stock):
                if into[0] and sum(into) - sum(out) > gain:
                    gain, leave, come = sum(into) - sum(out), out, into
                    if gain == room:
                        break
            if not gain:
                break
            taken = []
            for size in come:
                taken.append(item := stock.take(size))
                bins[stock.left].remove(item)
                place = stock.left if len(taken) == 1 else place
            for size in leave:
                item = next(i for i in items if sizes[i] == size)
                items.remove(item)
                bins[place].append(item)
                stock.put(item, place)
            items += taken
            room, moved = room - gain, True
    bins[:] = [items for items in bins if items]
    return moved


def local_search(bins: list[list[int]], lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Exchange items between bins with room as long as that makes fuller ones fuller still.

    Each exchange raises the sum of squared fills, and bins run empty on the way. The search ends when
    no exchange is left or the bins are as few as their contents allow.
    """
    fewest, sizes = -(-int(lengths.sum()) // capacity), lengths.tolist()
    full = [b for b in bins if sum(sizes[i] for i in b) == capacity]
    under = [list(b) for b in bins if sum(sizes[i] for i in b) < capacity]
    while len(full) + len(under) > fewest and _fill_up(under, sizes, capacity):
        full += [b for b in under if sum(sizes[i] for i in b) == capacity]
        under = [b for b in under if sum(sizes[i] for i in b) < capacity]
    return full + under


def _pack(capacity: int, round_no: int, last: bool):
    def pack(table: pa.Table) -> pa.Table:
        lengths = table["length"].to_numpy()
        group = int(table["group"][0].as_py())
        bins = local_search(best_fit(lengths, capacity), lengths, capacity)
        order = np.array([i for b in bins for i in b], np.int64)
        number = np.repeat(np.arange(len(bins)), [len(b) for b in bins])
        ends = np.cumsum(lengths[order])
        first = np.concatenate([[0], np.flatnonzero(np.diff(number)) + 1])
        offset = ends - lengths[order] - np.repeat((ends - lengths[order])[first], [len(b) for b in bins])
        fill = np.array([lengths[b].sum() for b in bins])
        done = (fill >= capacity * 0.98)[number] | last
        return (table.take(pa.array(order)).drop_columns(["group"])
                .append_column("sequence_id", pa.array(((round_no << 56) + (group << 24) + number).astype(np.int64)))
                .append_column("offset", pa.array(offset.astype(np.int64))).append_column("done", pa.array(done)))
    return pack


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add sequence_id and offset to ``pieces``, whose column length is 1 to ``capacity``.

    Every piece is placed once, whole and without gaps. Repeated rows are pieces of their own.
    """
    taken = {"sequence_id", "offset", "done", "group"} & set(pieces.columns)
    if taken:
        raise ValueError(f"pieces already has {sorted(taken)}")
    columns = pieces.columns
    packed, rest = [], stored(pieces, "pieces")
    for round_no in range(ROUNDS):
        groups = rest.count() // GROUP_ROWS + 1
        last = groups == 1 or round_no == ROUNDS - 1
        schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in rest.select(columns).schema),
                            "sequence_id long, offset long, done boolean"])
        result = stored(rest.select(*columns, F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups)).alias("group"))
                        .groupBy("group").applyInArrow(_pack(capacity, round_no, last), schema), "packed")
        packed.append(result.where("done").drop("done"))
        if last:
            break
        rest = result.where("not done").select(*columns)
    out = packed[0]
    for more in packed[1:]:
        out = out.unionByName(more)
    return out


def cut_documents(docs: DataFrame, tokenizer: str, end_id: int, capacity: int) -> DataFrame:
    """Tokenize whole texts and cut those longer than ``capacity`` into pieces.

    Returns one row per piece: doc_id, piece (from 0), start (ids of the document before it),
    length and ids_crc32 (of the ids as little-endian 32-bit integers).
    """
    from zlib import crc32

    def cut(batches):
        for batch, ids, offsets in encoded(batches, tokenizer, end_id):
            sizes = np.diff(offsets)
            counts = -(-sizes // capacity)
            row = np.repeat(np.arange(len(sizes)), counts)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
            start = piece * capacity
            length = np.minimum(sizes[row] - start, capacity)
            data = memoryview(ids.astype("<u4").tobytes())
            sums = [crc32(data[4 * a:4 * b]) for a, b in zip(
                (offsets[row] + start).tolist(), (offsets[row] + start + length).tolist(), strict=True)]
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"].take(pa.array(row)), "piece": piece.astype(np.int32), "start": start,
                "length": length, "ids_crc32": pa.array(sums, pa.int64())})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        cut, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long")


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = 4096) -> DataFrame:
    """Pack all documents into as few sequences of ``capacity`` ids as the search finds.

    Needs doc_id and text. A document is its ids and ``end_id``; only longer ones are cut. A null
    or empty text is the end id alone, repeated rows are packed each, and an empty table gives
    an empty result.
    """
    return pack_pieces(cut_documents(docs, tokenizer, end_id, capacity), capacity)
