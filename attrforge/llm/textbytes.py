"""Whole texts as one byte buffer, with hashes of any substring.

Tasks that look at every byte of every text work on packs: a few hundred texts
laid end to end in one numpy array, so that each step is one vectorised pass.
A pack holds about ``PACK_BYTES`` bytes; a longer text gets a pack of its own.

Substring hashes are polynomials modulo 2**64 taken from prefix sums. Callers
compare at most a few hundred bytes by hash, or check the bytes themselves.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

PACK_BYTES = 1 << 18
BASE = 0x9E3779B97F4A7C15
MIXER = np.uint64(0xD6E8FEB86659FD93)
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def _grow_powers(n: int) -> None:
    global _powers, _inverses
    if len(_powers) < n:
        size = max(n, 4 * PACK_BYTES)
        for name, factor in (("_powers", BASE), ("_inverses", pow(BASE, -1, 1 << 64))):
            steps = np.full(size, factor, np.uint64)
            steps[0] = 1
            globals()[name] = np.multiply.accumulate(steps)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    values = (values ^ (values >> np.uint64(32))) * MIXER
    values = (values ^ (values >> np.uint64(32))) * MIXER
    return values ^ (values >> np.uint64(32))


class PrefixHashes:
    """Prefix sums of a buffer that give the hash of any substring at once."""

    def __init__(self, data: np.ndarray):
        _grow_powers(len(data) + 1)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers[:len(data)], out=self._sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of the substrings from ``start`` up to ``end`` (not included)."""
        return (self._sums[end] - self._sums[start]) * _inverses[start]

    def sliding(self, width: int) -> np.ndarray:
        """Hash of every substring of ``width`` bytes, by start."""
        n = max(0, len(self._sums) - width)
        return (self._sums[width:] - self._sums[:n]) * _inverses[:n]


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string or binary column and its n + 1 offsets; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def packs(column: pa.Array | pa.ChunkedArray,
          limit: int = PACK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string column into packs: (first row, bytes, offsets of its texts)."""
    if len(column) == 0:
        return
    data, offsets = text_bytes(column)
    first = 0
    while first < len(offsets) - 1:
        last = int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1
        last = max(last, first + 1)
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text number of each word: a run without spaces or bytes 9 to 13."""
    inside = np.ones(len(data) + 2, np.bool_)
    inside[0] = inside[-1] = False
    inside[1:-1] = (data != 32) & ((data < 9) | (data > 13))
    starts = np.flatnonzero(inside[1:-1] & ~inside[:-2])
    ends = np.flatnonzero(inside[1:-1] & ~inside[2:]) + 1
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    cuts = np.unique(cuts[inside[cuts] & inside[cuts + 1]])
    if len(cuts):
        starts = np.sort(np.concatenate([starts, cuts]))
        ends = np.sort(np.concatenate([ends, cuts]))
    return starts, ends, np.searchsorted(offsets, starts, "right") - 1


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """The buffer with A-Z in lower case."""
    return data + ((data >= 65) & (data <= 90)).astype(np.uint8) * np.uint8(32)


def ranges(starts: Sequence[int] | np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All positions of many ranges, end to end."""
    lengths = np.asarray(lengths, np.int64)
    total = int(lengths.sum())
    before = np.cumsum(lengths) - lengths
    return np.arange(total) + np.repeat(np.asarray(starts, np.int64) - before, lengths)
