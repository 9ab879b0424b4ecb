"""Sorting suffixes of a buffer by comparing hashes instead of bytes.

Two suffixes are compared by the length of their common beginning, found by
binary search over prefix hashes: about nine hash comparisons for 400 bytes.
The sort is a bottom-up mergesort whose merges run for all buckets at once; an
element's new place is its place in its own run plus its rank in the other run.
"""

from __future__ import annotations

import numpy as np

from attrforge.llm.textbytes import PrefixHashes


def common_length(hashes: PrefixHashes, a: np.ndarray, b: np.ndarray, length: int) -> np.ndarray:
    """Bytes that the suffixes at ``a`` and ``b`` have in common, ``length`` at most."""
    low = np.full(len(a), length, np.int64)
    differ = np.flatnonzero(hashes.of(a, a + length) != hashes.of(b, b + length))
    if len(differ):
        x, y = a[differ], b[differ]
        least, most = np.zeros(len(x), np.int64), np.full(len(x), length, np.int64)
        for _ in range(length.bit_length()):
            middle = (least + most) >> 1
            same = hashes.of(x, x + middle) == hashes.of(y, y + middle)
            least = np.where(same, middle, least)
            most = np.where(same, most, middle)
        low[differ] = least
    return low


def sort_suffixes(data: np.ndarray, hashes: PrefixHashes, suffixes: np.ndarray,
                  bounds: np.ndarray, length: int) -> np.ndarray:
    """Order that sorts the suffixes inside each bucket by their first ``length`` bytes.

    ``bounds`` holds where each bucket begins, and the number of suffixes at the end.
    Every suffix has at least ``length`` bytes; equal ones keep their order.
    """
    sizes = np.diff(bounds)
    order = np.arange(len(suffixes))
    width = 1
    while len(sizes) and width < sizes.max():
        large = np.flatnonzero(sizes > width)
        size = np.repeat(sizes[large], sizes[large])
        first = np.repeat(bounds[:-1][large], sizes[large])
        local = np.arange(len(first)) - np.repeat(np.cumsum(sizes[large]) - sizes[large], sizes[large])
        own = local // width * width
        pair = local // (2 * width) * (2 * width)
        left = own == pair
        other = np.where(left, np.minimum(pair + width, size), pair)
        least, most = other.copy(), np.minimum(other + width, size)
        here = suffixes[order[first + local]]
        open_ = np.flatnonzero(least < most)
        while len(open_):
            middle = (least[open_] + most[open_]) >> 1
            there, me = suffixes[order[first[open_] + middle]], here[open_]
            same = common_length(hashes, there, me, length)
            whole = same == length
            same = np.minimum(same, length - 1)
            before = np.where(whole, ~left[open_], data[there + same] < data[me + same])
            least[open_] = np.where(before, middle + 1, least[open_])
            most[open_] = np.where(before, most[open_], middle)
            open_ = open_[least[open_] < most[open_]]
        moved = np.empty(len(first), np.int64)
        target = first + pair + (local - own) + (least - other)
        moved[:] = order[first + local]
        order[target] = moved
        width *= 2
    return order
