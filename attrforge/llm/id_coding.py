"""Word-aligned packing of integers: as many as fit into each 64-bit word.

Four bits of a word select how many numbers it holds and how wide each is; a number of
more than 60 bits follows an escape word as it is. Numbers are packed in blocks, and each
block's first word is known, so that any block can be read alone and all words of one
selector are unpacked at once.
"""

from __future__ import annotations

import numpy as np

COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = 60 // COUNTS
ESCAPE = 15
BLOCK = 4096


def pack(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words that hold the numbers, and the first word of each block of ``BLOCK`` numbers."""
    n = len(numbers)
    row = BLOCK + int(COUNTS[0])  # zeros after each block let its last word reach beyond it
    padded = np.zeros((-(-n // BLOCK), row), np.uint64)
    padded[:, :BLOCK].flat[:n] = numbers
    width = np.frexp(padded.astype(float))[1].astype(np.uint8)
    choice = np.full(padded.shape, len(COUNTS) - 1, np.uint8)
    widest, count = width, 1
    for k in reversed(range(len(COUNTS) - 1)):
        while count < COUNTS[k]:  # the widest of the next ``count`` numbers
            step = min(count, int(COUNTS[k]) - count)
            widest = np.maximum(widest[:, :-step], widest[:, step:])
            count += step
        fits = widest[:, :BLOCK] <= WIDTHS[k]
        if not fits.any():
            break
        np.copyto(choice[:, :BLOCK], k, where=fits)
    padded, choice, width = padded.ravel(), choice.ravel(), width.ravel()
    steps = COUNTS[choice]
    starts = np.arange(0, len(padded), row)
    ends = starts + np.minimum(BLOCK, n - np.arange(len(starts)) * BLOCK)
    here, taken = starts, [starts]
    while len(here):
        here = here + steps[here]
        here, ends = here[here < ends], ends[here < ends]
        taken.append(here)
    at = np.sort(np.concatenate(taken))
    selector = choice[at].astype(np.uint64)
    words = selector << np.uint64(60)
    for k in np.unique(selector).astype(int).tolist():
        own = np.flatnonzero(selector == k)
        held = words[own]
        for i in range(COUNTS[k]):
            held |= padded[at[own] + i] << np.uint64(i * WIDTHS[k])
        words[own] = held
    first = np.searchsorted(at, starts)
    large = np.flatnonzero(width[at] > 60)
    if len(large):
        words[large] = np.uint64(ESCAPE) << np.uint64(60)
        words = np.insert(words, large + 1, padded[at[large]])
        first = first + np.searchsorted(large, first)
    return words, first


def unpack(words: np.ndarray, first: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` numbers of blocks whose first words are at ``first``."""
    selector = (words >> np.uint64(60)).astype(np.int64)
    raw = np.zeros(len(words) + 1, np.bool_)
    for at in np.flatnonzero(selector == ESCAPE).tolist():
        raw[at + 1] = not raw[at]
    raw = raw[:-1]
    escape = (selector == ESCAPE) & ~raw
    counts = np.where(raw | escape, 0, COUNTS[np.minimum(selector, len(COUNTS) - 1)])
    counts[raw] = 1
    before = np.cumsum(counts) - counts
    block = np.searchsorted(first, np.arange(len(words)), "right") - 1
    place = before - before[first[block]] + block * BLOCK
    end = np.minimum((block + 1) * BLOCK, n)
    out = np.zeros(n, np.uint64)
    out[place[raw]] = words[raw]
    packed = ~raw & ~escape
    for k in np.unique(selector[packed]).tolist():
        own = np.flatnonzero(packed & (selector == k))
        mask = np.uint64((1 << int(WIDTHS[k])) - 1)
        for i in range(COUNTS[k]):
            held = own[place[own] + i < end[own]]
            out[place[held] + i] = (words[held] >> np.uint64(i * WIDTHS[k])) & mask
    return out
