"""Sorted Arrow batches regrouped so that no group is cut in two."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def whole_groups(batches: Iterable[pa.RecordBatch], key: str, max_rows: int = 20_000) -> Iterator[pa.Table]:
    """Join sorted batches into tables of about ``max_rows`` rows that hold whole groups.

    Rows must arrive sorted by ``key`` (a number without nulls). A group larger than
    ``max_rows`` comes as one table, so callers bound their groups beforehand.
    """
    kept: list[pa.RecordBatch] = []
    rows = 0
    for batch in batches:
        for start in range(0, batch.num_rows, max_rows):
            part = batch.slice(start, max_rows)
            kept.append(part)
            rows += part.num_rows
            if rows < max_rows:
                continue
            table = pa.Table.from_batches(kept)
            keys = table[key].to_numpy()
            cut = int(np.searchsorted(keys, keys[-1], "left"))
            if cut:
                yield table.slice(0, cut)
                kept = table.slice(cut).to_batches()
                rows -= cut
    if rows:
        yield pa.Table.from_batches(kept)


def group_starts(keys: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins, with the length at the end."""
    return np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]]).astype(np.int64)
