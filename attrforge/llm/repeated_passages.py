"""Removal of long passages that occur more than once in a corpus.

A byte goes when some string of ``length`` bytes that covers it also starts
anywhere else, in the same document or another one.

1. Every window of ``length`` bytes has an anchor: the 64-byte string inside it
   with the smallest hash. Equal windows have equal anchors at the same place,
   and one anchor serves about 170 windows in a row, so the corpus is described
   by one small row for each such stretch.
2. Stretches that occur twice in full are repeated as they stand. Only stretches
   that share their anchor with different ones are looked at byte by byte: their
   texts meet in one task, which sorts all their suffixes (``suffix_sort``) and
   finds equal windows side by side. The bytes of each match are then compared.
3. The repeated windows return to their documents, which are cut there.

An anchor shared by more than ``group_limit`` different stretches never meets in
one task: its windows are counted by hash in an ordinary aggregation instead.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attrforge.llm.batches import group_starts, whole_groups
from attrforge.llm.storage import stored
from attrforge.llm.suffix_sort import common_length, sort_suffixes
from attrforge.llm.textbytes import MIXER, PrefixHashes, mix, packs, ranges, text_bytes

ANCHOR = 64


def stretches(data: np.ndarray, offsets: np.ndarray, length: int) -> dict[str, np.ndarray]:
    """Runs of windows that share an anchor, in texts laid end to end.

    ``first`` and ``last`` are window starts, ``at`` is the anchor's place.
    """
    windows = len(data) - length + 1
    if windows < 1:
        return {k: np.zeros(0, np.int64) for k in ("first", "last", "at", "anchor", "stretch")}
    hashes = PrefixHashes(data)
    anchors = hashes.sliding(ANCHOR)
    at = (anchors * MIXER & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(anchors), dtype=np.uint64)
    span, step = length - ANCHOR + 1, 1
    while 2 * step <= span:
        at = np.minimum(at[:-step], at[step:])
        step *= 2
    at = np.minimum(at[:windows], at[span - step:span - step + windows])
    at = (at & np.uint64(0xFFFFFFFF)).astype(np.int64)
    inside = np.zeros(len(data) + 1, np.int8)
    long = np.flatnonzero(np.diff(offsets) >= length)
    np.add.at(inside, offsets[long], 1)
    np.add.at(inside, offsets[long + 1] - length + 1, -1)
    inside = np.cumsum(inside, dtype=np.int8)[:windows] > 0
    change = np.flatnonzero((at[1:] != at[:-1]) | (inside[1:] != inside[:-1])) + 1
    first = np.concatenate([[0], change])
    last = np.concatenate([change - 1, [windows - 1]])
    first, last = first[inside[first]], last[inside[first]]
    at = at[first]
    whole = hashes.of(first, last + length) ^ mix((at - first).astype(np.uint64))
    return {"first": first, "last": last, "at": at, "anchor": mix(anchors[at]).view(np.int64),
            "stretch": whole.view(np.int64)}


def repeated_windows(texts: pa.Array, anchors: np.ndarray, places: np.ndarray,
                     length: int) -> Iterator[tuple[int, int, int]]:
    """Windows that also occur in another text of the same anchor.

    ``places`` says where the anchor lies in each text. Yields (text, first window,
    last window), with windows counted from the text's beginning.
    """
    data, offsets = text_bytes(texts)
    hashes = PrefixHashes(data)
    windows = np.diff(offsets) - length + 1
    text = np.repeat(np.arange(len(windows)), windows)
    starts = ranges(offsets[:-1], windows)
    shift = starts - offsets[text] - places[text]
    group = np.cumsum(np.concatenate([[0], anchors[1:] != anchors[:-1]]))
    order = np.lexsort((text, shift, group[text]))
    text, starts, shift = text[order], starts[order], shift[order]
    bounds = group_starts(group[text] * (1 << 32) + shift)
    shared = np.repeat(np.diff(bounds) > 1, np.diff(bounds))
    text, starts = text[shared], starts[shared]
    sizes = np.diff(bounds)
    bounds = np.concatenate([[0], np.cumsum(sizes[sizes > 1])]).astype(np.int64)
    if not len(text):
        return
    order = sort_suffixes(data, hashes, starts, bounds, length)
    text, starts = text[order], starts[order]
    equal = np.zeros(len(starts), np.bool_)
    equal[1:] = common_length(hashes, starts[:-1], starts[1:], length) == length
    equal[bounds[:-1]] = False
    head = np.maximum.accumulate(np.where(equal, 0, np.arange(len(starts))))
    twin = np.flatnonzero(equal)
    pairs = np.stack([text[twin], text[head[twin]], starts[twin], starts[head[twin]]])
    pairs = pairs[:, np.lexsort((pairs[2], pairs[1], pairs[0]))]
    if not pairs.shape[1]:
        return
    joined = (np.diff(pairs[0]) == 0) & (np.diff(pairs[1]) == 0) & (np.diff(pairs[2]) == 1)
    runs = np.concatenate([[0], np.flatnonzero(~joined) + 1, [pairs.shape[1]]])
    for begin, end in zip(runs[:-1].tolist(), runs[1:].tolist(), strict=True):
        a, b, x, y = pairs[:, begin].tolist()
        n = end - begin
        size = n + length - 1
        if np.array_equal(data[x:x + size], data[y:y + size]):
            yield a, x - int(offsets[a]), x - int(offsets[a]) + n - 1
            yield b, y - int(offsets[b]), y - int(offsets[b]) + n - 1
        else:
            for i in range(n):
                if data[x + i:x + i + length].tobytes() == data[y + i:y + i + length].tobytes():
                    yield a, x - int(offsets[a]) + i, x - int(offsets[a]) + i
                    yield b, y - int(offsets[b]) + i, y - int(offsets[b]) + i


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Spans (start, end) without overlaps or touching neighbours, in order."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(out[-1][1], end))
        else:
            out.append((start, end))
    return out


def _describe(length: int):
    def describe(batches):
        for batch in batches:
            for first, data, offsets in packs(batch["text"]):
                found = stretches(data, offsets, length)
                row = np.searchsorted(offsets, found["first"], "right") - 1
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch["doc_id"].take(pa.array(row + first)),
                    "text_hash": batch["text_hash"].take(pa.array(row + first)),
                    "anchor": found["anchor"], "stretch": found["stretch"],
                    "place": (found["at"] - found["first"]).astype(np.int32),
                    "start": found["first"] - offsets[row],
                    "size": (found["last"] - found["first"] + length).astype(np.int32)})
    return describe


def _compare(length: int):
    def compare(batches):
        for table in whole_groups(batches, "anchor", 2_000):
            anchors, stretch = table["anchor"].to_numpy(), table["stretch"].to_numpy()
            found = defaultdict(list)
            for text, first, last in repeated_windows(
                    table["bytes"], anchors, table["place"].to_numpy().astype(np.int64), length):
                found[text].append((first, last + 1))
            rows = [(t, a, b) for t, spans in found.items() for a, b in merged(spans)]
            at = np.array(rows, np.int64).reshape(-1, 3)
            yield pa.RecordBatch.from_pydict({
                "anchor": anchors[at[:, 0]], "stretch": stretch[at[:, 0]],
                "low": at[:, 1].astype(np.int32), "high": (at[:, 2] - 1).astype(np.int32)})
    return compare


def _window_hashes(length: int):
    def hashes(batches):
        for batch in batches:
            for first, data, offsets in packs(batch["bytes"]):
                counts = np.diff(offsets) - length + 1
                row = np.repeat(np.arange(len(counts)), counts)
                starts = ranges(offsets[:-1], counts)
                prefix = PrefixHashes(data)
                half = length // 2
                rows = pa.array(row + first)
                yield pa.RecordBatch.from_pydict({
                    "anchor": batch["anchor"].take(rows), "stretch": batch["stretch"].take(rows),
                    "low": (starts - offsets[row]).astype(np.int32),
                    "window_hash": prefix.of(starts, starts + length).view(np.int64),
                    "half_hash": mix(prefix.of(starts, starts + half)).view(np.int64)})
    return hashes


def _slices(batches):
    for batch in batches:
        texts, offsets = text_bytes(batch["text"])
        counts = pc.list_value_length(batch["wanted"]).to_numpy()
        wanted = batch["wanted"].flatten()
        row = np.repeat(np.arange(len(counts)), counts)
        starts = wanted.field("start").to_numpy() + offsets[row]
        sizes = wanted.field("size").to_numpy().astype(np.int64)
        for at in range(0, len(starts), 20_000):
            part = slice(at, at + 20_000)
            cut = np.concatenate([[0], np.cumsum(sizes[part])]).astype(np.int32)
            payload = texts[ranges(starts[part], sizes[part])]
            yield pa.RecordBatch.from_pydict({
                **{k: wanted.field(k)[part] for k in ("anchor", "stretch", "place")},
                "bytes": pa.Array.from_buffers(pa.binary(), len(cut) - 1,
                                               [None, pa.py_buffer(cut), pa.py_buffer(payload)])})


def _cut(length: int):
    def cut(batches):
        for batch in batches:
            texts, offsets = text_bytes(batch["text"])
            columns = defaultdict(list)
            for i, windows in enumerate(batch["windows"].to_pylist()):
                text = texts[offsets[i]:offsets[i + 1]].tobytes()
                spans = merged([(w["first"], w["last"] + length) for w in windows or ()])
                kept, at = [], 0
                for start, end in spans:
                    kept.append(text[at:start])
                    at = end
                kept.append(text[at:])
                columns["removed"].append([{"start": a, "end": b} for a, b in spans])
                columns["kept"].append(b"".join(kept))
                columns["n_bytes"].append(len(text))
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"], pa.array(columns["n_bytes"], pa.int64()),
                pa.array(columns["removed"], pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                pa.array(columns["kept"], pa.binary())], ["doc_id", "n_bytes", "removed", "kept"])
    return cut


def remove_repeated_passages(docs: DataFrame, length: int = 400, group_limit: int = 4096) -> DataFrame:
    """Cut every passage of ``length`` bytes or more that occurs elsewhere in ``docs``.

    Needs the columns doc_id and text; others are ignored. Returns one row per input
    row: doc_id, n_bytes, removed (array of start and end, in bytes) and kept (the
    remaining bytes, which can begin or end inside a character).

    A null or empty text has nothing to remove. Repeated rows count as other places,
    so texts of ``length`` bytes or more lose everything in each copy. Doc_ids may be
    null or repeated. An empty table gives an empty result.
    """
    if length < 2 * ANCHOR:
        raise ValueError(f"length must be at least {2 * ANCHOR} bytes")
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    described = stored(docs.mapInArrow(
        _describe(length), f"doc_id {kind}, text_hash long, anchor long, stretch long, place int, start long, size int"),
        "stretches")
    kinds = stored(described.groupBy("anchor", "stretch").agg(
        F.count("*").alias("copies"), F.min(F.struct("doc_id", "text_hash", "start", "place", "size")).alias("at")),
        "stretch-kinds")
    mixed = stored(kinds.groupBy("anchor").agg(F.count("*").alias("kinds"), F.min("copies").alias("fewest"))
                   .where("kinds > 1 and fewest = 1").select("anchor", "kinds"), "shared-anchors")
    wanted = (kinds.join(mixed, "anchor")
              .groupBy(F.col("at.doc_id").alias("d"), F.col("at.text_hash").alias("h"))
              .agg(F.collect_list(F.struct("anchor", "stretch", "at.start", "at.place", "at.size")).alias("wanted")))
    one = docs.join(wanted, F.col("doc_id").eqNullSafe(F.col("d")) & (F.col("text_hash") == F.col("h")))
    texts = stored(one.select("text", "wanted").mapInArrow(
        _slices, "anchor long, stretch long, place int, bytes binary").join(mixed, "anchor"), "shared-texts")
    near = (texts.where(F.col("kinds") <= group_limit).select("anchor", "stretch", "place", "bytes")
            .repartition("anchor").sortWithinPartitions("anchor", "stretch")
            .mapInArrow(_compare(length), "anchor long, stretch long, low int, high int"))
    windows = (texts.where(F.col("kinds") > group_limit).select("anchor", "stretch", "bytes").mapInArrow(
        _window_hashes(length), "anchor long, stretch long, low int, window_hash long, half_hash long"))
    same = ["anchor", "window_hash", "half_hash"]
    often = windows.groupBy(*same).agg(F.count("*").alias("n")).where("n > 1").drop("n")
    many = windows.join(often, same).select("anchor", "stretch", "low", F.col("low").alias("high"))
    parts = near.unionByName(many).groupBy("anchor", "stretch").agg(
        F.collect_set(F.struct("low", "high")).alias("parts"))
    whole = kinds.where("copies > 1").select(
        "anchor", "stretch", F.array(F.struct(F.lit(0).alias("low"), (F.col("at.size") - length).alias("high"))).alias("parts"))
    found = stored(whole.unionByName(parts.join(whole, ["anchor", "stretch"], "left_anti")), "repeats")
    windows_of = (described.join(found, ["anchor", "stretch"])
                  .select("doc_id", "text_hash", "start", F.explode("parts").alias("part"))
                  .groupBy(F.col("doc_id").alias("d"), F.col("text_hash").alias("h"))
                  .agg(F.collect_set(F.struct((F.col("start") + F.col("part.low")).alias("first"),
                                              (F.col("start") + F.col("part.high")).alias("last"))).alias("windows")))
    return (docs.join(windows_of, F.col("doc_id").eqNullSafe(F.col("d")) & (F.col("text_hash") == F.col("h")), "left")
            .select("doc_id", "text", "windows")
            .mapInArrow(_cut(length), f"doc_id {kind}, n_bytes long, removed array<struct<start:long,end:long>>, kept binary"))
