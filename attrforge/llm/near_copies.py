"""Groups of near copies: documents linked by a Jaccard similarity of 0.75 or more.

1. Every text becomes its set of five-word shingles and a MinHash signature of 48
   coordinates. Documents with equal sets are one node from here on.
2. Nodes are posted under (coordinate, value). Two sets that agree in 22 coordinates or more
   share one of the first 27, so only these are posted. Inside a posting the agreeing
   coordinates are counted, and pairs already joined through others are skipped.
3. Nodes joined so far meet with their full texts, and each link is confirmed on the full
   sets of shingles. The groups are the connected components of confirmed links.

Sets with a similarity of 0.75 agree in 36 coordinates on average, and in fewer than 22 about
once in 100,000 pairs. Long postings and large groups are cut into blocks, every pair of which
meets in some task; tasks return links that span what they joined, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from attrforge.llm.batches import group_starts, whole_groups
from attrforge.llm.components import components
from attrforge.llm.storage import stored
from attrforge.llm.textbytes import PrefixHashes, lower_ascii, mix, packs, word_spans

WORDS = 5
COORDINATES, POSTED, AGREE = 48, 27, 22
POSTING_ROWS = 2_000
GROUP_SHINGLES = 4_000_000
_draw = np.random.default_rng(20_240_501)
_FACTORS = _draw.integers(1, 1 << 63, COORDINATES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of texts laid end to end, sorted inside each text, and n + 1 offsets.

    A text of fewer than five words is one shingle; one without words has none.
    """
    start, end, text = word_spans(data, offsets)
    count = np.bincount(text, minlength=len(offsets) - 1)
    words = PrefixHashes(mix(PrefixHashes(lower_ascii(data)).of(start, end)))
    first = np.concatenate([[0], np.cumsum(count)])
    inside = np.flatnonzero(text[:max(0, len(text) - WORDS + 1)] == text[WORDS - 1:])
    short = np.flatnonzero((count > 0) & (count < WORDS))
    shingles = np.concatenate([words.sliding(WORDS)[inside], words.of(first[short], first[short + 1])])
    owner = np.concatenate([text[inside], short])
    shingles = mix(shingles)
    order = np.lexsort((shingles, owner))
    shingles, owner = shingles[order], owner[order]
    new = np.ones(len(shingles), np.bool_)
    new[1:] = (shingles[1:] != shingles[:-1]) | (owner[1:] != owner[:-1])
    return shingles[new], np.concatenate([[0], np.cumsum(np.bincount(owner[new], minlength=len(offsets) - 1))])


def signatures(shingles: np.ndarray, first: np.ndarray) -> np.ndarray:
    """MinHash values (one row per non-empty set, starting at ``first``)."""
    out = np.empty((len(first), COORDINATES), np.uint32)
    folded = shingles ^ (shingles >> np.uint64(29))
    for i, factor in enumerate(_FACTORS):
        out[:, i] = np.minimum.reduceat(((folded * factor) >> np.uint64(32)).astype(np.uint32), first)
    return out


def _describe(batches):
    for batch in batches:
        for row, data, offsets in packs(batch["text"]):
            shingles, bounds = shingle_sets(data, offsets)
            sizes = np.diff(bounds)
            full = np.flatnonzero(sizes)
            signature = np.zeros((len(sizes), COORDINATES), np.uint32)
            keys = np.zeros((2, len(sizes)), np.uint64)
            if len(full):
                signature[full] = signatures(shingles, bounds[:-1][full])
                keys[0, full] = mix(np.add.reduceat(mix(shingles), bounds[:-1][full]))
                keys[1, full] = mix(np.add.reduceat(mix(shingles ^ np.uint64(0x5DEECE66D)), bounds[:-1][full]))
            part = batch.slice(row, len(sizes))
            yield pa.RecordBatch.from_arrays([
                part["doc_id"], part["row"], part["text_hash"], pa.array(sizes), pa.array(keys[0].view(np.int64)),
                pa.array(keys[1].view(np.int64)),
                pa.FixedSizeListArray.from_arrays(
                    pa.array(signature[:, :POSTED].ravel().view(np.int32)), POSTED).cast(pa.list_(pa.int32())),
                pa.FixedSizeBinaryArray.from_buffers(
                    pa.binary(COORDINATES), len(sizes), [None, pa.py_buffer(signature.astype(np.uint8))]).cast(pa.binary()),
            ], ["doc_id", "row", "text_hash", "n_shingles", "set_a", "set_b", "posted", "low"])


def _merge(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels after joining the groups of ``a`` and ``b``; a group's label is its first member."""
    while True:
        low = np.minimum(label[a], label[b])
        open_ = (label[a] != low) | (label[b] != low)
        if not open_.any():
            return label
        label = label.copy()
        np.minimum.at(label, label[a[open_]], low[open_])
        np.minimum.at(label, label[b[open_]], low[open_])
        while (label[label] != label).any():
            label = label[label]


def agreeing(task: np.ndarray, coordinates: np.ndarray) -> np.ndarray:
    """Join rows of one task that agree in enough coordinates; the label of each row."""
    label = np.arange(len(task))
    bounds = group_starts(task)
    remaining = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(len(task))
    for lag in range(1, int(np.diff(bounds).max())):
        left = np.flatnonzero(remaining > lag)
        left = left[label[left] != label[left + lag]]
        same = np.count_nonzero(coordinates[left] == coordinates[left + lag], axis=1) >= AGREE
        if same.any():
            label = _merge(label, left[same], left[same] + lag)
    return label


def _join_postings(batches):
    for table in whole_groups(batches, "task", 10_000):
        data = np.frombuffer(b"".join(table["low"].to_pylist()), np.uint8).reshape(-1, COORDINATES)
        node = table["node"].to_numpy()
        label = agreeing(table["task"].to_numpy(), data)
        found = np.flatnonzero(label != np.arange(len(label)))
        yield pa.RecordBatch.from_pydict({"a": node[found], "b": node[label[found]]})


def confirmed(task: np.ndarray, shingles: np.ndarray, bounds: np.ndarray, percent: int) -> np.ndarray:
    """Join sets of one task whose similarity reaches ``percent``; the label of each set."""
    sizes = np.diff(bounds)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    key = mix(shingles ^ mix(task.astype(np.int64).view(np.uint64))[owner])
    order = np.argsort(key, kind="stable")
    starts = group_starts(key[order])
    posting = np.empty(len(key), np.int64)
    posting[order] = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    holders = owner[order]
    lengths = np.diff(starts)
    label = np.arange(len(sizes))
    pairs: list[np.ndarray] = []
    for i in range(len(sizes)):
        own = posting[bounds[i]:bounds[i + 1]]
        own = own[lengths[own] > 1]
        if not len(own):
            continue
        counted = lengths[own]
        before = np.cumsum(counted) - counted
        places = np.arange(int(counted.sum())) + np.repeat(starts[own] - before, counted)
        others = holders[places]
        shared = np.bincount(others[others < i], minlength=1)
        alike = np.flatnonzero(100 * shared >= percent * (sizes[i] + sizes[:len(shared)] - shared))
        alike = alike[shared[alike] > 0]
        if len(alike):
            alike = alike[np.unique(label[alike], return_index=True)[1]]
            pairs.append(np.stack([np.full(len(alike), i), alike]))
            label[i] = label[alike].min()
            for other in np.unique(label[alike]).tolist():
                if other != label[i]:
                    label[label == other] = label[i]
    return label


def _confirm(percent: int):
    def confirm(batches) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "task", 1_000):
            sets, sizes = [], []
            for _, data, offsets in packs(table["text"]):
                shingles, bounds = shingle_sets(data, offsets)
                sets.append(shingles)
                sizes.append(np.diff(bounds))
            bounds = np.concatenate([[0], np.cumsum(np.concatenate(sizes))])
            label = confirmed(table["task"].to_numpy(), np.concatenate(sets), bounds, percent)
            node = table["node"].to_numpy()
            found = np.flatnonzero(label != np.arange(len(label)))
            yield pa.RecordBatch.from_pydict({"a": node[found], "b": node[label[found]]})
    return confirm


def _in_blocks(rows: DataFrame, group: str, blocks: Column) -> DataFrame:
    """Give each row the tasks in which it meets every other row of its group."""
    own = F.pmod(F.xxhash64("node"), F.col("blocks"))
    pair = F.transform(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1),
                       lambda other: F.xxhash64(F.col(group), F.least(own, other), F.greatest(own, other)))
    return rows.withColumn("blocks", blocks.cast("long")).withColumn("task", F.explode(pair))


def near_copies(docs: DataFrame, percent: int = 75, row: str | None = None) -> DataFrame:
    """Find the group of near copies of every document.

    Needs doc_id and text; others are ignored. Returns one row per input row: doc_id,
    n_shingles, component_id (smallest doc_id that links reach, its own included) and kept, which
    holds for exactly one row of each group, one with that doc_id. ``percent`` is the least
    similarity and is 75 or more. ``row`` names a column of long numbers, one of its own for each
    row, that is returned too, so that results find their rows where a doc_id is null or repeated.

    Texts are compared in lower case (A-Z) by five-word shingles; one with fewer words is a
    single shingle. Null texts and texts without words are linked with nothing. Repeated rows are
    in one group. Null ids never name a group that has others. An empty table gives an empty result.
    """
    if percent < 75:
        raise ValueError("the signatures are made for similarities of 75 percent or more")
    number = F.col(row) if row else F.monotonically_increasing_id()
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"), number.alias("row"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    described = stored(docs.mapInArrow(_describe, f"doc_id {kind}, row long, text_hash long, n_shingles long, set_a long, set_b long, "
                                                  "posted array<int>, low binary"), "signatures")
    sets = described.where("n_shingles > 0")
    nodes = stored(sets.groupBy("set_a", "set_b").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")).alias("least"), F.first("n_shingles").alias("n_shingles"),
        F.first("posted").alias("posted"), F.first("low").alias("low"), F.min(F.struct("doc_id", "text_hash")).alias("at"))
        .withColumn("node", F.monotonically_increasing_id()), "shingle-sets")

    postings = nodes.select("node", "low", F.posexplode("posted")).select(
        "node", "low", F.xxhash64("pos", "col").alias("posting"))
    shared = stored(postings.groupBy("posting").agg(F.count("*").alias("n")).where("n > 1"), "postings")
    meeting = _in_blocks(postings.join(shared, "posting"), "posting", F.ceil(F.col("n") / POSTING_ROWS))
    candidates = components(meeting.select("task", "node", "low").repartition("task").sortWithinPartitions("task")
                            .mapInArrow(_join_postings, "a long, b long"))

    members = stored(candidates.join(nodes.select("node", "n_shingles", "at"), "node"), "candidates")
    sizes = members.groupBy("root").agg(F.sum("n_shingles").alias("n"))
    members = members.join(sizes, "root").select("node", "root", "n", F.col("at.doc_id").alias("d"), F.col("at.text_hash").alias("h"))
    texts = docs.join(members.hint("merge"), F.col("doc_id").eqNullSafe(F.col("d")) & (F.col("text_hash") == F.col("h")))
    groups = components(_in_blocks(texts, "root", F.ceil(F.col("n") / GROUP_SHINGLES)).select("task", "node", "text")
                        .repartition("task").sortWithinPartitions("task").mapInArrow(_confirm(percent), "a long, b long"))

    linked = stored(nodes.select("set_a", "set_b", "node", "least").join(groups, "node", "left")
                    .withColumn("root", F.coalesce("root", "node")), "groups")
    named = linked.groupBy("root").agg(F.min("least").alias("first"))
    by_set = stored(linked.join(named, "root").select("set_a", "set_b", "first.doc_id", "first.row")
                    .toDF("set_a", "set_b", "component_id", "kept_row"), "components")
    found = described.select("doc_id", "row", "n_shingles", "set_a", "set_b").join(by_set, ["set_a", "set_b"], "left")
    linkable = F.col("n_shingles") > 0
    return found.select("doc_id", "n_shingles", F.when(linkable, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
                        (~linkable | (F.col("row") == F.col("kept_row"))).alias("kept"), *([F.col("row").alias(row)] if row else []))
