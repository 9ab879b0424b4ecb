"""Balanced shards from a k-d tree over document metadata.

The tree halves the corpus again and again. A node is cut along the dimension in which
its documents spread widest, at the median weighted by bytes, and the shards are shared out
by the bytes on each side, until every leaf is one shard. Rows in one shard thus resemble each
other in source, language and length. Documents with equal texts are one unit and always land
together; a unit larger than a shard's share gets its own shard before the first cut.

All medians of a level are found at once by histograms of bytes: three rounds of 65,536
buckets settle the 48 bits of a coordinate. Only the cuts come back to the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from attrforge.llm.storage import stored

DIGIT_BITS, DIGITS = 16, 3
SLOT_ROWS = 100_000


def text_size(text: Column) -> Column:
    """UTF-8 bytes of the text plus one for its row; null has no bytes."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def metadata_dimensions() -> dict[str, Column]:
    """Coordinates from 0 to 65535: place of the source, the language and the length (by ratio)."""
    place = lambda name: F.shiftright(F.crc32(F.coalesce(F.min(name), F.lit(""))), 16)
    length = F.least(F.lit(65535), F.floor(F.log2(F.first("size").cast("double")) * 2048))
    return {"source": place("source"), "lang": place("lang"), "length": length.cast("long")}


def _cuts(nodes: DataFrame, targets: dict[int, float], axis: Column) -> dict[int, tuple[int, int]]:
    """Per node, the last coordinate before the cut nearest to the target, and the bytes up to there."""
    cuts = {node: 0 for node in targets}
    below = {node: 0 for node in targets}
    reached_at = {node: 0 for node in targets}
    by_node = lambda values: reduce(
        lambda rest, node: F.when(F.col("node") == node, F.lit(values[node])).otherwise(rest), values, F.lit(0))
    for digit in reversed(range(DIGITS)):
        shift = digit * DIGIT_BITS
        settled = F.shiftright(axis, shift + DIGIT_BITS) == by_node({n: c >> (shift + DIGIT_BITS) for n, c in cuts.items()})
        buckets = (nodes.where(F.col("node").isin(*targets) & settled)
                   .groupBy("node", F.shiftright(axis, shift).bitwiseAND((1 << DIGIT_BITS) - 1).alias("bucket"))
                   .agg(F.sum("bytes").alias("bytes")))
        reached = F.sum("bytes").over(Window.partitionBy("node").orderBy("bucket")) + by_node(below)
        found = (buckets.withColumn("reached", reached).where(F.col("reached") >= by_node(targets))
                 .groupBy("node").agg(F.min(F.struct("bucket", "reached", "bytes")).alias("at")).collect())
        for row in found:
            cuts[row.node] += row["at"].bucket << shift
            below[row.node] = row["at"].reached - row["at"].bytes
            reached_at[row.node] = row["at"].reached
    early = {n for n, target in targets.items() if below[n] and target - below[n] < reached_at[n] - target}
    return {n: (cut - 1, below[n]) if n in early else (cut, reached_at[n]) for n, cut in cuts.items()}


def _larger_than_a_share(units: DataFrame, key: list[str], shards: int) -> list[Row]:
    """Units with more bytes than each shard gets of what is left, largest first."""
    left = units.agg(F.sum("bytes")).first()[0] or 0
    found: list[Row] = []
    for unit in units.select(*key, "bytes").orderBy(F.desc("bytes"), *key).limit(shards - 1).collect():
        if unit.bytes * (shards - len(found)) <= left:
            break
        left -= unit.bytes
        found.append(unit)
    return found


def assign_shards(docs: DataFrame, shards: int = 8, dimensions: dict[str, Column] | None = None) -> DataFrame:
    """Spread all documents over ``shards`` shards of nearly equal bytes.

    Needs doc_id, text, source and lang (``dimensions`` may replace the last two with other
    aggregates over a group of equal texts, as numbers from 0 to 65535). Returns one row per
    input row: doc_id, size, text_crc32, shard and slot (gapless from 0 in each shard).

    Shards differ by about one group of equal texts; a group larger than a shard's share
    fills its shard alone. Null texts are one group of size 1 each, null metadata counts as
    empty, repeated rows each get a slot, and an empty table gives an empty result.
    """
    dimensions = dimensions or metadata_dimensions()
    rows = stored(docs.select("doc_id", "source", "lang", text_size(F.col("text")).alias("size"),
                              F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
                              F.xxhash64(F.col("text").isNull(), "text").alias("text_key")), "sizes")
    key = ["text_key", "text_crc32"]
    units = stored(rows.groupBy(*key).agg(F.sum("size").alias("bytes"),
                                          *(c.cast("long").alias(f"d_{n}") for n, c in dimensions.items())), "texts")
    tie = F.xxhash64(*key).bitwiseAND((1 << 32) - 1)
    node: Column = F.lit(0)
    alone = _larger_than_a_share(units, key, shards)
    leaves = {0: (len(alone), shards - len(alone))}
    for shard_no, unit in enumerate(alone):
        leaves[-1 - shard_no] = (shard_no, 1)
        node = F.when(reduce(Column.__and__, (F.col(k) == unit[k] for k in key)), -1 - shard_no).otherwise(node)
    while splits := {n: (first, count) for n, (first, count) in leaves.items() if count > 1}:
        nodes = units.withColumn("node", node)
        spread = nodes.where(F.col("node").isin(*splits)).groupBy("node").agg(
            F.sum("bytes").alias("bytes"), *((F.max(f"d_{d}") - F.min(f"d_{d}")).alias(d) for d in dimensions)).collect()
        if not spread:
            break
        widest = {r.node: max(dimensions, key=lambda d, r=r: r[d]) for r in spread}
        targets = {r.node: r.bytes * (splits[r.node][1] // 2) / splits[r.node][1] for r in spread}
        coordinate = reduce(lambda rest, n: F.when(F.col("node") == n, F.col(f"d_{widest[n]}")).otherwise(rest),
                            widest, F.lit(0))
        cuts = _cuts(nodes, targets, F.shiftleft(coordinate, 32).bitwiseOR(tie))
        total = {r.node: r.bytes for r in spread}
        for n, (cut, size) in cuts.items():
            first, count = leaves.pop(n)
            left, right = 2 * n + 1, 2 * n + 2
            own_count = min(max(round(count * size / total[n]), 1), count - 1)
            leaves |= {left: (first, own_count), right: (first + own_count, count - own_count)}
            own = F.shiftleft(F.col(f"d_{widest[n]}"), 32).bitwiseOR(tie)
            node = F.when(node == n, F.when(own <= cut, left).otherwise(right)).otherwise(node)
        for n in splits.keys() - cuts.keys():
            leaves[n] = (leaves[n][0], 1)
        units = stored(units.withColumn("node", node), "tree")
        node = F.col("node")
    shard = reduce(lambda rest, n: F.when(node == n, leaves[n][0]).otherwise(rest), leaves, F.lit(0))
    placed = stored(rows.join(units.select(*key, shard.alias("shard")), key)
                    .select("doc_id", "size", "text_crc32", "shard"), "placed")
    return number_rows(placed, "shard", "slot")


def number_rows(rows: DataFrame, group: str, slot: str) -> DataFrame:
    """Number the rows of each group from 0 without bringing a group into one task.

    ``rows`` must be stored, so that its partitions stay the same. Rows are dealt into
    pieces of about ``SLOT_ROWS`` rows, numbered inside their piece, and shifted by the
    rows of the pieces before.
    """
    pieces = rows.count() // SLOT_ROWS + 1
    dealt = rows.withColumn("piece", F.pmod(F.xxhash64(*rows.columns), F.lit(pieces)))
    counts = dealt.groupBy(group, "piece").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy(group).orderBy("piece")) - F.col("n")
    inside = F.row_number().over(Window.partitionBy(group, "piece").orderBy(*rows.columns)) - 1
    return (dealt.withColumn("inside", inside)
            .join(counts.select(group, "piece", before.alias("before")), [group, "piece"])
            .select(*rows.columns, (F.col("before") + F.col("inside")).cast("long").alias(slot)))
