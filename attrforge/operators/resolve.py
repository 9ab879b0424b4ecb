"""Resolving conflicting observations to one value per key and attribute.

Design: stay long, widen last. Observations are kept as one long frame
``(key, attribute, value)``; every resolver is an aggregation whose partial
form runs before the shuffle, so a hot key (a placeholder address holding a
large share of the rows) is combined on the map side instead of landing
whole on one task. Only after resolution, when each key holds at most one
entry per attribute, are entries gathered per key.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attrforge.functions.text import normalized_key, trim_spaces


def resolve_max(long: DataFrame, key: str = "email", attribute: str = "attribute",
                value: str = "entry", out: str = "value") -> DataFrame:
    """Greatest value (binary string order) per key and attribute; NULLs ignored."""
    return long.groupBy(key, attribute).agg(F.max(value).alias(out))


def consolidate(long: DataFrame, key: str = "email", attribute: str = "attribute",
                value: str = "entry") -> DataFrame:
    """One row per key with ``attributes`` = greatest value per attribute.

    Two shuffles at any width: one by (key, attribute) with map-side max,
    one by key with map-side list building. Rows with a NULL value only
    contribute their key.
    """
    resolved = long.groupBy(key, attribute).agg(F.max(value).alias("value"))
    gathered = resolved.groupBy(key).agg(
        F.array_sort(F.collect_list(
            F.when(F.col("value").isNotNull(),
                   F.struct(F.col(attribute).alias("k"), F.col("value").alias("v")))))
        .alias("_e"))
    empty = F.create_map().cast("map<string,string>")
    return gathered.select(
        F.col(key).alias("email"),
        F.when(F.col(key).isNull(), empty).otherwise(F.map_from_entries("_e"))
        .alias("attributes"))


def conditional_max(long: DataFrame, attributes: Sequence[str], key: str = "email",
                    attribute: str = "attribute", value: str = "value",
                    blank_null_key: bool = True) -> DataFrame:
    """Wide frame, one column per listed attribute, in a single aggregation.

    Each output column is ``max(value) FILTER (attribute = a)``; the partial
    aggregate runs before the shuffle, so this costs one shuffle whatever the
    skew. Used for short, known attribute lists (the coded golden record).
    """
    aggs = [F.max(F.when(F.col(attribute) == a, F.col(value))).alias(a) for a in attributes]
    wide = long.groupBy(key).agg(*aggs)
    if blank_null_key:
        wide = wide.select(key, *[F.when(F.col(key).isNotNull(), F.col(a)).alias(a)
                                  for a in attributes])
    return wide


COLUMN_TYPES = {"string": pa.string(), "boolean": pa.bool_(), "date": pa.date32(), "bigint": pa.int64()}


def widen_map(golden: DataFrame, columns: dict[str, str], key: str = "email",
              attributes: str = "attributes", types: dict[str, str] | None = None) -> DataFrame:
    """Spread a map column over one column per attribute: ``{attribute: column}``.

    ``types`` gives attributes another type than text, one of ``COLUMN_TYPES``.
    Each map entry is put in its column directly. Asking every row's map for every attribute would
    cost hundreds of searches a row, nearly all in vain.
    """
    names = pa.array(list(columns), pa.string())
    kinds = [(types or {}).get(a, "string") for a in columns]
    schema = ", ".join(f"`{c}` {kind}" for c, kind in zip([key, *columns.values()], ["string", *kinds]))

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, maps = batch.columns
            offsets = maps.offsets.to_numpy()
            rows = np.repeat(np.arange(len(maps)), np.diff(offsets))
            entries = slice(offsets[0], offsets[-1])
            column = pc.fill_null(pc.index_in(maps.keys[entries].cast(pa.string()), names), -1).to_numpy()
            order = np.argsort(column, kind="stable")
            ends = np.searchsorted(column[order], np.arange(len(names) + 1))
            values, rows = maps.items[entries].cast(pa.string()).take(pa.array(order)), rows[order]
            empty = {kind: pa.nulls(len(maps), arrow) for kind, arrow in COLUMN_TYPES.items()}
            wide = [keys]
            for kind, start, end in zip(kinds, ends[:-1], ends[1:]):
                place = np.full(len(maps), -1)
                place[rows[start:end]] = np.arange(start, end)
                wide.append(values.take(pa.array(place, mask=place < 0)).cast(COLUMN_TYPES[kind]) if end > start else empty[kind])
            yield pa.RecordBatch.from_arrays(wide, [key, *columns.values()])

    return golden.select(key, attributes).mapInArrow(spread, schema)


# ------------------------------------------------------------ other resolvers


def normalized_claims(long: DataFrame) -> DataFrame:
    """Key trim(lower(email)), value trim(entry); drops NULL keys and NULL/empty values."""
    others = [c for c in long.columns if c not in ("attribute", "email", "entry")]
    return (long.select("attribute", normalized_key("email").alias("email"),
                        trim_spaces("entry").alias("value"), *others)
            .where(F.col("email").isNotNull() & F.col("value").isNotNull()
                   & (F.col("value") != "")))


def resolve_by_vote(long: DataFrame) -> DataFrame:
    """Value reported by the most distinct sources; ties to the greatest value.

    Support counts distinct non-NULL sources, so repeated rows and NULL-source
    rows add nothing, but a value seen only from NULL sources still competes
    with support 0.
    """
    claims = normalized_claims(long)
    per_value = claims.groupBy("email", "attribute", "value").agg(
        F.count_distinct("sourceid").alias("support"))
    best = per_value.groupBy("email", "attribute").agg(
        F.max(F.struct("support", "value")).alias("w"))
    total = claims.groupBy("email", "attribute").agg(
        F.count_distinct("sourceid").alias("total_sources"))
    return (best.join(total, ["email", "attribute"])
            .select("email", "attribute", F.col("w.value").alias("value"),
                    F.col("w.support").cast("bigint").alias("support"),
                    F.col("total_sources").cast("bigint").alias("total_sources")))


def resolve_by_priority(long: DataFrame, ranking: Sequence[int]) -> DataFrame:
    """Value from the best-ranked source; that source's greatest value on ties.

    ``ranking`` lists the preferred sources first; unlisted sources follow by
    ascending id and a NULL source comes last. The rank is a literal
    expression, so the resolver is one aggregation with a map-side partial.
    """
    claims = normalized_claims(long)
    src = F.col("sourceid")
    # Rank as (tier, position), smaller is better: listed sources by list
    # position, then the rest by id, then NULL.
    tier = F.when(src.isNull(), F.lit(2)).when(src.isin(*ranking), F.lit(0)).otherwise(F.lit(1))
    position = src
    for i, s in enumerate(ranking):
        position = F.when(src == s, F.lit(i).cast("bigint")).otherwise(position)
    position = F.coalesce(position, F.lit(0).cast("bigint"))
    best = claims.groupBy("email", "attribute").agg(
        F.max(F.struct((-tier).alias("t"), (-position).alias("p"),
                       F.col("value"), src)).alias("w"))
    return best.select("email", "attribute", F.col("w.value").alias("value"),
                       F.col("w.sourceid").alias("sourceid"))


def resolve_latest(rows: DataFrame) -> DataFrame:
    """Value of the most recently received row; ties to larger delivery, then line."""
    claims = (rows.select(normalized_key("email").alias("email"), "attribute",
                          trim_spaces("entry").alias("value"), "received_at",
                          "delivery_id", "line_no")
              .where(F.col("email").isNotNull() & F.col("value").isNotNull()
                     & (F.col("value") != "")))
    best = claims.groupBy("email", "attribute").agg(
        F.max(F.struct("received_at", "delivery_id", "line_no", "value")).alias("w"))
    return best.select("email", "attribute", F.col("w.value").alias("value"),
                       F.col("w.received_at").alias("received_at"),
                       F.col("w.delivery_id").alias("delivery_id"))


def winner_provenance(cleaned: DataFrame) -> DataFrame:
    """Per (email, attribute): winner, candidate count, its sources and rows.

    ``cleaned`` holds ``(email, attribute, value, sourceid)``. Counting per
    value first keeps every later group small: a value's source list is
    bounded by the number of sources.
    """
    per_value = (cleaned.where(F.col("email").isNotNull() & F.col("value").isNotNull())
                 .groupBy("email", "attribute", "value")
                 .agg(F.count("*").alias("observations"),
                      F.array_sort(F.collect_set("sourceid")).alias("sources")))
    best = per_value.groupBy("email", "attribute").agg(
        F.count("*").alias("candidates"),
        F.max(F.struct("value", "sources", "observations")).alias("w"))
    return best.select("email", "attribute", F.col("w.value").alias("value"),
                       F.col("candidates").cast("bigint").alias("candidates"),
                       F.col("w.sources").alias("sources"),
                       F.col("w.observations").cast("bigint").alias("observations"))


def conflicts(long: DataFrame) -> DataFrame:
    """(email, attribute) pairs with two or more distinct normalized values.

    Values are de-duplicated in their own shuffle first, so the list built per
    pair holds distinct values only, never repeated rows.
    """
    claims = normalized_claims(long).select("email", "attribute", "value").distinct()
    return (claims.groupBy("email", "attribute")
            .agg(F.count("*").alias("value_count"),
                 F.array_sort(F.collect_list("value")).alias("candidate_values"))
            .where(F.col("value_count") >= 2)
            .select("email", "attribute", F.col("value_count").cast("bigint"),
                    "candidate_values"))
