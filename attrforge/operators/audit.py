"""Checks and views over a wide golden table.

All of them scan the whole table; none collects rows to the driver. The
preview is the one deliberate limit: a fixed-order top-n for a quick look.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F


def audit(golden: DataFrame, attributes: Sequence[str], key: str = "email") -> DataFrame:
    """One row of counts: rows, keys, repeated keys, NULL keys, complete rows, filled values.

    Counts are first taken per key (with map-side partial counts, so a
    repeated key never gathers its rows in one place), then summed.
    """
    complete = F.lit(True)
    for a in attributes:
        complete = complete & F.col(a).isNotNull()
    per_key = golden.groupBy(key).agg(
        F.count("*").alias("_n"), F.count_if(complete).alias("_complete"),
        *[F.count(a).alias(f"_f_{a}") for a in attributes])
    k = F.col(key)
    return per_key.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows"),
        F.count(k).cast("bigint").alias("distinct_keys"),
        F.count_if(F.col("_n") > 1).cast("bigint").alias("repeated_keys"),
        F.coalesce(F.sum(F.when(k.isNull(), F.col("_n"))), F.lit(0)).cast("bigint")
        .alias("null_key_rows"),
        F.coalesce(F.sum("_complete"), F.lit(0)).cast("bigint").alias("complete_rows"),
        *[F.coalesce(F.sum(f"_f_{a}"), F.lit(0)).cast("bigint").alias(f"filled_{a}")
          for a in attributes])


def lookup_keys(golden: DataFrame, keys: Sequence[str], key: str = "email") -> DataFrame:
    """Rows whose key equals one of ``keys`` exactly (pushed down to the scan)."""
    return golden.where(F.col(key).isin(*keys))


def complete_rows(golden: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Rows with every listed attribute non-NULL."""
    return golden.dropna(how="any", subset=list(attributes))


def preview(golden: DataFrame, n: int = 1000, key: str = "email") -> DataFrame:
    """The ``n`` rows with the smallest keys, NULL first: a repeatable quick look."""
    return golden.orderBy(F.col(key).asc_nulls_first()).limit(n)


def completeness_histogram(golden: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """How many rows have 0..len(attributes) attributes filled, with their share.

    The share divides by a total over the grouped counts, which hold at most
    ``len(attributes) + 1`` rows.
    """
    filled = sum((F.col(a).isNotNull().cast("int") for a in attributes), F.lit(0))
    counts = golden.groupBy(filled.alias("filled")).agg(F.count("*").alias("keys"))
    return counts.select(F.col("filled").cast("int"), F.col("keys").cast("bigint"),
                         (F.col("keys") / F.sum("keys").over(Window.partitionBy()))
                         .alias("share"))


def unpivot(golden: DataFrame, attributes: Sequence[str], key: str = "email") -> DataFrame:
    """One ``(email, attribute, value)`` row per filled attribute."""
    long = golden.unpivot([key], list(attributes), "attribute", "value")
    return long.where(F.col("value").isNotNull())
