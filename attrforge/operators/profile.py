"""Profiles of an attribute family: volume, keys, sources, values and defects.

Inputs are long frames ``(attribute, email, entry, sourceid)``. Every
profile is a grouped aggregation; distinct counts are planned by Spark as a
two-level aggregation (first by group and value, then by group), so no group
ever gathers its raw rows in one task. Where a result must list values (top
values, spellings), the rows are first reduced to distinct values with counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from attrforge.functions.text import (is_header_key, is_padded, is_sentinel,
                                      is_well_formed_email, has_upper, key_without_padding,
                                      normalized_key, trim_spaces)


def source_coverage(long: DataFrame) -> DataFrame:
    """Per (sourceid, attribute): rows, distinct normalized keys, NULL keys, sentinels."""
    return (long.groupBy("sourceid", "attribute")
            .agg(F.count("*").alias("rows"),
                 F.count_distinct(normalized_key("email")).alias("distinct_keys"),
                 F.count_if(F.col("email").isNull()).alias("null_keys"),
                 F.count_if(is_sentinel("entry")).alias("sentinel_values"))
            .select("sourceid", "attribute",
                    *[F.col(c).cast("bigint") for c in
                      ("rows", "distinct_keys", "null_keys", "sentinel_values")]))


def attribute_profile(long: DataFrame) -> DataFrame:
    """Per attribute: volume, keys, sources, value variety, missing values, repeats, length."""
    per_row = long.select("attribute", "email", "entry", "sourceid")
    # Repeats are counted from distinct rows, taken in their own aggregation.
    distinct_rows = (per_row.groupBy("attribute", "email", "entry", "sourceid").count()
                     .groupBy("attribute").agg(F.count("*").alias("_distinct_rows")))
    stats = per_row.groupBy("attribute").agg(
        F.count("*").alias("rows"),
        F.count_distinct("email").alias("distinct_raw_keys"),
        F.count_distinct(normalized_key("email")).alias("distinct_keys"),
        F.count_distinct("sourceid").alias("sources"),
        F.count_distinct("entry").alias("distinct_values"),
        F.count_if(F.col("entry").isNull()).alias("null_entries"),
        F.count_if(F.col("entry").isNotNull() & is_sentinel("entry")).alias("sentinel_entries"),
        F.max(F.length("entry")).alias("max_length"))
    out = stats.join(distinct_rows, "attribute")
    return out.select(
        "attribute",
        *[F.col(c).cast("bigint") for c in ("rows", "distinct_raw_keys", "distinct_keys",
                                             "sources", "distinct_values", "null_entries",
                                             "sentinel_entries")],
        (F.col("rows") - F.col("_distinct_rows")).cast("bigint").alias("repeated_rows"),
        F.col("max_length").cast("int"))


def top_values(long: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent non-NULL entries per attribute; ties by value ascending.

    Counting per (attribute, value) with map-side partial counts comes first;
    the ranking window then sees one row per distinct value, and a per-group
    top-k keeps only ``k`` rows per attribute while it sorts.
    """
    counts = (long.where(F.col("entry").isNotNull())
              .groupBy("attribute", F.col("entry").alias("value"))
              .agg(F.count("*").alias("occurrences")))
    w = Window.partitionBy("attribute").orderBy(F.col("occurrences").desc(), F.col("value").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("attribute", F.col("rank").cast("int"), "value",
                         F.col("occurrences").cast("bigint"))


def sentinel_values(long: DataFrame) -> DataFrame:
    """Occurrences of each placeholder spelling, exactly as stored, per attribute."""
    return (long.where(is_sentinel("entry"))
            .groupBy("attribute", F.col("entry").alias("spelling"))
            .agg(F.count("*").cast("bigint").alias("occurrences")))


def duplicate_rows(frame: DataFrame, table_name: str) -> DataFrame:
    """Rows, distinct rows, repeated groups and excess copies of one table."""
    groups = frame.groupBy(*frame.columns).agg(F.count("*").alias("_n"))
    return groups.agg(
        F.lit(table_name).alias("table_name"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows"),
        F.count("*").cast("bigint").alias("distinct_rows"),
        F.count_if(F.col("_n") > 1).cast("bigint").alias("duplicate_groups"),
        F.coalesce(F.sum("_n") - F.count("*"), F.lit(0)).cast("bigint").alias("excess_rows"))


def email_quality(long: DataFrame) -> DataFrame:
    """One row per stored key spelling with its row count and defect flags."""
    per_key = long.groupBy("email").agg(F.count("*").cast("bigint").alias("rows"))
    e = F.col("email")
    return per_key.select(
        "email", "rows",
        F.when(e.isNotNull(), is_padded(e)).alias("padded"),
        F.when(e.isNotNull(), has_upper(e)).alias("has_upper"),
        F.when(e.isNotNull(), is_well_formed_email(e)).alias("well_formed"))


def email_variants(long: DataFrame) -> DataFrame:
    """Normalized keys spelled in two or more stored ways, with their spellings.

    Rows are first counted per stored spelling, so the list built per
    normalized key holds distinct spellings only.
    """
    spellings = (long.where(F.col("email").isNotNull())
                 .groupBy("email").agg(F.count("*").alias("_rows"))
                 .select(key_without_padding("email").alias("key"), "email", "_rows"))
    grouped = spellings.groupBy("key").agg(
        F.count("*").alias("spellings"), F.sum("_rows").alias("rows"),
        F.array_sort(F.collect_list("email")).alias("variants"))
    return (grouped.where(F.col("spellings") >= 2)
            .select(F.col("key").alias("email"), F.col("spellings").cast("bigint"),
                    F.col("rows").cast("bigint"), "variants"))


def quarantine_reason(email="email", entry="entry", sourceid="sourceid"):
    """First failing check, in order: null_key, header, bad_key, null_value, null_source."""
    e, v, s = F.col(email), F.col(entry), F.col(sourceid)
    return (F.when(e.isNull(), F.lit("null_key"))
            .when(is_header_key(e), F.lit("header"))
            .when(~is_well_formed_email(e), F.lit("bad_key"))
            .when(v.isNull(), F.lit("null_value"))
            .when(s.isNull(), F.lit("null_source")))


def with_quarantine_reason(long: DataFrame) -> DataFrame:
    """Family rows with the name of their first failing check (NULL when accepted)."""
    return long.select("attribute", "email", "entry", "sourceid",
                       quarantine_reason().alias("reason"))


def normalize(long: DataFrame) -> DataFrame:
    """Rows with a key and an entry: key trim(lower(email)), entry space-trimmed.

    Idempotent: applying it to its own output changes nothing.
    """
    return (long.where(F.col("email").isNotNull() & F.col("entry").isNotNull())
            .select("attribute", normalized_key("email").alias("email"),
                    trim_spaces("entry").alias("entry"), "sourceid"))
