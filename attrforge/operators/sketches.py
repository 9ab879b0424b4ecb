"""One-pass approximate summaries built on Spark's mergeable sketches.

Each sketch aggregate has a partial form that runs before the shuffle and a
merge step after it, so the data moves as compact summaries, not rows.

* distinct keys: HyperLogLog++ with 1% relative standard deviation;
* frequent values: the frequent-items sketch behind ``approx_top_k``, which
  tracks up to ``max_items`` values with a count error of at most ``n / max_items``;
* quantiles: ``percentile_approx`` (a Greenwald-Khanna summary whose rank
  error is ``n / accuracy``) returning actual observed values;
* set overlap: theta sketches (KMV); sets smaller than the sketch size are
  kept exactly, larger ones are sampled uniformly by hash.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attrforge.functions.text import normalized_key, trim_spaces
from attrforge.operators.overlap import source_pairs


def approx_distinct_keys(long: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct non-NULL trim(lower(email)) per attribute."""
    return long.groupBy("attribute").agg(
        F.approx_count_distinct(normalized_key("email"), rsd).cast("double")
        .alias("estimated_keys"))


def approx_frequent_values(long: DataFrame, min_share: float = 0.02,
                           max_share_miss: float = 0.01, max_items: int = 10000) -> DataFrame:
    """Values per attribute whose share of non-NULL entries reaches ``min_share``.

    At most ``1 / max_share_miss`` values can hold that share, so the sketch is
    asked for that many candidates; a candidate is reported when its estimate
    clears the midpoint between the two shares. With ``max_items`` = 10000 the
    count error is at most 0.01% of the attribute's rows, far inside both bounds.
    """
    k = int(round(1 / max_share_miss))
    cut = (min_share + max_share_miss) / 2
    sketched = (long.where(F.col("entry").isNotNull())
                .groupBy("attribute")
                .agg(F.count("*").alias("_n"),
                     F.expr(f"approx_top_k(entry, {k}, {max_items})").alias("_top")))
    items = sketched.select("attribute", "_n", F.explode("_top").alias("_t"))
    return (items.where(F.col("_t.count") >= F.col("_n") * cut)
            .select("attribute", F.col("_t.item").alias("value"),
                    F.col("_t.count").cast("double").alias("estimated_count")))


def approx_age_quantiles(raw_age: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Quartiles and median of 1-3 digit ages per source, with exact counts."""
    ages = (raw_age.where(trim_spaces("entry").rlike(r"^[0-9]{1,3}\z")
                          & F.col("sourceid").isNotNull())
            .select("sourceid", trim_spaces("entry").cast("int").alias("age")))
    q = ages.groupBy("sourceid").agg(
        F.count("*").cast("bigint").alias("n"),
        F.percentile_approx("age", [0.25, 0.5, 0.75], accuracy).alias("_q"))
    return q.select("sourceid", "n", *[F.col("_q")[i].cast("double").alias(name)
                                       for i, name in enumerate(("q25", "q50", "q75"))])


def source_key_sketches(long: DataFrame, lg_nom_entries: int = 15) -> DataFrame:
    """One theta sketch of the normalized key set per source."""
    keys = long.select("sourceid", normalized_key("email").alias("key")).where(
        F.col("key").isNotNull() & F.col("sourceid").isNotNull())
    return keys.groupBy("sourceid").agg(
        F.theta_sketch_agg("key", lg_nom_entries).alias("sketch"))


def approx_source_overlap(long: DataFrame, lg_nom_entries: int = 15) -> DataFrame:
    """Estimated Jaccard similarity of every pair of sources' key sets.

    The pairing runs over one compact sketch per source; its size is the
    square of the number of sources, independent of the data volume. With
    2^15 retained hashes the Jaccard estimate's standard error stays below
    0.003, and sets smaller than that are counted exactly.
    """
    sk = source_key_sketches(long, lg_nom_entries).select(
        "sourceid", "sketch", F.theta_sketch_estimate("sketch").alias("n"))
    a = sk.select(F.col("sourceid").alias("source_a"), F.col("sketch").alias("sketch_a"),
                  F.col("n").alias("n_a"))
    b = sk.select(F.col("sourceid").alias("source_b"), F.col("sketch").alias("sketch_b"),
                  F.col("n").alias("n_b"))
    pairs = source_pairs(sk.select("sourceid")).join(a, "source_a").join(b, "source_b")
    inter = F.theta_sketch_estimate(F.theta_intersection("sketch_a", "sketch_b"))
    union = F.col("n_a") + F.col("n_b") - inter
    return pairs.select("source_a", "source_b",
                        F.when(union > 0, inter / union).otherwise(F.lit(0.0))
                        .cast("double").alias("jaccard_estimate"))
