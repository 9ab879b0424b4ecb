"""Exact overlap and agreement between sources.

Pairs of sources are formed within a key's own source list, which is bounded
by the (fixed) number of sources. Keys are first grouped by their exact
source set, so pairs are generated once per distinct set with a key count,
not once per key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from attrforge.functions.text import is_sentinel, normalized_key, trim_spaces


def _pairs(sources: Column) -> Column:
    """All ``(a, b)`` with ``a < b`` from a sorted array without repeats."""
    n = F.size(sources)
    return F.flatten(F.transform(
        F.sequence(F.lit(1), F.greatest(n, F.lit(1))),
        lambda i: F.transform(
            F.filter(F.sequence(i + 1, F.greatest(n, i + 1)), lambda j: j <= n),
            lambda j: F.struct(F.element_at(sources, i).alias("a"),
                               F.element_at(sources, j).alias("b")))))


def attribute_agreement(long: DataFrame, placeholder_key: str) -> DataFrame:
    """Per pair of attributes: keys that have both, keys whose two values are equal, and the share.

    Each key has one value per attribute, the greatest in lower case; placeholder values and the
    placeholder key are left out. A key's pairs are counted as they are made, before anything moves, so
    what is shuffled is bounded by the pairs of attributes, not by the keys.
    """
    best = (long.where(F.col("email").isNotNull() & ~is_sentinel("entry"))
            .groupBy(normalized_key("email").alias("email"), "attribute").agg(F.max(F.lower(trim_spaces("entry"))).alias("value"))
            .where(F.col("email") != placeholder_key))
    held = best.groupBy("email").agg(F.array_sort(F.collect_list(F.struct("attribute", "value"))).alias("held")).where("size(held) > 1")
    pairs = (held.select(F.explode(_pairs(F.col("held"))).alias("p"))
             .groupBy(F.col("p.a.attribute").alias("attribute_a"), F.col("p.b.attribute").alias("attribute_b"))
             .agg(F.count("*").alias("shared_keys"), F.count_if(F.col("p.a.value") == F.col("p.b.value")).alias("equal_keys")))
    return pairs.withColumn("agreement", F.col("equal_keys") / F.col("shared_keys"))


def rank_by_gain(long: DataFrame, work_path: str) -> DataFrame:
    """Order the sources by how many facts each adds to those ranked before it.

    A fact is a normalized key and attribute with a usable entry. Facts are first counted by their set of
    sources, and the rounds, one per source, run on those counts. Ties go to the smaller source. Returns
    rank, sourceid, facts (all it covers), added and covered (the share of all facts so far).
    """
    spark = long.sparkSession
    facts = (long.where(F.col("email").isNotNull() & F.col("sourceid").isNotNull() & ~is_sentinel("entry"))
             .groupBy(normalized_key("email"), "attribute").agg(F.array_sort(F.collect_set("sourceid")).alias("sources")))
    facts.groupBy("sources").agg(F.count("*").alias("n")).write.parquet(work_path)
    left = spark.read.parquet(work_path)
    total = left.agg(F.sum("n")).first()[0] or 0
    facts_of, ranked, covered = None, [], 0
    while facts_of is None or len(ranked) < len(facts_of):
        adds = dict(left.select(F.explode("sources").alias("s"), "n").groupBy("s").agg(F.sum("n")).collect())
        facts_of = adds if facts_of is None else facts_of
        if not adds:
            ranked += [(s, facts_of[s], 0, covered) for s in sorted(facts_of.keys() - {r[0] for r in ranked})]
            break
        best = min(adds, key=lambda s: (-adds[s], s))
        covered += adds[best]
        ranked.append((best, facts_of[best], adds[best], covered))
        left = left.where(~F.array_contains("sources", best))
    return spark.createDataFrame([(i, s, n, added, so_far / total) for i, (s, n, added, so_far) in enumerate(ranked, 1)],
                                 "rank int, sourceid long, facts long, added long, covered double")


def source_pairs(sources: DataFrame) -> DataFrame:
    """Every pair ``source_a < source_b`` of the distinct sources in ``sources``.

    The pairs come from one sorted list of all sources, whose length is the
    number of sources, so no join of the sources with themselves is planned.
    """
    listed = sources.where(F.col("sourceid").isNotNull()).agg(
        F.array_sort(F.collect_set("sourceid")).alias("sources"))
    return listed.select(F.explode(_pairs(F.col("sources"))).alias("p")).select(
        F.col("p.a").alias("source_a"), F.col("p.b").alias("source_b"))


def _weighted_pairs(sets: DataFrame, group: list[str], count: str) -> DataFrame:
    return sets.select(*group, count, F.explode(_pairs(F.col("sources"))).alias("p")).select(
        *group, F.col("p.a").alias("source_a"), F.col("p.b").alias("source_b"), count)


def key_overlap(long: DataFrame) -> DataFrame:
    """Per pair of sources: each side's distinct keys, shared keys and Jaccard.

    Every pair of sources present is listed, sharing or not; the list of
    sources is as long as the number of sources.
    """
    ks = (long.select(normalized_key("email").alias("key"), "sourceid")
          .where(F.col("key").isNotNull() & F.col("sourceid").isNotNull()).distinct())
    per_source = ks.groupBy("sourceid").agg(F.count("*").alias("keys"))
    sets = (ks.groupBy("key").agg(F.array_sort(F.collect_list("sourceid")).alias("sources"))
            .where(F.size("sources") >= 2)
            .groupBy("sources").agg(F.count("*").alias("n")))
    shared = (_weighted_pairs(sets, [], "n")
              .groupBy("source_a", "source_b").agg(F.sum("n").alias("shared")))
    keys_a = per_source.select(F.col("sourceid").alias("source_a"), F.col("keys").alias("keys_a"))
    keys_b = per_source.select(F.col("sourceid").alias("source_b"), F.col("keys").alias("keys_b"))
    all_pairs = source_pairs(per_source).join(keys_a, "source_a").join(keys_b, "source_b")
    out = all_pairs.join(shared, ["source_a", "source_b"], "left").fillna(0, subset=["shared"])
    return out.select(
        "source_a", "source_b", F.col("keys_a").cast("bigint"), F.col("keys_b").cast("bigint"),
        F.col("shared").cast("bigint"),
        (F.col("shared") / (F.col("keys_a") + F.col("keys_b") - F.col("shared"))).alias("jaccard"))


def source_agreement(long: DataFrame) -> DataFrame:
    """Per attribute and source pair: shared keys, keys whose value sets meet, and the rate.

    Shared keys come from each (attribute, key)'s source set, counted per
    distinct set. Agreement comes from each (attribute, key, value)'s source
    set: a pair agrees on a key when some value has both, counted once per key.
    """
    claims = (long.select("attribute", normalized_key("email").alias("key"), "sourceid",
                          F.lower(trim_spaces("entry")).alias("value"))
              .where(F.col("key").isNotNull() & F.col("sourceid").isNotNull()
                     & F.col("value").isNotNull() & (F.col("value") != "")))
    covered = claims.select("attribute", "key", "sourceid").distinct()
    cover_sets = (covered.groupBy("attribute", "key")
                  .agg(F.array_sort(F.collect_list("sourceid")).alias("sources"))
                  .where(F.size("sources") >= 2)
                  .groupBy("attribute", "sources").agg(F.count("*").alias("n")))
    shared = (_weighted_pairs(cover_sets, ["attribute"], "n")
              .groupBy("attribute", "source_a", "source_b").agg(F.sum("n").alias("shared_keys")))
    value_sets = (claims.select("attribute", "key", "value", "sourceid").distinct()
                  .groupBy("attribute", "key", "value")
                  .agg(F.array_sort(F.collect_list("sourceid")).alias("sources"))
                  .where(F.size("sources") >= 2))
    agreeing = (value_sets.select("attribute", "key", F.explode(_pairs(F.col("sources"))).alias("p"))
                .select("attribute", "key", F.col("p.a").alias("source_a"),
                        F.col("p.b").alias("source_b"))
                .distinct()
                .groupBy("attribute", "source_a", "source_b").agg(F.count("*").alias("agreeing_keys")))
    out = shared.join(agreeing, ["attribute", "source_a", "source_b"], "left") \
        .fillna(0, subset=["agreeing_keys"])
    return out.select("attribute", "source_a", "source_b",
                      F.col("shared_keys").cast("bigint"), F.col("agreeing_keys").cast("bigint"),
                      (F.col("agreeing_keys") / F.col("shared_keys")).alias("agreement"))
