"""Iterative source trust estimation (truth discovery by weighted voting).

Claims are distinct ``(key, attribute, source, value)``. Each round scores a
value by the summed trust of the sources claiming it, picks the best value per
(key, attribute), and sets each source's trust to the share of its claims that
won. The claims are stored once, and the rounds re-score only keys and
attributes with competing values (an unopposed value always wins); the trust table
handed to each round holds one number per source (the set of sources is
fixed and small), so it travels to the tasks as a literal map while the claims
never leave the cluster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attrforge.functions.text import normalized_key, trim_spaces

SCORE_DECIMALS = 9


def claims(long: DataFrame) -> DataFrame:
    """(key, attribute, sourceid, value) with key and value normalized; repeats stay."""
    return (long.select(normalized_key("email").alias("key"), "attribute", "sourceid",
                        trim_spaces("entry").alias("value"))
            .where(F.col("key").isNotNull() & F.col("sourceid").isNotNull()
                   & F.col("value").isNotNull() & (F.col("value") != "")))


def _trust_lookup(trust: dict[int, float]):
    pairs = []
    for s, t in sorted(trust.items()):
        pairs += [F.lit(s).cast("bigint"), F.lit(float(t)).cast("double")]
    return F.create_map(*pairs)


def claims_by_value(c: DataFrame) -> DataFrame:
    """Claims grouped per (key, attribute, value) with the list of claiming sources.

    A list holds each source once, so its length is bounded by the number of
    sources; repeated claims are dropped as it is built, in the same shuffle.
    """
    return c.groupBy("key", "attribute", "value").agg(
        F.array_sort(F.collect_set("sourceid")).alias("sources"))


def winning_claims_per_source(by_value: DataFrame, trust: dict[int, float]) -> DataFrame:
    """One round: per source, how many of its claims hold the winning value.

    A value's score is computed on its own row from its source list; only
    the winner search per (key, attribute) shuffles, with its partial max
    taken before the shuffle, and the per-source counts are tiny.
    """
    lookup = _trust_lookup(trust)
    score = F.round(F.aggregate("sources", F.lit(0.0).cast("double"),
                                lambda acc, s: acc + F.element_at(lookup, s)), SCORE_DECIMALS)
    winners = by_value.groupBy("key", "attribute").agg(
        F.max(F.struct(score.alias("score"), F.col("value"), F.col("sources"))).alias("w"))
    return (winners.select(F.explode("w.sources").alias("sourceid"))
            .groupBy("sourceid").agg(F.count("*").alias("wins")))


def _stored_claims(long: DataFrame, work_path: str | None) -> DataFrame:
    """Claims grouped by value, tagged ``contested`` when their (key, attribute)
    has more than one candidate value, stored once (partitioned by the tag).

    The grouped claims are stored before they are tagged: both sides of the tagging join then
    come straight from a shuffle, so adaptive execution can split a key that holds many values.
    """
    by_value = claims_by_value(claims(long))
    spark = long.sparkSession

    def kept(df: DataFrame, name: str) -> DataFrame:
        if not work_path:
            return df
        df.write.mode("overwrite").parquet(f"{work_path}/{name}")
        return spark.read.parquet(f"{work_path}/{name}")

    by_value = kept(by_value, "values")
    rivals = kept(by_value.groupBy("key", "attribute").agg(F.count("*").alias("_n"))
                  .where(F.col("_n") > 1), "rivals")
    tagged = by_value.join(rivals, ["key", "attribute"], "left").select(
        "key", "attribute", "value", "sources", F.col("_n").isNotNull().alias("contested"))
    if not work_path:
        return tagged
    tagged.write.mode("overwrite").partitionBy("contested").parquet(f"{work_path}/tagged")
    stored = spark.read.parquet(f"{work_path}/tagged")
    return stored.withColumn("contested", F.col("contested").cast("boolean"))


def _run_rounds(stored: DataFrame, rounds: int, initial: float) -> tuple[DataFrame, dict]:
    """Iterate the trust estimate.

    A value without competitors wins in every round whatever the trust, so
    those wins are counted once; the rounds re-score only contested keys and
    attributes, which stay cached across rounds.
    """
    per_source = (stored.select(F.explode("sources").alias("sourceid"))
                  .groupBy("sourceid").agg(F.count("*").alias("claims")))
    settled = (stored.where(~F.col("contested")).select(F.explode("sources").alias("sourceid"))
               .groupBy("sourceid").agg(F.count("*").alias("wins")))
    contested = stored.where(F.col("contested")).persist()
    try:
        totals = {r.sourceid: r.claims for r in per_source.collect()}
        fixed = {r.sourceid: r.wins for r in settled.collect()}
        trust = {s: initial for s in totals}
        for _ in range(rounds):
            wins = {r.sourceid: r.wins
                    for r in winning_claims_per_source(contested, trust).collect()}
            trust = {s: (fixed.get(s, 0) + wins.get(s, 0)) / n for s, n in totals.items()}
    finally:
        contested.unpersist()
    return per_source, trust


def resolve_by_trust(long: DataFrame, rounds: int = 10, initial: float = 0.8,
                     work_path: str | None = None) -> DataFrame:
    """Per (key, attribute): the value whose sources carry the most trust.

    Trust is estimated as in :func:`discover_trust`; the final scoring uses
    the last round's trust, ties going to the greatest value. Values without
    competitors win as they are; only the others are moved to be compared.
    """
    by_value = _stored_claims(long, work_path)
    _, trust = _run_rounds(by_value, rounds, initial)
    lookup = _trust_lookup(trust)
    score = F.round(F.aggregate("sources", F.lit(0.0).cast("double"),
                                lambda acc, s: acc + F.element_at(lookup, s)), SCORE_DECIMALS)
    scored = by_value.select("contested", "key", "attribute", score.alias("score"), "value", F.size("sources").alias("n"))
    winners = scored.where(F.col("contested")).groupBy("key", "attribute").agg(
        F.max(F.struct("score", "value", "n")).alias("w")).select("key", "attribute", "w.*")
    unopposed = scored.where(~F.col("contested")).drop("contested")
    return unopposed.unionByName(winners).select(
        F.col("key").alias("email"), "attribute", "value", "score", F.col("n").cast("bigint").alias("sources"))


def discover_trust(long: DataFrame, rounds: int = 10, initial: float = 0.8,
                   work_path: str | None = None) -> DataFrame:
    """Run ``rounds`` rounds and return ``(sourceid, claims, trust)``.

    The claims, grouped by value, are written once to ``work_path`` (when
    given) so that every round scans stored data instead of recomputing them.
    """
    per_source, trust = _run_rounds(_stored_claims(long, work_path), rounds, initial)
    final = _trust_lookup(trust) if trust else F.create_map().cast("map<bigint,double>")
    return per_source.select("sourceid", F.col("claims").cast("bigint"),
                             F.element_at(final, F.col("sourceid")).cast("double").alias("trust"))
