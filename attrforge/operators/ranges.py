"""Amounts stated as numbers, bands or open ends, and the range that most sources support."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from attrforge.functions.text import normalized_key, trim_spaces

NUMBER = r"\$?(?:[0-9]{1,12}|[0-9]{1,3}(?:,[0-9]{3}){1,3})(?:\.[0-9]{1,2})?[Kk]?"
AMOUNTS = rf"^({NUMBER})(?:(\+)|-({NUMBER}))?\z"
#: Upper end, in cents, of ranges without one; every number that can be stated is smaller.
OPEN = 10**18


def cents(number: Column) -> Column:
    """An amount such as ``$90,000``, ``90000.00`` or ``90K`` in cents; NULL for other texts."""
    plain = F.regexp_replace(number, "[$,Kk]", "").try_cast("decimal(14,2)")
    return (plain * F.when(F.lower(number).endswith("k"), 100_000).otherwise(100)).cast("bigint")


def amount(in_cents: Column) -> Column:
    return (in_cents.cast("decimal(20,0)") / 100).cast("decimal(18,2)")


def stated_ranges(observations: DataFrame) -> DataFrame:
    """The distinct ranges (low and high, in cents) that each source states for each normalized key."""
    part = [F.regexp_extract("text", AMOUNTS, i) for i in range(4)]
    low = cents(part[1])
    high = F.when(part[2] != "", OPEN).when(part[3] != "", cents(part[3])).otherwise(low)
    return (observations.where("email IS NOT NULL AND sourceid IS NOT NULL")
            .select(normalized_key("email").alias("email"), "sourceid", trim_spaces("entry").alias("text"))
            .select("email", "sourceid", low.alias("low"), high.alias("high")).where("low <= high").distinct())


def best_supported_range(observations: DataFrame) -> DataFrame:
    """Per normalized key, the unbroken range of amounts that most of its sources allow.

    A source allows an amount if any of its entries includes it; of several ranges with equal support the
    highest wins. Returns email, low, high (NULL if open-ended), support and sources.

    Repeats are removed before a key's ranges meet, so its task holds distinct ranges of its sources only.
    Ends are laid out on a line where 2n is the amount n and 2n + 1 the gap behind it: a range enters at an
    even place and leaves at an odd one, and the best stretch ends with the first place after its start.
    """
    own = Window.partitionBy("email", "sourceid").orderBy("low", "high")
    reached = F.max("high").over(own.rowsBetween(Window.unboundedPreceding, -1))
    joined = (stated_ranges(observations).repartition("email")
              .withColumn("apart", F.when(F.col("low") <= reached, 0).otherwise(1))
              .withColumn("stretch", F.sum("apart").over(own.rowsBetween(Window.unboundedPreceding, 0)))
              .groupBy("email", "sourceid", "stretch").agg(F.min("low").alias("low"), F.max("high").alias("high")))
    first = F.when(F.col("stretch") == 1, 1).otherwise(0)
    ends = joined.select("email", F.inline(F.array(
        F.struct((F.col("low") * 2).alias("place"), F.lit(1).alias("change"), first.alias("source")),
        F.struct((F.col("high") * 2 + 1).alias("place"), F.lit(-1).alias("change"), F.lit(0).alias("source")))))
    line = Window.partitionBy("email").orderBy("place")
    best = (ends.select("email", "source", F.struct(
                F.sum("change").over(line).alias("support"), "place", F.lead("place").over(line).alias("next")).alias("at"))
            .groupBy("email").agg(F.max("at").alias("at"), F.sum("source").alias("sources")))
    high = F.expr("(at.next - 1) div 2")
    return best.select("email", amount(F.expr("at.place div 2")).alias("low"),
                       F.when(high < OPEN, amount(high)).alias("high"), "at.support", "sources")
