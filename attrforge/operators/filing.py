"""Telling by its values which attribute a delivered file carries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from attrforge.functions.text import is_sentinel


def looks(entry: Column) -> Column:
    """A value as it stands and as a pattern, with every word as ``a`` and every digit as ``9``."""
    text = F.lower(F.trim(entry))
    pattern = F.regexp_replace(F.regexp_replace(text, r"[\p{L}\p{M}]+", "a"), "[0-9]", "9")
    pattern = F.regexp_replace(pattern, r"a(?:[ ,.;:'-]+a)+", "a a")
    return F.array(F.struct(F.lit("value").alias("kind"), text.alias("look")),
                   F.struct(F.lit("pattern").alias("kind"), pattern.alias("look")))


def typical_looks(long: DataFrame, least_share: float = 0.005, closed: float = 0.9,
                  least_known: int = 200) -> DataFrame:
    """What the values of each attribute look like: attribute, kind, look and its share of the values.

    An attribute whose frequent values make up the share ``closed`` of all is known by these values, any other by
    its frequent patterns. Frequent means ``least_share`` or more, so an attribute has at most
    1 / ``least_share`` rows, however much data there is. Attributes with fewer than ``least_known`` values are
    left out, because too little is known of what they may hold.
    """
    seen = long.where(~is_sentinel("entry")).select("attribute", F.inline(looks(F.col("entry"))))
    counts = seen.groupBy("attribute", "kind", "look").agg(F.count("*").alias("n"))
    totals = counts.where("kind = 'value'").groupBy("attribute").agg(F.sum("n").alias("total")).where(F.col("total") >= least_known)
    shares = (counts.join(F.broadcast(totals), "attribute").withColumn("share", F.col("n") / F.col("total"))
              .where(F.col("share") >= least_share))
    kinds = shares.where("kind = 'value'").groupBy("attribute").agg((F.sum("share") >= closed).alias("by_value"))
    by_value = F.coalesce("by_value", F.lit(False))
    return (shares.join(F.broadcast(kinds), "attribute", "left").where((F.col("kind") == "value") == by_value)
            .select("attribute", "kind", "look", "share"))


def misfiled(lines: DataFrame, typical: DataFrame, least_values: int = 5, strange: float = 0.5,
             at_home: float = 0.9) -> DataFrame:
    """Files whose values are strange to their own attribute and at home in another one.

    ``lines`` has delivery_id, file_name, attribute and entry; placeholders don't count, and files with fewer
    than ``least_values`` other values aren't judged. A file is misfiled if less than the share ``strange`` of
    its values look typical of its attribute, and the share ``at_home`` or more typical of another.
    Returns delivery_id, file_name, attribute, likely_attribute, values, own_share and likely_share. Of
    several such attributes the one whose usual values come closest is named. Files of attributes that
    ``typical`` lacks aren't judged.
    """
    file = ["delivery_id", "file_name", "attribute"]
    values = lines.where(~is_sentinel("entry")).select(*file, F.inline(looks(F.col("entry"))))
    counts = values.groupBy(*file, "kind", "look").agg(F.count("*").alias("n"))
    sizes = counts.where("kind = 'value'").groupBy(*file).agg(F.sum("n").alias("values"))
    known = typical.withColumnRenamed("attribute", "other")
    fits = (counts.join(F.broadcast(known), ["kind", "look"]).groupBy(*file, "other")
            .agg(F.sum("n").alias("fitting"), F.sum(F.col("n") * F.col("share")).alias("closeness")))
    own = F.max(F.when(F.col("other") == F.col("attribute"), F.col("fitting")))
    best = F.max(F.when(F.col("other") != F.col("attribute"), F.struct("fitting", "closeness", "other")))
    judged = (fits.groupBy(*file).agg(F.coalesce(own, F.lit(0)).alias("own"), best.alias("best")).join(sizes, file)
              .join(F.broadcast(typical.select("attribute").distinct()), "attribute", "left_semi"))
    own_share, likely_share = F.col("own") / F.col("values"), F.col("best.fitting") / F.col("values")
    return (judged.where((F.col("values") >= least_values) & (own_share < strange) & (likely_share >= at_home))
            .select(*file, F.col("best.other").alias("likely_attribute"), "values",
                    own_share.alias("own_share"), likely_share.alias("likely_share")))
