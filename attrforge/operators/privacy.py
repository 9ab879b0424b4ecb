"""Publishing profiles of people without singling anyone out."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def anonymous_profiles(people: DataFrame, attributes: Sequence[str], least: int = 10) -> DataFrame:
    """Counts of people with equal ``attributes``, none but the empty profile describing fewer than ``least``.

    ``people`` has one row per person. The attributes are given up one after the other, in the given
    order, by everyone whose profile is still too rare; NULLs count as equal. People are counted once, and
    all later steps work on the counts. Returns the attributes and ``people``, which sums to the input rows.
    """
    profiles = people.groupBy(*attributes).agg(F.count("*").alias("people"))
    for attribute in attributes:
        kept = F.when(F.col("people") >= least, F.col(attribute))
        profiles = profiles.withColumn(attribute, kept).groupBy(*attributes).agg(F.sum("people").alias("people"))
    return profiles
