"""Which value held from when to when."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from attrforge.functions.dates import utc_day

PAIR = ["email", "attribute"]


def beside(rows: DataFrame, value: str, out: str, later: bool = False) -> DataFrame:
    """Add the ``value`` of the row before (or after) each row of its key and attribute, by time.

    A placeholder key can have a statement from every delivery. So rows are ordered within each day
    only, and joined to what the nearest day with rows has at its end (or start). No task holds more
    than a day of one key, or one row per day.
    """
    sign = -1 if later else 1
    time = F.unix_micros("at") * sign
    neighbour = F.lag(value).over(Window.partitionBy(*PAIR, "day").orderBy(time))
    edges = rows.groupBy(*PAIR, "day").agg(F.max_by(value, time).alias("edge"))
    other_day = F.lag("edge").over(Window.partitionBy(*PAIR).orderBy(F.unix_date("day") * sign))
    return (rows.withColumn("_near", neighbour).join(edges.select(*PAIR, "day", other_day.alias("_far")), [*PAIR, "day"])
            .withColumn(out, F.coalesce("_near", "_far")).drop("_near", "_far"))


def value_periods(claims: DataFrame, at: Column) -> DataFrame:
    """Periods in which each key and attribute kept one value: value, valid_from and valid_to.

    ``claims`` holds email, attribute, value, delivery_id and line_no, none of them NULL. A delivery
    states the value of its last line. Of statements of the same time the largest delivery_id counts. A
    period begins with a value that differs from the one before and ends when the next one begins.
    """
    stated = claims.groupBy(*PAIR, at.alias("at")).agg(F.max(F.struct("delivery_id", "line_no", "value"))["value"].alias("value"))
    begun = beside(stated.withColumn("day", utc_day(F.col("at"))), "value", "before").where("before IS NULL OR value != before")
    return beside(begun, "at", "valid_to", later=True).select(*PAIR, "value", F.col("at").alias("valid_from"), "valid_to")
