"""Finding the real type of attributes that are stored as text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from attrforge.functions.text import is_sentinel, normalized_key, trim_spaces

YES, NO = ("y", "yes", "true", "1"), ("n", "no", "false", "0")
#: Types in the order in which they are tried; every value fits the last.
TYPES = ("boolean", "date", "bigint", "string")


def as_boolean(value: Column) -> Column:
    return F.when(F.lower(value).isin(*YES), True).when(F.lower(value).isin(*NO), False)


def as_date(value: Column) -> Column:
    """yyyy-mm-dd, mm/dd/yyyy or yyyymmdd, if there is such a day, from the year 1000 on."""
    joined = F.regexp_replace(F.regexp_replace(value, r"^([0-9]{2})/([0-9]{2})/([0-9]{4})\z", "$3-$1-$2"),
                              r"^([0-9]{4})([0-9]{2})([0-9]{2})\z", "$1-$2-$3")
    return F.when(joined.rlike(r"^[1-9][0-9]{3}-[0-9]{2}-[0-9]{2}\z"), joined.try_cast("date"))


def as_bigint(value: Column) -> Column:
    """Whole numbers of up to 18 digits without leading zeros, so that the text comes back unchanged."""
    return F.when(value.rlike(r"^(0|-?[1-9][0-9]{0,17})\z"), value.try_cast("bigint"))


def typed_values(long: DataFrame) -> DataFrame:
    """Per normalized key and attribute, its greatest value by the attribute's own type.

    An attribute has the first type that all its values fit, placeholders aside. The greatest value is
    found for every type in the same aggregation, so the rows are read once and the types, one row per
    attribute, come from its result. Returns email, attribute, type and value, written as text.
    """
    value = F.col("value")
    readings = {"boolean": as_boolean(value), "date": as_date(value), "bigint": as_bigint(value), "string": value}
    rows = (long.where(F.col("email").isNotNull() & ~is_sentinel("entry"))
            .select(normalized_key("email").alias("email"), "attribute", trim_spaces("entry").alias("value")))
    best = rows.groupBy("email", "attribute").agg(
        *[F.max(reading).alias(name) for name, reading in readings.items()],
        *[F.bool_and(reading.isNotNull()).alias(f"all_{name}") for name, reading in readings.items()])
    fitting = F.coalesce(*[F.when(F.bool_and(f"all_{name}"), F.lit(name)) for name in TYPES])
    types = best.groupBy("attribute").agg(fitting.alias("type"))
    written = F.coalesce(*[F.when(F.col("type") == name, F.col(name).cast("string")) for name in TYPES])
    return best.join(F.broadcast(types), "attribute").select("email", "attribute", "type", written.alias("value"))
