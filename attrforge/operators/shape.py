"""Schema-level reshaping: mapping, pruning, widening and naming columns."""

from __future__ import annotations


from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Longest published column name.
MAX_COLUMN_NAME = 128


def drop_null_columns(df: DataFrame) -> DataFrame:
    """Drop every column that is NULL in all rows; rows are never dropped.

    One aggregation counts the non-NULL values of all columns at once.
    """
    counts = df.agg(*[F.count(F.col(c)).alias(f"c{i}") for i, c in enumerate(df.columns)]).first()
    keep = [c for i, c in enumerate(df.columns) if counts[f"c{i}"] > 0]
    return df.select(*keep)


def widen_small_ints(df: DataFrame) -> DataFrame:
    """Cast TINYINT and SMALLINT columns to INT; everything else passes unchanged."""
    small = (T.ByteType, T.ShortType)
    return df.select(*[F.col(f.name).cast("int").alias(f.name)
                       if isinstance(f.dataType, small) else F.col(f.name)
                       for f in df.schema.fields])


def conform_name(c, longest: int = MAX_COLUMN_NAME):
    """Lower-case, replace characters outside [a-z0-9_] by '_', cut to ``longest`` characters."""
    return F.substring(F.regexp_replace(F.lower(c), "[^a-z0-9_]", "_"), 1, longest)


def conform_names(names: DataFrame, column: str = "attribute") -> DataFrame:
    """Publishable column name per distinct name, flagging names that collide.

    Collisions are found by counting names per conformed result, so the check
    costs one aggregation however many names there are.
    """
    distinct = names.select(F.col(column).alias("attribute")).distinct()
    mapped = distinct.select("attribute", conform_name(F.col("attribute")).alias("column_name"))
    counts = mapped.groupBy("column_name").agg(F.count("*").alias("_n"))
    return (mapped.join(counts, "column_name")
            .select("attribute", "column_name", (F.col("_n") > 1).alias("collides")))


class NameCollision(ValueError):
    """Two attribute names map to the same published column name."""


def publishable_columns(conformed: DataFrame) -> dict[str, str]:
    """``{attribute: column}`` for publishing; raises when any names collide.

    The mapping has one entry per attribute of the schema being published.
    """
    rows = conformed.collect()
    clashes = sorted(r.attribute for r in rows if r.collides)
    if clashes:
        raise NameCollision(f"column names collide for: {clashes}")
    return {r.attribute: r.column_name for r in rows}
