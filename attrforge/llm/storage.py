"""Intermediate tables of multi-step jobs, kept in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from attrforge.workspace import run_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back.

    The rows are computed once, later steps survive the loss of any executor,
    and the plan starts afresh from the files.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def dealt_out(items: DataFrame, most: int = 10_000) -> DataFrame:
    """Give each row a task of its own, or spread the rows evenly over ``most`` tasks.

    For small rows that stand for much work, such as files to read: by their size alone Spark
    would hand them all to one task.
    """
    return items.repartition(max(1, min(items.count(), most)))
