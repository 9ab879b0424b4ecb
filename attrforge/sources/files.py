"""File formats, catalog registration and safe publication.

CSV needs care to round-trip every value: spaces at both ends, the empty
string, the text 'NULL' and a real NULL must stay distinct, and long or
multi-line values must survive. Values are written with doubled inner quotes
and surrounding spaces kept; NULL is an empty unquoted field and the empty
string a quoted ``""``. Spark's reader turns both into the same empty text
before its NULL test, so on reading a quoted empty field is mapped to a
marker character that never stands alone in the data, and the marker back to
the empty string.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}
EMPTY_MARKER = "\u0000"
CSV_READ_OPTIONS = {**CSV_WRITE_OPTIONS, "emptyValue": EMPTY_MARKER, "multiLine": "true"}

FORMATS = ("csv", "json", "parquet", "orc", "avro")


def _options(fmt: str, reading: bool = True) -> dict[str, str]:
    if fmt == "csv":
        return dict(CSV_READ_OPTIONS if reading else CSV_WRITE_OPTIONS)
    if fmt == "json" and not reading:
        return {"ignoreNullFields": "false"}
    return {}


def restore_empty(df: DataFrame, fmt: str) -> DataFrame:
    """Map the CSV empty-string marker back to ''; other formats pass through."""
    if fmt != "csv":
        return df
    return df.select(*[
        F.when(F.col(f.name) == EMPTY_MARKER, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, T.StringType) else F.col(f.name) for f in df.schema.fields])


def write_format(df: DataFrame, path: str, fmt: str, mode: str = "overwrite") -> None:
    """Write ``df`` in ``fmt`` with options that keep every value intact."""
    if fmt not in FORMATS:
        raise ValueError(f"unsupported format {fmt!r}; choose one of {FORMATS}")
    df.write.mode(mode).format(fmt).options(**_options(fmt, reading=False)).save(path)


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite",
                  files: int | None = None) -> DataFrame:
    """Write unpartitioned Parquet with an explicit mode and read it back.

    By default every task writes its own file, in parallel. ``files`` asks for
    that many output files instead (``files=1`` gives a single file, at the
    price of funnelling all rows through one task).
    """
    if files:
        df = df.repartition(files)
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)


def read_format(spark: SparkSession, path: str, fmt: str, schema: T.StructType) -> DataFrame:
    """Read files in ``fmt`` with a declared schema; nothing is inferred."""
    return restore_empty(
        spark.read.format(fmt).options(**_options(fmt)).schema(schema).load(path), fmt)


def copy_to_parquet(spark: SparkSession, csv_path: str, out_path: str,
                    schema: T.StructType, keep: list[str]) -> DataFrame:
    """Read CSV with a declared schema and store the ``keep`` columns as Parquet.

    Every row is kept, repeats included; the output folder is unpartitioned.
    """
    read_format(spark, csv_path, "csv", schema).select(*keep) \
        .write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path)


def _ddl(schema: T.StructType, comments: dict[str, str] | None = None) -> str:
    cols = []
    for f in schema.fields:
        c = f"`{f.name}` {f.dataType.simpleString().upper()}"
        if comments and f.name in comments:
            c += " COMMENT '" + comments[f.name].replace("'", "\\'") + "'"
        cols.append(c)
    return ", ".join(cols)


def register_table(spark: SparkSession, table: str, path: str, fmt: str,
                   schema: T.StructType, comments: dict[str, str] | None = None,
                   properties: dict[str, str] | None = None,
                   if_not_exists: bool = True) -> None:
    """Create an external table over existing files.

    The catalog records the location, format options, column comments and
    properties; dropping the table leaves the files in place.
    """
    opts = _options(fmt)
    props = {"classification": fmt, **(properties or {})}
    def literal(v: str) -> str:
        return "'" + v.replace("\\", "\\\\").replace("'", "\\'").replace(EMPTY_MARKER, "\\u0000") + "'"
    options_sql = (" OPTIONS (" + ", ".join(f"'{k}' {literal(v)}" for k, v in opts.items()) + ")"
                   if opts else "")
    props_sql = ", ".join(f"'{k}' = '{v}'" for k, v in props.items())
    spark.sql(
        f"CREATE TABLE {'IF NOT EXISTS ' if if_not_exists else ''}{table} ({_ddl(schema, comments)}) "
        f"USING {fmt}{options_sql} LOCATION '{path}' TBLPROPERTIES ({props_sql})")


def convert_format(spark: SparkSession, df: DataFrame, fmt: str, path: str,
                   table: str) -> DataFrame:
    """Write ``df`` as ``fmt``, register it with its classification, read it back."""
    write_format(df, path, fmt)
    register_table(spark, table, path, fmt, df.schema, if_not_exists=False)
    return restore_empty(spark.table(table), fmt)


# ------------------------------------------------------------- publication


def next_version(spark: SparkSession, database: str, name: str) -> int:
    """One more than the highest number among the tables ``name__v<number>``."""
    found = [re.fullmatch(re.escape(name) + r"__v(\d+)", t.name) for t in spark.catalog.listTables(database)]
    return max((int(m[1]) for m in found if m), default=0) + 1


def publish_version(spark: SparkSession, df: DataFrame, database: str, name: str,
                    drop_previous: bool = False) -> str:
    """Write ``df`` as a new table version and repoint the view ``name`` at it.

    Readers of ``name`` see the previous version in full until the view is
    replaced, then the new one in full. The previous version is dropped only
    when ``drop_previous`` is set. Returns the new version's table name.
    """
    version = next_version(spark, database, name)
    target = f"{database}.{name}__v{version}"
    df.write.format("parquet").saveAsTable(target)
    spark.sql(f"CREATE OR REPLACE VIEW {database}.{name} AS SELECT * FROM {target}")
    if drop_previous:
        spark.sql(f"DROP TABLE IF EXISTS {database}.{name}__v{version - 1}")
    return target


def store_partitioned(df: DataFrame, path: str, column: str,
                      rows_per_task: int = 2_000_000) -> DataFrame:
    """Store ``df`` as Parquet partitioned by ``column``, replacing earlier runs.

    Rows are clustered by the partition column so each task writes few
    folders. A partition value with more than ``rows_per_task`` rows is split
    over several tasks by a salt sized from its row count, repeated rows too, so a hot value
    does not land on one task while small values still get one file each. The
    per-value counts have one row per partition folder and are broadcast.
    """
    counts = df.groupBy(column).agg(F.count("*").alias("_n"))
    pieces = F.greatest(F.ceil(F.col("_n") / F.lit(rows_per_task)), F.lit(1))
    salted = (df.join(F.broadcast(counts), column)
              .withColumn("_salt", F.pmod(F.monotonically_increasing_id(), pieces)))
    # An explicit task count: adaptive execution would otherwise merge the
    # small partitions into one task that writes every folder in turn.
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (salted.repartition(tasks, F.col(column), F.col("_salt")).drop("_n", "_salt")
     .write.mode("overwrite").partitionBy(column).parquet(path))
    return df.sparkSession.read.parquet(path).select(*df.columns)
