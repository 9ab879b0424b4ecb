"""Reading attribute tables from files and from the catalog.

An attribute family is a set of narrow tables ``(email, entry, sourceid)``,
one per attribute, plus optional long tables that already carry an
``attribute`` column. Everything downstream works on one long frame
``(attribute, email, entry, sourceid)``.

The narrow tables of a folder are read in one scan, however many there are, and
the attribute comes from the name of the file that each row was read from.
Tables found in a catalog can lie anywhere and are stacked one by one.
"""

from __future__ import annotations

import fnmatch
from collections import defaultdict
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from attrforge.workspace import table_path

RAW_SCHEMA = T.StructType([
    T.StructField("email", T.StringType()),
    T.StructField("entry", T.StringType()),
    T.StructField("sourceid", T.LongType()),
])

LONG_SCHEMA = T.StructType([
    T.StructField("attribute", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("entry", T.StringType()),
    T.StructField("sourceid", T.LongType()),
])

LONG_COLUMNS = [f.name for f in LONG_SCHEMA.fields]

# The five coded attribute tables and the stacked table of all other attributes.
NARROW_ATTRIBUTES = ("age", "gender", "netincome", "ethnicity", "firstname")
FAMILY_PREFIX = "field_"
STACKED_TABLE = "field_observations"


def read_raw(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read one narrow attribute table with its declared schema."""
    return spark.read.format(fmt).schema(RAW_SCHEMA).load(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` as stored."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def union_all(parts: list[DataFrame]) -> DataFrame:
    """Stack frames pairwise, so that hundreds of them nest only a few levels deep."""
    while len(parts) > 1:
        parts = [parts[i].unionByName(parts[i + 1]) if i + 1 < len(parts) else parts[i]
                 for i in range(0, len(parts), 2)]
    return parts[0]


def scan_narrow_tables(spark: SparkSession, locations: Mapping[str, str],
                       fmt: str = "parquet") -> DataFrame:
    """Read narrow tables ``{attribute: location}`` as one long frame.

    Each table's rows carry its attribute as a literal, so a filter on the
    attribute skips whole tables and the way a path is written does not matter.
    """
    if not locations:
        return spark.createDataFrame([], LONG_SCHEMA)
    return union_all([
        read_raw(spark, path, fmt).select(F.lit(attribute).alias("attribute"), "email", "entry", "sourceid")
        for attribute, path in locations.items()])


def family_tables(spark: SparkSession, data_dir: str, prefix: str = FAMILY_PREFIX) -> list[str]:
    """Names of the family tables stored in a folder, sorted. Lists files without reading them."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .load(f"{data_dir.rstrip('/')}/{prefix}*.parquet").select("path"))
    name = F.regexp_extract("path", rf"/({prefix}[^/]*)\.parquet(?:/[^/]*)*\z", 1)
    return sorted(r.name for r in files.select(name.alias("name")).distinct().collect())


def read_stacked(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read a long table that already carries the attribute column."""
    return spark.read.format(fmt).schema(LONG_SCHEMA).load(path).select(*LONG_COLUMNS)


def family_from_folder(spark: SparkSession, data_dir: str,
                       attributes: Iterable[str] | None = None,
                       stacked: str | None = STACKED_TABLE) -> DataFrame:
    """The whole family stored as ``<data_dir>/field_<attr>.parquet`` tables.

    Without ``attributes`` every such table counts, however many there are;
    ``stacked`` is the table that holds many attributes, if there is one.
    """
    if attributes is None:
        found = family_tables(spark, data_dir)
        attributes = [t[len(FAMILY_PREFIX):] for t in found if t != stacked]
        stacked = stacked if stacked in found else None
    parts = []
    if paths := [table_path(data_dir, f"{FAMILY_PREFIX}{a}") for a in attributes]:
        name = F.substring_index(F.substring_index("_metadata.file_path", f"/{FAMILY_PREFIX}", -1), ".parquet", 1)
        name = F.when(name.contains("%"), F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))).otherwise(name)
        parts.append(spark.read.schema(RAW_SCHEMA).parquet(*paths).select(name.alias("attribute"), "email", "entry", "sourceid"))
    if stacked:
        parts.append(read_stacked(spark, table_path(data_dir, stacked)))
    return union_all(parts) if parts else spark.createDataFrame([], LONG_SCHEMA)


def coded_from_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five narrow attribute tables only, as one long frame."""
    return family_from_folder(spark, data_dir, NARROW_ATTRIBUTES, stacked=None)


# ---------------------------------------------------------------- catalog


def register_parquet_tables(spark: SparkSession, database: str,
                            tables: Mapping[str, str]) -> None:
    """Expose Parquet files as external tables ``database.name``.

    The catalog only records the location; dropping a table keeps the files.
    """
    for name, path in tables.items():
        spark.sql(f"CREATE TABLE IF NOT EXISTS {database}.{name} "
                  f"USING parquet LOCATION '{path}'")


def _table_detail(spark: SparkSession, qualified: str) -> dict[str, str]:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {qualified}").collect()
    return {r.col_name: r.data_type for r in rows if r.col_name}


def list_family_tables(spark: SparkSession, database: str,
                       pattern: str = FAMILY_PREFIX + "*") -> list[str]:
    """Names of the tables in ``database`` matching a glob pattern, sorted."""
    names = [t.name for t in spark.catalog.listTables(database)]
    return sorted(n for n in names if fnmatch.fnmatchcase(n, pattern))


def describe_tables(spark: SparkSession, database: str,
                    pattern: str = FAMILY_PREFIX + "*") -> DataFrame:
    """One row per column of every matching table: name, position, column, type."""
    rows = []
    for name in list_family_tables(spark, database, pattern):
        for pos, c in enumerate(spark.catalog.listColumns(f"{database}.{name}"), start=1):
            rows.append((name, pos, c.name, c.dataType.lower()))
    return spark.createDataFrame(
        rows, "table_name string, position int, column_name string, data_type string")


def narrow_attributes(spark: SparkSession, database: str, pattern: str = FAMILY_PREFIX + "*") -> list[str]:
    """Attributes that have a table of their own in ``database``, with or without rows."""
    columns = {name: {c.name for c in spark.catalog.listColumns(f"{database}.{name}")}
               for name in list_family_tables(spark, database, pattern)}
    return [name[len(pattern.split("*", 1)[0]):] for name, found in columns.items()
            if {"email", "entry", "sourceid"} <= found and "attribute" not in found]


def discover_family(spark: SparkSession, database: str,
                    pattern: str = FAMILY_PREFIX + "*",
                    key: str = "email", value: str = "entry",
                    source: str = "sourceid") -> DataFrame:
    """Read every member of an attribute family as one long frame.

    Members match ``pattern`` and have the key, value and source columns.
    Members that also have an ``attribute`` column are already long and are
    read as they are; the others get ``attribute`` = their name after the
    pattern's fixed prefix.
    """
    prefix = pattern.split("*", 1)[0]
    narrow: dict[str, dict[str, str]] = defaultdict(dict)
    parts: list[DataFrame] = []
    for name in list_family_tables(spark, database, pattern):
        qualified = f"{database}.{name}"
        cols = {c.name: c for c in spark.catalog.listColumns(f"{database}.{name}")}
        if not {key, value, source} <= set(cols):
            continue
        if "attribute" in cols:
            parts.append(spark.table(qualified).select(
                F.col("attribute").cast("string"),
                F.col(key).cast("string").alias("email"),
                F.col(value).cast("string").alias("entry"),
                F.col(source).cast("bigint").alias("sourceid")))
            continue
        detail = _table_detail(spark, qualified)
        partitioned = any(c.isPartition for c in cols.values())
        location = detail.get("Location")
        provider = (detail.get("Provider") or "").lower()
        same_names = [key, value, source] == ["email", "entry", "sourceid"]
        if location and provider in ("parquet", "orc", "json") and not partitioned and same_names:
            narrow[provider][name[len(prefix):]] = location
        else:
            parts.append(spark.table(qualified).select(
                F.lit(name[len(prefix):]).alias("attribute"),
                F.col(key).cast("string").alias("email"),
                F.col(value).cast("string").alias("entry"),
                F.col(source).cast("bigint").alias("sourceid")))
    for provider, locations in sorted(narrow.items()):
        parts.insert(0, scan_narrow_tables(spark, locations, provider))
    if not parts:
        return spark.createDataFrame([], LONG_SCHEMA)
    return union_all(parts).select(*LONG_COLUMNS)


# ---------------------------------------------------------------- manifest

MANIFEST_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("data_type", T.StringType()),
])


def export_manifest(described: DataFrame, path: str) -> None:
    """Write table metadata as one JSON-lines manifest file."""
    described.coalesce(1).write.mode("overwrite").json(path)


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Load a JSON manifest with its declared schema (nothing is inferred)."""
    return spark.read.schema(MANIFEST_SCHEMA).json(path)
