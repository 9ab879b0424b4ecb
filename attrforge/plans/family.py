"""Jobs over the whole attribute family (the coded tables plus the stacked rest).

The family is read as one long frame ``(attribute, email, entry, sourceid)``.
Family-wide resolution normalizes the key as trim(lower(email)), ignores NULL
entries and keeps the greatest entry per key and attribute, gathered into one
``MAP<attribute, value>`` per key; a wide table with one column per attribute
is published from that map.

Every job takes ``(spark, data_dir)`` where ``data_dir`` holds the tables as
``<table>.parquet`` and returns a DataFrame.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attrforge.functions.text import NO_PERSON, normalized_key
from attrforge.operators import audit as audit_ops
from attrforge.operators import profile as prof
from attrforge.operators.resolve import (conflicts, consolidate, resolve_by_priority,
                                         resolve_by_vote, resolve_max, widen_map)
from attrforge.operators.shape import (MAX_COLUMN_NAME, NameCollision, conform_names,
                                       drop_null_columns, publishable_columns,
                                       widen_small_ints)
from attrforge.operators.value_types import typed_values
from attrforge.plans import golden as g
from attrforge.sources import files
from attrforge.sources.tables import (NARROW_ATTRIBUTES, RAW_SCHEMA, STACKED_TABLE,
                                      describe_tables, discover_family, export_manifest,
                                      family_from_folder, family_tables, read_manifest, read_raw,
                                      read_table, register_parquet_tables)
from attrforge.workspace import run_database, run_dir, table_path

FAMILY_TABLES = tuple(f"field_{a}" for a in NARROW_ATTRIBUTES) + (STACKED_TABLE,)
DELIVERY_TABLES = ("deliveries", "delivery_lines")
PLACEHOLDER_KEYS = (NO_PERSON, f" {NO_PERSON} ", f"{NO_PERSON} ")
SOURCE_RANKING = (1419, 1417, 1418)


def family(spark: SparkSession, data_dir: str) -> DataFrame:
    """All family rows of a data folder as one long frame ``(attribute, email, entry, sourceid)``."""
    return family_from_folder(spark, data_dir)


def register_family(spark: SparkSession, data_dir: str, also: tuple[str, ...] = ()) -> str:
    """Register the family tables of a data folder, and others by name, in a new database."""
    db = run_database(spark, "catalog")
    register_parquet_tables(spark, db, {t: table_path(data_dir, t) for t in (*family_tables(spark, data_dir), *also)})
    return db


# ------------------------------------------------------------- catalog jobs


def discover_field_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register all tables in one database, then read the family found by name."""
    return discover_family(spark, register_family(spark, data_dir, DELIVERY_TABLES))


def describe_field_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the family tables, then list their columns and types as a table."""
    return describe_tables(spark, register_family(spark, data_dir))


def metadata_json_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the family's column metadata as a JSON manifest and load it back."""
    path = run_dir(spark, "manifest")
    export_manifest(describe_field_tables(spark, data_dir), path)
    return read_manifest(spark, path)


# ------------------------------------------------------------ consolidation


def family_long(long: DataFrame, normalized: bool = False) -> DataFrame:
    """Family rows ready for resolution: normalized key, NULL entries dropped.

    ``normalized`` says that the keys already are, so that rows stored by key stay in place.
    """
    key = F.col("email") if normalized else normalized_key("email")
    return long.where(F.col("entry").isNotNull()).select("attribute", key.alias("email"), "entry")


def consolidate_family_frame(long: DataFrame, normalized: bool = False) -> DataFrame:
    """Family golden record in map form: one ``MAP<attribute, value>`` per normalized key."""
    return consolidate(family_long(long, normalized))


def unique_column_names(spark: SparkSession, attributes: DataFrame) -> dict[str, str]:
    """Publishable, collision-free column names for a wide table.

    Names are conformed (lower-case ``[a-z0-9_]``, at most 128 characters);
    a name that would collide with another keeps a shorter prefix plus a
    short hash of the full name. The mapping is as large as the table's
    schema, one entry per attribute.
    """
    rows = conform_names(attributes).collect()
    out = {}
    for r in rows:
        if r.collides:
            tag = hashlib.sha1(r.attribute.encode("utf-8")).hexdigest()[:8]
            out[r.attribute] = r.column_name[:MAX_COLUMN_NAME - 9] + "_" + tag
        else:
            out[r.attribute] = r.column_name
    if len(set(out.values())) != len(out):
        raise ValueError("could not derive distinct column names")
    return out


def publish_wide(golden_map: DataFrame, table: str, types: dict[str, str] | None = None) -> DataFrame:
    """Publish the map-form golden table as ``table``, with one column per attribute.

    ``types`` maps every attribute to the type of its column. Without it all are text, and the columns
    are those of all attributes in the maps.
    """
    spark = golden_map.sparkSession
    attrs = (spark.createDataFrame([(a,) for a in types], "attribute string") if types else
             golden_map.select(F.explode(F.map_keys("attributes")).alias("attribute")))
    columns = dict(sorted(unique_column_names(spark, attrs).items()))
    widen_map(golden_map, columns, types=types).write.format("parquet").saveAsTable(table)
    return spark.table(table)


def consolidate_family(spark: SparkSession, data_dir: str) -> DataFrame:
    """Golden record over the whole family: publishes tables golden_map and golden_wide, returns the first."""
    db = run_database(spark, "consolidate_family")
    consolidate(family_long(family(spark, data_dir))).write.format("parquet").saveAsTable(f"{db}.golden_map")
    stored = spark.table(f"{db}.golden_map")
    publish_wide(stored, f"{db}.golden_wide")
    return stored


def typed_family_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Golden record over the whole family, each attribute by its real type; also published as a wide table."""
    db, path = run_database(spark, "typed_family"), run_dir(spark, "typed_family")
    typed_values(family(spark, data_dir)).write.parquet(path)
    stored = spark.read.parquet(path)
    types = dict(stored.select("attribute", "type").distinct().collect())
    publish_wide(consolidate(stored, value="value"), f"{db}.golden_typed", types)
    return stored


def resolve_max_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greatest raw entry per raw key and attribute, no cleaning."""
    return resolve_max(family(spark, data_dir), "email", "attribute", "entry", "value") \
        .select("email", "attribute", "value")


def grow_by_attribute(spark: SparkSession, long: DataFrame, database: str, name: str,
                      work: str, order: list[str] | None = None) -> DataFrame:
    """Grow the golden table ``database.name`` one attribute at a time.

    All attributes are resolved once (greatest entry per normalized key) and
    stored clustered by attribute, so every value is written once and an
    attribute has few files. Each step saves a new version: an external table
    of the attributes added so far, so later steps never change an earlier
    version. ``name`` is a view gathering each key's ``MAP<attribute, value>``
    from the current version; after it is repointed, the previous version's
    table entry is dropped (its files are shared with the new version and
    stay). A step only touches the catalog, so its time doesn't grow with the
    rows. ``order`` defaults to ascending names; the list is as long as the
    number of attributes.
    """
    folder = f"{work}/golden_long"
    files.store_partitioned(resolve_max(family_long(long)), folder, "attribute")
    columns = "email STRING, value STRING, attribute STRING"
    names = order or sorted(r.attribute for r in spark.read.schema(columns).parquet(folder)
                            .select("attribute").distinct().collect())
    partitions = ["PARTITION (attribute='" + n.replace("\\", "\\\\").replace("'", "\\'") + "')" for n in names]
    previous = None
    for i in range(1, len(names) + 1):
        version = f"{database}.{name}__v{i}"
        # Creating a table lists all files at its location, so it starts at an empty one.
        spark.sql(f"CREATE TABLE {version} ({columns}) USING parquet PARTITIONED BY (attribute) "
                  f"LOCATION '{work}/versions/{i}'")
        spark.sql(f"ALTER TABLE {version} SET LOCATION '{folder}'")
        spark.sql(f"ALTER TABLE {version} ADD {' '.join(partitions[:i])}")
        spark.sql(f"""CREATE OR REPLACE VIEW {database}.{name} AS
            SELECT email,
                   CASE WHEN email IS NULL THEN CAST(map() AS MAP<STRING, STRING>)
                        ELSE map_from_entries(array_sort(collect_list(struct(attribute AS k, value AS v))))
                   END AS attributes
            FROM {version} GROUP BY email""")
        if previous:
            spark.sql(f"DROP TABLE IF EXISTS {previous}")
        previous = version
    return spark.table(f"{database}.{name}")


def add_attribute_loop(spark: SparkSession, data_dir: str) -> DataFrame:
    """The family golden table grown one attribute at a time, in name order."""
    return grow_by_attribute(spark, family(spark, data_dir), run_database(spark, "add_attribute"),
                             "golden", run_dir(spark, "add_attribute"))


def partition_observations_by_attribute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the whole family as one Parquet table partitioned by attribute and read it back."""
    return files.store_partitioned(family(spark, data_dir),
                                   run_dir(spark, "observations_by_attribute"), "attribute") \
        .select("attribute", "email", "entry", "sourceid")


# ------------------------------------------------------------------ profiles


def source_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source and attribute: rows, distinct normalized keys, NULL keys and placeholder values."""
    return prof.source_coverage(family(spark, data_dir))


def attribute_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per attribute: volume, keys, sources, value variety, missing values, repeats and longest entry."""
    return prof.attribute_profile(family(spark, data_dir))


def top_values_per_attribute(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most frequent entries of every attribute, ties by value."""
    return prof.top_values(family(spark, data_dir), 10)


def sentinel_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Placeholder spellings per attribute, exactly as stored, with their row counts."""
    return prof.sentinel_values(family(spark, data_dir))


def duplicate_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated rows per stored family table, all counted in one union of aggregates."""
    parts = [prof.duplicate_rows(read_table(spark, data_dir, t), t) for t in FAMILY_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def email_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored key spelling with its row count and defect flags."""
    return prof.email_quality(family(spark, data_dir))


def email_variant_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalized keys that are stored under two or more spellings."""
    return prof.email_variants(family(spark, data_dir))


def quarantine_invalid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each row with its first failing check and store both tables in one pass.

    Accepted rows land in ``status=accepted`` and quarantined rows, with their
    reason, in ``status=quarantined`` below the run folder.
    """
    root = run_dir(spark, "quarantine")
    tagged = prof.with_quarantine_reason(family(spark, data_dir))
    status = F.when(F.col("reason").isNull(), "accepted").otherwise("quarantined")
    tagged.withColumn("status", status).write.mode("overwrite") \
        .partitionBy("status").parquet(root)
    return spark.read.parquet(root).select("attribute", "email", "entry", "sourceid", "reason")


def normalize_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Family rows with a key and an entry, keyed by trim(lower(email)) with the entry space-trimmed."""
    return prof.normalize(family(spark, data_dir))


def attribute_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalized keys and attributes whose observations disagree, with the competing values."""
    return conflicts(family(spark, data_dir))


def resolve_by_vote_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per normalized key and attribute, the value reported by the most distinct sources."""
    return resolve_by_vote(family(spark, data_dir))


def resolve_by_source_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per normalized key and attribute, the value of the best-ranked source (1419, 1417, 1418, then by id)."""
    return resolve_by_priority(family(spark, data_dir), SOURCE_RANKING)


def conform_column_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publishable name per attribute; refuses to publish the mapping on a collision."""
    names = read_table(spark, data_dir, STACKED_TABLE).select("attribute").unionByName(
        spark.createDataFrame([(a,) for a in NARROW_ATTRIBUTES], "attribute string"))
    conformed = conform_names(names)
    root = run_dir(spark, "column_names")
    conformed.write.mode("overwrite").parquet(f"{root}/report")
    report = spark.read.parquet(f"{root}/report")
    try:
        publishable_columns(report)
    except NameCollision:
        # Publish nothing; the colliding names are reported instead.
        report.where(F.col("collides")).write.mode("overwrite").parquet(f"{root}/collisions")
    else:
        report.write.mode("overwrite").parquet(f"{root}/published")
    return report


# -------------------------------------------------------- golden-record views


def audit_golden_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-table checks of the coded golden record in one row."""
    return audit_ops.audit(g.golden_record(spark, data_dir), g.GOLDEN_COLUMNS)


def lookup_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Golden rows of the placeholder key and its padded spellings, to spot split people."""
    return audit_ops.lookup_keys(g.golden_record(spark, data_dir), PLACEHOLDER_KEYS)


def complete_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Golden rows with all four coded attributes filled."""
    return audit_ops.complete_rows(g.golden_record(spark, data_dir), g.GOLDEN_COLUMNS)


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 1,000 golden rows with the smallest keys, NULL first: a repeatable quick look."""
    return audit_ops.preview(g.golden_record(spark, data_dir), 1000)


def golden_to_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """The golden record unpivoted to one row per key and filled attribute."""
    return audit_ops.unpivot(g.golden_record(spark, data_dir), g.GOLDEN_COLUMNS)


def completeness_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Golden rows by number of filled coded attributes, with their share."""
    return audit_ops.completeness_histogram(g.golden_record(spark, data_dir), g.GOLDEN_COLUMNS)


def publish_versioned_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the golden record as a new version behind a stable view name."""
    db = run_database(spark, "publish")
    files.publish_version(spark, g.golden_record(spark, data_dir), db, "golden_record")
    return spark.table(f"{db}.golden_record")


# ------------------------------------------------------------ table shaping


def drop_null_columns_of(df: DataFrame, path: str) -> DataFrame:
    """Drop all-NULL columns and store the result."""
    out = drop_null_columns(df)
    out.write.mode("overwrite").parquet(path)
    return out.sparkSession.read.parquet(path)


def widen_small_ints_of(df: DataFrame, path: str) -> DataFrame:
    """Widen small integer columns and store the result."""
    out = widen_small_ints(df)
    out.write.mode("overwrite").parquet(path)
    return out.sparkSession.read.parquet(path)


def register_external_table(spark: SparkSession, location: str) -> DataFrame:
    """Expose a Parquet folder of raw observations as an external table."""
    db = run_database(spark, "external")
    comments = {"email": "Person key as the source sent it",
                "entry": "Observed value, always text",
                "sourceid": "Supplying source"}
    table = f"{db}.raw_gender"
    files.register_table(spark, table, location, "parquet", RAW_SCHEMA, comments)
    return spark.table(table)


def convert_firstname_format(spark: SparkSession, data_dir: str, fmt: str = "csv") -> DataFrame:
    """Write the first-name table in ``fmt``, register it with its classification, read it back."""
    db = run_database(spark, f"convert_{fmt}")
    return files.convert_format(spark, read_raw(spark, f"{data_dir.rstrip('/')}/field_firstname.parquet"),
                                fmt, run_dir(spark, f"firstname_{fmt}"), f"{db}.firstname_{fmt}")
