"""Jobs that take data out of the store or mend it: withdrawn sources, erased people, damaged keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attrforge.functions.text import NO_PERSON, normalized_key
from attrforge.operators.repair import apply_mapping, repaired_keys, standard_values
from attrforge.plans.deliveries import publish_golden
from attrforge.plans.family import consolidate_family_frame, family
from attrforge.sources.deliveries import line_keys, validate_lines
from attrforge.sources.layered import LayeredTable
from attrforge.sources.tables import FAMILY_PREFIX, LONG_COLUMNS, family_tables, read_table
from attrforge.workspace import run_database, run_dir, run_together, table_path


# ---------------------------------------------------------------- sources


def store_greatest_entries(observations: DataFrame, source: int, name: str) -> DataFrame:
    """Store the greatest entry of one source and that of all others, per normalized key and attribute.

    These rows resolve to the same values as all observations, with and without the source. The table
    ``name`` is bucketed by key, so that grouping them by key or by key and attribute moves nothing, and
    in order, so that it hardly sorts.
    """
    spark = observations.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (observations.where("entry IS NOT NULL")
     .groupBy(normalized_key("email").alias("email"), "attribute", F.col("sourceid").eqNullSafe(source).alias("own"))
     .agg(F.max("entry").alias("entry"), F.min("sourceid").alias("sourceid")).drop("own")
     .repartition(buckets, "email").write.format("parquet").bucketBy(buckets, "email").sortBy("email", "attribute").saveAsTable(name))
    return spark.table(name)


def withdraw(table: LayeredTable, observations: DataFrame, source: int, normalized: bool = False) -> DataFrame:
    """Take one source's support out of a golden table that ``observations`` were merged into.

    Every value falls back to the greatest entry of the other sources, or goes. One aggregation finds
    both, and only the values that change are written. Returns email, attribute, old_value, new_value
    and key_removed, true where the key is left without any row. ``normalized`` says that the keys of
    ``observations`` already are, so that rows stored by key stay in place.
    """
    spark = table.spark
    key = F.col("email") if normalized else normalized_key("email")
    others = F.when(~F.col("sourceid").eqNullSafe(source), F.col("entry"))
    values = (observations.groupBy(key.alias("email"), "attribute")
              .agg(F.max("entry").alias("old_value"), F.max(others).alias("new_value")).where("old_value IS NOT NULL"))
    changed = F.when(~F.col("old_value").eqNullSafe(F.col("new_value")), F.struct("attribute", "old_value", "new_value"))
    path = run_dir(spark, "withdrawn")
    (values.groupBy("email").agg(F.collect_list(changed).alias("changed"), F.count("new_value").alias("left"))
     .where("email IS NULL OR size(changed) > 0").write.parquet(path))
    keys = spark.read.parquet(path)
    null_key = not keys.where("email IS NULL AND left > 0").isEmpty()
    out = keys.where("email IS NOT NULL").select("email", F.inline("changed"), (F.col("left") == 0).alias("key_removed"))
    table.replace_values(out.select("email", "attribute", F.col("new_value").alias("value")), null_key)
    return out


def withdraw_source(spark: SparkSession, data_dir: str, source: int = 1419) -> DataFrame:
    """Publish the family golden table, withdraw a source from it and report what changed."""
    db = run_database(spark, "withdraw")
    rows = store_greatest_entries(family(spark, data_dir), source, f"{db}.greatest_entries")
    table = publish_golden(spark, db, "golden", consolidate_family_frame(rows, normalized=True))
    return withdraw(table, rows, source, normalized=True)


# ----------------------------------------------------------------- people


def _listed(rows: DataFrame, key, people: DataFrame) -> DataFrame:
    """Rows with the ``person`` of the list that they are about, NULL for all others."""
    wanted = people.select(normalized_key("email").alias("person")).where(F.col("person") != NO_PERSON).distinct()
    return rows.withColumn("_key", normalized_key(key)).join(wanted, F.col("_key") == F.col("person"), "left").drop("_key")


def _stored_tables(spark: SparkSession, data_dir: str) -> dict[str, tuple[DataFrame, str]]:
    """The tables that hold people, each with the column of its key, by name."""
    tables = {name: (read_table(spark, data_dir, name), "email") for name in family_tables(spark, data_dir)}
    return tables | {"delivery_lines": (line_keys(read_table(spark, data_dir, "delivery_lines")), "key")}


def erase_people(spark: SparkSession, data_dir: str, people: DataFrame, out_dir: str) -> DataFrame:
    """Write every table of ``data_dir`` that holds people to ``out_dir``, without those listed.

    ``people`` has a column email, compared without case and outer spaces. The placeholder for people
    without an address is never erased. Delivered lines go if their first field is a listed key, rejected
    ones too; headers and blank lines stay. Returns table_name, erased_rows and kept_rows.
    """
    def erase(name: str, rows: DataFrame, key: str) -> tuple[str, int, int]:
        path = table_path(out_dir, name)
        kept = _listed(rows, key, people).where("person IS NULL").select(read_table(spark, data_dir, name).columns)
        kept.write.mode("overwrite").parquet(path)
        left = spark.read.parquet(path).count()
        return name, read_table(spark, data_dir, name).count() - left, left

    tables = _stored_tables(spark, data_dir).items()
    receipts = run_together([lambda n=name, t=table: erase(n, *t) for name, table in tables])
    return spark.createDataFrame(receipts, "table_name string, erased_rows long, kept_rows long")


def disclose_people(spark: SparkSession, data_dir: str, people: DataFrame, out_dir: str) -> DataFrame:
    """Everything the store holds on the listed people, and one file for each of them.

    Finds the same rows as ``erase_people`` would erase, repeats kept. Files lie in ``person=<key>`` below
    ``out_dir``. Returns email (the normalized key), table_name, attribute, entry, sourceid and, for
    delivered lines, delivery_id, line_no and the line as stored.
    """
    parts = []
    for name, (rows, key) in _stored_tables(spark, data_dir).items():
        found = _listed(rows, key, people).where("person IS NOT NULL").withColumn("table_name", F.lit(name))
        if name == "delivery_lines":
            parsed = validate_lines(read_table(spark, data_dir, "deliveries"), read_table(spark, data_dir, name).join(
                found.select("delivery_id").distinct(), "delivery_id", "left_semi"))
            found = found.join(parsed.select("delivery_id", "line_no", "attribute", "entry", "sourceid"), ["delivery_id", "line_no"])
        elif "attribute" not in found.columns:
            found = found.withColumn("attribute", F.lit(name.removeprefix(FAMILY_PREFIX)))
        parts.append(found)
    columns = ["person", "table_name", "attribute", "entry", "sourceid", "delivery_id", "line_no", "line"]
    held = parts[0]
    for part in parts[1:]:
        held = held.unionByName(part, allowMissingColumns=True)
    held = held.select(columns)
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    held.withColumn("email", F.col("person")).repartition(tasks, "person").write.mode("overwrite").partitionBy("person").parquet(out_dir)
    schema = held.withColumnRenamed("person", "email").schema
    return spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(out_dir)


# ------------------------------------------------------- keys and spellings


def repair_broken_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find damaged keys and the address each came from, and store all family rows under repaired keys."""
    rows, root = family(spark, data_dir).withColumn("email", normalized_key("email")), run_dir(spark, "repaired-keys")
    repaired_keys(rows).write.parquet(f"{root}/keys")
    keys = spark.read.parquet(f"{root}/keys")
    apply_mapping(rows, keys, ["email"], "email", "repaired").select(LONG_COLUMNS).write.parquet(f"{root}/rows")
    return keys


def standardize_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find entries that aren't in the standard spelling of their value, and store all family rows in it."""
    rows, root = family(spark, data_dir), run_dir(spark, "standard-values")
    standard_values(rows).write.parquet(f"{root}/values")
    values = spark.read.parquet(f"{root}/values")
    apply_mapping(rows, values, ["attribute", "entry"], "entry", "standard").select(LONG_COLUMNS).write.parquet(f"{root}/rows")
    return values
