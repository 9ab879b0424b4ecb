"""Jobs that read tables of one catalog database and publish others in a database the caller names.

A published table is an external one over files that the run wrote. A rerun writes new files and then
points the same table at them, so readers always see one run in full. Earlier files stay where they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attrforge.functions.text import normalized_key
from attrforge.operators.shape import conform_name
from attrforge.plans import golden
from attrforge.plans.family import register_family
from attrforge.sources.files import store_partitioned
from attrforge.sources.tables import discover_family, narrow_attributes
from attrforge.workspace import run_database, run_dir, run_together

MAX_TABLE_NAME, MAX_DATABASE_NAME = 255, 252
#: The published table of each coded attribute.
CLEANED_TABLES = {"net_income": "field_new_netincome", "ethnicity": "field_new_ethnicity",
                  "age": "field_new_age", "gender": "field_new_gender"}


def target_database(spark: SparkSession, name: str) -> str:
    """Create the database under a name that the catalog accepts, if there is none, and return the name."""
    name = spark.range(1).select(conform_name(F.lit(name), MAX_DATABASE_NAME)).first()[0]
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name}")
    return name


def publish_files(spark: SparkSession, table: str, columns: str, path: str) -> None:
    """Point ``table`` at the Parquet files in ``path``, creating it where it doesn't exist."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({columns}) USING parquet LOCATION '{path}'")
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
    spark.catalog.refreshTable(table)


def publish_attributes(spark: SparkSession, source: str, target: str, prefix: str = "new_") -> DataFrame:
    """Clean every attribute found in database ``source`` and publish each as a table of ``target``.

    A table holds the distinct pairs of normalized key and entry. It is named for its attribute, in
    lower-case letters, digits and underscores. Attributes whose names become equal are not published.
    All tables are written in one job, clustered by attribute. Returns attribute, table_name, published
    and rows (NULL if not published).
    """
    target, root = target_database(spark, target), run_dir(spark, "attribute-tables")
    found = discover_family(spark, source)
    found.select("attribute", normalized_key("email").alias("email"), "entry").distinct().write.parquet(f"{root}/pairs")
    pairs = spark.read.parquet(f"{root}/pairs")
    listed = pairs.select("attribute").union(spark.createDataFrame([(a,) for a in narrow_attributes(spark, source)], "attribute string"))
    named = listed.distinct().select("attribute", conform_name(F.concat(F.lit(prefix), "attribute"), MAX_TABLE_NAME).alias("table_name"))
    names = named.join(named.groupBy("table_name").count(), "table_name").orderBy("attribute").collect()
    numbered = [(i, r.attribute, r.table_name) for i, r in enumerate(names) if r["count"] == 1]

    numbers = spark.createDataFrame([row[:2] for row in numbered], "part int, attribute string")
    kept = pairs.where("entry IS NOT NULL").join(F.broadcast(numbers), "attribute").select("part", "email", "entry")
    rows = dict(store_partitioned(kept, f"{root}/tables", "part").groupBy("part").count().collect()) if numbered else {}
    kept.limit(0).select("email", "entry").write.parquet(f"{root}/empty")
    columns = "email STRING, entry STRING"
    run_together([lambda i=i, name=name: publish_files(
        spark, f"{target}.{name}", columns, f"{root}/tables/part={i}" if i in rows else f"{root}/empty") for i, _, name in numbered])
    counts = {attribute: rows.get(i, 0) for i, attribute, _ in numbered}
    return spark.createDataFrame([(r.attribute, r.table_name, r.attribute in counts, counts.get(r.attribute)) for r in names],
                                 "attribute string, table_name string, published boolean, rows long")


def refresh_golden(spark: SparkSession, source: str, target: str, path: str) -> DataFrame:
    """Build the golden record and every table behind it from the raw tables in database ``source``.

    Writes below ``path`` and publishes in ``target``: the cleaned pairs of each coded attribute, all
    keys, and the golden record. Returns table_name, rows and keys (distinct emails, NULL being one).
    """
    target, root = target_database(spark, target), f"{path.rstrip('/')}/{run_dir(spark, 'refresh').rpartition('/')[2]}"
    raw = {column: spark.table(f"{source}.{table}") for column, table in golden.RAW_TABLE.items()}

    def publish(name: str, rows: DataFrame) -> tuple[str, int, int]:
        rows.write.parquet(f"{root}/{name}")
        publish_files(spark, f"{target}.{name}", ", ".join(f"{c} STRING" for c in rows.columns), f"{root}/{name}")
        has_null = F.coalesce(F.bool_or(F.col("email").isNull()), F.lit(False)).cast("long")
        return name, *spark.table(f"{target}.{name}").agg(F.count("*"), F.count_distinct("email") + has_null).first()

    cleaned = golden.cleaned_pairs(raw)
    done = run_together([lambda c=column, df=pairs: publish(CLEANED_TABLES[c], df) for column, pairs in cleaned.items()])
    stored = {column: spark.table(f"{target}.{CLEANED_TABLES[column]}") for column in cleaned}
    done.append(publish("fields_joined", golden.golden_from_long(golden.cleaned_long(stored))))
    done.append(publish("field_emails_unique", spark.table(f"{target}.fields_joined").select("email")))
    return spark.createDataFrame(done, "table_name string, rows long, keys long")


def publish_attribute_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every attribute of a data folder as a table of its own."""
    source = register_family(spark, data_dir)
    return publish_attributes(spark, source, run_database(spark, "attributes"))


def refresh_golden_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and publish the six tables of the golden record from those of a data folder."""
    source = register_family(spark, data_dir)
    return refresh_golden(spark, source, run_database(spark, "golden_tables"), run_dir(spark, "golden-tables"))
