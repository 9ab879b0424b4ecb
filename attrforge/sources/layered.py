"""Published tables of one map per key, kept as a base and layers of changes.

A day's deliveries touch few keys of a large table. So a merge writes only the values that it changes,
as a new layer, and then repoints the published view, which lays the layers over the base. Readers see
a layer in full or not at all, and a merge that failed half way leaves nothing behind that they see.
``compact`` folds the layers into a new base once reading them all takes too long.

The view's properties name the base table, the last layer that counts and whether there is a NULL key.
That key never has values, so it needs no row in the base.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from attrforge.sources.files import next_version
from attrforge.workspace import run_dir


@dataclass(frozen=True)
class _Version:
    base: str
    last_layer: int
    null_key: bool


class LayeredTable:
    """The table ``(email, attributes)`` published as ``database.name``. One job at a time may write it."""

    def __init__(self, spark: SparkSession, database: str, name: str):
        self.spark, self.database, self.name = spark, database, name
        self.view = f"{database}.{name}"

    def create(self, rows: DataFrame) -> None:
        """Publish ``rows`` (one per key, its attributes in a map) as a new base without layers.

        The base is bucketed by key with one file a bucket, so joins on the key don't move it.
        """
        base = f"{self.view}__v{next_version(self.spark, self.database, self.name)}"
        buckets = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        rows.repartition(buckets, "email").write.format("parquet").bucketBy(buckets, "email").saveAsTable(base)
        self.spark.sql(f"CREATE TABLE {base}_layers (email STRING, attribute STRING, value STRING, in_base BOOLEAN, "
                       f"layer BIGINT, batch BIGINT) USING parquet PARTITIONED BY (batch)")
        self._publish(_Version(base, 0, not self.spark.table(base).where("email IS NULL").isEmpty()))

    def _rows_of(self, keys: DataFrame) -> DataFrame:
        """Current attributes of the given keys, and whether the base holds them."""
        # The session of the keys is the one that can name them in a query.
        return keys.sparkSession.sql(_rows_sql(self._version(), "AND email IN (SELECT email FROM {keys})"),
                                     keys=keys.select("email").distinct())

    def read(self) -> DataFrame:
        return self.spark.table(self.view)

    def merge(self, rows: DataFrame, after_step: Callable[[int], None] | None = None) -> DataFrame:
        """Raise values to greater ones and add new ones; nothing else changes.

        ``rows`` holds email, attribute, value and step, a whole number from 0. Steps are merged in
        their order, each as a layer of its own, all in one pass over the table. With ``after_step``
        the table is published after each step that changed it, and the function called with its
        number; otherwise only as it is after the last one. Returns the changed values: email,
        attribute, step, old_value, new_value and new_key, true for keys that had no row before the
        merge. Merging the same rows again changes nothing.
        """
        version = self._version()
        claims = rows.where(F.col("value").isNotNull()).withColumn("step", F.col("step").cast("long"))
        greatest = claims.groupBy("email", "attribute", "step").agg(F.max("value").alias("value"))
        earlier = Window.partitionBy("email", "attribute").orderBy("step").rowsBetween(Window.unboundedPreceding, -1)
        greatest.withColumn("earlier", F.max("value").over(earlier)).where("earlier IS NULL OR value > earlier") \
            .write.parquet(path := run_dir(self.spark, "rising-values"))
        rising = self.spark.read.parquet(path)
        old, first = F.try_element_at("attributes", "attribute"), version.last_layer + 1
        raised = (old.isNull() | (F.col("value") > old)) & (F.col("email").isNotNull() | F.lit(not version.null_key))
        path = run_dir(self.spark, "layers")
        changed = rising.join(self._rows_of(rising), "email", "left").where(raised).select(
            "email", "attribute", "value", F.coalesce("in_base", F.lit(False)).alias("in_base"), (F.col("step") + first).alias("layer"),
            "step", F.greatest(old, "earlier").alias("old_value"), (F.coalesce(F.size("attributes"), F.lit(0)) <= 0).alias("new_key"))
        # Without any rows the table need not be read.
        (changed.limit(0) if rising.isEmpty() else changed).write.parquet(path)
        changes = self.spark.read.parquet(path)
        null_key = version.null_key
        steps = sorted(changes.groupBy("step").agg(F.bool_or(F.col("email").isNull())).collect())
        if steps:
            self._add(version, path)
        for step, has_null_key in steps:
            null_key = null_key or has_null_key
            if after_step or step == steps[-1].step:
                self._publish(replace(version, last_layer=first + step, null_key=null_key))
            if after_step:
                after_step(step)
        return changes.where("email IS NOT NULL").select(
            "email", "attribute", "step", "old_value", F.col("value").alias("new_value"), "new_key")

    def replace_values(self, values: DataFrame, null_key: bool) -> None:
        """Set the values in ``(email, attribute, value)``, NULL removing one. Keys without any value go."""
        version = self._version()
        path = run_dir(self.spark, "layers")
        values.join(self._rows_of(values).drop("attributes"), "email", "left").select(
            "email", "attribute", "value", F.coalesce("in_base", F.lit(False)).alias("in_base"),
            F.lit(version.last_layer + 1).cast("long").alias("layer")).write.parquet(path)
        self._add(version, path)
        self._publish(replace(version, last_layer=version.last_layer + 1, null_key=null_key))

    def compact(self) -> None:
        """Fold all layers into a new base and drop the old one."""
        old = self._version().base
        self.create(self.read())
        for table in (f"{old}_layers", old):
            self.spark.sql(f"DROP TABLE IF EXISTS {table}")

    def _add(self, version: _Version, path: str) -> None:
        """Make the layers stored at ``path`` part of the table; they count once they are published."""
        batch = f"PARTITION (batch={version.last_layer + 1})"
        # A merge that failed before it was published may have left a partition of this number.
        self.spark.sql(f"ALTER TABLE {version.base}_layers DROP IF EXISTS {batch}")
        self.spark.sql(f"ALTER TABLE {version.base}_layers ADD {batch} LOCATION '{path}'")

    def _version(self) -> _Version:
        found = {r.key: r.value for r in self.spark.sql(f"SHOW TBLPROPERTIES {self.view}").collect()}
        return _Version(found["base"], int(found["last_layer"]), found["null_key"] == "True")

    def _publish(self, version: _Version) -> None:
        null_key = " UNION ALL SELECT CAST(NULL AS STRING), CAST(map() AS MAP<STRING, STRING>)" if version.null_key else ""
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.view} TBLPROPERTIES ('base' = '{version.base}', "
            f"'last_layer' = '{version.last_layer}', 'null_key' = '{version.null_key}') AS "
            f"SELECT email, attributes FROM ({_rows_sql(version)}) WHERE cardinality(attributes) > 0{null_key}")


def _rows_sql(version: _Version, wanted: str = "") -> str:
    """All non-NULL keys: those of the base with their changes, then those only layers hold.

    Keys that lost all their values are among them, with an empty map. ``wanted`` is a further condition
    on the keys. Both halves use the same columns of ``changed``, so that Spark gathers the changes once.
    """
    if not version.last_layer:
        return f"SELECT email, attributes, TRUE AS in_base FROM {version.base} WHERE email IS NOT NULL {wanted}"
    return f"""
        WITH latest AS (
            SELECT email, attribute, max_by(value, layer) AS value, bool_or(in_base) AS in_base
            FROM {version.base}_layers WHERE layer <= {version.last_layer} AND email IS NOT NULL {wanted} GROUP BY email, attribute),
        changed AS (
            SELECT email, bool_or(in_base) AS in_base, map_from_entries(collect_list(struct(attribute, value))) AS changes
            FROM latest GROUP BY email)
        SELECT b.email, CASE WHEN c.in_base IS NULL THEN b.attributes ELSE
                   map_filter(map_concat(map_filter(b.attributes, (k, v) -> NOT map_contains_key(c.changes, k)), c.changes),
                              (k, v) -> v IS NOT NULL) END AS attributes, TRUE AS in_base
        FROM (SELECT * FROM {version.base} WHERE email IS NOT NULL {wanted}) b LEFT JOIN changed c ON b.email = c.email
        UNION ALL
        SELECT email, map_filter(changes, (k, v) -> v IS NOT NULL), in_base FROM changed WHERE NOT in_base"""
