"""Exact deduplication of documents that keep arriving.

Each call adds documents to a folder. A stream over that folder keeps one entry per
distinct text in disk-backed state that never expires: its digest, the smallest doc_id
seen with it, how often it came, and where its content lies. A later call with the same
folder therefore also finds copies of documents from earlier calls.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from attrforge.llm.storage import stored
from attrforge.workspace import run_dir

#: State on disk in many small stores: none sets space aside ahead of use, together they keep to
#: one memory limit, and each is closed once its part of the batch is saved.
STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.unloadOnCommit": "true",
}
SHARED_ROWS = 50_000


def normalized(text: Column) -> Column:
    """The text with each run of white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


@contextmanager
def _state_on_disk(spark: SparkSession):
    before = {k: spark.conf.get(k, None) for k in STATE_ON_DISK}
    for k, v in STATE_ON_DISK.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def _update_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Run the stream over what has arrived; the state of every text seen so far."""
    arrivals = spark.read.parquet(f"{folder}/arrivals")
    groups = (spark.readStream.schema(arrivals.schema).parquet(f"{folder}/arrivals")
              .select("digest", F.struct(F.col("doc.doc_id").isNull().alias("unnamed"),
                                         F.col("doc.doc_id").alias("doc_id"), "locator").alias("row"))
              .groupBy("digest").agg(F.min("row").alias("first"), F.count("*").alias("copies")))

    def save(changed: DataFrame, batch: int) -> None:
        changed.write.mode("overwrite").parquet(f"{folder}/groups/batch={batch}")

    with _state_on_disk(spark):
        query = (groups.writeStream.outputMode("update").foreachBatch(save)
                 .option("checkpointLocation", f"{folder}/state").trigger(availableNow=True).start())
        query.awaitTermination()
    return stored(spark.read.parquet(f"{folder}/groups").groupBy("digest")
                  .agg(F.min("first").alias("first"), F.max("copies").alias("copies")), "texts-seen")


def _texts_differ(arrivals: DataFrame, groups: DataFrame) -> bool:
    """Whether any digest stands for different texts; compares all bytes of all copies.

    A group of more than ``SHARED_ROWS`` copies is spread over several tasks.
    """
    hits = groups.where("copies > 1")
    parts = (hits.agg(F.max("copies")).first()[0] or 0) // SHARED_ROWS + 1
    hits = hits.select("digest", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))).alias("part"))
    texts = arrivals.select("digest", F.pmod("locator.row", F.lit(parts)).cast("long").alias("part"), F.col("doc.text").alias("text"))
    content = normalized(F.col("text"))
    ends = texts.join(hits, ["digest", "part"]).groupBy("digest", "part").agg(F.min(content).alias("low"), F.max(content).alias("high"))
    return not ends.groupBy("digest").agg(F.min("low").alias("low"), F.max("high").alias("high")).where("low != high").isEmpty()


def sha256(content: Column) -> Column:
    return F.sha2(content, 256)


def mark_exact_copies(docs: DataFrame, folder: str | None = None, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """Group documents by equal text and say which row of each group stays.

    Needs the columns doc_id and text. Returns one row per document that has arrived in
    ``folder`` (by default a fresh one below the shared checkpoint folder): doc (the whole
    input row), digest (by default SHA-256 of the normalised text), keep_id, group_size and kept.

    Texts are equal when they are identical after each run of white space becomes one
    space; null counts as empty. The row with the smallest doc_id stays; null ids come
    last, and of rows with the same doc_id one stays. Digests that meet are checked on
    all bytes, and different texts behind one digest are kept apart. An empty table gives
    an empty result.
    """
    spark = docs.sparkSession
    folder = folder or run_dir(spark, "exact-copies")
    (docs.select(F.struct(*docs.columns).alias("doc"), digest(normalized(F.col("text"))).alias("digest"),
                 F.struct(F.expr("uuid()").alias("arrival"), F.monotonically_increasing_id().alias("row")).alias("locator"))
     .write.mode("append").parquet(f"{folder}/arrivals"))
    groups = _update_groups(spark, folder)
    arrivals = spark.read.parquet(f"{folder}/arrivals")
    if not _texts_differ(arrivals, groups):
        return arrivals.join(groups, "digest").select(
            "doc", "digest", F.col("first.doc_id").alias("keep_id"), F.col("copies").alias("group_size"),
            (F.col("locator") == F.col("first.locator")).alias("kept"))
    row = F.struct(F.col("doc.doc_id").isNull(), F.col("doc.doc_id").alias("doc_id"), "locator")
    by_text = (arrivals.groupBy("digest", normalized(F.col("doc.text")).alias("content"))
               .agg(F.min(row).alias("first"), F.count("*").alias("copies")))
    return (arrivals.withColumn("content", normalized(F.col("doc.text"))).join(by_text, ["digest", "content"])
            .select("doc", "digest", F.col("first.doc_id").alias("keep_id"), F.col("copies").alias("group_size"),
                    (F.col("locator") == F.col("first.locator")).alias("kept")))
