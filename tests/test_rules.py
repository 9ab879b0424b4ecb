"""Made-up rows for rules the stored tables may not exercise."""

import datetime as dt

from attrforge.operators import profile, resolve
from attrforge.sources import deliveries as dl

LONG = "attribute string, email string, entry string, sourceid long"


def test_redelivered_files_detects_changed_copies(spark):
    # Made-up deliveries: f1 re-sent unchanged, f2 re-sent with one line changed, f3 once.
    t = [dt.datetime(2026, 1, d) for d in (1, 2, 3, 4, 5)]
    deliveries = spark.createDataFrame([
        (1, "f1", t[0]), (2, "f1", t[2]), (3, "f2", t[1]), (4, "f2", t[3]), (5, "f2", t[4]),
        (6, "f3", t[0])], "delivery_id long, file_name string, received_at timestamp")
    lines = spark.createDataFrame([
        (1, 1, "a"), (1, 2, "b"), (2, 1, "a"), (2, 2, "b"),
        (3, 1, "x"), (4, 1, "x"), (5, 1, "x "), (6, 1, "z")],
        "delivery_id long, line_no int, line string")
    got = {r.file_name: (r.deliveries, r.first_delivery_id, r.identical)
           for r in dl.redelivered_files(deliveries, lines).collect()}
    assert got == {"f1": (2, 1, True), "f2": (3, 3, False)}


def test_priority_prefers_ranked_sources_then_ids_then_null(spark):
    # Made-up claims for three keys.
    rows = [("a", "k1@x.test", "low", 5), ("a", "k1@x.test", "ranked", 1418),
            ("a", "k2@x.test", "b", 9), ("a", "k2@x.test", "c", 3), ("a", "k2@x.test", "d", 3),
            ("a", "k3@x.test", "only", None), ("a", "k3@x.test", " ", 2)]
    got = {r.email: (r.value, r.sourceid)
           for r in resolve.resolve_by_priority(spark.createDataFrame(rows, LONG),
                                                (1419, 1417, 1418)).collect()}
    assert got == {"k1@x.test": ("ranked", 1418), "k2@x.test": ("d", 3),
                   "k3@x.test": ("only", None)}


def test_vote_counts_sources_not_rows(spark):
    # Made-up claims: 'x' repeated by one source, 'y' from two sources, 'z' from a NULL source.
    rows = [("a", "k@x.test", "x", 1), ("a", "k@x.test", "x", 1), ("a", "k@x.test", "x", 1),
            ("a", "k@x.test", "y", 2), ("a", "K@x.test ", "y", 3), ("a", "k@x.test", "z", None)]
    got = resolve.resolve_by_vote(spark.createDataFrame(rows, LONG)).collect()
    assert [(r.email, r.value, r.support, r.total_sources) for r in got] == [
        ("k@x.test", "y", 2, 3)]


def test_quarantine_checks_in_order(spark):
    # Made-up rows, each failing a different first check.
    rows = [("a", None, None, None), ("a", " Email ", "v", 1), ("a", "no-at.test", None, 1),
            ("a", "a@b", "v", 1), ("a", "a@x.test", None, None), ("a", "a@x.test", "v", None),
            ("a", "A@X.test ", "v", 7), ("a", "a b@x.test", "v", 7), ("a", "a@@x.test", "v", 7),
            ("a", "a@.test", "v", 7), ("a", "a@x.", "v", 7)]
    got = [r.reason for r in profile.with_quarantine_reason(spark.createDataFrame(rows, LONG))
           .collect()]
    assert got == ["null_key", "header", "bad_key", "bad_key", "null_value", "null_source",
                   None, "bad_key", "bad_key", "bad_key", "bad_key"]


def test_every_format_round_trips_hostile_values(spark):
    import pytest as _pytest
    from attrforge.sources import files
    from attrforge.sources.tables import RAW_SCHEMA
    from attrforge.workspace import run_database, run_dir
    # Made-up values that formats tend to damage.
    values = [None, "", "NULL", " padded ", "\ttab\t", 'quo"te', "com,ma", "semi;colon",
              "line\nbreak", "cr\r\nlf", "\\N", "é ü ß", "﻿bom", "x" * 5000, '""']
    rows = [(f"k{i}@x.test", v, i if i % 4 else None) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, RAW_SCHEMA)
    expected = sorted(rows, key=lambda r: r[0])
    db = run_database(spark, "formats")
    for fmt in ("csv", "json", "parquet", "orc"):
        back = files.convert_format(spark, df, fmt, run_dir(spark, f"fmt_{fmt}"), f"{db}.t_{fmt}")
        assert back.schema == df.schema, fmt
        got = sorted((tuple(r) for r in back.collect()), key=lambda r: r[0])
        assert got == expected, fmt
        props = {r.key: r.value for r in spark.sql(f"SHOW TBLPROPERTIES {db}.t_{fmt}").collect()}
        assert props.get("classification") == fmt
    with _pytest.raises(ValueError):
        files.write_format(df, run_dir(spark, "fmt_bad"), "xml")


def test_key_quality_flags_and_variants(spark):
    # Made-up key spellings of two people plus malformed ones.
    rows = [("a", "ann@x.test", "v", 1), ("a", "Ann@x.test", "v", 1), ("a", "\tann@x.test", "v", 1),
            ("a", "ann@x.test ", "v", 2), ("a", "bob@x.test", "v", 1), ("a", None, "v", 1),
            ("a", "bad key@x.test", "v", 1)]
    df = spark.createDataFrame(rows, LONG)
    q = {r.email: (r.rows, r.padded, r.has_upper, r.well_formed)
         for r in profile.email_quality(df).collect()}
    assert q["ann@x.test"] == (1, False, False, True)
    assert q["Ann@x.test"] == (1, False, True, True)
    assert q["\tann@x.test"] == (1, True, False, False)
    assert q["ann@x.test "] == (1, True, False, True)
    assert q[None] == (1, None, None, None)
    assert q["bad key@x.test"][3] is False
    v = [(r.email, r.spellings, r.rows, list(r.variants)) for r in profile.email_variants(df).collect()]
    assert v == [("ann@x.test", 4, 4, ["\tann@x.test", "Ann@x.test", "ann@x.test", "ann@x.test "])]


def test_typed_golden_compares_numbers(spark):
    from attrforge.plans import golden
    from attrforge.sources.tables import RAW_SCHEMA
    from attrforge.workspace import run_dir
    # Made-up ages and incomes: leading zeros, padding, too many digits, decimals.
    d = run_dir(spark, "typed_test")
    spark.createDataFrame([("a@x.test", "034", 1), ("a@x.test", " 9 ", 1), ("b@x.test", "1234567890", 1),
                           ("b@x.test", "34.0", 1), (" A@x.test", "7", 1)], RAW_SCHEMA) \
        .write.parquet(f"{d}/field_age.parquet")
    spark.createDataFrame([("a@x.test", "90000", 1), ("a@x.test", "100000", 1),
                           ("c@x.test", "$5", 1)], RAW_SCHEMA).write.parquet(f"{d}/field_netincome.parquet")
    got = {r.email: (r.age, r.net_income) for r in golden.typed_golden_record(spark, d).collect()}
    assert got == {"a@x.test": (34, 100000)}


def test_partitioned_store_splits_a_hot_value(spark):
    import glob
    from pyspark.sql import functions as F
    from attrforge.sources import files
    from attrforge.workspace import run_dir
    # Made-up rows: one attribute holds most of them.
    rows = spark.range(5000).select(
        F.when(F.col("id") < 4500, F.lit("hot")).otherwise(F.lit("cold")).alias("attribute"),
        F.concat(F.lit("k"), F.col("id").cast("string")).alias("email"),
        F.col("id").cast("string").alias("entry"), F.lit(1).cast("bigint").alias("sourceid"))
    path = run_dir(spark, "partition_test")
    back = files.store_partitioned(rows, path, "attribute", rows_per_task=1000)
    assert back.count() == 5000 and back.exceptAll(rows).count() == 0
    local = path.replace("file:", "")
    hot_files = glob.glob(f"{local}/attribute=hot/*.parquet")
    cold_files = glob.glob(f"{local}/attribute=cold/*.parquet")
    assert len(hot_files) >= 3 and len(cold_files) == 1


def test_staging_leaves_an_existing_table_unchanged(spark):
    from attrforge.plans import golden
    from attrforge.sources.tables import RAW_SCHEMA
    from attrforge.workspace import run_database
    # Made-up gender rows; the second delivery must not replace the staged table.
    db = run_database(spark, "stage_test")
    first = spark.createDataFrame([("A@x.test ", "F", 1), ("b@x.test", "Male", 1)], RAW_SCHEMA)
    second = spark.createDataFrame([("c@x.test", "m", 1)], RAW_SCHEMA)
    assert [tuple(r) for r in golden.stage_table(spark, first, "gender", db).collect()] == [
        ("a@x.test", "f")]
    assert [tuple(r) for r in golden.stage_table(spark, second, "gender", db).collect()] == [
        ("a@x.test", "f")]


def test_external_table_survives_drop_and_recreate(spark):
    import os
    from attrforge.sources import files
    from attrforge.sources.tables import RAW_SCHEMA
    from attrforge.workspace import run_database, run_dir
    # Made-up observations stored in a folder the table does not own.
    folder = run_dir(spark, "external_test")
    rows = [("a@x.test", "f", 1), ("a@x.test", "f", 1), (None, "", None)]
    spark.createDataFrame(rows, RAW_SCHEMA).write.parquet(folder)
    db = run_database(spark, "external_test")
    comments = {"email": "key", "entry": "value", "sourceid": "source"}
    files.register_table(spark, f"{db}.raw", folder, "parquet", RAW_SCHEMA, comments)
    files.register_table(spark, f"{db}.raw", folder, "parquet", RAW_SCHEMA, comments)
    assert sorted(map(tuple, spark.table(f"{db}.raw").collect()), key=str) == sorted(rows, key=str)
    described = {r.col_name: r.comment for r in spark.sql(f"DESCRIBE TABLE {db}.raw").collect()}
    assert described["email"] == "key"
    props = {r.key: r.value for r in spark.sql(f"SHOW TBLPROPERTIES {db}.raw").collect()}
    assert props["classification"] == "parquet"
    spark.sql(f"DROP TABLE {db}.raw")
    assert os.listdir(folder.replace("file:", ""))
    files.register_table(spark, f"{db}.raw", folder, "parquet", RAW_SCHEMA, comments)
    assert sorted(map(tuple, spark.table(f"{db}.raw").collect()), key=str) == sorted(rows, key=str)


def test_versioned_publication_keeps_old_versions_unless_asked(spark):
    from attrforge.sources import files
    from attrforge.workspace import run_database
    # Made-up golden rows.
    db = run_database(spark, "publish_test")
    df = spark.createDataFrame([("a@x.test", "1"), (None, None)], "email string, age string")
    first = files.publish_version(spark, df, db, "golden")
    second = files.publish_version(spark, df, db, "golden")
    assert (first, second) == (f"{db}.golden__v1", f"{db}.golden__v2")
    assert sorted(map(tuple, spark.table(f"{db}.golden").collect()), key=str) == \
        sorted(map(tuple, df.collect()), key=str)
    assert spark.table(first).count() == 2
    third = files.publish_version(spark, df, db, "golden", drop_previous=True)
    names = {t.name for t in spark.catalog.listTables(db)}
    assert third.endswith("__v3") and "golden__v2" not in names and "golden__v1" in names


def test_normalize_is_idempotent(spark, sf001):
    from attrforge.plans import family
    once = profile.normalize(family.family(spark, sf001))
    twice = profile.normalize(once)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_partitioned_store_replaces_and_prunes(spark, sf001):
    from pyspark.sql import functions as F
    from attrforge.plans import family
    from attrforge.sources import files
    from attrforge.workspace import run_dir
    rows = family.family(spark, sf001)
    path = run_dir(spark, "replace_test")
    files.store_partitioned(rows, path, "attribute")
    back = files.store_partitioned(rows, path, "attribute")
    assert back.count() == rows.count()
    one = spark.read.parquet(path).where(F.col("attribute") == "age")
    assert one.count() == rows.where(F.col("attribute") == "age").count()
    assert "PartitionFilters: [isnotnull(attribute" in one._jdf.queryExecution().executedPlan().toString()


def test_manifest_round_trip_keeps_types(spark, sf001):
    from attrforge.plans import family
    described = family.describe_field_tables(spark, sf001)
    back = family.metadata_json_roundtrip(spark, sf001)
    assert back.schema == described.schema
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, described.collect()))
