"""Golden tables that are changed layer by layer, over a few made-up rows."""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F
from attrforge.sources.layered import LayeredTable
from attrforge.workspace import run_database, run_dir

UTC = dt.timezone.utc
MAPS = "email string, attributes map<string,string>"
CLAIMS = "email string, attribute string, value string, step int"


def state(table):
    return {r.email: r.attributes for r in table.read().collect()}


@pytest.fixture()
def table(spark):
    found = LayeredTable(spark, run_database(spark, "layers"), "golden")
    found.create(spark.createDataFrame([("a", {"age": "30", "sex": "m"}), ("b", {"age": "5"})], MAPS))
    return found


def changes(frame):
    return sorted((r.email, r.attribute, r.step, r.old_value, r.new_value, r.new_key) for r in frame.collect())


def test_merges_raise_and_add_values_step_by_step(spark, table):
    claims = spark.createDataFrame([
        ("a", "age", "40", 0), ("a", "age", "35", 1), ("a", "age", "41", 3), ("a", "sex", "f", 0), ("a", "age", None, 0),
        ("c", "city", "Oslo", 1), ("c", "age", "7", 3), (None, "age", "1", 1)], CLAIMS)
    seen = {}
    got = table.merge(claims, lambda step: seen.update({step: state(table)}))
    assert changes(got) == [("a", "age", 0, "30", "40", False), ("a", "age", 3, "40", "41", False),
                            ("c", "age", 3, None, "7", True), ("c", "city", 1, None, "Oslo", True)]
    assert seen[0] == {"a": {"age": "40", "sex": "m"}, "b": {"age": "5"}}
    assert seen[1] == {**seen[0], "c": {"city": "Oslo"}, None: {}}
    assert seen[3] == state(table) == {"a": {"age": "41", "sex": "m"}, "b": {"age": "5"}, "c": {"city": "Oslo", "age": "7"}, None: {}}
    assert changes(table.merge(claims)) == [] and state(table) == seen[3]


def test_replaced_values_win_until_they_are_merged_again(spark, table):
    table.merge(spark.createDataFrame([("c", "age", "9", 0)], CLAIMS))
    table.replace_values(spark.createDataFrame(
        [("a", "age", "2"), ("b", "age", None), ("c", "age", None)], "email string, attribute string, value string"), False)
    assert state(table) == {"a": {"age": "2", "sex": "m"}}
    got = table.merge(spark.createDataFrame([("b", "age", "5", 0), ("a", "age", "30", 0)], CLAIMS))
    assert changes(got) == [("a", "age", 0, "2", "30", False), ("b", "age", 0, None, "5", True)]
    assert state(table) == {"a": {"age": "30", "sex": "m"}, "b": {"age": "5"}}


def test_compacting_changes_nothing_that_readers_see(spark, table):
    table.merge(spark.createDataFrame([("c", "age", "9", 0), (None, "age", "9", 0)], CLAIMS))
    before = state(table)
    table.compact()
    assert state(table) == before
    names = {t.name for t in spark.catalog.listTables(table.database)}
    assert names == {"golden", "golden__v2", "golden__v2_layers"}
    table.merge(spark.createDataFrame([("c", "age", "91", 0)], CLAIMS))
    assert state(table) == {**before, "c": {"age": "91"}}


def test_a_merge_writes_only_what_changes(spark, table):
    files = lambda: spark.table(f"{table.database}.golden__v1").select(F.input_file_name()).distinct().count()
    before = files()
    table.merge(spark.createDataFrame([("a", "age", "50", 0)], CLAIMS))
    assert files() == before
    assert spark.table(f"{table.database}.golden__v1_layers").count() == 1


def test_changes_are_read_once_for_keys_with_and_without_a_base_row(spark, table):
    table.merge(spark.createDataFrame([("a", "age", "50", 0), ("c", "age", "9", 0), ("d", "age", "8", 0), (None, "age", "1", 0)], CLAIMS))
    some = table._rows_of(spark.newSession().createDataFrame([("a",), ("c",), ("c",), ("x",), (None,)], "email string"))
    assert {r.email: (r.attributes, r.in_base) for r in some.collect()} == {"a": ({"age": "50", "sex": "m"}, True), "c": ({"age": "9"}, False)}
    whole = table.read()
    assert {r.email for r in whole.collect()} == {"a", "b", "c", "d", None}
    for frame in (some, whole):
        ran = frame._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
        assert len(re.findall(r"FileScan parquet \S*golden__v1_layers", ran)) == 1


def test_a_stale_layer_of_a_failed_merge_is_never_seen(spark, table):
    spark.createDataFrame([("a", "age", "99", True, 1)], "email string, attribute string, value string, in_base boolean, layer long") \
        .write.parquet(path := run_dir(spark, "stale"))
    table._add(table._version(), path)
    assert state(table)["a"]["age"] == "30"
    table.merge(spark.createDataFrame([("b", "age", "6", 0)], CLAIMS))
    assert state(table) == {"a": {"age": "30", "sex": "m"}, "b": {"age": "6"}}
