"""Finding and reading the tables of an attribute family, however their folder is written."""

import datetime as dt
import os

import pytest

from attrforge.functions.text import normalized_key
from attrforge.plans import analytics, family
from attrforge.sources.files import store_partitioned
from attrforge.sources.tables import LONG_COLUMNS, family_tables
from attrforge.workspace import run_database

UTC = dt.timezone.utc
ROWS = [("A@x.test", "1", 7), ("b@x.test", "2", 8)]


def _folder(spark, root, extra=()):
    for name in ("field_age", "field_gender", *extra):
        spark.createDataFrame(ROWS, "email string, entry string, sourceid long").write.parquet(f"{root}/{name}.parquet")
    spark.createDataFrame([("c@x.test", "shoe_size", "44", 9)], "email string, attribute string, entry string, sourceid long") \
        .write.parquet(f"{root}/field_observations.parquet")


def test_attribute_names_survive_any_spelling_of_the_path(spark, tmp_path):
    root = tmp_path / "a folder+with%signs"
    _folder(spark, str(root), extra=["field_height"])
    expected = sorted([(a, *r) for a in ("age", "gender", "height") for r in ROWS] + [("shoe_size", "c@x.test", "44", 9)])
    for path in (str(root), f"{root.parent}//{root.name}/", os.path.relpath(root)):
        assert sorted(map(tuple, family.family(spark, path).select(LONG_COLUMNS).collect())) == expected
    assert family_tables(spark, str(root)) == ["field_age", "field_gender", "field_height", "field_observations"]


def test_a_new_table_reaches_the_consolidated_family(spark, tmp_path):
    _folder(spark, str(tmp_path), extra=["field_height"])
    got = {r.email: r.attributes for r in family.consolidate_family(spark, str(tmp_path)).collect()}
    assert got["a@x.test"] == {"age": "1", "gender": "1", "height": "1"}


def test_equal_rows_of_a_hot_value_spread_over_several_files(spark, tmp_path):
    rows = spark.range(5000).selectExpr("'same' AS email", "'age' AS attribute").repartition(4)
    store_partitioned(rows, str(tmp_path / "out"), "attribute", rows_per_task=1000)
    assert len(list((tmp_path / "out" / "attribute=age").glob("*.parquet"))) > 1


@pytest.fixture()
def feeds(spark, tmp_path):
    """Made-up observations and two deliveries, the second within the last 30 days."""
    root = str(tmp_path)
    spark.createDataFrame([("k@x.test", "5", 1), ("K@x.test ", "9", 2), ("k@x.test", "9", 3), ("m@x.test", "4", 1)],
                          "email string, entry string, sourceid long").write.parquet(f"{root}/field_age.parquet")
    spark.createDataFrame([
        (1, "old.csv", "age", 2, dt.datetime(2026, 1, 1, tzinfo=UTC), dt.datetime(2026, 1, 2, tzinfo=UTC)),
        (2, "new.csv", "age", 3, dt.datetime(2026, 5, 1, tzinfo=UTC), dt.datetime(2026, 5, 2, tzinfo=UTC)),
    ], "delivery_id long, file_name string, attribute string, sourceid long, created_at timestamp, received_at timestamp") \
        .write.parquet(f"{root}/deliveries.parquet")
    spark.createDataFrame([(1, 1, "k@x.test,9,2"), (2, 1, "k@x.test,9,3"), (2, 2, "m@x.test,6,3")],
                          "delivery_id long, line_no int, line string").write.parquet(f"{root}/delivery_lines.parquet")
    return root


def test_conflict_rate_by_hand(spark, feeds):
    got = {r.sourceid: (r.claims, r.disagreeing, r.disagreement) for r in analytics.source_conflict_rate(spark, feeds).collect()}
    assert got == {1: (2, 1, 0.5), 2: (1, 0, 0.0), 3: (1, 0, 0.0)}


def test_a_final_line_break_is_part_of_the_text(spark):
    from attrforge.functions.text import is_well_formed_email
    from attrforge.sources.deliveries import validate_lines

    shaped = spark.createDataFrame([("a@b.test\n",), ("a@b.test",)], "k string")
    assert shaped.select("k", normalized_key("k").alias("key")).where("k != key").count() == 0
    assert sorted(r[0] for r in shaped.select(is_well_formed_email("k")).collect()) == [False, True]
    log = spark.createDataFrame([(1, "f.csv", "age", 7, None, None)],
                                "delivery_id long, file_name string, attribute string, sourceid long, "
                                "created_at timestamp, received_at timestamp")
    lines = spark.createDataFrame([(1, 1, "a@b.test,5,7"), (1, 2, "a@b.test,5\r\r")], "delivery_id long, line_no int, line string")
    entries = {r.line_no: r.entry for r in validate_lines(log, lines).collect()}
    assert entries[2] != "5"


def test_the_attribute_loop_stores_every_value_once(spark, tmp_path):
    # Made-up people, enough for several tasks.
    rows = spark.range(400).selectExpr("concat('a', id % 3) AS attribute", "concat('p', id, '@x.test') AS email", "'1' AS entry", "id AS sourceid")
    grown = family.grow_by_attribute(spark, rows.repartition(7), run_database(spark, "loop_files"), "golden", str(tmp_path))
    assert grown.count() == 400
    assert len(list(tmp_path.rglob("*.parquet"))) == 3
