"""Tables published in a database that the caller names."""

import pytest

from attrforge.plans import publishing
from attrforge.sources.tables import register_parquet_tables
from attrforge.sqlfiles import load_sql
from attrforge.workspace import run_database, run_dir
from compare import assert_same

RAW = "email string, entry string, sourceid long"


@pytest.mark.parametrize("name", ["publish_attribute_tables", "refresh_golden_tables"])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, name):
    d = request.getfixturevalue(folder)
    assert assert_same(getattr(publishing, name)(spark, d), d, load_sql("attrforge.plans", name)) > 0


def catalog(spark, tables):
    db, root = run_database(spark, "raw"), run_dir(spark, "raw")
    for name, rows in tables.items():
        spark.createDataFrame(rows, RAW).write.parquet(f"{root}/{name}")
    register_parquet_tables(spark, db, {name: f"{root}/{name}" for name in tables})
    return db


def contents(spark, table):
    return sorted(map(tuple, spark.table(table).collect()), key=str)


def test_attributes_are_published_and_replaced_under_accepted_names(spark):
    # Made-up tables: two runs over different sources, into the same database.
    first = catalog(spark, {"field_age": [("A ", "5", 1), ("a", "5", 2), (None, "7", 1), ("b", None, 1)], "field_empty": [],
                            "field_city": [("a", "Oslo", 1)]})
    second = catalog(spark, {"field_age": [("c", "9", 1)], "field_city": []})
    stacked = run_dir(spark, "stacked")
    spark.createDataFrame([("a", "x-y", "1", 1), ("a", "x_y", "2", 1), ("a", "nothing", None, 1)],
                          "email string, attribute string, entry string, sourceid long").write.parquet(stacked)
    register_parquet_tables(spark, first, {"field_observations": stacked})
    target = run_database(spark, "published")
    spark.sql(f"CREATE TABLE {target}.other USING parquet AS SELECT 1 AS n")
    got = {r.attribute: tuple(r)[1:] for r in publishing.publish_attributes(spark, first, target).collect()}
    assert got == {"age": ("new_age", True, 2), "empty": ("new_empty", True, 0), "city": ("new_city", True, 1),
                   "nothing": ("new_nothing", True, 0), "x-y": ("new_x_y", False, None), "x_y": ("new_x_y", False, None)}
    assert contents(spark, f"{target}.new_age") == [("a", "5"), (None, "7")]
    assert contents(spark, f"{target}.new_empty") == [] and not spark.catalog.tableExists(f"{target}.new_x_y")
    publishing.publish_attributes(spark, second, target)
    assert contents(spark, f"{target}.new_age") == [("c", "9")] and contents(spark, f"{target}.new_city") == []
    assert contents(spark, f"{target}.other") == [(1,)]


def test_a_refresh_replaces_the_golden_tables(spark, tmp_path):
    one = {"field_age": [("a", "5", 1)], "field_gender": [("A ", "M", 1)], "field_netincome": [(None, "9", 1)], "field_ethnicity": []}
    target = run_database(spark, "refreshed")
    counts = lambda source: {r.table_name: (r.rows, r["keys"]) for r in publishing.refresh_golden(spark, source, target, str(tmp_path)).collect()}
    expected = {"field_new_age": (1, 1), "field_new_gender": (1, 1), "field_new_netincome": (1, 1), "field_new_ethnicity": (0, 0),
                "fields_joined": (2, 2), "field_emails_unique": (2, 2)}
    assert counts(catalog(spark, one)) == counts(catalog(spark, one)) == expected
    assert contents(spark, f"{target}.fields_joined") == [("a", None, None, "005", "m"), (None,) * 5]
    counts(catalog(spark, {**one, "field_gender": []}))
    assert contents(spark, f"{target}.fields_joined") == [("a", None, None, "005", None), (None,) * 5]
    assert list(tmp_path.glob("*/fields_joined/*.parquet"))


def test_database_names_are_made_acceptable(spark):
    name = f"Golden-{run_database(spark, 'x')}"
    assert publishing.target_database(spark, name) == name.lower().replace("-", "_")
    spark.sql(f"DROP DATABASE {name.lower().replace('-', '_')}")
