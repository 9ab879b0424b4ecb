"""Withdrawn sources, erased people and mended keys, compared with SQL and worked out by hand."""

import pytest

from attrforge.plans import upkeep
from attrforge.plans.family import consolidate_family_frame
from attrforge.operators import repair

LONG = "attribute string, email string, entry string, sourceid long"


def maps(frame):
    return {r.email: r.attributes for r in frame.collect()}


@pytest.fixture()
def store(spark, tmp_path):
    """A made-up store that holds x@a.test in several spellings, in broken lines too."""
    root = str(tmp_path / "store")
    spark.createDataFrame([("X@a.test ", "1", 7), ("x@a.test", "1", 7), ("x@a.test", "1", 7), (None, "2", 7), ("y@a.test", "3", 7),
                           ("noemail@none.invalid", "4", 7)], "email string, entry string, sourceid long").write.parquet(f"{root}/field_age.parquet")
    spark.createDataFrame([("z@a.test", "size", "44", 9)], "email string, attribute string, entry string, sourceid long") \
        .write.parquet(f"{root}/field_observations.parquet")
    spark.createDataFrame([(1, "f.csv", "age", 7), (2, "g.csv", "sex", 7)], "delivery_id long, file_name string, attribute string, sourceid long") \
        .write.parquet(f"{root}/deliveries.parquet")
    spark.createDataFrame([
        (1, 1, "email;value;sourceid"), (1, 2, " X@A.test;5;7\r"), (1, 3, ""), (1, 4, "y@a.test;x@a.test;7"),
        (2, 1, '"x@a.test","open,7'), (2, 2, "x@a.test"), (2, 3, '"x@a.test,1,7'), (2, 4, "noemail@none.invalid,1,7"), (2, 5, "x@a.test,m,7")],
        "delivery_id long, line_no int, line string").write.parquet(f"{root}/delivery_lines.parquet")
    return root


def people(spark):
    return spark.createDataFrame([(" x@A.test",), ("x@a.test",), ("noemail@none.invalid",), (None,), ("unknown@a.test",)], "email string")


def test_listed_people_are_erased_everywhere_and_only_they(spark, store, tmp_path):
    receipts = lambda a, b: sorted(map(tuple, upkeep.erase_people(spark, a, people(spark), b).collect()))
    first = str(tmp_path / "erased")
    assert receipts(store, first) == [("delivery_lines", 4, 5), ("field_age", 3, 3), ("field_observations", 0, 1)]
    left = spark.read.parquet(f"{first}/delivery_lines.parquet")
    assert left.columns == ["delivery_id", "line_no", "line"]
    assert sorted((r.delivery_id, r.line_no) for r in left.collect()) == [(1, 1), (1, 3), (1, 4), (2, 3), (2, 4)]
    assert receipts(first, str(tmp_path / "again")) == [("delivery_lines", 0, 5), ("field_age", 0, 3), ("field_observations", 0, 1)]


def test_listed_people_get_all_their_rows_in_one_file(spark, store, tmp_path):
    both = people(spark).union(spark.createDataFrame([("y@a.test",)], "email string"))
    got = upkeep.disclose_people(spark, store, both, str(tmp_path / "out"))
    rows = sorted(map(tuple, got.collect()), key=str)
    assert rows == sorted([
        *[("x@a.test", "field_age", "age", "1", 7, None, None, None)] * 3, ("y@a.test", "field_age", "age", "3", 7, None, None, None),
        ("x@a.test", "delivery_lines", "age", "5", 7, 1, 2, " X@A.test;5;7\r"),
        ("y@a.test", "delivery_lines", "age", "x@a.test", 7, 1, 4, "y@a.test;x@a.test;7"),
        ("x@a.test", "delivery_lines", "sex", None, None, 2, 1, '"x@a.test","open,7'),
        ("x@a.test", "delivery_lines", "sex", None, None, 2, 2, "x@a.test"),
        ("x@a.test", "delivery_lines", "sex", "m", 7, 2, 5, "x@a.test,m,7")], key=str)
    files = list((tmp_path / "out").glob("*/*.parquet"))
    assert len(files) == 2 and all({r.email for r in spark.read.parquet(str(f)).collect()} in ({"x@a.test"}, {"y@a.test"}) for f in files)


def test_repaired_rows_need_no_second_repair(spark):
    rows = spark.createDataFrame([
        ("age", "ann@x.test", "1", 1), ("age", "ann@@x.test", "1", 1), ("age", "Annx.test ", "1", 1), ("age", "ann x.test", "1", 1),
        ("age", "b@ob.test", "1", 1), ("age", "bo@b.test", "1", 1), ("age", "bob.test", "1", 1), ("age", "@", "1", 1), ("age", None, "1", 1)], LONG)
    found = repair.repaired_keys(rows)
    assert {(r.email, r.repaired, r.rows) for r in found.collect()} == {
        ("ann@@x.test", "ann@x.test", 1), ("annx.test", "ann@x.test", 1), ("ann x.test", "ann@x.test", 1), ("bob.test", None, 1), ("@", None, 1)}
    mended = repair.apply_mapping(rows.withColumn("email", upkeep.normalized_key("email")), found, ["email"], "email", "repaired")
    assert mended.count() == 9 and mended.where("email = 'ann@x.test'").count() == 4
    assert {(r.email, r.repaired) for r in repair.repaired_keys(mended).collect()} == {("bob.test", None), ("@", None)}


def test_standard_spelling_is_the_most_frequent_one(spark):
    entries = ["Group A", "Group  A", "group a", " GROUP A", "group\ta", "group a", "n/a", "N/A", None]
    rows = spark.createDataFrame([("x", "k", e, 1) for e in entries], LONG)
    found = repair.standard_values(rows)
    assert {(r.entry, r.standard, r.rows) for r in found.collect()} == {
        ("Group A", "group a", 1), ("Group  A", "group a", 1), (" GROUP A", "group a", 1), ("group\ta", "group a", 1), ("n/a", "N/A", 1)}
    again = repair.apply_mapping(rows, found, ["attribute", "entry"], "entry", "standard")
    assert again.count() == len(entries) and repair.standard_values(again).collect() == []
