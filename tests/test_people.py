"""Numbers for people, anonymous profiles, income ranges and misfiled files, by SQL and by hand."""

import datetime as dt
from decimal import Decimal

import pytest

from attrforge.operators.filing import misfiled, typical_looks
from attrforge.operators.privacy import anonymous_profiles
from attrforge.operators.ranges import best_supported_range
from attrforge.sources.tables import RAW_SCHEMA

LONG = "attribute string, email string, entry string, sourceid long"


def test_rare_profiles_give_up_one_attribute_after_the_other(spark):
    # Made-up people: two share everything, two only their age, and one shares nothing.
    rows = [("9", "30")] * 2 + [("1", "40"), ("2", "40"), ("3", "50")]
    got = anonymous_profiles(spark.createDataFrame(rows, "income string, age string"), ["income", "age"], 2)
    assert {tuple(r) for r in got.collect()} == {("9", "30", 2), (None, "40", 2), (None, None, 1)}


@pytest.mark.parametrize("entries,expected", [
    ([("50000", 1), ("25000-49999", 2), ("$45,000.50", 3)], ("45000.50", "45000.50", 2, 3)),
    ([("49999", 1), ("50000", 2)], ("50000", "50000", 1, 2)),
    ([("1-5", 1), ("5-9", 1), ("2-20", 2)], ("2", "9", 2, 2)),
    ([("1-5", 1), ("6-9", 1), ("0-20", 2)], ("6", "9", 2, 2)),
    ([("90K", 1), (" 80k+ ", 2), ("85000+", 3), ("100000+", 1)], ("100000", None, 3, 3)),
    ([("7", 1), ("7", 1), ("9-3", 2), ("1,00", 3), ("-1", 4), (None, 5), ("8", None)], ("7", "7", 1, 1)),
    ([("999,999,999,999.99K", 1)], ("999999999999990", "999999999999990", 1, 1)),
])
def test_income_ranges(spark, entries, expected):
    rows = spark.createDataFrame([("A@x.test ", e, s) for e, s in entries] + [(None, "5", 1)], RAW_SCHEMA)
    low, high, support, sources = expected
    assert [tuple(r) for r in best_supported_range(rows).collect()] == [
        ("a@x.test", Decimal(low), None if high is None else Decimal(high), support, sources)]


def test_files_under_the_wrong_attribute(spark):
    # Made-up values: ages by the hundred, and two attributes with few different values.
    stored = spark.createDataFrame([r for i in range(600) for r in (
        ("age", str(20 + i % 70)), ("sex", "mf"[i % 2]), ("city", ("Oslo", "Rome", "Bonn")[i % 3]))], "attribute string, entry string")
    files = {1: ("age", ["31", "45", "52", "60", "28"]), 2: ("sex", ["31", "45", "52", "60", "28", None]),
             3: ("age", ["Rome", "Oslo", "Oslo", "Bonn", "Rome"]), 4: ("age", ["Rome"]), 5: ("sex", ["x"] * 9),
             6: ("unheard", ["Rome"] * 9), 7: ("city", ["rome "] * 6)}
    lines = spark.createDataFrame([(i, f"{i}.csv", a, v) for i, (a, vs) in files.items() for v in vs],
                                  "delivery_id long, file_name string, attribute string, entry string")
    got = misfiled(lines, typical_looks(stored)).collect()
    assert sorted(map(tuple, got)) == [(2, "2.csv", "sex", "age", 5, 0.0, 1.0), (3, "3.csv", "age", "city", 5, 0.0, 1.0)]
