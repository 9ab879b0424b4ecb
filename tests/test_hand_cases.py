"""Hand-worked cases for the established recipes: padding, recodes, uneven key
trimming, string comparison, the NULL key and same-source fan-out."""

import pytest

from attrforge.plans import golden as g
from attrforge.sources.tables import RAW_SCHEMA

# Made-up observations (attribute, email, entry, sourceid); the addresses are invented.
ROWS = [
    ("age", "Ann@Example.com", "9", 1419), ("age", "ann@example.com", "34", 1419),
    ("age", "ann@example.com", "34", 1419), ("age", "bob@example.com", "1984", 7),
    ("age", " cy@example.com ", "42 ", 7), ("age", "dee@example.com", " 7", 7),
    ("age", "eve@example.com", "NULL", 7), ("age", "eve@example.com", "51", 7),
    ("age", "email", "value", None), ("age", "fay@example.com", None, 7), ("age", None, "20", 7),
    ("gender", "ann@example.com", "F", 1419), ("gender", "ann@example.com", "m", 7),
    ("gender", "bob@example.com", "Male", 1419), ("gender", "dee@example.com", " f", 7),
    ("gender", "gus@example.com", "u", 7), ("gender", "male", "m", 7),
    ("netincome", "ann@example.com", "90000", 1419), ("netincome", "ann@example.com", "100000", 7),
    ("netincome", "bob@example.com", "NULL", 7), ("netincome", " cy@example.com ", "50000", 7),
    ("netincome", "dee@example.com", "null", 7),
    ("ethnicity", "ANN@example.com", "Group_A", 1419), ("ethnicity", "ann@example.com", "Group_B", 7),
    ("ethnicity", "bob@example.com", "value_1", 7), ("ethnicity", "dee@example.com", "Value", 7),
    ("firstname", "ann@example.com", "Ann", 1419), ("firstname", "ann@example.com", "Annie", 1419),
    ("firstname", "bob@example.com", "Bob", 7), ("firstname", "dee@example.com", "Dee", 7),
]


@pytest.fixture(scope="module")
def raw(spark):
    def table(attr):
        return spark.createDataFrame([r[1:] for r in ROWS if r[0] == attr], RAW_SCHEMA)
    return {a: table(a) for a in ("age", "gender", "netincome", "ethnicity", "firstname")}


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((x is None, x or "") for x in t))


def test_golden_record(raw):
    coded = {"net_income": raw["netincome"], "ethnicity": raw["ethnicity"],
             "age": raw["age"], "gender": raw["gender"]}
    got = rows(g.golden_from_long(g.cleaned_long(g.cleaned_pairs(coded))))
    assert got == rows_of([
        ("ann@example.com", "90000", "group_b", "034", "m"),
        ("bob@example.com", None, None, "198", None),
        ("cy@example.com", None, None, "042", None),
        (" cy@example.com ", "50000", None, None, None),
        ("dee@example.com", "null", "value", "0 7", None),
        ("eve@example.com", None, None, "nul", None),
        ("m", None, None, None, "m"),
        (None, None, None, None, None),
    ])
    spine = sorted(r.email or "" for r in g.key_spine(g.cleaned_pairs(coded)).collect())
    assert spine == sorted(r[0] or "" for r in got)


def rows_of(items):
    return sorted(items, key=lambda t: tuple((x is None, x or "") for x in t))


def test_same_source_pair(raw):
    got = rows(g.same_source_pair(raw["gender"], raw["firstname"], 1419))
    assert got == rows_of([("ann@example.com", "Ann", "F"), ("ann@example.com", "Annie", "F")])


def test_same_source_pair_keeps_repeats(spark):
    gender = spark.createDataFrame([("a@x.test", "f", 1), ("a@x.test", "f", 1)], RAW_SCHEMA)
    names = spark.createDataFrame([("a@x.test", "Al", 1), ("a@x.test", "Al", 1),
                                   ("a@x.test", "Bo", 1)], RAW_SCHEMA)
    assert len(g.same_source_pair(gender, names, 1).collect()) == 6


def test_same_source_profile(raw):
    got = rows(g.same_source_profile(raw["gender"], raw["firstname"], raw["age"]))
    assert got == rows_of([("ann@example.com", "Ann", "F", "34"),
                           ("ann@example.com", "Annie", "F", "34"),
                           ("dee@example.com", "Dee", " ", " 7")])


def test_clean_gender_from_copy(raw):
    got = rows(g.clean_gender(raw["gender"].select("email", "entry")))
    assert got == rows_of([("ann@example.com", "f"), ("ann@example.com", "m"),
                           ("bob@example.com", "m"), ("dee@example.com", "f"), ("m", "m")])


def test_clean_age_from_copy(raw):
    got = rows(g.clean_age(raw["age"].select("email", "entry")))
    assert got == rows_of([
        ("ann@example.com", "009"), ("ann@example.com", "034"), ("bob@example.com", "198"),
        ("cy@example.com", "042"), ("dee@example.com", "007"), ("eve@example.com", "nul"),
        ("eve@example.com", "051"), ("email", "val"), ("fay@example.com", None), (None, "020")])


def test_expand_counts_splits_large_counts(spark):
    from pyspark.sql import functions as F
    rows = spark.createDataFrame([("a", 7), ("b", 0), ("c", 1)], "k string, n long")
    out = g.expand_counts(rows, "n", block=3)
    got = sorted((r.k, r.c) for r in out.groupBy("k").agg(F.count("*").alias("c")).collect())
    assert got == [("a", 7), ("c", 1)]
    assert out.columns == ["k"]
