"""Queries without an exact SQL statement: sketches, trust and the attribute loop.

Sketch results are checked against exact answers within their stated bounds;
truth discovery against a plain pandas version of the same rounds; the
attribute loop against one-shot consolidation.
"""

import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from attrforge.operators import truth
from attrforge.plans import analytics, family
from attrforge.workspace import run_database, run_dir

FOLDERS = ["sf001", "odd"]


def family_pdf(d):
    parts = []
    for a in ("age", "gender", "netincome", "ethnicity", "firstname"):
        p = pd.read_parquet(f"{d}/field_{a}.parquet")
        p["attribute"] = a
        parts.append(p)
    parts.append(pd.read_parquet(f"{d}/field_observations.parquet"))
    return pd.concat(parts, ignore_index=True)[["attribute", "email", "entry", "sourceid"]]


def norm_key(s):
    return s.str.lower().str.strip(" ")


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_distinct_keys_within_five_percent(spark, request, folder):
    d = request.getfixturevalue(folder)
    fam = family_pdf(d)
    exact = fam.assign(k=norm_key(fam.email)).dropna(subset=["k"]).groupby("attribute").k.nunique()
    got = {r.attribute: r.estimated_keys for r in analytics.approx_distinct_keys(spark, d).collect()}
    for attr, n in exact.items():
        assert abs(got[attr] - n) <= 0.05 * n, (attr, got[attr], n)


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_top_values_bounds(spark, request, folder):
    d = request.getfixturevalue(folder)
    fam = family_pdf(d).dropna(subset=["entry"])
    counts = fam.groupby(["attribute", "entry"]).size()
    n = fam.groupby("attribute").size()
    got = {(r.attribute, r.value): r.estimated_count
           for r in analytics.approx_top_values(spark, d).collect()}
    for (attr, value), c in counts.items():
        if c >= 0.02 * n[attr]:
            assert (attr, value) in got
        if c < 0.01 * n[attr]:
            assert (attr, value) not in got
    for (attr, value), est in got.items():
        assert abs(est - counts[(attr, value)]) <= 0.1 * counts[(attr, value)]


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_age_quantiles_ranks(spark, request, folder):
    d = request.getfixturevalue(folder)
    age = pd.read_parquet(f"{d}/field_age.parquet").dropna(subset=["sourceid", "entry"])
    mask = age.entry.str.strip(" ").str.fullmatch(r"[0-9]{1,3}").fillna(False).astype(bool)
    age = age[mask]
    age = age.assign(v=[int(x.strip(" ")) for x in age.entry])
    rows = {r.sourceid: r for r in analytics.approx_age_quantiles(spark, d).collect()}
    assert set(rows) == set(age.sourceid.unique())
    for src, grp in age.groupby("sourceid"):
        vals = sorted(grp.v)
        r = rows[src]
        assert r.n == len(vals)
        for q, est in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            assert est in vals
            lo = sum(1 for v in vals if v < est)
            hi = sum(1 for v in vals if v <= est)
            target = q * len(vals)
            assert lo - 0.01 * len(vals) - 1 <= target <= hi + 0.01 * len(vals) + 1


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_source_overlap_close_to_exact(spark, request, folder):
    d = request.getfixturevalue(folder)
    exact = {(r.source_a, r.source_b): r.jaccard
             for r in analytics.key_overlap_between_sources(spark, d).collect()}
    got = {(r.source_a, r.source_b): r.jaccard_estimate
           for r in analytics.approx_source_overlap(spark, d).collect()}
    assert set(got) == set(exact)
    for k, j in exact.items():
        assert abs(got[k] - j) <= max(0.1 * j, 0.01), (k, got[k], j)


def brute_force_trust(fam, rounds=10, initial=0.8):
    c = fam.assign(key=norm_key(fam.email), value=fam.entry.str.strip(" "))
    c = c.dropna(subset=["key", "sourceid", "value"])
    c = c[c.value != ""][["key", "attribute", "sourceid", "value"]].drop_duplicates()
    claims = c.groupby("sourceid").size()
    trust = {s: initial for s in claims.index}
    for _ in range(rounds):
        scored = c.assign(t=c.sourceid.map(trust)).groupby(["key", "attribute", "value"]).t.sum()
        scored = scored.round(9).reset_index()
        scored = scored.sort_values(["key", "attribute", "t", "value"],
                                    ascending=[True, True, False, False])
        winners = scored.drop_duplicates(["key", "attribute"])[["key", "attribute", "value"]]
        wins = c.merge(winners, on=["key", "attribute", "value"]).groupby("sourceid").size()
        trust = {s: wins.get(s, 0) / n for s, n in claims.items()}
    return claims, trust


@pytest.mark.parametrize("folder", FOLDERS)
def test_truth_discovery_matches_brute_force(spark, request, folder):
    d = request.getfixturevalue(folder)
    claims, trust = brute_force_trust(family_pdf(d))
    got = {r.sourceid: (r.claims, r.trust) for r in analytics.truth_discovery(spark, d).collect()}
    assert set(got) == set(claims.index)
    for s, n in claims.items():
        assert got[s][0] == n
        assert math.isclose(got[s][1], trust[s], abs_tol=1e-9), (s, got[s], trust[s])


@pytest.mark.parametrize("folder", FOLDERS)
def test_resolve_by_trust_matches_brute_force(spark, request, folder):
    d = request.getfixturevalue(folder)
    fam = family_pdf(d)
    _, trust = brute_force_trust(fam)
    c = fam.assign(key=norm_key(fam.email), value=fam.entry.str.strip(" "))
    c = c.dropna(subset=["key", "sourceid", "value"])
    c = c[c.value != ""][["key", "attribute", "sourceid", "value"]].drop_duplicates()
    scored = c.assign(t=c.sourceid.map(trust)).groupby(["key", "attribute", "value"]).t.sum()
    scored = scored.round(9).reset_index().sort_values(
        ["key", "attribute", "t", "value"], ascending=[True, True, False, False])
    best = scored.drop_duplicates(["key", "attribute"])
    expected = {(r.key, r.attribute): r.value for r in best.itertuples()}
    got = {(r.email, r.attribute): r.value for r in analytics.resolve_by_trust(spark, d).collect()}
    assert got == expected


def test_truth_ties_go_to_greatest_value(spark):
    # Made-up claims: two sources disagree on one key, one source alone elsewhere.
    rows = [("age", "a@x.test", "30", 1), ("age", "a@x.test", "40", 2),
            ("age", "b@x.test", "50", 1)]
    df = spark.createDataFrame(rows, "attribute string, email string, entry string, sourceid long")
    got = {r.sourceid: r.trust for r in truth.discover_trust(df, rounds=1).collect()}
    assert got == {1: 0.5, 2: 1.0}


def small_family(spark):
    # Made-up observations: repeated keys, case and space variants, a NULL key and NULL entries.
    rows = [("b", "A@x.test", "1", 1), ("a", "a@x.test ", "2", 1), ("a", "a@x.test", "9", 2),
            ("c", None, "7", 1), ("c", "c@x.test", None, 3), ("b", "d@x.test", "5", None),
            ("a", "d@x.test", "", 2), ("c", "e@x.test", "x", 2), ("c", "e@x.test", "x", 2)]
    return spark.createDataFrame(rows, "attribute string, email string, entry string, sourceid long")


@pytest.mark.parametrize("order", [None, ["c", "a", "b"]])
def test_attribute_loop_equals_consolidation(spark, order):
    long = small_family(spark)
    db = run_database(spark, "loop_test")
    grown = family.grow_by_attribute(spark, long, db, "golden", run_dir(spark, "loop_test"), order)
    one_shot = family.consolidate_family_frame(long)

    def as_set(df):
        return sorted(((r.email, tuple(sorted(r.attributes.items()))) for r in df.collect()),
                      key=lambda x: (x[0] is not None, x[0] or ""))
    assert as_set(grown) == as_set(one_shot)
    tables = [t.name for t in spark.catalog.listTables(db)]
    assert [t for t in tables if t.startswith("golden__v")] == ["golden__v3"]
    assert grown.where(F.col("email").isNull()).count() == 1
