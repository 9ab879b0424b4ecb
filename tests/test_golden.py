"""The coded golden record and its layers match plain SQL over the raw tables."""

import pytest

from attrforge.plans import golden as g
from attrforge.sqlfiles import load_sql
from compare import assert_same

CASES = [
    ("stage_gender", g.stage_gender_job),
    ("stage_age", g.stage_age_job),
    ("stage_income", g.stage_income_job),
    ("stage_ethnicity", g.stage_ethnicity_job),
    ("clean_gender", g.clean_gender_job),
    ("clean_age", g.clean_age_job),
    ("clean_income", g.clean_income_job),
    ("clean_ethnicity", g.clean_ethnicity_job),
    ("key_spine", g.key_spine_job),
    ("golden_record", g.golden_record_job),
    ("golden_record_normalized", g.golden_record_normalized),
    ("golden_record_with_provenance", g.golden_record_with_provenance),
    ("typed_golden_record", g.typed_golden_record),
    ("same_source_pair", g.same_source_pair_job),
    ("same_source_profile", g.same_source_profile_job),
]


@pytest.mark.parametrize("name,job", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, name, job):
    d = request.getfixturevalue(folder)
    n = assert_same(job(spark, d), d, load_sql("attrforge.plans", name))
    assert n > 0


def test_golden_key_is_unique(spark, sf01):
    df = g.golden_record(spark, sf01)
    assert df.count() == df.select("email").distinct().count()


def test_golden_ignores_row_order_and_repeats(spark, sf001):
    raw = {c: g._raw(spark, sf001, t) for c, t in g.RAW_TABLE.items()}
    base = g.golden_from_long(g.cleaned_long(g.cleaned_pairs(raw)))
    shuffled = {c: df.unionAll(df).repartition(7).orderBy("entry") for c, df in raw.items()}
    other = g.golden_from_long(g.cleaned_long(g.cleaned_pairs(shuffled)))
    assert sorted(base.collect(), key=str) == sorted(other.collect(), key=str)
