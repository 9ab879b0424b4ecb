"""Property tests: the golden record equals a plain Python version of the
recipes on random small tables, whatever the row order and repeats."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from attrforge.plans import golden as g
from attrforge.sources.tables import RAW_SCHEMA

# Made-up keys and entries mixing case, spaces, recode words and placeholders.
KEYS = st.sampled_from([None, "a@x.test", "A@X.test", " a@x.test ", "b@x.test", "male",
                        "Female", "c@x.test ", ""])
ENTRIES = st.sampled_from([None, "", "NULL", "null", "value", "value_1", "Value", "m", "F",
                           " f", "Male", "female", "u", "9", "34", " 7", "42 ", "1984",
                           "Group_A", "group_b", "90000", "100000"])
ROWS = st.lists(st.tuples(KEYS, ENTRIES, st.sampled_from([None, 1, 7])), max_size=12)


def pad3(s):
    return s[:3] if len(s) >= 3 else s.rjust(3, "0")


def lower(s):
    return None if s is None else s.lower()


def trim(s):
    return None if s is None else s.strip(" ")


def expected_golden(tables):
    pairs = {"net_income": set(), "ethnicity": set(), "age": set(), "gender": set()}
    for e, v, _ in tables["net_income"]:
        if v is not None and v != "NULL":
            pairs["net_income"].add((lower(e), v))
    for e, v, _ in tables["ethnicity"]:
        if v is not None and not v.startswith("value"):
            pairs["ethnicity"].add((lower(e), v.lower()))
    for e, v, _ in tables["age"]:
        if v is not None and not v.startswith("value"):
            pairs["age"].add((trim(lower(e)), pad3(trim(pad3(v).lower()))))
    for e, v, _ in tables["gender"]:
        if v is not None and v.lower() in ("m", "f"):
            k = trim(lower(e))
            k = {"male": "m", "female": "f"}.get(k, k)
            pairs["gender"].add((k, v.lower()))
    keys = {k for p in pairs.values() for k, _ in p}
    out = set()
    for k in keys:
        vals = []
        for c in g.GOLDEN_COLUMNS:
            vs = [v for kk, v in pairs[c] if kk == k]
            vals.append(max(vs) if vs and k is not None else None)
        out.add((k, *vals))
    return out


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(inc=ROWS, eth=ROWS, age=ROWS, gen=ROWS)
def test_golden_matches_plain_python(spark, inc, eth, age, gen):
    tables = {"net_income": inc, "ethnicity": eth, "age": age, "gender": gen}
    frames = {c: spark.createDataFrame(rows + rows[:2], RAW_SCHEMA).repartition(3)
              for c, rows in tables.items()}
    got = g.golden_from_long(g.cleaned_long(g.cleaned_rows(frames)))
    rows = [tuple(r) for r in got.collect()]
    assert len(rows) == len(set(rows))
    assert set(rows) == expected_golden(tables)
