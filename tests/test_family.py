"""Family-wide jobs match plain SQL over the stored tables."""

import pytest

from attrforge.operators import overlap
from attrforge.plans import analytics, family
from attrforge.workspace import run_dir

CASES = [
    ("discover_field_tables", family.discover_field_tables),
    ("describe_field_tables", family.describe_field_tables),
    ("metadata_json_roundtrip", family.metadata_json_roundtrip),
    ("consolidate_family", family.consolidate_family),
    ("resolve_max_long", family.resolve_max_long),
    ("partition_observations_by_attribute", family.partition_observations_by_attribute),
    ("source_coverage", family.source_coverage),
    ("attribute_profile", family.attribute_profile),
    ("top_values_per_attribute", family.top_values_per_attribute),
    ("sentinel_values", family.sentinel_values),
    ("duplicate_observations", family.duplicate_observations),
    ("email_quality_report", family.email_quality_report),
    ("email_variant_groups", family.email_variant_groups),
    ("quarantine_invalid_rows", family.quarantine_invalid_rows),
    ("normalize_observations", family.normalize_observations),
    ("attribute_conflicts", family.attribute_conflicts),
    ("resolve_by_vote", family.resolve_by_vote_job),
    ("resolve_by_source_priority", family.resolve_by_source_priority),
    ("source_profiles", analytics.source_profiles),
    ("key_overlap_between_sources", analytics.key_overlap_between_sources),
    ("source_agreement", analytics.source_agreement),
    ("conform_column_names", family.conform_column_names),
    ("convert_format", family.convert_firstname_format),
    ("audit_golden_record", family.audit_golden_record),
    ("lookup_keys", family.lookup_keys),
    ("complete_profiles", family.complete_profiles),
    ("preview_rows", family.preview_rows),
    ("golden_to_long", family.golden_to_long),
    ("completeness_histogram", family.completeness_histogram),
    ("publish_versioned_table", family.publish_versioned_table),
    ("impute_gender_from_firstname", analytics.impute_gender_from_firstname),
    ("source_conflict_rate", analytics.source_conflict_rate),
    ("typed_family_record", family.typed_family_record),
    ("redundant_attributes", analytics.redundant_attributes),
]


def test_wide_publication_keeps_colliding_names_apart(spark):
    # Made-up attribute names: two long names that agree on their first 131 characters.
    long_a = "x" * 131 + "_alpha"
    long_b = "x" * 131 + "_beta"
    rows = [("a@x.test", {"Age Band": "1", long_a: "2"}), ("b@x.test", {long_b: "3"}),
            (None, {})]
    golden_map = spark.createDataFrame(rows, "email string, attributes map<string,string>")
    from attrforge.workspace import run_database
    wide = family.publish_wide(golden_map, f"{run_database(spark, 'wide_test')}.wide")
    cols = wide.columns[1:]
    assert len(cols) == 3 and len(set(cols)) == 3
    assert all(len(c) <= 128 and c == c.lower() for c in cols)
    assert "age_band" in cols
    got = {r.email: {c: r[c] for c in cols if r[c] is not None} for r in wide.collect()}
    assert got["a@x.test"]["age_band"] == "1"
    assert sorted(got["a@x.test"].values()) == ["1", "2"] and list(got["b@x.test"].values()) == ["3"]
    assert got[None] == {}


def test_conform_names_flags_collisions(spark):
    # Made-up names: two differ only in characters that conform to '_'.
    from attrforge.operators.shape import NameCollision, conform_names, publishable_columns
    names = spark.createDataFrame([("Age Band",), ("age_band",), ("age-band",), ("ok_1",)],
                                  "attribute string")
    report = conform_names(names)
    got = {r.attribute: (r.column_name, r.collides) for r in report.collect()}
    assert got["Age Band"] == ("age_band", True)
    assert got["ok_1"] == ("ok_1", False)
    with pytest.raises(NameCollision):
        publishable_columns(report)


def test_discovery_skips_tables_without_needed_columns(spark, sf001):
    from attrforge.sources.tables import discover_family, register_parquet_tables
    from attrforge.workspace import run_database, run_dir
    db = run_database(spark, "discover_test")
    register_parquet_tables(spark, db, {t: f"{sf001}/{t}.parquet" for t in family.FAMILY_TABLES})
    # Made-up extra tables: one matching the pattern but lacking columns, one not matching.
    broken = run_dir(spark, "broken")
    spark.createDataFrame([("x@x.test",)], "email string").write.parquet(broken)
    register_parquet_tables(spark, db, {"field_broken": broken, "other_age": f"{sf001}/field_age.parquet"})
    found = discover_family(spark, db)
    expected = family.family(spark, sf001)
    assert found.exceptAll(expected).count() == 0 and expected.exceptAll(found).count() == 0
    assert "broken" not in {r.attribute for r in found.select("attribute").distinct().collect()}


def test_values_are_compared_by_the_type_of_their_attribute(spark):
    # Made-up observations; each attribute holds values that a wrong type would order otherwise.
    from attrforge.workspace import run_database
    values = {"flag": ["Y", "no", "1", "unknown"], "day": ["2019-03-25", "04/01/2018", "20200102"], "count": ["-5", "100", "20"],
              "no_day": ["20190230", "7"], "zeros": ["007", "08"], "mixed": ["1", "true", "2"]}
    rows = spark.createDataFrame([(a, " A@x.test", f" {v} ", 1) for a, vs in values.items() for v in vs]
                                 + [("flag", "b@x.test", "N", 1), ("flag", None, "maybe", 1)],
                                 "attribute string, email string, entry string, sourceid long")
    typed = family.typed_values(rows)
    assert {(r.email, r.attribute, r.type, r.value) for r in typed.collect()} == {
        ("a@x.test", "flag", "boolean", "true"), ("a@x.test", "day", "date", "2020-01-02"), ("a@x.test", "count", "bigint", "100"),
        ("a@x.test", "no_day", "bigint", "20190230"), ("a@x.test", "zeros", "string", "08"), ("a@x.test", "mixed", "string", "true"),
        ("b@x.test", "flag", "boolean", "false")}
    types = dict(typed.select("attribute", "type").distinct().collect())
    wide = family.publish_wide(family.consolidate(typed, value="value"), f"{run_database(spark, 'typed_test')}.wide", types)
    assert dict(wide.dtypes) == {"email": "string", "flag": "boolean", "day": "date", "count": "bigint", "no_day": "bigint",
                                 "zeros": "string", "mixed": "string"}
    assert wide.where("email = 'b@x.test'").first().asDict() == {**dict.fromkeys(values), "email": "b@x.test", "flag": False}


def test_sources_are_ranked_by_what_they_add(spark, sf001):
    # A plain greedy search over the sets of facts of each source.
    from collections import defaultdict
    rows = family.family(spark, sf001).where("email IS NOT NULL AND sourceid IS NOT NULL").collect()
    facts = defaultdict(set)
    for r in rows:
        text = (r.entry or "").strip(" ").lower()
        if text not in ("", "null", "value", "n/a", "unknown") and not text.startswith("value_"):
            facts[r.sourceid].add((r.email.lower().strip(" "), r.attribute))
    known, expected, total = set(), [], len(set().union(*facts.values()))
    for rank in range(1, len(facts) + 1):
        best = min(facts.keys() - {e[1] for e in expected}, key=lambda s: (-len(facts[s] - known), s))
        added = len(facts[best] - known)
        known |= facts[best]
        expected.append((rank, best, len(facts[best]), added, len(known) / total))
    assert sorted(map(tuple, analytics.rank_sources_by_gain(spark, sf001).collect())) == expected
    assert overlap.rank_by_gain(family.family(spark, sf001).limit(0), run_dir(spark, "no_facts")).collect() == []
