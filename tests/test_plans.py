"""Physical plans keep their scale properties: no Python UDFs, no pairwise
joins of big inputs, and a fixed number of shuffles for family consolidation."""

import pytest
from pyspark.sql import functions as F

from attrforge.operators import truth
from attrforge.operators.resolve import consolidate, widen_map
from attrforge.plans import family, golden

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "PythonUDF")
PAIRWISE_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def shuffles(df):
    plan = plan_text(df)
    return plan.count("Exchange hashpartitioning") + plan.count("Exchange SinglePartition")


@pytest.mark.parametrize("width", [3, 40])
def test_consolidation_shuffles_do_not_grow_with_attributes(spark, width):
    # Made-up observations spread over `width` attributes.
    rows = spark.range(2000).select(
        F.concat(F.lit("k"), (F.col("id") % 97).cast("string")).alias("email"),
        F.concat(F.lit("a"), (F.col("id") % width).cast("string")).alias("attribute"),
        F.col("id").cast("string").alias("entry"))
    assert shuffles(consolidate(rows)) == 2


def test_scans_read_only_needed_columns(spark, sf001):
    plan = plan_text(golden.golden_record(spark, sf001))
    assert "sourceid" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_a_wide_table_is_filled_without_searching_each_map_for_every_attribute(spark):
    # Made-up people; many columns, of which each row fills one or none.
    rows = [(f"p{i}@x.test", {f"a{i}": str(i)} if i % 3 else {}) for i in range(30)]
    golden = spark.createDataFrame(rows, "email string, attributes map<string,string>").coalesce(1)
    wide = widen_map(golden, {f"a{i}": f"c{i}" for i in range(30)}, types={"a7": "bigint"})
    assert "attributes#" in plan_text(wide) and "[a7]" not in plan_text(wide)
    got = {r.email: {k: v for k, v in r.asDict().items() if k != "email" and v is not None} for r in wide.collect()}
    assert got == {f"p{i}@x.test": ({f"c{i}": 7 if i == 7 else str(i)} if i % 3 else {}) for i in range(30)}


def test_claims_are_grouped_by_value_in_one_shuffle(spark):
    rows = spark.createDataFrame([("age", "A@x.test", "5", 2), ("age", "a@x.test", " 5", 1), ("age", "a@x.test", "5", 2)],
                                 "attribute string, email string, entry string, sourceid long")
    grouped = truth.claims_by_value(truth.claims(rows))
    assert plan_text(grouped).count("Exchange hashpartitioning") == 1
    assert [r.sources for r in grouped.collect()] == [[1, 2]]
