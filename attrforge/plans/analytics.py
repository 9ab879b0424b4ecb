"""Analytic jobs over the family: sketches, source overlap, trust and imputation.

Every job takes ``(spark, data_dir)`` with the tables stored as
``<data_dir>/<table>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attrforge.functions.text import NO_PERSON, normalized_key
from attrforge.operators import impute, overlap, sketches, truth
from attrforge.plans import golden as g
from attrforge.plans.family import family
from attrforge.sources.tables import coded_from_folder, read_raw
from attrforge.workspace import run_dir


def _raw(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return read_raw(spark, f"{data_dir.rstrip('/')}/{table}.parquet")


def approx_distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct normalized keys per attribute (HyperLogLog, 1% error)."""
    return sketches.approx_distinct_keys(family(spark, data_dir))


def approx_top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequent values per attribute (at least 2% of its rows) with estimated counts."""
    return sketches.approx_frequent_values(family(spark, data_dir))


def approx_age_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles and median of numeric ages per source."""
    return sketches.approx_age_quantiles(_raw(spark, data_dir, "field_age"))


def approx_source_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated Jaccard similarity of every pair of sources' key sets (theta sketches)."""
    return sketches.approx_source_overlap(family(spark, data_dir))


def key_overlap_between_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact shared keys and Jaccard similarity for every pair of sources."""
    return overlap.key_overlap(family(spark, data_dir))


def rank_sources_by_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sources in the order of what each adds to the facts that better ones cover."""
    return overlap.rank_by_gain(family(spark, data_dir), run_dir(spark, "covered_facts"))


def redundant_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pair of attributes, how often they hold the same value for the same person."""
    return overlap.attribute_agreement(family(spark, data_dir), NO_PERSON)


def source_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per coded attribute and source pair: shared keys and how often their values meet."""
    return overlap.source_agreement(coded_from_folder(spark, data_dir))


def truth_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-source trust after ten rounds of weighing claims against confirmed values."""
    return truth.discover_trust(family(spark, data_dir), rounds=10, initial=0.8,
                                work_path=run_dir(spark, "truth_claims"))


def resolve_by_trust(spark: SparkSession, data_dir: str) -> DataFrame:
    """Family values chosen by the summed trust of the sources claiming them."""
    return truth.resolve_by_trust(family(spark, data_dir), rounds=10, initial=0.8,
                                  work_path=run_dir(spark, "trust_claims"))


def impute_gender_from_firstname(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gender predicted from first names for keys without a golden gender."""
    return impute.impute_gender(_raw(spark, data_dir, "field_firstname"),
                                g.golden_gender_normalized(spark, data_dir),
                                run_dir(spark, "gender_model"))


def source_conflict_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source: distinct claims, claims differing from the family golden value, share.

    A claim is a distinct (normalized key, attribute, entry) a source reports;
    the golden value is the greatest entry for that key and attribute over all
    sources. Each value carries the sources that report it, so a source's
    agreeing claims are those of the greatest values and nothing is joined.
    """
    values = (family(spark, data_dir)
              .select(normalized_key("email").alias("key"), "attribute", "entry", "sourceid")
              .where(F.col("key").isNotNull() & F.col("entry").isNotNull())
              .groupBy("key", "attribute", "entry").agg(F.collect_set("sourceid").alias("sources")))
    greatest = values.groupBy("key", "attribute").agg(F.max(F.struct("entry", "sources")).alias("top"))
    claims = values.select(F.explode("sources").alias("sourceid"), F.lit(0).alias("agrees"))
    agreeing = greatest.select(F.explode("top.sources").alias("sourceid"), F.lit(1).alias("agrees"))
    counts = claims.unionByName(agreeing).groupBy("sourceid").agg(
        F.count_if(F.col("agrees") == 0).cast("bigint").alias("claims"),
        F.sum("agrees").cast("bigint").alias("agreeing"))
    disagreeing = F.col("claims") - F.col("agreeing")
    return counts.select("sourceid", "claims", disagreeing.alias("disagreeing"),
                         (disagreeing / F.col("claims")).alias("disagreement"))


def source_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (source, raw key): that source's greatest first name, gender and age.

    One aggregation over the three tables stacked, with a conditional max per
    column, instead of a chain of outer joins.
    """
    parts = []
    for table, column in (("field_firstname", "first_name"), ("field_gender", "gender"),
                          ("field_age", "age")):
        parts.append(_raw(spark, data_dir, table).select(
            "sourceid", "email", F.lit(column).alias("_c"), "entry"))
    rows = parts[0].unionByName(parts[1]).unionByName(parts[2]).where(
        F.col("email").isNotNull() & F.col("sourceid").isNotNull())
    return rows.groupBy("sourceid", "email").agg(
        *[F.max(F.when(F.col("_c") == c, F.col("entry"))).alias(c)
          for c in ("first_name", "gender", "age")])
