"""The coded golden record: staging, cleaning, key spine and resolution.

Four coded attributes (net income, ethnicity, age, gender) arrive as narrow
raw tables ``(email, entry, sourceid)``. Each has its own staging filter and
cleaning recipe. The recipes are deliberately uneven (ages padded before
trimming, keys trimmed for age and gender only, string comparison for
"greatest") so that golden records stay identical to those built before;
``golden_record_normalized`` is the even alternative with one key normalizer.
The golden record holds one row per surviving key with the greatest cleaned
value per attribute.

Every job function takes ``(spark, data_dir)``, where ``data_dir`` holds the
raw tables as ``field_<attribute>.parquet``, writes its outputs below the
shared checkpoint folder and returns the stored result read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attrforge.functions.text import (normalized_key, pad_or_cut, recode_whole,
                                      trim_spaces, upper_initial)
from attrforge.operators.resolve import conditional_max, winner_provenance
from attrforge.sources.files import write_parquet
from attrforge.sources.tables import read_raw
from attrforge.workspace import run_database, run_dir, run_together

GOLDEN_COLUMNS = ("net_income", "ethnicity", "age", "gender")
RAW_TABLE = {"net_income": "field_netincome", "ethnicity": "field_ethnicity",
             "age": "field_age", "gender": "field_gender"}
GENDER_RECODE = {"male": "m", "female": "f"}


def _raw(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return read_raw(spark, f"{data_dir.rstrip('/')}/{table}.parquet")


def _store(df: DataFrame, path: str) -> DataFrame:
    return write_parquet(df, path)


# ------------------------------------------------------------------ staging
# Staging tests the raw entry before any projection; repeats are kept.


def stage_gender(raw: DataFrame) -> DataFrame:
    """Keep entries whose lower-case form is exactly m, f or u; lower and trim both."""
    return (raw.where(F.lower("entry").isin("m", "f", "u"))
            .select(normalized_key("email").alias("email"),
                    normalized_key("entry").alias("entry")))


def stage_age(raw: DataFrame) -> DataFrame:
    """Drop entries starting with 'value'; lower the key; pad or cut the entry to 3."""
    return (raw.where(~F.col("entry").startswith("value"))
            .select(F.lower("email").alias("email"), pad_or_cut("entry").alias("entry")))


def stage_income(raw: DataFrame) -> DataFrame:
    """Drop the exact text 'NULL' (and real NULLs); lower the key; keep the entry."""
    return (raw.where(F.col("entry") != "NULL")
            .select(F.lower("email").alias("email"), "entry"))


def stage_ethnicity(raw: DataFrame) -> DataFrame:
    """Drop entries starting with 'value'; lower key and value, no trimming."""
    return (raw.where(~F.col("entry").startswith("value"))
            .select(F.lower("email").alias("email"), F.lower("entry").alias("entry")))


STAGERS = {"gender": stage_gender, "age": stage_age,
           "net_income": stage_income, "ethnicity": stage_ethnicity}


# ----------------------------------------------------------------- cleaning
# Cleaning takes ``(email, entry)``, from staging or from a plain copy.


def _distinct(df: DataFrame, distinct: bool) -> DataFrame:
    return df.distinct() if distinct else df


def clean_gender(pairs: DataFrame, distinct: bool = True) -> DataFrame:
    """Lower and trim both; recode whole cells male/female to m/f in both; keep m, f."""
    normalized = pairs.select(normalized_key("email").alias("email"),
                              normalized_key("entry").alias("gender"))
    recoded = normalized.select(recode_whole("email", GENDER_RECODE).alias("email"),
                                recode_whole("gender", GENDER_RECODE).alias("gender"))
    return _distinct(recoded.where(F.col("gender").isin("m", "f")), distinct)


def clean_age(pairs: DataFrame, distinct: bool = True) -> DataFrame:
    """Lower and trim both, pad or cut the age to 3 characters; no row filtered."""
    return _distinct(pairs.select(normalized_key("email").alias("email"),
                                  pad_or_cut(normalized_key("entry")).alias("age")), distinct)


def clean_income(staged: DataFrame, distinct: bool = True) -> DataFrame:
    """Rename the staged income entry and keep distinct pairs."""
    return _distinct(staged.select("email", F.col("entry").alias("net_income")), distinct)


def clean_ethnicity(staged: DataFrame, distinct: bool = True) -> DataFrame:
    """Rename the staged ethnicity entry and keep distinct pairs."""
    return _distinct(staged.select("email", F.col("entry").alias("ethnicity")), distinct)


CLEANERS = {"gender": clean_gender, "age": clean_age,
            "net_income": clean_income, "ethnicity": clean_ethnicity}


def cleaned_pairs(raw_by_column: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The staged-then-cleaned ``(email, <column>)`` pairs of each coded attribute."""
    return {c: CLEANERS[c](STAGERS[c](raw.select("email", "entry")))
            for c, raw in raw_by_column.items()}


def cleaned_rows(raw_by_column: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Like :func:`cleaned_pairs` with repeats kept.

    The greatest value and the set of keys do not depend on repeats, so the
    golden record skips the per-attribute de-duplication and its shuffles.
    """
    return {c: CLEANERS[c](STAGERS[c](raw.select("email", "entry")), distinct=False)
            for c, raw in raw_by_column.items()}


def cleaned_long(cleaned: dict[str, DataFrame]) -> DataFrame:
    """Stack cleaned pairs as ``(email, attribute, value)``."""
    parts = [df.select("email", F.lit(c).alias("attribute"), F.col(c).alias("value"))
             for c, df in cleaned.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def golden_from_long(long: DataFrame) -> DataFrame:
    """One row per key, greatest value per coded attribute, NULL key blanked."""
    return conditional_max(long, GOLDEN_COLUMNS)


def key_spine(cleaned: dict[str, DataFrame]) -> DataFrame:
    """Every distinct key of the cleaned pairs, NULL included, compared exactly."""
    keys = [df.select("email") for df in cleaned.values()]
    out = keys[0]
    for k in keys[1:]:
        out = out.unionByName(k)
    return out.distinct()


# --------------------------------------------------------------------- jobs


def _raw_coded(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {c: _raw(spark, data_dir, t) for c, t in RAW_TABLE.items()}


def stage_table(spark: SparkSession, raw: DataFrame, column: str, database: str) -> DataFrame:
    """Create ``database.new_<column>`` from ``raw`` only if absent, and read it.

    An existing staged table is left unchanged, like CREATE TABLE IF NOT EXISTS.
    """
    name = f"{database}.new_{column}"
    STAGERS[column](raw).write.mode("ignore").format("parquet").saveAsTable(name)
    return spark.table(name)


def _stage_job(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    return stage_table(spark, _raw(spark, data_dir, RAW_TABLE[column]), column,
                       run_database(spark, "staging"))


def stage_gender_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the staged gender table if absent and read it."""
    return _stage_job(spark, data_dir, "gender")


def stage_age_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the staged age table if absent and read it."""
    return _stage_job(spark, data_dir, "age")


def stage_income_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the staged income table if absent and read it."""
    return _stage_job(spark, data_dir, "net_income")


def stage_ethnicity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the staged ethnicity table if absent and read it."""
    return _stage_job(spark, data_dir, "ethnicity")


def clean_gender_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean gender from the plain copy of the raw table (no staging filter)."""
    pairs = _raw(spark, data_dir, "field_gender").select("email", "entry")
    return _store(clean_gender(pairs), run_dir(spark, "clean_gender"))


def clean_age_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean age from the plain copy of the raw table (no staging filter)."""
    pairs = _raw(spark, data_dir, "field_age").select("email", "entry")
    return _store(clean_age(pairs), run_dir(spark, "clean_age"))


def clean_income_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage and clean net income, store the distinct pairs."""
    staged = stage_income(_raw(spark, data_dir, "field_netincome"))
    return _store(clean_income(staged), run_dir(spark, "clean_income"))


def clean_ethnicity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage and clean ethnicity, store the distinct pairs."""
    staged = stage_ethnicity(_raw(spark, data_dir, "field_ethnicity"))
    return _store(clean_ethnicity(staged), run_dir(spark, "clean_ethnicity"))


def key_spine_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store every key that survives cleaning in any coded attribute."""
    spine = key_spine(cleaned_pairs(_raw_coded(spark, data_dir)))
    return _store(spine, run_dir(spark, "key_spine"))


def golden_record_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the four cleaned tables, the key spine and the golden record.

    The golden record is computed from the stored cleaned tables in one
    aggregation (no joins); the spine is the key column of the stored golden
    record, which holds exactly one row per spine key.
    """
    root = run_dir(spark, "golden_record")
    cleaned = cleaned_pairs(_raw_coded(spark, data_dir))
    written = run_together(
        [lambda c=c, df=df: (c, _store(df, f"{root}/cleaned_{c}")) for c, df in cleaned.items()])
    stored = dict(written)
    golden = _store(golden_from_long(cleaned_long(stored)), f"{root}/golden")
    golden.select("email").write.mode("overwrite").parquet(f"{root}/spine")
    return golden


def golden_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """The golden record as a lazy frame, without storing intermediate layers."""
    return golden_from_long(cleaned_long(cleaned_rows(_raw_coded(spark, data_dir))))


# ------------------------------------------------------- normalized variants


def normalized_cleaned_rows(raw_by_column: dict[str, DataFrame]) -> DataFrame:
    """Cleaned ``(email, attribute, value, sourceid)`` with one key normalizer.

    Value rules and tests are those of the golden record; the key is
    trim(lower(email)) for every attribute and is never recoded.
    """
    parts = []
    for c, raw in raw_by_column.items():
        key = normalized_key("email").alias("email")
        if c == "gender":
            rows = raw.where(F.lower("entry").isin("m", "f")).select(
                key, F.lower("entry").alias("value"), "sourceid")
        elif c == "age":
            rows = raw.where(~F.col("entry").startswith("value")).select(
                key, pad_or_cut(normalized_key(pad_or_cut("entry"))).alias("value"), "sourceid")
        elif c == "net_income":
            rows = raw.where(F.col("entry") != "NULL").select(key, F.col("entry").alias("value"),
                                                              "sourceid")
        else:
            rows = raw.where(~F.col("entry").startswith("value")).select(
                key, F.lower("entry").alias("value"), "sourceid")
        parts.append(rows.select("email", F.lit(c).alias("attribute"), "value", "sourceid"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def golden_record_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Golden record where case or spacing never splits a person."""
    return conditional_max(normalized_cleaned_rows(_raw_coded(spark, data_dir)), GOLDEN_COLUMNS)


def golden_gender_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """The gender column of the normalized golden record, read from its own table alone."""
    rows = normalized_cleaned_rows({"gender": _raw(spark, data_dir, RAW_TABLE["gender"])})
    return conditional_max(rows, ["gender"])


def golden_record_with_provenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per normalized key and coded attribute: winner, competing values, its sources and rows."""
    return winner_provenance(normalized_cleaned_rows(_raw_coded(spark, data_dir)))


def typed_golden_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greatest age (INT) and income (BIGINT) by number, over 1-9 digit entries."""
    def numbers(table: str, attribute: str) -> DataFrame:
        raw = _raw(spark, data_dir, table)
        digits = trim_spaces("entry")
        return (raw.where(digits.rlike(r"^[0-9]{1,9}\z"))
                .select(normalized_key("email").alias("email"), F.lit(attribute).alias("attribute"),
                        digits.cast("bigint").alias("n")))
    rows = numbers("field_age", "age").unionByName(numbers("field_netincome", "net_income"))
    wide = (rows.where(F.col("email").isNotNull()).groupBy("email")
            .agg(F.max(F.when(F.col("attribute") == "age", F.col("n"))).alias("age"),
                 F.max(F.when(F.col("attribute") == "net_income", F.col("n"))).alias("net_income")))
    return wide.select("email", F.col("age").cast("int"), F.col("net_income").cast("bigint"))


# --------------------------------------------------------- same-source joins


def _counted(df: DataFrame, value) -> DataFrame:
    """Distinct ``(email, sourceid, v)`` with the number of raw rows behind each."""
    return (df.where(F.col("email").isNotNull() & F.col("sourceid").isNotNull())
            .groupBy("email", "sourceid", value.alias("v")).agg(F.count("*").alias("n")))


EXPANSION_BLOCK = 1_000_000


def expand_counts(pairs: DataFrame, count: str, block: int = EXPANSION_BLOCK) -> DataFrame:
    """Repeat each row ``count`` times, spreading large counts over many tasks.

    A row's copies are cut into pieces of at most ``block`` rows; the pieces
    (a few columns each) are shuffled across tasks before they are expanded,
    so a hot key's millions of copies are not generated by one task.
    """
    cols = [c for c in pairs.columns if c != count]
    total = F.col(count).cast("bigint")
    last_piece = F.floor((total - 1) / F.lit(block)).cast("bigint")
    pieces = F.sequence(F.lit(0).cast("bigint"), last_piece)
    tasks = int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cut = (pairs.where(total > 0)
           .select(*cols, total.alias("_total"), F.explode(pieces).alias("_piece"))
           .select(*cols, F.least(F.lit(block).cast("bigint"),
                                  F.col("_total") - F.col("_piece") * block).alias("_size"),
                   "_piece"))
    spread = cut.repartition(tasks, *cols, "_piece")
    return (spread.select(*cols, F.explode(F.array_repeat(F.lit(0), F.col("_size").cast("int")))
                          .alias("_r"))
            .drop("_r"))


def same_source_pair(gender: DataFrame, firstname: DataFrame, source: int) -> DataFrame:
    """Every matching (gender row, first-name row) pair of one source, repeats kept.

    Each side is first collapsed to distinct values with a row count, so the
    join shuffles distinct values only; the repeats the result must keep are
    restored afterwards by expanding each pair ``n_gender * n_name`` times.
    """
    a = _counted(gender.where(F.col("sourceid") == source), upper_initial("entry"))
    b = _counted(firstname.where(F.col("sourceid") == source), F.col("entry"))
    pairs = a.alias("a").join(b.alias("b"), ["email", "sourceid"]).select(
        "email", F.col("b.v").alias("first_name"), F.col("a.v").alias("gender"),
        (F.col("a.n") * F.col("b.n")).alias("_n"))
    return expand_counts(pairs, "_n")


def same_source_profile(gender: DataFrame, firstname: DataFrame, age: DataFrame,
                        work_path: str | None = None) -> DataFrame:
    """Distinct (email, first name, gender initial, age) agreeing on key and source.

    With ``work_path`` the pairs of gender and age are stored there before names join them. The
    second join then deals its rows anew, and adaptive execution can split a key that holds many.
    """
    def distinct_side(df: DataFrame, value, name: str) -> DataFrame:
        return (df.where(F.col("email").isNotNull() & F.col("sourceid").isNotNull())
                .select("email", "sourceid", value.alias(name)).distinct())
    a = distinct_side(gender, upper_initial("entry"), "gender")
    c = distinct_side(age, F.col("entry"), "age")
    b = distinct_side(firstname, F.col("entry"), "first_name")
    pairs = a.join(c, ["email", "sourceid"])
    if work_path:
        pairs = _store(pairs, work_path)
    return (pairs.join(b, ["email", "sourceid"])
            .select("email", "first_name", "gender", "age").distinct())


def same_source_pair_job(spark: SparkSession, data_dir: str, source: int = 1419) -> DataFrame:
    """Store the pairs of one source as a new Parquet table and read it back."""
    result = same_source_pair(_raw(spark, data_dir, "field_gender"),
                              _raw(spark, data_dir, "field_firstname"), source)
    db = run_database(spark, "same_source")
    name = f"{db}.gender_firstname_{source}"
    result.write.format("parquet").saveAsTable(name)
    return spark.table(name)


def same_source_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct first name, gender initial and age observations that agree on key and source."""
    return same_source_profile(_raw(spark, data_dir, "field_gender"),
                               _raw(spark, data_dir, "field_firstname"),
                               _raw(spark, data_dir, "field_age"),
                               run_dir(spark, "same_source_profile"))

