"""Filling a missing gender from the first name, learned from known genders.

A name-level model: for each normalized first name, count the training keys
(keys with a name and a known golden gender) per gender. A key without a
golden gender takes its name's majority gender, when the name has training
keys and the counts are not tied. Everything is grouped aggregation and equi
joins on the name or key; the model table has one row per distinct name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attrforge.functions.text import normalized_key, trim_spaces


def key_names(firstname_raw: DataFrame) -> DataFrame:
    """Each key's name: the greatest lower(trim(entry)) over non-empty entries."""
    return (firstname_raw
            .select(normalized_key("email").alias("email"),
                    F.lower(trim_spaces("entry")).alias("first_name"))
            .where(F.col("email").isNotNull() & F.col("first_name").isNotNull()
                   & (F.col("first_name") != ""))
            .groupBy("email").agg(F.max("first_name").alias("first_name")))


def impute_gender(firstname_raw: DataFrame, golden: DataFrame,
                  model_path: str | None = None) -> DataFrame:
    """Predicted gender, its probability and support for keys lacking a gender.

    ``golden`` needs email and gender. With ``model_path`` the model is stored there first; the
    join on the name then starts from a plain scan, and adaptive execution can split the keys
    of a very common name over several tasks.
    """
    names = key_names(firstname_raw)
    known = golden.where(F.col("email").isNotNull() & F.col("gender").isin("m", "f")) \
        .select("email", "gender")
    training = names.join(known, "email")
    model = training.groupBy("first_name").agg(
        F.count_if(F.col("gender") == "m").alias("_m"),
        F.count_if(F.col("gender") == "f").alias("_f"))
    model = model.where(F.col("_m") != F.col("_f")).select(
        "first_name",
        F.when(F.col("_m") > F.col("_f"), F.lit("m")).otherwise(F.lit("f")).alias("predicted_gender"),
        (F.greatest("_m", "_f") / (F.col("_m") + F.col("_f"))).alias("probability"),
        (F.col("_m") + F.col("_f")).cast("bigint").alias("support"))
    if model_path:
        model.write.mode("overwrite").parquet(model_path)
        model = golden.sparkSession.read.parquet(model_path)
    unknown = names.join(known.select("email"), "email", "left_anti")
    return unknown.join(model, "first_name").select(
        "email", "first_name", "predicted_gender", "probability", "support")
