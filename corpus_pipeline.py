"""From raw documents to packed training sequences, stage by stage.

Every stage takes what the one before it kept, does its whole work and returns a table. All but
the last return the columns of the documents table, so stages can be run, replaced or repeated
on their own. Repeated rows are exact copies like any others, and an empty table stays empty. ``run`` stores each result in the shared checkpoint folder before the next begins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attrforge.llm.exact_copies import mark_exact_copies
from attrforge.llm.languages import UNKNOWN, identify_languages, learn_languages
from attrforge.llm.near_copies import near_copies
from attrforge.llm.packing import pack_documents
from attrforge.llm.queries import documents, word_tokenizer
from attrforge.llm.source_mixture import mix_sources
from attrforge.llm.storage import stored

LEAST_SCORE = 0.3


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language the model knows. What has no letters, or nothing in common with
    any known language, goes. The label in ``lang`` stays as it came. Without labelled text there
    is no model, and every text that has a letter stays."""
    model = learn_languages(docs)
    if model is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = identify_languages(docs, model)
    return found.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= LEAST_SCORE)).select("doc.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group with equal texts, up to white space."""
    return mark_exact_copies(docs).where("kept").select("doc.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies, also where a doc_id is null or repeated."""
    row = "row_no"
    while row in docs.columns:
        row += "_"
    numbered = stored(docs.withColumn(row, F.monotonically_increasing_id()), "numbered")
    dropped = near_copies(numbered, row=row).where("not kept").select(row)
    return numbered.join(dropped, row, "left_anti").select(docs.columns)


def weigh_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document once, and those of small sources up to twice, as the mixture asks."""
    uses = mix_sources(docs, max_passes=2.0).select("doc_key", "pass_no").distinct()
    keyed = docs.select(F.struct("*").alias("doc"), F.xxhash64("doc_id", "text").alias("doc_key"))
    return keyed.join(uses, "doc_key").select("doc.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents with their places in sequences of 4096 token ids."""
    return pack_documents(docs, word_tokenizer(), end_id=1, capacity=4096)


STAGES = [
    ("language identification", keep_known_languages),
    ("exact deduplication", drop_exact_copies),
    ("near deduplication", drop_near_copies),
    ("source mixture", weigh_sources),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table of a data folder."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
