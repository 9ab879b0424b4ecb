"""Ready-made jobs over a data folder, each applying one operator to a whole table."""

from __future__ import annotations

import os
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attrforge.llm.clusters import cluster_embeddings
from attrforge.llm.exact_copies import mark_exact_copies
from attrforge.llm.languages import identify_languages, learn_languages
from attrforge.llm.near_copies import near_copies
from attrforge.llm.packing import pack_documents
from attrforge.llm.page_archives import read_packages, write_packages
from attrforge.llm.repeated_passages import remove_repeated_passages
from attrforge.llm.repetition import repetition_report
from attrforge.llm.shards import assign_shards
from attrforge.llm.source_mixture import mix_sources
from attrforge.llm.token_files import read_documents, write_token_files
from attrforge.llm.whitening import whiten_embeddings
from attrforge.llm.window_packing import pack_windows
from attrforge.workspace import table_path


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents"))


def passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the text that is left once every 400-byte string that occurs elsewhere is cut out.
    Characters that a cut goes through are replaced by U+FFFD in it."""
    cut = remove_repeated_passages(documents(spark, data_dir), length=400)
    return cut.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).cast("long").alias("n_removed"),
                      F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
                      F.make_valid_utf8(F.col("kept").cast("string")).alias("text"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the smallest doc_id with the same text and whether this row stays."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    return mark_exact_copies(docs).select(
        "doc.doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))


def repetition_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, word counts, repetition measures and the verdict of the repetition rules."""
    return repetition_report(documents(spark, data_dir))


def shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, its place in one of eight shards of nearly equal bytes."""
    placed = assign_shards(documents(spark, data_dir), shards=8)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order in which a training run reads the documents, with no source read more than twice."""
    return mix_sources(documents(spark, data_dir), max_passes=2.0).drop("doc_key")


def word_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per piece of a document, its place in training sequences of 4096 ids."""
    return pack_documents(documents(spark, data_dir), word_tokenizer(), end_id=1, capacity=4096)


def _digest(doc_ids: pa.Array, ids: np.ndarray, offsets: np.ndarray, start: int) -> pa.RecordBatch:
    data = memoryview(ids.astype("<u4").tobytes())
    ends = (4 * offsets).tolist()
    return pa.RecordBatch.from_pydict({
        "doc_id": doc_ids, "start": start + offsets[:-1], "n_tokens": np.diff(offsets),
        "ids_crc32": pa.array([crc32(data[a:b]) for a, b in zip(ends[:-1], ends[1:], strict=True)], pa.int64())})


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, place, number and checksum of its token ids as read back from the files."""
    files = write_token_files(documents(spark, data_dir), word_tokenizer(), end_id=2)
    return read_documents(files, _digest, "doc_id long, start long, n_tokens long, ids_crc32 long")


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, its group of near copies and whether it is the one to keep."""
    return near_copies(documents(spark, data_dir))


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per page, its WARC record as read back from the packages it was written to."""
    packages = write_packages(spark.read.parquet(table_path(data_dir, "pages")))
    return read_packages(packages).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, its predicted language; a quarter of the documents is held out from training."""
    docs = documents(spark, data_dir)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")), F.lit(2)) % 4 == 2
    model = learn_languages(docs.where(~held_out))
    found = identify_languages(docs.select("doc_id", "text", held_out.alias("held_out")), model, ["doc_id", "held_out"])
    return found.select("doc.doc_id", "doc.held_out", "lang_pred", "score")


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per embedding, its four largest whitened components on a grid of 256 steps."""
    return whiten_embeddings(spark.read.parquet(table_path(data_dir, "embeddings")), components=4, steps=256)


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per embedding, the nearest of 16 centroids after three rounds, with a digest of the centroid."""
    found = cluster_embeddings(spark.read.parquet(table_path(data_dir, "embeddings")), clusters=16, rounds=3)
    written = F.array_join(F.transform("centroid", lambda c: c.cast("string")), ",")
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", F.sha2(written, 256).alias("centroid_sha256"))


def packed_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per piece of a document, its place in training windows of 1024 ids that need no padding."""
    pieces = pack_windows(documents(spark, data_dir), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), end_id=0)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
