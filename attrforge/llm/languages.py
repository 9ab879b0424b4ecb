"""Naming the language of whole documents."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from attrforge.llm.language_model import STRETCH, LanguageModel, train
from attrforge.llm.textbytes import lower_ascii, packs, text_bytes

UNKNOWN = "und"
PACK_BYTES = 1 << 21
#: Word characters that may be letters; digits of all kinds, such as one half, are no letters.
_wordlike = re.compile(r"[^\W\d_]").finditer


def has_letter(text: str | None) -> bool:
    return any(found[0].isalpha() for found in _wordlike(text or ""))


def cut_stretches(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All texts in rows of ``STRETCH`` bytes, filled up with zeros, and the text of each row."""
    counts = -(-np.diff(offsets) // STRETCH)
    text = np.repeat(np.arange(len(counts)), counts)
    start = offsets[text] + STRETCH * (np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts))
    places = start[:, None] + np.arange(STRETCH)
    inside = places < offsets[text + 1][:, None]
    return np.where(inside, lower_ascii(data)[np.where(inside, places, 0)] if len(data) else 0, 0).astype(np.uint8), text


def _quota(counts: list[int], rows: int) -> float:
    """Most texts a language may give so that all together give ``rows``, and each at least one."""
    for i, count in enumerate(sorted(counts)):
        share = rows / (len(counts) - i)
        if count > share:
            return max(share, 1.0)
        rows -= count
    return float(max(counts, default=1))


def learn_languages(docs: DataFrame, sample_rows: int = 3000, sample_places: int = 50) -> LanguageModel | None:
    """Train a model on the columns text and lang of labelled rows.

    It learns from about ``sample_rows`` distinct texts drawn by hash, and from up to ``sample_places``
    places of each, spread evenly over the whole text. Every language has an equal quota of them, at least one; what small
    languages leave goes to the others. Only this sample and one row per language come to the
    driver. Without labelled text there is no model.
    """
    labelled = (docs.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\S"))
                .select("lang", "text", F.xxhash64("text").alias("order")))
    languages = (labelled.select("lang", "order").distinct().groupBy("lang")
                 .agg(F.count("*").alias("n"), F.min("order").alias("least")).collect())
    if not languages:
        return None
    quota = _quota([r.n for r in languages], sample_rows)
    last = docs.sparkSession.createDataFrame(
        [(r.lang, max(r.least, int(min(1.0, quota / r.n) * (1 << 64)) - (1 << 63) - 1)) for r in languages],
        "lang string, last long")
    length = F.length("text")
    places = F.least(F.ceil(length / STRETCH), F.lit(sample_places))
    parts = F.transform(F.sequence(F.lit(0).cast("long"), places - 1), lambda i: F.substring(
        F.col("text"), (F.floor(i * length / places) + 1).cast("int"), F.lit(STRETCH)))
    rows = (labelled.join(F.broadcast(last), "lang").where("order <= last").groupBy("lang", "order").agg(F.first("text").alias("text"))
            .select("lang", "order", F.posexplode(parts).alias("place", "text"))
            .toArrow().sort_by([("order", "ascending"), ("lang", "ascending"), ("place", "ascending")]))
    names = sorted(set(rows["lang"].to_pylist()))
    stretches, text = cut_stretches(*text_bytes(rows["text"]))
    return train(names, stretches, np.array([names.index(x) for x in rows["lang"].to_pylist()], np.int64)[text])


def score_texts(model: LanguageModel, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Mean language probabilities over all bytes of each text (text, language)."""
    stretches, text = cut_stretches(data, offsets)
    found = np.zeros((len(text), len(model.languages)), np.float64)
    for at in range(0, len(text), 1024):
        found[at:at + 1024] = model.probabilities(stretches[at:at + 1024]).sum(0)
    total = np.stack([np.bincount(text, column, len(offsets) - 1) for column in found.T], axis=1)
    return total / np.maximum(total.sum(1), 1e-9)[:, None]


def identify_languages(docs: DataFrame, model: LanguageModel | None, carry: list[str] | None = None) -> DataFrame:
    """Predict the language of every whole text.

    Needs the column text. Returns one row per input row: doc (a struct of the columns in
    ``carry``, by default all), lang_pred and score, the language's mean probability over all
    its bytes. A text that is null or has no letter is ``und`` with score 0, as is every
    text without a model. Repeated rows get equal results; an empty table gives an empty one.
    """
    carry = carry or docs.columns
    names = np.array([*(model.languages if model else ()), UNKNOWN], object)

    def predict(batches):
        for batch in batches:
            for first, data, offsets in packs(batch["text"], PACK_BYTES):
                part = batch.slice(first, len(offsets) - 1)
                lettered = np.array([has_letter(t) for t in part["text"].to_pylist()])
                best, score = np.full(len(part), len(names) - 1), np.zeros(len(part))
                if model and lettered.any():
                    found = score_texts(model, data, offsets)
                    best = np.where(lettered, found.argmax(1), best)
                    score = np.where(lettered, np.minimum(found.max(1), 1.0), score)
                yield pa.RecordBatch.from_arrays(
                    [part["doc"], pa.array(names[best], pa.string()), pa.array(score)], ["doc", "lang_pred", "score"])

    rows = docs.select(F.struct(*carry).alias("doc"), "text")
    return rows.mapInArrow(predict, T.StructType([rows.schema["doc"], T.StructField("lang_pred", T.StringType()),
                                                  T.StructField("score", T.DoubleType())]))
