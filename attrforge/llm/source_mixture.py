"""Mixing the sources of a corpus by temperature.

A source with token share p gets the weight p ** t, normalised. At t = 1 the corpus stays
as it is; smaller exponents raise small sources. Bisection finds the exponent at which
either the weights' entropy or the number of passes over the most repeated source reaches
its target. The weights then become a sequence of blocks: each source is read in shuffled
passes, and every block takes its share of each source's stream.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from attrforge.llm.storage import stored

BUCKET_ROWS = 10_000


@dataclass(frozen=True)
class Mixture:
    """Weights of the sources and how often each is read when none loses a document."""

    exponent: float
    weights: list[float]
    passes: list[float]


def word_count(text: Column) -> Column:
    """Words of a text; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _mixture(tokens: Sequence[int], exponent: float) -> Mixture:
    total = sum(tokens)
    raised = [(n / total) ** exponent if n else 0.0 for n in tokens]
    weights = [r / sum(raised) for r in raised]
    budget = max((n / w for n, w in zip(tokens, weights, strict=True) if w), default=0)
    return Mixture(exponent, weights, [max(1.0, budget * w / n) if n else 1.0 for n, w in zip(tokens, weights, strict=True)])


def entropy(weights: Sequence[float]) -> float:
    """Entropy in bits."""
    return -sum(w * math.log2(w) for w in weights if w)


def find_mixture(tokens: Sequence[int], max_passes: float | None = 2.0, target_entropy: float | None = None) -> Mixture:
    """The lowest temperature exponent from 0 to 1 that keeps to the given target.

    With ``target_entropy`` (in bits), the mixture whose weights reach it; otherwise the one
    that reads no source more than ``max_passes`` times. Targets beyond reach give the
    nearest end: even weights or the corpus as it is.
    """
    if not sum(tokens):
        return Mixture(1.0, [0.0] * len(tokens), [1.0] * len(tokens))
    fits: Callable[[Mixture], bool]
    if target_entropy is not None:
        fits = lambda m: entropy(m.weights) <= target_entropy
    else:
        fits = lambda m: max(m.passes) <= max_passes
    if fits(even := _mixture(tokens, 0.0)):
        return even
    low, high = 0.0, 1.0
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (low, middle) if fits(_mixture(tokens, middle)) else (middle, high)
    return _mixture(tokens, high)


def mix_sources(docs: DataFrame, max_passes: float | None = 2.0, target_entropy: float | None = None,
                block_tokens: int = 4_000_000) -> DataFrame:
    """Order the documents as a training mixture in which small sources weigh more.

    Needs doc_id, text and source. Returns one row per use of a document: doc_id, source,
    tokens (words), pass_no (from 0), weight (of the source), block and place (unique in a
    block, gapless from 0). Every document is used at least once, and no source more often than
    ``max_passes``; a part of a pass takes shuffled documents up to its share of tokens.

    A null source is a source of its own. Texts without words cost nothing and come once
    per full pass. Repeated rows are used like others. An empty table gives an empty result.
    The sources are listed on the driver, with one number each.
    """
    rows = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("tokens"),
                              F.xxhash64("source").alias("source_key"), F.xxhash64("doc_id", "text").alias("doc_key")), "tokens")
    sources = rows.groupBy("source_key").agg(F.sum("tokens").alias("tokens"), F.count("*").alias("n")).orderBy("source_key").collect()
    mixture = find_mixture([r.tokens for r in sources], max_passes, target_entropy)
    table = docs.sparkSession.createDataFrame(
        [(r.source_key, r.tokens, r.n // BUCKET_ROWS + 1, w, p)
         for r, w, p in zip(sources, mixture.weights, mixture.passes, strict=True)],
        "source_key long, source_tokens long, buckets long, weight double, passes double")
    blocks = max(1, math.ceil(sum(r.tokens * p for r, p in zip(sources, mixture.passes, strict=True)) / block_tokens))
    uses = (rows.join(F.broadcast(table), "source_key")
            .withColumn("pass_no", F.explode(F.sequence(F.lit(0), F.ceil("passes").cast("int") - 1)))
            .withColumn("order", F.xxhash64("doc_key", "pass_no"))
            .withColumn("bucket", F.pmod("order", "buckets")))
    pass_key = ["source_key", "pass_no", "bucket"]
    ahead = F.sum("tokens").over(Window.partitionBy("source_key", "pass_no").orderBy("bucket")) - F.col("tokens")
    starts = (uses.groupBy(*pass_key).agg(F.sum("tokens").alias("tokens"))
              .select(*pass_key, ahead.alias("ahead")))
    inside = F.sum("tokens").over(Window.partitionBy(*pass_key).orderBy("order", "doc_id", "tokens")
                                  .rowsBetween(Window.unboundedPreceding, 0))
    share = (F.col("passes") - F.col("pass_no")) * F.col("source_tokens")
    used = (uses.withColumn("inside", inside).join(starts, pass_key)
            .withColumn("end", F.col("ahead") + F.col("inside"))
            .where((F.col("pass_no") == 0) | (F.col("end") <= share + 1e-6)))
    read = F.col("pass_no") * F.col("source_tokens") + F.col("end") - F.col("tokens")
    along = F.when(F.col("source_tokens") > 0, read / (F.col("passes") * F.col("source_tokens"))).otherwise(
        F.pmod("order", F.lit(1 << 20)) / float(1 << 20))
    block = F.least(F.floor(along * blocks), F.lit(blocks - 1)).cast("long")
    place = F.row_number().over(Window.partitionBy("block").orderBy("order", "doc_id", "pass_no")) - 1
    return (used.withColumn("block", block).withColumn("place", place.cast("long"))
            .select("doc_id", "source", "tokens", "doc_key", "pass_no", "weight", "block", "place"))
