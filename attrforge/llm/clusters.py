"""Clustering of embeddings around centroids, in whole numbers.

Vectors and centroids lie on a grid of integers, so sums and distances are exact and a result
doesn't depend on the order of the rows. All work on vectors is done by Spark's own expressions.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from attrforge.llm.storage import stored


def nearest(vector: Column, centroids: list[list[int]]) -> Column:
    """Squared distance to the nearest centroid, and its number; of equally near ones the smallest."""
    zero = F.lit(0).cast("long")

    def distance(centroid: list[int]) -> Column:
        apart = F.zip_with(vector, F.lit(np.array(centroid, np.int64)), lambda a, b: a - b)
        return F.aggregate(apart, zero, lambda total, a: total + a * a)

    return F.array_min(F.array(*[F.struct(distance(c).alias("distance"), F.lit(i).alias("cluster"))
                                 for i, c in enumerate(centroids)]))


def on_grid(embeddings: DataFrame, dimensions: int, steps: int) -> DataFrame:
    """vec_id and x, the whole numbers below ``steps`` times each entry.

    Left out are vectors of another length than ``dimensions``, with a null or infinite entry, or
    with one so large that a squared distance could exceed a long.
    """
    largest = np.sqrt(2.0 ** 60 / dimensions)
    scaled = F.transform("embedding", lambda entry: entry.cast("double") * steps)
    usable = F.forall("scaled", lambda entry: entry.isNotNull() & (F.abs(entry) < largest))
    return (embeddings.select("vec_id", scaled.alias("scaled")).where((F.size("scaled") == dimensions) & usable)
            .select("vec_id", F.transform("scaled", lambda entry: F.floor(entry)).alias("x")))


def first_centroids(grid: DataFrame, clusters: int, seed: int) -> list[list[int]]:
    """The vectors whose ids hash lowest with a seed; equal ids are told apart by their vectors."""
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    return [row.x for row in grid.select(draw.alias("draw"), "x").orderBy("draw", "x").limit(clusters).collect()]


def moved_centroids(grid: DataFrame, centroids: list[list[int]]) -> list[list[int]]:
    """Each centroid at the mean of its vectors, rounded down; those without vectors stay."""
    own = grid.select("x", nearest(F.col("x"), centroids)["cluster"].alias("cluster"))
    sums = [F.sum(F.col("x")[i]).alias(f"s{i}") for i in range(len(centroids[0]))]
    out = list(centroids)
    for cluster, count, *totals in own.groupBy("cluster").agg(F.count("*").alias("n"), *sums).collect():
        out[cluster] = [total // count for total in totals]
    return out


def cluster_embeddings(embeddings: DataFrame, clusters: int = 16, rounds: int = 3, dimensions: int = 64,
                       steps: int = 64, seed: int = 1) -> DataFrame:
    """Assign every usable vector to one of ``clusters`` centroids after ``rounds`` of moving them.

    Needs vec_id and embedding (an array of numbers). Returns vec_id, cluster, distance (squared, on
    the grid), cluster_inertia and inertia (distances summed over the cluster and over all), and
    centroid (an array). Repeated rows each count and are each returned. With fewer vectors than
    clusters every vector starts one; an empty table gives an empty result. See ``on_grid`` for
    vectors that are left out.
    """
    grid = stored(on_grid(embeddings, dimensions, steps), "grid-vectors")
    centroids = first_centroids(grid, clusters, seed)
    for _ in range(rounds if centroids else 0):
        centroids = moved_centroids(grid, centroids)
    best = nearest(F.col("x"), centroids or [[0] * dimensions])
    assigned = stored(grid.select("vec_id", best.alias("best")).select("vec_id", "best.cluster", "best.distance"), "assigned")
    totals = dict(assigned.groupBy("cluster").agg(F.sum("distance")).collect())
    about = assigned.sparkSession.createDataFrame(
        [(i, totals[i], sum(totals.values()), c) for i, c in enumerate(centroids) if i in totals],
        "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return assigned.join(F.broadcast(about), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")
