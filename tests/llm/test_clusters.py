import hashlib

import numpy as np

from attrforge.llm.clusters import cluster_embeddings


def expected(vectors, clusters, rounds, steps=64, seed=1):
    grid = {i: [int(np.floor(float(np.float32(c)) * steps)) for c in v] for i, v in vectors}
    order = sorted(grid, key=lambda i: hashlib.sha256(f"{seed}:{i}".encode()).hexdigest())
    centroids = [grid[i] for i in order[:clusters]]
    far = lambda x, c: sum((a - b) ** 2 for a, b in zip(x, c, strict=True))
    best = lambda x: min((far(x, c), k) for k, c in enumerate(centroids))
    for _ in range(rounds):
        own = [[x for x in grid.values() if best(x)[1] == k] for k in range(len(centroids))]
        centroids = [[sum(column) // len(rows) for column in zip(*rows, strict=True)] if rows else c
                     for rows, c in zip(own, centroids, strict=True)]
    found = {i: best(x) for i, x in grid.items()}
    total = lambda k: sum(d for d, of in found.values() if k in (None, of))
    return sorted((i, k, d, total(k), total(None), centroids[k]) for i, (d, k) in found.items())


def clustered(spark, vectors, **kwargs):
    table = spark.createDataFrame(vectors, "vec_id long, embedding array<float>, cluster string, x string")
    return sorted(map(tuple, cluster_embeddings(table, **kwargs).collect()))


def test_clusters_equal_those_of_a_plain_version(spark):
    draw = np.random.default_rng(4)
    good = [(i, (draw.normal(0, 1, 5) + 3 * (i % 4)).tolist()) for i in range(150)]
    good += [(i, good[3][1]) for i in range(150, 220)] + [(220, [-0.001] * 5), (221, [0.0] * 5)]
    odd = [(900, None), (901, []), (902, [1.0, None, 1.0, 1.0, 1.0]), (903, [float("nan")] * 5),
           (904, [float("-inf")] + [0.0] * 4), (905, [1.0] * 4), (906, [1e30] * 5)]
    got = clustered(spark, [(*row, "own", "own") for row in good + odd], clusters=6, rounds=3, dimensions=5)
    assert got == expected(good, 6, 3)
    assert len({row[1] for row in got}) > 3


def test_ties_go_to_the_smaller_number_and_empty_clusters_stay(spark):
    good = [(i, [1.0, 2.0]) for i in range(6)]
    got = clustered(spark, [(*row, "", "") for row in good], clusters=4, rounds=2, dimensions=2)
    assert got == expected(good, 4, 2) and {row[1] for row in got} == {0}


def test_fewer_vectors_than_clusters_repeated_rows_and_an_empty_table(spark):
    rows = [(1, [0.5, 0.5], "", ""), (1, [0.5, 0.5], "", ""), (None, [9.0, 9.0], "", "")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, cluster string, x string")
    got = cluster_embeddings(table, dimensions=2).collect()
    assert sorted((r.vec_id or 0, r.distance) for r in got) == [(0, 0), (1, 0), (1, 0)]
    assert clustered(spark, [], dimensions=2) == [] == clustered(spark, [(1, None, "", "")], dimensions=2)
