import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from attrforge.llm import whitening
from attrforge.llm.spectra import Spectrum
from attrforge.llm.whitening import _deviations, whiten_embeddings


def scatter(rows: np.ndarray) -> np.ndarray:
    centred = rows - rows.mean(0)
    return centred.T @ centred


def assert_decomposes(spectrum: Spectrum, rows: np.ndarray) -> None:
    values, vectors = spectrum.values, spectrum.vectors
    size = max(1.0, np.abs(rows).max() ** 2 * len(rows))
    assert np.all(np.diff(values) >= 0) and spectrum.count == len(rows)
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-11)
    assert np.allclose(vectors * values @ vectors.T, scatter(rows), atol=1e-11 * size)
    assert np.allclose(spectrum.mean, rows.mean(0), atol=1e-12 * size)


@settings(max_examples=60, deadline=None)
@given(st.integers(1, 9), st.integers(1, 40), st.integers(0, 3), st.integers(0, 10 ** 6))
def test_vectors_one_by_one_give_the_decomposition_of_all(dimension, count, spread, seed):
    rows = np.random.default_rng(seed).integers(-spread, spread + 1, (count, dimension)) * 10.0 ** spread
    spectrum = Spectrum.empty(dimension)
    for row in rows:
        spectrum.add(row)
    assert_decomposes(spectrum, rows)


@pytest.mark.parametrize("parts", [[1, 1], [50, 1, 30], [200, 200, 3]])
def test_merged_spectra_equal_one_over_all_rows(parts):
    rows = np.random.default_rng(3).normal(5, 1, (sum(parts), 20)) * np.linspace(1e-3, 100, 20)
    merged, at = Spectrum.empty(20), 0
    for size in parts:
        part = Spectrum.empty(20)
        for row in rows[at:at + size]:
            part.add(row)
        merged.merge(part)
        at += size
    merged.merge(Spectrum.empty(20))
    assert_decomposes(merged, rows)


def expected(vectors, components=4):
    """Plain version: dictionary of (vec_id, component) to (n, deviation, size of whitened, explained)."""
    grid = [(i, np.floor(256 * np.array(v, float)).astype(int)) for i, v in vectors]
    distinct = np.array(sorted({tuple(x) for _, x in grid}))
    n, sums = len(distinct), distinct.sum(0)
    centred = distinct - sums / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    out = []
    for i, x in grid:
        for k in range(1, min(components, len(values)) + 1):
            if values[-k] > 1e-9:
                out.append((i, k, n, int(((n * x - sums) ** 2).sum()), abs((x - sums / n) @ axes[:, -k]) / np.sqrt(values[-k]),
                            values[-k] / values.sum()))
    return out


def whitened(spark, vectors, **kwargs):
    table = spark.createDataFrame(vectors, "vec_id long, embedding array<float>, x string, component string")
    return whiten_embeddings(table, **kwargs).collect()


def assert_whitened(spark, good, odd=()):
    got = whitened(spark, [(*row, "own", None) for row in [*good, *odd]])
    got = sorted((r.vec_id, r.component, r.n, r.deviation, abs(r.whitened), r.explained) for r in got)
    assert got == [pytest.approx(row, rel=1e-8, abs=1e-10) for row in sorted(expected(good))]


def test_components_equal_those_of_the_whole_covariance(spark, monkeypatch):
    monkeypatch.setattr(whitening, "MERGED_AT_ONCE", 2)
    draw = np.random.default_rng(8)
    rows = draw.normal(0.1, 1, (400, 6)) * [5, 3, 2, 1, 0.5, 0.1]
    rows[100:300] = rows[7]
    good = [(i, row.astype(np.float32).tolist()) for i, row in enumerate(rows)]
    odd = [(900, None), (901, []), (902, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (903, [float("nan")] * 6),
           (904, [float("inf")] + [0.0] * 5), (905, [1.0] * 5), (906, [3e38] * 6)]
    assert_whitened(spark, good, odd)


def test_covariance_of_whitened_components_is_the_identity(spark):
    rows = np.random.default_rng(1).normal(0, 1, (300, 5)) @ np.random.default_rng(2).normal(0, 1, (5, 5))
    got = whitened(spark, [(i, row.tolist(), None, None) for i, row in enumerate(rows)], components=5)
    table = np.zeros((300, 5))
    for r in got:
        table[r.vec_id, r.component - 1] = r.whitened
    assert np.allclose(table.T @ table / 300, np.eye(5), atol=1e-8) and got[0].identity_error < 1e-8
    assert sum({r.component: r.explained for r in got}.values()) == pytest.approx(1)


def test_few_dimensions_equal_vectors_and_an_empty_table(spark):
    assert_whitened(spark, [(1, [1.0, 2.0]), (1, [1.0, 2.0]), (3, [2.0, 4.0])])
    assert whitened(spark, [(1, [1.0, 2.0], "", ""), (2, [1.0, 2.0], "", "")]) == []
    assert whitened(spark, []) == [] and whitened(spark, [(1, None, "", "")]) == []


def test_deviations_stay_exact_or_become_null():
    vectors, sums = np.array([[2 ** 20, -1], [3, 3]]), np.array([5, 7])
    assert _deviations(vectors, 10 ** 3, sums) == [(2 ** 20 * 1000 - 5) ** 2 + 1007 ** 2, 2995 ** 2 + 2993 ** 2]
    assert _deviations(vectors, 10 ** 6, sums) == [None, (3 * 10 ** 6 - 5) ** 2 + (3 * 10 ** 6 - 7) ** 2]
