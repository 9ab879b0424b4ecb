"""Whitening of embeddings: uncorrelated components of equal variance.

Vectors are placed on a grid of integers first, so that equal ones are found exactly and counts
and sums have no rounding. The components come from the distinct vectors in three steps:

1. Every task builds the spectrum of its vectors one at a time (``spectra``).
2. Spectra are merged in groups, round after round, until one is left.
3. One more pass measures the scatter in the basis found (Rayleigh-Ritz); the eigenvectors of that
   small matrix turn the basis by what rounding had left over.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attrforge.llm.spectra import EPS, Spectrum
from attrforge.llm.storage import stored

MERGED_AT_ONCE = 16
#: Entries beyond this, once on the grid, can't be told from broken ones.
LARGEST = 2.0 ** 31
SPECTRUM_ROW = "part long, count long, sums array<long>, values array<double>, vectors array<double>"


def on_grid(embeddings: DataFrame, steps: int) -> DataFrame:
    """vec_id and x, the whole numbers below ``steps`` times each entry, of all usable vectors.

    Left out are null and empty vectors, those with a null, infinite or unusably large entry, and
    those whose length is not the most common one.
    """
    scaled = F.transform("embedding", lambda entry: entry.cast("double") * steps)
    usable = F.forall("scaled", lambda entry: entry.isNotNull() & (F.abs(entry) < LARGEST))
    grid = stored(embeddings.select("vec_id", scaled.alias("scaled")).where(usable & (F.size("scaled") > 0))
                  .select("vec_id", F.transform("scaled", lambda entry: F.floor(entry)).alias("x")), "grid-vectors")
    lengths = grid.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).head(2)
    return grid.where(F.size("x") == lengths[0].length) if len(lengths) > 1 else grid


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _row(part: int, spectrum: Spectrum, sums: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({
        "part": [part], "count": [spectrum.count], "sums": [sums], "values": [spectrum.values],
        "vectors": [spectrum.vectors.ravel()]})


def _spectra(batches):
    from pyspark import TaskContext

    spectrum = sums = None
    for batch in batches:
        if batch.num_rows:
            vectors = _matrix(batch["x"])
            if spectrum is None:
                spectrum, sums = Spectrum.empty(vectors.shape[1]), 0
            sums = sums + vectors.sum(0)
            for vector in vectors.astype(float):
                spectrum.add(vector)
    if spectrum is not None:
        yield _row(TaskContext.get().partitionId(), spectrum, sums)


def _merge(table: pa.Table) -> pa.Table:
    merged, sums = None, 0
    for row in table.sort_by("part").to_pylist():
        own = np.array(row["sums"])
        spectrum = Spectrum(row["count"], own / row["count"], np.array(row["values"]),
                            np.array(row["vectors"]).reshape(len(own), -1))
        sums = sums + own
        if merged is None:
            merged = spectrum
        else:
            merged.merge(spectrum)
    return pa.Table.from_batches([_row(table["part"][0].as_py() // MERGED_AT_ONCE, merged, sums)])


def _scatter(vectors: DataFrame, mean: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Sum over all vectors of the products of their centred coordinates in a basis."""
    size = basis.shape[1]

    def part(batches):
        total = np.zeros((size, size))
        for batch in batches:
            if batch.num_rows:
                turned = (_matrix(batch["x"]) - mean) @ basis
                total += turned.T @ turned
        yield pa.RecordBatch.from_pydict({"place": np.arange(size * size), "value": total.ravel()})

    rows = vectors.select("x").mapInArrow(part, "place long, value double").groupBy("place").agg(F.sum("value")).collect()
    out = np.zeros(size * size)
    for place, value in rows:
        out[place] = value
    return out.reshape(size, size)


@dataclass
class Whitening:
    """What turns vectors on the grid into whitened components.

    ``sums`` are the column sums over the ``count`` distinct vectors. Column i of ``projection``
    gives component i, which explains the share ``explained[i]`` of the variance.
    ``identity_error`` is how far the covariance of the components is from the identity.
    """

    count: int
    sums: np.ndarray
    projection: np.ndarray
    explained: np.ndarray
    identity_error: float


def learn_whitening(grid: DataFrame, components: int) -> Whitening | None:
    """Fit the largest ``components`` components to the distinct vectors in ``grid``.

    There are fewer where the vectors span fewer dimensions, and None without vectors. What the
    driver holds grows with the square of the vectors' length, not with their number.
    """
    distinct = stored(grid.select("x").distinct(), "distinct-vectors")
    spectra = stored(distinct.mapInArrow(_spectra, SPECTRUM_ROW), "spectra")
    while spectra.count() > 1:
        spectra = stored(spectra.groupBy(F.floor(F.col("part") / MERGED_AT_ONCE)).applyInArrow(_merge, SPECTRUM_ROW), "spectra")
    found = spectra.first()
    if found is None:
        return None
    sums = np.array(found.sums)
    mean = sums / found["count"]
    basis, _ = np.linalg.qr(np.array(found.vectors).reshape(len(sums), -1))
    values, turn = np.linalg.eigh(_scatter(distinct, mean, basis) / found["count"])
    total = float(values.sum())
    kept = np.argsort(-values)[:components]
    kept = kept[values[kept] > len(sums) * EPS * max(total, 0)]
    projection = basis @ turn[:, kept] / np.sqrt(values[kept])
    error = np.abs(_scatter(distinct, mean, projection) / found["count"] - np.eye(len(kept))) if len(kept) else np.zeros(1)
    return Whitening(found["count"], sums, projection, values[kept] / total if len(kept) else values[:0], float(error.max()))


def _deviations(vectors: np.ndarray, count: int, sums: np.ndarray) -> list[int | None]:
    """Exact sums of (count * vector - sums) squared, null where a long can't hold them."""
    most = count * int(np.abs(vectors).max()) + int(np.abs(sums).max())
    exact = np.int64 if len(sums) * most * most < 2 ** 63 else object
    apart = vectors.astype(exact) * count - sums.astype(exact)
    return [d if d < 2 ** 63 else None for d in (apart * apart).sum(1).tolist()]


def whiten(grid: DataFrame, model: Whitening) -> DataFrame:
    """Add to each vector on the grid its whitened components and its deviation: the squared
    distance of ``count`` times the vector from the sums, exact, null beyond the range of a long."""
    mean = model.sums / model.count

    def turn(batches):
        for batch in batches:
            if batch.num_rows:
                vectors = _matrix(batch["x"])
                whitened = (vectors - mean) @ model.projection
                ends = np.arange(len(vectors) + 1, dtype=np.int32) * whitened.shape[1]
                yield pa.RecordBatch.from_pydict({
                    "vec_id": batch["vec_id"], "deviation": pa.array(_deviations(vectors, model.count, model.sums), pa.int64()),
                    "whitened": pa.ListArray.from_arrays(ends, whitened.ravel())})

    kind = grid.schema["vec_id"].dataType.simpleString()
    return grid.mapInArrow(turn, f"vec_id {kind}, deviation long, whitened array<double>")


def whiten_embeddings(embeddings: DataFrame, components: int = 4, steps: int = 256) -> DataFrame:
    """Whiten a table of embeddings: vec_id, component (from 1), n, deviation, whitened, explained
    and identity_error, one row for each usable vector and component.

    Needs vec_id and embedding (an array of numbers). Equal vectors count once when the components
    are fitted, so groups of copies don't pull at them, and each copy gets its rows. See ``on_grid``
    for vectors that are left out. Vectors that are all equal have no component, and like an
    empty table give an empty result.
    """
    grid = on_grid(embeddings, steps)
    model = learn_whitening(grid, components)
    schema = f"vec_id {grid.schema['vec_id'].dataType.simpleString()}, component int, n long, deviation long, " \
             "whitened double, explained double, identity_error double"
    if model is None or not len(model.explained):
        return grid.sparkSession.createDataFrame([], schema)
    return (whiten(grid, model).select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
            .select("vec_id", (F.col("place") + 1).alias("component"), F.lit(model.count).cast("long").alias("n"), "deviation",
                    "whitened", F.lit(model.explained)[F.col("place")].alias("explained"),
                    F.lit(model.identity_error).alias("identity_error")))
