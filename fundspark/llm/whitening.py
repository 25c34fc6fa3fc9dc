"""Whitening of embeddings, with covariances from exact whole-number variances.

Entries become whole numbers, so every sum below is exact however the rows are
dealt out. The variance of a sum of two dimensions holds their covariance:
``cov(a, b) = (var(a + b) - var(a) - var(b)) / 2``. So one pass over the
different vectors adds up the squares of each centred dimension and of each sum
of two, and differences give the whole covariance matrix. Its eigenvectors,
each divided by the root of its eigenvalue, turn the vectors into
uncorrelated components of variance one.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundspark.llm.recovery import checkpointed

SCALE = 64
SHIFT = 1_000_000
# Whole entries beyond this size would overflow the exact sums.
LARGEST = 1 << 40
# Components with a smaller share of the largest variance than this are rounding noise.
SMALLEST_SHARE = 1e-10
GATHERERS = 8


@dataclass
class Whitening:
    """What turns vectors of whole numbers into components."""

    count: int
    sums: list[int]
    directions: np.ndarray = field(repr=False)
    variances: np.ndarray
    total_variance: float


def whole_vector(vector: Column | str) -> Column:
    """The entries of ``vector`` as whole numbers, ``floor(64 * entry) + 1,000,000``.

    Null if the vector or an entry is null, an entry is not finite or its whole
    number is beyond 2 to the 40th.
    """
    vector = F.col(vector) if isinstance(vector, str) else vector
    scaled = F.transform(vector, lambda entry: entry.cast("double") * SCALE)
    fits = F.forall(scaled, lambda entry: F.coalesce(F.abs(entry) < LARGEST, F.lit(False)))
    return F.when(fits, F.transform(scaled, lambda entry: F.floor(entry) + SHIFT))


def _matrix(column: pa.Array) -> np.ndarray:
    """One row per list of ``column``; all have the same length."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _safe(values: np.ndarray, growth: int) -> np.ndarray:
    """``values`` as they are if results ``growth`` times their largest square fit
    64 bits, else as unbounded whole numbers."""
    largest = int(np.abs(values).max(initial=0))
    return values if (largest + 1) ** 2 * growth < 1 << 63 else values.astype(object)


def _sums(vectors: DataFrame, of: Callable[[np.ndarray], np.ndarray], number: type) -> list:
    """The sum over all rows of what ``of`` makes of them, one total per place.

    ``of`` takes a matrix of vectors and returns the totals of its rows. Each
    task sends one list of totals to one of ``GATHERERS`` tasks, and these send
    one each to the driver, so that it sees the same amount at any size.
    """

    def total(parts):
        whole = 0
        for part in parts:
            whole = whole + np.array(part, object)
        if not isinstance(whole, int):
            yield pa.record_batch([pa.array([[str(number(value)) for value in whole]])], ["totals"])

    def add_up(batches):
        return total(of(_matrix(batch.column(0))) for batch in batches if batch.num_rows)

    def gather(batches):
        return total([number(value) for value in row] for batch in batches for row in batch.column(0).to_pylist())

    parts = vectors.mapInArrow(add_up, "totals array<string>")
    few = parts.repartition(GATHERERS).mapInArrow(gather, "totals array<string>")
    return [sum(map(number, column)) for column in zip(*(row["totals"] for row in few.collect()))]


def _squares(centre: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """Totals of the squares of all sums of two centred dimensions, each with itself too."""

    def totals(vectors: np.ndarray) -> np.ndarray:
        centred = _safe(vectors - centre, 4 * len(vectors))
        pairs = (centred[:, i:] + centred[:, i : i + 1] for i in range(centred.shape[1]))
        return np.concatenate([(pair * pair).sum(axis=0) for pair in pairs])

    return totals


def covariance(vectors: DataFrame) -> tuple[int, list[int], np.ndarray]:
    """Number of rows, sums and covariance matrix of a column of whole-number vectors.

    Dimensions are centred at the whole number next to their mean before they are
    squared; what remains, less than one, is taken out of the exact totals.
    """
    count, *sums = _sums(vectors, lambda x: np.append(len(x), x.astype(object).sum(axis=0)), int)
    centre = [total // count for total in sums]
    rest = [total - count * middle for total, middle in zip(sums, centre)]
    squares = iter(_sums(vectors, _squares(np.array(centre)), int))
    size = len(sums)
    # Variances of the sums of two dimensions, times the squared number of rows.
    spread = {(i, j): count * next(squares) - (rest[i] + rest[j]) ** 2 for i in range(size) for j in range(i, size)}
    matrix = np.zeros((size, size))
    for (i, j), both in spread.items():
        # A dimension added to itself has four times its variance.
        doubled = 4 * both - spread[i, i] - spread[j, j]
        matrix[i, j] = matrix[j, i] = doubled / (8 * count * count)
    return count, sums, matrix


def fit_whitening(vectors: DataFrame, components: int) -> Whitening | None:
    """The ``components`` directions of largest variance; None without any row."""
    if vectors.isEmpty():
        return None
    count, sums, matrix = covariance(vectors)
    variances, directions = np.linalg.eigh(matrix)
    order = np.argsort(-variances)[:components]
    order = order[variances[order] > max(variances.max(initial=0), 0) * SMALLEST_SHARE]
    return Whitening(count, sums, directions[:, order], variances[order], float(np.trace(matrix)))


def _from_mean(vectors: np.ndarray, model: Whitening) -> np.ndarray:
    """The vectors minus their mean, times the number of rows: whole numbers."""
    centre = np.array([total // model.count for total in model.sums])
    rest = np.array([total % model.count for total in model.sums])
    return _safe(vectors - centre, 4 * vectors.shape[1] * model.count**2) * model.count - rest


def _components(from_mean: np.ndarray, model: Whitening) -> np.ndarray:
    return (from_mean / model.count).astype(float) @ model.directions / np.sqrt(model.variances)


def _identity_error(vectors: DataFrame, model: Whitening) -> float:
    """How far the components of ``vectors`` are from uncorrelated with variance one."""

    def products(rows: np.ndarray) -> np.ndarray:
        whitened = _components(_from_mean(rows, model), model)
        return np.append(whitened.sum(axis=0), whitened.T @ whitened)

    size = len(model.variances)
    totals = np.array(_sums(vectors, products, float)) / model.count
    means, squares = totals[:size], totals[size:].reshape(size, size)
    return float(np.abs(squares - np.outer(means, means) - np.eye(size)).max())


def whiten(embeddings: DataFrame, key: str = "vec_id", vector: str = "embedding", components: int = 16) -> DataFrame:
    """One row per usable vector and component.

    Columns: ``key``, ``component`` (from 1, by falling variance), ``n`` (number of
    different vectors, which alone decide the covariances), ``deviation`` (sum over
    the dimensions of the squared ``n * x - sum of x``, exact), ``whitened``,
    ``explained`` (the component's share of the variance) and ``identity_error``.

    Vectors that ``whole_vector`` makes null are left out, and so are those of
    another length than most (of equally frequent lengths the larger counts) and
    empty ones. Repeated rows and null keys stay. Components without variance are
    not returned, so there is no row where all vectors are equal or none is left.
    Other columns are not read.
    """
    rows = embeddings.select(F.col(key), whole_vector(vector).alias("_x")).where(F.size("_x") > 0)
    lengths = rows.groupBy(F.size("_x").alias("length")).count()
    usual = lengths.orderBy(F.desc("count"), F.desc("length")).first()
    rows = rows.where(F.size("_x") == (usual["length"] if usual else 0))
    different = checkpointed(rows.select("_x").distinct())
    model = fit_whitening(different, components)
    found = model is not None and len(model.variances) > 0
    error = _identity_error(different, model) if found else 0.0

    def apply(batches):
        for batch in batches:
            if batch.num_rows and found:
                from_mean = _from_mean(_matrix(batch.column(1)), model)
                deviation = pa.array([str(v) for v in (from_mean * from_mean).sum(axis=1)])
                whitened = pa.array(list(_components(from_mean, model)), pa.list_(pa.float64()))
                yield pa.record_batch([batch.column(0), deviation, whitened], ["_key", "deviation", "_w"])

    kind = rows.schema[key].dataType.simpleString()
    out = rows.mapInArrow(apply, f"_key {kind}, deviation string, _w array<double>")
    shares = [float(v / model.total_variance) for v in model.variances] if found else []
    place = F.col("_place")
    return out.select("_key", "deviation", F.posexplode("_w").alias("_place", "whitened")).select(
        F.col("_key").alias(key),
        (place + 1).alias("component"),
        F.lit(model.count if model else 0).cast("bigint").alias("n"),
        F.col("deviation").cast("decimal(38,0)").alias("deviation"),
        "whitened",
        F.get(F.array(*map(F.lit, shares)).cast("array<double>"), place).alias("explained"),
        F.lit(error).alias("identity_error"),
    )
