"""Statistical risk model: the daily factors that explain the most variation in returns across all symbols."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode

from eodlake.analytics.arrays import blocks, unit_vectors
from eodlake.operators.bars import collect_return_series
from eodlake.workspace import materialize

# Extra basis vectors let the leading eigenvectors converge in a few iterations.
_OVERSAMPLING = 45
_SEED = 2016


def compute_risk_factors(
    gold: DataFrame, num_factors: int = 3, tolerance: float = 1e-4
) -> DataFrame:
    """Return the top principal components of the symbols' unit return vectors, as a ``weight`` per factor and date.

    Uses block Krylov iteration (Musco and Musco, 2015). The return series stay on the executors. The matrices
    exchanged with the driver have one row per day and a fixed width, regardless of the number of symbols.
    """
    series = materialize(collect_return_series(gold))
    days = np.sort(series.select(explode("days")).distinct().toArrow()[0].to_numpy())
    weights = np.empty((0, 0))
    explained_ratios = np.empty(0)
    if len(days):
        weights, eigenvalues = _top_eigenpairs(series, days, num_factors, tolerance)
        explained_ratios = eigenvalues / series.count()
    columns = {
        "factor": np.repeat(
            np.arange(1, len(explained_ratios) + 1, dtype=np.int32), len(days)
        ),
        "date": pa.array(np.tile(days, len(explained_ratios))).cast(pa.date32()),
        "weight": (weights * np.where(weights.sum(axis=0) < 0, -1, 1)).T.ravel(),
        "explained": np.repeat(explained_ratios, len(days)),
    }
    return gold.sparkSession.createDataFrame(pa.table(columns))


def _top_eigenpairs(
    series: DataFrame, days: np.ndarray, k: int, tolerance: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top ``k`` eigenvectors and eigenvalues, extending the Krylov basis until the eigenvalues converge."""
    next_block = np.random.default_rng(_SEED).standard_normal(
        (len(days), k + _OVERSAMPLING)
    )
    basis = gram_product = np.empty((len(days), 0))
    prev_eigenvalues = np.full(k, -np.inf)
    while True:
        block = np.linalg.qr(np.hstack([basis, next_block])).Q[:, basis.shape[1] :]
        next_block = _multiply_gram_matrix(series, days, block)
        basis = np.hstack([basis, block])
        gram_product = np.hstack([gram_product, next_block])
        eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ gram_product)
        top_eigenvalues = eigenvalues[::-1][:k].clip(min=0)
        if (
            basis.shape[1] == len(days)
            or (top_eigenvalues - prev_eigenvalues).max()
            <= tolerance * top_eigenvalues[0]
        ):
            break
        prev_eigenvalues = top_eigenvalues
    return basis @ eigenvectors[:, ::-1][:, :k], top_eigenvalues


def _multiply_gram_matrix(
    series: DataFrame, days: np.ndarray, basis: np.ndarray
) -> np.ndarray:
    """Sum ``outer(v, v) @ basis`` over all symbols, where ``v`` is a symbol's unit return vector."""
    direction_cols = [f"direction_{i}" for i in range(basis.shape[1])]

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partial_sum = np.zeros(basis.shape)
        for block in blocks(batches):
            block_days, vectors = unit_vectors(block)
            row_indices = np.searchsorted(days, block_days)
            partial_sum[row_indices] += vectors.T @ (vectors @ basis[row_indices])
        yield pa.record_batch([days, *partial_sum.T], names=["day", *direction_cols])

    schema = ", ".join(["day int", *(f"{name} double" for name in direction_cols)])
    sums = (
        series.mapInArrow(compute_partial_sums, schema)
        .groupBy("day")
        .sum(*direction_cols)
        .toArrow()
    )
    return np.column_stack(sums.sort_by("day").columns[1:])
