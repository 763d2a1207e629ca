"""Executor-side helpers that convert packed series (ticker, days, values) to numpy arrays."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Maximum number of symbols per dense matrix: 100 MB for a century of trading days.
BLOCK_SYMBOLS = 512

Series = pa.Table | pa.RecordBatch


def blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches of series into blocks of at most ``BLOCK_SYMBOLS`` rows."""
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK_SYMBOLS):
            yield batch.slice(start, BLOCK_SYMBOLS)


def flatten_array_column(series: Series, column: str) -> np.ndarray:
    """Flatten an array column into a 1-D array, preserving row order."""
    return pc.list_flatten(series[column]).to_numpy()


def lengths(series: Series) -> np.ndarray:
    """Return the length of each symbol's series."""
    return pc.list_value_length(series["days"]).to_numpy()


def parent_row_indices(series: Series) -> np.ndarray:
    """Return the source row index of each element returned by ``flatten_array_column``."""
    return np.repeat(np.arange(series.num_rows), lengths(series))


def pivot_by_day(series: Series, absent: float = 0.0) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct days in ``series`` and a symbol-by-day matrix of values, filling gaps with ``absent``."""
    days, column_indices = np.unique(
        flatten_array_column(series, "days"), return_inverse=True
    )
    matrix = np.full((series.num_rows, len(days)), absent)
    matrix[parent_row_indices(series), column_indices] = flatten_array_column(
        series, "values"
    )
    return days, matrix


def unit_vectors(series: Series) -> tuple[np.ndarray, np.ndarray]:
    """Like ``pivot_by_day``, but with L2-normalized rows. All-zero or non-finite rows become zero vectors."""
    days, matrix = pivot_by_day(series)
    with np.errstate(invalid="ignore"):
        matrix /= np.abs(matrix).max(axis=1, keepdims=True)
        matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    return days, np.nan_to_num(matrix, copy=False)
