"""Recursive technical indicators. Each value depends on the previous one, so window functions cannot be used."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from eodlake.analytics.arrays import blocks, flatten_array_column, parent_row_indices
from eodlake.operators.bars import get_current_bars, collect_series

RSI_BARS = 14

_INDICATORS_SCHEMA = "ticker string, date date, ema_12 double, ema_26 double, macd double, macd_signal double, rsi_14 double"


def compute_indicators(gold: DataFrame) -> DataFrame:
    """Compute the exponential moving averages (EMA), MACD, MACD signal line and RSI for each bar."""
    return collect_series(get_current_bars(gold), "close").mapInArrow(
        _compute_indicator_batches, _INDICATORS_SCHEMA
    )


def _compute_indicator_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches):
        symbol_idx, close = parent_row_indices(block), pd.Series(
            flatten_array_column(block, "values")
        )
        fast_ema, slow_ema = (
            _ema(close, symbol_idx, 2 / (span + 1)) for span in (12, 26)
        )
        yield pa.record_batch(
            {
                "ticker": block["ticker"].take(symbol_idx),
                "date": pa.array(flatten_array_column(block, "days")).cast(pa.date32()),
                "ema_12": fast_ema,
                "ema_26": slow_ema,
                "macd": fast_ema - slow_ema,
                "macd_signal": _ema(
                    pd.Series(fast_ema - slow_ema), symbol_idx, 2 / (9 + 1)
                ),
                "rsi_14": pa.array(_rsi(close, symbol_idx), from_pandas=True),
            }
        )


def _ema(values: pd.Series, symbol_idx: np.ndarray, alpha: float) -> np.ndarray:
    """Compute the EMA per symbol with smoothing factor ``alpha``, seeded with the symbol's first value."""
    return values.groupby(symbol_idx).ewm(alpha=alpha, adjust=False).mean().to_numpy()


def _rsi(close: pd.Series, symbol_idx: np.ndarray) -> np.ndarray:
    change = close.groupby(symbol_idx).diff()
    bar_idx = close.groupby(symbol_idx).cumcount()

    def wilder_average(values: pd.Series) -> np.ndarray:
        initial_mean = (
            values.groupby(symbol_idx).cumsum().where(bar_idx == RSI_BARS) / RSI_BARS
        )
        return _ema(
            values.where(bar_idx > RSI_BARS, initial_mean), symbol_idx, 1 / RSI_BARS
        )

    avg_gain = wilder_average(change.clip(lower=0))
    avg_loss = wilder_average((-change).clip(lower=0))
    return np.divide(
        100 * avg_gain,
        avg_gain + avg_loss,
        out=np.full_like(avg_gain, 50.0),
        where=avg_gain + avg_loss != 0,
    )
