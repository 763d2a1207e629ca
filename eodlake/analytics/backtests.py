"""Backtests of a breakout strategy with a trailing stop.

Position state depends on all earlier trades, so it cannot be computed with a window function. The data is partitioned
by symbol, and each task iterates over the days, vectorized across a block of symbols and all parameter combinations.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from eodlake.analytics.arrays import blocks, flatten_array_column, lengths
from eodlake.operators.bars import get_current_bars, collect_series
from eodlake.operators.ordering import get_parallelism

_TRADE_SCHEMA = (
    "ticker string, lookback int, stop_pct int, entry_date date, entry_close double, exit_date date,"
    " exit_close double, is_open boolean"
)


def breakout_trades(
    gold: DataFrame,
    lookbacks: Sequence[int] = (20, 55),
    stop_pcts: Sequence[int] = (5, 10, 20),
    cost: float = 0.001,
) -> DataFrame:
    """Return all trades per symbol and parameter combination, with returns net of ``cost`` on entry and exit.

    The strategy buys when the close exceeds the previous ``lookback`` closes, and sells at the first close more than
    ``stop_pct`` percent below the peak since entry. Unsold positions are flagged as open and valued at the last bar.
    """

    def backtest_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            yield _backtest_block(
                block, np.array(lookbacks, np.int32), np.array(stop_pcts, np.int32)
            )

    series = collect_series(
        get_current_bars(gold).repartition(
            get_parallelism(gold.sparkSession), "ticker"
        ),
        "close",
    )
    net_return = (1 - cost) * col("exit_close") / ((1 + cost) * col("entry_close")) - 1
    return series.mapInArrow(backtest_batches, _TRADE_SCHEMA).withColumn(
        "net_return", net_return
    )


def _backtest_block(
    block: pa.RecordBatch, lookbacks: np.ndarray, stop_pcts: np.ndarray
) -> pa.RecordBatch:
    counts = lengths(block)
    values = flatten_array_column(block, "values")
    days = pa.array(flatten_array_column(block, "days")).cast(pa.date32())
    closes = np.full((len(counts), counts.max()), np.nan)
    closes[np.arange(counts.max()) < counts[:, None]] = values
    with np.errstate(over="ignore"):
        lookback_idx, stop_idx, symbol_idx, entry_bar, exit_bar = np.concatenate(
            list(_simulate_trades(closes, lookbacks, stop_pcts)), axis=1
        )
    offsets = (np.cumsum(counts) - counts)[symbol_idx]
    entry_idx = offsets + entry_bar
    exit_idx = offsets + np.minimum(exit_bar, counts[symbol_idx] - 1)
    return pa.record_batch(
        {
            "ticker": block["ticker"].take(symbol_idx),
            "lookback": lookbacks[lookback_idx],
            "stop_pct": stop_pcts[stop_idx],
            "entry_date": days.take(entry_idx),
            "entry_close": values[entry_idx],
            "exit_date": days.take(exit_idx),
            "exit_close": values[exit_idx],
            "is_open": exit_bar >= counts[symbol_idx],
        }
    )


def _simulate_trades(
    closes: np.ndarray, lookbacks: np.ndarray, stop_pcts: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield index arrays with one column per trade: (lookback, stop, symbol, entry bar, exit bar).

    The NaN padding after a symbol's last bar never triggers an entry or exit.
    """
    entry_bar = np.full((len(lookbacks), len(stop_pcts), len(closes)), -1)
    peak = np.zeros(entry_bar.shape)

    def build_trades(exit_mask: np.ndarray, exit_bar: int) -> np.ndarray:
        return np.stack(
            [
                *np.nonzero(exit_mask),
                entry_bar[exit_mask],
                np.full(exit_mask.sum(), exit_bar),
            ]
        )

    for bar, close in enumerate(closes.T):
        in_position = entry_bar >= 0
        peak = np.where(in_position, np.fmax(peak, close), close)
        stopped_out = in_position & (close * 100 < peak * (100 - stop_pcts[:, None]))
        yield build_trades(stopped_out, bar)
        entry_bar[stopped_out] = -1
        for lookback_idx in np.flatnonzero(lookbacks <= bar):
            is_breakout = close > closes[:, bar - lookbacks[lookback_idx] : bar].max(
                axis=1
            )
            entry_bar[lookback_idx][is_breakout & ~in_position[lookback_idx]] = bar
    yield build_trades(entry_bar >= 0, closes.shape[1])
