"""Test helpers for building synthetic prices from known returns and reading current bars into pandas."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from eodlake.queries import sql
from tests.builders import bar, table
from tests.comparison import run_sql


def create_prices_df(spark: SparkSession, returns: dict[str, np.ndarray]) -> DataFrame:
    """Create a gold prices DataFrame where each ticker starts at 64 on day 0 and follows the given daily returns."""
    closes = {
        ticker: 64 * np.cumprod([1, *(1 + daily_returns)])
        for ticker, daily_returns in returns.items()
    }
    rows = [
        bar(ticker, day_num, close=close)
        for ticker, series in closes.items()
        for day_num, close in enumerate(series)
    ]
    return table(spark, "gold_prices", rows)


def read_current_bars(data_dir: str) -> pd.DataFrame:
    return run_sql(
        data_dir, sql.expand_template("WITH $bars FROM bars ORDER BY ticker, date")
    ).to_pandas()


def unit_return_vectors(data_dir: str) -> pd.DataFrame:
    """Build L2-normalized return vectors, with one row per ticker and one column per date.

    Only tickers with at least 60 returns, not all zero, are included.
    """
    returns = read_current_bars(data_dir).dropna(subset="simple_return")
    returns = returns.groupby("ticker").filter(
        lambda group: len(group) >= 60 and group.simple_return.any()
    )
    vectors = returns.pivot(
        index="ticker", columns="date", values="simple_return"
    ).fillna(0)
    return vectors.div(np.linalg.norm(vectors, axis=1), axis=0)
