"""Queries that compute market statistics from the warehouse."""

from pyspark.sql import DataFrame, SparkSession

from eodlake.analytics import (
    backtests,
    indicators,
    market,
    peers,
    series,
    summaries,
    twins,
)
from eodlake.sources.tables import read_documents, read_table


def daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily and cumulative returns for each symbol."""
    return series.return_history(read_table(spark, data_dir, "gold_prices"))


def forward_filled_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill closing prices over the trading calendar."""
    return series.forward_fill_closes(
        read_table(spark, data_dir, "gold_prices"),
        read_table(spark, data_dir, "trading_days"),
    )


def resample_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample daily bars to weekly and monthly bars."""
    return series.resampled(read_table(spark, data_dir, "gold_prices"))


def moving_average_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 50-bar and 200-bar moving averages and their crossover dates."""
    return series.crossovers(read_table(spark, data_dir, "gold_prices"))


def rolling_risk_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute annualized 20-day volatility and the 52-week high and low."""
    return series.rolling_risk(read_table(spark, data_dir, "gold_prices"))


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the maximum peak-to-trough drawdown for each symbol."""
    return series.max_drawdowns(read_table(spark, data_dir, "gold_prices"))


def smoothed_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exponential moving averages, MACD with its signal line, and RSI."""
    return indicators.compute_indicators(read_table(spark, data_dir, "gold_prices"))


def backtest_breakout_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a breakout strategy with a trailing stop on six parameter sets and return all trades, net of costs."""
    return backtests.breakout_trades(read_table(spark, data_dir, "gold_prices"))


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten gainers and top ten losers for each day."""
    return market.movers(read_table(spark, data_dir, "gold_prices"))


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily advancer and decliner counts and the advance-decline line."""
    return market.breadth(read_table(spark, data_dir, "gold_prices"))


def sector_turnover_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly traded value by industry, with sector and market totals."""
    return market.turnover_rollup(
        read_table(spark, data_dir, "gold_prices"),
        read_table(spark, data_dir, "listings"),
    )


def market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's beta, alpha and correlation against the equal-weighted market."""
    return market.betas(read_table(spark, data_dir, "gold_prices"))


def momentum_quintiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly quintiles of six-month momentum and their next-month returns."""
    return market.momentum_groups(read_table(spark, data_dir, "gold_prices"))


def point_in_time_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an equal-weighted index for each constituent list, free of survivorship bias."""
    pages = read_documents(spark, data_dir, "constituent_pages")
    gold = read_table(spark, data_dir, "gold_prices")
    return market.equal_weighted_indexes(pages, gold)


def correlated_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each symbol's top five industry peers by return correlation."""
    return peers.closest_peers(
        read_table(spark, data_dir, "gold_prices"),
        read_table(spark, data_dir, "listings"),
    )


def correlation_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each industry's symbols into connected components of correlated pairs."""
    return peers.peer_clusters(
        read_table(spark, data_dir, "gold_prices"),
        read_table(spark, data_dir, "listings"),
    )


def approx_twin_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find symbol pairs with near-duplicate return series, such as share classes or mislabelled feeds."""
    return twins.find_similar_pairs(read_table(spark, data_dir, "gold_prices"))


def approx_gold_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of symbols, bars and runs, per month and overall."""
    return summaries.cardinalities(read_table(spark, data_dir, "gold_prices"))


def approx_heavy_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: symbols that inflate the warehouse through repeated publishing."""
    return summaries.heavy_symbols(read_table(spark, data_dir, "gold_prices"))


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of daily returns for each month."""
    return summaries.return_quantiles(read_table(spark, data_dir, "gold_prices"))
