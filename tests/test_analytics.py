"""Test statistics with no SQL equivalent against brute-force references, and the chunked paths for large groups."""

from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import spark_partition_id

from eodlake.analytics.market import breadth
from eodlake.analytics.peers import closest_peers, peer_clusters
from eodlake.analytics.series import resampled, return_history, rolling_risk
from eodlake.analytics.twins import find_similar_pairs
from eodlake.audits.reconciliation import feed_drift
from eodlake.history.actions import fully_adjusted_history
from eodlake.history.membership import membership_spells
from eodlake.history.revisions import revision_history
from eodlake.queries import analytics, sql
from eodlake.sources.tables import read_table
from tests.builders import bar, table, values
from tests.comparison import assert_matches_sql, assert_same_rows, run_sql
from tests.markets import read_current_bars, create_prices_df, unit_return_vectors


@pytest.mark.usefixtures("like_a_cluster")
@pytest.mark.parametrize(
    ("name", "job", "inputs", "size"),
    [
        ("correlated_peers", closest_peers, ["gold_prices", "listings"], {"block": 3}),
        (
            "correlation_clusters",
            peer_clusters,
            ["gold_prices", "listings"],
            {"block": 3},
        ),
        (
            "index_membership_spells",
            membership_spells,
            ["constituent_pages"],
            {"stretch_pages": 4},
        ),
        (
            "bar_revision_history",
            revision_history,
            ["gold_prices"],
            {"window_rows": 400},
        ),
    ],
)
def test_chunking_large_groups_preserves_results(spark, lake, name, job, inputs, size):
    assert_matches_sql(
        job(*(read_table(spark, lake, source) for source in inputs), **size),
        lake,
        sql.statement(name),
    )


def test_excludes_peer_with_constant_returns_on_overlapping_dates(spark):
    noise = np.random.default_rng(1).normal(0, 0.01, 200)
    partly_constant = np.where(np.arange(200) < 70, 1.0, noise)
    gold_df = create_prices_df(
        spark, {"LONG": partly_constant, "SHORT": noise[:70], "TWIN": noise[:70]}
    )
    listings_df = table(
        spark,
        "listings",
        [
            {"ticker": ticker, "industry": "Bread"}
            for ticker in ("LONG", "SHORT", "TWIN")
        ],
    )
    assert {
        (row.ticker, row.peer) for row in closest_peers(gold_df, listings_df).collect()
    } == {("SHORT", "TWIN"), ("TWIN", "SHORT")}


def test_fully_adjusted_closes_reduce_feed_drift(spark, sample_lake):
    gold_df = read_table(spark, sample_lake, "gold_prices")
    feed_df = read_table(spark, sample_lake, "price_feed")
    adjusted_df = fully_adjusted_history(gold_df, feed_df).selectExpr(
        "ticker", "date", "adjusted_close AS close", "'' AS load_ts"
    )
    drift_ratio_expr = "sum(drifted) / sum(compared)"
    assert feed_drift(gold_df, feed_df).selectExpr(drift_ratio_expr).first()[0] > 0.3
    assert (
        feed_drift(adjusted_df, feed_df).selectExpr(drift_ratio_expr).first()[0] < 0.05
    )


def test_jobs_handle_extreme_values(spark):
    closes = (1e308, 5e-324, 1e308)
    rows = [
        bar(ticker, 1 + n, close=close, volume=2**63 - 1)
        for ticker in "AB"
        for n, close in enumerate(closes)
    ]
    gold_df = table(spark, "gold_prices", rows)
    log_returns = values(
        return_history(gold_df).dropna(subset="previous_date"), "log_return"
    )
    assert sorted(log_returns) == pytest.approx([-1453.636, 1453.636])
    assert set(values(resampled(gold_df), "volume")) == {None}
    assert set(values(breadth(gold_df), "up_volume", "down_volume")) == {
        (0, None),
        (None, 0),
    }


def test_smoothed_indicators_match_recurrence_formulas(spark, lake):
    expected = []
    for ticker, bars in read_current_bars(lake).groupby("ticker"):
        closes = list(bars.close)
        fast_ema = closes[0]
        slow_ema = closes[0]
        signal = 0.0
        gain = 0.0
        loss = 0.0
        for i, (date, close) in enumerate(zip(bars.date, closes, strict=True)):
            fast_ema = fast_ema + (close - fast_ema) * 2 / 13
            slow_ema = slow_ema + (close - slow_ema) * 2 / 27
            signal += (fast_ema - slow_ema - signal) * 2 / 10
            change = close - closes[max(i - 1, 0)]
            decay = 13 / 14 if i > 14 else 1
            gain = gain * decay + max(change, 0) / 14
            loss = loss * decay + max(-change, 0) / 14
            rsi = 100 * gain / (gain + loss) if gain + loss else 50.0
            expected.append(
                (
                    ticker,
                    date,
                    fast_ema,
                    slow_ema,
                    fast_ema - slow_ema,
                    signal,
                    rsi if i >= 14 else None,
                )
            )
    actual = analytics.smoothed_indicators(spark, lake).toArrow()
    assert_same_rows(
        actual,
        pa.Table.from_pylist(
            [dict(zip(actual.column_names, row)) for row in expected], actual.schema
        ),
    )


def test_cardinalities_are_within_five_percent(spark, lake):
    exact_sql = """
        SELECT coalesce(month, 'all') AS period, count(*) AS row_count, count(DISTINCT ticker) AS symbols,
               count(DISTINCT (ticker, date)) AS bars, count(DISTINCT load_ts) AS runs
        FROM (SELECT *, strftime(date, '%Y-%m') AS month FROM gold_prices) GROUP BY ROLLUP (month) ORDER BY period
    """
    actual = sorted(analytics.approx_gold_cardinality(spark, lake).collect())
    for row, expected in zip(actual, run_sql(lake, exact_sql).to_pylist(), strict=True):
        assert row[:2] == (expected["period"], expected["row_count"])
        assert row[2:] == pytest.approx(
            (expected["symbols"], expected["bars"], expected["runs"]), rel=0.05, abs=2
        )


def test_quantiles_are_observed_returns_within_rank_tolerance(spark, lake):
    returns_by_month = defaultdict(list)
    for bar in read_current_bars(lake).dropna(subset="simple_return").itertuples():
        returns_by_month[bar.date.replace(day=1)].append(bar.simple_return)
    actual = analytics.approx_return_quantiles(spark, lake).collect()
    assert sorted(row[:2] for row in actual) == [
        (month, pct) for month in sorted(returns_by_month) for pct in (1, 5, 50, 95, 99)
    ]
    for row in actual:
        returns = np.sort(returns_by_month[row.month_start])
        ranks = np.flatnonzero(returns == row.return_quantile) + 1
        assert row.return_count == len(returns)
        assert (
            np.abs(ranks - row.pct / 100 * len(returns)).min()
            <= 0.001 * len(returns) + 1
        )


def verify_and_count_similar_pairs(pairs_df, tickers, vectors):
    """Check ``pairs_df`` against exact pairwise cosine similarities and return the expected pair count."""
    cosines = vectors @ vectors.T
    expected = {
        (tickers[a], tickers[b]): cosines[a, b]
        for a, b in np.argwhere(cosines >= 0.95)
        if tickers[a] < tickers[b]
    }
    rows = pairs_df.collect()
    assert len(rows) == len({row[:2] for row in rows}) >= 0.98 * len(expected)
    assert [row.similarity for row in rows] == pytest.approx(
        [expected[row[:2]] for row in rows], abs=1e-12
    )
    return len(expected)


def test_similar_pairs_have_high_recall_and_no_false_positives(spark, lake):
    vectors = unit_return_vectors(lake)
    verify_and_count_similar_pairs(
        analytics.approx_twin_series(spark, lake),
        list(vectors.index),
        vectors.to_numpy(),
    )


@pytest.mark.usefixtures("like_a_cluster")
def test_finds_similar_pairs_at_threshold_and_among_many_near_duplicates(spark):
    rng = np.random.default_rng(2)
    originals = rng.normal(0, 0.01, (150, 90))
    borderline = originals + rng.normal(0, 0.0031, originals.shape)
    near_duplicates = (
        originals[0] + rng.normal(0, 0.001, (150, 90)) * (np.arange(150) % 2)[:, None]
    )
    returns = np.concatenate([originals, borderline, near_duplicates])
    tickers = [f"S{i}" for i in range(len(returns))]
    pairs_df = find_similar_pairs(
        create_prices_df(spark, dict(zip(tickers, returns, strict=True))), block=40
    ).cache()
    vectors = returns / np.linalg.norm(returns, axis=1, keepdims=True)

    assert verify_and_count_similar_pairs(pairs_df, tickers, vectors) > 11_000
    borderline_tickers = tickers[:300]
    borderline_df = pairs_df.filter(
        pairs_df.ticker_a.isin(borderline_tickers)
        & pairs_df.ticker_b.isin(borderline_tickers)
    )
    assert (
        verify_and_count_similar_pairs(borderline_df, borderline_tickers, vectors[:300])
        > 80
    )


def simulate_trades(dates, closes, lookback, stop_pct):
    entry_index = None
    for i, close in enumerate(closes):
        if entry_index is None:
            entry_index = (
                i if i >= lookback and close > max(closes[i - lookback : i]) else None
            )
        elif close * 100 < max(closes[entry_index : i + 1]) * (100 - stop_pct):
            yield dates[entry_index], closes[entry_index], dates[i], close, False
            entry_index = None
    if entry_index is not None:
        yield dates[entry_index], closes[entry_index], dates[-1], closes[-1], True


def test_backtest_matches_sequential_simulation(spark, lake):
    expected = [
        (ticker, lookback, stop_pct, *trade, 0.999 * trade[3] / (1.001 * trade[1]) - 1)
        for ticker, bars in read_current_bars(lake).groupby("ticker")
        for lookback in (20, 55)
        for stop_pct in (5, 10, 20)
        for trade in simulate_trades(
            list(bars.date), list(bars.close), lookback, stop_pct
        )
    ]
    assert sorted(
        map(tuple, analytics.backtest_breakout_rules(spark, lake).collect())
    ) == sorted(expected)


def test_rolling_risk_partition_size_stays_bounded_as_input_grows(spark, monkeypatch):
    monkeypatch.setattr(
        "eodlake.analytics.series.ROLLING_ROWS_PER_TASK", 60, raising=False
    )
    closes = {1: 9.0, 365: 5.0, 366: 7.0}
    rows = [
        bar(f"S{i}", day_num, close=close)
        for i in range(600)
        for day_num, close in closes.items()
    ]
    risk_df = rolling_risk(table(spark, "gold_prices", rows))
    assert (
        max(values(risk_df.withColumn("task", spark_partition_id()), "task").values())
        <= 120
    )
    assert values(risk_df, "close", "high_52w", "low_52w") == {
        (9, 9, 9): 600,
        (5, 9, 5): 600,
        (7, 7, 5): 600,
    }
