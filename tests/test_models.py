"""Test the models against brute-force reference fits and synthetic market data with known parameters."""

import math

import numpy as np
import pandas as pd
import pytest

from eodlake.models.anomalies import AnomalyModel
from eodlake.models.factors import compute_risk_factors
from eodlake.models.forecasts import forecast_direction, forecast_volatility
from eodlake.models.garch import fit_garch, with_value_at_risk
from eodlake.models.portfolios import compute_min_variance_weights
from eodlake.models.segments import FEATURES, fit_risk_segments
from eodlake.queries import models, sql
from eodlake.sources.tables import read_table
from tests.builders import bar, day, table, values
from tests.comparison import run_sql
from tests.markets import read_current_bars, create_prices_df, unit_return_vectors


def to_sorted_pandas(scored_df):
    return scored_df.toArrow().to_pandas().sort_values(["ticker", "date"])


def split(bars, features):
    """Return the bars with complete features, their design matrix with an intercept, and the holdout mask."""
    eligible = features.notna().all(axis=1)
    design = np.column_stack([np.ones(eligible.sum()), features[eligible]])
    return (
        bars[eligible],
        design,
        (bars.date[eligible] >= models.HELD_OUT_FROM).to_numpy(),
    )


def test_direction_weights_minimise_penalised_log_loss(spark, lake):
    bars = read_current_bars(lake).assign(
        sign=lambda pdf: np.sign(pdf.close - pdf.previous_close)
    )
    bars, design, holdout = split(
        bars,
        pd.concat(
            [bars.groupby("ticker").sign.shift(lag) for lag in range(1, 6)], axis=1
        ),
    )
    model = forecast_direction(
        read_table(spark, lake, "gold_prices"), models.HELD_OUT_FROM
    )
    scored = to_sorted_pandas(model.scored)
    went_up = (bars.sign == 1).to_numpy()
    assert list(scored.went_up) == list(went_up[holdout])
    if len(bars):
        probability = 1 / (1 + np.exp(-design @ model.weights))
        gradient = design[~holdout].T @ (probability - went_up)[~holdout] + [
            0,
            *model.weights[1:],
        ]
        assert gradient == pytest.approx(np.zeros(6), abs=1e-7)
        assert list(scored.probability_up) == pytest.approx(probability[holdout])
        assert model.held_out_loss == pytest.approx(
            -np.log(np.where(went_up, probability, 1 - probability))[holdout].mean()
        )


def test_direction_requires_both_classes_and_handles_perfect_separation(spark):
    assert forecast_direction(
        create_prices_df(spark, {"UP": np.full(30, 0.01)}), day(20)
    ).scored.isEmpty()
    assert (
        forecast_direction(
            create_prices_df(spark, {"SAW": np.resize([0.01, -0.01], 900)}), day(800)
        ).held_out_loss
        < 0.01
    )


def test_volatility_forecast_matches_least_squares_fit(spark, lake):
    bars = read_current_bars(lake).assign(
        move=lambda pdf: np.abs(np.log(pdf.close / pdf.previous_close))
    )
    lagged = bars.groupby("ticker").move.shift()
    bars, design, holdout = split(
        bars,
        pd.concat([lagged.rolling(window).mean() for window in (1, 5, 22)], axis=1),
    )
    model = forecast_volatility(
        read_table(spark, lake, "gold_prices"), models.HELD_OUT_FROM
    )
    scored = to_sorted_pandas(model.scored)
    assert list(scored.actual) == pytest.approx(list(bars.move[holdout]))
    if len(bars):
        predictions = (
            design[holdout] @ np.linalg.lstsq(design[~holdout], bars.move[~holdout])[0]
        )
        assert list(scored.forecast) == pytest.approx(predictions.clip(min=0))
        assert model.held_out_loss == pytest.approx(
            np.mean((predictions.clip(min=0) - bars.move[holdout]) ** 2)
        )


def test_volatility_forecast_has_no_lookahead_bias(spark):
    returns = np.random.default_rng(1).normal(0, 0.01, 120)
    shocked = np.where(np.arange(120) == 109, 0.5, returns)
    before, after = (
        to_sorted_pandas(
            forecast_volatility(create_prices_df(spark, {"A": r}), day(100)).scored
        )
        for r in (returns, shocked)
    )
    assert list(before.forecast[before.date <= day(110)]) == list(
        after.forecast[after.date <= day(110)]
    )
    assert forecast_volatility(
        create_prices_df(spark, {"A": returns}), day(20)
    ).scored.isEmpty()


def test_segments_converge_and_outperform_single_feature_quantiles(spark, lake):
    bars = read_current_bars(lake).assign(
        value=lambda pdf: np.log1p(pdf.close * pdf.volume.clip(lower=0))
    )
    grouped = bars.groupby("ticker")
    expected = pd.concat(
        [
            grouped.simple_return.mean(),
            grouped.simple_return.std(),
            grouped.value.mean(),
        ],
        axis=1,
    )[grouped.size() > 60]
    actual = (
        models.symbol_risk_clusters(spark, lake)
        .toArrow()
        .to_pandas()
        .set_index("ticker")
        .sort_index()
    )
    features = actual[list(FEATURES)]
    assert list(actual.index) == list(expected.index)
    if len(actual):
        assert features.to_numpy() == pytest.approx(expected.to_numpy())
        points = (features - features.mean()) / features.std(ddof=0)
        distances = pd.DataFrame(
            {
                label: ((points - cluster.mean()) ** 2).sum(axis=1)
                for label, cluster in points.groupby(actual.segment)
            }
        )
        assert (distances.idxmin(axis=1) == actual.segment).mean() >= 0.99
        cost = sum(
            distances.at[ticker, segment] for ticker, segment in actual.segment.items()
        )
        for feature in FEATURES:
            groups = np.array_split(points.sort_values(feature).to_numpy(), 5)
            assert (
                cost
                <= sum(((group - group.mean(axis=0)) ** 2).sum() for group in groups)
                + 1e-9
            )


@pytest.mark.parametrize("symbols", [1, 3])
def test_handles_fewer_symbols_than_segments_or_factors(spark, symbols):
    gold_df = create_prices_df(
        spark, dict(zip("ABC", np.random.default_rng(1).normal(0, 0.01, (symbols, 60))))
    )
    assert values(fit_risk_segments(gold_df), "segment") == dict.fromkeys(
        range(symbols), 1
    )
    factors = values(compute_risk_factors(gold_df), "factor", "explained")
    assert (list(factors.values()), sum(explained for _, explained in factors)) == (
        [60] * 3,
        pytest.approx(1),
    )


def test_factor_explained_variance_matches_full_svd(spark, lake):
    vectors = unit_return_vectors(lake)
    actual = models.statistical_risk_factors(spark, lake).toArrow().to_pandas()
    weights = actual.pivot(index="date", columns="factor", values="weight")
    assert list(weights.index) == list(vectors.columns)
    if len(vectors):
        explained = ((vectors @ weights) ** 2).mean().to_numpy()
        svd_explained = np.linalg.svd(vectors, compute_uv=False)[:3] ** 2 / len(vectors)
        assert (weights.T @ weights).to_numpy() == pytest.approx(np.eye(3), abs=1e-9)
        assert (weights.sum() >= 0).all()
        assert list(actual.groupby("factor").explained.max()) == pytest.approx(
            explained
        )
        assert (explained.cumsum() >= 0.999 * svd_explained.cumsum()).all()


def test_factors_converge_without_dominant_component(spark):
    returns = np.random.default_rng(2).normal(0, 0.01, (300, 400))
    actual = values(
        compute_risk_factors(
            create_prices_df(
                spark, {f"S{i}": series for i, series in enumerate(returns)}
            )
        ),
        "explained",
    )
    expected = (
        np.linalg.svd(
            returns / np.linalg.norm(returns, axis=1, keepdims=True), compute_uv=False
        )[:3]
        ** 2
        / 300
    )
    assert sorted(actual, reverse=True) == pytest.approx(expected, rel=1e-3)


def test_garch_recovers_known_parameters_and_forecasts_held_out_days(spark):
    rng = np.random.default_rng(3)
    variance = np.full(40, 1e-4)
    log_returns = []
    for _ in range(1500):
        log_returns.append(rng.normal(0, np.sqrt(variance)))
        variance = 5e-6 + 0.12 * log_returns[-1] ** 2 + 0.83 * variance
    returns = {
        f"S{i:02}": np.expm1(series)
        for i, series in enumerate(np.transpose(log_returns))
    }
    edge_cases = {
        "FLAT": np.zeros(80),
        "NEW": np.array([0.01, -0.02]),
        "ONE": np.array([]),
    }
    actual = (
        with_value_at_risk(fit_garch(create_prices_df(spark, returns | edge_cases)))
        .toArrow()
        .to_pandas()
        .set_index("ticker")
    )

    fitted = actual.loc[list(returns)]
    assert (fitted.alpha.median(), fitted.beta.median()) == pytest.approx(
        (0.12, 0.83), abs=0.02
    )
    baseline = np.var(log_returns, axis=0)
    assert (
        np.abs(np.log(fitted.next_variance / variance)).mean()
        < 0.3 * np.abs(np.log(baseline / variance)).mean()
    )
    losses = -np.expm1(rng.normal(0, np.sqrt(variance), (2000, 40)))
    assert (losses > fitted.value_at_risk.to_numpy()).mean() == pytest.approx(
        0.01, abs=0.003
    )
    assert actual[~actual.fitted].next_variance.to_dict() == pytest.approx(
        {"FLAT": 0, "NEW": np.var(np.log1p(edge_cases["NEW"]))}
    )


def test_value_at_risk_increases_with_last_day_loss(spark):
    base_returns = np.random.default_rng(5).normal(0, 0.01, 250)
    gold_df = create_prices_df(
        spark,
        {f"F{loss}": np.append(base_returns, -loss / 100) for loss in (10, 30, 60)},
    )
    actual = with_value_at_risk(fit_garch(gold_df)).orderBy("ticker").toArrow()
    assert (np.diff(actual["next_variance"]) > 0).all() and (
        np.diff(actual["value_at_risk"]) > 0.01
    ).all()


def test_forecast_reports_held_out_loss(spark, odd_lake, caplog):
    loss = (
        models.volatility_forecast(spark, odd_lake)
        .schema["forecast"]
        .metadata["held_out_loss"]
    )
    assert loss > 0 and f"held-out bars: {loss}" in caplog.text


def test_portfolios_cover_each_index_and_minimise_variance(spark, lake):
    latest_pages_sql = "FROM readable_pages QUALIFY row_number() OVER (PARTITION BY url ORDER BY (fetched_at, page_id) DESC) = 1"
    members = run_sql(
        lake,
        sql.expand_template(
            f"WITH $page_rows FROM members JOIN ({latest_pages_sql}) USING (page_id)"
        ),
    ).to_pandas()
    returns = (
        read_current_bars(lake)
        .pivot(index="date", columns="ticker", values="simple_return")
        .dropna(axis=1, thresh=60)
    )
    actual = models.minimum_variance_portfolios(spark, lake).toArrow().to_pandas()
    members = members[members.ticker.isin(returns.columns)]
    assert sorted(zip(actual.url, actual.ticker)) == sorted(
        zip(members.url, members.ticker)
    )
    for _, portfolio in actual.groupby("url"):
        member_returns = returns[portfolio.ticker].dropna(how="all")
        covariance = (
            member_returns.where(
                member_returns.notna(), member_returns.mean(axis=1), axis=0
            )
            .cov()
            .to_numpy()
        )
        weights = portfolio.weight.to_numpy()
        variance = weights @ covariance @ weights
        assert (
            weights.min() >= 0
            and weights.sum() == pytest.approx(1, abs=1e-12)
            and set(portfolio.days) == {len(member_returns)}
        )
        assert list(portfolio.variance) == pytest.approx([variance] * len(portfolio))
        assert (covariance @ weights).min() >= 0.9999 * variance - 4e-13


def test_portfolio_hedges_inverse_returns_and_handles_identical_returns(spark):
    returns = np.random.default_rng(6).normal(0, 0.01, 80)
    gold_df = create_prices_df(
        spark,
        {
            "A": returns,
            "TWIN": returns,
            "MIRROR": -3 * returns,
            "FLAT": 0 * returns,
            "NEW": returns[:59],
        },
    )
    indices = {
        "hedge": ["A", "MIRROR", "NEW"],
        "twins": ["A", "TWIN"],
        "cash": ["A", "FLAT"],
    }
    members_df = spark.createDataFrame(
        [(url, ticker) for url in indices for ticker in indices[url]], ["url", "ticker"]
    )
    weights = {
        (row.url, row.ticker): row.weight
        for row in compute_min_variance_weights(members_df, gold_df).collect()
    }
    assert weights.pop(("twins", "A")) + weights.pop(
        ("twins", "TWIN")
    ) == pytest.approx(1)
    expected = {
        ("hedge", "A"): 0.75,
        ("hedge", "MIRROR"): 0.25,
        ("cash", "A"): 0,
        ("cash", "FLAT"): 1,
    }
    assert weights == pytest.approx(expected, abs=1e-6)


def test_garch_is_stationary_for_every_symbol_with_returns(spark, lake):
    actual = models.conditional_volatility_models(spark, lake).collect()
    counts = (
        read_current_bars(lake).dropna(subset="simple_return").groupby("ticker").size()
    )
    assert {row.ticker: row.return_count for row in actual} == counts.to_dict()
    for row in actual:
        assert min(row.omega, row.alpha, row.beta) >= 0 and row.alpha + row.beta < 1
        assert 0 <= row.next_variance < math.inf and 0 <= row.value_at_risk < 1


def test_detects_injected_anomalies_in_held_out_load_with_few_false_positives(
    spark, tmp_path
):
    rng = np.random.default_rng(4)
    history = []
    load = {}
    for symbol in range(30):
        close, sigma = 50.0, 0.005 + symbol / 1500
        for day_number in range(260):
            open_price = close * math.exp(rng.normal(0, sigma / 3))
            close = close * math.exp(rng.normal(0, sigma))
            quote = {
                "open": open_price,
                "close": close,
                "volume": int(rng.lognormal(8 + symbol / 4, 0.3)),
            }
            quote |= {
                "high": max(open_price, close) * (1 + sigma / 2),
                "low": min(open_price, close) * (1 - sigma / 2),
            }
            if day_number < 200:
                history.append(bar(f"S{symbol}", day_number, **quote))
            else:
                load[f"S{symbol}", day(day_number)] = bar(
                    f"S{symbol}", day_number, **quote
                )
    load["S1", day(200)] |= {
        column: load["S1", day(200)][column] * 1.2
        for column in ("open", "high", "low", "close")
    }
    load["S2", day(210)]["volume"] *= 100
    load["S3", day(220)]["high"] *= 1.5
    load["S4", day(230)]["low"] = -1.0
    load["S5", day(240)]["close"] = math.nan
    load["NEW", day(250)] = load["S9", day(250)] | {"ticker": "NEW"}

    AnomalyModel.fit(table(spark, "gold_prices", history)).save(str(tmp_path))
    scored = (
        AnomalyModel.load(spark, str(tmp_path))
        .score(table(spark, "silver_bars", list(load.values())))
        .collect()
    )
    reasons = {(row.ticker, row.date): row.reason for row in scored if row.suspicious}
    detected_reasons = [reasons.get((f"S{i + 1}", day(200 + 10 * i))) for i in range(5)]
    assert detected_reasons == [
        "unusual_move",
        "unusual_volume",
        "unusual_range",
        "out_of_range",
        "null_close",
    ]
    assert (
        len(scored) == len(load)
        and len(reasons) < 0.02 * len(load)
        and ("NEW", day(250)) not in reasons
    )


def test_every_silver_row_is_scored(spark, lake):
    scored_df = models.bar_anomaly_model(spark, lake).cache()
    key_columns = ("load_date", "ticker", "date", "volume")
    assert values(scored_df, *key_columns) == values(
        read_table(spark, lake, "silver_bars"), *key_columns
    )
    assert all(
        score is None or 0 <= score < math.inf for score in values(scored_df, "score")
    )
