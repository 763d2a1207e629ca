"""Two market-wide models that forecast the direction and the magnitude of a symbol's next return."""

from dataclasses import dataclass
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    exp,
    greatest,
    isnotnull,
    lit,
    signum,
)

from eodlake.operators.bars import ticker_window, get_current_bars, log_return, previous
from eodlake.workspace import materialize

SIGN_LAGS = 5

# Daily, weekly and monthly windows in bars, as in the heterogeneous autoregressive (HAR) model (Corsi, 2009).
HORIZONS = (1, 5, 22)


@dataclass(frozen=True)
class Forecast:
    """A fitted model's ``weights`` (intercept first), mean holdout loss and ``scored`` holdout bars.

    ``weights`` and ``scored`` are empty if there was not enough training data.
    """

    weights: list[float]
    held_out_loss: float | None
    scored: DataFrame


def forecast_direction(gold: DataFrame, holdout_start: date) -> Forecast:
    """Fit a ridge logistic regression of up moves on five lagged return signs, and score the holdout bars.

    Five signs form at most 243 patterns. Their counts are sufficient statistics for the fit and its log loss, so
    training takes a single aggregation regardless of the number of bars.
    """
    feature_cols = [f"sign_{lag}" for lag in range(1, SIGN_LAGS + 1)]
    bars = materialize(
        get_current_bars(gold)
        .withColumn("sign", signum(col("close") - previous("close")).cast("int"))
        .withColumns(
            {
                name: previous("sign", lag)
                for lag, name in enumerate(feature_cols, start=1)
            }
        )
        .filter(isnotnull(feature_cols[-1]))
        .withColumns(
            {"went_up": col("sign") == 1, "held_out": col("date") >= holdout_start}
        )
        .drop("close", "sign")
    )
    patterns = np.array(
        bars.groupBy("held_out", "went_up", *feature_cols).count().collect(), float
    ).reshape(-1, SIGN_LAGS + 3)
    is_holdout = patterns[:, 0] == 1
    labels = patterns[:, 1]
    counts = patterns[:, -1]
    design = np.column_stack([np.ones(len(patterns)), patterns[:, 2:-1]])

    weights, loss = np.empty(0), None
    if len(set(labels[~is_holdout])) == 2:
        weights = _fit_logistic_regression(
            design[~is_holdout], labels[~is_holdout], counts[~is_holdout]
        )
        if is_holdout.any():
            losses = np.logaddexp(0, (1 - 2 * labels) * (design @ weights))
            loss = float(np.average(losses[is_holdout], weights=counts[is_holdout]))
    probability = (1 / (1 + exp(-_linear_predictor(weights, feature_cols)))).alias(
        "probability_up"
    )
    scored = bars.filter(col("held_out") & lit(len(weights) > 0)).select(
        "ticker", "date", "went_up", probability
    )
    return Forecast(weights.tolist(), loss, scored)


def forecast_volatility(gold: DataFrame, holdout_start: date) -> Forecast:
    """Regress absolute log returns on their trailing daily, weekly and monthly means, and score the holdout bars.

    The least-squares fit is solved from aggregated cross-products (the normal equations). Negative forecasts are
    clipped to 0, and the holdout loss is the mean squared error of the clipped forecasts.
    """
    trailing_means = {
        f"mean_{n}": avg("actual").over(ticker_window().rowsBetween(-n, -1))
        for n in HORIZONS
    }
    bars = materialize(
        get_current_bars(gold)
        .withColumn("actual", F.abs(log_return()))
        .withColumns({**trailing_means, "oldest": previous("actual", max(HORIZONS))})
        .filter(isnotnull("oldest"))
        .withColumn("held_out", col("date") >= holdout_start)
        .drop("close", "oldest")
    )
    terms = [lit(1.0), *map(col, trailing_means), col("actual")]
    cross_products = array(
        *(array(*(F.sum(left * right) for right in terms)) for left in terms)
    )
    train_count, sums = (
        bars.filter(~col("held_out")).agg(count("*"), cross_products).first()
    )
    weights = (
        np.linalg.lstsq(np.array(sums)[:-1, :-1], np.array(sums)[:-1, -1])[0]
        if train_count
        else np.empty(0)
    )
    forecast = greatest(
        _linear_predictor(weights, list(trailing_means)), lit(0.0)
    ).alias("forecast")
    scored = bars.filter(col("held_out") & lit(len(weights) > 0)).select(
        "ticker", "date", "actual", forecast
    )
    loss = scored.agg(avg((col("forecast") - col("actual")) ** 2)).first()[0]
    return Forecast(weights.tolist(), loss, scored)


def _linear_predictor(weights: np.ndarray, feature_cols: list[str]) -> Column:
    terms = [lit(1.0), *map(col, feature_cols)]
    return sum((float(weight) * term for weight, term in zip(weights, terms)), lit(0.0))


def _fit_logistic_regression(
    design: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Minimize total log loss plus half the squared L2 norm of the non-intercept weights, using Newton's method."""
    ridge = np.diag([0.0] + [1.0] * (design.shape[1] - 1))
    weights = np.zeros(design.shape[1])
    while True:
        probability = 1 / (1 + np.exp(-design @ weights))
        gradient = design.T @ (counts * (probability - labels)) + ridge @ weights
        step = np.linalg.solve(
            (design.T * counts * probability * (1 - probability)) @ design + ridge,
            gradient,
        )
        # Damp the step so that no pattern's log odds change by more than 1, which prevents overshooting.
        max_logit_change = np.abs(design @ step).max()
        weights -= step / max(max_logit_change, 1.0)
        if max_logit_change < 1e-8:
            return weights
