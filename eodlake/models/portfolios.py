"""Long-only minimum-variance portfolios of each index's current members.

Each index fits in one task: its members come from a single page, and each has at most one return per day.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_size

from eodlake.analytics.arrays import pivot_by_day
from eodlake.operators.bars import MIN_RETURNS, collect_series, compute_returns
from eodlake.operators.joins import lookup
from eodlake.operators.ordering import get_parallelism
from eodlake.workspace import materialize

# The solution's variance exceeds the true minimum by at most twice this fraction, plus the ridge term.
_TOLERANCE = 1e-5
# Added to the covariance diagonal to keep the solution unique when series are duplicated or prices are constant.
_RIDGE = 1e-13


def compute_min_variance_weights(
    members: DataFrame, gold: DataFrame, min_returns: int = MIN_RETURNS
) -> DataFrame:
    """Return (url, ticker, days, weight, variance) for ``members`` (url, ticker) with at least ``min_returns`` returns.

    A member's missing returns are imputed with the mean of the index's available returns on the same day.
    """
    series = collect_series(compute_returns(gold), "simple_return").filter(
        array_size("values") >= min_returns
    )
    return (
        lookup(materialize(members), series, ["ticker"], spread="url")
        .repartition(get_parallelism(gold.sparkSession), "url")
        .groupBy("url")
        .applyInArrow(
            _optimize_portfolio,
            "url string, ticker string, days bigint, weight double, variance double",
        )
    )


def _optimize_portfolio(index: pa.Table) -> pa.Table:
    index = index.sort_by("ticker")
    days, returns = pivot_by_day(index, absent=np.nan)
    returns = np.where(np.isnan(returns), np.nanmean(returns, axis=0), returns)
    weights = _solve_min_variance(
        (returns - returns.mean(axis=1, keepdims=True)) / np.sqrt(len(days) - 1)
    )
    results = {
        "days": len(days),
        "weight": weights,
        "variance": np.var(weights @ returns, ddof=1),
    }
    columns = {
        name: np.broadcast_to(values, len(weights)) for name, values in results.items()
    }
    return pa.table({"url": index["url"], "ticker": index["ticker"], **columns})


def _solve_min_variance(deviations: np.ndarray) -> np.ndarray:
    """Minimize v'Cv / 2 - sum(v) subject to v >= 0, using the Lawson-Hanson active-set method.

    Returns v normalized to sum to 1. The covariance C is computed only for members currently in the portfolio.
    """
    ridge = _RIDGE * (1 + np.einsum("ij,ij->i", deviations, deviations))
    weights = np.zeros(len(deviations))
    in_portfolio = np.zeros(len(deviations), bool)
    entering_idx, prev_total = ridge.argmin(), 0.0
    while True:
        in_portfolio[entering_idx] = True
        while True:
            candidate_weights = np.zeros(len(weights))
            covariance = deviations[in_portfolio] @ deviations[
                in_portfolio
            ].T + np.diag(ridge[in_portfolio])
            candidate_weights[in_portfolio] = np.linalg.solve(
                covariance, np.ones(in_portfolio.sum())
            )
            if not len(negative_indices := np.flatnonzero(candidate_weights < 0)):
                break
            step_limits = weights[negative_indices] / (
                weights[negative_indices] - candidate_weights[negative_indices]
            )
            weights = (
                weights + step_limits.min() * (candidate_weights - weights)
            ).clip(min=0)
            in_portfolio[negative_indices[step_limits.argmin()]] = False
        weights = candidate_weights
        neg_gradient = np.where(
            in_portfolio, 0, 1 - deviations @ (weights @ deviations)
        )
        # The unnormalized weights sum to the inverse of the variance, so every improving step increases their sum.
        if not (neg_gradient.max() > _TOLERANCE and weights.sum() > prev_total):
            return weights / weights.sum()
        entering_idx = neg_gradient.argmax()
        prev_total = weights.sum()
