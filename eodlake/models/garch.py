"""GARCH(1,1) model of each symbol's daily log returns, with Student-t shocks (Bollerslev, 1987).

The next day's variance is ``omega + alpha * shock**2 + beta * variance``, given the current shock and variance.
The heavy tails make the fit robust to stock splits and bad ticks, but the forecast still uses every shock at full
magnitude. Symbols are partitioned across Spark tasks, and each task maximizes the likelihood in vectorized blocks.
"""

import math
from collections.abc import Iterator
from itertools import product
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expm1, greatest, isnotnull, lit, sqrt

from eodlake.analytics.arrays import blocks, flatten_array_column, lengths
from eodlake.operators.bars import (
    MIN_RETURNS,
    get_current_bars,
    log_return,
    collect_series,
)
from eodlake.operators.ordering import get_parallelism

# The search parameters are persistence (alpha + beta), alpha's fraction of it, log long-run variance and inverse
# degrees of freedom. These bounds guarantee a stationary model with finite variance and alpha > 0.
_LOWEST = np.array([0.2, 0.02, -6, 0.005])
_HIGHEST = np.array([0.999, 1, 6, 1 / 3])
_INITIAL_PARAMS = np.array(
    list(product((0.5, 0.9, 0.97), (0.05, 0.2), (-1, 0), (0.05, 0.2)))
)
_OFFSETS_2D = [offset for offset in product((0, -1, 1), repeat=2) if any(offset)]
_SEARCH_DIRECTIONS = np.array(
    [
        (0, 0, 0, 0),
        *((*offset, 0, 0) for offset in _OFFSETS_2D),
        *((0, 0, *offset) for offset in _OFFSETS_2D),
    ]
)
_INITIAL_STEP_SIZES = np.array([0.06, 0.06, 0.3, 0.06])
# Convergence criteria: the minimum step size (relative to the initial step) and the minimum log-likelihood gain.
_FINEST_STEP, _LEAST_GAIN = 1 / 64, 0.002


def fit_garch(gold: DataFrame) -> DataFrame:
    """Estimate parameters for every symbol with a return, and forecast the ``next_variance`` after its ``last_date``.

    Symbols with too few or constant returns have ``fitted`` set to false. They fall back to constant variance and
    normal shocks, with null ``degrees_of_freedom`` and ``log_likelihood``.
    """
    returns = (
        get_current_bars(gold)
        .repartition(get_parallelism(gold.sparkSession), "ticker")
        .withColumn("move", log_return())
    )
    return collect_series(returns.filter(isnotnull("move")), "move").mapInArrow(
        _fit_blocks,
        "ticker string, last_date date, return_count bigint, fitted boolean, mean_return double, omega double,"
        " alpha double, beta double, degrees_of_freedom double, log_likelihood double, next_variance double",
    )


def with_value_at_risk(models: DataFrame, confidence: float = 0.99) -> DataFrame:
    """Add ``value_at_risk``: the one-day VaR at the given ``confidence`` level, as a fraction of the position."""
    shock_quantile = _standardized_t_quantile(
        1 - confidence, coalesce(1 / col("degrees_of_freedom"), lit(0.0))
    )
    return_quantile = col("mean_return") + shock_quantile * sqrt("next_variance")
    return models.withColumn(
        "value_at_risk", greatest(-expm1(return_quantile), lit(0.0))
    )


def _standardized_t_quantile(probability: float, inv_dof: Column) -> Column:
    """Approximate a unit-variance Student-t quantile as a series in ``inv_dof`` (Abramowitz and Stegun, 26.7.5)."""
    z = NormalDist().inv_cdf(probability)
    terms = (
        (z**3 + z) / 4,
        (5 * z**5 + 16 * z**3 + 3 * z) / 96,
        (3 * z**7 + 19 * z**5 + 17 * z**3 - 15 * z) / 384,
        (79 * z**9 + 776 * z**7 + 1482 * z**5 - 1920 * z**3 - 945 * z) / 92160,
    )
    return (
        z + sum(term * inv_dof**power for power, term in enumerate(terms, start=1))
    ) * sqrt(1 - 2 * inv_dof)


def _fit_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for unsorted_block in blocks(batches):
        block = unsorted_block.take(np.argsort(-lengths(unsorted_block)))
        counts = lengths(block).astype(np.int64)
        returns = np.full((len(counts), counts[0]), np.nan)
        returns[np.arange(counts[0]) < counts[:, None]] = flatten_array_column(
            block, "values"
        )
        mean = np.nanmean(returns, axis=1)
        variance = np.nanvar(returns, axis=1)
        fit_mask = (counts >= MIN_RETURNS) & (variance > 0)
        abs_shocks = np.abs(returns - mean[:, None])
        # Scale by the normal variance implied by the mean absolute deviation, which is far less sensitive to outliers.
        variance_scale = np.where(
            fit_mask, np.pi / 2 * np.nanmean(abs_shocks, axis=1) ** 2, 1.0
        )
        squared_shocks = abs_shocks**2 / variance_scale[:, None]
        params = _pattern_search(squared_shocks, counts, fit_mask)
        loglik, next_variance = (
            values[:, 0]
            for values in _evaluate_likelihood(squared_shocks, counts, params[:, None])
        )
        persistence, alpha_fraction, log_variance, inv_dof = params.T
        yield pa.record_batch(
            {
                "ticker": block["ticker"],
                "last_date": pa.array(
                    flatten_array_column(block, "days")[np.cumsum(counts) - 1]
                ).cast(pa.date32()),
                "return_count": counts,
                "fitted": fit_mask,
                "mean_return": mean,
                "omega": np.where(
                    fit_mask,
                    variance_scale * np.exp(log_variance) * (1 - persistence),
                    variance,
                ),
                "alpha": fit_mask * persistence * alpha_fraction,
                "beta": fit_mask * persistence * (1 - alpha_fraction),
                "degrees_of_freedom": pa.array(1 / inv_dof, mask=~fit_mask),
                "log_likelihood": pa.array(
                    loglik - counts * np.log(variance_scale) / 2, mask=~fit_mask
                ),
                "next_variance": np.where(
                    fit_mask, variance_scale * next_variance, variance
                ),
            }
        )


def _pattern_search(
    squared_shocks: np.ndarray, counts: np.ndarray, fit_mask: np.ndarray
) -> np.ndarray:
    """Run a pattern search from each symbol's best initial guess, halving the step when no neighbor improves enough."""
    initial_params = np.broadcast_to(
        _INITIAL_PARAMS, (len(counts), *_INITIAL_PARAMS.shape)
    )
    params = _INITIAL_PARAMS[
        _evaluate_likelihood(squared_shocks, counts, initial_params)[0].argmax(axis=1)
    ]
    step = fit_mask.astype(float)
    while len(active := np.flatnonzero(step >= _FINEST_STEP)):
        candidates = (
            params[active, None]
            + _SEARCH_DIRECTIONS * _INITIAL_STEP_SIZES * step[active, None, None]
        ).clip(_LOWEST, _HIGHEST)
        loglik = _evaluate_likelihood(
            squared_shocks[active], counts[active], candidates
        )[0]
        params[active] = candidates[np.arange(len(active)), loglik.argmax(axis=1)]
        step[active] /= np.where(loglik.max(axis=1) - loglik[:, 0] >= _LEAST_GAIN, 1, 2)
    return params


def _evaluate_likelihood(
    squared_shocks: np.ndarray, counts: np.ndarray, candidates: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the log-likelihood and next-day variance for each symbol's candidate parameters.

    Symbols must be sorted by descending series length, so those with data on a given day are the leading rows.
    """
    persistence, alpha_fraction, log_variance, inv_dof = np.moveaxis(candidates, -1, 0)
    variance, dof = np.exp(log_variance), 1 / inv_dof
    omega = variance * (1 - persistence)
    alpha = persistence * alpha_fraction
    beta = persistence * (1 - alpha_fraction)
    log_variance_sum = np.zeros(omega.shape)
    log_kernel_sum = np.zeros(omega.shape)
    dof_minus_two = dof - 2
    for day, num_active in enumerate(np.searchsorted(-counts, -np.arange(counts[0]))):
        squared_shock = squared_shocks[:num_active, day, None]
        day_variance = variance[:num_active]
        log_variance_sum[:num_active] += np.log(day_variance)
        log_kernel_sum[:num_active] += np.log1p(
            squared_shock / (dof_minus_two[:num_active] * day_variance)
        )
        variance[:num_active] = (
            omega[:num_active]
            + alpha[:num_active] * squared_shock
            + beta[:num_active] * day_variance
        )
    log_gamma = np.vectorize(math.lgamma)
    log_normalizer = (
        log_gamma((dof + 1) / 2)
        - log_gamma(dof / 2)
        - np.log(np.pi * dof_minus_two) / 2
    )
    return (
        counts[:, None] * log_normalizer
        - (log_variance_sum + (dof + 1) * log_kernel_sum) / 2,
        variance,
    )
