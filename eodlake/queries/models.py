"""Queries that fit models on warehouse data and apply them."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from eodlake.history.membership import members_by_index
from eodlake.models.anomalies import AnomalyModel
from eodlake.models.factors import compute_risk_factors
from eodlake.models.forecasts import Forecast, forecast_direction, forecast_volatility
from eodlake.models.garch import fit_garch, with_value_at_risk
from eodlake.models.portfolios import compute_min_variance_weights
from eodlake.models.segments import fit_risk_segments
from eodlake.sources.folders import stored
from eodlake.sources.tables import read_documents, read_table
from eodlake.workspace import new_folder_path

log = logging.getLogger(__name__)

HELD_OUT_FROM = date(2015, 9, 1)


def next_day_direction(
    spark: SparkSession, data_dir: str, held_out_from: date = HELD_OUT_FROM
) -> DataFrame:
    """Predict the probability that each held-out bar closes up, based on the previous five returns."""
    return _report_loss(
        forecast_direction(read_table(spark, data_dir, "gold_prices"), held_out_from),
        "log loss",
    )


def volatility_forecast(
    spark: SparkSession, data_dir: str, held_out_from: date = HELD_OUT_FROM
) -> DataFrame:
    """Return the predicted and actual magnitude of each held-out bar's return."""
    return _report_loss(
        forecast_volatility(read_table(spark, data_dir, "gold_prices"), held_out_from),
        "squared error",
    )


def symbol_risk_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster symbols into five segments by return, volatility and liquidity."""
    return fit_risk_segments(read_table(spark, data_dir, "gold_prices"))


def statistical_risk_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the three daily factors that explain the most variance in returns across all symbols."""
    return compute_risk_factors(read_table(spark, data_dir, "gold_prices"))


def conditional_volatility_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and store a GARCH model per symbol, and return it with the next day's variance and value at risk."""
    return with_value_at_risk(
        stored(
            fit_garch(read_table(spark, data_dir, "gold_prices")),
            new_folder_path(spark, "garch"),
        )
    )


def bar_anomaly_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an anomaly detection model on the warehouse bars and score every silver row."""
    model = AnomalyModel.fit(read_table(spark, data_dir, "gold_prices"))
    return model.score(read_table(spark, data_dir, "silver_bars"))


def minimum_variance_portfolios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute long-only minimum-variance weights for each index's current members."""
    members = members_by_index(read_documents(spark, data_dir, "constituent_pages"))
    return compute_min_variance_weights(
        members, read_table(spark, data_dir, "gold_prices")
    )


def _report_loss(forecast: Forecast, loss_name: str) -> DataFrame:
    """Log the held-out loss (at WARNING so it shows by default) and add it to the forecast column's metadata."""
    log.warning("Mean %s on the held-out bars: %s", loss_name, forecast.held_out_loss)
    return forecast.scored.withMetadata(
        forecast.scored.columns[-1], {"held_out_loss": forecast.held_out_loss}
    )
