"""Anomaly detection that scores the bars of a new load against each symbol's historical profile.

A profile holds the median and spread (normalized IQR) of four bar features. Both are quantile-based, so they are
robust to outliers in the warehouse. A bar's score is its largest absolute robust z-score across the features.
"""

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_size,
    coalesce,
    col,
    collect_list,
    datediff,
    explode,
    get,
    greatest,
    lag,
    lit,
    log,
    percentile_approx,
    sort_array,
    sqrt,
    struct,
    when,
)

from eodlake.audits.loads import range_rules
from eodlake.functions.binding import let
from eodlake.functions.numbers import is_positive
from eodlake.operators.bars import get_current_bars, previous
from eodlake.operators.checks import LOAD_KEY, flag_invalid_rows
from eodlake.operators.joins import lookup
from eodlake.workspace import materialize

FEATURES = ("move", "range", "body", "volume")

# Prior weight, in bars, for shrinking a symbol's spread toward the market's. Stabilizes short or constant histories.
_MARKET_WEIGHT = 20
# Interquartile range of the standard normal distribution.
_NORMAL_IQR = 1.349
_MIN_SPREAD = 1e-4


@dataclass(frozen=True)
class AnomalyModel:
    """Per-symbol ``profiles``, plus a single ``market`` row with the market profile and the score ``threshold``."""

    profiles: DataFrame
    market: DataFrame

    @classmethod
    def fit(cls, gold: DataFrame, alarm_rate: float = 0.005) -> "AnomalyModel":
        """Fit on the warehouse, setting the threshold so that a fraction ``alarm_rate`` of training bars exceed it."""
        bars = get_current_bars(gold, "volume", "open", "high", "low").withColumn(
            "before", previous(_quote_struct())
        )
        feature_history = collect_list(_bar_features()).alias("past")
        histories = bars.groupBy("ticker").agg(
            F.max(_quote_struct()).alias("last_bar"), feature_history
        )
        histories = materialize(
            histories.withColumn("own", struct(*map(_symbol_profile, FEATURES)))
        )
        profiles = histories.drop("past")
        market = materialize(
            profiles.agg(struct(*map(_market_profile, FEATURES)).alias("usual"))
        )
        scores = _with_most_anomalous_feature(
            histories.select("own", explode("past").alias("features")), market
        )
        threshold = scores.agg(
            percentile_approx("worst.score", 1 - alarm_rate)
        ).first()[0]
        return cls(
            profiles, market.withColumn("threshold", lit(threshold).cast("double"))
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "AnomalyModel":
        return cls(
            spark.read.parquet(f"{folder}/profiles"),
            spark.read.parquet(f"{folder}/market"),
        )

    def save(self, folder: str) -> None:
        self.profiles.write.parquet(f"{folder}/profiles")
        self.market.write.parquet(f"{folder}/market")

    def score(self, silver: DataFrame) -> DataFrame:
        """Return an anomaly ``score``, a ``suspicious`` flag and a ``reason`` for every silver row.

        Returns are computed against the previous bar in the same load, which has the same price adjustments.
        A load's first bar is compared with the latest bar in the warehouse. Invalid or out-of-range rows are
        flagged regardless of their score.
        """
        closes = (
            silver.filter(is_positive("close"))
            .groupBy(*LOAD_KEY)
            .agg(F.max("close").alias("close"))
        )
        prev_quote = lag(_quote_struct()).over(
            Window.partitionBy("load_date", "ticker").orderBy("date")
        )
        bars = flag_invalid_rows(silver).join(
            closes.select(*LOAD_KEY, prev_quote.alias("before")), list(LOAD_KEY), "left"
        )
        bars = lookup(bars, self.profiles, ["ticker"], spread="date", how="left")
        bars_with_features = bars.withColumn(
            "before", coalesce("before", "last_bar")
        ).select("*", _bar_features())
        reason = coalesce(
            "reason",
            when(reduce(or_, range_rules().values()), "out_of_range"),
            when(
                col("worst.score") > self.market.select("threshold").scalar(),
                col("worst.reason"),
            ),
        )
        return _with_most_anomalous_feature(bars_with_features, self.market).select(
            *LOAD_KEY,
            "close",
            "volume",
            "worst.score",
            reason.isNotNull().alias("suspicious"),
            reason.alias("reason"),
        )


def _quote_struct() -> Column:
    return struct("date", "close")


def _bar_features() -> Column:
    """Build a bar's features, each null if its inputs are invalid. Returns over long gaps are scaled to one day."""

    def safe_log(col_name: str) -> Column:
        return when(is_positive(col_name), log(col_name))

    gap_days = datediff("date", "before.date")
    trading_days = when(gap_days > 0, greatest(lit(1), (gap_days - 2) * 5 / 7))
    return struct(
        ((safe_log("close") - safe_log("before.close")) / sqrt(trading_days)).alias(
            "move"
        ),
        (safe_log("high") - safe_log("low")).alias("range"),
        (safe_log("close") - safe_log("open")).alias("body"),
        safe_log("volume").alias("volume"),
    ).alias("features")


def _symbol_profile(feature: str) -> Column:
    def build_profile(sorted_values: Column) -> Column:
        bar_count = array_size(sorted_values)
        q1, median, q3 = (
            get(sorted_values, (bar_count * quantile).cast("int"))
            for quantile in (0.25, 0.5, 0.75)
        )
        return struct(
            median.alias("median"),
            ((q3 - q1) / _NORMAL_IQR).alias("spread"),
            bar_count.alias("bars"),
        )

    return let(sort_array(array_compact(f"past.{feature}")), build_profile).alias(
        feature
    )


def _market_profile(feature: str) -> Column:
    """Aggregate symbol profiles into a median market profile.

    ``variety`` is the dispersion of the per-symbol medians, which widens the spread used for unseen symbols.
    """
    quartiles = percentile_approx(f"own.{feature}.median", [0.25, 0.5, 0.75])
    return struct(
        quartiles[1].alias("median"),
        percentile_approx(f"own.{feature}.spread", 0.5).alias("spread"),
        ((quartiles[2] - quartiles[0]) / _NORMAL_IQR).alias("variety"),
    ).alias(feature)


def _with_most_anomalous_feature(bars: DataFrame, market: DataFrame) -> DataFrame:
    def score_feature(feature: str) -> Column:
        profile = col(f"own.{feature}")
        prior = col(f"usual.{feature}")
        shrunk_spread = (
            profile["spread"] * profile["bars"] + prior["spread"] * _MARKET_WEIGHT
        ) / (profile["bars"] + _MARKET_WEIGHT)
        spread = greatest(
            coalesce(shrunk_spread, prior["spread"] + prior["variety"]),
            lit(_MIN_SPREAD),
        )
        score = (
            F.abs(
                col(f"features.{feature}")
                - coalesce(profile["median"], prior["median"])
            )
            / spread
        )
        return struct(score.alias("score"), lit(f"unusual_{feature}").alias("reason"))

    bars_with_market = bars.withColumn("usual", market.select("usual").scalar())
    return bars_with_market.withColumn("worst", greatest(*map(score_feature, FEATURES)))
