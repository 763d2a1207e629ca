"""Segments of symbols with similar return, volatility and liquidity, by k-means."""

from itertools import count

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_if,
    expr,
    floor,
    greatest,
    lit,
    log1p,
    posexplode,
    stddev_pop,
    stddev_samp,
    struct,
    try_divide,
)

from eodlake.functions.numbers import traded_volume
from eodlake.operators.bars import MIN_RETURNS, get_current_bars, with_returns
from eodlake.operators.ordering import with_position
from eodlake.workspace import materialize

FEATURES = ("mean_return", "volatility", "liquidity")

# Refining stops once fewer than this share of the symbols would move to another segment.
_CONVERGENCE_THRESHOLD = 0.008


def fit_risk_segments(gold: DataFrame, segments: int = 5) -> DataFrame:
    """Each symbol's three features and its ``segment``, numbered from 0.

    The search starts from the best cut into equal groups along a single feature, and every pass can only
    improve on that. MLlib's k-means takes no starting point from Python, so it could not promise as much.
    """
    points = _standardize_features(materialize(_compute_features(gold)))
    centres = _refine_centroids(points, _initialize_centroids(points, segments))
    return points.select(
        "ticker", *FEATURES, _nearest_centroid(centres).alias("segment")
    )


def _compute_features(gold: DataFrame) -> DataFrame:
    return (
        with_returns(get_current_bars(gold, "volume"))
        .groupBy("ticker")
        .agg(
            F.count("simple_return").alias("returns"),
            avg("simple_return").alias("mean_return"),
            stddev_samp("simple_return").alias("volatility"),
            avg(log1p(col("close") * traded_volume())).alias("liquidity"),
        )
        .filter(col("returns") >= MIN_RETURNS)
    )


def _standardize_features(features: DataFrame) -> DataFrame:
    """Add ``point``: the features in standard deviations from their mean, and 0 for a constant one."""
    scales = features.agg(
        *(struct(avg(name), stddev_pop(name)) for name in FEATURES)
    ).first()
    scores = (
        (
            (col(name) - mean) / deviation
            if deviation and np.isfinite(deviation)
            else lit(0.0)
        )
        for name, (mean, deviation) in zip(FEATURES, scales, strict=True)
    )
    return features.withColumn("point", array(*scores))


def _initialize_centroids(points: DataFrame, segments: int) -> np.ndarray:
    """The group means of the cut that explains most, among the cuts into groups of near-equal size."""
    along = points.select("ticker", "point", posexplode("point").alias("axis", "value"))
    size = col("group_size")
    place = col("position") - 1
    # The first size % segments groups take one symbol more than the others.
    small = floor(size / segments)
    group = greatest(
        floor(place / (small + 1)), floor(try_divide(place - size % segments, small))
    )
    cuts: dict[int, list] = {}
    ranked = with_position(along, ["axis"], ["value", "ticker"])
    for row in sorted(
        ranked.groupBy("axis", group)
        .agg(_centroid(), F.count("*").alias("size"))
        .collect()
    ):
        cuts.setdefault(row.axis, []).append(row)
    best = max(
        cuts.values(),
        key=lambda rows: sum(row.size * np.dot(row.mean, row.mean) for row in rows),
        default=[],
    )
    return np.array([row.mean for row in best])


def _refine_centroids(points: DataFrame, centres: np.ndarray) -> np.ndarray:
    """Move each centre to the mean of its segment, until that would change the segment of hardly any symbol."""
    moved = count_if(col("segment") != col("before")).alias("moved")
    totals = (_centroid(), F.count("*").alias("size"), moved)
    before = centres
    for done in count():
        assigned = points.withColumns(
            {"segment": _nearest_centroid(centres), "before": _nearest_centroid(before)}
        )
        groups = assigned.groupBy("segment").agg(*totals).collect()
        if done and sum(
            group.moved for group in groups
        ) <= _CONVERGENCE_THRESHOLD * sum(group.size for group in groups):
            return before
        before, centres = centres, centres.copy()
        for group in groups:
            centres[group.segment] = group.mean


def _centroid() -> Column:
    return array(*(avg(col("point")[axis]) for axis in range(len(FEATURES)))).alias(
        "mean"
    )


def _nearest_centroid(centres: np.ndarray) -> Column:
    """The number of the centre nearest to ``point``. As one constant, other centres need no new generated code."""
    distance = " + ".join(
        f"pow(point[{axis}] - centre[{axis}], 2)" for axis in range(len(FEATURES))
    )
    listed = f"from_json('{centres.tolist()}', 'array<array<double>>')"
    return expr(
        f"array_min(transform({listed}, (centre, n) -> struct({distance} AS distance, n AS n))).n"
    )
