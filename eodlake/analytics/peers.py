"""Find symbols in the same industry with correlated returns.

Exact results require comparing every pair of symbols in an industry, but the pairs are never materialized as rows.
Each industry is split into blocks, each pair of blocks forms a tile, and a task computes a tile's correlations with
a few matrix multiplications. It emits only each symbol's top peers, or one edge per symbol. A larger industry
produces more tiles rather than larger ones.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from eodlake.analytics.arrays import BLOCK_SYMBOLS, pivot_by_day
from eodlake.functions.numbers import is_positive
from eodlake.operators.bars import MIN_RETURNS, collect_return_series
from eodlake.operators.graph import connected_components
from eodlake.operators.joins import lookup
from eodlake.operators.ordering import get_parallelism
from eodlake.workspace import materialize

# Correlations are compared at this precision so that floating-point summation order cannot affect ranks or edges.
_DECIMALS = 9


def closest_peers(
    gold: DataFrame, listings: DataFrame, places: int = 5, block: int = BLOCK_SYMBOLS
) -> DataFrame:
    """Return each symbol's most correlated industry peers, using the days on which both have a return."""

    def find_top_peers(tile: pa.Table) -> pa.Table:
        tickers, shared_days, correlation = _tile_correlations(tile)
        top_indices = np.argsort(-correlation.round(_DECIMALS), axis=1, kind="stable")[
            :, :places
        ]
        symbol_idx, rank = np.nonzero(
            ~np.isnan(np.take_along_axis(correlation, top_indices, axis=1))
        )
        peer_idx = top_indices[symbol_idx, rank]
        columns = [
            tickers.take(symbol_idx),
            tickers.take(peer_idx),
            shared_days[symbol_idx, peer_idx],
            correlation[symbol_idx, peer_idx],
        ]
        return pa.table(columns, names=["ticker", "peer", "shared_days", "correlation"])

    schema = "ticker string, peer string, shared_days bigint, correlation double"
    rank_window = Window.partitionBy("ticker").orderBy(
        F.round("correlation", _DECIMALS).desc(), "peer"
    )
    return (
        _map_tiles(gold, listings, block, find_top_peers, schema)
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= places)
        .select("ticker", "place", "peer", "shared_days", "correlation")
    )


def peer_clusters(
    gold: DataFrame,
    listings: DataFrame,
    threshold: float = 0.6,
    block: int = BLOCK_SYMBOLS,
) -> DataFrame:
    """Cluster symbols into connected components of correlated peers, using the smallest ticker as the cluster id."""

    def build_edges(tile: pa.Table) -> pa.Table:
        tickers, _, correlation = _tile_correlations(tile)
        labels = _connected_components(correlation.round(_DECIMALS) >= threshold)
        return pa.table([tickers, tickers.take(labels)], names=["node", "other"])

    components = connected_components(
        _map_tiles(gold, listings, block, build_edges, "node string, other string")
    )
    members = components.toDF("ticker", "cluster_id")
    cluster_sizes = members.groupBy("cluster_id").agg(
        (count("*") + 1).alias("cluster_size")
    )
    symbols = gold.filter(is_positive("close")).select("ticker").distinct()
    clustered = symbols.join(members, "ticker", "left").withColumn(
        "cluster_id", coalesce("cluster_id", "ticker")
    )
    with_sizes = lookup(
        clustered, cluster_sizes, ["cluster_id"], spread="ticker", how="left"
    )
    return with_sizes.select("ticker", "cluster_id", "cluster_size").fillna(
        1, "cluster_size"
    )


def _map_tiles(
    gold: DataFrame,
    listings: DataFrame,
    block: int,
    reduce_tile: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``reduce_tile`` to the series in each tile, using blocks of about ``block`` symbols."""
    series = materialize(
        collect_return_series(gold).join(
            listings.select("ticker", "industry").dropna(), "ticker"
        )
    )
    block_counts = series.groupBy("industry").agg(
        ceil(count("*") / block).alias("blocks")
    )
    tile_key = ("industry", "low_block", "high_block")
    return (
        lookup(series, block_counts, ["industry"], spread="ticker")
        .withColumn("block", pmod(xxhash64("ticker"), "blocks"))
        .withColumn("partner", explode(sequence(lit(0), col("blocks") - 1)))
        .withColumns(
            {
                "low_block": least("block", "partner"),
                "high_block": greatest("block", "partner"),
            }
        )
        .repartition(get_parallelism(gold.sparkSession), *tile_key)
        .groupBy(*tile_key)
        .applyInArrow(reduce_tile, schema)
    )


def _tile_correlations(
    tile: pa.Table,
) -> tuple[pa.ChunkedArray, np.ndarray, np.ndarray]:
    """Return a tile's sorted tickers and symmetric matrices of shared day counts and correlations.

    The correlation is NaN where it is undefined, and for pairs that belong to another tile.
    """
    tile = tile.sort_by("ticker")
    _, returns = pivot_by_day(tile, absent=np.nan)
    block_ids = tile["block"].to_numpy()
    low_idx, high_idx = (
        np.flatnonzero(block_ids == tile[name][0].as_py())
        for name in ("low_block", "high_block")
    )
    shared_days = np.zeros((len(block_ids), len(block_ids)), dtype=np.int64)
    correlation = np.full(shared_days.shape, np.nan)
    if len(low_idx) and len(high_idx):
        (
            shared_days[np.ix_(low_idx, high_idx)],
            correlation[np.ix_(low_idx, high_idx)],
        ) = _pearson(returns[low_idx], returns[high_idx])
    np.fill_diagonal(correlation, np.nan)
    return (
        tile["ticker"],
        np.maximum(shared_days, shared_days.T),
        np.fmax(correlation, correlation.T),
    )


def _pearson(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the shared day count and Pearson correlation of each (left, right) row pair. NaN marks a missing day."""
    with np.errstate(all="ignore"):
        mask_x, mask_y = ((~np.isnan(side)).astype(float) for side in (left, right))
        x, y = (
            np.nan_to_num(side - np.nanmedian(side, axis=1, keepdims=True))
            for side in (left, right)
        )
        shared_days = mask_x @ mask_y.T
        sum_x = x @ mask_y.T
        sum_y = mask_x @ y.T
        sum_sq_x = (x * x) @ mask_y.T
        sum_sq_y = mask_x @ (y * y).T
        sq_dev_x = sum_sq_x - sum_x**2 / shared_days
        sq_dev_y = sum_sq_y - sum_y**2 / shared_days
        correlation = (
            (x @ y.T - sum_x * sum_y / shared_days)
            / np.sqrt(sq_dev_x)
            / np.sqrt(sq_dev_y)
        )
        # Returns that are nearly constant on the shared days cause catastrophic cancellation above, so recompute them.
        is_unstable = (sq_dev_x < 1e-4 * sum_sq_x) | (sq_dev_y < 1e-4 * sum_sq_y)
        is_unstable &= shared_days >= MIN_RETURNS
        for row in np.flatnonzero(is_unstable.any(axis=1)):
            correlation[row, is_unstable[row]] = _centred_pearson(
                left[row], right[is_unstable[row]]
            )
    return shared_days, np.where(
        shared_days >= MIN_RETURNS, correlation.clip(-1, 1), np.nan
    )


def _centred_pearson(row: np.ndarray, other_rows: np.ndarray) -> np.ndarray:
    """Correlate one row with several, centring each pair on its shared days. A constant row centres to exactly 0."""
    shared_mask = ~np.isnan(row) & ~np.isnan(other_rows)
    pairs = np.where(
        shared_mask, np.stack(np.broadcast_arrays(row, other_rows)), np.nan
    )
    pairs -= np.nanmin(pairs, axis=2, keepdims=True)
    x, y = np.where(shared_mask, pairs - np.nanmean(pairs, axis=2, keepdims=True), 0)
    return (x * y).sum(axis=1) / np.linalg.norm(x, axis=1) / np.linalg.norm(y, axis=1)


def _connected_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each node of a symmetric adjacency matrix with the smallest node index in its component."""
    labels = np.arange(len(adjacency))
    while True:
        new_labels = np.where(adjacency, labels, labels[:, None]).min(axis=1)
        if np.array_equal(new_labels, labels):
            return labels
        labels = new_labels[new_labels]
