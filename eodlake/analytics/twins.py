"""Find pairs of symbols with near-identical returns across the market, using locality-sensitive hashing (LSH).

Each symbol gets a sketch with one bit per random hyperplane (Charikar, 2002). The fraction of bits that differ
between two sketches estimates the angle between their return vectors. Only symbols that match on all bits of at
least one band are compared, first on a quarter of their sketch bits and then by exact cosine similarity.
"""

import json
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_count,
    ceil,
    col,
    count,
    explode,
    from_json,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    xxhash64,
)

from eodlake.analytics.arrays import BLOCK_SYMBOLS, blocks, unit_vectors
from eodlake.operators.bars import collect_return_series
from eodlake.operators.joins import lookup
from eodlake.operators.ordering import get_parallelism
from eodlake.workspace import materialize_as_parquet, materialize

_SKETCH_COLUMNS = tuple(f"word_{number}" for number in range(8))
_SKETCH_BITS = 64 * len(_SKETCH_COLUMNS)
# Sketch words copied to every band row for the Hamming distance prefilter.
_PREFILTER_COLUMNS = _SKETCH_COLUMNS[:2]
_SEED = 2016


def find_similar_pairs(
    gold: DataFrame,
    threshold: float = 0.95,
    miss_rate: float = 0.001,
    block: int = BLOCK_SYMBOLS,
) -> DataFrame:
    """Find pairs whose returns have a cosine similarity of at least ``threshold``, with the exact ``similarity``.

    The false negative rate is about ``miss_rate`` at the threshold, and much lower for more similar pairs.
    """
    series = materialize_as_parquet(collect_return_series(gold), "series")
    num_symbols = series.count()
    bit_flip_prob = math.acos(threshold) / math.pi
    sketches = materialize(
        series.mapInArrow(
            _compute_sketches,
            ", ".join(["ticker string", *(f"{w} bigint" for w in _SKETCH_COLUMNS)]),
        )
    )
    candidates = _candidate_pairs(
        sketches,
        _band_masks(num_symbols, bit_flip_prob, miss_rate),
        bit_flip_prob,
        block,
    )
    return _with_cosine_similarity(materialize(candidates), series).filter(
        col("similarity") >= threshold
    )


def _compute_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute each symbol's sketch. Hyperplane weights are seeded by day number, so they are identical across tasks."""
    weights: dict[int, np.ndarray] = {}
    for block in blocks(batches):
        days, vectors = unit_vectors(block)
        for day in set(days.tolist()).difference(weights):
            weights[day] = np.random.default_rng(
                [_SEED, day % 2**32]
            ).standard_normal(_SKETCH_BITS)
        words = _pack_bits(vectors @ np.stack([weights[day] for day in days]) > 0)
        yield pa.record_batch(
            [block["ticker"], *map(pa.array, words.T)],
            names=["ticker", *_SKETCH_COLUMNS],
        )


def _band_masks(
    num_symbols: int, bit_flip_prob: float, miss_rate: float
) -> list[list[int]]:
    """Build a bit mask per LSH band. Band width grows with the symbol count, for about 16 collisions per symbol and band.

    Two unrelated symbols, correlated mainly through overall market moves, match on up to two thirds of their bits.
    """
    band_width = max(12, math.ceil(math.log(max(num_symbols, 1) / 16, 3 / 2)))
    num_bands = math.ceil(-math.log(miss_rate) / (1 - bit_flip_prob) ** band_width)
    selected_bits = np.tile(np.arange(_SKETCH_BITS) < band_width, (num_bands, 1))
    return _pack_bits(
        np.random.default_rng(_SEED).permuted(selected_bits, axis=1)
    ).tolist()


def _candidate_pairs(
    sketches: DataFrame, masks: list[list[int]], bit_flip_prob: float, block: int
) -> DataFrame:
    """Return pairs that share a bucket and have a small Hamming distance. Oversized buckets are split into tiles."""
    bands = posexplode(from_json(lit(json.dumps(masks)), "array<array<bigint>>")).alias(
        "band", "mask"
    )
    bucket = xxhash64(
        "band",
        *(
            col(word).bitwiseAND(col("mask")[i])
            for i, word in enumerate(_SKETCH_COLUMNS)
        ),
    )
    bucketed = sketches.select("*", bands).select(
        "ticker",
        "band",
        *_PREFILTER_COLUMNS,
        bucket.alias("bucket"),
        xxhash64(*_SKETCH_COLUMNS).alias("whole"),
    )
    oversized_buckets = (
        bucketed.groupBy("bucket")
        .agg(ceil(count("*") / block).alias("blocks"))
        .filter(col("blocks") > 1)
    )
    tiled = (
        lookup(bucketed, oversized_buckets, ["bucket"], spread="ticker", how="left")
        .fillna(1, "blocks")
        .withColumn("own", pmod(xxhash64("ticker"), "blocks"))
        .withColumn("partner", explode(sequence(lit(0), col("blocks") - 1)))
        .withColumn(
            "tile",
            xxhash64("bucket", least("own", "partner"), greatest("own", "partner")),
        )
        .repartition(get_parallelism(sketches.sparkSession), "tile")
    )
    hamming_distance = sum(
        bit_count(col(f"a.{word}").bitwiseXOR(col(f"b.{word}")))
        for word in _PREFILTER_COLUMNS
    )
    expected_distance = 64 * len(_PREFILTER_COLUMNS) * bit_flip_prob
    max_distance = expected_distance + 5 * math.sqrt(
        expected_distance * (1 - bit_flip_prob)
    )
    # Identical sketches collide in every band, so keep those pairs only in the first band.
    is_first_band_or_distinct = (col("a.band") == 0) | (
        col("a.whole") != col("b.whole")
    )
    return (
        tiled.alias("a")
        .join(tiled.alias("b").hint("merge"), "tile")
        .filter(
            (col("a.ticker") < col("b.ticker")) & (col("a.own") == col("b.partner"))
        )
        .filter((hamming_distance <= max_distance) & is_first_band_or_distinct)
        .select(col("a.ticker").alias("ticker_a"), col("b.ticker").alias("ticker_b"))
        .distinct()
    )


def _with_cosine_similarity(pairs: DataFrame, series: DataFrame) -> DataFrame:
    """Join each pair to its two series and compute the exact cosine ``similarity``, one block of pairs at a time."""
    for side, other_side in ("ab", "ba"):
        side_series = series.select(
            col("ticker").alias(f"ticker_{side}"), struct("days", "values").alias(side)
        )
        pairs = lookup(
            pairs, side_series, [f"ticker_{side}"], spread=f"ticker_{other_side}"
        )
    return pairs.mapInArrow(
        _pair_cosines, "ticker_a string, ticker_b string, similarity double"
    )


def _pair_cosines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for pairs in blocks(batches):
        _, vectors = unit_vectors(
            pa.RecordBatch.from_struct_array(pa.concat_arrays([pairs["a"], pairs["b"]]))
        )
        similarity = np.einsum("ij,ij->i", *np.split(vectors, 2)).clip(max=1.0)
        yield pairs.select(["ticker_a", "ticker_b"]).append_column(
            "similarity", pa.array(similarity)
        )


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    return np.packbits(bits, axis=1).view(np.int64)
