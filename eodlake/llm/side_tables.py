"""Join a corpus to a side table that matches few of its rows, shuffling as little of the corpus as possible.

A small side table is broadcast. For a larger one, a size-bounded Bloom filter prefilters the corpus so only candidate
matches are shuffled. If the filter would saturate, the join falls back to a full shuffle. All give the same result.

The blocked Bloom filter is a table of 64-bit words. Each key maps to one word, so probing takes one broadcast join.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    coalesce,
    lit,
    shiftrightunsigned,
    xxhash64,
)

from eodlake.operators.joins import SIDE_TABLE_BYTES, fits_broadcast, lookup
from eodlake.workspace import materialize_as_parquet

MAX_FILTER_WORDS = 1 << 20

_BITS_PER_KEY = 3
# Target and maximum keys per word, giving false positive rates of under 1% and about 50% respectively.
_KEYS_PER_WORD, _MOST_KEYS_PER_WORD = 2, 32


def join_side_table(
    df: DataFrame,
    side_df: DataFrame,
    join_key: str,
    *,
    spread: str,
    how: str = "inner",
    max_words: int = MAX_FILTER_WORDS,
) -> DataFrame:
    """Join a wide or very large ``df`` to the materialized ``side_df`` (inner or any left join), salting hot keys.

    ``join_key`` must have the same type on both sides. Null keys never match, and duplicate rows are each joined.
    """
    if (
        fits_broadcast(side_df, SIDE_TABLE_BYTES)
        or (side_count := side_df.count()) > _MOST_KEYS_PER_WORD * max_words
    ):
        return lookup(
            df,
            side_df,
            [join_key],
            spread=spread,
            how=how,
            broadcast_bytes=SIDE_TABLE_BYTES,
        )
    candidates_df, unmatched_df = split_by_bloom_filter(
        df, side_df, join_key, min(side_count // _KEYS_PER_WORD + 1, max_words)
    )
    if how in ("inner", "left_semi"):
        # Materialize the candidates so that hot key detection does not recompute the full input.
        return lookup(
            materialize_as_parquet(candidates_df, "possible-matches"),
            side_df,
            [join_key],
            spread=spread,
            how=how,
        )
    return lookup(
        candidates_df, side_df, [join_key], spread=spread, how=how
    ).unionByName(unmatched_df, allowMissingColumns=True)


def split_by_bloom_filter(
    df: DataFrame, side_df: DataFrame, join_key: str, words: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into candidate matches in ``side_df`` and definite non-matches. Broadcasts at most ``words`` rows."""
    key_hash = xxhash64(join_key)
    word_index = (shiftrightunsigned(key_hash, 6 * _BITS_PER_KEY) % words).alias(
        "_word"
    )
    bloom_df = side_df.groupBy(word_index).agg(bit_or(_bits(key_hash)).alias("_bits"))
    probed_df = df.select("*", word_index).join(broadcast(bloom_df), "_word", "left")
    missing_bits = _bits(key_hash).bitwiseAND(bitwise_not(coalesce("_bits", lit(0))))
    return probed_df.filter(missing_bits == 0).drop("_word", "_bits"), probed_df.filter(
        missing_bits != 0
    ).drop("_word", "_bits")


def _bits(key_hash: Column) -> Column:
    """Build a 64-bit mask, using the lowest 6-bit fields of ``key_hash`` as the bit positions to set."""
    positions = (
        shiftrightunsigned(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BITS_PER_KEY)
    )
    return reduce(
        Column.bitwiseOR,
        (
            call_function("shiftleft", lit(1).cast("bigint"), position)
            for position in positions
        ),
    )
