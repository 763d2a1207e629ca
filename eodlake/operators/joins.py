"""Join helpers that handle skewed keys."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    coalesce,
    col,
    explode,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    struct,
    try_element_at,
    xxhash64,
)

# Tables up to this size are worth broadcasting when the alternative shuffles far more rows than the join selects.
SIDE_TABLE_BYTES = 16 << 20

# Salts are hash-partitioned, so several per partition are needed to distribute a key evenly.
_SALTS_PER_PARTITION = 8
# Capacity limit of the approx_top_k sketch used to detect hot keys.
_MAX_HOT_KEYS = 250_000


def lookup(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    *,
    spread: str,
    how: str = "inner",
    broadcast_bytes: int = 0,
) -> DataFrame:
    """Join ``facts`` (many rows per key) to ``dimension`` (few rows per key) with an inner join or any left join.

    The dimension is broadcast if it fits the session's broadcast threshold or ``broadcast_bytes``.
    Otherwise, one scan of the fact keys detects hot keys that would overfill a shuffle partition. Only those
    are salted, by hashing the ``spread`` column, with a salt count proportional to each key's share of the rows.
    """
    if fits_broadcast(dimension, broadcast_bytes):
        return facts.join(broadcast(dimension), list(keys), how)
    key_hash = xxhash64(*(col(name).cast(facts.schema[name].dataType) for name in keys))
    salt_counts = _get_hot_key_salts(facts, key_hash)
    if not salt_counts:
        return facts.join(dimension, list(keys), how)
    num_salts = coalesce(
        try_element_at(
            map_from_arrays(lit(list(salt_counts)), lit(list(salt_counts.values()))),
            key_hash,
        ),
        lit(1),
    )
    salted_facts = facts.withColumn("_salt", pmod(F.hash(spread), num_salts))
    replicated_dimension = dimension.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return salted_facts.join(replicated_dimension, [*keys, "_salt"], how).drop("_salt")


def null_safe_anti_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``left`` with no matching key in ``right``, treating nulls as equal.

    The right-side keys are deduplicated first, as adaptive execution cannot split that side of an anti join.
    """
    join_key = struct(*keys).alias("_identity")
    unmatched = left.select("*", join_key).join(
        right.select(join_key).distinct(), "_identity", "left_anti"
    )
    return unmatched.drop("_identity")


def null_safe_semi_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``left`` with a matching key in ``right``, treating nulls as equal.

    ``left`` is not shuffled as long as ``right`` is small enough to broadcast.
    """
    join_key = struct(*keys).alias("_identity")
    keyed_left = left.select("*", join_key)
    right_keys = right.select(join_key).distinct()
    right_keys = (
        broadcast(right_keys)
        if fits_broadcast(right_keys, SIDE_TABLE_BYTES)
        else right_keys
    )
    return keyed_left.join(right_keys, "_identity", "left_semi").drop("_identity")


def fits_broadcast(df: DataFrame, broadcast_bytes: int) -> bool:
    """Return whether ``df`` fits within the session's broadcast threshold or ``broadcast_bytes``.

    Spark's size estimate is based on input file sizes. A negative threshold disables broadcasting.
    """
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    estimated_bytes = int(
        df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )
    return threshold >= 0 and estimated_bytes <= max(threshold, broadcast_bytes)


def _get_hot_key_salts(df: DataFrame, key: Column) -> dict[int, int]:
    """Return salt counts for keys that fill more than one partition. There are fewer such keys than partitions."""
    num_partitions = min(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), _MAX_HOT_KEYS
    )
    top_keys = call_function(
        "approx_top_k", key, lit(num_partitions), lit(max(4 * num_partitions, 1000))
    )
    total_rows, key_counts = df.agg(F.count("*"), top_keys).first()
    skew_ratios = {
        value: count * num_partitions / total_rows for value, count in key_counts
    }
    return {
        value: math.ceil(_SALTS_PER_PARTITION * ratio)
        for value, ratio in skew_ratios.items()
        if ratio > 1
    }
