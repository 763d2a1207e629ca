"""Skew-tolerant deduplication: select or flag one row per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc_nulls_last,
    row_number,
    spark_partition_id,
    struct,
    when,
)


def select_max_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str], **agg_exprs: Column
) -> DataFrame:
    """Return the full row that ranks highest by ``order_cols`` for each key; null sorts lowest and NaN highest.

    Partial aggregation reduces each task's rows to one per key before the shuffle. ``agg_exprs`` are
    additional aggregates computed over all rows of the key.
    """
    other_cols = [name for name in df.columns if name not in (*keys, *order_cols)]
    max_row = F.max(struct(*order_cols, *other_cols)).alias("_best")
    grouped = df.groupBy(*keys).agg(
        max_row, *(expr.alias(name) for name, expr in agg_exprs.items())
    )
    return grouped.select(*keys, "_best.*", *agg_exprs).select(*df.columns, *agg_exprs)


def flag_max_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str], flag_col: str
) -> DataFrame:
    """Keep all rows, setting ``flag_col`` to true for exactly one top-ranked row per key, even among exact duplicates.

    Rows are first ranked within their source partition, so only a key's per-partition maxima go to a single task.
    """
    sort_exprs = [desc_nulls_last(name) for name in order_cols]
    rank_window = Window.partitionBy(*keys, "_heat").orderBy(*sort_exprs)
    return (
        df.withColumn("_heat", spark_partition_id())
        .withColumn(flag_col, row_number().over(rank_window) == 1)
        .withColumn("_heat", when(col(flag_col), -1).otherwise(col("_heat")))
        .withColumn(flag_col, col(flag_col) & (row_number().over(rank_window) == 1))
        .drop("_heat")
    )
