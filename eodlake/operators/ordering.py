"""Sort and number rows without forcing an entire group into a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lead,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from eodlake.workspace import materialize


def get_parallelism(spark: SparkSession) -> int:
    """Return a task count for file- or CPU-bound stages, whose cost adaptive execution cannot estimate.

    Uses the number of cores or the number of shuffle partitions, whichever is higher.
    """
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions", "1")),
    )


def sort_by_keys(
    rows: DataFrame, *keys: str, partitions: int | None = None
) -> DataFrame:
    """Sort globally by ``keys``, into at most ``partitions`` partitions if specified.

    Unlike ``orderBy``, this can split a single key's rows by source partition ID.
    """
    partition_args = [partitions] if partitions else []
    partitioned = rows.withColumn("_source", spark_partition_id()).repartitionByRange(
        *partition_args, *keys, "_source"
    )
    return partitioned.drop("_source").sortWithinPartitions(*keys)


def with_position(
    rows: DataFrame, group_cols: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add each row's 1-based ``position`` within its group, and the ``group_size``.

    Rows are range-partitioned and sorted, so the window only processes row counts per group and partition.
    ``group_cols`` must have no nulls, and ``order`` must have no ties.
    """
    partitioned = materialize(
        rows.repartitionByRange(*group_cols, *order)
        .sortWithinPartitions(*group_cols, *order)
        .withColumns(
            {"_slice": spark_partition_id(), "_row": monotonically_increasing_id()}
        )
    )
    partition_stats = partitioned.groupBy(*group_cols, "_slice").agg(
        count("*").alias("_count"), F.max("_row").alias("_last_row")
    )
    group_window = Window.partitionBy(*group_cols)
    offsets = partition_stats.select(
        *group_cols,
        "_slice",
        (F.sum("_count").over(group_window.orderBy("_slice")) - col("_last_row")).alias(
            "_offset"
        ),
        F.sum("_count").over(group_window).alias("group_size"),
    )
    position = (col("_row") + col("_offset")).alias("position")
    return partitioned.join(offsets, [*group_cols, "_slice"]).select(
        *rows.columns, position, "group_size"
    )


def with_neighbour(
    rows: DataFrame, group_cols: Sequence[str], order: str, value: Column, step: int
) -> DataFrame:
    """Apply ``with_position`` and add ``neighbour``, the ``value`` from ``step`` rows ahead in the group."""
    numbered = with_position(rows, group_cols, [order])
    shifted = numbered.select(
        *group_cols,
        (col("position") - step).alias("position"),
        value.alias("neighbour"),
    )
    return numbered.join(shifted, [*group_cols, "position"], "left")


def with_neighbour_by_window(
    rows: DataFrame, group_cols: Sequence[str], order: str, value: Column, step: int
) -> DataFrame:
    """Compute the same result as ``with_neighbour`` in a single shuffle, for groups known to fit in one task."""
    group_window = Window.partitionBy(*group_cols).orderBy(order)
    return rows.withColumns(
        {
            "position": row_number().over(group_window),
            "group_size": count("*").over(
                group_window.rowsBetween(
                    Window.unboundedPreceding, Window.unboundedFollowing
                )
            ),
            "neighbour": lead(value, step).over(group_window),
        }
    )
