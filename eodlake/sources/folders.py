"""Helpers for plain Parquet directories: incoming files, reports and partitioned outputs."""

import logging
import re
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from eodlake.sources import files

log = logging.getLogger(__name__)


def no_rows(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer recognizes as an empty relation."""
    return (
        spark.range(1)
        .select(*(lit(None).cast(field.dataType).alias(field.name) for field in schema))
        .limit(0)
    )


def folder_date(text: str) -> date | None:
    """Parse a YYYY-MM-DD partition value, returning None if it is invalid."""
    try:
        return (
            date.fromisoformat(text) if re.fullmatch(r"\d{4}-\d\d-\d\d", text) else None
        )
    except ValueError:
        return None


@contextmanager
def batched_listing(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit partition discovery to two tasks per core, unless the session already sets a limit.

    Spark would otherwise launch one task per directory.
    """
    conf_key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    if spark.conf.get(conf_key, None):
        yield
        return
    spark.conf.set(conf_key, 2 * spark.sparkContext.defaultParallelism)
    try:
        yield
    finally:
        spark.conf.unset(conf_key)


def read_parquet_stream(
    spark: SparkSession, path: str, schema: StructType, max_files: int | None = None
) -> DataFrame:
    """Stream a Parquet directory or single file, reading up to ``max_files`` files per micro-batch."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if files.is_file(spark, path):
        # The streaming file source requires a directory or glob, so use a glob that matches only this file.
        parent, _, name = path.rpartition("/")
        path = f"{parent}/{{{name}}}"
    return reader.parquet(path).select(*schema.names)


def stored(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to ``path``, which must not already exist, and read it back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_rejected_rows(df: DataFrame, path: str, description: str) -> None:
    """Write rejected rows to a new directory for manual review, and log a warning if there are any."""
    observation = Observation()
    df.observe(observation, F.count("*").alias("rows")).write.parquet(path)
    if count := observation.get["rows"]:
        log.warning("Found %d %s; see %s", count, description, path)


def partition_writer(df: DataFrame, *columns: str) -> DataFrameWriter:
    """Return a writer that uses dynamic partition overwrite to replace only the partitions present in ``df``.

    Spark writes to a hidden staging directory and moves each partition into place after all tasks finish.
    """
    return (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*columns)
    )
