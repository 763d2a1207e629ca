"""Shared query setup: fixed run timestamps, input readers and new output locations."""

import uuid
from datetime import UTC, date, datetime
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from eodlake.operators.curation import get_latest_load_date, filter_by_load_date
from eodlake.operators.ordering import get_parallelism, with_position
from eodlake.operators.requests import (
    IngestRun,
    resolve_requested_symbols,
    prepare_requests,
)
from eodlake.plans.maintenance import compact_silver
from eodlake.schemas import SILVER_FILE_SCHEMA
from eodlake.sources.bronze import Bronze
from eodlake.sources.catalog import CatalogTable
from eodlake.sources.footers import with_common_columns
from eodlake.sources.silver import Silver
from eodlake.sources.tables import read_table
from eodlake.sources.warehouse import Warehouse
from eodlake.workspace import new_folder_path

Table = TypeVar("Table", bound=CatalogTable)

# Pin the run timestamp to the morning of the first trading day of 2016 so that queries are deterministic.
DEFAULT_RUN = IngestRun(datetime(2016, 1, 4, 6, tzinfo=UTC))
FULL_HISTORY_RUN = IngestRun(DEFAULT_RUN.instant, date.min, date.max)


def new_bronze(spark: SparkSession) -> Bronze:
    """Create an empty bronze tier."""
    return Bronze(spark, new_folder_path(spark, "lake"))


def create_empty_silver(spark: SparkSession) -> Silver:
    """Create an empty silver tier."""
    return Silver(spark, new_folder_path(spark, "lake"))


def create_empty_table(spark: SparkSession, table_cls: type[Table]) -> Table:
    """Create an empty catalog table with a unique name."""
    prefix = table_cls.__name__.lower()
    return table_cls(
        spark, f"default.{prefix}_{uuid.uuid4().hex}", new_folder_path(spark, prefix)
    )


def seed_bronze(spark: SparkSession, data_dir: str) -> Bronze:
    """Create a bronze tier seeded from ``bronze_bars``."""
    bronze = new_bronze(spark)
    bronze.write(read_table(spark, data_dir, "bronze_bars"))
    return bronze


def seed_silver(spark: SparkSession, data_dir: str) -> Silver:
    """Create a silver tier seeded from ``silver_bars``."""
    silver = create_empty_silver(spark)
    read_table(spark, data_dir, "silver_bars").write.partitionBy("load_date").parquet(
        silver.root
    )
    return silver


def seed_fragmented_silver(
    spark: SparkSession, data_dir: str, min_files: int = 16
) -> Silver:
    """Copy ``silver_bars``, splitting all loads but the first into at least ``min_files`` files to mimic streaming."""
    silver = create_empty_silver(spark)
    bars = read_table(spark, data_dir, "silver_bars")
    is_first_load = col("load_date") == lit(bars.agg(F.min("load_date")).first()[0])
    bars.filter(is_first_load).write.partitionBy("load_date").parquet(silver.root)
    compact_silver(silver)
    numbered_bars = with_position(
        bars.filter(~is_first_load), ["load_date"], SILVER_FILE_SCHEMA.names
    )
    repartitioned_bars = numbered_bars.repartitionById(
        max(min_files, get_parallelism(spark)), (col("position") % 2**30).cast("int")
    )
    repartitioned_bars.select(*bars.columns).write.mode("append").partitionBy(
        "load_date"
    ).parquet(silver.root)
    return silver


def seed_gold(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a warehouse table seeded from ``gold_prices``."""
    table = create_empty_table(spark, Warehouse)
    table.append(read_table(spark, data_dir, "gold_prices"))
    return table


def queue(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the pending ingest requests and the default symbols for requests that specify none."""
    return read_table(spark, data_dir, "ingest_requests"), read_table(
        spark, data_dir, "default_symbols"
    )


def read_queued_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per symbol in each valid request, with all defaults applied."""
    requests, default_symbols = queue(spark, data_dir)
    return resolve_requested_symbols(prepare_requests(requests), default_symbols)


def read_silver_load(
    spark: SparkSession, data_dir: str, load_date: date | None
) -> tuple[DataFrame, date | None]:
    """Return one ``silver_bars`` load (default: the latest) and its date, keeping columns common to all its files."""
    silver = read_table(spark, data_dir, "silver_bars")
    load_date = load_date or get_latest_load_date(silver)
    return with_common_columns(filter_by_load_date(silver, load_date)), load_date
