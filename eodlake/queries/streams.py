"""Queries that read a table's files as a stream, process all available data, and return the sink's contents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from eodlake.queries.context import create_empty_silver, create_empty_table
from eodlake.schemas import (
    BRONZE_SCHEMA,
    GOLD_SCHEMA,
    MANIFEST_OBJECT_SCHEMA,
    PAYLOAD_SCHEMA,
    SILVER_SCHEMA,
)
from eodlake.sources.folders import read_parquet_stream
from eodlake.sources.tables import table_path
from eodlake.sources.warehouse import KeyedBars, Warehouse
from eodlake.streaming.curation import start_curation_stream, release_committed
from eodlake.streaming.monitoring import (
    HourlyRuns,
    LoadVerdicts,
    judge_arrivals,
    tally_manifests,
)
from eodlake.streaming.publishing import (
    Quotes,
    follow_quotes,
    publish_payloads,
    upsert_arrivals,
)
from eodlake.streaming.runner import StreamSettings
from eodlake.workspace import new_folder_path


def stream_curate_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate bronze files into silver as they arrive."""
    silver = create_empty_silver(spark)
    start_curation_stream(
        _read_table_stream(spark, data_dir, "bronze_bars", BRONZE_SCHEMA),
        silver,
        _settings(spark),
    ).awaitTermination()
    return silver.read()


def stream_committed_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write bronze bars to silver only after their run's manifest has arrived."""
    silver = create_empty_silver(spark)
    bars = _read_table_stream(spark, data_dir, "bronze_bars", BRONZE_SCHEMA)
    manifests = _read_table_stream(
        spark, data_dir, "load_manifests", MANIFEST_OBJECT_SCHEMA
    )
    release_committed(bars, manifests, silver, _settings(spark)).awaitTermination()
    return silver.read()


def stream_load_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pre-publish validation checks on bronze loads as their files arrive."""
    table = create_empty_table(spark, LoadVerdicts)
    judge_arrivals(
        _read_table_stream(spark, data_dir, "bronze_bars", BRONZE_SCHEMA),
        table,
        _settings(spark),
    ).awaitTermination()
    return table.read()


def stream_manifest_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate incoming manifests into hourly windows by run timestamp."""
    table = create_empty_table(spark, HourlyRuns)
    manifests = _read_table_stream(
        spark, data_dir, "load_manifests", MANIFEST_OBJECT_SCHEMA
    )
    tally_manifests(
        manifests, table, new_folder_path(spark, "quarantine"), _settings(spark)
    ).awaitTermination()
    return table.read()


def stream_latest_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert incoming silver rows into a table of current bars."""
    table = create_empty_table(spark, KeyedBars)
    silver_stream = _read_table_stream(spark, data_dir, "silver_bars", SILVER_SCHEMA)
    upsert_arrivals(
        silver_stream, table, new_folder_path(spark, "quarantine"), _settings(spark)
    ).awaitTermination()
    return table.read().fillna(0, "volume").select(*GOLD_SCHEMA.names, "load_date")


def stream_publish_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load incoming handoff payloads into an empty warehouse table, deduplicating identical records."""
    table = create_empty_table(spark, Warehouse)
    payloads = _read_table_stream(spark, data_dir, "handoff_payloads", PAYLOAD_SCHEMA)
    publish_payloads(
        payloads, table, new_folder_path(spark, "quarantine"), _settings(spark)
    ).awaitTermination()
    return table.read()


def stream_symbol_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each symbol's latest close and daily change as bars are published."""
    table = create_empty_table(spark, Quotes)
    follow_quotes(
        _read_table_stream(spark, data_dir, "gold_prices", GOLD_SCHEMA),
        table,
        _settings(spark),
    ).awaitTermination()
    return table.read().drop("last_load_ts", "previous_load_ts")


def _read_table_stream(
    spark: SparkSession, data_dir: str, table_name: str, schema: StructType
) -> DataFrame:
    return read_parquet_stream(spark, table_path(data_dir, table_name), schema)


def _settings(spark: SparkSession) -> StreamSettings:
    return StreamSettings(new_folder_path(spark, "stream"))
