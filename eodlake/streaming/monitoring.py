"""Streaming data quality and health metrics for in-progress loads and ingest runs."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    isnull,
    sha2,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType, DateType, LongType, StringType, TimestampType

from eodlake.functions.dates import parse_iso_timestamp, utc_day, utc_hour
from eodlake.functions.numbers import is_missing
from eodlake.operators.checks import LOAD_KEY
from eodlake.operators.curation import to_silver
from eodlake.operators.manifests import parse_manifests
from eodlake.schemas import MANIFEST_OBJECT_SCHEMA, build_schema
from eodlake.sources.catalog import CatalogTable
from eodlake.streaming.runner import BatchFolder, StreamSettings

log = logging.getLogger(__name__)

_ERROR_COUNT_COLUMNS = ("null_dates", "null_closes", "duplicate_rows")
_KEYS_SCHEMA = build_schema(load_date=DateType(), ticker=StringType(), date=DateType())
_LOAD_TOTALS_SCHEMA = build_schema(
    load_date=DateType(),
    **dict.fromkeys(("row_count", *_ERROR_COUNT_COLUMNS), LongType()),
)
_RUNS_SCHEMA = build_schema(
    digest=StringType(),
    hour_start=TimestampType(),
    requested=LongType(),
    uploaded=LongType(),
    day=StringType(),
)


class LoadVerdicts(CatalogTable):
    """Pre-publish validation results for each bronze load, based on the rows received so far."""

    schema = build_schema(_LOAD_TOTALS_SCHEMA, passed=BooleanType())
    partition_name = "load_date"


class HourlyRuns(CatalogTable):
    """Counts per UTC hour of ingest runs, their symbols, and runs that uploaded fewer symbols than requested."""

    schema = build_schema(
        hour_start=TimestampType(),
        **dict.fromkeys(("runs", "requested", "uploaded", "short_runs"), LongType()),
    )
    partition_name = "day"

    def partition_value(self) -> Column:
        return utc_day("hour_start").cast("string")


def judge_arrivals(
    bronze: DataFrame, table: LoadVerdicts, settings: StreamSettings
) -> StreamingQuery:
    """Update each load's validation result by adding every micro-batch's counts to the running totals.

    Each load's keys are also stored, so duplicates are detected no matter how late they arrive.
    """
    key_store = BatchFolder(
        table.spark, f"{settings.checkpoint}/keys", _KEYS_SCHEMA, "load_date"
    )
    totals_store = BatchFolder(
        table.spark, f"{settings.checkpoint}/totals", _LOAD_TOTALS_SCHEMA, "load_date"
    )

    def validate_batch(batch_df: DataFrame, batch_id: int) -> None:
        load_dates = table.partitions_of(batch_df)
        row_counts = batch_df.groupBy("load_date").agg(
            count("*").alias("row_count"),
            count_if(isnull("date")).alias("null_dates"),
            count_if(is_missing("close")).alias("null_closes"),
            count("*").alias("duplicate_rows"),
        )
        new_keys = key_store.add_unseen(batch_df, LOAD_KEY, load_dates, batch_id)
        duplicate_adjustments = new_keys.groupBy("load_date").agg(
            (-count("*")).alias("duplicate_rows")
        )
        deltas = row_counts.unionByName(duplicate_adjustments, allowMissingColumns=True)
        running_totals = totals_store.add_to_totals(
            deltas, ["load_date"], load_dates, batch_id
        )
        table.replace_partitions(
            running_totals.withColumn(
                "passed", greatest(*_ERROR_COUNT_COLUMNS) == 0
            ).select(*table.schema.names)
        )

    return settings.for_each_batch(
        to_silver(bronze).select(*LOAD_KEY, "close"), validate_batch
    )


def tally_manifests(
    raw_manifests: DataFrame,
    table: HourlyRuns,
    quarantine: str,
    settings: StreamSettings,
) -> StreamingQuery:
    """Update hourly run totals, deduplicating manifests by body and quarantining malformed ones."""
    run_store = BatchFolder(
        table.spark, f"{settings.checkpoint}/runs", _RUNS_SCHEMA, "day"
    )
    totals_store = BatchFolder(
        table.spark,
        f"{settings.checkpoint}/totals",
        build_schema(table.schema, day=StringType()),
        "day",
    )
    quarantine_store = BatchFolder(table.spark, quarantine, MANIFEST_OBJECT_SCHEMA)
    is_valid = isnotnull("hour_start") & isnotnull("requested") & isnotnull("uploaded")

    def aggregate_batch(batch_df: DataFrame, batch_id: int) -> None:
        if invalid_count := batch_df.filter(~is_valid).count():
            log.warning(
                "Found %d unreadable manifests; see %s", invalid_count, quarantine
            )
            quarantine_store.write(batch_df.filter(~is_valid), batch_id)
        valid_df = batch_df.filter(is_valid).withColumns(
            {"digest": sha2("body", 256), "day": table.partition_value()}
        )
        days = table.partitions_of(valid_df)
        new_runs = run_store.add_unseen(valid_df, ["digest"], days, batch_id)
        deltas = new_runs.groupBy("day", "hour_start").agg(
            count("*").alias("runs"),
            F.sum("requested").alias("requested"),
            F.sum("uploaded").alias("uploaded"),
            count_if(col("uploaded") < col("requested")).alias("short_runs"),
        )
        hourly_totals = totals_store.add_to_totals(
            deltas, ["day", "hour_start"], days, batch_id
        )
        table.replace_partitions(hourly_totals.select(*table.schema.names))

    manifests = parse_manifests(raw_manifests).select(
        *MANIFEST_OBJECT_SCHEMA.names,
        utc_hour(parse_iso_timestamp(col("load_ts"))).alias("hour_start"),
        array_size("tickers").cast("bigint").alias("requested"),
        array_size("uploaded").cast("bigint").alias("uploaded"),
    )
    return settings.for_each_batch(manifests, aggregate_batch)
