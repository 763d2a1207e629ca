"""Read input tables from a data directory, where each is a Parquet file or directory named ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from eodlake.schemas import (
    BRONZE_SCHEMA,
    GOLD_SCHEMA,
    MANIFEST_OBJECT_SCHEMA,
    PAYLOAD_SCHEMA,
)

# The feed and silver schemas are inferred: the feed may use the provider's column names,
# and silver's stored columns are themselves subject to validation.
DECLARED_SCHEMAS = {
    "ingest_requests": (
        "request_id bigint, run_ts timestamp_ltz, tickers string, start_date string, end_date string,"
        " bar_interval string"
    ),
    "default_symbols": "pos bigint, ticker string",
    "bronze_bars": BRONZE_SCHEMA,
    "load_manifests": MANIFEST_OBJECT_SCHEMA,
    "handoff_payloads": PAYLOAD_SCHEMA,
    "gold_prices": GOLD_SCHEMA,
    "constituent_pages": "page_id bigint, url string, fetched_at timestamp_ltz, html string",
    "lake_objects": "object_path string, size_bytes bigint, modified_at timestamp_ltz, column_names array<string>",
    "listings": (
        "ticker string, company string, exchange_zone string, sector string, industry string, renamed_to string"
    ),
    "trading_days": "date date",
}
# Columns can differ between the files of these tables, so reads need schema merging.
_EVOLVING_SCHEMA_TABLES = ("price_feed", "silver_bars")


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the table ``name``."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``name``, with its declared schema if it has one."""
    path = table_path(data_dir, name)
    schema = DECLARED_SCHEMAS.get(name)
    return spark.read.load(
        path, "parquet", schema, mergeSchema=name in _EVOLVING_SCHEMA_TABLES
    )


def read_documents(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table of HTML or JSON documents, repartitioning it if it has fewer files than there are cores.

    These documents compress so well that even a small file can be expensive to parse.
    """
    df = read_table(spark, data_dir, name)
    num_cores = spark.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores, df.columns[0])
        if len(df.inputFiles()) < num_cores
        else df
    )
