"""Storage audits based on an object store listing, without reading any data files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    coalesce,
    col,
    count,
    count_if,
    lit,
    nullif,
    regexp_extract,
    substring_index,
    when,
)

from eodlake.schemas import REQUIRED_COLUMNS

SMALL_FILE_BYTES = 1024 * 1024

_PARTITION_PATTERN = r"load_date=(\d{4}-\d\d-\d\d)"


def latest_partitions(objects: DataFrame) -> DataFrame:
    """Return the silver partition count and latest partition date (an unvalidated string) for each bucket."""
    silver_root = r"\A[^/]*/curated/eod/"
    partition_date = nullif(
        regexp_extract("object_path", rf"{silver_root}{_PARTITION_PATTERN}/?\z", 1),
        lit(""),
    )
    is_silver = col("object_path").contains("/curated/eod/") & col("object_path").rlike(
        silver_root
    )
    return (
        objects.filter(is_silver)
        .select(_bucket(), partition_date.alias("day"))
        .distinct()
        .groupBy("bucket")
        .agg(count("day").alias("partition_count"), F.max("day").alias("latest"))
    )


def column_drift(objects: DataFrame) -> DataFrame:
    """Report schema drift (missing and extra columns) per silver file. Files with an unreadable footer fail."""
    path = col("object_path")
    actual_cols = col("column_names")
    required_cols = lit(list(REQUIRED_COLUMNS))
    missing_cols = array_join(array_except(required_cols, actual_cols), ",")
    return objects.filter(
        path.contains("/curated/eod/") & path.endswith(".parquet")
    ).select(
        path,
        missing_cols.alias("missing_columns"),
        array_join(array_except(actual_cols, required_cols), ",").alias(
            "extra_columns"
        ),
        missing_cols.eqNullSafe("").alias("passed"),
    )


def storage_report(
    objects: DataFrame, small_file_bytes: int = SMALL_FILE_BYTES
) -> DataFrame:
    """Summarize Parquet file count, total bytes and small-file count by bucket, tier and load day."""
    path = col("object_path")
    size = coalesce("size_bytes", lit(0))
    tier = when(path.rlike(r"\A[^/]*/raw/eod/"), "bronze").when(
        path.rlike(r"\A[^/]*/curated/eod/"), "silver"
    )
    load_day = regexp_extract(path, f"/{_PARTITION_PATTERN}/", 1)
    return (
        objects.filter(path.endswith(".parquet") & tier.isNotNull() & (load_day != ""))
        .groupBy(_bucket(), tier.alias("tier"), load_day.alias("load_day"))
        .agg(
            count("*").alias("file_count"),
            F.sum(size).alias("total_bytes"),
            count_if(size < small_file_bytes).alias("small_files"),
            F.max("modified_at").alias("last_modified"),
        )
    )


def _bucket() -> Column:
    return substring_index("object_path", "/", 1).alias("bucket")
