"""Lake maintenance: compaction, rollback, backfill, reloads and retention."""

import hashlib
import logging
import math
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_if,
    isnull,
    lit,
    posexplode_outer,
    size,
    unix_micros,
    when,
    year,
)

from eodlake.audits.reconciliation import feed_drift
from eodlake.errors import ValidationError
from eodlake.functions.dates import UNDATED, utc_day
from eodlake.functions.numbers import is_missing, is_positive
from eodlake.operators.checks import normalize_missing_values
from eodlake.operators.feed import select_daily_rows
from eodlake.operators.joins import lookup
from eodlake.operators.ordering import get_parallelism
from eodlake.operators.requests import IngestRun
from eodlake.operators.selection import select_max_per_key
from eodlake.operators.trading_calendar import missing_days
from eodlake.plans.publish import append_and_verify
from eodlake.schemas import BAR_KEY, GOLD_SCHEMA, VERSION_ORDER
from eodlake.sources import files
from eodlake.sources.bronze import Bronze
from eodlake.sources.folders import no_rows, write_rejected_rows
from eodlake.sources.silver import Silver
from eodlake.sources.warehouse import Warehouse
from eodlake.workspace import materialize_as_parquet, materialize

TARGET_FILE_BYTES = 128 << 20

log = logging.getLogger(__name__)


def compact(gold: DataFrame, table: Warehouse) -> DataFrame:
    """Overwrite ``table`` with the latest version of each bar in ``gold``; return these rows with a ``versions`` count.

    Pass ``table.read()`` to compact in place. Retained rows stay in their partitions, so readers always see every
    current bar, even if the job is interrupted between partitions.
    """
    latest_bars = select_max_per_key(gold, BAR_KEY, VERSION_ORDER, versions=count("*"))
    return table.replace_partitions(latest_bars, also=table.partitions())


def compact_silver(
    silver: Silver, target_file_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact each partition with over twice the target file count for its size down to at most that count.

    Returns (load_date, files_before, files_after). Partitions are processed sequentially, so a restart resumes
    with the remaining ones. Partitions missing a required column are logged and skipped.
    """
    sizes_before = materialize(silver.partition_sizes())
    for load_date, file_count, size_bytes in sorted(sizes_before.collect()):
        if file_count > 2 * (
            target_file_count := math.ceil(size_bytes / target_file_bytes)
        ):
            try:
                silver.rewrite(load_date, max_files=target_file_count)
            except ValidationError as error:
                log.warning("Left a partition as it was: %s", error)
    sizes_after = silver.partition_sizes().select(
        "load_date", col("files").alias("files_after")
    )
    return sizes_before.select("load_date", col("files").alias("files_before")).join(
        sizes_after, "load_date"
    )


def roll_back(table: Warehouse, load_date: date | None = None) -> date | None:
    """Delete all rows for one load date (default: the latest with rows) and return that date.

    The delete is a single catalog change, preceded by a marker file with a hash of the resulting row counts. While
    the counts still match, a call without a date is a retry and deletes nothing; pass a date to roll back further.
    """
    table.recover_appends()
    row_counts = dict(
        table.spark.table(table.name)
        .groupBy(table.partition_name.upper())
        .count()
        .collect()
    )
    marker_folder = f"{table.folder}/_rollbacks"
    markers = [
        name.split("_") for name in files.list_child_names(table.spark, marker_folder)
    ]
    if load_date is None and markers and markers[-1][2] == _hash_counts(row_counts):
        return date.fromisoformat(markers[-1][1])
    partition = (
        load_date.isoformat()
        if load_date
        else max(row_counts.keys() - {UNDATED}, default=None)
    )
    if row_counts.pop(partition, None) is None:
        log.warning(
            "%s has no load of %s to roll back", table.name, partition or "any day"
        )
        return None
    files.touch(
        table.spark,
        f"{marker_folder}/{len(markers):08d}_{partition}_{_hash_counts(row_counts)}",
    )
    table.replace_partitions(no_rows(table.spark, GOLD_SCHEMA), also=[partition])
    log.info("Took the load of %s out of %s", partition, table.name)
    return date.fromisoformat(partition)


def backfill(
    table: Warehouse,
    calendar: DataFrame,
    feed: DataFrame,
    run: IngestRun,
    report_folder: str,
) -> DataFrame:
    """Append feed bars for the trading days missing from each symbol's history and return the appended bars.

    Gaps are computed from the table itself, so a restart appends only what is still missing. Gaps with no
    matching feed bar are written to the new folder ``report_folder``.
    """
    table.recover_appends()
    gaps = materialize(
        missing_days(table.read(), calendar).withColumnRenamed("day", "date")
    )
    feed_bars = (
        select_daily_rows(feed)
        .filter(~is_missing("close"))
        .join(gaps, list(BAR_KEY), "left_semi")
    )
    backfill_bars = materialize(_select_daily_bars(feed_bars, run))

    append_and_verify(table, backfill_bars, backfill_bars.count())
    write_rejected_rows(
        gaps.join(backfill_bars, list(BAR_KEY), "left_anti"),
        report_folder,
        "gaps that stay open",
    )
    return backfill_bars


def reload_drifted(table: Warehouse, feed: DataFrame, run: IngestRun) -> int:
    """Reload the history of every symbol that has drifted from the feed and return the number of symbols reloaded.

    Each symbol keeps its existing date range. All symbols are updated together, and only affected partitions are
    rewritten. No drift remains afterwards, so a rerun is a no-op.
    """
    table.recover_appends()
    gold = table.read()
    drifted_symbols = feed_drift(gold, feed).filter(col("drifted") > 0)
    date_ranges = gold.groupBy("ticker").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date")
    )
    date_ranges = materialize_as_parquet(
        date_ranges.join(drifted_symbols, "ticker", "left_semi"), "drifted"
    )
    if not (symbol_count := date_ranges.count()):
        return 0
    feed_bars = lookup(
        select_daily_rows(feed).filter(is_positive("close")),
        date_ranges,
        ["ticker"],
        spread="date",
    )
    is_in_range = col("date").between(col("first_date"), col("last_date"))
    new_bars = materialize(_select_daily_bars(feed_bars.filter(is_in_range), run))
    stale_bars = lookup(gold, date_ranges, ["ticker"], spread="date", how="left_semi")
    affected_partitions = {*table.partitions_of(stale_bars), run.load_date.isoformat()}
    unchanged_bars = lookup(
        table.read(affected_partitions),
        date_ranges,
        ["ticker"],
        spread="date",
        how="left_anti",
    )
    expected_count = (
        table.read(affected_partitions).count() - stale_bars.count() + new_bars.count()
    )
    table.replace_together(
        unchanged_bars.unionByName(new_bars), affected_partitions, expected_count
    )
    log.info("Reloaded %d symbols in %s", symbol_count, table.name)
    return symbol_count


def evaluate_retention(bronze: DataFrame) -> DataFrame:
    """Flag each file (ticker, load_date) as ``expired`` if later loads have a close for all of its dates."""
    file_dates = _get_file_dates(bronze)
    latest_load_with_close = F.max(when(col("priced"), col("load_date"))).over(
        Window.partitionBy("ticker", "year", "day")
    )
    is_covered = isnull("day") | coalesce(
        latest_load_with_close > col("load_date"), lit(False)
    )
    file_stats = (
        file_dates.withColumn("uncovered", ~is_covered)
        .groupBy("ticker", "load_date")
        .agg(
            F.sum("row_count").alias("row_count"),
            count_if("uncovered").alias("uncovered_days"),
        )
    )
    is_superseded = col("load_date") < F.max("load_date").over(
        Window.partitionBy("ticker")
    )
    return file_stats.withColumn(
        "expired", (col("uncovered_days") == 0) & is_superseded
    )


def apply_retention(bronze: Bronze) -> DataFrame:
    """Expire files fully superseded by later loads and return the retention status of every file.

    Retained files are not modified. Expired files are hidden from readers and listed by ``Bronze.retired_files``.
    """
    retention_status = materialize(
        evaluate_retention(bronze.read(columns=[*BAR_KEY, "close", "load_date"]))
    )
    bronze.expire(retention_status.filter("expired"))
    return retention_status


def _get_file_dates(bronze: DataFrame) -> DataFrame:
    """Return each file's distinct dates and whether each has a close (``priced``), partitioned by ticker and ``year``.

    A file's dates are shuffled as one row per year, and ``row_count`` is assigned to the first exploded row. The
    partition count is explicit because AQE would size partitions by the rows before the explode, not after it.
    """
    day = utc_day("date")
    is_close_missing = is_missing("close")
    days_by_year = bronze.groupBy("ticker", "load_date", year(day).alias("year")).agg(
        count("*").alias("row_count"),
        collect_set(when(~is_close_missing, day)).alias("priced_days"),
        collect_set(when(is_close_missing, day)).alias("unpriced_days"),
    )
    days_priced_first = concat(
        "priced_days", array_except("unpriced_days", "priced_days")
    )
    has_close = col("place") < size("priced_days")
    row_count = when(col("place") > 0, 0).otherwise(col("row_count"))
    return (
        days_by_year.repartition(get_parallelism(bronze.sparkSession), "ticker", "year")
        .select("*", posexplode_outer(days_priced_first).alias("place", "day"))
        .select(
            "ticker",
            "load_date",
            "year",
            "day",
            has_close.alias("priced"),
            row_count.alias("row_count"),
        )
    )


def _select_daily_bars(feed_bars: DataFrame, run: IngestRun) -> DataFrame:
    """Keep the earliest row per ticker and date. Daily bars are timestamped at midnight; later rows are intraday."""
    metadata_columns = {
        "load_ts": lit(run.load_ts),
        "earliness": -unix_micros("instant"),
    }
    candidates = (
        normalize_missing_values(feed_bars)
        .withColumns(metadata_columns)
        .select(*GOLD_SCHEMA.names, "earliness")
    )
    return select_max_per_key(candidates, BAR_KEY, ["earliness", *VERSION_ORDER]).drop(
        "earliness"
    )


def _hash_counts(row_counts: dict[str, int]) -> str:
    return hashlib.sha256(repr(sorted(row_counts.items())).encode()).hexdigest()
