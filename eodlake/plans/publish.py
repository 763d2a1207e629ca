"""Publish validated silver loads to the warehouse."""

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    unix_date,
    when,
)

from eodlake.errors import NoDataError, PublishError
from eodlake.operators.checks import (
    with_final_types,
    flag_rejected_rows,
    normalize_missing_values,
)
from eodlake.operators.joins import null_safe_anti_join
from eodlake.operators.selection import select_max_per_key
from eodlake.plans.validate import require_columns, validate_load, validate_loads
from eodlake.schemas import BAR_KEY, GOLD_SCHEMA, SILVER_SCHEMA, VERSION_ORDER
from eodlake.sources.warehouse import (
    BarSink,
    CurrentBars,
    LoadedBars,
    Quarantine,
    Warehouse,
)
from eodlake.workspace import materialize

log = logging.getLogger(__name__)


def append_and_verify(table: BarSink, bars: DataFrame, expected_count: int) -> None:
    """Append ``bars`` and raise ``PublishError`` unless exactly ``expected_count`` rows were written."""
    written_count = table.append(bars.select(*GOLD_SCHEMA.names))
    if written_count != expected_count:
        raise PublishError(
            f"Wrote {written_count} rows to {table.name} instead of {expected_count}"
        )
    log.info("Appended %d rows to %s", written_count, table.name)


def publish_load(
    silver: DataFrame, table: BarSink, load_date: date | None = None
) -> int:
    """Append one load (default: the latest) and return its row count.

    Raises without modifying the table if the load is invalid or empty. This is a plain append, so publishing
    a load twice duplicates its rows; use ``publish_pending`` for an idempotent publish.
    """
    validation = validate_load(silver, load_date)
    validation.raise_if_failed()
    if validation.row_count == 0:
        raise NoDataError(f"No rows to publish (load of {validation.load_date})")
    append_and_verify(
        table, normalize_missing_values(validation.bars), validation.row_count
    )
    return validation.row_count


def publish_pending(silver: DataFrame, table: Warehouse) -> DataFrame:
    """Append the unpublished rows of all valid loads and return the row counts per load.

    Rows are keyed by (ticker, date, load_ts), so an interrupted publish can resume from the table's contents.
    Only the partitions for these runs are read.
    """
    validation = validate_loads(silver)
    table.recover_appends()
    key_columns = [*BAR_KEY, "load_ts"]
    deduplicated_bars = select_max_per_key(
        _with_load_priority(validation.bars), key_columns, ["seniority"]
    )
    partitions = table.partitions_of(validation.bars)
    pending_bars = materialize(
        normalize_missing_values(
            null_safe_anti_join(deduplicated_bars, table.read(partitions), key_columns)
        )
    )

    initial_count = table.read(partitions).count()
    expected_count = pending_bars.count()
    append_and_verify(table, pending_bars, expected_count)
    if (
        added_count := table.read(partitions).count() - initial_count
    ) != expected_count:
        raise PublishError(
            f"{table.name} grew by {added_count} rows instead of {expected_count}"
        )

    appended_per_load = pending_bars.groupBy("load_date").agg(
        count("*").alias("appended")
    )
    skipped_count = when(col("passed"), col("row_count") - col("appended")).otherwise(0)
    return (
        validation.verdicts.join(appended_per_load, "load_date", "left")
        .fillna(0, "appended")
        .select(
            "load_date",
            "passed",
            "row_count",
            "appended",
            skipped_count.alias("already_there"),
        )
    )


def publish_valid_rows(
    silver: DataFrame, table: LoadedBars, quarantine: Quarantine
) -> None:
    """Publish the top-ranked valid row per key in each load and quarantine the rest with a rejection reason.

    Both tables are overwritten per load, so a rerun creates no duplicates and removes stale rows.
    """
    require_columns(silver)
    flagged_bars = materialize(flag_rejected_rows(silver.select(*SILVER_SCHEMA.names)))
    partitions = table.partitions_of(silver)
    valid_bars = with_final_types(flagged_bars.filter(isnull("reason")))
    quarantine.replace_partitions(
        flagged_bars.filter(isnotnull("reason")), also=partitions
    )
    table.replace_partitions(normalize_missing_values(valid_bars), also=partitions)


def bootstrap_current_bars(gold: DataFrame, table: CurrentBars) -> None:
    """Populate the missing month partitions of ``table`` with the latest version of each warehouse bar."""
    missing_bars = gold.filter(~table.partition_value().isin(table.partitions()))
    table.replace_partitions(
        select_max_per_key(missing_bars, BAR_KEY, VERSION_ORDER).withColumn(
            "action", lit("kept")
        )
    )


def upsert_loads(silver: DataFrame, table: CurrentBars) -> None:
    """Upsert all valid loads into ``table``. Equivalent to merging them sequentially, oldest first."""
    table.merge(normalize_missing_values(validate_loads(silver).bars), _merge_bars)


def _merge_bars(current: DataFrame, bars: DataFrame) -> DataFrame:
    """Keep the row with the latest ``load_ts`` per bar. Ties go to the existing row, then to the oldest load."""
    existing_bars = current.withColumn("held", lit(True))
    candidates = existing_bars.unionByName(
        _with_load_priority(bars).drop("load_date"), allowMissingColumns=True
    )
    latest_bars = select_max_per_key(
        candidates, BAR_KEY, ["load_ts", "held", "seniority"], earlier=F.max("action")
    )
    action = (
        when(coalesce("earlier", lit("inserted")) == "inserted", "inserted")
        .when(col("held"), col("earlier"))
        .otherwise("updated")
    )
    return latest_bars.select(*GOLD_SCHEMA.names, action.alias("action"))


def _with_load_priority(bars: DataFrame) -> DataFrame:
    return bars.withColumn("seniority", -unix_date("load_date"))
