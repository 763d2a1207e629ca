"""Update warehouse tables from streams of bars, corrections and handoff payloads."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    col,
    desc,
    inline,
    isnotnull,
    isnull,
    lead,
    lit,
    pmod,
    row_number,
    struct,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, DoubleType, IntegerType, LongType, StringType

from eodlake.functions.numbers import is_positive
from eodlake.operators.checks import flag_invalid_rows
from eodlake.operators.joins import null_safe_anti_join, null_safe_semi_join
from eodlake.operators.ordering import get_parallelism
from eodlake.operators.records import parse_payloads, explode_payload_bars
from eodlake.operators.selection import select_max_per_key
from eodlake.schemas import BAR_KEY, GOLD_SCHEMA, build_schema
from eodlake.sources.warehouse import MergeOnReadTable, KeyedBars, Quarantine, Warehouse
from eodlake.streaming.runner import BatchFolder, StreamSettings

# A rejected payload keeps its raw text; an individually rejected record keeps its position and values.
REJECTED_RECORD_SCHEMA = build_schema(
    GOLD_SCHEMA,
    payload_id=LongType(),
    pos=IntegerType(),
    payload=StringType(),
    reason=StringType(),
)

BATCHES_PER_COMPACTION = 32

_BAR_FIELDS = ("date", "close", "load_ts")


class Quotes(MergeOnReadTable):
    """The latest two bars per symbol. Their load timestamps are kept for comparison with later corrections."""

    schema = build_schema(
        ticker=StringType(),
        last_date=DateType(),
        last_close=DoubleType(),
        previous_date=DateType(),
        previous_close=DoubleType(),
        day_change=DoubleType(),
        last_load_ts=StringType(),
        previous_load_ts=StringType(),
    )
    partition_name = "shard"
    order = ("ticker",)
    shards = 8

    def partition_value(self) -> Column:
        return pmod(xxhash64("ticker"), lit(self.shards)).cast("string")

    def folded(self, changes: DataFrame) -> DataFrame:
        """Merge changes into the latest two bars per symbol. Bars are never deleted, so older ones are safe to drop."""
        bars = (
            struct(*(col(f"{prefix}_{field}").alias(field) for field in _BAR_FIELDS))
            for prefix in ("last", "previous")
        )
        return _build_latest_quotes(changes.select("ticker", inline(array(*bars))))


def upsert_arrivals(
    silver: DataFrame, table: KeyedBars, quarantine: str, settings: StreamSettings
) -> StreamingQuery:
    """Upsert the latest version of each bar regardless of arrival order, and quarantine invalid rows.

    A missing volume is stored as null because it must rank below any volume in a later row.
    """
    quarantine_store = BatchFolder(table.spark, quarantine, Quarantine.schema)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        quarantine_store.write(batch_df.filter(isnotnull("reason")), batch_id)
        _append_changes(
            table,
            table.folded(batch_df.filter(isnull("reason")).drop("reason")),
            batch_id,
        )

    return settings.for_each_batch(flag_invalid_rows(silver), upsert_batch)


def publish_payloads(
    payloads: DataFrame, table: Warehouse, quarantine: str, settings: StreamSettings
) -> StreamingQuery:
    """Append handoff records that are not already in the table, and quarantine invalid payloads and records.

    A previously published record is in its own load-day partition, so deduplication scans only those partitions
    and compares all columns only for rows that share a key with the micro-batch.
    """
    quarantine_store = BatchFolder(table.spark, quarantine, REJECTED_RECORD_SCHEMA)
    table.recover_appends()

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        records = flag_invalid_rows(explode_payload_bars(batch_df))
        invalid_payloads = batch_df.filter(isnull("bars")).select(
            "payload_id", "payload", col("status").alias("reason")
        )
        quarantine_store.write(
            records.filter(isnotnull("reason")).unionByName(
                invalid_payloads, allowMissingColumns=True
            ),
            batch_id,
        )
        valid_bars = records.filter(isnull("reason")).select(*GOLD_SCHEMA.names)
        existing_bars = null_safe_semi_join(
            table.read(table.partitions_of(valid_bars)),
            valid_bars,
            [*BAR_KEY, "load_ts"],
        )
        table.append(
            null_safe_anti_join(valid_bars.distinct(), existing_bars, GOLD_SCHEMA.names)
        )

    # A micro-batch is often one small file that is slow to parse, so repartition first to use all cores.
    repartitioned_df = payloads.repartition(get_parallelism(table.spark), "payload_id")
    return settings.for_each_batch(parse_payloads(repartitioned_df), publish_batch)


def follow_quotes(
    gold: DataFrame, table: Quotes, settings: StreamSettings
) -> StreamingQuery:
    """Maintain each symbol's latest close and daily change, handling late bars and corrections to either day."""
    valid_bars = gold.filter(is_positive("close")).select(*BAR_KEY, "close", "load_ts")
    return settings.for_each_batch(
        valid_bars,
        lambda batch_df, batch_id: _append_changes(
            table, _build_latest_quotes(batch_df), batch_id
        ),
    )


def _append_changes(table: MergeOnReadTable, changes: DataFrame, batch_id: int) -> None:
    table.append(changes)
    if (batch_id + 1) % BATCHES_PER_COMPACTION == 0:
        table.compact()


def _build_latest_quotes(df: DataFrame) -> DataFrame:
    bars = select_max_per_key(
        df.filter(isnotnull("date")), BAR_KEY, ["load_ts", "close"]
    )
    date_desc_window = Window.partitionBy("ticker").orderBy(desc("date"))
    return (
        bars.withColumns(
            {
                f"previous_{field}": lead(field).over(date_desc_window)
                for field in _BAR_FIELDS
            }
        )
        .withColumn("place", row_number().over(date_desc_window))
        .filter(col("place") == 1)
        .withColumn("day_change", col("close") / col("previous_close") - 1)
        .withColumnsRenamed({field: f"last_{field}" for field in _BAR_FIELDS})
        .select(*Quotes.schema.names)
    )
