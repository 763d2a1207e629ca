"""Test that streaming output matches reference SQL over the full input, across micro-batches, restarts and replays."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from eodlake.plans.curate import curate_stored_load
from eodlake.plans.maintenance import compact_silver
from eodlake.plans.validate import validate_load
from eodlake.queries import sql
from eodlake.schemas import (
    BRONZE_SCHEMA,
    GOLD_SCHEMA,
    MANIFEST_OBJECT_SCHEMA,
    PAYLOAD_SCHEMA,
    SILVER_SCHEMA,
)
from eodlake.sources.folders import read_parquet_stream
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
from tests.builders import bar, read_data_files, day, stamp, table, values, write_file
from tests.comparison import assert_matches_sql, run_sql

NUM_BATCHES = 3


@pytest.fixture
def settings(tmp_path):
    return StreamSettings(str(tmp_path / "checkpoint"))


@pytest.fixture
def quarantine(tmp_path):
    return str(tmp_path / "quarantine")


@pytest.fixture
def deliver(spark, odd_lake, tmp_path, settings):
    """Feed tables to a stream in randomly split batches, restarting the query for each batch.

    After the second batch, the last checkpoint commit is deleted to simulate a crash just before it was written.
    """

    def run_batches(start_stream, **schemas):
        tables = {
            name: pq.read_table(f"{odd_lake}/{name}.parquet").to_pylist()
            for name in schemas
        }
        for rows in tables.values():
            random.Random(5).shuffle(rows)
        for batch_index in range(NUM_BATCHES):
            for name, rows in tables.items():
                write_file(tmp_path / name, name, rows[batch_index::NUM_BATCHES])
            streams = [
                read_parquet_stream(spark, str(tmp_path / name), schema)
                for name, schema in schemas.items()
            ]
            start_stream(*streams).awaitTermination()
            if batch_index == 1:
                for name in ("1", ".1.crc"):
                    Path(settings.checkpoint, "commits", name).unlink()

    return run_batches


def count(data_dir, statement):
    return run_sql(data_dir, sql.expand_template(statement)).num_rows


def test_curation_stream_matches_sql(deliver, silver, settings, odd_lake):
    deliver(
        lambda df: start_curation_stream(df, silver, settings),
        bronze_bars=BRONZE_SCHEMA,
    )
    assert_matches_sql(silver.read(), odd_lake, sql.statement("stream_curate_bronze"))


def test_silver_streamed_from_partitioned_bronze_passes_validation(
    spark, bronze, silver, settings
):
    for load_day in (20, 21):
        bronze.write(
            table(
                spark, "bronze_bars", [bar("0050", 1, load_day), bar("", 1, load_day)]
            )
        )
        start_curation_stream(
            bronze.stream(max_files=1), silver, settings
        ).awaitTermination()
    assert values(
        validate_load(silver.read_as_stored()).bars, "ticker", "load_date"
    ) == {("0050", day(21)): 1, ("", day(21)): 1}


def test_rerun_overwrites_only_its_symbols_in_streamed_silver(
    spark, bronze, silver, settings
):
    initial_rows = [bar("A", 1), bar("A", 2), bar("B", 1), bar("B", 1)]
    for rows in (
        initial_rows,
        [bar("A", day_number, load_ts=stamp(20, 9)) for day_number in (2, 3)],
    ):
        bronze.write(table(spark, "bronze_bars", rows))
        start_curation_stream(bronze.stream(), silver, settings).awaitTermination()
    expected = {
        ("A", day(2), stamp(20, 9)): 1,
        ("A", day(3), stamp(20, 9)): 1,
        ("B", day(1), stamp(20)): 2,
    }
    assert values(silver.read(), "ticker", "date", "load_ts") == expected
    curate_stored_load(bronze, silver)
    assert values(silver.read(), "ticker", "date", "load_ts") == expected

    write_file(
        Path(bronze.root, "ticker=B", f"load_date={day(20)}"),
        "bronze_bars",
        [bar("B", 1)],
    )
    start_curation_stream(bronze.stream(), silver, settings).awaitTermination()
    assert values(silver.read(), "ticker") == {"A": 2, "B": 3}


def test_stream_resumes_after_compaction(deliver, silver, settings, odd_lake):
    def compact_and_start(df):
        for load_date in silver.finished_loads()[:1]:
            silver.rewrite(load_date, max_files=1)
        return start_curation_stream(df, silver, settings)

    deliver(compact_and_start, bronze_bars=BRONZE_SCHEMA)
    assert set(values(compact_silver(silver), "files_after")) <= {1, 2}
    assert_matches_sql(silver.read(), odd_lake, sql.statement("stream_curate_bronze"))


def test_bars_are_buffered_until_manifest_arrives(deliver, silver, settings, odd_lake):
    deliver(
        lambda *streams: release_committed(*streams, silver, settings),
        bronze_bars=BRONZE_SCHEMA,
        load_manifests=MANIFEST_OBJECT_SCHEMA,
    )
    assert_matches_sql(silver.read(), odd_lake, sql.statement("stream_committed_bars"))


def test_load_validation_results_match_sql(deliver, new_table, settings, odd_lake):
    monitor = new_table(LoadVerdicts)
    deliver(lambda df: judge_arrivals(df, monitor, settings), bronze_bars=BRONZE_SCHEMA)
    assert_matches_sql(monitor.read(), odd_lake, sql.statement("stream_load_verdicts"))


def test_hourly_totals_match_sql(
    spark, deliver, new_table, quarantine, settings, odd_lake
):
    monitor = new_table(HourlyRuns)
    deliver(
        lambda df: tally_manifests(df, monitor, quarantine, settings),
        load_manifests=MANIFEST_OBJECT_SCHEMA,
    )
    assert_matches_sql(
        monitor.read(), odd_lake, sql.statement("stream_manifest_windows")
    )
    quarantined_counts = values(spark.read.parquet(quarantine), "manifest_id")
    assert set(quarantined_counts.values()) == {1}
    assert set(quarantined_counts) >= set(range(6))


def test_upserted_bars_match_sql(
    spark, deliver, new_table, quarantine, settings, odd_lake
):
    current_bars = new_table(KeyedBars)
    deliver(
        lambda df: upsert_arrivals(df, current_bars, quarantine, settings),
        silver_bars=SILVER_SCHEMA,
    )
    bars_df = (
        current_bars.read().fillna(0, "volume").select(*GOLD_SCHEMA.names, "load_date")
    )
    assert_matches_sql(bars_df, odd_lake, sql.statement("stream_latest_bars"))
    rejected_sql = "FROM silver_bars WHERE ticker IS NULL OR date IS NULL OR close IS NULL OR isnan(close)"
    assert spark.read.parquet(quarantine).count() == count(odd_lake, rejected_sql)


def test_published_payloads_match_sql(
    spark, deliver, new_table, quarantine, settings, odd_lake
):
    warehouse = new_table(Warehouse)
    deliver(
        lambda df: publish_payloads(df, warehouse, quarantine, settings),
        handoff_payloads=PAYLOAD_SCHEMA,
    )
    assert_matches_sql(
        warehouse.read(), odd_lake, sql.statement("stream_publish_payloads")
    )
    rejected_sql = """
        WITH $records
        SELECT payload_id FROM payload_statuses WHERE status IN ('no_data', 'unreadable')
        UNION ALL SELECT payload_id FROM records WHERE ticker IS NULL OR date IS NULL OR close IS NULL
    """
    assert spark.read.parquet(quarantine).count() == count(odd_lake, rejected_sql)


def test_latest_quotes_match_sql(deliver, new_table, settings, odd_lake):
    quotes = new_table(Quotes)
    deliver(lambda df: follow_quotes(df, quotes, settings), gold_prices=GOLD_SCHEMA)
    assert_matches_sql(
        quotes.read().drop("last_load_ts", "previous_load_ts"),
        odd_lake,
        sql.statement("stream_symbol_quotes"),
    )


def test_compaction_rewrites_partition_only_if_row_count_halves(spark, new_table):
    current_bars = new_table(KeyedBars)
    for load_day in (20, 21, 22):
        current_bars.append(
            table(
                spark,
                "silver_bars",
                [bar("A", 1, load_day), bar("A", 20 + load_day, load_day)],
            )
        )
    current_bars.compact()
    assert [
        directory.rpartition("=")[2] for directory in current_bars.retired_folders()
    ] == ["2024-01-01"]
    assert (
        sum(
            pq.read_metadata(path).num_rows
            for path in read_data_files(current_bars.location)
        )
        == 6 + 1
    )
    assert values(current_bars.read(), "load_date") == {
        day(20): 1,
        day(21): 1,
        day(22): 2,
    }
