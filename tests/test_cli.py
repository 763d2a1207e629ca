"""Tests for the CLI commands, run in sequence against one lake as a scheduler would."""

import json
import shlex
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from eodlake.cli import main
from eodlake.schemas import RECORD_SCHEMA
from eodlake.sources.warehouse import Warehouse
from tests.builders import (
    build_arrow_table,
    bar,
    day,
    instant,
    stamp,
    values,
    write_file,
)


@pytest.fixture
def command(spark, capsys):
    def run(command_line, code=0):
        assert main(shlex.split(command_line), spark) == code
        return capsys.readouterr().out.strip()

    return run


def test_pipeline_commands_end_to_end(command, new_table, tmp_path):
    write_file(
        tmp_path / "feed",
        "price_feed",
        [bar(ticker, day_num) for ticker in ("AAA", "BBB") for day_num in (1, 2, 3)],
    )
    write_file(
        tmp_path / "defaults",
        "default_symbols",
        [{"pos": 1, "ticker": "AAA"}, {"pos": 2, "ticker": "BBB"}],
    )
    write_file(
        tmp_path / "calendar",
        "trading_days",
        [{"date": day(day_num)} for day_num in (1, 2, 3)],
    )
    warehouse = new_table(Warehouse)
    lake_args = f"--bucket {tmp_path}/lake"
    feed_args = f"--feed {tmp_path}/feed"
    table_args = (
        f"--table {warehouse.name} --location {shlex.quote(warehouse.location)}"
    )
    first_args = (
        f"{lake_args} {feed_args} --start {day(1)} --end {day(2)} --at {stamp(20)}"
    )
    second_args = (
        f"{lake_args} {feed_args} --start {day(3)} --end {day(4)} --at {stamp(21)}"
    )

    assert (
        command(f"ingest {first_args} --tickers aaa,zzz")
        == f"Uploaded 1 of 2 symbols at {stamp(20)}"
    )
    assert command(
        f"resume {first_args} --default-symbols {tmp_path}/defaults"
    ).startswith("Uploaded 2 of 2")
    assert command(f"curate {lake_args}") == "Curated the load of 2024-01-20"
    assert command(f"curate-missing {lake_args}") == "Curated 0 loads"
    assert (
        command(f"validate {lake_args}")
        == "The 2 rows of the load of 2024-01-20 passed"
    )
    assert (
        command(f"run {second_args} {table_args} --symbol-table {tmp_path}/defaults")
        == "Published 2 rows"
    )
    assert command(f"rollback {table_args}") == "Rolled back the load of 2024-01-21"
    assert (
        command(f"publish-pending {lake_args} {table_args}")
        == "Published 4 rows, rejected 0 loads"
    )
    assert (
        command(f"publish {lake_args} {table_args} --load-date {day(20)}")
        == "Published 2 rows"
    )
    assert (
        command(
            f"backfill {table_args} {feed_args} --calendar {tmp_path}/calendar --out {tmp_path}/open"
        )
        == "Filled 2 gaps"
    )
    assert command(f"compact {table_args}") == "Kept 6 bars"
    assert values(warehouse.read(), "ticker") == {"AAA": 3, "BBB": 3}
    command(
        f"curate-stream {lake_args} --curated-prefix live --checkpoint {tmp_path}/progress"
    )
    assert (
        command(f"validate {lake_args} --curated-prefix live")
        == "The 2 rows of the load of 2024-01-21 passed"
    )
    assert "LOAD_DAY=2024-01-20" in command(f"retired {table_args}")
    assert command(f"reload-drifted {table_args} {feed_args}") == "Reloaded 0 symbols"
    assert command(f"compact-silver {lake_args}") == "Rewrote 0 partitions"
    command(f"export {lake_args} --out {tmp_path}/export")
    assert len(list((tmp_path / "export").glob("load_date=*"))) == 2


def test_data_error_exits_with_code_1(command, tmp_path, caplog):
    command(f"validate --bucket {tmp_path}", code=1)
    assert "No curated partitions found" in caplog.text
    command("compact --table default.mistyped", code=1)
    assert "No published loads found" in caplog.text


def test_named_query_writes_result(spark, command, odd_lake, tmp_path):
    command(f"query validate_every_load --data {odd_lake} --out {tmp_path}/verdicts")
    assert values(spark.read.parquet(f"{tmp_path}/verdicts"), "passed") == {
        True: 3,
        False: 3,
    }


def test_missing_page_fails_scrape_but_not_store_pages(spark, command, tmp_path):
    # Synthetic index constituents page.
    page = tmp_path / "index.html"
    missing = tmp_path / "missing.html"
    page.write_text(
        "<table><tr><th>Symbol</th></tr><tr><td>AAA</td></tr><tr><td>BB.B</td></tr></table>"
    )
    assert command(f"scrape --page {page.as_uri()}") == "AAA,BB-B"
    command(f"scrape --page {missing.as_uri()}", code=1)

    write_file(
        tmp_path / "urls",
        "constituent_pages",
        [{"url": path.as_uri()} for path in (page, page, missing)],
    )
    command(f"store-pages --urls {tmp_path}/urls --out {tmp_path}/pages")
    assert values(spark.read.parquet(f"{tmp_path}/pages"), "html") == {
        page.read_text(): 1,
        None: 1,
    }


def test_load_payloads_then_incremental_and_queued_ingest(
    spark, command, bronze, new_table, tmp_path
):
    # Synthetic hand-off payload containing the bar for 2 January.
    record = dict.fromkeys(RECORD_SCHEMA.names) | {
        "ticker": "AAA",
        "date": 1704153600000,
        "close": 1.0,
    }
    write_file(
        tmp_path / "payloads",
        "handoff_payloads",
        [{"payload_id": 1, "payload": json.dumps([record])}],
    )
    write_file(
        tmp_path / "feed", "price_feed", [bar("AAA", day_num) for day_num in (1, 2, 3)]
    )
    write_file(tmp_path / "defaults", "default_symbols", [{"pos": 1, "ticker": "AAA"}])
    write_file(
        tmp_path / "queue",
        "ingest_requests",
        [{"request_id": 1, "run_ts": instant(9), "end_date": "2024-02-01"}],
    )
    warehouse = new_table(Warehouse)
    lake_args = f"--bucket {bronze.bucket} --feed {tmp_path}/feed"
    table_args = (
        f"--table {warehouse.name} --location {shlex.quote(warehouse.location)}"
    )

    command(
        f"load-payloads {table_args} --payloads {tmp_path}/payloads --out {tmp_path}/receipts"
    )
    assert values(spark.read.parquet(f"{tmp_path}/receipts"), "status") == {"loaded": 1}
    command(f"ingest-new {lake_args} {table_args}")
    assert bronze.read().count() == 1
    command(
        f"ingest-queue {lake_args} --requests {tmp_path}/queue --default-symbols {tmp_path}/defaults"
    )
    assert bronze.read(day(9)).count() == 3


def test_ingest_defaults_to_stored_symbols_and_preserves_extra_columns(
    command, bronze, tmp_path
):
    feed_table = build_arrow_table(
        "price_feed", [bar(ticker, -4000) for ticker in ("AAA", "BBB")]
    )
    pq.write_table(
        feed_table.append_column("Capital Gains", [[0.25, 0.5]]), tmp_path / "feed"
    )
    write_file(tmp_path / "defaults", "default_symbols", [{"pos": 1, "ticker": "bbb"}])
    lake_args = f"--bucket {bronze.bucket}"
    command(f"ingest {lake_args} --feed {tmp_path}/feed", code=1)

    assert (
        command(f"store-defaults {lake_args} --symbols {tmp_path}/defaults")
        == "Stored 1 default symbols"
    )
    for timestamp_args in (f"--at {stamp(20)}", ""):
        assert command(
            f"ingest {lake_args} --feed {tmp_path}/feed {timestamp_args}"
        ).startswith("Uploaded 1 of 1")
    assert command(f"expire {lake_args}") == "Expired 1 files"
    assert "ticker=BBB/load_date=2024-01-20" in command(f"retired {lake_args}")
    assert values(bronze.read(), "ticker", "capital_gains") == {("BBB", 0.5): 1}


def test_load_payloads_without_rows_writes_receipts_and_fails(
    spark, command, new_table, tmp_path
):
    write_file(
        tmp_path / "payloads", "handoff_payloads", [{"payload_id": 1, "payload": "[]"}]
    )
    args = f"--table {new_table(Warehouse).name} --payloads {tmp_path}/payloads --out {tmp_path}/receipts"
    command(f"load-payloads {args}", code=1)
    assert values(spark.read.parquet(f"{tmp_path}/receipts"), "status") == {
        "no_rows": 1
    }


def test_publish_reads_jdbc_properties_from_file(
    spark, command, silver, tmp_path, monkeypatch
):
    captured_properties = {}

    def fake_jdbc(writer, url, name, mode, properties):
        captured_properties.update(properties)
        writer.parquet(str(tmp_path / "received"))

    monkeypatch.setattr(DataFrameWriter, "jdbc", fake_jdbc)
    # Dummy credentials for this test.
    (tmp_path / "settings").write_text(
        "# the loader\nuser = loader\n\npassword=not=real\n"
    )
    write_file(Path(silver.root, f"load_date={day(20)}"), "silver_bars", [bar("A", 1)])
    jdbc_args = f"--table prices --jdbc-url jdbc:none --jdbc-properties {tmp_path}/settings --jdbc-lower-case"
    assert (
        command(f"publish --bucket {silver.bucket} {jdbc_args}") == "Published 1 rows"
    )
    assert captured_properties == {"user": "loader", "password": "not=real"}
    assert spark.read.parquet(str(tmp_path / "received")).columns[:3] == [
        "ticker",
        "date",
        "open",
    ]
