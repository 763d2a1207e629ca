"""Tests for the data that ingest stores after an initial run, a rerun, a failure and a resume."""

import json
from collections import Counter
from dataclasses import replace
from datetime import datetime
from pathlib import Path
from urllib.error import HTTPError

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col, lit

from eodlake.errors import LakeError
from eodlake.operators.requests import (
    IngestRun,
    merge_date_ranges,
    resolve_requested_symbols,
    symbols_from_table,
    symbols_from_text,
)
from eodlake.plans import ingest as jobs
from eodlake.plans.curate import curate_stored_load
from eodlake.queries import ingest as queries
from eodlake.schemas import BRONZE_SCHEMA, SILVER_SCHEMA
from eodlake.sources import bronze as tier
from eodlake.sources import provider as remote
from eodlake.sources.folders import partition_writer
from eodlake.sources.provider import CsvProvider, FetchPolicy
from tests.builders import (
    build_arrow_table,
    bar,
    read_data_files,
    day,
    inject_failure,
    instant,
    stamp,
    table,
    values,
)

RUN = IngestRun(instant(20, 6), day(2), day(5))
RERUN = replace(RUN, instant=instant(20, 9), start=day(4))
NO_BACKOFF_POLICY = FetchPolicy(tasks=2, backoff_seconds=0)


@pytest.fixture
def feed(spark):
    rows = [
        bar(ticker, day_num)
        for ticker in ("AAA", "BBB", "0050")
        for day_num in range(1, 7)
    ]
    return table(
        spark,
        "price_feed",
        [*rows, bar("AAA", 3, bar_interval="1wk"), bar("AAA", None)],
    )


def read_manifests(bronze):
    return [
        json.loads(line)
        for path in Path(bronze.manifest_root).rglob("*.json")
        for line in path.read_text().splitlines()
    ]


def request(request_id, hour, tickers, start_day, end_day):
    date_range = {"start_date": str(day(start_day)), "end_date": str(day(end_day))}
    return {
        "request_id": request_id,
        "run_ts": instant(20, hour),
        "tickers": tickers,
        **date_range,
    }


def create_default_symbols_df(spark, *tickers):
    return table(
        spark,
        "default_symbols",
        [{"pos": pos, "ticker": ticker} for pos, ticker in enumerate(tickers)],
    )


def test_ingest_writes_date_range_and_manifest_and_warns_on_missing_symbols(
    spark, bronze, feed, caplog
):
    title_case_df = feed.withColumnsRenamed(
        {"date": "Date", "close": "Close", "stock_splits": "Stock Splits"}
    )
    result = jobs.ingest(
        bronze, title_case_df, symbols_from_text(spark, "bbb, ZZZ,0050,BBB"), RUN
    )

    assert (result.load_ts, result.load_date, result.requested, result.uploaded) == (
        stamp(20),
        day(20),
        3,
        2,
    )
    assert values(bronze.read(), "ticker") == {"BBB": 3, "0050": 3}
    assert "No data for 1 of 3 requested symbols, such as ZZZ" in caplog.text
    schema = pq.read_schema(
        next(Path(bronze.root, "ticker=0050", "load_date=2024-01-20").glob("*.parquet"))
    )
    assert schema.names == [
        "date",
        "open",
        "high",
        "low",
        "close",
        "volume",
        "dividends",
        "stock_splits",
        "load_ts",
    ]
    assert read_manifests(bronze) == [
        {
            "tickers": ["BBB", "ZZZ", "0050"],
            "uploaded": ["BBB", "0050"],
            "start_date": "2024-01-02",
            "end_date": "2024-01-05",
            "interval": "1d",
            "bucket": bronze.bucket,
            "prefix": "raw/eod",
            "load_ts": "2024-01-20T06:00:00+00:00",
        }
    ]


def test_rerun_overwrites_only_requested_symbols_and_same_day_manifest(
    spark, bronze, feed
):
    jobs.ingest(
        bronze,
        feed,
        symbols_from_text(spark, "AAA"),
        replace(RUN, instant=instant(19, 6)),
    )
    jobs.ingest(bronze, feed, symbols_from_text(spark, "AAA,BBB"), RUN)
    jobs.ingest(bronze, feed, symbols_from_text(spark, "AAA"), RERUN)

    assert values(bronze.read(day(20)), "ticker", "load_ts") == {
        ("AAA", stamp(20, 9)): 1,
        ("BBB", stamp(20)): 3,
    }
    assert bronze.read(day(19)).count() == 3
    assert {row.load_ts: row.tickers for row in bronze.read_manifests().collect()} == {
        stamp(19): ["AAA"],
        stamp(20, 9): ["AAA"],
    }


@pytest.mark.parametrize(("tickers", "requested"), [("ZZZ", ["ZZZ"]), (" , ", [])])
def test_ingest_without_data_writes_manifest(spark, bronze, feed, tickers, requested):
    jobs.ingest(bronze, feed, symbols_from_text(spark, tickers), RUN)
    assert bronze.read().isEmpty()
    assert [
        (manifest["tickers"], manifest["uploaded"])
        for manifest in read_manifests(bronze)
    ] == [(requested, [])]


def test_resume_leaves_no_partial_output_on_failure_and_is_idempotent(
    spark, bronze, feed
):
    bronze.write(table(spark, "bronze_bars", [bar("AAA", 2)]))
    initial_files = read_data_files(bronze.root)
    symbols = symbols_from_text(spark, "BBB,AAA,0050,ZZZ")
    with pytest.raises(Exception, match="stopped"):
        jobs.resume_ingest(bronze, inject_failure(feed, "BBB"), symbols, RUN)
    assert (read_data_files(bronze.root), read_manifests(bronze)) == (initial_files, [])

    jobs.resume_ingest(bronze, feed, symbols, RUN)
    files_after_resume = read_data_files(bronze.root)
    jobs.resume_ingest(bronze, feed, symbols, RUN)
    assert (
        initial_files.items()
        < files_after_resume.items()
        == read_data_files(bronze.root).items()
    )
    assert values(bronze.read(), "ticker") == {"AAA": 1, "BBB": 3, "0050": 3}
    assert [manifest["uploaded"] for manifest in read_manifests(bronze)] == [
        ["BBB", "AAA", "0050"]
    ]


def test_incremental_ingest_is_idempotent(spark, bronze, feed):
    gold_df = table(spark, "gold_prices", [bar("AAA", 1), bar("AAA", 4), bar("BBB", 6)])
    for _ in range(2):
        jobs.ingest_new_bars(
            bronze, feed, gold_df, replace(RUN, start=day(1), end=day(20))
        )
    assert values(bronze.read(), "ticker") == {"AAA": 2, "0050": 6}
    manifest_symbols = values(
        bronze.manifest_symbols(day(20)), "pos", "ticker", "uploaded"
    )
    assert sorted(manifest_symbols.elements()) == [
        (1, "0050", True),
        (2, "AAA", True),
        (3, "BBB", False),
    ]


def test_ingest_queue_stores_only_latest_manifest_per_day(spark, bronze, feed):
    requests_df = table(
        spark,
        "ingest_requests",
        [request(1, 9, "AAA,BBB", 10, 12), request(2, 6, None, 2, 5)],
    )
    jobs.ingest_queue(
        bronze, feed, requests_df, create_default_symbols_df(spark, "AAA")
    )
    assert values(bronze.read(), "ticker", "load_ts") == {("AAA", stamp(20)): 3}
    assert [
        (manifest["load_ts"], manifest["uploaded"])
        for manifest in read_manifests(bronze)
    ] == [(stamp(20, 9), [])]


@pytest.mark.usefixtures("like_a_cluster")
def test_only_skewed_symbol_is_written_by_multiple_tasks(spark, bronze, monkeypatch):
    monkeypatch.setattr("eodlake.sources.bronze.SINGLE_FILE_ROWS", 50)
    rows = [
        bar(ticker, day_num)
        for day_num in range(50)
        for ticker in ["AAA", "BBB", *["HOT"] * 20]
    ]
    bronze.write(table(spark, "bronze_bars", rows))
    file_counts = Counter(Path(path).parts[-3] for path in read_data_files(bronze.root))
    assert (
        file_counts["ticker=AAA"] == file_counts["ticker=BBB"] == 1
        and file_counts["ticker=HOT"] > 3
    )
    assert values(bronze.read(), "ticker") == {"AAA": 50, "BBB": 50, "HOT": 1000}


def test_bronze_reads_files_with_provider_column_names(bronze):
    bars = build_arrow_table(
        "bronze_bars", [bar("0050", 2, dividends=0.5, stock_splits=2.0)]
    ).drop_columns("load_date")
    partition_dir = Path(bronze.root, "ticker=0050", "load_date=2024-01-20")
    partition_dir.mkdir(parents=True)
    renamed = bars.rename_columns(
        {"dividends": "Dividends", "stock_splits": "Stock Splits"}
    )
    pq.write_table(renamed, partition_dir / "0050.parquet", coerce_timestamps="ms")
    for df in (bronze.read(), bronze.read(day(20))):
        assert values(df, "ticker", "load_date", "dividends", "stock_splits") == {
            ("0050", day(20), 0.5, 2.0): 1
        }


@pytest.mark.parametrize("count", [3, 200_000])
def test_symbol_table_ingest_writes_manifest_header_and_ordered_symbols(
    spark, bronze, feed, count
):
    symbols_df = spark.range(count).selectExpr(
        "if(id = 0, 'BBB', format_string('A%06d', id)) AS ticker"
    )
    jobs.ingest(bronze, feed, symbols_from_table(symbols_df), RUN)
    (header,) = read_manifests(bronze)
    assert list(header) == [
        "start_date",
        "end_date",
        "interval",
        "bucket",
        "prefix",
        "load_ts",
        "symbol_table",
    ]
    assert bronze.manifest_symbols(day(20)).toArrow().sort_by("pos").to_pydict() == {
        "pos": list(range(1, count + 1)),
        "ticker": [*(f"A{i:06}" for i in range(1, count)), "BBB"],
        "uploaded": [False] * (count - 1) + [True],
    }


def test_large_default_symbol_list_is_normalized_and_deduplicated_in_order(spark):
    defaults = spark.range(200_001).selectExpr(
        "-5 * id AS pos", "concat(' s', id % 200000) AS ticker"
    )
    queue = table(
        spark, "ingest_requests", [request(1, 6, "", 2, 5), request(2, 6, "b,a", 2, 5)]
    )
    result = (
        resolve_requested_symbols(queue, defaults)
        .orderBy("request_id", "pos")
        .select("pos", "ticker")
        .toArrow()
    )
    assert result["pos"].to_pylist() == [*range(1, 200_001), 1, 2]
    assert result["ticker"].to_pylist() == [
        "S0",
        *(f"S{i}" for i in range(199_999, 0, -1)),
        "B",
        "A",
    ]


def test_executors_write_new_partitions_from_single_feed_scan(
    spark, bronze, feed, monkeypatch, capsys
):
    tickers_per_call = []

    def spy_partition_writer(df, *partition_columns):
        if "ticker" in partition_columns:
            df.explain()
            assert capsys.readouterr().out.count("LocalTableScan") == 1
            tickers_per_call.append(set(values(df, "ticker")))
        return partition_writer(df, *partition_columns)

    monkeypatch.setattr(tier, "partition_writer", spy_partition_writer)
    for tickers, run in (
        ("AAA,BBB", replace(RUN, instant=instant(19, 6))),
        ("AAA", RUN),
        ("AAA,BBB", RERUN),
    ):
        jobs.ingest(bronze, feed, symbols_from_text(spark, tickers), run)
    assert tickers_per_call == [set(), set(), {"AAA"}]
    assert values(bronze.read(), "load_ts") == {stamp(19): 6, stamp(20, 9): 2}
    assert values(bronze.manifest_symbols(day(20)), "pos", "ticker") == {
        (1, "AAA"): 1,
        (2, "BBB"): 1,
    }


def test_single_load_read_is_consistent_with_full_read_for_edge_case_tickers(
    spark, bronze
):
    rows = [
        bar(ticker, 2, open=None)
        for ticker in ("0050", "", "A/B", "%41", "^X", "É É", "a", "A")
    ]
    bronze.write(table(spark, "bronze_bars", [*rows, bar("A", 1, load=19)]))
    expected = values(table(spark, "bronze_bars", rows), *BRONZE_SCHEMA.names)
    assert (
        values(bronze.read(bronze.latest_load()), *BRONZE_SCHEMA.names)
        == expected
        < values(bronze.read(), *BRONZE_SCHEMA.names)
    )


def test_extra_columns_are_preserved_despite_name_and_type_conflicts(
    spark, bronze, silver, feed
):
    bronze.write_default_symbols(create_default_symbols_df(spark, " aaa", "AAA"))
    jobs.ingest(bronze, feed, run=replace(RERUN, instant=instant(18)))
    initial_files = read_data_files(bronze.root)
    extra_columns = {
        "Gains (%)": lit(0.5),
        "load_ts": lit("theirs"),
        "further": lit(True),
    }
    jobs.ingest(
        bronze, feed.withColumns(extra_columns), run=replace(RERUN, instant=instant(19))
    )
    jobs.ingest(bronze, feed.withColumn("gains.", lit("n/a")), run=RERUN)

    assert initial_files.items() < read_data_files(bronze.root).items()
    assert set(
        values(bronze.read(), "load_date", "gains", "gains_2", "load_ts_2", "further")
    ) == {
        (day(18), None, None, None, None),
        (day(19), 0.5, None, "theirs", True),
        (day(20), None, "n/a", None, None),
    }
    curate_stored_load(bronze, silver, day(19))
    assert silver.read_as_stored().columns == SILVER_SCHEMA.names


def test_resume_query_seeds_bronze_with_all_earlier_loads(
    spark, odd_lake, bronze, monkeypatch
):
    monkeypatch.setattr("eodlake.queries.context.new_bronze", lambda _: bronze)
    queries.ingest_resume_after_stop(spark, odd_lake)
    is_prior = col("load_date") < bronze.latest_load()
    seed_df = spark.read.parquet(f"{odd_lake}/bronze_bars.parquet")
    assert values(bronze.read().where(is_prior), "ticker", "date") == values(
        seed_df.where(is_prior), "ticker", "date"
    )


def test_scraped_universe_query_counts_only_stored_bars(spark, odd_lake, monkeypatch):
    monkeypatch.setattr(tier.Bronze, "write", lambda *_: None)
    assert set(values(queries.ingest_scraped_universe(spark, odd_lake), "bars")) == {0}


def test_daily_runs_ingest_bars_east_of_utc_once_and_skip_failed_symbols(spark, bronze):
    def tokyo_provider(ticker, start, end, interval):
        if ticker == "REFUSED":
            raise HTTPError("https://prices.example/", 400, "Bad Request", None, None)
        index = pd.date_range(start, end, tz="Asia/Tokyo", inclusive="left")
        return pd.DataFrame(
            {"Close": "broken" if ticker == "BROKEN" else index.day, "Repaired?": True},
            index,
        )

    for day_num in (2, 3):
        run = IngestRun(instant(10 + day_num), day(day_num), day(day_num + 1))
        jobs.ingest_from_provider(
            bronze,
            tokyo_provider,
            symbols_from_text(spark, "refused,7203,broken"),
            run,
            NO_BACKOFF_POLICY,
        )
    assert values(bronze.read(), "ticker", "close", "repaired") == {
        ("7203", 3.0, True): 1,
        ("7203", 4.0, True): 1,
    }
    skip_reasons = {
        row["ticker"]: row["reason"]
        for row in pq.read_table(f"{bronze.root}/_skipped").to_pylist()
    }
    assert (
        set(skip_reasons) == {"REFUSED", "BROKEN"} and "400" in skip_reasons["REFUSED"]
    )


def test_ingest_run_rejects_naive_timestamp():
    with pytest.raises(LakeError, match="time zone"):
        IngestRun(datetime(2024, 1, 20))


def test_provider_is_called_once_per_merged_range_and_retried_on_error(
    spark, bronze, tmp_path
):
    call_log_dir = tmp_path / "calls"
    call_log_dir.mkdir()

    def flaky_provider(ticker, start, end, interval):
        with (call_log_dir / f"{ticker} {start.day}-{end.day}").open("a") as call_log:
            is_first_attempt = call_log.tell() == 0
            call_log.write(".")
        if ticker == "BBB" and is_first_attempt:
            raise ConnectionError
        index = pd.date_range(
            "2024-01-01", periods=9, tz="America/New_York", name="Date"
        )
        return (
            None
            if ticker == "ZZZ"
            else pd.DataFrame(
                {"Close": 1.5, "Volume": 2**53 + 1, "Stock Splits": 0}, index
            )
        )

    queue = table(
        spark,
        "ingest_requests",
        [request(1, 6, "AAA,BBB,ZZZ", 2, 5), request(2, 9, "AAA", 4, 8)],
    )
    jobs.ingest_queue_from_provider(
        bronze,
        flaky_provider,
        queue,
        create_default_symbols_df(spark),
        NO_BACKOFF_POLICY,
    )

    assert {path.name: path.read_text() for path in call_log_dir.iterdir()} == {
        "AAA 1-9": ".",
        "BBB 1-6": "..",
        "ZZZ 1-6": ".",
    }
    assert values(bronze.read(), "ticker", "open", "volume") == {
        ("AAA", None, 2**53 + 1): 4,
        ("BBB", None, 2**53 + 1): 3,
    }


def test_csv_provider_fetches_from_url_and_outage_fails_run(spark, bronze, tmp_path):
    lines = [
        "Date,Open,Close,Volume",
        "2024-01-02 00:00:00-05:00,,0.1,12.7",
        "2024-01-03,1,2,",
        "2024-01-05,1,3,4",
    ]
    (tmp_path / "A B-1d.csv").write_text("\n".join(lines))
    provider = CsvProvider(tmp_path.as_uri() + "/{ticker}-{interval}.csv")

    jobs.ingest_from_provider(
        bronze, provider, symbols_from_text(spark, "a b"), RUN, NO_BACKOFF_POLICY
    )
    assert values(bronze.read(), "open", "close", "volume") == Counter(
        [(None, 0.1, 12), (1.0, 2.0, None)]
    )
    with pytest.raises(Exception, match="URLError"):
        jobs.ingest_from_provider(
            bronze, provider, symbols_from_text(spark, "DOWN"), RERUN, NO_BACKOFF_POLICY
        )
    assert [manifest["load_ts"] for manifest in read_manifests(bronze)] == [RUN.load_ts]


def test_csv_provider_returns_none_for_unknown_symbol(monkeypatch):
    def raise_not_found(url, timeout):
        raise HTTPError(url, 404, "Not Found", None, None)

    monkeypatch.setattr(remote, "urlopen", raise_not_found)
    assert (
        CsvProvider("https://prices.example/{ticker}")("ZZZ", day(1), day(2), "1d")
        is None
    )


def test_fetch_history_assigns_each_series_to_one_task_and_uses_all_tasks(spark):
    def provider(ticker, start, end, interval):
        index = pd.date_range(start, end).insert(0, pd.NaT)
        return pd.DataFrame(
            {"Close": float(TaskContext.get().partitionId()), "Open": float("nan")},
            index,
        )

    rows = [
        (f"S{i}", "1d", day(start), day(start + 2))
        for i in range(40)
        for start in (1, 5, 9)
    ]
    ranges_df = spark.createDataFrame(
        rows, "ticker string, bar_interval string, start_date date, end_date date"
    )
    bars_df = remote.fetch_history(
        merge_date_ranges(ranges_df), provider, FetchPolicy(tasks=4)
    ).bars
    assert list(values(bars_df, "ticker", "close").values()) == [6] * 40
    assert set(values(bars_df, "close", "open")) == {
        (partition_id, None) for partition_id in range(4)
    }
