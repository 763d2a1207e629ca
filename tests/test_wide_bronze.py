"""Test bronze tables with too many files to index on the driver."""

from pathlib import Path
from urllib.parse import unquote

import pytest
from pyspark.sql.functions import array, lit, struct

from eodlake.operators.feed import range_coverage
from eodlake.plans.maintenance import apply_retention
from eodlake.queries import find_queries
from eodlake.sources import bronze as tier
from tests.builders import (
    bar,
    read_data_files,
    day,
    instant,
    stamp,
    table,
    values,
    write_file,
)


@pytest.fixture
def indexed(monkeypatch):
    """Lower the file index limit to two and return a list that records the bar files indexed by native Spark scans."""
    indexed_files = []
    original_scan = tier.Bronze._scan

    def scan_spy(*args):
        df = original_scan(*args)
        indexed_files.extend(path for path in df.inputFiles() if "/ticker=" in path)
        return df

    monkeypatch.setattr(tier, "INDEXED_FILES", 2, raising=False)
    monkeypatch.setattr(tier.Bronze, "_scan", scan_spy)
    return indexed_files


def test_read_without_file_index_matches_indexed_read(
    spark, bronze, indexed, monkeypatch
):
    rows = [
        bar(ticker, 2, open=None)
        for ticker in ("0050", "", "A/B", "%41", "^X", "É É", "a", "A", "A")
    ]
    bronze.write(
        table(
            spark, "bronze_bars", [*rows, bar("A", None, load_date=None, load_ts=None)]
        )
    )
    extra_columns = {
        "Odd Name": lit(1),
        "tags": array(lit("x")),
        "quote": struct("open", "date"),
    }
    bronze.write(
        table(spark, "bronze_bars", [bar("A", 1, 21)]).withColumns(extra_columns)
    )
    Path(bronze.root, "ticker=A", "load_date=2024-01-20", ".draft").touch()

    unindexed_rows = bronze.read().collect()
    assert len(unindexed_rows) == 11 and not indexed
    monkeypatch.setattr(tier, "INDEXED_FILES", 10)
    assert (
        sorted(map(repr, bronze.read().collect())) == sorted(map(repr, unindexed_rows))
        and len(indexed) == 10
    )


def test_retention_on_large_table_avoids_file_index(spark, bronze, indexed):
    rows = [
        bar(ticker, 1, load_day)
        for ticker in ("0050", "É /%41")
        for load_day in (20, 21)
    ]
    bronze.write(table(spark, "bronze_bars", [*rows, bar("B", 1, 20)]))
    files_before = read_data_files(bronze.root)

    assert values(apply_retention(bronze).filter("expired"), "ticker") == {
        "0050": 1,
        "É /%41": 1,
    }
    assert values(bronze.read(), "load_date") == {day(20): 1, day(21): 2}
    expired_files = {
        f"file://{path}"
        for path in files_before
        if "=2024-01-20" in path and "ticker=B" not in path
    }
    assert set(map(unquote, values(bronze.retired_files(), "path"))) == expired_files
    assert apply_retention(bronze).filter("expired").isEmpty() and not indexed


def test_inventory_of_large_table_avoids_file_index(spark, tmp_path, indexed):
    rows = [
        bar("0050", 1),
        bar("0050", 1),
        bar("0050", 3),
        bar("0050", 4, 21),
        bar("B.L", None),
    ]
    write_file(tmp_path / "bronze_bars.parquet", "bronze_bars", rows)
    assert sorted(
        map(
            tuple,
            find_queries()["bronze_load_inventory"](spark, str(tmp_path)).collect(),
        )
    ) == [
        ("0050", day(20), 3, 2, day(1), day(3), stamp(20), False),
        ("0050", day(21), 1, 1, day(4), day(4), stamp(21), True),
        ("B.L", day(20), 1, 0, None, None, stamp(20), False),
    ]
    assert not indexed


def test_ingest_parses_requests_once_and_avoids_file_index(
    spark, tmp_path, indexed, monkeypatch, capsys
):
    def range_coverage_spy(ranges_df, feed_df):
        ranges_df.explain()
        return range_coverage(ranges_df, feed_df)

    monkeypatch.setattr("eodlake.plans.ingest.range_coverage", range_coverage_spy)
    request = {
        "request_id": 1,
        "run_ts": instant(20),
        "tickers": "a, b,0050",
        "end_date": str(day(3)),
    }
    feed_rows = [
        bar(ticker, day_number)
        for ticker in ("A", "B", "C", "0050")
        for day_number in (1, 2, 3)
    ]
    for name, rows in {
        "price_feed": feed_rows,
        "ingest_requests": [request],
        "default_symbols": [],
    }.items():
        write_file(tmp_path / f"{name}.parquet", name, rows)

    assert values(
        find_queries()["ingest_bronze_loads"](spark, str(tmp_path)), "ticker"
    ) == {"A": 2, "B": 2, "0050": 2}
    plan = capsys.readouterr().out
    assert "FileScan" in plan and "split(" not in plan and not indexed
