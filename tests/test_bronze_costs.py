"""Test the per-row and per-file costs of bronze operations, and that optimizations preserve results."""

from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from eodlake.audits import loads
from eodlake.plans.maintenance import evaluate_retention
from eodlake.schemas import BRONZE_SCHEMA
from eodlake.sources import symbol_folders
from tests.builders import bar, read_data_files, day, instant, stamp, table, values

NAN = float("nan")


@pytest.fixture
def shuffled(configure):
    """Provide a function that executes a DataFrame and returns the number of records written by each shuffle."""
    configure({"spark.sql.adaptive.enabled": "false"})

    def collect_shuffle_counts(node):
        children = node.children()
        child_counts = [
            count
            for i in range(children.size())
            for count in collect_shuffle_counts(children.apply(i))
        ]
        if node.nodeName() != "Exchange":
            return child_counts
        return [*child_counts, node.metrics().apply("shuffleRecordsWritten").value()]

    def measure_shuffles(df):
        fresh_df = df.select("*")
        fresh_df.collect()
        return collect_shuffle_counts(fresh_df._jdf.queryExecution().executedPlan())

    return measure_shuffles


@pytest.fixture
def six_files(spark, bronze):
    """Return bronze bars for two tickers, each loaded three times with the same 200 days."""
    rows = [
        bar(ticker, day_num, load)
        for ticker in "AB"
        for load in (201, 202, 203)
        for day_num in range(1, 201)
    ]
    bronze.write(table(spark, "bronze_bars", rows))
    return bronze.read()


def test_write_avoids_per_row_path_construction(spark, bronze, capsys):
    bars_df = table(spark, "bronze_bars", [bar("A", 1)]).withColumn(
        "_piece", lit(None).cast("bigint")
    )
    symbol_folders.write_new_partitions(bars_df, bronze.root).explain()
    plan = capsys.readouterr().out
    assert "MapInArrow" in plan and "RLIKE" not in plan and "concat" not in plan


def test_writes_parquet_statistics_for_date_column_only(spark, bronze):
    bronze.write(table(spark, "bronze_bars", [bar("A", 3), bar("A", 1)]))
    (path,) = read_data_files(bronze.root)
    date_column, *other_columns = (
        pq.read_metadata(path).row_group(0).to_dict()["columns"]
    )
    assert (date_column["statistics"]["min"], date_column["statistics"]["max"]) == (
        instant(1),
        instant(3),
    )
    assert not any(column["is_stats_set"] for column in other_columns)


def test_writes_one_sorted_file_per_partition_across_batch_and_group_boundaries(
    spark, bronze, configure, monkeypatch
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "4"})
    monkeypatch.setattr(symbol_folders, "_GROUP_FILES", 3, raising=False)
    monkeypatch.setattr(symbol_folders, "_GROUP_ROWS", 9, raising=False)
    sizes = {
        (f"S{i}", load): (i + load) % 10 + 1 for i in range(30) for load in (20, 21, 22)
    }
    rows = [
        bar(ticker, day_num, load)
        for (ticker, load), size in sizes.items()
        for day_num in range(size, 0, -1)
    ]
    bronze.write(table(spark, "bronze_bars", rows))

    written_files = [
        (*Path(path).parts[-3:-1], pq.ParquetFile(path).read()["date"])
        for path in read_data_files(bronze.root)
    ]
    assert sorted(
        (ticker, load, dates.to_pylist()) for ticker, load, dates in written_files
    ) == sorted(
        (
            f"ticker={ticker}",
            f"load_date={day(load)}",
            [instant(i + 1) for i in range(size)],
        )
        for (ticker, load), size in sizes.items()
    )


def test_edge_case_rows_round_trip(spark, bronze):
    rows = [
        bar(ticker, 1)
        for ticker in ("A", "A", "A\n", "A/load_date=2024-01-19", "None", "", "É")
    ]
    rows += [bar(None, 2), bar("A", None, close=None), bar("A", 2, close=NAN)]
    rows += [bar("A", 3, load_date=None, load_ts=None)]
    bars_df = table(spark, "bronze_bars", rows).select(*BRONZE_SCHEMA.names)
    bronze.write(bars_df.limit(0))
    assert not read_data_files(bronze.root)

    bronze.write(bars_df)
    assert Counter(map(repr, bronze.read().collect())) == Counter(
        map(repr, bars_df.fillna("", "ticker").collect())
    )
    assert values(bronze.read(day(20)), "ticker")["A"] == 4


def test_retention_shuffles_one_row_per_file(six_files, shuffled):
    retention_df = evaluate_retention(six_files)
    assert max(shuffled(retention_df)) == 6
    assert values(retention_df, "row_count", "uncovered_days", "expired") == {
        (200, 0, True): 4,
        (200, 200, False): 2,
    }


@pytest.mark.usefixtures("like_a_cluster")
def test_retention_handles_duplicates_and_missing_values_across_years(spark):
    rows = [bar("A", day_num, 20) for day_num in (-400, 0, 0, 1, 2, None, None)]
    rows += [
        bar("A", 0, 21),
        bar("A", 0, 21, close=None),
        bar("A", 1, 21, close=NAN),
        bar("A", 2, 21, close=None),
    ]
    rows += [
        bar("A", -400, 22),
        bar("A", 2, 22),
        bar("A", 2, load_date=None),
        bar("A", None, 19),
    ]
    rows += [
        bar(None, 1, 20, close=None),
        bar(None, 1, 21),
        bar("", None, 20),
        bar("", None, load_date=None),
    ]
    bars_df = table(spark, "bronze_bars", rows).repartition(3)

    assert Counter(map(tuple, evaluate_retention(bars_df).collect())) == Counter(
        [
            ("A", day(19), 1, 0, True),
            ("A", day(20), 7, 1, False),
            ("A", day(21), 4, 2, False),
            ("A", day(22), 2, 2, False),
            ("A", None, 1, 1, False),
            (None, day(20), 1, 0, True),
            (None, day(21), 1, 1, False),
            ("", day(20), 1, 0, False),
            ("", None, 1, 0, None),
        ]
    )
    assert evaluate_retention(bars_df.limit(0)).isEmpty()


def test_inventory_shuffles_one_row_per_file(six_files, shuffled, monkeypatch):
    shuffle_counts = []

    def record_shuffle_counts(df):
        shuffle_counts.extend(shuffled(df))
        return df

    monkeypatch.setattr(loads, "materialize", record_shuffle_counts)
    assert values(loads.bronze_inventory(six_files), "day_count", "is_latest") == {
        (200, False): 4,
        (200, True): 2,
    }
    assert shuffle_counts == [6]


@pytest.mark.usefixtures("like_a_cluster")
def test_inventory_handles_duplicates_and_missing_values(spark):
    rows = [bar("A", day_num) for day_num in (-400, 1, 1, None)] + [
        bar("A", 1, date=instant(1, 23), load_ts=None)
    ]
    rows += [
        bar("A", 2, date=instant(2, 0), load_ts=stamp(20, 9)),
        bar("A", None, 21, load_ts=None),
    ]
    rows += [bar(None, 3), bar(None, 3), bar("", 4, load_date=None)]
    bars_df = table(spark, "bronze_bars", rows).repartition(3)

    inventory_df = loads.bronze_inventory(bars_df)
    assert dict(inventory_df.dtypes)["day_count"] == "bigint"
    assert Counter(map(tuple, inventory_df.collect())) == Counter(
        [
            ("A", day(20), 6, 3, day(-400), day(2), stamp(20, 9), False),
            ("A", day(21), 1, 0, None, None, None, True),
            (None, day(20), 2, 1, day(3), day(3), stamp(20), False),
            ("", None, 1, 1, day(4), day(4), stamp(20), None),
        ]
    )
    assert loads.bronze_inventory(bars_df.limit(0)).isEmpty()
