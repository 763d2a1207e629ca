"""Tests for silver curation and the validation of stored partitions."""

import math
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from eodlake.errors import LakeError, NoDataError, ValidationError
from eodlake.plans.curate import curate_load, curate_missing_loads, curate_stored_load
from eodlake.plans.maintenance import compact_silver
from eodlake.plans.publish import publish_load
from eodlake.plans.validate import validate_load, validate_loads
from eodlake.queries.curation import validate_latest_load
from eodlake.queries.steps import check_required_columns
from eodlake.queries.upkeep import silver_file_compaction
from eodlake.schemas import REQUIRED_COLUMNS, SILVER_SCHEMA
from eodlake.sources import files
from eodlake.sources.warehouse import Warehouse
from tests.builders import (
    build_arrow_table,
    bar,
    read_data_files,
    day,
    inject_failure,
    stop,
    table,
    values,
    write_file,
)
from tests.comparison import assert_matches_sql


@pytest.fixture
def raw(spark):
    rows = [
        bar(ticker, day_num, load_day)
        for day_num in (9, 3, 5)
        for ticker in "DBCA"
        for load_day in (20, 21, 22)
    ]
    return table(spark, "bronze_bars", rows)


def partition(silver, load_day):
    return f"{silver.root}/load_date={day(load_day)}"


@pytest.mark.usefixtures("like_a_cluster")
@pytest.mark.parametrize("job", [curate_load, curate_missing_loads])
def test_curated_rows_have_required_columns_and_are_sorted_across_files(
    raw, silver, job
):
    job(raw, silver)
    parts = [
        pq.ParquetFile(path).read() for path in read_data_files(partition(silver, 22))
    ]
    assert len(parts) > 1
    assert {tuple(part.column_names) for part in parts} == {REQUIRED_COLUMNS}
    keys = [(row["ticker"], row["date"]) for part in parts for row in part.to_pylist()]
    assert keys == [
        (ticker, day(day_num)) for ticker in "ABCD" for day_num in (3, 5, 9)
    ]


def test_curate_rerun_overwrites_only_target_partition(raw, silver):
    assert [curate_load(raw, silver), curate_load(raw, silver, day(20))] == [
        day(22),
        day(20),
    ]
    other_partition_files = read_data_files(partition(silver, 20))
    curate_load(raw.filter("ticker = 'A'"), silver)
    assert values(silver.read(), "load_date") == {day(20): 12, day(22): 3}
    assert read_data_files(partition(silver, 20)) == other_partition_files


def test_curate_selects_latest_load_across_all_symbols(spark, bronze, silver):
    bronze.write(
        table(
            spark,
            "bronze_bars",
            [bar("A", 1, 20), bar("0050", 1, 21), bar("0050", 2, 19)],
        )
    )
    assert curate_stored_load(bronze, silver) == day(21)
    assert values(silver.read(), "ticker", "date") == {("0050", day(1)): 1}


def test_load_date_missing_from_bronze_produces_empty_partition(raw, silver):
    curate_load(raw, silver)
    curate_load(raw.limit(0), silver, day(22))
    assert silver.read().isEmpty()
    assert validate_load(silver.read_as_stored()).error is None
    assert day(22) in curate_missing_loads(raw, silver)


def test_empty_tiers_raise_no_data_error(bronze, silver):
    with pytest.raises(NoDataError, match="No raw data found"):
        curate_stored_load(bronze, silver)
    with pytest.raises(NoDataError, match="No curated partitions found"):
        silver.read_as_stored()
    assert not Path(silver.root).exists()


def test_failed_curation_preserves_existing_partition(raw, silver):
    curate_load(raw, silver)
    with pytest.raises(Exception, match="stopped"):
        curate_load(inject_failure(raw, "C"), silver, day(22))
    assert silver.read_as_stored().count() == 12


def test_restart_skips_complete_partitions_and_rewrites_incomplete_ones(
    spark, raw, silver
):
    partial_df = table(spark, "silver_bars", [bar("A", 3, 20), bar("A", 3, 21)])
    partial_df.write.partitionBy("load_date").parquet(silver.root)
    files.touch(spark, f"{silver.root}/_started/load_date={day(21)}")
    assert values(silver.read_finished(), "load_date") == {day(20): 1}
    with pytest.raises(LakeError, match="half-written"):
        silver.read_as_stored()

    assert curate_missing_loads(raw, silver) == [day(21), day(22)]
    assert curate_missing_loads(raw, silver) == []
    assert values(silver.read(), "load_date") == {day(20): 1, day(21): 12, day(22): 12}


def test_partition_discovery_ignores_invalid_and_empty_directories(raw, silver):
    curate_load(raw, silver)
    for invalid_date in ("2024-3-9", "2025-01-01.tmp", "2025-13-45"):
        write_file(
            Path(silver.root, f"load_date={invalid_date}"), "silver_bars", [bar("A", 1)]
        )
    Path(partition(silver, 5)).mkdir()
    assert (
        values(silver.read_as_stored(), "load_date")
        == values(silver.read_finished(), "load_date")
        == {day(22): 12}
    )


@pytest.mark.parametrize(
    ("rows", "error"),
    [
        (
            [
                bar("A", 1, open=None, close=-1.0, high=0.0),
                bar("a", 1, close=math.inf),
                bar("", 1, load_ts=None),
            ],
            None,
        ),
        ([bar("A", 1, close=None), bar("A", 2, close=math.nan)], "Nulls in close: 2"),
        (
            [bar(None, 1), bar("A", None, close=None), bar("B", None)],
            "Nulls in ticker: 1",
        ),
        ([bar("A", None, close=None), bar("A", None)], "Nulls in date: 2"),
        (
            [bar("A", 1), bar("A", 1), bar("A", 1, close=2.0)],
            "Duplicate rows on (ticker,date): 2",
        ),
        ([bar("A", 1), bar("A", 1, close=None)], "Nulls in close: 1"),
    ],
)
def test_first_failed_check_rejects_entire_load(spark, rows, error):
    result = validate_load(table(spark, "silver_bars", [*rows, bar("A", 1, load=19)]))
    assert (result.load_date, result.row_count, result.error) == (
        day(20),
        len(rows),
        error,
    )
    assert result.bars.count() == (0 if error else len(rows))


def test_required_column_check_is_case_sensitive(spark, silver, caplog):
    drifted_df = (
        table(spark, "silver_bars", [bar("A", 1)])
        .drop("volume", "open")
        .withColumnRenamed("close", "Close")
    )
    drifted_df.write.partitionBy("load_date").parquet(silver.root)
    assert silver.read_finished().isEmpty()
    assert "Missing columns" in caplog.text
    assert (
        validate_load(silver.read_as_stored()).error
        == "Missing columns: ['open', 'close', 'volume']"
    )
    with pytest.raises(ValidationError, match="Missing columns"):
        validate_loads(drifted_df)


@pytest.mark.parametrize(
    ("volume", "expected"),
    [("-12.7", -12), ("n/a", 0), (1.27e10, 12_700_000_000), (math.nan, 0)],
)
def test_valid_load_is_cast_to_silver_schema(spark, volume, expected):
    overrides = {
        "volume": lit(volume),
        "date": lit("2024-01-04 23:00:00"),
        "extra": lit(1),
    }
    bars_df = validate_load(
        table(spark, "silver_bars", [bar("A", 1)]).withColumns(overrides)
    ).bars
    assert bars_df.schema.simpleString() == SILVER_SCHEMA.simpleString()
    assert values(bars_df, "date", "volume") == {(day(4), expected): 1}


@pytest.mark.parametrize("short_file", ["a.parquet", "z.parquet"])
def test_file_with_missing_columns_rejects_only_its_load(
    spark, silver, new_table, tmp_path, short_file
):
    unpartitioned_dir = tmp_path / "silver_bars.parquet"
    tables_by_file = {
        (20, "m.parquet"): build_arrow_table("silver_bars", [bar("A", 1)]),
        (21, "n.parquet"): build_arrow_table("silver_bars", [bar("A", 1, 21)]),
        (21, short_file): build_arrow_table(
            "silver_bars", [bar("B", 1, 21)]
        ).drop_columns(["open", "volume"]),
    }
    for (load_day, filename), arrow_table in tables_by_file.items():
        for directory in (unpartitioned_dir, Path(partition(silver, load_day))):
            directory.mkdir(parents=True, exist_ok=True)
            pq.write_table(arrow_table, directory / filename)

    warehouse = new_table(Warehouse)
    with pytest.raises(ValidationError, match=r"Missing columns: \['open', 'volume'\]"):
        publish_load(silver.read_as_stored(), warehouse)
    assert not read_data_files(warehouse.location)
    assert values(silver.read_finished(), "load_date") == {day(20): 1}
    assert [
        validate_latest_load(spark, str(tmp_path), load_date).count()
        for load_date in (None, day(20))
    ] == [0, 1]
    check_results = values(
        check_required_columns(spark, str(tmp_path)), "load_date", "missing", "passed"
    )
    assert set(check_results) == {(day(20), "", True), (day(21), "open,volume", False)}


def test_unparseable_date_rejects_load(spark):
    load_df = table(spark, "silver_bars", [bar("A", 1)]).withColumn("date", lit("junk"))
    assert validate_load(load_df).error == "Nulls in date: 1"


def test_file_compaction_preserves_all_rows(spark, lake):
    result_df = silver_file_compaction(spark, lake)
    assert_matches_sql(result_df.select(*SILVER_SCHEMA.names), lake, "FROM silver_bars")
    loads = sorted(
        values(result_df, "load_date", "files_before", "files_after").items()
    )
    assert all(before == after <= 2 for (_, before, after), _ in loads[:1])
    assert all(
        before == min(n_rows, 16) and (after == 1 or n_rows == 2)
        for (_, before, after), n_rows in loads[1:]
    )


@pytest.mark.parametrize("moves_before_the_stop", [0, 1])
def test_interrupted_compaction_does_not_lose_or_duplicate_rows(
    raw, silver, monkeypatch, moves_before_the_stop
):
    curate_load(raw, silver, day(20))
    for ticker in "DBCAEF":
        write_file(
            Path(partition(silver, 21)),
            "silver_bars",
            [bar(ticker, day_num, 21) for day_num in (2, 1, 1)],
        )
    compact_files = read_data_files(partition(silver, 20))
    expected_rows = values(silver.read(), *SILVER_SCHEMA.names)
    move_side_effects = iter([files.move] * moves_before_the_stop + [stop])
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "move", lambda *args: next(move_side_effects)(*args))
        compact_silver(silver)
    assert values(silver.read(), *SILVER_SCHEMA.names) == expected_rows

    assert values(compact_silver(silver), "files_after") == {1: 2}
    (compacted_table,) = (
        pq.ParquetFile(path).read() for path in read_data_files(partition(silver, 21))
    )
    assert tuple(compacted_table.column_names) == REQUIRED_COLUMNS
    keys = [(row["ticker"], row["date"]) for row in compacted_table.to_pylist()]
    assert keys == [
        (ticker, day(day_num)) for ticker in "ABCDEF" for day_num in (1, 1, 2)
    ]
    assert read_data_files(partition(silver, 20)) == compact_files
