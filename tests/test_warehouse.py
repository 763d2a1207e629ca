"""Test publishing and maintenance: table contents after rejected loads, interrupted writes and reruns."""

import json
import math
import os
from collections import Counter
from dataclasses import replace
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import input_file_name

from eodlake.errors import LakeError, NoDataError, PublishError, ValidationError
from eodlake.operators.requests import IngestRun
from eodlake.plans import handoff, maintenance, publish
from eodlake.queries import sql
from eodlake.queries.publishing import export_json_records
from eodlake.queries.steps import json_records_export
from eodlake.schemas import GOLD_SCHEMA, RECORD_SCHEMA, REQUIRED_COLUMNS
from eodlake.sources.catalog import CatalogTable
from eodlake.sources.json_export import JsonExport
from eodlake.sources.warehouse import (
    CurrentBars,
    JdbcWarehouse,
    LoadedBars,
    Quarantine,
    Warehouse,
)
from tests.builders import (
    bar,
    read_data_files,
    day,
    instant,
    stamp,
    stop,
    table,
    values,
)
from tests.comparison import assert_matches_sql, run_sql

WAREHOUSE_COLUMNS = [
    "TICKER",
    "DATE",
    "OPEN",
    "HIGH",
    "LOW",
    "CLOSE",
    "VOLUME",
    "LOAD_TS",
]


@pytest.fixture
def warehouse(spark, new_table):
    """Seed a warehouse where A has bars on days 1 (corrected by a second load) and 4, and B has a null ``load_ts``."""
    target = new_table(Warehouse)
    rows = [
        bar("A", 1, 10),
        bar("A", 1, 11, close=5.0),
        bar("A", 4, 12),
        bar("A", 4, 12),
        bar("B", 1, load_ts=None),
    ]
    target.append(table(spark, "gold_prices", rows))
    return target


def test_republishing_same_load_appends_duplicates(spark, warehouse):
    load_df = table(
        spark, "silver_bars", [bar("C", 1, open=math.nan, volume=None), bar("D", 1, 19)]
    )
    assert [publish.publish_load(load_df, warehouse) for _ in range(2)] == [1, 1]
    assert values(warehouse.read(["2024-01-20"]), "ticker", "open", "volume") == {
        ("C", None, 0): 2
    }
    assert spark.table(warehouse.name).columns == [*WAREHOUSE_COLUMNS, "LOAD_DAY"]


def test_invalid_or_empty_load_leaves_table_unchanged(spark, warehouse):
    files_before = read_data_files(warehouse.location)
    load_df = table(spark, "silver_bars", [bar("C", 1)] * 2)
    with pytest.raises(ValidationError, match="Duplicate rows"):
        publish.publish_load(load_df, warehouse)
    with pytest.raises(NoDataError, match="No rows to publish"):
        publish.publish_load(load_df, warehouse, day(5))
    assert read_data_files(warehouse.location) == files_before


def test_publish_fails_on_row_count_mismatch(spark):
    with pytest.raises(PublishError, match="Wrote 0 rows to lossy instead of 1"):
        publish.publish_load(
            table(spark, "silver_bars", [bar("C", 1)]),
            SimpleNamespace(name="lossy", append=lambda _: 0),
        )


def test_append_to_existing_unpartitioned_table_matches_columns_by_name(
    spark, new_table
):
    target = new_table(Warehouse)
    table(spark, "gold_prices", []).select(*GOLD_SCHEMA.names[::-1]).write.saveAsTable(
        target.name, path=target.location
    )
    publish.publish_load(table(spark, "silver_bars", [bar("C", 1)]), target)
    assert values(target.read(), "ticker", "open", "close") == {("C", 10.0, 11.0): 1}
    with pytest.raises(LakeError, match="not partitioned"):
        maintenance.roll_back(target)


def test_jdbc_publish_appends_with_warehouse_columns(spark, tmp_path, monkeypatch):
    calls = []

    def fake_jdbc(writer, url, name, mode, properties):
        calls.append((url, name, mode))
        writer.parquet(str(tmp_path / "received"))

    monkeypatch.setattr(DataFrameWriter, "jdbc", fake_jdbc)
    database = JdbcWarehouse("jdbc:none", "a.b.prices")
    assert (
        publish.publish_load(table(spark, "silver_bars", [bar("C", 1)]), database) == 1
    )
    assert calls == [("jdbc:none", "a.b.prices", "append")]
    assert spark.read.parquet(str(tmp_path / "received")).columns == WAREHOUSE_COLUMNS


@pytest.fixture(params=["after the catalog was told", "before the catalog was told"])
def stopped_warehouse(request, spark, warehouse):
    """Return a warehouse whose last publish was interrupted before or after its partition was registered."""
    if request.param.startswith("before"):
        spark.sql(
            f"ALTER TABLE {warehouse.name} DROP PARTITION (LOAD_DAY = '{day(12)}')"
        )
    return warehouse


@pytest.mark.usefixtures("stopped_warehouse")
def test_partially_published_load_is_completed_idempotently(spark, warehouse):
    loads_df = table(
        spark,
        "silver_bars",
        [
            bar("A", 4, 12),
            bar("A", 5, 12),
            bar(None, 1, 13),
            bar("B", 1, 14, load_ts=None),
        ],
    )
    reports = [
        values(
            publish.publish_pending(loads_df, warehouse),
            "load_date",
            "appended",
            "already_there",
        )
        for _ in range(2)
    ]
    assert set(reports[0]) == {(day(12), 1, 1), (day(13), 0, 0), (day(14), 0, 1)}
    assert set(reports[1]) == {(day(12), 0, 2), (day(13), 0, 0), (day(14), 0, 1)}
    assert warehouse.read().count() == 6


def test_publish_valid_rows_is_idempotent_and_clears_quarantine_for_repaired_load(
    spark, new_table
):
    published = new_table(LoadedBars)
    quarantine = new_table(Quarantine)
    loads_df = table(
        spark, "silver_bars", [bar("A", 1), bar("A", 1), bar("A", None, 21)]
    )
    for _ in range(2):
        publish.publish_valid_rows(loads_df, published, quarantine)
    assert (published.read().count(), values(quarantine.read(), "reason")) == (
        1,
        {"duplicate": 1, "null_date": 1},
    )

    publish.publish_valid_rows(
        table(spark, "silver_bars", [bar("A", 2, 21)]), published, quarantine
    )
    assert (published.read().count(), values(quarantine.read(), "reason")) == (
        2,
        {"duplicate": 1},
    )


def test_upsert_recovers_from_interruption_and_rewrites_only_affected_months(
    spark, new_table, monkeypatch
):
    current_bars = new_table(CurrentBars)
    gold_df = table(
        spark, "gold_prices", [bar("A", -5, 10), bar("A", 1, 10), bar("A", 2, 30)]
    )
    loads_df = table(
        spark,
        "silver_bars",
        [bar("A", day_number, close=7.0) for day_number in (1, 2, 3)],
    )
    publish.bootstrap_current_bars(gold_df, current_bars)
    december_files = (
        current_bars.read(["2023-12-01"]).select(input_file_name()).collect()
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(CatalogTable, "_point_at", stop)
        publish.upsert_loads(loads_df, current_bars)
    assert values(current_bars.read(), "action") == {"kept": 3}

    for _ in range(2):
        publish.bootstrap_current_bars(gold_df, current_bars)
        publish.upsert_loads(loads_df, current_bars)
        assert values(current_bars.read(), "close", "action") == {
            (11.0, "kept"): 2,
            (7.0, "updated"): 1,
            (7.0, "inserted"): 1,
        }
    assert (
        current_bars.read(["2023-12-01"]).select(input_file_name()).collect()
        == december_files
    )


def test_in_place_compaction_preserves_old_data_until_commit(warehouse, monkeypatch):
    files_before = read_data_files(warehouse.location)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(CatalogTable, "_point_at", stop)
        maintenance.compact(warehouse.read(), warehouse)
    assert warehouse.read().count() == 5

    assert values(maintenance.compact(warehouse.read(), warehouse), "versions") == {
        2: 2,
        1: 1,
    }
    assert values(warehouse.read(), "load_ts") == {stamp(11): 1, stamp(12): 1, None: 1}
    retired_files = {
        path: content
        for directory in warehouse.retired_folders()
        for path, content in read_data_files(directory).items()
    }
    assert files_before.items() <= retired_files.items()
    assert (
        sum(
            pq.read_metadata(path).num_rows
            for path in read_data_files(warehouse.location).keys() - retired_files
        )
        == 3
    )


@pytest.mark.usefixtures("stopped_warehouse")
def test_rollback_is_idempotent(spark, warehouse):
    assert [maintenance.roll_back(warehouse) for _ in range(2)] == [day(12), day(12)]
    assert values(warehouse.read(), "load_ts") == {stamp(10): 1, stamp(11): 1, None: 1}
    assert [
        maintenance.roll_back(warehouse, day(load_day)) for load_day in (10, 25)
    ] == [day(10), None]

    publish.publish_load(table(spark, "silver_bars", [bar("C", 4, 12)]), warehouse)
    assert values(warehouse.read(), "ticker", "load_ts") == {
        ("A", stamp(11)): 1,
        ("B", None): 1,
        ("C", stamp(12)): 1,
    }


def test_table_registered_from_existing_location_reflects_all_changes(spark, warehouse):
    maintenance.roll_back(warehouse)
    publish.publish_load(table(spark, "silver_bars", [bar("C", 4, 12)]), warehouse)
    publish.publish_load(table(spark, "silver_bars", [bar("D", 4, 13)]), warehouse)
    recovered = replace(
        warehouse,
        name=f"{warehouse.name}_again",
        location=os.path.relpath(warehouse.location),
    )
    assert values(recovered.read(), *GOLD_SCHEMA.names) == values(
        warehouse.read(), *GOLD_SCHEMA.names
    )


@pytest.mark.usefixtures("stopped_warehouse")
def test_backfill_reports_unfilled_gaps_and_is_idempotent(
    spark, warehouse, tmp_path, caplog
):
    calendar_df = table(
        spark, "trading_days", [{"date": day(day_number)} for day_number in range(9)]
    )
    feed_rows = [
        bar("A", 2),
        bar("A", 2, date=instant(2, 15), close=99.0),
        bar("A", 3, close=None),
    ]
    feed_df = table(spark, "price_feed", feed_rows)
    run = IngestRun(instant(30))
    first_df, second_df = (
        maintenance.backfill(
            warehouse, calendar_df, feed_df, run, f"{tmp_path}/open-{n}"
        )
        for n in (1, 2)
    )
    assert values(first_df, "date", "close") == {(day(2), 11.0): 1}
    assert values(spark.read.parquet(f"{tmp_path}/open-1"), "ticker", "date") == {
        ("A", day(3)): 1
    }
    assert "1 gaps" in caplog.text
    assert (second_df.count(), warehouse.read().count()) == (0, 6)


def test_retention_preserves_date_coverage_and_is_idempotent(spark, bronze):
    retained_rows = [
        bar("A", 1, 21),
        bar("A", 2, 21),
        bar("A", 2, 21),
        bar("A", 1, 22),
        bar("A", 2, 22, close=None),
        bar("B", None),
    ]
    bronze.write(
        table(
            spark, "bronze_bars", [bar("A", 1, 20), bar("A", None, 20), *retained_rows]
        )
    )
    files_before = read_data_files(bronze.root)
    assert values(
        maintenance.apply_retention(bronze).filter("expired"), "ticker", "load_date"
    ) == {("A", day(20)): 1}
    bronze_df = bronze.read()
    assert values(bronze_df, *bronze_df.columns) == values(
        table(spark, "bronze_bars", retained_rows), *bronze_df.columns
    )
    assert (
        values(bronze.read(day(20)), "ticker") == {"B": 1}
        and files_before.items() <= read_data_files(bronze.root).items()
    )
    assert [path.split("/")[-2] for path in values(bronze.retired_files(), "path")] == [
        "load_date=2024-01-20"
    ]
    assert maintenance.apply_retention(bronze).filter("expired").isEmpty()


def test_rollback_after_new_publish_removes_new_load(spark, warehouse):
    assert [
        maintenance.roll_back(warehouse, load_date) for load_date in (None, day(11))
    ] == [day(12), day(11)]
    publish.publish_load(table(spark, "silver_bars", [bar("C", 4, 11)]), warehouse)
    assert [maintenance.roll_back(warehouse) for _ in range(2)] == [day(11), day(11)]
    assert values(warehouse.read(), "load_ts") == {stamp(10): 1, None: 1}


def test_reload_interrupted_between_partitions_still_replaces_full_history(
    spark, warehouse, monkeypatch
):
    feed_rows = [
        *(bar("A", day_number, close=2.5) for day_number in (0, 1, 3, 5)),
        bar("B", 1),
        bar("B", 2),
    ]
    feed_df = table(spark, "price_feed", feed_rows)
    run = IngestRun(instant(30, 6))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(CatalogTable, "_point_at", stop)
        maintenance.reload_drifted(warehouse, feed_df, run)
    expected = {
        ("A", day(1), stamp(30)): 1,
        ("A", day(3), stamp(30)): 1,
        ("B", day(1), None): 1,
    }
    assert values(warehouse.read(), "ticker", "date", "load_ts") == expected
    assert maintenance.reload_drifted(warehouse, feed_df, run) == 0


def test_every_silver_row_is_exported_as_strict_json(spark, odd_lake):
    json_records = values(json_records_export(spark, odd_lake), "record").elements()
    expected = run_sql(odd_lake, sql.expand_template("$record_values")).to_pylist()
    actual = Counter(
        tuple(json.loads(text, parse_constant=pytest.fail).items())
        for text in json_records
    )
    assert actual == Counter(tuple(record.items()) for record in expected)


def test_exported_records_are_strict_json_and_match_valid_loads(spark, lake):
    exported_df = export_json_records(spark, lake)
    assert_matches_sql(
        exported_df.drop("record"),
        lake,
        sql.expand_template("WITH $verdicts, $exported FROM exported"),
    )
    for row in exported_df.collect():
        record = json.loads(row.record, parse_constant=pytest.fail)
        assert (list(record), tuple(record.values())) == (
            RECORD_SCHEMA.names,
            row[1:-1],
        )


def test_json_export_import_round_trip(spark, tmp_path):
    rows = [
        bar('"\\\né', -20_000, close=0.1 + 0.2, volume=2**63 - 1),
        bar("0050", 2, open=None, low=1e-300, load_ts=None),
    ]
    silver_df = table(spark, "silver_bars", rows)
    export = JsonExport(spark, str(tmp_path / "export"))
    for _ in range(2):
        handoff.export_loads(silver_df, export)
    # The second payload is intentionally truncated.
    payload = "[" + ",".join(values(export.read(), "record").elements()) + "]"
    payloads_df = table(
        spark,
        "handoff_payloads",
        [
            {"payload_id": 1, "payload": payload},
            {"payload_id": 2, "payload": payload[:-1]},
        ],
    )

    imported_df = handoff.import_payloads(payloads_df, str(tmp_path / "rejects"))
    assert values(imported_df, *REQUIRED_COLUMNS) == values(
        silver_df, *REQUIRED_COLUMNS
    )
    assert values(
        spark.read.parquet(str(tmp_path / "rejects")), "payload_id", "payload"
    ) == {(2, payload[:-1]): 1}


def test_reported_row_counts_sum_to_table_row_count(spark, odd_lake, new_table):
    target = new_table(Warehouse)
    report_df = handoff.load_payloads(
        spark.read.parquet(f"{odd_lake}/handoff_payloads.parquet"), target
    )
    assert report_df.agg(F.sum("rows_loaded")).first()[0] == target.read().count() > 0
    assert_matches_sql(target.read(), odd_lake, sql.statement("json_records_import"))
