"""Test that shuffle and write volume depend on micro-batch size, not on stored data. All inputs are synthetic."""

import json
from collections import Counter
from contextlib import contextmanager

import pytest

from eodlake.schemas import (
    BRONZE_SCHEMA,
    GOLD_SCHEMA,
    MANIFEST_OBJECT_SCHEMA,
    PAYLOAD_SCHEMA,
    SILVER_SCHEMA,
)
from eodlake.sources.folders import read_parquet_stream
from eodlake.sources.warehouse import KeyedBars, Warehouse
from eodlake.streaming.curation import release_committed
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
from tests.builders import bar, stamp, write_file

STORED_ROWS, BATCH_ROWS = 3000, 10
SCHEMAS = {
    "bronze_bars": BRONZE_SCHEMA,
    "silver_bars": SILVER_SCHEMA,
    "gold_prices": GOLD_SCHEMA,
    "load_manifests": MANIFEST_OBJECT_SCHEMA,
    "handoff_payloads": PAYLOAD_SCHEMA,
}
JOBS = {
    judge_arrivals: (["bronze_bars"], LoadVerdicts, False),
    tally_manifests: (["load_manifests"], HourlyRuns, True),
    upsert_arrivals: (["silver_bars"], KeyedBars, True),
    follow_quotes: (["gold_prices"], Quotes, False),
    publish_payloads: (["handoff_payloads"], Warehouse, True),
    release_committed: (["bronze_bars", "load_manifests"], None, False),
}


def make_row(table_name, row_id):
    """Build an input row. Manifests with even IDs list no uploads, so the matching bars stay pending."""
    ticker = f"S{row_id}"
    manifest = {
        "tickers": [ticker],
        "uploaded": [ticker] * (row_id % 2),
        "load_ts": stamp(20),
    }
    record = {"ticker": ticker, "date": 0, "close": 1.0, "load_ts": stamp(20)}
    documents = {
        "load_manifests": {"manifest_id": row_id, "body": json.dumps(manifest)},
        "handoff_payloads": {"payload_id": row_id, "payload": json.dumps([record])},
    }
    return documents.get(table_name, bar(ticker, 1))


@contextmanager
def rows_moved(spark, log_dir):
    """Count the rows shuffled and written by each streaming run, using a Spark event log in ``log_dir``."""
    jvm = spark._jvm
    context = spark.sparkContext._jsc.sc()
    rows_by_run = Counter()
    log_conf = (
        context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener_args = (
        "events",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(log_dir.as_uri()),
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        *listener_args, log_conf
    )
    listener.start()
    context.addSparkListener(listener)
    try:
        yield rows_by_run
    finally:
        context.listenerBus().waitUntilEmpty(120_000)
        context.removeSparkListener(listener)
        listener.stop()
    run_by_stage = {}
    with (log_dir / "events").open() as lines:
        for event in map(json.loads, lines):
            if event["Event"] == "SparkListenerJobStart":
                run_by_stage |= dict.fromkeys(
                    event["Stage IDs"], event["Properties"].get("spark.jobGroup.id")
                )
            elif metrics := event.get("Task Metrics"):
                shuffled = metrics["Shuffle Write Metrics"]["Shuffle Records Written"]
                rows_by_run[run_by_stage.get(event["Stage ID"])] += (
                    shuffled + metrics["Output Metrics"]["Records Written"]
                )


def run_batch(spark, job, target, base_dir, row_ids):
    """Write one row per ID to each source, run the streaming query to completion, and return its run ID."""
    input_tables, _, has_quarantine = JOBS[job]
    for name in input_tables:
        write_file(
            base_dir / name, name, [make_row(name, row_id) for row_id in row_ids]
        )
    sources = (
        read_parquet_stream(spark, str(base_dir / name), SCHEMAS[name])
        for name in input_tables
    )
    query = job(
        *sources,
        target,
        *[f"{base_dir}/quarantine"] * has_quarantine,
        StreamSettings(f"{base_dir}/checkpoint"),
    )
    query.awaitTermination()
    return str(query.runId)


@pytest.mark.parametrize("job", JOBS)
def test_small_batch_shuffles_and_writes_few_rows_after_large_batch(
    spark, new_table, silver, tmp_path, job
):
    target = new_table(table_class) if (table_class := JOBS[job][1]) else silver
    with rows_moved(spark, tmp_path) as rows_by_run:
        large_run_id = run_batch(spark, job, target, tmp_path, range(STORED_ROWS))
        small_run_id = run_batch(
            spark,
            job,
            target,
            tmp_path,
            range(STORED_ROWS - 2, STORED_ROWS + BATCH_ROWS),
        )
    assert (
        rows_by_run[large_run_id] >= STORED_ROWS
        and BATCH_ROWS <= rows_by_run[small_run_id] < 20 * BATCH_ROWS
    )
