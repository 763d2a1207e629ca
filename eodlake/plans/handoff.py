"""Exchange bars with external systems as JSON records."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, isnull, lit

from eodlake.operators.records import (
    LOADED,
    parse_payloads,
    explode_payload_bars,
    summarize_payloads,
)
from eodlake.plans.publish import append_and_verify
from eodlake.plans.validate import validate_loads
from eodlake.sources.folders import write_rejected_rows
from eodlake.sources.json_export import JsonExport
from eodlake.sources.warehouse import BarSink
from eodlake.workspace import materialize

log = logging.getLogger(__name__)


def export_loads(silver: DataFrame, export: JsonExport) -> None:
    """Export every load that passes validation."""
    export.write(validate_loads(silver).bars)


def import_payloads(payloads: DataFrame, rejects_folder: str) -> DataFrame:
    """Parse payloads into typed bars, writing malformed payloads to the new folder ``rejects_folder``."""
    parsed_payloads = materialize(parse_payloads(payloads))
    write_rejected_rows(
        parsed_payloads.filter(isnull("bars")).drop("bars"),
        rejects_folder,
        "unreadable payloads",
    )
    return explode_payload_bars(parsed_payloads)


def load_payloads(payloads: DataFrame, table: BarSink) -> DataFrame:
    """Append the records from all valid payloads and return one status row per payload."""
    parsed_payloads = materialize(parse_payloads(payloads).drop("payload"))
    summary = summarize_payloads(parsed_payloads)
    is_valid = col("status") == LOADED
    expected_count, rejected_count = summary.agg(
        coalesce(F.sum("rows_loaded"), lit(0)), count_if(~is_valid)
    ).first()
    if rejected_count:
        log.warning("Rejected %d payloads", rejected_count)
    append_and_verify(
        table, explode_payload_bars(parsed_payloads.filter(is_valid)), expected_count
    )
    return summary
