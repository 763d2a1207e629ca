"""Validate silver loads. Each load is either accepted in full and cast to its final types, or rejected."""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from eodlake.errors import ValidationError
from eodlake.operators.checks import (
    get_missing_columns_error,
    run_load_checks,
    with_final_types,
)
from eodlake.operators.curation import get_latest_load_date, filter_by_load_date
from eodlake.schemas import SILVER_SCHEMA
from eodlake.sources.folders import no_rows
from eodlake.workspace import materialize

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadValidationResult:
    """Validation result for one load. ``bars`` is empty if ``error`` is set."""

    load_date: date | None
    row_count: int
    error: str | None
    bars: DataFrame

    def raise_if_failed(self) -> None:
        if self.error:
            raise ValidationError(f"{self.error} (load of {self.load_date})")


@dataclass(frozen=True)
class MultiLoadValidationResult:
    """Validation results for multiple loads: one row per load in ``verdicts``, and the valid loads' ``bars``."""

    verdicts: DataFrame
    bars: DataFrame


def require_columns(silver: DataFrame) -> None:
    """Raise ``ValidationError`` if a required column is missing. Checks the schema without reading any rows."""
    if error := get_missing_columns_error(silver):
        raise ValidationError(error)


def validate_load(
    silver: DataFrame, load_date: date | None = None
) -> LoadValidationResult:
    """Check one load (default: the latest) for missing columns, missing values and duplicate keys, in that order."""
    load_date = load_date or get_latest_load_date(silver)
    bars = filter_by_load_date(silver, load_date)
    row_count = 0
    error = get_missing_columns_error(bars)
    if not error and (check_result := run_load_checks(bars).first()):
        row_count = check_result.row_count
        error = check_result.error
    if error:
        log.warning("Rejected the load of %s: %s", load_date, error)
        return LoadValidationResult(
            load_date, row_count, error, no_rows(silver.sparkSession, SILVER_SCHEMA)
        )
    return LoadValidationResult(load_date, row_count, None, with_final_types(bars))


def validate_loads(silver: DataFrame) -> MultiLoadValidationResult:
    """Validate all loads in one pass. Invalid loads are logged and do not block the others."""
    require_columns(silver)
    check_results = materialize(run_load_checks(silver))
    valid_dates = []
    for load_date, error in sorted(
        check_results.select("load_date", "error").collect()
    ):
        if error:
            log.warning("Rejected the load of %s: %s", load_date, error)
        else:
            valid_dates.append(load_date)
    return MultiLoadValidationResult(
        check_results,
        with_final_types(silver.filter(col("load_date").isin(valid_dates))),
    )
