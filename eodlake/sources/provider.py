"""Fetch price history from a remote provider in parallel."""

import io
import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import date, timedelta
from http import HTTPStatus
from http.client import HTTPException
from typing import NamedTuple
from urllib.error import HTTPError
from urllib.parse import quote
from urllib.request import urlopen

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bool_and,
    col,
    explode,
    isnotnull,
    isnull,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from eodlake.functions.numbers import whole_volume
from eodlake.operators.feed import PROVIDER_COLUMN_MAPPING
from eodlake.operators.ordering import get_parallelism
from eodlake.operators.requests import SERIES_KEY
from eodlake.schemas import FEED_SCHEMA, PRICE_COLUMNS
from eodlake.sources.batches import coalesce_batches
from eodlake.workspace import materialize_as_parquet

# Takes a symbol, a start date, an exclusive end date and an interval. Returns adjusted bars with the
# provider's column names and the date as a column or the index, or None if there is no data.
Provider = Callable[[str, date, date, str], pd.DataFrame | None]

_DOUBLE_COLUMNS = (*PRICE_COLUMNS, "dividends", "stock_splits")
_RESPONSE_SCHEMA = pa.schema(
    {
        "ticker": pa.string(),
        "bar_interval": pa.string(),
        "date": pa.timestamp("us", "UTC"),
        "volume": pa.string(),
        **dict.fromkeys(_DOUBLE_COLUMNS, pa.float64()),
        "further": pa.map_(pa.string(), pa.string()),
        "reason": pa.string(),
    }
)
# Statuses that reject a specific request, as opposed to auth failures, rate limiting or outages.
_NON_RETRYABLE_STATUSES = (
    HTTPStatus.BAD_REQUEST,
    HTTPStatus.GONE,
    HTTPStatus.REQUEST_URI_TOO_LONG,
    HTTPStatus.UNPROCESSABLE_ENTITY,
)
_DAY = timedelta(days=1)


class FetchResult(NamedTuple):
    """Fetched feed rows with all provider columns, and the skipped requests as (ticker, bar_interval, reason)."""

    bars: DataFrame
    skipped: DataFrame


@dataclass(frozen=True)
class FetchPolicy:
    """Concurrency, throttling and retry settings for provider requests."""

    tasks: int | None = None
    pause_seconds: float = 0.0
    attempts: int = 3
    backoff_seconds: float = 1.0


@dataclass(frozen=True)
class CsvProvider:
    """A provider that fetches CSV from a URL template with ``{ticker}``, ``{start}``, ``{end}`` and ``{interval}``."""

    url_template: str
    timeout_seconds: float = 30.0

    def __call__(
        self, ticker: str, start: date, end: date, interval: str
    ) -> pd.DataFrame | None:
        url = self.url_template.format(
            ticker=quote(ticker, safe=""),
            start=start,
            end=end,
            interval=quote(interval, safe=""),
        )
        try:
            with urlopen(url, timeout=self.timeout_seconds) as response:
                body = response.read()
        except HTTPError as error:
            if error.code == HTTPStatus.NOT_FOUND:
                return None
            raise
        if not body.strip():
            return None
        return pd.read_csv(
            io.BytesIO(body), dtype={"Volume": str}, float_precision="round_trip"
        )


def fetch_history(
    ranges: DataFrame, provider: Provider, policy: FetchPolicy = FetchPolicy()
) -> FetchResult:
    """Fetch each of the ``ranges`` (ticker, bar_interval, start_date, end_date) once, on the executors.

    Ranges use UTC dates. Providers may use exchange-local dates, so requests are padded by one day at each end.
    A range with no data yields no rows. Rejected requests and malformed responses are skipped with a reason.
    Any other persistent provider error fails the job, so that an outage is not mistaken for missing data.
    A single task fetches all ranges of a series sequentially, so that its bars are stored together.
    """

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ticker, start, end, interval in zip(
                *batch.to_pydict().values(), strict=True
            ):
                padded_range = (
                    max(start, date.min + _DAY) - _DAY,
                    min(end, date.max - _DAY) + _DAY,
                )
                try:
                    response = _fetch_with_retries(
                        provider, policy, ticker, *padded_range, interval
                    )
                    if response is not None and not response.empty:
                        yield _to_record_batch(response, ticker, start, end, interval)
                except (HTTPError, ValueError, pa.ArrowException) as error:
                    if (
                        isinstance(error, HTTPError)
                        and error.code not in _NON_RETRYABLE_STATUSES
                    ):
                        raise
                    skipped = {
                        "ticker": ticker,
                        "bar_interval": interval,
                        "reason": f"{type(error).__name__}: {error}",
                    }
                    yield pa.RecordBatch.from_pylist([skipped], _RESPONSE_SCHEMA)

    requests = ranges.select("ticker", "start_date", "end_date", "bar_interval")
    num_tasks = policy.tasks or get_parallelism(ranges.sparkSession)
    # Hash the key to force a shuffle. Spark would skip it for input already partitioned by the key, however few
    # partitions it has.
    requests = requests.repartition(
        num_tasks, xxhash64(*SERIES_KEY)
    ).sortWithinPartitions(*SERIES_KEY, "start_date")
    responses = requests.mapInArrow(
        lambda batches: coalesce_batches(fetch_partition(batches)),
        from_arrow_schema(_RESPONSE_SCHEMA),
    )
    responses = materialize_as_parquet(responses, "answers")
    volume = when(col("volume").isNotNull(), whole_volume(col("volume")))
    bars = responses.where(isnull("reason")).withColumn("volume", volume)
    skipped = responses.where(isnotnull("reason")).select(
        "ticker", "bar_interval", "reason"
    )
    return FetchResult(
        bars.select(*FEED_SCHEMA.names, *_infer_extra_columns(responses)), skipped
    )


def _infer_extra_columns(responses: DataFrame) -> list[Column]:
    """Extract the string-encoded extra columns, casting each to double or boolean if all its values allow it."""
    dtypes = ("double", "boolean", "string")
    cast_checks = (
        bool_and(isnull("value") | col("value").try_cast(dtype).isNotNull())
        for dtype in dtypes
    )
    results = (
        responses.select(explode("further"))
        .groupBy("key")
        .agg(array(*cast_checks))
        .collect()
    )
    return [
        col("further")[name].cast(dtypes[castable.index(True)]).alias(name)
        for name, castable in sorted(results)
    ]


def _fetch_with_retries(
    provider: Provider, policy: FetchPolicy, *request_args: str | date
) -> pd.DataFrame | None:
    time.sleep(policy.pause_seconds)
    for attempt in range(policy.attempts - 1):
        try:
            return provider(*request_args)
        except (OSError, HTTPException) as error:
            if isinstance(error, HTTPError) and error.code in _NON_RETRYABLE_STATUSES:
                raise
            time.sleep(policy.backoff_seconds * 2**attempt)
    return provider(*request_args)


def _to_record_batch(
    response: pd.DataFrame, ticker: str, start: date, end: date, interval: str
) -> pa.RecordBatch:
    """Convert a response to an Arrow batch, dropping out-of-range bars to avoid duplicates across a symbol's ranges."""
    data = {
        PROVIDER_COLUMN_MAPPING.get(name, str(name)): values
        for name, values in response.items()
    }
    if "date" not in data and isinstance(response.index, pd.RangeIndex):
        raise ValueError("The answer has no dates")
    timestamps = _to_utc_micros(data.get("date", response.index))
    num_rows = len(response)
    columns = {
        "ticker": pa.repeat(pa.scalar(ticker, pa.string()), num_rows),
        "bar_interval": pa.repeat(pa.scalar(interval, pa.string()), num_rows),
        "date": pa.array(timestamps, _RESPONSE_SCHEMA.field("date").type),
        **{
            name: _to_float_array(data[name])
            for name in _DOUBLE_COLUMNS
            if name in data
        },
    }
    if "volume" in data:
        columns["volume"] = _to_string_array(data["volume"])
    if extra_columns := {
        name: _to_string_array(values).to_pylist()
        for name, values in data.items()
        if name not in FEED_SCHEMA.names
    }:
        entries = [
            dict(zip(extra_columns, row)) for row in zip(*extra_columns.values())
        ]
        columns["further"] = pa.array(entries, _RESPONSE_SCHEMA.field("further").type)
    arrays = [
        columns[field.name] if field.name in columns else pa.nulls(num_rows, field.type)
        for field in _RESPONSE_SCHEMA
    ]
    in_range = (timestamps >= np.datetime64(start)) & (timestamps < np.datetime64(end))
    return pa.RecordBatch.from_arrays(arrays, schema=_RESPONSE_SCHEMA).filter(
        pa.array(in_range, pa.bool_())
    )


def _to_utc_micros(values: pd.Series | pd.Index) -> np.ndarray:
    """Convert ``values`` to UTC timestamps with microsecond precision, treating naive timestamps as UTC."""
    if not isinstance(values, pd.DatetimeIndex):
        values = pd.DatetimeIndex(
            pd.to_datetime(values, utc=True, format="ISO8601", cache=False)
        )
    return values.as_unit("us").values


def _to_float_array(values: pd.Series) -> pa.Array:
    if values.dtype == np.float64:
        return pa.array(values.values, pa.float64(), from_pandas=True)
    return pa.array(values).cast(pa.float64())


def _to_string_array(values: pd.Series) -> pa.Array:
    return pa.array(values).cast(pa.string())
