"""Builders for small test tables. All symbols and prices are synthetic."""

from collections import Counter
from datetime import UTC, date, datetime, time, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, raise_error, when

from tests.odd_lake import SCHEMAS


def day(day_number: int) -> date:
    """Return the given day of January 2024. Out-of-range values roll over into earlier or later months."""
    return date(2023, 12, 31) + timedelta(day_number)


def instant(day_number: int, hour: int = 5) -> datetime:
    return datetime.combine(day(day_number), time(hour), UTC)


def stamp(day_number: int, hour: int = 6) -> str:
    return instant(day_number, hour).isoformat()


def bar(ticker: str | None, day_number: int | None, load: int = 20, **values) -> dict:
    """Build a valid bar for ``day_number``, loaded on day ``load``, with the columns of all tiers."""
    quote = {
        "open": 10.0,
        "high": 12.0,
        "low": 9.0,
        "close": 11.0,
        "volume": 100,
        "dividends": 0.0,
        "stock_splits": 0.0,
    }
    load_metadata = {
        "bar_interval": "1d",
        "load_ts": stamp(load),
        "load_date": day(load),
    }
    return {
        "ticker": ticker,
        "date": None if day_number is None else instant(day_number),
        **quote,
        **load_metadata,
        **values,
    }


def build_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, SCHEMAS[name])


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame from ``rows`` with the schema of the input table ``name``."""
    return spark.createDataFrame(build_arrow_table(name, rows))


def write_file(directory: Path, name: str, rows: list[dict]) -> None:
    """Write ``rows`` to a new Parquet file in ``directory`` with the schema of the input table ``name``."""
    directory.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        build_arrow_table(name, rows),
        directory / f"{len(list(directory.iterdir()))}.parquet",
    )


def values(df: DataFrame, *columns: str) -> Counter:
    """Count the occurrences of each value in one column, or of each tuple across several columns."""
    return Counter(
        row[0] if len(columns) == 1 else tuple(row)
        for row in df.select(*columns).collect()
    )


def read_data_files(directory: str) -> dict[str, bytes]:
    """Return the contents of every Parquet file under ``directory``, keyed by path."""
    return {
        str(path): path.read_bytes()
        for path in sorted(Path(directory.removeprefix("file:")).rglob("*.parquet"))
    }


def inject_failure(df: DataFrame, ticker: str) -> DataFrame:
    """Return ``df`` with an ``open`` column that raises an error when evaluated for ``ticker``."""
    return df.withColumn(
        "open",
        when(col("ticker") == ticker, raise_error("stopped")).otherwise(col("open")),
    )


def stop(*_args, **_kwargs):
    """Simulate a process crash when patched in place of a step."""
    raise InterruptedError
