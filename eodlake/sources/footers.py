"""The columns that each Parquet file really has. A scan takes its schema from one file, and fills gaps with nulls."""

from collections.abc import Iterator
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    bool_and,
    input_file_name,
    when,
)

from eodlake.schemas import REQUIRED_COLUMNS
from eodlake.sources.task_files import resolve_filesystem


def find_missing_columns(scan: DataFrame) -> DataFrame:
    """Per load_date of a Parquet ``scan``: the required columns that are ``missing`` from any file with its rows."""

    def read_footers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = (
                resolve_filesystem(unquote(address))
                for address in batch["file"].to_pylist()
            )
            names = [
                pq.read_schema(path, filesystem=system).names for system, path in places
            ]
            yield pa.record_batch(
                {
                    "load_date": batch["load_date"],
                    "names": pa.array(names, pa.list_(pa.string())),
                }
            )

    stored = scan.select("load_date", input_file_name().alias("file")).distinct()
    missing = (
        when(~bool_and(array_contains("names", name)), name)
        for name in REQUIRED_COLUMNS
    )
    footers = stored.mapInArrow(read_footers, "load_date date, names array<string>")
    return footers.groupBy("load_date").agg(
        array_compact(array(*missing)).alias("missing")
    )


def with_common_columns(scan: DataFrame) -> DataFrame:
    """A Parquet ``scan`` with an inferred schema, less the required columns that only some of its files have."""
    if len(scan.inputFiles()) < 2:
        return scan
    return scan.drop(
        *{
            name
            for load in find_missing_columns(scan).collect()
            for name in load.missing
        }
    )
