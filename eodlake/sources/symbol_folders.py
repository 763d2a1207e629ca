"""Write, list and read the per-symbol bronze partitions in parallel on the executors.

Spark's built-in writer and path globbing would visit all of these directories sequentially from a single process.
"""

import re
import uuid
from collections.abc import Iterator
from datetime import date
from functools import lru_cache
from itertools import chain, groupby, islice, pairwise
from operator import itemgetter
from urllib.parse import quote, unquote

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from eodlake.operators.feed import stored_name
from eodlake.operators.ordering import get_parallelism
from eodlake.sources.batches import coalesce_batches
from eodlake.sources.folders import folder_date
from eodlake.sources.task_files import (
    resolve_filesystem,
    list_visible_children,
    whole_file,
)

# The partition directory value that Spark uses for nulls and empty strings.
HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Optional column holding each row's source file URI, populated when the read schema includes it.
FILE_COLUMN = "_file"

# New files are buffered, then flushed once the buffer reaches this many files or rows.
_GROUP_FILES = 128
_GROUP_ROWS = 5_000

_SAFE_PARTITION_PATTERN = re.compile(
    r"ticker=[A-Za-z0-9._-]+/load_date=\d{4}-\d\d-\d\d"
)
_URI_SAFE_CHARS = "/:@!$&'()*+,;="
_LOAD_PARTITION_SCHEMA = pa.schema(
    {"ticker": pa.string(), "load_date": pa.date32(), "folder": pa.string()}
)


def write_new_partitions(bars: DataFrame, root: str) -> DataFrame:
    """Write one file for each partition that has no data yet, and return the remaining rows unwritten.

    Rows of split partitions (non-null ``_piece``) and of partitions whose paths need escaping are also returned.
    Writes are lazy and happen when the result is evaluated. A retried task overwrites the same files.
    """
    file_name = f"part-00000-{uuid.uuid4()}.parquet"
    columns = bars.drop("_piece").columns
    data_columns = [
        column for column in columns if column not in ("ticker", "load_date")
    ]

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base_path = resolve_filesystem(root)
        pending_files, pending_rows = {}, 0
        for partition_dir, chunks in groupby(
            _split_batches_by_partition(batches), itemgetter(0)
        ):
            if partition_dir is None or any(
                child.base_name != file_name
                for child in list_visible_children(fs, f"{base_path}/{partition_dir}")
            ):
                yield from (chunk.select(columns) for _, chunk in chunks)
                continue
            table = pa.Table.from_batches(
                chunk.select(data_columns) for _, chunk in chunks
            )
            pending_files[f"{base_path}/{partition_dir}/{file_name}"] = table
            pending_rows += len(table)
            if len(pending_files) >= _GROUP_FILES or pending_rows >= _GROUP_ROWS:
                _write_files(fs, pending_files)
                pending_files, pending_rows = {}, 0
        _write_files(fs, pending_files)

    return (
        bars.repartition(
            get_parallelism(bars.sparkSession), "ticker", "load_date", "_piece"
        )
        .sortWithinPartitions("ticker", "load_date", "date")
        .select(*columns, isnull("_piece").alias("_whole"))
        .mapInArrow(write_batches, bars.drop("_piece").schema.toNullable())
    )


def list_load_partitions(
    spark: SparkSession, root: str, load_date: date | None = None
) -> DataFrame:
    """List all partitions as (ticker, load_date, folder), or each symbol's expected partition for ``load_date``."""

    def list_partitions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base_path = resolve_filesystem(root)
        for symbol_dir in chain.from_iterable(
            batch["folder"].to_pylist() for batch in batches
        ):
            ticker = unquote(
                re.sub(f"^ticker=({HIVE_DEFAULT_PARTITION}$)?", "", symbol_dir)
            )
            loads = (
                {f"load_date={load_date}": load_date}
                if load_date
                else _list_symbol_loads(fs, f"{base_path}/{symbol_dir}")
            )
            partitions = [
                {"ticker": ticker, "load_date": day, "folder": f"{symbol_dir}/{name}"}
                for name, day in loads.items()
            ]
            yield pa.RecordBatch.from_pylist(partitions, _LOAD_PARTITION_SCHEMA)

    symbols_df = _list_symbol_partitions(spark, root)
    return symbols_df.mapInArrow(
        lambda batches: coalesce_batches(list_partitions(batches)),
        from_arrow_schema(_LOAD_PARTITION_SCHEMA),
    )


def read_partitions(
    partitions_df: DataFrame, root: str, schema: StructType
) -> DataFrame:
    """Read partitions from ``list_load_partitions`` using ``schema``, filling missing columns with nulls."""
    arrow_schema = to_arrow_schema(schema)

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base_path = resolve_filesystem(root)
        column_types = dict(zip(arrow_schema.names, arrow_schema.types))
        data_columns = tuple(
            name
            for name in column_types
            if name not in ("ticker", "load_date", FILE_COLUMN)
        )
        for ticker, load_date, partition_dir in chain.from_iterable(
            zip(*batch.to_pydict().values()) for batch in batches
        ):
            for file in list_visible_children(fs, f"{base_path}/{partition_dir}"):
                path_values = {"ticker": ticker, "load_date": load_date}
                if FILE_COLUMN in column_types:
                    path_values[FILE_COLUMN] = quote(
                        f"{root}/{partition_dir}/{file.base_name}", safe=_URI_SAFE_CHARS
                    )
                with fs.open_input_file(file.path) as source:
                    parquet_file = pq.ParquetFile(
                        source, coerce_int96_timestamp_unit="us", pre_buffer=False
                    )
                    names = _resolve_column_names(
                        tuple(parquet_file.schema_arrow.names), data_columns
                    )
                    for file_batch in parquet_file.iter_batches(
                        columns=list(names.values()), use_threads=False
                    ):
                        yield pa.RecordBatch.from_arrays(
                            list(
                                _conform_to_schema(
                                    file_batch, names, path_values, column_types
                                )
                            ),
                            schema=arrow_schema,
                        )

    repartitioned_df = partitions_df.select(*_LOAD_PARTITION_SCHEMA.names).repartition(
        get_parallelism(partitions_df.sparkSession), "folder"
    )
    return repartitioned_df.mapInArrow(
        lambda batches: coalesce_batches(read_files(batches)), schema
    )


def exceeds_file_count(spark: SparkSession, root: str, count: int) -> bool:
    """Return whether there are more than ``count`` files across all symbols. Listing stops once that is exceeded."""

    def check_file_count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base_path = resolve_filesystem(root)
        for _ in batches:
            symbol_dirs = (
                child.path
                for child in list_visible_children(fs, base_path)
                if child.base_name.startswith("ticker=")
            )
            partition_dirs = (
                f"{symbol_dir}/{load_dir}"
                for symbol_dir in symbol_dirs
                for load_dir in _list_symbol_loads(fs, symbol_dir)
            )
            data_files = chain.from_iterable(
                list_visible_children(fs, partition_dir)
                for partition_dir in partition_dirs
            )
            yield pa.record_batch(
                {"more": [next(islice(data_files, count, None), None) is not None]}
            )

    return (
        spark.range(1, numPartitions=1)
        .mapInArrow(check_file_count, "more boolean")
        .collect()[0]
        .more
    )


def latest_load(spark: SparkSession, root: str) -> date | None:
    """Return the latest load date that has a file. Only partitions newer than the running maximum are listed."""

    def find_latest_date(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (fs, base_path), latest = resolve_filesystem(root), None
        for symbol_dir in chain.from_iterable(
            batch["folder"].to_pylist() for batch in batches
        ):
            for load_dir in list_visible_children(fs, f"{base_path}/{symbol_dir}"):
                load_date = folder_date(load_dir.base_name.removeprefix("load_date="))
                if (
                    load_date
                    and (latest is None or load_date > latest)
                    and list_visible_children(fs, load_dir.path)
                ):
                    latest = load_date
        yield pa.record_batch({"load_date": pa.array([latest], pa.date32())})

    return (
        _list_symbol_partitions(spark, root)
        .mapInArrow(find_latest_date, "load_date date")
        .agg(F.max("load_date"))
        .first()[0]
    )


def _list_symbol_partitions(spark: SparkSession, root: str) -> DataFrame:
    def list_root(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _ in batches:
            names = [
                child.base_name
                for child in list_visible_children(*resolve_filesystem(root))
            ]
            yield pa.record_batch({"folder": pa.array(names, pa.string())})

    dirs_df = spark.range(1, numPartitions=1).mapInArrow(list_root, "folder string")
    return dirs_df.where(col("folder").startswith("ticker=")).repartition(
        get_parallelism(spark), "folder"
    )


def _list_symbol_loads(fs: FileSystem, symbol_dir: str) -> dict[str, date | None]:
    """Map a symbol's load directory names to their dates, skipping names that are not valid partitions."""
    names = (child.base_name for child in list_visible_children(fs, symbol_dir))
    load_dates = {
        name: folder_date(name.removeprefix("load_date="))
        for name in names
        if name.startswith("load_date=")
    }
    return {
        name: day
        for name, day in load_dates.items()
        if day or name == f"load_date={HIVE_DEFAULT_PARTITION}"
    }


def _split_batches_by_partition(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str | None, pa.RecordBatch]]:
    """Slice sorted batches into (partition path, rows). The path is None if split by ``_piece`` or needing escaping."""
    for batch in batches:
        run_ends = {
            end
            for key in ("ticker", "load_date")
            for end in pc.run_end_encode(batch[key]).run_ends.to_pylist()
        }
        offsets = [0, *sorted(run_ends)]
        first_rows = batch.select(["ticker", "load_date", "_whole"]).take(
            pa.array(offsets[:-1], pa.int64())
        )
        tickers, load_dates = (
            first_rows[key].cast(pa.string()).to_pylist()
            for key in ("ticker", "load_date")
        )
        for ticker, load_date, is_unsplit, (start, end) in zip(
            tickers, load_dates, first_rows["_whole"].to_pylist(), pairwise(offsets)
        ):
            partition_dir = f"ticker={ticker or ''}/load_date={load_date or ''}"
            yield (
                partition_dir
                if is_unsplit and _SAFE_PARTITION_PATTERN.fullmatch(partition_dir)
                else None
            ), batch[start:end]


def _write_files(fs: FileSystem, tables_by_path: dict[str, pa.Table]) -> None:
    """Encode all tables before writing any. For small files, interleaving the two steps uses far more CPU."""
    buffers = {path: _encode_parquet(table) for path, table in tables_by_path.items()}
    for path, buffer in buffers.items():
        with whole_file(fs, path, buffer_bytes=None) as stream:
            stream.write(buffer)


def _encode_parquet(table: pa.Table) -> pa.Buffer:
    """Encode as Parquet with statistics for ``date`` only, since bronze scans skip files by no other data column."""
    sink = pa.BufferOutputStream()
    pq.write_table(
        table,
        sink,
        store_schema=False,
        use_dictionary=["load_ts"],
        write_statistics=["date"],
    )
    return sink.getvalue()


@lru_cache(maxsize=256)
def _resolve_column_names(
    file_columns: tuple[str, ...], requested_columns: tuple[str, ...]
) -> dict[str, str]:
    """Map requested columns to their names in the file, omitting missing ones. Exact matches take precedence."""
    aliases = {
        normalize(name): name
        for normalize in (stored_name, str.lower, str)
        for name in file_columns
    }
    return {name: aliases[name] for name in requested_columns if name in aliases}


def _conform_to_schema(
    batch: pa.RecordBatch,
    names: dict[str, str],
    constants: dict[str, object],
    column_types: dict[str, pa.DataType],
) -> Iterator[pa.Array]:
    for name, data_type in column_types.items():
        if name in names:
            values = batch[names[name]]
            yield values if values.type == data_type else values.cast(data_type)
        else:
            yield pa.repeat(pa.scalar(constants.get(name), data_type), len(batch))
