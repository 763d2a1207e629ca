"""Bronze layer: raw bars partitioned as ``ticker=T/load_date=D``, with one manifest per load date."""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from urllib.parse import quote, unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    posexplode,
    regexp_replace,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import DataType, DoubleType, StringType, StructType

from eodlake.errors import NoDataError
from eodlake.operators.feed import make_unique_name
from eodlake.operators.joins import SIDE_TABLE_BYTES, lookup
from eodlake.schemas import (
    BRONZE_SCHEMA,
    MANIFEST_SCHEMA,
    MANIFEST_SYMBOL_SCHEMA,
    build_schema,
)
from eodlake.sources import files, symbol_folders
from eodlake.sources.folders import batched_listing, no_rows, partition_writer
from eodlake.workspace import materialize_as_parquet

# Roughly 200 years of daily bars.
SINGLE_FILE_ROWS = 50_000
# Spark keeps its file index on the driver, so above this file count the executors list and read the files instead.
INDEXED_FILES = 1_000

_PARTITION_COLUMNS = ("ticker", "load_date")
# A rerun into an expired partition has a different load_ts, so its rows are not treated as expired.
_EXPIRY_KEY = (*_PARTITION_COLUMNS, "load_ts")

# Name of the stock_splits column in files landed directly from the provider.
_PROVIDER_SPLITS_COLUMN = "Stock Splits"


@dataclass(frozen=True)
class Bronze:
    """The bronze layer under ``bucket/prefix``, where ``bucket`` is a path or URI accessible to Spark and pyarrow.

    Metadata is stored in underscore-prefixed directories, which data scans ignore.
    """

    spark: SparkSession
    bucket: str
    prefix: str = "raw/eod"

    @property
    def root(self) -> str:
        return f"{self.bucket}/{self.prefix}"

    @property
    def manifest_root(self) -> str:
        return f"{self.root}/_manifests"

    def schema(self) -> StructType:
        """Return the base schema followed by the extra columns registered by any load."""
        entries = (
            name.split("=")
            for name in files.list_child_names(self.spark, f"{self.root}/_columns")
        )
        return build_schema(
            BRONZE_SCHEMA,
            **{name: DataType.fromDDL(unquote(dtype)) for name, dtype in entries},
        )

    def write(self, bars: DataFrame, row_counts: DataFrame | None = None) -> None:
        """Write ``bars`` with all their columns, overwriting each (ticker, load_date) partition they contain.

        Passing ``row_counts`` (ticker, load_date, bars) avoids an extra scan to find partitions too large for one task.
        Executors write new partitions directly. Only existing partitions go through Spark's dynamic overwrite.
        """
        row_counts = (
            bars.groupBy(*_PARTITION_COLUMNS).agg(count("*").alias("bars"))
            if row_counts is None
            else row_counts
        )
        overwrite_df = symbol_folders.write_new_partitions(
            _salt_large_partitions(self._registered(bars), row_counts), self._address
        )
        partition_writer(overwrite_df, *_PARTITION_COLUMNS).parquet(self.root)

    def read(
        self, load_date: date | None = None, columns: Sequence[str] | None = None
    ) -> DataFrame:
        """Read the unexpired bars for one load date, or for all loads by default.

        Pass ``load_date`` and ``columns`` here: above ``INDEXED_FILES`` files, later filters are not pushed down.
        The schema is explicit because partition type inference would parse the ticker 0050 as the number 50.
        """
        schema = StructType(
            [
                field
                for field in self.schema()
                if columns is None or field.name in {*columns, *_EXPIRY_KEY}
            ]
        )
        if load_date is None and not symbol_folders.exceeds_file_count(
            self.spark, self._address, INDEXED_FILES
        ):
            df = _restore_empty_tickers(
                self._scan("parquet", self._as_stored(), self.root, self.root)
            )
        else:
            partitions = symbol_folders.list_load_partitions(
                self.spark, self._address, load_date
            )
            df = symbol_folders.read_partitions(partitions, self._address, schema)
        if files.exists(self.spark, self._expiry_list):
            df = lookup(
                df, self._expired(), _EXPIRY_KEY, spread="date", how="left_anti"
            )
        return df.select(*(columns or schema.names))

    def latest_load(self) -> date | None:
        """Return the latest load date across all symbols using a distributed listing, or None if there are no files."""
        return symbol_folders.latest_load(self.spark, self._address)

    def stream(self, max_files: int | None = None) -> DataFrame:
        """Stream bars as they land, in micro-batches of up to ``max_files`` files.

        The ``file`` column holds each row's source path. A rerun's files arrive as new files, and the files they
        replace no longer exist.
        """
        options = {"maxFilesPerTrigger": max_files} if max_files else {}
        reader = self.spark.readStream.schema(self._as_stored()).options(
            ignoreMissingFiles=True, **options
        )
        return _restore_empty_tickers(
            reader.parquet(self.root).withColumn("file", col("_metadata.file_path"))
        )

    def expire(self, partitions: DataFrame) -> None:
        """Soft-delete the current rows of ``partitions`` (ticker, load_date). No files are modified or removed."""
        runs = self._files_in(partitions).join(
            self._expired(), list(_EXPIRY_KEY), "left_anti"
        )
        runs.select(*_EXPIRY_KEY).distinct().write.mode("append").parquet(
            self._expiry_list
        )

    def retired_files(self) -> DataFrame:
        """Return the ``path`` of every expired file that still exists."""
        expired = self._expired()
        return (
            self._files_in(expired)
            .join(expired, list(_EXPIRY_KEY), "left_semi")
            .select("path")
            .distinct()
        )

    def write_manifests(
        self, manifests: DataFrame, symbols: DataFrame | None = None
    ) -> None:
        """Write each load date's manifest as JSON, overwriting any existing one.

        A manifest either embeds its ``tickers`` and ``uploaded`` lists or references ``symbols`` (load_date, pos,
        ticker, uploaded). In the latter case, ``symbols`` is written first, as a Parquet table in a new directory.
        """
        metadata = {
            "interval": col("bar_interval"),
            "bucket": lit(self.bucket),
            "prefix": lit(self.prefix),
        }
        if symbols is not None:
            symbols_dir = f"_symbols/{uuid.uuid4().hex}"
            sorted_df = symbols.select(
                *MANIFEST_SYMBOL_SCHEMA.names
            ).sortWithinPartitions("load_date", "pos")
            sorted_df.write.parquet(f"{self.manifest_root}/{symbols_dir}")
            metadata["symbol_table"] = lit(symbols_dir)
        enriched_df = manifests.withColumns(metadata)
        exprs = (
            col(field.name) if field.name in enriched_df.columns else lit(None)
            for field in MANIFEST_SCHEMA
        )
        documents = enriched_df.select(
            *(
                expr.cast(field.dataType).alias(field.name)
                for expr, field in zip(exprs, MANIFEST_SCHEMA)
            )
        )
        partition_writer(documents, "load_date").option(
            "ignoreNullFields", "true"
        ).json(self.manifest_root)

    def read_manifests(self) -> DataFrame:
        """Read the manifests for all load dates."""
        return self._scan(
            "json",
            MANIFEST_SCHEMA,
            self.manifest_root,
            f"{self.manifest_root}/load_date=*",
        )

    def manifest_symbols(self, load_date: date) -> DataFrame:
        """Return (pos, ticker, uploaded) for a load date, from its manifest's symbol table or embedded lists."""
        manifest = self.read_manifests().filter(col("load_date") == load_date)
        for (symbols_dir,) in manifest.select("symbol_table").dropna().collect():
            symbols = self.spark.read.schema(MANIFEST_SYMBOL_SCHEMA).parquet(
                f"{self.manifest_root}/{symbols_dir}"
            )
            return symbols.filter(col("load_date") == load_date).drop("load_date")
        requested = manifest.select(posexplode("tickers").alias("pos", "ticker"))
        uploaded = manifest.select(
            explode("uploaded").alias("ticker"), lit(True).alias("uploaded")
        )
        joined_df = requested.join(uploaded, "ticker", "left").fillna(False, "uploaded")
        return joined_df.select(
            (col("pos").cast("bigint") + 1).alias("pos"), "ticker", "uploaded"
        )

    def write_default_symbols(self, defaults: DataFrame) -> None:
        """Write the default list (pos, ticker) for runs that specify no symbols. Earlier versions are retained."""
        version = max(self._default_lists(), default=0) + 1
        defaults.select("pos", "ticker").write.parquet(
            f"{self.root}/_default_symbols/list={version}"
        )

    def default_symbols(self) -> DataFrame:
        """Read the latest fully written version of the default symbol list."""
        for version in sorted(self._default_lists(), reverse=True):
            if files.exists(
                self.spark, f"{self.root}/_default_symbols/list={version}/_SUCCESS"
            ):
                return self.spark.read.parquet(
                    f"{self.root}/_default_symbols/list={version}"
                )
        raise NoDataError(f"No symbols were named, and {self.root} has no default list")

    @property
    def _address(self) -> str:
        return files.qualified(self.spark, self.root)

    @property
    def _expiry_list(self) -> str:
        return f"{self.root}/_expired/runs"

    def _expired(self) -> DataFrame:
        schema = StructType([BRONZE_SCHEMA[name] for name in _EXPIRY_KEY])
        return self._scan("parquet", schema, self._expiry_list, self._expiry_list)

    def _files_in(self, partitions: DataFrame) -> DataFrame:
        """Return (ticker, load_date, load_ts, path) for the runs in ``partitions``, without opening other files."""
        matched_df = symbol_folders.list_load_partitions(
            self.spark, self._address
        ).join(partitions, list(_PARTITION_COLUMNS), "left_semi")
        schema = StructType([BRONZE_SCHEMA[name] for name in _EXPIRY_KEY]).add(
            symbol_folders.FILE_COLUMN, StringType()
        )
        runs = symbol_folders.read_partitions(
            matched_df, self._address, schema
        ).distinct()
        # Normalize file URIs, since Hadoop omits the "//" when the host is empty.
        return runs.select(
            *_EXPIRY_KEY,
            regexp_replace(symbol_folders.FILE_COLUMN, "^file:/+", "file:///").alias(
                "path"
            ),
        )

    def _default_lists(self) -> list[int]:
        return list(
            map(
                int,
                files.list_partition_values(
                    self.spark, f"{self.root}/_default_symbols", "list"
                ),
            )
        )

    def _as_stored(self) -> StructType:
        return build_schema(self.schema(), **{_PROVIDER_SPLITS_COLUMN: DoubleType()})

    def _registered(self, bars: DataFrame) -> DataFrame:
        """Register extra columns and conform ``bars`` to the schema. A type conflict gets a numbered column name."""
        known_types = {
            field.name: field.dataType.simpleString() for field in self.schema()
        }
        extra_columns = {}
        for name, dtype in bars.drop(*BRONZE_SCHEMA.names).dtypes:
            reserved = {
                column for column in known_types if known_types[column] != dtype
            }.union(bars.drop(name).columns, extra_columns)
            stored_name = make_unique_name(name, reserved)
            files.touch(
                self.spark,
                f"{self.root}/_columns/{stored_name}={quote(dtype, safe='')}",
            )
            extra_columns[stored_name] = col(name).alias(stored_name)
        return bars.select(
            *(col(field.name).cast(field.dataType) for field in BRONZE_SCHEMA),
            *extra_columns.values(),
        )

    def _scan(
        self, file_format: str, schema: StructType, base: str, path: str
    ) -> DataFrame:
        try:
            with batched_listing(self.spark):
                return self.spark.read.load(
                    path, format=file_format, schema=schema, basePath=base
                )
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return no_rows(self.spark, schema)


def _salt_large_partitions(bars: DataFrame, row_counts: DataFrame) -> DataFrame:
    """Add a ``_piece`` salt column, set for rows in oversized partitions and null otherwise."""
    num_salts = ceil(col("bars") / SINGLE_FILE_ROWS).alias("_pieces")
    oversized_df = row_counts.select(*_PARTITION_COLUMNS, num_salts).filter(
        col("_pieces") > 1
    )
    if oversized_df.isEmpty():
        return bars.withColumn("_piece", lit(None).cast("bigint"))
    oversized_df = materialize_as_parquet(oversized_df, "outsized-folders")
    joined_df = lookup(
        bars,
        oversized_df,
        _PARTITION_COLUMNS,
        spread="date",
        how="left",
        broadcast_bytes=SIDE_TABLE_BYTES,
    )
    return joined_df.withColumn(
        "_piece", pmod(xxhash64("date", spark_partition_id()), "_pieces")
    ).drop("_pieces")


def _restore_empty_tickers(df: DataFrame) -> DataFrame:
    """Replace null tickers with empty strings and coalesce the provider's splits column into ``stock_splits``.

    Partition paths cannot distinguish an empty ticker from null, and bronze has no null tickers.
    """
    exprs = {
        "ticker": coalesce("ticker", lit("")),
        "stock_splits": coalesce("stock_splits", _PROVIDER_SPLITS_COLUMN),
    }
    return df.withColumns(exprs).drop(_PROVIDER_SPLITS_COLUMN)
