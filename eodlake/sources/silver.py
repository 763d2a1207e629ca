"""Silver layer: daily bars stored as Parquet, partitioned by load date."""

import logging
from collections.abc import Callable, Collection
from dataclasses import dataclass
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, count
from pyspark.sql.types import StructType

from eodlake.errors import LakeError, NoDataError, ValidationError
from eodlake.operators.checks import get_missing_columns_error
from eodlake.operators.curation import list_load_dates
from eodlake.operators.ordering import sort_by_keys
from eodlake.schemas import BAR_KEY, REQUIRED_COLUMNS, SILVER_SCHEMA
from eodlake.sources import files
from eodlake.sources.folders import folder_date, no_rows, partition_writer
from eodlake.sources.footers import find_missing_columns, with_common_columns

log = logging.getLogger(__name__)

_FILE_LISTING_SCHEMA = "path string, modificationTime timestamp, length long, content binary, load_date date"


@dataclass(frozen=True)
class Silver:
    """The silver layer under ``bucket/prefix``. Supports batch and streaming writers, but only one at a time.

    A write creates a ``_started/load_date=D`` marker before modifying a partition, and a ``_SUCCESS`` marker
    inside the partition afterwards. Directory renames are not atomic on object stores, so a partition with
    only the first marker may be partially written.
    """

    spark: SparkSession
    bucket: str
    prefix: str = "curated/eod"

    @property
    def root(self) -> str:
        return f"{self.bucket}/{self.prefix}"

    def write(self, bars: DataFrame, loads: Collection[date] | None = None) -> None:
        """Overwrite the partitions for ``loads`` with ``bars``, sorted by ticker and date.

        ``loads`` defaults to the load dates in ``bars`` and must include them all. Loads with no bars are truncated.
        """
        self._finish_exchange()
        loads = list_load_dates(bars) if loads is None else loads
        for load_date in loads:
            files.touch(self.spark, f"{self.root}/_started/load_date={load_date}")
        observation = Observation()
        sorted_df = sort_by_keys(bars, "load_date", *BAR_KEY).observe(
            observation, collect_set("load_date").alias("loads")
        )
        partition_writer(sorted_df, "load_date").parquet(self.root)
        for load_date in set(loads).difference(observation.get["loads"]):
            log.warning(
                "The load of %s has no bars, so its partition is now empty", load_date
            )
            bars.drop("load_date").limit(0).write.mode("overwrite").parquet(
                self._folder(load_date)
            )
        for load_date in loads:
            files.touch(self.spark, f"{self._folder(load_date)}/_SUCCESS")

    def append_once(
        self, idempotency_key: str, get_bars: Callable[[], DataFrame]
    ) -> None:
        """Append the rows returned by ``get_bars`` exactly once per ``idempotency_key``.

        Files are staged and then moved into place one by one. Once staging completes, a retry only moves the
        remaining files, regardless of what has happened to the files already moved.
        """
        self._finish_exchange()
        staging_dir = f"{self.root}/_appends/{idempotency_key}"
        if not files.exists(self.spark, f"{staging_dir}/_WRITTEN"):
            get_bars().select(*SILVER_SCHEMA.names).write.mode("overwrite").partitionBy(
                "load_date"
            ).parquet(staging_dir)
            files.touch(self.spark, f"{staging_dir}/_WRITTEN")
        for load_date in files.list_partition_values(
            self.spark, staging_dir, "load_date"
        ):
            for name in files.list_child_names(
                self.spark, f"{staging_dir}/load_date={load_date}"
            ):
                if not files.exists(
                    self.spark, target := f"{self._folder(load_date)}/{name}"
                ):
                    files.move(
                        self.spark,
                        f"{staging_dir}/load_date={load_date}/{name}",
                        target,
                    )

    def rewrite(
        self,
        load_date: date,
        transform: Callable[[DataFrame], DataFrame] | None = None,
        max_files: int | None = None,
    ) -> None:
        """Rewrite a partition sorted by ticker and date, applying ``transform`` first if given.

        The new directory is staged and then swapped with the old one, which is retained under ``retired_folders``.
        A partition missing a required column is rejected, since rewriting it would mask the problem.
        """
        df = self.read_as_stored(load_date)
        if error := get_missing_columns_error(df):
            raise ValidationError(f"{error} (load of {load_date})")
        df = transform(df) if transform else df
        rewrite_dir = f"{self.root}/_rewrites/{max(self._rewrites(), default=0) + 1}"
        name = f"load_date={load_date}"
        sorted_df = sort_by_keys(
            df.select(*REQUIRED_COLUMNS), *BAR_KEY, partitions=max_files
        )
        sorted_df.write.option("maxRecordsPerFile", 0).parquet(
            f"{rewrite_dir}/new/{name}"
        )
        files.touch(self.spark, f"{rewrite_dir}/new/{name}/_SUCCESS")
        files.move(self.spark, self._folder(load_date), f"{rewrite_dir}/old/{name}")
        self._finish_exchange()

    def read(
        self, schema: StructType = SILVER_SCHEMA, loads: Collection[date] | None = None
    ) -> DataFrame:
        """Read all bars, or only the given ``loads`` without listing the files in other partitions."""
        load_dates = [
            load_date
            for load_date in self._listed()
            if loads is None or load_date in loads
        ]
        return self._scan(load_dates, schema).select(*schema.names)

    def read_finished(self) -> DataFrame:
        """Read all completed loads, logging and skipping any load with a file that is missing a required column."""
        load_dates = self.finished_loads()
        for load_date, missing in find_missing_columns(
            self._scan(load_dates, SILVER_SCHEMA)
        ).collect():
            if missing:
                log.warning(
                    "Rejected the load of %s: Missing columns: %s", load_date, missing
                )
                load_dates.remove(load_date)
        return self._scan(load_dates, SILVER_SCHEMA).select(*SILVER_SCHEMA.names)

    def read_as_stored(self, load_date: date | None = None) -> DataFrame:
        """Read one load (the latest by default), dropping required columns that are missing from any of its files.

        With an explicit schema, a missing column would be read as nulls and incorrectly pass column validation.
        """
        load_dates = self._listed()
        load_date = load_date or max(load_dates, default=None)
        if load_date not in load_dates:
            raise NoDataError(
                f"No curated partitions found under {self.root} for {load_date or 'any load date'}"
            )
        if not self._is_finished(load_date):
            raise LakeError(
                f"The load of {load_date} may be half-written; curate it again"
            )
        return with_common_columns(self._scan([load_date]))

    def finished_loads(self) -> list[date]:
        """List the load dates of fully written partitions, oldest first, without reading any data."""
        return [
            load_date for load_date in self._listed() if self._is_finished(load_date)
        ]

    def partition_sizes(self) -> DataFrame:
        """Return (load_date, files, bytes) for each completed load with data files, using only file metadata."""
        listing = self._scan(
            self.finished_loads(),
            StructType.fromDDL(_FILE_LISTING_SCHEMA),
            "binaryFile",
        )
        return listing.groupBy("load_date").agg(
            count("*").alias("files"), F.sum("length").alias("bytes")
        )

    def retired_folders(self) -> list[str]:
        """List the directories left over from rewrites. They are safe to delete once no query or writer is running."""
        self._finish_exchange()
        return [
            f"{self.root}/_rewrites/{version}" for version in sorted(self._rewrites())
        ]

    def _finish_exchange(self) -> None:
        """Complete the latest partition swap if the old directory has already been moved out.

        After an interrupted rewrite, the next reader or writer performs this recovery.
        """
        rewrite_dir = f"{self.root}/_rewrites/{max(self._rewrites(), default=0)}"
        for name in files.list_child_names(self.spark, f"{rewrite_dir}/new"):
            if files.exists(self.spark, f"{rewrite_dir}/old/{name}"):
                files.move(
                    self.spark, f"{rewrite_dir}/new/{name}", f"{self.root}/{name}"
                )

    def _rewrites(self) -> list[int]:
        return list(
            map(int, files.list_child_names(self.spark, f"{self.root}/_rewrites"))
        )

    def _is_finished(self, load_date: date) -> bool:
        started = files.exists(
            self.spark, f"{self.root}/_started/load_date={load_date}"
        )
        return not started or files.exists(
            self.spark, f"{self._folder(load_date)}/_SUCCESS"
        )

    def _scan(
        self,
        loads: list[date],
        schema: StructType | None = None,
        file_format: str = "parquet",
    ) -> DataFrame:
        """Read ``loads`` by explicit partition path to avoid picking up unrelated directories."""
        if not loads:
            return no_rows(self.spark, schema or SILVER_SCHEMA)
        try:
            return self.spark.read.load(
                list(map(self._folder, loads)), file_format, schema, basePath=self.root
            )
        except AnalysisException as error:
            if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
            return no_rows(self.spark, SILVER_SCHEMA)

    def _folder(self, load_date: date | str) -> str:
        return f"{self.root}/load_date={load_date}"

    def _listed(self) -> list[date]:
        self._finish_exchange()
        return list(
            filter(
                None,
                map(
                    folder_date,
                    files.list_partition_values(self.spark, self.root, "load_date"),
                ),
            )
        )
