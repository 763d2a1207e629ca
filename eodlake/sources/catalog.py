"""Partitioned Parquet tables in the session catalog that remain readable during rewrites."""

from collections.abc import Callable, Collection
from dataclasses import dataclass
from functools import cached_property
from typing import ClassVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from eodlake.errors import LakeError, PublishError
from eodlake.operators.ordering import sort_by_keys
from eodlake.sources import files


@dataclass(frozen=True)
class CatalogTable:
    """A catalog table with uppercase column names, created on first use, optionally at ``location``.

    Subclasses define the ``schema``, the partitioning and the sort ``order`` within each file. The partition
    count must be small enough to list on the driver, such as one partition per day.

    Rewrites are copy-on-write: data is staged in a new directory under ``_rewrites``, and the catalog is updated
    once the write completes. Old files are never modified or removed, so running queries keep their snapshot.
    Concurrent writers are not supported.
    """

    spark: SparkSession
    name: str
    location: str | None = None

    schema: ClassVar[StructType]
    partition_name: ClassVar[str]
    order: ClassVar[tuple[str, ...]] = ()

    @cached_property
    def folder(self) -> str:
        """The table location recorded in the catalog. The table must already exist."""
        return self._location_of()

    def partition_value(self) -> Column:
        """Return the partition expression. Override this if ``partition_name`` is not a column in the schema."""
        return col(self.partition_name)

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the whole table or the given ``partitions``, with lowercase column names."""
        if partitions is None:
            df = self._table()
        else:
            df = self._partitioned_table().filter(
                col(self._column).cast("string").isin(*partitions)
            )
        return df.select(*(col(name.upper()).alias(name) for name in self.schema.names))

    def partitions(self) -> list[str]:
        """List the table's partitions, including empty ones, using only catalog metadata."""
        self._partitioned_table()
        return self._known_partitions()

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the sorted, distinct partition values in ``df``."""
        return sorted(
            row[0]
            for row in df.select(self.partition_value().cast("string"))
            .distinct()
            .collect()
        )

    def append(self, df: DataFrame) -> int:
        """Append ``df`` and return the number of rows written. Also works on an existing unpartitioned table."""
        observation = Observation()
        columns = [name.upper() for name in self._table().columns]
        sorted_df = (
            self._as_stored(df).sortWithinPartitions(*self._sort_order).select(*columns)
        )
        sorted_df.observe(observation, F.count("*").alias("rows")).write.insertInto(
            self.name
        )
        self.spark.catalog.refreshTable(self.name)
        return observation.get["rows"]

    def recover_appends(self) -> None:
        """Register partitions left by an append that wrote its files but failed before updating the catalog.

        Jobs that depend on the table's contents must call this first, since the next append would expose those files.
        """
        self._partitioned_table()
        self._add_stored_partitions()

    def replace_partitions(
        self, df: DataFrame, also: Collection[str] = ()
    ) -> DataFrame:
        """Overwrite each partition in ``df`` atomically, and truncate any other partitions listed in ``also``.

        Returns the rows read back from the new files, which retain any columns outside the table schema.
        """
        rewrite_dir, staged_df = self._write_aside(df, also)
        self._apply(rewrite_dir)
        return staged_df

    def replace_together(
        self, df: DataFrame, also: Collection[str], expected_count: int
    ) -> None:
        """Like ``replace_partitions``, but all-or-nothing, and committed only if ``expected_count`` rows were written.

        If the job fails partway through the commit, the next table access first applies the remaining partitions.
        """
        rewrite_dir, staged_df = self._write_aside(df, also)
        if (count := staged_df.count()) != expected_count:
            raise PublishError(
                f"Wrote {count} rows for {self.name} instead of {expected_count}"
            )
        files.touch(self.spark, f"{rewrite_dir}/_DECIDED")
        self._apply(rewrite_dir)

    def merge(
        self, changes: DataFrame, merge_fn: Callable[[DataFrame, DataFrame], DataFrame]
    ) -> None:
        """Overwrite the affected partitions with ``merge_fn(existing_rows, changes)``. No other partitions are read."""
        if affected_partitions := self.partitions_of(changes):
            self.replace_partitions(
                merge_fn(self.read(affected_partitions), changes),
                also=affected_partitions,
            )

    def retired_folders(self) -> list[str]:
        """List unreferenced partition directories. They are safe to delete once no query or writer is running."""
        active_paths = {
            self._location_of(self._partition(value)) for value in self.partitions()
        }
        parents = [self.folder, *self._rewrites()]
        all_paths = [
            f"{parent}/{self._column}={value}"
            for parent in parents
            for value in files.list_partition_values(self.spark, parent, self._column)
        ]
        return [path for path in all_paths if path not in active_paths]

    @property
    def _column(self) -> str:
        return self.partition_name.upper()

    @property
    def _sort_order(self) -> list[str]:
        return [self._column, *map(str.upper, self.order)]

    def _as_stored(self, df: DataFrame) -> DataFrame:
        output_df = df.withColumn(self.partition_name, self.partition_value())
        return output_df.toDF(*map(str.upper, output_df.columns))

    def _write_aside(
        self, df: DataFrame, also: Collection[str]
    ) -> tuple[str, DataFrame]:
        """Stage ``df`` in a new rewrite directory and return its path and the staged rows.

        Range partitioning gives a small table partition one file and spreads a large one across many tasks.
        """
        self._partitioned_table()
        last_version = max(
            (int(path.rpartition("/")[2]) for path in self._rewrites()), default=0
        )
        rewrite_dir = f"{self.folder}/_rewrites/{last_version + 1:08d}"
        sorted_df = sort_by_keys(self._as_stored(df), *self._sort_order)
        sorted_df.write.partitionBy(self._column).parquet(rewrite_dir)
        for value in set(also).difference(
            files.list_partition_values(self.spark, rewrite_dir, self._column)
        ):
            files.touch(self.spark, f"{rewrite_dir}/{self._column}={value}/_EMPTY")
        staged_df = self.spark.read.schema(sorted_df.schema).parquet(rewrite_dir)
        return rewrite_dir, staged_df.select(
            *(col(name.upper()).alias(name) for name in df.columns)
        )

    def _table(self) -> DataFrame:
        if not self.spark.catalog.tableExists(self.name):
            self._create()
        for rewrite_dir in self._rewrites()[-1:]:
            if not files.exists(self.spark, f"{rewrite_dir}/_APPLIED") and files.exists(
                self.spark, f"{rewrite_dir}/_DECIDED"
            ):
                self._apply(rewrite_dir)
        return self.spark.table(self.name)

    def _partitioned_table(self) -> DataFrame:
        df = self._table()
        if self._column not in map(str.upper, df.columns):
            raise LakeError(
                f"{self.name} only takes appends, as it is not partitioned by {self._column}"
            )
        return df

    def _create(self) -> None:
        """Create the table and recover any partitions at its location, e.g. from a session without a metastore."""
        column_types = {
            field.name.upper(): field.dataType.simpleString() for field in self.schema
        }
        column_types.setdefault(self._column, "string")
        columns_ddl = ", ".join(
            f"`{name}` {dtype}" for name, dtype in column_types.items()
        )
        # Qualify the path: unlike other paths, a relative LOCATION is resolved against the database directory.
        location_sql = (
            f"LOCATION {_quote_sql_string(files.qualified(self.spark, self.location))}"
            if self.location
            else ""
        )
        location_existed = self.location and files.exists(self.spark, self.location)
        self.spark.sql(
            f"CREATE TABLE {self.name} ({columns_ddl}) USING parquet PARTITIONED BY ({self._column}) {location_sql}"
        )
        if location_existed:
            self._add_stored_partitions()
            for rewrite_dir in self._rewrites():
                if files.exists(self.spark, f"{rewrite_dir}/_APPLIED"):
                    self._point_at(rewrite_dir)

    def _apply(self, rewrite_dir: str) -> None:
        self._point_at(rewrite_dir)
        files.touch(self.spark, f"{rewrite_dir}/_APPLIED")

    def _point_at(self, rewrite_dir: str) -> None:
        registered = set(self._known_partitions())
        add_clauses = []
        for value in files.list_partition_values(self.spark, rewrite_dir, self._column):
            partition_spec = self._partition(value)
            location_sql = (
                f"LOCATION {_quote_sql_string(f'{rewrite_dir}/{self._column}={value}')}"
            )
            if value in registered:
                self.spark.sql(
                    f"ALTER TABLE {self.name} {partition_spec} SET {location_sql}"
                )
            else:
                add_clauses.append(f"{partition_spec} {location_sql}")
        if add_clauses:
            self.spark.sql(f"ALTER TABLE {self.name} ADD {' '.join(add_clauses)}")
        self.spark.catalog.refreshTable(self.name)

    def _known_partitions(self) -> list[str]:
        return sorted(
            row[0].split("=")[1]
            for row in self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        )

    def _add_stored_partitions(self) -> None:
        discovered = set(
            files.list_partition_values(self.spark, self.folder, self._column)
        )
        if unregistered := discovered.difference(self._known_partitions()):
            self.spark.sql(
                f"ALTER TABLE {self.name} ADD {' '.join(map(self._partition, unregistered))}"
            )
            self.spark.catalog.refreshTable(self.name)

    def _partition(self, value: str) -> str:
        return f"PARTITION ({self._column} = {_quote_sql_string(value)})"

    def _location_of(self, partition_spec: str = "") -> str:
        """Look up the location of the table, or of one partition, in the catalog."""
        details = self.spark.sql(
            f"DESCRIBE TABLE EXTENDED {self.name} {partition_spec}"
        ).collect()
        return files.qualified(
            self.spark,
            next(row.data_type for row in details if row.col_name == "Location"),
        )

    def _rewrites(self) -> list[str]:
        """List all rewrite directories, oldest first."""
        parent = f"{self.folder}/_rewrites"
        return [
            f"{parent}/{name}"
            for name in files.list_child_names(self.spark, parent)
            if name.isdecimal()
        ]


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
