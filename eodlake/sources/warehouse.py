"""The gold tier: the append-only warehouse table and its supporting tables."""

from abc import ABC, abstractmethod
from collections.abc import Collection, Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import approx_count_distinct, col, count, trunc, xxhash64
from pyspark.sql.types import DateType, StringType

from eodlake.functions.dates import load_day_partition
from eodlake.operators.selection import select_max_per_key
from eodlake.schemas import (
    BAR_KEY,
    GOLD_SCHEMA,
    SILVER_SCHEMA,
    VERSION_ORDER,
    build_schema,
)
from eodlake.sources.catalog import CatalogTable


class BarSink(Protocol):
    """A table to which a load can be published."""

    name: str

    def append(self, df: DataFrame) -> int:
        """Append bars in the gold schema and return the number of rows written."""


def select_warehouse_columns(bars: DataFrame) -> DataFrame:
    """Select the eight gold columns under their upper-case warehouse names, with TICKER first."""
    return bars.select(*(col(name).alias(name.upper()) for name in GOLD_SCHEMA.names))


class Warehouse(CatalogTable):
    """All published bars, partitioned by load day so a load can be validated or deleted without a full scan."""

    schema = GOLD_SCHEMA
    partition_name = "load_day"
    order = BAR_KEY

    def partition_value(self) -> Column:
        return load_day_partition()


class MergeOnReadTable(CatalogTable, ABC):
    """A table keyed by ``order``, stored as appended changes that ``read`` merges into one row per key.

    An update writes only the changed rows, and appending the same change twice does not affect the result.
    """

    @abstractmethod
    def folded(self, changes: DataFrame) -> DataFrame:
        """Merge changes into one row per key. Merging a subset of the changes first must give the same result."""

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        return self.folded(super().read(partitions))

    def compact(self) -> None:
        """Rewrite partitions that would shrink by at least half, so compaction never writes more than was appended."""
        by_partition = super().read().groupBy(self.partition_value().alias("partition"))
        versions_per_key = by_partition.agg(
            (count("*") / approx_count_distinct(xxhash64(*self.order))).alias(
                "versions"
            )
        )
        if partitions := [
            row.partition
            for row in versions_per_key.filter(col("versions") >= 2).collect()
        ]:
            self.replace_partitions(self.read(partitions))


class MonthlyBars(CatalogTable):
    """Bars partitioned by month, so updates to recent bars do not touch older history."""

    partition_name = "bar_month"
    order = BAR_KEY

    def partition_value(self) -> Column:
        return trunc("date", "month").cast("string")


class KeyedBars(MergeOnReadTable, MonthlyBars):
    """The latest silver row per ticker and date, ranked by ``load_date`` and then ``VERSION_ORDER``."""

    schema = SILVER_SCHEMA

    def folded(self, changes: DataFrame) -> DataFrame:
        return select_max_per_key(changes, BAR_KEY, ["load_date", *VERSION_ORDER])


class CurrentBars(MonthlyBars):
    """The current version of every bar, with the ``action`` that produced it."""

    schema = build_schema(GOLD_SCHEMA, action=StringType())


class LoadedBars(CatalogTable):
    """Published bars with their load date."""

    schema = build_schema(GOLD_SCHEMA, load_date=DateType())
    partition_name = "load_date"
    order = BAR_KEY


class Quarantine(CatalogTable):
    """Silver rows that were not published, with the rejection ``reason``."""

    schema = build_schema(SILVER_SCHEMA, reason=StringType())
    partition_name = "load_date"
    order = BAR_KEY


@dataclass(frozen=True)
class JdbcWarehouse:
    """The warehouse table in an external database, written over at most ``connections`` concurrent connections.

    Each task commits independently, so a failed append can leave a partial write in the table.
    Spark always quotes column names, so they must match how the database stores unquoted identifiers: upper
    case by default, as in the SQL standard, or lower case with ``lower_case``, as in PostgreSQL.
    """

    url: str = field(repr=False)
    name: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 16
    lower_case: bool = False

    def append(self, df: DataFrame) -> int:
        """Append bars in the gold schema and return the number of rows written."""
        write_metrics = Observation()
        output_df = (
            df.select(*GOLD_SCHEMA.names)
            if self.lower_case
            else select_warehouse_columns(df)
        )
        observed_df = output_df.repartition(self.connections).observe(
            write_metrics, count("*").alias("rows")
        )
        observed_df.write.jdbc(
            self.url, self.name, mode="append", properties=dict(self.properties)
        )
        return write_metrics.get["rows"]
