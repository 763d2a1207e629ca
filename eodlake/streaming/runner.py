"""Helpers for starting streaming queries and writing micro-batches idempotently."""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import LongType, StructType

from eodlake.operators.joins import null_safe_anti_join, null_safe_semi_join
from eodlake.schemas import build_schema
from eodlake.sources import files
from eodlake.sources.folders import no_rows, partition_writer


@dataclass(frozen=True)
class StreamSettings:
    """A stream's checkpoint location and trigger interval, such as ``"1 minute"``.

    Without an interval, the stream processes all available data and then stops.
    """

    checkpoint: str
    every: str | None = None

    def writer(self, df: DataFrame) -> DataStreamWriter:
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        return df.writeStream.option("checkpointLocation", self.checkpoint).trigger(
            **trigger
        )

    def for_each_batch(
        self,
        df: DataFrame,
        handler: Callable[[DataFrame, int], None],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Start a stream that caches each micro-batch so ``handler`` can write many outputs without recomputing it."""

        def process_with_cache(batch_df: DataFrame, batch_id: int) -> None:
            batch_df.persist()
            try:
                handler(batch_df, batch_id)
            finally:
                batch_df.unpersist()

        return (
            self.writer(df)
            .outputMode(output_mode)
            .foreachBatch(process_with_cache)
            .start()
        )


def get_batch_key(batch_df: DataFrame, batch_id: int) -> str:
    """Return an idempotency key for the current micro-batch, stable across restarts and unique across streams."""
    return f"{batch_df.sparkSession.sparkContext.getLocalProperty('sql.streaming.queryId')}/{batch_id}"


@dataclass(frozen=True)
class BatchFolder:
    """A Parquet dataset partitioned by the optional ``partition`` column and then by batch ID."""

    spark: SparkSession
    root: str
    schema: StructType
    partition: str | None = None

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch without a shuffle, overwriting the output of any previous attempt."""
        partition_columns = [self.partition] if self.partition else []
        output_df = df.select(*self.schema.names, lit(batch_id).alias("batch"))
        partition_writer(output_df, *partition_columns, "batch").parquet(self.root)

    def read(self, partitions: Collection[str | date]) -> DataFrame:
        """Read the given partitions, including the ``batch`` column, without listing files in other partitions."""
        return self._scan([self._folder(value) for value in partitions])

    def add_unseen(
        self,
        df: DataFrame,
        keys: Sequence[str],
        partitions: Collection[str | date],
        batch_id: int,
    ) -> DataFrame:
        """Write and return the distinct rows whose keys no earlier micro-batch wrote to ``partitions``."""
        previous_df = self.read(partitions).filter(col("batch") < batch_id)
        self.write(
            null_safe_anti_join(
                df.select(*self.schema.names).distinct(),
                null_safe_semi_join(previous_df, df, keys),
                keys,
            ),
            batch_id,
        )
        return self._scan(
            [f"{self._folder(value)}/batch={batch_id}" for value in partitions]
        )

    def add_to_totals(
        self,
        deltas: DataFrame,
        keys: Sequence[str],
        partitions: Collection[str | date],
        batch_id: int,
    ) -> DataFrame:
        """Add ``deltas`` to the previous totals in ``partitions`` by ``keys``, then write and return the new totals."""
        previous_paths = []
        for partition_dir in map(self._folder, partitions):
            stored_ids = map(
                int, files.list_partition_values(self.spark, partition_dir, "batch")
            )
            previous_paths.append(
                f"{partition_dir}/batch={max((stored_id for stored_id in stored_ids if stored_id < batch_id), default=-1)}"
            )
        sum_exprs = (
            coalesce(F.sum(name), lit(0)).alias(name)
            for name in self.schema.names
            if name not in keys
        )
        combined_df = self._scan(previous_paths).unionByName(
            deltas, allowMissingColumns=True
        )
        self.write(combined_df.groupBy(*keys).agg(*sum_exprs), batch_id)
        return self._scan(
            [f"{self._folder(value)}/batch={batch_id}" for value in partitions]
        )

    def _folder(self, value: str | date) -> str:
        return f"{self.root}/{self.partition}={value}"

    def _scan(self, paths: list[str]) -> DataFrame:
        schema = build_schema(self.schema, batch=LongType())
        if existing_paths := [path for path in paths if files.exists(self.spark, path)]:
            return (
                self.spark.read.schema(schema)
                .option("basePath", self.root)
                .parquet(*existing_paths)
                .select(*schema.names)
            )
        return no_rows(self.spark, schema)
