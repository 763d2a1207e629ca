"""Stream bronze rows into silver as files land."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, isnull, lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, StringType

from eodlake.functions.dates import load_day_partition
from eodlake.operators.curation import to_silver, list_load_dates
from eodlake.operators.joins import null_safe_anti_join, null_safe_semi_join, lookup
from eodlake.operators.manifests import parse_manifests, explode_reported_uploads
from eodlake.schemas import SILVER_SCHEMA, build_schema
from eodlake.sources.silver import Silver
from eodlake.sources.task_files import file_exists
from eodlake.streaming.runner import BatchFolder, StreamSettings, get_batch_key

_UPLOAD_KEY = ["load_ts", "ticker"]
_PARTITION_COLUMNS = ["ticker", "load_date"]


def start_curation_stream(
    bronze: DataFrame, silver: Silver, settings: StreamSettings
) -> StreamingQuery:
    """Append each incoming bronze row to silver exactly once, without shuffling it.

    Rows read from partitioned bronze carry their source ``file``. When a file lands in a partition whose earlier files
    were all deleted, as in a same-day rerun, the symbol's earlier rows for that load are deleted from silver too.
    """
    schema = build_schema(ticker=StringType(), file=StringType(), load_date=DateType())
    file_store = BatchFolder(
        silver.spark, f"{settings.checkpoint}/files", schema, "load_date"
    )

    def delete_stale_and_transform(batch_df: DataFrame, batch_id: int) -> DataFrame:
        if "file" in batch_df.columns:
            load_dates = list_load_dates(batch_df)
            new_files = file_store.add_unseen(batch_df, ["file"], load_dates, batch_id)
            previous_files = null_safe_semi_join(
                file_store.read(load_dates).filter(col("batch") < batch_id),
                new_files,
                _PARTITION_COLUMNS,
            )
            reset_partitions = null_safe_anti_join(
                new_files,
                previous_files.filter(file_exists("file")),
                _PARTITION_COLUMNS,
            )
            drop_stale_rows = partial(
                lookup,
                dimension=reset_partitions,
                keys=_PARTITION_COLUMNS,
                spread="date",
                how="left_anti",
            )
            for load_date in list_load_dates(
                null_safe_semi_join(
                    silver.read(loads=load_dates), reset_partitions, _PARTITION_COLUMNS
                )
            ):
                silver.rewrite(load_date, drop_stale_rows)
        return to_silver(batch_df)

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        silver.append_once(
            get_batch_key(batch_df, batch_id),
            partial(delete_stale_and_transform, batch_df, batch_id),
        )

    input_columns = [
        name for name in bronze.columns if name in (*SILVER_SCHEMA.names, "file")
    ]
    return settings.for_each_batch(bronze.select(*input_columns), append_batch)


def release_committed(
    bronze: DataFrame, manifests: DataFrame, silver: Silver, settings: StreamSettings
) -> StreamingQuery:
    """Append each bronze row to silver once a manifest commits its run and symbol, regardless of arrival order.

    A row that arrives after its manifest is appended immediately. An earlier row is buffered until the micro-batch
    that first sees its commit. Pending rows and commits are stored under the stream's checkpoint directory.
    Pending rows are read only when there are new commits, whose ``load_ts`` range lets the scan skip most files.
    """
    spark, string_type = silver.spark, StringType()
    commit_store = BatchFolder(
        spark,
        f"{settings.checkpoint}/claims",
        build_schema(load_ts=string_type, ticker=string_type, day=string_type),
        "day",
    )
    pending_store = BatchFolder(
        spark,
        f"{settings.checkpoint}/held",
        build_schema(SILVER_SCHEMA, day=string_type),
        "day",
    )

    def join_commits(bars: DataFrame, commits: DataFrame, how: str) -> DataFrame:
        return lookup(
            bars, commits.select(*_UPLOAD_KEY), _UPLOAD_KEY, spread="date", how=how
        ).select(*pending_store.schema.names)

    def append_committed_rows(batch_df: DataFrame, batch_id: int) -> None:
        days = [row.day for row in batch_df.select("day").distinct().collect()]
        new_commits = commit_store.add_unseen(
            batch_df.filter("is_claim"), _UPLOAD_KEY, days, batch_id
        )
        bars = batch_df.filter(isnull("is_claim"))
        matched_commits = null_safe_semi_join(
            commit_store.read(days), bars, _UPLOAD_KEY
        )
        committed_bars = join_commits(bars, matched_commits, "left_semi")
        new_commit_days, min_load_ts, max_load_ts = new_commits.agg(
            collect_set("day"), F.min("load_ts"), F.max("load_ts")
        ).first()
        if new_commit_days:
            pending_filter = (col("batch") < batch_id) & col("load_ts").between(
                min_load_ts, max_load_ts
            )
            committed_bars = committed_bars.union(
                join_commits(
                    pending_store.read(new_commit_days).filter(pending_filter),
                    new_commits,
                    "left_semi",
                )
            )
        silver.append_once(get_batch_key(batch_df, batch_id), lambda: committed_bars)
        pending_store.write(join_commits(bars, matched_commits, "left_anti"), batch_id)

    reported_uploads = explode_reported_uploads(parse_manifests(manifests)).withColumn(
        "is_claim", lit(True)
    )
    events = (
        to_silver(bronze)
        .unionByName(reported_uploads, allowMissingColumns=True)
        .withColumn("day", load_day_partition())
    )
    return settings.for_each_batch(events, append_committed_rows)
