"""Serialize bars as JSON records and parse the hand-off payloads that contain arrays of them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    array_size,
    coalesce,
    col,
    exists,
    forall,
    inline,
    isnull,
    lit,
    posexplode,
    struct,
    to_json,
    transform,
    when,
)

from eodlake.functions.binding import let
from eodlake.functions.dates import day_from_millis, day_to_millis
from eodlake.functions.json_values import (
    allow_repeated_keys,
    json_integer,
    json_number,
    json_string,
    parse_document,
)
from eodlake.functions.numbers import finite_or_null, whole_volume
from eodlake.schemas import PRICE_COLUMNS, RECORD_SCHEMA

LOADED = "loaded"
NO_DATA = "no_data"
UNREADABLE = "unreadable"

_RAW_RECORDS_SCHEMA = (
    "array<struct<" + ",".join(f"{key}:variant" for key in RECORD_SCHEMA.names) + ">>"
)


def to_records(bars: DataFrame) -> DataFrame:
    """Prepare validated bars for serialization. JSON does not support NaN or infinity, so these become null."""
    return bars.withColumns(
        {
            "date": day_to_millis("date"),
            **{name: finite_or_null(name) for name in PRICE_COLUMNS},
        }
    )


def record_json() -> Column:
    """Serialize a row from ``to_records`` as JSON, including null fields."""
    return to_json(struct(*RECORD_SCHEMA.names), {"ignoreNullFields": "false"})


def parse_payloads(payloads: DataFrame) -> DataFrame:
    """Add each payload's ``status`` and typed ``bars``; ``bars`` is null unless the payload is an array of objects.

    The raw ``payload`` text is retained only if it could not be parsed.
    """

    def parse_records(records: Column) -> Column:
        is_readable = records.isNotNull() & forall(
            records, lambda record: record.isNotNull()
        )
        keys_found = array(
            *(
                exists(records[key], lambda value: value.isNotNull())
                for key in RECORD_SCHEMA.names
            )
        )
        status = (
            when(coalesce("payload", lit("")) == "", NO_DATA)
            .when(~is_readable, UNREADABLE)
            .when(array_size(records) == 0, "no_rows")
            .when(~array_min(keys_found), "missing_columns")
            .otherwise(LOADED)
        )
        return struct(
            status.alias("status"),
            when(is_readable, transform(records, _parse_bar)).alias("bars"),
        )

    allow_repeated_keys(payloads.sparkSession)
    # The generator blocks predicate pushdown, so each payload is parsed once regardless of downstream filters.
    parsed = payloads.select(
        "*",
        inline(
            array(
                let(parse_document(col("payload"), _RAW_RECORDS_SCHEMA), parse_records)
            )
        ),
    )
    return parsed.withColumn("payload", when(isnull("bars"), col("payload")))


def explode_payload_bars(parsed_payloads: DataFrame) -> DataFrame:
    """Explode parsed payloads into one row per record, with a 1-based ``pos``."""
    records = parsed_payloads.select(
        "payload_id", posexplode("bars").alias("pos", "bar")
    )
    return records.select("payload_id", (col("pos") + 1).alias("pos"), "bar.*")


def summarize_payloads(parsed_payloads: DataFrame) -> DataFrame:
    """Summarize the row count and date range that each parsed payload loads into the warehouse."""
    dates = when(col("status") == LOADED, col("bars.date"))
    return parsed_payloads.select(
        "payload_id",
        "load_date",
        "status",
        coalesce(array_size(dates), lit(0)).cast("bigint").alias("rows_loaded"),
        array_min(dates).alias("first_date"),
        array_max(dates).alias("last_date"),
    )


def _parse_bar(record: Column) -> Column:
    return struct(
        let(json_integer(record["date"]), day_from_millis).alias("date"),
        json_string(record["ticker"]).alias("ticker"),
        *(json_number(record[name]).alias(name) for name in PRICE_COLUMNS),
        let(record["volume"].try_cast("string"), whole_volume).alias("volume"),
        json_string(record["load_ts"]).alias("load_ts"),
    )
