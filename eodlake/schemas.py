"""Schemas for the data lake layers and the documents exchanged between them."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def build_schema(base: StructType | None = None, /, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base`` followed by ``columns`` as nullable fields."""
    return StructType(
        [
            *(base or []),
            *(StructField(name, data_type) for name, data_type in columns.items()),
        ]
    )


PRICE_COLUMNS = ("open", "high", "low", "close")
BAR_KEY = ("ticker", "date")

# Among rows with the same bar key, the highest in this ordering is the current version. The latest load_ts
# takes precedence; the other columns are tiebreakers that keep the result independent of input order.
VERSION_ORDER = ("load_ts", "close", "volume", "open", "high", "low")

_OHLCV_FIELDS = {**dict.fromkeys(PRICE_COLUMNS, DoubleType()), "volume": LongType()}
_CORPORATE_ACTION_FIELDS = {"dividends": DoubleType(), "stock_splits": DoubleType()}

FEED_SCHEMA = build_schema(
    ticker=StringType(),
    bar_interval=StringType(),
    date=TimestampType(),
    **_OHLCV_FIELDS,
    **_CORPORATE_ACTION_FIELDS,
)
BRONZE_SCHEMA = build_schema(
    ticker=StringType(),
    date=TimestampType(),
    **_OHLCV_FIELDS,
    **_CORPORATE_ACTION_FIELDS,
    load_ts=StringType(),
    load_date=DateType(),
)
SILVER_FILE_SCHEMA = build_schema(
    date=DateType(), ticker=StringType(), **_OHLCV_FIELDS, load_ts=StringType()
)
SILVER_SCHEMA = build_schema(SILVER_FILE_SCHEMA, load_date=DateType())
GOLD_SCHEMA = build_schema(
    ticker=StringType(), date=DateType(), **_OHLCV_FIELDS, load_ts=StringType()
)

REQUIRED_COLUMNS = tuple(SILVER_FILE_SCHEMA.names)

# A bar as a JSON record, with its date in epoch milliseconds.
RECORD_SCHEMA = build_schema(
    date=LongType(), ticker=StringType(), **_OHLCV_FIELDS, load_ts=StringType()
)
PAYLOAD_SCHEMA = build_schema(
    payload_id=LongType(), load_date=StringType(), payload=StringType()
)

MANIFEST_SCHEMA = build_schema(
    tickers=ArrayType(StringType()),
    uploaded=ArrayType(StringType()),
    **dict.fromkeys(
        ("start_date", "end_date", "interval", "bucket", "prefix", "load_ts"),
        StringType(),
    ),
    symbol_table=StringType(),
    load_date=DateType(),
)
MANIFEST_SYMBOL_SCHEMA = build_schema(
    load_date=DateType(), pos=LongType(), ticker=StringType(), uploaded=BooleanType()
)
MANIFEST_OBJECT_SCHEMA = build_schema(
    manifest_id=LongType(), object_key=StringType(), body=StringType()
)
