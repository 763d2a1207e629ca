"""Strict parsing of JSON documents whose values may be of any type."""

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    concat,
    from_json,
    get,
    json_array_length,
    lit,
    schema_of_variant,
    when,
)

from eodlake.functions.binding import let

_STRICT = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}


def allow_repeated_keys(spark: SparkSession) -> None:
    """Allow duplicate keys, which are valid JSON, in variant objects session-wide. Spark has no per-call option."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_document(text: Column, schema: str) -> Column:
    """Parse ``text``, returning null unless the entire string is one valid JSON value matching ``schema``.

    By itself, ``from_json`` stops after the first value, coerces an object to a single-element array, and
    returns partial results for malformed input. Wrapping the input in an envelope exposes each case as an error.
    """
    envelope = concat(lit('{"values":['), text, lit("]}"))
    parsed = from_json(envelope, f"values array<{schema}>, broken string", _STRICT)
    document = let(
        parsed, lambda record: when(record["broken"].isNull(), get(record["values"], 0))
    )
    return when(_is_single_json_value(text), document)


def json_string(value: Column) -> Column:
    """Return a variant as a string if it holds a JSON string, else null."""
    return when(schema_of_variant(value) == "STRING", value.try_cast("string"))


def json_integer(value: Column) -> Column:
    """Return a variant as a bigint if it holds a JSON integer that fits in 64 bits, else null."""
    return when(schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))


def json_number(value: Column) -> Column:
    """Return a variant as a double if it holds a JSON number, else null."""
    return when(
        ~schema_of_variant(value).isin("STRING", "BOOLEAN"), value.try_cast("double")
    )


def _is_single_json_value(text: Column) -> Column:
    """Check whether ``text`` is exactly one JSON value by wrapping it in an array.

    Appending a sentinel element detects input that closes the array early, since the length then stays the same.
    """
    length, padded_length = (
        json_array_length(concat(lit("["), text, lit(suffix)))
        for suffix in ("]", ",0]")
    )
    return (length == 1) & (padded_length == 2)
