"""Parsing and normalization of user-entered symbols and symbol lists."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    lit,
    regexp_replace,
    replace,
    split,
    transform,
    upper,
)

# The lookbehind limits each interior whitespace run to one match attempt instead of one per character.
_OUTER_SPACE = r"(?U)\A\s+|(?<!\s)\s++\z"


def strip_whitespace(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace. ``trim`` would leave tabs and non-breaking spaces."""
    return regexp_replace(text, _OUTER_SPACE, "")


def parse_symbols(text: Column) -> Column:
    """Split comma-separated ``text`` into trimmed, uppercase symbols, dropping blanks."""
    cleaned = transform(split(text, ","), lambda token: upper(strip_whitespace(token)))
    return array_remove(cleaned, "")


def symbol_list(text: Column) -> Column:
    """Parse and deduplicate the symbols in ``text``, preserving first-occurrence order."""
    return array_distinct(parse_symbols(text))


def to_provider_symbol(symbol: Column) -> Column:
    """Convert a symbol to the provider's format, with a dash before the share class: BB.B becomes BB-B."""
    return replace(symbol, lit("."), lit("-"))
