"""Cell extraction for flat HTML tables. Nested tables, rowspan and colspan are not supported."""

import json
from collections.abc import Sequence
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_position,
    array_size,
    coalesce,
    concat,
    conv,
    decode,
    from_json,
    get,
    length,
    lit,
    lpad,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    split,
    substr,
    substring_index,
    transform,
    translate,
    try_element_at,
    unhex,
    when,
)

from eodlake.functions.binding import let
from eodlake.functions.text import strip_whitespace

# Matches the rest of a tag after its name. A quoted attribute value may contain ">". In all these patterns,
# unclosed constructs match to the end of the input; failing instead would take quadratic time on malformed HTML.
_TAG_END = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+(?:>|\z)"""
_ANY_TAG = r"</?[A-Za-z]" + _TAG_END
_NON_CONTENT_MARKUP = (
    r"(?is)<(?:!--.*?(?:-->|\z)|(script|style)(?=[\s>]).*?(?:</\1\s*>|\z))"
)
_ENTITY = r"\A&((?:#[0-9]+|#[xX][0-9A-Fa-f]+|[A-Za-z0-9]+);?)"
# Legacy entities need no semicolon, even if more letters follow. The longest match takes precedence.
_BARE_NAMES = sorted(
    (name for name in html5 if not name.endswith(";")), key=len, reverse=True
)
_BARE_ENTITY = rf"\A&({'|'.join(_BARE_NAMES)})"
_NAMED_ENTITIES = json.dumps(html5)
_REPLACEMENT_CHARACTER = 0xFFFD
# HTML decodes numeric references to C1 control characters as Windows-1252 where a mapping exists.
_C1_CONTROLS = "".join(map(chr, range(0x80, 0xA0)))
_CP1252_REPLACEMENTS = "".join(
    control.encode("latin-1").decode("cp1252", "ignore") or control
    for control in _C1_CONTROLS
)


def first_table_columns(html: Column, headers: Sequence[str]) -> Column:
    """Extract the cell text of the ``headers`` columns from each data row of a page's first table.

    The first row is the header. A blank or missing cell is null. The result is null if the page has no
    table, or if the first of ``headers`` is missing from that table.
    """
    table = regexp_extract(
        regexp_replace(html, _NON_CONTENT_MARKUP, ""), _element_pattern("table"), 1
    )

    def find_column_indices(header_row: Column) -> Column:
        header_texts = transform(
            _extract_element_contents(header_row, "t[dh]"), cell_text
        )
        return let(
            header_texts,
            lambda texts: array(
                *(array_position(texts, name).cast("int") - 1 for name in headers)
            ),
        )

    def select_cells(row: Column, indices: Column) -> Column:
        return let(
            _extract_element_contents(row, "t[dh]"),
            lambda cells: transform(
                indices, lambda index: cell_text(get(cells, index))
            ),
        )

    def parse_data_rows(rows: Column) -> Column:
        body = F.slice(rows, 2, array_size(rows))
        return let(
            find_column_indices(get(rows, 0)),
            lambda indices: when(
                indices[0] >= 0, transform(body, lambda row: select_cells(row, indices))
            ),
        )

    return let(_extract_element_contents(table, "tr"), parse_data_rows)


def cell_text(markup: Column) -> Column:
    """Return a cell's text with tags removed, entities decoded and whitespace trimmed, or null if blank."""
    cleaned = strip_whitespace(
        let(regexp_replace(markup, _ANY_TAG, ""), decode_entities)
    )
    return let(cleaned, lambda text: when(text != "", text))


def decode_entities(text: Column) -> Column:
    """Decode named and numeric HTML entities in a single pass, leaving unknown names unchanged."""
    segments = transform(split(text, "(?=&)"), _decode_leading_entity)
    return when(text.contains("&"), array_join(segments, "")).otherwise(text)


def _decode_leading_entity(segment: Column) -> Column:
    def replace_entity(name: Column) -> Column:
        named_char = try_element_at(
            from_json(lit(_NAMED_ENTITIES), "map<string,string>"), name
        )
        numeric_char = let(
            _code_point(substring_index(name, ";", 1)), _decode_code_point
        )
        character = when(name.startswith("#"), numeric_char).otherwise(named_char)
        return when(name != "", concat(character, substr(segment, length(name) + 2)))

    names = array(
        *(regexp_extract(segment, pattern, 1) for pattern in (_ENTITY, _BARE_ENTITY))
    )
    return coalesce(get(array_compact(transform(names, replace_entity)), 0), segment)


def _code_point(name: Column) -> Column:
    hex_digits = regexp_extract(name, r"\A#[xX]0*(\w{1,6})\z", 1)
    return (
        when(hex_digits != "", conv(hex_digits, 16, 10))
        .otherwise(substr(name, lit(2)))
        .try_cast("int")
    )


def _decode_code_point(code: Column) -> Column:
    is_valid = code.between(1, 0x10FFFF) & ~code.between(0xD800, 0xDFFF)
    encoded = unhex(
        lpad(F.hex(when(is_valid, code).otherwise(_REPLACEMENT_CHARACTER)), 8, "0")
    )
    return translate(decode(encoded, "UTF-32"), _C1_CONTROLS, _CP1252_REPLACEMENTS)


def _element_pattern(tag: str) -> str:
    return rf"(?is)<{tag}(?=[\s>]){_TAG_END}(.*?)(?:</{tag}\s*>|\z)"


def _extract_element_contents(markup: Column, tag: str) -> Column:
    return regexp_extract_all(markup, lit(_element_pattern(tag)), 1)
