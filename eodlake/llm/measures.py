"""Per-document text metrics, computed with built-in column expressions that require no shuffle."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    col,
    concat_ws,
    flatten,
    get,
    greatest,
    inline,
    length,
    lit,
    ltrim,
    regexp_count,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
)

from eodlake.functions.binding import let
from eodlake.llm.texts import WHITE_SPACE, words

SYMBOLS = "[#*$%&|<>]"
REPEAT_WINDOW_WORDS = 3


def with_text_metrics(texts: DataFrame) -> DataFrame:
    """Add metrics for the ``text`` column, which must not be null. Spark prunes any that are unused.

    ``words`` and ``lines`` are arrays; ``lines`` excludes blank lines. The counts are ``n_words``,
    ``n_lines``, ``word_chars`` (code points in words), ``n_symbols``, ``n_dup_lines`` (duplicates of an earlier
    line) and ``n_repeat_words`` (words covered by a trigram that occurs more than once in the text).
    """
    text = col("text")
    lines = F.filter(
        split(text, "\n"), lambda line: ltrim(line, lit(WHITE_SPACE)) != ""
    )
    counts = {
        "n_words": size("words"),
        "n_lines": size("lines"),
        "word_chars": length(array_join("words", "")),
        "n_symbols": regexp_count(text, lit(SYMBOLS)),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _words_in_repeated_windows(col("words"), col("_windows")),
    }
    tokenized = texts.withColumns({"words": words(text), "lines": lines})
    hashed = tokenized.withColumn("_windows", _sorted_window_hashes(col("words")))
    return hashed.withColumns(
        {name: count.cast("bigint") for name, count in counts.items()}
    ).drop("_windows")


def select_with_pushdown_barrier(
    df: DataFrame, passthrough_col: str, exprs: Mapping[str, Column]
) -> DataFrame:
    """Select ``passthrough_col`` and ``exprs``, wrapping the expressions in a generator to block predicate pushdown.

    A pushed-down filter would re-tokenize the text for every reference to its words.
    """
    return df.select(
        passthrough_col,
        inline(array(struct(*(expr.alias(name) for name, expr in exprs.items())))),
    )


def _sorted_window_hashes(tokens: Column) -> Column:
    """Return a sorted array with one bigint per window: its hash in the high 32 bits, its start index in the low 32."""

    def pack_hash_and_start(word: Column, start: Column) -> Column:
        window_hash = F.hash(
            word,
            *(get(tokens, start + offset) for offset in range(1, REPEAT_WINDOW_WORDS))
        )
        return shiftleft(window_hash.cast("bigint"), 32).bitwiseOR(start)

    first_words = F.slice(
        tokens, 1, greatest(size(tokens) - (REPEAT_WINDOW_WORDS - 1), lit(0))
    )
    return sort_array(transform(first_words, pack_hash_and_start))


def _words_in_repeated_windows(tokens: Column, hashes: Column) -> Column:
    """Count the words covered by repeated windows. Only the few windows with matching hashes are compared by text."""

    def unpack_window(packed: Column) -> Column:
        start = packed.bitwiseAND(0xFFFFFFFF).cast("int")
        window = concat_ws(
            " ", *(get(tokens, start + offset) for offset in range(REPEAT_WINDOW_WORDS))
        )
        return struct(window.alias("words"), start.alias("start"))

    candidates = sort_array(
        transform(
            _filter_adjacent_duplicates(hashes, lambda packed: shiftright(packed, 32)),
            unpack_window,
        )
    )
    starts = let(
        candidates,
        lambda windows: _filter_adjacent_duplicates(
            windows, lambda window: window.words
        ),
    ).start
    word_indices = transform(
        starts,
        lambda start: array(*(start + offset for offset in range(REPEAT_WINDOW_WORDS))),
    )
    return size(array_distinct(flatten(word_indices)))


def _filter_adjacent_duplicates(
    sorted_array: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the elements of a sorted array that have the same ``key`` as an adjacent element."""
    duplicate_indices = F.filter(
        sequence(lit(0), size(sorted_array)),
        lambda i: key(get(sorted_array, i)) == key(get(sorted_array, i - 1)),
    )
    indices = array_distinct(
        flatten(transform(duplicate_indices, lambda i: array(i - 1, i)))
    )
    return transform(indices, lambda i: get(sorted_array, i))
