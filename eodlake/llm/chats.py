"""Chat formatting for logs that store a full conversation snapshot after every turn.

Each prefix of each conversation gets a rolling hash. A conversation whose full hash matches a proper prefix of
another is an earlier snapshot of it. An anti-join removes these, and only the maximal conversations are rendered.

The input has one row per message: (conv_id, turn, role, text). Conversations are compared by message order, role and
text, regardless of turn numbering. Rows with a null conv_id are dropped, and duplicate rows count once. A null turn
defaults to 0, a null role to ``unknown`` and a null text to an empty string. Messages that share a turn are ordered
by the MD5 of role and text. Conversations are processed in parts of ``part_turns`` turn numbers, so a very long one
is distributed across many tasks. Long texts are not truncated, and empty input produces empty output.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    bit_xor,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    length,
    lit,
    md5,
    posexplode_outer,
    size,
    sort_array,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from eodlake.llm.texts import text_or_empty
from eodlake.workspace import materialize_as_parquet

PART_TURNS = 1024

_PART_KEY = ["conv_id", "part"]
_HASH_COLUMNS = ["high", "low"]


@dataclass(frozen=True)
class ChatTemplate:
    """Message delimiters (ChatML by default) and the roles whose messages the model is trained on."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    after_text: str = "<|im_end|>\n"
    trained_roles: tuple[str, ...] = ("assistant",)


def maximal_conversations(
    turns: DataFrame, *, part_turns: int = PART_TURNS
) -> DataFrame:
    """Return (conv_id, n_turns, n_copies) for conversations that are not a proper prefix of another.

    Identical conversations are deduplicated to the smallest id and counted in ``n_copies``.
    """
    return _filter_maximal(_message_hashes(_prepare_messages(turns, part_turns)))


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    *,
    part_turns: int = PART_TURNS
) -> DataFrame:
    """Render the maximal conversations as (conv_id, part, n_turns, n_copies, text, trained_spans).

    A conversation is one row unless its turn numbers run past ``part_turns``, which splits it into consecutive parts.
    ``trained_spans`` holds the zero-based (start, end) code point offsets of each message to train on, including its
    closing delimiter.
    """
    messages = _prepare_messages(turns, part_turns)
    hashes = _message_hashes(messages)
    maximal_parts = (
        hashes.select(*_PART_KEY).distinct().join(_filter_maximal(hashes), "conv_id")
    )
    parts = (
        messages.groupBy(*_PART_KEY)
        .agg(collect_set("message").alias("messages"))
        .join(maximal_parts, _PART_KEY)
    )
    keyed_messages = transform(
        "messages", lambda message: struct(_place(message), message.alias("message"))
    )
    sorted_parts = parts.withColumn("messages", sort_array(keyed_messages).message)
    return sorted_parts.select(
        *_PART_KEY, "n_turns", "n_copies", *_render_messages(col("messages"), template)
    )


def _prepare_messages(turns: DataFrame, part_turns: int) -> DataFrame:
    """Fill null message fields and assign each message to a part.

    Spark must infer that ``part`` is non-nullable, or a self-join filters only one side and scans the texts twice.
    """
    turn = coalesce(col("turn").cast("bigint"), lit(0))
    role = coalesce(col("role").cast("string"), lit("unknown"))
    text = text_or_empty("text")
    return turns.filter(col("conv_id").isNotNull()).select(
        "conv_id",
        coalesce(call_function("div", turn, lit(part_turns)), lit(0)).alias("part"),
        struct(turn.alias("turn"), role.alias("role"), text.alias("text")).alias(
            "message"
        ),
    )


def _place(message: Column) -> Column:
    """Return the (turn, digest) key used to sort and deduplicate a conversation's messages."""
    digest = unhex(
        md5(concat(length(message.role), lit(":"), message.role, message.text))
    )
    return struct(message.turn.alias("turn"), digest.alias("digest"))


def _message_hashes(messages: DataFrame) -> DataFrame:
    """Return each message's zero-based position (``before``) and both halves of its position-dependent hash.

    The rolling hash of a prefix is the XOR of these hashes, so it can be aggregated part by part.
    """
    sorted_digests = sort_array(collect_set(_place(col("message")))).digest
    parts = messages.groupBy(*_PART_KEY).agg(sorted_digests.alias("digests"))
    part_offsets = parts.select(
        *_PART_KEY,
        _aggregate_preceding(F.sum(size("digests")), ["conv_id"], "part").alias("first")
    )
    indexed_digests = parts.join(part_offsets, _PART_KEY).select(
        *_PART_KEY, "first", posexplode_outer("digests").alias("at", "digest")
    )
    position = col("first") + col("at")
    hash_exprs = (
        xxhash64(lit(col_name), position, "digest").alias(col_name)
        for col_name in _HASH_COLUMNS
    )
    return materialize_as_parquet(
        indexed_digests.select(*_PART_KEY, position.alias("before"), *hash_exprs),
        "message-hashes",
    )


def _filter_maximal(hashes: DataFrame) -> DataFrame:
    """Deduplicate conversations and drop those that are a proper prefix of another.

    Both sides of the anti-join have one row per hash, so common prefixes do not cause skew.
    """
    conversation_hashes = hashes.groupBy("conv_id").agg(
        count("*").alias("n_turns"), *_xor_hash_aggregates()
    )
    deduplicated = conversation_hashes.groupBy("n_turns", *_HASH_COLUMNS).agg(
        F.min("conv_id").alias("conv_id"), count("*").alias("n_copies")
    )
    maximal = deduplicated.join(
        _proper_prefixes(hashes), ["n_turns", *_HASH_COLUMNS], "left_anti"
    )
    return maximal.select("conv_id", "n_turns", "n_copies")


def _proper_prefixes(hashes: DataFrame) -> DataFrame:
    """Return the length and hash of each distinct prefix that precedes a message.

    One window runs within each part, and another over a conversation's per-part totals.
    """
    part_hashes = hashes.groupBy(*_PART_KEY).agg(*_xor_hash_aggregates())
    preceding_parts_hash = struct(
        *(
            _aggregate_preceding(bit_xor(col_name), ["conv_id"], "part").alias(col_name)
            for col_name in _HASH_COLUMNS
        )
    )
    with_preceding_hash = hashes.join(
        part_hashes.select(*_PART_KEY, preceding_parts_hash.alias("carried")), _PART_KEY
    )
    hash_exprs = (
        _aggregate_preceding(bit_xor(col_name), _PART_KEY, "before")
        .bitwiseXOR(col("carried")[col_name])
        .alias(col_name)
        for col_name in _HASH_COLUMNS
    )
    return with_preceding_hash.select(
        col("before").alias("n_turns"), *hash_exprs
    ).distinct()


def _xor_hash_aggregates() -> list[Column]:
    return [bit_xor(col_name).alias(col_name) for col_name in _HASH_COLUMNS]


def _aggregate_preceding(
    agg_expr: Column, partition_cols: list[str], order_col: str
) -> Column:
    """Evaluate ``agg_expr`` over the preceding rows of the window partition, returning 0 for its first row."""
    window = (
        Window.partitionBy(*partition_cols)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return coalesce(agg_expr.over(window), lit(0))


def _render_messages(messages: Column, template: ChatTemplate) -> tuple[Column, Column]:
    def render_header(message: Column) -> Column:
        return concat(lit(template.before_role), message.role, lit(template.after_role))

    def render_body(message: Column) -> Column:
        return concat(message.text, lit(template.after_text))

    def accumulate_spans(state: Column, message: Column) -> Column:
        start = state.length + length(render_header(message))
        end = start + length(render_body(message))
        extended_spans = array_append(
            state.spans, struct(start.alias("start"), end.alias("end"))
        )
        spans = when(
            message.role.isin(*template.trained_roles), extended_spans
        ).otherwise(state.spans)
        return struct(end.alias("length"), spans.alias("spans"))

    initial_state = struct(lit(0), array()).cast(
        "struct<length: int, spans: array<struct<start: int, end: int>>>"
    )
    text = array_join(
        transform(
            messages,
            lambda message: concat(render_header(message), render_body(message)),
        ),
        "",
    )
    trained_spans = aggregate(
        messages, initial_state, accumulate_spans, lambda state: state.spans
    )
    return text.alias("text"), trained_spans.alias("trained_spans")
