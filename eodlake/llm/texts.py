"""Text utilities for Spark columns and Arrow arrays. Words are delimited by ASCII whitespace."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_remove, coalesce, col, lit, split

WHITE_SPACE = " \t\n\v\f\r"
MAX_SLICE_BYTES = 3 << 20


def id_and_text(docs: DataFrame) -> DataFrame:
    """Select the ``doc_id`` and ``text`` columns used by the operators, replacing null text with an empty string."""
    return docs.select(
        col("doc_id").cast("bigint").alias("doc_id"),
        text_or_empty("text").alias("text"),
    )


def text_or_empty(column_name: str) -> Column:
    """Cast the column to string, replacing nulls with an empty string."""
    return coalesce(col(column_name).cast("string"), lit(""))


def words(text: Column) -> Column:
    """Split ``text`` into an array of words."""
    return array_remove(split(text, f"[{WHITE_SPACE}]"), "")


def word_lists(texts: pa.Array) -> pa.ListArray:
    """Split each text into a list of words, returning null for texts with no words."""
    trimmed = pc.ascii_trim_whitespace(texts)
    return pc.ascii_split_whitespace(
        pc.if_else(pc.equal(pc.binary_length(trimmed), 0), None, trimmed)
    )


def bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of a string or binary array, which must not contain nulls."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to cumulative offsets, from 0 to the total length inclusive."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def positions_in_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its run, given the lengths of consecutive runs."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def byte_slices(texts: pa.Array) -> list[slice]:
    """Split ``texts`` into row slices that each exceed ``MAX_SLICE_BYTES`` by at most one text."""
    byte_offsets = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[
        :-1
    ]
    slice_starts = np.flatnonzero(np.diff(byte_offsets // MAX_SLICE_BYTES, prepend=-1))
    return [
        slice(start, end)
        for start, end in pairwise([*slice_starts.tolist(), len(texts)])
    ]


def rebatch_by_text_size(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches by ``text`` byte size, since per-word arrays use many times the memory of the raw text."""
    for batch in batches:
        for row_slice in byte_slices(batch["text"]):
            yield batch[row_slice]
        pa.default_memory_pool().release_unused()
