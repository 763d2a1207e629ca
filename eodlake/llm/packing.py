"""Harmonic bin packing of documents into training sequences.

A piece longer than 1/(j+1) and at most 1/j of the capacity belongs to size class j, whose bins hold exactly j
pieces. Bins are independent, so each task packs its own partition and tokens are never shuffled.

Documents are split in two cases to reduce padding. If a document would leave too much of its slot unused, a piece
that exactly fills a smaller slot is split off first. The last class, which holds all short pieces, splits them to
fill its bins completely. It also absorbs the other classes' open bins at the end of the partition, so each task
leaves at most one incomplete sequence.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, inline, substring
from pyspark.sql.pandas.types import from_arrow_schema

from eodlake.llm.texts import id_and_text, rebatch_by_text_size
from eodlake.llm.tokens import TextEncoder

_PLACEMENT_TYPE = pa.struct(
    [
        (name, pa.int64())
        for name in ("doc_id", "start", "length", "doc_tokens", "offset")
    ]
)
_SEQUENCES_SCHEMA = pa.schema(
    {
        "sequence_id": pa.int64(),
        "size_class": pa.int32(),
        "n_tokens": pa.int64(),
        "pieces": pa.list_(_PLACEMENT_TYPE),
        "ids": pa.binary(),
    }
)


@dataclass(frozen=True)
class PackingSettings:
    """Packing options. ``max_slack`` is the padding allowed per document, as a fraction of the document's length."""

    capacity: int = 4096
    classes: int = 32
    max_slack: float = 0.03
    pad_id: int = 0


class Piece(NamedTuple):
    """A contiguous slice of a document's token ids, beginning at offset ``start``."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray

    def split(self, length: int) -> tuple["Piece", "Piece"]:
        return self._replace(ids=self.ids[:length]), self._replace(
            start=self.start + length, ids=self.ids[length:]
        )


def pack_documents(
    docs: DataFrame, encoder: TextEncoder, settings: PackingSettings = PackingSettings()
) -> DataFrame:
    """Pack documents and return one row per sequence: sequence_id, size_class, n_tokens, ``pieces`` and ``ids``.

    Each piece is (doc_id, start, length, doc_tokens, offset). ``ids`` holds little-endian uint32 token ids,
    padded to the capacity unless their count is a power of two. Sequence ids are unique but not consecutive.

    A null or empty text encodes to a single end token. Every row is packed, including duplicates and null ids.
    Long texts span as many sequences as needed, and empty input returns an empty result.
    Rows are sorted within each partition so that task retries produce the same sequences.
    """

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins = _HarmonicBins(settings, first_id=TaskContext.get().partitionId() << 32)
        for batch in rebatch_by_text_size(batches):
            ids, offsets = encoder.encode(batch["text"])
            for doc_id, doc_token_ids in zip(
                batch["doc_id"].to_pylist(), np.split(ids, offsets[1:-1])
            ):
                bins.add_document(
                    Piece(doc_id, len(doc_token_ids), 0, doc_token_ids.copy())
                )
            yield bins.take_closed()
        bins.close_all()
        yield bins.take_closed()

    sorted_docs = id_and_text(docs).sortWithinPartitions("doc_id", "text")
    return sorted_docs.mapInArrow(pack_partition, from_arrow_schema(_SEQUENCES_SCHEMA))


def unpack_sequences(sequences: DataFrame) -> DataFrame:
    """Explode sequences into one row per piece, with its sequence_id and its slice of the sequence's ``ids``."""
    pieces = sequences.select("sequence_id", "ids", inline("pieces"))
    first_byte = (4 * col("offset") + 1).cast("int")
    n_bytes = (4 * col("length")).cast("int")
    return pieces.withColumn("ids", substring("ids", first_byte, n_bytes))


class _HarmonicBins:
    """Packing state with one open bin per size class."""

    def __init__(self, settings: PackingSettings, first_id: int) -> None:
        self._settings = settings
        self._next_id = first_id
        self._open = {size_class: [] for size_class in range(1, settings.classes + 1)}
        self._room_in_last = settings.capacity
        self._closed = []

    def add_document(self, piece: Piece) -> None:
        capacity = self._settings.capacity
        while (size_class := capacity // len(piece.ids)) < self._settings.classes:
            if (
                size_class
                and capacity // size_class - len(piece.ids)
                <= self._settings.max_slack * piece.doc_tokens
            ):
                self._place(piece)
                return
            prefix, piece = piece.split(capacity // (size_class + 1))
            self._place(prefix)
        self._pour(piece)

    def close_all(self) -> None:
        last_class = self._settings.classes
        for size_class in range(1, last_class):
            for piece in self._open.pop(size_class):
                self._pour(piece)
        if self._open[last_class]:
            self._close(last_class)

    def take_closed(self) -> pa.RecordBatch:
        closed, self._closed = self._closed, []
        return pa.RecordBatch.from_pylist(closed, _SEQUENCES_SCHEMA)

    def _place(self, piece: Piece) -> None:
        size_class = self._settings.capacity // len(piece.ids)
        if size_class >= self._settings.classes:
            self._pour(piece)
            return
        self._open[size_class].append(piece)
        if len(self._open[size_class]) == size_class:
            self._close(size_class)

    def _pour(self, piece: Piece) -> None:
        """Append ``piece`` to the last size class's open bin, splitting any overflow into the next bin."""
        while len(piece.ids):
            prefix, piece = piece.split(self._room_in_last)
            self._open[self._settings.classes].append(prefix)
            self._room_in_last -= len(prefix.ids)
            if not self._room_in_last:
                self._close(self._settings.classes)
                self._room_in_last = self._settings.capacity

    def _close(self, size_class: int) -> None:
        pieces, self._open[size_class] = self._open[size_class], []
        ids = np.full(self._settings.capacity, self._settings.pad_id, "<u4")
        placements, n_tokens = [], 0
        for piece in pieces:
            placements.append(
                (piece.doc_id, piece.start, len(piece.ids), piece.doc_tokens, n_tokens)
            )
            ids[n_tokens : n_tokens + len(piece.ids)] = piece.ids
            n_tokens += len(piece.ids)
        stored_ids = ids[:n_tokens] if n_tokens.bit_count() == 1 else ids
        values = self._next_id, size_class, n_tokens, placements, stored_ids.tobytes()
        self._closed.append(dict(zip(_SEQUENCES_SCHEMA.names, values)))
        self._next_id += 1
