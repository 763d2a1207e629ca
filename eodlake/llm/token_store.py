"""On-disk storage for token ids, in ascending doc_id order and entropy-coded in blocks for parallel decoding.

A store is a directory with the following layout. All numbers are little-endian.

- ``frequencies.bin``: the corpus-wide frequency table shared by all blocks, with one uint32 per token id.
- ``shard-N.rans``: consecutive blocks of whole documents. Each block contains a header (magic, CRC-32 of the
  frequency table, document count, lane count), the documents' int64 ids, uint32 lengths and one-byte null id flags,
  the uint64 lane states, the uint32 rANS words, and a CRC-32 of all preceding bytes in the block.
- ``checkpoints``: a Parquet table with each block's shard, byte range, token offset and doc_id range. It is written
  last, so its presence marks the store as complete.
"""

import struct
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from eodlake.llm.rans import CorruptDataError, RansCoder, quantize_frequencies
from eodlake.llm.texts import (
    lengths_to_offsets,
    bytes_and_offsets,
    id_and_text,
    rebatch_by_text_size,
)
from eodlake.llm.tokens import TextEncoder
from eodlake.operators.ordering import get_parallelism, sort_by_keys
from eodlake.sources import files
from eodlake.sources.task_files import (
    require_empty_folder,
    open_file,
    resolve_filesystem,
    whole_file,
)
from eodlake.workspace import materialize_as_parquet

BLOCK_TOKENS = 1 << 20

_MAGIC = b"RAN1"
_HEADER, _CHECKSUM = "<4sIII", "<I"
_CHECKPOINTS_SCHEMA = pa.schema(
    (name, pa.int64())
    for name in (
        "shard",
        "offset",
        "n_bytes",
        "first_token",
        "n_tokens",
        "first_doc_id",
        "last_doc_id",
    )
)


def write_token_store(
    docs: DataFrame,
    encoder: TextEncoder,
    folder: str,
    *,
    block_tokens: int = BLOCK_TOKENS,
) -> None:
    """Tokenize ``docs`` and write them to a new or empty ``folder`` in blocks of about ``block_tokens`` tokens.

    Null or empty text is stored as just the end token, and long text extends its block. Duplicate rows are preserved.
    Null doc_ids sort first, and ties on doc_id are broken by text hash. Empty input produces an empty store.
    """
    folder = require_empty_folder(docs.sparkSession, folder)
    token_dtype = np.min_scalar_type(encoder.vocabulary_size - 1)
    encoded_df = materialize_as_parquet(
        _encoded(docs, encoder, token_dtype), "token-ids"
    )
    freq_table = quantize_frequencies(
        _id_counts(encoded_df, encoder.vocabulary_size, token_dtype)
    )
    with whole_file(*resolve_filesystem(f"{folder}/frequencies.bin")) as stream:
        stream.write(freq_table.tobytes())

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId()
        coder = RansCoder(freq_table)
        table_crc = zlib.crc32(freq_table)
        blocks = _rebatch_into_blocks(batches, block_tokens * token_dtype.itemsize)
        if (first_block := next(blocks, None)) is None:
            return
        checkpoints, byte_offset, token_offset = [], 0, 0
        with whole_file(*resolve_filesystem(_shard_file(folder, shard))) as stream:
            for documents in chain([first_block], blocks):
                data, doc_offsets = bytes_and_offsets(documents["ids"])
                token_ids, doc_id_range = (
                    data.view(token_dtype),
                    pc.min_max(documents["doc_id"]).as_py(),
                )
                block = _encode_block(
                    coder,
                    table_crc,
                    documents["doc_id"],
                    np.diff(doc_offsets) // token_dtype.itemsize,
                    token_ids,
                )
                stream.write(block)
                checkpoints.append(
                    (
                        shard,
                        byte_offset,
                        len(block),
                        token_offset,
                        len(token_ids),
                        *doc_id_range.values(),
                    )
                )
                byte_offset, token_offset = byte_offset + len(
                    block
                ), token_offset + len(token_ids)
        yield pa.record_batch(
            [list(column) for column in zip(*checkpoints)], schema=_CHECKPOINTS_SCHEMA
        )

    sorted_df = sort_by_keys(encoded_df, "doc_id", "text_hash")
    checkpoints_df = materialize_as_parquet(
        sorted_df.mapInArrow(write_shard, from_arrow_schema(_CHECKPOINTS_SCHEMA)),
        "blocks",
    )
    _with_global_token_offsets(checkpoints_df).write.parquet(f"{folder}/checkpoints")


def read_token_store(
    spark: SparkSession, folder: str, doc_id_range: tuple[int, int] | None = None
) -> DataFrame:
    """Read one row per document: doc_id, start (global token offset), n_tokens, and ``ids`` as uint32 bytes.

    If the inclusive ``doc_id_range`` is given, only overlapping blocks are read. The job fails with a
    ``CorruptDataError`` if a block's checksum, frequency table or final decoder state is invalid.
    """
    folder = files.qualified(spark, folder)

    def read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with open_file(*resolve_filesystem(f"{folder}/frequencies.bin")) as stream:
            freq_table = np.frombuffer(stream.read(), "<u4")
        coder = RansCoder(freq_table)
        table_crc = zlib.crc32(freq_table)
        for checkpoint in chain.from_iterable(batch.to_pylist() for batch in batches):
            with open_file(
                *resolve_filesystem(_shard_file(folder, checkpoint["shard"]))
            ) as stream:
                stream.seek(checkpoint["offset"])
                block = stream.read(checkpoint["n_bytes"])
            yield _decode_block(coder, table_crc, block, checkpoint["first_token"])

    checkpoints_df = spark.read.schema(from_arrow_schema(_CHECKPOINTS_SCHEMA)).parquet(
        f"{folder}/checkpoints"
    )
    if doc_id_range:
        checkpoints_df = checkpoints_df.where(
            (col("last_doc_id") >= doc_id_range[0])
            & (col("first_doc_id") <= doc_id_range[1])
        )
    decoded_df = checkpoints_df.repartition(
        get_parallelism(spark), "shard", "offset"
    ).mapInArrow(
        read_blocks, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )
    return (
        decoded_df.where(col("doc_id").between(*doc_id_range))
        if doc_id_range
        else decoded_df
    )


def _encoded(docs: DataFrame, encoder: TextEncoder, token_dtype: np.dtype) -> DataFrame:
    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            token_ids, offsets = encoder.encode(batch["text"])
            yield batch.select(["doc_id", "text_hash"]).append_column(
                "ids", _as_binary(token_ids.astype(token_dtype), offsets)
            )

    texts_df = id_and_text(docs).withColumn("text_hash", xxhash64("text"))
    return texts_df.mapInArrow(tokenize, "doc_id bigint, text_hash bigint, ids binary")


def _id_counts(
    encoded_df: DataFrame, vocabulary_size: int, token_dtype: np.dtype
) -> np.ndarray:
    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_counts = np.zeros(vocabulary_size, np.int64)
        for documents in _rebatch_into_blocks(batches, BLOCK_TOKENS):
            partition_counts += np.bincount(
                bytes_and_offsets(documents["ids"])[0].view(token_dtype),
                minlength=vocabulary_size,
            )
        yield pa.record_batch(
            {
                "id": np.flatnonzero(partition_counts),
                "count": partition_counts[partition_counts > 0],
            }
        )

    partial_counts_df = encoded_df.select("ids").mapInArrow(
        count_tokens, "id bigint, count bigint"
    )
    totals = (
        partial_counts_df.groupBy("id").agg(F.sum("count").alias("count")).toArrow()
    )
    counts = np.zeros(vocabulary_size, np.int64)
    counts[totals["id"].to_numpy()] = totals["count"].to_numpy()
    return counts


def _with_global_token_offsets(checkpoints_df: DataFrame) -> DataFrame:
    """Convert shard-local token offsets to global ones. The unpartitioned window processes only one row per shard."""
    shard_sizes_df = checkpoints_df.groupBy("shard").agg(
        F.sum("n_tokens").alias("size")
    )
    shard_offsets_df = shard_sizes_df.select(
        "shard",
        (F.sum("size").over(Window.orderBy("shard")) - col("size")).alias("earlier"),
    )
    shifted_df = checkpoints_df.join(shard_offsets_df, "shard").withColumn(
        "first_token", col("first_token") + col("earlier")
    )
    return shifted_df.select(*_CHECKPOINTS_SCHEMA.names)


def _rebatch_into_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Regroup batches into blocks of whole documents, flushing once the buffered ``ids`` reach ``block_bytes``."""
    pending, remaining_bytes = [], block_bytes
    for batch in batches:
        while len(batch):
            cumulative_bytes = np.cumsum(pc.binary_length(batch["ids"]).to_numpy())
            n_rows = min(
                int(np.searchsorted(cumulative_bytes, remaining_bytes)) + 1, len(batch)
            )
            pending.append(batch[:n_rows])
            batch = batch[n_rows:]
            remaining_bytes = remaining_bytes - cumulative_bytes[n_rows - 1]
            if remaining_bytes <= 0:
                yield pa.concat_batches(pending)
                pending, remaining_bytes = [], block_bytes
    if pending:
        yield pa.concat_batches(pending)


def _encode_block(
    coder: RansCoder,
    table_crc: int,
    doc_ids: pa.Array,
    lengths: np.ndarray,
    token_ids: np.ndarray,
) -> bytes:
    states, words = coder.encode(token_ids)
    null_mask = doc_ids.is_null().to_numpy(zero_copy_only=False)
    sections = (
        doc_ids.fill_null(0).to_numpy().astype("<i8"),
        lengths.astype("<u4"),
        null_mask,
        states,
        words,
    )
    header = struct.pack(_HEADER, _MAGIC, table_crc, len(lengths), len(states))
    body = header + b"".join(section.tobytes() for section in sections)
    return body + struct.pack(_CHECKSUM, zlib.crc32(body))


def _decode_block(
    coder: RansCoder, table_crc: int, block: bytes, first_token: int
) -> pa.RecordBatch:
    body = block[: -struct.calcsize(_CHECKSUM)]
    if len(body) < struct.calcsize(_HEADER) or block[len(body) :] != struct.pack(
        _CHECKSUM, zlib.crc32(body)
    ):
        raise CorruptDataError(f"The block at token {first_token} fails its checksum")
    magic, stored_table_crc, n_docs, n_lanes = struct.unpack_from(_HEADER, body)
    if (magic, stored_table_crc) != (_MAGIC, table_crc):
        raise CorruptDataError(
            f"The block at token {first_token} was coded with another format or frequency table"
        )
    sections = []
    byte_offset = struct.calcsize(_HEADER)
    for dtype, count in (
        ("<i8", n_docs),
        ("<u4", n_docs),
        ("?", n_docs),
        ("<u8", n_lanes),
        ("<u4", -1),
    ):
        sections.append(np.frombuffer(body, dtype, count, byte_offset).copy())
        byte_offset += sections[-1].nbytes
    doc_ids, lengths, null_mask, states, words = sections
    token_offsets = lengths_to_offsets(lengths)
    return pa.record_batch(
        {
            "doc_id": pa.array(doc_ids, mask=null_mask),
            "start": first_token + token_offsets[:-1],
            "n_tokens": lengths.astype(np.int64),
            "ids": _as_binary(
                coder.decode(states, words, int(token_offsets[-1])), token_offsets
            ),
        }
    )


def _as_binary(token_ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [
        None,
        pa.py_buffer(offsets * token_ids.itemsize),
        pa.py_buffer(token_ids),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def _shard_file(folder: str, shard: int) -> str:
    return f"{folder}/shard-{shard:07d}.rans"
