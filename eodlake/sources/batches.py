"""Coalescing of the Arrow record batches that a task returns to Spark."""

from collections.abc import Iterable, Iterator

import pyarrow as pa

_BATCH_ROWS = 10_000
# Limit the number of pending batches, since each holds its own buffers regardless of row count.
_BATCH_PARTS = 256


def coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Combine ``batches`` into larger ones, since the per-batch transfer overhead costs as much as hundreds of rows."""
    pending_batches, row_count = [], 0
    for batch in batches:
        pending_batches.append(batch)
        row_count += len(batch)
        if row_count >= _BATCH_ROWS or len(pending_batches) >= _BATCH_PARTS:
            yield from pa.Table.from_batches(
                pending_batches
            ).combine_chunks().to_batches()
            pending_batches, row_count = [], 0
    if row_count:
        yield from pa.Table.from_batches(pending_batches).combine_chunks().to_batches()
