"""Near-duplicate detection with SimHash, using Golay-code fuzzy hashing to find candidate pairs.

Fingerprints are deduplicated first to collapse exact copies. Their fuzzy keys are then hash-partitioned into cells
of bounded size. Within a cell, fingerprints are self-joined on key and verified by Hamming distance, and each task
emits only a spanning forest of the matches. A cell skewed by many near-duplicates is split into parts, and each pair
of parts is joined in a separate task so that no match is missed.
"""

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    array_sort,
    ceil,
    coalesce,
    col,
    explode_outer,
    lit,
    pmod,
    sequence,
    size,
    struct,
    xxhash64,
)

from eodlake.llm import golay
from eodlake.llm.rows import KEY_TYPE, document_key, keyed_rows
from eodlake.llm.texts import (
    lengths_to_offsets,
    bytes_and_offsets,
    text_or_empty,
    positions_in_runs,
    rebatch_by_text_size,
    word_lists,
)
from eodlake.operators.graph import connected_components
from eodlake.operators.joins import lookup
from eodlake.workspace import materialize_as_parquet

HASH_SEED = 42
CELL_KEYS = 8192

_FINGERPRINT_BATCH_SIZE = 8192
_SHINGLE_BATCH_SIZE = 1 << 15
# Fibonacci hashing: 2^64 divided by the golden ratio spreads consecutive values across the high bits.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def near_duplicate_groups(
    docs: DataFrame,
    *,
    shingle_words: int = 4,
    max_distance: int = 4,
    cell_keys: int = CELL_KEYS,
) -> DataFrame:
    """Return each row's doc_id, signed 64-bit ``fingerprint`` and ``component_id`` (its component's minimum id).

    Fingerprints are connected if their Hamming distance is at most ``max_distance``. Each bit is a majority vote over
    the XXH64 hashes of the text's shingles after ASCII lowercasing, with ties giving 0. Text shorter than a shingle
    is treated as one shingle, and null, empty or blank text has fingerprint 0. Long text is not truncated, empty
    input gives empty output, and duplicate rows are preserved. Rows with a null id are matched like any other, and
    ``component_id`` is null only if every id in the connected component is null.
    """
    fingerprints_df = materialize_as_parquet(
        fingerprints(docs, shingle_words), "fingerprints"
    )
    grouped_df = lookup(
        fingerprints_df,
        _assign_representatives(fingerprints_df, max_distance, cell_keys),
        ["fingerprint"],
        spread="key",
    )
    return grouped_df.select(
        "key.doc_id", "fingerprint", col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 4,
    max_distance: int = 4,
    cell_keys: int = CELL_KEYS,
) -> DataFrame:
    """Keep exactly one row with the minimum id from each ``near_duplicate_groups`` group, preserving all columns."""
    fingerprints_df = materialize_as_parquet(
        fingerprints(docs, shingle_words), "fingerprints"
    )
    representatives_df = (
        _assign_representatives(fingerprints_df, max_distance, cell_keys)
        .filter("leads")
        .select(col("leader").alias("key"))
    )
    return (
        keyed_rows(docs)
        .dropDuplicates(["key"])
        .join(representatives_df, "key")
        .select("row.*")
    )


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Compute the SimHash of every row, returning (key, fingerprint)."""

    def hash_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            yield pa.record_batch(
                {
                    "key": batch["key"],
                    "fingerprint": _simhashes(batch["text"], shingle_words),
                }
            )

    texts_df = docs.select(document_key(), text_or_empty("text").alias("text"))
    return texts_df.mapInArrow(hash_texts, f"key {KEY_TYPE}, fingerprint bigint")


def near_duplicate_edges(
    distinct_df: DataFrame, max_distance: int, cell_keys: int = CELL_KEYS
) -> DataFrame:
    """Return (node, other) edges between distinct fingerprints, with the same connectivity as all matching pairs."""
    if not 0 <= max_distance <= golay.MAX_DISTANCE:
        raise ValueError(
            f"The fuzzy keys find fingerprints that differ in 0 to {golay.MAX_DISTANCE} bits"
        )
    n_cells = distinct_df.count() * golay.MEAN_KEYS // cell_keys + 1
    hasher = golay.GolayHasher()

    def partition_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _FINGERPRINT_BATCH_SIZE):
                yield _group_keys_by_cell(
                    hasher,
                    batch["fingerprint"][
                        start : start + _FINGERPRINT_BATCH_SIZE
                    ].to_numpy(),
                    n_cells,
                )

    def join_and_verify(tile: pa.Table) -> pa.Table:
        keys, simhashes = (
            pc.list_flatten(tile[name]).to_numpy() for name in ("keys", "fingerprints")
        )
        return _spanning_edges(keys, simhashes, max_distance)

    cell_batches_df = distinct_df.select("fingerprint").mapInArrow(
        partition_keys, "cell bigint, keys array<int>, fingerprints array<bigint>"
    )
    part_counts_df = cell_batches_df.groupBy("cell").agg(
        ceil(F.sum(size("keys")) / (2 * cell_keys)).alias("parts")
    )
    skewed_cells_df = materialize_as_parquet(
        part_counts_df.filter(col("parts") > 2), "crowded-cells"
    )
    part_id = pmod(xxhash64("fingerprints"), col("parts"))
    other_part_ids = array_remove(sequence(lit(0), col("parts") - 1), part_id)
    return (
        lookup(
            cell_batches_df,
            skewed_cells_df,
            ["cell"],
            spread="fingerprints",
            how="left",
        )
        .select(
            "cell",
            "keys",
            "fingerprints",
            part_id.alias("own"),
            explode_outer(other_part_ids).alias("other"),
        )
        .select(
            "cell",
            "keys",
            "fingerprints",
            array_sort(array("own", "other")).alias("tile"),
        )
        .groupBy("cell", "tile")
        .applyInArrow(join_and_verify, "node bigint, other bigint")
    )


def _assign_representatives(
    fingerprints_df: DataFrame, max_distance: int, cell_keys: int
) -> DataFrame:
    """Map each distinct fingerprint to its group's representative key (``leader``); ``leads`` flags that key's row."""
    nulls_last_key = struct(col("key.doc_id").isNull().alias("anonymous"), "key")
    distinct_df = materialize_as_parquet(
        fingerprints_df.groupBy("fingerprint").agg(
            F.min(nulls_last_key).alias("first")
        ),
        "fingerprints",
    )
    roots_df = connected_components(
        near_duplicate_edges(distinct_df, max_distance, cell_keys)
    ).toDF("fingerprint", "root")
    members_df = distinct_df.join(roots_df, "fingerprint", "left").withColumn(
        "root", coalesce("root", "fingerprint")
    )
    members_df = materialize_as_parquet(members_df, "groups")
    representatives_df = members_df.groupBy("root").agg(F.min("first").alias("least"))
    return lookup(
        members_df, representatives_df, ["root"], spread="fingerprint"
    ).select(
        "fingerprint",
        col("least.key").alias("leader"),
        (col("first") == col("least")).alias("leads"),
    )


def _simhashes(texts: pa.Array, shingle_words: int) -> np.ndarray:
    """Compute each text's SimHash. Words are joined with spaces so that every shingle is a contiguous byte range."""
    words_per_text = word_lists(pc.ascii_lower(texts))
    empty = pa.scalar("", texts.type)
    space = pa.scalar(" ", texts.type)
    data, word_offsets = bytes_and_offsets(
        pc.binary_join_element_wise(words_per_text.flatten(), empty, space)
    )
    word_counts = words_per_text.value_lengths().fill_null(0).to_numpy()
    widths = np.minimum(word_counts, shingle_words)
    shingle_counts = np.where(word_counts > 0, word_counts - widths + 1, 0)
    first_words = np.repeat(
        lengths_to_offsets(word_counts)[:-1], shingle_counts
    ) + positions_in_runs(shingle_counts)
    starts = word_offsets[first_words]
    ends = word_offsets[first_words + np.repeat(widths, shingle_counts)] - 1
    text_indices = np.repeat(np.arange(len(texts)), shingle_counts)
    text_bytes = data.tobytes()

    bit_counts = np.zeros((len(texts), 64), np.int64)
    for batch_start in range(0, len(text_indices), _SHINGLE_BATCH_SIZE):
        batch_slice = slice(batch_start, batch_start + _SHINGLE_BATCH_SIZE)
        shingles = [
            text_bytes[start:end]
            for start, end in zip(
                starts[batch_slice].tolist(), ends[batch_slice].tolist()
            )
        ]
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)),
            "<u8",
            len(shingles),
        )
        bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64)
        batch_text_indices, text_starts = np.unique(
            text_indices[batch_slice], return_index=True
        )
        # Sum four 16-bit counters at a time, packed into a uint64. No counter can overflow into the next.
        packed_counts = np.add.reduceat(
            bits.astype(np.uint16).view(np.uint64), text_starts
        )
        bit_counts[batch_text_indices] += packed_counts.view(np.uint16)
    return np.packbits(
        2 * bit_counts > shingle_counts[:, None], bitorder="little"
    ).view("<i8")


def _group_keys_by_cell(
    hasher: golay.GolayHasher, simhashes: np.ndarray, n_cells: int
) -> pa.RecordBatch:
    """Return one row per cell with its fuzzy keys, hashed to 32 bits, and their corresponding fingerprints."""
    keys, simhash_indices = hasher.keys(simhashes)
    key_hashes = keys.view(np.uint64) * _HASH_MULTIPLIER
    cell_ids = (key_hashes >> np.uint64(24)).view(np.int64) % n_cells
    order = np.argsort(cell_ids, kind="stable")
    cell_starts = np.flatnonzero(np.diff(cell_ids[order], prepend=-1))
    offsets = pa.array(np.append(cell_starts, len(keys)), pa.int32())
    return pa.record_batch(
        {
            "cell": cell_ids[order[cell_starts]],
            "keys": pa.ListArray.from_arrays(
                offsets, (key_hashes[order] >> np.uint64(8)).astype(np.int32)
            ),
            "fingerprints": pa.ListArray.from_arrays(
                offsets, simhashes[simhash_indices[order]]
            ),
        }
    )


def _spanning_edges(
    keys: np.ndarray, simhashes: np.ndarray, max_distance: int
) -> pa.Table:
    """Build a spanning forest of matches by sorting on key and comparing fingerprints at every lag within a key."""
    order = np.argsort(keys)
    key_counts = np.unique_counts(keys).counts
    run_lengths = np.repeat(key_counts, key_counts)
    nodes, node_indices = np.unique(
        simhashes[order[run_lengths > 1]], return_inverse=True
    )
    roots = np.arange(len(nodes))
    run_lengths = run_lengths[run_lengths > 1]
    for lag in range(1, key_counts.max()):
        node_indices = node_indices[run_lengths > lag]
        run_lengths = run_lengths[run_lengths > lag]
        bits = nodes.view(np.uint64)[node_indices]
        components = roots[node_indices]
        should_merge = (np.bitwise_count(bits[lag:] ^ bits[:-lag]) <= max_distance) & (
            components[lag:] != components[:-lag]
        )
        roots = _union_components(
            roots, components[lag:][should_merge], components[:-lag][should_merge]
        )
    is_child = roots != np.arange(len(nodes))
    return pa.table({"node": nodes[is_child], "other": nodes[roots[is_child]]})


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Union each pair of roots and compress paths so that every node points to its component's minimum node."""
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        is_unmerged = roots[left] != roots[right]
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
    return roots
