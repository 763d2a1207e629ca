"""Test SimHash fingerprints, LSH keys and near-duplicate groups against brute force. All texts are synthetic."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash

from eodlake.llm.golay import MEAN_KEYS, GolayHasher
from eodlake.llm.simhash import (
    near_duplicate_edges,
    near_duplicate_groups,
    drop_near_duplicates,
)
from tests.builders import values
from tests.llm.corpus import (
    documents,
    lower_ascii,
    edge_case_rows,
    generate_text,
    split_words,
)

HASHER = GolayHasher()


def compute_fingerprint(text):
    words = split_words(lower_ascii(text))
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, min(len(words), 1)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), seed=42) for shingle in shingles]
    return to_signed_int64(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
        )
    )


def to_signed_int64(bits):
    return bits - (bits >> 63 << 64)


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components |= dict.fromkeys(merged, merged)
    return {node: frozenset(component) for node, component in components.items()}


def find_near_duplicate_pairs(fingerprints, max_distance=4):
    return [
        pair
        for pair in combinations(set(fingerprints), 2)
        if ((pair[0] ^ pair[1]) % 2**64).bit_count() <= max_distance
    ]


@pytest.fixture(scope="module")
def corpus():
    """Return (row, fingerprint, group fingerprints) tuples. Successive small edits link distant versions transitively."""
    rows, rng = [
        *edge_case_rows(),
        *((doc_id, generate_text(0, 40)) for doc_id in range(100, 160)),
    ], random.Random(1)
    for base_index in range(4):
        words = generate_text(10 + base_index, 500).split()
        for _ in range(14):
            words[rng.randrange(len(words))] = "edited"
            rows.append((rng.randrange(200, 9000), " ".join(words)))
    rows += [(None, rows[-1][1]), (-5, "ONE  two\nthree")]
    fingerprints = [compute_fingerprint(text) for _, text in rows]
    groups = find_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints)
    )
    assert any(
        len(find_near_duplicate_pairs(group)) < len(group) * (len(group) - 1) / 2
        for group in groups.values()
    )
    return [
        (row, fingerprint, groups[fingerprint])
        for row, fingerprint in zip(rows, fingerprints)
    ]


def min_id_per_group(corpus):
    ids_by_group = {
        group: [
            row[0]
            for row, _, row_group in corpus
            if row_group == group and row[0] is not None
        ]
        for _, _, group in corpus
    }
    return {
        group: min(doc_ids, default=None) for group, doc_ids in ids_by_group.items()
    }


@pytest.mark.usefixtures("like_a_cluster")
def test_fingerprints_and_groups_match_brute_force(spark, corpus):
    groups_df = near_duplicate_groups(documents(spark, [row for row, _, _ in corpus]))
    min_ids = min_id_per_group(corpus)
    assert values(groups_df, *groups_df.columns) == Counter(
        (row[0], fingerprint, min_ids[group]) for row, fingerprint, group in corpus
    )


@pytest.mark.usefixtures("like_a_cluster")
def test_deduplication_keeps_one_row_per_group_and_shuffles_text_once(
    spark, corpus, capsys
):
    docs_df = documents(spark, [row for row, _, _ in corpus])
    group_by_row = {row: group for row, _, group in corpus}
    deduplicated_df = drop_near_duplicates(docs_df)
    deduplicated_df.explain()
    downstream_plan = capsys.readouterr().out.partition("RoundRobinPartitioning")[0]
    assert (
        deduplicated_df.columns == docs_df.columns
        and downstream_plan.count("Exchange hashpartitioning") == 1
    )
    assert Counter(
        (group_by_row[row[:2]], row.doc_id) for row in deduplicated_df.collect()
    ) == Counter(min_id_per_group(corpus).items())


def test_handles_empty_input(spark):
    assert near_duplicate_groups(documents(spark, [])).isEmpty()


@pytest.mark.parametrize(("distance", "cell_keys"), [(4, 100), (2, 8192)])
def test_oversized_buckets_preserve_connected_components(spark, distance, cell_keys):
    rng = random.Random(2)
    base_fingerprint = rng.getrandbits(64)
    fingerprints = {
        to_signed_int64(
            base_fingerprint ^ sum(1 << bit for bit in rng.sample(range(40, 64), 6))
        )
        for _ in range(700)
    }
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint long"
    )
    edges = near_duplicate_edges(fingerprints_df, distance, cell_keys).collect()
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, distance)
    )


def test_golay_code_is_perfect():
    codewords = HASHER.near_codewords(np.arange(1 << 15))
    assert set((codewords >= 0).sum(axis=1)) == {1, 6}
    error_patterns = np.array(
        [
            sum(1 << bit for bit in bits)
            for weight in range(4)
            for bits in combinations(range(23), weight)
        ]
    )
    assert (
        set(HASHER.near_codewords(error_patterns)[:, 0]) == {0}
        and len(error_patterns) == 1 << 11
    )


def test_fingerprints_within_four_bits_share_a_key_and_unrelated_ones_rarely_collide():
    rng, count = np.random.default_rng(3), 30_000
    fingerprints = rng.integers(-(2**63), 2**63, count)
    flip_masks = np.bitwise_or.reduce(1 << rng.integers(0, 64, (4, count)))
    (keys, row_indices), (flipped_keys, flipped_row_indices) = HASHER.keys(
        fingerprints
    ), HASHER.keys(fingerprints ^ flip_masks)
    matches = np.intersect1d(
        keys * count + row_indices,
        flipped_keys * count + flipped_row_indices,
        assume_unique=True,
    )
    assert len(set(matches % count)) == count
    assert len(keys) / count == pytest.approx(MEAN_KEYS, rel=0.1)
    assert (np.diff(np.sort(keys)) == 0).mean() < 0.001
