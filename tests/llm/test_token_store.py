"""Round-trip and corruption tests for the rANS coder and token store. All text is synthetic."""

from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from eodlake.errors import LakeError
from eodlake.llm.queries import TOKENIZER_FILE
from eodlake.llm.rans import SCALE, CorruptDataError, RansCoder, quantize_frequencies
from eodlake.llm.token_store import read_token_store, write_token_store
from eodlake.llm.tokens import TextEncoder, tokenizer_path
from tests.builders import values
from tests.llm.corpus import documents, edge_case_rows, generate_text, token_ids

ROWS = [
    *((7 * n % 300 - 20, generate_text(n, n)) for n in range(300)),
    *edge_case_rows(),
]


@pytest.fixture(scope="module")
def encoder(spark):
    return TextEncoder(spark, tokenizer_path(TOKENIZER_FILE), 1)


@pytest.fixture
def store(spark, encoder, tmp_path, like_a_cluster):
    store_dir = tmp_path / "a store"
    write_token_store(
        documents(spark, ROWS), encoder, str(store_dir), block_tokens=3000
    )
    return store_dir


def flip_bit(path, offset):
    """Corrupt a file by flipping the lowest bit of the byte at ``offset``."""
    content = bytearray(path.read_bytes())
    content[offset] ^= 1
    path.write_bytes(content)


@settings(max_examples=40, deadline=None, database=None, derandomize=True)
@given(
    st.integers(0, 5000), st.integers(1, 70_000), st.floats(1.05, 6), st.integers(0, 99)
)
def test_rans_coder_round_trip(count, vocab_size, skew, seed):
    symbols = np.random.default_rng(seed).zipf(skew, count) % vocab_size
    frequencies = quantize_frequencies(np.bincount(symbols, minlength=vocab_size))
    coder = RansCoder(frequencies)
    assert frequencies.sum() == SCALE
    assert np.array_equal(coder.decode(*coder.encode(symbols), count), symbols)


def test_rans_coder_compresses_near_entropy_and_detects_corruption():
    symbols = np.random.default_rng(1).zipf(1.2, 500_000) % 20_000
    counts = np.bincount(symbols)
    coder = RansCoder(quantize_frequencies(counts * 10**9))
    states, words = coder.encode(symbols)
    assert len(states) > 500
    assert (
        8 * (states.nbytes + words.nbytes)
        < -1.02 * np.log2(counts[symbols] / len(symbols)).sum()
    )
    for corrupt_words in (words[:-1], words[::-1]):
        with pytest.raises(CorruptDataError):
            coder.decode(states, corrupt_words, len(symbols))


def test_round_trip_preserves_ids_and_order_across_shards_and_blocks(spark, store):
    actual = sorted(
        read_token_store(spark, str(store)).collect(), key=lambda row: row.start
    )
    expected = zip(
        (doc_id for doc_id, _ in ROWS),
        map(tuple, token_ids([text for _, text in ROWS], 1)),
    )
    assert Counter(
        (row.doc_id, tuple(np.frombuffer(row.ids, "<u4").tolist())) for row in actual
    ) == Counter(expected)
    assert [row.doc_id for row in actual] == [
        None,
        None,
        *sorted(row[0] for row in ROWS if row[0] is not None),
    ]
    assert [row.start + row.n_tokens for row in actual] == list(
        accumulate(len(row.ids) // 4 for row in actual)
    )
    shards = list(store.glob("*.rans"))
    assert 3 < len(shards) < spark.read.parquet(str(store / "checkpoints")).count() / 3
    assert sum(shard.stat().st_size for shard in shards) < 1.2 * sum(
        row.n_tokens for row in actual
    )


def test_corruption_is_detected_and_intact_blocks_remain_readable(spark, store):
    flip_bit(min(store.glob("*.rans")), 100)
    assert set(
        values(read_token_store(spark, str(store), (200, 209)), "doc_id")
    ) == set(range(200, 210))
    with pytest.raises(Exception, match="fails its checksum"):
        read_token_store(spark, str(store)).count()
    with (store / "frequencies.bin").open("ab") as frequency_file:
        frequency_file.write(bytes(4))
    with pytest.raises(Exception, match="frequency table"):
        read_token_store(spark, str(store), (200, 209)).count()


def test_empty_store_round_trips_and_non_empty_directory_is_rejected(
    spark, encoder, tmp_path
):
    write_token_store(documents(spark, []), encoder, str(tmp_path))
    assert read_token_store(spark, str(tmp_path)).isEmpty()
    with pytest.raises(LakeError, match="not empty"):
        write_token_store(documents(spark, ROWS), encoder, str(tmp_path))
