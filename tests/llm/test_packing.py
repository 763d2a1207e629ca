"""Test that sequence packing is lossless and that bins match their size class. All texts are synthetic."""

import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from eodlake.llm.packing import PackingSettings, pack_documents, unpack_sequences
from eodlake.llm.queries import TOKENIZER_FILE
from eodlake.llm.tokens import TextEncoder, tokenizer_path
from tests.llm.corpus import documents, edge_case_rows, generate_text, token_ids

SETTINGS = PackingSettings(capacity=512, classes=12, pad_id=7)


@pytest.fixture(scope="module")
def encoder(spark):
    return TextEncoder(spark, tokenizer_path(TOKENIZER_FILE), 2)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    return [
        *(
            (n, generate_text(n, int(rng.lognormvariate(3.6, 1.2))))
            for n in range(1500)
        ),
        (1500, "a " * 511),
        *edge_case_rows(),
    ]


@pytest.mark.parametrize("file", [TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_encoder_matches_reference_with_and_without_word_cache(spark, file):
    rng = random.Random(2)
    alphabet = "aZ'sé\u0301Σ1.<|> \t\n\x0b\x1c\x85\u00a0\u3000😀"
    texts = [
        *(text or "" for _, text in edge_case_rows()),
        *("".join(rng.choices(alphabet, k=40)) for _ in range(300)),
    ]
    encoder = TextEncoder(spark, tokenizer_path(file), 1)
    expected = token_ids(texts, 1, file)
    for _ in range(2):
        ids, offsets = encoder.encode(pa.array(["skipped", *texts])[1:])
        assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected
    assert encoder.encode(pa.array(["", ""]))[0].tolist() == [1, 1]


def test_each_token_is_packed_exactly_once(spark, encoder, rows):
    pieces = unpack_sequences(
        pack_documents(documents(spark, rows), encoder, SETTINGS)
    ).collect()
    actual = Counter(
        (piece.doc_id, piece.doc_tokens, position, token)
        for piece in pieces
        for position, token in enumerate(
            np.frombuffer(piece.ids, "<u4").tolist(), piece.start
        )
    )
    encoded = zip(
        (doc_id for doc_id, _ in rows), token_ids([text for _, text in rows], 2)
    )
    assert actual == Counter(
        (doc_id, len(ids), *entry)
        for doc_id, ids in encoded
        for entry in enumerate(ids)
    )


def test_bins_match_size_class_with_minimal_padding(spark, encoder, rows):
    sequences = pack_documents(documents(spark, rows), encoder, SETTINGS).collect()
    bins_by_class = defaultdict(list)
    for sequence in sequences:
        lengths, ids = [piece.length for piece in sequence.pieces], np.frombuffer(
            sequence.ids, "<u4"
        )
        assert [
            *(piece.offset for piece in sequence.pieces),
            sequence.n_tokens,
        ] == np.cumsum([0, *lengths]).tolist()
        assert len(ids) == (
            sequence.n_tokens if sequence.n_tokens.bit_count() == 1 else 512
        )
        assert set(ids[sequence.n_tokens :]) <= {7}
        bins_by_class[sequence.size_class].append(lengths)
    assert sum(sum(lengths) < 512 for lengths in bins_by_class.pop(12)) <= 3
    assert set(bins_by_class) == set(range(1, 12))
    for size_class, bins in bins_by_class.items():
        assert all(
            [512 // length for length in lengths] == [size_class] * size_class
            for lengths in bins
        )
    assert len({sequence.sequence_id for sequence in sequences}) == len(sequences)
    assert sum(sequence.n_tokens for sequence in sequences) > 0.98 * 512 * len(
        sequences
    )


def test_packing_is_independent_of_row_order_within_partition(spark, encoder, rows):
    first, second = (
        pack_documents(documents(spark, input_rows, 1), encoder).collect()
        for input_rows in (rows, rows[::-1])
    )
    assert first == second


def test_handles_empty_input_and_power_of_two_length(spark, encoder):
    assert pack_documents(documents(spark, []), encoder).isEmpty()
    (sequence,) = pack_documents(documents(spark, [(1, "a a a")]), encoder).collect()
    assert (sequence.n_tokens, len(sequence.ids)) == (4, 16)
