"""Test the byte network's gradients, windowing and accuracy on held-out texts in synthetic languages."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from eodlake.llm.byte_network import (
    MAX_FILTER_WIDTH,
    ByteNetwork,
    softmax,
    train_network,
)
from eodlake.llm.language_id import fit_language_identifier, text_windows
from tests.builders import values
from tests.llm.corpus import SYLLABLES, documents, edge_case_rows, generate_text

LANGUAGES = list(SYLLABLES)


@pytest.fixture(scope="module")
def identifier(spark):
    """Fit a language identifier on an imbalanced corpus with 90% of the texts in one language."""
    languages = ["aa"] * 450 + ["bb", "cc"] * 25
    rows = [
        (doc_id, generate_text(doc_id, 60, language), language)
        for doc_id, language in enumerate(languages)
    ]
    invalid_rows = [
        (600, None, "dd"),
        (601, "12 34", "ee"),
        (602, generate_text(1, 50), None),
    ]
    return fit_language_identifier(
        documents(spark, [*rows, *invalid_rows]), max_training_windows=2000, steps=150
    )


def test_classifies_held_out_documents_using_full_text(spark, identifier):
    rows = [(n, generate_text(1000 + n, 8 + n, LANGUAGES[n % 3])) for n in range(90)]
    rows += [
        (91, f"{generate_text(1, 2000, 'aa')} {generate_text(2, 20_000, 'bb')}"),
        (92, generate_text(3, 30, "cc").upper()),
    ]
    predictions = identifier.predictions(documents(spark, rows)).collect()
    assert identifier.languages == tuple(LANGUAGES)
    assert {row.doc_id: row.lang_pred for row in predictions} == {
        doc_id: LANGUAGES[doc_id % 3] for doc_id, _ in rows
    }
    assert np.median([row.score for row in predictions]) > 0.95


def test_handles_edge_cases_and_empty_input(spark, identifier):
    docs_df = documents(spark, edge_case_rows())
    has_letters = [
        (doc_id, any(map(str.isalpha, text or ""))) for doc_id, text in edge_case_rows()
    ]
    predictions = identifier.predictions(docs_df).collect()
    assert Counter(
        (row.doc_id, row.lang_pred != "und") for row in predictions
    ) == Counter(has_letters)
    assert all(
        row.score == 0 if row.lang_pred == "und" else 1 / 3 <= row.score <= 1
        for row in predictions
    )
    identified_df = identifier.identified_rows(docs_df, 0.9)
    assert identified_df.columns == docs_df.columns
    assert values(identified_df, "doc_id") == Counter(
        row.doc_id for row in predictions if row.score >= 0.9
    )
    assert identifier.predictions(documents(spark, [])).isEmpty()


@pytest.mark.parametrize(
    ("rows", "verdict"),
    [
        ([], ("und", 0.0)),
        ([(1, "?", "aa")], ("und", 0.0)),
        ([(1, "kalo", "aa")], ("aa", 1.0)),
    ],
)
def test_handles_empty_or_minimal_training_data(spark, rows, verdict):
    predictions_df = fit_language_identifier(
        documents(spark, rows), steps=2
    ).predictions(documents(spark, [(1, "word")]))
    assert values(predictions_df, "lang_pred", "score") == {verdict: 1}


def test_each_byte_ngram_is_in_exactly_one_window():
    def get_ngrams(data):
        return [
            data[start : start + MAX_FILTER_WIDTH]
            for start in range(len(data) - MAX_FILTER_WIDTH + 1)
        ]

    texts = [generate_text(1, 200, "bb")[:length] for length in range(300)]
    windows, lengths, counts = text_windows(pa.array(texts))
    window_bytes = iter(
        window[:length].tobytes() for window, length in zip(windows, lengths)
    )
    for text, count in zip(texts, counts):
        assert [
            ngram for _ in range(count) for ngram in get_ngrams(next(window_bytes))
        ] == get_ngrams(f" {text} ".encode())


def test_gradients_equal_finite_differences():
    rng = np.random.default_rng(1)
    windows = rng.integers(0, 256, (12, 20))
    labels = np.arange(12) % 3
    model = train_network(windows, labels, steps=1)
    parameters = [model.kernels, model.output, model.output_bias]

    def compute_loss(index, delta):
        network = ByteNetwork(
            *parameters[:index], parameters[index] + delta, *parameters[index + 1 :]
        )
        return -np.log(softmax(network.logits(windows))[np.arange(12), labels]).mean()

    for index, gradient in enumerate(model.gradients(windows, labels)):
        step = 1e-3 * gradient / np.linalg.norm(gradient)
        assert (
            compute_loss(index, step) - compute_loss(index, -step)
        ) / 2e-3 == pytest.approx(np.linalg.norm(gradient), rel=0.02)
