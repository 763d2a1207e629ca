"""Test the MaxEnt language model's token counts, normalization and held-out performance. All texts are synthetic."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from eodlake.llm.maxent import SHARED_OUTPUTS, fit_maxent
from eodlake.llm.maxent_features import FANOUT, OUTPUTS, FactoredSoftmax, tree_prior
from tests.llm.corpus import (
    documents,
    lower_ascii,
    edge_case_rows,
    generate_text,
    split_words,
)


def tokenize(text):
    return [*split_words(lower_ascii(text)), None]


def sort_by_id(rows):
    return sorted(rows, key=lambda row: (row[0] or -1, row[1]))


@pytest.mark.usefixtures("like_a_cluster")
def test_counts_and_base_scores_are_exact_beyond_broadcast_vocabulary(spark):
    train_rows = [*((n, generate_text(n, 300)) for n in range(30)), *edge_case_rows()]
    eval_rows = [
        *((100 + n, generate_text(100 + n, 200, "ab"[n % 2] * 2)) for n in range(10)),
        *edge_case_rows(),
    ]
    counts = Counter(token for _, text in train_rows for token in tokenize(text))
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)

    def compute_expected(doc_id, text):
        token_counts = [counts[token] for token in tokenize(text)]
        return (
            doc_id,
            len(token_counts),
            sum(map(bool, token_counts)),
            sum(math.log10((count + 0.5) / smoothed_total) for count in token_counts),
        )

    model = fit_maxent(
        documents(spark, train_rows),
        hash_bits=14,
        head_words=0,
        mixing_steps=2,
        task_tokens=5000,
    )
    actual = sort_by_id(model.scores(documents(spark, eval_rows)).collect())
    assert (model.train_tokens, model.distinct_tokens) == (counts.total(), len(counts))
    assert len(counts) > 2 * OUTPUTS
    assert [row[:4] for row in actual] == [
        pytest.approx(row)
        for row in sort_by_id(compute_expected(*row) for row in eval_rows)
    ]
    assert all(-math.inf < row.score < 0 for row in actual)


def test_held_out_score_beats_unigram_baseline_and_shuffled_text(spark):
    rng = random.Random(1)

    def sample_markov_chain():
        words = [rng.randrange(200)]
        while len(words) < 300:
            words.append((7 * words[-1] + rng.randrange(3)) % 200)
        return [f"w{word}" for word in words]

    model = fit_maxent(
        documents(
            spark, [(doc_id, " ".join(sample_markov_chain())) for doc_id in range(400)]
        ),
        task_tokens=20_000,
    )
    held_out = sample_markov_chain()
    texts = [
        (1, " ".join(held_out)),
        (2, " ".join(rng.sample(held_out, len(held_out)))),
    ]
    original, shuffled = sort_by_id(model.scores(documents(spark, texts)).collect())
    assert original.base_score == pytest.approx(shuffled.base_score)
    assert (
        shuffled.score
        < original.base_score
        < 3 * original.score
        < 3 * 280 * math.log10(1 / 3)
    )


def test_handles_empty_training_and_scoring_input(spark):
    model = fit_maxent(documents(spark, []), hash_bits=10, mixing_steps=1)
    assert model.scores(documents(spark, [])).isEmpty()
    (row,) = model.scores(documents(spark, [(1, "a b")])).collect()
    assert tuple(row) == pytest.approx((1, 3, 0, 0, -3 * math.log10(SHARED_OUTPUTS)))


def test_probabilities_sum_to_one_and_skip_gram_feature_ignores_noise():
    rng = np.random.default_rng(1)
    softmax = FactoredSoftmax(
        tree_prior(np.ones(OUTPUTS)), np.zeros((1 << 18, FANOUT), np.float32)
    )
    context_ids = rng.integers(0, 5, 20_000)
    sequences = np.column_stack(
        [
            context_ids,
            rng.integers(100, 600, (len(context_ids), 2)),
            1000 + 501 * context_ids,
        ]
    )
    softmax.learn(
        sequences.ravel(),
        np.full(len(sequences), 4),
        np.zeros(1 << 18, np.int64),
        rate=0.1,
    )

    completions = np.column_stack(
        [np.tile([3, 700, 701], (OUTPUTS, 1)), np.arange(OUTPUTS)]
    )
    probabilities = (
        np.exp(softmax.gains(completions.ravel(), np.full(OUTPUTS, 4))[3::4]) / OUTPUTS
    )
    assert probabilities.sum() == pytest.approx(1, abs=1e-5)
    assert probabilities[1000 + 501 * 3] > 0.5
