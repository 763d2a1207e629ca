"""Test the rule cascade and rule ensemble quality filters. All texts are synthetic; some are deliberately corrupted."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from eodlake.llm.rule_cascade import (
    DEFAULT_RULES,
    REPORTED_METRICS,
    RuleEstimate,
    estimate_rules,
    apply_rule_cascade,
)
from eodlake.llm.rule_ensemble import fit_rule_ensemble
from eodlake.llm.rule_fitting import (
    evaluate_rule,
    fit_lasso_logistic,
    extract_tree_rules,
)
from tests.builders import values
from tests.llm.corpus import documents, junk, edge_case_rows, generate_text, split_words

UNRANKED_RULES = [
    RuleEstimate(name, condition, 0.1, 1.0) for name, condition in DEFAULT_RULES.items()
]


def compute_quality_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    base_failed = len(words) < 50 or 2 * n_repeat_words > len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def create_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int").selectExpr(
        "*", "'x' AS label", "'y' AS text"
    )


def test_metrics_match_python_reference(spark):
    rng = random.Random(1)
    fragments = ["a", "b", "B", "<é>", "😀", " ", " ", "\n", "\r\n", "\t", "\u00a0"]
    rows = [
        *(
            (n, "".join(rng.choices(fragments, k=rng.randrange(400))))
            for n in range(200)
        ),
        *edge_case_rows(),
    ]
    unique_words = " ".join(f"w{n}" for n in range(26))
    rows += [
        (300, "a a a a"),
        (301, f"{unique_words} {'r ' * 26}"),
        (302, f"{unique_words} {'r ' * 27}"),
    ]
    result_df = apply_rule_cascade(documents(spark, rows), UNRANKED_RULES)
    assert values(result_df, "doc_id", *REPORTED_METRICS, "base_failed") == Counter(
        (doc_id, *compute_quality_metrics(text)) for doc_id, text in rows
    )
    assert result_df.filter("base_failed AND kept").isEmpty()


def test_each_rule_rejects_matching_text_and_keeps_clean_text(spark):
    clean_text = generate_text(1, 120)
    words = clean_text.split()
    text_by_rule = {
        None: clean_text,
        "base": "too short",
        "many_symbols": " | ".join(words),
        "odd_word_length": " ".join(word * 5 for word in words),
        "repeated_lines": " ".join(words) + "\nmenu" * 9,
        "bullet_list": "\n".join(
            f" - {word} {other}" for word, other in zip(words, words[::-1])
        ),
        "cut_off_lines": "...\n".join(words),
        "shouting": clean_text.upper(),
        "mostly_digits": " ".join(map(str, range(1000, 1100))),
        "broken_encoding": clean_text.replace("k", "\ufffd"),
        "placeholder_text": f"{clean_text} Lorem ipsum dolor sit amet",
    }
    docs_df = documents(spark, list(enumerate(text_by_rule.values())))
    result_df = apply_rule_cascade(docs_df, estimate_rules(docs_df))
    assert set(values(result_df, "doc_id", "rejected_by", "kept")) == {
        (n, name, not name) for n, name in enumerate(text_by_rule)
    }


def test_cascade_orders_rules_by_rejections_per_cost_and_short_circuits(spark):
    docs_df = documents(
        spark, [(doc_id, generate_text(doc_id, 60)) for doc_id in range(100)]
    )
    slow_condition = "aggregate(sequence(doc_id, 200000), 0, (hashed, step) -> hash(hashed, step)) <> 7 AND doc_id < 80"
    estimates = estimate_rules(
        docs_df,
        {"a_slow": slow_condition, "b_rare": "doc_id < 0", "c_common": "doc_id < 60"},
    )
    assert [round(rule.rejected_share, 1) for rule in estimates] == [0.8, 0.0, 0.6]
    assert values(apply_rule_cascade(docs_df, estimates), "rejected_by") == {
        "c_common": 60,
        "a_slow": 20,
        None: 20,
    }

    raising_rule = RuleEstimate("trap", "raise_error(text) IS NULL", 0.9, 9.0)
    assert values(
        apply_rule_cascade(
            docs_df, [raising_rule, RuleEstimate("all", "n_words > 0", 0.2, 1.0)]
        ),
        "rejected_by",
    ) == {"all": 100}


def test_cascade_handles_empty_input(spark):
    empty_df = documents(spark, [])
    assert apply_rule_cascade(empty_df, estimate_rules(empty_df)).isEmpty()


def test_sparse_ensemble_classifies_held_out_text_and_scores_edge_cases(spark):
    rows = [
        (n, junk(n, 30 + n % 90) if n % 4 == 0 else generate_text(n, 30 + n % 90))
        for n in range(800)
    ]
    labels = [
        *((n, int(n % 4 > 0)) for n in range(600)),
        (0, 0),
        (1, None),
        (None, 1),
        (2, 7),
        (99_999, 0),
    ]
    model = fit_rule_ensemble(
        documents(spark, [*rows, *edge_case_rows()]),
        create_labels_df(spark, labels),
        max_training_rows=500,
    )
    scores = dict(model.scores(documents(spark, rows[600:])).collect())
    assert (
        sum((score >= 0.3) != (doc_id % 4 > 0) for doc_id, score in scores.items()) <= 1
    )
    assert 0 < len(model.describe()) < 20

    edge_cases_df = documents(spark, edge_case_rows())
    scored_rows = model.scores(edge_cases_df).collect()
    assert Counter(row.doc_id for row in scored_rows) == Counter(
        doc_id for doc_id, _ in edge_case_rows()
    )
    assert (
        all(0 < row.score < 1 for row in scored_rows)
        and dict(scored_rows)[9000] == dict(scored_rows)[9001]
    )
    accepted_df = model.accepted_rows(edge_cases_df, 0.3)
    assert accepted_df.columns == edge_cases_df.columns
    assert values(accepted_df, "doc_id") == Counter(
        row.doc_id for row in scored_rows if row.score >= 0.3
    )
    assert model.accepted_rows(documents(spark, []), 0.3).isEmpty()


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.5), ([(1, 1)], 0.75), ([(1, 1), (2, 0)], 0.5)]
)
def test_ensemble_predicts_class_prior_without_informative_features(
    spark, labels, score
):
    docs_df = documents(spark, [(1, "alike"), (2, "alike"), (3, None)])
    scored_rows = (
        fit_rule_ensemble(docs_df, create_labels_df(spark, labels))
        .scores(docs_df)
        .collect()
    )
    assert [row.score for row in scored_rows] == pytest.approx([score] * 3)


def test_lasso_converges_and_selects_predictive_rule():
    rng = np.random.default_rng(1)
    features = rng.random((3000, 4))
    true_labels = (features[:, 0] > 0.5) & (features[:, 1] <= 0.6)
    labels = (true_labels ^ (rng.random(3000) < 0.05)).astype(float)
    rule_matrix = np.column_stack(
        [
            evaluate_rule(rule, features)
            for rule in extract_tree_rules(features, labels, trees=20, depth=3)
        ]
    )
    intercept, weights = fit_lasso_logistic(rule_matrix, labels, 0.005)

    gradient = (
        rule_matrix.T
        @ (1 / (1 + np.exp(-intercept - rule_matrix @ weights)) - labels)
        / len(labels)
    )
    assert np.abs(gradient).max() < 0.005 + 1e-4
    assert gradient[weights != 0] == pytest.approx(
        -0.005 * np.sign(weights[weights != 0]), abs=1e-4
    )
    assert np.count_nonzero(weights) < len(weights) / 8
    assert np.mean((intercept + rule_matrix @ weights > 0) == true_labels) > 0.99
