"""A quality classifier built from a sparse ensemble of weighted rules over text statistics.

Candidate rules come from the decision paths of boosted trees and are weighted by lasso logistic regression. Rules with
nonzero weights are compiled into one column expression, so scoring needs no Python UDF and skips unused statistics.
"""

import operator
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, exp, expr, lit, struct, when

from eodlake.llm.measures import with_text_metrics, select_with_pushdown_barrier
from eodlake.llm.rows import hash_sample
from eodlake.llm.rule_fitting import (
    Rule,
    evaluate_rule,
    fit_lasso_logistic,
    log_odds,
    extract_tree_rules,
)
from eodlake.llm.texts import id_and_text, text_or_empty

# Each statistic is a (numerator, denominator) pair of SQL expressions over the ``with_text_metrics`` columns. Word
# variety uses log counts because the raw type-token ratio decreases with length, even for high-quality text.
STATISTICS = {
    "log_words": ("ln(1 + n_words)", "1"),
    "word_length": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "word_variety": ("1 + ln(1 + size(array_distinct(words)))", "1 + ln(1 + n_words)"),
    "repeated_line_share": ("n_dup_lines", "n_lines"),
    "symbol_share": ("n_symbols", "word_chars"),
    "capital_share": (r"regexp_count(text, r'\p{Lu}')", "word_chars"),
    "digit_share": ("regexp_count(text, '[0-9]')", "word_chars"),
    "stops_per_word": (
        "octet_length(text) - octet_length(replace(text, '.'))",
        "n_words",
    ),
    "exclamations_per_word": (
        "octet_length(text) - octet_length(replace(text, '!'))",
        "n_words",
    ),
}
_STATISTIC_NAMES = list(STATISTICS)


@dataclass(frozen=True)
class RuleEnsemble:
    """A binary classifier whose log odds of label 1 are the intercept plus the weights of all matching rules."""

    intercept: float
    weights: dict[Rule, float]

    def scores(self, docs: DataFrame) -> DataFrame:
        """Return (doc_id, score) for every row, including duplicates and null ids. Empty input gives empty output.

        Null text is scored as empty, and long text is not truncated. A value equal to a threshold does not count as
        above it.
        """
        return select_with_pushdown_barrier(
            _with_statistics(id_and_text(docs)), "doc_id", {"score": self._compiled()}
        )

    def accepted_rows(self, docs: DataFrame, min_score: float) -> DataFrame:
        """Filter ``docs`` to rows scoring at least ``min_score``, preserving all columns."""
        features_df = _with_statistics(
            docs.select(struct("*").alias("row"), text_or_empty("text").alias("text"))
        )
        scored_df = select_with_pushdown_barrier(
            features_df, "row", {"score": self._compiled()}
        )
        return scored_df.filter(col("score") >= min_score).select("row.*")

    def describe(self) -> list[str]:
        """Return human-readable rules, sorted by descending absolute weight."""
        return [
            f"{weight:+.2f} if "
            + " and ".join(
                f"{_STATISTIC_NAMES[feature]} {'>' if above else '<='} {threshold:.4g}"
                for feature, above, threshold in rule
            )
            for rule, weight in sorted(
                self.weights.items(), key=lambda item: -abs(item[1])
            )
        ]

    def _compiled(self) -> Column:
        margin = lit(self.intercept)
        for rule, weight in self.weights.items():
            conditions = [
                (col(_STATISTIC_NAMES[feature]) > threshold) == above
                for feature, above, threshold in rule
            ]
            margin += when(reduce(operator.and_, conditions), weight).otherwise(0.0)
        return 1 / (1 + exp(-margin))


def fit_rule_ensemble(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    *,
    max_training_rows: int = 10_000,
    trees: int = 30,
    depth: int = 3,
    penalty: float = 0.001,
) -> RuleEnsemble:
    """Fit a rule ensemble to the texts of up to ``max_training_rows`` rows sampled from ``labels`` (doc_id, 0 or 1).

    Null labels and labels with no matching document are ignored. Duplicate labels each count, while documents are
    deduplicated by id. If either class is missing, every text is scored with the smoothed positive rate.
    """
    non_null_labels = labels.select(
        "doc_id", col(label_column).cast("double").alias("label")
    ).dropna()
    sampled_labels = hash_sample(
        non_null_labels.filter(col("label").isin(0, 1)),
        max_training_rows,
        "doc_id",
        "label",
    )
    sampled_labels = broadcast(
        docs.sparkSession.createDataFrame(
            sampled_labels.toArrow(), sampled_labels.schema
        )
    )
    sample = (
        _with_statistics(id_and_text(docs).join(sampled_labels, "doc_id", "left_semi"))
        .groupBy("doc_id")
        .agg(F.min(struct(*_STATISTIC_NAMES)).alias("statistics"))
        .join(sampled_labels, "doc_id")
        .select("doc_id", "label", "statistics.*")
        .toArrow()
        .sort_by([("doc_id", "ascending"), ("label", "ascending")])
    )
    features = np.column_stack([sample[name].to_numpy() for name in _STATISTIC_NAMES])
    targets = sample["label"].to_numpy()
    rules = (
        extract_tree_rules(features, targets, trees, depth)
        if 0 < targets.sum() < len(targets)
        else []
    )
    if not rules:
        return RuleEnsemble(log_odds(targets), {})
    intercept, weights = fit_lasso_logistic(
        np.column_stack([evaluate_rule(rule, features) for rule in rules]),
        targets,
        penalty,
    )
    return RuleEnsemble(
        intercept,
        {rule: float(weight) for rule, weight in zip(rules, weights) if weight},
    )


def _with_statistics(texts_df: DataFrame) -> DataFrame:
    ratios = {
        name: expr(f"double({numerator}) / greatest({denominator}, 1)")
        for name, (numerator, denominator) in STATISTICS.items()
    }
    return with_text_metrics(texts_df).withColumns(ratios)
