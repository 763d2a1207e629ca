"""Apply quality rules as a short-circuit cascade.

Each rule's runtime and rejection rate are measured on a sample. The rules then run as branches of a single CASE
expression, in descending order of rejections per unit cost, so evaluation stops at the first rule a text fails.
Rule order affects only the cost and which failure is reported, never whether a text is kept.
"""

import time
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, expr, when

from eodlake.llm.measures import with_text_metrics, select_with_pushdown_barrier
from eodlake.llm.rows import hash_sample
from eodlake.llm.texts import id_and_text

# Each rule is a SQL predicate over the columns of ``with_text_metrics``. A text is rejected when it is true.
BASE_RULE = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"
DEFAULT_RULES = {
    "many_symbols": "n_symbols > 0.25 * n_words",
    "odd_word_length": "word_chars < 2 * n_words OR word_chars > 15 * n_words",
    "repeated_lines": "n_dup_lines > 0.7 * n_lines",
    "bullet_list": r"n_lines > 4 AND size(filter(lines, line -> line RLIKE r'^\s*[-*•]')) > 0.9 * n_lines",
    "cut_off_lines": "n_lines > 4 AND size(filter(lines, line -> line LIKE ANY ('%...', '%…'))) > 0.3 * n_lines",
    "shouting": r"regexp_count(text, r'\p{Lu}') > 0.4 * word_chars",
    "mostly_digits": "regexp_count(text, '[0-9]') > 0.4 * word_chars",
    "broken_encoding": r"length(text) - length(replace(text, '\uFFFD')) > 0.01 * word_chars",
    "placeholder_text": "contains(text, 'orem ipsum dolor')",
}
REPORTED_METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)

# Differences in job runtime below this threshold are noise.
_TIMER_RESOLUTION_SECONDS = 0.005


class RuleEstimate(NamedTuple):
    """A rule's rejection rate and total runtime in seconds, measured on the sample."""

    name: str
    condition: str
    rejected_share: float
    seconds: float

    @property
    def rejections_per_cost(self) -> float:
        return self.rejected_share / self.seconds


def estimate_rules(
    docs: DataFrame,
    rules: Mapping[str, str] = DEFAULT_RULES,
    *,
    sample_rows: int = 1000,
) -> list[RuleEstimate]:
    """Profile each rule on up to ``sample_rows`` documents, excluding base rule failures, which never reach it."""
    cached_sample = with_text_metrics(
        hash_sample(id_and_text(docs), sample_rows, "doc_id", "text")
    ).persist()
    try:
        sample = cached_sample.filter(f"NOT ({BASE_RULE})")
        n_rows, overhead = _timed_count(sample, "true")
        rule_stats = {
            name: _timed_count(sample, condition) if n_rows else (0, 0.0)
            for name, condition in rules.items()
        }
    finally:
        cached_sample.unpersist()
    # Smooth the rejection counts by 0.5 so that rules with no rejections are still ranked by cost.
    return [
        RuleEstimate(
            name,
            rules[name],
            (n_rejected + 0.5) / (n_rows + 1),
            max(seconds - overhead, _TIMER_RESOLUTION_SECONDS),
        )
        for name, (n_rejected, seconds) in rule_stats.items()
    ]


def first_failed_rule(estimates: list[RuleEstimate]) -> Column:
    """Return the first failed rule's name, checking ``base`` first, or null if all pass. A null condition passes."""
    cascade = when(expr(BASE_RULE), "base")
    for rule in sorted(
        estimates, key=lambda rule: (-rule.rejections_per_cost, rule.name)
    ):
        cascade = cascade.when(expr(rule.condition), rule.name)
    return cascade


def apply_rule_cascade(docs: DataFrame, estimates: list[RuleEstimate]) -> DataFrame:
    """Return doc_id, the ``REPORTED_METRICS``, base_failed, kept, and rejected_by (null if kept) for each row.

    A null or empty text has no words and fails the base rule. Rows with duplicate or null ids are evaluated
    independently. Long texts are not truncated, and empty input returns an empty result. Ties in rule order are
    broken by name.
    """
    output_cols = {name: col(name) for name in REPORTED_METRICS} | {
        "rejected_by": first_failed_rule(estimates)
    }
    evaluated = select_with_pushdown_barrier(
        with_text_metrics(id_and_text(docs)), "doc_id", output_cols
    )
    rejected_by = col("rejected_by")
    status_cols = rejected_by.eqNullSafe("base").alias(
        "base_failed"
    ), rejected_by.isNull().alias("kept")
    return evaluated.select("doc_id", *REPORTED_METRICS, *status_cols, "rejected_by")


def _timed_count(sample: DataFrame, condition: str) -> tuple[int, float]:
    """Return the matching row count and the faster of two runtimes, since the first run also compiles the condition."""
    durations = []
    for _ in range(2):
        start_time = time.perf_counter()
        count = sample.agg(count_if(expr(condition))).collect()[0][0]
        durations.append(time.perf_counter() - start_time)
    return count, min(durations)
