"""Test containment search against a brute-force comparison of all document-item pairs. All texts are synthetic."""

import random
from collections import Counter
from fractions import Fraction

import pytest
import regex

from eodlake.llm.decontamination import index_benchmark
from tests.builders import values
from tests.llm.corpus import documents, edge_case_rows, generate_text

SHARED_PROMPT = "choose the one best answer to the question that follows here"
BENCHMARK_ITEMS = [
    *((n, generate_text(n, 5 + n**2 // 3)) for n in range(24)),
    *((100 + n, f"{SHARED_PROMPT} {generate_text(100 + n, 14)}") for n in range(20)),
    (200, "three little words"),
    (201, "two words"),
    (202, None),
    (203, ""),
    (204, "same " * 9),
    (None, generate_text(205, 12)),
    (3, generate_text(3, 8)),
    (206, generate_text(3, 8).upper()),
]


def benchmark(spark, items=BENCHMARK_ITEMS):
    return spark.createDataFrame(items, "item_id long, text string").selectExpr(
        "*", "1 AS item", "2 AS words"
    )


def damaged(text, rng):
    words = text.split()
    for _ in range(rng.randint(0, len(words) // 12 + 1)):
        words[rng.randrange(len(words))] = "zzz"
    return " ".join(words)


def contaminated_rows():
    rng = random.Random(1)
    texts = [text for _, text in BENCHMARK_ITEMS if text]
    rows = [
        (
            n,
            f"{generate_text(500 + n, 80)} {damaged(rng.choice(texts), rng)} {generate_text(700 + n, 9)}",
        )
        for n in range(150)
    ]
    return [
        *rows,
        (150, f"{generate_text(1, 20_000)} {' '.join(texts)}"),
        (151, SHARED_PROMPT),
        (None, texts[9]),
        *edge_case_rows(),
    ]


def expected_leaks(rows, threshold):
    def get_shingles(text, width):
        words = regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())
        return {
            tuple(words[start : start + width])
            for start in range(len(words) - width + 1)
        }

    item_shingles = [
        (
            item_id,
            get_shingles(text, 5) or get_shingles(text, 4) or get_shingles(text, 3),
        )
        for item_id, text in set(BENCHMARK_ITEMS)
    ]
    leaks = {}
    for row in set(rows):
        doc_shingles = set().union(
            *(get_shingles(row[1], width) for width in (3, 4, 5))
        )
        overlaps = [
            (item_id, len(shingles & doc_shingles), len(shingles))
            for item_id, shingles in item_shingles
            if shingles
        ]
        leaks[row] = [
            overlap
            for overlap in overlaps
            if Fraction(*overlap[1:]) >= Fraction(str(threshold))
        ]
    return leaks


@pytest.mark.parametrize(("threshold", "broadcast_limit"), [(0.8, "10m"), (0.5, "-1")])
def test_leaks_match_brute_force(spark, configure, threshold, broadcast_limit):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    rows = contaminated_rows()
    expected = Counter(
        (row[0], *leak)
        for row, leaks in expected_leaks(rows, threshold).items()
        for leak in leaks
    )
    leaks_df = index_benchmark(benchmark(spark), threshold=threshold).leaks(
        documents(spark, rows)
    )
    assert (
        values(leaks_df, "doc_id", "item_id", "shared_shingles", "item_shingles")
        == expected
    )
    assert sum(shared < size for _, _, shared, size in expected) > 10


def test_verdicts_and_clean_rows_evaluate_each_row_independently(spark):
    rows = contaminated_rows()
    index = index_benchmark(benchmark(spark))
    docs_df = documents(spark, rows)
    leaks = expected_leaks(rows, 0.8)
    assert values(
        index.verdicts(docs_df), "doc_id", "contaminated", "n_items"
    ) == Counter((row[0], bool(leaks[row]), len(leaks[row])) for row in rows)
    clean_df = index.clean_rows(docs_df)
    assert clean_df.columns == docs_df.columns
    assert values(clean_df, "doc_id", "text") == Counter(
        row for row in rows if not leaks[row]
    )
    assert index.verdicts(documents(spark, [])).isEmpty()


def test_threshold_is_inclusive_and_signature_counts_match_size_partition(spark):
    words = [f"w{n}" for n in range(204)]
    index = index_benchmark(
        benchmark(spark, [(1, " ".join(words[:19])), (2, " ".join(words[::-1]))])
    )
    docs_df = documents(
        spark, [(1, ", ".join(words[:16]).upper()), (2, " ".join(words[:15]))]
    )
    assert values(index.leaks(docs_df), "doc_id", "containment") == {(1, 0.8): 1}
    assert sorted(values(index.signatures, "item").values()) == [3 + 2, 51 + 2]


def test_empty_benchmark_keeps_all_rows(spark):
    docs_df = documents(spark, edge_case_rows())
    assert index_benchmark(benchmark(spark, [])).clean_rows(docs_df).count() == len(
        edge_case_rows()
    )
