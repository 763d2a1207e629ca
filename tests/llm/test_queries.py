"""Test the named queries and the corpus pipeline on the sample tables and on small synthetic tables."""

import re
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from eodlake.llm import queries, statements
from tests.builders import values
from tests.comparison import assert_matches_sql
from tests.llm.corpus import (
    documents,
    assign_fold,
    ids_crc32,
    junk,
    edge_case_rows,
    generate_text,
    token_ids,
)


def read_pandas_table(data_dir, name):
    return (
        pq.read_table(f"{data_dir}/{name}.parquet")
        .to_pandas()
        .set_index("doc_id")
        .sort_index()
    )


def write_tables(
    data_dir: Path, docs: list[tuple], labels: list[tuple], items: list[tuple]
) -> str:
    table_specs = {
        "documents": (
            {
                "doc_id": pa.int64(),
                "text": pa.string(),
                "lang": pa.string(),
                "row": pa.string(),
            },
            docs,
        ),
        "labels": ({"doc_id": pa.int64(), "quality": pa.int32()}, labels),
        "benchmark": ({"item_id": pa.int64(), "text": pa.string()}, items),
    }
    for name, (columns, rows) in table_specs.items():
        table = pa.Table.from_pylist(
            [dict(zip(columns, row)) for row in rows], pa.schema(columns)
        )
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.fixture
def result(spark, sample_lake):
    def run_query(query, expected_schema):
        result_df = query(spark, sample_lake)
        assert (
            ", ".join(map(" ".join, result_df.dtypes))
            == f"doc_id bigint, {expected_schema}"
        )
        return result_df.toArrow().to_pandas().set_index("doc_id").sort_index()

    return run_query


@pytest.fixture(scope="module")
def docs(sample_lake):
    return read_pandas_table(sample_lake, "documents")


@pytest.fixture(scope="module")
def ids(docs):
    return {
        doc_id: tokens[:-1]
        for doc_id, tokens in zip(docs.index, token_ids(list(docs.text), 0))
    }


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.benchmark_contamination, statements.BENCHMARK_CONTAMINATION),
        (queries.maximal_chats, statements.MAXIMAL_CHATS),
        (queries.warc_round_trip, statements.ARCHIVED_PAGES),
    ],
    ids=["contamination", "chats", "archives"],
)
def test_query_matches_reference_sql(spark, sample_lake, query, statement):
    assert_matches_sql(query(spark, sample_lake), sample_lake, statement)


def test_language_model_beats_unigram_baseline_on_held_out_documents(result, docs):
    schema = "held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"
    scores_df = result(queries.maxent_scores, schema)
    train_df = scores_df[~scores_df.held_out]
    held_out_df = scores_df[scores_df.held_out]
    assert list(scores_df.held_out) == [
        assign_fold(doc_id, 5) == 1 for doc_id in docs.index
    ]
    assert (
        set(scores_df.train_tokens)
        == {train_df.n_tokens.sum()}
        == {train_df.n_known.sum()}
    )
    assert (held_out_df.score > held_out_df.base_score).mean() > 0.95


def test_both_quality_filters_agree_with_the_labels(result, sample_lake):
    is_high_quality = read_pandas_table(sample_lake, "labels").quality == 1
    metrics_schema = "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint"
    cascade_df = result(
        queries.quality_rule_cascade,
        f"{metrics_schema}, base_failed boolean, kept boolean",
    ).loc[is_high_quality.index]
    assert (cascade_df.kept == is_high_quality)[~cascade_df.base_failed].mean() > 0.98
    ensemble_df = result(
        queries.rule_ensemble_quality, "held_out boolean, score double, predicted int"
    ).loc[is_high_quality.index]
    assert list(ensemble_df.held_out) == [
        assign_fold(doc_id, 5) == 0 for doc_id in is_high_quality.index
    ]
    assert (ensemble_df.predicted == is_high_quality)[
        ensemble_df.held_out
    ].mean() > 0.97


def test_language_id_is_accurate_on_held_out_documents(result, docs):
    predictions_df = result(
        queries.byte_network_languages,
        "held_out boolean, lang_pred string, score double",
    )
    assert list(predictions_df.held_out) == [
        assign_fold(doc_id, 4) == 2 for doc_id in docs.index
    ]
    assert (predictions_df.lang_pred == docs.lang)[
        predictions_df.held_out
    ].mean() > 0.97


def test_exact_duplicates_share_fingerprint_and_component(result, docs):
    components_df = result(
        queries.simhash_components, "fingerprint string, component_id bigint"
    )
    assert components_df.fingerprint.str.fullmatch("[0-9a-f]{16}").all()
    assert (components_df.groupby(docs.text).nunique() == 1).all(axis=None)


def test_packed_piece_checksums_match_token_ids(result, ids):
    schema = "start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, sequence_id bigint, offset bigint"
    pieces_df = result(queries.harmonic_packing, schema)
    for piece in pieces_df.itertuples():
        assert piece.ids_crc32 == ids_crc32(
            [*ids[piece.Index], 2][piece.start : piece.start + piece.length]
        )
    assert (
        pieces_df.length.sum()
        == sum(len(tokens) + 1 for tokens in ids.values())
        > 0.98 * 4096 * pieces_df.sequence_id.nunique()
    )


def test_token_store_checksums_match_token_ids(result, ids):
    stored_df = result(
        queries.token_store_round_trip,
        "start bigint, n_tokens bigint, ids_crc32 bigint",
    )
    assert list(stored_df.ids_crc32) == [
        ids_crc32([*tokens, 1]) for tokens in ids.values()
    ]
    assert list(stored_df.start) == list(
        stored_df.n_tokens.cumsum() - stored_df.n_tokens
    )


def test_rule_scoring_is_single_pass_without_python_udfs(spark, sample_lake, capsys):
    for query in (queries.quality_rule_cascade, queries.rule_ensemble_quality):
        query(spark, sample_lake).explain()
        plan = capsys.readouterr().out
        assert (
            not re.search("Python|Arrow|Pandas|Exchange", plan)
            and plan.count("array_remove(split(") <= 1
        )


def test_pipeline_applies_every_stage(spark, tmp_path):
    benchmark_text = generate_text(5000, 25)
    clean_rows = [
        (n, generate_text(n, 40 + n, "ab"[n % 2] * 2), "ab"[n % 2] * 2)
        for n in range(120)
    ]
    low_quality_rows = [(500 + n, junk(n, 40 + n % 120), "aa") for n in range(240)]
    long_text = generate_text(6000, 4000)
    rejected_texts = [
        None,
        "",
        "12 34 56",
        clean_rows[4][1],
        f"{long_text} more.",
        f"{generate_text(1, 30)} {benchmark_text} {generate_text(2, 40)}",
    ]
    rows = [
        *clean_rows,
        clean_rows[0],
        *low_quality_rows,
        (300, long_text),
        *((n, text, "aa") for n, text in enumerate(rejected_texts, 400)),
    ]
    labels = [
        *((row[0], 1) for row in clean_rows[:100]),
        *((row[0], 0) for row in low_quality_rows[:210]),
        (300, 1),
        (404, 1),
    ]

    pieces_df = corpus_pipeline.run(
        spark, write_tables(tmp_path, rows, labels, [(1, benchmark_text)])
    )
    assert values(pieces_df.where("start = 0"), "doc_id") == Counter([*range(120), 300])


@pytest.mark.parametrize(
    "rows",
    [[], [(*row, "aa") for row in edge_case_rows()]],
    ids=["no rows", "odd rows"],
)
def test_stages_handle_edge_cases_and_preserve_schema(spark, tmp_path, rows):
    data_dir = write_tables(tmp_path, [], [], [])
    input_df = documents(spark, rows)
    *filters, (_, pack) = corpus_pipeline.STAGES
    for _, stage in filters:
        filtered_df = stage(spark, input_df, data_dir)
        assert filtered_df.dtypes == input_df.dtypes
        actual = values(filtered_df, "doc_id", "text", "lang")
        assert actual <= Counter(rows) and bool(actual) == bool(rows)
    assert pack(spark, input_df, data_dir).where("start = 0").count() == len(rows)
