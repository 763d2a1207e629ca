"""Entry points that run each operator with production settings, given a session and a directory of Parquet tables.

The tables are documents (doc_id, text, lang), labels (doc_id, quality), benchmark (item_id, text), pages (page_id,
url, html) and conversations (conv_id, turn, role, text). Files are written to a new directory in the shared workspace.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, crc32, lit, lower, lpad

from eodlake.llm.chats import format_chats
from eodlake.llm.decontamination import BenchmarkIndex, index_benchmark
from eodlake.llm.language_id import LanguageIdentifier, fit_language_identifier
from eodlake.llm.maxent import fit_maxent
from eodlake.llm.packing import pack_documents, unpack_sequences
from eodlake.llm.rows import in_fold
from eodlake.llm.rule_cascade import estimate_rules, apply_rule_cascade
from eodlake.llm.rule_ensemble import RuleEnsemble, fit_rule_ensemble
from eodlake.llm.simhash import near_duplicate_groups
from eodlake.llm.token_store import read_token_store, write_token_store
from eodlake.llm.tokens import TextEncoder, tokenizer_path
from eodlake.llm.warc import archived_pages, read_archives, write_archives
from eodlake.sources.tables import read_table
from eodlake.workspace import new_folder_path

TOKENIZER_FILE = "word_bpe_49k.json"
PACKED_END_ID, STORED_END_ID = 2, 1
MIN_QUALITY_SCORE = 0.3
# The held-out fold for each model, as (number of folds, held-out fold index).
LANGUAGE_MODEL_FOLD = (5, 1)
QUALITY_FOLD = (5, 0)
LANGUAGE_ID_FOLD = (4, 2)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, number of matched benchmark items, and degree of overlap."""
    return benchmark_index(spark, data_dir).verdicts(
        read_table(spark, data_dir, "documents")
    )


def maxent_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under the unigram baseline and the maximum-entropy model."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(*LANGUAGE_MODEL_FOLD)
    model = fit_maxent(docs.filter(~held_out))
    train_tokens = lit(model.train_tokens).cast("bigint").alias("train_tokens")
    return model.scores(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def quality_rule_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text metrics and whether it passes the quality rules."""
    docs = read_table(spark, data_dir, "documents")
    return apply_rule_cascade(docs, estimate_rules(docs)).drop("rejected_by")


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and the minimum id in its near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def harmonic_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the training sequences, with a checksum of its token ids."""
    return packing_plan(read_table(spark, data_dir, "documents"))


def rule_ensemble_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of a positive quality label and whether it meets the score threshold."""
    scores = quality_classifier(spark, data_dir).scores(
        read_table(spark, data_dir, "documents")
    )
    predicted = (col("score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted")
    return scores.select(
        "doc_id", in_fold(*QUALITY_FOLD).alias("held_out"), "score", predicted
    )


def maximal_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return conversations that are not a prefix of another, in ChatML, with their assistant character counts."""
    chats = format_chats(read_table(spark, data_dir, "conversations"))
    trained_chars = aggregate(
        "trained_spans",
        lit(0).cast("bigint"),
        lambda acc, span: acc + span.end - span.start,
    )
    return chats.withColumn("trained_chars", trained_chars).drop("trained_spans")


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, using revisit records for duplicate payloads, and list the archived pages."""
    output_dir = new_folder_path(spark, "warc")
    write_archives(read_table(spark, data_dir, "pages"), output_dir, datetime.now(UTC))
    return archived_pages(read_archives(spark, output_dir))


def byte_network_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and confidence score."""
    docs = read_table(spark, data_dir, "documents")
    predictions = language_identifier(docs).predictions(docs)
    return predictions.select(
        "doc_id", in_fold(*LANGUAGE_ID_FOLD).alias("held_out"), "lang_pred", "score"
    )


def token_store_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as entropy-coded token ids, read them back, and return each one's offset and checksum."""
    output_dir = new_folder_path(spark, "tokens")
    encoder = TextEncoder(spark, tokenizer_path(TOKENIZER_FILE), STORED_END_ID)
    write_token_store(read_table(spark, data_dir, "documents"), encoder, output_dir)
    return read_token_store(spark, output_dir).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def benchmark_index(spark: SparkSession, data_dir: str) -> BenchmarkIndex:
    """Build an index of the benchmark table in ``data_dir``."""
    return index_benchmark(read_table(spark, data_dir, "benchmark"))


def quality_classifier(spark: SparkSession, data_dir: str) -> RuleEnsemble:
    """Fit the quality classifier on the labels in ``data_dir``, excluding the held-out fold."""
    labels = read_table(spark, data_dir, "labels").filter(~in_fold(*QUALITY_FOLD))
    return fit_rule_ensemble(read_table(spark, data_dir, "documents"), labels)


def language_identifier(docs: DataFrame) -> LanguageIdentifier:
    """Fit the language identifier on ``docs``, excluding the held-out fold."""
    return fit_language_identifier(docs.filter(~in_fold(*LANGUAGE_ID_FOLD)))


def packing_plan(docs: DataFrame) -> DataFrame:
    """Pack ``docs`` and return each piece's document and sequence offsets, with a checksum of its packed token ids."""
    encoder = TextEncoder(
        docs.sparkSession, tokenizer_path(TOKENIZER_FILE), PACKED_END_ID
    )
    return unpack_sequences(pack_documents(docs, encoder)).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )
