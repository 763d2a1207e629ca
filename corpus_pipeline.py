"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output and processes the full text of each document. Filter stages preserve
all columns regardless of name, and empty input produces empty output. Rows with null or duplicate ids are evaluated
on their own text. The labelled examples and the benchmark are read from the table directory.
"""

from pyspark.sql import DataFrame, SparkSession

from eodlake.llm import queries
from eodlake.llm.simhash import drop_near_duplicates
from eodlake.sources.tables import read_table
from eodlake.workspace import materialize_as_parquet

MIN_LANGUAGE_SCORE = 0.4


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches none of the languages in ``lang``."""
    return queries.language_identifier(docs).identified_rows(docs, MIN_LANGUAGE_SCORE)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the rule ensemble classifies as low quality. Null text is scored as an empty string."""
    return queries.quality_classifier(spark, sf_dir).accepted_rows(
        docs, queries.MIN_QUALITY_SCORE
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the lowest id per group.

    Null and empty texts form a single group.
    """
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Documents with null or empty text are kept."""
    return queries.benchmark_index(spark, sf_dir).clean_rows(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 4096-token sequences and return the position of each chunk.

    A document without text is encoded as a single EOS token.
    """
    return queries.packing_plan(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("quality_classifier", keep_good_quality),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_as_parquet(stage(spark, docs, sf_dir), name)
    return docs
