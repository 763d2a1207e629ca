"""Row selection helpers: fold assignment, bounded sampling, and join keys for filtering rows by operator results."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, crc32, lit, pmod, struct, xxhash64

from eodlake.llm.texts import text_or_empty

# Both fields are nullable to match stored keys. Otherwise a join would cast the key and trigger another shuffle.
KEY_TYPE = "struct<doc_id: bigint, text_hash: bigint>"


def in_fold(n_folds: int, fold_index: int) -> Column:
    """Return whether ``doc_id`` falls in the given fold, by the CRC-32 of its string form. Null ids match no fold."""
    return coalesce(
        crc32(col("doc_id").cast("string").cast("binary")) % n_folds == fold_index,
        lit(False),
    )


def hash_sample(df: DataFrame, max_rows: int, *hash_cols: str) -> DataFrame:
    """Sample at most ``max_rows`` rows by hashing ``hash_cols``, so the result is independent of partitioning."""
    row_hash = xxhash64(*hash_cols)
    return (
        df.filter(pmod(row_hash, lit(max(df.count(), 1))) < max_rows)
        .orderBy(row_hash)
        .limit(max_rows)
    )


def document_key() -> Column:
    """Build the join ``key`` from the id and a text hash, which identifies documents despite null or duplicate ids."""
    return struct("doc_id", xxhash64(text_or_empty("text"))).cast(KEY_TYPE).alias("key")


def keyed_rows(docs: DataFrame) -> DataFrame:
    """Return (key, row), nesting all input columns in ``row`` to avoid name collisions with intermediate columns."""
    return docs.select(document_key(), struct("*").alias("row"))
