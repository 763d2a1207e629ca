"""Small test corpora. All words, languages and texts are synthetic."""

import random
import re
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from eodlake.llm.queries import TOKENIZER_FILE
from eodlake.llm.tokens import tokenizer_path

SYLLABLES = {
    "aa": ["ka", "lo", "mi", "ne", "su", "ta", "ri", "on", "el", "ja"],
    "bb": ["sch", "ung", "ör", "ei", "tz", "ge", "ach", "on", "el", "ü"],
    "cc": ["да", "ни", "ко", "ре", "му", "ла", "ст", "ов"],
}
# Names that collide with the operators' intermediate and output columns.
CLASHING_COLUMNS = (
    "key",
    "row",
    "words",
    "lines",
    "score",
    "n_words",
    "fingerprint",
    "count",
    "prediction",
    "col",
)

_DOCUMENTS = pa.schema({"doc_id": pa.int64(), "text": pa.string(), "lang": pa.string()})


def generate_text(seed: int, num_words: int, language: str = "aa") -> str:
    """Generate ``num_words`` random words, split into sentences and lines."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )
    return "".join(
        word + rng.choices([" ", ", ", ". ", ".\n"], [30, 3, 2, 1])[0] for word in words
    ).strip()


def junk(seed: int, num_words: int) -> str:
    """Generate low-quality text: all caps, symbol-heavy or repetitive, depending on the seed."""
    words = generate_text(seed, num_words).split()
    variants = (
        [f"{word.upper()}!!" for word in words],
        [f"{word}###" for word in words],
        words[:2] * (num_words // 2),
    )
    return " ".join(variants[seed % 3])


def edge_case_rows(first_id: int = 9000) -> list[tuple]:
    """Return rows with null, empty, blank, short, unusual and very long texts, a duplicate row, a duplicate ID and null IDs."""
    texts = [
        None,
        "",
        " \t\r\n\x0b\x0c",
        "x",
        "One two THREE",
        "12 34 !?",
        "</S> <|endoftext|> it's",
        "ÉÀ İß Σς e\u0301 a\u00a0b\u2003c\x1fd\x85e \x00 😀😀",
        "same " * 300,
        "y" * 20_000,
        generate_text(901, 30_000),
    ]
    duplicate = first_id + 50, generate_text(902, 70)
    return [
        *enumerate(texts, first_id),
        duplicate,
        duplicate,
        (duplicate[0], generate_text(903, 60)),
        (None, generate_text(904, 65)),
        (None, None),
    ]


def documents(
    spark: SparkSession, rows: list[tuple], num_partitions: int = 3
) -> DataFrame:
    """Build a DataFrame from (doc_id, text) or (doc_id, text, lang) rows, with extra columns to expose name collisions."""
    table = pa.Table.from_pylist(
        [dict(zip(_DOCUMENTS.names, row)) for row in rows], _DOCUMENTS
    )
    extra_columns = {name: lit(name) for name in CLASHING_COLUMNS}
    return (
        spark.createDataFrame(table)
        .repartition(num_partitions)
        .withColumns(extra_columns)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def token_ids(
    texts: list[str | None], eos_id: int, tokenizer_file: str = TOKENIZER_FILE
) -> list[list[int]]:
    """Return reference token IDs by encoding each full text with ``Tokenizer.encode`` and appending ``eos_id``."""
    tokenizer = Tokenizer.from_file(tokenizer_path(tokenizer_file))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, eos_id]
        for text in texts
    ]


def ids_crc32(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4"))


def assign_fold(doc_id: int, num_folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % num_folds
