"""Tokenize text on executors using a Hugging Face ``tokenizers`` file."""

import os
import string
import unicodedata
from array import array
from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, pre_tokenizers

from eodlake.llm.texts import bytes_and_offsets, word_lists

MAX_CACHED_WORDS = 600_000

_MAX_CACHED_WORD_LENGTH = 40
_TEXTS_AT_ONCE, _STEMS_AT_ONCE = 256, 64
# Lowercase letters of the Latin, Greek and Cyrillic scripts.
_LETTERS = "".join(
    letter for letter in map(chr, range(0x530)) if unicodedata.category(letter) == "Ll"
)
_PUNCTUATION = string.punctuation.replace("'", "")
_PROBE_TEXT = f" It's  One\ttest,\r\n\nof 12 ÉTÉ wörds \u0301 (and\x0bmore)...\x0c{_LETTERS}{_PUNCTUATION}"


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of tokenizer file ``name`` in ``folder`` (default: the TOKENIZER_DIR environment variable)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class TextEncoder:
    """Encodes texts without truncation or special tokens, then appends ``end_id`` to each.

    The tokenizer is loaded on the driver and broadcast, so executors do not need a copy of the file.

    A faster, equivalent path is used if a probe confirms that the tokenizer lowercases, drops whitespace and marks
    word endings. Texts are then encoded word by word, and runs of plain letters need only the BPE merges. Each worker
    avoids re-encoding words by caching up to ``MAX_CACHED_WORDS`` of them for as long as it holds the broadcast.
    """

    def __init__(self, spark: SparkSession, tokenizer_file: str, end_id: int) -> None:
        tokenizer = Tokenizer.from_file(tokenizer_file)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        vocabulary = tokenizer.get_vocab()
        suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
        self.end_id = end_id
        self.vocabulary_size = max(end_id, *vocabulary.values()) + 1
        self._ends_word = np.zeros(self.vocabulary_size, bool)
        self._ends_word[
            [
                token_id
                for token, token_id in vocabulary.items()
                if suffix and token.endswith(suffix)
            ]
        ] = True
        self._tools = spark.sparkContext.broadcast(
            {"whole": tokenizer, "merges": _merges_only(tokenizer), "cache": {}}
        )
        probe = pa.array([_PROBE_TEXT])
        self.word_by_word = bool(suffix) and np.array_equal(
            self._by_word(probe)[0], self._by_text(probe)[0]
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated uint32 token ids of ``texts`` and the offsets delimiting each text."""
        data, byte_offsets = (
            self._by_word(texts) if self.word_by_word else self._by_text(texts)
        )
        return np.insert(
            data.view(np.uint32), byte_offsets[1:] // 4, self.end_id
        ), byte_offsets // 4 + np.arange(len(byte_offsets))

    def _by_text(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return bytes_and_offsets(
            pa.array(self._encoded(texts.to_pylist()), pa.large_binary())
        )

    def _by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode via the cache, looking up plain letters and trailing punctuation separately and other words whole."""
        words_per_text = word_lists(texts)
        dict_encoded = words_per_text.flatten().dictionary_encode()
        lowercased = pc.ascii_lower(dict_encoded.dictionary)
        stems = pc.ascii_rtrim(lowercased, _PUNCTUATION)
        suffixes = pc.utf8_ltrim(lowercased, _LETTERS)
        is_splittable = pc.equal(
            pc.add(pc.binary_length(stems), pc.binary_length(suffixes)),
            pc.binary_length(lowercased),
        )
        stem_tokens = self._cached(pc.if_else(is_splittable, stems, ""), self._merged)
        remainder_tokens = self._cached(
            pc.if_else(is_splittable, suffixes, dict_encoded.dictionary), self._encoded
        )
        word_tokens = pc.binary_join_element_wise(
            stem_tokens, remainder_tokens, pa.scalar(b"", pa.large_binary())
        )
        data, byte_offsets = bytes_and_offsets(word_tokens.take(dict_encoded.indices))
        return data, byte_offsets[words_per_text.offsets.to_numpy()]

    def _cached(
        self, parts: pa.Array, encode: Callable[[list[str]], list[bytes]]
    ) -> pa.Array:
        cache = self._tools.value["cache"]
        dict_encoded = parts.dictionary_encode()
        cache[""] = b""
        distinct_parts = dict_encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        packed = list(map(cache.get, distinct_parts))
        miss_indices = [
            index for index, token_ids in enumerate(packed) if token_ids is None
        ]
        cache_misses = [distinct_parts[index] for index in miss_indices]
        for index, part, token_ids in zip(
            miss_indices, cache_misses, encode(cache_misses)
        ):
            packed[index] = token_ids
            if len(cache) < MAX_CACHED_WORDS and len(part) <= _MAX_CACHED_WORD_LENGTH:
                cache[part] = token_ids
        return pa.array(packed, pa.large_binary()).take(dict_encoded.indices)

    def _encoded(self, texts: list[str]) -> list[bytes]:
        return _packed_ids(self._tools.value["whole"], texts)

    def _merged(self, stems: list[str]) -> list[bytes]:
        lines = [
            " ".join(stems[batch_start : batch_start + _STEMS_AT_ONCE])
            for batch_start in range(0, len(stems), _STEMS_AT_ONCE)
        ]
        packed = b"".join(_packed_ids(self._tools.value["merges"], lines))
        end_offsets = (
            4 * np.flatnonzero(self._ends_word[np.frombuffer(packed, np.uint32)]) + 4
        )
        return [
            packed[start:end] for start, end in pairwise([0, *end_offsets.tolist()])
        ]


def _merges_only(tokenizer: Tokenizer) -> Tokenizer:
    bpe_tokenizer = Tokenizer(tokenizer.model)
    byte_level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
    bpe_tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
        [pre_tokenizers.CharDelimiterSplit(" "), byte_level]
    )
    return bpe_tokenizer


def _packed_ids(tokenizer: Tokenizer, texts: list[str]) -> list[bytes]:
    # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return [
        array("I", encoding.ids).tobytes()
        for start in range(0, len(texts), _TEXTS_AT_ONCE)
        for encoding in tokenizer.encode_batch_fast(
            texts[start : start + _TEXTS_AT_ONCE], add_special_tokens=False
        )
    ]
