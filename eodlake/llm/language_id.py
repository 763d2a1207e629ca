"""Language identification using a byte-level CNN over fixed-length windows that cover the whole text."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    lit,
    map_from_arrays,
    pmod,
    struct,
    xxhash64,
)

from eodlake.errors import LakeError
from eodlake.llm.byte_network import (
    MAX_FILTER_WIDTH,
    ByteNetwork,
    softmax,
    train_network,
)
from eodlake.llm.texts import (
    lengths_to_offsets,
    byte_slices,
    bytes_and_offsets,
    text_or_empty,
    positions_in_runs,
    rebatch_by_text_size,
)

UNDETERMINED = "und"
WINDOW_BYTES = 96
MAX_LANGUAGES = 1000

_LETTER = r"\p{L}"
# Windows overlap so that every byte n-gram a filter spans is fully contained in one window.
_WINDOW_STRIDE = WINDOW_BYTES - MAX_FILTER_WIDTH + 1
# This byte never occurs in valid UTF-8.
_PADDING_BYTE = 0xFF


@dataclass(frozen=True)
class LanguageIdentifier:
    """A fitted language classifier. ``network`` is None if no languages were learned."""

    languages: tuple[str, ...]
    network: ByteNetwork | None

    def predictions(self, docs: DataFrame) -> DataFrame:
        """Return (doc_id, lang_pred, score) for every row, including duplicates and null ids.

        The score is the softmax of the mean window logits, weighted by byte length. Ties go to the language
        that sorts first. Null texts and texts without letters get ``und`` with score 0, as do all texts if no
        language was learned. Long texts use all their windows, and empty input produces empty output.
        """
        return docs.select("doc_id", self._prediction().alias("prediction")).select(
            "doc_id", "prediction.*"
        )

    def identified_rows(self, docs: DataFrame, min_score: float) -> DataFrame:
        """Return the rows of ``docs`` that score at least ``min_score`` in a known language, preserving all columns."""
        scored = docs.select(
            struct("*").alias("row"), self._prediction().alias("prediction")
        )
        is_identified = (col("prediction.lang_pred") != UNDETERMINED) & (
            col("prediction.score") >= min_score
        )
        return scored.filter(is_identified).select("row.*")

    def _prediction(self) -> Column:
        if self.network is None:
            return struct(lit(UNDETERMINED).alias("lang_pred"), lit(0.0).alias("score"))

        @arrow_udf("lang_pred string, score double")
        def identify_language(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [self._identify(texts[row_slice]) for row_slice in byte_slices(texts)]
            )

        return identify_language(text_or_empty("text"))

    def _identify(self, texts: pa.Array) -> pa.StructArray:
        windows, window_lengths, window_counts = text_windows(texts)
        window_offsets = lengths_to_offsets(window_counts)[:-1]
        logit_sums = np.add.reduceat(
            self.network.logits(windows) * window_lengths[:, None], window_offsets
        )
        probabilities = softmax(
            logit_sums / np.add.reduceat(window_lengths, window_offsets)[:, None]
        )
        has_letter = pc.match_substring_regex(texts, _LETTER)
        language = pc.if_else(
            has_letter,
            pa.array(self.languages).take(probabilities.argmax(axis=1)),
            UNDETERMINED,
        )
        score = pc.if_else(has_letter, probabilities.max(axis=1), 0.0)
        return pa.StructArray.from_arrays([language, score], ["lang_pred", "score"])


def fit_language_identifier(
    docs: DataFrame,
    *,
    max_training_windows: int = 48_000,
    windows_per_text: int = 8,
    steps: int = 800,
) -> LanguageIdentifier:
    """Train on ``text`` and ``lang``, using a sample of at most ``max_training_windows`` distinct windows.

    Sampling is stratified equally by language where there is enough data, and each text contributes up to
    ``windows_per_text`` evenly spaced windows. Rows with a null language or no letters are ignored.
    """
    labelled = docs.select(
        "doc_id", "text", col("lang").cast("string").alias("lang")
    ).dropna(subset="lang")
    doc_counts = dict(
        labelled.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise LakeError(
            f"The column lang has more than {MAX_LANGUAGES} different values"
        )
    if not doc_counts:
        return LanguageIdentifier((), None)

    def sample_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            windows, _, window_counts = text_windows(batch["text"])
            sample_mask = (
                positions_in_runs(window_counts)
                % np.repeat(-(-window_counts // windows_per_text), window_counts)
                == 0
            )
            languages = batch["lang"].take(
                np.repeat(np.arange(len(window_counts)), window_counts)[sample_mask]
            )
            yield pa.record_batch(
                {
                    "lang": languages,
                    "window": [window.tobytes() for window in windows[sample_mask]],
                }
            )

    lang_doc_count = map_from_arrays(
        lit(list(doc_counts)), lit(list(doc_counts.values()))
    )[col("lang")]
    is_sampled = pmod(
        xxhash64("doc_id", "text"), lang_doc_count
    ) < max_training_windows / (windows_per_text * len(doc_counts))
    sample = (
        labelled.filter(is_sampled & text_or_empty("text").rlike(_LETTER))
        .mapInArrow(sample_windows, "lang string, window binary")
        .distinct()
        .orderBy(xxhash64("lang", "window"))
        .limit(max_training_windows)
        .toArrow()
    )
    if not sample.num_rows:
        return LanguageIdentifier((), None)
    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    windows = bytes_and_offsets(sample["window"].combine_chunks())[0].reshape(
        -1, WINDOW_BYTES
    )
    return LanguageIdentifier(tuple(languages), train_network(windows, labels, steps))


def text_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the padded byte windows of the lowercased texts, their unpadded lengths and the window count per text."""
    space = pa.scalar(" ", texts.type)
    empty_separator = pa.scalar("", texts.type)
    data, offsets = bytes_and_offsets(
        pc.binary_join_element_wise(space, pc.utf8_lower(texts), space, empty_separator)
    )
    window_counts = (
        np.maximum(np.diff(offsets) - MAX_FILTER_WIDTH, 0) // _WINDOW_STRIDE + 1
    )
    starts = np.repeat(
        offsets[:-1], window_counts
    ) + _WINDOW_STRIDE * positions_in_runs(window_counts)
    window_lengths = np.minimum(
        np.repeat(offsets[1:], window_counts) - starts, WINDOW_BYTES
    )
    windows = sliding_window_view(np.pad(data, (0, WINDOW_BYTES)), WINDOW_BYTES)[starts]
    windows[np.arange(WINDOW_BYTES) >= window_lengths[:, None]] = _PADDING_BYTE
    return windows, window_lengths, window_counts
