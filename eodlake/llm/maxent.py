"""Score texts with a hashed maximum-entropy language model trained on the full corpus.

A text is tokenized into ASCII-lowercased words followed by an end token. Each frequent token has a dedicated output
in a class-factored softmax over n-gram and skip-gram features. All other tokens are hashed by suffix into shared
outputs, whose probability is split by token count, with additive smoothing of 0.5 for each token and for unseen
tokens. The counts table covers the full vocabulary and stays distributed. Only its bounded head (the most frequent
words) and the hashed weights are broadcast.
"""

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    crc32,
    desc,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
    pmod,
    right,
    xxhash64,
)

from eodlake.llm.maxent_features import FANOUT, OUTPUTS, FactoredSoftmax, tree_prior
from eodlake.llm.texts import (
    lengths_to_offsets,
    id_and_text,
    rebatch_by_text_size,
    word_lists,
)
from eodlake.operators.joins import lookup
from eodlake.workspace import materialize_as_parquet

# Contains an uppercase letter, so it cannot collide with a lowercased word.
END_TOKEN = "</S>"
SMOOTHING_COUNT = 0.5
SHARED_OUTPUTS = 1024
DEDICATED_OUTPUTS = OUTPUTS - SHARED_OUTPUTS

_SUFFIX_CHARS = 3
_WEIGHT_BLOCKS = 256


class _Tokens(NamedTuple):
    """Dictionary-encoded tokens: the ``distinct`` values, each token's index into them, and each text's length."""

    distinct: pa.Array
    codes: np.ndarray
    lengths: np.ndarray


@dataclass(frozen=True)
class MaxentModel:
    """A fitted model. ``counts`` is (word, count) for all training tokens; ``head`` holds the top words and counts."""

    counts: DataFrame
    train_tokens: int
    distinct_tokens: int
    head: Broadcast
    prior: np.ndarray
    weights: Broadcast

    def scores(self, docs: DataFrame) -> DataFrame:
        """Return doc_id, n_tokens, n_known (tokens seen in training), base_score and score for each row.

        Both scores are log10 probabilities of the full text; base_score uses only the smoothed unigram counts. A null
        or empty text is scored as a single end token. Rows with duplicate or null ids are scored independently, long
        texts are not truncated, and empty input returns an empty result.
        """
        head_scores = materialize_as_parquet(
            self._scored_by_head(docs).withColumn("row", monotonically_increasing_id()),
            "lm-scores",
        )
        rare_words = head_scores.select("row", explode("rare").alias("word"))
        rare_stats = (
            lookup(rare_words, self.counts, ["word"], spread="row")
            .groupBy("row")
            .agg(
                count("*").alias("rare_known"),
                F.sum(log10(1 + col("count") / SMOOTHING_COUNT)).alias("rare_lift"),
            )
        )
        lift = col("lift") + coalesce("rare_lift", lit(0.0))

        def unseen_log_prob(oov_buckets: int) -> float:
            return math.log10(
                SMOOTHING_COUNT
                / (
                    self.train_tokens
                    + SMOOTHING_COUNT * (self.distinct_tokens + oov_buckets)
                )
            )

        return head_scores.join(rare_stats, "row", "left").select(
            "doc_id",
            "n_tokens",
            (col("n_known") + coalesce("rare_known", lit(0))).alias("n_known"),
            (col("n_tokens") * unseen_log_prob(1) + lift).alias("base_score"),
            (
                col("n_tokens") * unseen_log_prob(SHARED_OUTPUTS) + lift + col("gain")
            ).alias("score"),
        )

    def _scored_by_head(self, docs: DataFrame) -> DataFrame:
        """Compute partial scores: ``lift`` from head counts over an all-unseen baseline, and ``gain`` from context."""
        head = self.head
        prior = self.prior
        weights = self.weights

        def score_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            (words, counts), softmax = head.value, FactoredSoftmax(prior, weights.value)
            lifts = np.append(np.log10(1 + counts / SMOOTHING_COUNT), 0)
            for batch in rebatch_by_text_size(batches):
                tokens = _tokenize(batch["text"])
                ranks, outputs = _ranks_and_outputs(tokens, words)
                text_starts = lengths_to_offsets(tokens.lengths)[:-1]
                n_known = np.add.reduceat(ranks >= 0, text_starts, dtype=np.int64)
                rare_offsets = pa.array(
                    lengths_to_offsets(tokens.lengths - n_known), pa.int32()
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "n_tokens": tokens.lengths,
                        "n_known": n_known,
                        "lift": np.add.reduceat(lifts[ranks], text_starts),
                        "gain": np.add.reduceat(
                            softmax.gains(outputs, tokens.lengths), text_starts
                        )
                        / math.log(10),
                        "rare": pa.ListArray.from_arrays(
                            rare_offsets, tokens.distinct.take(tokens.codes[ranks < 0])
                        ),
                    }
                )

        schema = "doc_id bigint, n_tokens bigint, n_known bigint, lift double, gain double, rare array<string>"
        return id_and_text(docs).mapInArrow(score_partition, schema)


def fit_maxent(
    docs: DataFrame,
    *,
    hash_bits: int = 18,
    head_words: int = 1 << 17,
    mixing_steps: int = 3,
    task_tokens: int = 3_000_000,
    rate: float = 0.1,
) -> MaxentModel:
    """Fit the model on every token in ``docs``, including duplicate rows, using iterative parameter mixing.

    Rows are hashed into ``mixing_steps`` shards. In each step, tasks of at least ``task_tokens`` tokens run
    stochastic gradient descent from the shared weights on their partition of one shard, and their updates are
    averaged. The weight matrix has ``2 ** hash_bits`` rows. Ties in word count are broken lexicographically. With
    empty input, all shared outputs are equally likely.
    """
    texts = id_and_text(docs)
    sc = docs.sparkSession.sparkContext
    counts = materialize_as_parquet(_token_counts(texts), "token-counts")
    top_words = _most_frequent_words(counts, max(head_words, DEDICATED_OUTPUTS))
    words = top_words["word"].combine_chunks()
    head_counts = top_words["count"].to_numpy()
    train_tokens, distinct_tokens, masses = _output_masses(
        counts, words[:DEDICATED_OUTPUTS], head_counts[:DEDICATED_OUTPUTS]
    )
    head = sc.broadcast((words, head_counts))
    prior = tree_prior(masses)

    weights = np.zeros((1 << hash_bits, FANOUT), np.float32)
    n_tasks = train_tokens // (mixing_steps * task_tokens) + 1
    for step in range(mixing_steps):
        shard = texts.filter(
            pmod(xxhash64("doc_id", "text"), lit(mixing_steps)) == step
        ).coalesce(n_tasks)
        shared_weights = sc.broadcast(weights)
        weights = weights + _average_weight_updates(
            shard, head, prior, shared_weights, rate
        )
        shared_weights.destroy()
    return MaxentModel(
        counts, train_tokens, distinct_tokens, head, prior, sc.broadcast(weights)
    )


def _token_counts(texts: DataFrame) -> DataFrame:
    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            token_chunks = (
                _tokenize(chunk["text"]) for chunk in rebatch_by_text_size([batch])
            )
            chunk_counts = [
                pa.table({"word": tokens.distinct, "count": np.bincount(tokens.codes)})
                for tokens in token_chunks
            ]
            batch_counts = (
                pa.concat_tables(chunk_counts)
                .group_by("word", use_threads=False)
                .aggregate([("count", "sum")])
            )
            yield from batch_counts.select(["word", "count_sum"]).to_batches()

    partial_counts = texts.select("text").mapInArrow(
        count_tokens, "word string, count_sum bigint"
    )
    return partial_counts.groupBy("word").agg(F.sum("count_sum").alias("count"))


def _most_frequent_words(counts: DataFrame, k: int) -> pa.Table:
    """Return the top ``k`` words. Prefiltering by count avoids sending every task's own top ``k`` to one node."""
    histogram = (
        counts.groupBy("count")
        .agg(count("*").alias("words"))
        .orderBy(desc("count"))
        .limit(k)
        .toArrow()
    )
    thresholds = histogram["count"].to_numpy()[
        np.cumsum(histogram["words"].to_numpy()) >= k
    ]
    candidates = counts.filter(col("count") >= int(thresholds.max(initial=0)))
    return candidates.orderBy(desc("count"), "word").limit(k).toArrow()


def _output_masses(
    counts: DataFrame, dedicated_words: pa.Array, dedicated_counts: np.ndarray
) -> tuple[int, int, np.ndarray]:
    """Return the total token count, the distinct token count, and the smoothed count of each output."""
    suffix_bucket = (
        crc32(right("word", lit(_SUFFIX_CHARS)).cast("binary")) % SHARED_OUTPUTS
    )
    bucket_counts = counts.groupBy(suffix_bucket.alias("ending")).agg(
        F.sum("count").alias("all"), count("*").alias("distinct")
    )
    buckets, n_tokens, n_distinct = (
        column.to_numpy() for column in bucket_counts.toArrow().columns
    )
    masses = np.zeros(OUTPUTS)
    masses[DEDICATED_OUTPUTS:] = SMOOTHING_COUNT
    masses[DEDICATED_OUTPUTS + buckets] += n_tokens + SMOOTHING_COUNT * n_distinct
    masses[: len(dedicated_counts)] = dedicated_counts + SMOOTHING_COUNT
    np.subtract.at(
        masses, _shared_outputs(dedicated_words), dedicated_counts + SMOOTHING_COUNT
    )
    return int(n_tokens.sum()), int(n_distinct.sum()), masses


def _average_weight_updates(
    texts: DataFrame,
    head: Broadcast,
    prior: np.ndarray,
    shared_weights: Broadcast,
    rate: float,
) -> np.ndarray:
    """Run SGD in each task and average the updates, weighted by how often each task used each weight row.

    Blocks of rows are averaged in parallel, and are streamed because every task emits its own copy of each block.
    """

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        softmax = FactoredSoftmax(prior, shared_weights.value)
        row_counts = np.zeros(len(shared_weights.value), np.uint32)
        for batch in rebatch_by_text_size(batches):
            tokens = _tokenize(batch["text"])
            softmax.learn(
                _ranks_and_outputs(tokens, head.value[0][:DEDICATED_OUTPUTS])[1],
                tokens.lengths,
                row_counts,
                rate,
            )
        deltas = (softmax.weights - shared_weights.value).astype(np.float16)
        yield pa.record_batch(
            {
                "block": np.arange(_WEIGHT_BLOCKS),
                "changes": [
                    block.tobytes() for block in np.array_split(deltas, _WEIGHT_BLOCKS)
                ],
                "visits": [
                    block.tobytes()
                    for block in np.array_split(
                        row_counts.astype(np.float32), _WEIGHT_BLOCKS
                    )
                ],
            }
        )

    def average_block(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        weighted_sum, total_counts = 0.0, 0.0
        for batch in batches:
            for update in batch.to_pylist():
                row_counts = np.frombuffer(update["visits"], np.float32).astype(
                    np.float64
                )[:, None]
                weighted_sum = weighted_sum + row_counts * np.frombuffer(
                    update["changes"], np.float16
                ).reshape(-1, FANOUT)
                total_counts = total_counts + row_counts
        mean = (weighted_sum / np.maximum(total_counts, 1)).astype(np.float16)
        yield pa.record_batch({"block": [key[0].as_py()], "changes": [mean.tobytes()]})

    task_updates = texts.select("text").mapInArrow(
        train_partition, "block bigint, changes binary, visits binary"
    )
    blocks = (
        task_updates.groupBy("block")
        .applyInArrow(average_block, "block bigint, changes binary")
        .toArrow()
        .sort_by("block")
    )
    mean_deltas = np.frombuffer(b"".join(blocks["changes"].to_pylist()), np.float16)
    return (
        mean_deltas.reshape(-1, FANOUT)
        if len(mean_deltas)
        else np.zeros(FANOUT, np.float16)
    )


def _tokenize(texts: pa.Array) -> _Tokens:
    end_token = pa.scalar(END_TOKEN, texts.type)
    space = pa.scalar(" ", texts.type)
    token_lists = word_lists(
        pc.binary_join_element_wise(pc.ascii_lower(texts), end_token, space)
    )
    encoded = token_lists.flatten().dictionary_encode()
    return _Tokens(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        token_lists.value_lengths().to_numpy().astype(np.int64),
    )


def _ranks_and_outputs(
    tokens: _Tokens, head_words: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's rank in ``head_words`` (-1 if absent) and its softmax output index."""
    ranks = pc.index_in(tokens.distinct, head_words).fill_null(-1).to_numpy()
    outputs = np.where(
        (ranks >= 0) & (ranks < DEDICATED_OUTPUTS),
        ranks,
        _shared_outputs(tokens.distinct),
    )
    return ranks[tokens.codes], outputs.astype(np.int16)[tokens.codes]


def _shared_outputs(words: pa.Array) -> np.ndarray:
    suffixes = (
        pc.utf8_slice_codeunits(words, -_SUFFIX_CHARS)
        .cast(pa.binary())
        .dictionary_encode()
    )
    hashes = np.fromiter(map(zlib.crc32, suffixes.dictionary.to_pylist()), np.int64)
    return DEDICATED_OUTPUTS + hashes[suffixes.indices.to_numpy()] % SHARED_OUTPUTS
