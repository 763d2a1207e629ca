"""Per-batch feature hashing, softmax and gradient computation for the maximum-entropy language model.

The softmax is hierarchical. Each output index has three digits: class, subclass and position within the subclass.
Each digit has its own softmax, so a token needs 3 x 16 logits instead of 4096. Each context feature is hashed,
together with the preceding digits, to a weight row with one weight per value of the next digit. The unigram term has
a closed form, the outputs' relative frequencies in the corpus, and is applied as a fixed prior.
"""

from collections.abc import Iterator

import numpy as np

from eodlake.llm.texts import positions_in_runs

DIGIT_BITS, LEVELS = 4, 3
FANOUT = 1 << DIGIT_BITS
OUTPUTS = FANOUT**LEVELS
# Token lags for each feature: a bigram, a trigram, and two skip-bigrams with gaps of one and two tokens.
FEATURES = ((1,), (1, 2), (2,), (3,))

_BATCH_TOKENS = 2048
# Treats a weight row as a single value, which NumPy writes faster than sixteen separate floats.
_ROW_DTYPE = f"V{4 * FANOUT}"
# Fibonacci hashing: 2^64 divided by the golden ratio spreads consecutive keys across the high bits.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class FactoredSoftmax:
    """Hierarchical softmax. ``prior`` has one row of digit probabilities per output tree node, in level order.

    ``weights`` is copied to an aligned buffer with one row per cache line, since nearly every row read is a cache miss.
    """

    def __init__(self, prior: np.ndarray, weights: np.ndarray) -> None:
        buffer = np.empty(weights.size + FANOUT, np.float32)
        self.prior = prior
        self.weights = buffer[-buffer.ctypes.data // buffer.itemsize % FANOUT :][
            : weights.size
        ].reshape(weights.shape)
        self.weights[:] = weights

    def gains(self, outputs: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return ln(P(token | context) / P(token)) for each token in texts of the given ``lengths``."""
        gains = np.empty(len(outputs))
        for token_slice, rows, nodes, digits in self._batches(outputs, lengths):
            logits, _, normalizers = self._forward(rows, nodes)
            level_gains = logits.take(
                FANOUT * np.arange(len(digits)) + digits
            ) - np.log(normalizers)
            gains[token_slice] = level_gains.reshape(LEVELS, -1).sum(axis=0)
        return gains

    def learn(
        self,
        outputs: np.ndarray,
        lengths: np.ndarray,
        row_counts: np.ndarray,
        rate: float,
    ) -> None:
        """Apply one in-place gradient step per mini-batch, accumulating each weight row's usage in ``row_counts``.

        A row's step size decays with its usage count so far. Uses within the current batch count linearly, so a text
        that repeats one word cannot cause an excessively large update.
        """
        packed_rows = self.weights.view(_ROW_DTYPE).ravel()
        for _, rows, nodes, digits in self._batches(outputs, lengths):
            _, masses, normalizers = self._forward(rows, nodes)
            errors = np.einsum("ij,i->ij", masses, -1 / normalizers)
            errors.ravel()[FANOUT * np.arange(len(digits)) + digits] += 1
            active_rows, batch_counts, gradients = _sum_errors_by_row(rows, errors)
            previous_counts = row_counts.take(active_rows)
            row_counts[active_rows] = previous_counts + batch_counts
            step_sizes = 1 / (
                np.sqrt(previous_counts, dtype=np.float32)
                + batch_counts.astype(np.float32)
                + 1 / rate
            )
            new_weights = np.einsum("ij,i->ij", gradients, step_sizes)
            new_weights += self.weights.take(active_rows, axis=0)
            packed_rows.put(active_rows, new_weights.view(_ROW_DTYPE))

    def _forward(
        self, rows: np.ndarray, nodes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        logits = self.weights.take(rows[0], axis=0)
        for feature_rows in rows[1:]:
            logits += self.weights.take(feature_rows, axis=0)
        masses = np.exp(np.clip(logits, -30, 30, out=logits))
        masses *= self.prior.take(nodes, axis=0)
        return logits, masses, masses @ np.ones(FANOUT, np.float32)

    def _batches(
        self, outputs: np.ndarray, lengths: np.ndarray
    ) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray]]:
        """Yield each mini-batch's token slice and, per token and level, the weight rows, tree node and target digit."""
        contexts = _context_keys(outputs, lengths)
        shifts = DIGIT_BITS * np.arange(LEVELS - 1, -1, -1)[:, None]
        level_offsets = (FANOUT ** np.arange(LEVELS)[:, None] - 1) // (FANOUT - 1)
        hash_shift = np.uint64(65 - len(self.weights).bit_length())
        for start in range(0, len(outputs), _BATCH_TOKENS):
            token_slice = slice(start, start + _BATCH_TOKENS)
            paths = outputs[token_slice] >> shifts
            nodes = level_offsets + (paths >> DIGIT_BITS)
            context_hashes = (
                contexts[:, None, token_slice].astype(np.uint64)
                * len(self.prior)
                * _HASH_MULTIPLIER
            )
            rows = (
                context_hashes + nodes.view(np.uint64) * _HASH_MULTIPLIER
            ) >> hash_shift
            yield token_slice, rows.view(np.int64).reshape(
                len(FEATURES), -1
            ), nodes.ravel(), (paths & (FANOUT - 1)).ravel()


def tree_prior(masses: np.ndarray) -> np.ndarray:
    """Return per-node digit probabilities that make each output's probability proportional to its mass."""
    child_masses = np.concatenate(
        [
            masses.reshape(FANOUT**level, FANOUT, -1).sum(axis=2)
            for level in range(LEVELS)
        ]
    )
    return (
        child_masses / np.maximum(child_masses.sum(axis=1, keepdims=True), 1e-9)
    ).astype(np.float32)


def _context_keys(outputs: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return an integer key per feature and token that encodes the feature index and its lagged outputs."""
    positions = positions_in_runs(lengths)
    contexts = np.zeros((len(FEATURES), len(outputs)), np.int32)
    for feature_index, (lags, context) in enumerate(zip(FEATURES, contexts)):
        for lag in lags:
            context *= OUTPUTS + 1
            context += np.where(positions >= lag, np.roll(outputs, lag), OUTPUTS)
        context *= len(FEATURES)
        context += feature_index
    return contexts


def _sum_errors_by_row(
    rows: np.ndarray, errors: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct ``rows`` with their counts and summed errors. Only duplicates need a scatter-add."""
    packed = np.sort((rows << 32 | np.arange(len(errors))).ravel())
    sorted_rows = packed >> 32
    error_indices = packed & 0xFFFFFFFF
    is_first = np.diff(sorted_rows, prepend=-1) != 0
    group_starts = np.flatnonzero(is_first)
    duplicates = np.flatnonzero(~is_first)
    sums = errors.take(error_indices[group_starts], axis=0)
    group_ids = duplicates - np.arange(1, len(duplicates) + 1)
    # View the floats as complex numbers to add two columns at a time.
    for column, increments in zip(
        sums.view(np.complex64).T,
        errors.take(error_indices[duplicates], axis=0).view(np.complex64).T,
    ):
        np.add.at(column, group_ids, increments)
    return (
        sorted_rows[group_starts],
        np.diff(group_starts, append=len(sorted_rows)),
        sums,
    )
