"""A static range asymmetric numeral system (rANS) coder with interleaved lanes, vectorized with NumPy.

Symbol i is assigned to lane i mod n_lanes. Each lane's state stays in [2^31, 2^63) and is renormalized 32 bits at a
time. All lanes share a single stream of words, stored in the order the decoder reads them.
"""

import numpy as np

from eodlake.errors import LakeError

SCALE_BITS = 20
SCALE = 1 << SCALE_BITS

_STATE_LOWER_BOUND = 1 << 31
_SYMBOLS_PER_LANE = 512


class CorruptDataError(LakeError):
    """Raised when stored token ids fail an integrity check."""


def quantize_frequencies(counts: np.ndarray) -> np.ndarray:
    """Scale ``counts`` to integer frequencies that sum to ``SCALE``, giving every observed symbol at least 1."""
    observed = counts > 0
    if observed.sum() > SCALE // 2:
        raise ValueError(f"The coder takes up to {SCALE // 2} different symbols")
    frequencies = observed + np.floor(
        counts / max(counts.sum(), 1) * (SCALE - observed.sum())
    ).astype(np.int64)
    frequencies[counts.argmax()] += SCALE - frequencies.sum()
    return frequencies.astype("<u4")


class RansCoder:
    """Encodes and decodes independent blocks of symbols using one frequency table from ``quantize_frequencies``."""

    def __init__(self, frequencies: np.ndarray) -> None:
        self._widths = frequencies.astype(np.uint64)
        self._starts = np.cumsum(self._widths) - self._widths
        self._symbol_of_slot = np.repeat(
            np.arange(len(frequencies), dtype=np.uint32), frequencies
        )

    def encode(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Encode ``symbols`` and return the decoder's initial lane states and the stream of 32-bit words."""
        n_lanes = len(symbols) // _SYMBOLS_PER_LANE + 1
        states = np.full(n_lanes, _STATE_LOWER_BOUND, "<u8")
        words = [np.empty(0, "<u4")]
        for start in reversed(range(0, len(symbols), n_lanes)):
            lane_symbols = symbols[start : start + n_lanes].astype(np.intp)
            active_states = states[: len(lane_symbols)]
            frequencies = self._widths[lane_symbols]
            if not frequencies.all():
                raise ValueError("A symbol has no frequency in the table")
            renorm_lanes = np.flatnonzero(
                active_states >> (63 - SCALE_BITS) >= frequencies
            )
            words.append(active_states[renorm_lanes].astype("<u4"))
            active_states[renorm_lanes] >>= 32
            active_states += (
                active_states // frequencies * (SCALE - frequencies)
                + self._starts[lane_symbols]
            )
        return states, np.concatenate(words[::-1])

    def decode(self, states: np.ndarray, words: np.ndarray, count: int) -> np.ndarray:
        """Decode ``count`` symbols, verifying that all words are read and lanes end in the encoder's initial state."""
        states = states.copy()
        symbols = np.empty(count, "<u4")
        words_read = 0
        for start in range(0, count, len(states)):
            active_states = states[: count - start]
            slots = active_states & (SCALE - 1)
            lane_symbols = self._symbol_of_slot[slots.view(np.int64)].astype(np.intp)
            symbols[start : start + len(active_states)] = lane_symbols
            active_states[:] = (
                self._widths[lane_symbols] * (active_states >> SCALE_BITS)
                + slots
                - self._starts[lane_symbols]
            )
            renorm_lanes = np.flatnonzero(active_states < _STATE_LOWER_BOUND)
            if words_read + len(renorm_lanes) > len(words):
                raise CorruptDataError("A block ends before its last symbol")
            active_states[renorm_lanes] = (active_states[renorm_lanes] << 32) | words[
                words_read : words_read + len(renorm_lanes)
            ]
            words_read += len(renorm_lanes)
        if words_read != len(words) or (states != _STATE_LOWER_BOUND).any():
            raise CorruptDataError("A block does not decode to its first state")
        return symbols
