"""Fuzzy hash keys from the binary Golay code: two 64-bit fingerprints within Hamming distance 4 always share a key.

The code is perfect: every 23-bit word lies within distance 3 of exactly one of its 4096 codewords. A word's *near*
codewords are those within distance 4, and there are either one or six. Two words within distance 2 share a near
codeword: the one that the word between them decodes to. At distance 1, each word is near the other's decoded
codeword, so the smaller of those two codewords is sufficient.

A fingerprint is split into three segments, and four differing bits can be distributed in only two ways:

- One segment is identical and another differs in at most two bits. The key is the identical segment and a codeword.
- All differ, one in at most two bits and the others in one. The key is three codewords, of which at most one is
  greater than its segment's decoded codeword.
"""

from itertools import combinations, permutations

import numpy as np

MAX_DISTANCE = 4
MEAN_KEYS = 130

# The generator polynomial of the code, x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR = 0xC75
_WORD_BITS, _CHECK_BITS, _MOST_NEAR = 23, 11, 6
# The bit offset and length of each segment.
_SEGMENTS = ((0, 22), (22, 21), (43, 21))


class GolayHasher:
    """Generates fuzzy hash keys from a syndrome table of error patterns of up to four bits, lowest weight first."""

    def __init__(self) -> None:
        error_patterns = [
            sum(1 << bit for bit in bits)
            for weight in range(5)
            for bits in combinations(range(_WORD_BITS), weight)
        ]
        self._errors = np.full((1 << _CHECK_BITS, _MOST_NEAR), -1)
        pattern_counts = [0] * len(self._errors)
        for pattern, syndrome in zip(
            error_patterns, _syndromes(np.array(error_patterns)).tolist()
        ):
            self._errors[syndrome, pattern_counts[syndrome]] = pattern
            pattern_counts[syndrome] += 1

    def near_codewords(self, words: np.ndarray) -> np.ndarray:
        """Return one row of 12-bit codeword indices per word, with the decoded codeword first and -1 as padding."""
        errors = self._errors[_syndromes(words)]
        return np.where(errors < 0, -1, (words[:, None] ^ errors) >> _CHECK_BITS)

    def keys(self, fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return all keys of the signed ``fingerprints`` and the index of each key's source fingerprint."""
        segments = [
            (fingerprints >> offset) & ((1 << length) - 1)
            for offset, length in _SEGMENTS
        ]
        segment_codewords = [self.near_codewords(segment) for segment in segments]
        key_families = [
            (
                (segments[exact_idx][:, None] << 12) | segment_codewords[fuzzy_idx],
                segment_codewords[fuzzy_idx] >= 0,
            )
            for exact_idx, fuzzy_idx in permutations(range(len(segments)), 2)
        ]
        first = segment_codewords[0][:, :, None, None]
        second = segment_codewords[1][:, None, :, None]
        third = segment_codewords[2][:, None, None, :]
        n_greater = sum(
            (codewords > codewords[:, :1, :1, :1]).astype(np.int8)
            for codewords in (first, second, third)
        )
        triples = (first << 24) | (second << 12) | third
        key_families.append((triples, (triples >= 0) & (n_greater <= 1)))
        return (
            np.concatenate(
                [
                    keys[valid] | (family_id << 36)
                    for family_id, (keys, valid) in enumerate(key_families)
                ]
            ),
            np.concatenate(
                [
                    np.flatnonzero(valid) // np.prod(valid.shape[1:])
                    for _, valid in key_families
                ]
            ),
        )


def _syndromes(words: np.ndarray) -> np.ndarray:
    """Compute each word's syndrome: its polynomial remainder modulo the generator."""
    for bit in range(_WORD_BITS - 1, _CHECK_BITS - 1, -1):
        words = words ^ ((words >> bit) & 1) * (_GENERATOR << (bit - _CHECK_BITS))
    return words
