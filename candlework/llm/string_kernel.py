"""Gap-weighted subsequence kernel (Lodhi et al., 2002) and its Nyström approximation.

Two strings are similar if they share subsequences: characters in the same order, but not necessarily contiguous.
An occurrence's weight is multiplied by a decay factor for each character it skips. Occurrences that skip more than
a few characters have negligible weight and are pruned (Seewald and Kleedorfer, 2007), so the number of occurrences
per character is constant.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

# Number of bits in the feature hash that maps each subsequence to a slot.
SLOT_BITS = 22
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_STRING_BATCH_SIZE = 1024


@dataclass(frozen=True)
class SubsequenceKernel:
    """String kernel over subsequences of the given ``lengths``, normalized so that self-similarity is 1.

    The start and end of a string are treated as characters.
    """

    lengths: tuple[int, ...] = (3, 4)
    max_skipped: int = 2
    decay: float = 0.7

    def features(
        self, strings: Sequence[str]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return sparse, L2-normalized subsequence feature vectors in COO format: rows, hash slots and values."""
        rows, remaining, code_points = _encode_characters(strings)
        occurrences = self._occurrences(code_points)
        in_bounds = [
            (slots[remaining >= span], rows[remaining >= span], weight)
            for slots, span, weight in occurrences
        ]
        keys = np.concatenate(
            [row_idx << SLOT_BITS | slots for slots, row_idx, _ in in_bounds]
        )
        keys, key_idx = np.unique(keys, return_inverse=True)
        values = np.bincount(
            key_idx,
            np.concatenate(
                [np.full(len(slots), weight) for slots, _, weight in in_bounds]
            ),
        )
        rows = keys >> SLOT_BITS
        return (
            rows,
            keys & (2**SLOT_BITS - 1),
            values / np.sqrt(np.bincount(rows, values**2))[rows],
        )

    def matrix(self, strings: Sequence[str], landmarks: Sequence[str]) -> np.ndarray:
        """Compute the kernel matrix between ``strings`` and ``landmarks``."""
        columns, slots, weights = self.features(landmarks)
        sort_order = np.argsort(slots)
        columns = columns[sort_order]
        slots = slots[sort_order]
        weights = weights[sort_order]
        matrix = np.zeros((len(strings), len(landmarks)), np.float32)
        for start in range(0, len(strings), _STRING_BATCH_SIZE // 4):
            block = matrix[start : start + _STRING_BATCH_SIZE // 4]
            rows, string_slots, values = self.features(
                strings[start : start + len(block)]
            )
            lo = np.searchsorted(slots, string_slots)
            hi = np.searchsorted(slots, string_slots, "right")
            left_idx = np.repeat(np.arange(len(rows)), hi - lo)
            right_idx = np.arange(len(left_idx)) + (hi - np.cumsum(hi - lo))[left_idx]
            flat_idx = rows[left_idx] * len(landmarks) + columns[right_idx]
            block[:] = np.bincount(
                flat_idx, values[left_idx] * weights[right_idx], block.size
            ).reshape(block.shape)
        return matrix

    def fold(self, landmarks: Sequence[str], coefficients: np.ndarray) -> np.ndarray:
        """Collapse a weighted sum of landmarks into one weight per slot, so :meth:`expand` need not loop over them."""
        rows, slots, values = self.features(landmarks)
        slot_weights = np.zeros(2**SLOT_BITS, np.float32)
        np.add.at(slot_weights, slots, values * coefficients[rows])
        return slot_weights

    def expand(
        self, strings: Sequence[str], slot_weights: np.ndarray, min_score: float
    ) -> np.ndarray:
        """Return each string's weighted sum of kernel values with the landmarks, clipped below at ``min_score``.

        ``slot_weights`` is the output of :meth:`fold`. Repeated subsequences can only increase a vector's norm, so
        ignoring them gives an upper bound on a positive score. Unless ``min_score`` is negative, the exact norm is
        computed only for strings whose bound exceeds it.
        """
        scores = np.full(len(strings), min_score)
        for start in range(0, len(strings), _STRING_BATCH_SIZE):
            batch = strings[start : start + _STRING_BATCH_SIZE]
            rows, remaining, code_points = _encode_characters(batch)
            products, squares = np.zeros((2, len(code_points)), np.float32)
            for slots, span, weight in self._occurrences(code_points):
                masked_weights = (remaining >= span) * np.float32(weight)
                products += slot_weights.take(slots) * masked_weights
                squares += masked_weights * masked_weights
            may_exceed_min = np.bincount(rows, products) > min_score * np.sqrt(
                np.bincount(rows, squares)
            )
            if len(candidates := np.flatnonzero(may_exceed_min | (min_score < 0))):
                rows, slots, values = self.features([batch[row] for row in candidates])
                scores[start + candidates] = np.maximum(
                    np.bincount(rows, values * slot_weights[slots], len(candidates)),
                    min_score,
                )
        return scores

    def _occurrences(
        self, code_points: np.ndarray
    ) -> Iterator[tuple[np.ndarray, int, float]]:
        """For each skip pattern, yield its hash slot at every start position, its span and its weight."""
        padded = np.pad(code_points, (0, max(self.lengths) + self.max_skipped))
        patterns = [(code_points * _HASH_MULTIPLIER, 1, 1)]
        while patterns:
            hashes, length, span = patterns.pop()
            if length in self.lengths:
                yield hashes >> (32 - SLOT_BITS), span, self.decay ** (span - length)
            if length < max(self.lengths):
                mixed = hashes ^ (hashes >> 15)
                for offset in range(span, length + self.max_skipped + 1):
                    extended_hashes = (
                        mixed + padded[offset : offset + len(code_points)]
                    ) * _HASH_MULTIPLIER
                    patterns.append((extended_hashes, length + 1, offset + 1))


def compute_nystrom_basis(
    kernel: SubsequenceKernel, landmarks: Sequence[str]
) -> np.ndarray:
    """Return the matrix that projects landmark kernel values to Nyström features (Williams and Seeger, 2001)."""
    eigenvalues, eigenvectors = np.linalg.eigh(kernel.matrix(landmarks, landmarks))
    is_significant = eigenvalues > 1e-3
    return eigenvectors[:, is_significant] / np.sqrt(eigenvalues[is_significant])


def _encode_characters(
    strings: Sequence[str],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Flatten space-padded strings into per-character arrays of row index, remaining length and code point.

    The remaining length includes the character itself.
    """
    sizes = np.fromiter(map(len, strings), np.int64, len(strings)) + 2
    rows = np.repeat(np.arange(len(strings)), sizes)
    code_points = np.frombuffer(f" {'  '.join(strings)} ".encode("utf-32-le"), "<u4")[
        : len(rows)
    ]
    return (
        rows,
        (np.cumsum(sizes)[rows] - np.arange(len(rows))).astype(np.int32),
        code_points,
    )
