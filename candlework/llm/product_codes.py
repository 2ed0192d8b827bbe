"""Locality-sensitive spherical-cap filters from random product codes (Becker, Ducas, Gama and Laarhoven, 2016).

A filter is a direction. A unit vector passes it if their inner product exceeds a threshold, meaning the vector lies
in that direction's spherical cap. Similar vectors tend to share a cap, while dissimilar ones rarely do. The space is
randomly rotated and split into coordinate blocks, each with a small random subcode. The directions are all
concatenations of one codeword per subcode. There are too many to test by brute force, but the filters a vector
passes can be enumerated from its inner products with the subcodes.
"""

import math
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np

# Expected number of filters a vector passes per code, and of unrelated vectors it collides with per filter.
_FILTERS_PER_CODE = 4
_FALSE_POSITIVES_PER_FILTER = 0.1
_SUBCODE_SIZE = 256
_MIN_BLOCK_WIDTH = 16
_MIN_CODE_RECALL = 0.15
_TRIAL_PAIRS = 1000
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class CapFilters:
    """Independent product codes for vectors of a given ``dimension``. Each cap covers ``cap_share`` of the sphere."""

    dimension: int
    cap_share: float
    n_codes: int = 1
    seed: int = 0

    @classmethod
    def plan(
        cls,
        dimension: int,
        n_vectors: int,
        threshold: float,
        recall: float,
        seed: int = 0,
    ) -> "CapFilters":
        """Choose a cap size that shrinks with ``n_vectors``, and enough codes to reach ``recall`` at ``threshold``.

        Each code applies a random rotation, so recall measured on random pairs at the threshold holds for any data.
        """
        family = cls(
            dimension, _FALSE_POSITIVES_PER_FILTER / max(n_vectors, 100), seed=seed
        )
        while (
            code_recall := family._trial_recall(threshold)
        ) < _MIN_CODE_RECALL and family.cap_share < 0.1:
            family = replace(family, cap_share=4 * family.cap_share)
        recall_lower_bound = min(
            code_recall - 2 * math.sqrt(code_recall * (1 - code_recall) / _TRIAL_PAIRS),
            0.9,
        )
        return replace(
            family,
            n_codes=math.ceil(math.log1p(-recall) / math.log1p(-recall_lower_bound)),
        )

    def decode(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index and filter id for every filter each unit vector passes, sorted by row.

        A vector that passes none of a code's filters is assigned the nearest one, so exact duplicates always collide.
        """
        padded = np.pad(unit_vectors, [(0, 0), (0, self.width - unit_vectors.shape[1])])
        rows, filters = map(
            np.concatenate,
            zip(*(code.decode(padded, self.level) for code in self.codes), strict=True),
        )
        sort_order = np.argsort(rows, kind="stable")
        return rows[sort_order], filters[sort_order]

    @property
    def n_blocks(self) -> int:
        """The minimum number of blocks that yields enough directions from small subcodes."""
        return max(
            2, math.ceil(math.log(_FILTERS_PER_CODE / self.cap_share, _SUBCODE_SIZE))
        )

    @property
    def width(self) -> int:
        """The dimension after zero-padding, which preserves cosine similarity."""
        return self.n_blocks * max(
            math.ceil(self.dimension / self.n_blocks), _MIN_BLOCK_WIDTH
        )

    @cached_property
    def level(self) -> float:
        """The inner product threshold at which a cap covers ``cap_share`` of the sphere."""
        angles = np.linspace(0, np.pi, 20_001)
        area = np.cumsum(np.sin(angles) ** (self.width - 2))
        return math.cos(angles[np.searchsorted(area, self.cap_share * area[-1])])

    @cached_property
    def codes(self) -> list["ProductCode"]:
        """The product codes, generated deterministically from the seed so that every task gets the same ones."""
        n_codewords = math.ceil(
            (_FILTERS_PER_CODE / self.cap_share) ** (1 / self.n_blocks)
        )
        shape = self.n_blocks, n_codewords, self.width // self.n_blocks
        return [
            ProductCode(shape, [self.seed, self.dimension, code_idx])
            for code_idx in range(self.n_codes)
        ]

    def _trial_recall(self, threshold: float) -> float:
        first, orthogonal = normalize_rows(
            np.random.default_rng(self.seed).standard_normal(
                (2, _TRIAL_PAIRS, self.width)
            )
        )
        orthogonal = normalize_rows(
            orthogonal - (orthogonal * first).sum(axis=1, keepdims=True) * first
        )
        second = threshold * first + math.sqrt(1 - threshold**2) * orthogonal
        left, right = (
            set(zip(*self.decode(vectors), strict=True)) for vectors in (first, second)
        )
        return len({row for row, _ in left & right}) / _TRIAL_PAIRS


class ProductCode:
    """A random rotation plus ``subcodes`` of shape (blocks, codewords, block width)."""

    def __init__(self, shape: tuple[int, int, int], seed: list[int]) -> None:
        rng = np.random.default_rng(seed)
        self.subcodes = normalize_rows(rng.standard_normal(shape)) / math.sqrt(shape[0])
        self._signs = rng.choice([-1.0, 1.0], (3, shape[0] * shape[2]))
        self.first_filter = rng.integers(2**62)

    def turn(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Rotate vectors by alternating random sign flips and Hartley transforms, avoiding a rotation matrix."""
        for signs in self._signs:
            spectrum = np.fft.fft(unit_vectors * signs, norm="ortho")
            unit_vectors = spectrum.real - spectrum.imag
        return unit_vectors

    def decode(
        self, unit_vectors: np.ndarray, threshold: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """List-decode block by block, pruning codeword prefixes whose best completion cannot reach ``threshold``."""
        blocks = np.split(self.turn(unit_vectors), len(self.subcodes), axis=1)
        products = [
            block @ subcode.T
            for block, subcode in zip(blocks, self.subcodes, strict=True)
        ]
        max_products = [product.max(axis=1) for product in products]
        slack = np.maximum(sum(max_products) - threshold, 0) + _ROUNDING_TOLERANCE
        rows = np.arange(len(unit_vectors))
        filters = np.zeros(len(unit_vectors), np.int64)
        for product, max_product in zip(products, max_products, strict=True):
            prefix_idx, codewords = np.nonzero(
                product[rows] >= (max_product[rows] - slack)[:, None]
            )
            rows = rows[prefix_idx]
            filters = filters[prefix_idx] * product.shape[1] + codewords
            slack = np.maximum(
                slack[prefix_idx] - (max_product[rows] - product[rows, codewords]), 0
            )
        return rows, self.first_filter + filters


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize vectors along the last axis."""
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)
