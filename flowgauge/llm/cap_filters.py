"""Spherical-cap filters from random product codes.

A filter is a unit direction, and a unit vector passes it if their inner product exceeds the cap
height. Similar vectors often pass the same filter, while dissimilar ones rarely do. A product code
concatenates one codeword from each of a few small codebooks. This gives a very large number of
directions, yet listing those a vector passes costs little more than scanning the codebooks (Becker,
Ducas, Gama and Laarhoven, "New directions in nearest neighbor searching with applications to
lattice sieving", 2016).
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

_N_BLOCKS = 3
# Shorter vectors are zero-padded, since a block needs enough dimensions for many distinct codewords.
_MIN_BLOCK_WIDTH = 16
_MIN_WORDS = 32
# Expected number of filters a vector passes per code, and of random collisions in each filter.
# Filters within a code share codewords, so many sparse codes give better recall than a few dense ones.
_FILTER_HITS_PER_CODE = 0.5
_RANDOM_COLLISIONS_PER_FILTER = 0.05
_TRIAL_PAIRS, _TRIAL_CODES = 2_000, 15


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def _cap_height(area_fraction: float, width: int) -> float:
    """Return the height of the cap that covers ``area_fraction`` of the sphere."""
    heights = np.linspace(1, 0, 20_000, endpoint=False)
    cumulative_area = np.cumsum((1 - heights**2) ** ((width - 3) / 2))
    return float(
        heights[
            np.searchsorted(cumulative_area, 2 * area_fraction * cumulative_area[-1])
        ]
    )


@dataclass(frozen=True)
class ProductCode:
    """Directions built from one codeword per block; ``blocks`` randomly partitions the coordinates."""

    blocks: np.ndarray
    codebooks: np.ndarray
    height: float

    @classmethod
    def draw(cls, rng: np.random.Generator, width: int, n_words: int) -> "ProductCode":
        """Sample a code with ``n_words`` codewords per block for ``width``-dimensional vectors."""
        blocks = rng.permutation(width).reshape(_N_BLOCKS, -1)
        codewords = _l2_normalize(
            rng.standard_normal((_N_BLOCKS, n_words, blocks.shape[1]), np.float32)
        )
        height = _cap_height(_FILTER_HITS_PER_CODE / n_words**_N_BLOCKS, width)
        return cls(blocks, codewords / math.sqrt(_N_BLOCKS), height)

    def list_decode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of row index and filter id for every filter a unit vector passes.

        Directions are built block by block. A prefix is pruned unless the best codewords of the
        remaining blocks would bring its score up to the cap height, so no dead ends are explored.
        """
        scores = [
            vectors[:, block] @ codebook.T
            for block, codebook in zip(self.blocks, self.codebooks)
        ]
        max_scores = [score.max(axis=1) for score in scores]
        slack = sum(max_scores) - self.height
        rows = np.flatnonzero(slack >= 0)
        slack = slack[rows]
        filter_ids = np.zeros(len(rows), np.int64)
        for score, max_score in zip(scores, max_scores):
            remaining_slack = score[rows] + (slack - max_score[rows])[:, None]
            prefix_idx, codeword_idx = np.nonzero(remaining_slack >= 0)
            rows = rows[prefix_idx]
            slack = remaining_slack[prefix_idx, codeword_idx]
            filter_ids = filter_ids[prefix_idx] * score.shape[1] + codeword_idx
        return rows, filter_ids


def _estimate_collision_rate(
    rng: np.random.Generator, width: int, n_words: int, cosine: float
) -> float:
    """Conservatively estimate the per-code collision probability at a given cosine similarity."""
    anchors, noise = rng.standard_normal((2, _TRIAL_PAIRS, width), np.float32)
    anchors = _l2_normalize(anchors)
    orthogonal = _l2_normalize(
        noise - anchors * (noise * anchors).sum(axis=1, keepdims=True)
    )
    neighbors = cosine * anchors + math.sqrt(1 - cosine**2) * orthogonal
    n_collisions = 0
    for _ in range(_TRIAL_CODES):
        code = ProductCode.draw(rng, width, n_words)
        collisions = set(zip(*code.list_decode(anchors))) & set(
            zip(*code.list_decode(neighbors))
        )
        n_collisions += len({row for row, _ in collisions})
    return max(n_collisions - 2 * math.sqrt(n_collisions), 1) / (
        _TRIAL_PAIRS * _TRIAL_CODES
    )


@dataclass(frozen=True)
class FilterDesign:
    """Size parameters and seed that let every task generate identical codes."""

    width: int
    n_words: int
    n_codes: int
    seed: int

    @classmethod
    def fitting(
        cls, n_vectors: int, dimension: int, min_cosine: float, recall: float, seed: int
    ) -> "FilterDesign":
        """Size the design so a pair at ``min_cosine`` shares a filter with probability ``recall``.

        Code size grows with ``n_vectors``, so random collisions per vector stay rare at any scale.
        """
        width = _N_BLOCKS * max(math.ceil(dimension / _N_BLOCKS), _MIN_BLOCK_WIDTH)
        n_directions = n_vectors * _FILTER_HITS_PER_CODE / _RANDOM_COLLISIONS_PER_FILTER
        n_words = max(math.ceil(n_directions ** (1 / _N_BLOCKS)), _MIN_WORDS)
        rate = _estimate_collision_rate(
            np.random.default_rng(seed), width, n_words, min_cosine
        )
        return cls(width, n_words, math.ceil(math.log(1 - recall, 1 - rate)), seed)

    @property
    def n_filters(self) -> int:
        """Total number of filters across all codes. Filter ids start at 0."""
        return self.n_codes * self.n_words**_N_BLOCKS

    @property
    def passes_per_vector(self) -> float:
        """Expected number of filters that a vector passes."""
        return self.n_codes * _FILTER_HITS_PER_CODE

    def decoder(self) -> Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]:
        """Build a function that returns the row index and filter id of every filter hit.

        Vectors are randomly rotated first, so collision probability is independent of orientation.
        """
        rng = np.random.default_rng(self.seed)
        rotation, _ = np.linalg.qr(rng.standard_normal((self.width, self.width)))
        codes = [
            ProductCode.draw(rng, self.width, self.n_words) for _ in range(self.n_codes)
        ]

        def decode(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            directions = (_l2_normalize(vectors) @ rotation[: vectors.shape[1]]).astype(
                np.float32
            )
            rows, ids_by_code = zip(*(code.list_decode(directions) for code in codes))
            filter_ids = [
                ids * len(codes) + code_idx for code_idx, ids in enumerate(ids_by_code)
            ]
            return np.concatenate(rows), np.concatenate(filter_ids)

        return decode
