"""Shingling, min-max hash signatures and exact Jaccard clustering for one batch within a task."""

import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa

from farpoint.llm.words import Words, counts_to_offsets, hash_runs, mix64, concat_ranges

_MATRIX_CELLS = 2**21


def build_shingle_sets(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of each text's distinct 64-bit shingle hashes, and per-text offsets.

    A text with fewer than `shingle_size` words yields one shingle, or none if it has no words.
    """
    words = Words.of(texts)
    lengths = np.minimum(words.counts, shingle_size)
    counts = np.where(lengths > 0, words.counts - lengths + 1, 0)
    starts = concat_ranges(words.bounds[:-1], counts)
    hashes = hash_runs(words.hashes(), starts, np.repeat(lengths, counts))
    offsets = counts_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    is_first_occurrence = np.ones(len(hashes), bool)
    is_first_occurrence[1:] = hashes[1:] != hashes[:-1]
    is_first_occurrence[offsets[:-1][counts > 0]] = True
    return hashes[is_first_occurrence], counts_to_offsets(is_first_occurrence)[offsets]


@dataclass(frozen=True)
class MinMaxHasher:
    """Min-max hashing (Ji et al., "Min-Max Hash for Jaccard Similarity", 2013).

    Under a random permutation, the maxima of two sets collide with probability equal to their
    Jaccard similarity, as do the minima. Each permutation therefore yields two signature values.
    These are negatively correlated, so their mean has lower variance than that of two minima.
    """

    bands: int
    rows: int
    seed: int = 1

    @classmethod
    def for_threshold(
        cls, threshold: float, rows_per_band: int, miss_rate: float
    ) -> "MinMaxHasher":
        """Use enough LSH bands to keep the false negative rate at `threshold` within `miss_rate`."""
        collision_prob = min(threshold**rows_per_band, 1 - miss_rate)
        return cls(
            2 * math.ceil(math.log(miss_rate) / math.log1p(-collision_prob) / 2),
            rows_per_band,
        )

    def signatures(self, hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return a signature column (minima, then maxima) for each non-empty set at `starts`."""
        n_permutations = self.bands * self.rows // 2
        multipliers, shifts = np.random.default_rng(self.seed).integers(
            0, 2**32, (2, n_permutations), np.uint32
        )
        values = hashes.astype(np.uint32)
        permuted = np.empty_like(values)
        extrema = np.empty((2, n_permutations, len(starts)), np.uint32)
        for i in range(n_permutations):
            np.multiply(values, multipliers[i] | 1, out=permuted)
            permuted += shifts[i]
            np.minimum.reduceat(permuted, starts, out=extrema[0, i])
            np.maximum.reduceat(permuted, starts, out=extrema[1, i])
        return extrema.reshape(2 * n_permutations, len(starts))

    def buckets(self, hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return the 64-bit LSH bucket keys, with one row per set and one column per band."""
        bands = self.signatures(hashes, starts).reshape(
            self.bands, self.rows, len(starts)
        )
        keys = mix64(np.arange(1, self.bands + 1, dtype=np.uint64))[:, None]
        for row in range(self.rows):
            keys = mix64(keys + bands[:, row])
        return keys.T


def cluster_similar_sets(
    hashes: np.ndarray, sizes: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Label each set with the lowest index in its connected component of the similarity graph.

    Compares all pairs, so it is intended for at most a few hundred sets.
    """
    intersection = _count_intersections(hashes, sizes)
    union = sizes[:, None] + sizes - intersection
    adjacency = threshold.denominator * intersection >= threshold.numerator * union
    np.fill_diagonal(adjacency, True)
    labels = np.arange(len(sizes))
    while True:
        min_labels = np.where(adjacency, labels, len(sizes)).min(axis=1)
        if np.array_equal(min_labels, labels):
            return labels
        labels = min_labels[min_labels]


def _count_intersections(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute the intersection size of each pair of different sets by incidence matrix product."""
    order = np.argsort(hashes)
    set_ids = np.repeat(np.arange(len(sizes)), sizes)[order]
    equals_next = np.diff(hashes[order]) == 0
    is_duplicate = np.append(False, equals_next)
    is_shared = is_duplicate | np.append(equals_next, False)
    set_ids = set_ids[is_shared]
    element_ids = np.cumsum(~is_duplicate[is_shared]) - 1
    intersection = np.zeros((len(sizes), len(sizes)), np.int64)
    chunk_size = _MATRIX_CELLS // len(sizes)
    for start in range(0, element_ids.max(initial=-1) + 1, chunk_size):
        chunk = slice(*np.searchsorted(element_ids, [start, start + chunk_size]))
        incidence = np.zeros(
            (len(sizes), element_ids[chunk][-1] - start + 1), np.float32
        )
        incidence[set_ids[chunk], element_ids[chunk] - start] = 1
        intersection += (incidence @ incidence.T).astype(np.int64)
    return intersection
