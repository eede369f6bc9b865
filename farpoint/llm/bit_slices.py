"""An in-memory bit-sliced index over one block of integer vectors within a task.

Slice `b` of an attribute is a bitmap holding bit `b` of that attribute for every row. Summation and
top-k selection operate on whole bitmaps, 64 rows per machine word (Rinfret, O'Neil and
O'Neil, "Bit-Sliced Index Arithmetic", 2001).
"""

from collections import defaultdict
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BitSlices:
    """Row `ids` in ascending order, and `slices[bit, attribute]` of the values minus `base`."""

    ids: np.ndarray
    base: np.ndarray
    slices: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, vectors: np.ndarray) -> "BitSlices":
        order, base = np.argsort(ids), vectors.min(axis=0)
        values = (vectors[order] - base).T
        bits = range(max(int(values.max()).bit_length(), 1))
        return cls(
            ids[order], base, np.stack([_pack_bits(values >> bit & 1) for bit in bits])
        )

    def top(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return (query id, row id, inner product) for each query's top `k`, excluding itself."""
        selected, tied = _select_top_k(
            self._sums(queries), _pack_bits(self.ids != query_ids[:, None]), k
        )
        # Break ties at the cutoff by taking the first rows, which have the smallest ids.
        tie_mask = _unpack_bits(tied)
        tie_mask &= (
            np.cumsum(tie_mask, axis=1, dtype=np.int32)
            <= k - _popcount(selected)[:, None]
        )
        query_idx, row_idx = np.nonzero(_unpack_bits(selected) | tie_mask)
        return (
            query_ids[query_idx],
            self.ids[row_idx],
            np.vecdot(self._vectors(row_idx), queries[query_idx]),
        )

    def _sums(self, queries: np.ndarray) -> list[np.ndarray]:
        """Return the bit-sliced scores of all rows, offset by a per-query constant.

        Each set bit of a weight adds the attribute's slices, shifted by that bit's position.
        Negative weights use the complemented slices, which introduces the constant offset.
        """
        n_dims = len(self.base)
        zeros = np.zeros_like(self.slices[:, :1])
        terms = np.concatenate([self.slices, ~self.slices, zeros], axis=1)
        term_indices = np.arange(n_dims) + n_dims * (queries < 0)
        magnitudes = np.abs(queries)
        adder = _CarrySaveAdder()
        for shift in range(int(magnitudes.max()).bit_length()):
            is_set = (magnitudes >> shift & 1).astype(bool)
            active_indices = np.sort(np.where(is_set, term_indices, 2 * n_dims), axis=1)
            for attributes in active_indices.T[: is_set.sum(axis=1).max()]:
                for bit, bitmaps in enumerate(terms):
                    adder.add(shift + bit, bitmaps.take(attributes, axis=0))
        return adder.total()

    def _vectors(self, rows: np.ndarray) -> np.ndarray:
        bits = (
            self.slices.view(np.uint8)[:, :, rows // 8] >> (rows % 8).astype(np.uint8)
            & 1
        )
        return (
            sum(bit.astype(np.int64) << shift for shift, bit in enumerate(bits)).T
            + self.base
        )


class _CarrySaveAdder:
    """A carry-save adder that reduces three bitmaps at one bit position to a sum and a carry."""

    def __init__(self):
        self._places: dict[int, list[np.ndarray]] = defaultdict(list)

    def add(self, position: int, bitmap: np.ndarray) -> None:
        """Add a bitmap with weight `2 ** position`. The bitmap may later be modified in place."""
        while len(pending := self._places[position]) == 2:
            total, other = pending[0], pending.pop()
            carry = total & other
            total ^= other
            carry |= np.bitwise_and(total, bitmap, out=other)
            total ^= bitmap
            position, bitmap = position + 1, carry
        pending.append(bitmap)

    def total(self) -> list[np.ndarray]:
        """Propagate the carries and return the populated slices, least significant first."""
        slices = []
        while self._places:
            position = min(self._places)
            if len(self._places[position]) == 2:
                self.add(position, np.zeros_like(self._places[position][0]))
            slices += self._places.pop(position)
        return slices


def _select_top_k(
    score_slices: list[np.ndarray], tied: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Scan from the highest bit to find rows guaranteed in the top `k` and ties at the cutoff."""
    selected = np.zeros_like(tied)
    for bitmap in reversed(score_slices):
        candidates = selected | tied & bitmap
        exceeds_k = (_popcount(candidates) > k)[:, None]
        selected = np.where(exceeds_k, selected, candidates)
        tied = tied & np.where(exceeds_k, bitmap, ~bitmap)
    return selected, tied


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    padded = np.zeros((len(bits), -(-bits.shape[1] // 64) * 64), bool)
    padded[:, : bits.shape[1]] = bits
    return np.packbits(padded, axis=1, bitorder="little").view(np.uint64)


def _unpack_bits(bitmaps: np.ndarray) -> np.ndarray:
    return np.unpackbits(bitmaps.view(np.uint8), axis=1, bitorder="little").view(bool)


def _popcount(bitmaps: np.ndarray) -> np.ndarray:
    return np.bitwise_count(bitmaps).sum(axis=1, dtype=np.int64)
