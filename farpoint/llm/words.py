"""Vectorized tokenization and word hashing for a batch of texts within a task."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_LOW_BYTE_MASKS = np.array(
    [2 ** (8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)
_HASH_BASE = 0x9E3779B97F4A7C15


def struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert consecutive group sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + count)` for all pairs."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end index of each run of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mix of unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_runs(
    hashes: np.ndarray, starts: np.ndarray, lengths: np.ndarray | int
) -> np.ndarray:
    """Compute rolling hashes of word n-grams from word hashes, in constant time per n-gram."""
    powers = np.cumprod(np.full(len(hashes), _HASH_BASE, np.uint64))
    inverse_powers = np.cumprod(
        np.full(len(hashes), pow(_HASH_BASE, -1, 2**64), np.uint64)
    )
    prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * powers)])
    return mix64(
        (prefix_sums[starts + lengths] - prefix_sums[starts]) * inverse_powers[starts]
    )


def is_printing(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are not ASCII whitespace."""
    return (data != 32) & (data - np.uint8(9) > 4)


def is_letter(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII letters and all bytes of non-ASCII characters."""
    return ((data | 32) - np.uint8(97) < 26) | (data >= 128)


def to_strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split UTF-8 bytes into strings at the given offsets."""
    buffers = pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)
    return pa.StringArray.from_buffers(len(offsets) - 1, *buffers)


@dataclass(frozen=True)
class TextBytes:
    """Texts in one contiguous UTF-8 buffer, with a newline before and after each text."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "TextBytes":
        encoded = texts.cast(pa.large_binary()).fill_null(b"")
        # Pad with eight bytes so that `load` can read a full uint64 at any offset.
        data = np.frombuffer(
            b"\n".join([b"", *encoded.to_pylist(), b"\n" * 8]), np.uint8
        )
        return cls(
            data, 1 + counts_to_offsets(pc.binary_length(encoded).to_numpy() + 1)
        )

    def load(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Read up to the first eight bytes of each range as a uint64."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]

    def hash(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Compute a 64-bit hash over all bytes of each range."""
        hashes = mix64(mix64(self.load(starts, lengths)) + lengths.astype(np.uint64))
        long_ranges = np.flatnonzero(lengths > 8)
        chunk_counts = (lengths[long_ranges] - 1) // 8
        range_indices = np.repeat(long_ranges, chunk_counts)
        offsets = 8 * concat_ranges(np.ones_like(chunk_counts), chunk_counts)
        chunk_hashes = mix64(
            self.load(starts[range_indices] + offsets, lengths[range_indices] - offsets)
        )
        np.add.at(
            hashes, range_indices, mix64(chunk_hashes - offsets.astype(np.uint64))
        )
        return hashes

    def cut(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Extract the byte ranges as strings."""
        return to_strings(
            self.data[concat_ranges(starts, ends - starts)],
            counts_to_offsets(ends - starts),
        )


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts as byte ranges; `bounds[i]` indexes text `i`'s first word."""

    text: TextBytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, is_word_byte: Callable = is_printing) -> "Words":
        """Tokenize texts into runs of bytes matching `is_word_byte`. Null texts have no words."""
        text = TextBytes.of(texts)
        starts, ends = runs(is_word_byte(text.data))
        return cls(text, starts, ends, np.searchsorted(starts, text.bounds))

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self) -> np.ndarray:
        return self.text.hash(self.starts, self.ends - self.starts)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of each `size`-word window within a text."""
        counts = np.maximum(self.counts - size + 1, 0)
        return np.repeat(np.arange(len(counts)), counts), concat_ranges(
            self.bounds[:-1], counts
        )
