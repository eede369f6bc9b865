"""Text deobfuscation with a noisy-channel model, applied to one batch of texts within a task.

A character language model provides the prior over intended words. The channel models homoglyph
substitution (`1d10t`), separator insertion (`i d i o t`) and character repetition (`idiooot`).
The candidate decodings of each character form a lattice, and the Viterbi algorithm finds the
path that minimizes the sum of the channel and language model costs. Costs are negative log
probabilities.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from farpoint.llm.words import (
    TextBytes,
    counts_to_offsets,
    is_letter,
    concat_ranges,
    runs,
    to_strings,
)

# Maps each digit or symbol to the letters it may represent.
HOMOGLYPHS = {
    "0": "o",
    "1": "il",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "i",
    "|": "il",
    "+": "t",
}
SEPARATORS = ".-_*~"

SUBSTITUTION_COST = 3.0
# Cost of keeping a homoglyph unchanged, unless it is a non-digit at the end of a word.
LITERAL_COST = 7.0
# Cost of dropping a separator within a word, or of keeping one between single characters.
SEPARATOR_COST = 2.0
# Costs of dropping a repeated character from a pair and from a longer run, respectively.
DOUBLE_COST = 7.0
RUN_COST = 0.5

# Longer segments are decoded in chunks of this length.
MAX_LATTICE = 128

# Bytes map to 32 symbols: 0 for word boundaries, a to z, and five buckets for non-ASCII bytes.
# Each symbol is conditioned on up to three preceding symbols in the same word.
NGRAM_ORDER = 4
_BITS_PER_SYMBOL = 5
_NUM_STATES = 2 ** (_BITS_PER_SYMBOL * (NGRAM_ORDER - 1))
NUM_NGRAMS = _NUM_STATES << _BITS_PER_SYMBOL

_BYTE_TO_SYMBOL = np.zeros(256, np.uint8)
_BYTE_TO_SYMBOL[ord("a") : ord("z") + 1] = np.arange(1, 27)
_BYTE_TO_SYMBOL[128:] = 27 + np.arange(128) % 5

# Each character can be kept, replaced by one of up to two letters, or dropped (emitting byte 0).
_KEEP, _LETTERS, _DROP = 0, slice(1, 3), 3
_CANDIDATE_CHARS = np.array(
    [
        [code, *HOMOGLYPHS.get(chr(code), "").encode().ljust(3, b"\0")]
        for code in range(256)
    ],
    np.uint8,
)
_IS_HOMOGLYPH = _CANDIDATE_CHARS[:, 1] > 0
_IS_SEPARATOR = np.isin(np.arange(256), list(SEPARATORS.encode()))


def encode_ngrams(texts: pa.Array) -> np.ndarray:
    """Lowercase the texts and encode each symbol and its context as an ID below `NUM_NGRAMS`."""
    symbols = _translate(TextBytes.of(pc.utf8_lower(texts)).data, _BYTE_TO_SYMBOL)
    ngrams = symbols.astype(np.uint32)
    lagged = symbols
    in_word = True
    for offset in range(1, NGRAM_ORDER):
        lagged = _lag(lagged)
        in_word &= lagged > 0
        ngrams |= (lagged * in_word).astype(np.uint32) << _BITS_PER_SYMBOL * offset
    return ngrams


@dataclass(frozen=True)
class Deobfuscator:
    """A noisy-channel decoder; `costs` holds the language model cost of each n-gram."""

    costs: np.ndarray

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> "Deobfuscator":
        """Build a decoder from n-gram counts, using interpolated Witten-Bell smoothing."""
        # N-gram 0 represents consecutive word boundaries, so it is excluded and given zero cost.
        counts = np.append(0.0, counts[1:]).reshape(
            (2**_BITS_PER_SYMBOL,) * NGRAM_ORDER
        )
        probs = np.full(2**_BITS_PER_SYMBOL, 2.0**-_BITS_PER_SYMBOL)
        for n_summed_axes in reversed(range(NGRAM_ORDER)):
            ngram_counts = counts.sum(axis=tuple(range(n_summed_axes)))
            n_types = np.maximum((ngram_counts > 0).sum(axis=-1, keepdims=True), 1)
            probs = (ngram_counts + n_types * probs) / (
                ngram_counts.sum(axis=-1, keepdims=True) + n_types
            )
        return cls(np.append(0.0, -np.log(probs.ravel()[1:])).astype(np.float32))

    def restore(self, texts: pa.Array) -> pa.Array:
        """Return the most likely original texts in lowercase; nulls become empty strings."""
        text = TextBytes.of(pc.utf8_lower(texts))
        lattice = _Lattice(text.data)
        starts, lengths = lattice.segments()
        # Deduplicate the segments so that each is decoded only once.
        _, unique_idx, inverse_idx = np.unique(
            text.hash(starts, lengths), return_index=True, return_inverse=True
        )
        decoded = self._viterbi(lattice, starts[unique_idx], lengths[unique_idx])
        positions = concat_ranges(starts, lengths)
        restored = decoded[
            concat_ranges(
                counts_to_offsets(lengths[unique_idx] + 1)[inverse_idx], lengths
            )
        ]

        data = text.data.copy()
        data[positions] = restored
        dropped = np.sort(np.concatenate([positions[restored == 0], text.bounds - 1]))
        offsets = text.bounds - np.searchsorted(dropped, text.bounds)
        return to_strings(np.delete(data, dropped), offsets)

    def _viterbi(
        self, lattice: "_Lattice", starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Decode all segments as a batch and concatenate their bytes, with a space after each."""
        offsets = counts_to_offsets(lengths + 1)
        candidates, channel_costs = lattice.readings(concat_ranges(starts, lengths + 1))
        is_last = np.zeros(offsets[-1], bool)
        is_last[offsets[1:] - 1] = True
        candidates[is_last], channel_costs[is_last] = ord(" "), [
            0,
            np.inf,
            np.inf,
            np.inf,
        ]

        # Each path tracks its next position, context state, cost and a backpointer to its parent.
        pos, parent = offsets[:-1], np.arange(len(starts))
        state = np.zeros(len(starts), np.int64)
        cost = np.zeros(len(starts), np.float32)
        trellis = []
        while len(pos):
            path_idx, candidate_idx = np.nonzero(channel_costs[pos] < np.inf)
            pos = pos[path_idx]
            state = state[path_idx]
            parent = parent[path_idx]
            byte = candidates[pos, candidate_idx]
            ngram = state << _BITS_PER_SYMBOL | _BYTE_TO_SYMBOL[byte]
            cost = (
                cost[path_idx]
                + channel_costs[pos, candidate_idx]
                + self.costs[ngram] * (byte > 0)
            )
            state = np.where(
                byte > 0, ngram % _NUM_STATES * (_BYTE_TO_SYMBOL[byte] > 0), state
            )
            best = _argmin_by_key(pos * _NUM_STATES + state, cost)
            trellis.append((pos[best], byte[best], parent[best]))
            parent = np.flatnonzero(~is_last[pos[best]])
            pos = pos[best[parent]] + 1
            state = state[best[parent]]
            cost = cost[best[parent]]

        decoded = np.zeros(offsets[-1], np.uint8)
        best_paths = np.zeros(0, np.int64)
        for pos, byte, parent in reversed(trellis):
            best_paths = np.concatenate([best_paths, np.flatnonzero(is_last[pos])])
            decoded[pos[best_paths]] = byte[best_paths]
            best_paths = parent[best_paths]
        return decoded


class _Lattice:
    """Candidate decodings and channel costs for the ambiguous characters in a text."""

    def __init__(self, data: np.ndarray):
        self._data, self._letter = data, is_letter(data)
        self._look_alike = _translate(data, _IS_HOMOGLYPH)
        is_separator = _translate(data, _IS_SEPARATOR)
        self._in_word = in_word = self._letter | self._look_alike
        is_interior = _lag(in_word) & _lead(in_word)
        is_isolated = in_word & ~_lag(in_word) & ~_lead(in_word)
        is_gap = (
            (is_separator | (data == ord(" "))) & _lag(is_isolated) & _lead(is_isolated)
        )
        # Treat three or more consecutive isolated characters as a spaced-out word.
        self._spacing = is_gap & (_lag(is_gap, 2) | _lead(is_gap, 2))
        self._separator = is_separator & is_interior | self._spacing
        self._repeat = in_word & (data == _lag(data))
        self._repeat |= _lag(self._spacing) & (data == _lag(data, 2))

    def segments(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the starts and lengths of ambiguous words (spaced or not) containing a letter."""
        starts, ends = runs(self._in_word | self._separator)
        ambiguous_positions = np.flatnonzero(
            self._look_alike | self._separator | self._repeat
        )
        word_idx = np.flatnonzero(
            np.bincount(np.searchsorted(ends, ambiguous_positions, "right"))
        )
        starts, lengths = starts[word_idx], ends[word_idx] - starts[word_idx]
        letter_counts = np.diff(
            counts_to_offsets(self._letter[concat_ranges(starts, lengths)])[
                counts_to_offsets(lengths)
            ]
        )
        chunk_counts = np.where(letter_counts > 0, -(-lengths // MAX_LATTICE), 0)
        offsets = MAX_LATTICE * concat_ranges(np.zeros_like(chunk_counts), chunk_counts)
        remaining = np.repeat(lengths, chunk_counts) - offsets
        return np.repeat(starts, chunk_counts) + offsets, np.minimum(
            remaining, MAX_LATTICE
        )

    def readings(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each position's candidate bytes and their costs (infinite if not allowed)."""
        data = self._data[positions]
        is_repeat = self._repeat[positions]
        is_spacing = self._spacing[positions]
        candidates = _CANDIDATE_CHARS[data]
        costs = np.full((len(positions), 4), np.inf, np.float32)
        penalize_literal = self._look_alike[positions] & (
            self._letter[positions + 1] | (data - np.uint8(48) < 10)
        )
        costs[:, _KEEP] = LITERAL_COST * penalize_literal + SEPARATOR_COST * is_spacing
        costs[:, _LETTERS] = np.where(
            candidates[:, _LETTERS] > 0, SUBSTITUTION_COST, np.inf
        )
        # Repeated non-ASCII bytes belong to one multi-byte character and must not be dropped.
        is_repeat &= data < 128
        prev_positions = positions - 1 - self._spacing[positions - 1]
        next_positions = positions + 1 + self._spacing[positions + 1]
        in_run = is_repeat & (
            self._repeat[prev_positions] | self._repeat[next_positions]
        )
        costs[:, _DROP] = np.select(
            [is_spacing, self._separator[positions], in_run, is_repeat],
            [0, SEPARATOR_COST, RUN_COST, DOUBLE_COST],
            np.inf,
        )
        return candidates, costs


def _translate(data: np.ndarray, table: np.ndarray) -> np.ndarray:
    return np.frombuffer(data.tobytes().translate(table.tobytes()), table.dtype)


def _lag(values: np.ndarray, offset: int = 1) -> np.ndarray:
    return np.roll(values, offset)


def _lead(values: np.ndarray, offset: int = 1) -> np.ndarray:
    return np.roll(values, -offset)


def _argmin_by_key(keys: np.ndarray, costs: np.ndarray) -> np.ndarray:
    """Return the index of the minimum cost for each key, breaking ties by first occurrence."""
    order = np.argsort(keys, kind="stable")
    is_group_start = np.diff(keys[order], prepend=-1) != 0
    group_ids = np.cumsum(is_group_start) - 1
    costs = costs[order]
    min_idx = np.flatnonzero(
        costs == np.minimum.reduceat(costs, np.flatnonzero(is_group_start))[group_ids]
    )
    return order[min_idx[np.diff(group_ids[min_idx], prepend=-1) != 0]]
