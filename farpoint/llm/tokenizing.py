"""Encode texts to token ids with a public tokenizer file, caching the ids of each distinct word."""

import os
from collections.abc import Iterator
from functools import cached_property
from itertools import batched, chain
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from farpoint.llm.batches import iter_text_slices
from farpoint.llm.words import TextBytes, counts_to_offsets, is_printing, concat_ranges

# Per-worker cache capacity, in words and in token ids. The cache resets when its id buffer is full.
CACHE_SLOTS = 2**21
CACHE_IDS = 2**23

# If word-by-word and whole-text encoding agree on this text, assume they agree on every text.
_PROBE = (
    "It's  a test,\tof 12 words.\n\nÉtude:  déjà-vu! (x)$ end...\r\n\x0b\x0c e.g. a*b "
)

# Uncached words are encoded in batches of this size, each word followed by this rare delimiter.
_WORDS_AT_ONCE = 128
_MARK = "\x7f"


class TextEncoder:
    """Encodes texts without adding special tokens. When broadcast, reuses its cache across tasks."""

    def __init__(self, tokenizer_json: str):
        self._definition = tokenizer_json

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the uint32 token ids of each text; a null text yields an empty array."""
        encode = self._encode_by_word if self._is_wordwise else self._encode_whole
        for batch_slice in iter_text_slices(texts):
            ids, bounds = encode(texts[batch_slice])
            yield from np.split(ids, bounds[1:-1])

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Each task has one core, so a thread pool would only waste memory.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _cache(self) -> "_WordCache":
        return _WordCache()

    @cached_property
    def _ignores_case(self) -> bool:
        normalizer = self._tokenizer.normalizer
        return (
            bool(normalizer)
            and normalizer.normalize_str(ascii_uppercase) == ascii_lowercase
        )

    @cached_property
    def _is_wordwise(self) -> bool:
        probe = pa.array([_PROBE])
        return np.array_equal(
            self._encode_whole(probe)[0], self._encode_by_word(probe)[0]
        )

    def _encode_new(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode like `_encode_whole`, but concatenate words to amortize the per-text overhead."""
        batches = batched(words.to_pylist(), _WORDS_AT_ONCE)
        batch_texts = [f" {_MARK} ".join([*batch, ""]) for batch in batches]
        ids, bounds = self._encode_whole(pa.array([_MARK, *batch_texts]))
        delimiter_ids, ids = np.split(ids, [bounds[1]])
        delimiter_indices = np.flatnonzero(np.isin(ids, delimiter_ids))
        if len(delimiter_ids) != 1 or len(delimiter_indices) != len(words):
            return self._encode_whole(words)
        return np.delete(ids, delimiter_indices), np.append(
            0, delimiter_indices - np.arange(len(delimiter_indices))
        )

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        strings = texts.fill_null("").to_pylist()
        encodings = self._tokenizer.encode_batch_fast(strings, add_special_tokens=False)
        ids = [encoding.ids for encoding in encodings]
        return np.fromiter(chain.from_iterable(ids), "<u4"), counts_to_offsets(
            list(map(len, ids))
        )

    def _encode_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        text, cache = TextBytes.of(texts), self._cache
        starts, ends = _word_ranges(text.data)
        if self._ignores_case:
            text = _lowercase_initials(text, starts)
        hashes = text.hash(starts, ends - starts)
        offsets, counts = cache.find(hashes)
        misses = np.flatnonzero(counts < 0)
        new_hashes, first_indices, inverse = np.unique(
            hashes[misses], return_index=True, return_inverse=True
        )
        ids, bounds = self._encode_new(
            text.cut(starts[misses[first_indices]], ends[misses[first_indices]])
        )
        offsets[misses] = cache.add(new_hashes, ids, bounds)[inverse]
        counts[misses] = np.diff(bounds)[inverse]
        text_bounds = counts_to_offsets(counts)[np.searchsorted(starts, text.bounds)]
        return cache.ids[concat_ranges(offsets, counts)], text_bounds


def _word_ranges(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split on whitespace, and between an ASCII letter and punctuation `!` to `/`, except `'`."""
    in_word = is_printing(data)
    is_letter = (data | 32) - np.uint8(ord("a")) < 26
    is_punctuation = (data - np.uint8(ord("!")) < 15) & (data != ord("'"))
    same_word = in_word[:-1] & in_word[1:] & ~(is_letter[:-1] & is_punctuation[1:])
    return 1 + np.flatnonzero(in_word[1:] & ~same_word), 1 + np.flatnonzero(
        in_word[:-1] & ~same_word
    )


def _lowercase_initials(text: TextBytes, starts: np.ndarray) -> TextBytes:
    data = text.data.copy()
    data[starts[data[starts] - np.uint8(ord("A")) < 26]] |= 32
    return TextBytes(data, text.bounds)


class _WordCache:
    """Direct-mapped cache from a word's 64-bit hash to its range in `ids`; collisions overwrite."""

    def __init__(self):
        self._slots = np.zeros(
            CACHE_SLOTS, [("hash", "u8"), ("first", "i4"), ("count", "i4")]
        )
        self.ids = np.empty(CACHE_IDS, "<u4")
        self._used = 0

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's offset in `ids` and its token count, which is -1 on a cache miss."""
        if self._used >= CACHE_IDS:
            self.__init__()
        slots = self._slots.take(self._slot_of(hashes))
        return slots["first"].copy(), np.where(
            slots["hash"] == hashes, slots["count"], -1
        )

    def add(
        self, hashes: np.ndarray, ids: np.ndarray, bounds: np.ndarray
    ) -> np.ndarray:
        """Cache new words and return the start offset of each word's token ids."""
        offsets = self._used + bounds[:-1]
        end = self._used + len(ids)
        if end > len(self.ids):
            self.ids = np.resize(self.ids, end)
        self.ids[self._used : end], self._used = ids, end
        slots = self._slot_of(hashes)
        for name, values in {
            "hash": hashes,
            "first": offsets,
            "count": np.diff(bounds),
        }.items():
            self._slots[name][slots] = values
        return offsets

    def _slot_of(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes % len(self._slots)).astype(np.int64)
