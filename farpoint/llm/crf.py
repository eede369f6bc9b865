"""A linear-chain conditional random field (CRF) for labelling the words in a batch of texts.

Emission scores use a word's affixes, character trigrams, identity and lexicon entry. A learned
transition matrix scores each pair of adjacent labels (Lafferty et al., 2001).
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from farpoint.llm.words import (
    TextBytes,
    Words,
    counts_to_offsets,
    is_letter,
    concat_ranges,
)

FEATURE_BITS = 18
AFFIX_BYTES = (2, 4)

# Inference splits each text into chains of this many words and vectorizes across all chains.
CHAIN_WORDS = 128

# Each training step uses a mini-batch of chains spliced from phrases of mean length PHRASE_WORDS.
TRAINING_STEPS = 150
TRAINING_CHAINS = 96
TRAINING_CHAIN_WORDS = 32
PHRASE_WORDS = 24
LEARNING_RATE = 0.15


def split_letter_words(texts: pa.Array) -> Words:
    """Lowercase the texts and tokenize them into runs of letters."""
    return Words.of(pc.utf8_lower(texts), is_letter)


@dataclass(frozen=True)
class Lexicon:
    """A lookup table from sorted word `hashes` to positive `entries` that encode language usage."""

    hashes: np.ndarray
    entries: np.ndarray

    def look_up(self, hashes: np.ndarray) -> np.ndarray:
        """Return the entry for each word hash, or 0 for out-of-vocabulary words."""
        if not len(self.hashes):
            return np.zeros_like(hashes)
        indices = np.searchsorted(self.hashes, hashes) % len(self.hashes)
        return self.entries[indices] * (self.hashes[indices] == hashes)


@dataclass(frozen=True)
class ChainModel:
    """A CRF with log potentials `weights[label, feature]` and `transitions[label, next label]`."""

    lexicon: Lexicon
    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        words: Words,
        labels: np.ndarray,
        n_labels: int,
        lexicon: Lexicon,
        seed: int,
    ) -> "ChainModel":
        """Maximize the conditional likelihood with AdaGrad; `labels` has one label per text.

        The texts are monolingual, so their phrases are spliced together to simulate code-switching.
        """
        shapes = (n_labels, 2**FEATURE_BITS), (n_labels, n_labels)
        model = cls(lexicon, *(np.zeros(shape, np.float32) for shape in shapes))
        squared_grad_sums = [np.ones(shape, np.float32) for shape in shapes]
        text = _mask_non_letters(words)
        hashes = words.hashes()
        labels = labels[words.owners()]
        rng = np.random.default_rng(seed)
        for _ in range(TRAINING_STEPS if len(labels) else 0):
            batch = _sample_phrases(len(labels), rng)
            features = model._features(
                text, words.starts[batch], words.ends[batch], hashes[batch]
            )
            gradients = model._gradients(*features, labels[batch])
            parameters = model.weights, model.transitions
            for param, squared_grad_sum, grad in zip(
                parameters, squared_grad_sums, gradients
            ):
                squared_grad_sum += grad**2
                param += LEARNING_RATE * grad / np.sqrt(squared_grad_sum)
        return model

    def marginals(self, words: Words) -> np.ndarray:
        """Return the marginal probability of each label for each word, as `[label, word]`."""
        # Identical words have identical features, so deduplicate before scoring.
        encoded = pa.array(words.hashes()).dictionary_encode()
        word_ids = encoded.indices.to_numpy()
        unique_idx = np.empty(len(encoded.dictionary), np.int64)
        unique_idx[word_ids] = np.arange(len(word_ids))
        features = self._features(
            _mask_non_letters(words),
            words.starts[unique_idx],
            words.ends[unique_idx],
            encoded.dictionary.to_numpy(),
        )
        potentials = self._potentials(*features)

        chain_counts = -(-words.counts // CHAIN_WORDS)
        positions = concat_ranges(
            CHAIN_WORDS * counts_to_offsets(chain_counts)[:-1], words.counts
        )
        padded = np.full(chain_counts.sum() * CHAIN_WORDS, -1)
        padded[positions] = word_ids
        padded = padded.reshape(-1, CHAIN_WORDS).T.copy()
        alpha, beta = forward_backward(
            potentials.take(padded, axis=1), self.transitions, padded >= 0
        )
        chain_marginals = _normalize(alpha * beta).transpose(0, 2, 1)
        return chain_marginals.reshape(len(self.weights), -1).take(positions, axis=1)

    def _features(
        self, text: TextBytes, starts: np.ndarray, ends: np.ndarray, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of hashed feature indices and each word's offsets into it."""
        lengths = ends - starts
        word_features = [hashes, self.lexicon.look_up(hashes)]
        for size in (np.minimum(lengths, size) for size in AFFIX_BYTES):
            word_features += [text.load(starts, size), text.load(ends - size, size)]
        offsets = counts_to_offsets(lengths + len(word_features))
        # One trigram is centered on each byte; the trailing slots hold the word-level features.
        positions = concat_ranges(starts - 1, lengths + len(word_features))
        values = text.load(positions.clip(max=ends.max(initial=0)), 3)
        for feature_type, feature in enumerate(word_features, 1):
            values[offsets[1:] - feature_type] = feature ^ np.uint64(feature_type << 40)
        feature_ids = values * np.uint64(0x9E3779B97F4A7C15) >> 64 - FEATURE_BITS
        return feature_ids.astype(np.int64), offsets

    def _potentials(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        starts = offsets[:-1]
        scores = np.stack(
            [np.add.reduceat(row.take(features), starts) for row in self.weights]
        )
        return np.exp(np.maximum(scores - scores.max(axis=0), -30))

    def _gradients(
        self, features: np.ndarray, offsets: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the gradients (observed minus expected counts) for a time-major mini-batch."""
        shape = len(self.weights), TRAINING_CHAIN_WORDS, TRAINING_CHAINS
        potentials = self._potentials(features, offsets).reshape(shape)
        alpha, beta = forward_backward(
            potentials, self.transitions, np.ones(shape[1:], bool)
        )
        one_hot = np.eye(len(self.weights), dtype=np.float32)[:, labels].reshape(shape)
        errors = (one_hot - _normalize(alpha * beta)).reshape(shape[0], -1)
        counts = np.diff(offsets)
        n_features = 2**FEATURE_BITS
        weight_grads = [
            np.bincount(features, np.repeat(row, counts), n_features) for row in errors
        ]

        exp_transitions = np.exp(self.transitions)
        forward = alpha[:, :-1]
        backward = (potentials * beta)[:, 1:]
        normalizers = (forward * np.tensordot(exp_transitions, backward, 1)).sum(axis=0)
        expected = exp_transitions * np.einsum(
            "itc,jtc->ij", forward / normalizers, backward
        )
        observed = np.einsum("itc,jtc->ij", one_hot[:, :-1], one_hot[:, 1:])
        return np.array(weight_grads, np.float32), observed - expected


def forward_backward(
    potentials: np.ndarray, transitions: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the rescaled forward and backward messages for `potentials[label, step, chain]`.

    Their product is proportional to the marginals. `mask[step, chain]` is false for the padding
    at the end of a short chain.
    """
    exp_transitions = np.exp(transitions)
    alpha = np.empty_like(potentials)
    beta = np.ones_like(potentials)
    alpha[:, 0] = _normalize(potentials[:, 0])
    for step in range(1, len(mask)):
        alpha[:, step] = _normalize(
            exp_transitions.T @ alpha[:, step - 1] * potentials[:, step]
        )
    for step in range(len(mask) - 1, 0, -1):
        message = _normalize(exp_transitions @ (potentials[:, step] * beta[:, step]))
        beta[:, step - 1] = np.where(mask[step], message, 1)
    return alpha, beta


def _normalize(values: np.ndarray) -> np.ndarray:
    return values / values.sum(axis=0)


def _mask_non_letters(words: Words) -> TextBytes:
    """Zero out non-letter bytes so that word-boundary trigrams do not depend on adjacent text."""
    return TextBytes(words.text.data * is_letter(words.text.data), words.text.bounds)


def _sample_phrases(n_words: int, rng: np.random.Generator) -> np.ndarray:
    """Sample word indices for one mini-batch, as runs of geometric length with random starts."""
    size = TRAINING_CHAINS * TRAINING_CHAIN_WORDS
    jumps = rng.integers(n_words, size=size) * (rng.random(size) < 1 / PHRASE_WORDS)
    indices = (rng.integers(n_words) + np.cumsum(jumps + 1)) % n_words
    return indices.reshape(TRAINING_CHAINS, -1).T.ravel()
