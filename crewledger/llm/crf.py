"""A linear-chain conditional random field (CRF) for word-level language identification.

A word's emission score for a language is the sum of the weights of its hashed character n-grams, prefixes, suffixes and
lexicon entry. A transition matrix scores the languages of adjacent words. All operations are vectorized over batches.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

HASH_BITS = 18
MAX_NGRAM_LENGTH = 3
MAX_AFFIX_LENGTH = 4

# Models are broadcast, so their size is checked before the weights are allocated.
MAX_MODEL_BYTES = 512 * 1024 * 1024

# Training sequences are built by concatenating monolingual runs of words with this mean length.
MEAN_RUN_WORDS = 20
SEQUENCE_WORDS = 48
SEQUENCES_PER_STEP = 64
MIN_STEPS = 60
LEARNING_RATE = 0.1
TRANSITION_RATE = 0.5

# Multiplicative hashing constant: an odd number close to 2^32 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded texts: flattened ``indices`` into the ``distinct`` words, and per-text ``lengths``."""

    distinct: pa.Array
    indices: np.ndarray
    lengths: np.ndarray


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split on whitespace, keep tokens that contain a letter, and normalize them to lowercase letters and marks."""
    tokens = pc.utf8_split_whitespace(texts)
    encoded = tokens.flatten().dictionary_encode()
    indices = encoded.indices.to_numpy()
    is_word = pc.match_substring_regex(encoded.dictionary, r"\pL").to_numpy(
        zero_copy_only=False
    )[indices]
    normalized = pc.utf8_lower(
        pc.replace_substring_regex(encoded.dictionary, r"[^\pL\pM]+", "")
    ).dictionary_encode()
    lengths = np.bincount(
        pc.list_parent_indices(tokens).to_numpy()[is_word], minlength=len(texts)
    )
    return TokenizedTexts(
        normalized.dictionary, normalized.indices.to_numpy()[indices[is_word]], lengths
    )


@dataclass(frozen=True)
class ChainModel:
    """CRF parameters: emission ``weights`` by language and feature, and ``transitions`` between languages.

    The ``lexicon`` contains every word seen at least twice in training. Only features seen in training have weights:
    ``columns`` maps each feature id to its weight column, and unseen features share a final all-zero column.
    """

    languages: tuple[str, ...]
    lexicon: pa.Array
    columns: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls, texts_by_language: Mapping[str, Sequence[str]], seed: int = 0
    ) -> "ChainModel":
        """Train on monolingual texts for about one epoch, maximizing the conditional likelihood with AdaGrad.

        Monolingual texts contain no code-switching, so training sequences are synthesized by concatenating samples.
        """
        languages = tuple(sorted(texts_by_language))
        words = split_words(
            pa.array(
                ["\n".join(texts_by_language[language]) for language in languages],
                pa.string(),
            )
        )
        lexicon = words.distinct.take(np.flatnonzero(np.bincount(words.indices) > 1))
        seen_features = np.flatnonzero(
            np.bincount(_features(words.distinct, lexicon)[0])
        )
        if 4 * len(languages) * (len(seen_features) + len(languages)) > MAX_MODEL_BYTES:
            raise ValueError(
                f"{len(languages)} languages with {len(seen_features)} features take over {MAX_MODEL_BYTES} bytes"
            )
        columns = np.full(2**HASH_BITS + len(lexicon) + 1, len(seen_features))
        columns[seen_features] = np.arange(len(seen_features))
        weights = np.zeros((len(languages), len(seen_features) + 1), np.float32)
        model = cls(
            languages,
            lexicon,
            columns,
            weights,
            np.zeros((len(languages),) * 2, np.float32),
        )
        if len(words.indices):
            rng = np.random.default_rng(seed)
            squared_grad_sums = np.full_like(weights, 1e-2), np.full_like(
                model.transitions, 1e-2
            )
            for _ in range(
                max(
                    MIN_STEPS,
                    len(words.indices) // (SEQUENCE_WORDS * SEQUENCES_PER_STEP),
                )
            ):
                model._learn(*_sample_mixed_sequences(words, rng), *squared_grad_sums)
        return model

    def posteriors(self, words: TokenizedTexts) -> np.ndarray:
        """Return the posterior probability of each language for each word, conditioned on the word's full text."""
        scores = self._scores(*self._features(words.distinct), len(words.distinct))
        return Lattice(scores, words, self.transitions).posteriors()

    def _features(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the weight column and source word index of every feature in ``words``."""
        feature_ids, word_indices = _features(words, self.lexicon)
        return self.columns[feature_ids], word_indices

    def _scores(
        self, feature_columns: np.ndarray, word_indices: np.ndarray, words: int
    ) -> np.ndarray:
        return np.stack(
            [
                np.bincount(word_indices, weights[feature_columns], words)
                for weights in self.weights
            ],
            axis=1,
        )

    def _learn(
        self,
        words: TokenizedTexts,
        labels: np.ndarray,
        weight_sq_grad_sum: np.ndarray,
        transition_sq_grad_sum: np.ndarray,
    ) -> None:
        """Apply one AdaGrad update. The gradient is the observed feature counts minus the model's expected counts."""
        feature_columns, word_indices = self._features(words.distinct)
        lattice = Lattice(
            self._scores(feature_columns, word_indices, len(labels)),
            words,
            self.transitions,
        )
        residuals = np.eye(len(self.languages))[labels] - lattice.posteriors()
        active_columns, inverse_indices = np.unique(
            feature_columns, return_inverse=True
        )
        gradient = np.stack(
            [
                np.bincount(inverse_indices, language_residuals[word_indices])
                for language_residuals in residuals.T
            ]
        )
        weight_sq_grad_sum[:, active_columns] += gradient**2
        self.weights[:, active_columns] += (
            LEARNING_RATE * gradient / np.sqrt(weight_sq_grad_sum[:, active_columns])
        )

        gradient = -lattice.expected_transitions()
        label_sequences = labels.reshape(-1, SEQUENCE_WORDS)
        np.add.at(gradient, (label_sequences[:, :-1], label_sequences[:, 1:]), 1)
        transition_sq_grad_sum += gradient**2
        self.transitions[:] += (
            TRANSITION_RATE * gradient / np.sqrt(transition_sq_grad_sum)
        )


class Lattice:
    """Batched forward-backward algorithm over texts, given the emission ``scores`` of their distinct words.

    Words are packed in time-major order, longest text first, so each time step operates on one contiguous slice.
    """

    def __init__(
        self, scores: np.ndarray, words: TokenizedTexts, transitions: np.ndarray
    ):
        lengths = words.lengths
        batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
        step_offsets = np.r_[0, np.cumsum(batch_sizes)]
        positions = np.repeat(np.arange(len(batch_sizes)), batch_sizes)
        text_starts = (np.cumsum(lengths) - lengths)[
            np.argsort(-lengths, kind="stable")
        ]
        self._alive = batch_sizes
        self._source = (
            text_starts[np.arange(len(positions)) - step_offsets[positions]] + positions
        )
        self._moves = np.exp(transitions - transitions.max())

        word_potentials = np.exp(
            np.maximum(scores - scores.max(axis=1, keepdims=True), -30)
        ).astype(np.float32)
        self._potentials = word_potentials.take(words.indices[self._source], axis=0)
        self._forward, self._backward = self._potentials.copy(), np.ones_like(
            self._potentials
        )

        def get_step_slices(step: int) -> tuple[slice, slice]:
            prev_start, start, end = step_offsets[step - 1 : step + 2].tolist()
            return slice(prev_start, prev_start + end - start), slice(start, end)

        steps = range(1, len(batch_sizes))
        for prev_slice, curr_slice in map(get_step_slices, steps):
            self._forward[curr_slice] *= (
                _normalise_rows(self._forward[prev_slice]) @ self._moves
            )
        for prev_slice, curr_slice in map(get_step_slices, reversed(steps)):
            self._backward[prev_slice] = (
                _normalise_rows(
                    self._potentials[curr_slice] * self._backward[curr_slice]
                )
                @ self._moves.T
            )

    def posteriors(self) -> np.ndarray:
        """Return each word's posterior distribution over labels, in the original input order."""
        inverse_permutation = np.empty_like(self._source)
        inverse_permutation[self._source] = np.arange(len(inverse_permutation))
        return _normalise_rows(self._forward * self._backward).take(
            inverse_permutation, axis=0
        )

    def expected_transitions(self) -> np.ndarray:
        """Return the expected transition count for each pair of labels."""
        next_indices = np.arange(self._alive[0], len(self._source))
        prev_forward = self._forward[
            next_indices - np.repeat(self._alive[:-1], self._alive[1:])
        ]
        weighted_backward = (
            self._potentials[next_indices] * self._backward[next_indices]
        )
        normalizers = ((prev_forward @ self._moves) * weighted_backward).sum(
            axis=1, keepdims=True
        )
        return self._moves * ((prev_forward / normalizers).T @ weighted_backward)


def _features(words: pa.Array, lexicon: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature id and source word index of every feature in ``words``."""
    lengths = pc.utf8_length(words).to_numpy()
    code_points = np.frombuffer(
        "".join(words.to_numpy(zero_copy_only=False)).encode("utf-32-le"), np.uint32
    )
    word_indices = np.arange(len(words))
    word_ends = np.cumsum(lengths)
    char_to_word = np.repeat(word_indices, lengths)
    remaining_chars = word_ends[char_to_word] - np.arange(len(code_points))
    lexicon_indices = (
        pc.index_in(words, lexicon.cast(words.type)).fill_null(len(lexicon)).to_numpy()
    )

    feature_groups = [(2**HASH_BITS + lexicon_indices, word_indices)]
    ngram_hashes = np.zeros(len(code_points), np.uint32)
    for n in range(1, max(MAX_NGRAM_LENGTH, MAX_AFFIX_LENGTH) + 1):
        ngram_hashes = (
            ngram_hashes ^ (ngram_hashes >> 15) ^ np.roll(code_points, 1 - n)
        ) * _HASH_MULTIPLIER
        if n <= MAX_NGRAM_LENGTH:
            feature_groups.append(
                (
                    _hash_to_bucket(ngram_hashes[remaining_chars >= n], 0),
                    char_to_word[remaining_chars >= n],
                )
            )
        if n <= MAX_AFFIX_LENGTH:
            eligible_words = np.flatnonzero(lengths >= n)
            feature_groups.append(
                (
                    _hash_to_bucket(
                        ngram_hashes[
                            word_ends[eligible_words] - lengths[eligible_words]
                        ],
                        1,
                    ),
                    eligible_words,
                )
            )
            feature_groups.append(
                (
                    _hash_to_bucket(ngram_hashes[word_ends[eligible_words] - n], 2),
                    eligible_words,
                )
            )
    feature_ids, feature_word_indices = zip(*feature_groups)
    return np.concatenate(feature_ids, dtype=np.intp), np.concatenate(
        feature_word_indices
    )


def _normalise_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.einsum("ij->i", matrix)[:, None]


def _hash_to_bucket(hashes: np.ndarray, feature_type: int) -> np.ndarray:
    return ((hashes ^ (hashes >> 15)) + np.uint32(feature_type)) * _HASH_MULTIPLIER >> (
        32 - HASH_BITS
    )


def _sample_mixed_sequences(
    corpora: TokenizedTexts, rng: np.random.Generator
) -> tuple[TokenizedTexts, np.ndarray]:
    """Return mixed-language sequences and per-word labels, built from runs at random offsets in each language's corpus."""
    n_words = SEQUENCE_WORDS * SEQUENCES_PER_STEP
    run_ids = np.cumsum(rng.random(n_words) < 1 / MEAN_RUN_WORDS)
    labels = rng.choice(np.flatnonzero(corpora.lengths), run_ids[-1] + 1)[run_ids]
    offsets = (
        rng.integers(2**40, size=run_ids[-1] + 1)[run_ids] + np.arange(n_words)
    ) % corpora.lengths[labels]
    sampled_indices = corpora.indices[
        (np.cumsum(corpora.lengths) - corpora.lengths)[labels] + offsets
    ]
    return (
        TokenizedTexts(
            corpora.distinct.take(sampled_indices),
            np.arange(n_words),
            np.full(SEQUENCES_PER_STEP, SEQUENCE_WORDS),
        ),
        labels,
    )
