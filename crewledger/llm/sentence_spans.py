"""Sentence splitting and span hashing for passage comparison, vectorised over a batch of texts."""

import re
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# A sentence ends at a line break or terminal punctuation, and includes any trailing quotes and whitespace.
_MARKS = ".!?…"
_UNSPACED_MARKS = "。！？"
_QUOTES = r""""')\]»”’"""
SENTENCE_END = re.compile(
    rf"[{_MARKS}{_UNSPACED_MARKS}\n](?:(?<![{_MARKS}])\s*|[{_QUOTES}]*\s+)"
)

# A pattern for non-ASCII Unicode whitespace, and a byte lookup table for ASCII whitespace.
_UNICODE_SPACE_PATTERN = "[\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
_IS_SPACE = np.array([code < 128 and chr(code).isspace() for code in range(256)])

# Spans are identified by a 96-bit hash, so a collision is unlikely even among a trillion spans.
_HASH_DTYPE = np.dtype([("high", "<i8"), ("low", "<i4"), ("unused", "<i4")])


class Spans(NamedTuple):
    """Parallel arrays of each span's ``text`` index, ``start`` and ``end`` word offsets, and high and low hash bits."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    high: np.ndarray
    low: np.ndarray


class _TokenizedBatch(NamedTuple):
    """A batch's words as ``indices`` into a ``vocabulary``, with the word offsets of text and sentence boundaries."""

    vocabulary: list[str]
    indices: np.ndarray
    texts: np.ndarray
    sentences: np.ndarray


@dataclass(frozen=True)
class SpanRule:
    """Defines which runs of consecutive sentences form a span.

    A span is normally ``sentences`` sentences long. It is extended until it has ``min_words``, because short sentences
    repeat by chance, and may have fewer sentences once it reaches ``enough_words``. Case and whitespace are ignored.

    A copied passage that starts or ends mid-sentence may contain no such span. If it is longer than ``enough_words``, a
    fallback span of about two thirds that many words is used, so every verbatim duplicate of that length is detected.
    """

    sentences: int = 3
    min_words: int = 20
    enough_words: int = 50

    def __post_init__(self) -> None:
        if self.sentences < 1 or not 1 <= self.min_words <= self.enough_words:
            raise ValueError(
                "A span needs a sentence, and min_words from 1 to enough_words"
            )

    def spans(self, texts: pa.Array) -> Spans:
        """Return the spans of ``texts``, ordered by text and then by position. ``texts`` must not contain nulls."""
        batch = _tokenize_batch(texts)
        n_words = len(batch.indices)
        word_to_text = np.repeat(np.arange(len(texts)), np.diff(batch.texts))

        def drop_cross_text_spans(bounds: np.ndarray) -> np.ndarray:
            return bounds[:, word_to_text[bounds[0]] == word_to_text[bounds[1] - 1]]

        runs = drop_cross_text_spans(self._sentence_runs(batch))
        starts, ends = np.hstack([runs, self._stand_ins(batch, word_to_text, runs)])
        packed = np.sort(starts * (n_words + 1) + ends)
        starts, ends = np.divmod(packed[np.diff(packed, prepend=-1) > 0], n_words + 1)

        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, batch.vocabulary), "<u8"
        )[batch.indices]
        byte_slices = map(
            slice,
            (starts * word_hashes.itemsize).tolist(),
            (ends * word_hashes.itemsize).tolist(),
        )
        digests = map(
            xxhash.xxh3_128_digest, map(word_hashes.tobytes().__getitem__, byte_slices)
        )
        span_hashes = np.frombuffer(b"".join(digests), _HASH_DTYPE)
        text_indices = word_to_text[starts]
        text_offsets = batch.texts[text_indices]
        return Spans(
            text_indices,
            starts - text_offsets,
            ends - text_offsets,
            span_hashes["high"].copy(),
            span_hashes["low"].copy(),
        )

    def _sentence_runs(self, batch: _TokenizedBatch) -> np.ndarray:
        """Return the word offsets of the shortest span starting at each sentence and the shortest ending at each.

        Together these cover every sentence of any run long enough to be a span, regardless of the surrounding text.
        """
        cum_lengths = np.r_[0, np.cumsum(_sentence_lengths(batch))]
        indices = np.arange(len(cum_lengths))
        end = np.maximum(
            indices + self.sentences,
            cum_lengths.searchsorted(cum_lengths + self.min_words),
        )
        end = np.minimum(end, cum_lengths.searchsorted(cum_lengths + self.enough_words))
        start = np.minimum(
            indices - self.sentences,
            cum_lengths.searchsorted(cum_lengths - self.min_words, "right") - 1,
        )
        start = np.maximum(
            start,
            cum_lengths.searchsorted(cum_lengths - self.enough_words, "right") - 1,
        )
        runs = np.hstack([[indices, end], [start, indices]])
        return batch.sentences[runs[:, (runs[0] >= 0) & (runs[1] < len(cum_lengths))]]

    def _stand_ins(
        self, batch: _TokenizedBatch, word_to_text: np.ndarray, runs: np.ndarray
    ) -> np.ndarray:
        """Return a fallback span for each window of ``enough_words`` + 1 words with no span strictly inside it.

        The span starts a whole number of strides before the window's minimizer (the word with the smallest hash). This
        depends only on the window's contents, so every text containing the window selects the same span, and adjacent
        windows usually share one (mod-sampling; Groot Koerkamp and Pibiri, 2024).
        """
        window_size = self.enough_words + 1
        n_words = len(word_to_text)
        starts, ends = runs
        spans_entering = np.bincount(
            np.clip(ends - self.enough_words, 0, starts), minlength=n_words
        )
        spans_inside = np.cumsum(
            spans_entering - np.bincount(starts, minlength=n_words)
        )[: -self.enough_words]
        window_starts = np.flatnonzero(
            (spans_inside == 0)
            & (word_to_text[: -self.enough_words] == word_to_text[self.enough_words :])
        )
        stride = min(max(window_size // 3, 1), window_size - self.min_words + 1)
        sampled_starts = (
            window_starts
            + (
                _find_window_minimizers(batch, window_size)[window_starts]
                - window_starts
            )
            % stride
        )
        sampled_starts = sampled_starts[np.diff(sampled_starts, prepend=-1) != 0]
        return np.stack([sampled_starts, sampled_starts + window_size - stride + 1])


def split_sentences(text: str) -> list[str]:
    """Split a text into sentences that concatenate back to the original text."""
    boundaries = [0, *(match.end() for match in SENTENCE_END.finditer(text)), len(text)]
    return [text[start:end] for start, end in pairwise(boundaries) if start < end]


def _tokenize_batch(texts: pa.Array) -> _TokenizedBatch:
    """Tokenize texts into lowercase words, equivalent to splitting each :func:`split_sentences` result on whitespace."""
    normalised = pc.replace_substring_regex(
        texts.cast(pa.large_string()), _UNICODE_SPACE_PATTERN, " "
    )
    normalised = pc.replace_substring_regex(normalised, f"[{_UNSPACED_MARKS}]", "\\0\n")
    _, offsets, data_buffer = normalised.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1)
    data = np.frombuffer(data_buffer, np.uint8, offsets[-1])

    # Offsets count only non-whitespace bytes, so all whitespace between two words maps to the same offset.
    is_space = _IS_SPACE.take(data)
    space_indices = np.flatnonzero(is_space)
    word_bytes = data[~is_space]
    space_offsets = space_indices - np.arange(len(space_indices))
    text_starts = offsets - space_indices.searchsorted(offsets)
    is_word_boundary = np.zeros(len(word_bytes) + 1, bool)
    is_word_boundary[space_offsets] = is_word_boundary[text_starts] = True
    word_boundaries = np.flatnonzero(is_word_boundary)
    words = pa.LargeStringArray.from_buffers(
        len(word_boundaries) - 1,
        pa.py_buffer(word_boundaries),
        pa.py_buffer(word_bytes),
    )
    encoded = words.dictionary_encode()
    indices = encoded.indices.to_numpy()
    text_boundaries = word_boundaries.searchsorted(text_starts)

    ends_sentence = pc.match_substring_regex(
        encoded.dictionary, f"[{_MARKS}][{_QUOTES}]*$"
    ).to_numpy(zero_copy_only=False)
    is_sentence_boundary = np.r_[True, ends_sentence[indices]]
    is_sentence_boundary[text_boundaries] = is_sentence_boundary[
        word_boundaries.searchsorted(space_offsets[data[space_indices] == ord("\n")])
    ] = True
    vocabulary = list(map(str.lower, encoded.dictionary.to_numpy(zero_copy_only=False)))
    return _TokenizedBatch(
        vocabulary, indices, text_boundaries, np.flatnonzero(is_sentence_boundary)
    )


def _sentence_lengths(batch: _TokenizedBatch) -> np.ndarray:
    """Return the length of each sentence in words.

    A sentence in a script without spaces (e.g. CJK) tokenizes as a single word, so every two characters count as one.
    """
    lengths = np.diff(batch.sentences)
    single_word_indices = np.flatnonzero(lengths == 1)
    single_words = (
        batch.vocabulary[index]
        for index in batch.indices[batch.sentences[single_word_indices]]
    )
    lengths[single_word_indices] = [
        (len(word) + 1) // 2 if word[0] >= "\N{CJK RADICAL REPEAT}" else 1
        for word in single_words
    ]
    return lengths


def _find_window_minimizers(batch: _TokenizedBatch, window_size: int) -> np.ndarray:
    """Return the batch position of the leftmost word with the smallest hash in each window of ``window_size`` words."""
    hashes = np.fromiter(map(xxhash.xxh32_intdigest, batch.vocabulary), np.int64)[
        batch.indices
    ]
    minima = hashes << 31 | np.arange(len(hashes))
    width = 1
    while step := min(width, window_size - width):
        minima = np.minimum(minima[:-step], minima[step:])
        width = width + step
    return minima & (2**31 - 1)
