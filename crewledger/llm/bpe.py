"""Byte-level BPE: encode text to token ids with tiktoken and a local rank file, and decode ids to raw bytes."""

import base64
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewledger.llm.expressions import to_valid_utf8
from crewledger.llm.frames import expand_struct
from crewledger.llm.workers import make_batch_udf_with_setup

# The pre-tokenization pattern used to build the public byte-level rank files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Positions where a SPLIT_PATTERN match always ends, regardless of what follows: at the start of whitespace and, for
# text without whitespace, between a common letter or digit and a punctuation mark.
SAFE_SPLIT_PATTERN = (
    r"(?<=\P{White_Space})(?=[ \t\r\n])|(?<=[0-9A-Za-zぁ-ゔ一-龥])(?=[!\"),.:;?、。，])"
)

CHUNK_CHARS = 32_768

# The character classes that split patterns distinguish, each mapped to a member that is stable across Unicode versions.
_CHAR_CLASS_PLACEHOLDERS = {
    r"\p{L}": "語",
    r"\p{N}": "²",
    r"\s": "\u3000",
    r"[^\s\p{L}\p{N}]": "\uffff",
}
_BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}

# Rank files are broadcast, so their size is capped. The largest public ones are a few megabytes.
MAX_RANK_FILE_BYTES = 64 * 1024 * 1024


@dataclass(frozen=True)
class Vocabulary:
    """BPE merge ``ranks``, the pre-tokenization ``pattern``, and the ``safe_cut`` pattern for safe chunk boundaries."""

    ranks: dict[bytes, int]
    pattern: str = SPLIT_PATTERN
    safe_cut: str = SAFE_SPLIT_PATTERN

    @classmethod
    def from_file(
        cls,
        path: str | Path,
        pattern: str = SPLIT_PATTERN,
        safe_cut: str = SAFE_SPLIT_PATTERN,
    ) -> "Vocabulary":
        """Load a file with one base64 token and its rank per line. The file is only needed on the driver."""
        if Path(path).stat().st_size > MAX_RANK_FILE_BYTES:
            raise ValueError(f"{path} is larger than {MAX_RANK_FILE_BYTES} bytes")
        lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(f"{path} lacks a token for some bytes")
        return cls(ranks, pattern, safe_cut)


def encode_texts(
    docs_df: DataFrame, vocabulary: Vocabulary, *, chunk_chars: int = CHUNK_CHARS
) -> DataFrame:
    """Add a ``token_ids`` column that matches tiktoken's encoding of the full ``text`` without special tokens.

    Long texts are split at safe boundaries into chunks of about ``chunk_chars``, which bounds encoder memory without
    changing the ids. Null or empty text produces no tokens. Rows are encoded independently, including duplicates, and
    other columns are preserved. Empty input produces empty output.
    """
    broadcast_vocab = _broadcast_vocabulary(docs_df, vocabulary)
    encode_udf = make_batch_udf_with_setup(
        docs_df.sparkSession,
        "array<int>",
        lambda: _Codec(broadcast_vocab.value, chunk_chars).encode,
    )
    return expand_struct(
        docs_df, F.struct(encode_udf(to_valid_utf8("text")).alias("token_ids"))
    )


def decode_tokens(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column.

    The output is raw bytes because a slice of ids may end in the middle of a character. It is null if the array is
    null or contains a null or unknown id.
    """
    broadcast_vocab = _broadcast_vocabulary(df, vocabulary)
    decode_udf = make_batch_udf_with_setup(
        df.sparkSession, "binary", lambda: _Codec(broadcast_vocab.value).decode
    )
    return expand_struct(df, F.struct(decode_udf(F.col("token_ids")).alias("decoded")))


def encode_and_decode(docs_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Apply :func:`encode_texts` and then :func:`decode_tokens`, using one Python worker per task instead of two."""
    broadcast_vocab = _broadcast_vocabulary(docs_df, vocabulary)
    round_trip_udf = make_batch_udf_with_setup(
        docs_df.sparkSession,
        "token_ids array<int>, decoded binary",
        lambda: _Codec(broadcast_vocab.value).round_trip,
    )
    return expand_struct(docs_df, round_trip_udf(to_valid_utf8("text")))


def _broadcast_vocabulary(df: DataFrame, vocabulary: Vocabulary) -> Broadcast:
    return df.sparkSession.sparkContext.broadcast(
        (vocabulary.ranks, vocabulary.pattern, vocabulary.safe_cut)
    )


class _Codec:
    """Per-task BPE encoder and decoder."""

    def __init__(
        self,
        vocabulary: tuple[dict[bytes, int], str, str],
        chunk_chars: int = CHUNK_CHARS,
    ):
        self._ranks, self._pattern, safe_split_pattern = vocabulary
        self._safe_cut = regex.compile(safe_split_pattern)
        self._chunk_chars = max(chunk_chars, 1)
        self._encoding = _encoding(self._pattern, self._ranks)

    def encode(self, texts: pa.Array) -> pa.Array:
        encoded = [
            np.concatenate([*map(self._encode_chunk, self._chunks(text))])
            for text in texts.to_pylist()
        ]
        return pa.array(encoded, pa.list_(pa.int32()))

    def decode(self, token_id_lists: pa.Array) -> pa.Array:
        return pa.array(
            [
                self._decode_ids(ids.values) if ids.is_valid else None
                for ids in token_id_lists
            ],
            pa.binary(),
        )

    def round_trip(self, texts: pa.Array) -> pa.Array:
        token_id_lists = self.encode(texts)
        return pa.StructArray.from_arrays(
            [token_id_lists, self.decode(token_id_lists)], ["token_ids", "decoded"]
        )

    def _chunks(self, text: str) -> Iterator[str]:
        start = 0
        while boundary := self._safe_cut.search(text, start + self._chunk_chars):
            yield text[start : boundary.start()]
            start = boundary.start()
        yield text[start:]

    def _encode_chunk(self, chunk: str) -> np.ndarray:
        if len(chunk) <= 2 * self._chunk_chars:
            return np.array(self._encoding.encode_ordinary(chunk), np.int32)
        # No safe boundary was found. Pre-tokenize in Python, because tiktoken's regex engine overflows its stack on
        # very long runs of one character class.
        pre_tokens = (
            chunk[slice(*match.span())]
            for match in regex.finditer(self._pattern, self._as_classed(chunk))
        )
        return np.fromiter(
            (
                token
                for pre_token in pre_tokens
                for token in self._unsplit.encode_ordinary(pre_token)
            ),
            np.int32,
        )

    def _as_classed(self, chunk: str) -> str:
        """Substitute a placeholder for each character that tiktoken's and Python's Unicode tables classify differently."""
        distinct_chars = "".join(set(chunk))
        replacements = {}
        for char_class, class_filter in self._sieves.items():
            mismatched_chars = regex.sub(
                char_class,
                "",
                class_filter.decode(class_filter.encode_ordinary(distinct_chars)),
            )
            replacements |= dict.fromkeys(
                map(ord, mismatched_chars), _CHAR_CLASS_PLACEHOLDERS[char_class]
            )
        return chunk.translate(replacements)

    def _decode_ids(self, ids: pa.Array) -> bytes | None:
        if ids.null_count:
            return None
        try:
            return self._encoding.decode_bytes(ids.to_numpy().tolist())
        except (KeyError, OverflowError):
            return None

    @cached_property
    def _sieves(self) -> dict[str, tiktoken.Encoding]:
        """Map each character class to an encoding that filters out all other characters."""
        return {
            char_class: _encoding(char_class, _BYTE_RANKS)
            for char_class in _CHAR_CLASS_PLACEHOLDERS
        }

    @cached_property
    def _unsplit(self) -> tiktoken.Encoding:
        return _encoding(r"(?s).+", self._ranks)


def _encoding(pattern: str, ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "local", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
