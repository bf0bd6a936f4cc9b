"""Tests for byte-level BPE, using tiktoken on unchunked texts as the reference."""

import hashlib
import os
import random
from pathlib import Path

import pytest
import tiktoken

from crewledger.llm.bpe import Vocabulary, decode_tokens, encode_texts
from crewledger.llm.queries import RANK_FILE, token_round_trip
from tests.comparing import assert_same_rows, collect_rows
from tests.explaining import get_plan
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    make_documents,
    generate_text,
    sample_rows,
    table,
    with_colliding_columns,
)
from tests.sessions import get_dirty_sample_dir


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.from_file(Path(os.environ["TOKENIZER_DIR"], RANK_FILE))


@pytest.fixture(scope="module")
def plain_encode(vocabulary):
    encoding = tiktoken.Encoding(
        "whole",
        pat_str=vocabulary.pattern,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )
    return lambda text: encoding.encode_ordinary(text or "")


def test_sample_matches_tiktoken_and_round_trips(spark, plain_encode):
    def build_expected_row(row):
        ids = plain_encode(row["text"])
        digests = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (",".join(map(str, ids)), row["text"] or "")
        )
        return row["doc_id"], len(ids), *digests

    result = token_round_trip(spark, get_dirty_sample_dir())
    assert "Exchange" not in get_plan(result)
    assert_same_rows(
        collect_rows(result),
        [build_expected_row(row) for row in sample_rows("documents")],
    )


@pytest.mark.parametrize("chunk_chars", [1, 9, 64])
def test_chunking_does_not_change_token_ids(
    spark, vocabulary, plain_encode, chunk_chars
):
    fragments = [
        "it",
        "'s",
        "'",
        "ll",
        " ",
        "  ",
        "\n",
        "\r\n",
        "\xa0",
        "\x1c",
        "\u3000",
        "12",
        "!",
        "...",
        "語",
        "。",
        "😀",
    ]
    rng = random.Random(chunk_chars)
    texts = [
        "".join(rng.choices([*fragments, "<|endoftext|>"], k=120)) for _ in range(150)
    ]
    encoded = (
        encode_texts(make_documents(spark, texts), vocabulary, chunk_chars=chunk_chars)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.token_ids for row in encoded] == [plain_encode(text) for text in texts]


def test_unicode_text_without_safe_split_point_matches_tiktoken(
    spark, vocabulary, plain_encode
):
    # U+0558 is a letter only in recent versions of Unicode. The omitted planes contain no letters or numbers.
    characters = [
        chr(code_point)
        for code_point in [*range(0x80, 0xD800), *range(0xE000, 0x34000)]
        if chr(code_point) not in "、。，"
    ]
    texts = ["\u0558's" * 30_000, "'s".join(characters), "1".join(characters)]
    encoded = (
        encode_texts(make_documents(spark, texts), vocabulary)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.token_ids for row in encoded] == [plain_encode(text) for text in texts]


def test_null_empty_duplicate_and_large_texts_round_trip(spark, vocabulary):
    texts = [
        None,
        "",
        "a",
        "a",
        generate_text(1, 200_000),
        " " * 1_200_000 + "x",
        "q" * 200_000,
    ]
    result = decode_tokens(
        encode_texts(with_colliding_columns(make_documents(spark, texts)), vocabulary),
        vocabulary,
    )
    decoded = dict(collect_rows(result.select("doc_id", "decoded")))
    assert decoded == {
        doc_id: (text or "").encode() for doc_id, text in enumerate(texts)
    }
    assert_colliding_columns_preserved(result, but=("decoded",))
    assert encode_texts(make_documents(spark, []), vocabulary).collect() == []


def test_decoding_preserves_partial_characters_and_returns_null_for_unknown_ids(
    spark, vocabulary
):
    token_id_lists = [[vocabulary.ranks[b"\xf0"]], [], None, [1, None], [10**6], [-1]]
    decoded = decode_tokens(
        table(spark, "id int, token_ids array<int>", enumerate(token_id_lists)),
        vocabulary,
    )
    assert [row.decoded for row in decoded.orderBy("id").collect()] == [
        b"\xf0",
        b"",
        None,
        None,
        None,
        None,
    ]


def test_rank_file_must_cover_every_byte(tmp_path):
    (tmp_path / "ranks").write_text("YQ== 0\n")
    with pytest.raises(ValueError, match="lacks a token"):
        Vocabulary.from_file(tmp_path / "ranks")
