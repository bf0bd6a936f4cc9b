"""Tests for passage deduplication, using hand-written cases and a reference that compares sentence text directly."""

import random
import re
from itertools import accumulate, chain

import pyarrow as pa
import pytest
import xxhash

from crewledger.llm.passages import remove_repeated_passages
from crewledger.llm.queries import passage_dedup
from crewledger.llm.sentence_spans import SpanRule, split_sentences
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    make_documents,
    generate_text,
    sample_rows,
    table,
    with_colliding_columns,
)
from tests.sessions import get_dirty_sample_dir


def sentences(*seeds, words=9):
    return "".join(f"{generate_text(seed, words)}. " for seed in seeds)


def collect_deduplicated_texts(spark, texts):
    return [
        row.text
        for row in remove_repeated_passages(make_documents(spark, texts))
        .orderBy("doc_id")
        .collect()
    ]


def reference_candidate_spans(tokenized_sentences, rule=SpanRule()):
    """Return the candidate spans of tokenized sentences by checking every sentence range and word window."""

    def is_span(sentence_range):
        n_words = sum(map(len, sentence_range))
        return n_words >= rule.enough_words or (
            len(sentence_range) >= rule.sentences and n_words >= rule.min_words
        )

    n_sentences = len(tokenized_sentences)
    words = list(chain(*tokenized_sentences))
    offsets = [0, *accumulate(map(len, tokenized_sentences))]
    forward = (
        next(
            (
                (i, j)
                for j in range(i, n_sentences + 1)
                if is_span(tokenized_sentences[i:j])
            ),
            None,
        )
        for i in range(n_sentences)
    )
    backward = (
        next(
            ((i, j) for i in range(j, -1, -1) if is_span(tokenized_sentences[i:j])),
            None,
        )
        for j in range(n_sentences + 1)
    )
    sentence_spans = {
        (offsets[i], offsets[j]) for i, j in {*forward, *backward} - {None}
    }
    windows_without_span = (
        pos
        for pos in range(len(words) - 50)
        if not any(pos < i and j < pos + 51 for i, j in sentence_spans)
    )
    hashes = [xxhash.xxh32_intdigest(word) for word in words]
    starts = {
        pos + (min(range(pos, pos + 51), key=hashes.__getitem__) - pos) % 17
        for pos in windows_without_span
    }
    return [
        (i, j, tuple(words[i:j]))
        for i, j in sorted(sentence_spans | {(start, start + 35) for start in starts})
    ]


def reference_remove_passages(texts):
    seen = set()
    for text in texts:
        text_sentences, removed_positions = split_sentences(text or ""), set()
        for start, end, words in reference_candidate_spans(
            [sentence.lower().split() for sentence in text_sentences]
        ):
            if words in seen:
                removed_positions.update(range(start, end))
            seen.add(words)
        tokens = chain(
            *(re.findall(r"\s*\S+\s*", sentence) for sentence in text_sentences)
        )
        yield (
            "".join(
                token for i, token in enumerate(tokens) if i not in removed_positions
            )
            if removed_positions
            else text
        )


def hash_long_ngrams(text):
    words = (text or "").split()
    return {hash(tuple(words[i : i + 51])) for i in range(len(words) - 50)}


def test_split_sentences_preserves_every_character():
    assert split_sentences(' One. "Two!"  v1.2 three\n\n四。五') == [
        " One. ",
        '"Two!"  ',
        "v1.2 three\n\n",
        "四。",
        "五",
    ]


def test_batch_spans_match_per_text_reference_for_any_whitespace():
    rng = random.Random(3)
    whitespace = [
        chr(code_point) for code_point in range(0x3001) if chr(code_point).isspace()
    ]
    fragments = [
        *whitespace,
        *".!?…。！？\"')]»”’\0",
        *(["ab ", "Cd ", "ΟΣ ", "é", "x "] * 40),
    ]
    texts = [
        "",
        " ",
        *(
            "a" + "".join(rng.choices(fragments, k=rng.choice([1, 60, 400])))
            for _ in range(200)
        ),
        "",
    ]
    texts = [re.sub(r"(?<=[\s。！？])(?=[。！？])", "a", text) for text in texts]
    actual = SpanRule().spans(pa.array(["left out", *texts])[1:])
    tokenized_texts = [
        [sentence.lower().split() for sentence in split_sentences(text)]
        for text in texts
    ]
    expected = [
        (i, *span)
        for i, tokenized in enumerate(tokenized_texts)
        for span in reference_candidate_spans(tokenized)
    ]
    assert list(zip(actual.text, actual.start, actual.end)) == [
        span[:3] for span in expected
    ]
    hashes = list(zip(actual.high, actual.low))
    words = [span[3] for span in expected]
    assert len(set(hashes)) == len(set(words)) == len(set(zip(hashes, words)))
    assert not any(
        len(SpanRule().spans(pa.array(batch, pa.string())).text)
        for batch in ([], [""], ["\n", "One."])
    )


def test_removes_only_later_occurrences(spark):
    texts = [
        sentences(1, 2, 3, 4),
        sentences(5) + sentences(2, 3, 4).upper() + sentences(6),
        sentences(7, 2, 3, 8),
    ]
    self_repeating_text = sentences(10, 11, 12, 13, 10, 11, 12)
    assert collect_deduplicated_texts(spark, [*texts, self_repeating_text]) == [
        texts[0],
        sentences(5, 6),
        texts[2],
        sentences(10, 11, 12, 13),
    ]


def test_removes_long_passages_entirely_and_keeps_short_phrases(spark):
    cjk_passage = "".join(
        f"{generate_text(seed, 4, '山川草木日月').replace(' ', '')}。"
        for seed in range(3)
    )
    shared_passages = [
        sentences(1, words=55),
        sentences(2, words=40) + "Yes. No. Well. So. ",
        cjk_passage,
        "Oh. Ah. Hm. ",
    ]
    texts = [
        sentences(100 + i) + passage + sentences(200 + i)
        for i, passage in enumerate(shared_passages * 2)
    ]
    assert collect_deduplicated_texts(spark, texts) == [
        *texts[:4],
        *(sentences(100 + i, 200 + i) for i in (4, 5, 6)),
        texts[7],
    ]


def test_detects_passages_over_fifty_words_regardless_of_sentence_boundaries(spark):
    rng, texts = random.Random(1), []
    for seed in range(300):
        full_stop_rate = rng.choice([0, 0.03, 0.08, 0.2])
        words = generate_text(seed, rng.choice([51, 60, 120])).split()
        passage = " ".join(
            word + "." * (rng.random() < full_stop_rate) for word in words
        )
        texts += [
            f"{generate_text(seed + offset, 7)} {passage} {generate_text(seed + offset + 500, 7)}"
            for offset in (1000, 2000)
        ]
    results = collect_deduplicated_texts(spark, texts)
    assert results[::2] == texts[::2]
    for original, duplicate, deduplicated in zip(
        texts[::2], texts[1::2], results[1::2]
    ):
        assert not hash_long_ngrams(original) & hash_long_ngrams(deduplicated)
        assert (deduplicated.split()[:7], deduplicated.split()[-7:]) == (
            duplicate.split()[:7],
            duplicate.split()[-7:],
        )


def test_keeps_short_quotation_inside_sentence(spark):
    texts = [
        f"{generate_text(seed, 100)} {generate_text(0, 34)} {generate_text(seed + 2, 100)}"
        for seed in (1, 2)
    ]
    assert collect_deduplicated_texts(spark, texts) == texts


def test_handles_nulls_duplicates_collisions_and_long_texts(spark):
    text = sentences(1, 2, 3)
    other_text = sentences(4, 5, 6)
    rows = [
        (None, text),
        (1, text),
        (1, text),
        (1, "Unlike."),
        (2, None),
        (3, ""),
        (4, other_text * 10_000),
    ]
    result_df = remove_repeated_passages(
        with_colliding_columns(table(spark, "doc_id long, text string", rows))
    )
    assert_same_rows(
        collect_rows(result_df.select("doc_id", "text")),
        [(None, ""), *rows[1:-1], (4, other_text)],
    )
    assert_colliding_columns_preserved(result_df)
    assert collect_deduplicated_texts(spark, []) == []


@pytest.mark.parametrize("lot_size", [1, 40, 10_000])
def test_result_is_independent_of_batch_size_and_row_order(spark, lot_size):
    rng = random.Random(2)
    passages = [
        sentences(*range(first_seed, first_seed + 4)) for first_seed in range(0, 40, 2)
    ]
    texts = [
        "".join(rng.choices(passages, k=2)) + sentences(1000 + i) + passages[0]
        for i in range(120)
    ]
    shuffled_df = table(
        spark,
        "doc_id long, text string",
        rng.sample(list(enumerate(texts)), len(texts)),
    ).repartition(3)
    rows = (
        remove_repeated_passages(shuffled_df, lot_size=lot_size)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in rows] == list(reference_remove_passages(texts))


@pytest.mark.parametrize("lot_size", [1, 10_000])
def test_only_one_distinct_text_with_same_id_keeps_shared_passage(spark, lot_size):
    shared_passage = sentences(1, 2, 3)
    docs_df = table(
        spark,
        "doc_id long, text string",
        [(None, shared_passage + sentences(seed)) for seed in (4, 5, 6)] * 2,
    )
    texts_with_passage = [
        row.text
        for row in remove_repeated_passages(docs_df, lot_size=lot_size).collect()
        if shared_passage in row.text
    ]
    assert len(texts_with_passage) == 2 and len(set(texts_with_passage)) == 1


def test_sample_matches_brute_force(spark):
    rows = sorted((row["doc_id"], row["text"]) for row in sample_rows("documents"))
    expected = [
        (doc_id, text)
        for (doc_id, _), text in zip(
            rows, reference_remove_passages(text for _, text in rows)
        )
    ]
    assert expected != rows
    seen = set()
    for (_, text), (_, deduplicated) in zip(rows, expected):
        assert deduplicated != text or seen.isdisjoint(hash_long_ngrams(text))
        seen |= hash_long_ngrams(text)
    assert_same_rows(
        collect_rows(
            passage_dedup(spark, get_dirty_sample_dir()).select("doc_id", "text")
        ),
        expected,
    )
