"""Tests for collocation mining against brute-force n-gram counts, and for the frequency summary's error bounds."""

import random
import re
from collections import Counter

import duckdb
import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from crewledger.llm import collocations
from crewledger.llm.collocations import (
    CollocationConfig,
    frequent_phrases,
    mine_collocations,
)
from crewledger.llm.heavy_hitters import FrequencySummary
from crewledger.llm.queries import phrase_collocations
from crewledger.statements import SqlStatements
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import generate_text, table, with_colliding_columns
from tests.sessions import get_dirty_sample_dir

COLUMNS = "lang string, text string"


def count_ngrams(rows, max_words):
    counts = Counter()
    for lang, text in rows:
        for clause in re.split("[.,;:!?\n-\r]", (text or "").encode().lower().decode()):
            words = re.findall("[^ \t]+", clause)
            for length in range(1, max_words + 1):
                ngrams = (
                    tuple(words[i : i + length]) for i in range(len(words) - length + 1)
                )
                counts.update(
                    ("und" if lang is None else lang, ngram) for ngram in ngrams
                )
    return counts


def reference_collocations(rows, config):
    counts = count_ngrams(rows, config.max_words)
    for lang in {lang for lang, _ in counts}:
        freq = {
            " ".join(words): count
            for (ngram_lang, words), count in counts.items()
            if ngram_lang == lang
        }
        n = sum(count for phrase, count in freq.items() if " " not in phrase)
        candidates = [
            phrase
            for phrase, count in freq.items()
            if " " in phrase and count >= config.min_count
        ]
        scored = []
        for phrase in candidates:
            containing_phrases = (
                other
                for other in candidates
                if other != phrase and f" {phrase} " in f" {other} "
            )
            if not any(
                100 * freq[longer] >= config.nested_percent * freq[phrase]
                for longer in containing_phrases
            ):
                split_counts = [
                    (freq[phrase[:i]], freq[phrase[i + 1 :]])
                    for i, char in enumerate(phrase)
                    if char == " "
                ]
                left, right = min(
                    split_counts,
                    key=lambda pair: 1000 * freq[phrase] * n // (pair[0] * pair[1]),
                )
                scored.append(
                    (
                        phrase,
                        freq[phrase],
                        left,
                        right,
                        n,
                        1000 * freq[phrase] * n // (left * right),
                    )
                )
        scored.sort(key=lambda row: (-row[-1], -row[1], row[0].encode()))
        yield from (
            (lang, rank, *row) for rank, row in enumerate(scored[: config.top], start=1)
        )


@given(
    st.lists(st.lists(st.integers(0, 12), max_size=40), min_size=1),
    st.integers(1, 20),
    st.randoms(),
)
def test_summary_retains_frequent_keys_for_any_merge_order(streams, threshold, rng):
    exact_counts = Counter(key for stream in streams for key in stream)
    capacity = exact_counts.total() // threshold + 1
    summaries = [
        FrequencySummary(*np.unique(np.array(stream, int), return_counts=True))
        for stream in [[], *streams]
    ]
    while len(summaries) > 1:
        rng.shuffle(summaries)
        summaries.append(summaries.pop().merged(summaries.pop(), capacity))
    (summary,) = summaries
    estimated_counts = dict(zip(summary.keys, summary.counts))
    assert len(estimated_counts) <= capacity and summary.error < threshold
    assert all(
        0 <= count - estimated_counts.get(key, 0) <= summary.error
        for key, count in exact_counts.items()
    )
    assert {key for key, count in exact_counts.items() if count >= threshold} <= set(
        summary.reaching(threshold)
    )


def test_retains_phrase_at_threshold_that_occurs_once_per_batch(spark):
    rows = [
        ("en", f"{generate_text(seed, 150)} just enough. {'too few' if seed else ''}")
        for seed in range(40)
    ]
    config = CollocationConfig(min_count=40, lot_bytes=1, part_mass=9000)
    actual = collect_rows(
        frequent_phrases(table(spark, COLUMNS, rows), config).select("phrase", "count")
    )
    assert sorted(actual) == [("enough", 40), ("just", 40), ("just enough", 40)]


@pytest.mark.parametrize(
    "rule",
    [
        CollocationConfig(9, lot_bytes=3000, part_mass=4000),
        CollocationConfig(4, max_words=3, nested_percent=60, top=25),
    ],
    ids=["many partitions", "few reported"],
)
def test_matches_brute_force_with_nulls_ties_and_long_texts(spark, rule):
    rng = random.Random(3)
    fragments = [
        *"abcdeAB",
        "É",
        "é",
        "\U0001f600",
        "～",
        "x\xa0y",
        "new york city",
        *".,;:!?\n\v\f\r\t",
    ]
    texts = (
        " ".join([*rng.choices(fragments, k=60), generate_text(seed, 10)])
        for seed in range(200)
    )
    rows = [(rng.choice(["en", "en", "", None, "und"]), text) for text in texts]
    rows += [
        ("fr", None),
        ("fr", ""),
        ("de", "no no " * 40_000),
        *[("es", "b a. a b. \U0001f600 c. ～ d")] * 9,
    ]
    actual = collect_rows(
        mine_collocations(with_colliding_columns(table(spark, COLUMNS, rows)), rule)
    )
    assert_same_rows(actual, list(reference_collocations(rows, rule)))
    assert {row[0] for row in actual} == {"en", "", "und", "de", "es"}


def test_scores_are_exact_beyond_64_bits(spark, monkeypatch):
    phrase_count = 10**15 + 1
    left = 3 * 10**15 + 3
    right = 10**16 + 1
    n = 3 * 10**16 + 2
    counts = [
        ("en", "x y", phrase_count, n),
        ("en", "x", left, n),
        ("en", "y", right, n),
    ]
    frequent_df = table(spark, "lang string, phrase string, count long, n long", counts)
    monkeypatch.setattr(collocations, "frequent_phrases", lambda *_: frequent_df)
    assert collect_rows(mine_collocations(frequent_df)) == [
        ("en", 1, "x y", phrase_count, left, right, n, 999)
    ]


@pytest.mark.parametrize("rows", [[], [(None, None), ("en", "...")]])
def test_input_without_words_returns_no_rows(spark, rows):
    assert mine_collocations(table(spark, COLUMNS, rows)).collect() == []


def test_sample_matches_reference_sql(spark):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{get_dirty_sample_dir()}/documents.parquet").create_view(
            "documents"
        )
        expected = conn.sql(SqlStatements()["phrase_collocations"]).fetchall()
    assert expected
    assert_same_rows(
        collect_rows(phrase_collocations(spark, get_dirty_sample_dir())), expected
    )
