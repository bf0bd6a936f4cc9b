"""Tests for language identification: CRF inference against brute force, and accuracy on held-out and code-switched texts."""

from dataclasses import replace
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from crewledger.llm.crf import ChainModel, Lattice, TokenizedTexts
from crewledger.llm.language import identify_languages, train_language_model
from crewledger.llm.queries import read_corpus_table, language_predictions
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
def model(spark):
    return train_language_model(
        read_corpus_table(spark, get_dirty_sample_dir(), "documents").filter(
            "doc_id % 2 = 0"
        )
    )


def get_held_out_words(lang):
    texts = (
        row["text"] or ""
        for row in sample_rows("documents")
        if row["lang"] == lang and row["doc_id"] % 2
    )
    return list(
        dict.fromkeys(
            word for text in texts for word in text.split()[20:60] if word.isalpha()
        )
    )


def collect_language_predictions(spark, texts, model):
    return (
        identify_languages(make_documents(spark, texts), model)
        .orderBy("doc_id")
        .collect()
    )


def test_lattice_matches_brute_force_sum_over_paths():
    rng = np.random.default_rng(1)
    lengths = np.array([2, 0, 4, 1, 4])
    scores = rng.normal(size=(11, 3))
    transitions = rng.normal(size=(3, 3))
    posteriors = np.zeros((11, 3))
    transition_counts = np.zeros((3, 3))
    for positions in np.split(np.arange(11), np.cumsum(lengths)[:-1]):
        paths = [list(path) for path in product(range(3), repeat=len(positions))]
        weights = np.exp(
            [
                scores[positions, path].sum() + transitions[path[:-1], path[1:]].sum()
                for path in paths
            ]
        )
        for path, probability in zip(paths, weights / weights.sum()):
            posteriors[positions, path] += probability
            for transition in pairwise(path):
                transition_counts[transition] += probability
    lattice = Lattice(scores, TokenizedTexts(None, np.arange(11), lengths), transitions)
    assert lattice.posteriors() == pytest.approx(posteriors, abs=1e-5)
    assert lattice.expected_transitions() == pytest.approx(transition_counts, abs=1e-5)


def test_predictions_match_brute_force_sum_over_label_sequences(spark, model):
    def reference_prediction(words):
        scores = [
            model.weights[:, model._features(pa.array([word.lower()]))[0]].sum(axis=1)
            for word in words
        ]
        lang_weights = np.zeros(len(model.languages))
        for path in product(range(len(lang_weights)), repeat=len(words)):
            transition_score = sum(
                model.transitions[transition] for transition in pairwise(path)
            )
            np.add.at(
                lang_weights,
                list(path),
                np.exp(
                    float(
                        transition_score
                        + sum(
                            word_scores[label]
                            for word_scores, label in zip(scores, path)
                        )
                    )
                ),
            )
        return model.languages[lang_weights.argmax()], pytest.approx(
            lang_weights.max() / lang_weights.sum(), abs=1e-3
        )

    words = [word for lang in model.languages for word in get_held_out_words(lang)[:50]]
    texts = [
        list(np.random.default_rng(seed).choice(words, 1 + seed % 5))
        for seed in range(30)
    ]
    predictions = collect_language_predictions(spark, map(" ".join, texts), model)
    assert [(row.lang_pred, row.score) for row in predictions] == [
        reference_prediction(text) for text in texts
    ]


def test_tie_resolves_to_first_language(spark, model):
    uniform_model = replace(
        model, weights=0 * model.weights, transitions=0 * model.transitions
    )
    (row,) = collect_language_predictions(spark, ["any three words"], uniform_model)
    assert (row.lang_pred, row.score) == ("de", 0.25)


def test_distinguishes_three_hundred_languages(spark):
    alphabets = {
        f"x{lang_index}": "".join(
            chr(0x4E00 + 4 * lang_index + offset) for offset in range(4)
        )
        for lang_index in range(300)
    }
    train_df = table(
        spark,
        "lang string, text string",
        [
            (lang, generate_text(1, 40, alphabet))
            for lang, alphabet in alphabets.items()
        ],
    )
    predictions = collect_language_predictions(
        spark,
        [generate_text(2, 10, alphabet) for alphabet in alphabets.values()],
        train_language_model(train_df),
    )
    assert [row.lang_pred for row in predictions] == list(alphabets)


def test_training_sample_is_capped_and_lexicon_contains_all_repeated_words(
    spark, monkeypatch
):
    training_texts, original_fit = {}, ChainModel.fit
    monkeypatch.setattr(
        ChainModel,
        "fit",
        lambda texts, seed: training_texts.update(texts) or original_fit(texts, seed),
    )
    train_df = table(
        spark,
        "lang string, text string",
        [("aa", f"{generate_text(1, 3000)} " * 100), ("bb", "short")],
    )
    model = train_language_model(train_df, sample_chars=100_000)
    assert {lang: sum(map(len, texts)) for lang, texts in training_texts.items()} == {
        "aa": 50_000,
        "bb": 5,
    }
    assert set(model.lexicon.to_pylist()) == set(generate_text(1, 3000).split())


def test_accuracy_on_held_out_documents(spark):
    docs_df = read_corpus_table(spark, get_dirty_sample_dir(), "documents")
    rows = (
        language_predictions(spark, get_dirty_sample_dir())
        .join(docs_df, "doc_id")
        .collect()
    )
    assert len(rows) == docs_df.count() and all(0 <= row.score <= 1 for row in rows)
    held_out_matches = [
        row.lang_pred == row.lang
        for row in rows
        if row.held_out and row.lang and row.text
    ]
    assert (
        0.2 < len(held_out_matches) / len(rows) < 0.3
        and np.mean(held_out_matches) > 0.97
    )


def test_detects_code_switching(spark, model):
    languages = ["de", "en", "fr", "es"]
    (row,) = collect_language_predictions(
        spark,
        [
            " ".join(
                word for lang in languages for word in get_held_out_words(lang)[:25]
            )
        ],
        model,
    )
    assert [run.lang for run in row.runs] == languages and all(
        abs(run.n_words - 25) <= 3 for run in row.runs
    )
    assert row.score < 0.35
    assert (model.transitions.argmax(axis=1) == np.arange(4)).all()


def test_handles_non_alphabetic_and_very_long_texts(spark, model):
    long_text = " ".join(get_held_out_words("fr")[:500] * 200)
    rows = collect_language_predictions(
        spark, [None, "", " 12 !? \u0301", long_text, long_text], model
    )
    assert [(row.lang_pred, round(row.score)) for row in rows] == [("und", 0)] * 3 + [
        ("fr", 1)
    ] * 2
    assert sum(run.n_words for run in rows[-1].runs) == 100_000
    assert collect_language_predictions(spark, [], model) == []
    assert_colliding_columns_preserved(
        identify_languages(
            with_colliding_columns(make_documents(spark, ["der"])), model
        )
    )


@pytest.mark.parametrize(
    ("rows", "expected"),
    [([], "und"), ([(None, "ab"), ("xx", None)], "und"), ([("xx", "a")], "xx")],
)
def test_handles_empty_or_minimal_training_data(spark, rows, expected):
    model = train_language_model(table(spark, "lang string, text string", rows))
    assert (
        collect_language_predictions(spark, ["some words"], model)[0].lang_pred
        == expected
    )


def test_model_is_independent_of_row_order(spark):
    docs_df = read_corpus_table(spark, get_dirty_sample_dir(), "documents")
    first_model, second_model = (
        train_language_model(df, sample_chars=80_000)
        for df in (docs_df, docs_df.repartition(5))
    )
    assert (
        first_model.lexicon == second_model.lexicon
        and (first_model.weights == second_model.weights).all()
    )
