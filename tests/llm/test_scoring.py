"""Test the interpolated n-gram model against a dictionary-based reference implementation."""

import random
import re
import zlib
from collections import Counter, defaultdict
from math import log10

import numpy as np
import pytest
from pyspark.sql import functions as F

from crewledger.llm.queries import ngram_scores
from crewledger.llm.scoring import CorpusModel, InterpolationConfig, fit_mixture_weights
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import (
    make_documents,
    generate_text,
    sample_rows,
    table,
    with_colliding_columns,
)
from tests.sessions import get_dirty_sample_dir

END_TOKEN = None


def reference_tokenise(text):
    return [
        *re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower()),
        END_TOKEN,
    ]


def get_token_contexts(text, order):
    """Return each token with its contexts, ordered from the empty context to the longest."""
    padded = ["start"] * order + reference_tokenise(text)
    return [
        (padded[i], [tuple(padded[i - n : i]) for n in range(order)])
        for i in range(order, len(padded))
    ]


class ReferenceModel:
    def __init__(self, texts, order):
        self.order = order
        self.grams = Counter(
            (context, token)
            for text in texts
            for token, contexts in get_token_contexts(text, order)
            for context in contexts
        )
        self.contexts = Counter(context for context, _ in self.grams.elements())
        self.types = sum(context == () for context, _ in self.grams)

    def estimates(self, text):
        for token, contexts in get_token_contexts(text, self.order):
            seen = [context for context in contexts if self.contexts[context]]
            bucket = len(seen), self.contexts[seen[-1]].bit_length() - 1 if seen else 0
            yield bucket, [
                1 / (self.types + 1),
                *(
                    self.grams[context, token] / self.contexts[context]
                    for context in seen
                ),
            ]

    def base(self, text):
        counts = [self.grams[(), token] for token in reference_tokenise(text)]
        base_score = sum(
            log10((count + 0.1) / (self.contexts[()] + 0.1 * (self.types + 1)))
            for count in counts
        )
        return len(counts), sum(count > 0 for count in counts), base_score

    def score(self, text, weights):
        return sum(
            log10(weights[bucket][: len(probs)] @ probs)
            for bucket, probs in self.estimates(text)
        )


def generate_markov_text(seed):
    """Generate text from a second-order Markov chain, where the previous two words usually determine the next."""
    rng, words = random.Random(seed), [0, 1]
    for _ in range(rng.randint(1, 60)):
        words.append(
            (3 * words[-1] + words[-2]) % 40
            if rng.random() < 0.7
            else int(rng.paretovariate(0.6))
        )
    return " ".join(f"w{word}" for word in words[2:])


@pytest.fixture(scope="module")
def chained(spark):
    texts = [generate_markov_text(seed) for seed in range(600)]
    config = InterpolationConfig(folds=3, lot_bytes=9000, part_tokens=2500)
    docs = make_documents(spark, texts)
    validation_ids = {row.doc_id for row in docs.filter(config.is_deleted()).collect()}
    return texts, validation_ids, CorpusModel(docs, F.col("doc_id") < 500, config)


def test_scores_match_reference_across_batches_and_partitions(chained):
    texts, _, model = chained
    reference = ReferenceModel(texts[:500], 3)
    expected = [
        (i, i < 500, *reference.base(text), reference.score(text, model.weights))
        for i, text in enumerate(texts)
    ]
    assert_same_rows(collect_rows(model.scores().drop("perplexity")), expected)
    assert model.totals == (reference.contexts[()], reference.types, 500)
    assert sum(row[-1] for row in expected[500:]) > 0.7 * sum(
        row[-2] for row in expected[500:]
    )


def test_weights_match_exact_expectation_maximisation_on_validation_fold(chained):
    texts, validation_ids, model = chained
    reference = ReferenceModel(
        [
            text
            for doc_id, text in enumerate(texts[:500])
            if doc_id not in validation_ids
        ],
        3,
    )
    buckets = defaultdict(list)
    for doc_id in validation_ids.intersection(range(500)):
        for bucket, estimates in reference.estimates(texts[doc_id]):
            buckets[bucket].append(estimates)
    assert len(buckets) > 10 and np.allclose(model.weights.sum(axis=2), 1)
    for bucket, rows in buckets.items():
        estimates = np.array(rows)
        em_weights = np.ones(len(rows[0]))
        for _ in range(3000):
            weighted = estimates * em_weights
            em_weights = (
                (weighted / weighted.sum(axis=1, keepdims=True)).sum(axis=0) + 1
            ) / sum(estimates.shape)
        assert model.weights[bucket][: len(em_weights)] == pytest.approx(
            em_weights, abs=0.03
        )


@pytest.mark.parametrize("order", [1, 2])
def test_handles_nulls_duplicates_unusual_whitespace_and_long_texts(spark, order):
    rows = [
        (1, None),
        (2, ""),
        (3, " \t\r\n"),
        (4, "A b\vÄ\fä\xa0x\x1cy"),
        (4, "a B"),
        (4, "a B"),
        (None, "a b c"),
    ]
    rows += [
        (5, generate_text(1, 60_000, "ab")),
        (-6, "never seen \x00"),
        (-7, "x" * 100_000),
    ]
    docs = with_colliding_columns(
        table(spark, "doc_id long, text string", rows)
    ).withColumn("kind", F.lit(1))
    model = CorpusModel(
        docs, F.col("doc_id") > 0, InterpolationConfig(order, lot_bytes=200)
    )
    train_mask = [(doc_id or 0) > 0 for doc_id, _ in rows]
    reference = ReferenceModel(
        [text for (_, text), is_train in zip(rows, train_mask) if is_train], order
    )
    scores = [
        (*reference.base(text), reference.score(text, model.weights))
        for _, text in rows
    ]
    expected = [
        (doc_id, is_train, *score)
        for (doc_id, _), is_train, score in zip(rows, train_mask, scores)
    ]
    assert_same_rows(collect_rows(model.scores().drop("perplexity")), expected)


def test_empty_training_set_scores_zero_and_empty_input_returns_no_rows(spark):
    docs = make_documents(spark, ["a b"]).selectExpr(
        "doc_id", "concat(text, string(X'FF'), 'c') AS text"
    )
    assert collect_rows(CorpusModel(docs, F.lit(False)).scores()) == [
        (0, False, 3, 0, 0.0, 0.0, 1.0)
    ]
    assert CorpusModel(docs.limit(0), F.lit(True)).scores().collect() == []


def test_mixture_fit_recovers_true_weights():
    estimates = np.array([[0.7, 0.1], [0.2, 0.3], [0.1, 0.6]])
    assert fit_mixture_weights(
        estimates, 1e6 * estimates @ [0.25, 0.75]
    ) == pytest.approx([0.25, 0.75], abs=1e-3)


def test_sample_baselines_match_reference_and_model_beats_them_on_held_out_texts(spark):
    docs = sample_rows("documents")
    rows = [
        (doc["doc_id"], zlib.crc32(b"%d" % doc["doc_id"]) % 10 == 0, doc["text"])
        for doc in docs
    ]
    reference = ReferenceModel([text for _, held_out, text in rows if not held_out], 1)
    actual = ngram_scores(spark, get_dirty_sample_dir()).collect()
    baselines = [
        (row.doc_id, row.held_out, row.n_tokens, row.n_known, row.base_score)
        for row in actual
    ]
    assert_same_rows(
        baselines,
        [(doc_id, held_out, *reference.base(text)) for doc_id, held_out, text in rows],
    )
    assert {row.train_tokens for row in actual} == {reference.contexts[()]}
    assert sum(row.score - row.base_score for row in actual if row.held_out) > 0
