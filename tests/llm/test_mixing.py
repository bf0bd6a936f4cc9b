"""Tests for source mixing: targets against an iterative reference allocation, and sample size, bias and determinism."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from crewledger.llm.mixing import assign_cyclic_weights, mix_sources, explode_copies
from crewledger.llm.queries import source_mix
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    sample_rows,
    table,
    with_colliding_columns,
)
from tests.sessions import get_dirty_sample_dir

SCHEMA = "doc_id long, source string, words long, score double"


def run_mix_sources(docs_df, weights, budget, max_epochs=2):
    weights = table(
        docs_df.sparkSession, "source string, weight double", weights.items()
    )
    return mix_sources(
        docs_df,
        weights,
        size=F.col("words"),
        quality=F.col("score"),
        budget=budget,
        max_epochs=max_epochs,
    )


def reference_source_allocation(sizes, weights):
    capped = {}
    while True:
        remaining_budget, uncapped = (
            1.5 * sum(sizes.values()) - sum(capped.values()),
            sizes.keys() - capped.keys(),
        )
        allocations = {
            source: remaining_budget
            * weights[source]
            / sum(weights[other] for other in uncapped)
            for source in uncapped
        }
        if not (
            newly_capped := {
                source: 2 * sizes[source]
                for source in uncapped
                if allocations[source] > 2 * sizes[source]
            }
        ):
            return capped | allocations
        capped |= newly_capped


def test_sample_meets_targets_within_half_a_document(spark):
    sizes = Counter()
    rows_by_source = defaultdict(list)
    for row in sample_rows("documents"):
        sizes[row["source"]] += len((row["text"] or "").encode().split())
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = reference_source_allocation(
        sizes, {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)}
    )
    for row in source_mix(spark, get_dirty_sample_dir()).collect():
        rows_by_source[row.source].append(row)
    assert sum(map(len, rows_by_source.values())) == len(sample_rows("documents"))
    for source, rows in rows_by_source.items():
        assert all(
            row.source_size == sizes[source]
            and row.target == pytest.approx(targets[source])
            for row in rows
        )
        assert (
            abs(sum(row.taken for row in rows) - targets[source])
            <= max(row.size for row in rows) / 2
        )
        epochs = targets[source] // sizes[source]
        assert {row.copies for row in rows if row.size} <= {epochs, min(epochs + 1, 2)}


def test_sampled_documents_match_prefix_of_reference_sort(spark):
    rows = [(i, "aabc"[i % 4], 1 + i * i % 97, 0.1 + i % 7) for i in range(3000)]
    docs_df = table(spark, SCHEMA, rows)
    weights = {"a": 2, "b": 5, "c": 0.5}
    hashes = dict(
        docs_df.select(
            "doc_id", F.xxhash64(F.lit(0), "doc_id", F.struct("words", "score"))
        ).collect()
    )
    sizes = {
        source: sum(row[2] for row in rows if row[1] == source) for source in weights
    }
    expected = {}
    for source, target in reference_source_allocation(sizes, weights).items():
        epochs, remaining_words = divmod(target, sizes[source])
        source_rows = (row for row in rows if row[1] == source)
        for doc_id, _, words, _ in sorted(
            source_rows,
            key=lambda row: -math.log(hashes[row[0]] % 2**64 / 2**64) / row[3],
        ):
            expected[doc_id] = epochs + (words / 2 <= remaining_words)
            remaining_words -= words
    assert (
        dict(
            run_mix_sources(docs_df, weights, 1.5).select("doc_id", "copies").collect()
        )
        == expected
    )
    assert set(expected.values()) == {0, 1, 2}


def test_sampling_is_quality_weighted_and_deterministic(spark):
    docs_df = spark.range(60_000).selectExpr(
        "id AS doc_id", "'hot' AS source", "10 AS words", "1 + 3 * (id % 2) AS score"
    )
    first_df, second_df = (
        run_mix_sources(df, {"hot": 1}, 1.02).filter("copies = 2")
        for df in (docs_df, docs_df.repartition(3))
    )
    sampled_ids = {row.doc_id for row in first_df.collect()}
    assert len(sampled_ids) == 1200 and sampled_ids == {
        row.doc_id for row in second_df.collect()
    }
    assert sum(doc_id % 2 for doc_id in sampled_ids) / len(
        sampled_ids
    ) == pytest.approx(0.8, abs=0.04)


def test_handles_nulls_duplicates_and_unweighted_sources(spark):
    rows = [
        (1, "a", 10, None),
        (1, "a", 10, None),
        (None, None, 30, float("nan")),
        (3, "unlisted", 50, 1.0),
    ]
    rows += [(4, "a", None, 1.0), (5, "empty", 0, float("inf"))]
    result_df = run_mix_sources(
        with_colliding_columns(table(spark, SCHEMA, rows)),
        {"a": 9, None: 1, "empty": 5},
        budget=0.9,
        max_epochs=3,
    )
    actual = {
        row.doc_id: (row.source_size, round(row.target, 9), row.copies)
        for row in result_df.collect()
    }
    assert actual == {
        1: (20, 60, 3),
        None: (30, 30, 1),
        3: (50, 0, 0),
        4: (20, 60, 0),
        5: (0, 0, 0),
    }
    assert Counter(row.doc_id for row in explode_copies(result_df).collect()) == {
        1: 6,
        None: 1,
    }
    assert_colliding_columns_preserved(result_df, but=("size", "copies"))


def test_handles_budget_above_max_epochs_and_empty_input(spark):
    docs_df = table(spark, SCHEMA, [(1, "a", 10, 1.0), (2, "b", 5, 1.0)])
    assert [
        row.copies
        for row in run_mix_sources(docs_df, {"a": 1, "b": 1}, budget=9).collect()
    ] == [2, 2]
    assert run_mix_sources(table(spark, SCHEMA, []), {"a": 1}, budget=1).collect() == []


def test_weights_cycle_by_code_point_with_null_last(spark):
    sources_df = table(
        spark, "source string", zip([None, "😀", "\uffff", "b", "B", "b"])
    )
    assert dict(assign_cyclic_weights(sources_df, (5, 2, 1)).collect()) == {
        "B": 5,
        "b": 2,
        "\uffff": 1,
        "😀": 5,
        None: 2,
    }
