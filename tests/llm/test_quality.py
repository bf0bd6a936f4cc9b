"""Test quality statistics against a Python reference, and learned rules on held-out labels. Junk texts are synthetic."""

import math
import random
import re
from collections import Counter
from itertools import product

from pyspark.sql import functions as F

from crewledger.llm.decision_list import Condition, learn_decision_list
from crewledger.llm.quality import keep_good_documents, compute_text_statistics
from crewledger.llm.queries import (
    read_corpus_table,
    train_and_apply_quality_rules,
    quality_verdicts,
)
from tests.comparing import assert_same_rows, collect_rows
from tests.explaining import intermediate_plans, get_plan
from tests.llm.corpus import (
    make_documents,
    generate_text,
    sample_rows,
    table,
    with_colliding_columns,
)
from tests.sessions import get_dirty_sample_dir

COUNT_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]


def reference_quality_counts(text):
    word_pattern = re.compile(r"[^\x20\x09-\x0D]+")
    words = word_pattern.findall(text)
    lines = [line for line in text.split("\n") if word_pattern.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def labels(spark, rows):
    return table(spark, "doc_id long, quality int", rows)


def test_sample_counts_and_verdicts_are_computed_without_python_udfs(spark):
    with intermediate_plans() as plans:
        result = quality_verdicts(spark, get_dirty_sample_dir())
    assert not re.findall("Python|Pandas|Arrow", "".join([*plans, get_plan(result)]))
    expected = [
        (row["doc_id"], *reference_quality_counts(row["text"] or ""))
        for row in sample_rows("documents")
    ]
    assert_same_rows(collect_rows(result.select(COUNT_COLUMNS)), expected)
    for row in result.collect():
        assert row.base_failed == (
            row.n_words < 50 or 2 * row.n_repeat_words > row.n_words
        )
        assert row.kept == (not row.base_failed and row.rule is None)


def test_counts_match_reference_for_edge_case_and_long_texts(spark):
    texts = [
        None,
        "",
        "a a a",
        "a a a a",
        "ab c d a bc d",
        "x\n \n \nx\nx\r\n😀\xa0<",
        generate_text(1, 200_000, "ab"),
    ]
    actual = collect_rows(
        compute_text_statistics(
            with_colliding_columns(make_documents(spark, texts))
        ).select(COUNT_COLUMNS)
    )
    assert_same_rows(
        actual,
        [
            (doc_id, *reference_quality_counts(text or ""))
            for doc_id, text in enumerate(texts)
        ],
    )


def test_rules_generalise_to_held_out_labels(spark):
    docs, labels_df = (
        read_corpus_table(spark, get_dirty_sample_dir(), name)
        for name in ("documents", "labels")
    )
    verdicts = train_and_apply_quality_rules(
        docs, labels_df.where("doc_id % 3 > 0")
    ).where("NOT base_failed AND doc_id % 3 = 0")
    keep_rates = dict(
        verdicts.join(labels_df, "doc_id")
        .groupBy("quality")
        .agg(F.avg(F.col("kept").cast("int")))
        .collect()
    )
    assert keep_rates[1] > 0.98 and keep_rates[0] < 0.2


def test_conjunctions_are_recovered_from_noisy_labels(spark):
    rng = random.Random(1)
    points = [
        (i, rng.random(), rng.uniform(-1, 1), rng.random(), rng.random() < 0.03)
        for i in range(6000)
    ]
    df = table(spark, "id int, x double, y double, z double, noise boolean", points)
    true_label = F.expr("x > 0.6 AND y <= -0.2 OR z <= 0.1")
    model = learn_decision_list(
        df.where("id < 4000"), ["x", "y", "z"], true_label != F.col("noise")
    )
    rule_features = [
        {condition.feature for condition in rule.conditions} for rule in model.rules
    ]
    assert {"x", "y"} in rule_features and len(rule_features) <= 4
    assert (
        df.where("id >= 4000")
        .where(model.first_match().isNotNull() != true_label)
        .count()
        < 40
    )


def test_five_condition_rule_matches_exhaustive_split_search(spark):
    def satisfies(row, condition):
        return (row[condition.feature] > condition.threshold) == condition.above

    def information_gain(condition):
        covered_labels = [row.bad for row in grow_set if satisfies(row, condition)]
        prior = sum(row.bad for row in grow_set) / len(grow_set)
        return (
            sum(covered_labels)
            * math.log2(sum(covered_labels) / len(covered_labels) / prior)
            if any(covered_labels)
            else 0
        )

    rng, features = random.Random(3), list("abcdef")
    points = [tuple(float(rng.randint(1, 6)) for _ in features) for _ in range(8000)]
    df = table(spark, ", ".join(f"{name} double" for name in features), points)
    df = df.withColumn("bad", F.expr("a > 3 AND b < 4 AND c > 3 AND d > 2 AND e < 3"))
    grow_set, expected = df.where(F.pmod(F.xxhash64(*features), 3) > 0).collect(), []
    splits = [
        Condition(name, above, value + 0.5)
        for name, value, above in product(features, range(1, 6), (False, True))
    ]
    while not all(row.bad for row in grow_set):
        expected.append(max(splits, key=information_gain))
        grow_set = [row for row in grow_set if satisfies(row, expected[-1])]
    (rule,) = learn_decision_list(df, features, F.col("bad")).rules
    assert (rule.conditions, len(expected), rule.right, rule.wrong) == (
        tuple(expected),
        5,
        df.where("bad").count(),
        0,
    )


def test_random_labels_produce_no_rules(spark):
    rng = random.Random(2)
    points = [
        (rng.random(), rng.random(), rng.random(), rng.random() < 0.15)
        for _ in range(150)
    ]
    df = table(spark, "x double, y double, z double, bad boolean", points)
    assert learn_decision_list(df, ["x", "y", "z"], F.col("bad")).rules == ()


def test_filter_preserves_columns_and_duplicates_and_distinguishes_rows_sharing_an_id(
    spark,
):
    good_rows = [(doc_id, generate_text(doc_id, 80)) for doc_id in range(30)]
    junk_rows = [
        (doc_id, generate_text(doc_id, 80).replace(" ", "### "))
        for doc_id in range(30, 45)
    ]
    extra_good = [good_rows[0], (None, good_rows[1][1])]
    extra_bad = [(1, junk_rows[0][1]), (None, None), (50, "short")]
    docs = with_colliding_columns(
        table(
            spark,
            "doc_id long, text string",
            good_rows + junk_rows + extra_good + extra_bad,
        )
    )
    labels_df = labels(
        spark,
        [
            *((doc_id, int(doc_id < 30)) for doc_id in range(2, 45)),
            (2, 0),
            (3, None),
            (None, 0),
            (99, 0),
        ],
    )
    filtered_df = keep_good_documents(
        docs, train_and_apply_quality_rules(docs, labels_df)
    )
    assert filtered_df.columns == docs.columns
    assert_same_rows(
        [row[:2] for row in collect_rows(filtered_df)], good_rows + extra_good
    )


def test_only_base_rules_apply_when_a_label_class_is_missing(spark):
    docs = make_documents(
        spark, [generate_text(1, 50), generate_text(2, 49), generate_text(3, 60)]
    )
    for label_rows in ([], [(0, 0), (1, 0), (2, 0)]):
        verdicts = train_and_apply_quality_rules(docs, labels(spark, label_rows))
        assert [row.kept for row in sorted(verdicts.collect())] == [True, False, True]
    assert (
        train_and_apply_quality_rules(
            make_documents(spark, []), labels(spark, [(0, 0)])
        ).collect()
        == []
    )
