"""Tests for PII detection and masking. All names, addresses and numbers here are synthetic."""

import hashlib
import math
import random
import re
from collections import Counter
from dataclasses import replace
from itertools import product

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import mask_personal_data
from crewledger.llm import pii
from crewledger.llm.identifiers import build_name_pattern
from crewledger.llm.pii import RedactionPolicy, sanitise, compute_term_disclosures
from crewledger.llm.queries import personal_data_spans
from crewledger.llm.tiling import TILES_PER_TASK, tiled_join
from tests.explaining import intermediate_plans, get_plan
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    make_documents,
    generate_text,
    sample_rows,
    with_colliding_columns,
)
from tests.sessions import get_dirty_sample_dir


def extract_digits(text):
    return [int(character) for character in text if character.isdigit()]


def is_card(text):
    luhn_sum = sum(
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(reversed(extract_digits(text)))
    )
    return 16 <= len(extract_digits(text)) <= 19 and luhn_sum % 10 == 0


REFERENCE_PII_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda text: 8 <= len(extract_digits(text)) <= 15,
    ),
}


def reference_pii_spans(text):
    patterns = REFERENCE_PII_PATTERNS.items()
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in patterns
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def reference_term_spans(texts, policy):
    """Yield the spans of disclosing terms in each text, computed by counting all entity-term co-occurrences."""
    entities = {
        text: {text[start:end] for _, start, end in reference_pii_spans(text)}
        for text in texts
    }
    terms = {text: set(re.findall("[a-z]+", text)) for text in texts}
    entity_counts, term_counts = (
        Counter(item for text in texts for item in items_by_text[text])
        for items_by_text in (entities, terms)
    )
    joint_counts, support = (
        Counter(
            pair for text in corpus for pair in product(entities[text], terms[text])
        )
        for corpus in (texts, set(texts))
    )
    entities_by_term = {}
    for (entity, term), joint_count in joint_counts.items():
        information = math.log2(len(texts) / entity_counts[entity])
        pmi = information + math.log2(joint_count / term_counts[term])
        if (
            support[entity, term] >= policy.min_support
            and 0 < information <= pmi * policy.strictness
        ):
            entities_by_term.setdefault(term, set()).add(entity)
    for text in texts:
        matches = (
            match
            for match in re.finditer("[a-z]+", text)
            if match[0] in entities_by_term
        )
        yield [
            match.span()
            for match in matches
            if policy.everywhere or entities_by_term[match[0]] & entities[text]
        ]


def extract_term_spans(rows):
    return [
        [(span.start, span.end) for span in row.spans if span.kind == "term"]
        for row in rows
    ]


@pytest.fixture
def pairs_by_task(monkeypatch):
    """Record the number of entity-term pairs each task produces."""
    counts = []

    def tiled_join_spy(*args):
        pairs_df = tiled_join(*args)
        counts.extend(
            row["count"]
            for row in pairs_df.groupBy(F.spark_partition_id()).count().collect()
        )
        return pairs_df

    monkeypatch.setattr(pii, "tiled_join", tiled_join_spy)
    return counts


def collect_sanitised(spark, texts, policy=RedactionPolicy()):
    return sanitise(make_documents(spark, texts), policy).orderBy("doc_id").collect()


def test_sample_spans_match_reference_patterns_without_python_udfs(spark):
    with intermediate_plans() as plans:
        result_df = personal_data_spans(spark, get_dirty_sample_dir())
    assert not re.findall("Python|Pandas|Arrow", "".join([*plans, get_plan(result_df)]))
    texts = {row["doc_id"]: row["text"] or "" for row in sample_rows("documents")}
    rows = result_df.collect()
    assert len(rows) == len(texts) and any(row.spans for row in rows)
    for row in rows:
        spans = reference_pii_spans(texts[row.doc_id])
        serialised_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert list(row[1:5]) == [
            sum(span[0] == kind for span in spans) for kind in REFERENCE_PII_PATTERNS
        ]
        assert row.base_sha256 == hashlib.sha256(serialised_spans.encode()).hexdigest()
        assert row.spans.partition(",term")[0] == serialised_spans


def test_adjacent_and_overlapping_identifiers_match_reference_patterns(spark):
    fragments = [
        *"_@.- (0😀\n",
        "a@b.c",
        "+1",
        "255",
        "256",
        "1.2.3.4",
        "4111 1111 1111 1111",
    ]
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(fragments, k=rng.choice([3, 40, 400]))) for _ in range(300)
    ]
    actual = [
        [tuple(span) for span in row.spans]
        for row in collect_sanitised(spark, texts, RedactionPolicy(min_support=999))
    ]
    assert actual == [reference_pii_spans(text) for text in texts]


def test_masks_identifiers_and_preserves_other_text(spark):
    texts = [
        None,
        "",
        "No data: 300.1.1.1",
        "😀 ann@x.example, 10.0.0.1!",
        "1.2.3.4@x.example or +1 (202) 555-0100",
    ]
    expected = [*texts[:3], "😀 [EMAIL], [IP]!", "[EMAIL] or [PHONE]"]
    assert [row.text for row in collect_sanitised(spark, texts * 4)] == expected * 4
    assert collect_sanitised(spark, []) == []
    assert_colliding_columns_preserved(
        sanitise(with_colliding_columns(make_documents(spark, texts))), but=("spans",)
    )


def test_disclosing_terms_are_generalised_or_removed(spark):
    padding = " the" * 100
    sensitive_texts = [
        f"{generate_text(seed, 2)} the Oboist Quenby of Ulverton, 90210 7731: q@x.example{padding} quenby"
        for seed in range(3)
    ]
    clean_texts = [
        f"the musician of {generate_text(seed, 5)} 90{seed}" for seed in range(100, 160)
    ]
    policy = RedactionPolicy(
        strictness=1.2, taxonomy={"oboist": "musician", "ulverton": "ulvershire"}
    )
    rows = collect_sanitised(
        spark, sensitive_texts + clean_texts + ["Quenby alone"], policy
    )
    masked_text = f"the musician [REMOVED] of [REMOVED], 90### [REMOVED]: [EMAIL]{padding} [REMOVED]"
    assert [row.text for row in rows] == [
        f"{generate_text(seed, 2)} {masked_text}" for seed in range(3)
    ] + clean_texts + ["[REMOVED] alone"]
    redacted_values = [
        sensitive_texts[0][span.start : span.end] for span in rows[0].spans
    ]
    assert redacted_values == [
        "q@x.example",
        "Oboist",
        "Quenby",
        "Ulverton",
        "90210",
        "7731",
        "quenby",
    ]


def test_disclosure_equals_pointwise_mutual_information_with_listed_entity(spark):
    texts = (
        [f"{prefix} Grey Fever spots the" for prefix in "abcd"]
        + ["spots the"] * 4
        + ["the"] * 8
    )
    policy = RedactionPolicy(
        kinds=[build_name_pattern("illness", ["grey fever"])], strictness=2.5
    )
    disclosures = {
        row.term: row
        for row in compute_term_disclosures(
            make_documents(spark, texts), policy
        ).collect()
    }
    assert {term: row.disclosed for term, row in disclosures.items()} == pytest.approx(
        dict(grey=2, fever=2, spots=1, the=0)
    )
    assert disclosures["spots"].information == pytest.approx(math.log2(16 / 4))
    rows = collect_sanitised(spark, texts, replace(policy, everywhere=True))
    assert [row.text for row in rows[::4]] == [
        "a [ILLNESS] [REMOVED] the",
        "[REMOVED] the",
        "the",
        "the",
    ]


@pytest.mark.parametrize("everywhere", [False, True])
@pytest.mark.parametrize("n_near", [0, 5])
def test_redacts_disclosing_term_at_any_distance_from_identifier(
    spark, n_near, everywhere
):
    paddings = [" the" * (i if i < n_near else 100 * (i + 1)) for i in range(10)]
    sensitive_texts = [f"Quenby{padding} q@x.example" for padding in paddings]
    rows = collect_sanitised(
        spark,
        sensitive_texts + ["the"] * 200,
        RedactionPolicy(strictness=1.5, everywhere=everywhere),
    )
    assert [row.text for row in rows] == [
        f"[REMOVED]{padding} [EMAIL]" for padding in paddings
    ] + ["the"] * 200


def test_report_and_pipeline_redact_disclosing_term_in_text_without_identifiers(
    spark, tmp_path
):
    sensitive_texts = [f"Quenby{' the' * n_words} q@x.example" for n_words in range(10)]
    docs_df = make_documents(spark, ["Ask Quenby", *sensitive_texts, *["the"] * 200])
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    assert (
        personal_data_spans(spark, str(tmp_path)).where("doc_id = 0").first().spans
        == "term:4:10"
    )
    masked_df = mask_personal_data(
        spark, docs_df.selectExpr("*", "length(text) AS n_chars"), str(tmp_path)
    )
    assert tuple(masked_df.where("doc_id = 0").first()) == (0, "Ask [REMOVED]", 13)


def test_redacts_term_at_threshold_and_keeps_more_frequent_term(spark):
    # The email address carries 4 bits of information. A term in 16 of the 64 rows discloses 2 bits; one in 17 rows, less.
    sensitive_texts = [
        f"Quenby Ulverton{' the' * n_words} q@x.example"
        for n_words in (100, 100, 101, 102)
    ]
    texts = sensitive_texts + ["Quenby"] * 12 + ["Ulverton"] * 13 + ["the"] * 35
    assert (
        collect_sanitised(spark, texts, RedactionPolicy(strictness=2))[0].text
        == f"[REMOVED] Ulverton{' the' * 100} [EMAIL]"
    )


def test_handles_long_email_list_repeated_across_texts(spark):
    email_list = " ".join(f"u{i}@x.example" for i in range(5_000))
    rows = collect_sanitised(
        spark,
        [f"Quenby{' the' * n_words} {email_list}" for n_words in (100, 101, 102)]
        + ["the"] * 20,
    )
    assert rows[0].text == f"[REMOVED]{' the' * 100}{' [EMAIL]' * 5_000}"


@pytest.mark.parametrize(
    "policy",
    [
        RedactionPolicy(),
        RedactionPolicy(strictness=1.7, min_support=2, everywhere=False),
    ],
)
def test_term_spans_match_brute_force(spark, policy):
    rng = random.Random(5)
    names = generate_text(1, 40).split()
    common_words = generate_text(2, 60).split()

    def make_text():
        people = rng.sample(names, rng.choice([0, 0, 1, 1, 2, 6]))
        templates = rng.choices(
            ["{0}son {0}@x.example", "{0}son", "{0}@x.example"],
            [5, 1, 1],
            k=len(people),
        )
        return " ".join(
            [*map(str.format, templates, people), *rng.choices(common_words, k=4)]
        )

    texts = [
        text for _ in range(250) for text in [make_text()] * rng.choice([1, 1, 1, 3])
    ]
    term_spans_by_text = list(reference_term_spans(texts, policy))
    rows = collect_sanitised(spark, texts, policy)
    pii_spans_by_text = [
        [span[1:] for span in reference_pii_spans(text)] for text in texts
    ]
    expected = [
        [
            (start, end)
            for start, end in term_spans
            if not any(pii_start <= start < pii_end for pii_start, pii_end in pii_spans)
        ]
        for term_spans, pii_spans in zip(term_spans_by_text, pii_spans_by_text)
    ]
    assert extract_term_spans(rows) == expected and sum(map(len, expected)) > 100


def test_overlapping_staff_lists_avoid_cartesian_product(spark, pairs_by_task):
    rng = random.Random(6)
    names = sorted(set(generate_text(3, 1500).split()))
    staff_lists = [
        " ".join(f"{name}son {name}@x.example" for name in rng.sample(names, 1200))
        for _ in range(20)
    ]
    rows = collect_sanitised(spark, staff_lists + ["the"] * 100)
    assert [row.text for row in rows] == [
        " ".join(["[REMOVED] [EMAIL]"] * 1200)
    ] * 20 + ["the"] * 100
    assert sum(pairs_by_task) <= 3 * 20 * 1200


def test_unavoidable_cartesian_product_is_distributed_across_tasks(
    spark, pairs_by_task
):
    rng = random.Random(7)
    words = sorted(set(generate_text(4, 300).split()))
    policy = RedactionPolicy(strictness=1.02, block_rows=32)
    ip_addresses = [f"10.0.{i // 200}.{i % 200}" for i in range(300)]
    texts = [
        " ".join(rng.sample(words, 150) + rng.sample(ip_addresses, 150))
        for _ in range(20)
    ] + ["the"] * 100
    actual = extract_term_spans(collect_sanitised(spark, texts, policy))
    assert (
        actual == list(reference_term_spans(texts, policy)) and 0 < len(actual[0]) < 150
    )
    assert (
        sum(pairs_by_task) > 400_000
        and max(pairs_by_task) < 2.5 * TILES_PER_TASK * 32**2
    )


def test_handles_long_character_runs_and_many_identifiers(spark):
    long_runs = ["a" * 500_000 + "@", "1" * 500_000 + ".", "+" + "1 " * 200_000]
    email_list = " ".join(f"u{i}@x.example" for i in range(5_000))
    rows = collect_sanitised(spark, [*long_runs, "a@b" + ".c" * 100_000, email_list])
    assert [row.text for row in rows] == [
        *long_runs,
        "[EMAIL]",
        " ".join(["[EMAIL]"] * 5_000),
    ]
