"""Test SimHash near-duplicate groups against a brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import pytest
import xxhash

from crewledger.llm.queries import simhash_groups
from crewledger.llm.simhash import (
    drop_near_duplicates,
    build_fingerprint_edges,
    find_near_duplicate_groups,
)
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import (
    make_documents,
    generate_text,
    sample_rows,
    reference_connected_components,
    table,
    with_colliding_columns,
)
from tests.sessions import get_dirty_sample_dir


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_near_duplicate_pairs(fingerprints, max_distance):
    pairs = combinations(range(len(fingerprints)), 2)
    return [
        (i, j)
        for i, j in pairs
        if ((fingerprints[i] ^ fingerprints[j]) % 2**64).bit_count() <= max_distance
    ]


def test_sample_matches_brute_force(spark):
    rows = sample_rows("documents")
    ids = [row["doc_id"] for row in rows]
    fingerprints = [reference_fingerprint(row["text"]) for row in rows]
    expected = zip(
        ids,
        (f"{value:016x}" for value in fingerprints),
        reference_connected_components(ids, find_near_duplicate_pairs(fingerprints, 2)),
    )
    assert_same_rows(
        collect_rows(simhash_groups(spark, get_dirty_sample_dir())), list(expected)
    )


@pytest.mark.parametrize(("distance", "cell_size"), [(2, 2048), (2, 40), (3, 150)])
def test_skewed_buckets_preserve_connected_components(spark, distance, cell_size):
    rng = random.Random(distance)
    centres = [rng.getrandbits(64) for _ in range(2)]
    clustered_hashes = {
        rng.choice(centres) ^ sum(1 << bit for bit in rng.sample(range(64), 4))
        for _ in range(1200)
    }
    fingerprints = sorted(value - 2**63 for value in clustered_hashes)
    edges = collect_rows(
        build_fingerprint_edges(
            table(spark, "fingerprint long", zip(fingerprints)), distance, 8, cell_size
        )
    )
    expected = reference_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, distance)
    )
    assert 100 < len(set(expected)) < len(fingerprints) - 100
    assert (
        reference_connected_components(
            fingerprints, [tuple(map(fingerprints.index, edge)) for edge in edges]
        )
        == expected
    )


def test_handles_short_edge_case_and_long_texts(spark):
    texts = [
        None,
        "",
        " \n",
        "One",
        "one",
        "É b",
        "é\tb",
        "a\xa0b c d",
        "a b c d",
        generate_text(1, 70_000),
    ]
    groups = (
        find_near_duplicate_groups(with_colliding_columns(make_documents(spark, texts)))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.fingerprint % 2**64 for row in groups] == [
        reference_fingerprint(text) for text in texts
    ]
    assert [row.component_id for row in groups] == [0, 0, 0, 3, 3, 5, 6, 7, 8, 9]
    assert find_near_duplicate_groups(make_documents(spark, [])).collect() == []


def test_deduplication_keeps_exactly_one_row_per_group(spark):
    long_text = generate_text(1, 3000)
    other_text = generate_text(2, 50)
    rows = [
        (5, long_text),
        (3, long_text + " end"),
        (None, long_text),
        *[(8, other_text)] * 3,
        (8, "unlike"),
        (None, None),
        (None, None),
    ]
    docs = with_colliding_columns(table(spark, "doc_id long, text string", rows))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_same_rows(
        [row[:2] for row in collect_rows(deduplicated_df)],
        [rows[1], (8, other_text), (8, "unlike"), (None, None)],
    )
