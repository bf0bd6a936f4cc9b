"""Tests for near-duplicate vector search against a brute-force reference, and for binary code statistics."""

import numpy as np
import pytest

from crewledger.llm.binary_codes import Quantiser, estimate_cosines, may_reach_threshold
from crewledger.llm.embeddings import (
    CosineSearchConfig,
    build_index,
    replicate_to_tiles,
    find_near_duplicate_vectors,
    assign_node_ids,
)
from crewledger.llm.queries import vector_groups
from crewledger.llm.vector_cells import LshLayout, fit_layout
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import (
    sample_rows,
    reference_connected_components,
    table,
    with_colliding_columns,
)
from tests.sessions import get_dirty_sample_dir

SCHEMA = "vec_id long, embedding array<double>, label int"


def normalise_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def reference_duplicate_groups(rows):
    valid_indices = [
        i
        for i, (_, vector, label) in enumerate(rows)
        if vector is not None and label is not None
    ]
    unit_vectors = normalise_vectors(np.array([rows[i][1] for i in valid_indices]))
    labels = np.array([rows[i][2] for i in valid_indices])
    adjacency = np.zeros((len(rows), len(rows)), bool)
    adjacency[np.ix_(valid_indices, valid_indices)] = (
        unit_vectors @ unit_vectors.T >= 0.98
    ) & (labels[:, None] == labels)
    np.fill_diagonal(adjacency, False)
    ids = [row[0] for row in rows]
    group_ids = reference_connected_components(ids, zip(*np.nonzero(adjacency)))
    return [
        (vec_id, int(degree), group_id, vec_id == group_id)
        for vec_id, degree, group_id in zip(ids, adjacency.sum(axis=1), group_ids)
    ]


def make_vectors_at_cosine(rng, unit_vectors, cosine):
    noise = rng.normal(size=unit_vectors.shape)
    return cosine * unit_vectors + np.sqrt(1 - cosine**2) * normalise_vectors(
        noise - unit_vectors * (noise * unit_vectors).sum(axis=1, keepdims=True)
    )


def test_sample_matches_brute_force(spark):
    rows = [tuple(row.values()) for row in sample_rows("embeddings")]
    assert_same_rows(
        collect_rows(vector_groups(spark, get_dirty_sample_dir())),
        reference_duplicate_groups(rows),
    )


@pytest.mark.parametrize("block_rows", [2048, 128, 24])
def test_finds_pairs_near_threshold_and_in_dense_cluster_exactly_once(
    spark, block_rows
):
    rng = np.random.default_rng(1)
    centres = normalise_vectors(rng.normal(size=(200, 40)))
    neighbours = [
        make_vectors_at_cosine(rng, centres, cosine)
        for cosine in (0.9799, 0.9801, 0.99)
    ]
    dense_cluster = make_vectors_at_cosine(rng, centres[[0] * 500], 0.99)
    vectors = np.vstack([centres, *neighbours, 3 * dense_cluster, centres[[1] * 50]])
    rows = [(i, vector.tolist(), int(i % 7 == 0)) for i, vector in enumerate(vectors)]
    result_df = find_near_duplicate_vectors(
        table(spark, SCHEMA, rows), CosineSearchConfig(block_rows=block_rows)
    )
    assert_same_rows(collect_rows(result_df), reference_duplicate_groups(rows))


def make_clustered_vectors(rng, n_rows, n_clusters, cosine):
    """Generate clustered vectors whose pairwise cosine similarity within a cluster is approximately `cosine`."""
    return make_vectors_at_cosine(
        rng,
        normalise_vectors(rng.normal(size=(n_clusters, 64)))[
            np.arange(n_rows) % n_clusters
        ],
        np.sqrt(cosine),
    )


@pytest.mark.parametrize(("clusters", "share"), [(1, 1.0), (20, 0.1)])
def test_candidate_pair_count_is_bounded_for_clustered_vectors(spark, clusters, share):
    vectors = make_clustered_vectors(np.random.default_rng(3), 40_000, clusters, 0.75)
    config = CosineSearchConfig()
    nodes_df = assign_node_ids(
        table(spark, SCHEMA, [(i, vector, 1) for i, vector in enumerate(vectors)])
    )
    members_df = replicate_to_tiles(
        build_index(nodes_df, config), config.block_rows
    ).filter("left_block = right_block")
    cell_sizes = [
        row["count"]
        for row in members_df.groupBy("region", "hash_table", "cell").count().collect()
    ]
    assert (
        sum(cell_sizes) >= 40_000
        and sum(size * (size - 1) for size in cell_sizes) <= share * 40_000 * 39_999
    )


@pytest.mark.parametrize("sample_rows", [1, 1024])
def test_unclustered_vectors_are_not_replicated_to_overfitted_regions(sample_rows):
    unit_vectors = make_clustered_vectors(np.random.default_rng(6), 5000, 1, 0.0)
    assert (
        fit_layout(unit_vectors[:sample_rows], 5000 / 2048, 0.2, 1e-6)
        .regions(unit_vectors, 0.2)
        .sum()
        == 5000
    )


def test_finds_pairs_across_region_boundaries_exactly_once(spark):
    vectors = normalise_vectors(np.random.default_rng(4).normal(size=(1500, 3)))
    rows = [(i, vector.tolist(), 1) for i, vector in enumerate(vectors)]
    assert len(fit_layout(vectors[:1024], 1500 / 64, 0.2, 1e-6).centroids) > 4
    result_df = find_near_duplicate_vectors(
        table(spark, SCHEMA, rows), CosineSearchConfig(block_rows=64)
    )
    assert_same_rows(collect_rows(result_df), reference_duplicate_groups(rows))


@pytest.mark.parametrize("cosine", [0.0, 0.75])
def test_lsh_layout_for_millions_of_vectors_has_full_recall_and_few_collisions(cosine):
    rng = np.random.default_rng(5)
    unit_vectors = make_clustered_vectors(rng, 20_000, 1, cosine)
    layout = fit_layout(unit_vectors[:1024], 4_000_000 / 2048, 0.2, 1e-6)
    cells = layout.cells(unit_vectors, 0)
    assert (
        (cells == layout.cells(make_vectors_at_cosine(rng, unit_vectors, 0.98), 0))
        .any(axis=1)
        .all()
    )
    assert (cells == np.roll(cells, 1, axis=0)).sum(axis=1).mean() < 0.05
    assert not LshLayout(unit_vectors[:1]).cells(unit_vectors, 0).any()


def test_invalid_vectors_have_no_matches(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ] * 2
    rows = [(i, vector, 1) for i, vector in enumerate(invalid_vectors)]
    rows += [
        (20, [1.0, 0.0], None),
        (21, [1.0, 0.0], None),
        (22, [1.0, 0.0, 0.0], 1),
        (23, [1.0], 1),
    ]
    duplicate_rows = [
        (31, [1.0, 0.0], 1),
        (31, [1.0, -0.0], 1),
        (None, [1e300, 0.0], 1),
        (30, [1e-300, 0.0], 1),
    ]
    actual = collect_rows(
        find_near_duplicate_vectors(
            with_colliding_columns(table(spark, SCHEMA, rows + duplicate_rows))
        )
    )
    expected = [(row[0], 0, row[0], True) for row in rows] + [
        (row[0], 3, 30, row[0] == 30) for row in duplicate_rows
    ]
    assert_same_rows(actual, expected)
    assert find_near_duplicate_vectors(table(spark, SCHEMA, [])).collect() == []


@pytest.mark.parametrize("cosine", [0.0, 0.6, 0.98])
def test_estimate_is_unbiased_over_rotations(cosine):
    pair = np.array([[1, 0, 0], [cosine, np.sqrt(1 - cosine**2), 0]])
    codes = [Quantiser(3, seed).encode(pair) for seed in range(2000)]
    assert np.mean(
        [estimate_cosines(pair_codes[:1], pair_codes[1:]) for pair_codes in codes]
    ) == pytest.approx(cosine, abs=0.008)


def test_error_bounds_keep_similar_pairs_and_prune_dissimilar_pairs():
    rng = np.random.default_rng(2)
    quantiser = Quantiser(64, 0)
    unit_vectors = normalise_vectors(rng.normal(size=(2000, 64)))
    codes = quantiser.encode(unit_vectors), quantiser.encode(
        make_vectors_at_cosine(rng, unit_vectors, 0.98)
    )
    candidate_mask = may_reach_threshold(*codes, 0.98, 1e-6)
    assert candidate_mask.diagonal().all() and candidate_mask.sum() < 2020
    assert may_reach_threshold(*codes, 0.98, 0.1).diagonal().mean() > 0.9
