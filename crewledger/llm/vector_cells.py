"""Bucket unit vectors so that near neighbors collide and few other pairs do, however the vectors are distributed.

*Regions* separate clusters. A vector's home region is that of its nearest centroid. It is also replicated to each
lower-indexed region that the triangle inequality cannot rule out, so every close pair shares exactly one region that
is home to at least one of the two.

*Locality-sensitive hashing* (LSH) subdivides each region (Datar et al., 2004). Each hash table quantizes several random
projections at a fixed bucket width. The collision probability of two vectors depends only on their distance, so enough
tables bound the false negative rate for any data.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_DISTANCE_BINS = 128
_KMEANS_ITERATIONS = 3
_SAMPLES_PER_CLUSTER = 4
_ROUNDING_TOLERANCE = 1e-6

# LSH parameter grid: bucket widths as multiples of the search radius, and projections per table.
_BUCKET_WIDTHS = (2, 3, 4, 6, 8, 11, 16, 32, 64)
_PROJECTION_COUNTS = range(1, 49)


@dataclass(frozen=True)
class LshLayout:
    """Regions around ``centroids``, each with ``tables`` hash tables of ``cuts`` projections and a bucket ``width``."""

    centroids: np.ndarray
    tables: int = 1
    cuts: int = 0
    width: float = 1.0

    def regions(self, unit_vectors: np.ndarray, radius: float) -> np.ndarray:
        """Mask the regions each vector needs to find all neighbors within ``radius``. The last is its home region."""
        similarities = unit_vectors @ self.centroids.T
        home_region = similarities.argmax(axis=1)
        centroid_distances = pairwise_distances(self.centroids)[home_region]
        near_boundary = (
            similarities.max(axis=1, keepdims=True) - similarities
            <= radius * centroid_distances + _ROUNDING_TOLERANCE
        )
        return near_boundary & (np.arange(len(self.centroids)) <= home_region[:, None])

    def cells(self, unit_vectors: np.ndarray, seed: int) -> np.ndarray:
        """Return each vector's bucket ID in each table: a 32-bit hash of its quantized projections."""
        rng = np.random.default_rng([seed, unit_vectors.shape[1], 1])
        bucket_ids = np.empty((len(unit_vectors), self.tables), np.int32)
        for table in range(self.tables):
            projections = (
                unit_vectors
                @ rng.standard_normal((unit_vectors.shape[1], self.cuts))
                / self.width
            )
            quantized = np.floor(projections + rng.random(self.cuts)).astype(np.int64)
            bucket_ids[:, table] = (
                quantized @ rng.integers(2**32, size=self.cuts)
            ).astype(np.int32)
        return bucket_ids


def fit_layout(
    sample: np.ndarray, num_blocks: float, radius: float, miss_probability: float
) -> LshLayout:
    """Choose the layout that sends the fewest rows to tiles, for ``num_blocks`` blocks of vectors like ``sample``.

    The sample affects only cost: every layout misses a pair within ``radius`` with at most ``miss_probability``. The
    candidates include brute force (one region, no LSH), which compares each pair once, so nothing costlier is chosen.
    Regions overfit their training vectors, so half of the sample fits the centroids and the other half estimates cost.
    """
    train_sample, sample = sample[::2], sample[1::2]
    distance_bins = (
        np.minimum(pairwise_distances(sample) / 2 * _DISTANCE_BINS, _DISTANCE_BINS - 1)
        .astype(np.int64)
        .ravel()
    )
    bin_centers = (np.arange(_DISTANCE_BINS) + 0.5) * 2 / _DISTANCE_BINS
    lsh_params = [(1, 0, 1.0)]
    collision_probs = [np.ones(_DISTANCE_BINS)]
    for width in (radius * multiple for multiple in _BUCKET_WIDTHS):
        probs_by_bin = np.array(
            [collision_probability(center, width) for center in bin_centers]
        )
        for num_projections in _PROJECTION_COUNTS:
            lsh_params.append(
                (
                    math.ceil(
                        math.log(miss_probability)
                        / math.log1p(
                            -(collision_probability(radius, width) ** num_projections)
                        )
                    ),
                    num_projections,
                    width,
                )
            )
            collision_probs.append(probs_by_bin**num_projections)
    table_counts = np.array([count for count, _, _ in lsh_params], float)

    def find_cheapest_layout(centroids: np.ndarray) -> tuple[float, LshLayout]:
        membership = LshLayout(centroids).regions(sample, radius).astype(np.float32)
        shared_regions = membership @ membership.T
        np.fill_diagonal(shared_regions, 0)
        pairs_by_bin = np.bincount(
            distance_bins, shared_regions.ravel(), _DISTANCE_BINS
        ) / max(len(sample) - 1, 1)
        estimated_rows = table_counts * (
            membership.sum() + num_blocks * (collision_probs @ pairs_by_bin)
        )
        return estimated_rows.min(), LshLayout(
            centroids, *lsh_params[estimated_rows.argmin()]
        )

    return min(
        map(find_cheapest_layout, _generate_centroid_sets(train_sample)),
        key=lambda candidate: candidate[0],
    )[1]


def collision_probability(distance: float, width: float) -> float:
    """Return the probability that two vectors ``distance`` apart share a bucket under one Gaussian projection."""
    ratio = width / distance
    return (
        math.erf(ratio / math.sqrt(2))
        + math.sqrt(2 / math.pi) * math.expm1(-(ratio**2) / 2) / ratio
    )


def pairwise_distances(unit_vectors: np.ndarray) -> np.ndarray:
    """Return the Euclidean distance between every pair of unit vectors."""
    return np.sqrt(np.maximum(2 - 2 * unit_vectors @ unit_vectors.T, 0))


def _generate_centroid_sets(sample: np.ndarray) -> Iterator[np.ndarray]:
    """Yield sets of 1, 2, 4, ... centroids, using spherical k-means with farthest-first initialization."""
    yield sample[:1]
    seed_indices = [0]
    max_similarity = sample @ sample[0]
    while len(seed_indices) < len(sample) // _SAMPLES_PER_CLUSTER:
        seed_indices.append(max_similarity.argmin())
        max_similarity = np.maximum(max_similarity, sample @ sample[seed_indices[-1]])
        if len(seed_indices).bit_count() == 1:
            centroids = sample[seed_indices]
            for _ in range(_KMEANS_ITERATIONS):
                np.add.at(centroids, (sample @ centroids.T).argmax(axis=1), sample)
                centroids /= np.maximum(
                    np.linalg.norm(centroids, axis=1, keepdims=True),
                    _ROUNDING_TOLERANCE,
                )
            yield centroids
