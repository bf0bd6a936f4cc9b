"""SimHash near-duplicate detection, using pivot distance tables to prune fingerprint comparisons.

Two fingerprints within Hamming distance ``r`` match exactly on at least one of any ``r + 1`` disjoint bands of bits.
Distinct fingerprints are therefore bucketed by each band, and oversized buckets are split again on the remaining bits.
No matching pair is missed, and the size of each bucket a task handles is bounded. Within a bucket, distances to fixed
pivots prune pairs by the triangle inequality, and the remaining candidates are verified.
"""

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crewledger.llm.expressions import nulls_last, null_to_empty
from crewledger.llm.forests import merge_links
from crewledger.llm.frames import (
    select_with_keys,
    lookup_join,
    unused_column_name,
    anti_join,
)
from crewledger.llm.workers import make_batch_udf
from crewledger.operators.graph import connected_components
from crewledger.operators.joins import broadcast_if_small, skew_join
from crewledger.sources.workspace import scratch_table

FINGERPRINT_BITS = 64
HASH_SEED = 42

# Number of shingle hashes to unpack into bits at a time.
_SHINGLE_BATCH_SIZE = 65_535


def find_near_duplicate_groups(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 2,
    pivots: int = 32,
    cell_size: int = 2048,
) -> DataFrame:
    """Return each row's ``doc_id``, the ``fingerprint`` of its ``text`` as a signed long, and its ``component_id``.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``; ``component_id`` is the smallest
    ``doc_id`` in the connected component. ``pivots`` and ``cell_size`` (the maximum bucket size) affect only
    performance. Text that is null or has no words gets fingerprint zero and is matched like any other. A null
    ``doc_id`` is grouped but ignored when choosing the ``component_id``, and duplicate input rows produce duplicate
    output rows. Other columns are ignored. Long texts are not truncated, and empty input returns no rows.
    """
    fingerprints = docs.select(
        "doc_id",
        fingerprint(docs.sparkSession, F.col("text"), shingle_words).alias(
            "fingerprint"
        ),
    )
    grouped = _assign_groups(
        scratch_table(fingerprints), max_distance, pivots, cell_size
    )
    component_ids = grouped.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    return skew_join(grouped, component_ids, ["group"]).drop("group")


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 2,
    pivots: int = 32,
    cell_size: int = 2048,
) -> DataFrame:
    """Keep one row, with all its columns, from each group found by :func:`find_near_duplicate_groups`.

    The row with the smallest ``doc_id`` is kept, with nulls last. Ties are broken by the hash of the text, and any
    remaining ties arbitrarily.
    """
    row_keys = {"place": nulls_last("doc_id"), "version": F.xxhash64("text")}
    fingerprints = select_with_keys(
        docs,
        row_keys,
        fingerprint(docs.sparkSession, F.col("text"), shingle_words).alias(
            "fingerprint"
        ),
    )
    row_counts = scratch_table(
        fingerprints.groupBy(*fingerprints.columns).agg(F.count("*").alias("copies"))
    )
    grouped = _assign_groups(row_counts, max_distance, pivots, cell_size)
    representatives = grouped.groupBy("group").agg(
        F.min(F.struct(*row_keys)).alias("keeper")
    )
    is_representative = (F.struct(*row_keys) == F.col("keeper")).alias("kept")
    flagged = skew_join(grouped, representatives, ["group"]).select(
        *row_keys, "copies", is_representative
    )

    duplicates = scratch_table(flagged.filter("copies > 1 OR NOT kept"))
    unique_docs = anti_join(
        docs, broadcast_if_small(duplicates.select(*row_keys)), row_keys
    )
    tied_keys = duplicates.filter("kept").select(*row_keys)
    if tied_keys.isEmpty():
        return unique_docs
    key_col = unused_column_name(docs)
    tied_docs = lookup_join(
        docs, broadcast_if_small(tied_keys), row_keys, key_col, "inner"
    )
    return unique_docs.union(tied_docs.dropDuplicates([key_col]).drop(key_col))


def fingerprint(spark: SparkSession, text: Column, shingle_words: int) -> Column:
    """Compute the SimHash of a text: the bits set in over half of its word shingles' XXH64 hashes, counting repeats.

    Only ASCII letters are lowercased. A text with fewer than ``shingle_words`` words forms a single shingle.
    """

    def simhash_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_simhash(text, shingle_words) for text in texts.to_pylist()],
            pa.int64(),
        )

    return make_batch_udf(spark, "long", simhash_batch)(
        null_to_empty(text).cast("binary")
    )


def build_fingerprint_edges(
    fingerprints: DataFrame, max_distance: int, pivots: int, cell_size: int
) -> DataFrame:
    """Return ``src``, ``dst`` edges between ``fingerprint`` values, with the same connectivity as all matching pairs."""
    if (
        not 0 <= max_distance < FINGERPRINT_BITS
        or pivots < 1
        or cell_size < 2**max_distance
    ):
        raise ValueError(
            "Needs a max_distance from 0 to 63, a pivot, and a cell_size of 2 ** max_distance or more"
        )
    pivot_fingerprints = np.random.default_rng(HASH_SEED).integers(
        0, 2**FINGERPRINT_BITS, pivots, np.uint64
    )
    find_roots = make_batch_udf(
        fingerprints.sparkSession,
        "array<long>",
        lambda batch: _find_component_roots(batch, pivot_fingerprints, max_distance),
    )
    buckets = _build_candidate_buckets(
        fingerprints.select("fingerprint").distinct(), max_distance + 1, cell_size
    )
    edges = F.arrays_zip(
        F.col("members").alias("src"), find_roots(F.col("members")).alias("dst")
    )
    return buckets.select(F.inline(edges)).filter("src <> dst")


def _assign_groups(
    fingerprints: DataFrame, max_distance: int, pivots: int, cell_size: int
) -> DataFrame:
    components = connected_components(
        build_fingerprint_edges(fingerprints, max_distance, pivots, cell_size)
    )
    components = scratch_table(components.withColumnRenamed("node", "fingerprint"))
    joined = fingerprints.join(components, "fingerprint", "left")
    return joined.select(
        *fingerprints.columns, F.coalesce("component", "fingerprint").alias("group")
    )


def _build_candidate_buckets(
    fingerprints: DataFrame, num_bands: int, cell_size: int
) -> DataFrame:
    """Return buckets of 2 to ``cell_size`` ``members``, such that every matching pair shares at least one bucket.

    A bucket holds the fingerprints that have the same ``bits`` under a ``mask``.
    """
    oversized, masks, buckets = (
        fingerprints.withColumn("mask", F.lit(0).cast("long")),
        [0],
        None,
    )
    while masks:
        child_masks = {mask: _extend_mask(mask, num_bands) for mask in masks}
        entries = (
            item
            for mask, children in child_masks.items()
            for item in (
                _signed_long_literal(mask),
                F.array(*map(_signed_long_literal, children)),
            )
        )
        bucketed = oversized.select(
            "fingerprint",
            F.explode(F.create_map(*entries)[F.col("mask")]).alias("mask"),
        )
        bucketed = bucketed.withColumn("bits", F.expr("fingerprint & mask"))
        bucket_sizes = (
            bucketed.groupBy("mask", "bits")
            .agg(F.count("*").alias("size"))
            .filter("size > 1")
        )
        candidates = scratch_table(skew_join(bucketed, bucket_sizes, ["mask", "bits"]))
        within_limit = candidates.filter(F.col("size") <= cell_size).groupBy(
            "mask", "bits"
        )
        new_buckets = within_limit.agg(
            F.collect_list("fingerprint").alias("members")
        ).select("members")
        buckets = new_buckets if buckets is None else buckets.union(new_buckets)
        oversized = candidates.filter(F.col("size") > cell_size)
        masks = [
            row.mask % 2**FINGERPRINT_BITS
            for row in oversized.select("mask").distinct().collect()
        ]
    return buckets


def _extend_mask(mask: int, num_bands: int) -> list[int]:
    """Split the unset bits of ``mask`` into ``num_bands`` disjoint bands and return the mask extended by each."""
    unset_bits = [1 << bit for bit in range(FINGERPRINT_BITS) if not mask >> bit & 1]
    return [mask + sum(unset_bits[band::num_bands]) for band in range(num_bands)]


def _signed_long_literal(unsigned: int) -> Column:
    return F.lit(
        unsigned - (unsigned >> (FINGERPRINT_BITS - 1) << FINGERPRINT_BITS)
    ).cast("long")


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, FINGERPRINT_BITS).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])


def _find_component_roots(
    buckets: pa.ListArray, pivot_fingerprints: np.ndarray, max_distance: int
) -> pa.Array:
    """Return, for each member of each bucket, the root of its connected component within that bucket."""
    sizes = buckets.value_lengths().to_numpy()
    members = buckets.flatten().to_numpy().view(np.uint64)
    bucket_ids = np.repeat(np.arange(len(sizes)), sizes)
    pivot_distances = np.stack(
        [np.bitwise_count(members ^ pivot) for pivot in pivot_fingerprints], axis=1
    ).view(np.int8)

    # Sorting by distance to the first pivot puts each member's candidates in a contiguous window after it,
    # so all windows can be scanned together, one offset at a time.
    order = np.lexsort((pivot_distances[:, 0], bucket_ids))
    sort_keys = (bucket_ids * 2 * FINGERPRINT_BITS + pivot_distances[:, 0])[order]
    window_sizes = np.searchsorted(
        sort_keys, sort_keys + max_distance, side="right"
    ) - np.arange(len(sort_keys))
    roots = np.arange(len(members))
    active = np.arange(len(members))
    for offset in range(1, window_sizes.max(initial=0)):
        active = active[window_sizes[active] > offset]
        left = order[active]
        right = order[active + offset]
        is_candidate = (
            np.abs(pivot_distances[left] - pivot_distances[right]).max(axis=1)
            <= max_distance
        )
        left = left[is_candidate]
        right = right[is_candidate]
        is_match = np.bitwise_count(members[left] ^ members[right]) <= max_distance
        merge_links(roots, left[is_match], right[is_match])
    return pa.ListArray.from_arrays(
        np.r_[0, np.cumsum(sizes)].astype(np.int32), members[roots].view(np.int64)
    )
