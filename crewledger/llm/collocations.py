"""Mine collocations: frequent phrases whose parts co-occur far more often than expected by chance.

Nearly all n-grams in a corpus are rare, so they are pruned before being materialized as strings. The first pass
hash-partitions their fingerprints, and each partition builds a Misra-Gries summary whose capacity exceeds its total
count divided by the threshold. This guarantees that every frequent n-gram remains a candidate; fingerprint collisions
only add false positives. In the second pass each token shard (``lot``) counts its candidates exactly, by their words,
and the partial counts are summed per hash partition.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crewledger.llm import lots
from crewledger.llm.heavy_hitters import FrequencySummary
from crewledger.llm.lots import TokenShard
from crewledger.llm.packing import (
    pack_keys,
    pack_lines,
    unpack_counts,
    unpack_keys,
    unpack_lines,
)
from crewledger.operators.joins import skew_join
from crewledger.sources.workspace import scratch_table

UNKNOWN_LANGUAGE = "und"

# Phrases never span these characters.
PHRASE_DELIMITERS = b".,;:!?\n\v\f\r"

# Allocate this multiple of the counters that the Misra-Gries guarantee requires, to reduce false positives.
CAPACITY_FACTOR = 3

# Hash bucket counts for each stage of the top-k selection, so that no task sorts an entire language.
_FREQUENCY_TIERS = (4096, 16, 1)

# A phrase string uses about as much memory as this many fingerprints.
_PHRASE_MASS = 4

_PHRASE_COUNTS_SCHEMA = pa.schema(
    [
        ("kind", pa.string()),
        ("part", pa.int32()),
        ("keys", pa.binary()),
        ("counts", pa.binary()),
    ]
)


@dataclass(frozen=True)
class CollocationConfig:
    """Thresholds and memory limits for collocation mining.

    A candidate has two to ``max_words`` words and occurs at least ``min_count`` times in its language. It is dropped if
    a longer candidate containing it accounts for at least ``nested_percent`` percent of its occurrences. ``top`` is the
    number of phrases reported per language. ``lot_bytes`` (shard size) and ``part_mass`` (n-grams per hash partition)
    bound task memory and do not affect the results.
    """

    min_count: int = 100
    max_words: int = 5
    nested_percent: int = 100
    top: int = 2000
    lot_bytes: int = lots.SHARD_BYTES // 2
    part_mass: int = 2_000_000

    def __post_init__(self) -> None:
        if self.min_count < 1 or self.max_words < 2:
            raise ValueError(
                "A phrase must occur once or more, and may have two words or more"
            )


def mine_collocations(
    docs_df: DataFrame, rule: CollocationConfig = CollocationConfig()
) -> DataFrame:
    """Return the top-scoring phrases per ``lang`` from ``lang, text`` rows, with a one-based ``rank``.

    A ``phrase`` occurs ``a`` times among the ``n`` words of its language. A split into two parts that occur ``l`` and
    ``r`` times scores floor(1000 a n / (l r)), computed exactly. The phrase's ``score`` is the minimum over its splits,
    with ties going to the earliest split. Rank ties are broken by descending frequency, then by UTF-8 byte order. Text
    is tokenized as in :func:`frequent_phrases`. A language or input with no candidates produces no rows.
    """
    frequent_df = frequent_phrases(docs_df, rule)
    candidates_df = frequent_df.selectExpr(
        "lang", "phrase", "count AS a", "n", "split(phrase, ' ') AS words"
    )
    return _best(
        _add_weakest_split(
            _drop_nested_phrases(candidates_df.filter("size(words) > 1"), rule),
            frequent_df,
        ),
        rule.top,
    )


def frequent_phrases(
    docs_df: DataFrame, rule: CollocationConfig = CollocationConfig()
) -> DataFrame:
    """Return each frequent ``phrase`` per ``lang``, with its ``count`` and the language's total word count ``n``.

    Single words are included. ASCII letters are lowercased and words are split on spaces and tabs. Occurrences may
    overlap but cannot span :data:`PHRASE_DELIMITERS`. A null ``lang`` becomes ``und``. Null or empty text has no words,
    long text is not truncated, and duplicate rows are counted separately. Other columns are ignored.
    """
    language = F.coalesce(F.make_valid_utf8("lang"), F.lit(UNKNOWN_LANGUAGE))
    shards_df = lots.write_token_shards(
        docs_df, F.lit(None), language, PHRASE_DELIMITERS, rule.lot_bytes
    )
    n_parts = (
        shards_df.agg(F.sum("n_words")).first()[0] or 0
    ) * rule.max_words // rule.part_mass + 1
    partition_ngrams = partial(
        _partition_ngram_counts, max_words=rule.max_words, n_parts=n_parts
    )
    candidate_keys_df = lots.shuffle_and_reduce(
        shards_df,
        partition_ngrams,
        n_parts,
        _make_frequency_filter(rule.min_count),
        "lot long, part int, keys binary",
    )
    n_candidates = (
        candidate_keys_df.agg(F.sum(F.octet_length("keys"))).first()[0] or 0
    ) // np.dtype(np.uint32).itemsize
    n_count_partitions = n_candidates * _PHRASE_MASS // rule.part_mass + 1
    count_phrases = partial(
        _count_candidate_phrases,
        max_words=rule.max_words,
        n_parts=n_parts,
        n_tallies=n_count_partitions,
    )
    partial_counts_df = lots.repartition_for_grouping(
        lots.cogroup_with_results(
            shards_df, candidate_keys_df, n_parts, count_phrases, _PHRASE_COUNTS_SCHEMA
        ),
        "part",
        n_count_partitions,
    )
    frequent_df = partial_counts_df.groupBy("part").applyInArrow(
        _make_count_reducer(rule.min_count), "lang string, phrase string, count long"
    )
    word_totals_df = shards_df.groupBy(F.col("kind").alias("lang")).agg(
        F.sum("n_words").alias("n")
    )
    return scratch_table(skew_join(frequent_df, word_totals_df, ["lang"]))


def _to_fingerprints(keys: np.ndarray, n_parts: int) -> np.ndarray:
    """Pack each key's hash partition id (high bits) and 32-bit fingerprint (low bits) into one integer."""
    return lots.get_partition_ids(keys, n_parts) << 32 | keys.astype(np.uint32)


def _get_phrase_starts(lot: TokenShard) -> tuple[np.ndarray, np.ndarray]:
    """Return the possible phrase start positions and their word hashes, salted with the shard's language."""
    starts = np.flatnonzero(~lot.is_end)
    return starts, lot.hashes[starts] ^ np.uint64(
        xxhash.xxh3_64_intdigest(lot.kind.encode())
    )


def _partition_ngram_counts(
    lot: TokenShard, max_words: int, n_parts: int
) -> pa.RecordBatch:
    starts, keys = _get_phrase_starts(lot)
    fingerprints = [_to_fingerprints(keys, n_parts)]
    for offset in range(1, max_words):
        can_extend = ~lot.is_end[starts + offset]
        starts = starts[can_extend]
        keys = lots.extend_ngram_keys(keys[can_extend], lot.hashes[starts + offset])
        fingerprints.append(_to_fingerprints(keys, n_parts))
    fingerprints, counts = np.unique(np.concatenate(fingerprints), return_counts=True)
    return lot.parcels(fingerprints >> 32, fingerprints.astype(np.uint32), counts)


def _make_frequency_filter(threshold: int) -> Callable[[pa.Table], pa.Table]:
    def filter_candidate_keys(packed_counts: pa.Table) -> pa.Table:
        """Merge a hash partition's counts into a Misra-Gries summary and return the candidate keys for each shard."""
        (offsets, keys), counts = unpack_keys(
            packed_counts["keys"], np.uint32
        ), unpack_counts(packed_counts["counts"])
        capacity = CAPACITY_FACTOR * int(counts.sum()) // threshold + 1
        summary = FrequencySummary(keys[:0], counts[:0])
        for start in range(0, len(keys), capacity):
            batch_slice = slice(start, start + capacity)
            summary = summary.merged(
                FrequencySummary(keys[batch_slice], counts[batch_slice]), capacity
            )
        is_candidate = pc.is_in(keys, pa.array(summary.reaching(threshold))).to_numpy(
            zero_copy_only=False
        )
        offsets = np.append(0, np.cumsum(is_candidate))[offsets]
        candidate_keys = packed_counts.select(["lot", "part"]).append_column(
            "keys", pack_keys(offsets, keys[is_candidate])
        )
        return candidate_keys.filter(np.diff(offsets) > 0)

    return filter_candidate_keys


def _count_candidate_phrases(
    lot: TokenShard, answers: pa.Table, max_words: int, n_parts: int, n_tallies: int
) -> pa.Table:
    """Count a shard's candidate phrases exactly and pack the counts for ``n_tallies`` hash partitions.

    ``answers`` holds the candidate fingerprints from the first pass. Every prefix of a frequent phrase is also
    frequent, so only candidates are extended.
    """
    offsets, fingerprints = unpack_keys(answers["keys"], np.uint32)
    candidate_fingerprints = pa.array(
        np.repeat(answers["part"].to_numpy().astype(np.int64), np.diff(offsets)) << 32
        | fingerprints
    )
    words = pa.array(lot.words, pa.binary())
    starts, keys = _get_phrase_starts(lot)
    phrase_ids = np.zeros(len(starts), np.int64)
    count_tables = []
    for length in range(1, max_words + 1):
        is_candidate = pc.is_in(
            _to_fingerprints(keys, n_parts), candidate_fingerprints
        ).to_numpy(zero_copy_only=False)
        starts, keys = starts[is_candidate], keys[is_candidate]
        exact_keys = (
            phrase_ids[is_candidate] * len(words) + lot.tokens[starts + length - 1]
        )
        _, first_indices, phrase_ids, counts = np.unique(
            exact_keys, return_index=True, return_inverse=True, return_counts=True
        )
        word_columns = (
            words.take(lot.tokens[starts[first_indices] + offset])
            for offset in range(length)
        )
        phrases = pc.binary_join_element_wise(*word_columns, b" ")
        count_tables.append(
            pa.table(
                {
                    "part": lots.get_partition_ids(keys[first_indices], n_tallies),
                    "phrase": phrases,
                    "count": counts,
                }
            )
        )
        can_extend = ~lot.is_end[starts + length]
        starts, phrase_ids = starts[can_extend], phrase_ids[can_extend]
        keys = lots.extend_ngram_keys(keys[can_extend], lot.hashes[starts + length])
    sorted_counts = pa.concat_tables(count_tables).sort_by("part")
    partition_ids, phrases, counts = (
        column.combine_chunks() for column in sorted_counts.columns
    )
    return pa.table(
        lot.parcels(partition_ids.to_numpy(), phrases, counts.to_numpy(), pack_lines)
    ).select(_PHRASE_COUNTS_SCHEMA.names)


def _make_count_reducer(threshold: int) -> Callable[[pa.Table], pa.Table]:
    def sum_phrase_counts(packed_counts: pa.Table) -> pa.Table:
        """Sum a hash partition's phrase counts across shards and keep the phrases that meet the threshold."""
        offsets, phrases = unpack_lines(packed_counts["keys"])
        row_indices = np.repeat(np.arange(len(packed_counts)), np.diff(offsets))
        columns = [
            packed_counts["kind"].take(row_indices),
            phrases.cast(pa.string()),
            unpack_counts(packed_counts["counts"]),
        ]
        grouped = pa.table(columns, ["lang", "phrase", "count"]).group_by(
            ["lang", "phrase"], use_threads=False
        )
        totals = grouped.aggregate([("count", "sum")]).rename_columns(
            {"count_sum": "count"}
        )
        return totals.filter(pc.greater_equal(totals["count"], threshold))

    return sum_phrase_counts


def _drop_nested_phrases(
    candidates_df: DataFrame, rule: CollocationConfig
) -> DataFrame:
    subphrases_df = (
        candidates_df.filter("size(words) > 2")
        .selectExpr(
            "lang", "a", "words", "explode(sequence(2, size(words) - 1)) AS length"
        )
        .selectExpr("*", "explode(sequence(1, size(words) - length + 1)) AS start")
        .groupBy(
            "lang", F.expr("array_join(slice(words, start, length), ' ') AS phrase")
        )
        .agg(F.expr("CAST(max(a) AS DECIMAL(19)) AS longer"))
    )
    is_nested = f"100 * longer >= {rule.nested_percent:d} * CAST(a AS DECIMAL(19))"
    return (
        candidates_df.join(subphrases_df, ["lang", "phrase"], "left")
        .filter(f"({is_nested}) IS NOT TRUE")
        .drop("longer")
    )


def _add_weakest_split(candidates_df: DataFrame, frequent_df: DataFrame) -> DataFrame:
    """Score each candidate by its lowest-scoring two-way split.

    Both parts of a split are at least as frequent as the full phrase, so the joins always find a match.
    """
    splits_df = candidates_df.selectExpr(
        "*", "explode(sequence(1, size(words) - 1)) AS k"
    )
    for side, slice_expr in (
        ("l", "slice(words, 1, k)"),
        ("r", "slice(words, k + 1, size(words))"),
    ):
        counts_df = frequent_df.selectExpr("lang", "phrase AS part", f"count AS {side}")
        splits_df = skew_join(
            splits_df.withColumn("part", F.array_join(F.expr(slice_expr), " ")),
            counts_df,
            ["lang", "part"],
        )
    score_expr = "CAST(a AS DECIMAL(19)) * n * 1000 div (CAST(l AS DECIMAL(19)) * r)"
    min_split_df = splits_df.groupBy("lang", "phrase", "a", "n").agg(
        F.expr(f"min(struct({score_expr} AS score, k, l, r)) AS cut")
    )
    return min_split_df.select(
        "lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"
    )


def _best(scored_df: DataFrame, top: int) -> DataFrame:
    for n_buckets in _FREQUENCY_TIERS:
        bucket_window = Window.partitionBy(
            "lang", F.pmod(F.xxhash64("phrase"), n_buckets)
        )
        rank = F.row_number().over(
            bucket_window.orderBy(F.desc("score"), F.desc("a"), "phrase")
        )
        scored_df = scored_df.withColumn("rank", rank).filter(F.col("rank") <= top)
    return scored_df.select(
        "lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score"
    )
