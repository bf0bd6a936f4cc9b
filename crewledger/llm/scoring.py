"""Score texts with an n-gram language model trained on the same corpus and smoothed by deleted interpolation.

A token's probability interpolates a uniform estimate with the maximum-likelihood estimates of every order whose context
has been seen (Jelinek and Mercer, 1980). The weights depend on a *bucket*, defined by the length of the longest seen
context and the floor of log2 of its frequency. Some training texts are first held out (deleted) from the counts, and
each bucket's weights are fitted to them by expectation-maximisation. Scoring then uses the counts of all training texts.

No n-grams are pruned, and the counts always stay distributed; see :mod:`crewledger.llm.lots`.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property, partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crewledger.llm import lots
from crewledger.llm.lots import TokenShard
from crewledger.llm.packing import pack_counts, unpack_counts, unpack_keys

# Shard kinds: training texts retained in the counts, training texts held out for fitting, and texts only scored.
RETAINED = "retained"
DELETED = "deleted"
UNSEEN = "unseen"

# Additive smoothing constant for the baseline unigram model.
BASE_PSEUDO_COUNT = 0.1

# Held-out tokens are binned into a histogram with this many steps per doubling of each estimate. This bounds the rows
# per bucket regardless of corpus size. The estimates used for scoring are not quantised.
GRID_STEPS = 4
MAX_ORDER = 3

_LEVELS = 64
_CELL_BITS = 9
_UNSEEN_CELL = 2**_CELL_BITS - 1
_START_HASH = np.uint64(0x243F6A8885A308D3)

_COUNTS_SCHEMA = "lot long, kind string, part int, seen binary, deleted binary, types long, retained_types long"
_CELLS_SCHEMA = pa.schema(
    [("bucket", pa.int64()), ("cell", pa.int64()), ("tokens", pa.int64())]
)
_SCORES_SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("trained", pa.bool_()),
        ("n_tokens", pa.int64()),
        ("n_known", pa.int64()),
        ("base_score", pa.float64()),
        ("score", pa.float64()),
    ]
)


@dataclass(frozen=True)
class InterpolationConfig:
    """Settings for a model of the given ``order``. One in ``folds`` training texts is held out, chosen by ID hash.

    ``lot_bytes`` (bytes per shard) and ``part_tokens`` (tokens per hash partition) bound task memory and do not affect
    the results.
    """

    order: int = 3
    folds: int = 10
    lot_bytes: int = lots.SHARD_BYTES
    part_tokens: int = 500_000

    def __post_init__(self) -> None:
        if not 1 <= self.order <= MAX_ORDER or self.folds < 2:
            raise ValueError(
                f"The order must be 1 to {MAX_ORDER}, and there must be two folds or more"
            )

    def is_deleted(self) -> Column:
        """Return whether a training row is in the held-out fold used to fit the weights."""
        return F.pmod(F.xxhash64("doc_id"), self.folds) == 0


class CorpusTotals(NamedTuple):
    """The number of ``tokens``, distinct ``types`` and ``texts`` underlying a set of n-gram counts."""

    tokens: int
    types: int
    texts: int


class CorpusModel:
    """An n-gram model that trains on the ``doc_id, text`` rows where ``is_training`` is true and scores all rows.

    Tokens are the words of a text with A to Z lowercased, followed by an end-of-text token. A null or empty text has
    only that token, long texts are not truncated, and duplicate rows are counted each time. A null ``is_training`` is
    treated as false, rows with a null ``doc_id`` are kept, and other columns are ignored. N-grams are identified by a
    64-bit hash.
    """

    def __init__(
        self,
        docs: DataFrame,
        is_training: Column,
        config: InterpolationConfig = InterpolationConfig(),
    ):
        kind = F.when(
            is_training, F.when(config.is_deleted(), DELETED).otherwise(RETAINED)
        ).otherwise(UNSEEN)
        self._order = config.order
        self._lots = lots.write_token_shards(
            docs, F.col("doc_id"), kind, b"", config.lot_bytes
        )
        stats_by_kind = (
            self._lots.groupBy("kind")
            .agg(F.expr("sum(n_words + n_ends)"), F.sum("n_ends"))
            .collect()
        )
        self._n_parts = (
            sum(tokens for _, tokens, _ in stats_by_kind) // config.part_tokens + 1
        )

        def count_ngrams(order: int) -> DataFrame:
            partition_fn = partial(
                _partition_ngrams, order=order, n_parts=self._n_parts
            )
            return lots.shuffle_and_reduce(
                self._lots,
                partition_fn,
                self._n_parts,
                _aggregate_ngram_counts,
                _COUNTS_SCHEMA,
            ).withColumn("order", F.lit(order))

        def compute_totals(types: int | None, *kinds: str) -> CorpusTotals:
            stats = [row for row in stats_by_kind if row.kind in kinds]
            return CorpusTotals(
                sum(tokens for _, tokens, _ in stats),
                types or 0,
                sum(texts for _, _, texts in stats),
            )

        counts = [count_ngrams(order) for order in range(1, self._order + 1)]
        types, retained_types = (
            counts[0].agg(F.sum("types"), F.sum("retained_types")).first()
        )
        self._counts = reduce(DataFrame.union, counts)
        self._retained = compute_totals(retained_types, RETAINED)
        self.totals = compute_totals(types, RETAINED, DELETED)

    @cached_property
    def weights(self) -> np.ndarray:
        """The interpolation weights per bucket: first for the uniform estimate, then for each order.

        ``weights[depth, level]`` applies when ``depth`` orders have seen their context and the longest context has a
        count in ``[2 ** level, 2 ** (level + 1))``. A bucket with no held-out tokens falls back to the level below, or
        to equal weights if there is none.
        """
        is_held_out = F.col("kind") == DELETED
        order = self._order
        build_histogram = partial(
            _build_held_out_histogram, order=order, totals=self._retained
        )
        held_out_shards = self._lots.filter(is_held_out)
        held_out_counts = self._counts.filter(is_held_out)
        cells = lots.cogroup_with_results(
            held_out_shards,
            held_out_counts,
            self._n_parts,
            build_histogram,
            _CELLS_SCHEMA,
        )
        buckets = (
            cells.groupBy("bucket", "cell")
            .agg(F.sum("tokens").alias("tokens"))
            .groupBy("bucket")
        )
        fitted = dict(
            buckets.applyInArrow(
                _make_weight_fitter(order), "bucket long, weights array<double>"
            ).collect()
        )
        weights = np.zeros((order + 1, _LEVELS, order + 1))
        for depth in range(order + 1):
            mixture = np.full(depth + 1, 1 / (depth + 1))
            for level in range(_LEVELS):
                mixture = weights[depth, level, : depth + 1] = fitted.get(
                    depth * _LEVELS + level, mixture
                )
        return weights

    def scores(self) -> DataFrame:
        """Return one row of scores per input row, with its ``doc_id`` and whether it was ``trained`` on.

        ``n_known`` is how many of the ``n_tokens`` occur in the training data. ``score`` is the log10 probability of
        the text, ``perplexity`` is its per-token perplexity, and ``base_score`` is the log10 probability under an
        additively smoothed unigram model. All out-of-vocabulary words share one type, so both scores are 0 when there
        is no training text. Empty input yields no rows.
        """
        score_fn = partial(
            _score_documents,
            order=self._order,
            totals=self.totals,
            weights=self.weights,
        )
        scored = lots.cogroup_with_results(
            self._lots, self._counts, self._n_parts, score_fn, _SCORES_SCHEMA
        )
        return scored.withColumn("perplexity", F.expr("power(10, -score / n_tokens)"))


def fit_mixture_weights(
    estimates: np.ndarray, token_counts: np.ndarray, tolerance: float = 1e-6
) -> np.ndarray:
    """Fit mixture weights for the columns of ``estimates`` by EM, weighting each row by ``token_counts``.

    Each column gets a pseudo-count of one token, so no weight is zero and the optimum is unique.
    """
    weights = np.full(estimates.shape[1], 1 / estimates.shape[1])
    while True:
        expected_counts = (
            weights * ((token_counts / (estimates @ weights)) @ estimates) + 1
        )
        weights, prev_weights = expected_counts / expected_counts.sum(), weights
        if np.abs(weights - prev_weights).max() < tolerance:
            return weights


def _shift_tokens(
    values: np.ndarray, lot: TokenShard, fill_value: int | np.uint64
) -> np.ndarray:
    """Return the previous token's value for each token, or ``fill_value`` at the start of a text."""
    return np.roll(np.where(lot.is_end, fill_value, values), 1)


def _ngram_keys(lot: TokenShard, order: int) -> np.ndarray:
    """Return the hash key of the n-gram ending at each token."""
    return (
        lot.hashes
        if order == 1
        else lots.extend_ngram_keys(
            _shift_tokens(_ngram_keys(lot, order - 1), lot, _START_HASH), lot.hashes
        )
    )


def _partition_ngrams(lot: TokenShard, order: int, n_parts: int) -> pa.RecordBatch:
    keys, counts = np.unique(_ngram_keys(lot, order), return_counts=True)
    return lot.parcels(
        lots.get_partition_ids(keys, n_parts), keys, counts * (lot.kind != UNSEEN)
    )


def _aggregate_ngram_counts(parcels: pa.Table) -> pa.Table:
    """Return each shard's per-key training counts (``seen``) and, if it is held out, held-out counts (``deleted``)."""
    (offsets, keys), counts = unpack_keys(parcels["keys"], np.uint64), unpack_counts(
        parcels["counts"]
    )
    _, key_indices = np.unique(keys, return_inverse=True)
    is_held_out = np.repeat(
        pc.equal(parcels["kind"], DELETED).to_numpy(), np.diff(offsets)
    )
    seen, deleted = (
        np.bincount(key_indices, values).astype(np.int64)
        for values in (counts, counts * is_held_out)
    )
    is_first_row = np.arange(parcels.num_rows) == 0
    return pa.table(
        {
            **{name: parcels[name] for name in ("lot", "kind", "part")},
            "seen": pack_counts(offsets, seen[key_indices]),
            "deleted": pack_counts(
                np.append(0, np.cumsum(is_held_out))[offsets],
                deleted[key_indices[is_held_out]],
            ),
            "types": is_first_row * np.count_nonzero(seen),
            "retained_types": is_first_row * np.count_nonzero(seen - deleted),
        }
    )


def _lookup_ngram_counts(
    lot: TokenShard, answers: pa.Table, order: int, *, retained: bool = False
) -> list[np.ndarray]:
    """Return, for each order, the training count of the n-gram ending at each token.

    If ``retained`` is true, held-out texts are excluded from the counts.
    """
    counts = []
    for length in range(1, order + 1):
        order_rows = answers.filter(pc.equal(answers["order"], length))
        seen = unpack_counts(order_rows["seen"]) - (
            unpack_counts(order_rows["deleted"]) if retained else 0
        )
        counts.append(seen[np.unique(_ngram_keys(lot, length), return_inverse=True)[1]])
    return counts


def _compute_mle_estimates(
    lot: TokenShard, counts: list[np.ndarray], totals: CorpusTotals
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return each token's bucket and its maximum-likelihood estimate for each order.

    Every word is followed by a token, so a context's count equals that of the (n-1)-gram ending at the previous token.
    """
    context_counts = [
        np.full(len(lot.tokens), totals.tokens),
        *(_shift_tokens(count, lot, totals.texts) for count in counts[:-1]),
    ]
    buckets = np.zeros(len(lot.tokens), np.int64)
    for depth, context_count in enumerate(context_counts, start=1):
        buckets = np.where(
            context_count > 0, depth * _LEVELS + np.frexp(context_count)[1] - 1, buckets
        )
    return buckets, [
        count / np.maximum(context_count, 1)
        for count, context_count in zip(counts, context_counts)
    ]


def _build_held_out_histogram(
    lot: TokenShard, answers: pa.Table, order: int, totals: CorpusTotals
) -> pa.Table:
    cells, estimates = _compute_mle_estimates(
        lot, _lookup_ngram_counts(lot, answers, order, retained=True), totals
    )
    for estimate in estimates:
        with np.errstate(divide="ignore"):
            steps = np.minimum(np.rint(-GRID_STEPS * np.log2(estimate)), _UNSEEN_CELL)
        cells = cells << _CELL_BITS | steps.astype(np.int64)
    cells, token_counts = np.unique(cells, return_counts=True)
    uniform_steps = round(GRID_STEPS * np.log2(totals.types + 1))
    bucket, steps = np.divmod(cells, 1 << _CELL_BITS * order)
    return pa.table(
        {
            "bucket": bucket,
            "cell": uniform_steps << _CELL_BITS * order | steps,
            "tokens": token_counts,
        }
    )


def _make_weight_fitter(order: int) -> Callable[[pa.Table], pa.Table]:
    def fit(cells: pa.Table) -> pa.Table:
        bucket = cells["bucket"][0].as_py()
        cells = cells.sort_by("cell")
        shifts = _CELL_BITS * (order - np.arange(bucket // _LEVELS + 1))
        steps = cells["cell"].to_numpy()[:, None] >> shifts & _UNSEEN_CELL
        estimates = np.where(steps == _UNSEEN_CELL, 0, np.exp2(-steps / GRID_STEPS))
        return pa.table(
            {
                "bucket": [bucket],
                "weights": [fit_mixture_weights(estimates, cells["tokens"].to_numpy())],
            }
        )

    return fit


def _score_documents(
    lot: TokenShard,
    answers: pa.Table,
    order: int,
    totals: CorpusTotals,
    weights: np.ndarray,
) -> pa.Table:
    counts = _lookup_ngram_counts(lot, answers, order)
    buckets, estimates = _compute_mle_estimates(lot, counts, totals)
    bucket_weights = weights.reshape(-1, order + 1).T
    interpolated_probs = sum(
        weight[buckets] * estimate
        for weight, estimate in zip(
            bucket_weights, [1 / (totals.types + 1), *estimates]
        )
    )
    base_probs = (counts[0] + BASE_PSEUDO_COUNT) / (
        totals.tokens + BASE_PSEUDO_COUNT * (totals.types + 1)
    )
    doc_starts = np.flatnonzero(np.roll(lot.is_end, 1))
    return pa.table(
        {
            "doc_id": pa.array(lot.doc_ids, pa.int64()),
            "trained": np.full(len(doc_starts), lot.kind != UNSEEN),
            "n_tokens": np.diff(doc_starts, append=len(lot.tokens)),
            "n_known": np.add.reduceat(counts[0] > 0, doc_starts, dtype=np.int64),
            "base_score": np.add.reduceat(np.log10(base_probs), doc_starts),
            "score": np.add.reduceat(np.log10(interpolated_probs), doc_starts),
        }
    )
