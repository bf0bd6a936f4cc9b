"""Decision lists learned by sequential covering, with Spark aggregations over all labelled rows.

As in incremental reduced-error pruning (Fürnkranz and Widmer, 1994; Cohen, 1995), a rule is grown on two thirds of
the rows, one threshold at a time by information gain, and pruned to the length that performs best on the other third.
The rows it covers are removed and the next rule is learned from the rest. Learning stops when a rule takes more bits
to encode than it saves in encoding the labels (minimum description length), which rejects rules that only fit noise.
"""

import math
import operator
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate, groupby, pairwise

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from crewledger.sources.workspace import scratch_table

# Thresholds lie between the bins of a fixed scale, logarithmic above BIN_UNIT with this many bins per factor of e.
# A feature therefore typically has a few hundred bins, and always fewer than 25,000.
BIN_DENSITY = 16
BIN_UNIT = 0.001

# Bits needed to encode a condition's direction and threshold, excluding the choice of feature.
THRESHOLD_BITS = 4


@dataclass(frozen=True)
class Condition:
    """The predicate ``feature > threshold`` if ``above``, else ``feature <= threshold``. Nulls match neither."""

    feature: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold!r}"

    def column(self) -> Column:
        """Return a boolean column that is true for rows matching the condition."""
        value = F.nanvl(F.col(self.feature).cast("double"), F.lit(None))
        return F.coalesce(
            value > self.threshold if self.above else value <= self.threshold,
            F.lit(False),
        )


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions, with its true positive (``right``) and false positive (``wrong``) counts."""

    conditions: tuple[Condition, ...]
    right: int = 0
    wrong: int = 0

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))

    def column(self) -> Column:
        """Return a boolean column that is true for rows matching all conditions."""
        return reduce(
            operator.and_,
            (condition.column() for condition in self.conditions),
            F.lit(True),
        )


@dataclass(frozen=True)
class DecisionList:
    """Ordered rules for the positive class; a row that matches no rule is negative."""

    rules: tuple[Rule, ...] = ()

    def first_match(self) -> Column:
        """Return a ``CASE`` expression giving the text of the first matching rule, or null if none matches."""
        result = F.when(F.lit(False), F.lit(""))
        for rule in self.rules:
            result = result.when(rule.column(), str(rule))
        return result


def learn_decision_list(
    examples: DataFrame,
    features: Sequence[str],
    is_positive: Column,
    *,
    min_precision: float = 0.8,
) -> DecisionList:
    """Learn rules on numeric ``features`` that predict ``is_positive``; rows where it is null are unlabelled.

    Learning also stops at the first rule whose precision is below ``min_precision``. There is no other limit on the
    number of rules or conditions. Only histograms are collected to the driver. Ties go to the earlier feature and the
    lower threshold. The list is empty unless both classes are present.
    """
    feature_cols = [F.col(name).cast("double").alias(name) for name in features]
    in_grow_set = F.pmod(F.xxhash64(*features), F.lit(3)) > 0
    labelled = examples.filter(is_positive.isNotNull()).select(
        *feature_cols, is_positive.alias("_positive"), in_grow_set.alias("_grow")
    )
    uncovered = scratch_table(labelled.hint("rebalance"))
    rules = []
    while conditions := _grow(uncovered.filter("_grow"), features):
        rule, bits_saved = _prune_rule(uncovered, conditions)
        rule_bits = len(rule.conditions) * (math.log2(len(features)) + THRESHOLD_BITS)
        if bits_saved < rule_bits or rule.right < min_precision * (
            rule.right + rule.wrong
        ):
            break
        rules.append(rule)
        uncovered = uncovered.filter(~rule.column())
    return DecisionList(tuple(rules))


def _grow(df: DataFrame, features: Sequence[str]) -> tuple[Condition, ...]:
    """Greedily add the highest-gain condition until no negative row is covered or no split has positive gain."""
    conditions, negatives = (), 1
    while negatives:
        histograms = _collect_histograms(df.filter(Rule(conditions).column()), features)
        splits = (
            split
            for feature, bins in histograms
            for split in _candidate_splits(feature, bins)
        )
        gain, negatives, condition = max(
            splits, key=operator.itemgetter(0), default=(0, 0, None)
        )
        if gain <= 0:
            break
        conditions += (condition,)
    return conditions


def _collect_histograms(
    df: DataFrame, features: Sequence[str]
) -> Iterator[tuple[str, list[Row]]]:
    value = F.col("value")
    bins = (
        df.select(
            "_positive", F.posexplode(F.array(*features)).alias("feature", "value")
        )
        .filter(F.abs(value) < math.inf)
        .groupBy(
            "feature",
            F.floor(
                F.signum(value) * F.log1p(F.abs(value) / BIN_UNIT) * BIN_DENSITY
            ).alias("bin"),
        )
        .agg(
            F.count_if("_positive").alias("positives"),
            F.count_if(~F.col("_positive")).alias("negatives"),
            F.min(value).alias("lowest"),
            F.max(value).alias("highest"),
        )
    )
    for feature_idx, feature_bins in groupby(
        sorted(bins.collect()), key=operator.attrgetter("feature")
    ):
        yield features[feature_idx], list(feature_bins)


def _candidate_splits(
    feature: str, bins: list[Row]
) -> Iterator[tuple[float, int, Condition]]:
    """Yield the FOIL gain, false positive count and condition for both sides of every split between adjacent bins."""
    positives, negatives = (
        list(accumulate(row[name] for row in bins))
        for name in ("positives", "negatives")
    )
    prior = positives[-1] / (positives[-1] + negatives[-1])
    for i, (lower, upper) in enumerate(pairwise(bins)):
        below = positives[i], negatives[i]
        for above, (tp, fp) in (
            (False, below),
            (True, (positives[-1] - below[0], negatives[-1] - below[1])),
        ):
            if tp:
                condition = Condition(
                    feature, above, _choose_threshold(lower.highest, upper.lowest)
                )
                yield tp * math.log2(tp / (tp + fp) / prior), fp, condition


def _choose_threshold(low: float, high: float) -> float:
    """Return the number with the fewest significant digits in the middle half of the interval."""
    midpoint = low / 2 + high / 2
    candidates = (float(f"{midpoint:.{digits}g}") for digits in range(1, 18))
    return next(
        (
            value
            for value in candidates
            if abs(value - midpoint) <= (high - low) / 4 and value < high
        ),
        low,
    )


def _prune_rule(df: DataFrame, conditions: tuple[Condition, ...]) -> tuple[Rule, float]:
    """Return the shortest rule prefix with the best smoothed precision on the pruning set, and the bits it saves."""
    n_matched = (
        F.array_position(
            F.array(*(condition.column() for condition in conditions), F.lit(False)),
            False,
        )
        - 1
    )
    counts = (
        df.groupBy(n_matched.alias("met"), "_positive", "_grow")
        .agg(F.count("*").alias("rows"))
        .collect()
    )

    def count_covered(
        length: int, label: bool, grow_flags: tuple[bool, ...] = (False, True)
    ) -> int:
        return sum(
            row.rows
            for row in counts
            if row.met >= length and row._positive == label and row._grow in grow_flags
        )

    def smoothed_precision(length: int) -> float:
        tp = count_covered(length, True, (False,))
        fp = count_covered(length, False, (False,))
        return (tp + 1) / (tp + fp + 2)

    best_length = max(range(1, len(conditions) + 1), key=smoothed_precision)
    tp, fp, positives, negatives = (
        count_covered(length, label)
        for length in (best_length, 0)
        for label in (True, False)
    )
    bits_with_rule = _label_description_length(tp, fp) + _label_description_length(
        positives - tp, negatives - fp
    )
    return (
        Rule(conditions[:best_length], tp, fp),
        _label_description_length(positives, negatives) - bits_with_rule,
    )


def _label_description_length(positives: int, negatives: int) -> float:
    """Return the number of bits needed to encode which rows are positive, given the class counts."""
    log_binomial = (
        math.lgamma(positives + negatives + 1)
        - math.lgamma(positives + 1)
        - math.lgamma(negatives + 1)
    )
    return log_binomial / math.log(2)
