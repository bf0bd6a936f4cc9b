"""The Misra-Gries summary of a stream of keys, in its mergeable form (Agarwal et al., 2012)."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class FrequencySummary(NamedTuple):
    """Lower bounds on the ``counts`` of tracked ``keys``. Any key, tracked or not, is undercounted by at most ``error``.

    Exact counts are a summary with zero error. In any merge order at a given capacity, the error is at most the total
    number of occurrences divided by ``capacity + 1``.
    """

    keys: np.ndarray
    counts: np.ndarray
    error: int = 0

    def merged(self, other: FrequencySummary, capacity: int) -> FrequencySummary:
        """Merge two summaries into at most ``capacity`` counters, decrementing all by the largest evicted count."""
        keys, key_indices = np.unique(
            np.concatenate([self.keys, other.keys]), return_inverse=True
        )
        counts = np.bincount(
            key_indices, np.concatenate([self.counts, other.counts])
        ).astype(np.int64)
        cutoff = (
            int(np.partition(counts, -capacity - 1)[-capacity - 1])
            if len(keys) > capacity
            else 0
        )
        return FrequencySummary(
            keys[counts > cutoff],
            counts[counts > cutoff] - cutoff,
            self.error + other.error + cutoff,
        )

    def reaching(self, threshold: int) -> np.ndarray:
        """Return the tracked keys whose true count may reach ``threshold``. None is missed if ``error < threshold``."""
        return self.keys[self.counts + self.error >= threshold]
