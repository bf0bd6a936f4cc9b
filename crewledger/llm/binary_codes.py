"""Binary quantisation of unit vectors for unbiased inner product estimation, based on RaBitQ (Gao and Long, 2024).

Each vector is randomly rotated and reduced to the ``signs`` of its coordinates, plus a correction ``factor``: the
inner product of the vector and its code. The query side of a pair uses 4-bit ``levels`` with randomised rounding.
The inner product of code and levels, divided by the factor, estimates cosine similarity with a known error bound.
"""

import math

import numpy as np

_QUANTISATION_LEVELS = 15


def code_dtype(dimensions: int) -> np.dtype:
    """Return the structured dtype of a stored code. Vectors are padded to a multiple of 64 dimensions."""
    padded_dimensions = -(-dimensions // 64) * 64
    scale_fields = [(name, "<f4") for name in ("factor", "low", "step")]
    return np.dtype(
        [
            ("signs", "u1", (padded_dimensions // 8,)),
            ("levels", "u1", (padded_dimensions // 2,)),
            *scale_fields,
        ]
    )


class Quantiser:
    """Vector quantiser whose random rotation and rounding offsets are determined by ``dimensions`` and ``seed``."""

    def __init__(self, dimensions: int, seed: int):
        self._type = code_dtype(dimensions)
        padded_dimensions = 8 * self._type["signs"].itemsize
        rng = np.random.default_rng([seed, dimensions])
        q, r = np.linalg.qr(rng.standard_normal((padded_dimensions, dimensions)))
        self._rotation = (q * np.sign(np.diag(r))).T
        self._offsets = rng.random(padded_dimensions)

    def encode(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the quantised code for each row of ``unit_vectors``."""
        rotated = unit_vectors @ self._rotation
        low = rotated.min(axis=1)
        step = np.maximum(rotated.max(axis=1) - low, 1e-12) / _QUANTISATION_LEVELS
        levels = np.minimum(
            (rotated - low[:, None]) / step[:, None] + self._offsets,
            _QUANTISATION_LEVELS,
        ).astype(np.uint8)
        codes = np.empty(len(unit_vectors), self._type)
        codes["signs"] = np.packbits(rotated > 0, axis=1)
        codes["factor"] = np.abs(rotated).sum(axis=1) / math.sqrt(rotated.shape[1])
        high_nibbles, low_nibbles = np.hsplit(levels, 2)
        codes["levels"], codes["low"], codes["step"] = (
            high_nibbles << 4 | low_nibbles,
            low,
            step,
        )
        return codes


def estimate_cosines(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return unbiased estimates of the pairwise cosine similarities between the codes in ``left`` and ``right``."""
    signs = np.unpackbits(left["signs"], axis=1).astype(np.float32) * 2 - 1
    scaled_signs = signs / (left["factor"][:, None] * math.sqrt(signs.shape[1]))
    levels = np.hstack([right["levels"] >> 4, right["levels"] & _QUANTISATION_LEVELS])
    return scaled_signs @ (levels * right["step"][:, None] + right["low"][:, None]).T


def may_reach_threshold(
    left: np.ndarray, right: np.ndarray, threshold: float, false_negative_rate: float
) -> np.ndarray:
    """Return a mask of the pairs whose upper confidence bound on cosine similarity reaches ``threshold``.

    A true match is missed with probability at most ``false_negative_rate``. The sign and rounding errors are both
    sub-Gaussian. The sign error scales with the sine of the pair's angle, which for a true match is at most the
    sine of the threshold angle.
    """
    factor = left["factor"][:, None]
    sign_variance = (
        (1 - threshold**2)
        * np.maximum(1 - factor**2, 0)
        / (8 * left["signs"].shape[1] - 1)
    )
    margin = np.sqrt(sign_variance + (right["step"] / 2) ** 2) * (
        math.sqrt(-2 * math.log(false_negative_rate)) / factor
    )
    return estimate_cosines(left, right) + margin >= threshold
