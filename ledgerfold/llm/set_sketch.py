"""SetSketch (Ertl, 2021): a sketch that is mergeable like HyperLogLog and locality-sensitive like MinHash.

For each register, every element is hashed to an exponentially distributed value. The register stores the minimum on
a logarithmic scale, truncated to 16 bits. The probability that two sets match in a register approximates their
Jaccard similarity.
"""

from collections.abc import Sequence

import numpy as np

from ledgerfold.llm import ragged
from ledgerfold.llm.words import mix64

REGISTER_TYPE = np.dtype("<u2")
# Base of the registers' logarithmic scale, and rate of the exponential distribution.
BASE = 1.001
RATE = 20.0

_SEARCH_STEPS = 20


def sketch(sets: Sequence[np.ndarray], num_registers: int) -> np.ndarray:
    """Compute one row of registers per set of uniformly distributed 64-bit hashes. Empty sets yield all zeros."""
    sizes = np.array([len(hashes) for hashes in sets], np.int64)
    seeds = (np.concatenate(sets) >> 32).astype(np.uint32)
    starts = ragged.sizes_to_offsets(sizes)[:-1][sizes > 0]

    # The transform is monotonic, so take the minimum uniform draw first and convert only that value.
    min_draws = np.empty((num_registers, len(starts)), np.uint32)
    draws = np.empty_like(seeds)
    for register, multiplier in enumerate(
        mix64(np.arange(1, num_registers + 1)).astype(np.uint32) | 1
    ):
        np.minimum.reduceat(
            np.multiply(seeds, multiplier, out=draws), starts, out=min_draws[register]
        )
    exponential = -np.log1p(-(min_draws.T + 0.5) / 2**32) / RATE

    sketches = np.zeros((len(sets), num_registers), REGISTER_TYPE)
    sketches[sizes > 0] = np.floor(1 - np.log(exponential) / np.log(BASE)).clip(
        0, np.iinfo(REGISTER_TYPE).max
    )
    return sketches


def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge sketches pairwise, returning the sketch of each union."""
    return np.maximum(left, right)


class JointLikelihood:
    """Likelihood function of the Jaccard similarity for pairs of sketches with known set cardinalities.

    Uses the number of registers in which the left sketch is higher than, lower than and equal to the right.
    """

    def __init__(
        self,
        left: np.ndarray,
        right: np.ndarray,
        left_sizes: np.ndarray,
        right_sizes: np.ndarray,
    ):
        self._higher = (left > right).sum(axis=1)
        self._lower = (left < right).sum(axis=1)
        self._equal = left.shape[1] - self._higher - self._lower
        self._left_share = left_sizes / (left_sizes + right_sizes)
        self._largest = np.minimum(left_sizes, right_sizes) / np.maximum(
            left_sizes, right_sizes
        )

    def log(self, similarity: np.ndarray | float) -> np.ndarray:
        """Return the log-likelihood of ``similarity``, up to an additive constant."""
        left = self._left_share
        right = 1 - self._left_share
        p_higher = _higher_register_probability(left - right * similarity)
        p_lower = _higher_register_probability(right - left * similarity)
        outcomes = (
            (self._higher, p_higher),
            (self._lower, p_lower),
            (self._equal, 1 - p_higher - p_lower),
        )
        return sum(
            count * np.log(np.maximum(probability, 1e-300))
            for count, probability in outcomes
        )

    def estimate(self) -> np.ndarray:
        """Return the maximum likelihood estimate. The log-likelihood is concave, so bisection on its slope finds it."""
        low = np.zeros(len(self._largest))
        high = self._largest
        for _ in range(_SEARCH_STEPS):
            mid = (low + high) / 2
            epsilon = (high - low) / 1000
            is_increasing = self.log(mid + epsilon) > self.log(mid - epsilon)
            low = np.where(is_increasing, mid, low)
            high = np.where(is_increasing, high, mid)
        return (low + high) / 2

    def may_reach(self, threshold: float, deviations: float) -> np.ndarray:
        """Return a mask of pairs whose similarity could be at least ``threshold``.

        Uses a likelihood-ratio test at ``deviations`` standard deviations.
        """
        estimate = self.estimate()
        log_likelihood_ratio = self.log(estimate) - self.log(
            np.maximum(estimate, threshold)
        )
        return (self._largest >= threshold) & (
            2 * log_likelihood_ratio <= deviations**2
        )


def _higher_register_probability(exclusive_fraction: np.ndarray) -> np.ndarray:
    """Return the probability that a set has the higher register, given the fraction of the union unique to it."""
    return -np.log1p(-exclusive_fraction * (BASE - 1) / BASE) / np.log(BASE)
