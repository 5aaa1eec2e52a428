"""Word shingling and sketch comparison for near-duplicate detection."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ledgerfold.llm import ragged
from ledgerfold.llm.set_sketch import REGISTER_TYPE, JointLikelihood
from ledgerfold.llm.words import WordSpans, mix64, text_bytes

# Likelihood-ratio test cutoff in standard deviations. The false negative rate at the threshold is 1 in 50 million.
DEVIATIONS = 5.5


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate matching with locality-sensitive hashing (LSH).

    Two texts are linked as near-duplicates if their sets of ``shingle_words``-word shingles have a Jaccard similarity
    of at least ``min_percent`` percent.

    Sketches have enough bands of ``band_registers`` registers that a pair exactly at the threshold is missed with
    probability at most ``miss_chance``. This drops quickly above the threshold, to 2e-9 at 80% with the defaults.
    """

    shingle_words: int = 5
    min_percent: int = 75
    band_registers: int = 5
    miss_chance: float = 1e-6

    def __post_init__(self):
        if (
            min(self.shingle_words, self.band_registers) < 1
            or not 0 < self.min_percent <= 100
        ):
            raise ValueError(
                "Shingles and bands must not be empty, and the percentage must be from 1 to 100"
            )

    @property
    def bands(self) -> int:
        """The number of LSH bands per sketch."""
        p_band_mismatch = 1 - (self.min_percent / 100) ** self.band_registers
        return (
            math.ceil(math.log(self.miss_chance, p_band_mismatch))
            if p_band_mismatch
            else 1
        )

    @property
    def registers(self) -> int:
        """The number of registers per sketch."""
        return self.bands * self.band_registers

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes, after ASCII lowercasing.

        A text shorter than ``shingle_words`` yields one shingle of all its words. A text with no words yields none.
        """
        words = WordSpans(pc.ascii_lower(texts))
        offsets = ragged.sizes_to_offsets(
            np.maximum(words.counts - self.shingle_words + 1, words.counts > 0)
        )
        doc_indices = ragged.owners(offsets)
        starts = words.offsets[doc_indices] + ragged.local_indices(offsets)
        hashes = mix64(
            words.rolling_hashes(
                starts,
                np.minimum(starts + self.shingle_words, words.offsets[doc_indices + 1]),
            )
        )
        for shingles in np.split(hashes, offsets[1:-1]):
            shingles.sort()
        distinct_mask = ragged.run_starts(doc_indices, hashes)
        return np.split(
            hashes[distinct_mask],
            np.cumsum(ragged.segment_sums(distinct_mask, offsets)),
        )[:-1]

    def are_linked(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Check whether the exact Jaccard similarity of two shingle sets meets the threshold."""
        overlap = len(np.intersect1d(left, right, assume_unique=True))
        return overlap > 0 and 100 * overlap >= self.min_percent * (
            len(left) + len(right) - overlap
        )

    def may_be_linked(
        self,
        sketches: np.ndarray,
        sizes: np.ndarray,
        left: np.ndarray,
        right: np.ndarray,
    ) -> np.ndarray:
        """Return a mask of candidate row pairs that need exact verification, based on their sketches and set sizes."""
        threshold = self.min_percent / 100
        # By Hoeffding's inequality, this prefilter has a lower false negative rate than the likelihood-ratio test.
        min_matches = (
            threshold * self.registers
            - (DEVIATIONS + 1) * math.sqrt(self.registers) / 2
        )
        is_candidate = (
            np.count_nonzero(sketches[left] == sketches[right], axis=1) >= min_matches
        )
        left = left[is_candidate]
        right = right[is_candidate]
        likelihood = JointLikelihood(
            sketches[left], sketches[right], sizes[left], sizes[right]
        )
        is_candidate[is_candidate] = likelihood.may_reach(threshold, DEVIATIONS)
        return is_candidate

    def first_shared_band(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the index of the first matching band for each sketch pair. Each pair must share at least one band."""
        return (
            (left == right)
            .reshape(-1, self.bands, self.band_registers)
            .all(axis=2)
            .argmax(axis=1)
        )

    def read_sketches(self, serialized: pa.Array) -> np.ndarray:
        """Deserialize sketches from a binary column."""
        return text_bytes(serialized)[0].view(REGISTER_TYPE).reshape(-1, self.registers)
