"""Word shingling, MinHash signatures and Bayesian pruning of candidate pairs.

Pruning uses BayesLSH-Lite (Satuluri and Parthasarathy, "Bayesian locality sensitive hashing for
fast similarity search", 2012).
"""

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from talkshelf.llm.arrays import offsets, concat_ranges, mix64
from talkshelf.llm.words import TokenizedTexts

# MinHash values are truncated to 16 bits, so a band of four packs into one 64-bit integer.
HASHES_PER_BAND = 4

# Number of bands compared between successive checks of the posterior.
BANDS_PER_STEP = 4


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate settings. Texts match if their shingles' Jaccard index is at least ``threshold``.

    A shingle is ``shingle_words`` consecutive words, or all words of a shorter text. ``tolerance``
    bounds the probability that a pair at the threshold shares no band. A candidate pair is also
    pruned when its posterior probability of reaching the threshold falls below ``tolerance``.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    fold_case: bool = True
    tolerance: float = 1e-7

    def __post_init__(self) -> None:
        if not (0 < self.threshold < 1 and 0 < self.tolerance < 1):
            raise ValueError("threshold and tolerance must lie between 0 and 1")
        if self.shingle_words < 1:
            raise ValueError("a shingle must have at least one word")

    @cached_property
    def bands(self) -> int:
        """The number of LSH bands in a signature."""
        min_bands = math.log(self.tolerance) / math.log1p(
            -(self.threshold**HASHES_PER_BAND)
        )
        return BANDS_PER_STEP * math.ceil(min_bands / BANDS_PER_STEP)

    @cached_property
    def least_matches(self) -> list[int]:
        """The minimum number of matching hashes a pair needs after each step to avoid pruning.

        With a uniform prior, m matches among n hashes give the posterior Beta(m + 1, n - m + 1).
        Its mass above the threshold t is the probability that Binomial(n + 1, t) is at most m.
        """
        min_matches = []
        for bands_compared in range(BANDS_PER_STEP, self.bands + 1, BANDS_PER_STEP):
            trials = bands_compared * HASHES_PER_BAND + 1
            m = np.arange(trials + 1)
            log_factorial = np.cumsum(np.log(np.maximum(m, 1)))
            log_binom = log_factorial[-1] - log_factorial - log_factorial[::-1]
            log_prob = m * math.log(self.threshold) + (trials - m) * math.log1p(
                -self.threshold
            )
            posterior = np.cumsum(np.exp(log_binom + log_prob))
            min_matches.append(int(np.searchsorted(posterior, self.tolerance)))
        return min_matches

    def shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of 64-bit shingle hashes and each text's offset into it."""
        words = TokenizedTexts(pc.utf8_lower(texts) if self.fold_case else texts)
        counts = np.maximum(words.counts - self.shingle_words + 1, words.counts > 0)
        return words.grams(self.shingle_words)[
            concat_ranges(words.firsts, counts), 0
        ], offsets(counts)

    def signatures(self, texts: pa.Array) -> np.ndarray:
        """Compute one row of MinHash bands per text. Every text must contain at least one word."""
        hashes, text_offsets = self.shingles(texts)
        hashes = hashes.astype(np.uint32)
        seeds = np.arange(1, self.bands * HASHES_PER_BAND + 1, dtype=np.uint64)
        minhashes = np.empty((len(texts), len(seeds)), np.uint16)
        for column, multiplier in enumerate(mix64(seeds).astype(np.uint32) | 1):
            minhashes[:, column] = np.minimum.reduceat(
                hashes * multiplier, text_offsets[:-1]
            )
        return minhashes.view(np.int64)

    def plausible(
        self,
        signatures: np.ndarray,
        left: np.ndarray,
        right: np.ndarray,
        band: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Filter row pairs that collided in ``band`` to those that could plausibly reach the threshold.

        A pair that also collides in an earlier band is handled there, so it is verified only once.
        """
        matches = np.zeros(len(left), np.int64)
        for step, min_matches in enumerate(self.least_matches):
            band_ids = np.arange(step * BANDS_PER_STEP, (step + 1) * BANDS_PER_STEP)
            bands = signatures[:, band_ids[0] : band_ids[-1] + 1]
            difference = np.ascontiguousarray(bands[left] ^ bands[right])
            matches = matches + np.count_nonzero(
                difference.view(np.uint16) == 0, axis=1
            )
            collided_earlier = ((difference == 0) & (band_ids < band[:, None])).any(
                axis=1
            )
            keep_idx = np.flatnonzero((matches >= min_matches) & ~collided_earlier)
            left = left[keep_idx]
            right = right[keep_idx]
            band = band[keep_idx]
            matches = matches[keep_idx]
        return left, right

    def reached(self, first: np.ndarray, second: np.ndarray) -> bool:
        """Return whether two shingle sets, given as sorted arrays, meet the Jaccard threshold."""
        overlap = np.count_nonzero(
            second.take(second.searchsorted(first), mode="clip") == first
        )
        return overlap / (len(first) + len(second) - overlap) >= self.threshold
