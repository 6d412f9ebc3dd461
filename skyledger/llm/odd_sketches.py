"""Shingle sets, their MinHash samples, and the odd sketches that those are folded into.

An odd sketch (Mitzenmacher, Pagh and Pham, 2014) flips one bit per MinHash sample. Samples that two
sets share cancel in the XOR of their sketches, so its population count reflects only the few that
differ. That makes 64 bytes nearly as precise about a high similarity as the 2 KB of samples.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from skyledger.llm.arrays import (
    list_sums,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    runs,
)
from skyledger.llm.words import hash_words, split_words

NUM_PERMUTATIONS = 512
SKETCH_BITS = 512
SKETCH_WORDS = SKETCH_BITS // 64

_MULTIPLIERS = mix64(np.arange(NUM_PERMUTATIONS)).astype(np.uint32) | np.uint32(1)
_CACHED_SHINGLES = 1 << 16


class ShingleSets(NamedTuple):
    """Text ``i`` has the sorted, distinct 64-bit shingle hashes ``offsets[i]:offsets[i + 1]``."""

    hashes: np.ndarray
    offsets: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def of(self, text: int) -> np.ndarray:
        return self.hashes[self.offsets[text] : self.offsets[text + 1]]

    def fingerprints(self) -> list[bytes]:
        """128 bits per set, equal for equal sets."""
        once = mix64(self.hashes)
        halves = [list_sums(values, self.offsets) for values in (once, mix64(once))]
        return [row.tobytes() for row in np.column_stack(halves)]


@dataclass(frozen=True)
class SimilarityConfig:
    """Which texts are near duplicates, and how surely they must be found.

    Bands and sketch each miss a pair right at ``threshold`` with a chance of at most ``miss``, and
    more similar pairs far less often.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    miss: float = 1e-6
    max_bands: int = 48

    def __post_init__(self) -> None:
        if not 0 < self.threshold < 1 or self._bands_needed(1) > self.max_bands:
            raise ValueError(
                "The threshold must be below 1, and high enough for max_bands"
            )

    @cached_property
    def banding(self) -> tuple[int, int]:
        """The number of bands and the samples in each: as selective as the miss rate allows."""
        options = ((self._bands_needed(rows), rows) for rows in range(32, 0, -1))
        return next(
            (b, r)
            for b, r in options
            if b <= self.max_bands and b * r <= NUM_PERMUTATIONS
        )

    @cached_property
    def max_distance(self) -> int:
        """The most bits in which the sketches of a pair at the threshold can be expected to differ.

        Each sample differs with probability ``1 - threshold``, and then flips two random bits.
        """
        odd = np.arange(SKETCH_BITS + 1) / SKETCH_BITS

        def flip(chances: np.ndarray) -> np.ndarray:
            return np.roll(chances * (1 - odd), 1) + np.roll(chances * odd, -1)

        chances = (odd == 0).astype(float)
        for _ in range(NUM_PERMUTATIONS):
            chances = self.threshold * chances + (1 - self.threshold) * flip(
                flip(chances)
            )
        return int(np.searchsorted(np.cumsum(chances), 1 - self.miss))

    def reached(self, shared, union):
        """Whether ``shared / union`` reaches the threshold, exactly. Takes arrays or columns."""
        ratio = Fraction(self.threshold).limit_denominator(10**6)
        return shared * ratio.denominator >= union * ratio.numerator

    def _bands_needed(self, rows: int) -> int:
        return math.ceil(math.log(self.miss) / math.log1p(-(self.threshold**rows)))


def shingle_sets(texts: pa.Array, width: int) -> ShingleSets:
    """Each text's runs of ``width`` words; all its words as one if fewer; nothing without words."""
    words = split_words(texts)
    n_words = np.diff(words.offsets)
    bounds = lengths_to_offsets(n_words + width)
    padded = np.zeros(bounds[-1] + width, np.uint64)
    padded[concat_ranges(bounds[:-1], n_words)] = hash_words(words.vocabulary)[
        words.codes
    ]
    windows = np.zeros(bounds[-1], np.uint64)
    for place, factor in enumerate(mix64(np.arange(width)) | np.uint64(1)):
        windows += padded[place : place + len(windows)] * factor

    counts = np.maximum(n_words - width + 1, n_words > 0)
    hashes = windows[concat_ranges(bounds[:-1], counts)]
    offsets = lengths_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    distinct = hashes != np.roll(hashes, 1)
    distinct[offsets[:-1][counts > 0]] = True
    return ShingleSets(hashes[distinct], lengths_to_offsets(distinct)[offsets])


def minhash_signatures(sets: ShingleSets) -> np.ndarray:
    """A row of samples per set, each hashed with its number. Two sets agree in a share of them."""
    minima = np.zeros((NUM_PERMUTATIONS, len(sets.sizes)), np.uint32)
    values = (sets.hashes >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
    filled = np.flatnonzero(sets.sizes)
    for _, part in runs(sets.offsets[filled] // _CACHED_SHINGLES):
        texts = filled[part]
        chunk = values[sets.offsets[texts[0]] : sets.offsets[texts[-1] + 1]]
        starts = sets.offsets[texts] - sets.offsets[texts[0]]
        permuted = np.empty_like(chunk)
        for sample, multiplier in enumerate(_MULTIPLIERS):
            np.multiply(chunk, multiplier, out=permuted)
            minima[sample, texts] = np.minimum.reduceat(permuted, starts)
    return mix64(minima.T + (np.arange(NUM_PERMUTATIONS) << 32))


def band_keys(samples: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One key per set and band, equal where all samples of the band are."""
    return (
        samples[:, : bands * rows].reshape(-1, bands, rows).sum(axis=2).astype(np.int64)
    )


def build_odd_sketches(samples: np.ndarray) -> np.ndarray:
    """The odd sketch of each row of samples, as 64-bit words."""
    bits = (samples % np.uint64(SKETCH_BITS)).astype(np.int64)
    bits += np.arange(len(samples))[:, None] * SKETCH_BITS
    odd = np.bincount(bits.ravel(), minlength=len(samples) * SKETCH_BITS) & 1
    return np.packbits(odd).view(np.int64).reshape(-1, SKETCH_WORDS)


def sketch_distances(sketch: np.ndarray, others: np.ndarray) -> np.ndarray:
    """The number of bits in which a sketch differs from each other one."""
    return np.bitwise_count((sketch ^ others).view(np.uint64)).sum(
        axis=1, dtype=np.int64
    )


def estimate_similarity(distance: np.ndarray) -> np.ndarray:
    """The Jaccard similarity that a distance between two sketches suggests."""
    even = np.maximum(1 - 2 * distance / SKETCH_BITS, 1 / SKETCH_BITS)
    return np.maximum(0.0, 1 + SKETCH_BITS / (4 * NUM_PERMUTATIONS) * np.log(even))
