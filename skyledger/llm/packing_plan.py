"""Build a sequence packing plan from a histogram of chunk lengths.

Implements the non-negative least squares histogram packing of Krell et al., "Efficient Sequence
Packing without Cross-contamination" (2021). Lengths are rounded into a few hundred bins. A pattern
is a combination of up to three bins that fills a sequence, and least squares finds each pattern's
repeat count. The counts are rounded, and each repeat uses actual lengths from its bins that add up
to a full sequence. Remaining chunks are packed with best-fit decreasing.

Sequences with the same layout are run-length encoded, so neither runtime nor plan size grows with
the corpus.
"""

import math
from bisect import bisect_left, insort
from collections.abc import Mapping
from itertools import product
from typing import NamedTuple

import numpy as np


class Slot(NamedTuple):
    """Placement of the chunks of one length with ranks in ``[first_rank, end_rank)``.

    Starting at ``first_sequence``, each sequence holds ``per_sequence`` consecutive chunks
    beginning at ``first_offset``.
    """

    length: int
    first_rank: int
    end_rank: int
    per_sequence: int
    first_sequence: int
    first_offset: int


class _SequenceRun(NamedTuple):
    """Consecutive sequences with the same layout."""

    room: int
    first: int
    size: int


def plan_slots(
    histogram: Mapping[int, int], capacity: int, max_bins: int = 512
) -> list[Slot]:
    """Return slots covering every chunk, given the chunk count for each length."""
    if not all(length and 0 < length <= capacity for length in histogram):
        raise ValueError(f"Every piece must have a length from 1 to {capacity}")
    bin_width = math.ceil(capacity / max_bins)
    n_bins = capacity // bin_width
    lengths_by_bin: list[list[int]] = [[] for _ in range(n_bins + 2)]
    for length in sorted(histogram):
        lengths_by_bin[(length + bin_width // 2) // bin_width].append(length)
    counts = np.array(
        [sum(map(histogram.get, lengths)) for lengths in lengths_by_bin[:-1]], float
    )

    patterns = enumerate_patterns(n_bins)
    # Weight residuals more heavily for long chunks, which are harder to place later.
    repeats = np.rint(
        fit_repeats(patterns, counts, np.sqrt(np.arange(n_bins + 1) / n_bins))
    )
    active_indices = sorted(
        np.flatnonzero(repeats), key=lambda pattern_idx: -repeats[pattern_idx]
    )

    def build_plan(max_gap: int) -> _PackingPlan:
        plan = _PackingPlan(histogram, capacity)
        for pattern_idx in active_indices:
            bins = [
                lengths_by_bin[bin_idx] for bin_idx in patterns[pattern_idx] if bin_idx
            ]
            plan.repeat(bins, int(repeats[pattern_idx]), max_gap)
        for length in sorted(histogram, reverse=True):
            plan.best_fit(length)
        return plan

    # Requiring exactly full sequences packs better unless the histogram has few distinct lengths.
    return min(
        build_plan(0), build_plan(capacity), key=lambda plan: plan.sequences
    ).slots


def enumerate_patterns(total: int) -> np.ndarray:
    """Return all triples ``a >= b >= c >= 0`` that sum to ``total``. Bin 0 means no chunk."""
    b, c = np.indices((total // 2 + 1, total // 3 + 1)).reshape(2, -1)
    a = total - b - c
    return np.column_stack([a, b, c])[(a >= b) & (b >= c)]


def fit_repeats(
    patterns: np.ndarray, counts: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Fit non-negative repeat counts that minimize weighted squared error against the bin counts.

    Uses the Lawson-Hanson active set method. It selects at most one pattern per bin, so rounding
    error is small. The inverse Gram matrix is updated as patterns enter and leave the active set.
    """
    target = counts * weights
    tolerance = 1e-7 * max(1.0, target.max())
    active = np.empty(0, int)
    repeats = np.empty(0)
    gram_inv = np.empty((0, 0))

    def matvec(indices: np.ndarray, coeffs: np.ndarray) -> np.ndarray:
        entry_coeffs = np.repeat(coeffs, patterns.shape[1])
        return (
            np.bincount(patterns[indices].ravel(), entry_coeffs, len(counts)) * weights
        )

    def rmatvec(vector: np.ndarray, indices: np.ndarray | slice) -> np.ndarray:
        return sum(
            (vector * weights)[bin_indices] for bin_indices in patterns[indices].T
        )

    for _ in range(10 * len(counts)):
        gradient = rmatvec(target - matvec(active, repeats), slice(None))
        gradient[active] = 0
        entering = gradient.argmax()
        column = matvec(np.array([entering]), np.ones(1))
        gram_column = rmatvec(column, active)
        border = np.append(gram_inv @ gram_column, -1.0)
        schur_complement = column @ column - gram_column @ border[:-1]
        if gradient[entering] <= tolerance or schur_complement <= 1e-10:
            break
        gram_inv = np.pad(gram_inv, (0, 1)) + np.outer(
            border, border / schur_complement
        )
        active = np.append(active, entering)
        repeats = np.append(repeats, 0.0)
        while (solution := gram_inv @ rmatvec(target, active)).min() < 0:
            # Step towards the unconstrained solution until a count hits 0, then drop that pattern.
            negative = np.flatnonzero(solution < 0)
            steps = repeats[negative] / (repeats[negative] - solution[negative])
            leaving = negative[steps.argmin()]
            repeats = np.delete(repeats + steps.min() * (solution - repeats), leaving)
            gram_inv -= np.outer(
                gram_inv[leaving], gram_inv[leaving] / gram_inv[leaving, leaving]
            )
            gram_inv = np.delete(np.delete(gram_inv, leaving, 0), leaving, 1)
            active = np.delete(active, leaving)
        repeats = solution
    return np.bincount(active, repeats, len(patterns))


class _PackingPlan:
    """Allocated slots, plus sequence runs sorted by remaining capacity."""

    def __init__(self, histogram: Mapping[int, int], capacity: int) -> None:
        self.slots: list[Slot] = []
        self._histogram = histogram
        self._capacity = capacity
        self._left = dict(histogram)
        self._runs: list[_SequenceRun] = []
        self.sequences = 0

    def repeat(self, bins: list[list[int]], repeats: int, max_gap: int) -> None:
        """Fill up to ``repeats`` sequences with one chunk from each bin, least padding first."""
        for lengths in sorted(product(*bins), key=sum, reverse=True):
            size = min(
                repeats,
                *(self._left[length] // lengths.count(length) for length in lengths),
            )
            if size and 0 <= self._capacity - sum(lengths) <= max_gap:
                run = self._new_run(size)
                for length in lengths:
                    run = self._place(run, length, 1)
                insort(self._runs, run)
                repeats -= size

    def best_fit(self, length: int) -> None:
        """Assign each remaining chunk of ``length`` to the fullest sequence that can hold it."""
        while remaining := self._left[length]:
            best_idx = bisect_left(self._runs, (length,))
            if best_idx < len(self._runs):
                run = self._runs.pop(best_idx)
            else:
                run = self._new_run(max(1, remaining // (self._capacity // length)))
            per_sequence = min(remaining, run.room // length)
            n_used = min(run.size, remaining // per_sequence)
            insort(
                self._runs, self._place(run._replace(size=n_used), length, per_sequence)
            )
            if n_used < run.size:
                insort(
                    self._runs,
                    _SequenceRun(run.room, run.first + n_used, run.size - n_used),
                )

    def _new_run(self, size: int) -> _SequenceRun:
        self.sequences += size
        return _SequenceRun(self._capacity, self.sequences - size, size)

    def _place(self, run: _SequenceRun, length: int, per_sequence: int) -> _SequenceRun:
        rank = self._histogram[length] - self._left[length]
        n_chunks = run.size * per_sequence
        offset = self._capacity - run.room
        self.slots.append(
            Slot(length, rank, rank + n_chunks, per_sequence, run.first, offset)
        )
        self._left[length] -= n_chunks
        return run._replace(room=run.room - length * per_sequence)
