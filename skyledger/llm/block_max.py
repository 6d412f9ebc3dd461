"""An inverted index for exact top-k inner product search over sparse, non-negative vectors.

Indexed rows are split into blocks, and each term's posting list stores its maximum weight per block
(Ding and Suel, 2011). These maxima give an upper bound on a query's score in each block. Blocks are
scored in descending order of upper bound, until no remaining block can reach the k-th best score.
"""

from typing import NamedTuple

import numpy as np

from skyledger.llm.arrays import parent_indices, concat_ranges, run_starts


class SparseRows(NamedTuple):
    """CSR matrix: row ``i`` has its distinct terms and weights at ``offsets[i]:offsets[i + 1]``."""

    terms: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    def row(self, index: int) -> tuple[np.ndarray, np.ndarray]:
        row_slice = slice(self.offsets[index], self.offsets[index + 1])
        return self.terms[row_slice], self.weights[row_slice]


class BlockMaxIndex:
    """Postings sorted by term and row. A *cell* holds the postings of one term in one block."""

    def __init__(self, rows: SparseRows, n_terms: int, block_size: int = 32) -> None:
        order = np.argsort(rows.terms, kind="stable")
        self._rows = parent_indices(rows.offsets)[order]
        self._weights = rows.weights[order]
        self._n_blocks = len(rows.offsets) // block_size + 1
        cell_keys = (
            rows.terms[order].astype(np.int64) * self._n_blocks
            + self._rows // block_size
        )
        self._cell_starts = run_starts(cell_keys)
        self._cell_sizes = np.diff(self._cell_starts, append=len(cell_keys))
        self._cell_maxima = np.maximum.reduceat(self._weights, self._cell_starts)
        cell_terms, self._cell_blocks = np.divmod(
            cell_keys[self._cell_starts], self._n_blocks
        )
        self._first_cells = np.searchsorted(cell_terms, np.arange(n_terms + 1))

    def search(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` positive-scoring rows and their scores. Ties go to earlier rows."""
        n_cells = self._first_cells[terms + 1] - self._first_cells[terms]
        cells = concat_ranges(self._first_cells[terms], n_cells)
        query_weights = np.repeat(weights, n_cells)
        blocks = self._cell_blocks[cells]
        upper_bounds = np.bincount(
            blocks, query_weights * self._cell_maxima[cells], self._n_blocks
        )
        pending = np.argsort(-upper_bounds)[: np.count_nonzero(upper_bounds)]
        rows = np.empty(0, np.int64)
        scores = np.empty(0)
        step = 4
        while len(pending):
            in_batch = np.zeros(self._n_blocks, bool)
            in_batch[pending[:step]] = True
            new_rows, new_scores = self._score(
                cells[in_batch[blocks]], query_weights[in_batch[blocks]]
            )
            rows = np.concatenate([rows, new_rows])
            scores = np.concatenate([scores, new_scores])
            top_k = np.lexsort((rows, -scores))[:k]
            rows = rows[top_k]
            scores = scores[top_k]
            pending = pending[step:]
            step = step * 4
            if len(rows) == k:
                pending = pending[upper_bounds[pending] >= scores[-1]]
        return rows, scores

    def _score(
        self, cells: np.ndarray, query_weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        sizes = self._cell_sizes[cells]
        postings = concat_ranges(self._cell_starts[cells], sizes)
        rows, inverse = np.unique(self._rows[postings], return_inverse=True)
        return rows, np.bincount(
            inverse, np.repeat(query_weights, sizes) * self._weights[postings]
        )
