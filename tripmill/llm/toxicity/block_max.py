"""Exact top-k cosine similarity search using a block-max inverted index (Ding and Suel, 2011).

Indexed vectors get sequential ids and are partitioned into blocks of consecutive ids. Each term's
posting list is split at the block boundaries into *runs*, and each run stores its maximum weight.
Summing these maxima gives an upper bound on the score of every vector in a block, so most blocks
can be pruned without being scored.
"""

from __future__ import annotations

import numpy as np

from tripmill.llm.arrays import find_segment_indices, concat_ranges, run_offsets
from tripmill.llm.toxicity.terms import SparseVectors

# Round scores so that floating-point summation order cannot affect tie-breaking.
_ROUNDING_DIGITS = 9


class BlockMaxIndex:
    """Inverted index over unit vectors. Pruning works best when similar vectors are adjacent."""

    def __init__(
        self, vectors: SparseVectors, n_terms: int, block_size: int = 32
    ) -> None:
        term_order = np.argsort(vectors.terms, kind="stable")
        terms = vectors.terms[term_order]
        blocks, self._places = np.divmod(
            find_segment_indices(vectors.offsets, term_order), block_size
        )
        self._weights = vectors.weights[term_order]
        self._block_size = block_size
        self._run_offsets = run_offsets(terms, blocks)
        starts = self._run_offsets[:-1]
        self._run_blocks = blocks[starts]
        self._run_maxima = np.maximum.reduceat(self._weights, starts)
        self._term_runs = np.searchsorted(terms[starts], np.arange(n_terms + 1))

    def nearest(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and cosine similarities of the top ``k`` vectors sharing a query term.

        Results are sorted by descending similarity, with ties broken by lowest id.
        """
        n_runs = self._term_runs[terms + 1] - self._term_runs[terms]
        runs = concat_ranges(self._term_runs[terms], n_runs)
        weights = np.repeat(weights, n_runs)
        blocks = self._run_blocks[runs]
        upper_bounds = np.bincount(blocks, weights * self._run_maxima[runs]).round(
            _ROUNDING_DIGITS
        )
        pending_blocks = np.argsort(-upper_bounds, kind="stable")[
            : np.count_nonzero(upper_bounds)
        ]
        ids, cosines = np.empty(0, np.int64), np.empty(0)
        batch_size = 4
        while len(pending_blocks):
            batch_blocks = pending_blocks[:batch_size]
            pending_blocks = pending_blocks[batch_size:]
            slots = np.full(len(upper_bounds), -1)
            slots[batch_blocks] = np.arange(len(batch_blocks))
            in_batch = np.flatnonzero(slots[blocks] >= 0)
            scores = self._scores(
                runs[in_batch], weights[in_batch], slots[blocks[in_batch]]
            )
            hits = np.flatnonzero(
                scores >= cosines[-1] if len(cosines) == k else scores
            )
            hit_ids = (
                batch_blocks[hits // self._block_size] * self._block_size
                + hits % self._block_size
            )
            ids = np.append(ids, hit_ids)
            cosines = np.append(cosines, scores[hits])
            top_k = np.lexsort([ids, -cosines])[:k]
            ids, cosines = ids[top_k], cosines[top_k]
            if len(top_k) == k:
                margins = upper_bounds[pending_blocks] - cosines[-1]
                wins_ties = pending_blocks * self._block_size < ids[-1]
                pending_blocks = pending_blocks[
                    (margins > 0) | ((margins == 0) & wins_ties)
                ]
            batch_size *= 8
        return ids, cosines

    def _scores(
        self, runs: np.ndarray, weights: np.ndarray, slots: np.ndarray
    ) -> np.ndarray:
        """Compute exact scores for the selected blocks, concatenated in ``slots`` order."""
        starts = self._run_offsets[runs]
        sizes = self._run_offsets[runs + 1] - starts
        postings = concat_ranges(starts, sizes)
        score_indices = (
            np.repeat(slots * self._block_size, sizes) + self._places[postings]
        )
        products = np.repeat(weights, sizes) * self._weights[postings]
        return np.bincount(score_indices, products).round(_ROUNDING_DIGITS)
