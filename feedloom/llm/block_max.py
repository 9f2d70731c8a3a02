"""Exact nearest-neighbour search over non-negative sparse vectors, using a block-max inverted index.

Examples are grouped into blocks, and each posting list stores its maximum weight per block. These maxima give an upper
bound on the score of any example in a block. A query visits blocks in descending order of upper bound and stops at the
first that can't improve its top k (Ding and Suel, "Faster top-k document retrieval using block-max indexes", 2011).

Pruning is ineffective for queries with many terms. These queries, and any still unresolved after a few blocks, fall
back to an exhaustive scan of their posting lists, with the longest lists scored by matrix multiplication. That product
is computed in single precision, then recomputed exactly for every candidate within the rounding error of the top k.
"""

from collections.abc import Iterator
from functools import cached_property
from typing import NamedTuple

import numpy as np

from feedloom.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    row_slices,
    row_sums,
    take_rows,
)

BLOCK_EXAMPLES = 64
NO_NEIGHBOUR = -1

_MAX_QUERY_TERMS_PER_BATCH = 8192
_MAX_SCORES_PER_BATCH = 1_000_000
_MAX_POSTINGS_AND_SUMS_PER_BATCH = 250_000
_PAGE_POSTINGS = 16

# These thresholds only select the search strategy; both strategies are exact.
_PRUNING_TERM_THRESHOLD = 32
_BLOCK_VISIT_THRESHOLD = 8
_DENSITY_THRESHOLD = 1 / 12


class SparseVectors(NamedTuple):
    terms: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    def take(self, rows: np.ndarray) -> "SparseVectors":
        indices, offsets = take_rows(self.offsets, rows)
        return SparseVectors(self.terms[indices], self.weights[indices], offsets)


class BlockMaxIndex:
    """Inverted index that stores only non-empty (term, block) segments, so it stays small for any vocabulary size.

    Weights keep their input dtype, and positions use the smallest dtype that fits.
    """

    def __init__(
        self, examples: SparseVectors, term_count: int, block_size: int = BLOCK_EXAMPLES
    ):
        # Group examples by their highest-weighted term to keep the upper bounds of all other blocks low.
        non_empty = np.flatnonzero(np.diff(examples.offsets))
        maxima = np.maximum.reduceat(examples.weights, examples.offsets[non_empty])
        max_indices = np.flatnonzero(
            examples.weights == maxima.repeat(np.diff(examples.offsets)[non_empty])
        )
        row_argmax = max_indices[max_indices.searchsorted(examples.offsets[non_empty])]
        order = non_empty[
            np.lexsort((-examples.weights[row_argmax], examples.terms[row_argmax]))
        ]
        self._width = block_size
        self._blocks = -(-len(order) // block_size)
        self._examples = np.full((self._blocks, block_size), NO_NEIGHBOUR)
        self._examples.flat[: len(order)] = order

        postings = examples.take(order)
        slots = _downcast_indices(np.arange(len(order))).repeat(
            np.diff(postings.offsets)
        )
        self._key_type = np.min_scalar_type(
            -1 - (term_count + 1) * max(1, self._blocks)
        )
        keys = postings.terms.astype(self._key_type) * self._blocks
        keys += (
            (np.arange(len(order)) // block_size)
            .astype(self._key_type)
            .repeat(np.diff(postings.offsets))
        )
        key_order = np.argsort(keys, kind="stable")
        self._seats = slots[key_order]
        self._weights = postings.weights[key_order]
        keys = keys[key_order]
        del postings, key_order
        starts = np.flatnonzero(np.diff(keys, prepend=self._key_type.type(-1)))
        self._stretches = keys[starts]
        self._stretch_offsets = _downcast_indices(np.append(starts, len(slots)))
        self._maxima = np.maximum.reduceat(self._weights, starts)
        term_start_keys = np.arange(term_count + 1, dtype=self._key_type) * self._blocks
        self._list_offsets = _downcast_indices(
            self._stretches.searchsorted(term_start_keys)
        )
        padding = (0, -len(slots) % _PAGE_POSTINGS)
        self._seats, self._weights = np.pad(self._seats, padding), np.pad(
            self._weights, padding
        )

    def search(
        self, queries: SparseVectors, count: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's top `count` examples by dot product, in descending order, and their scores.

        Examples that share no term with the query are excluded; results are padded with `NO_NEIGHBOUR` and 0. Ties are
        broken by index order, so a query's result doesn't depend on the other queries.
        """
        lengths = np.diff(queries.offsets)
        top_ids = np.full((len(lengths), count), NO_NEIGHBOUR)
        top_scores = np.zeros((len(lengths), count))
        if not self._blocks:
            return top_ids, top_scores
        needs_full_scan = lengths > _PRUNING_TERM_THRESHOLD
        short_queries = np.flatnonzero((lengths > 0) & ~needs_full_scan)
        for batch in row_slices(
            lengths_to_offsets(lengths[short_queries]), _MAX_QUERY_TERMS_PER_BATCH
        ):
            rows = short_queries[batch]
            top_ids[rows], top_scores[rows], unresolved = self._search_some(
                queries.take(rows), count
            )
            needs_full_scan[rows[unresolved]] = True
        rows = np.flatnonzero(needs_full_scan)
        examples = self._examples.ravel()
        for row, (candidates, scores) in zip(
            rows, self._score_all(queries, rows, count)
        ):
            top_k = (-scores).argsort(kind="stable")[:count]
            top_ids[row, : len(top_k)], top_scores[row, : len(top_k)] = (
                examples[candidates[top_k]],
                scores[top_k],
            )
        return top_ids, top_scores

    def _search_some(
        self, queries: SparseVectors, count: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Search each query's highest-bound blocks. Return neighbours, scores and the queries still unresolved."""
        bounds = self._bounds(queries)
        top_ids = np.full((len(bounds), count), NO_NEIGHBOUR)
        top_scores = np.zeros((len(bounds), count))
        active = np.arange(len(bounds))
        for num_visited, next_blocks in enumerate(
            np.argsort(-bounds, axis=1, kind="stable").T
        ):
            active = active[
                bounds[active, next_blocks[active]] > top_scores[active, -1]
            ]
            if not active.size or num_visited == _BLOCK_VISIT_THRESHOLD:
                return top_ids, top_scores, active
            blocks = next_blocks[active]
            scores = np.hstack(
                [top_scores[active], self._score_blocks(queries.take(active), blocks)]
            )
            candidates = np.hstack([top_ids[active], self._examples[blocks]])
            top_k = np.argsort(-scores, axis=1, kind="stable")[:, :count]
            top_ids[active], top_scores[active] = (
                np.take_along_axis(arr, top_k, 1) for arr in (candidates, scores)
            )
        return top_ids, top_scores, active[:0]

    def _bounds(self, queries: SparseVectors) -> np.ndarray:
        """Return the upper bound on each query's score in each block."""
        segments, offsets = take_rows(self._list_offsets, queries.terms)
        term_idx = offsets_to_row_indices(offsets)
        num_queries = len(queries.offsets) - 1
        bins = (
            offsets_to_row_indices(queries.offsets)[term_idx] * self._blocks
            + self._stretches[segments] % self._blocks
        )
        products = queries.weights[term_idx] * self._maxima[segments]
        return np.bincount(bins, products, num_queries * self._blocks).reshape(
            num_queries, self._blocks
        )

    def _score_blocks(self, queries: SparseVectors, blocks: np.ndarray) -> np.ndarray:
        """Score each query against the examples in its block, reading only that block's posting list segments."""
        query_idx = offsets_to_row_indices(queries.offsets)
        keys = queries.terms.astype(self._key_type) * self._blocks + blocks[
            query_idx
        ].astype(self._key_type)
        starts, ends = (
            self._stretch_offsets[self._stretches.searchsorted(keys, side)]
            for side in ("left", "right")
        )
        postings = concat_ranges(starts, ends - starts)
        term_idx = offsets_to_row_indices(lengths_to_offsets(ends - starts))
        bins = query_idx[term_idx] * self._width + self._seats[postings] % self._width
        products = queries.weights[term_idx] * self._weights[postings]
        return np.bincount(bins, products, len(blocks) * self._width).reshape(
            len(blocks), self._width
        )

    def _score_all(
        self, queries: SparseVectors, rows: np.ndarray, count: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """For each query in `rows`, yield its top-`count` candidate slots, in index order, and their exact scores."""
        list_starts, dense_columns, rounded, residuals = self._whole_lists
        # Weights are non-negative, so the relative rounding error of a sum is bounded.
        margin = 1 - 2 * (rounded.shape[1] + 4) * float(np.finfo(np.float32).eps)
        batch_size = max(1, _MAX_SCORES_PER_BATCH // max(rounded.shape))
        for batch_start in range(0, len(rows), batch_size):
            terms, weights, offsets = queries.take(
                rows[batch_start : batch_start + batch_size]
            )
            columns = dense_columns.take(terms)
            starts = list_starts.take(terms).astype(np.int64)
            lengths = list_starts.take(terms + 1) - starts
            dense = np.flatnonzero(columns >= 0)
            sparse = np.flatnonzero((columns < 0) & (lengths > 0))
            query_matrix = np.zeros((len(offsets) - 1, rounded.shape[1]))
            query_matrix[
                offsets_to_row_indices(dense.searchsorted(offsets)), columns[dense]
            ] = weights[dense]
            dense_approx = query_matrix.astype(np.float32) @ rounded.T
            batches = self._score_lists(
                starts[sparse],
                lengths[sparse],
                weights[sparse],
                sparse.searchsorted(offsets),
            )
            for batch, scores in batches:
                approx = dense_approx[batch] + scores.astype(np.float32)
                # Each column's maximum comes from a distinct example, so at least `count` examples reach the cutoff.
                maxima = (
                    approx.reshape(-1, self._blocks, self._width).max(axis=1)
                    if count <= self._width
                    else approx
                )
                cutoffs = (
                    np.partition(maxima, -count)[:, -count, None]
                    if count <= maxima.shape[1]
                    else 0
                )
                for query, sparse_scores, is_candidate in zip(
                    query_matrix[batch], scores, approx > cutoffs * margin
                ):
                    slots = is_candidate.nonzero()[0]
                    dense_scores = rounded.take(slots, axis=0).dot(
                        query
                    ) + residuals.take(slots, axis=0).dot(query)
                    yield slots, sparse_scores[slots] + dense_scores

    def _score_lists(
        self,
        starts: np.ndarray,
        lengths: np.ndarray,
        weights: np.ndarray,
        offsets: np.ndarray,
    ) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield query batches and their scores for every slot. `offsets` groups the posting lists by query.

        Postings are copied in whole pages. Postings from other lists on a list's first and last page get weight 0.
        """
        slot_pages, weight_pages = (
            values.reshape(-1, _PAGE_POSTINGS)
            for values in (self._seats, self._weights)
        )
        left_pad = starts % _PAGE_POSTINGS
        right_pad = -(starts + lengths) % _PAGE_POSTINGS
        first_pages = starts // _PAGE_POSTINGS
        page_counts = (left_pad + lengths + right_pad) // _PAGE_POSTINGS
        spans = np.column_stack([left_pad, lengths, right_pad])
        factors = np.zeros((len(starts), 3))
        factors[:, 1] = weights
        padded_sizes = row_sums(page_counts, offsets) * _PAGE_POSTINGS
        for batch in row_slices(
            lengths_to_offsets(padded_sizes + self._examples.size),
            _MAX_POSTINGS_AND_SUMS_PER_BATCH,
        ):
            lists = slice(offsets[batch.start], offsets[batch.stop])
            pages = concat_ranges(first_pages[lists], page_counts[lists])
            slots = slot_pages.take(pages, axis=0).ravel()
            products = factors[lists].repeat(spans[lists].ravel())
            products *= weight_pages.take(pages, axis=0).ravel()
            scores = np.zeros((batch.stop - batch.start, self._examples.size))
            bounds = lengths_to_offsets(padded_sizes[batch]).tolist()
            for query_scores, query_slice in zip(
                scores, map(slice, bounds, bounds[1:])
            ):
                np.add.at(query_scores, slots[query_slice], products[query_slice])
            yield batch, scores

    @cached_property
    def _whole_lists(self) -> tuple[np.ndarray, ...]:
        """Each term's posting offset and dense column (-1 if sparse), and the dense posting lists as two matrices.

        The first matrix holds the weights in single precision, and the second holds the rounding residuals.
        """
        starts = self._stretch_offsets[self._list_offsets]
        is_dense = np.diff(starts) >= _DENSITY_THRESHOLD * self._examples.size
        rounded = np.zeros((self._examples.size, is_dense.sum()), np.float32)
        residuals = np.zeros(
            rounded.shape, np.int8 if self._weights.dtype == np.int32 else float
        )
        for column, list_slice in enumerate(
            map(slice, starts[:-1][is_dense], starts[1:][is_dense])
        ):
            slots = self._seats[list_slice]
            weights = self._weights[list_slice]
            rounded[slots, column], residuals[slots, column] = (
                weights,
                weights - weights.astype(np.float32),
            )
        return (
            starts,
            _downcast_indices(
                np.where(is_dense, np.cumsum(is_dense, dtype=np.int32) - 1, -1)
            ),
            rounded,
            residuals,
        )


def _downcast_indices(indices: np.ndarray) -> np.ndarray:
    """Cast `indices` to the smallest signed dtype that fits. All values must be at least -1."""
    return indices.astype(np.min_scalar_type(-1 - int(indices.max(initial=0))))
