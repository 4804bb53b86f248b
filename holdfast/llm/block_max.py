"""Exact top-k search by dot product in a block-max inverted index (Ding and Suel, 2011)."""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np

from holdfast.llm.batches import lengths_to_offsets
from holdfast.llm.ordinal import SparseRows

Vector = Mapping[int, float]
Matches = tuple[np.ndarray, np.ndarray]

# Tuning parameters: these affect speed and memory usage, not results.
_COMMON_TERM_FRACTION = 0.06
_QUERY_BATCH_SIZE = 128


class BlockMaxIndex:
    """Inverted index of sparse non-negative vectors. Long posting lists are split into blocks with a max weight each.

    The short posting lists of rare terms are always scanned in full. `SparseRows` input must be sorted by row.
    Block pruning is most effective when similar vectors are adjacent in the input.
    """

    def __init__(
        self,
        vectors: Sequence[Vector] | SparseRows,
        n_terms: int,
        block_size: int = 256,
    ):
        entries, terms, weights, n_entries = (
            vectors if isinstance(vectors, SparseRows) else _to_sparse_rows(vectors)
        )
        order = np.argsort(terms, kind="stable")
        lengths = np.bincount(terms, minlength=n_terms)
        self._starts = lengths_to_offsets(lengths)
        self._entries = entries[order]
        self._weights = weights[order]
        common_terms = np.flatnonzero(lengths > _COMMON_TERM_FRACTION * n_entries)
        self._slots = np.full(n_terms, -1, np.int32)
        self._slots[common_terms] = np.arange(len(common_terms))
        self._blocks = np.zeros(
            (-(-n_entries // block_size), len(common_terms), block_size)
        )
        for slot, term in enumerate(common_terms):
            postings = slice(self._starts[term], self._starts[term + 1])
            self._blocks[
                self._entries[postings] // block_size,
                slot,
                self._entries[postings] % block_size,
            ] = self._weights[postings]
        self._maxima = self._blocks.max(axis=2).T

    def search(self, query: Vector, k: int) -> Matches:
        """Return the top-k entries by positive dot product and their scores (12 decimals). Lower indices win ties."""
        return next(self.search_all(_to_sparse_rows([query]), k))

    def search_all(
        self, queries: SparseRows, k: int, min_score: float = 0.0
    ) -> Iterator[Matches]:
        """Yield the `search` result for each query, limited to scores of at least `min_score`.

        A block is scored only for queries whose upper bound in that block reaches a lower bound on the k-th best score.
        """
        n_blocks, n_common, block_size = self._blocks.shape
        offsets = lengths_to_offsets(
            np.bincount(queries.rows, minlength=queries.n_rows)
        )
        score_buffer = np.empty(
            (min(_QUERY_BATCH_SIZE, queries.n_rows), n_blocks, block_size)
        )
        for batch_start in range(0, queries.n_rows, _QUERY_BATCH_SIZE):
            batch_size = min(_QUERY_BATCH_SIZE, queries.n_rows - batch_start)
            scores = score_buffer[:batch_size]
            common_weights = np.zeros((batch_size, n_common))
            for i in range(batch_size):
                query_slice = slice(
                    offsets[batch_start + i], offsets[batch_start + i + 1]
                )
                terms = queries.columns[query_slice]
                weights = queries.values[query_slice]
                slots = self._slots[terms]
                is_rare = slots < 0
                common_weights[i, slots[~is_rare]] = weights[~is_rare]
                scores[i] = self._products(terms[is_rare], weights[is_rare])
            block_max_scores = scores.max(axis=2)
            is_candidate = (
                block_max_scores + common_weights @ self._maxima
                >= _pruning_threshold(block_max_scores, k, min_score)[:, None]
            )
            for block in range(n_blocks):
                active_queries = (
                    slice(None)
                    if is_candidate[:, block].all()
                    else is_candidate[:, block]
                )
                scores[active_queries, block] += (
                    common_weights[active_queries] @ self._blocks[block]
                )
            for query_scores, threshold in zip(
                scores.reshape(batch_size, -1),
                _pruning_threshold(scores.max(axis=2), k, min_score),
            ):
                entries = np.flatnonzero(query_scores > threshold)
                entry_scores = query_scores[entries].round(12)
                top_k = np.argsort(-entry_scores, kind="stable")[:k]
                yield entries[top_k], entry_scores[top_k]

    def _products(self, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Compute each entry's partial dot product over `terms`, with shape (n_blocks, block_size)."""
        n_blocks, _, block_size = self._blocks.shape
        stops = self._starts[terms + 1]
        lengths = stops - self._starts[terms]
        posting_indices = np.repeat(stops - np.cumsum(lengths), lengths)
        posting_indices += np.arange(len(posting_indices))
        contributions = np.repeat(weights, lengths)
        contributions *= self._weights.take(posting_indices)
        return np.bincount(
            self._entries.take(posting_indices), contributions, n_blocks * block_size
        ).reshape(n_blocks, block_size)


def _pruning_threshold(
    block_max_scores: np.ndarray, k: int, min_score: float
) -> np.ndarray:
    """Return a per-query threshold just below the greater of `min_score` and the k-th highest block maximum."""
    kth_score = (
        np.partition(block_max_scores, -k, axis=1)[:, -k]
        if k <= block_max_scores.shape[1]
        else np.zeros(len(block_max_scores))
    )
    return np.maximum(np.maximum(kth_score, min_score) - 1e-9, 0)


def _to_sparse_rows(vectors: Sequence[Vector]) -> SparseRows:
    rows = np.array(
        [row for row, vector in enumerate(vectors) for _ in vector], np.int32
    )
    terms = np.array([term for vector in vectors for term in vector], np.int32)
    weights = np.array(
        [weight for vector in vectors for weight in vector.values()], np.float64
    )
    return SparseRows(rows, terms, weights, len(vectors))
