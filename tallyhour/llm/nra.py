"""Top-k retrieval over sorted posting lists with the No Random Access algorithm (Fagin, Lotem and Naor, 2001).

Lists are only read sequentially. A document's lower bound is the sum of its values read so far, and its upper
bound adds the next value of every list in which it has not yet been seen.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from tallyhour.llm.batches import concat_ranges

# The batch size grows geometrically each round, which keeps the total bookkeeping overhead small.
_FIRST_READ, _GROWTH = 32, 4


class Postings(NamedTuple):
    """Concatenated posting lists. Each has unique document ids below ``n_docs`` and descending ``impacts``."""

    n_docs: int
    docs: np.ndarray
    impacts: np.ndarray


class Ranking(NamedTuple):
    docs: np.ndarray
    scores: np.ndarray
    n_read: int


def top_k_documents(
    postings: Postings,
    starts: np.ndarray,
    stops: np.ndarray,
    weights: np.ndarray,
    k: int,
    min_score: int = 1,
) -> Ranking:
    """Return the top ``k`` documents by weighted sum over the lists from ``starts`` to ``stops``, highest first.

    Scores below ``min_score`` are excluded, and ties go to the smaller document id. Reading continues until no
    other document can enter the top ``k`` and the bounds of every result have converged to its exact score.
    """
    partial_scores = np.zeros(postings.n_docs, np.int64)
    # Documents not yet seen in any list are also candidates, with a lower bound of 0.
    candidates = np.arange(postings.n_docs)
    candidate_index = candidates.copy()
    seen_docs = seen_lists = np.zeros(0, np.intp)
    cursors, batch_size = starts.copy(), _FIRST_READ
    while True:
        n_read = np.minimum(stops - cursors, batch_size)
        offsets = concat_ranges(cursors, n_read)
        list_ids = np.repeat(np.arange(len(starts)), n_read)
        cursors = cursors + n_read
        batch_size = batch_size * _GROWTH
        candidate_hits = np.flatnonzero(candidate_index[postings.docs[offsets]] >= 0)
        offsets = offsets[candidate_hits]
        list_ids = list_ids[candidate_hits]
        np.add.at(
            partial_scores,
            postings.docs[offsets],
            weights[list_ids] * postings.impacts[offsets],
        )
        seen_docs = np.concatenate([seen_docs, postings.docs[offsets]])
        seen_lists = np.concatenate([seen_lists, list_ids])

        unfinished = cursors < stops
        next_scores = np.zeros(len(starts), np.int64)
        next_scores[unfinished] = (
            weights[unfinished] * postings.impacts[cursors[unfinished]]
        )
        lower_bounds = partial_scores[candidates]
        upper_bounds = lower_bounds + next_scores.sum()
        np.subtract.at(
            upper_bounds, candidate_index[seen_docs], next_scores[seen_lists]
        )

        keep_mask = _top_k_candidate_mask(lower_bounds, upper_bounds, k) & (
            upper_bounds >= min_score
        )
        candidate_index[candidates] = np.where(keep_mask, np.cumsum(keep_mask) - 1, -1)
        candidates = candidates[keep_mask]
        if (lower_bounds[keep_mask] == upper_bounds[keep_mask]).all():
            top_docs = candidates[
                np.argsort(-partial_scores[candidates], kind="stable")
            ]
            return Ranking(
                top_docs, partial_scores[top_docs], int((cursors - starts).sum())
            )
        active_hits = np.flatnonzero(
            (candidate_index[seen_docs] >= 0) & unfinished[seen_lists]
        )
        seen_docs = seen_docs[active_hits]
        seen_lists = seen_lists[active_hits]


def _top_k_candidate_mask(
    lower_bounds: np.ndarray, upper_bounds: np.ndarray, k: int
) -> np.ndarray:
    """Return a mask of the candidates that can still reach the top ``k``. Ties go to the lower index."""
    if len(lower_bounds) <= k:
        return np.ones(len(lower_bounds), bool)
    threshold = np.partition(lower_bounds, -k)[-k]
    kth_index = np.flatnonzero(lower_bounds == threshold)[
        k - 1 - np.count_nonzero(lower_bounds > threshold)
    ]
    return upper_bounds >= threshold + (np.arange(len(lower_bounds)) > kth_index)
