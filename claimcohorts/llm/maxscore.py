"""MaxScore (Turtle and Flood, 1995) for one query on one shard, with term-pair upper bounds.

Posting lists are scanned in descending order of maximum impact. Once the remaining lists combined cannot
raise an unseen document to the k-th best score, they are only probed for the remaining candidates.
The sum of their maxima bounds their contribution. However, two terms rarely peak in the same document,
so pairwise joint maxima give a tighter upper bound and let the scan terminate earlier.
"""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

import numpy as np

# Quantized to this unit, the sum of any two impacts fits in 15 bits.
BOUND_UNIT = 2**22


class PostingList(NamedTuple):
    """A term's ascending ``docs``, their ``impacts`` and the maximum impact. Frequent terms also have joint maxima."""

    docs: np.ndarray
    impacts: np.ndarray
    maximum: int
    pair_no: int | None = None
    joint_maxima: np.ndarray | None = None


class TopKResult(NamedTuple):
    """The top documents in rank order, with the number of postings scanned and probed to find them."""

    docs: np.ndarray
    scores: np.ndarray
    n_read: int
    n_probed: int


def find_top_k_documents(
    posting_lists: Iterable[PostingList], n_docs: int, k: int, min_score: int = 1
) -> TopKResult:
    """Return the top ``k`` documents whose summed impacts reach a positive ``min_score``. Ties go to the lower id."""
    remaining = sorted(posting_lists, key=lambda term: term.maximum)
    bounds = cumulative_upper_bounds(remaining)
    scores = np.zeros(n_docs, np.int64)
    threshold = min_score
    n_read = n_probed = 0
    while bounds[len(remaining)] >= threshold:
        term = remaining.pop()
        scores[term.docs] += term.impacts
        threshold = _update_threshold(threshold, scores, k)
        n_read = n_read + len(term.docs)

    docs = np.flatnonzero(scores)
    scores = scores[docs]
    while True:
        is_candidate = scores + bounds[len(remaining)] >= threshold
        docs = docs[is_candidate]
        scores = scores[is_candidate]
        if not remaining or not len(docs):
            top_indices = np.argsort(-scores, kind="stable")[:k]
            return TopKResult(docs[top_indices], scores[top_indices], n_read, n_probed)
        term = remaining.pop()
        positions = np.minimum(term.docs.searchsorted(docs), len(term.docs) - 1)
        scores += term.impacts[positions] * (term.docs[positions] == docs)
        threshold = _update_threshold(threshold, scores, k)
        n_probed = n_probed + len(docs)


def cumulative_upper_bounds(posting_lists: Sequence[PostingList]) -> list[int]:
    """Return, for each ``n`` from 0, an upper bound on what the first ``n`` lists add to any document's score.

    Each term is counted once, either alone or paired with the previous or next frequent term.
    Dynamic programming selects the pairing with the tightest bound.
    """
    bounds, total, previous = [0], 0, None
    savings = savings_without_previous = 0
    for term in posting_lists:
        total += term.maximum
        if term.pair_no is not None:
            gain = (
                term.maximum + previous.maximum - pair_upper_bound(term, previous)
                if previous
                else 0
            )
            savings_without_previous, savings, previous = (
                savings,
                max(savings, savings_without_previous + gain),
                term,
            )
        bounds.append(total - savings)
    return bounds


def pair_upper_bound(left: PostingList, right: PostingList) -> int:
    """Return an upper bound on the combined impact of two terms in a document containing either or both."""
    lower, higher = (left, right) if left.pair_no < right.pair_no else (right, left)
    return max(
        left.maximum,
        right.maximum,
        int(higher.joint_maxima[lower.pair_no]) * BOUND_UNIT,
    )


def _update_threshold(threshold: int, scores: np.ndarray, k: int) -> int:
    """Raise the threshold to the k-th best partial score. Scores only grow, so at least ``k`` documents reach it."""
    top_scores = scores[scores > threshold]
    return int(np.partition(top_scores, -k)[-k]) if len(top_scores) >= k else threshold
