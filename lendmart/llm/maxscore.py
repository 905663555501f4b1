"""MaxScore top-k retrieval over one segment's posting lists, with upper bounds tightened by term pairs.

Lists are scanned starting from the rarest term, until the remaining terms can't raise an unseen document
to the k-th best score. Those terms are only probed for the remaining candidates (Turtle and Flood,
"Query evaluation: strategies and optimizations", 1995). Two terms rarely reach their maximum in the same
document, so the stored maximum over their intersection is a much tighter bound than the sum of their maxima.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class PostingList:
    """A term's `documents` in ascending order. Each scores `weight` times its impact, with upper bound `most`."""

    documents: np.ndarray
    impacts: np.ndarray
    weight: np.int64
    most: int

    def probe(self, doc_ids: np.ndarray) -> np.ndarray:
        """Return the term's score contribution to each document, or 0 where the term is absent."""
        indices = np.minimum(
            self.documents.searchsorted(doc_ids), len(self.documents) - 1
        )
        return self.weight * (
            self.impacts[indices] * (self.documents[indices] == doc_ids)
        )


@dataclass(frozen=True)
class IntersectionList:
    """The `documents` that contain both of two terms, with the maximum combined score as `most`."""

    documents: np.ndarray
    most: int


@dataclass(frozen=True)
class TopKResult:
    """The top documents and their scores. `touched` is the number of postings read to find them."""

    documents: np.ndarray
    scores: np.ndarray
    touched: int


def intersection(first: PostingList, second: PostingList) -> IntersectionList:
    shorter, longer = sorted(
        (first, second), key=lambda postings: len(postings.documents)
    )
    longer_scores = longer.probe(shorter.documents)
    shared_indices = np.flatnonzero(longer_scores)
    combined_scores = (
        longer_scores[shared_indices] + shorter.weight * shorter.impacts[shared_indices]
    )
    return IntersectionList(
        shorter.documents[shared_indices], int(combined_scores.max(initial=0))
    )


def compute_prefix_bounds(
    posting_lists: Sequence[PostingList],
    intersections: Sequence[IntersectionList | None],
) -> list[int]:
    """Return, for each n, an upper bound on the score that the first n lists contribute to one document.

    Each bound uses the tightest split of the lists into adjacent pairs and single terms.
    `intersections[i]` is the intersection of lists i - 1 and i, or None if it is unavailable.
    """
    bounds = [0]
    for i, (postings, pair) in enumerate(zip(posting_lists, intersections)):
        bound = bounds[i] + postings.most
        if pair:
            bound = min(
                bound,
                bounds[i - 1]
                + max(pair.most, postings.most, posting_lists[i - 1].most),
            )
        bounds.append(bound)
    return bounds


def find_top_documents(
    posting_lists: Sequence[PostingList],
    intersections: Sequence[IntersectionList | None],
    num_docs: int,
    k: int,
    min_score: int = 1,
) -> TopKResult:
    """Return the top `k` of `num_docs` documents that score at least `min_score`, which must be positive.

    Ties go to the lower document id. `posting_lists` is ordered from the most common term to the
    rarest, and `intersections` is as described in `compute_prefix_bounds`.
    """
    bounds = compute_prefix_bounds(posting_lists, intersections)
    threshold = min_score
    remaining = len(posting_lists)
    postings_read = 0
    scores = np.zeros(num_docs, np.int64)
    is_candidate = np.zeros(num_docs, bool)
    while remaining and bounds[remaining] >= threshold:
        postings = posting_lists[remaining - 1]
        pair = intersections[remaining - 1]
        if (
            pair
            and bounds[remaining - 2]
            + max(postings.most, posting_lists[remaining - 2].most)
            < threshold
        ):
            # An unseen document needs both of the next two terms to qualify, so only read their intersection.
            is_candidate[pair.documents] = True
            postings_read += len(pair.documents)
            break
        scores[postings.documents] += postings.weight * postings.impacts
        threshold = _update_threshold(threshold, scores, k)
        remaining = remaining - 1
        postings_read = postings_read + len(postings.documents)

    candidates = np.flatnonzero(is_candidate | (scores > 0)).astype(np.uint16)
    scores = scores[candidates]
    while True:
        can_qualify = scores >= threshold - bounds[remaining]
        candidates = candidates[can_qualify]
        scores = scores[can_qualify]
        if not remaining or not len(candidates):
            top_indices = np.argsort(-scores, kind="stable")[:k]
            return TopKResult(
                candidates[top_indices], scores[top_indices], postings_read
            )
        scores += posting_lists[remaining - 1].probe(candidates)
        threshold = _update_threshold(threshold, scores, k)
        remaining = remaining - 1
        postings_read = postings_read + len(candidates)


def _update_threshold(threshold: int, scores: np.ndarray, k: int) -> int:
    """Raise the threshold to the `k`-th highest score if that is larger. This is safe because scores only increase."""
    higher_scores = scores[scores > threshold]
    return (
        int(np.partition(higher_scores, -k)[-k])
        if len(higher_scores) >= k
        else threshold
    )
