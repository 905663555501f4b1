"""Order MinHash text sketches, and the banded alignment that verifies their candidate pairs.

A text is a sequence of lowercased words, and its shingles are runs of consecutive words. Two texts
are similar at a threshold if both of these are at least that fraction of the longer text's word count:

- that word count minus their word-level edit distance;
- in each text, the number of anchored words: those in or next to a shingle that both texts contain.

A changed word therefore costs one edit. Scattered edits leave nearly all words anchored, while boilerplate
anchors only itself, so shingles can prune pairs without aligning them. See Marçais, DeBlasio,
Pandey and Kingsford, "Locality-sensitive hashing for the edit distance", 2019, and Ukkonen,
"Algorithms for approximate string matching", 1985.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import xxhash

# Odd 64-bit multipliers with well-mixed bits.
SHINGLE_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
LABEL_MULTIPLIER = np.uint64(0xC2B2AE3D27D4EB4F)

MAX_HASHES_PER_BATCH = 1 << 21
NARROW_BAND_DIAGONALS = 4


def hash_words(text: str) -> np.ndarray:
    """Lowercase the text, split it on whitespace and return a 32-bit hash of each word."""
    words = text.lower().split()
    return np.fromiter(
        map(xxhash.xxh32_intdigest, map(str.encode, words)), np.uint32, len(words)
    )


def label_occurrences(shingles: np.ndarray) -> np.ndarray:
    """Make shingle hashes unique by giving each occurrence of a repeated shingle a different hash."""
    sorted_shingles = np.sort(shingles)
    is_repeat = sorted_shingles[1:] == sorted_shingles[:-1]
    if not is_repeat.any():
        return shingles
    indices = np.arange(len(shingles))
    run_starts = np.maximum.accumulate(
        np.where(np.concatenate([[False], is_repeat]), 0, indices)
    )
    occurrence = np.empty(len(shingles), np.uint64)
    occurrence[np.argsort(shingles, kind="stable")] = indices - run_starts
    return _rehash_repeats(shingles, occurrence)


@dataclass(frozen=True)
class OrderMinHash:
    """Sketches a text as `bands` LSH buckets, each keyed by its `minima` lowest-hashing shingles in text order.

    Texts whose alignment preserves a fraction s of all their shingles collide in a band with probability
    of about s ** minima. With 10% of the words changed at random, s is about 0.42 and the defaults
    miss 1 pair in 20. With 5% changed, or a contiguous 20% replaced, they miss fewer than 1 in 50,000.
    """

    shingle_words: int = 5
    minima: int = 3
    bands: int = 40
    seed: int = 0

    @cached_property
    def _multipliers(self) -> np.ndarray:
        return np.random.default_rng(self.seed).integers(
            0, 1 << 32, (self.bands, 1), np.uint32
        ) | np.uint32(1)

    def shingles(self, words: np.ndarray) -> np.ndarray:
        """Hash each run of `shingle_words` words. A shorter text, even an empty one, yields one shingle."""
        num_shingles = max(1, len(words) - self.shingle_words + 1)
        hashes = np.ones(num_shingles, np.uint64)
        for offset in range(min(self.shingle_words, len(words))):
            hashes = (
                hashes ^ words[offset : offset + num_shingles]
            ) * SHINGLE_MULTIPLIER
            hashes ^= hashes >> np.uint64(29)
        return hashes

    def buckets(self, words: np.ndarray) -> np.ndarray:
        """Return the text's bucket key for each band."""
        shingles = self.shingles(words)
        labelled = (label_occurrences(shingles) >> np.uint64(32)).astype(np.uint32)
        batch_size = max(1, MAX_HASHES_PER_BATCH // len(shingles))
        min_indices = np.concatenate(
            [
                _pop_smallest_indices(
                    self._multipliers[start : start + batch_size] * labelled,
                    min(self.minima, len(shingles)),
                )
                for start in range(0, self.bands, batch_size)
            ]
        )
        bucket_keys = np.arange(self.bands, dtype=np.uint64)
        for min_shingles in shingles[np.sort(min_indices, axis=1)].T:
            bucket_keys = (bucket_keys ^ min_shingles) * SHINGLE_MULTIPLIER
            bucket_keys ^= bucket_keys >> np.uint64(29)
        return bucket_keys.view(np.int64)

    def per_word(self, values: np.ndarray) -> np.ndarray:
        """Given a non-negative value per shingle, return each word's maximum over the shingles that anchor it."""
        padding = np.zeros(self.shingle_words, values.dtype)
        padded = np.concatenate([padding, values, padding])
        window_max = padded[: len(values) + self.shingle_words - 1].copy()
        for offset in range(1, self.shingle_words + 2):
            np.maximum(
                window_max, padded[offset : offset + len(window_max)], out=window_max
            )
        return window_max


def max_allowed_edits(lengths: np.ndarray | int, threshold: float) -> np.ndarray:
    """Return the maximum edit distance at which sequences of these lengths still meet `threshold`."""
    return np.floor((1 - threshold) * lengths + 1e-9).astype(np.int64)


def are_similar(
    a: np.ndarray, b: np.ndarray, threshold: float, sketch: OrderMinHash
) -> bool:
    """Return whether two word sequences are similar at the threshold."""
    max_length = max(len(a), len(b))
    max_edits = int(max_allowed_edits(max_length, threshold))
    if abs(len(a) - len(b)) > max_edits:
        return False
    shingles_a = sketch.shingles(a)
    shingles_b = sketch.shingles(b)
    for shingles, other_sorted in (
        (shingles_a, np.sort(shingles_b)),
        (shingles_b, np.sort(shingles_a)),
    ):
        is_shared = (
            other_sorted.take(np.searchsorted(other_sorted, shingles), mode="clip")
            == shingles
        )
        if np.count_nonzero(sketch.per_word(is_shared)) < max_length - max_edits:
            return False
    return banded_edit_distance(a, b, max_edits) is not None


def select_rarest_shingles(
    length: int,
    positions: np.ndarray,
    shingles: np.ndarray,
    counts: np.ndarray,
    threshold: float,
    sketch: OrderMinHash,
) -> np.ndarray:
    """Return the shortest rarest-first prefix of shingles without which too few of `length` words can be anchored.

    The arrays describe the text's shingles that also occur in other texts, with their `counts` across all texts.
    All texts use the same shingle ordering, so two similar texts both select the rarest shingle they share.
    The result is empty for a text that can't be similar to any other.
    """
    order = np.lexsort((shingles, counts))
    ranks = np.zeros(max(1, length - sketch.shingle_words + 1), np.int64)
    ranks[positions[order]] = np.arange(1, len(order) + 1)
    max_edits = int(max_allowed_edits(length, threshold))
    return np.unique(
        shingles[order[: np.sort(sketch.per_word(ranks)).take(max_edits, mode="clip")]]
    )


def find_spanning_pairs(
    texts: Sequence[np.ndarray],
    cluster_ids: np.ndarray,
    is_left: np.ndarray,
    is_right: np.ndarray,
    threshold: float,
    sketch: OrderMinHash,
) -> np.ndarray:
    """Return the (left, right) index pairs of similar word sequences that form a spanning forest over the clusters.

    The two sides must be identical or disjoint. A pair is only aligned if its clusters are not yet
    merged and it has enough anchored words.
    """
    pairs = []
    cluster_ids = cluster_ids.copy()
    right_indices = np.flatnonzero(is_right)
    if not len(right_indices):
        return np.empty((0, 2), np.int64)
    lengths = np.array([len(text) for text in texts])
    shingles = [sketch.shingles(text) for text in texts]
    unique_shingles, shingle_ids = np.unique(
        np.concatenate(shingles), return_inverse=True
    )
    shingle_ids = np.split(
        shingle_ids, np.cumsum([len(hashes) for hashes in shingles])[:-1]
    )
    # Concatenate the right texts, one entry per word. Adjacent texts may overcount anchored words, but none is missed.
    padding = np.full(sketch.shingle_words - 1, len(unique_shingles))
    padded_lengths = np.array(
        [len(shingle_ids[right]) + len(padding) for right in right_indices]
    )
    right_shingle_ids = np.concatenate(
        [part for right in right_indices for part in (shingle_ids[right], padding)]
    )
    offsets = np.cumsum(padded_lengths) - padded_lengths
    in_left_text = np.zeros(len(unique_shingles) + 1, np.uint8)
    for left in np.flatnonzero(is_left):
        max_lengths = np.maximum(lengths[right_indices], lengths[left])
        min_anchored = max_lengths - max_allowed_edits(max_lengths, threshold)
        is_candidate = (cluster_ids[right_indices] != cluster_ids[left]) & (
            (right_indices > left) | ~is_right[left]
        )
        is_candidate &= (
            np.minimum(lengths[right_indices], lengths[left]) >= min_anchored
        )
        if not is_candidate.any():
            continue
        in_left_text[shingle_ids[left]] = 1
        anchored_counts = np.add.reduceat(
            sketch.per_word(in_left_text.take(right_shingle_ids)),
            offsets,
            dtype=np.int32,
        )
        in_left_text[shingle_ids[left]] = 0
        for right in right_indices[is_candidate & (anchored_counts >= min_anchored)]:
            if cluster_ids[right] != cluster_ids[left] and are_similar(
                texts[left], texts[right], threshold, sketch
            ):
                pairs.append((left, right))
                cluster_ids[cluster_ids == cluster_ids[right]] = cluster_ids[left]
    return np.array(pairs, np.int64).reshape(-1, 2)


def banded_edit_distance(a: np.ndarray, b: np.ndarray, max_edits: int) -> int | None:
    """Return the edit distance between two sequences, or None if it exceeds `max_edits`.

    Each iteration allows one more edit and extends every diagonal in the band as far as it matches.
    The band contains the diagonals from which the end is still reachable. Memory use is linear.
    """
    prefix_length = _common_prefix_length(a, b)
    a, b = a[prefix_length:], b[prefix_length:]
    suffix_length = _common_prefix_length(a[::-1], b[::-1])
    a, b = a[: len(a) - suffix_length], b[: len(b) - suffix_length]
    target_diagonal = len(b) - len(a)
    if abs(target_diagonal) > max_edits:
        return None
    if not len(a) or not len(b):
        return abs(target_diagonal)

    # Diagonal d aligns a[i] with b[i + d]; `furthest` holds the largest i reachable with the edits so far.
    centre = max_edits + 1
    diagonals = np.arange(-centre, centre + 1)
    ends = np.minimum(len(a), len(b) - diagonals)
    furthest = np.full(len(diagonals), -2 * centre)
    furthest[centre] = 0

    def filter_matching(indices: np.ndarray) -> np.ndarray:
        pos = furthest[indices]
        return indices[
            (a.take(pos, mode="clip") == b.take(pos + diagonals[indices], mode="clip"))
            & (pos < ends[indices])
        ]

    for edits in range(1, max_edits + 1):
        low = centre + max(-edits, -len(a), target_diagonal - (max_edits - edits))
        high = centre + min(edits, len(b), target_diagonal + (max_edits - edits)) + 1
        band = slice(low, high)
        advanced = np.maximum(
            np.maximum(furthest[band], furthest[low + 1 : high + 1]) + 1,
            furthest[low - 1 : high - 1],
        )
        furthest[band] = np.minimum(advanced, ends[band])
        # Frequent words match by chance on many diagonals, so advance them together while each step halves their count.
        active = filter_matching(np.arange(low, high))
        while len(active) > NARROW_BAND_DIAGONALS:
            furthest[active] += 1
            previous_count = len(active)
            active = filter_matching(active)
            if 2 * len(active) > previous_count:
                break
        for index in active:
            furthest[index] += _common_prefix_length(
                a[furthest[index] :], b[furthest[index] + diagonals[index] :]
            )
        if furthest[centre + target_diagonal] == len(a):
            return edits
    return None


def _common_prefix_length(a: np.ndarray, b: np.ndarray) -> int:
    """Return the length of the common prefix, comparing in growing chunks so that short prefixes are cheap."""
    length = min(len(a), len(b))
    start = 0
    chunk_size = 256
    while start < length:
        stop = min(length, start + chunk_size)
        is_mismatch = a[start:stop] != b[start:stop]
        first_mismatch = int(is_mismatch.argmax())
        if is_mismatch[first_mismatch]:
            return start + first_mismatch
        start, chunk_size = stop, 4 * chunk_size
    return length


def _rehash_repeats(shingles: np.ndarray, occurrence: np.ndarray) -> np.ndarray:
    """Rehash repeated shingles with their occurrence number, leaving first occurrences unchanged."""
    rehashed = (shingles + occurrence) * LABEL_MULTIPLIER
    rehashed = (rehashed ^ (rehashed >> np.uint64(29))) * SHINGLE_MULTIPLIER
    return np.where(occurrence == 0, shingles, rehashed)


def _pop_smallest_indices(hashes: np.ndarray, count: int) -> np.ndarray:
    """Return the indices of the `count` smallest values in each row. Those values are overwritten in place."""
    rows = np.arange(len(hashes))
    indices = np.empty((len(hashes), count), np.int64)
    for rank in range(count):
        indices[:, rank] = min_indices = hashes.argmin(axis=1)
        hashes[rows, min_indices] = np.iinfo(hashes.dtype).max
    return indices
