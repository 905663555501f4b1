from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lendmart.llm import near_dedup
from lendmart.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from lendmart.llm.order_minhash import (
    OrderMinHash,
    are_similar,
    banded_edit_distance,
    label_occurrences,
    select_rarest_shingles,
    hash_words,
)
from tests.llm.corpus import documents, make_edge_case_documents, generate_words
from tests.support import collect_sorted_tuples

SKETCH = OrderMinHash()


def edit_distance(a, b) -> int:
    row = list(range(len(b) + 1))
    for i, left in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, right in enumerate(b, 1):
            row.append(
                min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (left != right))
            )
    return row[-1]


def count_anchored_words(words: list[str], other_words: list[str]) -> int:
    other_shingles = {tuple(other_words[n : n + 5]) for n in range(len(other_words))}
    shared_starts = [
        n for n in range(len(words) - 4) if tuple(words[n : n + 5]) in other_shingles
    ]
    return len(
        {
            position
            for n in shared_starts
            for position in range(max(0, n - 1), min(len(words), n + 6))
        }
    )


def reference_is_similar(a: list[str], b: list[str]) -> bool:
    max_length = max(len(a), len(b))
    return (
        5 * min(count_anchored_words(a, b), count_anchored_words(b, a))
        >= 4 * max_length
        and 5 * edit_distance(a, b) <= max_length
    )


def brute_force_clusters(texts: list[str]) -> list[int]:
    tokenized = [text.lower().split() for text in texts]
    cluster_ids = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if cluster_ids[a] != cluster_ids[b] and reference_is_similar(
            tokenized[a], tokenized[b]
        ):
            low, high = sorted((cluster_ids[a], cluster_ids[b]))
            cluster_ids = [
                low if cluster_id == high else cluster_id for cluster_id in cluster_ids
            ]
    return cluster_ids


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    words = list(words)
    for _ in range(num_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randint(0, 1)] = generate_words(
            rng, rng.randint(0, 1)
        )
    return words


@settings(max_examples=1_500, deadline=None)
@given(
    st.lists(st.integers(0, 2), max_size=14),
    st.lists(st.integers(0, 2), max_size=14),
    st.integers(0, 15),
)
def test_banded_edit_distance_is_exact_within_limit(a, b, limit):
    exact = edit_distance(a, b)
    assert banded_edit_distance(
        np.array(a, np.uint64), np.array(b, np.uint64), limit
    ) == (exact if exact <= limit else None)


def test_repeated_shingles_are_distinguished_by_occurrence():
    labelled = label_occurrences(np.array([7, 9, 7, 7], np.uint64))
    assert len(set(labelled)) == 4 and list(
        label_occurrences(np.array([7, 7], np.uint64))
    ) == list(labelled[[0, 2]])


def test_sketch_is_order_sensitive():
    words = generate_words(random.Random(2), 2_000)
    original = hash_words(" ".join(words))
    swapped = hash_words(" ".join(words[1_000:] + words[:1_000]))
    assert (SKETCH.buckets(original) == SKETCH.buckets(swapped)).mean() < 0.6
    assert not are_similar(original, swapped, 0.8, SKETCH)


def test_pairs_at_threshold_share_a_bucket():
    rng = random.Random(3)
    for _ in range(200):
        # Leave a full shingle intact at each end so that every unchanged word is anchored.
        words, start = generate_words(rng, 250), rng.randrange(5, 196)
        edited_words = [
            f"new{position}" if start <= position < start + 50 else word
            for position, word in enumerate(words)
        ]
        a = hash_words(" ".join(words))
        b = hash_words(" ".join(edited_words))
        assert are_similar(a, b, 0.8, SKETCH)
        assert not are_similar(a, b, 0.81, SKETCH)
        assert (SKETCH.buckets(a) == SKETCH.buckets(b)).any()


@pytest.mark.parametrize(("pivots", "slice_texts"), [(4, 500), (1, 3), (0, 4)])
def test_clusters_match_brute_force(spark, monkeypatch, pivots, slice_texts):
    monkeypatch.setattr(near_dedup, "PIVOTS", pivots)
    monkeypatch.setattr(near_dedup, "SLICE_TEXTS", slice_texts)
    rng = random.Random(4)
    texts, boilerplate = [], generate_words(rng, 45)
    for _ in range(8):
        base = generate_words(rng, 70)
        texts += [
            base,
            base,
            *(apply_random_edits(rng, base, rng.randint(1, 5)) for _ in range(6)),
        ]
    revision = generate_words(rng, 70)
    texts += [revision := apply_random_edits(rng, revision, 2) for _ in range(12)]
    texts += [boilerplate + generate_words(rng, rng.randint(8, 40)) for _ in range(40)]
    texts = [" ".join(words) for words in texts]
    rng.shuffle(texts)
    expected = brute_force_clusters(texts)
    assert 30 < len(set(expected)) < 90
    clusters_df = find_near_duplicates(documents(spark, list(enumerate(texts))))
    assert collect_sorted_tuples(clusters_df) == [
        (n, cluster_id, n == cluster_id) for n, cluster_id in enumerate(expected)
    ]


def test_detects_duplicates_with_ten_percent_of_words_changed(spark):
    rng, rows = random.Random(5), []
    for pair_index in range(400):
        words = generate_words(rng, 10 * rng.randint(6, 40))
        edited_positions = set(rng.sample(range(len(words)), len(words) // 10))
        edited_words = [
            f"new{position}" if position in edited_positions else word
            for position, word in enumerate(words)
        ]
        rows += [
            (2 * pair_index, " ".join(words)),
            (2 * pair_index + 1, " ".join(edited_words)),
        ]
    dropped = collect_sorted_tuples(
        find_near_duplicates(documents(spark, rows)).filter("NOT kept"),
        "doc_id",
        "class_id",
    )
    assert all(doc_id % 2 and class_id == doc_id - 1 for doc_id, class_id in dropped)
    assert len(dropped) >= 0.9 * 400


def test_similar_texts_always_share_one_of_their_rarest_shingles():
    rng = random.Random(6)
    passages = [generate_words(rng, 12) for _ in range(3)]
    texts = [
        apply_random_edits(rng, sum(rng.choices(passages, k=3), []), rng.randint(0, 4))
        for _ in range(150)
    ]
    shingles = [SKETCH.shingles(hash_words(" ".join(words))) for words in texts]
    distinct, counts = np.unique(np.concatenate(shingles), return_counts=True)
    rarest = [
        set(
            select_rarest_shingles(
                len(words),
                np.arange(len(doc_shingles)),
                doc_shingles,
                counts[np.searchsorted(distinct, doc_shingles)],
                0.8,
                SKETCH,
            )
        )
        for words, doc_shingles in zip(texts, shingles)
    ]
    similar_pairs = [
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if reference_is_similar(texts[a], texts[b])
    ]
    assert len(similar_pairs) > 100 and all(
        rarest[a] & rarest[b] for a, b in similar_pairs
    )


def test_templated_texts_are_replicated_to_few_cells(spark, monkeypatch):
    captured_cells = []
    original_cell_links = near_dedup._cell_links
    monkeypatch.setattr(
        near_dedup,
        "_cell_links",
        lambda cells, *args: captured_cells.append(cells)
        or original_cell_links(cells, *args),
    )
    rng = random.Random(7)
    boilerplate = generate_words(rng, 60)
    passages = [generate_words(rng, 40) for _ in range(60)]
    passage_pairs = [tuple(rng.sample(range(60), 2)) for _ in range(3_000)]
    texts = [
        " ".join(boilerplate + passages[first] + passages[second])
        for first, second in passage_pairs
    ]
    assert find_near_duplicates(documents(spark, list(enumerate(texts)))).filter(
        "kept"
    ).count() == len(set(passage_pairs))
    assert captured_cells[0].count() < 4 * len(set(passage_pairs))


def test_handles_edge_case_rows(spark):
    corpus = make_edge_case_documents(spark)
    assert collect_sorted_tuples(
        find_near_duplicates(corpus), "doc_id", "class_id"
    ) == [
        *[(None, None)] * 2,
        *[
            (0, 0),
            (1, 0),
            (2, 0),
            (3, 3),
            (4, 4),
            (4, 4),
            (5, 5),
            (5, 5),
            (6, 5),
            (7, 7),
            (8, 8),
        ],
    ]
    deduplicated_df = drop_near_duplicates(corpus)
    assert deduplicated_df.dtypes == corpus.dtypes
    assert [
        doc_id for (doc_id,) in collect_sorted_tuples(deduplicated_df, "doc_id")
    ] == [None, None, 0, 3, 4, 4, 5, 5, 7, 8]
    assert find_near_duplicates(corpus.limit(0)).isEmpty()
    with pytest.raises(ValueError, match="threshold"):
        find_near_duplicates(corpus, threshold=0)
