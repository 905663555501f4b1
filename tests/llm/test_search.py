from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pytest

from lendmart.llm import definitions, jobs, search
from lendmart.llm.maxscore import (
    PostingList,
    intersection,
    compute_prefix_bounds,
    find_top_documents,
)
from lendmart.runtime import create_local_dataframe
from tests.llm.corpus import documents, make_edge_case_documents, generate_words
from tests.support import (
    assert_same_rows,
    data_dir,
    run_sql,
    settings,
    collect_sorted_tuples,
)


def make_queries_df(spark, rows):
    return create_local_dataframe(spark, rows, "item_id string, text string")


def brute_force_search(rows, queries, top_k):
    def tokenize(text):
        return re.findall(b"[0-9a-z\x80-\xff]+", (text or "").encode().lower())

    docs = [
        (doc_id, Counter(tokenize(text))) for doc_id, text in rows if tokenize(text)
    ]
    total_tokens = sum(counts.total() for _, counts in docs)
    doc_freqs = Counter(term for _, counts in docs for term in counts)

    def score_term(counts, term):
        idf = math.floor(
            1000 * math.log((2 * len(docs) + 2) / (2 * doc_freqs[term] + 1))
        )
        length_norm = 50 + 50 * counts.total() * len(docs) // total_tokens
        return idf * (10**9 * counts[term] // (1000 * counts[term] + 20 * length_norm))

    terms_by_query, results = defaultdict(set), set()
    for query_id, text in queries:
        terms_by_query[query_id].update(tokenize(text))
    for query_id, query_terms in terms_by_query.items():
        scored = [
            (doc_id, sum(score_term(counts, term) for term in query_terms))
            for doc_id, counts in docs
        ]
        top_hits = sorted(scored, key=lambda hit: (-hit[1], hit[0] is None, hit[0]))[
            :top_k
        ]
        results.update(
            (query_id, rank, *hit) for rank, hit in enumerate(top_hits, 1) if hit[1] > 0
        )
    return results


def test_job_matches_reference_sql(spark):
    expected = run_sql(definitions.BENCHMARK_SEARCH_SQL, data_dir("sf0.01"))
    assert_same_rows(jobs.benchmark_search(spark, data_dir("sf0.01")), expected)


def test_pair_bounds_are_valid_and_prune_more_than_single_term_bounds():
    rng = np.random.default_rng(1)
    num_docs = 3_000
    postings_touched = Counter()
    for _ in range(150):
        posting_lists, score_matrix = [], np.zeros((12, num_docs), np.int64)
        for row, length in zip(
            score_matrix, np.geomspace(1_500, 8, len(score_matrix)).astype(int)
        ):
            doc_ids = np.sort(rng.choice(num_docs, length, replace=False)).astype(
                np.uint16
            )
            impacts = rng.geometric(0.5, length).astype(np.uint32)
            weight = np.int64(3 * np.log(num_docs / length))
            row[doc_ids] = weight * impacts
            posting_lists.append(PostingList(doc_ids, impacts, weight, row.max()))
        pairs = [None, *(intersection(*pair) for pair in pairwise(posting_lists))]
        top_k = int(rng.integers(1, 9))
        assert (
            compute_prefix_bounds(posting_lists, pairs)[1:]
            >= score_matrix.cumsum(axis=0).max(axis=1)
        ).all()
        expected_ids = np.argsort(-score_matrix.sum(axis=0), kind="stable")[:top_k]
        for name, intersections in (
            ("pairs", pairs),
            ("singles", [None] * len(posting_lists)),
        ):
            result = find_top_documents(posting_lists, intersections, num_docs, top_k)
            assert (list(result.documents), list(result.scores)) == (
                list(expected_ids),
                list(score_matrix.sum(axis=0)[expected_ids]),
            )
            postings_touched[name] += result.touched
        postings_touched["all"] += np.count_nonzero(score_matrix)
    assert (
        postings_touched["pairs"] < 0.85 * postings_touched["singles"]
        and postings_touched["singles"] < postings_touched["all"]
    )


@pytest.mark.parametrize(
    ("segment_bytes", "block_terms"), [(16 << 20, 50_000), (2_500, 40)]
)
def test_rankings_match_brute_force_search(
    spark, monkeypatch, segment_bytes, block_terms
):
    monkeypatch.setattr(search, "SEGMENT_BYTES", segment_bytes)
    monkeypatch.setattr(search, "QUERY_TERMS_PER_BLOCK", block_terms)
    rng = random.Random(2)
    syllables = ("ka", "LO", "é", "7")
    texts = [
        " ".join(["all", *generate_words(rng, rng.randrange(50), syllables)])
        for _ in range(250)
    ]
    rows = list(zip(rng.sample(range(-500, 500), 400), [*texts, *[texts[0]] * 150]))
    rng.shuffle(rows)
    queries = [
        (f"q{n}", "-".join(generate_words(rng, n, syllables))) for n in range(15)
    ] + [("copy", texts[0]), ("x", "all")]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        index = search.with_intersection_lists(
            search.build_index(documents(spark, rows)),
            make_queries_df(spark, queries[4:]),
        )
        actual = collect_sorted_tuples(
            search.search(index, make_queries_df(spark, queries), top=5)
        )
    assert actual == sorted(brute_force_search(rows, queries, 5))
    assert index.pairs.filter("most > 0").count() > 20


def test_handles_edge_case_rows(spark):
    corpus_df = make_edge_case_documents(spark)
    queries = [
        ("a", None),
        ("b", "?"),
        ("c", "7"),
        ("c", "7"),
        ("c", "İ"),
        (None, "ka lo mi id"),
        ("d", "unheard"),
    ]
    queries_df = make_queries_df(spark, queries)
    index = search.build_index(corpus_df)
    expected = brute_force_search(
        collect_sorted_tuples(corpus_df, "doc_id", "text"), queries, 50
    )
    assert Counter(collect_sorted_tuples(search.search(index, queries_df))) == Counter(
        expected
    )
    assert search.search(
        search.with_intersection_lists(index, queries_df.limit(0)), queries_df.limit(0)
    ).isEmpty()
    for no_terms_df in (corpus_df.limit(0), corpus_df.filter("doc_id < 3")):
        assert search.search(
            search.with_intersection_lists(search.build_index(no_terms_df), queries_df),
            queries_df,
        ).isEmpty()
