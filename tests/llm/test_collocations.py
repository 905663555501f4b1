from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from lendmart.llm import collocations, definitions, jobs
from lendmart.llm.collocations import find_frequent_phrases
from lendmart.llm.packing import decode_varints, encode_varints
from lendmart.llm.rabin_karp import NGrams
from lendmart.runtime import create_local_dataframe
from tests.llm.corpus import make_edge_case_documents
from tests.support import (
    assert_same_rows,
    data_dir,
    run_sql,
    settings,
    collect_sorted_tuples,
)


def brute_force_phrase_counts(rows, min_count):
    counts = Counter()
    for lang, text in rows:
        for segment in re.split(
            "[.,;:!?\n-\r]", (text or "").encode().lower().decode()
        ):
            words = re.findall("[^ \t]+", segment)
            for size in range(6):
                phrases = (
                    " ".join(words[start : start + size])
                    for start in range(len(words) - max(size - 1, 0))
                )
                counts.update(
                    ("und" if lang is None else lang, phrase, size)
                    for phrase in phrases
                )
    return sorted((*key, count) for key, count in counts.items() if count >= min_count)


def make_phrase_counts_df(spark, counts):
    rows = [
        ("en", phrase, len(phrase.split()), count) for phrase, count in counts.items()
    ]
    return create_local_dataframe(
        spark, rows, "lang string, phrase string, size int, count bigint"
    )


def test_job_matches_reference_sql(spark):
    expected = run_sql(definitions.TOP_COLLOCATIONS_SQL, data_dir("sf0.01"))
    assert expected.num_rows > 10
    assert_same_rows(jobs.top_collocations(spark, data_dir("sf0.01")), expected)


@given(st.lists(st.integers(0, 2**63 - 1)))
def test_varint_encoding_round_trips(numbers):
    offsets = np.array([0, len(numbers) // 2, len(numbers)])
    assert (
        decode_varints(encode_varints(np.array(numbers, np.int64), offsets)).tolist()
        == numbers
    )


def test_fingerprint_depends_on_words_order_and_language_but_not_position():
    fingerprints = NGrams(
        pa.table({"lang": ["en", "de"], "text": ["a b, x. A\t b a", "a b"]})
    ).fingerprints(2)
    assert (
        len(fingerprints) == 4
        and fingerprints[0] == fingerprints[1]
        and len(set(fingerprints)) == 3
    )


@pytest.mark.parametrize(
    ("cells_per_ngram", "block_bytes"), [(4, 4 << 20), (4, 900), (0.002, 2_000)]
)
def test_counts_are_exact_despite_fingerprint_collisions(
    spark, monkeypatch, cells_per_ngram, block_bytes
):
    monkeypatch.setattr(collocations, "CELLS_PER_NGRAM", cells_per_ngram)
    monkeypatch.setattr(collocations, "BLOCK_BYTES", block_bytes)
    rng = random.Random(1)

    def generate_text(num_words):
        token_pools = ["la", "LA", "la", "né", "NÉ", "x-y", "\x1f", "😀"], [
            *" " * 12,
            "\t",
            "  ",
            ", ",
            "\x0b",
            "?",
        ]
        return "".join(
            rng.choice(pool) for _ in range(num_words) for pool in token_pools
        )

    rows = [
        (
            rng.choice(["en", "und", None, ""]),
            generate_text(rng.choice([0, 5, 40, 700])),
        )
        for _ in range(60)
    ]
    corpus = create_local_dataframe(spark, rows, "lang string, text string")
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        assert collect_sorted_tuples(
            find_frequent_phrases(corpus, min_count=6)
        ) == brute_force_phrase_counts(rows, 6)


def test_scores_are_exact_beyond_64_bits_and_use_first_weakest_split(spark):
    scale = 10**15
    counts = {
        "": 90 * scale + 7,
        "a": 9 * scale + 1,
        "b": 7 * scale,
        "c": 9 * scale + 2,
    }
    counts |= {
        "a b": 3 * scale,
        "b c": 3 * scale,
        "a b c": 2 * scale,
        "c c": scale,
        "c c c": scale,
    }
    ranked_df = collocations.rank_collocations(make_phrase_counts_df(spark, counts))
    assert collect_sorted_tuples(ranked_df, "rank", "phrase", "l", "r", "score") == [
        (1, "c c c", counts["c"], scale, 9_999),
        (2, "a b c", counts["a"], 3 * scale, 6_666),
        (3, "a b", counts["a"], counts["b"], 4_285),
        (4, "b c", counts["b"], counts["c"], 4_285),
    ]
    stricter_df = collocations.rank_collocations(
        make_phrase_counts_df(spark, counts), top=3, subsumed_percent=60
    )
    assert collect_sorted_tuples(stricter_df, "phrase") == [("a b c",), ("c c c",)]


def test_handles_edge_case_rows(spark):
    corpus = make_edge_case_documents(spark)
    assert collect_sorted_tuples(
        find_frequent_phrases(corpus, min_count=3)
    ) == brute_force_phrase_counts(collect_sorted_tuples(corpus, "lang", "text"), 3)
    for empty_corpus in (corpus.limit(0), corpus.filter("doc_id < 3")):
        assert collocations.rank_collocations(
            find_frequent_phrases(empty_corpus, min_count=1)
        ).isEmpty()
