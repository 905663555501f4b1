from __future__ import annotations

import random
import re

import pytest

from lendmart.llm import definitions, jobs
from lendmart.llm.decontamination import (
    build_benchmark_windows,
    detect_contamination,
    drop_contaminated,
    redact,
)
from lendmart.runtime import create_local_dataframe
from tests.llm.corpus import documents, make_edge_case_documents
from tests.support import (
    assert_same_rows,
    data_dir,
    get_physical_plan,
    run_sql,
    collect_sorted_tuples,
)

WORD_PATTERN = re.compile("[0-9A-Za-z\x80-\U0010ffff]+")


def make_benchmark_items_df(spark, rows):
    return create_local_dataframe(spark, rows, "item_id string, text string")


def brute_force_overlaps(text, items, window_size):
    def tokenize(text):
        return [word.encode().lower() for word in WORD_PATTERN.findall(text)]

    words = tokenize(text)
    word_matches = list(WORD_PATTERN.finditer(text))
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = tokenize(item_text)
        for window in (
            item_words[start : start + window_size]
            for start in range(max(1, len(item_words) - window_size + 1))
            if item_words
        ):
            for start in range(len(words)):
                if words[start : start + len(window)] == window:
                    hit_positions.update(range(start, start + len(window)))
                    matched_ids.add(item_id)
    spans = zip(
        sorted(n for n in hit_positions if n - 1 not in hit_positions),
        sorted(n for n in hit_positions if n + 1 not in hit_positions),
    )
    return (
        len(words),
        len(hit_positions),
        sorted(matched_ids),
        [(a, b + 1, word_matches[a].start(), word_matches[b].end()) for a, b in spans],
    )


def test_job_matches_reference_sql_without_shuffle(spark):
    overlaps_df = jobs.benchmark_overlaps(spark, data_dir("sf0.01"))
    assert (
        "Exchange" not in get_physical_plan(overlaps_df)
        and 0 < overlaps_df.filter("contaminated").count() < 200
    )
    assert_same_rows(
        overlaps_df.drop("character_spans"),
        run_sql(definitions.BENCHMARK_OVERLAPS_SQL, data_dir("sf0.01")),
    )


@pytest.mark.parametrize("windows_per_automaton", [1_000, 15])
def test_hits_and_offsets_match_brute_force(spark, windows_per_automaton):
    rng = random.Random(1)

    def generate_text(num_words):
        token_pools = ["a", "A", "ab", "b", "7", "é", "É", "😀x"], [
            " ",
            ", ",
            "_",
            "\n\n",
            "\0",
            "-",
        ]
        return "".join(
            rng.choice(pool) for _ in range(num_words) for pool in token_pools
        )[: rng.choice([-1, None])]

    items = [(f"q{n % 12}", generate_text(rng.randint(2, 9))) for n in range(14)]
    texts = [generate_text(rng.randrange(60)) for _ in range(200)]
    windows = build_benchmark_windows(
        make_benchmark_items_df(spark, items), window_words=3
    )
    corpus = documents(spark, list(enumerate(texts)))
    rows = (
        detect_contamination(
            corpus, windows, windows_per_automaton=windows_per_automaton
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [tuple(row[2:]) for row in rows] == [
        brute_force_overlaps(text, items, 3) for text in texts
    ]
    assert 20 < sum(row.n_hit > 0 for row in rows) < 195


def test_redacts_questions_and_answers_from_original_text(spark):
    items_df = create_local_dataframe(
        spark,
        [(1, "Who wrote it?", "Zoë did")],
        "id int, question string, answer string",
    )
    windows = build_benchmark_windows(items_df, "id", ["question", "answer"])
    texts = [
        "😀: WHO\n wrote... it? Well, zoë did!",
        "Who wrote",
        "it is long, and Zoë did not",
        "whowrote it",
        None,
    ]
    corpus = documents(spark, list(enumerate(texts)))
    expected = [
        "😀: #? Well, #!",
        "Who wrote",
        "it is long, and # not",
        "whowrote it",
        None,
    ]
    assert collect_sorted_tuples(redact(corpus, windows, filler="#")) == list(
        enumerate(expected)
    )
    assert collect_sorted_tuples(drop_contaminated(corpus, windows), "doc_id") == [
        (1,),
        (3,),
        (4,),
    ]
    assert collect_sorted_tuples(
        drop_contaminated(corpus, windows, tolerated_share=0.3), "doc_id"
    ) == [(1,), (2,), (3,), (4,)]


def test_handles_edge_case_rows(spark):
    corpus = make_edge_case_documents(spark).withColumnRenamed("size", "Spans")
    items_df = make_benchmark_items_df(
        spark, [("a", None), ("b", "?!"), ("c", "7"), ("c", "7"), (None, "a taken id")]
    )
    overlaps_df = detect_contamination(corpus, build_benchmark_windows(items_df))
    assert overlaps_df.count() == 13 and collect_sorted_tuples(
        overlaps_df.select("key", "document").distinct()
    ) == [("mine", "mine")]
    assert collect_sorted_tuples(
        overlaps_df.filter("n_hit > 0"), "doc_id", "n_hit", "items"
    ) == [(3, 1, ["c"]), (4, 3, [None])]
    assert collect_sorted_tuples(overlaps_df.filter("n_words = 0"), "doc_id") == [
        (None,),
        (0,),
        (1,),
        (2,),
    ]
    for transform in (drop_contaminated, redact):
        assert_same_rows(
            transform(corpus, build_benchmark_windows(items_df.limit(0))), corpus
        )
    assert detect_contamination(
        corpus.limit(0), build_benchmark_windows(items_df)
    ).isEmpty()
