from __future__ import annotations

import random
import re
from collections import Counter
from fractions import Fraction

import pytest

from lendmart.llm import jobs, mixing, pfair
from lendmart.runtime import create_local_dataframe
from tests.llm.corpus import make_edge_case_documents
from tests.support import data_dir, get_physical_plan, collect_sorted_tuples


def make_corpus_df(spark, sizes):
    sources = [source for source, size in sizes.items() for _ in range(size)]
    return create_local_dataframe(
        spark, list(enumerate(sources)), "doc_id bigint, source string"
    )


def earliest_deadline_first(weights: dict[str, int], num_slots: int) -> list[str]:
    total_weight = sum(weights.values())
    block_counts = Counter()
    order = []
    for slot in range(num_slots):
        released = [
            source
            for source in weights
            if block_counts[source] * total_weight // weights[source] <= slot
        ]
        order.append(
            min(
                released,
                key=lambda source: (
                    -(-(block_counts[source] + 1) * total_weight // weights[source]),
                    source,
                ),
            )
        )
        block_counts[order[-1]] += 1
    return order


def assert_drift_within_one_block(order, shares):
    """Assert that every source stays within one block of its target share.

    A source's lag peaks just before it is scheduled and its lead peaks just after, so only
    those points and the end of the schedule need checking.
    """
    block_counts = Counter()
    for slot, source in enumerate(order):
        assert (
            slot * shares[source] - 1
            < block_counts[source]
            < (slot + 1) * shares[source]
        )
        block_counts[source] += 1
    assert all(
        len(order) * share - 1 < block_counts[source]
        for source, share in shares.items()
    )


@pytest.mark.parametrize(
    "weights", [{"a": 5, "b": 3, "c": 1}, {"hot": 12, **dict.fromkeys("abcdefghij", 1)}]
)
def test_mix_matches_earliest_deadline_first_with_drift_under_one_block(spark, weights):
    corpus = make_corpus_df(spark, dict.fromkeys(weights, 90))
    rows = (
        mixing.build_schedule(
            corpus, weights, block_rows=2, length=mixing.STRICT_STOPPING
        )
        .orderBy("position")
        .collect()
    )
    assert len({row.position for row in rows}) == corpus.count()
    assert all(row.release <= row.slot < row.deadline for row in rows)

    selected_rows = [row for row in rows if row.in_mix]
    assert [row.position for row in selected_rows] == list(range(len(selected_rows)))
    order = [row.source for row in selected_rows[::2]]
    expected = earliest_deadline_first(weights, len(order) + 1)
    assert order == expected[:-1] and order.count(expected[-1]) == 45
    assert_drift_within_one_block(
        order,
        {
            source: Fraction(weight, sum(weights.values()))
            for source, weight in weights.items()
        },
    )
    mixed_df = mixing.mix(
        corpus.repartition(3), weights, block_rows=2, length=mixing.STRICT_STOPPING
    )
    assert [tuple(row) for row in mixed_df.collect()] == [
        (row.doc_id, row.source) for row in selected_rows
    ]


def test_schedule_is_unchanged_when_computed_in_many_segments(spark, monkeypatch):
    monkeypatch.setattr(pfair, "STRETCH_BITS", 6)
    rng = random.Random(1)
    sizes = {"hot": 701, **{f"s{n}": int(1.12 ** rng.randrange(40)) for n in range(70)}}
    mixed_df = mixing.mix(
        make_corpus_df(spark, sizes),
        {source: size / 8 for source, size in sizes.items()},
        block_rows=1,
    )
    assert [row.source for row in mixed_df.collect()] == earliest_deadline_first(
        sizes, sum(sizes.values())
    )


def test_tiny_sources_are_fully_included_without_truncating_others(spark):
    tiny_sources = {f"stray{n}": 1 for n in range(12)}
    corpus = make_corpus_df(spark, {"a": 200, "b": 100, **tiny_sources})
    weights = {"a": 10, "b": 10, "absent": 9, **tiny_sources}
    report_df = mixing.build_source_report(
        mixing.build_schedule(corpus, weights, block_rows=1)
    )
    expected = [
        ("a", 100 / 212, 100, 100),
        ("b", 100 / 212, 100, 0),
        *((source, 1 / 212, 1, 0) for source in tiny_sources),
    ]
    assert collect_sorted_tuples(report_df) == sorted(expected)


def test_thousands_of_sources_respect_drift_bound_and_retain_at_least_half_of_corpus(
    spark,
):
    sizes = {"hot": 20_000, "warm": 1_000, **{f"s{n}": 1 + n % 3 for n in range(5_000)}}
    corpus = make_corpus_df(spark, sizes)
    schedule_pdf = (
        mixing.build_schedule(corpus, mixing.compute_temperature_weights(corpus))
        .toPandas()
        .sort_values("position")
    )
    assert (
        schedule_pdf.in_mix.all()
        and schedule_pdf.position.is_unique
        and len(schedule_pdf) == sum(sizes.values())
    )
    order = list(schedule_pdf.drop_duplicates("slot").source)
    assert_drift_within_one_block(
        order,
        {source: Fraction(-(-size // 4), len(order)) for source, size in sizes.items()},
    )


def test_temperature_weights_upweight_small_sources(spark):
    weights = mixing.compute_temperature_weights(
        make_corpus_df(spark, {"a": 400, "b": 100, None: 1})
    )
    assert collect_sorted_tuples(weights) == [(None, 1), ("a", 20), ("b", 10)]


def test_job_schedules_every_document_without_python_udfs(spark):
    schedule_df = jobs.mixing_schedule(spark, data_dir("sf0.001"))
    assert not re.search(
        "Python|Arrow|Pandas|RDD|SinglePartition", get_physical_plan(schedule_df)
    )
    assert schedule_df.select("position").dropna().distinct().count() == 200


def test_handles_edge_case_rows(spark):
    corpus = make_edge_case_documents(spark).withColumnRenamed("key", "Slot")
    rows = mixing.build_schedule(
        corpus, {None: 2, "web": 1, "books": 0}, block_rows=1
    ).collect()
    assert len(rows) == corpus.count() and {row.draw for row in rows} == {"mine"}
    assert {
        (row.in_mix, row.slot, row.block) for row in rows if row.source == "books"
    } == {(False, None, None)}
    assert Counter(row.source for row in rows if row.in_mix) == {None: 4, "web": 2}
    assert (
        mixing.mix(corpus, mixing.compute_temperature_weights(corpus)).dtypes
        == corpus.dtypes
    )
    assert (
        mixing.mix(corpus, {}).isEmpty()
        and mixing.build_schedule(corpus.limit(0), {"web": 1}).isEmpty()
    )
    for invalid_weights in ({"web": -1}, {"web": float("nan")}, {"web": float("inf")}):
        with pytest.raises(ValueError, match="weights"):
            mixing.build_schedule(corpus, invalid_weights)
