"""Tests comparing the generic operators with brute-force results on skewed and edge-case data."""

from __future__ import annotations

import math
import random
from collections import Counter
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from lendmart.operators import components
from lendmart.operators.joins import as_of_join, skew_aware_left_join, lookup_join
from lendmart.runtime import create_local_dataframe
from lendmart.stats.distributions import compute_feature_correlations
from tests.support import assert_same_rows, settings, collect_sorted_tuples

# Disable partition coalescing and auto-broadcast so that small test data is shuffled like large data.
LARGE_SCALE_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "12",
}


@pytest.fixture(autouse=True)
def at_scale(spark):
    with settings(spark, LARGE_SCALE_CONF):
        yield


def make_keyed_df(spark, value_column, key_counts):
    rows = [(key, i % 50) for key, count in key_counts.items() for i in range(count)]
    return create_local_dataframe(
        spark, rows, f"key string, {value_column} int"
    ).repartition(5)


def largest_partition_share(df):
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("rows_per_task", [20, 10**9])
def test_skew_aware_left_join_matches_plain_left_join_with_skew_on_any_side(
    spark, rows_per_task
):
    left_df = make_keyed_df(
        spark,
        "a",
        {
            "left": 300,
            "right": 1,
            "all": 9,
            "alone": 200,
            None: 200,
            "plain": 1,
            "last": 2,
        },
    )
    first_right_df = make_keyed_df(
        spark,
        "b",
        {"left": 1, "right": 300, "all": 8, None: 100, "plain": 1, "orphan": 100},
    )
    second_right_df = make_keyed_df(spark, "c", {"right": 2, "all": 7, "last": 150})
    expected_df = left_df.join(first_right_df, "key", "left").join(
        second_right_df, "key", "left"
    )
    assert_same_rows(
        skew_aware_left_join(
            left_df, [first_right_df, second_right_df], ["key"], rows_per_task
        ),
        expected_df,
    )


@pytest.mark.parametrize(
    ("left_counts", "right_counts"),
    [
        ({"hot": 6_000}, {"hot": 1}),
        ({"hot": 1}, {"hot": 6_000}),
        ({"hot": 80}, {"hot": 80}),
        ({None: 6_000}, {"x": 1}),
    ],
)
def test_skew_aware_left_join_distributes_hot_key_across_partitions(
    spark, left_counts, right_counts
):
    left_df = make_keyed_df(spark, "a", left_counts)
    right_df = make_keyed_df(spark, "b", right_counts)
    assert (
        largest_partition_share(
            skew_aware_left_join(left_df, [right_df], ["key"], rows_per_task=10**9)
        )
        == 1
    )
    assert (
        largest_partition_share(
            skew_aware_left_join(left_df, [right_df], ["key"], rows_per_task=50)
        )
        < 0.25
    )


def test_lookup_join_distributes_duplicate_rows_across_partitions(spark):
    duplicates_df = spark.range(6_000, numPartitions=60).selectExpr(
        "'hot' AS key", "1 AS a"
    )
    joined_df = lookup_join(
        duplicates_df, make_keyed_df(spark, "b", {"hot": 1}), ["key"], rows_per_task=50
    )
    assert collect_sorted_tuples(joined_df.groupBy("key", "a", "b").count()) == [
        ("hot", 1, 0, 6_000)
    ]
    assert largest_partition_share(joined_df) < 0.25


@pytest.mark.parametrize("strictly_before", [False, True])
def test_as_of_join_matches_latest_prior_row(spark, strictly_before):
    rng = random.Random(1)
    dates = [date(2023, month, 1) for month in range(1, 13)]
    history_rows = [
        (key, effective_date, rng.choice([None, 1, 2]))
        for key in "abc"
        for effective_date in rng.sample(dates, 4)
    ]
    left_rows = [
        (rng.choice(["a", "a", "a", "b", "z", None]), rng.choice([*dates, None]))
        for _ in range(400)
    ]

    def find_latest_match(key, as_of_date):
        candidates = [
            row[1:]
            for row in history_rows
            if row[0] == key
            and as_of_date
            and (row[1] < as_of_date or row[1] == as_of_date and not strictly_before)
        ]
        return max(candidates, default=(None, None))

    joined_df = as_of_join(
        create_local_dataframe(spark, left_rows, "key string, day date"),
        create_local_dataframe(
            spark, history_rows, "key string, since date, value int"
        ),
        *("key", "day", "since", strictly_before),
        rows_per_task=10,
    )
    assert Counter(map(tuple, joined_df.collect())) == Counter(
        (*row, *find_latest_match(*row)) for row in left_rows
    )


def generate_edge_case_numbers(seed, size=1_500):
    """Generate float32 values: about a third are constant, the rest tightly clustered, huge, tiny, negative or zero."""
    rng = random.Random(seed)
    samplers = [
        lambda: 42.0,
        lambda: 1_000 + rng.random() / 100,
        lambda: rng.choice([0.0, -0.0, 3e38, -3e38, 1e-44, rng.gauss(0, 5)]),
    ]
    return [float(np.float32(rng.choice(samplers)())) for _ in range(size)]


def test_correlations_use_pairwise_complete_rows_and_are_stable_with_large_offsets(
    spark,
):
    rng = np.random.default_rng(6)
    base = rng.normal(size=500)
    columns = {
        "base": base,
        "far": 1e9 + base + rng.normal(size=500),
        "holes": np.where(
            base > 0, rng.normal(size=500), rng.choice([np.nan, np.inf], size=500)
        ),
        "partly_constant": np.where(base > 0, 0.1, base),
    }
    df = create_local_dataframe(
        spark,
        np.column_stack(list(columns.values())).tolist(),
        ", ".join(f"{name} double" for name in columns),
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "16"}):
        correlations = collect_sorted_tuples(
            compute_feature_correlations(
                df.repartitionByRange(4, "base"), list(columns)
            )
        )
    assert len(correlations) == 6
    for a, b, row_count, correlation in correlations:
        finite_mask = np.isfinite(columns[a]) & np.isfinite(columns[b])
        expected = (
            None
            if (a, b) == ("holes", "partly_constant")
            else pytest.approx(
                np.corrcoef(columns[a][finite_mask], columns[b][finite_mask])[0, 1]
            )
        )
        assert (row_count, correlation) == (finite_mask.sum(), expected)


def test_connected_components_converges_quickly_on_chain_hub_and_cycle(
    spark, monkeypatch
):
    chain_edges = [(f"chain{i:04}", f"chain{i + 1:04}") for i in range(1_000)]
    hub_edges = [("hub", f"hub{i}") for i in range(2_000)]
    cycle_edges = [
        ("cycle1", "cycle2"),
        ("cycle2", "cycle3"),
        ("cycle3", "cycle1"),
        ("cycle2", "cycle1"),
        ("self", "self"),
        (None, "x"),
    ]
    iterations = []
    original_first_neighbours = components._first_neighbours
    monkeypatch.setattr(
        components,
        "_first_neighbours",
        lambda edges, seed: iterations.append(seed)
        or original_first_neighbours(edges, seed),
    )
    components_df = components.connected_components(
        create_local_dataframe(
            spark, chain_edges + hub_edges + cycle_edges, "a string, b string"
        )
    )
    summary_df = (
        components_df.groupBy("component")
        .agg(F.count("*"), F.min("node"), F.max("node"))
        .drop("component")
    )
    assert collect_sorted_tuples(summary_df) == [
        (3, "cycle1", "cycle3"),
        (1_001, "chain0000", "chain1000"),
        (2_001, "hub", "hub999"),
    ]
    assert len(iterations) <= 16
