"""Tests for matching rows against the erasure registry, with and without a broadcast join."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from lendmart.plans import erasures
from lendmart.runtime import create_local_dataframe
from tests.support import settings


@pytest.fixture(params=[erasures.BROADCAST_BYTES, 0], ids=["broadcast", "sliced"])
def erased(spark, tmp_path, monkeypatch, request) -> erasures.ErasureRegistry:
    monkeypatch.setattr(erasures, "BROADCAST_BYTES", request.param)
    registry = erasures.ErasureRegistry(spark, str(tmp_path / "erased"))
    registry.add(create_local_dataframe(spark, [("CU1",), ("CU2",)], "person string"))
    return registry


def test_each_row_is_erased_or_retained_exactly_once(spark, erased):
    erased_ids = 3 * ["CU1", "cu1 ", "CU2"]
    retained_ids = 3 * ["CU10", "CU3", "", " ", None]
    df = create_local_dataframe(
        spark, [(value,) for value in erased_ids + retained_ids], "customer_id string"
    ).repartition(5)
    for result_df, expected_ids in (
        (erased.rows_of_erased(df), erased_ids),
        (erased.skip(df), retained_ids),
    ):
        assert result_df.columns == df.columns
        assert Counter(row.customer_id for row in result_df.collect()) == Counter(
            expected_ids
        )
    assert erased.skip(df.limit(0)).isEmpty()


def test_skip_lines_drops_all_duplicates_of_line_with_erased_customer(spark, erased):
    # Synthetic lines with unclosed quotes.
    lines_df = create_local_dataframe(
        spark, 4 * [('"cu1,CU2,7',), ('"CU10,7',)], "raw_line string"
    )
    assert [row.raw_line for row in erased.skip_lines(lines_df).collect()] == 4 * [
        '"CU10,7'
    ]


@pytest.mark.parametrize("hot_id", ["'CU7'", "NULL"])
def test_skip_distributes_hot_key_across_partitions(spark, erased, hot_id):
    df = spark.range(0, 16_000, numPartitions=16).selectExpr(
        f"IF(id % 100 = 0, 'CU1', {hot_id}) AS customer_id"
    )
    no_aqe_or_broadcast_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
    }
    with settings(spark, no_aqe_or_broadcast_conf):
        partition_sizes = Counter(
            partition_id
            for (partition_id,) in erased.skip(df)
            .select(F.spark_partition_id())
            .collect()
        )
    assert (
        partition_sizes.total() == 15_840
        and max(partition_sizes.values()) <= partition_sizes.total() / 4
    )
