"""Tests that bulk loads and incremental updates avoid unnecessary shuffles and I/O. All test data is synthetic."""

from __future__ import annotations

import gzip
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from lendmart.months import generate_month_starts
from lendmart.plans import corrections, gold
from lendmart.plans.audit import audit_datamart
from lendmart.plans.datamart import Datamart
from lendmart.schemas import ATTRIBUTES, CUSTOMER_FEEDS, FEEDS, FINANCIALS
from lendmart.sources.csv_files import write_csv
from lendmart.sources.snapshots import SnapshotTable
from tests.support import (
    assert_same_rows,
    get_file_mtimes,
    late_rows,
    settings,
    shuffled_bytes,
    collect_sorted_tuples,
)

JANUARY, FEBRUARY = MONTHS = generate_month_starts("2024-01-01", "2024-02-01")
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def make_incompressible_df(spark, feed, num_customers, base_dir):
    """Return a Parquet-backed DataFrame of high-entropy feed rows, one per customer for each of the two months."""
    column_exprs = {
        name: F.expr(f"string(abs(hash(id, '{name}')))") for name in feed.declared
    }
    column_exprs |= {
        "customer_id": F.expr("concat('C', id DIV 2)"),
        "loan_id": F.expr("concat('L', id DIV 2)"),
    }
    column_exprs |= {
        "snapshot_date": F.expr(f"IF(id % 2 = 0, '{JANUARY}', '{FEBRUARY}')")
    }
    df = spark.range(2 * num_customers, numPartitions=2).select(
        *(column_exprs[name].alias(name) for name in feed.declared)
    )
    df.write.parquet(str(base_dir / feed.name))
    return spark.read.parquet(str(base_dir / feed.name))


def build_silver_mart(spark, base_dir, num_customers, feeds=CUSTOMER_FEEDS):
    mart = Datamart(spark, str(base_dir / "mart"))
    mart.backfill_bronze(
        {
            feed: make_incompressible_df(spark, feed, num_customers, base_dir)
            for feed in feeds
        },
        MONTHS,
    )
    mart.backfill_silver(MONTHS, feeds)
    return mart


def join_silver_tables(mart):
    return gold.feature_store(
        *(mart.silver(feed).read(MONTHS) for feed in CUSTOMER_FEEDS)
    )


def test_large_feed_is_ingested_compressed_without_shuffle(spark, tmp_path):
    mart = Datamart(spark, str(tmp_path / "mart"))
    df = make_incompressible_df(spark, ATTRIBUTES, 20_000, tmp_path)
    df = df.withColumn("name", F.expr("""concat(' "a",\\r\\n', name)"""))
    with shuffled_bytes(spark) as shuffle_sizes:
        assert mart.land(ATTRIBUTES, df, MONTHS) == {JANUARY: 20_000, FEBRUARY: 20_000}
    bronze = mart.bronze(ATTRIBUTES)
    assert sum(shuffle_sizes) == 0 and bronze.compressed(MONTHS) == list(MONTHS)
    assert gzip.decompress(
        Path(bronze.path, bronze.files(MONTHS)[0]).read_bytes()
    ).startswith(b"customer_id,name,")
    assert_same_rows(
        bronze.read(MONTHS), df.withColumn("snapshot_date", F.to_date("snapshot_date"))
    )


def test_single_multi_file_append_does_not_trigger_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("lendmart.sources.snapshots.MAX_APPENDED_FILES", 2)
    table = SnapshotTable(spark, str(tmp_path / "table"), format="csv")
    df = make_incompressible_df(spark, FINANCIALS, 4_000, tmp_path)
    table.add(df)
    assert len(table.files([JANUARY])) == 2 and all(
        "/batch-" in path for path in table.files(MONTHS)
    )
    table.add(df)
    assert (
        not any("/batch-" in path for path in table.files(MONTHS))
        and table.read().count() == 16_000
    )


def test_merge_shuffles_only_rows_with_affected_keys(spark, tmp_path):
    mart = build_silver_mart(spark, tmp_path, 8_000)
    mart.publish_features(MONTHS)
    updates = [
        {"customer_id": "C7", "snapshot_date": month, "num_of_loan": 3}
        for month in MONTHS
    ]
    with settings(spark, NO_BROADCAST_CONF), shuffled_bytes(spark) as shuffle_sizes:
        corrections.refresh_features(
            mart, late_rows(spark, FINANCIALS, updates), MONTHS
        )
    features_df = mart.feature_store.read(MONTHS)
    assert (
        sum(shuffle_sizes) < 50_000
        and features_df.filter("num_of_loan = 3").count() == 2
    )
    assert_same_rows(features_df, join_silver_tables(mart).select(*features_df.columns))


def test_audit_joins_features_once_despite_mismatches(spark, tmp_path):
    mart = build_silver_mart(spark, tmp_path, 2_000, FEEDS)
    mart.backfill_gold(MONTHS)
    mart.feature_store.replace(join_silver_tables(mart).limit(0), MONTHS)
    with settings(spark, NO_BROADCAST_CONF):
        with shuffled_bytes(spark) as baseline_sizes:
            join_silver_tables(mart).repartition(4).write.format("noop").mode(
                "overwrite"
            ).save()
        with shuffled_bytes(spark) as shuffle_sizes:
            report_df = audit_datamart(mart, MONTHS)
    assert report_df.agg(F.sum("missing_rows")).first()[0] == 4_000 and sum(
        shuffle_sizes
    ) < 1.25 * sum(baseline_sizes)


def test_large_csv_ingestion_compresses_output_and_quarantines_malformed_lines(
    spark, tmp_path
):
    mart = Datamart(spark, str(tmp_path / "mart"))
    df = make_incompressible_df(spark, ATTRIBUTES, 15_000, tmp_path)
    csv_files = write_csv(df, str(tmp_path / "feed"))
    Path(csv_files.path, "broken.csv").write_text(
        ",".join(ATTRIBUTES.declared) + "\ntoo,short\n"
    )
    with shuffled_bytes(spark) as shuffle_sizes:
        assert mart.land(ATTRIBUTES, csv_files, MONTHS) == {
            JANUARY: 15_000,
            FEBRUARY: 15_000,
        }
    assert sum(shuffle_sizes) < 50_000 and mart.bronze(ATTRIBUTES).compressed(
        MONTHS
    ) == list(MONTHS)
    assert [row.raw_line for row in mart.quarantine(ATTRIBUTES).read().collect()] == [
        "too,short"
    ]
    assert_same_rows(
        mart.bronze(ATTRIBUTES).read(),
        df.withColumn("snapshot_date", F.to_date("snapshot_date")),
    )


def test_feature_store_build_shuffles_once_and_writes_one_file_per_bucket(
    spark, tmp_path
):
    mart = Datamart(
        spark, build_silver_mart(spark, tmp_path, 2_000).root, bucket_bytes=200_000
    )
    with settings(spark, NO_BROADCAST_CONF):
        with shuffled_bytes(spark) as baseline_sizes:
            gold.feature_store(
                *(mart.silver(feed).read() for feed in CUSTOMER_FEEDS), set()
            ).write.parquet(str(tmp_path / "joined"))
        with shuffled_bytes(spark) as shuffle_sizes:
            mart.publish_features(MONTHS)
    bucket_dirs = [path.rpartition("/")[0] for path in mart.feature_store.files(MONTHS)]
    assert (
        sum(shuffle_sizes) < 1.25 * sum(baseline_sizes)
        and len(bucket_dirs) == len(set(bucket_dirs)) > 2
    )
    features_df = mart.feature_store.read(MONTHS)
    assert_same_rows(features_df, join_silver_tables(mart).select(*features_df.columns))


@pytest.mark.parametrize(("buckets", "is_shuffled"), [(4, False), (16, True)])
def test_silver_write_skips_shuffle_for_months_with_few_buckets(
    spark, tmp_path, buckets, is_shuffled
):
    mart = Datamart(spark, str(tmp_path / "mart"))
    mart.land(
        ATTRIBUTES, make_incompressible_df(spark, ATTRIBUTES, 20_000, tmp_path), MONTHS
    )
    mart = Datamart(
        spark,
        mart.root,
        max(mart.bronze(ATTRIBUTES).sizes(MONTHS).values()) // buckets + 1,
    )
    with settings(spark, {"spark.sql.files.minPartitionNum": "1"}), shuffled_bytes(
        spark
    ) as shuffle_sizes:
        assert mart.refine(ATTRIBUTES, MONTHS) == {JANUARY: 20_000, FEBRUARY: 20_000}
    silver = mart.silver(ATTRIBUTES)
    assert (sum(shuffle_sizes) > 0) == is_shuffled and len(
        silver.files(MONTHS)
    ) == 2 * buckets
    stored_df = spark.read.parquet(silver.path)
    assert (
        stored_df.filter(
            f"key_bucket <> pmod(xxhash64(customer_id), {buckets})"
        ).count()
        == 0
    )
    assert_same_rows(silver.read(MONTHS), mart.cleaned(ATTRIBUTES, MONTHS))


def test_months_read_separately_do_not_share_a_task(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path / "table"), format="csv")
    table.replace(make_incompressible_df(spark, ATTRIBUTES, 10, tmp_path), MONTHS)
    with settings(spark, {"spark.sql.files.minPartitionNum": "1"}):
        for isolated_months, months_per_task in (
            ([], [(2,)]),
            ([JANUARY], [(1,), (1,)]),
        ):
            df = table.read(MONTHS, apart=isolated_months).withColumn(
                "task", F.spark_partition_id()
            )
            assert (
                collect_sorted_tuples(
                    df.groupBy("task")
                    .agg(F.count_distinct("snapshot_date"))
                    .drop("task")
                )
                == months_per_task
            )


@pytest.mark.parametrize(
    "name", ["plain", 'two\r\n"lines",'], ids=["plain", "multiline"]
)
def test_compressed_csv_export_round_trips(spark, tmp_path, name):
    df = make_incompressible_df(spark, ATTRIBUTES, 1_000, tmp_path).withColumn(
        "name", F.lit(name)
    )
    mart = Datamart(spark, str(tmp_path / "mart"))
    csv_files = write_csv(df, str(tmp_path / "feed"), 500, "snappy")
    assert len(list(Path(csv_files.path).glob("part-*.csv.snappy"))) == 4
    assert mart.land(ATTRIBUTES, csv_files, MONTHS) == {JANUARY: 1_000, FEBRUARY: 1_000}
    assert_same_rows(
        mart.bronze(ATTRIBUTES).read(),
        df.withColumn("snapshot_date", F.to_date("snapshot_date")),
    )


def test_rows_per_join_task_do_not_grow_with_feature_store_size(spark, tmp_path):
    few_partitions_conf = {
        "spark.sql.shuffle.partitions": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    max_rows_per_task = []
    for num_customers in (1_000, 8_000):
        mart = Datamart(
            spark,
            build_silver_mart(spark, tmp_path / str(num_customers), num_customers).root,
            bucket_bytes=300_000,
        )
        with settings(spark, NO_BROADCAST_CONF | few_partitions_conf):
            mart.publish_features(MONTHS)
            assert spark.conf.get("spark.sql.shuffle.partitions") == "2"
        feature_store = mart.feature_store
        rows_by_task = Counter()
        for path in feature_store.files(MONTHS):
            rows_by_task[Path(path).name.split("-")[1]] += pq.read_metadata(
                f"{feature_store.path}/{path}"
            ).num_rows
        assert rows_by_task.total() == 2 * num_customers
        max_rows_per_task.append(max(rows_by_task.values()))
    assert max_rows_per_task[1] < 3 * max_rows_per_task[0]
