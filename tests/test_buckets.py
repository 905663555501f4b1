"""Tests that bucketed tables limit write amplification and recover from interrupted writes without data loss."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from lendmart.months import generate_month_starts
from lendmart.operators.joins import skew_aware_left_join
from lendmart.sources.buckets import BucketedTable, LostBucketError
from tests.support import (
    assert_same_rows,
    get_file_mtimes,
    settings,
    started_jobs,
    collect_sorted_tuples,
)

JANUARY, FEBRUARY = MONTHS = generate_month_starts("2023-01-01", "2023-02-01")


def make_df(spark, num_rows, note="old", month=JANUARY):
    return (
        spark.range(num_rows)
        .selectExpr("id", "xxhash64(id, 1) AS noise", f"'{note}' AS note")
        .withColumn("snapshot_date", F.lit(month))
    )


def merge(table, updates_df):
    affected_parts = table.parts_of(updates_df, [JANUARY])
    table.replace_parts(
        updates_df.unionByName(
            table.read_parts(affected_parts).join(updates_df, "id", "anti")
        ),
        affected_parts,
    )


def count_by_note(table):
    return dict(collect_sorted_tuples(table.read().groupBy("note").count()))


def test_bytes_written_by_sparse_merge_do_not_grow_with_table_size(spark, tmp_path):
    bytes_written = []
    for num_rows in (6_000, 48_000):
        table = BucketedTable(
            spark, str(tmp_path / str(num_rows)), key="id", bucket_bytes=10_000
        )
        table.expecting({JANUARY: 12 * num_rows}).replace(
            make_df(spark, num_rows), [JANUARY]
        )
        files_before = table.files([JANUARY])
        merge(table, make_df(spark, 5, "new"))
        new_files = set(table.files([JANUARY])) - set(files_before)
        assert len(new_files) <= 5 < len(files_before) and count_by_note(table) == {
            "new": 5,
            "old": num_rows - 5,
        }
        bytes_written.append(
            sum(Path(table.path, name).stat().st_size for name in new_files)
        )
    assert (
        max(bytes_written) <= 5 * 2 * table.bucket_bytes
        and bytes_written[1] < 2 * bytes_written[0]
    )


def test_oversized_snapshot_is_rebucketed_without_data_loss(spark, tmp_path):
    table = BucketedTable(spark, str(tmp_path), key="id", bucket_bytes=10_000)
    table.replace(
        make_df(spark, 3_000).union(make_df(spark, 9, "other", FEBRUARY)), MONTHS
    )
    february_mtimes = get_file_mtimes(table.folder(FEBRUARY))
    table.add(make_df(spark, 2, "added"))
    merge(table, make_df(spark, 1, "new"))
    assert count_by_note(table) == {"added": 1, "new": 1, "old": 2_999, "other": 9}
    assert (
        len(table.files([JANUARY])) >= 4
        and get_file_mtimes(table.folder(FEBRUARY)) == february_mtimes
    )

    assert table.replace(make_df(spark, 1, "only"), [JANUARY]) == {JANUARY: 1}
    assert count_by_note(table) == {"only": 1, "other": 9}


def test_externally_written_snapshots_are_read_and_then_bucketed(spark, tmp_path):
    make_df(spark, 50).write.partitionBy("snapshot_date").parquet(
        str(tmp_path / "table")
    )
    table = BucketedTable(spark, str(tmp_path / "table"), key="id", min_buckets=2)
    table.replace(make_df(spark, 3, "other", FEBRUARY), [FEBRUARY])
    assert count_by_note(table) == {"old": 50, "other": 3}
    merge(table, make_df(spark, 1, "new"))
    assert count_by_note(table) == {"new": 1, "old": 49, "other": 3}


def test_compacts_only_buckets_over_the_file_limit(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("lendmart.sources.snapshots.MAX_APPENDED_FILES", 2)
    table = BucketedTable(spark, str(tmp_path), key="id", min_buckets=4)
    table.replace(make_df(spark, 100), [JANUARY])
    files_before = table.files([JANUARY])
    for _ in range(2):
        table.add(make_df(spark, 1, "added"))
    files_after = table.files([JANUARY])
    assert (
        len(files_after),
        len(set(files_before) & set(files_after)),
        count_by_note(table),
    ) == (4, 3, {"added": 2, "old": 100})


@pytest.mark.parametrize("new_files", ["staged", "gone"])
def test_interrupted_commit_is_recovered_or_raises(
    spark, tmp_path, monkeypatch, new_files
):
    table = BucketedTable(spark, str(tmp_path / "table"), key="id")
    table.replace(make_df(spark, 10), [JANUARY])
    original_overwrite = BucketedTable._overwrite
    bucket_dir = f"snapshot_date={JANUARY}/key_bucket=0"

    def interrupt_before_final_rename(*args, **kwargs):
        original_overwrite(*args, **kwargs)
        uncommitted_dir = (
            tmp_path
            / ("table/.spark-staging-1" if new_files == "staged" else "elsewhere")
            / bucket_dir
        )
        uncommitted_dir.parent.mkdir(parents=True)
        Path(table.path, bucket_dir).rename(uncommitted_dir)
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(BucketedTable, "_overwrite", interrupt_before_final_rename)
        merge(table, make_df(spark, 1, "new"))
    if new_files == "gone":
        with pytest.raises(LostBucketError):
            merge(table, make_df(spark, 1, "new"))
        table.replace(make_df(spark, 10), [JANUARY])
    merge(table, make_df(spark, 1, "new"))
    assert count_by_note(table) == {"new": 1, "old": 9}


def test_hot_keys_recorded_on_write_let_join_skip_skew_detection(spark, tmp_path):
    table = BucketedTable(spark, str(tmp_path), key="id", notes_frequent_keys=True)
    table.replace(
        make_df(spark, 500).withColumn("id", F.expr("IF(id < 400, id, NULL)")),
        [JANUARY],
    )
    right_df = spark.range(300).selectExpr("id", "-id AS value")
    with started_jobs(spark) as job_ids:
        joined_df = skew_aware_left_join(
            table.read(), [right_df], ["id"], 50, table.frequent_keys([JANUARY])
        )
    assert job_ids == [] and table.frequent_keys(MONTHS) is None
    assert_same_rows(joined_df, table.read().join(right_df, "id", "left"))

    table.add(make_df(spark, 6_000).withColumn("id", F.lit(7).cast("long")))
    assert table.frequent_keys([JANUARY]) == {
        spark.range(7, 8).select(F.xxhash64("id")).first()[0]
    }
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "16",
        },
    ):
        joined_df = skew_aware_left_join(
            table.read(), [right_df], ["id"], 50, table.frequent_keys([JANUARY])
        )
        assert (
            max(
                count
                for _, count in joined_df.groupBy(F.spark_partition_id())
                .count()
                .collect()
            )
            < 1_500
        )
        assert_same_rows(joined_df, table.read().join(right_df, "id", "left"))
