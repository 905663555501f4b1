from __future__ import annotations

import gzip
import random
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from lendmart.months import generate_month_starts
from lendmart.runtime import (
    SESSION_DEFAULTS,
    apply_session_defaults,
    parallel_map,
    create_local_dataframe,
    materialize,
    make_scratch_path,
    get_shared_dir,
    temporary_folder,
    temporary_intermediates,
)
from lendmart.sources import snapshots
from lendmart.sources.csv_files import (
    CsvFiles,
    CsvReader,
    read_csv,
    drop_header_rows,
    write_csv,
)
from lendmart.sources.files import move, write_text_file
from lendmart.sources.published import publish, read_published
from lendmart.sources.snapshots import SnapshotTable
from tests.support import (
    get_file_mtimes,
    get_physical_plan,
    settings,
    started_jobs,
    collect_sorted_tuples,
)

JANUARY, FEBRUARY, MARCH = MONTHS = generate_month_starts("2023-01-01", "2023-03-01")
COLUMNS = ("id", "snapshot_date", "note")


def make_df(spark, *rows):
    return create_local_dataframe(
        spark, rows, "id string, snapshot_date date, note string"
    )


@pytest.fixture(params=["csv", "parquet"])
def table(spark, tmp_path, request):
    table = SnapshotTable(spark, str(tmp_path / "table"), COLUMNS, request.param)
    table.replace(make_df(spark, *[("old", month, "x") for month in MONTHS]), MONTHS)
    return table


def test_replace_leaves_other_partitions_untouched(spark, table):
    mtimes_before = get_file_mtimes(table.folder(JANUARY)) | get_file_mtimes(
        table.folder(MARCH)
    )
    row_counts = table.replace(
        make_df(spark, ("new", FEBRUARY, "y"), ("not asked for", MARCH, "y")),
        [FEBRUARY],
    )
    assert row_counts == {FEBRUARY: 1}
    assert collect_sorted_tuples(table.read()) == [
        ("new", FEBRUARY, "y"),
        ("old", JANUARY, "x"),
        ("old", MARCH, "x"),
    ]
    assert (
        get_file_mtimes(table.folder(JANUARY)) | get_file_mtimes(table.folder(MARCH))
        == mtimes_before
    )


def test_partition_without_rows_is_truncated_and_stays_readable(spark, table):
    assert table.replace(make_df(spark, ("new", MARCH, "y")), [FEBRUARY, MARCH]) == {
        FEBRUARY: 0,
        MARCH: 1,
    }
    empty_df = table.read([FEBRUARY])
    assert (empty_df.count(), empty_df.dtypes) == (
        0,
        [("id", "string"), ("snapshot_date", "date"), ("note", "string")],
    )
    assert table.replace(make_df(spark), MONTHS) == dict.fromkeys(MONTHS, 0)
    assert table.read(MONTHS).count() == 0


def test_failed_write_leaves_table_unchanged(spark, table):
    df = make_df(spark, ("a", JANUARY, "y"), ("b", MARCH, "y")).repartition(2)
    with pytest.raises(Exception, match="disk full"):
        table.replace(
            df.withColumn(
                "note", F.expr("IF(id = 'b', raise_error('disk full'), note)")
            ),
            MONTHS,
            rebalance=False,
        )
    assert collect_sorted_tuples(table.read(), "id") == [("old",)] * 3


def test_read_prunes_partitions_and_fails_on_missing_partition(table):
    assert all("2023-02-01" in path for path in table.read([FEBRUARY]).inputFiles())
    assert "PartitionFilters: [isnotnull(snapshot_date" in get_physical_plan(
        table.read().filter(F.col("snapshot_date") == MARCH)
    )
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        table.read(generate_month_starts("2023-03-01", "2023-04-01"))


def test_interrupted_rewrite_recovers_from_staged_rows(spark, table, monkeypatch):
    def truncate_partition_and_interrupt(self, *_, **__):
        make_df(spark).drop("snapshot_date").write.format(self.format).mode(
            "overwrite"
        ).save(self.folder(FEBRUARY))
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(SnapshotTable, "_write", truncate_partition_and_interrupt)
        table.rewrite(
            table.read([FEBRUARY]).withColumn("note", F.lit("merged")), [FEBRUARY]
        )
    table.recover()
    assert collect_sorted_tuples(table.read(), "snapshot_date", "note") == [
        (JANUARY, "x"),
        (FEBRUARY, "merged"),
        (MARCH, "x"),
    ]


@pytest.mark.parametrize("manifest", ["kept", "damaged"])
def test_read_merges_schemas_with_added_missing_and_reordered_columns(
    spark, table, manifest
):
    def make_single_row_df(month, **values):
        return (
            spark.range(1)
            .select(*map(F.lit, [*values.values(), month]))
            .toDF(*values, "snapshot_date")
        )

    table.replace(
        make_single_row_df(FEBRUARY, Branch="007", note="b", id="wide"), [FEBRUARY]
    )
    table.replace(make_single_row_df(MARCH, id="narrow"), [MARCH])
    table.append(make_single_row_df(MARCH, branch="008", id="added"), "stream", 0)
    if manifest == "damaged":
        write_text_file(spark, f"{table.path}/_manifest.json", '{"cut off on purpose')
    assert collect_sorted_tuples(table.read(), *COLUMNS, "branch") == [
        ("added", MARCH, None, "008"),
        ("narrow", MARCH, None, None),
        ("old", JANUARY, "x", None),
        ("wide", FEBRUARY, "b", "007"),
    ]
    assert table.read([JANUARY]).columns == list(COLUMNS)


def test_read_does_not_trigger_spark_job(spark, table):
    with started_jobs(spark) as jobs:
        table.read(MONTHS)
    assert jobs == []


def test_csv_round_trips_arbitrary_text(spark, tmp_path):
    rng = random.Random(5)
    chars = ['"', ",", "\\", "\n", "\r", " ", "\t", "#", "0", "é", "﻿", " ", "😀", "\0"]
    text_pairs = [
        ["".join(rng.choices(chars, k=rng.randrange(5))) for _ in range(2)]
        for _ in range(3_000)
    ]
    rows = [
        (row_id, JANUARY, note)
        for row_id, note in [*text_pairs, ["id", "note"], ["x" * 100_000, ""]]
    ]
    files = write_csv(make_df(spark, *rows), str(tmp_path / "feed"))
    table = SnapshotTable(spark, str(tmp_path / "table"), COLUMNS, "csv")
    table.replace(read_csv(spark, files.path, multiline=files.multiline), [JANUARY])
    assert collect_sorted_tuples(table.read()) == collect_sorted_tuples(
        make_df(
            spark,
            *[(row_id or None, month, note or None) for row_id, month, note in rows],
        )
    )


def test_read_csv_supports_bom_crlf_and_type_inference(spark, tmp_path):
    (tmp_path / "feed.csv").write_bytes(
        b'\xef\xbb\xbfid,amount\r\n007,1.5\r\n8,"2"\r\n'
    )
    assert collect_sorted_tuples(
        read_csv(spark, str(tmp_path / "feed.csv")), "id", "amount"
    ) == [("007", "1.5"), ("8", "2")]
    assert read_csv(spark, str(tmp_path / "feed.csv"), infer_types=True).dtypes == [
        ("id", "int"),
        ("amount", "double"),
    ]


def test_read_csv_parses_each_file_with_its_own_header(spark, tmp_path):
    (tmp_path / "a b+%.csv").write_text("id,note\n1,x\n")
    (tmp_path / "b.csv.gz").write_bytes(gzip.compress(b"NOTE,id,more\ny,2,z\n"))
    assert collect_sorted_tuples(
        read_csv(spark, str(tmp_path)), "id", "note", "more"
    ) == [("1", "x", None), ("2", "y", "z")]
    (tmp_path / "c.csv").write_text('id,note\n3,"open\n')
    with pytest.raises(Exception, match="malformed record in c.csv"):
        read_csv(spark, str(tmp_path)).collect()


@pytest.mark.parametrize("split_bytes", ["1000", "128m"])
@pytest.mark.parametrize("multiline", [False, True])
def test_malformed_lines_are_isolated_regardless_of_line_endings_and_split_size(
    spark, tmp_path, multiline, split_bytes
):
    # Deliberately corrupted for the test.
    malformed_lines = ['a,"unclosed', 'b,str"ay', "c", "d,too,many"]
    valid_text = "".join(
        f'{n},"x, ""y"""' + ("\n", "\r\n", "\r")[n % 3] for n in range(500)
    )
    text = (
        "\ufeffid,note\r\n"
        + "".join(f"{valid_text}{line}\n\n" for line in malformed_lines)
        + 'e,"two\r\nlines"\r\nid,note'
    )
    (tmp_path / "feed.csv").write_bytes(text.encode())
    with settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        records_df = CsvReader.at(
            spark, CsvFiles(str(tmp_path), multiline), ["id", "note"]
        ).records()
        assert (records_df.rdd.getNumPartitions() > 1) == (split_bytes == "1000")
        records_df = drop_header_rows(records_df)
        valid_rows = collect_sorted_tuples(
            records_df.filter("_fault IS NULL"), "id", "note"
        )
        malformed_rows = collect_sorted_tuples(
            records_df.filter("_fault IS NOT NULL"), "_line"
        )
    multiline_rows = [("e", "two\r\nlines")] if multiline else []
    assert valid_rows == sorted(
        [(str(n), 'x, "y"') for n in range(500)] * 4 + multiline_rows + [("id", "note")]
    )
    assert [line for (line,) in malformed_rows] == sorted(
        malformed_lines + ([] if multiline else ['e,"two', 'lines"'])
    )


def test_append_is_idempotent_across_failures_and_retries(spark, table, monkeypatch):
    batch_df = make_df(spark, *[("new", month, "y") for month in MONTHS])

    def fail_move_for_march(spark, source, target):
        if str(MARCH) in source:
            raise OSError("stopped")
        move(spark, source, target)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(snapshots, "move", fail_move_for_march)
        table.append(batch_df, "stream", 0)
    assert table.read().count() == 5
    for _ in range(2):
        table.append(batch_df, "stream", 0)
    assert collect_sorted_tuples(table.read(), "id") == [("new",)] * 3 + [("old",)] * 3


def test_partition_with_many_appended_files_is_compacted(spark, table, monkeypatch):
    monkeypatch.setattr(snapshots, "MAX_APPENDED_FILES", 3)
    january_mtimes = get_file_mtimes(table.folder(JANUARY))
    for batch_id in range(3):
        table.append(make_df(spark, (str(batch_id), MARCH, "y")), "stream", batch_id)
    assert collect_sorted_tuples(table.read([MARCH]), "id") == [
        ("0",),
        ("1",),
        ("2",),
        ("old",),
    ]
    assert (
        len(table.read([MARCH]).inputFiles()) == 1
        and get_file_mtimes(table.folder(JANUARY)) == january_mtimes
    )


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert get_shared_dir(spark) == checkpoint_dir
    assert Path(make_scratch_path(spark, "a")).parent == Path(checkpoint_dir)
    assert make_scratch_path(spark, "a") != make_scratch_path(spark, "a")


def test_parallel_map_waits_for_all_actions_before_raising(spark):
    completed_counts = []
    with pytest.raises(ZeroDivisionError):
        parallel_map(
            spark,
            lambda divisor: completed_counts.append(spark.range(6 // divisor).count()),
            [0, 1, 2],
        )
    assert sorted(completed_counts) == [3, 6]


def test_publish_replaces_only_current_version_and_only_on_success(spark, tmp_path):
    unrelated_file = tmp_path / "bystander.txt"
    unrelated_file.write_text("kept")
    publish(spark.range(3), str(tmp_path))
    with pytest.raises(Exception, match="disk full"):
        publish(
            spark.range(5).selectExpr("IF(id = 4, raise_error('disk full'), id) AS id"),
            str(tmp_path),
        )
    assert collect_sorted_tuples(read_published(spark, str(tmp_path))) == [
        (0,),
        (1,),
        (2,),
    ]

    publish(spark.range(0), str(tmp_path))
    empty_df = read_published(spark, str(tmp_path))
    assert (empty_df.columns, empty_df.count(), unrelated_file.read_text()) == (
        ["id"],
        0,
        "kept",
    )


def test_temporary_intermediates_cleans_up_only_its_own_scope(spark):
    def materialize_file(_=None) -> Path:
        return Path(
            materialize(spark.range(1), "test").inputFiles()[0].removeprefix("file:")
        )

    preexisting_file = materialize_file()
    with temporary_intermediates(spark), ThreadPoolExecutor(1) as executor:
        with temporary_intermediates(spark):
            nested_file = materialize_file()
        scoped_files = [
            materialize_file(),
            *parallel_map(spark, materialize_file, range(2)),
        ]
        other_thread_file = executor.submit(materialize_file).result()
        assert not nested_file.exists() and all(path.exists() for path in scoped_files)
    assert not any(path.exists() for path in scoped_files)
    assert (
        preexisting_file.exists()
        and other_thread_file.exists()
        and materialize_file().exists()
    )


def test_temporary_folder_is_retained_on_failure(spark):
    with pytest.raises(ZeroDivisionError), temporary_folder(spark, "test") as temp_dir:
        spark.range(1).write.parquet(temp_dir)
        raise ZeroDivisionError
    assert spark.read.parquet(temp_dir).count() == 1


def test_session_defaults_do_not_override_user_config(spark):
    user_conf = dict.fromkeys(SESSION_DEFAULTS, "12345")
    with settings(spark, user_conf):
        apply_session_defaults(spark)
        assert {key: spark.conf.get(key) for key in user_conf} == user_conf


def test_large_partition_is_written_by_multiple_tasks_and_small_partition_by_one(
    spark, tmp_path
):
    month_col = F.when(F.col("id") < 10, JANUARY).otherwise(FEBRUARY)
    skewed_df = spark.range(0, 40_000, numPartitions=8).select(
        F.xxhash64("id").alias("id"), month_col.alias("snapshot_date")
    )
    table = SnapshotTable(spark, str(tmp_path))
    with settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k"}):
        assert table.replace(skewed_df, [JANUARY, FEBRUARY]) == {
            JANUARY: 10,
            FEBRUARY: 39_990,
        }
    assert len(table.read([JANUARY]).inputFiles()) == 1
    assert len(table.read([FEBRUARY]).inputFiles()) >= 4
