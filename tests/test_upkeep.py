"""Tests for datamart maintenance: persisted cleaning rules, incremental updates, and audits."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from lendmart import cli
from lendmart.months import generate_month_starts
from lendmart.plans import corrections
from lendmart.plans.audit import audit_datamart, audit_and_repair, diff_snapshots
from lendmart.plans.datamart import Datamart, run_snapshot
from lendmart.plans.gold import LabelDefinition
from lendmart.plans.rules import DEFAULT_CLEANING_RULES, CleaningRules
from lendmart.runtime import create_local_dataframe
from lendmart.schemas import ATTRIBUTES, CLICKSTREAM, FEEDS, FINANCIALS, LEDGER
from lendmart.sources.snapshots import SnapshotTable
from lendmart.streaming.datamart import DatamartStream
from lendmart.streaming.inputs import read_delivery_stream, read_file_name_stream
from lendmart.streaming.outputs import Schedule
from tests.support import (
    make_csv_text,
    get_file_mtimes,
    late_rows,
    make_raw_df,
    collect_sorted_tuples,
)

JANUARY, FEBRUARY, MARCH = MONTHS = generate_month_starts("2024-01-01", "2024-03-01")


def make_row(key: object, month: object, **overrides: object) -> dict[str, object]:
    """Build a row usable in any feed, with `key` as both the customer ID and the loan ID."""
    defaults = {
        "installment_num": 6,
        "num_of_delayed_payment": "8_",
        "due_amt": 1,
        "age": "_",
    }
    return {
        "customer_id": key,
        "loan_id": key,
        "snapshot_date": month,
        **defaults,
        **overrides,
    }


def make_feed_dfs(spark, rows):
    return {feed: make_raw_df(spark, feed, rows) for feed in FEEDS}


def collect_discrepancies(report_df):
    return collect_sorted_tuples(
        report_df.filter("missing_rows + surplus_rows > 0 OR rebuilt").drop("layer")
    )


def deliver_and_run_stream(mart, base_dir: Path, months, rows, late_df) -> None:
    """Write financials as a CSV file and as late-arriving rows, then run the datamart stream to completion."""
    (base_dir / "in").mkdir(exist_ok=True)
    (base_dir / "in" / f"{len(get_file_mtimes(base_dir / 'in'))}.csv").write_text(
        make_csv_text(FINANCIALS.declared, rows)
    )
    late_df.write.parquet(str(base_dir / "late"), mode="append")
    file_streams = {FINANCIALS: read_file_name_stream(mart.spark, str(base_dir / "in"))}
    change_streams = {
        FINANCIALS: read_delivery_stream(mart.spark, FINANCIALS, str(base_dir / "late"))
    }
    DatamartStream(mart, months).start(
        file_streams, change_streams, Schedule(str(base_dir / "checkpoint"))
    ).awaitTermination()


def test_updated_rules_apply_to_monthly_runs_merges_and_streams(
    spark, tmp_path, capsys
):
    mart = Datamart(spark, str(tmp_path / "mart"))
    feed_dfs = make_feed_dfs(
        spark, [make_row(key, month) for key in "AB" for month in MONTHS]
    )
    mart.backfill(feed_dfs, MONTHS[:2])
    cli.main(["rules", mart.root, "--strip-underscores", "num_of_delayed_payment"])
    assert (
        f"financials is not yet cleaned by the last version in {JANUARY}, {FEBRUARY}\n"
        in capsys.readouterr().out
    )
    cli.main(["rules", mart.root, "--zero-placeholders", "age"])

    run_snapshot(spark, feed_dfs, mart.root, MARCH)
    corrections.refresh_features(
        mart,
        late_rows(spark, FINANCIALS, [make_row("A", JANUARY), make_row("A", MARCH)]),
        MONTHS,
    )
    late_df = late_rows(
        spark,
        FINANCIALS,
        [make_row("A", MARCH, num_of_delayed_payment="_9")],
        first_id=5,
    )
    deliver_and_run_stream(
        mart,
        tmp_path,
        MONTHS,
        [make_row("B", FEBRUARY), make_row("A", MARCH), make_row("B", MARCH)],
        late_df,
    )
    assert collect_sorted_tuples(
        mart.feature_store.read(),
        "snapshot_date",
        "customer_id",
        "num_of_delayed_payment",
        "age",
    ) == [
        *[(JANUARY, "A", 8, None), (JANUARY, "B", 8, None)],
        *[(FEBRUARY, "A", 8, None), (FEBRUARY, "B", 8, None), (FEBRUARY, "B", 8, None)],
        *[(MARCH, "A", 9, 0), (MARCH, "B", 8, 0), (MARCH, "B", 8, 0)],
    ]
    assert (
        mart.outdated_months(FINANCIALS, MONTHS) == []
        and len(mart.rules.history()) == 3
    )
    assert (
        Datamart(spark, str(tmp_path / "other")).rules.current()
        == DEFAULT_CLEANING_RULES
    )
    with pytest.raises(ValueError, match="not numbers of any feed: name"):
        CleaningRules(frozenset({"name"}))


def test_single_key_update_rewrites_one_file_per_affected_table(spark, tmp_path):
    mart = Datamart(spark, str(tmp_path / "mart"), bucket_bytes=16_000)
    months = [JANUARY]
    mart.backfill(
        make_feed_dfs(
            spark, [make_row(f"customer-{n:024}", JANUARY) for n in range(2_500)]
        ),
        months,
    )
    tables = mart.tables(["silver", "gold"])

    def count_removed_and_added_files(apply_change) -> dict[str, tuple[int, int]]:
        before = {name: set(table.files(months)) for (_, name), table in tables.items()}
        apply_change()
        after = {name: set(table.files(months)) for (_, name), table in tables.items()}
        counts = {
            name: (len(before[name] - after[name]), len(after[name] - before[name]))
            for name in before
        }
        return {name: count for name, count in counts.items() if any(count)}

    assert all(
        len(table.files(months)) >= 4
        for name, table in tables.items()
        if name != ("gold", "label_store")
    )
    updated_rows = [
        make_row(f"customer-{7:024}", JANUARY, overdue_amt=5, num_of_loan=3)
    ]
    for feed, gold_table_name in (
        (LEDGER, "label_store"),
        (FINANCIALS, "feature_store"),
    ):
        late_df = late_rows(spark, feed, updated_rows)
        counts = count_removed_and_added_files(
            lambda: corrections.refresh_gold(mart, feed, late_df, months)
        )
        assert counts == {feed.name: (1, 1), gold_table_name: (1, 1)}
    new_rows = [make_row(f"customer-{8:024}", JANUARY, num_of_loan=4)]
    counts = count_removed_and_added_files(
        lambda: deliver_and_run_stream(
            mart, tmp_path, months, new_rows, late_df.limit(0)
        )
    )
    assert counts == {"financials": (0, 1), "feature_store": (1, 1)}
    assert collect_sorted_tuples(
        mart.feature_store.read().agg(F.count("*"), F.sum("num_of_loan"))
    ) == [(2_501, 7)]
    assert collect_discrepancies(audit_datamart(mart, months)) == []


def test_retried_batch_rebuilds_only_incomplete_silver(spark, tmp_path, monkeypatch):
    mart = Datamart(spark, str(tmp_path / "mart"))
    months = [JANUARY]
    mart.backfill(
        make_feed_dfs(spark, [make_row(key, JANUARY) for key in "AB"]), months
    )
    late_df = late_rows(spark, FINANCIALS, [make_row("A", JANUARY, num_of_loan=3)])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr("lendmart.plans.increments.update_features", lambda *_: 1 / 0)
        deliver_and_run_stream(
            mart, tmp_path, months, [make_row("B", JANUARY, num_of_loan=4)], late_df
        )
    files_before_retry = mart.silver(FINANCIALS).files(months)
    deliver_and_run_stream(mart, tmp_path, months, [], late_df.limit(0))
    assert mart.silver(FINANCIALS).files(months) == files_before_retry
    assert collect_sorted_tuples(
        mart.feature_store.read().agg(F.count("*"), F.sum("num_of_loan"))
    ) == [(3, 7)]

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr("lendmart.plans.increments.extend_silver", lambda *_: 1 / 0)
        deliver_and_run_stream(
            mart,
            tmp_path,
            months,
            [make_row("B", JANUARY, num_of_loan=5)],
            late_df.limit(0),
        )
    deliver_and_run_stream(mart, tmp_path, months, [], late_df.limit(0))
    assert collect_sorted_tuples(
        mart.feature_store.read().agg(F.count("*"), F.sum("num_of_loan"))
    ) == [(4, 12)]


def test_merge_with_different_label_definition_relabels_entire_partition(
    spark, tmp_path
):
    mart = Datamart(spark, str(tmp_path), bucket_bytes=3_000)
    mart.reload_ledger(
        make_raw_df(spark, LEDGER, [make_row(n, JANUARY) for n in range(2_000)]),
        [JANUARY],
    )
    assert len(mart.label_store.files([JANUARY])) > 1
    corrections.refresh_labels(
        mart,
        late_rows(spark, LEDGER, [make_row(7, JANUARY)]),
        MONTHS,
        LabelDefinition(60, 6),
    )
    assert collect_sorted_tuples(
        mart.label_store.read().groupBy("label_def").count()
    ) == [("60dpd_6mob", 2_000)]


def test_diff_snapshots_compares_full_rows_and_counts_duplicates(spark, tmp_path):
    def make_df(*rows):
        return create_local_dataframe(
            spark, rows, "snapshot_date date, a double, b double"
        )

    table = SnapshotTable(spark, str(tmp_path))
    matching_row = (JANUARY, None, float("nan"))
    table.replace(
        make_df(matching_row, (FEBRUARY, 1.0, None), *[(MARCH, 1.0, 2.0)] * 3), MONTHS
    )
    expected_df = make_df(
        matching_row, (FEBRUARY, None, 1.0), (MARCH, 1.0, 2.0)
    ).withColumn("c", F.lit(None).cast("string"))
    assert diff_snapshots(table, expected_df, MONTHS, MONTHS) == {
        JANUARY: (1, 0, 0),
        FEBRUARY: (1, 1, 1),
        MARCH: (3, 0, 2),
    }


def test_audit_rebuilds_only_partitions_inconsistent_with_bronze(
    spark, tmp_path, monkeypatch
):
    mart = Datamart(spark, str(tmp_path / "mart"))
    rows = [make_row(key, month) for key in "AB" for month in MONTHS]
    mart.backfill(make_feed_dfs(spark, rows), MONTHS)
    mart.land(
        FINANCIALS,
        make_raw_df(
            spark,
            FINANCIALS,
            [make_row("A", MARCH, num_of_loan=1), make_row("B", MARCH)],
        ),
        [MARCH],
    )
    mart.land(
        LEDGER, make_raw_df(spark, LEDGER, [*rows, make_row("A", FEBRUARY)]), MONTHS
    )
    mart.refine(LEDGER, [FEBRUARY])
    Path(mart.silver(CLICKSTREAM).folder(JANUARY)).rename(tmp_path / "lost")
    (corrupt_file,) = mart.silver(ATTRIBUTES).files([FEBRUARY])
    Path(mart.silver(ATTRIBUTES).path, corrupt_file).write_bytes(
        b"PAR1 cut off on purpose"
    )
    expected = [
        ("attributes", FEBRUARY, 0, 2, 0),
        ("clickstream", JANUARY, 0, 2, 0),
        ("feature_store", MARCH, 2, 1, 1),
        ("financials", MARCH, 2, 1, 1),
        ("label_store", FEBRUARY, 2, 1, 0),
    ]
    mtimes_before = get_file_mtimes(mart.root)
    assert collect_discrepancies(audit_datamart(mart, MONTHS)) == [
        (*discrepancy, False) for discrepancy in expected
    ]
    assert get_file_mtimes(mart.root) == mtimes_before

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Datamart, "publish_features", lambda *_: 1 / 0)
        audit_datamart(mart, MONTHS, repair=True)
    report_df = audit_and_repair(spark, mart.root, JANUARY, MARCH)
    assert report_df.count() == 18 and collect_discrepancies(report_df) == [
        (*expected[2], True)
    ]
    removed_paths = {
        path
        for path in mtimes_before.keys() - get_file_mtimes(mart.root).keys()
        if "snapshot_date=" in path
    }
    rebuilt_partitions = [
        f"{name}/snapshot_date={month}/key_bucket=" for name, month, *_ in expected
    ]
    assert removed_paths == {
        path
        for path in mtimes_before
        if any(partition in path for partition in rebuilt_partitions)
    }
    cli.main(["audit", mart.root, "--start", str(JANUARY), "--end", str(MARCH)])
