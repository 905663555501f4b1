"""End-to-end tests from CSV files to the stored tables."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from lendmart import cli
from lendmart.definitions import definition
from lendmart.months import CALENDAR, generate_month_starts
from lendmart.operators.conform import MissingColumnsError
from lendmart.plans import corrections, gold, silver, validation
from lendmart.plans.datamart import (
    Datamart,
    ingest,
    ingest_files,
    run_backfill,
    run_snapshot,
)
from lendmart.plans.views import DerivedViews
from lendmart.schemas import ATTRIBUTES, CUSTOMER_FEEDS, FEEDS, FINANCIALS, LEDGER
from lendmart.sources.archive import Archive
from lendmart.sources.csv_files import CsvFiles, write_csv
from lendmart.sources.snapshots import SnapshotTable
from tests.support import (
    assert_same_rows,
    day,
    get_file_mtimes,
    make_raw_df,
    collect_sorted_tuples,
)

SPRING_MONTHS = generate_month_starts("2024-03-01", "2024-05-01")
ALL_MONTHS_ARGS = ["--start", str(CALENDAR[0]), "--end", str(CALENDAR[-1])]


@pytest.fixture(scope="module")
def sources(spark, odd_archive, tmp_path_factory):
    folder = tmp_path_factory.mktemp("feeds")
    feeds = Archive(spark, odd_archive).feeds()
    return {feed: write_csv(df, str(folder / feed.name)) for feed, df in feeds.items()}


@pytest.fixture(scope="module")
def built(spark, sources, tmp_path_factory):
    mart = Datamart(spark, str(tmp_path_factory.mktemp("datamart")))
    mart.backfill(sources, CALENDAR)
    return mart


def build_feed_args(sources):
    path_args = [
        arg
        for feed, files in sources.items()
        for arg in (f"--{feed.name.replace('_', '-')}", files.path)
    ]
    multiline_feeds = [feed.name for feed, files in sources.items() if files.multiline]
    return [*(["--multiline", *multiline_feeds] if multiline_feeds else []), *path_args]


def assert_same_tables(actual_mart, expected_mart, months):
    for name, table in actual_mart.tables().items():
        assert_same_rows(table.read(months), expected_mart.tables()[name].read(months))


def test_monthly_runs_match_backfill_and_write_only_their_partition(
    spark, sources, built, tmp_path
):
    run_backfill(spark, sources, str(tmp_path), "2024-03-15", "2024-04-01")
    mtimes_before = {
        path: mtime
        for path, mtime in get_file_mtimes(tmp_path).items()
        if "snapshot_date=" in path
    }
    for _ in range(2):
        run_snapshot(spark, sources, str(tmp_path), "2024-05-01")
    assert mtimes_before.items() <= get_file_mtimes(tmp_path).items()
    assert_same_tables(Datamart(spark, str(tmp_path)), built, SPRING_MONTHS)


def test_backfill_resumed_after_two_failures_matches_uninterrupted_run(
    spark, sources, built, tmp_path, monkeypatch
):
    mart = Datamart(spark, str(tmp_path))

    def clean_loans_with_failure(df):
        return silver.clean_loans(df).filter(
            "IF(month(snapshot_date) = 5, raise_error('executor lost'), true)"
        )

    with monkeypatch.context() as patched, pytest.raises(
        Exception, match="executor lost"
    ):
        patched.setitem(silver.CLEANERS, LEDGER, clean_loans_with_failure)
        mart.backfill(sources, SPRING_MONTHS, run_id="spring")
    assert not (tmp_path / "gold").exists()
    corrupt_partition = Path(mart.silver(LEDGER).folder(SPRING_MONTHS[0]))
    corrupt_partition.mkdir(parents=True)
    (corrupt_partition / "part-00000.parquet").write_bytes(b"PAR1 cut off on purpose")
    completed_mtimes = get_file_mtimes(tmp_path / "bronze") | get_file_mtimes(
        mart.silver(ATTRIBUTES).path
    )

    with monkeypatch.context() as patched, pytest.raises(ZeroDivisionError):
        patched.setattr(Datamart, "publish_features", lambda *_: 1 / 0)
        mart.backfill(sources, SPRING_MONTHS, run_id="spring")
    mart.backfill(sources, SPRING_MONTHS, run_id="spring")
    assert_same_tables(mart, built, SPRING_MONTHS)
    assert completed_mtimes.items() <= get_file_mtimes(tmp_path).items()


def test_arguments_are_validated_before_reading_input(spark, tmp_path):
    missing_sources = dict.fromkeys(FEEDS, str(tmp_path / "no such file"))
    for run in (
        lambda: run_backfill(
            spark, missing_sources, str(tmp_path), "2023-01-01", "2024-13-01"
        ),
        lambda: run_backfill(
            spark,
            missing_sources,
            str(tmp_path),
            "2023-01-01",
            "2024-12-01",
            dpd="thirty",
        ),
        lambda: run_backfill(
            spark,
            {LEDGER: missing_sources[LEDGER]},
            str(tmp_path),
            "2023-01-01",
            "2024-12-01",
        ),
        lambda: run_snapshot(spark, missing_sources, str(tmp_path), "01/02/2023"),
        lambda: ingest(
            spark, LEDGER.name, missing_sources[LEDGER], str(tmp_path), "", "2023-01-01"
        ),
    ):
        with pytest.raises(ValueError):
            run()
    assert (
        run_backfill(
            spark, missing_sources, str(tmp_path), "2024-01-01", "2023-01-01"
        ).count()
        == 0
    )
    assert get_file_mtimes(tmp_path) == {}


def test_headers_are_case_insensitive_and_undeclared_columns_reach_feature_store(
    spark, tmp_path
):
    mart = Datamart(spark, str(tmp_path / "mart"))
    months = [day("2023-01-01")]
    for feed in CUSTOMER_FEEDS:
        values = {
            name: {"customer_id": "C1", "snapshot_date": "2023-01-01"}.get(name, "1")
            for name in feed.declared
        }
        path = tmp_path / f"{feed.name}.csv"
        path.write_text(
            f"Branch Code,{','.join(name.title() for name in values)}\n00{len(values)},{','.join(values.values())}\n"
        )
        assert mart.land(feed, str(path), months) == {months[0]: 1}
    mart.backfill_silver(months, CUSTOMER_FEEDS)
    mart.publish_features(months)
    (row,) = mart.feature_store.read(months).collect()
    assert (row.customer_id, row.age, row.fe_20) == ("C1", 1, 1)
    assert dict(list(row.asDict().items())[59:]) == {
        "Branch Code": "006",
        "financials_Branch Code": "0022",
        "clickstream_Branch Code": "0022",
    }


def test_silver_fails_when_declared_column_is_missing(spark, odd_archive, tmp_path):
    mart = Datamart(spark, str(tmp_path))
    mart.land(
        ATTRIBUTES,
        Archive(spark, odd_archive).feed(ATTRIBUTES).drop("ssn"),
        SPRING_MONTHS,
    )
    with pytest.raises(MissingColumnsError, match="ssn"):
        mart.refine(ATTRIBUTES, SPRING_MONTHS)


def test_rerun_for_late_rows_rebuilds_only_affected_months(
    spark, odd_archive, tmp_path
):
    mart = Datamart(spark, str(tmp_path))
    archive = Archive(spark, odd_archive)
    mart.reload_ledger(archive.feed(LEDGER), SPRING_MONTHS)
    mtimes_before = {
        path: mtime
        for path, mtime in get_file_mtimes(tmp_path).items()
        if "snapshot_date=" in path
    }
    late_df = archive.late_rows(LEDGER).filter(
        "snapshot_date IN ('2024-04-01', '2024-09-01', '2023-07-15')"
    )
    assert corrections.rerun_late_months(
        mart, archive.feed(LEDGER), late_df, SPRING_MONTHS
    ) == [day("2024-04-01")]
    assert {
        path for path in mtimes_before if path not in get_file_mtimes(tmp_path)
    } == {path for path in mtimes_before if "2024-04-01" in path}


@pytest.mark.parametrize("table", ["ledger", "features"])
def test_union_of_valid_and_quarantined_rows_matches_input(
    spark, odd_archive, tmp_path, table
):
    views = DerivedViews.of_archive(spark, odd_archive)
    if table == "ledger":
        input_df = views.silver(LEDGER)
        validation_result = validation.validate_ledger(views.silver(LEDGER))
    else:
        input_df = views.feature_store()
        validation_result = validation.validate_features(*views.customer_tables())
    valid_df = validation_result.store(str(tmp_path), CALENDAR)
    quarantined_df = SnapshotTable(
        spark, str(tmp_path / "quarantine"), valid_df.columns
    ).read()
    expected_df = input_df.groupBy(input_df.columns).agg(F.count("*").alias("copies"))
    assert_same_rows(valid_df.unionByName(quarantined_df.drop("reason")), expected_df)
    reasons_df = quarantined_df.select(
        F.col(input_df.columns[0]).isNull(), "reason"
    ).distinct()
    assert collect_sorted_tuples(reasons_df) == [
        (False, "conflict"),
        (True, "null_key"),
    ]


def test_ingests_any_feed_with_snapshot_date(spark, tmp_path):
    source = tmp_path / "visits.csv"
    source.write_text("Snapshot_Date,Branch Code\n2024-03-01,007\n2024-03-15,008\n")
    cli.main(
        [
            "ingest",
            str(tmp_path),
            "--table",
            "visits",
            "--source",
            str(source),
            *ALL_MONTHS_ARGS,
        ]
    )
    bronze_df = SnapshotTable(
        spark, str(tmp_path / "bronze" / "visits"), format="csv"
    ).read()
    assert [row.asDict() for row in bronze_df.collect()] == [
        {"Branch Code": "007", "snapshot_date": SPRING_MONTHS[0]}
    ]
    with pytest.raises(ValueError, match="plain folder name"):
        ingest(spark, "../gold", str(source), str(tmp_path), *SPRING_MONTHS[:2])


@pytest.mark.parametrize(
    "command",
    [["silver", "x"], ["gold", "x"], ["ingest", "x", "--table", "t", "--source", "s"]],
)
def test_commands_require_start_and_end_dates(command):
    for date_args in ([], ["--start", "2024-01-01"], ["--end", "2024-01-01"]):
        with pytest.raises(SystemExit):
            cli.main([*command, *date_args])


def test_merge_without_end_date_keeps_rows_from_any_later_month(spark, tmp_path):
    late_row = {
        "loan_id": "L",
        "installment_num": 6,
        "snapshot_date": "2025-07-01",
        "delivery_id": 1,
    }
    late_df = make_raw_df(spark, LEDGER, [late_row], late=True).withColumn(
        "received_at", F.timestamp_seconds(F.lit(0))
    )
    late_df.write.parquet(str(tmp_path / "late"))
    mart = Datamart(spark, str(tmp_path / "mart"))
    cli.main(
        [
            "merge",
            mart.root,
            "--start",
            "2024-01-01",
            "--feed",
            LEDGER.name,
            "--late-rows",
            f"{tmp_path}/late",
        ]
    )
    assert collect_sorted_tuples(
        mart.label_store.read(), "loan_id", "snapshot_date"
    ) == [("L", day("2025-07-01"))]


def test_ingest_reports_outcome_for_every_line_of_external_files(spark, tmp_path):
    header = ",".join(ATTRIBUTES.declared)
    row = "C1,Ann,30,,Chef,2024-03-01"
    # Synthetic data, deliberately corrupted for the test.
    files = {
        "good.csv": f'\ufeff{header.upper()}\r\n{row}\nC2,"Bo,30,,,2024-03-01\r\n{row}\n\nC3,,,,,2024-03-02',
        "lacking.csv": "customer_id,snapshot_date\nC4,2024-03-01\n",
    }
    (tmp_path / "in").mkdir()
    for name, text in files.items():
        (tmp_path / "in" / name).write_bytes(text.encode())
    mart = Datamart(spark, str(tmp_path / "mart"))
    source = CsvFiles(str(tmp_path / "in"))
    for _ in range(2):
        lines_df = ingest_files(
            spark, ATTRIBUTES.name, source, mart.root, *SPRING_MONTHS[:2]
        )
    assert collect_sorted_tuples(
        lines_df, "file_name", "outcome", "raw_line", "name"
    ) == [
        *[("good.csv", "landed", None, "Ann")] * 2,
        ("good.csv", "malformed", 'C2,"Bo,30,,,2024-03-01', None),
        ("good.csv", "off_calendar", "C3,,,,,2024-03-02", None),
        ("lacking.csv", "rejected_file", "C4,2024-03-01", None),
    ]
    assert collect_sorted_tuples(
        spark.read.parquet(f"{mart.root}/reports/attributes"), "outcome", "lines"
    )[0] == ("landed", 2)

    assert mart.land(ATTRIBUTES, source, SPRING_MONTHS[:1]) == {SPRING_MONTHS[0]: 2}
    assert collect_sorted_tuples(
        mart.quarantine(ATTRIBUTES).read(["2024-03-01_to_2024-03-01"]), "outcome"
    ) == [
        ("malformed",),
        ("rejected_file",),
    ]
    with pytest.raises(MissingColumnsError):
        mart.land(ATTRIBUTES, str(tmp_path / "in" / "lacking.csv"), SPRING_MONTHS[:1])
    assert mart.bronze(ATTRIBUTES).read(SPRING_MONTHS[:1]).count() == 2


def test_cleaning_rule_change_rebuilds_from_stored_tables_and_keeps_merged_rows(
    spark, tmp_path
):
    def financials(customer_id, delayed_payments, **extra_fields):
        return {
            "customer_id": customer_id,
            "num_of_delayed_payment": delayed_payments,
            "snapshot_date": SPRING_MONTHS[0],
            **extra_fields,
        }

    mart = Datamart(spark, str(tmp_path))
    date_args = ["--start", "2024-03-01", "--end", "2024-03-01"]
    feeds = {feed: make_raw_df(spark, feed, []) for feed in FEEDS}
    underscored_row = financials("A", "8_", monthly_balance="__12__")
    feeds[FINANCIALS] = make_raw_df(
        spark, FINANCIALS, [underscored_row, financials("B", 1)]
    )
    feeds[ATTRIBUTES] = make_raw_df(
        spark, ATTRIBUTES, [financials("A", 0), financials("B", 0)]
    )
    mart.backfill(feeds, SPRING_MONTHS[:1])
    late_df = make_raw_df(
        spark, FINANCIALS, [financials("B", "_2", delivery_id=1)], late=True
    )
    corrections.refresh_features(
        mart,
        late_df.withColumn("received_at", F.timestamp_seconds(F.lit(0))),
        SPRING_MONTHS,
    )
    rebuilt_tables = (mart.silver(FINANCIALS).path, mart.feature_store.path)
    unaffected_mtimes = {
        path: mtime
        for path, mtime in get_file_mtimes(tmp_path).items()
        if not path.startswith(rebuilt_tables)
    }

    def rebuild_and_collect(*rule_args):
        cli.main(
            ["silver", mart.root, *rule_args, "--feed", FINANCIALS.name, *date_args]
        )
        cli.main(["gold", mart.root, "--store", "feature_store", *date_args])
        return collect_sorted_tuples(
            mart.feature_store.read(),
            "customer_id",
            "num_of_delayed_payment",
            "monthly_balance",
        )

    assert rebuild_and_collect(
        "--strip-underscores", "num_of_delayed_payment", "monthly_balance"
    ) == [("A", 8, 12), ("B", 2, 0)]
    assert rebuild_and_collect() == [("A", 8, 12), ("B", 2, 0)]
    assert rebuild_and_collect("--strip-underscores") == [
        ("A", None, 0),
        ("B", None, 0),
    ]
    assert unaffected_mtimes.items() <= get_file_mtimes(tmp_path).items()
