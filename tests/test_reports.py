"""Tests for report side outputs and for reports whose results SQL can only check against bounds."""

from __future__ import annotations

import hmac
from collections import Counter

import numpy as np
import pytest

from lendmart.branches import exports
from lendmart.definitions import definition
from lendmart.features import jobs as feature_jobs
from lendmart.features import labels, masking
from lendmart.months import CALENDAR
from lendmart.plans.gold import LabelDefinition
from lendmart.plans.silver import clean_loans
from lendmart.plans.views import DerivedViews
from lendmart.portfolio import jobs as portfolio_jobs
from lendmart.portfolio import provisions
from lendmart.quality import feeds, identity, training
from lendmart.runtime import create_local_dataframe
from lendmart.schemas import FINANCIALS, LEDGER
from lendmart.sources.archive import Archive
from lendmart.sources.published import read_published
from tests.support import (
    assert_same_rows,
    data_dir,
    get_physical_plan,
    make_raw_df,
    run_sql,
    collect_sorted_tuples,
)

# Dummy secret used only in tests.
SECRET = "not-a-real-secret"


@pytest.fixture(params=["sample", "odd", "empty"])
def folder(request, odd_archive, empty_archive):
    return {"sample": data_dir("sf0.01"), "odd": odd_archive, "empty": empty_archive}[
        request.param
    ]


def make_lines_df(spark, lines_by_file):
    numbered_lines = [
        (file_name, line_no, text)
        for file_name, lines in lines_by_file.items()
        for line_no, text in enumerate(lines, start=1)
    ]
    rows = [(line_id, *line) for line_id, line in enumerate(numbered_lines)]
    return create_local_dataframe(
        spark,
        rows,
        "line_id bigint, file_name string, line_no bigint, line_text string",
    )


def test_parses_csv_lines_strictly_using_file_header(spark):
    long_field = 'say ""hi"", ' * 20_000
    cases = {
        '1,"a,""b""",z': ('a,"b"', "1", False),
        ' 1 ,"",': (None, " 1 ", False),
        "1,a\\,z": ("a\\", "1", False),
        f'1,"{long_field}",z': (long_field.replace('""', '"'), "1", False),
        "1": (None, "1", True),
        "1,a,z,surplus": ("a", "1", True),
        **dict.fromkeys(['1,a"b,z', '1,"a,z', '1,"a" ,z'], (None, None, True)),
    }
    parsed_df = exports.parse_lines(
        make_lines_df(spark, {"f": ['ID,"Note",id', "", *cases]}),
        ["note", "id", "absent"],
    )
    assert Counter(
        collect_sorted_tuples(parsed_df, "note", "id", "malformed")
    ) == Counter(cases.values())
    assert collect_sorted_tuples(parsed_df.select("absent").distinct()) == [(None,)]


def test_infers_narrowest_type_for_each_column(spark):
    values_by_type = {
        "int": ["007", "-2147483648"],
        "bigint": ["1", "2147483648"],
        "double": ["9223372036854775808", "nan"],
        "date": ["2024-02-29", ""],
        "string": ["2023-01-01", "1"],
    }
    string_columns = [[" 1", "2"], ["2023-02-29", ""], ["", ""]]
    lines = [
        ",".join(fields) for fields in zip(*values_by_type.values(), *string_columns)
    ]
    inferred_df = exports.infer_column_types(
        make_lines_df(spark, {"f": ["a,b,c,d,e,f,g,h", *lines, "malformed"]})
    )
    assert [
        data_type
        for _, data_type in collect_sorted_tuples(
            inferred_df, "column_position", "inferred_type"
        )
    ] == [*values_by_type, *["string"] * 3]


def test_load_records_rejected_files_and_malformed_lines(spark, odd_archive, tmp_path):
    load_result = exports.load_exports(
        Archive(spark, odd_archive).branch_lines(), FINANCIALS, CALENDAR
    )
    for _ in range(2):
        stored_df = load_result.store(str(tmp_path), CALENDAR)
    assert_same_rows(stored_df, run_sql(definition("csv_files_to_silver"), odd_archive))
    assert collect_sorted_tuples(
        read_published(spark, str(tmp_path / "rejected_files"))
    ) == [
        ("bad header.csv", list(FINANCIALS.declared), []),
        ("lacking.csv", ["customer_id"], []),
        ("no header.csv", list(FINANCIALS.declared), []),
        ("repeating.csv", [], ["annual_income"]),
    ]
    malformed_counts_df = (
        read_published(spark, str(tmp_path / "malformed_lines"))
        .groupBy("file_name")
        .count()
    )
    assert collect_sorted_tuples(malformed_counts_df) == [
        ("extra.csv", 5),
        ("plain.csv", 5),
        ("shuffled.csv", 5),
    ]


def test_dropped_rows_are_written_with_their_outcome(spark, odd_archive, tmp_path):
    report_df = feeds.build_dropped_rows_report(
        Archive(spark, odd_archive).feeds([LEDGER]), CALENDAR, str(tmp_path)
    )
    dropped_df = read_published(spark, str(tmp_path / LEDGER.name))
    assert dropped_df.columns == [*LEDGER.declared, "outcome"]
    assert collect_sorted_tuples(
        dropped_df.groupBy("outcome").count()
    ) == collect_sorted_tuples(
        report_df.filter("outcome <> 'kept'"), "outcome", "row_count"
    )


def test_writing_label_definition_preserves_other_partitions(
    spark, odd_archive, tmp_path
):
    ledger_df = DerivedViews.of_archive(spark, odd_archive).silver(LEDGER)
    labels.write_label_grid(
        ledger_df, [LabelDefinition(30, 6), LabelDefinition(60, 3)], str(tmp_path)
    )
    labels.write_label_grid(
        ledger_df.filter("mob <> 3"),
        [LabelDefinition(60, 3), LabelDefinition(90, 9)],
        str(tmp_path),
    )
    assert collect_sorted_tuples(
        spark.read.parquet(str(tmp_path)).select("label_def").distinct()
    ) == [("30dpd_6mob",), ("90dpd_9mob",)]


def test_masked_store_preserves_feature_store_rows(spark, odd_archive):
    masked_df = feature_jobs.masked_feature_store(spark, odd_archive, secret=SECRET)
    assert_same_rows(
        masked_df.drop("ssn_token"),
        run_sql(definition("masked_features_without_token"), odd_archive),
    )
    assert masked_df.filter("(ssn_token IS NULL) <> (no_ssn = 1)").isEmpty()


@pytest.mark.parametrize("secret", [SECRET, SECRET * 10])
def test_tokens_are_standard_hmacs_and_plan_does_not_leak_secret(spark, secret):
    # The names and SSNs are synthetic.
    customers_df = create_local_dataframe(
        spark,
        [("A", "900-00-0001", 0), ("B", "９00-00-0001", 0), ("C", "None", 1)],
        "name string, ssn string, no_ssn int",
    )
    masked_df = masking.mask_pii(customers_df, secret)
    expected_tokens = [
        hmac.new(secret.encode(), ssn.encode(), "sha256").hexdigest()
        for ssn in ("900-00-0001", "９00-00-0001")
    ]
    assert collect_sorted_tuples(masked_df) == [
        *sorted((0, "***-**-0001", token) for token in expected_tokens),
        (1, None, None),
    ]
    assert secret not in get_physical_plan(masked_df) and "0x" not in get_physical_plan(
        masked_df
    )


def test_masking_requires_secret(spark, odd_archive, monkeypatch):
    monkeypatch.delenv(feature_jobs.SECRET_ENV_VAR, raising=False)
    with pytest.raises(ValueError, match="secret"):
        feature_jobs.masked_feature_store(spark, odd_archive)


def test_identity_clusters_are_transitive_and_ignore_placeholder_ssns(spark):
    # The SSNs are synthetic.
    chained_rows = [
        (f"chain{customer:02}", f"900-00-{customer + offset:04}")
        for customer in range(30)
        for offset in (0, 1)
    ]
    shared_ssn_rows = [
        (f"crowd{customer:03}", "900-11-1111") for customer in range(300)
    ]
    unlinked_rows = [
        ("a", "None"),
        ("b", "None"),
        ("c", "000-00-0000"),
        ("d", "000-00-0000"),
        ("d", "900-22-2222"),
        (None, "900-22-2222"),
    ]
    clusters_df = identity.find_identity_clusters(
        create_local_dataframe(
            spark,
            chained_rows + shared_ssn_rows + unlinked_rows,
            "customer_id string, ssn string",
        )
    )
    assert collect_sorted_tuples(
        clusters_df.groupBy("cluster_id", "cluster_size", "cluster_ssns").count()
    ) == [
        ("a", 1, 0, 1),
        ("b", 1, 0, 1),
        ("c", 1, 0, 1),
        ("chain00", 30, 31, 30),
        ("crowd000", 300, 1, 300),
        ("d", 1, 1, 1),
    ]


def test_provisions_use_cumulative_default_probability(spark):
    def row(loan_id, month_index, missed_payments, mob=1, balance=1000):
        values = {
            "installment_num": mob,
            "tenure": 24,
            "due_amt": 10,
            "overdue_amt": 10 * missed_payments,
            "balance": balance,
        }
        return {"loan_id": loan_id, "snapshot_date": CALENDAR[month_index], **values}

    # Half of the delinquent loans default within a month and half stay delinquent. One defaulted loan cures.
    rows = [
        row("stays", 3, 1),
        row("stays", 4, 1, mob=20),
        row("falls", 3, 1),
        row("falls", 4, 4),
    ]
    rows += [
        row("cured", 3, 4),
        row("cured", 4, 0),
        row("overpaid", 4, 4, balance=-5),
        row("ended", 3, 0),
    ]
    ecl_df = provisions.compute_expected_credit_loss(
        clean_loans(make_raw_df(spark, LEDGER, rows)), CALENDAR[4], 0.5
    )
    assert collect_sorted_tuples(
        ecl_df, "loan_id", "stage", "horizon", "default_chance", "expected_loss"
    ) == [
        ("cured", 1, 12, 0.0, 0.0),
        ("falls", 3, 23, 1.0, 500.0),
        ("overpaid", 3, 23, 1.0, 0.0),
        ("stays", 2, 4, 1 - 0.5**4, 500 * (1 - 0.5**4)),
    ]


def test_maturity_and_gaps_do_not_lower_provisions_and_horizon_is_not_capped(spark):
    def row(loan_id, month_index, missed_payments=1, mob=1, tenure=24):
        values = {
            "installment_num": mob,
            "tenure": tenure,
            "due_amt": 10,
            "overdue_amt": 10 * missed_payments,
            "balance": 100,
        }
        return {"loan_id": loan_id, "snapshot_date": CALENDAR[month_index], **values}

    # Of 200 delinquent loans observed in consecutive months, one defaults and the rest stay delinquent.
    rows = [
        row(n, month_index, 4 if (n, month_index) == (0, 4) else 1)
        for n in range(200)
        for month_index in (3, 4)
    ]
    rows += [row(f"matures {n}", 3, mob=24) for n in range(50)] + [
        row("gap", 0),
        row("gap", 4),
    ]
    rows += [
        row("mortgage", 4, tenure=361),
        row("corrupt", 4, tenure=2**31 - 1, mob=-9),
    ]
    ecl_df = provisions.compute_expected_credit_loss(
        clean_loans(make_raw_df(spark, LEDGER, rows)), CALENDAR[4]
    )
    selected_df = ecl_df.filter("loan_id IN ('1', 'mortgage', 'corrupt')")
    assert collect_sorted_tuples(
        selected_df, "loan_id", "horizon", "implausible_term", "default_chance"
    ) == [
        ("1", 23, False, pytest.approx(1 - 0.995**23)),
        ("corrupt", 2**31 + 8, True, pytest.approx(1)),
        ("mortgage", 360, False, pytest.approx(1 - 0.995**360)),
    ]


def test_opening_balance_matches_previous_month_closing_balance(spark, odd_archive):
    movements_by_month = portfolio_jobs.loan_book_movements(spark, odd_archive).groupBy(
        "snapshot_date"
    )
    _, opening_balances, closing_balances = zip(
        *collect_sorted_tuples(
            movements_by_month.sum("opening_balance", "closing_balance")
        )
    )
    assert opening_balances[1:] == pytest.approx(closing_balances[:-1], nan_ok=True)


def test_label_coverage_reports_reason_for_each_unlabelled_loan(spark):
    months_by_loan = {
        "labelled": [5, 6, 6],
        "too_old": [7],
        "row_missing": [5, 7],
        "too_young": [9],
        "ended_early": [2],
    }
    months_by_loan["quarantined"] = [6]
    rows = [
        {
            "loan_id": loan_id,
            "installment_num": 1 if loan_id == "too_young" else month_index,
            "snapshot_date": CALENDAR[month_index],
        }
        for loan_id, month_indices in [*months_by_loan.items(), (None, [6])]
        for month_index in month_indices
    ]
    rows.append(
        {
            "loan_id": "quarantined",
            "installment_num": 6,
            "balance": 1,
            "snapshot_date": CALENDAR[6],
        }
    )
    coverage_df = training.compute_label_coverage(
        clean_loans(make_raw_df(spark, LEDGER, rows)), CALENDAR[9]
    )
    assert collect_sorted_tuples(coverage_df, "cohort", "outcome", "loans") == [
        (None, outcome, 1) for outcome in sorted(months_by_loan)
    ]
