"""The command line: fill, rebuild, correct, audit or purge a datamart, or run a report or a stream."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields, replace

from pyspark.sql import DataFrame, SparkSession

from lendmart.branches import jobs as branch_jobs
from lendmart.features import jobs as feature_jobs
from lendmart.models import jobs as model_jobs
from lendmart.months import MonthRange, MonthsFrom, generate_month_starts, parse_date
from lendmart.plans import corrections, retention, steps, validated
from lendmart.plans.audit import audit_datamart
from lendmart.plans.datamart import (
    FEATURE_STORE,
    LABEL_STORE,
    Datamart,
    ingest,
    ingest_files,
    run_backfill,
    run_snapshot,
)
from lendmart.plans.gold import DEFAULT_LABEL_DEFINITION, LabelDefinition
from lendmart.plans.jobs import (
    labels_with_features,
    validated_features,
    validated_ledger,
)
from lendmart.plans.rules import NUMERIC_COLUMNS, CleaningRules
from lendmart.portfolio import jobs as portfolio_jobs
from lendmart.quality import jobs as quality_jobs
from lendmart.runtime import apply_session_defaults, temporary_intermediates
from lendmart.schemas import FEEDS, FINANCIALS, LEDGER, Feed, get_feed
from lendmart.sources.csv_files import CsvFiles
from lendmart.stats import jobs as stats_jobs
from lendmart.streaming.jobs import STREAMS, start_stream
from lendmart.streaming.outputs import Schedule

REPORT_MODULES = (
    quality_jobs,
    feature_jobs,
    portfolio_jobs,
    stats_jobs,
    model_jobs,
    branch_jobs,
    steps,
)
DATAMART_REPORTS = (validated_ledger, validated_features, labels_with_features)

# Options of the `report` command that only some jobs accept.
JOB_OPTIONS = {
    "folder": (str, "where a job that stores tables or models keeps them"),
    "model": (str, "a saved model to score with"),
    "baseline_months": (int, "how many of the first months drift is measured against"),
    "test_quarters": (int, "in how many of the last quarters models are tested"),
    "min_category_share": (
        float,
        "the share of training rows below which a model ignores a category's value",
    ),
}


def get_report_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the jobs available to the `report` command, keyed by name."""
    public_jobs = [
        job
        for module in REPORT_MODULES
        for name, job in inspect.getmembers(module, inspect.isfunction)
        if job.__module__ == module.__name__ and not name.startswith("_")
    ]
    return {job.__name__: job for job in (*DATAMART_REPORTS, *public_jobs)}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the CLI. Arguments are validated before Spark starts; session config comes from spark-submit."""
    parser = _build_parser()
    given = parser.parse_args(argv)
    if given.command == "report":
        for option in JOB_OPTIONS:
            if getattr(given, option) is not None and option not in _parameters(
                given.name
            ):
                parser.error(f"{given.name} takes no {_to_cli_flag(option)}")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("lendmart").setLevel(logging.INFO)
    spark = SparkSession.builder.appName(f"lendmart {given.command}").getOrCreate()
    apply_session_defaults(spark)
    given.run(spark, given)


def _backfill(spark: SparkSession, given: argparse.Namespace) -> None:
    start, end = given.start, given.end
    summary = run_backfill(
        spark,
        _get_feed_sources(given),
        given.root,
        start,
        end,
        given.dpd,
        given.mob,
        given.run_id,
    )
    summary.orderBy("layer", "table_name", "snapshot_date").show(
        10 * len(generate_month_starts(start, end))
    )


def _snapshot(spark: SparkSession, given: argparse.Namespace) -> None:
    run_snapshot(
        spark, _get_feed_sources(given), given.root, given.date, given.dpd, given.mob
    )


def _ingest(spark: SparkSession, given: argparse.Namespace) -> None:
    ingest_fn = ingest_files if given.trace else ingest
    ingest_fn(
        spark,
        given.table,
        CsvFiles(given.source, given.multiline),
        given.root,
        given.start,
        given.end,
    )


def _silver(spark: SparkSession, given: argparse.Namespace) -> None:
    feeds = [get_feed(name) for name in given.feed or ()] or FEEDS
    mart = Datamart(spark, given.root)
    _update_rules(mart, given)
    mart.backfill_silver(generate_month_starts(given.start, given.end), feeds)


def _rules(spark: SparkSession, given: argparse.Namespace) -> None:
    mart = Datamart(spark, given.root)
    _update_rules(mart, given)
    for version, rules in enumerate(mart.rules.history()):
        print(f"version {version}: {rules.to_json()}")
    for feed in FEEDS:
        if months := mart.outdated_months(
            feed, [parse_date(month) for month in mart.bronze(feed).snapshots()]
        ):
            print(
                f"{feed.name} is not yet cleaned by the last version in {', '.join(map(str, months))}"
            )


def _update_rules(mart: Datamart, given: argparse.Namespace) -> None:
    rule_args = {rule.name: getattr(given, rule.name) for rule in fields(CleaningRules)}
    changes = {
        name: columns for name, columns in rule_args.items() if columns is not None
    }
    mart.rules.change(replace(mart.rules.current(), **changes))


def _audit(spark: SparkSession, given: argparse.Namespace) -> None:
    months = generate_month_starts(given.start, given.end)
    definition = LabelDefinition(given.dpd, given.mob)
    report = audit_datamart(
        Datamart(spark, given.root), months, definition, given.repair
    )
    mismatches = report.filter("missing_rows + surplus_rows > 0")
    mismatches.show(6 * len(months))
    if not given.repair and not mismatches.isEmpty():
        raise SystemExit(1)


def _gold(spark: SparkSession, given: argparse.Namespace) -> None:
    mart = Datamart(spark, given.root)
    months = generate_month_starts(given.start, given.end)
    if given.store != FEATURE_STORE:
        mart.publish_labels(months, LabelDefinition(given.dpd, given.mob))
    if given.store != LABEL_STORE:
        mart.publish_features(months)


def _validate(spark: SparkSession, given: argparse.Namespace) -> None:
    with temporary_intermediates(spark):
        months_by_table = validated.refresh(
            Datamart(spark, given.root), generate_month_starts(given.start, given.end)
        )
    for name, months in months_by_table.items():
        print(f"{name}: {len(months)} months validated")


def _purge(spark: SparkSession, given: argparse.Namespace) -> None:
    summary = retention.purge(Datamart(spark, given.root), given.cutoff)
    summary.groupBy("layer", "table_name").sum("row_count", "erased_rows").orderBy(
        "layer", "table_name"
    ).show()


def _merge(spark: SparkSession, given: argparse.Namespace) -> None:
    mart = Datamart(spark, given.root)
    late_rows = spark.read.parquet(given.late_rows)
    definition = LabelDefinition(given.dpd, given.mob)
    corrections.refresh_gold(
        mart, get_feed(given.feed), late_rows, _get_month_range(given), definition
    )


def _report(spark: SparkSession, given: argparse.Namespace) -> None:
    options = {
        "months": generate_month_starts(given.start, given.end),
        **{name: getattr(given, name) for name in JOB_OPTIONS},
    }
    job_kwargs = {
        name: value
        for name, value in options.items()
        if value is not None and name in _parameters(given.name)
    }
    with temporary_intermediates(spark):
        result = get_report_jobs()[given.name](spark, given.data, **job_kwargs)
        if given.output:
            result.write.parquet(given.output)
        else:
            result.show()


def _stream(spark: SparkSession, given: argparse.Namespace) -> None:
    schedule = Schedule(given.checkpoint, given.interval)
    definition = LabelDefinition(given.dpd, given.mob)
    late_paths = {
        feed: path
        for feed in (LEDGER, FINANCIALS)
        if (path := getattr(given, f"late_{feed.name}"))
    }
    months = _get_month_range(given)
    query = start_stream(
        spark,
        given.name,
        _get_feed_sources(given),
        given.path,
        schedule,
        months,
        late_paths,
        definition,
        given.intake,
    )
    if given.interval:
        spark.streams.awaitAnyTermination()
    else:
        query.awaitTermination()


def _get_feed_sources(given: argparse.Namespace) -> dict[Feed, CsvFiles]:
    paths = {feed: getattr(given, feed.name) for feed in FEEDS}
    return {
        feed: CsvFiles(path, feed.name in given.multiline)
        for feed, path in paths.items()
        if path
    }


def _get_month_range(given: argparse.Namespace) -> MonthRange:
    return (
        generate_month_starts(given.start, given.end)
        if given.end
        else MonthsFrom(given.start)
    )


def _to_cli_flag(name: str) -> str:
    return f"--{name.replace('_', '-')}"


def _parameters(job_name: str) -> set[str]:
    return set(inspect.signature(get_report_jobs()[job_name]).parameters)


def _build_parser() -> argparse.ArgumentParser:
    feeds, inboxes, root, labels, dates, open_dates, rules = (
        argparse.ArgumentParser(add_help=False) for _ in range(7)
    )
    feed_names = [feed.name for feed in FEEDS]
    for name in feed_names:
        feeds.add_argument(
            _to_cli_flag(name), required=True, metavar="CSV", help="file or folder"
        )
        inboxes.add_argument(
            _to_cli_flag(name),
            metavar="INBOX",
            help="the folder in which the feed's files arrive",
        )
    for group in (feeds, inboxes):
        help_text = "the feeds whose quoted values may span lines"
        group.add_argument(
            "--multiline",
            nargs="+",
            default=(),
            choices=feed_names,
            metavar="FEED",
            help=help_text,
        )
    root.add_argument("root", help="the datamart's folder")
    labels.add_argument(
        "--dpd",
        type=int,
        default=DEFAULT_LABEL_DEFINITION.dpd,
        help="days past due that make a default",
    )
    labels.add_argument(
        "--mob",
        type=int,
        default=DEFAULT_LABEL_DEFINITION.mob,
        help="month on book at which loans are labelled",
    )
    for group in (dates, open_dates):
        group.add_argument(
            "--start", type=parse_date, required=True, help="a day in the first month"
        )
    dates.add_argument(
        "--end", type=parse_date, required=True, help="a day in the last month"
    )
    open_dates.add_argument(
        "--end",
        type=parse_date,
        help="a day in the last month; without it there is no last",
    )
    for flag, name, effect in (
        (
            "--strip-underscores",
            "also_underscored",
            "that lose their underscores before they are typed",
        ),
        ("--zero-placeholders", "also_zeroed", "in which a lone underscore means 0"),
    ):
        help_text = (
            f"from now on, the further numbers {effect}; name none to end the rule"
        )
        rules.add_argument(
            flag,
            dest=name,
            nargs="*",
            choices=sorted(NUMERIC_COLUMNS),
            metavar="COLUMN",
            help=help_text,
        )

    parser = argparse.ArgumentParser(prog="lendmart", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)

    backfill_cmd = commands.add_parser(
        "backfill", parents=[root, labels, feeds, dates], help="build a range of months"
    )
    backfill_cmd.add_argument(
        "--run-id", help="repeat with the same id to skip the tables that are finished"
    )
    backfill_cmd.set_defaults(run=_backfill)

    snapshot_cmd = commands.add_parser(
        "snapshot", parents=[root, labels, feeds], help="build one snapshot date"
    )
    snapshot_cmd.add_argument("--date", type=parse_date, required=True)
    snapshot_cmd.set_defaults(run=_snapshot)

    ingest_cmd = commands.add_parser(
        "ingest", parents=[root, dates], help="land one CSV feed in bronze"
    )
    ingest_cmd.add_argument(
        "--table", required=True, help="the name of the bronze table"
    )
    ingest_cmd.add_argument(
        "--source", required=True, metavar="CSV", help="file or folder"
    )
    ingest_cmd.add_argument(
        "--multiline", action="store_true", help="quoted values may span lines"
    )
    ingest_cmd.add_argument(
        "--trace",
        action="store_true",
        help="keep file names and account for every line",
    )
    ingest_cmd.set_defaults(run=_ingest)

    silver_cmd = commands.add_parser(
        "silver", parents=[root, dates, rules], help="rebuild silver from stored bronze"
    )
    silver_cmd.add_argument(
        "--feed", nargs="+", choices=feed_names, help="by default all four"
    )
    silver_cmd.set_defaults(run=_silver)

    rules_cmd = commands.add_parser(
        "rules", parents=[root, rules], help="show or change the stored cleaning rules"
    )
    rules_cmd.set_defaults(run=_rules)

    audit_cmd = commands.add_parser(
        "audit",
        parents=[root, labels, dates],
        help="compare silver and gold with bronze",
    )
    audit_cmd.add_argument(
        "--repair",
        action="store_true",
        help="rebuild what differs, instead of exiting with 1",
    )
    audit_cmd.set_defaults(run=_audit)

    gold_cmd = commands.add_parser(
        "gold", parents=[root, labels, dates], help="rebuild gold from stored silver"
    )
    gold_cmd.add_argument(
        "--store", choices=[LABEL_STORE, FEATURE_STORE], help="by default both"
    )
    gold_cmd.set_defaults(run=_gold)

    relabel_cmd = commands.add_parser(
        "relabel",
        parents=[root, labels, dates],
        help="replace the labels of some months",
    )
    relabel_cmd.set_defaults(run=_gold, store=LABEL_STORE)

    validate_cmd = commands.add_parser(
        "validate",
        parents=[root, dates],
        help="store the tables that reports start from",
    )
    validate_cmd.set_defaults(run=_validate)

    purge_cmd = commands.add_parser(
        "purge", parents=[root], help="erase former customers from all tables"
    )
    purge_cmd.add_argument(
        "--cutoff",
        type=parse_date,
        required=True,
        help="those with a row since, or a debt, stay",
    )
    purge_cmd.set_defaults(run=_purge)

    merge_cmd = commands.add_parser(
        "merge",
        parents=[root, labels, open_dates],
        help="merge late rows and refresh gold",
    )
    merge_cmd.add_argument(
        "--feed", choices=[LEDGER.name, FINANCIALS.name], required=True
    )
    merge_cmd.add_argument("--late-rows", required=True, metavar="PARQUET")
    merge_cmd.set_defaults(run=_merge)

    report_cmd = commands.add_parser(
        "report", parents=[dates], help="run a report, feature or model job"
    )
    report_cmd.add_argument(
        "name",
        choices=sorted(get_report_jobs()),
        metavar="NAME",
        help="one of: %(choices)s",
    )
    report_cmd.add_argument(
        "data", help="a datamart's folder or an archive of the raw feeds"
    )
    report_cmd.add_argument(
        "--output",
        help="a new folder for the result as Parquet; without it the first rows are shown",
    )
    for option, (arg_type, help_text) in JOB_OPTIONS.items():
        report_cmd.add_argument(_to_cli_flag(option), type=arg_type, help=help_text)
    report_cmd.set_defaults(run=_report)

    stream_cmd = commands.add_parser(
        "stream", parents=[inboxes, labels, open_dates], help="keep tables current"
    )
    stream_cmd.add_argument(
        "name", choices=STREAMS, metavar="NAME", help="one of: %(choices)s"
    )
    stream_cmd.add_argument(
        "path",
        help="the table's folder; for datamart, bronze and corrections, the datamart's",
    )
    for feed in (LEDGER, FINANCIALS):
        stream_cmd.add_argument(
            _to_cli_flag(f"late_{feed.name}"),
            metavar="INBOX",
            help="where Parquet files of late rows arrive",
        )
    stream_cmd.add_argument(
        "--checkpoint",
        required=True,
        help="the folder in which the stream keeps its progress",
    )
    stream_cmd.add_argument(
        "--interval",
        help="such as '5 minutes'; without it the stream stops once it has caught up",
    )
    stream_cmd.add_argument(
        "--intake",
        help="a folder through which a ledger stream takes files that may be faulty",
    )
    stream_cmd.set_defaults(run=_stream)
    return parser
