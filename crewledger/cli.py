"""Run a job, a stream or a named query from the command line."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crewledger.catalog import NAMED_QUERIES
from crewledger.config import DEFAULT_RULES, Rules
from crewledger.jobs.backfill import backfill_income, get_income_store
from crewledger.jobs.editions import diff_table_versions, roll_back_table
from crewledger.jobs.export import StatementExport
from crewledger.jobs.loading import SnapshotStore
from crewledger.jobs.nightly import NightlyRun, create_catalog_refresh_job
from crewledger.jobs.publishing import publish_report
from crewledger.jobs.refresh import LedgerRefresh
from crewledger.plans.compensation.flat_sources import FlatSourceCompensation
from crewledger.plans.compensation.report import CompensationRun
from crewledger.plans.compensation.windows import ReportCalendar
from crewledger.plans.ledger.periods import load_months
from crewledger.plans.ledger.snapshots import SnapshotValidation
from crewledger.plans.ledger.versions import build_version_history
from crewledger.plans.pay.bridge import build_income_change_bridge
from crewledger.plans.pay.rule_changes import rule_change_impact
from crewledger.session import build_session
from crewledger.sources.warehouse import Warehouse
from crewledger.sources.workspace import job_scratch
from crewledger.streaming.assignments import CurrentAssignments
from crewledger.streaming.feeds import run_available_now, read_source_stream
from crewledger.streaming.ledger import StreamingLedger
from crewledger.streaming.payments import (
    LatePaymentMonitor,
    PaymentIngestion,
    VariablePayTotals,
)

Command = Callable[[SparkSession, argparse.Namespace], None]

# Help text for the input and output location options.
LOCATION_OPTIONS = {
    "source": "folder of the source tables",
    "namespace": "catalog namespace of the source tables",
    "store": "folder that the job keeps its tables in",
    "target": "catalog namespace that the job keeps its tables in",
}

# Source table for each streaming job.
STREAM_TABLES = {
    "ledger": "headcount_snapshots",
    "assignments": "assignments",
    "payment-landing": "payments",
    "variable-pay": "payments",
    "late-payments": "payments",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments, run the command in the active or a new Spark session, and clean up scratch tables."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("crewledger").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(
        f"crewledger {args.command}"
    )
    with job_scratch(spark):
        args.run(spark, args)


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a named query and show its first rows or write the full result."""
    query = NAMED_QUERIES[args.name]
    time_kwargs = {"run_time": args.at, "run_date": args.at.date()}
    result = query(
        spark,
        args.source,
        **{
            k: v
            for k, v in time_kwargs.items()
            if k in inspect.signature(query).parameters
        },
    )
    _write_or_show(result, args)


def _show_rule_impact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show the employees whose report figures would change under the proposed rules files."""
    _write_or_show(
        rule_change_impact(
            _tables(spark, args), args.at.date(), args.proposed, _rules(args)
        ),
        args,
    )


def _show_income_bridge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Break down the change in each employee's twelve-month income since the previous month's run."""
    _write_or_show(
        build_income_change_bridge(_tables(spark, args), args.at.date(), _rules(args)),
        args,
    )


def _build_history(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build an effective-dated history from the snapshots, keeping all columns."""
    _write_or_show(
        build_version_history(
            SnapshotValidation.of_warehouse(_tables(spark, args), _rules(args))
        ),
        args,
    )


def _run_nightly(spark: SparkSession, args: argparse.Namespace) -> None:
    """Refresh the ledger and its log and publish the report, reading and writing catalog tables."""
    NightlyRun(spark, args.namespace, args.target, _rules(args)).run(args.at)


def _load_snapshots(spark: SparkSession, args: argparse.Namespace) -> None:
    """Validate the snapshots and store them partitioned by period."""
    tables = _tables(spark, args)
    months = load_months(tables["gl_periods"], _rules(args))
    SnapshotStore(spark, args.store).load(
        tables["headcount_snapshots"], months, args.periods
    )


def _refresh_ledger(spark: SparkSession, args: argparse.Namespace) -> None:
    """Reload the stored ledger's stale periods (default), the specified periods or all periods."""
    job = _create_refresh_job(spark, args)
    if args.all:
        job.refresh_all(args.at)
    elif args.periods:
        job.refresh(args.periods, args.at)
    else:
        job.refresh_stale(args.at)


def _recompute(spark: SparkSession, args: argparse.Namespace) -> None:
    """Recompute movements for the specified periods, or for all drifted periods, without reloading them."""
    job = _create_refresh_job(spark, args)
    if args.drifted:
        job.recompute_drifted()
    else:
        job.recompute(args.periods)


def _verify_ledger(spark: SparkSession, args: argparse.Namespace) -> None:
    """Check each period's stored movements against its rows, listing drifted periods first."""
    _write_or_show(
        _create_refresh_job(spark, args)
        .drift()
        .orderBy(["drifted", "period_name"], ascending=[False, True]),
        args,
    )


def _show_runs(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show the runs that have written to the stored ledger, latest first."""
    _write_or_show(
        _create_refresh_job(spark, args).runs.history().orderBy("run", ascending=False),
        args,
    )


def _convert_causes(spark: SparkSession, args: argparse.Namespace) -> None:
    """Convert all causes in the stored ledger to labels or codes. Later runs use the same format."""
    _create_refresh_job(spark, args).reword(labels=args.to == "labels")


def _erase_personal_data(spark: SparkSession, args: argparse.Namespace) -> None:
    """Erase the PII of people who left before the cut-off date from the ledger and any given snapshot stores."""
    job = _create_refresh_job(spark, args)
    job.erase_leavers(args.cut_off)
    for folder in args.snapshot_stores:
        SnapshotStore(spark, folder).erase(job.erased.ids.read())


def _audit_erasure(spark: SparkSession, args: argparse.Namespace) -> None:
    """Audit stored periods for PII of erased people, listing periods whose files still contain it first."""
    registries = {args.store or args.target: _create_refresh_job(spark, args).erased}
    registries |= {
        folder: SnapshotStore(spark, folder).erased for folder in args.snapshot_stores
    }
    erased_ids = reduce(
        DataFrame.union, (registry.ids.read() for registry in registries.values())
    )
    audits = (
        registry.audit(erased_ids).select(F.lit(location).alias("place"), "*")
        for location, registry in registries.items()
    )
    _write_or_show(
        reduce(DataFrame.union, audits).orderBy(
            F.desc("named_rows"), "place", "store", "period"
        ),
        args,
    )


def _publish_report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the compensation report as a catalog table with descriptive metadata."""
    publish_report(_create_report_run(spark, args), args.table, args.store)


def _show_version_changes(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show the keys and columns that changed between the previous and current versions of a published report."""
    _write_or_show(diff_table_versions(spark, args.table, args.by), args)


def _rollback_report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Roll back a published report to its previous version."""
    roll_back_table(spark, args.table)


def _export_statements(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export one JSON statement of jobs and pay per employee, overwriting any previous export."""
    StatementExport(spark, args.store).write(_create_report_run(spark, args))


def _run_backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Backfill total income for the given run dates."""
    backfill_income(
        _tables(spark, args),
        get_income_store(spark, args.store),
        args.run_dates,
        _rules(args),
    )


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stream files from a directory, either processing the available files once or running continuously."""
    stream_df = read_source_stream(spark, args.feed, STREAM_TABLES[args.job])
    match args.job:
        case "ledger":
            writer = StreamingLedger(
                spark, _tables(spark, args), args.store, _rules(args)
            ).writer(stream_df)
        case "assignments":
            writer = CurrentAssignments(spark, args.store).writer(
                stream_df, args.at.date()
            )
        case "payment-landing":
            writer = PaymentIngestion(spark, args.store).writer(stream_df)
        case "variable-pay":
            writer = VariablePayTotals(spark, args.store).writer(
                stream_df, _create_report_run(spark, args)
            )
        case _:
            writer = LatePaymentMonitor(spark, args.store).writer(stream_df)
    if args.every:
        writer.trigger(processingTime=args.every).start().awaitTermination()
    else:
        run_available_now(writer)


def _write_or_show(result: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)


def _tables(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    tables = (
        Warehouse.from_folder(spark, args.source)
        if args.source
        else Warehouse.from_catalog(spark, args.namespace)
    )
    return (
        tables.with_named(spark, headcount_snapshots=args.snapshots)
        if args.snapshots
        else tables
    )


def _rules(args: argparse.Namespace) -> Rules:
    rules = Rules.from_file(args.rules) if args.rules else DEFAULT_RULES
    return replace(rules, cause_labels=True) if args.labels else rules


def _create_refresh_job(spark: SparkSession, args: argparse.Namespace) -> LedgerRefresh:
    if args.target:
        return create_catalog_refresh_job(
            spark, _tables(spark, args), args.target, _rules(args)
        )
    return LedgerRefresh(spark, _tables(spark, args), args.store, _rules(args))


def _create_report_run(
    spark: SparkSession, args: argparse.Namespace
) -> CompensationRun:
    rules = _rules(args)
    run_cls = FlatSourceCompensation if args.flat else CompensationRun
    return run_cls(
        _tables(spark, args), ReportCalendar.at(args.at.date(), rules), rules
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="crewledger", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Command, *location_groups: Sequence[str], rules: bool = True
    ) -> argparse.ArgumentParser:
        """Add a subcommand that requires exactly one option from each of ``location_groups``."""
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler, labels=False, snapshots=None, flat=False)
        for locations in location_groups:
            group = subparser.add_mutually_exclusive_group(required=True)
            for location in locations:
                group.add_argument(f"--{location}", help=LOCATION_OPTIONS[location])
        subparser.add_argument(
            "--at",
            type=datetime.fromisoformat,
            default=datetime.now(),
            help="run time (default now)",
        )
        if rules:
            subparser.add_argument(
                "--rules", help="JSON file of business codes and settings"
            )
        return subparser

    source_opts = ("source", "namespace")
    store_opts = ("store",)
    ledger_opts = ("store", "target")

    query = add_command("query", _run_query, ["source"], rules=False)
    query.add_argument(
        "name", choices=NAMED_QUERIES, metavar="name", help="one of: %(choices)s"
    )
    impact = add_command("impact", _show_rule_impact, source_opts)
    impact.add_argument(
        "proposed",
        nargs="+",
        help="rules files to compare with --rules or the defaults",
    )
    history = add_command("history", _build_history, source_opts)
    changes = add_command("changes", _show_version_changes, rules=False)
    changes.add_argument(
        "--by",
        nargs="+",
        default=["login"],
        help="columns to compare by (default login)",
    )
    verify = add_command("verify", _verify_ledger, source_opts, ledger_opts)
    runs = add_command("runs", _show_runs, source_opts, ledger_opts)
    erased = add_command("erased", _audit_erasure, source_opts, ledger_opts)
    for subparser in (
        query,
        impact,
        history,
        changes,
        verify,
        runs,
        erased,
        add_command("bridge", _show_income_bridge, source_opts),
    ):
        subparser.add_argument(
            "--output", help="new folder to write the result to as Parquet"
        )

    refresh = add_command("refresh", _refresh_ledger, source_opts, ledger_opts)
    scope = refresh.add_mutually_exclusive_group()
    scope.add_argument(
        "--periods", nargs="+", help="reload these periods, stale or not"
    )
    scope.add_argument(
        "--all", action="store_true", help="reload every period that has rows"
    )
    recompute = add_command("recompute", _recompute, source_opts, ledger_opts)
    scope = recompute.add_mutually_exclusive_group(required=True)
    scope.add_argument("--periods", nargs="+", help="recompute these periods")
    scope.add_argument(
        "--drifted",
        action="store_true",
        help="recompute the periods that verify finds wrong",
    )
    nightly = add_command("nightly", _run_nightly, ["namespace"], ["target"])
    backfill = add_command("backfill", _run_backfill, source_opts, store_opts)
    backfill.add_argument(
        "--run-dates", nargs="+", type=date.fromisoformat, required=True
    )

    erase = add_command("erase", _erase_personal_data, source_opts, ledger_opts)
    erase.add_argument("--cut-off", type=date.fromisoformat, required=True)
    for subparser in (erase, erased):
        subparser.add_argument(
            "--snapshot-stores",
            nargs="+",
            default=[],
            help="folders that load has written to",
        )
    add_command("reword", _convert_causes, source_opts, ledger_opts).add_argument(
        "--to", choices=("labels", "codes"), required=True
    )
    load = add_command("load", _load_snapshots, source_opts, store_opts)
    load.add_argument("--periods", nargs="+", help="periods to replace (default all)")
    for subparser in (refresh, load, history):
        subparser.add_argument(
            "--snapshots", help="any table or view to read the headcount snapshots from"
        )

    publish = add_command("publish", _publish_report, source_opts, store_opts)
    for subparser in (
        publish,
        changes,
        add_command("rollback", _rollback_report, rules=False),
    ):
        subparser.add_argument("--table", required=True, help="name in the catalog")
    for subparser in (
        publish,
        add_command("export", _export_statements, source_opts, store_opts),
    ):
        subparser.add_argument(
            "--flat",
            action="store_true",
            help="also read assignment_details and loan_repayments",
        )

    stream = add_command("stream", _run_stream, source_opts, store_opts)
    stream.add_argument("job", choices=STREAM_TABLES)
    stream.add_argument(
        "--feed", required=True, help="folder in which new Parquet files arrive"
    )
    stream.add_argument(
        "--every", help="keep running with this pause, such as '5 minutes'"
    )

    for subparser in (refresh, recompute, nightly, stream):
        subparser.add_argument(
            "--labels",
            action="store_true",
            help="store a new ledger's causes as Russian labels",
        )
    return parser
