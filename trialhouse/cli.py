"""Jobs and reports of a warehouse that follows clinical studies."""

import argparse
import json
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date, timedelta
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from trialhouse.operators.filters import TrialFilter
from trialhouse.plans import bulk_load, models
from trialhouse.plans.daily_flow import run_daily_flow
from trialhouse.plans.dashboard import (
    DashboardView,
    export_filter_listings,
    build_dashboard,
    write_filter_panels,
)
from trialhouse.plans.ingest import (
    IngestResult,
    LoadPeriod,
    ingest_response_files,
    run_daily_ingest,
)
from trialhouse.plans.live_marts import IncrementalMarts
from trialhouse.plans.publish import DEFAULT_TABLE, merge_loads, publish_snapshot
from trialhouse.plans.staged_by_year import YearPartitionedStagingTable
from trialhouse.plans.warehouse import Warehouse
from trialhouse.plans.widen import StudyField, add_snapshot_columns
from trialhouse.queries.catalog import all_queries
from trialhouse.schemas import FILTER_STATES_SCHEMA, LOAD_ROWS_SCHEMA, TRIALS_SCHEMA
from trialhouse.scratch import cached
from trialhouse.session import build_session
from trialhouse.sources.csv_files import export_csv
from trialhouse.sources.inputs import input_path, read_input
from trialhouse.sources.jdbc import Database
from trialhouse.sources.tables import open_table, scan_table
from trialhouse.streaming.alerts import FilterAlerts
from trialhouse.streaming.job import StreamJob
from trialhouse.streaming.pages import PageIngest, ResponseIngest
from trialhouse.streaming.status_feed import StatusFeed
from trialhouse.streaming.trials import StatusMonthMart, TrialUpsert
from trialhouse.streaming.volume import LoadVolume

Arguments = argparse.Namespace

_MAX_DISPLAY_ROWS = 50
_TABLE_HELP = "a stored table's folder, a Parquet path or a catalog name"
_STREAM_JOBS = {
    "pages": PageIngest,
    "trials": TrialUpsert,
    "status-mart": StatusMonthMart,
    "status-feed": StatusFeed,
    "volume": LoadVolume,
    "alerts": FilterAlerts,
}


def ingest(spark: SparkSession, args: Arguments) -> None:
    """Apply newly landed page loads and rebuild the snapshot."""
    warehouse = Warehouse(spark, args.warehouse)
    trials = _read_initial_trials(spark, args)
    if args.files:
        runs = read_input(spark, args.data_dir, "load_runs").where(
            _build_load_period(args).includes_run()
        )
        _report_loads(ingest_response_files(warehouse, args.files, runs, trials))
    else:
        _report_loads(
            run_daily_ingest(warehouse, args.data_dir, _build_load_period(args), trials)
        )


def daily(spark: SparkSession, args: Arguments) -> None:
    """Ingest, publish the models and test them."""
    period = _build_load_period(args)
    trials = _read_initial_trials(spark, args)
    result = run_daily_flow(
        spark, args.data_dir, args.warehouse, period, trials, args.database
    )
    _report_loads(result.ingested)
    print("Published and tested:", ", ".join(result.models))


def load_csv(spark: SparkSession, args: Arguments) -> None:
    """Merge the valid loads of csv_lines, or of CSV files, and rebuild the snapshot."""
    warehouse = Warehouse(spark, args.warehouse)
    trials = _read_initial_trials(spark, args)
    runs = read_input(spark, args.data_dir, "load_runs")
    if args.files:
        outcomes = bulk_load.import_csv_files(warehouse, args.files, runs, trials)
        _show(
            "Records and refused files",
            outcomes.groupBy("outcome").count().orderBy("outcome"),
        )
    else:
        bulk_load.load_csv(
            warehouse, read_input(spark, args.data_dir, "csv_lines"), runs, trials
        )
    warehouse.refresh_snapshot()
    rejected = warehouse.rejections.read()
    _show(
        "Rejected loads (all are in the rejections table)", rejected.orderBy("load_id")
    )


def load_rows(spark: SparkSession, args: Arguments) -> None:
    """Merge the valid loads of load_rows and rebuild the snapshot."""
    warehouse = Warehouse(spark, args.warehouse)
    rows = read_input(spark, args.data_dir, "load_rows")
    rejected = bulk_load.load_flat_rows(
        warehouse, rows, _read_initial_trials(spark, args)
    )
    warehouse.refresh_snapshot()
    _show(
        "Rejected loads (all are in the rejections table)", rejected.orderBy("load_id")
    )


def widen(spark: SparkSession, args: Arguments) -> None:
    """Add fields of the kept responses to the snapshot as new columns."""
    pages, runs = (
        read_input(spark, args.data_dir, name) for name in ("study_pages", "load_runs")
    )
    added = [StudyField(*field) for field in args.field]
    _show(
        "Snapshot",
        add_snapshot_columns(Warehouse(spark, args.warehouse), pages, runs, added),
    )


def build_models(spark: SparkSession, args: Arguments) -> None:
    """Publish the staging model and the four marts as views of a catalog database."""
    published = models.publish_views(spark, args.snapshot, args.database)
    print("Published:", ", ".join(f"{args.database}.{name}" for name in published))


def check_models(spark: SparkSession, args: Arguments) -> None:
    """Run the declared data tests; the exit status is 1 if any fails."""
    built = models.build_models(scan_table(spark, args.snapshot, TRIALS_SCHEMA))
    with cached(models.check_models(built)) as verdicts:
        _show("Model tests", verdicts)
        models.assert_tests_passed(verdicts)
    print("All model tests passed.")


def refresh_staged(spark: SparkSession, args: Arguments) -> None:
    """Merge loaded rows into the staged table that is divided by start year."""
    staged = YearPartitionedStagingTable(spark, args.state)
    staged.create_if_absent(scan_table(spark, args.snapshot, TRIALS_SCHEMA))
    years = staged.refresh(scan_table(spark, args.rows, LOAD_ROWS_SCHEMA))
    print(f"Rewrote {len(years)} partitions.")


def refresh_marts(spark: SparkSession, args: Arguments) -> None:
    """Update the four stored marts by the changes that loaded rows bring."""
    marts = IncrementalMarts(spark, args.state)
    marts.create_if_absent(scan_table(spark, args.snapshot, TRIALS_SCHEMA))
    marts.refresh(scan_table(spark, args.rows, LOAD_ROWS_SCHEMA))


def refresh_saved_filters(spark: SparkSession, args: Arguments) -> None:
    """Replace the stored charts and the CSV downloads of all saved filters."""
    trials = scan_table(spark, args.snapshot, TRIALS_SCHEMA)
    filters = scan_table(spark, args.filters, FILTER_STATES_SCHEMA)
    write_filter_panels(trials, filters, f"{args.state}/panels")
    exports = export_filter_listings(trials, filters, f"{args.state}/exports")
    print("Downloads are in", *exports.current_folders())


def dashboard(spark: SparkSession, args: Arguments) -> None:
    """Compute the dashboard's tables for a filter."""
    for name, rows in vars(_build_dashboard_view(spark, args)).items():
        _write_or_show(name, rows, args.output and f"{args.output}/{name}")


def export(spark: SparkSession, args: Arguments) -> None:
    """Export the dashboard's listing for a filter as one CSV file."""
    path = export_csv(_build_dashboard_view(spark, args).listing, args.output)
    print(path or "No trial passes the filter; nothing was written.")


def publish(spark: SparkSession, args: Arguments) -> None:
    """Replace the rows of a relational table by the snapshot."""
    publish_snapshot(
        scan_table(spark, args.snapshot, TRIALS_SCHEMA),
        _build_database(args),
        args.table,
    )


def merge(spark: SparkSession, args: Arguments) -> None:
    """Merge the valid loads of flat rows into a relational table, and refresh its snapshot."""
    rows = scan_table(spark, args.rows, LOAD_ROWS_SCHEMA)
    rejected = merge_loads(rows, _build_database(args), args.current_table, args.table)
    _write_or_show("Rejected loads", rejected.orderBy("load_id"), args.rejections)


def stream(spark: SparkSession, args: Arguments) -> None:
    """Run a streaming job over a landing folder, resuming from its saved progress."""
    job = _build_stream_job(spark, args)
    if args.interval:
        job.start(args.landing, args.interval, args.max_batch_bytes).awaitTermination()
    else:
        job.catch_up(args.landing, args.max_batch_bytes)
    _show(args.job, job.result())


def compact(spark: SparkSession, args: Arguments) -> None:
    """Rewrite a stored table into one folder, and list the folders that are no longer needed."""
    table = open_table(spark, args.table)
    table.compact()
    print(*table.unused_folders(), sep="\n")


def query(spark: SparkSession, args: Arguments) -> None:
    """Run a ready-made query."""
    _write_or_show(
        args.name, all_queries()[args.name](spark, args.data_dir), args.output
    )


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(name)s: %(message)s")
    logging.getLogger("trialhouse").setLevel(logging.INFO)
    try:
        args.run(build_session(args.master), args)
    except models.ModelTestsFailed as failure:
        print(f"Model tests failed: {failure}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="trialhouse", description=__doc__)
    parser.add_argument(
        "--master", help="a Spark master, if not run through spark-submit"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(run: Callable, **options) -> argparse.ArgumentParser:
        name = run.__name__.replace("_", "-")
        added = commands.add_parser(
            name, help=run.__doc__, description=run.__doc__, **options
        )
        added.set_defaults(run=run)
        return added

    for run in (ingest, daily, load_csv, load_rows):
        loading = command(run)
        loading.add_argument(
            "--data-dir", required=True, help="the folder of the landed tables"
        )
        loading.add_argument(
            "--warehouse", required=True, help="the folder of the stored tables"
        )
        loading.add_argument(
            "--initial-trials", help=f"for a new warehouse: {_TABLE_HELP}"
        )
        if run in (ingest, daily):
            _add_period_options(loading)
        if run in (ingest, load_csv):
            name = "LOAD_PAGE.json" if run is ingest else "LOAD.csv"
            loading.add_argument(
                "--files", help=f"read this folder of files named {name} instead"
            )
        if run is daily:
            loading.add_argument(
                "--database", help="the catalog database for lasting views"
            )

    widening = command(widen)
    widening.add_argument(
        "--data-dir", required=True, help="the folder of the landed tables"
    )
    widening.add_argument(
        "--warehouse", required=True, help="the folder of the stored tables"
    )
    widening.add_argument(
        "--field",
        required=True,
        action="append",
        nargs=3,
        metavar=("NAME", "PATH", "TYPE"),
    )

    building = command(build_models)
    building.add_argument(
        "--snapshot", required=True, help="a table or view in the catalog"
    )
    building.add_argument("--database", required=True)

    command(check_models).add_argument("--snapshot", required=True, help=_TABLE_HELP)

    for run in (refresh_staged, refresh_marts, refresh_saved_filters):
        refreshing = command(run)
        refreshing.add_argument("--snapshot", required=True, help=_TABLE_HELP)
        other_input = "--filters" if run is refresh_saved_filters else "--rows"
        refreshing.add_argument(other_input, required=True, help=_TABLE_HELP)
        refreshing.add_argument(
            "--state", required=True, help="the folder of the job's own tables"
        )

    for run in (dashboard, export):
        filtering = command(run)
        filtering.add_argument("--snapshot", required=True, help=_TABLE_HELP)
        filtering.add_argument("--output", required=run is export, help="a new folder")
        _add_filter_options(filtering)

    publishing = command(publish)
    publishing.add_argument("--snapshot", required=True, help=_TABLE_HELP)
    _add_database_options(publishing)

    merging = command(merge)
    merging.add_argument("--rows", required=True, help=_TABLE_HELP)
    merging.add_argument(
        "--current-table", required=True, help="the table to merge into"
    )
    merging.add_argument(
        "--rejections", help="a new folder for the list of rejected loads"
    )
    _add_database_options(merging)

    streaming = command(stream)
    streaming.add_argument("job", choices=_STREAM_JOBS)
    streaming.add_argument(
        "--landing", required=True, help="the folder in which files arrive"
    )
    streaming.add_argument(
        "--state", required=True, help="the folder of the job's own tables"
    )
    streaming.add_argument(
        "--data-dir", help="the folder with load_runs or filter_states"
    )
    streaming.add_argument("--initial-trials", help=f"for a new job: {_TABLE_HELP}")
    streaming.add_argument(
        "--json", action="store_true", help="pages land as LOAD_PAGE.json"
    )
    streaming.add_argument(
        "--interval", help="keep running, with a batch every e.g. '5 minutes'"
    )
    streaming.add_argument("--max-batch-bytes", type=int)

    command(compact).add_argument(
        "table", help="the folder of a table that no job is writing to"
    )

    summaries = (
        f"{name}: {run.__doc__.splitlines()[0]}" for name, run in all_queries().items()
    )
    querying = command(
        query,
        epilog="\n".join(summaries),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    querying.add_argument("name", choices=all_queries(), metavar="NAME")
    querying.add_argument(
        "--data-dir", required=True, help="the folder of the input tables"
    )
    querying.add_argument("--output", help="a new folder for the result as Parquet")
    return parser


def _add_period_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--first-day", type=date.fromisoformat, help="a UTC day")
    parser.add_argument(
        "--last-day", type=date.fromisoformat, help="a UTC day, included"
    )
    parser.add_argument(
        "--lateness-days",
        type=int,
        default=LoadPeriod.lateness.days,
        help="how long a load in study_pages waits for missing pages; 0 takes all as they are",
    )


def _add_database_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--url", required=True, help="a JDBC address")
    parser.add_argument(
        "--properties", type=Path, help="a JSON file with user and password"
    )
    parser.add_argument("--table", default=DEFAULT_TABLE, help="the snapshot's table")
    parser.add_argument("--connections", type=int, default=Database.connections)


def _add_filter_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--today", type=date.fromisoformat, default=date.today())
    parser.add_argument(
        "--start-month", type=date.fromisoformat, help="any day of the month"
    )
    parser.add_argument(
        "--end-month", type=date.fromisoformat, help="any day of the month"
    )
    parser.add_argument(
        "--whole-end-month", action="store_true", help="not just its first day"
    )
    parser.add_argument(
        "--statuses", nargs="*", help="default: all on offer; none: no test"
    )
    parser.add_argument(
        "--study-types", nargs="*", help="default: all on offer; none: no test"
    )
    parser.add_argument("--countries", nargs="*")
    parser.add_argument("--search-text")


def _build_stream_job(spark: SparkSession, args: Arguments) -> StreamJob:
    job = _STREAM_JOBS[args.job]
    if job in (TrialUpsert, StatusMonthMart):
        return job(spark, args.state, _read_initial_trials(spark, args))
    if job in (StatusFeed, LoadVolume):
        return job(spark, args.state)
    side_input = "load_runs" if job is PageIngest else "filter_states"
    if not args.data_dir:
        raise SystemExit(
            f"the {args.job} stream needs --data-dir, the folder with {side_input}"
        )
    if job is PageIngest and args.json:
        job = ResponseIngest
    return job(spark, args.state, input_path(args.data_dir, side_input))


def _build_dashboard_view(spark: SparkSession, args: Arguments) -> DashboardView:
    choice = TrialFilter(
        **{field.name: getattr(args, field.name) for field in fields(TrialFilter)}
    )
    return build_dashboard(
        scan_table(spark, args.snapshot, TRIALS_SCHEMA), args.today, choice
    )


def _build_load_period(args: Arguments) -> LoadPeriod:
    return LoadPeriod(
        args.first_day, args.last_day, timedelta(args.lateness_days) or None
    )


def _build_database(args: Arguments) -> Database:
    properties = json.loads(args.properties.read_text()) if args.properties else {}
    return Database(args.url, properties, args.connections)


def _read_initial_trials(spark: SparkSession, args: Arguments) -> DataFrame | None:
    return (
        scan_table(spark, args.initial_trials, TRIALS_SCHEMA)
        if args.initial_trials
        else None
    )


def _report_loads(result: IngestResult) -> None:
    _show(
        "Loads by outcome",
        result.outcomes.groupBy("outcome").count().orderBy("outcome"),
    )
    _show(
        "Rejected loads (all are in the ledger table)",
        result.rejections().orderBy("load_id"),
    )
    _show(
        "Loads that miss pages (all are in the waiting table)",
        result.waiting.orderBy("load_id"),
    )


def _write_or_show(title: str, rows: DataFrame, output: str | None) -> None:
    if output:
        rows.write.parquet(output)
    else:
        _show(title, rows)


def _show(title: str, rows: DataFrame) -> None:
    print(title)
    rows.show(_MAX_DISPLAY_ROWS, truncate=60)
