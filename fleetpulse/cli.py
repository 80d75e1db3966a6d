"""Run a report or job on landed telemetry, and show or export its results."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from fleetpulse.cluster import session_builder
from fleetpulse.operators.sessions import SLEEPING_LEVELS, Selection, SessionFilter
from fleetpulse.plans import (
    activity,
    deadlocks,
    errors,
    executing,
    health,
    inventory,
    pressure,
    snapshots,
    workload,
)
from fleetpulse.plans.enrichments import ENRICHMENTS
from fleetpulse.reports import discover_reports
from fleetpulse.sources.buckets import BUCKETED_JOIN_CONF, save_bucketed
from fleetpulse.sources.files import FORMAT_OPTIONS, write_files
from fleetpulse.sources.schemas import VIEW_SCHEMAS
from fleetpulse.sources.store import Store
from fleetpulse.sources.telemetry import Source, Telemetry
from fleetpulse.streaming import event_import, event_log

Results = dict[str, DataFrame]


def _get_spark() -> SparkSession:
    return SparkSession.getActiveSession() or session_builder().getOrCreate()


def _load_telemetry(args: argparse.Namespace) -> Telemetry:
    fleet = Telemetry.open(_get_spark(), args.source, args.input_format)
    for target in args.stored:
        fleet = fleet.with_stored(target, args.since, args.until)
    if args.bucketed:
        fleet = fleet.with_database(args.bucketed)
        for setting, value in BUCKETED_JOIN_CONF.items():
            fleet.spark.conf.set(setting, value)
    return fleet.between(args.since, args.until)


def _parse_session_filter(text: str | None) -> SessionFilter:
    if text is None:
        return SessionFilter()
    field, equals, value = text.partition("=")
    if not equals:
        raise ValueError(f"a filter has the form FIELD=VALUE, not {text!r}")
    return SessionFilter(field, value)


def _list(_: argparse.Namespace) -> Results:
    """List the reports."""
    for name, report in discover_reports().items():
        print(f"{name:30}{inspect.getdoc(report).splitlines()[0]}")
    return {}


def _report(args: argparse.Namespace) -> Results:
    """Run any report by its name."""
    report = discover_reports()[args.name]
    parameters = inspect.signature(report).parameters
    options = {
        name: value for name in ("target", "every") if (value := getattr(args, name))
    }
    if unsupported := sorted(options.keys() - parameters.keys()):
        raise ValueError(f"{args.name} does not take --{unsupported[0]}")
    if parameters["source"].annotation == Source:
        return {args.name: report(_get_spark(), _load_telemetry(args), **options)}
    if (
        args.since
        or args.until
        or args.stored
        or args.bucketed
        or args.input_format != "parquet"
    ):
        raise ValueError(
            f"{args.name} takes up all the Parquet files of its landing folder, and nothing else"
        )
    return {args.name: report(_get_spark(), args.source, **options)}


def _errors(args: argparse.Namespace) -> Results:
    """Store the error detail and summarise it."""
    return errors.run_error_report(_load_telemetry(args), args.target)


def _archive_errors(args: argparse.Namespace) -> Results:
    """Archive the error summaries of one or more days, and expire old ones."""
    return {
        "archive": errors.archive_errors(
            _load_telemetry(args),
            args.target,
            args.run_date,
            args.first_day,
            args.keep_days,
        )
    }


def _durations(args: argparse.Namespace) -> Results:
    """Store completed calls and take their run-time statistics."""
    return workload.run_duration_report(_load_telemetry(args), args.target)


def _deadlocks(args: argparse.Namespace) -> Results:
    """Store each server's newest deadlocks and count them by object."""
    return deadlocks.run_deadlock_report(_load_telemetry(args), args.target, args.count)


def _activity(args: argparse.Namespace) -> Results:
    """Show the active sessions of every capture, or append them to a history."""
    include = _parse_session_filter(args.include)
    exclude = _parse_session_filter(args.exclude)
    options = activity.ActivityOptions(
        selection=Selection(
            include, exclude, args.show_own, args.show_system, args.sleeping
        ),
        enrichments=args.enrich,
        columns=args.columns,
        sort=args.sort,
        whole_batch=args.whole_batch,
        formatted=args.formatted,
    )
    if args.definition:
        print(activity.history_definition(_get_spark(), options))
        return {}
    if args.log_to:
        return {
            "history": activity.log_activity(
                _load_telemetry(args), args.log_to, options
            )
        }
    return {"activity": activity.activity_report(_load_telemetry(args), options)}


def _executing(args: argparse.Namespace) -> Results:
    """Show what is executing and who blocks whom."""
    name, value = args.filter or (None, "")
    options = executing.ExecutingOptions(
        name,
        value,
        args.benign_waits,
        args.blocking_only,
        args.sort_by,
        args.open_transactions,
        args.server_info,
    )
    return executing.run_executing_report(_load_telemetry(args), options)


def _pressure(args: argparse.Namespace) -> Results:
    """Show shortages of worker threads and query memory."""
    return pressure.run_pressure_report(_load_telemetry(args), args.focus)


def _health(args: argparse.Namespace) -> Results:
    """Run all best-practice checks."""
    return {"findings": health.run_health_checks(_load_telemetry(args))}


def _inventory(args: argparse.Namespace) -> Results:
    """Take stock of every server as of its latest full capture."""
    return inventory.run_fleet_inventory(_load_telemetry(args), args.databases)


def _clusters(args: argparse.Namespace) -> Results:
    """Show cluster status, members, shared drives and networks."""
    return inventory.run_cluster_report(_load_telemetry(args))


def _memory(args: argparse.Namespace) -> Results:
    """Show the memory of every server and of its nodes."""
    return inventory.run_memory_report(_load_telemetry(args))


def _load_events(args: argparse.Namespace) -> Results:
    """Load new event files into a validated table."""
    store = event_log.ingest_event_files(
        _get_spark(),
        args.pattern,
        args.target,
        args.event_name,
        args.input_format,
        every=args.every,
    )
    return {"events": event_log.summarize_ingestion(store)}


def _import_xml(args: argparse.Namespace) -> Results:
    """Add new bare XML event files to a stored event log."""
    store = event_import.import_event_xml(
        _get_spark(), args.pattern, args.target, args.every
    )
    return {"files": store.read(event_import.FILES_TABLE)}


def _load_view(args: argparse.Namespace) -> Results:
    """Merge files of a captured view into its history."""
    store = snapshots.ingest_snapshots(
        args.view,
        args.paths,
        _load_telemetry(args).captures,
        args.target,
        args.input_format,
    )
    return {
        table: store.read(table)
        for table in (args.view, snapshots.quarantine_table_name(args.view))
    }


def _bucket_views(args: argparse.Namespace) -> Results:
    """Append the session views to bucketed catalog tables, on which reports shuffle far less."""
    save_bucketed(_load_telemetry(args), args.database, args.buckets)
    return {}


def _tables(args: argparse.Namespace) -> Results:
    """Show or compact the tables at a target, or list its folders that are no longer in use."""
    store = Store(_get_spark(), args.target)
    if args.compact:
        with store.load() as load:
            for table in load.tables:
                load.compact(table)
    if args.unused:
        print(*store.unused_folders(), sep="\n")
        return {}
    version = store.current()
    return {table: version.read(table) for table in version.tables}


def build_parser() -> argparse.ArgumentParser:
    """The command line, with each command's function as ``run``."""
    parser = argparse.ArgumentParser(prog="fleetpulse", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    output, formats, source, target = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    output.add_argument(
        "--output",
        help="export each result to a new folder under this one instead of showing it",
    )
    output.add_argument("--output-format", choices=FORMAT_OPTIONS, default="parquet")
    output.add_argument(
        "--rows", type=int, default=20, help="how many rows of each result to show"
    )
    formats.add_argument("--input-format", choices=FORMAT_OPTIONS, default="parquet")
    source.add_argument("source", help="the landing folder")
    source.add_argument(
        "--since",
        type=datetime.fromisoformat,
        help="leave out what was captured or landed earlier",
    )
    source.add_argument(
        "--until",
        type=datetime.fromisoformat,
        help="leave out what was captured or landed from then",
    )
    source.add_argument(
        "--stored",
        nargs="+",
        default=[],
        metavar="TARGET",
        help="prefer the tables loaded there",
    )
    source.add_argument(
        "--bucketed",
        metavar="DATABASE",
        help="prefer the tables of this catalog database",
    )
    target.add_argument("target", help="the folder of the stored tables")
    reads = [source, formats, output]
    stores = [source, target, formats, output]
    every = {
        "metavar": "INTERVAL",
        "help": "keep streaming, looking for new files this often, such as '1 minute'",
    }

    def command(
        run: Callable[[argparse.Namespace], Results], parents: list, *switches: str
    ) -> argparse.ArgumentParser:
        name = run.__name__.strip("_").replace("_", "-")
        added = commands.add_parser(
            name, parents=parents, help=run.__doc__, description=run.__doc__
        )
        added.set_defaults(run=run)
        for switch in switches:
            added.add_argument(switch, action="store_true")
        return added

    command(_list, [])
    command(_errors, stores)
    command(_durations, stores)
    command(_deadlocks, stores).add_argument("--count", type=int, default=50)
    command(_pressure, reads).add_argument(
        "--focus", choices=pressure.FOCUS_OPTIONS, default="both"
    )
    command(_health, reads)
    command(_clusters, reads)
    command(_memory, reads)
    command(_inventory, reads).add_argument(
        "--databases", type=int, nargs="+", metavar="ID"
    )
    command(_tables, [target, output], "--compact", "--unused")

    named = argparse.ArgumentParser(add_help=False)
    named.add_argument(
        "name",
        choices=discover_reports(),
        metavar="name",
        help="one of the names that `list` shows",
    )
    options = command(_report, [named, *reads])
    options.add_argument(
        "--target", help="where a report that stores tables keeps them"
    )
    options.add_argument("--every", **every)

    options = command(_archive_errors, stores)
    options.add_argument("--run-date", type=date.fromisoformat, required=True)
    options.add_argument("--first-day", type=date.fromisoformat)
    options.add_argument("--keep-days", type=int, default=errors.RETENTION_DAYS)

    options = command(
        _activity, reads, "--show-own", "--show-system", "--whole-batch", "--formatted"
    )
    options.add_argument("--include", metavar="FIELD=VALUE")
    options.add_argument("--exclude", metavar="FIELD=VALUE")
    options.add_argument("--sleeping", type=int, choices=SLEEPING_LEVELS, default=1)
    options.add_argument("--enrich", choices=ENRICHMENTS, nargs="+", default=[])
    options.add_argument("--columns", nargs="+", metavar="PATTERN")
    options.add_argument("--sort", nargs="+", metavar="KEY", default=["start_time"])
    options.add_argument(
        "--log-to",
        metavar="TARGET",
        help="append the report to the history in this folder",
    )
    options.add_argument(
        "--definition",
        action="store_true",
        help="print the history's columns and read no data",
    )

    options = command(
        _executing,
        reads,
        "--benign-waits",
        "--blocking-only",
        "--open-transactions",
        "--server-info",
    )
    options.add_argument("--filter", nargs=2, metavar=("NAME", "TEXT"))
    options.add_argument(
        "--sort-by", choices=executing.SORT_DIRECTIONS, default="start_time"
    )

    options = command(_load_events, [formats, output])
    options.add_argument("pattern", help="a folder or glob pattern of event files")
    options.add_argument("target", help="the folder of the stored tables")
    options.add_argument("--event-name", help="load only events of this kind")
    options.add_argument("--every", **every)

    options = command(_import_xml, [output])
    options.add_argument(
        "pattern",
        help="a glob pattern of XML files, each in a folder named for its server",
    )
    options.add_argument("target", help="the folder of the stored tables")
    options.add_argument("--every", **every)

    options = command(_load_view, stores)
    options.add_argument("--view", choices=VIEW_SCHEMAS, required=True)
    options.add_argument("--paths", nargs="+", required=True)

    options = command(_bucket_views, [source, formats])
    options.add_argument("database", help="an existing database of the Spark catalog")
    options.add_argument(
        "--buckets",
        type=int,
        required=True,
        help="about as many as the cluster has cores",
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command. Invalid options end with a message and exit status 2."""
    parser = build_parser()
    args = parser.parse_args(arguments)
    try:
        results = args.run(args)
    except ValueError as error:
        parser.error(str(error))
    for name, rows in results.items():
        if args.output:
            write_files(rows, f"{args.output.rstrip('/')}/{name}", args.output_format)
        else:
            print(name)
            rows.show(args.rows, truncate=40)
