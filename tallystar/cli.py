"""Load and query a star-schema warehouse, stream incoming files, and run the statistical studies."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallystar.plans.access.codebook import INTERVIEWS
from tallystar.plans.access.study import locate_respondents
from tallystar.plans.catalog import JOBS
from tallystar.plans.credit.applications import APPLICATIONS
from tallystar.plans.credit.model import train_and_save
from tallystar.plans.warehouse import dimensions, ledger, loads, marts, reports
from tallystar.plans.warehouse.calendar import FIRST_DAY, LAST_DAY
from tallystar.plans.warehouse.schema import (
    DIM_DATE,
    Warehouse,
    constraint_report,
    create_star_schema,
)
from tallystar.plans.warehouse.shop import Shop
from tallystar.plans.warehouse.star import StoredStarSchema
from tallystar.session import build_session
from tallystar.sources.csv import scan_csv
from tallystar.sources.database import Database
from tallystar.sources.files import FileSystem
from tallystar.streaming import applications, interviews
from tallystar.streaming import shop as shop_streams
from tallystar.streaming.feed import StreamContext

_REPORTS = {
    "revenue_by_city": lambda star, _: reports.revenue_by_city(star),
    "top_cities_recent": reports.top_cities_recent,
    "category_by_quarter": lambda star, run_date: reports.category_by_quarter(
        star, run_date.year
    ),
    "satisfaction_vs_value": lambda star, _: reports.satisfaction_vs_value(star),
    "satisfaction_by_order": lambda star, _: reports.satisfaction_by_order(star),
    "order_spend_and_rating": lambda star, _: reports.order_spend_and_rating(star),
    "sales_by_period": lambda star, _: reports.sales_by_period(star),
    "sales_calendar_drilldown": lambda star, _: reports.sales_calendar_drilldown(star),
    "customers_as_of": reports.customers_as_of,
    "revenue_by_state_at_purchase": lambda star, _: reports.revenue_by_state_at_purchase(
        star
    ),
    "seller_scorecard": lambda star, _: reports.seller_scorecard(star),
    "approx_orders_by_state": lambda star, _: reports.approx_orders_by_state(star),
}
_STANDALONE_STREAMS = {
    "orders": shop_streams.follow_orders,
    "addresses": shop_streams.follow_addresses,
    "interviews": interviews.follow_interviews,
}
# These streams look up dimension members in the shop's other sources and only count purchases within a date range.
_SALES_STREAMS = {
    "sales": shop_streams.follow_sales,
    "daily_sales": shop_streams.follow_daily_sales,
}

Command = Callable[[SparkSession, argparse.Namespace], DataFrame | None]


def _open_warehouse(
    spark: SparkSession, location: str, check_constraints: bool = False
) -> Warehouse:
    if location.startswith("jdbc:"):
        return Warehouse(
            spark, Database(spark, location).table, checked=check_constraints
        )
    return Warehouse.in_folder(spark, location, checked=check_constraints)


def _warehouse(
    spark: SparkSession, location: str, check_constraints: bool = False
) -> Warehouse:
    """Open an existing warehouse. Raise if it is missing, so a mistyped location is not treated as an empty one."""
    warehouse = _open_warehouse(spark, location, check_constraints)
    if not warehouse[DIM_DATE].exists():
        raise FileNotFoundError(
            "there is no star at --warehouse; the create or rebuild command makes one"
        )
    return warehouse


def _run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run one job on a directory of raw tables."""
    job = JOBS[args.job]
    accepts_output = "output" in inspect.signature(job).parameters
    return (
        job(spark, args.source, output=args.output)
        if accepts_output
        else job(spark, args.source)
    )


def _create_tables(spark: SparkSession, args: argparse.Namespace) -> None:
    """Create any missing star-schema tables and load or extend the date dimension."""
    warehouse = _open_warehouse(spark, args.warehouse)
    create_star_schema(warehouse, replace=args.replace)
    holidays = (
        scan_csv(spark, args.holidays, {"holiday": "date"}).select("holiday")
        if args.holidays
        else None
    )
    dimensions.load_dim_date(warehouse, args.start, args.end, holidays)


def _rebuild(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Rebuild a file-based warehouse with a full load of all delivered rows, validating every constraint."""
    return loads.rebuild(spark, args.source, args.warehouse, args.date)


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Update all or selected tables from the extracts delivered up to the run date."""
    warehouse = _warehouse(spark, args.warehouse, args.checked)
    shop = Shop.open(spark, args.source, args.date)
    loads.scheduled_load(
        warehouse, shop, args.date, args.table or loads.LOADED_TABLES, args.again or ()
    )


def _reconcile(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Reconcile every row of the extracts processed by scheduled loads."""
    return ledger.reconcile(
        _warehouse(spark, args.warehouse), Shop.open(spark, args.source, args.date)
    )


def _summarise(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Add newly loaded sales to the warehouse's daily summary."""
    return marts.summarise_warehouse(_warehouse(spark, args.warehouse), args.date)


def _check(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Count the violations of each constraint in the warehouse."""
    return constraint_report(_warehouse(spark, args.warehouse))


def _report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a report against the warehouse."""
    return _REPORTS[args.report](
        StoredStarSchema(_warehouse(spark, args.warehouse)), args.date
    )


def _train(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train and save the credit approval model."""
    train_and_save(APPLICATIONS.read(spark, args.source), args.model, tuned=args.tuned)


def _locate(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Flag the respondents inside a named GeoJSON boundary."""
    return locate_respondents(
        INTERVIEWS.read(spark, args.source), args.outlines, args.name
    )


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming query on a directory of incoming files."""
    context = StreamContext(
        spark, args.inbox, args.tables, args.interval, args.files_per_batch
    )
    if args.stream in _STANDALONE_STREAMS:
        query = _STANDALONE_STREAMS[args.stream](context)
    elif args.stream in _SALES_STREAMS:
        query = _SALES_STREAMS[args.stream](
            context, Shop.open(spark, args.source), args.start, args.end
        )
    elif args.stream == "ratings":
        query = shop_streams.follow_ratings(context, Shop.open(spark, args.source))
    else:
        query = applications.follow_applications(context, args.model)
    query.awaitTermination()


def _parser() -> argparse.ArgumentParser:
    options = {
        "job": {
            "choices": JOBS,
            "metavar": "job",
            "help": "a name from the jobs command",
        },
        "report": {"choices": _REPORTS},
        "--source": {
            "required": True,
            "help": "folder of raw tables, each <name>.parquet or <name>.csv",
        },
        "--warehouse": {"required": True, "help": "folder or JDBC URL of the star"},
        "--output": {
            "help": "folder in which to write the result as Parquet, instead of showing its first rows"
        },
        "--date": {
            "type": date.fromisoformat,
            "default": date.today(),
            "help": "the day to act as; today by default",
        },
        "--start": {
            "type": date.fromisoformat,
            "default": FIRST_DAY,
            "help": "first day of the calendar",
        },
        "--end": {
            "type": date.fromisoformat,
            "default": LAST_DAY,
            "help": "last day of the calendar",
        },
        "--holidays": {
            "help": "CSV file with a column 'holiday', in place of the national holidays"
        },
        "--replace": {
            "action": "store_true",
            "help": "discard the rows of existing tables",
        },
        "--table": {
            "action": "append",
            "choices": loads.LOADED_TABLES,
            "help": "load only this table; repeatable",
        },
        "--again": {
            "action": "append",
            "type": date.fromisoformat,
            "help": "reread this day's extracts; repeatable",
        },
        "--checked": {
            "action": "store_true",
            "help": "check each table's constraints before publishing to it",
        },
        "--model": {"required": True, "help": "folder of the approval model"},
        "--tuned": {
            "action": "store_true",
            "help": "cross-validate the solver settings and refit on all rows",
        },
        "--outlines": {"required": True, "help": "GeoJSON file"},
        "--name": {"required": True, "help": "name of the outline"},
        "--inbox": {
            "required": True,
            "help": "folder with a subfolder of arriving Parquet files per source",
        },
        "--tables": {
            "required": True,
            "help": "folder for the stream's tables and checkpoint",
        },
        "--interval": {
            "help": "keep running and look for files this often, such as '1 minute'"
        },
        "--files-per-batch": {
            "type": int,
            "help": "most files of interviews or applications to take at once",
        },
    }

    def add_command(
        commands: argparse._SubParsersAction,
        name: str,
        command: Command,
        *arguments: str,
    ) -> None:
        subparser = commands.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command, output=None)
        for argument in arguments:
            subparser.add_argument(argument, **options[argument])

    parser = argparse.ArgumentParser(prog="tallystar", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")
    commands.add_parser(
        "jobs", help="List the jobs that the run command offers."
    ).set_defaults(command=None)
    add_command(commands, "run", _run, "job", "--source", "--output")
    add_command(
        commands,
        "create",
        _create_tables,
        "--warehouse",
        "--start",
        "--end",
        "--holidays",
        "--replace",
    )
    add_command(commands, "rebuild", _rebuild, "--source", "--warehouse", "--date")
    add_command(
        commands,
        "load",
        _load,
        "--source",
        "--warehouse",
        "--date",
        "--table",
        "--again",
        "--checked",
    )
    add_command(
        commands,
        "reconcile",
        _reconcile,
        "--source",
        "--warehouse",
        "--date",
        "--output",
    )
    add_command(commands, "summarise", _summarise, "--warehouse", "--date", "--output")
    add_command(commands, "check", _check, "--warehouse", "--output")
    add_command(
        commands, "report", _report, "report", "--warehouse", "--date", "--output"
    )
    add_command(commands, "train", _train, "--source", "--model", "--tuned")
    add_command(
        commands, "locate", _locate, "--source", "--outlines", "--name", "--output"
    )
    streams = commands.add_parser("stream", help=_stream.__doc__).add_subparsers(
        dest="stream", required=True
    )
    extras = dict.fromkeys(_STANDALONE_STREAMS, ()) | dict.fromkeys(
        _SALES_STREAMS, ("--source", "--start", "--end")
    )
    for name, extra_args in (
        extras | {"ratings": ("--source",), "applications": ("--model",)}
    ).items():
        add_command(
            streams,
            name,
            _stream,
            "--inbox",
            "--tables",
            "--interval",
            "--files-per-batch",
            *extra_args,
        )
    return parser


def _execute_command(spark: SparkSession, args: argparse.Namespace) -> None:
    if args.output and FileSystem(spark, args.output).names_in(args.output):
        raise FileExistsError(
            f"{args.output} is not empty, and results are never overwritten"
        )
    result = args.command(spark, args)
    if args.output:
        result.write.parquet(f"{args.output}/result")
    elif result is not None:
        result.show(40, truncate=40)


def main(argv: Sequence[str] | None = None) -> int:
    """Run the CLI and return its exit code."""
    args = _parser().parse_args(argv)
    if args.command is None:
        for name, job in JOBS.items():
            print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tallystar").setLevel(logging.INFO)
    try:
        _execute_command(build_session(), args)
    except (ValueError, FileNotFoundError, FileExistsError) as error:
        raise SystemExit(f"tallystar: {error}") from error
    return 0
