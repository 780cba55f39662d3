"""Command-line interface: refresh, merge, erase, backfill, load, stream, audit, query and more."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from funnelmart.catalog import discover_queries
from funnelmart.functions.times import last_full_month
from funnelmart.marts.erasure import erase_inactive_developers
from funnelmart.marts.from_catalog import refresh_catalog
from funnelmart.marts.merge_funnel import merge_pair_funnel
from funnelmart.marts.merge_value import merge_load, merge_opportunity_value
from funnelmart.marts.refresh import refresh
from funnelmart.marts.snapshots import backfill
from funnelmart.operators.pruning import materialize_sorted
from funnelmart.quality.curated import audit
from funnelmart.quality.validation import PrimaryKeyError
from funnelmart.quality.versions import compare_funnels, read_funnel
from funnelmart.rules import Settings, run_time
from funnelmart.session import build_session
from funnelmart.sources.by_name import Databases
from funnelmart.sources.crm_export import load_export
from funnelmart.sources.raw import RawTables
from funnelmart.sources.schemas import SchemaError
from funnelmart.sources.warehouse import Warehouse
from funnelmart.streaming import changes, interviews, milestones, stages
from funnelmart.streaming.runner import read_table_stream

# Streaming jobs and their input tables. All tables except job_matches are read as streams.
STREAMS = {
    "landing": (changes.land_changes, ["job_changes"]),
    "current-values": (changes.track_current_values, ["job_changes"]),
    "daily-status-counts": (changes.count_daily_statuses, ["job_changes"]),
    "job-sessions": (changes.track_job_sessions, ["job_changes"]),
    "first-interviews": (
        interviews.track_first_interviews,
        ["job_changes", "job_matches"],
    ),
    "request-interviews": (
        interviews.track_request_interviews,
        ["interview_requests", "job_changes", "job_matches"],
    ),
    "stage-milestones": (milestones.track_stage_milestones, ["opportunity_history"]),
    "stalls": (stages.track_stalls, ["opportunity_history"]),
}


def _build_settings(args: argparse.Namespace) -> Settings:
    return Settings(as_of=args.as_of or run_time(), house_name=args.house_name)


def _call_with_supported_kwargs(func: Callable, *args: object, **kwargs: object):
    """Call ``func``, dropping any keyword arguments that are not in its signature."""
    params = inspect.signature(func).parameters
    return func(
        *args, **{name: value for name, value in kwargs.items() if name in params}
    )


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Validate the raw tables, rebuild both curated tables and publish them together."""
    warehouse = Warehouse(spark, args.output)
    if args.database:
        warehouse.serve(args.database)
    refresh(RawTables(spark, args.input), warehouse, _build_settings(args))


def _refresh_catalog(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild both curated tables from the source tables in the session catalog."""
    databases = Databases(args.raw_database, args.curated_database)
    ledger = refresh_catalog(spark, databases, args.output, _build_settings(args))
    ledger.select("table_name", "row_count").distinct().orderBy("table_name").show(
        truncate=False
    )


def _erase_inactive_developers(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the raw and curated tables with long-inactive developers removed."""
    report = erase_inactive_developers(
        spark, args.input, args.output, args.cutoff, _build_settings(args)
    )
    print(f"{report.count()} developers were erased")


def _merge_funnel(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge a batch of new matches, requests and change log rows into the funnel table."""
    raw = RawTables(spark, args.input)
    batch = RawTables(spark, args.arrivals)
    merge_pair_funnel(Warehouse(spark, args.output), raw, batch, _build_settings(args))


def _merge_value(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge the differences between two snapshots into the sales table."""
    before = RawTables(spark, args.previous)
    after = RawTables(spark, args.input)
    merge_opportunity_value(
        Warehouse(spark, args.output), before, after, _build_settings(args)
    )


def _merge_load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge a batch of new matches, requests and change log rows into both curated tables."""
    snapshots = (
        RawTables(spark, path) for path in (args.previous, args.input, args.arrivals)
    )
    merge_load(Warehouse(spark, args.output), *snapshots, _build_settings(args))


def _audit(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run data quality checks on the curated tables and write the findings."""
    audit(Warehouse(spark, args.curated), Warehouse(spark, args.output)).show(
        truncate=False
    )


def _compare(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compare two versions of the funnel table and write all differences."""
    old, new = (read_funnel(spark, path) for path in (args.old, args.new))
    compare_funnels(old, new, Warehouse(spark, args.output)).show(
        len(old.columns), truncate=False
    )


def _run_sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a statement that names the stored tables, as in curated.job_dev_pairs."""
    warehouse = Warehouse(spark, args.output)
    warehouse.serve(warehouse.notes.get("database", "curated"))
    spark.sql(args.statement).show(args.rows, truncate=False)


def _backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Backfill month-end stage snapshots for the unprocessed months in a range."""
    history = RawTables(spark, args.input).opportunity_history
    last_month = args.last_month or last_full_month(_build_settings(args).as_of)
    warehouse = Warehouse(spark, args.output)
    backfill(
        warehouse,
        history,
        args.first_month,
        last_month,
        args.rebuild,
        args.months_per_step,
    )


def _load_export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load a directory of CSV files exported from the CRM into the typed opportunities table."""
    load_export(Warehouse(spark, args.output), args.input)


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job that updates a table from new files in the raw table directories."""

    def read_input(table: str) -> DataFrame:
        if table == "job_matches":
            matches = RawTables(spark, args.input).job_matches
            return (
                materialize_sorted(matches, "id")
                if args.every or args.files_per_batch
                else matches
            )
        return read_table_stream(
            spark, f"{args.input}/{table}.parquet", table, args.files_per_batch
        )

    def clock() -> datetime:
        return _build_settings(args).as_of

    job, tables = STREAMS[args.job]
    _call_with_supported_kwargs(
        job, *map(read_input, tables), args.output, interval=args.every, clock=clock
    ).awaitTermination()
    if job is stages.track_stalls:
        stages.raise_due_alerts(Warehouse(spark, args.output), clock())


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a query and publish its result as a table of the same name."""
    query = discover_queries()[args.name]
    result = _call_with_supported_kwargs(
        query, spark, args.input, settings=_build_settings(args), output_dir=args.output
    )
    Warehouse(spark, args.output).publish(args.name, result).show()


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact the small files written by streaming and merge jobs. Stop those jobs first."""
    warehouse = Warehouse(spark, args.output)
    for table in warehouse:
        warehouse.compact(table)
    warehouse.commit()


def _format_query_list() -> str:
    queries = sorted(discover_queries().items())
    return "".join(
        f"{name}: {inspect.getdoc(query).splitlines()[0]}\n" for name, query in queries
    )


def _parse_month(text: str) -> date:
    return date.fromisoformat(f"{text}-01")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="funnelmart", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="List the queries and what each returns.")

    def add_base_command(name: str, handler: Callable) -> argparse.ArgumentParser:
        command = commands.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(run=handler)
        command.add_argument(
            "--output", required=True, help="folder of the stored tables"
        )
        return command

    def add_command(
        name: str, handler: Callable, has_input: bool = True
    ) -> argparse.ArgumentParser:
        command = add_base_command(name, handler)
        if has_input:
            command.add_argument("--input", required=True, help="folder to read")
        command.add_argument(
            "--as-of",
            type=datetime.fromisoformat,
            help="run time in UTC (default: now)",
        )
        command.add_argument(
            "--house-name",
            default=Settings.house_name,
            help="the operating company's own name",
        )
        return command

    add_base_command("compact", _compact)
    add_command("refresh", _refresh).add_argument(
        "--database",
        help="keep views of the tables in this database of the session's catalog",
    )
    catalog_parser = add_command("refresh-catalog", _refresh_catalog, has_input=False)
    catalog_parser.add_argument("--raw-database", default=Databases.raw)
    catalog_parser.add_argument("--curated-database", default=Databases.curated)
    add_command("erase", _erase_inactive_developers).add_argument(
        "--cutoff",
        type=datetime.fromisoformat,
        help="in UTC (default: two years before the run)",
    )
    add_command("load-export", _load_export)
    merge_load_parser = add_command("merge-load", _merge_load)
    for command in (add_command("merge-funnel", _merge_funnel), merge_load_parser):
        command.add_argument(
            "--arrivals",
            required=True,
            help="folder with only the new rows, which --input has too",
        )
    for command in (add_command("merge-value", _merge_value), merge_load_parser):
        command.add_argument(
            "--previous",
            required=True,
            help="the snapshot that the sales table was built from",
        )
    add_base_command("audit", _audit).add_argument(
        "--curated", required=True, help="folder to check"
    )
    compare_parser = add_base_command("compare", _compare)
    for option in ("--old", "--new"):
        compare_parser.add_argument(
            option, required=True, help="a job's output folder, or plain Parquet"
        )
    sql_parser = add_base_command("sql", _run_sql)
    sql_parser.add_argument("statement")
    sql_parser.add_argument(
        "--rows", type=int, default=20, help="how many rows to show"
    )
    add_command("query", _run_query).add_argument(
        "name", choices=discover_queries(), metavar="NAME"
    )

    backfill_parser = add_command("backfill", _backfill)
    backfill_parser.add_argument("--first-month", type=_parse_month, metavar="YYYY-MM")
    backfill_parser.add_argument("--last-month", type=_parse_month, metavar="YYYY-MM")
    backfill_parser.add_argument(
        "--rebuild", action="store_true", help="replace finished months too"
    )
    backfill_parser.add_argument(
        "--months-per-step", type=int, default=12, help="months per commit"
    )

    stream_parser = add_command("stream", _stream)
    stream_parser.add_argument("job", choices=STREAMS)
    stream_parser.add_argument(
        "--every", help='keep running at an interval such as "5 minutes"'
    )
    stream_parser.add_argument(
        "--files-per-batch", type=int, help="(default: all waiting files)"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. On invalid input, exit with a one-line message and a non-zero status."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        print(_format_query_list(), end="")
        return
    spark = SparkSession.getActiveSession() or build_session(
        f"funnelmart {args.command}"
    )
    try:
        args.run(spark, args)
    except (SchemaError, PrimaryKeyError) as error:
        raise SystemExit(f"funnelmart: {error}") from error
    print(f"{args.output} is at release {Warehouse(spark, args.output).release}")
