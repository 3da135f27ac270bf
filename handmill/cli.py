"""Build, test, query and stream a warehouse of poker hands."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from handmill.catalog import JOBS, LIVE_TABLES
from handmill.models.segments import MAX_GAP_SECONDS, StartRule
from handmill.plans.adhoc import iter_json_lines, run_query
from handmill.plans.build import (
    MODELS,
    BuildConfig,
    export_staged,
    full_refresh,
    model_table,
    rebuild_downstream,
    read_stored_tables,
)
from handmill.plans.publish import write_catalog
from handmill.quality.runner import QualityReport, run_suites
from handmill.quality.suites import SUITES
from handmill.session import limit_listing_parallelism, start_session
from handmill.sources.event_json import with_event_id
from handmill.sources.inputs import SCHEMAS
from handmill.sources.landing import UPLOAD_PATH_PATTERN, watch_landing
from handmill.storage.warehouse import QUALITY, Warehouse

_PATH_PATTERN_HELP = (
    "regular expression for a landed file's path; its first group is the capture"
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command and return its exit code."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("handmill").setLevel(logging.INFO)
    return options.command(options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="handmill", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(name: str, handler) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        return subparser

    build = add_command("build", _build)
    build.add_argument("--warehouse", required=True, help="folder of the tables")
    build.add_argument(
        "--landing", help="folder of JSON files; without it, use the source table"
    )
    build.add_argument("--resume", action="store_true", help="finish the latest build")
    build.add_argument(
        "--from", dest="start", choices=MODELS, help="just it and its dependants"
    )
    build.add_argument(
        "--strict", action="store_true", help="exit with 1 if a test fails"
    )
    build.add_argument("--max-gap-seconds", type=int, default=MAX_GAP_SECONDS)
    build.add_argument(
        "--start-rule",
        choices=[rule.value for rule in StartRule],
        default=StartRule.EVERY_DEAL,
    )
    build.add_argument("--profit-once-per-hand", action="store_true")
    build.add_argument(
        "--path-pattern", default=UPLOAD_PATH_PATTERN, help=_PATH_PATTERN_HELP
    )

    test = add_command("test", _test)
    test.add_argument(
        "tables", nargs="*", choices=SUITES, metavar="table", help="default: all"
    )
    test.add_argument("--warehouse", required=True, help="folder of the tables")

    sql = add_command("sql", _sql)
    sql.add_argument("query")
    sql.add_argument("--warehouse", required=True, help="folder of the tables")
    sql.add_argument(
        "--output", help="write Parquet to this new folder instead of printing"
    )

    export = add_command("export", _export)
    export.add_argument("--warehouse", required=True, help="folder of the tables")
    export.add_argument("--data", required=True, help="the new data folder")

    catalog = add_command("catalog", _catalog)
    catalog.add_argument("--warehouse", required=True, help="folder of the tables")

    add_command("jobs", _jobs)

    run = add_command("run", _run)
    run.add_argument("job", choices=JOBS, metavar="job")
    run.add_argument("--data", required=True, help="folder of the Parquet input tables")
    run.add_argument(
        "--warehouse", help="where jobs that store tables or models put them"
    )
    run.add_argument(
        "--output", help="write Parquet to this new folder instead of printing"
    )

    stream = add_command("stream", _stream)
    stream.add_argument("table", choices=LIVE_TABLES)
    stream.add_argument("folders", nargs="+", help="the watched folder of each input")
    stream.add_argument("--warehouse", required=True, help="folder of the tables")
    stream.add_argument(
        "--every", help="keep running, with a batch this often, such as '1 minute'"
    )
    stream.add_argument(
        "--path-pattern", default=UPLOAD_PATH_PATTERN, help=_PATH_PATTERN_HELP
    )

    compact = add_command("compact", _compact)
    compact.add_argument("table", choices=LIVE_TABLES)
    compact.add_argument("--warehouse", required=True, help="folder of the tables")
    return parser


def _build(options: argparse.Namespace) -> int:
    """Build all tables from a directory of event files and run the data quality tests."""
    config = BuildConfig(
        options.max_gap_seconds,
        StartRule(options.start_rule),
        options.profit_once_per_hand,
        options.path_pattern,
    )
    if options.start:
        warehouse = Warehouse(_get_or_create_session(), options.warehouse)
        events = with_event_id(model_table(warehouse, "raw_events").read())
        return _write_output(
            rebuild_downstream(warehouse, options.start, events, config), None
        )
    report = full_refresh(
        _get_or_create_session(),
        options.landing,
        options.warehouse,
        config,
        options.resume,
    )
    _print_failures(report)
    return int(options.strict and not report.passed)


def _test(options: argparse.Namespace) -> int:
    """Run the data quality tests on stored tables; exit with 1 if any test fails."""
    warehouse = Warehouse(_get_or_create_session(), options.warehouse)
    tables = read_stored_tables(warehouse)
    suites = {name: SUITES[name] for name in options.tables or tables}
    if not tables or not suites.keys() <= tables.keys():
        raise SystemExit(f"{warehouse.root} holds only these tables: {list(tables)}")
    report = run_suites(suites, tables, warehouse.table(QUALITY, "latest_tests"))
    _print_failures(report)
    return int(not report.passed)


def _sql(options: argparse.Namespace) -> int:
    """Run a SQL statement against the stored tables and print the result as JSON."""
    spark = _get_or_create_session()
    tables = read_stored_tables(Warehouse(spark, options.warehouse))
    return _write_output(run_query(spark, options.query, tables), options.output)


def _export(options: argparse.Namespace) -> int:
    """Export the staged tables to a data directory for use as job input."""
    export_staged(Warehouse(_get_or_create_session(), options.warehouse), options.data)
    return 0


def _catalog(options: argparse.Namespace) -> int:
    """Publish the stored tables to the SQL catalog and print their column descriptions."""
    return _write_output(
        write_catalog(Warehouse(_get_or_create_session(), options.warehouse)), None
    )


def _jobs(options: argparse.Namespace) -> int:
    """List the available jobs."""
    for name, job in JOBS.items():
        print(f"{name:27} {inspect.getdoc(job).splitlines()[0]}")
    return 0


def _run(options: argparse.Namespace) -> int:
    """Run a job on a data directory and print the result as JSON."""
    job = JOBS[options.job]
    accepts_warehouse = "warehouse_dir" in inspect.signature(job).parameters
    if options.warehouse and not accepts_warehouse:
        raise SystemExit(f"{options.job} stores no tables, so it takes no --warehouse")
    warehouse_args = [options.warehouse] if accepts_warehouse else []
    return _write_output(
        job(_get_or_create_session(), options.data, *warehouse_args), options.output
    )


def _stream(options: argparse.Namespace) -> int:
    """Incrementally update a live table from new input files."""
    spark = _get_or_create_session()
    live_table = LIVE_TABLES[options.table](Warehouse(spark, options.warehouse))
    if len(options.folders) != len(live_table.inputs):
        raise SystemExit(
            f"{live_table.name} takes one folder for each of: {', '.join(live_table.inputs)}"
        )
    sources = zip(live_table.inputs, options.folders)
    streams = [
        _read_input_stream(spark, name, input_dir, options.path_pattern)
        for name, input_dir in sources
    ]
    with limit_listing_parallelism(spark):
        live_table.start(*streams, every=options.every).awaitTermination()
    return 0


def _compact(options: argparse.Namespace) -> int:
    """Compact the small files of a stopped stream and list the obsolete directories."""
    live_table = LIVE_TABLES[options.table](
        Warehouse(_get_or_create_session(), options.warehouse)
    )
    print(*live_table.compact(), sep="\n")
    return 0


def _read_input_stream(
    spark: SparkSession, input_name: str, input_dir: str, path_pattern: str
) -> DataFrame:
    if input_name == "event_files":
        return watch_landing(spark, input_dir, path_pattern)
    return spark.readStream.schema(SCHEMAS[input_name]).parquet(input_dir)


def _get_or_create_session() -> SparkSession:
    return SparkSession.getActiveSession() or start_session()


def _write_output(df: DataFrame, output_dir: str | None) -> int:
    if output_dir:
        df.write.parquet(output_dir)
    else:
        for line in iter_json_lines(df):
            print(line)
    return 0


def _print_failures(report: QualityReport) -> None:
    for name in report.failed:
        print(f"FAILED {name}")
    print(f"{len(report.failed)} of {report.rows.count()} tests failed")
