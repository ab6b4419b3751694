"""Command-line interface. See ``python -m gradatlas --help``."""

import argparse
import inspect
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession

from gradatlas.functions.labels import FILE_TEMPLATE, LABEL_PLACEHOLDER
from gradatlas.jobs import discover_jobs
from gradatlas.plans.disk_load import TABLES, load_from_disk
from gradatlas.plans.export import (
    RawInputs,
    build_stages,
    export_expansion,
    build_stage_report,
)
from gradatlas.runtime.session import build_session
from gradatlas.sinks.exports import validate_csv_name
from gradatlas.sinks.quarantine import Quarantine, RejectedInput
from gradatlas.sinks.tables import fail_if_exists, write_table
from gradatlas.sources.mirror import (
    list_files,
    read_lookup_files,
    read_mirrored_pages,
    read_mirrored_releases,
)
from gradatlas.sources.tables import read_table, table_path
from gradatlas.streaming import downloads, loads
from gradatlas.streaming.runner import StreamOptions, read_stream

# Streaming job name -> (start function, streaming input tables, static input tables).
STREAMS = {
    "release_discovery": (downloads.start_release_discovery, ["listing_pages"], []),
    "release_ingest": (downloads.start_release_ingest, ["release_files"], []),
    "download_lag": (
        downloads.start_download_lag,
        ["listing_pages", "release_files"],
        [],
    ),
    "load_monitor": (loads.start_load_monitor, ["release_rows"], []),
    "row_dedup": (loads.start_row_dedup, ["release_rows"], []),
    "first_appearance": (loads.start_first_appearance, ["release_rows"], []),
    "expansion_table": (
        loads.start_expansion_table,
        ["release_rows"],
        ["crosswalk", "school_locations"],
    ),
}

_JOB_OPTIONS = ("store", "strict", "force", "uninterrupted")


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    arguments = parse_args(argv)
    if arguments.command == "list":
        for name, job in discover_jobs().items():
            print(f"{name:30}{inspect.getdoc(job).splitlines()[0]}")
        return 0

    spark = SparkSession.getActiveSession() or build_session(
        f"gradatlas {arguments.command}"
    )
    if arguments.log_level:
        spark.sparkContext.setLogLevel(arguments.log_level)
    try:
        handlers = {"export": _export, "load": _load, "run": _run, "stream": _stream}
        handlers[arguments.command](spark, arguments)
    except (FileExistsError, RejectedInput) as error:
        print(f"gradatlas: {error}", file=sys.stderr)
        return 1
    return 0


def parse_args(argv: Sequence[str] | None) -> argparse.Namespace:
    """Parse and validate command-line arguments before a Spark session is started."""
    parser = argparse.ArgumentParser(prog="gradatlas")
    parser.add_argument(
        "--log-level", type=str.upper, choices=["DEBUG", "INFO", "WARN", "ERROR"]
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name the jobs")
    _add_export_options(
        subparsers.add_parser("export", help="build the map's CSV from raw input")
    )
    _add_load_options(
        subparsers.add_parser("load", help="load CSV files from disk into text tables")
    )
    _add_run_options(
        subparsers.add_parser("run", help="run one job on a folder of tables")
    )
    _add_stream_options(
        subparsers.add_parser("stream", help="follow tables as files land in them")
    )
    arguments = parser.parse_args(argv)

    if arguments.command == "export":
        if bool(arguments.crosswalk) != bool(arguments.locations):
            parser.error("--crosswalk and --locations go together")
        if not arguments.tables and not (arguments.mirror and arguments.crosswalk):
            parser.error("give --tables, or --mirror with --crosswalk and --locations")
        if LABEL_PLACEHOLDER not in arguments.file_template:
            parser.error(f"--file-template must contain {LABEL_PLACEHOLDER}")
    if arguments.command == "load" and not any(
        getattr(arguments, table) for table in TABLES
    ):
        parser.error("give --releases, --crosswalk or --locations")
    if (
        arguments.command == "stream"
        and arguments.visit_groups
        and arguments.job != "download_lag"
    ):
        parser.error(f"{arguments.job} takes no --visit-groups")
    if arguments.command == "run":
        job_parameters = inspect.signature(discover_jobs()[arguments.job]).parameters
        for option in _get_job_options(arguments).keys() - job_parameters.keys():
            parser.error(f"{arguments.job} takes no --{option}")
    return arguments


def _add_export_options(parser: argparse.ArgumentParser) -> None:
    add = parser.add_argument
    add(
        "-o",
        "--output",
        required=True,
        type=_parse_csv_name,
        help="name of the export, ending in .csv",
    )
    add(
        "--tables",
        help="folder with the tables listing_pages, release_files and lookup_files",
    )
    add(
        "--mirror",
        help="take pages and release files from this copy of the sites instead",
    )
    add("--crosswalk", help="take the crosswalk from this CSV file or folder instead")
    add("--locations", help="take the locations from this CSV file or folder instead")
    add(
        "--file-template",
        default=FILE_TEMPLATE,
        help="path of a release's file below its site",
    )
    add("--stages", help="keep the seven intermediate tables in this folder")
    add("-f", "--force", action="store_true", help="replace stages that exist")
    add(
        "--rejected", help="folder for bad pages and files (default: <output>.rejected)"
    )
    add("--strict", action="store_true", help="fail on a bad page or file")
    add(
        "--single-file",
        action="store_true",
        help="write one file and not a folder of parts",
    )


def _add_load_options(parser: argparse.ArgumentParser) -> None:
    add = parser.add_argument
    for table in TABLES:
        add(
            f"--{table}",
            help="a CSV file or a folder of them; names ending in .gz are unpacked",
        )
    add(
        "--store",
        required=True,
        help="folder for the tables, the report and the bad files",
    )
    add("-f", "--force", action="store_true", help="replace tables that exist")
    add("--strict", action="store_true", help="fail on a bad file")


def _add_run_options(parser: argparse.ArgumentParser) -> None:
    add = parser.add_argument
    add(
        "job",
        choices=list(discover_jobs()),
        metavar="job",
        help="a name that the list command prints",
    )
    add("--tables", required=True, help="folder with the input tables")
    add("--store", help="folder for the tables and files that the job itself keeps")
    add(
        "-o",
        "--output",
        help="write the result here as Parquet instead of showing its first rows",
    )
    add(
        "-f",
        "--force",
        action="store_true",
        help="replace an output or a history that exists",
    )
    add(
        "--uninterrupted",
        action="store_true",
        help="do not rehearse a stop of a resumable load",
    )
    add("--strict", action="store_true", help="fail on a bad page or file")


def _add_stream_options(parser: argparse.ArgumentParser) -> None:
    add = parser.add_argument
    add("job", choices=list(STREAMS))
    add(
        "--tables",
        required=True,
        help="folder with one landing folder <table>.parquet per table",
    )
    add("--store", required=True, help="folder for the job's tables and its checkpoint")
    add(
        "--every",
        help="keep running and look for input this often, such as '5 minutes'",
    )
    add("--files-per-batch", type=int, help="most files to take into one batch")
    add(
        "--state-partitions",
        type=int,
        help="parts of the state, fixed by the first start",
    )
    add(
        "--visit-groups",
        type=int,
        help="salt of download_lag, fixed by the first start",
    )


def _parse_csv_name(name: str) -> str:
    try:
        return validate_csv_name(name)
    except ValueError as error:
        raise argparse.ArgumentTypeError(error) from None


def _get_job_options(arguments: argparse.Namespace) -> dict:
    options = {
        name: getattr(arguments, name)
        for name in _JOB_OPTIONS
        if getattr(arguments, name)
    }
    if "force" not in inspect.signature(discover_jobs()[arguments.job]).parameters:
        options.pop("force", None)
    return options


def _read_raw_inputs(spark: SparkSession, arguments: argparse.Namespace) -> RawInputs:
    if arguments.mirror:
        pages = read_mirrored_pages(spark, arguments.mirror)
        releases = read_mirrored_releases(spark, arguments.mirror)
    else:
        pages = read_table(spark, arguments.tables, "listing_pages")
        releases = read_table(spark, arguments.tables, "release_files")
    if arguments.crosswalk:
        paths = {"crosswalk": arguments.crosswalk, "locations": arguments.locations}
        lookups = read_lookup_files(spark, paths)
    else:
        lookups = read_table(spark, arguments.tables, "lookup_files")
    return RawInputs(pages, releases, lookups, arguments.file_template)


def _export(spark: SparkSession, arguments: argparse.Namespace) -> None:
    inputs = _read_raw_inputs(spark, arguments)
    output = arguments.output
    quarantine = Quarantine(
        arguments.rejected or f"{output}.rejected", arguments.strict
    )
    if not arguments.stages:
        export_expansion(inputs, output, quarantine, single_file=arguments.single_file)
        return
    stages = build_stages(
        inputs,
        arguments.stages,
        output,
        quarantine,
        force=arguments.force,
        single_file=arguments.single_file,
    )
    build_stage_report(stages).show()


def _load(spark: SparkSession, arguments: argparse.Namespace) -> None:
    store = arguments.store
    paths = {table: path for table in TABLES if (path := getattr(arguments, table))}
    files = list_files(spark, paths)
    quarantine = Quarantine(f"{store}/rejected", arguments.strict)
    report = load_from_disk(
        files, store, quarantine, force=arguments.force, tables=tuple(paths)
    )
    write_table(report, f"{store}/report").groupBy("table", "status").count().show()


def _run(spark: SparkSession, arguments: argparse.Namespace) -> None:
    if arguments.output and not arguments.force:
        fail_if_exists(spark, [arguments.output])
    result = discover_jobs()[arguments.job](
        spark, arguments.tables, **_get_job_options(arguments)
    )
    if arguments.output:
        write_table(result, arguments.output, replace=arguments.force)
    else:
        result.show()


def _stream(spark: SparkSession, arguments: argparse.Namespace) -> None:
    start_query, streaming_tables, static_tables = STREAMS[arguments.job]
    inputs = [
        read_stream(
            spark, table_path(arguments.tables, name), name, arguments.files_per_batch
        )
        for name in streaming_tables
    ]
    inputs += [read_table(spark, arguments.tables, name) for name in static_tables]
    options = StreamOptions(arguments.every, arguments.state_partitions)
    salt_kwargs = (
        {"visit_groups": arguments.visit_groups} if arguments.visit_groups else {}
    )
    start_query(*inputs, arguments.store, options, **salt_kwargs).awaitTermination()
