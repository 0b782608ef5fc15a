"""Command-line interface. See ``python -m labqc --help``."""

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import SparkSession

from labqc.errors import InputError, LabqcError
from labqc.plans.catalog import discover_jobs, get_job_options
from labqc.plans.workflow.full_run import FullRun
from labqc.plans.workflow.report_runs import (
    PlateMode,
    report_on_plates,
    report_on_samples,
)
from labqc.plans.workflow.snapshot import export_schemas, pull_new_rows
from labqc.schemas import ROW_ORDER
from labqc.session import build_session
from labqc.sources.archive import Archive, Outbox
from labqc.sources.jdbc import CONNECTIONS_PER_TABLE, Database, TableName
from labqc.sources.storage import Storage
from labqc.sources.stored import find_unused_folders
from labqc.sources.tables import FILE_FORMATS, Tables, write_table
from labqc.sources.transfer import transfer_tables
from labqc.streaming.intake import DeliveryStream, StagedWellStream
from labqc.streaming.job import FILES_PER_BATCH
from labqc.streaming.plates import AlertStream, DetailsStream, RatesStream
from labqc.streaming.samples import CodeCountStream, EpisodeStream

REPORT_STREAMS = {"details": DetailsStream, "rates": RatesStream}
BASIC_STREAMS = {
    "alerts": AlertStream,
    "code-counts": CodeCountStream,
    "episodes": EpisodeStream,
    "staged-wells": StagedWellStream,
    "deliveries": DeliveryStream,
    "csv-files": DeliveryStream,
}
ARGPARSE_KWARGS_BY_TYPE = {
    bool: {"action": "store_true"},
    int: {"type": int},
    date: {"type": date.fromisoformat},
}

Arguments = argparse.Namespace


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("labqc").setLevel(logging.INFO)
    try:
        args.action(args)
    except LabqcError as error:
        print(f"labqc: {error}", file=sys.stderr)
        return 1
    return 0


def _cmd_list(args: Arguments) -> None:
    """List the jobs available to the run command."""
    for name, job in sorted(discover_jobs().items()):
        print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")


def _cmd_run(args: Arguments) -> None:
    """Run one job on a folder of tables, and show or write its result."""
    spark = _get_session()
    if args.result and Storage(spark).exists(args.result):
        raise InputError(f"{args.result} already exists; give --result a new path")
    options = {
        option.name: getattr(args, option.name) for option in get_job_options(args.job)
    }
    result_df = args.job(spark, args.data_dir, **options)
    if args.result:
        write_table(result_df, args.result, args.format)
    else:
        result_df.show(truncate=40)


def _cmd_snapshot(args: Arguments) -> None:
    """Export every table and view in the given database schemas as CSV, and print their names."""
    options = (dict(args.split_column), args.compress)
    table_names = export_schemas(
        _build_database(args), args.schemas, args.folder, *options
    )
    print(*table_names, sep="\n")


def _cmd_pull(args: Arguments) -> None:
    """Incrementally extract new rows from a database table into a stream's landing directory."""
    table = TableName(args.schema, args.table)
    print(
        f"landed {pull_new_rows(_build_database(args), table, args.landing_dir, args.key)} rows"
    )


def _cmd_copy(args: Arguments) -> None:
    """Copy named tables from one folder to another, replacing older copies."""
    source = Tables(
        _get_session(), args.source, args.format, split_files=args.split_files
    )
    target = Tables(_get_session(), args.target, args.format, compress=args.compress)
    transfer_tables(source, target, args.names)


def _cmd_plate_reports(args: Arguments) -> None:
    """Save and publish the details and rates reports of the plate feed."""
    input_tables, shared_tables = _get_report_inputs(args)
    report_on_plates(
        input_tables, _build_outbox(args), args.mode, shared_tables, args.ordered
    )


def _cmd_sample_report(args: Arguments) -> None:
    """Save and publish the error code report of the sample feed."""
    input_tables, shared_tables = _get_report_inputs(args)
    report_on_samples(
        input_tables,
        _build_outbox(args),
        stage_from=shared_tables,
        ordered=args.ordered,
    )


def _cmd_full_run(args: Arguments) -> None:
    """Export the database and publish all three reports, resuming the day's unfinished run."""
    directories = (args.work_dir, args.shared_dir)
    options = (dict(args.table), dict(args.split_column), args.ordered, args.keep_times)
    run = FullRun(
        _build_database(args),
        args.schemas,
        *directories,
        _build_outbox(args),
        *options,
        args.compress,
    )
    for stage in run.stages():
        print(f"finished {stage}")


def _cmd_stream(args: Arguments) -> None:
    """Incrementally update a stored result from the files in a landing directory."""
    spark = _get_session()
    if args.name in BASIC_STREAMS:
        job = BASIC_STREAMS[args.name](spark, args.folder)
    elif args.lookups:
        job = REPORT_STREAMS[args.name](spark, args.folder, Tables(spark, args.lookups))
    else:
        raise InputError(f"the {args.name} stream needs --lookups")
    read_stream = job.watch_files if args.name == "csv-files" else job.watch
    stream_df = read_stream(args.landing_dir, args.files_per_batch)
    if args.every:
        job.start(stream_df, processingTime=args.every).awaitTermination()
    else:
        job.catch_up(stream_df).show(truncate=40)


def _cmd_unused(args: Arguments) -> None:
    """Print the superseded copies in a folder of tables or an archive, for a retention job."""
    spark = _get_session()
    paths = Storage(spark).superseded(args.folder)
    for table in Storage(spark).names(args.folder):
        paths += find_unused_folders(spark, f"{args.folder}/{table}")
    for path in paths:
        print(path)


def _get_session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _build_database(args: Arguments) -> Database:
    options = json.loads(args.options_file.read_text()) if args.options_file else {}
    return Database(_get_session(), args.url, options, args.connections_per_table)


def _build_outbox(args: Arguments) -> Outbox:
    archive = Archive(_get_session(), args.archive_dir)
    return Outbox(args.output_dir, archive, args.run_date, args.compress)


def _get_report_inputs(args: Arguments) -> tuple[Tables, Tables | None]:
    def build_tables(root: str) -> Tables:
        options = (dict(args.table), args.split_files, args.keep_times, args.compress)
        return Tables(_get_session(), root, args.format, *options)

    return build_tables(args.input_dir), (
        build_tables(args.stage_from) if args.stage_from else None
    )


def _add_job_subcommands(run_parser: argparse.ArgumentParser) -> None:
    """Add a subcommand for each job, with an option for each job-specific parameter."""
    subparsers = run_parser.add_subparsers(
        required=True, metavar="job", help="one of those that list prints"
    )
    for name, job in discover_jobs().items():
        parser = subparsers.add_parser(name, description=inspect.getdoc(job))
        parser.set_defaults(job=job)
        parser.add_argument("data_dir", help="folder of Parquet tables")
        parser.add_argument(
            "--result", help="write the rows to this new path, not to the screen"
        )
        parser.add_argument(
            "--format", choices=FILE_FORMATS, default="parquet", help="of --result"
        )
        for option in get_job_options(job):
            flag = "--" + option.name.replace("_", "-")
            kwargs = ARGPARSE_KWARGS_BY_TYPE.get(option.annotation, {})
            parser.add_argument(
                flag, default=option.default, help="default %(default)s", **kwargs
            )


def _build_parser() -> argparse.ArgumentParser:
    db_parser = argparse.ArgumentParser(add_help=False)
    db_parser.add_argument("--url", required=True, help="JDBC URL of the database")
    db_parser.add_argument(
        "--options-file", type=Path, help="JSON of JDBC options: user, password"
    )
    db_parser.add_argument(
        "--connections-per-table", type=int, default=CONNECTIONS_PER_TABLE
    )

    write_parser = argparse.ArgumentParser(add_help=False)
    write_parser.add_argument(
        "--compress", action="store_true", help="gzip the CSV files written"
    )

    schema_parser = argparse.ArgumentParser(add_help=False, parents=[write_parser])
    schema_parser.add_argument(
        "--schemas", nargs="+", required=True, help="earlier ones win a name"
    )
    schema_parser.add_argument(
        "--split-column",
        nargs=2,
        action="append",
        default=[],
        metavar=("SCHEMA/TABLE", "COLUMN"),
        help="the column by which to divide a table among connections",
    )

    outbox_parser = argparse.ArgumentParser(add_help=False)
    outbox_parser.add_argument(
        "--output-dir", required=True, help="for the latest copy of each report"
    )
    outbox_parser.add_argument(
        "--archive-dir", required=True, help="for the dated editions"
    )
    outbox_parser.add_argument(
        "--run-date", type=date.fromisoformat, default=date.today()
    )
    outbox_parser.add_argument(
        "--ordered", action="store_true", help="sort the rows, at extra cost"
    )
    outbox_parser.add_argument(
        "--keep-times", action="store_true", help="of sample dates read from CSV"
    )
    outbox_parser.add_argument(
        "--table",
        nargs=2,
        action="append",
        default=[],
        metavar=("STANDARD", "STORED"),
        help="the name under which an input table is stored, if not its standard one",
    )

    file_parser = argparse.ArgumentParser(add_help=False, parents=[write_parser])
    file_parser.add_argument(
        "--format", choices=FILE_FORMATS, default="csv", help="of the tables read"
    )
    file_parser.add_argument(
        "--split-files",
        action="store_true",
        help="share each CSV file among tasks; only if every line is exactly one record",
    )

    input_parser = argparse.ArgumentParser(add_help=False, parents=[file_parser])
    input_parser.add_argument("--input-dir", required=True)
    input_parser.add_argument(
        "--stage-from", help="shared folder to refresh the inputs from first"
    )

    parser = argparse.ArgumentParser(
        prog="labqc", description="Laboratory error reporting."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, action: Callable, *parents) -> argparse.ArgumentParser:
        help_text = action.__doc__
        subparser = subparsers.add_parser(
            name, parents=parents, help=help_text, description=help_text
        )
        subparser.set_defaults(action=action)
        return subparser

    add_command("list", _cmd_list)
    _add_job_subcommands(add_command("run", _cmd_run))
    add_command("snapshot", _cmd_snapshot, db_parser, schema_parser).add_argument(
        "--folder", required=True
    )

    pull_parser = add_command("pull", _cmd_pull, db_parser)
    pull_parser.add_argument("schema", help="as the database's catalogue spells it")
    pull_parser.add_argument("table", help="as the database's catalogue spells it")
    pull_parser.add_argument("landing_dir")
    pull_parser.add_argument(
        "--key", default=ROW_ORDER, help="integer column that rises with each row"
    )

    copy_parser = add_command("copy", _cmd_copy, file_parser)
    copy_parser.add_argument("source")
    copy_parser.add_argument("target")
    copy_parser.add_argument("names", nargs="*")

    plate_parser = add_command(
        "plate-reports", _cmd_plate_reports, input_parser, outbox_parser
    )
    plate_parser.add_argument(
        "--mode", choices=list(map(str, PlateMode)), default=PlateMode.BOTH
    )
    add_command("sample-report", _cmd_sample_report, input_parser, outbox_parser)

    full_run_parser = add_command(
        "full-run", _cmd_full_run, db_parser, schema_parser, outbox_parser
    )
    full_run_parser.add_argument("--work-dir", required=True)
    full_run_parser.add_argument("--shared-dir", required=True)

    stream_parser = add_command("stream", _cmd_stream)
    stream_parser.add_argument("name", choices=[*REPORT_STREAMS, *BASIC_STREAMS])
    stream_parser.add_argument("landing_dir")
    stream_parser.add_argument("folder", help="for the job's tables and checkpoints")
    stream_parser.add_argument(
        "--lookups", help="folder of lookup tables, for details and rates"
    )
    stream_parser.add_argument("--files-per-batch", type=int, default=FILES_PER_BATCH)
    stream_parser.add_argument(
        "--every", help='keep running at this interval, such as "5 minutes"'
    )

    add_command("unused", _cmd_unused).add_argument(
        "folder", help="of tables or reports"
    )
    return parser
