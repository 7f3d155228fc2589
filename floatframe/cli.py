"""Load, query and analyse ocean float data on Spark."""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from floatframe.archive import Archive
from floatframe.catalogue import Job, discover_jobs
from floatframe.operators.cleaning import IMPORTED
from floatframe.plans.imports import load_and_report
from floatframe.schemas import IMPORT_LOG, TABLE_BY_DATA_TYPE
from floatframe.session import build_session
from floatframe.sources.csv_files import read_csv_delivery
from floatframe.sources.editions import publish_table
from floatframe.sources.netcdf_loading import load_netcdf
from floatframe.sources.store import Store
from floatframe.sources.text_exports import write_csv, write_fixed_width

WRITERS = {"parquet": publish_table, "csv": write_csv, "ascii": write_fixed_width}
SHOWN_ROWS = 30


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. The exit status is 1 if a load left some file out, and 2 for a mistaken command line."""
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    try:
        return arguments.command(arguments) or 0
    except (ValueError, FileNotFoundError, AnalysisException) as error:
        parser.error(str(error).strip().splitlines()[0])


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="floatframe", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default, whatever the environment says"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(name: str, function: Job) -> argparse.ArgumentParser:
        added = commands.add_parser(
            name, help=function.__doc__, description=function.__doc__
        )
        added.set_defaults(command=function)
        return added

    command("jobs", _list_jobs)
    load = command("load", _load)
    netcdf = command("load-netcdf", _load_netcdf)
    run = command("run", _run)
    sql = command("sql", _sql)
    for uses_store in (load, netcdf, sql):
        uses_store.add_argument("store", help="the store's folder")
    for data_type in TABLE_BY_DATA_TYPE:
        load.add_argument(
            f"--{data_type}",
            metavar="PATH",
            help="a CSV file, a folder of them or a glob",
        )
    load.add_argument(
        "--tag-regions", action="store_true", help="take regions from the coordinates"
    )
    load.add_argument(
        "--commits", type=int, default=1, help="commit in this many instalments"
    )
    netcdf.add_argument("folder", help="searched for .nc files at any depth")
    sql.add_argument("query")
    run.add_argument("job")
    run.add_argument("data_dir", help="a store, or a folder of <table>.parquet files")
    run.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="an argument of the job",
    )
    for has_result in (run, sql):
        has_result.add_argument(
            "--save",
            metavar="FOLDER",
            help="publish the result instead of showing its start",
        )
        has_result.add_argument("--format", choices=WRITERS, default="parquet")
    return parser


def _list_jobs(_: argparse.Namespace) -> None:
    """List the jobs."""
    print(
        "\n".join(
            f"{name:30} {inspect.getdoc(job).splitlines()[0]}"
            for name, job in discover_jobs().items()
        )
    )


def _load(arguments: argparse.Namespace) -> int:
    """Load the CSV files that the store has not seen yet, then report on the store."""
    paths = {
        data_type: path
        for data_type in TABLE_BY_DATA_TYPE
        if (path := getattr(arguments, data_type))
    }
    if not paths or arguments.commits < 1:
        raise ValueError("name at least one file to load, in at least one commit")
    spark = build_session(arguments.master)
    store = Store.create(spark, arguments.store)
    delivery = read_csv_delivery(spark, paths, arguments.tag_regions)
    reports = load_and_report(store, delivery, arguments.commits)
    outcomes = store.table(IMPORT_LOG).join(delivery.files.select("file_id"), "file_id")
    left_out = col("outcome") != IMPORTED
    shown = outcomes.orderBy(left_out.desc(), "file_name").select(
        "file_name", "outcome", "lines_read", "rows_imported"
    )
    for title, rows in {"files": shown, **reports}.items():
        print(title.replace("_", " ").capitalize())
        rows.show(SHOWN_ROWS, truncate=False)
    return int(not outcomes.filter(left_out).isEmpty())


def _load_netcdf(arguments: argparse.Namespace) -> int:
    """Merge the profiles in a folder of NetCDF files into the store."""
    report = load_netcdf(
        Store.create(build_session(arguments.master), arguments.store), arguments.folder
    )
    report.orderBy(desc("error"), "file_name").show(SHOWN_ROWS, truncate=False)
    return int(not report.dropna(subset="error").isEmpty())


def _run(arguments: argparse.Namespace) -> None:
    """Run one of the jobs."""
    job = discover_jobs().get(arguments.job)
    if job is None:
        raise ValueError(f"no job named {arguments.job!r}; see 'floatframe jobs'")
    settings = dict(_parse_job_argument(job, text) for text in arguments.set)
    _output_result(
        job(build_session(arguments.master), arguments.data_dir, **settings), arguments
    )


def _sql(arguments: argparse.Namespace) -> None:
    """Query the store's tables and views."""
    _output_result(
        Archive(Store(build_session(arguments.master), arguments.store)).sql(
            arguments.query
        ),
        arguments,
    )


def _output_result(result: DataFrame, arguments: argparse.Namespace) -> None:
    if arguments.save:
        WRITERS[arguments.format](result, arguments.save)
    else:
        result.show(SHOWN_ROWS, truncate=80)


def _parse_job_argument(job: Job, text: str) -> tuple[str, object]:
    """Read ``NAME=VALUE`` as the type of that argument's default. Lists are separated by commas."""

    def like(example: object, written: str) -> object:
        if isinstance(example, tuple):
            return tuple(like(example[0], part) for part in written.split(","))
        if isinstance(example, dt.date):
            return type(example).fromisoformat(written)
        return written if example is None else type(example)(written)

    name, _, value = text.partition("=")
    options = dict(list(inspect.signature(job).parameters.items())[2:])
    if name not in options:
        raise ValueError(
            f"{job.__name__} has no argument {name!r}; it takes: {', '.join(options) or 'none'}"
        )
    try:
        return name, like(options[name].default, value)
    except ValueError as error:
        raise ValueError(f"bad value for {name}: {error}") from error
