"""Command-line interface: ``tillhouse JOB [options]``. Options come from each job's signature."""

import argparse
import inspect
import logging
import sys
from collections.abc import Mapping, Sequence
from datetime import UTC, datetime
from typing import Any, NamedTuple, get_args, get_origin

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from tillhouse.errors import InvalidArgument, TillhouseError, UnsupportedLayout
from tillhouse.jobs import JOBS_BY_AREA, Job
from tillhouse.session import ObjectStore, build_session
from tillhouse.sources import filesystem
from tillhouse.sources.csv_files import csv_writer
from tillhouse.sources.layouts import PARQUET_SNAPPY, Layout
from tillhouse.sources.workspace import cleanup_intermediate_tables

PARAMETER_HELP = {
    "input_dir": "folder of <table>.parquet inputs; jobs on clean sales also take a lake root",
    "lake_root": "local path or object-store URL under which datasets are stored",
    "folder": "path or URL of a dataset",
    "a_percent": "percentage of revenue at which class A ends",
    "alert_share": "share of junk above which a window raises an alert",
    "b_percent": "percentage of revenue at which class B ends",
    "codec": "none, snappy, lz4, zstd or gzip",
    "codecs": "Parquet codecs to try",
    "cold_from_days": "age at which a sale turns cold",
    "count": "length of each list",
    "damping": "share of a score that is passed along the links",
    "dataset": "a partitioned dataset under the lake root, such as silver/sales",
    "every": "keep running and look for new files at this interval, such as '5 minutes'",
    "fraction": "share of the rows to draw",
    "grace_hours": "age below which a file is no orphan",
    "half_life_days": "age at which a day counts half",
    "held_out_days": "last days that are not learned from",
    "horizon_days": "last days that are forecast instead of learned from",
    "iterations": "times that scores are passed along",
    "layout": "format:codec or format:codec:level",
    "max_residents": "most customers that a home address has",
    "min_affinity": "least weighted share of an item's baskets that makes a rule",
    "min_baskets": "fewest baskets that the items must share",
    "min_days": "fewest days with sales that give a store a usual level",
    "month": "YYYY-MM, or 'unknown' for the sales without a date",
    "name": "name of the delivery or of the published dataset",
    "one_in": "what counts as frequent: once in this many rows or baskets",
    "orders": "sort orders to try, each as columns separated by commas",
    "planned_bytes": "bytes of the load to predict",
    "planned_rows": "rows of the load to predict",
    "prefix": "folder of a publication, or start of the schema names to list",
    "rebuild": "write the stored layers from the input first",
    "received_after": "ISO date and time, in UTC unless it names a zone",
    "retention_hours": "time for which dead files are to be kept",
    "rows": "number of rows to generate",
    "schema_name": "catalog schema that gets the tables",
    "seconds_apart": "time from one order to the next",
    "seed": "equal seeds give equal draws",
    "segments": "number of segments",
    "sql": "a Spark SQL statement",
    "table": "name of an input table",
    "target_bytes": "size that the new files should approach",
    "telling_size": "most items that a basket may have and still count in full",
    "threshold": "median absolute deviations beyond which a day is flagged",
    "through_silver": "keep Silver current and recompute the days from it",
    "trial_fraction": "share of each table's blocks that the trials write",
    "tried": "layouts to try, each as format:codec or format:codec:level",
    "warm_from_days": "age at which a sale turns warm",
    "with_brotli": "also try brotli at level 9",
    "whole_files": "fetch whole files, up to 2 GB each, from a store that Arrow cannot open",
    "writers": "deal the rows out to this many files; by default, one for each split of the input",
}


class Program(NamedTuple):
    """A CLI program: its name, its jobs and the help text for their parameters."""

    name: str
    jobs_by_area: Mapping[str, Sequence[Job]]
    parameter_help: Mapping[str, str]

    @property
    def jobs(self) -> dict[str, Job]:
        """All jobs, keyed by function name."""
        return {
            job.__name__: job for jobs in self.jobs_by_area.values() for job in jobs
        }


LAKEHOUSE_PROGRAM = Program("tillhouse", JOBS_BY_AREA, PARAMETER_HELP)


def _layout(text: str) -> Layout:
    try:
        return Layout.parse(text)
    except UnsupportedLayout as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _instant(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _setting(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _job_parameters(job: Job) -> list[inspect.Parameter]:
    """Return the job's parameters, excluding the leading SparkSession."""
    return list(inspect.signature(job).parameters.values())[1:]


def _argparse_kwargs(parameter: inspect.Parameter, help_text: str) -> dict[str, Any]:
    """Build argparse kwargs for a parameter annotated as ``T``, ``T | None`` or ``Sequence[T]``."""
    value_type = next(iter(get_args(parameter.annotation)), parameter.annotation)
    is_sequence = get_origin(parameter.annotation) is Sequence
    kwargs: dict[str, Any] = {"help": help_text}
    if parameter.default is parameter.empty:
        kwargs["required"] = True
    elif parameter.default is not None:
        kwargs["default"] = parameter.default
        default_text = (
            " ".join(map(str, parameter.default)) if is_sequence else parameter.default
        )
        kwargs["help"] += f" (default: {default_text})"
    if value_type is bool:
        return kwargs | {"action": argparse.BooleanOptionalAction}
    converter = {Layout: _layout, datetime: _instant}.get(value_type, value_type)
    return kwargs | {"type": converter, "nargs": "+" if is_sequence else None}


def _add_common_options(parser: argparse.ArgumentParser) -> None:
    result = parser.add_argument_group("result").add_mutually_exclusive_group()
    result.add_argument(
        "--show", type=int, default=20, metavar="N", help="print the first N rows"
    )
    result.add_argument(
        "--to-parquet", metavar="FOLDER", help="save all rows in a new folder"
    )
    result.add_argument(
        "--to-csv", metavar="FOLDER", help="save all rows in a new folder"
    )
    session = parser.add_argument_group("session")
    session.add_argument(
        "--master", help="such as local[8]; left to spark-submit by default"
    )
    session.add_argument(
        "--conf", type=_setting, action="append", default=[], metavar="KEY=VALUE"
    )
    session.add_argument(
        "--s3-endpoint", help="URL of an S3-compatible store for s3a:// paths"
    )
    session.add_argument("--s3-region")
    session.add_argument(
        "--s3-path-style", action="store_true", help="name buckets in the path"
    )


def _format_job_list(program: Program) -> str:
    lines = []
    for area, jobs in program.jobs_by_area.items():
        lines.append(f"\n{area}:")
        lines += [f"  {job.__name__:30}{job.__doc__.splitlines()[0]}" for job in jobs]
    return "\n".join(lines).replace("``", "")


def build_parser(program: Program = LAKEHOUSE_PROGRAM) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    raw_formatter = argparse.RawDescriptionHelpFormatter
    job_list = _format_job_list(program)
    parser = argparse.ArgumentParser(
        program.name, epilog=job_list, formatter_class=raw_formatter
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in program.jobs.items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, description=description, formatter_class=raw_formatter
        )
        for parameter in _job_parameters(job):
            kwargs = _argparse_kwargs(
                parameter, program.parameter_help.get(parameter.name, "")
            )
            subparser.add_argument(f"--{parameter.name.replace('_', '-')}", **kwargs)
        _add_common_options(subparser)
    return parser


def _output_result(result: DataFrame, options: argparse.Namespace) -> None:
    if options.to_parquet:
        PARQUET_SNAPPY.write(result, options.to_parquet)
    elif options.to_csv:
        csv_writer(result).save(options.to_csv)
    else:
        result.show(options.show, truncate=False)


def main(
    argv: Sequence[str] | None = None, program: Program = LAKEHOUSE_PROGRAM
) -> int:
    """Run one job and return the exit code: 0 on success, 1 on invalid input or a failed check."""
    options = build_parser(program).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    store = ObjectStore(
        options.s3_endpoint, options.s3_region, path_style=options.s3_path_style
    )
    spark = build_session(
        f"{program.name} {options.job}",
        master=options.master,
        object_store=store,
        settings=dict(options.conf),
    )
    job = program.jobs[options.job]
    job_kwargs = {
        parameter.name: getattr(options, parameter.name)
        for parameter in _job_parameters(job)
    }
    try:
        if (output_path := options.to_parquet or options.to_csv) and filesystem.exists(
            spark, output_path
        ):
            raise InvalidArgument(f"{output_path} exists already; name a new folder")
        _output_result(job(spark, **job_kwargs), options)
    except (TillhouseError, AnalysisException) as error:
        print(f"{program.name} {options.job}: {error}", file=sys.stderr)
        return 1
    finally:
        cleanup_intermediate_tables()
    return 0
