"""CLI driver that parses a command, reads its inputs, runs the job and outputs the result."""

import logging
from argparse import (
    ArgumentParser,
    BooleanOptionalAction,
    Namespace,
    RawDescriptionHelpFormatter,
)
from collections.abc import Callable, Mapping, Sequence
from inspect import getdoc, signature

from pyspark.sql import DataFrame, SparkSession

from millrace.cli.commands import COMMANDS
from millrace.cli.options import add_job_options, duration, parameter_types, setting
from millrace.session import start_session
from millrace.sources.schema_check import validate_schema
from millrace.sources.tables import ARRIVAL_COLUMNS, SCHEMAS, read_stream, read_table
from millrace.storage import files
from millrace.storage.object_store import Bucket
from millrace.storage.parquet import write_parquet
from millrace.streaming.runner import StreamJob


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] = COMMANDS
) -> None:
    """Run the command in ``argv`` (default: the process arguments) in its own Spark session."""
    options = parse(argv, jobs)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("millrace").setLevel(logging.INFO)
    with start_session(f"millrace {options.command}", dict(options.conf)) as spark:
        run(spark, options)


def build_parser(jobs: Mapping[str, Callable] = COMMANDS) -> ArgumentParser:
    """Build the argument parser, using each job's docstring as its subcommand's help text."""
    parser = ArgumentParser("millrace", description="Run one of these jobs on Spark.")
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)
    for name, job in jobs.items():
        description = getdoc(job).replace("`", "")
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            formatter_class=RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(job=job)
        add_job_options(subparser, job)
        _add_common_options(subparser, job)
    return parser


def parse(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] = COMMANDS
) -> Namespace:
    """Parse the ``command`` and its options. Exit with a usage message if the arguments are invalid."""
    parser = build_parser(jobs)
    options = parser.parse_args(argv)
    if bool(options.s3_bucket) != bool(options.s3_endpoint):
        parser.error("give both --s3-bucket and --s3-endpoint, or neither")
    for child, parent in _find_nested_locations(options):
        parser.error(
            f"{child} lies inside {parent}, so writing one could destroy the other"
        )
    return options


def run(spark: SparkSession, options: Namespace) -> None:
    """Run a parsed command on ``spark``."""
    if options.s3_bucket:
        Bucket.from_environment(
            options.s3_bucket, options.s3_endpoint, options.s3_path_style
        ).attach(spark)
    result = options.job(**_build_job_arguments(spark, options.job, options))
    if isinstance(result, StreamJob):
        result.run(options.every)
    elif isinstance(result, DataFrame):
        _output_result(result, options)
    elif result is not None:
        for name, output_df in result._asdict().items():
            print(f"{name}: {output_df.count()} rows")


def _output_result(result: DataFrame, options: Namespace) -> None:
    if options.explain:
        result.explain("formatted")
    if options.output:
        write_parquet(result, options.output)
    else:
        result.show(truncate=40)


def _has_return_type(job: Callable, return_type: type) -> bool:
    return signature(job).return_annotation is return_type


def _add_common_options(parser: ArgumentParser, job: Callable) -> None:
    if _has_return_type(job, DataFrame):
        parser.add_argument(
            "--output",
            metavar="URI",
            help="write the result to this folder, instead of a preview",
        )
        parser.add_argument(
            "--explain", action="store_true", help="print the plan of the result"
        )
    if _has_return_type(job, StreamJob):
        parser.add_argument(
            "--every",
            type=duration,
            help="keep running at this interval, instead of draining once",
        )
    parser.add_argument(
        "--conf",
        type=setting,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting; repeatable",
    )
    s3_group = parser.add_argument_group(
        "object store",
        "For s3a:// locations. Keys come from AWS_ACCESS_KEY_ID and AWS_SECRET_ACCESS_KEY.",
    )
    s3_group.add_argument("--s3-bucket", metavar="NAME")
    s3_group.add_argument(
        "--s3-endpoint", metavar="URL", help="an http:// endpoint is used without TLS"
    )
    s3_group.add_argument("--s3-path-style", action=BooleanOptionalAction, default=True)


def _find_nested_locations(options: Namespace) -> list[tuple[str, str]]:
    """Return ``(child, parent)`` URI pairs where a table's location is at or under a possible output location."""
    uris = {
        name: files.join(value, "")
        for name, value in vars(options).items()
        if isinstance(value, str)
    }
    inputs = [
        name
        for name, param_type in parameter_types(options.job).items()
        if param_type is DataFrame
    ]
    outputs = [name for name in uris if name == "output" or name.endswith("_uri")]
    pairs = [
        (uris[child], uris[parent])
        for child in inputs + outputs
        for parent in outputs
        if child != parent
    ]
    return [(child, parent) for child, parent in pairs if child.startswith(parent)]


def _build_job_arguments(
    spark: SparkSession, job: Callable, options: Namespace
) -> dict:
    kwargs = {}
    for name, param_type in parameter_types(job).items():
        if param_type is SparkSession:
            kwargs[name] = spark
        elif param_type is DataFrame:
            kwargs[name] = _read_input(spark, job, options, name)
        elif param_type is not Bucket:
            kwargs[name] = getattr(options, name)
    return kwargs


def _read_input(
    spark: SparkSession, job: Callable, options: Namespace, name: str
) -> DataFrame:
    """Read a job input. If ``name`` is a declared table, apply its schema, validating it first for batch reads."""
    uri = getattr(options, name)
    if name not in SCHEMAS:
        return spark.read.parquet(uri)
    if _has_return_type(job, StreamJob) and name in ARRIVAL_COLUMNS:
        return read_stream(spark, uri, name)
    validate_schema(spark, uri, name)
    return read_table(spark, uri, name)
