"""Command-line interface with one subcommand per job and one flag per job parameter."""

import argparse
import dataclasses
import inspect
import json
import typing
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from taskloom import plans, streaming
from taskloom.streaming.runner import TriggerConfig

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: getattr(package, name)
    for package in (plans, streaming)
    for name in package.__all__
}

# Maps each parameter type to its parser and metavar. All other types are parsed as JSON.
_ARG_PARSERS = {
    str: (str, "TEXT"),
    int: (int, "N"),
    float: (float, "X"),
    date: (date.fromisoformat, "YYYY-MM-DD"),
    datetime: (datetime.fromisoformat, "TIME"),
    timedelta: (lambda minutes: timedelta(minutes=float(minutes)), "MINUTES"),
}


def _add_flag(
    parser: argparse.ArgumentParser, name: str, annotation: type, default: object
) -> None:
    is_optional = type(None) in typing.get_args(annotation)
    arg_type = typing.get_args(annotation)[0] if is_optional else annotation
    parse, metavar = _ARG_PARSERS.get(arg_type, (json.loads, "JSON"))

    def parse_value(text: str) -> object:
        return None if is_optional and text == "none" else parse(text)

    parser.add_argument(
        f"--{name.replace('_', '-')}",
        type=parse_value,
        default=argparse.SUPPRESS,
        metavar=f"{metavar}|none" if is_optional else metavar,
        help=f"default: {default}",
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "taskloom", description="Spark jobs over task service tables."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.add_argument("data_dir", help="the folder of input tables")
        subparser.add_argument(
            "--save", metavar="FOLDER", help="write the result there as Parquet"
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            if parameter.annotation is TriggerConfig:
                for field in dataclasses.fields(TriggerConfig):
                    _add_flag(subparser, field.name, field.type, field.default)
            else:
                _add_flag(
                    subparser, parameter.name, parameter.annotation, parameter.default
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job, then write its result as Parquet or show the first rows."""
    args = vars(build_parser().parse_args(argv))
    job_name = args.pop("job")
    output_path = args.pop("save")
    trigger_args = {
        f.name: args.pop(f.name)
        for f in dataclasses.fields(TriggerConfig)
        if f.name in args
    }
    if trigger_args:
        args["pace"] = TriggerConfig(**trigger_args)

    result_df = JOBS[job_name](
        SparkSession.builder.appName(f"taskloom {job_name}").getOrCreate(), **args
    )
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(truncate=40)
