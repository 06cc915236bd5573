"""Command-line interface: ``python -m clanlens JOB INPUT [options]``."""

import argparse
import ast
import inspect
import logging
from collections.abc import Mapping, Sequence

from clanlens.catalog import JOBS, Job
from clanlens.reporting import log
from clanlens.runtime import build_session
from clanlens.streaming.runner import TriggerConfig

_INPUT_HELP = {
    "data_dir": "folder that holds the input tables",
    "source": "headed CSV files, or a folder that holds the table of their records",
}


def main(argv: Sequence[str] | None = None, jobs: Mapping[str, Job] = JOBS) -> None:
    """Run one job, log its auxiliary reports, and show or save its result."""
    args = vars(build_parser(jobs).parse_args(argv))
    job_name, output_path, num_rows = (
        args.pop(name) for name in ("job", "save", "rows")
    )
    spark = build_session(args.pop("master"), dict(args.pop("conf")))
    if "interval" in args:
        args["pace"] = TriggerConfig(args.pop("files_per_batch"), args.pop("interval"))
    logging.basicConfig(format="%(message)s\n")
    log.setLevel(logging.INFO)

    result_df = jobs[job_name](spark, **args)
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(num_rows, truncate=40)


def build_parser(jobs: Mapping[str, Job] = JOBS) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and an option for each supported parameter."""
    parser = argparse.ArgumentParser(
        prog="clanlens", description="Analyse clan data on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        _add_job_arguments(subparser, job)
        subparser.add_argument(
            "--save", metavar="PATH", help="write the result to a new folder"
        )
        subparser.add_argument(
            "--rows", type=int, default=40, help="result rows to show"
        )
        subparser.add_argument(
            "--master", help="Spark master, unless spark-submit sets it"
        )
        subparser.add_argument(
            "--conf",
            type=_parse_setting,
            action="append",
            default=[],
            help="Spark setting, as KEY=VALUE",
        )
    return parser


def _add_job_arguments(parser: argparse.ArgumentParser, job: Job) -> None:
    for name, param in inspect.signature(job).parameters.items():
        option = "--" + name.replace("_", "-")
        default = param.default
        if name in _INPUT_HELP:
            parser.add_argument(name, help=_INPUT_HELP[name])
        elif name == "pace":
            parser.add_argument("--files-per-batch", type=int)
            parser.add_argument(
                "--interval", help="keep running, and poll this often: '1 minute'"
            )
        elif default is None:
            parser.add_argument(option, metavar="PATH")
        elif _is_literal(default):
            help_text = "default: %(default)s"
            parser.add_argument(
                option, type=ast.literal_eval, default=default, help=help_text
            )


def _parse_setting(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _is_literal(value: object) -> bool:
    if isinstance(value, tuple):
        return all(map(_is_literal, value))
    return isinstance(value, int | float | str)
