"""Command-line interface: ``python -m footfall JOB DATA_DIR [options]``."""

import argparse
import inspect
import json
import logging
import sys
import typing
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import DataFrame

from footfall.jobs import Job, get_all_jobs
from footfall.session import build_session
from footfall.sources.scratch import scratch_space

log = logging.getLogger("footfall")

LOG_FORMAT = logging.Formatter(
    "[%(asctime)s] [%(levelname)s] %(message)s", "%Y-%m-%d %H:%M:%S"
)


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> int:
    """Run one of ``jobs`` (default: all registered jobs). Return exit code 0, or log the error and return 1."""
    jobs = jobs or get_all_jobs()
    options = vars(build_parser(jobs).parse_args(argv))
    name, data_dir, output_dir, num_rows, log_file = map(
        options.pop, ("job", "data_dir", "save", "show", "log_file")
    )
    with _configure_logging(log_file):
        log.info("%s started on %s", name, data_dir)
        try:
            spark = build_session()
            with scratch_space(spark):
                _output_result(
                    jobs[name](spark, data_dir, **options), output_dir, num_rows
                )
        except Exception as error:
            log.error("%s failed: %s", name, error)
            return 1
        log.info("%s finished", name)
    return 0


def build_parser(jobs: Mapping[str, Job]) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, exposing the job's keyword-only parameters as options."""
    parser = argparse.ArgumentParser(
        prog="footfall", description="Run a Spark job on a folder of tables."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job_func in jobs.items():
        description = inspect.getdoc(job_func)
        command = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        command.add_argument(
            "data_dir", help="folder of the input tables, each as NAME.parquet"
        )
        command.add_argument(
            "--save",
            metavar="FOLDER",
            help="write the whole result to this new folder, as Parquet",
        )
        command.add_argument(
            "--show",
            metavar="ROWS",
            type=int,
            default=20,
            help="rows to print if not saving",
        )
        command.add_argument(
            "--log-file", help="also append the log to this local file"
        )
        for parameter in inspect.signature(job_func).parameters.values():
            if parameter.kind is parameter.KEYWORD_ONLY:
                command.add_argument(
                    f"--{parameter.name.replace('_', '-')}",
                    **_get_argument_options(parameter),
                )
    return parser


def _get_argument_options(parameter: inspect.Parameter) -> dict:
    param_type = (typing.get_args(parameter.annotation) or [parameter.annotation])[0]
    if typing.get_origin(param_type) is dict:
        # Read connection properties from a file: they may contain a password, which must not show in the process list.
        return {
            "type": lambda path: json.loads(Path(path).read_text()),
            "metavar": "JSON_FILE",
        }
    options = (
        {"action": argparse.BooleanOptionalAction}
        if param_type is bool
        else {"type": param_type}
    )
    return {**options, "default": parameter.default, "help": "default: %(default)s"}


def _output_result(result: DataFrame, output_dir: str | None, num_rows: int) -> None:
    if output_dir:
        result.write.parquet(output_dir)
        log.info("result saved to %s", output_dir)
    elif "line" in result.columns:
        print(*(row.line for row in result.take(num_rows)), sep="\n")
    else:
        result.show(num_rows, truncate=False)


@contextmanager
def _configure_logging(log_file: str | None) -> Iterator[None]:
    handlers = [logging.StreamHandler(sys.stderr)]
    try:
        if log_file:
            handlers.append(logging.FileHandler(log_file, encoding="utf-8"))
    except OSError as error:
        print(f"logging to standard error only: {error}", file=sys.stderr)
    log.setLevel(logging.INFO)
    for handler in handlers:
        handler.setFormatter(LOG_FORMAT)
        log.addHandler(handler)
    try:
        yield
    finally:
        for handler in handlers:
            log.removeHandler(handler)
            handler.close()
