"""Command-line interface: `python -m tickspark JOB DATA_DIR [options]`.

Each job's options come from its function's keyword-only parameters, and its help text from the docstring.
"""

import argparse
import inspect
import logging
import signal
from collections.abc import Mapping, Sequence
from datetime import UTC, date, datetime
from typing import get_args, get_origin

from tickspark.files import remove_work_folders
from tickspark.jobs import JOBS, Job
from tickspark.session import build_session

EXIT_INTERRUPTED = 130


def instant(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return (
        timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    )


def build_parser(jobs: Mapping[str, Job] = JOBS) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tickspark", description="Run a job over a data folder."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "data_dir", help="the folder that holds the input tables"
        )
        subparser.add_argument(
            "--master", help="the Spark master, unless spark-submit sets it"
        )
        subparser.add_argument(
            "--save", help="write the whole result as Parquet to this new folder"
        )
        _add_job_options(subparser, job)
    return parser


def main(argv: Sequence[str] | None = None, jobs: Mapping[str, Job] = JOBS) -> int:
    options = vars(build_parser(jobs).parse_args(argv))
    job = jobs[options.pop("job")]
    master = options.pop("master")
    save_path = options.pop("save")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = build_session(master)
    # Handle SIGTERM like Ctrl-C so that streaming queries shut down gracefully.
    signal.signal(signal.SIGTERM, signal.default_int_handler)
    try:
        result = job(spark, **options)
        if result is not None and save_path:
            result.write.parquet(save_path)
        elif result is not None:
            result.show(truncate=40)
    except KeyboardInterrupt:
        return EXIT_INTERRUPTED
    finally:
        remove_work_folders()
    return 0


def _add_job_options(parser: argparse.ArgumentParser, job: Job) -> None:
    for parameter in inspect.signature(job).parameters.values():
        if parameter.kind is not parameter.KEYWORD_ONLY:
            continue
        value_type = next(iter(get_args(parameter.annotation)), parameter.annotation)
        option = "--" + parameter.name.replace("_", "-")
        is_required = parameter.default is parameter.empty
        if value_type is bool:
            parser.add_argument(
                option, action=argparse.BooleanOptionalAction, default=parameter.default
            )
            continue
        parser.add_argument(
            option,
            type={datetime: instant, date: date.fromisoformat}.get(
                value_type, value_type
            ),
            nargs="*" if get_origin(parameter.annotation) is Sequence else None,
            required=is_required,
            default=datetime.now(UTC) if parameter.name == "now" else parameter.default,
            help=(
                None
                if is_required or parameter.default is None
                else "default: %(default)s"
            ),
        )
