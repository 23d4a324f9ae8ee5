"""Command-line interface with one subcommand per job and one option per job parameter."""

import argparse
import inspect
from collections.abc import Sequence
from datetime import date
from typing import Any, get_args, get_origin

from payrank.catalog import JOBS
from payrank.errors import InputError
from payrank.session import get_session
from payrank.sources.tables import publish
from payrank.workspace import resolve_output_folder


def day(text: str) -> date:
    """Parse an ISO date (YYYY-MM-DD) or the literal `today`."""
    return date.today() if text == "today" else date.fromisoformat(text)


_PARSERS = {date: day, int: int, float: float}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="payrank", description="Score and segment customers."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0]
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument("data_dir", help="folder with the input tables")
        subparser.add_argument(
            "--output-dir",
            help="folder for the job's files and its `result` table; without it, rows are shown",
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            if parameter.name != "output_dir":
                subparser.add_argument(
                    f"--{parameter.name.replace('_', '-')}",
                    **_build_argument_options(parameter),
                )
    return parser


def _build_argument_options(parameter: inspect.Parameter) -> dict[str, Any]:
    if parameter.annotation is bool:
        return {"action": argparse.BooleanOptionalAction, "default": parameter.default}
    is_list = get_origin(parameter.annotation) is Sequence
    value_type = get_args(parameter.annotation)[0] if is_list else parameter.annotation
    return {
        "type": _PARSERS.get(value_type, str),
        "nargs": "+" if is_list else None,
        "default": parameter.default,
        "help": "default: %(default)s",
    }


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    job = JOBS[options.pop("job")]
    output_dir = options["output_dir"]
    if "output_dir" not in inspect.signature(job).parameters:
        del options["output_dir"]
    spark = get_session()
    try:
        output_path = output_dir and resolve_output_folder(
            spark, output_dir, job.__name__
        )
        result_df = job(spark, **options)
    except InputError as error:
        raise SystemExit(f"payrank: {error}") from error
    if output_path:
        publish(result_df, f"{output_path}/result")
    else:
        result_df.show()
