"""CLI entry point: `python -m marketmill <job> <source> [options]`. Options mirror each job's parameters."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from pathlib import Path
from types import UnionType
from typing import get_args, get_origin

import marketmill
from marketmill.plans.catalog import JOBS
from marketmill.session import build_session
from marketmill.sources.csv_files import write_csv_table


def build_parser(jobs: Mapping[str, Callable] = JOBS) -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument("source", help="the folder of raw tables")
    common_parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    common_parser.add_argument(
        "--save",
        metavar="PATH",
        help="write the result to a new folder, as CSV if it ends in .csv",
    )
    common_parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="rows to print without --save",
    )

    parser = argparse.ArgumentParser(prog="marketmill", description=marketmill.__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        job_parser = subparsers.add_parser(
            name, parents=[common_parser], help=summary, description=description
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            option = f"--{parameter.name.replace('_', '-')}"
            job_parser.add_argument(
                option,
                default=argparse.SUPPRESS,
                **_get_argument_kwargs(parameter.annotation),
            )
    return parser


def _get_argument_kwargs(annotation: object) -> dict:
    if isinstance(annotation, UnionType):
        annotation = get_args(annotation)[0]
    kwargs_by_type = {
        bool: {"action": "store_true"},
        date: {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
        Sequence: {"nargs": "*"},
        # Read mappings from a file to keep passwords out of the process list.
        Mapping: {
            "type": lambda path: json.loads(Path(path).read_text(encoding="utf-8")),
            "metavar": "JSON_FILE",
        },
    }
    return kwargs_by_type.get(
        get_origin(annotation) or annotation, {"type": annotation}
    )


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] = JOBS
) -> None:
    options = vars(build_parser(jobs).parse_args(argv))
    job_name, master, output_path, show_rows = (
        options.pop(name) for name in ("job", "master", "save", "show")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("marketmill").setLevel(logging.INFO)

    result_df = jobs[job_name](build_session(master), **options)
    if output_path is None:
        result_df.show(show_rows, truncate=60)
    elif output_path.endswith(".csv"):
        write_csv_table(result_df, output_path)
    else:
        result_df.write.parquet(output_path)
