"""Run a job from the command line."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, datetime

from doorstep.catalog import jobs
from doorstep.session import build_session


def main(
    argv: Sequence[str] | None = None, catalog: Mapping[str, Callable] | None = None
) -> None:
    """Run the job named in `argv`, looking it up in `catalog` (default: the listing jobs)."""
    catalog = catalog or jobs()
    options = vars(_build_parser(catalog).parse_args(argv))
    job = catalog[options.pop("job")]
    result_path = options.pop("save_result")
    rows_to_show = options.pop("show")
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("doorstep").setLevel(logging.INFO)
    result_df = job(build_session(), **options)
    if result_path:
        result_df.write.parquet(result_path)
    elif rows_to_show:
        result_df.show(rows_to_show, truncate=40)


def _build_parser(catalog: Mapping[str, Callable]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="doorstep", description="Run one job on a folder of tables."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in catalog.items():
        docstring = inspect.getdoc(job)
        job_params = inspect.signature(job).parameters
        command = subparsers.add_parser(
            name, help=docstring.splitlines()[0], description=docstring
        )
        command.add_argument(
            "--input",
            dest="input_dir",
            required=True,
            help="the folder with the input tables",
        )
        if "output_dir" in job_params:
            command.add_argument(
                "--output",
                dest="output_dir",
                required=True,
                help="the folder for the job's tables",
            )
        if "run_time" in job_params:
            command.add_argument(
                "--run-time",
                type=datetime.fromisoformat,
                default=datetime.now(UTC),
                help="what to stamp rows with, in ISO form and UTC unless it names a zone (default: now)",
            )
        command.add_argument(
            "--save-result",
            metavar="FOLDER",
            help="write the result to this new Parquet folder",
        )
        command.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="else print this many rows (default: 20)",
        )
    return parser
