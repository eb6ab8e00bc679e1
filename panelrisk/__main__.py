"""CLI entry point: ``python -m panelrisk <job> --data <folder> [--output <folder>] [job options]``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Mapping, Sequence

from panelrisk.plans.catalog import Job, all_jobs
from panelrisk.session import build_session


def _add_job_options(parser: argparse.ArgumentParser, job: Job) -> None:
    """Add a CLI option for each job-specific parameter, inferring its type from the default value."""
    for name, parameter in list(inspect.signature(job).parameters.items())[2:]:
        flag = "--" + name.replace("_", "-")
        default = parameter.default
        if name == "output_dir":
            parser.add_argument(
                "--output",
                dest=name,
                metavar="FOLDER",
                help="where to write (default: a new shared folder)",
            )
        elif default is parameter.empty:
            parser.add_argument(flag, required=True)
        elif isinstance(default, tuple):
            arg_type = type(default[0]) if default else str
            parser.add_argument(
                flag,
                nargs="+",
                type=arg_type,
                default=default,
                help="(default: %(default)s)",
            )
        else:
            arg_type = float if parameter.annotation == "float" else type(default)
            parser.add_argument(
                flag, type=arg_type, default=default, help="(default: %(default)s)"
            )


def build_parser(offered: Mapping[str, Job] | None = None) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job in ``offered``, which defaults to the credit-risk jobs."""
    parser = argparse.ArgumentParser(
        prog="panelrisk", description="Run one job on a folder of Parquet tables."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in (offered or all_jobs()).items():
        docstring = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=docstring.splitlines()[0].replace("%", "%%"),
            description=docstring,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--data",
            dest="data_dir",
            metavar="FOLDER",
            required=True,
            help="holds the <table>.parquet inputs",
        )
        subparser.add_argument(
            "--result",
            metavar="FOLDER",
            help="store the returned table as Parquet, rather than show its start",
        )
        _add_job_options(subparser, job)
    return parser


def main(
    argv: Sequence[str] | None = None, offered: Mapping[str, Job] | None = None
) -> None:
    options = vars(build_parser(offered).parse_args(argv))
    job = options.pop("job")
    result_path = options.pop("result")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("panelrisk").setLevel(logging.INFO)
    result_df = job(build_session(), **options)
    if result_path:
        result_df.write.parquet(result_path)
    else:
        result_df.show(truncate=24)


if __name__ == "__main__":
    main()
