"""Command-line interface with one subcommand per job, exposing job parameters as options."""

import argparse
import inspect
from collections.abc import Mapping, Sequence

from pyspark.sql import SparkSession

from reelrank.model import AlsParams
from reelrank.plans import Job, all_jobs
from reelrank.session import build_session
from reelrank.sources.scratch import scratch_scope
from reelrank.sources.tables import publish_table

_ALS_OPTIONS = {
    "rank": int,
    "max_iter": int,
    "reg_param": float,
    "seed": int,
    "alpha": float,
    "num_blocks": int,
    "solver": str,
}


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    """Run one job and show a few rows. With ``--out``, publish the result as ``<out>/result``."""
    options = build_parser(jobs).parse_args(argv)
    spark = build_session(f"reelrank {options.job.__name__}")
    with scratch_scope(spark):
        result = options.job(
            spark, options.data, **_build_job_arguments(spark, options)
        )
        if options.out:
            result = publish_table(result, f"{options.out}/result")
        if options.show:
            result.show(options.show, truncate=60)


def build_parser(jobs: Mapping[str, Job] | None = None) -> argparse.ArgumentParser:
    """Build the argument parser from the jobs' signatures and docstrings."""
    parser = argparse.ArgumentParser(
        prog="reelrank", description="Ratings and recommendation jobs."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in (jobs or all_jobs()).items():
        description = inspect.getdoc(job).replace("``", "").replace("%", "%%")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--data", required=True, help="folder of the input tables or files"
        )
        subparser.add_argument(
            "--out", help="folder for all output; without it nothing is kept"
        )
        subparser.add_argument(
            "--show", type=int, default=30, help="rows of the result to print"
        )
        for parameter in _get_keyword_parameters(job):
            _add_option(subparser, parameter)
    return parser


def _get_keyword_parameters(job: Job) -> list[inspect.Parameter]:
    return [
        p
        for p in inspect.signature(job).parameters.values()
        if p.kind is p.KEYWORD_ONLY
    ]


def _add_option(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    flag = _to_cli_flag(parameter.name)
    default = parameter.default
    help_text = "default: %(default)s"
    if parameter.name == "profile":
        profile_group = subparser.add_mutually_exclusive_group()
        profile_group.add_argument(
            flag, nargs="+", type=_triple, default=default, metavar="USER,MOVIE,RATING"
        )
        profile_group.add_argument(
            "--profile-table", help="Parquet table of user_id, item_id and rating"
        )
    elif isinstance(default, AlsParams):
        for name, arg_type in _ALS_OPTIONS.items():
            subparser.add_argument(
                _to_cli_flag(name),
                type=arg_type,
                default=getattr(default, name),
                help=help_text,
            )
    elif isinstance(default, bool):
        subparser.add_argument(flag, action="store_true")
    elif isinstance(default, tuple):
        arg_type = type(default[0]) if default else str
        subparser.add_argument(
            flag, nargs="*", type=arg_type, default=default, help=help_text
        )
    elif parameter.annotation == int | None:
        subparser.add_argument(
            flag, nargs="?", type=int, default=default, help=help_text
        )
    elif default is None:
        subparser.add_argument(flag)
    else:
        subparser.add_argument(
            flag, type=type(default), default=default, help=help_text
        )


def _build_job_arguments(
    spark: SparkSession, options: argparse.Namespace
) -> dict[str, object]:
    option_values = vars(options)
    job_kwargs = {
        p.name: option_values.get(p.name) for p in _get_keyword_parameters(options.job)
    }
    if "params" in job_kwargs:
        job_kwargs["params"] = AlsParams(
            **{name: option_values[name] for name in _ALS_OPTIONS}
        )
    if option_values.get("profile_table"):
        job_kwargs["profile"] = spark.read.parquet(options.profile_table)
    if "out_dir" in inspect.signature(options.job).parameters:
        job_kwargs["out_dir"] = options.out
    return job_kwargs


def _to_cli_flag(name: str) -> str:
    return "--" + name.replace("_", "-")


def _triple(text: str) -> tuple[int, int, float]:
    try:
        user_id, item_id, rating = text.split(",")
        return int(user_id), int(item_id), float(rating)
    except ValueError:
        raise argparse.ArgumentTypeError(f"{text!r} is not USER,MOVIE,RATING") from None
