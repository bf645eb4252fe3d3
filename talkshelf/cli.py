"""Command-line interface with one subcommand per job and options derived from its parameters."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from talkshelf.functions.embedding import TextModel
from talkshelf.plans import (
    captions,
    catalog,
    chunks,
    collection,
    learning,
    loads,
    profiles,
    scraping,
    search,
    transcripts,
    validation,
)
from talkshelf.session import build_session
from talkshelf.sources.tables import write_stage
from talkshelf.streaming import captions as caption_streams
from talkshelf.streaming import crawl as crawl_streams
from talkshelf.streaming import videos as video_streams

_JOB_MODULES = (
    loads,
    scraping,
    catalog,
    captions,
    transcripts,
    chunks,
    validation,
    collection,
    search,
    profiles,
    learning,
    video_streams,
    caption_streams,
    crawl_streams,
)
_OPTION_TYPES = {
    str: str,
    str | None: str,
    TextModel | str: str,
    TextModel | str | None: str,
    int: int,
    int | None: int,
    float: float,
}


def discover_jobs(
    modules: Sequence[ModuleType] = _JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the modules' public ``(spark, data_dir, ...) -> DataFrame`` functions by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
        and inspect.signature(function).return_annotation is DataFrame
    }


def build_parser(
    modules: Sequence[ModuleType] = _JOB_MODULES,
) -> argparse.ArgumentParser:
    """Build the argument parser, using each job's docstring as its help text."""
    parser = argparse.ArgumentParser(prog="talkshelf", description="Run one job.")
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in discover_jobs(modules).items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.split("\n")[0], description=description
        )
        subparser.add_argument("data_dir", help="the folder of the input tables")
        subparser.add_argument(
            "--result-dir", help="also save the job's result in this folder"
        )
        subparser.add_argument(
            "--conf",
            type=_setting,
            action="append",
            default=[],
            help="a Spark setting: NAME=VALUE",
        )
        for param in list(inspect.signature(job).parameters.values())[2:]:
            _add_option(subparser, param)
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = _JOB_MODULES
) -> None:
    """Run the requested job and show the first rows of its result."""
    options = vars(build_parser(modules).parse_args(argv))
    job_name = options.pop("job")
    result_dir = options.pop("result_dir")
    spark_conf = dict(options.pop("conf"))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("talkshelf").setLevel(logging.INFO)
    result_df = discover_jobs(modules)[job_name](
        build_session(f"talkshelf {job_name}", spark_conf), **options
    )
    if result_dir:
        result_df = write_stage(result_df, result_dir, job_name)
    result_df.show(truncate=40)


def _setting(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    return name, value


def _add_option(subparser: argparse.ArgumentParser, param: inspect.Parameter) -> None:
    flag = "--" + param.name.replace("_", "-")
    if param.annotation is bool:
        subparser.add_argument(flag, action="store_true")
    elif param.annotation in _OPTION_TYPES:
        required = param.default is param.empty
        subparser.add_argument(
            flag,
            type=_OPTION_TYPES[param.annotation],
            required=required,
            default=param.default,
            help=None if required or param.default is None else "default: %(default)s",
        )
