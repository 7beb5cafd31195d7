"""Command-line interface: ``python -m reviewlake <job> [arguments]``. Arguments come from each job's signature."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from reviewlake.commands import COMMANDS
from reviewlake.queries.catalogue import QUERIES
from reviewlake.session import build_session

MAX_DISPLAY_ROWS = 30


def main(
    argv: Sequence[str] | None = None, parser: argparse.ArgumentParser | None = None
) -> None:
    args = (parser or build_parser()).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("reviewlake").setLevel(logging.INFO)
    with build_session(args.command.__name__, args.web_page) as spark:
        run(spark, args)


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the selected job. If it returns a DataFrame, save it when ``--save`` is set and show its first rows."""
    result = args.command(
        spark,
        **{
            param.name: getattr(args, param.name)
            for param in _get_cli_parameters(args.command)
        }
    )
    if isinstance(result, DataFrame):
        if args.save:
            result.write.parquet(args.save)
            result = spark.read.parquet(args.save)
        result.show(MAX_DISPLAY_ROWS, truncate=40)


def build_parser(
    program: str = "reviewlake",
    description: str = "Product-review analytics on Spark.",
    commands: Mapping[str, Callable] = COMMANDS,
    queries: Mapping[str, Callable] = QUERIES,
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog=program, description=description)
    parser.add_argument(
        "--save",
        metavar="FOLDER",
        help="write the whole result as Parquet into this new folder",
    )
    parser.add_argument(
        "--web-page",
        action="store_true",
        help="serve Spark's web page while the job runs",
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    _add_commands(subparsers.add_parser, commands)
    query_parser = subparsers.add_parser(
        "query", help="Run a ready-made query on a folder of Parquet tables."
    )
    _add_commands(
        query_parser.add_subparsers(required=True, metavar="name").add_parser, queries
    )
    return parser


def _add_commands(
    add_parser: Callable[..., argparse.ArgumentParser], commands: Mapping[str, Callable]
) -> None:
    for name, command in commands.items():
        description = inspect.getdoc(command).replace("``", "'")
        parser = add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
        )
        parser.set_defaults(command=command)
        for parameter in _get_cli_parameters(command):
            _add_argument(parser, parameter)


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    """Add a keyword-only parameter with a default as an option, and any other as a positional argument."""
    option = "--" + parameter.name.replace("_", "-")
    default_kwargs = {"default": parameter.default, "help": "default: %(default)s"}
    if parameter.default is parameter.empty:
        parser.add_argument(parameter.name)
    elif parameter.kind is not parameter.KEYWORD_ONLY:
        parser.add_argument(parameter.name, nargs="?", **default_kwargs)
    elif parameter.default is False:
        parser.add_argument(option, action="store_true")
    else:
        parser.add_argument(
            option,
            type=int if isinstance(parameter.default, int) else None,
            **default_kwargs
        )


def _get_cli_parameters(command: Callable) -> list[inspect.Parameter]:
    """Return the command's parameters, excluding the leading Spark session."""
    return list(inspect.signature(command).parameters.values())[1:]
