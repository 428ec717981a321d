"""CLI with one subcommand per function registered in :mod:`tablework.commands`."""

import argparse
import inspect
import json
import logging
import pkgutil
import typing
from collections.abc import Callable, Sequence
from datetime import date
from types import ModuleType, UnionType

from pyspark.sql import DataFrame, SparkSession

from tablework import commands
from tablework.session import build_session


def build_parser(offered: ModuleType = commands) -> argparse.ArgumentParser:
    """Build the parser. Command parameters with defaults become options; others are positional."""
    parser = argparse.ArgumentParser(
        prog=offered.__package__, description=offered.__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in offered.COMMANDS:
        description = inspect.getdoc(command)
        subparser = subparsers.add_parser(
            _to_kebab_case(command.__name__),
            help=description.splitlines()[0],
            description=description,
        )
        subparser.set_defaults(command=command)
        _, *parameters = inspect.signature(command).parameters.values()
        for parameter in parameters:
            _add_parameter(subparser, parameter)
        subparser.add_argument(
            "--output", help="store the result in this new Parquet folder"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="result rows to print"
        )
    return parser


def main(
    argv: Sequence[str] | None = None,
    spark: SparkSession | None = None,
    offered: ModuleType = commands,
) -> None:
    """Run a command from ``offered.COMMANDS`` and print its result or write it to Parquet."""
    options = vars(build_parser(offered).parse_args(argv))
    command, output_path, num_rows = (
        options.pop(name) for name in ("command", "output", "show")
    )
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("tablework").setLevel(logging.INFO)

    result = command(spark or build_session(f"tablework {command.__name__}"), **options)
    if not isinstance(result, DataFrame):
        print(result)
    elif output_path:
        result.write.parquet(output_path)
    else:
        result.show(num_rows, truncate=100)


def _add_parameter(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    arg_type, kwargs = parameter.annotation, {}
    if isinstance(arg_type, UnionType):
        arg_type = typing.get_args(arg_type)[0]
    if typing.get_origin(arg_type) is Sequence:
        arg_type = typing.get_args(arg_type)[0]
        kwargs = {"nargs": "+"}
    if arg_type is bool:
        kwargs["action"] = argparse.BooleanOptionalAction
    else:
        converters = {
            date: date.fromisoformat,
            dict: json.loads,
            Callable: _function_named,
        }
        kwargs["type"] = converters.get(arg_type, arg_type)

    if parameter.default is inspect.Parameter.empty:
        parser.add_argument(parameter.name, **kwargs)
    else:
        kwargs |= {"default": parameter.default, "help": "default: %(default)s"}
        parser.add_argument(f"--{_to_kebab_case(parameter.name)}", **kwargs)


def _function_named(name: str) -> Callable:
    try:
        return pkgutil.resolve_name(name)
    except (ImportError, AttributeError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _to_kebab_case(name: str) -> str:
    return name.replace("_", "-")
