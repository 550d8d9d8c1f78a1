"""Command-line interface to `list` queries, `run` a query, or `extract` database tables."""

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date
from types import NoneType, UnionType
from typing import get_args, get_origin

from pyspark.sql import SparkSession

from coachtally import catalog
from coachtally.errors import SchemaError, SettingsError
from coachtally.session import build_session
from coachtally.settings import Settings
from coachtally.sources.database import Database, extract_table
from coachtally.sources.publishing import Output, publish
from coachtally.sources.schemas import SCHEMAS
from coachtally.sources.storage import output_folder, write_table
from coachtally.sources.tables import (
    CsvFormat,
    Source,
    resolve_table_locations,
    with_csv_format,
)

# Read credentials from the environment because command-line arguments are visible to other users.
CREDENTIAL_VARIABLES = {
    "user": "COACHTALLY_DB_USER",
    "password": "COACHTALLY_DB_PASSWORD",
}

_PARSERS: dict[type, Callable] = {
    int: int,
    float: float,
    str: str,
    date: date.fromisoformat,
}


def build_parser() -> argparse.ArgumentParser:
    """Build the parser, deriving query options from keyword parameters and `Settings` fields."""
    parser = argparse.ArgumentParser(prog="coachtally", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser("list", help="list what can be run").set_defaults(
        command=_list
    )

    run_parser = subparsers.add_parser("run", help="run a job, report or analysis")
    query_parsers = run_parser.add_subparsers(required=True, metavar="NAME")
    for name, query in catalog.all_queries().items():
        _add_run_options(
            query_parsers.add_parser(name, description=inspect.getdoc(query)), query
        )

    extract_parser = subparsers.add_parser(
        "extract", help="copy database tables into a source folder"
    )
    extract_parser.add_argument(
        "tables", nargs="+", metavar="TABLE", help="such as crm.meetings"
    )
    extract_parser.add_argument("--url", required=True, help="the JDBC URL")
    extract_parser.add_argument(
        "--output", required=True, help="the folder to store the tables in"
    )
    extract_parser.add_argument(
        "--split-by", default="id", help="the column that divides the scan"
    )
    extract_parser.add_argument("--connections", type=int, default=Database.connections)
    extract_parser.add_argument(
        "--require", nargs="+", default=(), help="columns every table must have"
    )
    extract_parser.set_defaults(command=_extract)
    return parser


def _add_run_options(parser: argparse.ArgumentParser, query: catalog.Query) -> None:
    parser.set_defaults(command=_run, query=query)
    parser.add_argument(
        "--source", help="a folder with NAME.parquet or NAME.csv for each table"
    )
    parser.add_argument(
        "--table",
        action="append",
        default=[],
        type=_table_location,
        metavar="NAME=PATH",
        help="read one table from elsewhere",
    )
    for setting in fields(CsvFormat):
        _add_typed_option(parser, f"csv_{setting.name}", setting.type)
    parameters = inspect.signature(query).parameters
    if "output" in parameters:
        parser.add_argument("--output", required=True, help="the folder to write to")
    else:
        parser.add_argument(
            "--output", help="write the result here instead of showing its start"
        )
        parser.add_argument("--format", choices=("csv", "parquet"), default="csv")
    for parameter in parameters.values():
        if parameter.kind is parameter.KEYWORD_ONLY:
            _add_typed_option(parser, parameter.name, parameter.annotation)
    if "settings" in parameters:
        for setting in fields(Settings):
            _add_typed_option(parser, setting.name, setting.type)


def _add_typed_option(parser: argparse.ArgumentParser, name: str, annotation) -> None:
    """Add an option that is omitted from the namespace unless passed. Skip unsupported types."""
    flag = "--" + name.replace("_", "-")
    options = {"default": argparse.SUPPRESS}
    if isinstance(annotation, UnionType):
        annotation = next(
            arg_type for arg_type in get_args(annotation) if arg_type is not NoneType
        )
    if get_origin(annotation) in (tuple, Sequence):
        annotation, options["nargs"] = get_args(annotation)[0], "+"
    if annotation is bool:
        parser.add_argument(flag, action=argparse.BooleanOptionalAction, **options)
    elif annotation in _PARSERS:
        parser.add_argument(flag, type=_PARSERS[annotation], **options)


def _table_location(text: str) -> tuple[str, str]:
    name, _, path = text.partition("=")
    if name not in SCHEMAS or not path:
        raise argparse.ArgumentTypeError(
            f"expected NAME=PATH with one of: {', '.join(SCHEMAS)}"
        )
    return name, path


def _list(_: argparse.Namespace) -> None:
    for package in catalog.PACKAGES:
        print(package)
        for name, query in catalog.discover_queries(package).items():
            print(f"  {name:32} {catalog.summary(query)}")


def _build_source(spark: SparkSession, arguments: argparse.Namespace) -> Source:
    cli_args = vars(arguments)
    csv_options = {
        f.name: cli_args[key]
        for f in fields(CsvFormat)
        if (key := f"csv_{f.name}") in cli_args
    }
    locations = resolve_table_locations(spark, arguments.source or {}) | dict(
        arguments.table
    )
    return with_csv_format(spark, locations, CsvFormat(**csv_options))


def _run(arguments: argparse.Namespace) -> None:
    query, cli_args = arguments.query, vars(arguments)
    parameters = inspect.signature(query).parameters
    options = {
        name: cli_args[name] for name in list(parameters)[2:] if name in cli_args
    }
    if "settings" in parameters:
        overrides = {
            f.name: cli_args[f.name] for f in fields(Settings) if f.name in cli_args
        }
        options["settings"] = Settings.on(**overrides)

    spark = build_session(f"coachtally {query.__name__}")
    result = query(spark, _build_source(spark, arguments), **options)
    if "output" in parameters or arguments.output is None:
        result.show(truncate=40)
        return
    path = f"{output_folder(spark, arguments.output)}/{query.__name__}"
    if arguments.format == "csv":
        publish(Output(result), path)
    else:
        write_table(result, path)


def _extract(arguments: argparse.Namespace) -> None:
    credentials = {
        name: os.environ[env_var]
        for name, env_var in CREDENTIAL_VARIABLES.items()
        if env_var in os.environ
    }
    database = Database(arguments.url, credentials, arguments.connections)
    spark = build_session("coachtally extract")
    output_dir = output_folder(spark, arguments.output)
    for table in arguments.tables:
        extract_table(
            spark,
            database,
            table,
            output_dir,
            split_by=arguments.split_by,
            required=arguments.require,
        )


def main(argv: Sequence[str] | None = None) -> None:
    """Run the CLI. On invalid input, print an error message and exit with status 1."""
    parser = build_parser()
    arguments = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("coachtally").setLevel(logging.INFO)
    try:
        arguments.command(arguments)
    except (SchemaError, SettingsError, FileNotFoundError, FileExistsError) as error:
        parser.exit(1, f"coachtally: {error}\n")
