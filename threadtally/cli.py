"""Command-line interface. Each job or report is a subcommand with its parameters as options."""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import logging
from collections.abc import Callable, Sequence
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from threadtally.catalog import QUERIES
from threadtally.modes import MODES
from threadtally.operators.english import english_lexicon
from threadtally.operators.term_counts import DEFAULT_COUNT_CONFIG
from threadtally.plans.ingest.dumps import import_csv_files
from threadtally.plans.wordcounts.daily import count_parquet
from threadtally.session import build_session
from threadtally.sources.inputs import Inputs
from threadtally.sources.landing import land_csv_files, land_json_files
from threadtally.sources.lemma_lists import land_lemma_list
from threadtally.sources.warehouse import Warehouse

Settings = TypeVar("Settings")

_LANDING_LOADERS = {
    "json": land_json_files,
    "csv": land_csv_files,
    "lemmas": land_lemma_list,
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a subcommand, creating a Spark session if none is provided."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("threadtally").setLevel(logging.INFO)
    result_df = args.run(spark or build_session(args.master), args)
    if result_df is None:
        return
    if args.output:
        mode = "append" if args.append else "errorifexists"
        result_df.write.save(
            args.output, args.format, mode, args.partition_by, **dict(args.option)
        )
    elif args.show:
        result_df.show(args.show, truncate=60)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(
        prog="threadtally", description="Forum analytics on Spark."
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit names one")
    commands = parser.add_subparsers(title="commands", metavar="COMMAND", required=True)
    _configure_land_command(
        commands.add_parser(
            "land", help="Take files of posts or lemmas into a data folder."
        )
    )
    _configure_import_command(
        commands.add_parser("import", help="Split CSV files of any size into weeks.")
    )
    _configure_count_command(
        commands.add_parser("count", help="Count the terms of weekly Parquet files.")
    )
    for name, query in QUERIES.items():
        doc = inspect.getdoc(query)
        _configure_query_command(
            commands.add_parser(name, help=doc.split("\n")[0], description=doc), query
        )
    return parser


def _configure_land_command(parser: argparse.ArgumentParser) -> None:
    def run(spark: SparkSession, args: argparse.Namespace) -> None:
        _LANDING_LOADERS[args.kind](Inputs(spark, args.data), args.files)

    parser.add_argument("kind", choices=list(_LANDING_LOADERS))
    parser.add_argument("files", help="a file, folder or pattern")
    parser.add_argument("--data", required=True, help="the folder of input tables")
    parser.set_defaults(run=run)


def _configure_import_command(parser: argparse.ArgumentParser) -> None:
    def run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
        return import_csv_files(
            args.files, _create_warehouse(spark, args), args.mode, args.subreddit
        )

    parser.add_argument("files", help="a file, folder or pattern")
    parser.add_argument(
        "--subreddit", default="", help="default: as each file's path says"
    )
    parser.add_argument("--mode", required=True, choices=[mode.name for mode in MODES])
    _add_parameter(parser, "warehouse", None)
    _add_output_arguments(parser)
    parser.set_defaults(run=run)


def _configure_count_command(parser: argparse.ArgumentParser) -> None:
    def run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
        lexicon = (
            Inputs(spark, args.lexicon).lexicon()
            if args.lexicon
            else english_lexicon(spark)
        )
        warehouse = _create_warehouse(spark, args)
        config = _build_settings(args, DEFAULT_COUNT_CONFIG)
        return count_parquet(
            args.input,
            lexicon,
            warehouse,
            args.subreddit,
            args.mode,
            config,
            args.start,
            args.end,
        )

    parser.add_argument(
        "--input", required=True, help="a weekly Parquet file or a folder of them"
    )
    parser.add_argument("--subreddit", nargs="+", default=(), help="default: all")
    parser.add_argument("--mode", required=True, choices=[mode.name for mode in MODES])
    parser.add_argument(
        "--start", default="", help="the first Sunday; default: as the files say"
    )
    parser.add_argument("--end", default="", help="the Sunday after the last week")
    parser.add_argument("--lexicon", help="a data folder with lemmas and stop words")
    _add_parameter(parser, "warehouse", None)
    _add_parameter(parser, "rules", DEFAULT_COUNT_CONFIG)
    _add_output_arguments(parser)
    parser.set_defaults(run=run)


def _configure_query_command(
    parser: argparse.ArgumentParser, query: Callable[..., DataFrame]
) -> None:
    parameters = list(inspect.signature(query).parameters.values())[2:]

    def run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
        return query(
            spark,
            args.data,
            **{p.name: _resolve_parameter(spark, args, p) for p in parameters},
        )

    parser.add_argument("--data", required=True, help="the folder of input tables")
    for parameter in parameters:
        _add_parameter(parser, parameter.name, parameter.default)
    _add_output_arguments(parser)
    parser.set_defaults(run=run)


def _add_parameter(parser: argparse.ArgumentParser, name: str, default: object) -> None:
    flag = f"--{name.replace('_', '-')}"
    if name == "warehouse":
        parser.add_argument(
            "--dataset", help="the database to write to; default: a trial run"
        )
        parser.add_argument(
            "--location", help="the dataset's folder; default: Spark's choice"
        )
        parser.add_argument(
            "--by-subreddit", action="store_true", help="split a new one's days"
        )
    elif dataclasses.is_dataclass(default):
        for field, value in dataclasses.asdict(default).items():
            _add_parameter(parser, field, value)
    elif isinstance(default, bool):
        parser.add_argument(
            flag, action=argparse.BooleanOptionalAction, default=default
        )
    elif isinstance(default, tuple):
        parser.add_argument(
            flag, nargs="+", default=default, help=f"default: {default or 'all'}"
        )
    else:
        help_text = "default: not stated" if default == "" else f"default: {default}"
        parser.add_argument(flag, type=type(default), default=default, help=help_text)


def _add_output_arguments(parser: argparse.ArgumentParser) -> None:
    group = parser.add_argument_group("result")
    group.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="default: 20"
    )
    group.add_argument("--output", help="a path to write the result to instead")
    group.add_argument(
        "--append", action="store_true", help="add to an output that exists"
    )
    group.add_argument("--partition-by", nargs="+", metavar="COLUMN")
    group.add_argument(
        "--format", default="parquet", help="any format that Spark can write"
    )
    group.add_argument(
        "--option", action="append", default=[], type=_parse_option, metavar="KEY=VALUE"
    )


def _parse_option(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _resolve_parameter(
    spark: SparkSession, args: argparse.Namespace, parameter: inspect.Parameter
) -> object:
    if parameter.name == "warehouse":
        return _create_warehouse(spark, args)
    if dataclasses.is_dataclass(parameter.default):
        return _build_settings(args, parameter.default)
    return getattr(args, parameter.name)


def _create_warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    if args.dataset:
        return Warehouse(spark, args.dataset, args.location, args.by_subreddit)
    if args.location:
        raise SystemExit("--location needs --dataset")
    return Warehouse.scratch(spark)


def _build_settings(args: argparse.Namespace, defaults: Settings) -> Settings:
    overrides = {name: getattr(args, name) for name in dataclasses.asdict(defaults)}
    return dataclasses.replace(defaults, **overrides)
