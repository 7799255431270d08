"""Argument parsing and command dispatch."""

import logging
from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

import newssift
from newssift.cli.commands import COMMANDS
from newssift.cli.options import Setup
from newssift.session import build_session


def build_parser() -> ArgumentParser:
    """Build the argument parser with a subparser for each registered command."""
    parser = ArgumentParser(prog="newssift", description=newssift.__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command, options in COMMANDS.items():
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"),
            help=command.__doc__,
            description=command.__doc__,
        )
        subparser.set_defaults(command=command)
        for add_options in options:
            add_options(subparser)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return its exit code, creating a Spark session if none is provided."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(newssift.__name__).setLevel(logging.INFO)
    return (
        args.command(
            Setup(spark or build_session(f"newssift {args.command.__name__}"), args)
        )
        or 0
    )
