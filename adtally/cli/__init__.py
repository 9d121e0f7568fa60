"""CLI with one subcommand per streaming or table job, plus ``query`` for all reports."""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from adtally.cli import batch, live
from adtally.cli.options import OPTIONS
from adtally.session import build_session


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="adtally", description="Click-through analytics."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in (*live.COMMANDS, *batch.COMMANDS):
        subparser = subparsers.add_parser(
            command.name,
            help=command.summary,
            description=command.summary,
            formatter_class=argparse.ArgumentDefaultsHelpFormatter,
        )
        for option in command.options:
            subparser.add_argument(f"--{option}", **OPTIONS[option])
        subparser.set_defaults(command=command)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(name)s: %(message)s")
    logging.getLogger("adtally").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(
        f"adtally {args.command.name}"
    )
    args.command.action(spark, args)
