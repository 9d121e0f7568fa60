"""``python -m adtally.llm QUERY --data FOLDER --output FOLDER``: write a corpus query's result."""

import inspect
from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from adtally.llm import queries
from adtally.session import build_session
from adtally.sources.tables import create_table


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser("python -m adtally.llm", description=queries.__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        has_query_signature = list(inspect.signature(query).parameters) == [
            "spark",
            "data_dir",
        ]
        if has_query_signature and query.__module__ == queries.__name__:
            subparser = subparsers.add_parser(name, help=query.__doc__.splitlines()[0])
            subparser.add_argument(
                "--data", required=True, help="folder with the input tables"
            )
            subparser.add_argument(
                "--output", required=True, help="new folder for the result"
            )
            subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session("adtally corpus")
    create_table(args.query(spark, args.data), args.output)


if __name__ == "__main__":
    main()
