"""Run one corpus query on a folder of tables and write its result as Parquet."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from loomhouse.llm.queries import QUERIES
from loomhouse.session import build_session
from loomhouse.storage.scratch import scratch_scope


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(prog="loomhouse.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in QUERIES:
        subparser = subparsers.add_parser(
            query.__name__,
            help=query.__doc__.splitlines()[0],
            description=query.__doc__,
        )
        subparser.add_argument(
            "--data", required=True, help="the folder of input tables"
        )
        subparser.add_argument(
            "--output", required=True, help="a new folder for the result"
        )
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    spark = build_session()
    with scratch_scope(spark):
        args.query(spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
