"""CLI commands for listing and running named queries."""

import argparse
from collections.abc import Callable

from pithead.catalog import get_named_queries
from pithead.session import build_session


def add_commands(
    add_parser: Callable[..., argparse.ArgumentParser],
    output_parser: argparse.ArgumentParser,
) -> None:
    query_parser = add_parser(
        "query",
        parents=[output_parser],
        help="run a named query over a folder of input tables",
    )
    query_parser.add_argument("name", choices=get_named_queries(), metavar="name")
    query_parser.add_argument("tables", help="the folder that holds <table>.parquet")
    query_parser.set_defaults(
        command=lambda args: get_named_queries()[args.name](
            build_session(), args.tables
        )
    )

    add_parser("list", help="list the named queries").set_defaults(
        command=_list_queries
    )


def _list_queries(_: argparse.Namespace) -> None:
    for name, query in get_named_queries().items():
        print(f"{name:30} {query.__doc__}")
