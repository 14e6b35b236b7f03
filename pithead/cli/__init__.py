"""Run the jobs and queries from a shell or with spark-submit."""

import argparse
import logging
from collections.abc import Sequence

from pithead.cli import loading, querying, streams, upkeep


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments, run the command, and write or show its result, if any. Exceptions propagate."""
    parser = argparse.ArgumentParser(prog="pithead", description=__doc__)
    output_parser = argparse.ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--output",
        help="a new folder for the result; without it, the first rows are shown",
    )
    subparsers = parser.add_subparsers(required=True)
    for module in (loading, upkeep, streams, querying):
        module.add_commands(subparsers.add_parser, output_parser)
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("pithead").setLevel(logging.INFO)
    result_df = args.command(args)
    if result_df is None:
        return
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show()
