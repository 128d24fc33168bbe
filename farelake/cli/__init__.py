"""The command line: one subcommand per job. Paths may be on any storage that Spark can reach."""

import logging
from argparse import ArgumentParser
from collections.abc import Sequence

from farelake.cli import layers, reports, streams, upkeep
from farelake.cli.invocation import Invocation, UsageError, name_and_value
from farelake.plans.catalogue import get_all_queries
from farelake.session import build_session

COMMANDS = (*layers.COMMANDS, *upkeep.COMMANDS, *streams.COMMANDS, *reports.COMMANDS)


def build_parser() -> ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = ArgumentParser(prog="farelake", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master, if spark-submit does not set one"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        type=name_and_value,
        metavar="NAME=VALUE",
        help="a Spark setting",
    )
    parser.add_argument("--log-file", help="append the job's log to this file")
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for command in COMMANDS:
        help_text = command.run.__doc__
        subparser = subparsers.add_parser(
            command.name, help=help_text, description=help_text
        )
        subparser.set_defaults(run=command.run)
        for name, options in command.arguments:
            subparser.add_argument(name, **options)
    subparsers.add_parser("queries", help="List the named queries.")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    parser = build_parser()
    call = parser.parse_args(argv, Invocation())
    if call.command == "queries":
        for name, query in get_all_queries().items():
            print(f"{name}: {query.__doc__.splitlines()[0]}")
        return
    logging.basicConfig(
        filename=call.log_file, format="%(asctime)s %(name)s: %(message)s"
    )
    logger = logging.getLogger("farelake")
    logger.setLevel(logging.INFO)
    logger.info("Started %s", call.command)
    call.spark = build_session(f"farelake {call.command}", call.master, dict(call.conf))
    try:
        call.run(call)
    except UsageError as error:
        parser.error(str(error))
    logger.info("Finished %s", call.command)
