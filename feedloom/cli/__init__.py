"""Curate delimited insurance feeds and extract keywords from support chats with Spark."""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from feedloom.cli import batch, streams
from feedloom.errors import CountMismatchError, InputError
from feedloom.session import build_session

log = logging.getLogger("feedloom")

CHECK_FAILED, BAD_INPUT = 1, 2


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status."""
    options = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    try:
        options.run(
            spark or build_session(f"feedloom {options.command}", dict(options.conf)),
            options,
        )
    except CountMismatchError as error:
        log.error("%s", error)
        return CHECK_FAILED
    except (InputError, FileExistsError) as error:
        log.error("%s", error)
        return BAD_INPUT
    return 0


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("feedloom", description=__doc__)
    parser.add_argument(
        "--conf",
        type=_parse_key_value,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="Spark setting",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, (add_args, handler) in (batch.COMMANDS | streams.COMMANDS).items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        add_args(subparser)
    return parser


def _parse_key_value(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value
