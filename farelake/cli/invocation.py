"""Shared CLI arguments and helpers for resolving the storage locations they refer to."""

from argparse import ArgumentTypeError, Namespace
from collections.abc import Callable
from functools import cached_property
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession

from farelake.jobs.reload import Lake
from farelake.sources.databases import (
    JDBC_PREFIX,
    SQLITE_PREFIX,
    CatalogDatabase,
    TableStore,
    open_relational_database,
)
from farelake.sources.datasets import write_dataset
from farelake.sources.files import require_source_outside_target

MAX_DISPLAY_ROWS = 50

Argument = tuple[str, dict[str, Any]]


class UsageError(ValueError):
    """Raised when the arguments are invalid for the selected job."""


class Invocation(Namespace):
    """A command's parsed arguments and Spark session."""

    spark: SparkSession

    @cached_property
    def silver(self) -> CatalogDatabase:
        """The silver database specified by ``--database``, stored under ``--root``."""
        return CatalogDatabase(
            self.spark, self.database, f"{self.root}/{self.database}"
        )

    @cached_property
    def gold(self) -> TableStore:
        """The gold table store specified by ``--target``."""
        if self.target.startswith((JDBC_PREFIX, SQLITE_PREFIX)):
            return open_relational_database(self.spark, self.target)
        return CatalogDatabase(self.spark, self.target, f"{self.root}/{self.target}")

    @cached_property
    def lake(self) -> Lake:
        """The bronze, silver and gold layers."""
        return Lake(self.root, self.silver, self.gold)

    def deliver(self, df: DataFrame, source: str) -> None:
        """Write a result derived from ``source`` to ``--save`` if set; otherwise preview it."""
        if self.save:
            require_source_outside_target(self.spark, source, self.save)
            write_dataset(df, self.save)
        else:
            show(df)


class Command(NamedTuple):
    """A subcommand. The docstring of ``run`` is its help text."""

    name: str
    arguments: tuple[Argument, ...]
    run: Callable[[Invocation], None]


def command(
    name: str, *arguments: Argument
) -> Callable[[Callable[[Invocation], None]], Command]:
    """Return a decorator that wraps a function as the subcommand ``name``."""
    return lambda handler: Command(name, arguments, handler)


def argument(name: str, **options: Any) -> Argument:
    """Build an argument specification for ``add_argument``."""
    return name, options


def name_and_value(pair: str) -> tuple[str, str]:
    """Parse ``NAME=VALUE`` into a (name, value) tuple."""
    name, separator, value = pair.partition("=")
    if not separator:
        raise ArgumentTypeError(f"{pair} is not of the form NAME=VALUE")
    return name, value


def show(df: DataFrame) -> None:
    """Print the first rows of a result."""
    df.show(MAX_DISPLAY_ROWS, truncate=False)


SOURCE = argument("--source", required=True, help="folder of source files")
ROOT = argument("--root", required=True, help="folder that holds the layers")
OUTPUT = argument("--output", required=True, help="folder to write to")
ZONES = argument("--zones", required=True, help="the zone CSV")
DATABASE = argument(
    "--database", default="silver", help="silver database (default: silver)"
)
TARGET = argument(
    "--target",
    default="gold",
    help="marts: a database, JDBC URL or sqlite:<file> (default: gold)",
)
SAVE = argument(
    "--save", help="write the whole result to this folder instead of showing its start"
)
