"""Commands that build the bronze, silver and gold layers from the source files."""

from farelake.cli.invocation import (
    DATABASE,
    OUTPUT,
    ROOT,
    SOURCE,
    TARGET,
    ZONES,
    Invocation,
    argument,
    command,
    show,
)
from farelake.jobs.bronze import read_bronze_trips, read_bronze_zones, run_bronze
from farelake.jobs.gold import run_gold
from farelake.jobs.quarantine import run_quarantine
from farelake.jobs.recompress import recompress_folder
from farelake.jobs.reload import run_all_layers
from farelake.jobs.silver import run_silver
from farelake.jobs.word_count import run_word_count


@command("recompress", SOURCE)
def recompress(call: Invocation) -> None:
    """Write a Snappy copy beside each Parquet source."""
    print("\n".join(recompress_folder(call.spark, call.source)))


@command(
    "bronze",
    argument("--trips", required=True, help="pattern of the trip files"),
    ZONES,
    ROOT,
    argument("--tasks", type=int, help="deal each day's trips over this many writers"),
    argument(
        "--cache",
        action="store_true",
        help="cache the trips for preview, count and write",
    ),
)
def bronze(call: Invocation) -> None:
    """Land the trip files by day, and the zone CSV as Parquet."""
    run_bronze(call.spark, call.trips, call.zones, call.root, call.tasks, call.cache)


@command("silver", ROOT, DATABASE)
def silver(call: Invocation) -> None:
    """Clean and enrich the landed trips into three tables."""
    run_silver(call.root, call.silver)


@command("gold", ROOT, DATABASE, TARGET)
def gold(call: Invocation) -> None:
    """Build and publish the three marts."""
    run_gold(call.silver, call.gold)


@command(
    "reload",
    SOURCE,
    ROOT,
    DATABASE,
    TARGET,
    argument(
        "--zones", help="the zone CSV (default: the *zone*.csv in the source folder)"
    ),
    argument("--run-id", help="name of this run; give it again to resume the run"),
)
def reload(call: Invocation) -> None:
    """Run every layer from the source folder and reconcile them."""
    show(run_all_layers(call.source, call.lake, call.run_id, call.zones))


@command("quarantine", ROOT, OUTPUT)
def quarantine(call: Invocation) -> None:
    """Split the landed trips into accepted and rejected ones."""
    trips = read_bronze_trips(call.spark, call.root)
    zones = read_bronze_zones(call.spark, call.root)
    run_quarantine(trips, zones, call.output)


@command("word-count", SOURCE, OUTPUT)
def word_count(call: Invocation) -> None:
    """Count the words in a folder of text, to try out a cluster."""
    run_word_count(call.spark, call.source, call.output)


COMMANDS = (recompress, bronze, silver, gold, reload, quarantine, word_count)
