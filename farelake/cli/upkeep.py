"""Commands for incremental updates and maintenance between full reloads."""

from farelake.cli.invocation import (
    DATABASE,
    OUTPUT,
    ROOT,
    SAVE,
    TARGET,
    ZONES,
    Invocation,
    argument,
    command,
    show,
)
from farelake.jobs.bronze import (
    write_bronze_zones,
    read_bronze_trips,
    read_bronze_zones,
)
from farelake.jobs.compaction import TARGET_FILE_BYTES, compact_bronze
from farelake.jobs.incremental_mart import update_marts
from farelake.jobs.merge import merge_into_bronze, refresh_silver
from farelake.jobs.repair import reconcile_days, repair_silver
from farelake.jobs.zone_lookup import ZoneLookup, load_zone_snapshot
from farelake.operators.deliveries import redelivery_diff
from farelake.schema import DATE_PART_COLUMNS
from farelake.sources.datasets import read_dataset
from farelake.sources.zone_files import read_numbered_lines

DELIVERIES = argument(
    "--deliveries", required=True, help="Parquet trips with delivered_at"
)
START = argument("--start", action="store_true", help="first start afresh from bronze")


@command("diff", DELIVERIES, ROOT, SAVE)
def diff(call: Invocation) -> None:
    """Show what late and corrected files would change in bronze."""
    trips = read_bronze_trips(call.spark, call.root).drop(*DATE_PART_COLUMNS)
    call.deliver(
        redelivery_diff(trips, read_dataset(call.spark, call.deliveries)), call.root
    )


@command("merge", DELIVERIES, ROOT, DATABASE)
def merge(call: Invocation) -> None:
    """Merge late and corrected files into bronze and the date-partitioned silver tables."""
    deliveries = read_dataset(call.spark, call.deliveries)
    bronze_partitions = merge_into_bronze(deliveries, call.root)
    silver_partitions = refresh_silver(
        deliveries, read_bronze_zones(call.spark, call.root), call.silver
    )
    print(
        f"Changed {len(bronze_partitions)} days of bronze and {len(silver_partitions)} days of silver"
    )


@command("update-marts", DELIVERIES, ROOT, DATABASE, TARGET, START)
def update(call: Invocation) -> None:
    """Apply late and corrected files to the marts and the zone-hour ranking."""
    update_marts(read_dataset(call.spark, call.deliveries), call.lake, call.start)


@command("reconcile", ROOT, DATABASE, SAVE)
def reconcile(call: Invocation) -> None:
    """List the dates on which silver is out of sync with bronze."""
    call.deliver(reconcile_days(call.root, call.silver).where("NOT in_step"), call.root)


@command("repair", ROOT, DATABASE)
def repair(call: Invocation) -> None:
    """Rebuild the silver partitions that are out of sync with bronze."""
    print(f"Rebuilt {len(repair_silver(call.root, call.silver))} days of silver")


@command(
    "compact",
    ROOT,
    argument(
        "--file-bytes", type=int, default=TARGET_FILE_BYTES, help="file size to aim at"
    ),
)
def compact(call: Invocation) -> None:
    """Compact small files in the bronze trips dataset."""
    print(
        f"Compacted {len(compact_bronze(call.spark, call.root, call.file_bytes))} days"
    )


@command("load-zones", ZONES, OUTPUT)
def load_zones(call: Invocation) -> None:
    """Load a new snapshot of the zone CSV, quarantining invalid lines."""
    validation_results = load_zone_snapshot(
        read_numbered_lines(call.spark, call.zones), call.output
    )
    show(validation_results.groupBy("status").count())


@command(
    "revise-zones",
    argument("--revisions", required=True, help="Parquet revisions of the zones"),
    ROOT,
    START,
    argument(
        "--land",
        action="store_true",
        help="then make it bronze's lookup; 'repair' follows",
    ),
)
def revise_zones(call: Invocation) -> None:
    """Apply revisions to the lookup in <root>/zone_lookup."""
    lookup = ZoneLookup(call.spark, f"{call.root}/zone_lookup")
    if call.start:
        lookup.start(read_bronze_zones(call.spark, call.root))
    lookup.apply(read_dataset(call.spark, call.revisions))
    if call.land:
        write_bronze_zones(lookup.read().drop("revision_id"), call.root)


COMMANDS = (diff, merge, update, reconcile, repair, compact, load_zones, revise_zones)
