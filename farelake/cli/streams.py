"""Commands that run the streaming jobs and read their output."""

import inspect
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from farelake.cli.invocation import (
    ROOT,
    SAVE,
    TARGET,
    Invocation,
    UsageError,
    argument,
    command,
)
from farelake.sources.datasets import read_dataset
from farelake.sources.zone_files import read_zone_csv
from farelake.streaming import daily_close, layers, records, spells, windows
from farelake.streaming.inbox import await_all, read_trip_stream


class _StreamSpec(NamedTuple):
    """A streaming job and its output reader, which is None if the job publishes to another sink."""

    start: Callable
    read: Callable[[SparkSession, str], DataFrame] | None


STREAMS = {
    "bronze": _StreamSpec(layers.stream_bronze, read_dataset),
    "silver": _StreamSpec(layers.stream_silver, read_dataset),
    "marts": _StreamSpec(layers.stream_marts, None),
    "zone-hours": _StreamSpec(windows.stream_zone_hours, windows.read_zone_hours),
    "borough-demand": _StreamSpec(
        windows.stream_borough_demand, windows.read_borough_demand
    ),
    "surge-alerts": _StreamSpec(windows.stream_surge_alerts, windows.read_zone_hours),
    "busy-spells": _StreamSpec(spells.stream_busy_spells, spells.read_busy_spells),
    "daily-close": _StreamSpec(
        daily_close.stream_daily_close, daily_close.read_daily_close
    ),
    "distinct-records": _StreamSpec(
        records.stream_distinct_records, records.read_distinct_records
    ),
    "reversals": _StreamSpec(
        records.stream_reversal_matches, records.read_reversal_matches
    ),
}


@command(
    "stream",
    argument("stream", choices=STREAMS),
    argument("--source", required=True, help="folder into which the files arrive"),
    argument(
        "--pattern",
        help="which entries of that folder to read, as in '*_snappy.parquet'",
    ),
    argument(
        "--output",
        help="folder to write to instead, such as <root>/raw/trips for bronze",
    ),
    ROOT,
    TARGET,
    argument("--zones", help="the zone CSV, for the jobs that clean trips"),
    argument("--year", type=int, help="the reporting year, for daily-close"),
    argument(
        "--every", help="keep running and look for files this often, as in '1 minute'"
    ),
    argument("--files-per-batch", type=int, help="most files in one batch"),
)
def stream(call: Invocation) -> None:
    """Run a streaming job over arriving files, into <root>/streams/<name>."""
    start_job = STREAMS[call.stream].start
    stream_dir = _folder(call)
    job_params = inspect.signature(start_job).parameters
    for name in ("zones", "year"):
        if name in job_params and getattr(call, name) is None:
            raise UsageError(f"the stream {call.stream} needs --{name}")
    arg_factories = {
        "trips": lambda: read_trip_stream(
            call.spark, call.source, call.files_per_batch, call.pattern
        ),
        "zones": lambda: read_zone_csv(call.spark, call.zones),
        "target": lambda: call.gold,
        "path": lambda: call.output or f"{stream_dir}/output",
        "quarantine": lambda: f"{stream_dir}/quarantine",
        "checkpoint": lambda: f"{stream_dir}/checkpoint",
        "year": lambda: call.year,
        "every": lambda: call.every,
    }
    await_all(
        start_job(
            **{
                name: factory()
                for name, factory in arg_factories.items()
                if name in job_params
            }
        )
    )


@command(
    "stream-output",
    argument("stream", choices=[name for name, spec in STREAMS.items() if spec.read]),
    ROOT,
    SAVE,
)
def stream_output(call: Invocation) -> None:
    """Read what a streaming job has stored so far."""
    call.deliver(
        STREAMS[call.stream].read(call.spark, f"{_folder(call)}/output"), _folder(call)
    )


def _folder(call: Invocation) -> str:
    return f"{call.root}/streams/{call.stream}"


COMMANDS = (stream, stream_output)
