"""Quarantine the trips rejected during cleaning, for follow-up with their data providers."""

from pyspark.sql import DataFrame

from farelake.operators.quality import get_accepted_trips, get_rejected_trips
from farelake.session import run_concurrently
from farelake.sources.datasets import write_dataset

ACCEPTED = "accepted"
QUARANTINE = "quarantine"


def run_quarantine(trips: DataFrame, zones: DataFrame, output_dir: str) -> None:
    """Overwrite the accepted and quarantine datasets, writing each trip to exactly one of them."""
    run_concurrently(
        trips.sparkSession,
        [
            lambda: write_dataset(
                get_accepted_trips(trips, zones), f"{output_dir}/{ACCEPTED}"
            ),
            lambda: write_dataset(
                get_rejected_trips(trips, zones), f"{output_dir}/{QUARANTINE}"
            ),
        ],
    )
