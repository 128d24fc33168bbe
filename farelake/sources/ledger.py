"""Ledger of the deliveries applied to a dataset, stored in a directory that readers ignore."""

from pyspark.sql import DataFrame, SparkSession

from farelake.sources.files import list_names, literal_path
from farelake.sources.trip_files import EXTENSION

_APPLIED_DELIVERIES_DIR = "_deliveries/applied"


def read_applied_deliveries(spark: SparkSession, dataset_path: str) -> DataFrame | None:
    """Return ``source_file`` and ``delivered_at`` per delivery, or None if none is recorded yet."""
    ledger_path = f"{dataset_path}/{_APPLIED_DELIVERIES_DIR}"
    if not any(name.endswith(EXTENSION) for name in list_names(spark, ledger_path)):
        return None
    return spark.read.parquet(literal_path(ledger_path))


def record_deliveries(deliveries_df: DataFrame, dataset_path: str) -> None:
    """Append deliveries to the dataset's ledger."""
    deliveries_df.write.parquet(
        f"{dataset_path}/{_APPLIED_DELIVERIES_DIR}", mode="append"
    )
