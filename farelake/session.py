"""SparkSession setup for command-line runs, and utilities that work with any session."""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, ExitStack, contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
MAX_OPEN_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"
MAX_CONCURRENT_ACTIONS = 32
SMALL_SCAN_BYTES = 16 * 1024 * 1024

# Each open Parquet writer uses a few megabytes of heap, even when its file is nearly empty.
OPEN_FILES_PER_TASK = 24

# Maximum number of files per scan task under Spark's default settings.
TINY_FILES_PER_TASK = 32

_DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a call site for every column expression takes longer than planning the query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Maps (session, config key) to the original value, followed by each active override in order.
_active_overrides: dict[tuple[SparkSession, str], dict[object, str | None]] = {}
_settings_lock = threading.Lock()

T = TypeVar("T")


def build_session(
    app_name: str = "farelake",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with the web UI off. Resource sizing is left to ``spark-submit``."""
    settings = {**_DEFAULT_SETTINGS, **(settings or {})}
    builder = SparkSession.builder.appName(app_name).config(map=settings)
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory that is shared by all executors and survives executor loss.

    This is the cluster's ``spark.checkpoint.dir``. Only a local session may leave it unset.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="farelake-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path in the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def truncate_lineage(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared directory so the result survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def persisted(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse across actions within the context, and unpersist on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings. Contexts in different threads may overlap."""
    with ExitStack() as stack:
        for key, value in settings.items():
            stack.enter_context(_temporary_setting(spark, key, value))
        yield


def small_scans(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily cap input splits at ``SMALL_SCAN_BYTES``. Row groups are still read whole.

    Use this when tasks buffer their entire input to sort it for a write or shuffle. Rows take about
    ten times as much space in memory as in Parquet. Small files are still packed into shared tasks.
    """
    sql_conf = spark._jsparkSession.sessionState().conf()
    max_partition_bytes = min(sql_conf.filesMaxPartitionBytes(), SMALL_SCAN_BYTES)
    open_cost_bytes = min(
        sql_conf.filesOpenCostInBytes(), SMALL_SCAN_BYTES // TINY_FILES_PER_TASK
    )
    settings = {
        "spark.sql.files.maxPartitionBytes": str(max_partition_bytes),
        "spark.sql.files.openCostInBytes": str(open_cost_bytes),
    }
    return temporary_settings(spark, settings)


def unsorted_writes(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily let each task keep one writer open per partition instead of sorting its rows.

    Use this for data already shuffled or stored by partition, so each task writes few partitions.
    A task falls back to sorting its remaining rows once ``OPEN_FILES_PER_TASK`` writers are open.
    A limit already set on the session takes precedence.
    """
    max_writers = spark.conf.get(MAX_OPEN_WRITERS_KEY, str(OPEN_FILES_PER_TASK))
    return temporary_settings(spark, {MAX_OPEN_WRITERS_KEY: max_writers})


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(max_workers=MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


@contextmanager
def _temporary_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    token = object()
    with _settings_lock:
        previous_value = spark.conf.get(key, None)
        spark.conf.set(key, value)
        overrides = _active_overrides.setdefault((spark, key), {None: previous_value})
        overrides[token] = value
    try:
        yield
    finally:
        with _settings_lock:
            del overrides[token]
            *earlier_values, latest_value = overrides.values()
            if not earlier_values:
                del _active_overrides[spark, key]
            if latest_value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, latest_value)
