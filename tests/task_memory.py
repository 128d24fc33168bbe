"""Measure the memory usage of tasks run in a ``with`` block, using Spark's event log."""

import json
from contextlib import contextmanager


@contextmanager
def task_metrics(spark, folder):
    """Yield a list that is populated on exit with the metrics of each task run in the block."""
    folder.mkdir()
    jvm = spark._jvm
    spark_context = spark.sparkContext._jsc.sc()
    metrics = []
    conf = spark_context.getConf()
    for feature in ("compress", "rolling.enabled"):
        conf.set(f"spark.eventLog.{feature}", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "tasks", jvm.scala.Option.empty(), jvm.java.net.URI(folder.as_uri()), conf
    )
    spark_context.listenerBus().waitUntilEmpty()
    listener.start()
    spark_context.addSparkListener(listener)
    try:
        yield metrics
    finally:
        spark_context.listenerBus().waitUntilEmpty()
        spark_context.removeSparkListener(listener)
        listener.stop()
    with (folder / "tasks").open() as event_log:
        metrics.extend(
            filter(None, (json.loads(line).get("Task Metrics") for line in event_log))
        )


@contextmanager
def writer_memory(spark, folder):
    """Yield a list populated on exit with the peak memory of each task that wrote shuffled rows.

    Values are bytes of on-heap execution memory (sorts, joins and aggregations) and exclude
    Parquet's buffers.
    """
    peak_bytes = []
    with task_metrics(spark, folder) as tasks:
        yield peak_bytes
    peak_bytes.extend(
        task["Peak On Heap Execution Memory"]
        for task in tasks
        if task["Shuffle Read Metrics"]["Total Records Read"]
        and task["Output Metrics"]["Records Written"]
    )
