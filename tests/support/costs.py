"""Collect shuffle, output and memory metrics for Spark tasks from an event log."""

import json
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession


@contextmanager
def recorded_costs(spark: SparkSession, folder: Path) -> Iterator[Counter[str]]:
    """Yield task metrics, populated on exit: bytes ``shuffled`` and ``written``, and peak ``task_memory``."""
    context = spark._jsc.sc()
    jvm = spark._jvm
    metrics = Counter()
    conf = (
        context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "costs",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(folder.as_uri()),
        conf,
        context.hadoopConfiguration(),
    )
    context.listenerBus().waitUntilEmpty()
    listener.start()
    context.addSparkListener(listener)
    try:
        yield metrics
    finally:
        context.listenerBus().waitUntilEmpty()
        context.removeSparkListener(listener)
        listener.stop()
    for line in (folder / "costs").read_text(encoding="utf-8").splitlines():
        if task_metrics := json.loads(line).get("Task Metrics"):
            metrics["shuffled"] += task_metrics["Shuffle Write Metrics"][
                "Shuffle Bytes Written"
            ]
            metrics["written"] += task_metrics["Output Metrics"]["Bytes Written"]
            metrics["task_memory"] = max(
                metrics["task_memory"], task_metrics["Peak Execution Memory"]
            )
