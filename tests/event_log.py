"""Collect Spark input and shuffle metrics from a temporarily enabled event log."""

import json
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from uuid import uuid4

from pyspark.sql import SparkSession


@contextmanager
def measured(spark: SparkSession, folder: Path) -> Iterator[Counter]:
    """Yield a counter that is populated with ``rows_read`` and ``rows_shuffled`` on exit.

    Its ``largest_task`` entry is the maximum number of shuffle records read by a single task.
    """
    sc = spark._jsc.sc()
    jvm = spark._jvm
    log_name = f"events-{uuid4().hex}"
    conf = sc.getConf()
    for option in ("compress", "rolling.enabled"):
        conf.set(f"spark.eventLog.{option}", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        log_name, jvm.scala.Option.empty(), jvm.java.net.URI(folder.as_uri()), conf
    )
    metrics = Counter()
    sc.listenerBus().waitUntilEmpty()
    listener.start()
    sc.addSparkListener(listener)
    try:
        yield metrics
        sc.listenerBus().waitUntilEmpty()
    finally:
        sc.removeSparkListener(listener)
        listener.stop()
    for line in (folder / log_name).read_text().splitlines():
        if task_metrics := json.loads(line).get("Task Metrics"):
            metrics["rows_read"] += task_metrics["Input Metrics"]["Records Read"]
            metrics["rows_shuffled"] += task_metrics["Shuffle Write Metrics"][
                "Shuffle Records Written"
            ]
            shuffle_records_read = task_metrics["Shuffle Read Metrics"][
                "Total Records Read"
            ]
            metrics["largest_task"] = max(metrics["largest_task"], shuffle_records_read)
