"""Helpers for reading task input and shuffle metrics from Spark's event log."""

from __future__ import annotations

import json
import uuid
from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession

Stages = dict[int, list[dict]]


@contextmanager
def logged_stages(spark: SparkSession, folder: Path) -> Iterator[Stages]:
    """Capture task metrics by stage ID. The yielded dict is populated when the block exits."""
    jvm = spark._jvm
    sc = spark._jsc.sc()
    log_name = uuid.uuid4().hex
    conf = sc.getConf().set("spark.eventLog.compress", "false")
    conf.set("spark.eventLog.rolling.enabled", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        log_name, jvm.scala.Option.empty(), jvm.java.net.URI(folder.as_uri()), conf
    )
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)
    stages = defaultdict(list)
    try:
        yield stages
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    for event in map(json.loads, (folder / log_name).read_text().splitlines()):
        if event["Event"] == "SparkListenerTaskEnd":
            stages[event["Stage ID"]].append(event["Task Metrics"])


def shuffle_sizes(stages: Stages) -> list[int]:
    """Return the shuffle bytes written per stage, omitting stages that wrote none."""
    sizes = (
        sum(task["Shuffle Write Metrics"]["Shuffle Bytes Written"] for task in tasks)
        for tasks in stages.values()
    )
    return [size for size in sizes if size]
