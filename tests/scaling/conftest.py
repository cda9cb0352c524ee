"""Collect Spark task metrics from an event log that is enabled only while the job runs."""

import json
from collections import Counter
from collections.abc import Callable
from typing import NamedTuple

import pytest
from pyspark.sql import DataFrame

from tests.support import collect_rows


class JobRun(NamedTuple):
    """A job's ``result`` and its execution metrics."""

    result: list[tuple]
    shuffled_rows: int
    written_rows: int
    driver_bytes: int
    widest_stage: int
    read_rows: int

    @property
    def moved_rows(self) -> int:
        return self.shuffled_rows + self.written_rows


@pytest.fixture
def measure(spark, tmp_path_factory) -> Callable[[Callable[[], DataFrame]], JobRun]:
    def run_with_metrics(job: Callable[[], DataFrame]) -> JobRun:
        log_dir = tmp_path_factory.mktemp("events")
        sc = spark._jsc.sc()
        jvm = spark._jvm
        conf = (
            sc.getConf()
            .set("spark.eventLog.compress", "false")
            .set("spark.eventLog.rolling.enabled", "false")
        )
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "job",
            jvm.scala.Option.empty(),
            jvm.java.net.URI(log_dir.as_uri()),
            conf,
            sc.hadoopConfiguration(),
        )
        sc.listenerBus().waitUntilEmpty()
        listener.start()
        sc.addSparkListener(listener)
        try:
            result = collect_rows(job())
            sc.listenerBus().waitUntilEmpty()
        finally:
            sc.removeSparkListener(listener)
            listener.stop()
        events = map(json.loads, (log_dir / "job").read_bytes().splitlines())
        task_end_events = [event for event in events if "Task Metrics" in event]
        task_metrics = [event["Task Metrics"] for event in task_end_events]
        return JobRun(
            result,
            sum(
                task["Shuffle Write Metrics"]["Shuffle Records Written"]
                for task in task_metrics
            ),
            sum(task["Output Metrics"]["Records Written"] for task in task_metrics),
            sum(task["Result Size"] for task in task_metrics),
            max(Counter(event["Stage ID"] for event in task_end_events).values()),
            sum(task["Input Metrics"]["Records Read"] for task in task_metrics),
        )

    return run_with_metrics
