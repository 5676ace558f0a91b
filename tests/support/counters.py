"""Input and shuffle row metrics for the Spark jobs run inside a ``with`` block."""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


@contextmanager
def row_counters(spark: SparkSession) -> Iterator[Counter[str]]:
    """Yield ``read`` and ``shuffled`` row counts, populated on exit. Excludes streaming queries."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    row_counts = Counter()
    sc.setJobGroup(job_group, "counted")
    try:
        yield row_counts
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    for stage in map(
        store.lastStageAttempt, {stage_id for job in jobs for stage_id in job.stageIds}
    ):
        row_counts.update(
            read=stage.inputRecords(), shuffled=stage.shuffleWriteRecords()
        )
