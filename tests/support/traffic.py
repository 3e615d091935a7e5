"""Measure the bytes that Spark shuffles and collects to the driver within a block of code."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from uuid import uuid4


@dataclass
class DataTransferStats:
    shuffled: int = 0
    collected: int = 0


@contextmanager
def traffic(spark) -> Iterator[DataTransferStats]:
    """Track shuffle write and task result bytes. The stats are populated when the block exits."""
    sc = spark.sparkContext
    job_group = uuid4().hex
    stats = DataTransferStats()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield stats
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    for stage_id in {
        sid
        for job_id in tracker.getJobIdsForGroup(job_group)
        for sid in tracker.getJobInfo(job_id).stageIds
    }:
        if tracker.getStageInfo(stage_id):
            stage = sc._jsc.sc().statusStore().lastStageAttempt(stage_id)
            stats.shuffled += stage.shuffleWriteBytes()
            stats.collected += stage.resultSize()
