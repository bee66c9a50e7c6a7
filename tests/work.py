"""Measure the shuffle volume and per-task load of Spark jobs from their task metrics."""

import contextlib
import uuid
from types import SimpleNamespace


@contextlib.contextmanager
def settings(spark, changes):
    """Temporarily override ``spark.sql`` settings, restoring them on exit."""
    original_conf = {
        name: spark.conf.get(f"spark.sql.{name}", None) for name in changes
    }
    for name, value in changes.items():
        spark.conf.set(f"spark.sql.{name}", value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(f"spark.sql.{name}")
            else:
                spark.conf.set(f"spark.sql.{name}", value)


@contextlib.contextmanager
def measured(spark):
    """Yield metrics for the Spark jobs run in the block, populated on exit.

    ``tasks`` is the completed task count, ``shuffled_bytes`` is the total shuffle write
    size, and ``most_rows`` is the maximum number of shuffle records read by a single task.
    """
    metrics = SimpleNamespace(tasks=0, shuffled_bytes=0, most_rows=0)
    context = spark.sparkContext._jsc.sc()
    tag = uuid.uuid4().hex
    context.addJobTag(tag)
    try:
        yield metrics
    finally:
        context.removeJobTag(tag)
    context.listenerBus().waitUntilEmpty()
    tracker = context.statusTracker()
    store = context.statusStore()
    jobs = [tracker.getJobInfo(job_id).get() for job_id in tracker.getJobIdsForTag(tag)]
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds()}:
        if tracker.getStageInfo(stage_id).isEmpty():
            continue
        stage = store.lastStageAttempt(stage_id)
        metrics.tasks += stage.numCompleteTasks()
        metrics.shuffled_bytes += stage.shuffleWriteBytes()
        if stage.shuffleReadRecords() > metrics.most_rows:
            tasks = store.taskList(stage_id, stage.attemptId(), stage.numTasks())
            for task_index in range(tasks.size()):
                shuffle_read = (
                    tasks.apply(task_index).taskMetrics().get().shuffleReadMetrics()
                )
                metrics.most_rows = max(metrics.most_rows, shuffle_read.recordsRead())
