"""Create a Spark session and run Spark jobs concurrently or with a timeout."""

import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from datetime import timedelta
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # The joins rely on adaptive query execution (AQE) to split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A single build or micro-batch overflows the default codegen cache of 100 classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # JSON allows duplicate keys. Without this setting, if a field in an LLM response holds an
    # object with duplicate keys, the fields after it can be lost during parsing.
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

MAX_CONCURRENT_JOBS = 8

T = TypeVar("T")


def create_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the default settings. If `master` is omitted, spark-submit sets it."""
    builder = SparkSession.builder.appName("revmatch")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def run_concurrently(spark: SparkSession, jobs: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent actions concurrently so that none waits on another's straggler tasks.

    Jobs inherit the caller's job group and tags, so cancelling the caller cancels them too.
    Results are returned in input order. An error is raised only after every job has finished.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        targets = [inheritable_thread_target(spark)(job) for job in jobs]
        futures = [pool.submit(copy_context().run, target) for target in targets]
    return [future.result() for future in futures]


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings. This affects every thread using the session."""
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


@contextmanager
def time_limit(spark: SparkSession, limit: timedelta | None) -> Iterator[None]:
    """Cancel Spark jobs started by this thread in the block once `limit`, if set, has elapsed."""
    if limit is None:
        yield
        return
    sc = spark.sparkContext
    tag = f"time-limit-{uuid.uuid4().hex}"
    finished = threading.Event()

    def cancel_on_timeout() -> None:
        # A query may be between jobs at the timeout, so retry cancellation until the block exits.
        wait_seconds = limit.total_seconds()
        while not finished.wait(wait_seconds):
            sc.cancelJobsWithTag(tag)
            wait_seconds = 1

    sc.addJobTag(tag)
    threading.Thread(target=cancel_on_timeout, daemon=True).start()
    try:
        yield
    finally:
        finished.set()
        sc.removeJobTag(tag)
