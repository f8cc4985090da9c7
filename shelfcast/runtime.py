"""Sessions, shared scratch space, checkpoints and concurrent Spark jobs."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import wraps
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

ADAPTIVE_SETTING = "spark.sql.adaptive.enabled"
CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_default_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_default_lock = threading.Lock()
_adaptive_lock = threading.Lock()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`.

    Only a local session may leave it unset; it then gets a temporary folder.
    """
    context = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    if folder:
        return folder
    if context.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="shelfcast-"))
    return context.getCheckpointDir()


def resolve_work_dir(spark: SparkSession, chosen: str | None = None) -> str:
    """Where a job writes: the folder its caller chose, or else a new one in the shared folder."""
    return chosen or f"{get_shared_dir(spark).rstrip('/')}/shelfcast-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Compute `frame` once into the shared folder, where it outlives any executor."""
    spark = frame.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_shared_dir(spark))
    return frame.checkpoint()


def materialize_and_clean_shuffle(frame: DataFrame) -> DataFrame:
    """As `materialize`, and have Spark drop the shuffle files behind the result as soon as it is stored.

    They would otherwise fill the executors' disks until the next garbage collection.
    """
    settings = frame.sparkSession.conf
    before = settings.get(SHUFFLE_CLEANUP_SETTING)
    settings.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        planned = frame.select("*")
    finally:
        settings.set(SHUFFLE_CLEANUP_SETTING, before)
    return materialize(planned)


def materialize_partitioned(frame: DataFrame) -> DataFrame:
    """As `materialize`, and let later joins and groupings reuse the partitioning of `frame`.

    The checkpoint of an adaptive plan forgets it, so the session plans without adapting meanwhile.
    """
    settings = frame.sparkSession.conf
    with _adaptive_lock:
        before = settings.get(ADAPTIVE_SETTING)
        settings.set(ADAPTIVE_SETTING, "false")
        try:
            return materialize(frame.select("*"))
        finally:
            settings.set(ADAPTIVE_SETTING, before)


@contextmanager
def default_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Give a setting that the user has not chosen a `value`, until the last thread has left the block."""
    key = spark, name
    with _default_lock:
        if is_ours := key in _default_ref_counts or spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
            _default_ref_counts[key] += 1
    try:
        yield
    finally:
        if is_ours:
            with _default_lock:
                _default_ref_counts[key] -= 1
                if not _default_ref_counts[key]:
                    del _default_ref_counts[key]
                    spark.conf.unset(name)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Any]], at_once: int = 8
) -> list[Any]:
    """Run independent Spark actions side by side and return their results in order."""
    with ThreadPoolExecutor(at_once) as pool:
        running = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        try:
            return [action.result() for action in running]
        finally:
            pool.shutdown(cancel_futures=True)


def shared_property(compute: Callable[[Any], Any]) -> property:
    """A property that is computed once per object, even if several threads ask at the same time."""
    value_name = f"_{compute.__name__}_value"
    lock_name = f"_{compute.__name__}_lock"

    @wraps(compute)
    def get(owner: Any) -> Any:
        state = vars(owner)
        with state.setdefault(lock_name, threading.Lock()):
            if value_name not in state:
                state[value_name] = compute(owner)
            return state[value_name]

    return property(get)
