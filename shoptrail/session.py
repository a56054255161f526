"""SparkSession setup, scratch space on shared storage, and concurrent Spark actions."""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from shoptrail.files import Location, OwnFolder

T = TypeVar("T")

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Performance tuning only; these settings do not affect results.
DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_scratch_roots: dict[tuple[str, str | None], str] = {}
_scratch_lock = threading.Lock()
_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def build_session(
    name: str = "shoptrail",
    master: str | None = None,
    settings: dict[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession, with ``settings`` overriding the library defaults."""
    builder = SparkSession.builder.appName(name).config(
        map=DEFAULT_SETTINGS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def override_settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the original values on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _scratch_root(spark: SparkSession) -> str:
    """Return the application's scratch root under the checkpoint directory, deleted at exit."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    key = (sc.applicationId, checkpoint_dir)
    with _scratch_lock:
        if key not in _scratch_roots:
            if not checkpoint_dir and sc.master.split("[")[0] != "local":
                raise RuntimeError(
                    f"set {CHECKPOINT_SETTING} to a folder that all executors share"
                )
            root = OwnFolder.inside(
                Location(spark, checkpoint_dir or tempfile.gettempdir()), "shoptrail"
            )
            root.remove_at_exit()
            _scratch_roots[key] = root.path
        return _scratch_roots[key]


def _current_folder(spark: SparkSession) -> str:
    return _scope_folder.get() or _scratch_root(spark)


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path on shared storage that is cleaned up when the application exits."""
    return f"{_scratch_root(spark)}/{label}-{uuid.uuid4().hex}"


@contextmanager
def temporary_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a temporary directory on shared storage and delete it when the block exits."""
    folder = OwnFolder(spark, scratch_path(spark, label))
    try:
        yield folder.path
    finally:
        folder.remove()


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete tables materialized inside the ``with`` block when it exits.

    Yields a function that materializes a DataFrame in the parent scope, so it outlives the block.
    """
    materialize_in_parent = partial(materialize, folder=_current_folder(spark))
    with temporary_folder(spark, "scope") as folder:
        token = _scope_folder.set(folder)
        try:
            yield materialize_in_parent
        finally:
            _scope_folder.reset(token)


def materialize(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Write ``rows`` to Parquet on shared storage and return a DataFrame that reads it back.

    This truncates lineage and tolerates executor loss. Unlike a checkpoint, Parquet supports column
    pruning and gives the optimizer accurate size statistics, so the result is broadcast only when
    it is actually small. If ``folder`` is omitted, the data is retained until the current
    ``scratch_scope`` exits or, outside a scope, until the application exits.
    """
    spark = rows.sparkSession
    path = f"{folder or _current_folder(spark)}/{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


class IterationCheckpoints:
    """Checkpoints for a loop in which each iteration depends only on the previous one."""

    def __init__(self, spark: SparkSession):
        self._parent = Location(spark, _current_folder(spark))
        self._latest: OwnFolder | None = None

    def advance(self, rows: DataFrame) -> DataFrame:
        """Materialize the next iteration and delete the previous checkpoint."""
        previous, self._latest = self._latest, OwnFolder.inside(self._parent, "pass")
        materialized_df = materialize(rows, self._latest.path)
        if previous:
            previous.remove()
        return materialized_df


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run a small number of independent Spark actions concurrently and return results in order.

    Waits for all actions to finish before raising the first failure.
    """
    actions = [inheritable_thread_target(spark)(action) for action in actions]
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [pool.submit(copy_context().run, action) for action in actions]
    return [future.result() for future in futures]
