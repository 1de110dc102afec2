"""Shared scratch storage for intermediate results that must survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from clipdex.sources.filesystem import temporary_folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scoped_temp_folder: ContextVar[str | None] = ContextVar("passing_folder", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="clipdex-"))
    return sc.getCheckpointDir()


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{_scoped_temp_folder.get() or get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly materialize the DataFrame in the shared directory to avoid recomputation."""
    if _scoped_temp_folder.get():
        return save_step(rows)
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def save_step(rows: DataFrame) -> DataFrame:
    """Materialize like :func:`checkpoint`, but as Parquet for column pruning and filter pushdown.

    A checkpoint inherits its plan's size estimate, which a self-join squares on every loop
    iteration until planning stalls. Reading back from Parquet resets it to the actual size.
    """
    spark = rows.sparkSession
    path = new_temp_path(spark, "step")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def passing_scratch(spark: SparkSession) -> Iterator[None]:
    """Redirect this thread's intermediate results to a temporary directory deleted on exit."""
    with temporary_folder(spark, get_shared_folder(spark)) as folder:
        token = _scoped_temp_folder.set(folder)
        try:
            yield
        finally:
            _scoped_temp_folder.reset(token)


def run_concurrently(spark: SparkSession, *jobs: Callable[[], object]) -> list:
    """Run independent jobs concurrently so that straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(len(jobs)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
