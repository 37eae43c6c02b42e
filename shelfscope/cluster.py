"""Cluster utilities: shared scratch storage, concurrent jobs and function serialization."""

import inspect
import tempfile
import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SHARED_DIR_CONFIG_KEY = "spark.checkpoint.dir"


def get_shared_dir(spark: SparkSession) -> str:
    """Return the shared directory, which all executors can access and which survives executor loss.

    It must be configured on a cluster. Only local mode falls back to a temporary directory.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_DIR_CONFIG_KEY, None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_DIR_CONFIG_KEY} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="shelfscope-"))
    return sc.getCheckpointDir()


def new_run_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory for a run's tables."""
    return f"{get_shared_dir(spark)}/shelfscope/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory so executor loss cannot change its contents."""
    sc = df.sparkSession.sparkContext
    shared_dir = get_shared_dir(df.sparkSession)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return df.checkpoint()


def run_concurrently(
    spark: SparkSession, action: Callable, arguments: Sequence
) -> list:
    """Call ``action`` on each argument concurrently and return the results in input order.

    Running independent Spark jobs together uses cores left idle by low-parallelism stages. All
    calls finish before the first exception is raised.
    """
    with ThreadPoolExecutor(max(len(arguments), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), arg)
            for arg in arguments
        ]
    return [future.result() for future in futures]


def pickle_by_value(func: Callable) -> Callable:
    """Register ``func``'s module for pickling by value so executors don't need it installed."""
    cloudpickle.register_pickle_by_value(inspect.getmodule(func))
    return func
