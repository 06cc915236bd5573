"""Spark session setup, the shared working directory, caching and concurrent job submission."""

import math
import sys
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar
from typing import TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a call site for every expression triples the time to build a wide plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

Item = TypeVar("Item")
Result = TypeVar("Result")

_concurrency = ContextVar("overlapping", default=1)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Any other session works too."""
    builder = SparkSession.builder.appName("clanlens")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_DEFAULTS, **(settings or {})}).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in single-process local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    A local session without the setting gets a temporary folder. A cluster must name one,
    because a folder on one machine is invisible to the others and is lost with it.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR_CONF, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not is_local(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_CONF} to a folder the whole cluster shares"
            )
        shared_dir = tempfile.mkdtemp(prefix="clanlens-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def resolve_output_dir(spark: SparkSession, out_dir: str | None, job_name: str) -> str:
    """Return ``out_dir`` if set, otherwise a unique path for the job under the shared directory."""
    return out_dir or f"{get_shared_dir(spark)}/clanlens/{job_name}-{uuid.uuid4().hex}"


def register_pickle_by_value(module_name: str) -> None:
    """Serialize a module's code with the tasks that use it, so executors need not install it."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory, so that it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def rebalance(df: DataFrame) -> DataFrame:
    """Repartition rows evenly, using the larger of the current partition count and core count."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(df.rdd.getNumPartitions(), num_cores))


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame within a ``with`` block. Lineage is kept to recompute lost partitions."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def map_concurrently(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    parallelism: int = 6,
) -> list[Result]:
    """Apply a function that runs Spark jobs to each item concurrently; results keep input order.

    Iterative training leaves executors idle between steps, so concurrent fits improve utilization.
    """
    items = list(items)
    total_concurrency = _concurrency.get() * min(parallelism, len(items))

    def process_item(item: Item) -> Result:
        _concurrency.set(total_concurrency)
        return func(item)

    with ThreadPoolExecutor(parallelism) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(process_item), item)
            for item in items
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)


def get_allocated_cores(spark: SparkSession) -> int:
    """Return the caller's fair share of cluster cores, or all cores outside `map_concurrently`."""
    return math.ceil(spark.sparkContext.defaultParallelism / _concurrency.get())
