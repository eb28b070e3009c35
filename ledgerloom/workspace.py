"""Store intermediate results in the cluster's shared directory so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgerloom.session import is_local, unless_set


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may fall back to a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerloom-"))
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared directory, under a per-application parent to simplify cleanup."""
    return f"{shared_folder(spark)}/ledgerloom-{spark.sparkContext.applicationId}/{label}-{uuid.uuid4().hex}"


def write_and_count(rows: DataFrame, path: str, *partition_by: str) -> int:
    """Write ``rows`` as Parquet and return the row count observed during the write. ``path`` must not exist yet."""
    observation = Observation()
    rows.observe(observation, F.expr("count(1) AS rows")).write.partitionBy(
        *partition_by
    ).parquet(path)
    return observation.get["rows"]


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet and read them back to truncate lineage and give the planner accurate size statistics."""
    path = new_folder(rows.sparkSession, "scratch")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_with_metric(rows: DataFrame, measure: str) -> tuple[DataFrame, Any]:
    """Like :func:`materialize`, but also return the SQL aggregate ``measure``, computed in the same pass."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(observation, F.expr(f"{measure} AS value"))
    )
    return materialized_df, observation.get["value"]


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for reuse across actions. Lineage is preserved, so partitions on a lost executor are recomputed.

    The cache is populated eagerly so that concurrent actions do not duplicate the work and joins are planned with
    accurate size statistics.
    """
    with cached_with(rows, "count(1)"):
        yield rows


@contextmanager
def cached_with(rows: DataFrame, measure: str) -> Iterator[Any]:
    """Cache ``rows`` like :func:`cached` and yield the SQL aggregate ``measure``, computed while populating the cache."""
    # By default a cached plan keeps every shuffle partition, however small, and each would be written as its own file.
    with unless_set(
        rows.sparkSession,
        {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"},
    ):
        rows.persist()
    try:
        yield rows.selectExpr(measure).collect()[0][0]
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(max(len(steps), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
