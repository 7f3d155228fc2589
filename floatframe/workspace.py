"""Spark session utilities: shared scratch space, reliable checkpoints, default settings and concurrent actions."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def get_fixed_partition_count(spark: SparkSession) -> int:
    """Return the partition count for a stage that adaptive query execution cannot size.

    This is the larger of the default parallelism (one partition per core) and the session's shuffle partitions.
    Spark's default of 200 shuffle partitions is ignored in local mode.
    """
    shuffle_partitions = spark.conf.get(
        "spark.sql.shuffle.partitions", "1" if _is_local(spark) else "200"
    )
    return max(int(shuffle_partitions), spark.sparkContext.defaultParallelism)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not _is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="floatframe-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def with_default_settings(rows: DataFrame, defaults: Mapping[str, str]) -> DataFrame:
    """Rebind ``rows`` to a cloned session that applies ``defaults`` for any settings the user has not set.

    The original session is not modified, because other threads may be planning queries in it.
    """
    spark = rows.sparkSession
    unset = {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }
    if not unset:
        return rows
    cloned_session = spark._jsparkSession.cloneSession()
    for key, value in unset.items():
        cloned_session.conf().set(key, value)
    dataset_class = getattr(spark._jvm, "org.apache.spark.sql.classic.Dataset")
    return DataFrame(
        dataset_class.ofRows(cloned_session, rows._jdf.logicalPlan()), spark
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the checkpoint directory, truncating the lineage."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``rows`` and return the result with its aggregate ``metrics``, observed without an extra job."""
    observation = Observation()
    checkpointed = materialize(
        rows.observe(
            observation, *(column.alias(name) for name, column in metrics.items())
        )
    )
    return checkpointed, observation.get


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run an independent Spark action per item concurrently, so straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
