"""Intermediate tables in the cluster's shared checkpoint directory.

A materialized table survives executor loss, truncates the lineage of iterative jobs and, unlike an
RDD checkpoint, gives the optimizer accurate size statistics.
"""

import tempfile
import uuid
from functools import cache
from itertools import count
from typing import Self

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession

from mobility_mart.sources.files import hadoop_path

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_RUN_FOLDER = f"mobility-mart-{uuid.uuid4().hex}"
_NARROW_ROWS_PER_TASK = 250_000


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a new, unique path in the shared checkpoint directory."""
    return f"{_run_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def remove_scratch(spark: SparkSession) -> None:
    """Delete this process's scratch tables, invalidating any DataFrames that read from them."""
    fs, run_dir = hadoop_path(spark, _run_folder(spark))
    fs.delete(run_dir, True)


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write ``df`` to a scratch table and read it back, for use in lazily evaluated results."""
    return _write_and_read_back(df, scratch_folder(df.sparkSession, prefix))


def coalesce_by_row_count(df: DataFrame, row_count: int) -> DataFrame:
    """Coalesce a narrow DataFrame based on its row count to limit task overhead on small inputs."""
    return df.coalesce(row_count // _NARROW_ROWS_PER_TASK + 1)


class ScratchWorkspace:
    """Context manager for one computation's scratch directory, which is deleted on exit."""

    def __init__(self, spark: SparkSession, prefix: str):
        self._spark = spark
        self._folder = scratch_folder(spark, prefix)
        self._numbers = count()

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize ``df``. The returned DataFrame is valid until the workspace closes."""
        return _write_and_read_back(df, f"{self._folder}/{next(self._numbers)}")

    def measure(self, df: DataFrame, **aggregates: Column) -> tuple[DataFrame, Row]:
        """Materialize ``df`` and compute the named aggregates in the same pass."""
        observation = Observation()
        metrics = [aggregate.alias(name) for name, aggregate in aggregates.items()]
        materialized_df = self.store(df.observe(observation, *metrics))
        return materialized_df, Row(**observation.get)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_exc_info) -> None:
        fs, workspace_dir = hadoop_path(self._spark, self._folder)
        fs.delete(workspace_dir, True)


def _write_and_read_back(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _run_folder(spark: SparkSession) -> str:
    return f"{_shared_root(spark).rstrip('/')}/{_RUN_FOLDER}"


def _shared_root(spark: SparkSession) -> str:
    root = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    return _local_temp_root()


@cache
def _local_temp_root() -> str:
    return tempfile.mkdtemp(prefix="mobility-mart-")
