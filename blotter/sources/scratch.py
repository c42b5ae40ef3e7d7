"""Materialise intermediate results in the cluster's shared checkpoint directory so they survive executor loss."""

import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from blotter.sources.files import HadoopFileSystem


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names. Only a local session may do without the setting.

    That one gets a new folder on its default file system, which is removed when the application ends.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    active_dir = sc.getCheckpointDir()
    if not configured_dir and active_dir:
        return active_dir
    if not configured_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        configured_dir = f"{spark._jsc.hadoopConfiguration().get('hadoop.tmp.dir')}/blotter-{uuid.uuid4().hex}"
        HadoopFileSystem(spark, configured_dir).make_temporary_folder(configured_dir)
    checkpoint_dir = HadoopFileSystem(spark, configured_dir).qualified(configured_dir)
    if not (active_dir or "").startswith(f"{checkpoint_dir}/"):
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def create_scratch_dir(spark: SparkSession) -> str:
    """Create an empty directory that is deleted on application exit, and return its path."""
    scratch_dir = f"{get_checkpoint_dir(spark)}/blotter-{uuid.uuid4().hex}"
    HadoopFileSystem(spark, scratch_dir).make_temporary_folder(scratch_dir)
    return scratch_dir


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint the DataFrame to avoid recomputing it in a plan that reads it multiple times."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Checkpoint the DataFrame and compute aggregate metrics in the same pass."""
    return _materialise_with_metrics(checkpoint, rows, metrics)


def spill_with_metrics(rows: DataFrame, /, **metrics: Column) -> tuple[DataFrame, dict]:
    """Materialise the DataFrame as Parquet and compute aggregate metrics in the same pass, for iterative algorithms.

    A checkpoint preserves Spark's size estimate, which multiplies with every join until it has so many digits
    that query planning stalls. Reading back from Parquet resets the estimate to the size of the files.
    """
    return _materialise_with_metrics(spill, rows, metrics)


def spill(rows: DataFrame) -> DataFrame:
    """Write the DataFrame as Parquet to a scratch directory and read it back."""
    path = f"{create_scratch_dir(rows.sparkSession)}/rows"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _materialise_with_metrics(
    materialise: Callable[[DataFrame], DataFrame],
    rows: DataFrame,
    metrics: Mapping[str, Column],
) -> tuple[DataFrame, dict]:
    """Materialise the DataFrame and observe metrics in the job's final stage, where retried tasks count only once."""
    observation = Observation()
    materialised_df = materialise(
        rows.observe(
            observation, *[metric.alias(name) for name, metric in metrics.items()]
        )
    )
    return materialised_df, observation.get
