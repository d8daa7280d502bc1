"""Materialize intermediate results to shared storage so that they survive executor loss."""

import tempfile
import uuid
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession

from matchlake.functions.expressions import exprs
from matchlake.operators.concurrency import run_concurrently
from matchlake.sources.folders import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scratch_by_application: dict[str, str] = {}


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all nodes. It must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.startswith("local"):
        return tempfile.gettempdir()
    raise RuntimeError(
        f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
    )


def new_scratch_folder(spark: SparkSession, prefix: str) -> Folder:
    """Return a unique scratch folder that is deleted when the application exits."""
    app_id = spark.sparkContext.applicationId
    if app_id not in _scratch_by_application:
        shared_folder = Folder(spark, get_shared_folder(spark))
        _scratch_by_application[app_id] = shared_folder.create_temporary(
            "matchlake"
        ).path
    return (
        Folder(spark, _scratch_by_application[app_id]) / f"{prefix}-{uuid.uuid4().hex}"
    )


def resolve_output_folder(spark: SparkSession, path: str | None, prefix: str) -> Folder:
    """Return the output folder at ``path``, defaulting to a new scratch folder."""
    return Folder(spark, path) if path else new_scratch_folder(spark, prefix)


def materialize(rows: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write a DataFrame to shared storage and read it back, so that it is computed only once.

    This truncates its lineage and gives Spark accurate size statistics for planning later joins.
    """
    path = new_scratch_folder(rows.sparkSession, "rows").path
    rows.write.parquet(path, partitionBy=partition_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize independent DataFrames concurrently."""
    return run_concurrently(
        dfs[0].sparkSession, *(partial(materialize, df) for df in dfs)
    )


def materialize_with_metrics(
    rows: DataFrame, **metrics: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize a DataFrame and compute aggregate metrics in the same pass."""
    observed_df, observation = observe_metrics(rows, metrics)
    return materialize(observed_df), observation.get


def observe_metrics(
    rows: DataFrame, metrics: dict[str, str]
) -> tuple[DataFrame, Observation]:
    """Return the DataFrame and an Observation that collects the metrics on its first action."""
    observation = Observation()
    metric_exprs = exprs(
        *(f"{expression} AS {name}" for name, expression in metrics.items())
    )
    return rows.observe(observation, *metric_exprs), observation
