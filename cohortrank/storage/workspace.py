"""Intermediate data, kept in the shared folder named by ``spark.checkpoint.dir``.

What lies there outlives any executor, so a job that has cut its lineage can still lose machines.
"""

import tempfile
import uuid
from datetime import datetime, timezone
from typing import Any
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession

from cohortrank.functions.columns import named_columns
from cohortrank.limits import TASK_ROWS

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_FILES_PER_TASK = 256


def shared_folder(spark: SparkSession) -> str:
    """Configure and return the shared checkpoint directory. It may be unset only in local mode."""
    sc = spark.sparkContext
    current_dir = sc.getCheckpointDir()
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or current_dir
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="cohortrank-")
    folder = folder.rstrip("/")
    if current_dir is None or urlsplit(folder).path not in current_dir:
        sc.setCheckpointDir(folder)
    return folder


def unique_name() -> str:
    """Generate a directory name that is unique across runs and sorts chronologically."""
    return f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:12]}"


def new_folder_path(spark: SparkSession, prefix: str) -> str:
    """Return a new, unique path under the shared checkpoint directory."""
    return f"{shared_folder(spark)}/cohortrank/{prefix}-{unique_name()}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame in the shared checkpoint directory and truncate its lineage."""
    spark = df.sparkSession
    shared_folder(spark)
    checkpointed_df = df.checkpoint()
    plan = checkpointed_df._jdf.queryExecution().analyzed()
    if plan.stats().sizeInBytes() < 2**63:
        return checkpointed_df
    # A checkpoint inherits its plan's size estimate, which every join multiplies. In a loop the
    # estimate's digit count would double on each iteration, so drop it once it is meaningless.
    jdf_no_stats = spark._jsparkSession.internalCreateDataFrame(
        plan.rdd(), plan.schema(), False
    )
    return DataFrame(jdf_no_stats, spark)


def checkpoint_as_parquet(df: DataFrame, prefix: str) -> DataFrame:
    """Like ``checkpoint``, but write Parquet, which is smaller and allows column pruning."""
    folder = new_folder_path(df.sparkSession, prefix)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def checkpoint_with_metrics(
    df: DataFrame, **metrics: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint a DataFrame and compute aggregate metrics over all rows in the same pass."""
    # An Observation object would be simpler, but in Spark 4.1 using one makes the session
    # unserializable, and MLlib's classifiers then fail for the rest of the application.
    observed_df = df.observe("measures", *named_columns(**metrics))
    checkpointed_df = checkpoint(observed_df)
    values = observed_df._jdf.queryExecution().observedMetrics().apply("measures")
    return checkpointed_df, {
        name: values.get(index) for index, name in enumerate(metrics)
    }


def checkpoint_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint a DataFrame and count its rows in the same pass."""
    checkpointed_df, metrics = checkpoint_with_metrics(df, row_count="count(*)")
    return checkpointed_df, metrics["row_count"]


def checkpoint_compact(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame that may be far smaller than its source, and coalesce by row count."""
    return coalesce_by_row_count(*checkpoint_with_count(df))


def coalesce_by_row_count(df: DataFrame, row_count: int) -> DataFrame:
    """Coalesce a checkpoint to suit its row count. By default Spark runs one task per file."""
    spark = df.sparkSession
    file_count = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return df.coalesce(
        max(row_count // TASK_ROWS.of(spark), file_count // _FILES_PER_TASK) + 1
    )
