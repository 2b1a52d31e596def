"""Shared folders for written tables, checkpoints and stream state.

Jobs that write tables put them under the directory the cluster names in
``spark.checkpoint.dir`` (a shared file system, so any executor and a
restarted driver can read them). Each run takes a fresh sub-folder; nothing
is ever deleted.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared checkpoint directory configured for the session."""
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        try:
            d = spark.sparkContext.getCheckpointDir()
        except Exception:
            d = None
    if not d:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(HDFS, object store or a mounted volume) before running jobs that write tables"
        )
    return d.rstrip("/")


def run_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the shared directory for one run of a job."""
    return f"{shared_dir(spark)}/panelkit/{label}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new shared folder and read it back, so that later steps share one computation."""
    path = run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when a Parquet table (or marker table) exists at ``path``."""
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException as error:
        # a missing or still empty folder; anything else, such as a storage time-out, is an error
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return False
        raise
