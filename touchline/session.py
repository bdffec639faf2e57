"""Where jobs keep their files.

Jobs that land files, write tables or keep streaming progress need a folder that every
executor can reach. On a cluster that is the shared folder named by ``spark.checkpoint.dir``;
the jobs read it from the session and never fall back to a machine-local folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder of the session: ``spark.checkpoint.dir``, or the checkpoint folder set on the context."""
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: jobs that write files need a folder shared by all executors"
        )
    return root.rstrip("/")


def job_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared root for one run of one job."""
    return f"{shared_root(spark)}/touchline/{name}-{uuid.uuid4().hex[:12]}"


def as_local_path(path: str) -> str:
    """Strip a ``file:`` scheme so that Python code on executors can open the path."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the session's reliable checkpoint folder and return a DataFrame over it.

    Used where a job reads one intermediate result many times: later stages scan the saved
    rows instead of recomputing them, and a lost executor does not send the job back to the
    raw input.
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)
