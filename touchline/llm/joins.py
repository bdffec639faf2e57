"""Intermediate tables: saving them once, and joining with those that are usually, not surely, small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.session import job_folder

#: A saved side of narrow rows is broadcast up to this many rows; beyond it Spark shuffles both sides.
BROADCAST_ROWS = 300_000


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write `df` as a compressed table in the session's shared folder and read it back.

    Later steps, and tasks that are run again after an executor was lost, read the table. It stays
    until the folder is cleared, since results may be read long after the call.
    """
    path = job_folder(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(saved: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a saved table of narrow rows for broadcast if a count shows that it is small enough."""
    return F.broadcast(saved) if saved.limit(rows + 1).count() <= rows else saved
