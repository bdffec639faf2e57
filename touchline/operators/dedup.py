"""Latest-version dedup: keep the newest row of every key, and number the versions.

Versions are ordered by a list of columns, greatest first, with NULLs counting lowest. When the
order list ends with every non-key column, the winner is fully determined, so reruns and
replayed batches give the same row.

``latest_per_key`` is a window top-1 (``row_number() == 1``). Spark plans it as a
``WindowGroupLimit`` that keeps only the top row of each key inside every map task before the
shuffle, so a key with thousands of repeated versions ships one row per task, not all of them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _desc(cols: Sequence[str | Column]) -> list[Column]:
    return [(F.col(c) if isinstance(c, str) else c).desc_nulls_last() for c in cols]


def version_window(keys: Sequence[str], order: Sequence[str | Column]):
    return Window.partitionBy(*keys).orderBy(*_desc(order))


def version_rank(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], name: str = "version") -> DataFrame:
    """Add a 1-based version number per key, newest (greatest by ``order``) first."""
    return df.withColumn(name, F.row_number().over(version_window(keys, order)))


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """Keep the whole greatest row of every key; NULL keys form one group each."""
    rank = "__version"
    return (
        df.withColumn(rank, F.row_number().over(version_window(keys, order)))
        .where(F.col(rank) == 1)
        .drop(rank)
    )
