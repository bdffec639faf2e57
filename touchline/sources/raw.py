"""Raw feed tables stored as Parquet, one folder or file per table under a source folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_TABLES = (
    "club_ratings",
    "rating_feed",
    "match_info",
    "match_stats",
    "provider_1_players",
    "provider_2_players",
    "provider_3_players",
)


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one raw table. Column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(source_dir, name))


def read_providers(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return tuple(read_raw(spark, source_dir, f"provider_{k}_players") for k in (1, 2, 3))
