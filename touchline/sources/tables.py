"""Bronze and silver catalog tables stored as Parquet.

``Layers`` creates the ``bronze`` and ``silver`` databases and their typed tables under one
root folder; tables are external, so each set of layers keeps its files under its own root.
Writes go through ``insert_overwrite``, which selects the target's columns by name first,
so a DataFrame with the same columns in another order cannot be written into wrong columns.

Tables that runs merge into are split into slices by a hash of their key (``SPLIT_KEYS``).
``merge_slices`` reads and rewrites only the slices that the incoming rows fall into. Spark will
not overwrite what the same query reads, so new content goes to a staging folder first; the
stage is kept until the overwrite has succeeded, so a failed run can be retried.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from touchline.schemas import BRONZE_TABLES, SILVER_TABLES

#: Column by whose hash a table is split into slices, for the tables that runs merge into.
SPLIT_KEYS = {
    "raw_club_elo": "Club",
    "raw_club_elo_stream": "Club",
    "raw_club_elo_registered": "Club",
    "raw_match_info": "match_id",
    "raw_match_summary": "match_id",
    "standing_contributions": "match_id",
    "fixture_history": "match_id",
    "calculated_summary": "date",
}
#: Slices of a new table. Large tables want more, so that a run's keys leave many slices untouched.
SLICES = 8
SLICE = "key_slice"


def _quote(name: str) -> str:
    return ".".join(f"`{p}`" for p in name.split("."))


def _bare(path: str) -> str:
    """A path without its scheme and doubled slashes, for comparing locations."""
    return re.sub("/+", "/", re.sub("^[a-z0-9]+:", "", path)).rstrip("/")


def remove_stage(spark: SparkSession, stage: str) -> None:
    """Delete a staging copy that this module has just written."""
    path = spark._jvm.org.apache.hadoop.fs.Path(stage)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


class Layers:
    """The bronze and silver databases of one deployment, rooted in one folder."""

    def __init__(self, spark: SparkSession, root: str, bronze: str = "bronze", silver: str = "silver"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.bronze = bronze
        self.silver = silver

    @classmethod
    def of_run(cls, spark: SparkSession, root: str) -> Layers:
        """Databases of their own for one run, named after its folder ``root``."""
        tag = re.sub(r"\W", "_", root.rstrip("/").rsplit("-", 1)[-1])
        return cls(spark, root, f"bronze_{tag}", f"silver_{tag}")

    def create_databases(self) -> None:
        for db in (self.bronze, self.silver):
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}` LOCATION '{self.root}/{db}.db'")

    def table_location(self, db: str, table: str) -> str:
        return f"{self.root}/{db}.db/{table}"

    def create_table(
        self,
        db: str,
        table: str,
        schema: StructType,
        replace: bool = False,
        partition_by: tuple[str, ...] = (),
        slices: int = SLICES,
    ) -> str:
        """Create ``db.table`` if absent (or afresh with ``replace``); returns the qualified name.

        Tables in ``SPLIT_KEYS`` get ``slices`` slices, others the partitions asked for, if any.
        """
        name = f"{db}.{table}"
        if replace:
            self.spark.sql(f"DROP TABLE IF EXISTS {_quote(name)}")
        if not self.spark.catalog.tableExists(name):
            columns = [f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields]
            properties = ""
            if table in SPLIT_KEYS:
                columns.append(f"`{SLICE}` int")
                partition_by = (SLICE,)
                properties = f"TBLPROPERTIES ('split_key' = '{SPLIT_KEYS[table]}', 'slices' = '{slices}')"
            parts = f"PARTITIONED BY ({', '.join(f'`{c}`' for c in partition_by)})" if partition_by else ""
            self.spark.sql(
                f"CREATE TABLE {_quote(name)} ({', '.join(columns)}) USING parquet {parts} "
                f"LOCATION '{self.table_location(db, table)}' {properties}"
            )
        else:
            rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {_quote(name)}").where("col_name = 'Location'").collect()
            wanted = self.table_location(db, table)
            if rows and _bare(rows[0]["data_type"]) != _bare(wanted):
                raise ValueError(f"{name} exists at {rows[0]['data_type']}, not at {wanted}")
        return name

    def create_all(self, replace: bool = False) -> None:
        """Create both databases and every declared table."""
        self.create_databases()
        for table, schema in BRONZE_TABLES.items():
            self.create_table(self.bronze, table, schema, replace)
        for table, schema in SILVER_TABLES.items():
            self.create_table(self.silver, table, schema, replace)

    def bronze_table(self, table: str) -> str:
        return f"{self.bronze}.{table}"

    def silver_table(self, table: str) -> str:
        return f"{self.silver}.{table}"

    def stage_folder(self, label: str) -> str:
        return f"{self.root}/_stage/{label}-{uuid.uuid4().hex[:12]}"


def partition_columns(spark: SparkSession, table: str) -> list[str]:
    return [c.name for c in spark.catalog.listColumns(table) if c.isPartition]


def slice_of(spark: SparkSession, table: str) -> Column:
    """The slice of ``table`` that a row belongs to."""
    properties = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {_quote(table)}").collect()}
    return F.pmod(F.hash(properties["split_key"]), F.lit(int(properties["slices"])))


def _laid_out(df: DataFrame, table: str) -> DataFrame:
    """The table's columns by name, rows of one partition side by side: few files each, and a
    partition too large for one task is divided among several."""
    spark = df.sparkSession
    partitions = partition_columns(spark, table)
    if SLICE in partitions:
        df = df.withColumn(SLICE, slice_of(spark, table))
    df = df.select(*spark.table(table).columns)
    return df.hint("rebalance", *[F.col(c) for c in partitions]) if partitions else df


def insert_overwrite(df: DataFrame, table: str) -> None:
    """Replace all rows of an existing table, binding columns by name."""
    _laid_out(df, table).write.insertInto(table, overwrite=True)
    df.sparkSession.catalog.refreshTable(table)


def append_rows(df: DataFrame, table: str) -> None:
    """Add rows to an existing table, binding columns by name."""
    _laid_out(df, table).write.insertInto(table)
    df.sparkSession.catalog.refreshTable(table)


def overwrite_partitions(df: DataFrame, table: str) -> None:
    """Replace only the partitions ``df`` has rows for (``df`` must not read ``table``)."""
    spark = df.sparkSession
    key = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(key, None)
    spark.conf.set(key, "dynamic")
    try:
        _laid_out(df, table).write.insertInto(table, overwrite=True)
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)
    spark.catalog.refreshTable(table)


def merge_slices(
    incoming: DataFrame, table: str, merge: Callable[[DataFrame], DataFrame], stage: str
) -> None:
    """Bring a split table up to date, touching only the slices that ``incoming`` has keys of.

    ``merge`` gets the stored rows of those slices and returns all rows they shall hold. The
    other slices are neither read nor written.
    """
    spark = incoming.sparkSession
    spark.catalog.refreshTable(table)
    place = slice_of(spark, table)
    touched = {r[0] for r in incoming.select(place).distinct().collect()}
    if not touched:
        return
    stored = spark.table(table).where(F.col(SLICE).isin(*touched)).drop(SLICE)
    merge(stored).write.parquet(stage)
    staged = spark.read.schema(stored.schema).parquet(stage)
    filled = {r[0] for r in staged.select(place).distinct().collect()}
    overwrite_partitions(staged, table)
    for emptied in sorted(touched - filled):
        nothing = spark.createDataFrame([], stored.schema)
        spark.sql(f"INSERT OVERWRITE {_quote(table)} PARTITION ({SLICE} = {emptied}) SELECT * FROM {{nothing}}", nothing=nothing)
    spark.catalog.refreshTable(table)
    remove_stage(spark, stage)


def row_counts(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """Row count of every named table, as one small DataFrame (one aggregate per table)."""
    parts = [df.agg(F.count("*").alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def read_table(spark: SparkSession, table: str) -> DataFrame:
    """Read a table after dropping any cached file listing, so rows written by other
    sessions (streaming micro-batches run in their own) are visible. Slice numbers are left out."""
    spark.catalog.refreshTable(table)
    return spark.table(table).drop(SLICE)


def save_as_table(df: DataFrame, name: str) -> None:
    """Create or replace a catalog table from a DataFrame (Parquet)."""
    df.write.mode("overwrite").format("parquet").saveAsTable(name)
