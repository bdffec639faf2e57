"""Table-level checks over the raw feeds: row counts and declared-schema validation."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchline.operators.contract import schema_problems
from touchline.schemas import RAW_TABLE_CONTRACTS
from touchline.sources.raw import RAW_TABLES, read_raw
from touchline.sources.tables import row_counts

VALIDATION_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("problem", T.StringType()),
        T.StructField("expected_type", T.StringType()),
        T.StructField("actual_type", T.StringType()),
    ]
)


def validate(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """One row per missing, extra or mistyped column of each table against its declared schema.

    Only the schemas are compared; no data is read.
    """
    rows = []
    for name, df in tables.items():
        for p in schema_problems(df.schema, RAW_TABLE_CONTRACTS[name]):
            rows.append((name, p.column_name, p.problem, p.expected_type, p.actual_type))
    return spark.createDataFrame(rows, VALIDATION_SCHEMA)


def load_counts(feeds: dict[str, DataFrame]) -> DataFrame:
    """Rows and missing values per column of every daily load: the rows whose files landed on one UTC day.

    Each feed is read once and summed per day before anything is shuffled.
    """
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_micros("file_modification_time") / F.lit(86_400_000_000)).cast("int"))
    parts = []
    for name, feed in feeds.items():
        nulls = [F.count_if(F.col(f"`{c}`").isNull()).alias(f"nulls_{i}") for i, c in enumerate(feed.columns)]
        loads = feed.groupBy(day.alias("load_date")).agg(F.count("*").alias("rows"), *nulls)
        each = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"nulls_{i}").alias("nulls")) for i, c in enumerate(feed.columns)])
        parts.append(loads.select(F.lit(name).alias("table_name"), "load_date", "rows", F.inline(each)))
    return reduce(DataFrame.unionByName, parts).select("table_name", "load_date", "column_name", "rows", "nulls")


def run_daily_load_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return load_counts({t: read_raw(spark, source_dir, t) for t in ("club_ratings", "match_info", "match_stats")})


def run_table_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return row_counts(spark, {t: read_raw(spark, source_dir, t) for t in RAW_TABLES})


def run_schema_validation(spark: SparkSession, source_dir: str) -> DataFrame:
    return validate(spark, {t: read_raw(spark, source_dir, t) for t in RAW_TABLE_CONTRACTS})
