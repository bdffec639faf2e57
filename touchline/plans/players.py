"""Provider player lists: type normalization and data-quality reports.

Providers deliver every column as text. ``normalize`` converts ids, birth dates and jersey
numbers leniently (anything unparseable becomes NULL) and keeps all other text exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.parsing import lenient_int, lenient_long, strict_date
from touchline.schemas import PLAYER, PLAYER_EXTRA
from touchline.sources.raw import read_providers

PROVIDERS = (1, 2, 3)
NORMALIZED_COLUMNS = ("provider",) + tuple(f.name for f in PLAYER_EXTRA.fields)


def normalize(raw: DataFrame, provider: int) -> DataFrame:
    """One provider's list with declared types: ``PLAYER_EXTRA`` for 1 and 2, ``PLAYER`` for 3."""
    out = raw.withColumns(
        {
            "provider_id": lenient_long("provider_id"),
            "date_of_birth": strict_date("date_of_birth"),
        }
    )
    if "jersey_number" in raw.columns:
        out = out.withColumn("jersey_number", lenient_int("jersey_number"))
    schema = PLAYER_EXTRA if provider in (1, 2) else PLAYER
    return out.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


def normalize_all(p1: DataFrame, p2: DataFrame, p3: DataFrame) -> DataFrame:
    """All three lists in one table, with ``provider`` and NULL extras for provider 3."""
    parts = []
    for k, raw in zip(PROVIDERS, (p1, p2, p3)):
        n = normalize(raw, k).withColumn("provider", F.lit(k))
        for f in PLAYER_EXTRA.fields:
            if f.name not in n.columns:
                n = n.withColumn(f.name, F.lit(None).cast(f.dataType))
        parts.append(n.select(*NORMALIZED_COLUMNS))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def duplicates(p1: DataFrame, p2: DataFrame, p3: DataFrame) -> DataFrame:
    """Raw provider ids seen more than once, with the number of distinct full rows they carry."""
    parts = []
    for k, raw in zip(PROVIDERS, (p1, p2, p3)):
        row = F.struct(*[F.col(c) for c in raw.columns])
        parts.append(
            raw.groupBy(F.lit(k).alias("provider"), "provider_id").agg(
                F.count("*").alias("row_count"), F.count_distinct(row).alias("versions")
            )
        )
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.where(F.col("row_count") > 1)


def dob_blocks(normalized: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` most crowded birth dates: records per provider and cross-provider pairs."""
    n = normalized.where(F.col("date_of_birth").isNotNull())
    counts = n.groupBy(F.col("date_of_birth").alias("dob")).agg(
        F.count("*").alias("records"),
        *[F.sum((F.col("provider") == k).cast("bigint")).alias(f"p{k}") for k in PROVIDERS],
    )
    pairs = F.col("p1") * F.col("p2") + F.col("p1") * F.col("p3") + F.col("p2") * F.col("p3")
    return (
        counts.withColumn("pairs", pairs)
        .orderBy(F.col("records").desc(), F.col("dob").asc())
        .limit(top)
        .select("dob", "records", "p1", "p2", "p3", "pairs")
    )


def quality_report(p1: DataFrame, p2: DataFrame, p3: DataFrame) -> DataFrame:
    """Per provider and linking field: rows, raw NULLs, and values that do not parse.

    One aggregate pass per provider, then the counts are unpivoted into rows.
    """
    parts = []
    for k, raw in zip(PROVIDERS, (p1, p2, p3)):
        fields = ["provider_id", "player_name", "date_of_birth"] + (["jersey_number"] if k in (1, 2) else [])
        invalid = {
            "provider_id": F.col("provider_id").isNotNull() & lenient_long("provider_id").isNull(),
            "player_name": F.col("player_name").isNotNull() & F.col("player_name").rlike(r"^\s*$"),
            "date_of_birth": F.col("date_of_birth").isNotNull() & strict_date("date_of_birth").isNull(),
            "jersey_number": F.col("jersey_number").isNotNull() & lenient_int("jersey_number").isNull()
            if "jersey_number" in raw.columns
            else F.lit(False),
        }
        aggs = [F.count("*").alias("rows")]
        for f in fields:
            aggs.append(F.sum(F.col(f).isNull().cast("bigint")).alias(f"{f}__null"))
            aggs.append(F.sum(invalid[f].cast("bigint")).alias(f"{f}__invalid"))
        wide = raw.agg(*aggs)
        stack = ", ".join(f"'{f}', `{f}__null`, `{f}__invalid`" for f in fields)
        parts.append(
            wide.selectExpr(
                f"{k} AS provider", "rows", f"stack({len(fields)}, {stack}) AS (field, null_count, invalid_count)"
            ).select(
                F.col("provider").cast("int"),
                "field",
                "rows",
                F.coalesce("null_count", F.lit(0)).cast("bigint").alias("null_count"),
                F.coalesce("invalid_count", F.lit(0)).cast("bigint").alias("invalid_count"),
            )
        )
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


# Runners.


def run_player_normalize(spark: SparkSession, source_dir: str) -> DataFrame:
    return normalize_all(*read_providers(spark, source_dir))


def run_provider_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    return duplicates(*read_providers(spark, source_dir))


def run_dob_block_skew(spark: SparkSession, source_dir: str) -> DataFrame:
    return dob_blocks(normalize_all(*read_providers(spark, source_dir)))


def run_player_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality_report(*read_providers(spark, source_dir))
