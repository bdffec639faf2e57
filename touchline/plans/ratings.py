"""Club rating jobs: version dedup of landed rating rows and the reports built on it.

Every download of a club repeats its whole rating history, so the raw rows hold many
versions of each rating interval ``(Club, From)``. The bronze ratings ``R`` keep the newest
version of each interval: greatest by file modification time, then file name, then the
remaining columns, NULLs lowest, so the winner never depends on the order of the input.

Per-club windows in this module run over ``R``, which has at most one row per club and start
date; a club's window therefore holds at most one row per calendar day of its history,
however many files were landed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.functions.parsing import utc_timestamp
from touchline.operators.dedup import latest_per_key, version_rank
from touchline.schemas import CLUB_ELO
from touchline.sources.raw import read_raw

RATING_KEY = ("Club", "From")
# Newest version first: landed file time, file name, then the other columns.
RATING_VERSION_ORDER = ("file_modification_time", "file_name", "To", "Elo", "Rank", "Level", "Country")
CLUB_ELO_COLUMNS = tuple(f.name for f in CLUB_ELO.fields)


def rating_versions(club_ratings: DataFrame) -> DataFrame:
    """Landed rating rows that name a club."""
    return club_ratings.where(F.col("Club").isNotNull())


def latest_ratings(club_ratings: DataFrame, order=RATING_VERSION_ORDER) -> DataFrame:
    """R: the newest version of every ``(Club, From)``, with the eight bronze columns."""
    return latest_per_key(rating_versions(club_ratings), RATING_KEY, order).select(*CLUB_ELO_COLUMNS)


def ratings_version_rank(club_ratings: DataFrame) -> DataFrame:
    """Every version with its 1-based rank per ``(Club, From)``, newest first."""
    return version_rank(rating_versions(club_ratings), RATING_KEY, RATING_VERSION_ORDER, "version").withColumn(
        "version", F.col("version").cast("int")
    )


def ratings_snapshot(club_ratings: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """R as it stood at ``as_of``: only rows of files landed by then."""
    cutoff = utc_timestamp(as_of) if isinstance(as_of, str) else F.lit(as_of)
    return latest_ratings(club_ratings.where(F.col("file_modification_time") <= cutoff))


def file_contributions(club_ratings: DataFrame) -> DataFrame:
    """Per landed file: its rows, how many of R come from it, and whether none does.

    Loading only the files that are not superseded gives R again, so the others can be cleared away.
    """
    files = club_ratings.groupBy("file_name").agg(F.count("*").alias("rows"))
    live = latest_per_key(rating_versions(club_ratings), RATING_KEY, RATING_VERSION_ORDER).groupBy("file_name").agg(
        F.count("*").alias("live_rows")
    )
    joined = files.alias("f").join(live.alias("l"), F.col("f.file_name").eqNullSafe(F.col("l.file_name")), "left")
    return joined.select("f.file_name", "rows", F.coalesce("live_rows", F.lit(0)).alias("live_rows")).withColumn(
        "superseded", F.col("live_rows") == 0
    )


def withdrawn_intervals(club_ratings: DataFrame) -> DataFrame:
    """Intervals of R that their club's newest file no longer lists.

    A landed file holds a club's whole history, so an interval missing from the newest one was
    withdrawn by the feed. ``last_seen`` is when the interval last landed.
    """
    rows = rating_versions(club_ratings)
    newest = rows.groupBy("Club").agg(F.max(F.struct("file_modification_time", "file_name")).alias("newest"))
    version = F.struct(*RATING_VERSION_ORDER)
    intervals = (
        rows.join(newest.select("Club", F.col("newest.file_name").alias("newest_file")), "Club")
        .groupBy("Club", "From", "newest_file")
        .agg(F.max(version).alias("last"), F.bool_or(F.col("file_name").eqNullSafe(F.col("newest_file"))).alias("listed"))
    )
    return intervals.where("NOT listed").select(
        "Club", "From", "last.To", "last.Elo", F.col("last.file_modification_time").alias("last_seen"), "newest_file"
    )


def club_latest(ratings: DataFrame) -> DataFrame:
    """Each club's most recent interval: the R row with the greatest ``From``."""
    return latest_per_key(ratings.where(F.col("From").isNotNull()), ["Club"], ["From"]).select(
        "Club", "Country", "Level", "Elo", "From", "To"
    )


def top_clubs(latest: DataFrame, n: int = 5) -> DataFrame:
    """Top ``n`` clubs per country by current rating; ties to the smaller club name."""
    w = Window.partitionBy("Country").orderBy(F.col("Elo").desc(), F.col("Club").asc())
    return (
        latest.where(F.col("Country").isNotNull() & F.col("Elo").isNotNull())
        .withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= n)
        .select("Country", "rank", "Club", "Elo")
    )


def _club_history(ratings: DataFrame) -> Window:
    return Window.partitionBy("Club").orderBy("From")


def change_log(ratings: DataFrame) -> DataFrame:
    """Rating change between consecutive intervals of each club."""
    r = ratings.where(F.col("From").isNotNull())
    prev = F.lag("Elo").over(_club_history(r))
    return r.select("Club", "From", "Elo", prev.alias("prev_elo")).withColumn(
        "change", F.col("Elo") - F.col("prev_elo")
    )


def interval_audit(ratings: DataFrame) -> DataFrame:
    """Gaps and overlaps between each club's consecutive intervals."""
    r = ratings.where(F.col("From").isNotNull() & F.col("To").isNotNull())
    nxt = r.select("Club", "From", "To", F.lead("From").over(_club_history(r)).alias("next_from"))
    gap = F.datediff("next_from", "To") - 1
    overlap = F.datediff("To", "next_from") + 1
    return (
        nxt.where(F.col("next_from").isNotNull())
        .withColumn(
            "kind",
            F.when(F.col("next_from") > F.date_add("To", 1), F.lit("gap")).when(
                F.col("next_from") <= F.col("To"), F.lit("overlap")
            ),
        )
        .where(F.col("kind").isNotNull())
        .withColumn("days", F.when(F.col("kind") == "gap", gap).otherwise(overlap).cast("int"))
        .select("Club", "From", "To", "next_from", "kind", "days")
    )


def volatility(ratings: DataFrame) -> DataFrame:
    """Per club and calendar year of ``From``: count, min, max and sample stddev of Elo."""
    return (
        ratings.where(F.col("From").isNotNull() & F.col("Elo").isNotNull())
        .groupBy("Club", F.year("From").cast("int").alias("year"))
        .agg(
            F.count("*").alias("intervals"),
            F.min("Elo").alias("elo_min"),
            F.max("Elo").alias("elo_max"),
            F.stddev_samp("Elo").alias("elo_stddev"),
        )
    )


def peak(ratings: DataFrame) -> DataFrame:
    """Each club's highest Elo and the earliest ``From`` at which it held it.

    One aggregate: the smallest (-Elo, From) pair, with NULL From ordered after real dates.
    """
    r = ratings.where(F.col("Elo").isNotNull())
    best = F.min(F.struct((-F.col("Elo")).alias("neg"), F.col("From").isNull().alias("no_from"), F.col("From")))
    return (
        r.groupBy("Club")
        .agg(best.alias("b"))
        .select("Club", (-F.col("b.neg")).alias("peak_elo"), F.col("b.From").alias("peak_from"))
    )


def level_history(ratings: DataFrame) -> DataFrame:
    """Collapse each club's intervals into spans of constant league level (gaps and islands)."""
    r = ratings.where(F.col("From").isNotNull() & F.col("Level").isNotNull())
    w = _club_history(r)
    changed = F.coalesce(F.lag("Level").over(w) != F.col("Level"), F.lit(True)).cast("int")
    runs = r.withColumn("__new", changed).withColumn(
        "__span", F.sum("__new").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    return runs.groupBy("Club", "__span").agg(
        F.first("Level").alias("Level"),
        F.min("From").alias("span_from"),
        F.max_by("To", "From").alias("span_to"),
        F.count("*").alias("intervals"),
    ).select("Club", "Level", "span_from", "span_to", "intervals")


def level_pivot(ratings: DataFrame) -> DataFrame:
    """Mean Elo per country and year, one column per league level (1 and 2)."""
    r = ratings.where(
        F.col("Country").isNotNull()
        & F.col("From").isNotNull()
        & F.col("Elo").isNotNull()
        & F.col("Level").isin(1, 2)
    )
    return (
        r.groupBy("Country", F.year("From").cast("int").alias("year"))
        .pivot("Level", [1, 2])
        .agg(F.avg("Elo"))
        .withColumnRenamed("1", "level1_avg_elo")
        .withColumnRenamed("2", "level2_avg_elo")
    )


def revisions(club_ratings: DataFrame) -> DataFrame:
    """Rating intervals whose Elo changed between downloads, with the oldest and newest value."""
    v = rating_versions(club_ratings)
    order = F.struct(*[F.col(c) for c in RATING_VERSION_ORDER])
    distinct_elos = F.count_distinct("Elo") + F.max(F.col("Elo").isNull().cast("int"))
    return (
        v.groupBy(*RATING_KEY)
        .agg(
            F.count("*").alias("versions"),
            distinct_elos.cast("bigint").alias("distinct_elos"),
            F.min_by("Elo", order).alias("first_elo"),
            F.max_by("Elo", order).alias("last_elo"),
        )
        .where(F.col("distinct_elos") > 1)
    )


def month_end_series(ratings: DataFrame) -> DataFrame:
    """Month-end rating per club: the covering interval with the greatest ``From``.

    Each interval is repeated once per month it spans, which is bounded by the length of
    the interval, not by the size of the data.
    """
    r = ratings.where(F.col("From").isNotNull() & F.col("To").isNotNull() & (F.col("From") <= F.col("To")))
    months = F.sequence(F.trunc("From", "month"), F.trunc("To", "month"), F.expr("INTERVAL 1 MONTH"))
    ends = (
        r.select("Club", "From", "To", "Elo", F.explode(months).alias("m"))
        .withColumn("month_end", F.last_day("m"))
        .where(F.col("month_end").between(F.col("From"), F.col("To")))
    )
    return latest_per_key(ends, ["Club", "month_end"], ["From"]).select("Club", "month_end", "Elo")


def approx_distinct_clubs(club_ratings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct clubs per country; one pass, mergeable partial sketches."""
    return (
        club_ratings.where(F.col("Country").isNotNull())
        .groupBy("Country")
        .agg(F.approx_count_distinct("Club", rsd).cast("double").alias("approx_clubs"))
    )


def approx_percentiles(ratings: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of Elo per country and year (Greenwald-Khanna sketches)."""
    r = ratings.where(F.col("Country").isNotNull() & F.col("From").isNotNull() & F.col("Elo").isNotNull())
    q = F.percentile_approx("Elo", [0.5, 0.9], accuracy)
    return (
        r.groupBy("Country", F.year("From").cast("int").alias("year"))
        .agg(q.alias("q"))
        .select("Country", "year", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))
    )


# Runners: each reads the raw tables under ``source_dir`` and returns the report.


def _r(spark: SparkSession, source_dir: str) -> DataFrame:
    return latest_ratings(read_raw(spark, source_dir, "club_ratings"))


def run_rating_version_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    return ratings_version_rank(read_raw(spark, source_dir, "club_ratings"))


def run_club_latest_rating(spark: SparkSession, source_dir: str) -> DataFrame:
    return club_latest(_r(spark, source_dir))


def run_top_clubs_per_country(spark: SparkSession, source_dir: str) -> DataFrame:
    return top_clubs(club_latest(_r(spark, source_dir)))


def run_rating_change_log(spark: SparkSession, source_dir: str) -> DataFrame:
    return change_log(_r(spark, source_dir))


def run_rating_interval_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return interval_audit(_r(spark, source_dir))


def run_rating_volatility(spark: SparkSession, source_dir: str) -> DataFrame:
    return volatility(_r(spark, source_dir))


def run_club_peak_rating(spark: SparkSession, source_dir: str) -> DataFrame:
    return peak(_r(spark, source_dir))


def run_club_level_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return level_history(_r(spark, source_dir))


def run_country_level_pivot(spark: SparkSession, source_dir: str) -> DataFrame:
    return level_pivot(_r(spark, source_dir))


def run_rating_revisions(spark: SparkSession, source_dir: str) -> DataFrame:
    return revisions(read_raw(spark, source_dir, "club_ratings"))


def run_rating_month_end(spark: SparkSession, source_dir: str) -> DataFrame:
    return month_end_series(_r(spark, source_dir))


def run_rating_snapshot_asof(spark: SparkSession, source_dir: str, as_of: str = "2025-01-01 00:00:00") -> DataFrame:
    return ratings_snapshot(read_raw(spark, source_dir, "club_ratings"), as_of)


def run_approx_distinct_clubs_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_distinct_clubs(read_raw(spark, source_dir, "club_ratings"))


def run_approx_elo_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_percentiles(_r(spark, source_dir))


def run_superseded_rating_files(spark: SparkSession, source_dir: str) -> DataFrame:
    return file_contributions(read_raw(spark, source_dir, "club_ratings"))
