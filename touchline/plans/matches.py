"""Match feed jobs: newest landing per match, clean results and the reports built on them.

The match feed lands facts (``match_info``) and per-team statistics (``match_stats``) that
may be re-landed later with corrections; the newest landing wins. A clean result is a
match with a date, two different teams, and a newest statistics row for each side with goals.

Per-team windows (form, rest days) run over a team's own appearances, ordered by date; a
team plays at most a few matches a week, so each window partition stays calendar-bounded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.functions.parsing import season_of, utc_date
from touchline.operators.dedup import latest_per_key
from touchline.sources.raw import read_raw

MATCH_INFO_ORDER = ("file_modification_time", "date", "venue", "home_team", "away_team")
MATCH_STATS_ORDER = ("file_modification_time", "goals", "shots", "possession")
MATCH_INFO_COLUMNS = ("match_id", "home_team", "away_team", "venue", "date", "file_modification_time")
MATCH_STATS_COLUMNS = ("match_id", "team_id", "goals", "shots", "possession", "file_modification_time")


def match_info_latest(match_info: DataFrame) -> DataFrame:
    """One row per match id: the newest landing."""
    return latest_per_key(match_info, ["match_id"], MATCH_INFO_ORDER).select(*MATCH_INFO_COLUMNS)


FIXTURE_COLUMNS = ("date", "venue", "home_team", "away_team")


def fixture_versions(landings: DataFrame) -> DataFrame:
    """Every version of a match's teams, venue and date, with the time span in which it held.

    A landing equal to the one before continues its version. Of landings with the same time the
    greatest by ``FIXTURE_COLUMNS`` counts.
    """
    facts = F.max(F.struct(*FIXTURE_COLUMNS)).alias("facts")
    by_time = landings.groupBy("match_id", "file_modification_time").agg(facts)
    of_match = Window.partitionBy("match_id").orderBy("file_modification_time")
    changes = by_time.withColumn("before", F.lag("facts").over(of_match)).where("NOT facts <=> before")
    return changes.select(
        "match_id",
        F.row_number().over(of_match).alias("version"),
        "facts.home_team",
        "facts.away_team",
        "facts.venue",
        "facts.date",
        F.col("file_modification_time").alias("valid_from"),
        F.lead("file_modification_time").over(of_match).alias("valid_to"),
    )


def match_stats_latest(match_stats: DataFrame) -> DataFrame:
    """One row per (match id, team): the newest landing."""
    return latest_per_key(match_stats, ["match_id", "team_id"], MATCH_STATS_ORDER).select(*MATCH_STATS_COLUMNS)


def clean_matches(info_latest: DataFrame) -> DataFrame:
    """Matches with a date and two different, named teams."""
    return info_latest.where(
        F.col("date").isNotNull()
        & F.col("home_team").isNotNull()
        & F.col("away_team").isNotNull()
        & (F.col("home_team") != F.col("away_team"))
    )


def with_side_stats(matches: DataFrame, stats_latest: DataFrame, how: str = "left") -> DataFrame:
    """Attach each side's newest statistics row as ``home_*`` / ``away_*`` columns.

    Both joins are equi-joins on (match id, team name); the statistics side has one row per
    key, so no row is multiplied.
    """
    out = matches
    for side in ("home", "away"):
        s = stats_latest.select(
            F.col("match_id").alias(f"__{side}_mid"),
            F.col("team_id").alias(f"__{side}_team"),
            F.lit(True).alias(f"has_{side}_stats"),
            *[F.col(c).alias(f"{side}_{c}") for c in ("goals", "shots", "possession")],
        )
        out = out.join(
            s,
            (out["match_id"] == s[f"__{side}_mid"]) & (out[f"{side}_team"] == s[f"__{side}_team"]),
            how,
        ).drop(f"__{side}_mid", f"__{side}_team")
    return out.fillna(False, subset=["has_home_stats", "has_away_stats"])


def outcome(home_goals: Column, away_goals: Column) -> Column:
    return F.when(home_goals > away_goals, "H").when(home_goals < away_goals, "A").otherwise("D")


def results(match_info: DataFrame, match_stats: DataFrame) -> DataFrame:
    """Final score and outcome of every clean match with goals for both sides."""
    m = with_side_stats(clean_matches(match_info_latest(match_info)), match_stats_latest(match_stats), "inner")
    return m.where(F.col("home_goals").isNotNull() & F.col("away_goals").isNotNull()).select(
        "match_id",
        "date",
        "home_team",
        "away_team",
        "home_goals",
        "away_goals",
        outcome(F.col("home_goals"), F.col("away_goals")).alias("result"),
    )


def appearances(res: DataFrame) -> DataFrame:
    """Two rows per result, one per team, with goals for and against and points earned."""
    home = res.select(
        "match_id",
        "date",
        F.col("home_team").alias("team"),
        F.col("home_goals").alias("goals_for"),
        F.col("away_goals").alias("goals_against"),
        F.lit("home").alias("side"),
    )
    away = res.select(
        "match_id",
        "date",
        F.col("away_team").alias("team"),
        F.col("away_goals").alias("goals_for"),
        F.col("home_goals").alias("goals_against"),
        F.lit("away").alias("side"),
    )
    both = home.unionByName(away)
    return both.withColumn(
        "points",
        F.when(F.col("goals_for") > F.col("goals_against"), 3)
        .when(F.col("goals_for") == F.col("goals_against"), 1)
        .otherwise(0),
    )


def standings(res: DataFrame) -> DataFrame:
    """Season table per team: played, won, drawn, lost, goals and points."""
    a = appearances(res).withColumn("season", season_of("date"))
    won = (F.col("goals_for") > F.col("goals_against")).cast("int")
    drawn = (F.col("goals_for") == F.col("goals_against")).cast("int")
    lost = (F.col("goals_for") < F.col("goals_against")).cast("int")
    return a.groupBy("season", "team").agg(
        F.count("*").alias("played"),
        F.sum(won).cast("bigint").alias("won"),
        F.sum(drawn).cast("bigint").alias("drawn"),
        F.sum(lost).cast("bigint").alias("lost"),
        F.sum("goals_for").cast("bigint").alias("goals_for"),
        F.sum("goals_against").cast("bigint").alias("goals_against"),
        F.sum("points").cast("bigint").alias("points"),
    )


def _team_history() -> Window:
    return Window.partitionBy("team").orderBy("date", "match_id")


def form_last5(res: DataFrame) -> DataFrame:
    """Points from each team's previous five results, before every match."""
    w = _team_history().rowsBetween(-5, -1)
    a = appearances(res)
    return a.select(
        "match_id",
        "team",
        F.count("*").over(w).cast("int").alias("prior_matches"),
        F.coalesce(F.sum("points").over(w), F.lit(0)).cast("int").alias("prior_points"),
    )


def rest_days(res: DataFrame) -> DataFrame:
    """Days since each team's previous appearance."""
    a = appearances(res)
    prev = F.lag("date").over(_team_history())
    return a.select("match_id", "team", "date", F.datediff("date", prev).cast("int").alias("rest_days"))


def head_to_head(res: DataFrame) -> DataFrame:
    """Record of every unordered pair of teams, ``team_a`` the smaller name."""
    home_is_a = F.col("home_team") < F.col("away_team")
    ga = F.when(home_is_a, F.col("home_goals")).otherwise(F.col("away_goals"))
    gb = F.when(home_is_a, F.col("away_goals")).otherwise(F.col("home_goals"))
    p = res.select(
        F.least("home_team", "away_team").alias("team_a"),
        F.greatest("home_team", "away_team").alias("team_b"),
        ga.alias("ga"),
        gb.alias("gb"),
    )
    return p.groupBy("team_a", "team_b").agg(
        F.count("*").alias("matches"),
        F.sum((F.col("ga") > F.col("gb")).cast("int")).cast("bigint").alias("wins_a"),
        F.sum((F.col("ga") < F.col("gb")).cast("int")).cast("bigint").alias("wins_b"),
        F.sum((F.col("ga") == F.col("gb")).cast("int")).cast("bigint").alias("draws"),
        F.sum("ga").cast("bigint").alias("goals_a"),
        F.sum("gb").cast("bigint").alias("goals_b"),
    )


def venue_advantage(res: DataFrame, info_latest: DataFrame) -> DataFrame:
    """Home win rate and mean goal margin per venue."""
    v = res.join(info_latest.select("match_id", "venue"), "match_id").where(F.col("venue").isNotNull())
    return (
        v.groupBy("venue")
        .agg(
            F.count("*").alias("matches"),
            F.sum((F.col("result") == "H").cast("int")).cast("bigint").alias("home_wins"),
            F.sum((F.col("result") == "D").cast("int")).cast("bigint").alias("draws"),
            F.avg((F.col("home_goals") - F.col("away_goals")).cast("double")).alias("avg_goal_diff"),
        )
        .withColumn("home_win_rate", F.try_divide(F.col("home_wins"), F.col("matches")))
        .select("venue", "matches", "home_wins", "draws", "home_win_rate", "avg_goal_diff")
    )


def scorelines(res: DataFrame) -> DataFrame:
    """Frequency of each final score and its share of all results.

    The total is a scalar subquery over the same results, evaluated once.
    """
    counts = res.groupBy("home_goals", "away_goals").agg(F.count("*").alias("matches"))
    total = res.select(F.count("*")).scalar()
    return counts.withColumn("share", F.try_divide(F.col("matches").cast("double"), total))


def goal_rollup(res: DataFrame) -> DataFrame:
    """Goals per team and season, with season subtotals and a grand total (ROLLUP)."""
    a = appearances(res).withColumn("season", season_of("date"))
    return (
        a.rollup("season", "team")
        .agg(F.sum("goals_for").cast("bigint").alias("goals"), F.count("*").alias("matches"))
        .select("season", "team", "goals", "matches")
    )


def shot_conversion(info_latest: DataFrame, stats_latest: DataFrame) -> DataFrame:
    """Shots, goals and conversion per team and season over both sides' statistics rows."""
    m = clean_matches(info_latest)
    rows = []
    for side in ("home", "away"):
        rows.append(
            m.select("match_id", "date", F.col(f"{side}_team").alias("team"))
        )
    sides = rows[0].unionByName(rows[1])
    s = stats_latest.select("match_id", F.col("team_id").alias("team"), "goals", "shots")
    j = sides.join(s, ["match_id", "team"]).withColumn("season", season_of("date"))
    agg = j.groupBy("season", "team").agg(
        F.sum("shots").cast("bigint").alias("shots"), F.sum("goals").cast("bigint").alias("goals")
    )
    return agg.withColumn(
        "conversion", F.when(F.col("shots") != 0, F.try_divide(F.col("goals"), F.col("shots")))
    )


def possession_anomalies(info_latest: DataFrame, stats_latest: DataFrame) -> DataFrame:
    """Matches whose two possession figures do not add to 100 or leave 0..100."""
    m = with_side_stats(clean_matches(info_latest), stats_latest, "inner")
    hp, ap = F.col("home_possession"), F.col("away_possession")
    bad = ((hp + ap) != 100) | ~hp.between(0, 100) | ~ap.between(0, 100)
    return m.where(hp.isNotNull() & ap.isNotNull() & bad).select(
        "match_id", "home_possession", "away_possession", (hp + ap).alias("total")
    )


def stats_orphans(info: DataFrame, info_latest: DataFrame, stats_latest: DataFrame) -> DataFrame:
    """Statistics rows of no known match, or of a team not playing in that match."""
    ids = info.select("match_id").distinct().withColumn("__known", F.lit(True))
    teams = info_latest.select("match_id", "home_team", "away_team")
    s = stats_latest.select("match_id", "team_id").join(ids, "match_id", "left").join(teams, "match_id", "left")
    in_match = F.coalesce(
        (F.col("team_id") == F.col("home_team")) | (F.col("team_id") == F.col("away_team")), F.lit(False)
    )
    reason = F.when(F.col("__known").isNull(), F.lit("no_match")).when(~in_match, F.lit("no_team"))
    return s.select("match_id", "team_id", reason.alias("reason")).where(F.col("reason").isNotNull())


def missing_stats(info_latest: DataFrame, stats_latest: DataFrame) -> DataFrame:
    """Clean matches lacking the home or the away statistics row."""
    m = with_side_stats(clean_matches(info_latest), stats_latest, "left")
    return m.where(~F.col("has_home_stats") | ~F.col("has_away_stats")).select(
        "match_id", (~F.col("has_home_stats")).alias("missing_home"), (~F.col("has_away_stats")).alias("missing_away")
    )


def late_landings(match_info: DataFrame, days: int = 30) -> DataFrame:
    """Rows landed more than ``days`` days after the match (at 00:00 UTC of the match day)."""
    day_us = F.lit(86_400_000_000)
    match_start_us = F.unix_date("date").cast("bigint") * day_us
    late = F.unix_micros("file_modification_time") > match_start_us + F.lit(days) * day_us
    return match_info.where(F.col("date").isNotNull() & late).select(
        "match_id",
        "date",
        "file_modification_time",
        F.datediff(utc_date("file_modification_time"), F.col("date")).cast("int").alias("delay_days"),
    )


# Runners over the raw tables under ``source_dir``.


def _inputs(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_raw(spark, source_dir, "match_info"), read_raw(spark, source_dir, "match_stats")


def run_match_info_latest(spark: SparkSession, source_dir: str) -> DataFrame:
    return match_info_latest(read_raw(spark, source_dir, "match_info"))


def run_match_stats_latest(spark: SparkSession, source_dir: str) -> DataFrame:
    return match_stats_latest(read_raw(spark, source_dir, "match_stats"))


def run_match_results(spark: SparkSession, source_dir: str) -> DataFrame:
    return results(*_inputs(spark, source_dir))


def run_league_table(spark: SparkSession, source_dir: str) -> DataFrame:
    return standings(results(*_inputs(spark, source_dir)))


def run_team_form_last5(spark: SparkSession, source_dir: str) -> DataFrame:
    return form_last5(results(*_inputs(spark, source_dir)))


def run_team_rest_days(spark: SparkSession, source_dir: str) -> DataFrame:
    return rest_days(results(*_inputs(spark, source_dir)))


def run_head_to_head(spark: SparkSession, source_dir: str) -> DataFrame:
    return head_to_head(results(*_inputs(spark, source_dir)))


def run_home_advantage_by_venue(spark: SparkSession, source_dir: str) -> DataFrame:
    info, stats = _inputs(spark, source_dir)
    return venue_advantage(results(info, stats), match_info_latest(info))


def run_scoreline_frequency(spark: SparkSession, source_dir: str) -> DataFrame:
    return scorelines(results(*_inputs(spark, source_dir)))


def run_season_goal_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    return goal_rollup(results(*_inputs(spark, source_dir)))


def run_team_shot_conversion(spark: SparkSession, source_dir: str) -> DataFrame:
    info, stats = _inputs(spark, source_dir)
    return shot_conversion(match_info_latest(info), match_stats_latest(stats))


def run_possession_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    info, stats = _inputs(spark, source_dir)
    return possession_anomalies(match_info_latest(info), match_stats_latest(stats))


def run_match_stats_orphans(spark: SparkSession, source_dir: str) -> DataFrame:
    info, stats = _inputs(spark, source_dir)
    return stats_orphans(info, match_info_latest(info), match_stats_latest(stats))


def run_matches_missing_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    info, stats = _inputs(spark, source_dir)
    return missing_stats(match_info_latest(info), match_stats_latest(stats))
