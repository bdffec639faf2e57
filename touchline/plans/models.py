"""Rating and prediction models built from match results.

* ``elo_replay`` recomputes Elo ratings from results alone: every team starts at 1500 and
  each result moves both teams by ``K (S - E)`` in date order.
* ``massey`` fits least-squares team strengths to goal differences with one shared home
  advantage.
* ``home_win_probability`` (logistic regression) and ``expected_goals`` (Poisson regression)
  learn from results before a cutoff date and score the later ones, using only what was
  known before each match: the ratings in force the day before, and each team's previous
  five results.

Elo is a sequential fold: a result's update depends on every earlier result of both teams.
Results of different connected components of the team graph never interact, so each
component is replayed independently in its own task (``applyInPandas``); within one
component the replay is ordered, which is what the model means. Massey needs only per-team
and per-fixture sums: Spark aggregates them, each component's sparse system is solved in its
own task by conjugate gradients over the fixture list, and the shared home advantage, a one-dimensional least-squares problem
over all results, is finished with one more aggregate.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.operators.temporal import asof_join, date_range
from touchline.plans.linking import connected_components
from touchline.plans.matches import appearances, results
from touchline.plans.ratings import latest_ratings
from touchline.session import materialize
from touchline.sources.raw import read_raw

START_RATING = 1500.0
K_FACTOR = 20.0
SPLIT_DATE = dt.date(2024, 1, 1)


def team_components(res: DataFrame) -> DataFrame:
    """``team`` -> ``component`` (smallest team name of its connected component)."""
    edges = res.select(F.col("home_team").alias("a"), F.col("away_team").alias("b"))
    nodes = edges.select(F.col("a").alias("node")).unionByName(edges.select(F.col("b").alias("node"))).distinct()
    labels = connected_components(nodes, edges)
    return labels.select(F.col("node").alias("team"), F.col("label").alias("component"))


def elo_replay(res: DataFrame, start: float = START_RATING, k: float = K_FACTOR) -> DataFrame:
    """Final rating and number of results of every team, replaying results by (date, match_id)."""
    comp = team_components(res)
    tagged = res.join(comp.withColumnRenamed("team", "home_team"), "home_team").select(
        "component", "match_id", "date", "home_team", "away_team", "result"
    )

    def replay(pdf):
        import pandas as pd

        pdf = pdf.sort_values(["date", "match_id"], kind="mergesort")
        rating: dict[str, float] = {}
        played: dict[str, int] = {}
        score = {"H": 1.0, "D": 0.5, "A": 0.0}
        for h, a, r in zip(pdf["home_team"], pdf["away_team"], pdf["result"]):
            rh, ra = rating.get(h, start), rating.get(a, start)
            e = 1.0 / (1.0 + 10.0 ** ((ra - rh) / 400.0))
            delta = k * (score[r] - e)
            rating[h], rating[a] = rh + delta, ra - delta
            played[h] = played.get(h, 0) + 1
            played[a] = played.get(a, 0) + 1
        teams = sorted(rating)
        return pd.DataFrame(
            {"team": teams, "elo": [rating[t] for t in teams], "matches": [played[t] for t in teams]}
        )

    return tagged.groupBy("component").applyInPandas(replay, "team string, elo double, matches long")


def massey(res: DataFrame) -> DataFrame:
    """Team ratings (summing to zero per component) and the shared home advantage."""
    comp = team_components(res)
    r = res.select("home_team", "away_team", (F.col("home_goals") - F.col("away_goals")).cast("double").alias("gd"))
    r = r.join(comp.withColumnRenamed("team", "home_team"), "home_team")
    # Per-fixture counts and goal-difference sums: the normal equations of each component.
    pairs = r.groupBy("component", "home_team", "away_team").agg(F.count("*").alias("n"), F.sum("gd").alias("gd"))

    def solve(pdf):
        import numpy as np
        import pandas as pd

        teams = sorted(set(pdf["home_team"]) | set(pdf["away_team"]))
        idx = {t: i for i, t in enumerate(teams)}
        n = len(teams)
        hi = pdf["home_team"].map(idx).to_numpy()
        ai = pdf["away_team"].map(idx).to_numpy()
        w = pdf["n"].to_numpy(dtype=float)
        gd = pdf["gd"].to_numpy(dtype=float)

        def laplacian(x):
            # L x for the fixture graph, from the fixture list: memory grows with fixtures, not teams squared
            d = w * (x[hi] - x[ai])
            y = np.zeros(n)
            np.add.at(y, hi, d)
            np.add.at(y, ai, -d)
            return y

        def rhs(values):
            y = np.zeros(n)
            np.add.at(y, hi, values)
            np.add.at(y, ai, -values)
            return y

        def mean_zero_solution(b):
            # conjugate gradients on the mean-zero subspace; L is singular only along the ones vector
            x = np.zeros(n)
            r = b - b.mean()
            p = r.copy()
            rr = r @ r
            tol = 1e-26 * max(1.0, b @ b)
            for _ in range(10 * n + 10):
                if rr <= tol:
                    return x - x.mean()
                lp = laplacian(p)
                alpha = rr / (p @ lp)
                x += alpha * p
                r -= alpha * lp
                rr_new = r @ r
                p = r + (rr_new / rr) * p
                rr = rr_new
            # not converged in floating point: solve the bordered system exactly instead
            dense = np.zeros((n + 1, n + 1))
            for i in range(n):
                e = np.zeros(n)
                e[i] = 1.0
                dense[:n, i] = laplacian(e)
            dense[:n, n] = 1.0
            dense[n, :n] = 1.0
            return np.linalg.lstsq(dense, np.append(b, 0.0), rcond=None)[0][:n]

        u = mean_zero_solution(rhs(gd))
        v = mean_zero_solution(rhs(w))
        return pd.DataFrame({"team": teams, "u": u, "v": v})

    uv = pairs.groupBy("component").applyInPandas(solve, "team string, u double, v double")
    # Residual of a result is a + h c with a = u_h - u_a - gd and c = 1 - (v_h - v_a).
    hu = uv.select(F.col("team").alias("home_team"), F.col("u").alias("uh"), F.col("v").alias("vh"))
    au = uv.select(F.col("team").alias("away_team"), F.col("u").alias("ua"), F.col("v").alias("va"))
    terms = r.join(hu, "home_team").join(au, "away_team").select(
        (F.col("uh") - F.col("ua") - F.col("gd")).alias("a"), (1.0 - (F.col("vh") - F.col("va"))).alias("c")
    )
    # The home advantage is one number: collect it and apply it as a literal.
    h = terms.agg(F.try_divide(-F.sum(F.col("a") * F.col("c")), F.sum(F.col("c") * F.col("c"))).alias("h")).first()["h"]
    h = float(h) if h is not None else 0.0
    return uv.select("team", (F.col("u") - F.lit(h) * F.col("v")).alias("rating"), F.lit(h).alias("home_advantage"))


def pre_match_features(res: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per result: both sides' ratings in force the day before, and form over the five results before match day.

    Saved once, since training passes over them many times and scoring once more.
    """
    day_before = res.withColumn("__asof", F.date_sub("date", 1))
    clip = date_range(day_before, "__asof")
    out = day_before
    for side in ("home", "away"):
        hist = ratings.select(
            F.col("Club").alias(f"__{side}_club"), F.col("From").alias(f"__{side}_from"), F.col("Elo").alias(f"{side}_elo")
        )
        out = asof_join(
            out, hist, fact_key=f"{side}_team", fact_date="__asof", key=f"__{side}_club", start=f"__{side}_from", clip=clip
        ).drop(f"__{side}_club", f"__{side}_from")
    w = Window.partitionBy("team").orderBy("date", "match_id").rowsBetween(-5, -1)
    means = {"form": "points", "gf5": "goals_for", "ga5": "goals_against"}
    before = appearances(res).select(
        "match_id", "side", "team", "date", *[F.coalesce(F.avg(c).over(w), F.lit(1.3)).alias(name) for name, c in means.items()]
    )
    # a team's matches of one day all get the form of its first match that day
    day = Window.partitionBy("team", "date").orderBy("match_id")
    form = before.select("match_id", "side", *[F.first(name).over(day).alias(name) for name in means])
    for side in ("home", "away"):
        f = form.where(F.col("side") == side).select(
            "match_id", *[F.col(c).alias(f"{side}_{c}") for c in ("form", "gf5", "ga5")]
        )
        out = out.join(f, "match_id", "left")
    return materialize(out.withColumns(
        {
            "home_elo": F.coalesce("home_elo", F.lit(START_RATING)),
            "away_elo": F.coalesce("away_elo", F.lit(START_RATING)),
        }
    ).withColumn("elo_diff", F.col("home_elo") - F.col("away_elo")).drop("__asof"))


def home_win_probability(res: DataFrame, ratings: DataFrame, split: dt.date = SPLIT_DATE) -> DataFrame:
    """Train on results before ``split``; probability of a home win for every later result."""
    feats = pre_match_features(res, ratings).withColumn("label", (F.col("result") == "H").cast("double"))
    cols = ["elo_diff", "home_form", "away_form", "home_gf5", "away_gf5", "home_ga5", "away_ga5"]
    model = Pipeline(
        stages=[VectorAssembler(inputCols=cols, outputCol="features"), LogisticRegression(maxIter=100, regParam=0.001)]
    ).fit(feats.where(F.col("date") < F.lit(split)))
    scored = model.transform(feats.where(F.col("date") >= F.lit(split)))
    return scored.select("match_id", F.get(vector_to_array(F.col("probability")), 1).alias("p_home_win"))


def expected_goals(res: DataFrame, ratings: DataFrame, split: dt.date = SPLIT_DATE) -> DataFrame:
    """Poisson regression of each side's goals; expected goals for every side of later results."""
    feats = pre_match_features(res, ratings)
    sides = []
    for side, other in (("home", "away"), ("away", "home")):
        sides.append(
            feats.select(
                "match_id",
                "date",
                F.lit(side).alias("side"),
                F.lit(1.0 if side == "home" else 0.0).alias("is_home"),
                (F.col(f"{side}_elo") - F.col(f"{other}_elo")).alias("elo_edge"),
                F.col(f"{side}_gf5").alias("own_gf5"),
                F.col(f"{other}_ga5").alias("opp_ga5"),
                F.col(f"{side}_goals").cast("double").alias("label"),
            )
        )
    rows = sides[0].unionByName(sides[1])
    cols = ["is_home", "elo_edge", "own_gf5", "opp_ga5"]
    model = Pipeline(
        stages=[
            VectorAssembler(inputCols=cols, outputCol="features"),
            GeneralizedLinearRegression(family="poisson", link="log", maxIter=50, regParam=0.001),
        ]
    ).fit(rows.where(F.col("date") < F.lit(split)))
    scored = model.transform(rows.where(F.col("date") >= F.lit(split)))
    return scored.select("match_id", "side", F.col("prediction").alias("expected_goals"))


# Runners.


def _results(spark: SparkSession, source_dir: str) -> DataFrame:
    return results(read_raw(spark, source_dir, "match_info"), read_raw(spark, source_dir, "match_stats"))


def run_elo_from_results(spark: SparkSession, source_dir: str) -> DataFrame:
    return elo_replay(_results(spark, source_dir))


def run_massey_ratings(spark: SparkSession, source_dir: str) -> DataFrame:
    return massey(_results(spark, source_dir))


def run_home_win_model(spark: SparkSession, source_dir: str) -> DataFrame:
    ratings = latest_ratings(read_raw(spark, source_dir, "club_ratings"))
    return home_win_probability(_results(spark, source_dir), ratings)


def run_goal_count_model(spark: SparkSession, source_dir: str) -> DataFrame:
    ratings = latest_ratings(read_raw(spark, source_dir, "club_ratings"))
    return expected_goals(_results(spark, source_dir), ratings)
