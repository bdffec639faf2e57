"""Models agree with plain Python and numpy versions, and predict better than a constant."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from touchline.plans import models
from touchline.plans.matches import results
from touchline.plans.ratings import latest_ratings
from touchline.sources.raw import read_raw


@pytest.fixture(scope="module")
def res_small(spark, sf0001):
    return results(read_raw(spark, sf0001, "match_info"), read_raw(spark, sf0001, "match_stats"))


def test_elo_replay_matches_sequential_loop(res_small):
    rows = sorted(res_small.collect(), key=lambda r: (r["date"], r["match_id"]))
    rating, played = {}, {}
    for r in rows:
        h, a = r["home_team"], r["away_team"]
        rh, ra = rating.get(h, 1500.0), rating.get(a, 1500.0)
        e = 1 / (1 + 10 ** ((ra - rh) / 400))
        s = {"H": 1.0, "D": 0.5, "A": 0.0}[r["result"]]
        rating[h], rating[a] = rh + 20 * (s - e), ra - 20 * (s - e)
        played[h], played[a] = played.get(h, 0) + 1, played.get(a, 0) + 1
    got = {r["team"]: (r["elo"], r["matches"]) for r in models.elo_replay(res_small).collect()}
    assert set(got) == set(rating)
    for t in rating:
        assert math.isclose(got[t][0], rating[t], abs_tol=1e-9) and got[t][1] == played[t]


def test_massey_is_the_least_squares_optimum(res_small):
    rows = res_small.collect()
    teams = sorted({r["home_team"] for r in rows} | {r["away_team"] for r in rows})
    idx = {t: i for i, t in enumerate(teams)}
    n = len(teams)
    got = {r["team"]: (r["rating"], r["home_advantage"]) for r in models.massey(res_small).collect()}
    x = np.array([got[t][0] for t in teams] + [next(iter(got.values()))[1]])
    a = np.zeros((len(rows), n + 1))
    y = np.zeros(len(rows))
    for k, r in enumerate(rows):
        a[k, idx[r["home_team"]]] += 1
        a[k, idx[r["away_team"]]] -= 1
        a[k, n] = 1
        y[k] = r["home_goals"] - r["away_goals"]
    # optimality: the gradient of the squared error vanishes
    grad = a.T @ (a @ x - y)
    assert np.max(np.abs(grad)) < 1e-6
    assert len(got) == n


def test_models_beat_constant_baselines(spark, sf001):
    res = results(read_raw(spark, sf001, "match_info"), read_raw(spark, sf001, "match_stats"))
    ratings = latest_ratings(read_raw(spark, sf001, "club_ratings"))
    p = models.home_win_probability(res, ratings)
    base = res.where(F.col("date") < "2024-01-01").agg(F.avg((F.col("result") == "H").cast("double"))).first()[0]
    j = p.join(res, "match_id").withColumn("y", (F.col("result") == "H").cast("double"))
    mse, mse0 = j.agg(F.avg((F.col("p_home_win") - F.col("y")) ** 2), F.avg((F.lit(base) - F.col("y")) ** 2)).first()
    assert p.where(~F.col("p_home_win").between(0, 1)).count() == 0
    assert mse <= 0.95 * mse0

    g = models.expected_goals(res, ratings)
    train = res.where(F.col("date") < "2024-01-01")
    mu = train.agg(F.avg((F.col("home_goals") + F.col("away_goals")) / 2)).first()[0]
    y = res.select("match_id", F.lit("home").alias("side"), F.col("home_goals").alias("y")).unionByName(
        res.select("match_id", F.lit("away").alias("side"), F.col("away_goals").alias("y"))
    )
    jj = g.join(y, ["match_id", "side"])

    def dev(pred):
        return F.sum(2 * (F.when(F.col("y") > 0, F.col("y") * F.log(F.col("y") / pred)).otherwise(0) - (F.col("y") - pred)))

    d, d0 = jj.agg(dev(F.col("expected_goals")), dev(F.lit(mu))).first()
    assert g.where(F.col("expected_goals") <= 0).count() == 0
    assert d <= 0.97 * d0


def test_features_are_worked_out_once(spark, sf0001, res_small):
    ratings = latest_ratings(read_raw(spark, sf0001, "club_ratings"))
    for predicted in (models.home_win_probability(res_small, ratings), models.expected_goals(res_small, ratings)):
        # scoring reads saved features instead of joining and shuffling the feeds again
        plan = predicted._jdf.queryExecution().executedPlan().toString()
        assert "Join" not in plan and "Exchange" not in plan
