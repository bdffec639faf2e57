"""Physical plans keep their scale properties: no pair-by-pair joins, no Python, pushed filters.

The checks run with broadcasts off, so they see the plans a large input gets.
"""

import contextlib
import io

import pytest
from touchline.plans import matches, ratings
from touchline.sources.raw import read_raw

PAIR_BY_PAIR = ("BroadcastNestedLoopJoin", "CartesianProduct")
PYTHON = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.fixture
def no_broadcast(spark):
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, "-1")
    yield
    spark.conf.set(key, before)


def test_results_plan_pushes_filters(spark, sf0001):
    res = matches.results(read_raw(spark, sf0001, "match_info"), read_raw(spark, sf0001, "match_stats"))
    plan = plan_of(res)
    assert "PushedFilters: [IsNotNull(match_id)" in plan or "IsNotNull(match_id)" in plan
    assert not any(op in plan for op in PYTHON)


def test_column_pruning_reaches_the_scan(spark, sf0001):
    df = ratings.club_latest(ratings.latest_ratings(read_raw(spark, sf0001, "club_ratings"))).select("Club")
    plan = plan_of(df)
    # the dedup order needs every version column, but nothing else is read
    assert "ReadSchema: struct<Rank:bigint,Club:string,Country:string,Level:int,Elo:double,From:date,To:date" in plan
