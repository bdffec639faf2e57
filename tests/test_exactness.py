"""Results that must not depend on NULLs, block sizes, earlier runs, white space or match order."""

import datetime as dt
import random
import re
import uuid

import pytest
from pyspark.sql import functions as F

from touchline.functions.similarity import names_similar
from touchline.operators.linkage import candidate_pairs, record_id, similar_pairs_across
from touchline.plans import feed, linking, models
from touchline.session import job_folder
from touchline.sources.tables import Layers

from .conftest import sf_dir


def _rows(df):
    return sorted(map(str, df.collect()))


def test_records_that_differ_in_which_column_is_null_get_different_ids(spark):
    people = spark.createDataFrame([("Ana", None), (None, "Ana"), ("Ana", None)], "first string, last string")
    assert people.select(record_id("first", "last").alias("id")).distinct().count() == 2


@pytest.mark.parametrize("small_block", [0, 64])
def test_both_pair_routes_return_each_pair_once(spark, small_block):
    # made-up names; one record is repeated
    rows = [(1, 1, "ana lima", "d"), (1, 1, "ana lima", "d"), (2, 7, "ana lima", "d"), (2, 8, "bo chen", "d")]
    records = spark.createDataFrame(rows, "source int, id long, name string, block string")
    pairs = similar_pairs_across(records, source="source", id_col="id", name="name", block="block", small_block=small_block)
    assert [(r["left_id"], r["right_id"]) for r in pairs.collect()] == [(1, 7)]


def test_crowded_date_is_dealt_over_a_grid_and_filtered_before_comparing(spark):
    # made-up names of two sources, all with one birth date
    draw = random.Random(7)
    name = lambda: "".join(draw.choices("aaeeiioulnrstmdkgbcpvzhjy ", k=draw.randint(5, 16)))
    rows = [(1 + i % 2, i, name(), "1900-01-01") for i in range(3000)]
    records = spark.createDataFrame(rows, "source int, id long, name string, dob string")
    columns = {"source": "source", "id_col": "id", "name": "name", "block": "dob"}
    left, right = records.where("source = 1").alias("l"), records.where("source = 2").alias("r")
    every = left.join(right, "dob").where(names_similar("l.name", "r.name")).select("l.id", "r.id")
    found = similar_pairs_across(records, **columns).select("left_id", "right_id")
    assert _rows(found.toDF("a", "b")) == _rows(every.toDF("a", "b"))
    candidates = candidate_pairs(records, **columns, grid_names=500)
    assert candidates.count() < 1500 * 1500 / 4
    assert candidates.count() == candidate_pairs(records, **columns, grid_names=3000).count()


def test_pairs_are_compared_where_they_meet_and_never_shuffled(spark):
    # made-up names, 300 with each birth date
    draw = random.Random(3)
    rows = [(1 + i % 3, i, "".join(draw.choices("aeioulnrst ", k=10)), f"1990-01-0{1 + i // 300}") for i in range(900)]
    records = spark.createDataFrame(rows, "source int, id long, name string, dob string")
    found = similar_pairs_across(records, source="source", id_col="id", name="name", block="dob")
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    above_the_join = plan[: plan.index("Join Inner")]
    assert "Aggregate" not in above_the_join and "levenshtein" in plan
    assert found.count() == found.distinct().count() > 0


def test_linked_sets_are_formed_in_place_and_once(spark, monkeypatch):
    # made-up players; provider 3's record links to both others
    schema = "provider_id long, player_name string, date_of_birth date"
    blank = [F.lit(None).cast("string").alias(c) for c in ("first_name", "last_name", "gender", "country", "nickname", "nationality")]
    lists = [
        spark.createDataFrame([(k, name, dt.date(1990, 1, 1))], schema).select("*", *blank, F.lit(None).cast("int").alias("jersey_number"))
        for k, name in ((1, "ana lima"), (2, "ana limas"), (3, "ana lima"))
    ]
    saved = []
    monkeypatch.setattr(linking, "materialize", lambda df: saved.append(df) or df.checkpoint())
    sets = linking.blend_records(*[p.select(*linking.EXTRA_FIELDS) for p in lists]).collect()
    assert [(r["r1"]["provider_id"], r["r2"]["provider_id"], r["r3"]["provider_id"], r["n"]) for r in sets] == [(1, 2, 3, 1)]
    plan = saved[-1]._jdf.queryExecution().optimizedPlan().toString()
    assert not re.search(r"Aggregate \[id1#\d+, id2#\d+, id3#\d+\]", plan)


@pytest.mark.parametrize("job", [ linking.run_entity_crosswalk])
def test_runs_on_two_folders_do_not_mix(spark, job):
    first = job(spark, sf_dir("0.001"))
    before = _rows(first)
    job(spark, sf_dir("0.01")).count()
    assert _rows(first) == before
    assert _rows(job(spark, sf_dir("0.001"))) == before


def test_a_table_is_not_silently_taken_from_another_folder(spark):
    name = f"elsewhere_{uuid.uuid4().hex[:8]}"
    schema = spark.range(1).schema
    for k, expected in enumerate((None, ValueError)):
        layers = Layers(spark, job_folder(spark, f"place{k}"), name, name)
        layers.create_databases()
        if expected:
            with pytest.raises(expected):
                layers.create_table(name, "t", schema)
        else:
            layers.create_table(name, "t", schema)
            layers.create_table(name, "t", schema)


def test_landed_fields_keep_their_spaces_and_every_success_has_a_file(spark):
    head = "Rank,Club,Country,Level,Elo,From,To"
    # made-up responses: a name with spaces at both ends, and a body with only a header
    bodies = [(1, 200, f"{head}\nNone, Trail FC ,ENG,1,1500.5,2024-01-01,2024-02-01\n"), (2, 200, head + "\n"), (3, 404, "not found")]
    responses = spark.createDataFrame(
        [(i, "TrailFC", dt.datetime(2024, 1, 1), status, body) for i, status, body in bodies],
        "fetch_id long, club_key string, requested_at timestamp, status int, body string",
    )
    folder = job_folder(spark, "landing-test")
    feed.land_feed(spark, responses, folder)
    back = feed.read_landing(spark, f"{folder}/landing")
    assert [(r["fetch_id"], r["Club"]) for r in back.collect()] == [(1, " Trail FC ")]
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", "*.csv").load(f"{folder}/landing")
    assert files.select(F.regexp_extract("path", r"fetch_id=(\d+)", 1)).distinct().count() == 2


def test_form_ignores_results_of_the_same_day(spark):
    day = dt.date(2024, 3, 1)
    # made-up results: A plays twice on one day
    rows = [(1, day - dt.timedelta(7), "A", "B", 3, 0), (2, day, "A", "C", 0, 1), (3, day, "A", "D", 2, 2)]
    results = spark.createDataFrame(rows, "match_id long, date date, home_team string, away_team string, home_goals int, away_goals int")
    ratings = spark.createDataFrame([("A", dt.date(2020, 1, 1), 1500.0)], "Club string, From date, Elo double")
    form = {r["match_id"]: (r["home_form"], r["home_gf5"]) for r in models.pre_match_features(results, ratings).collect()}
    assert form[2] == form[3] == (3.0, 3.0)
