"""Permanent player ids on made-up provider records whose links change between runs."""

import pytest

from touchline.plans import player_ids
from touchline.session import job_folder
from touchline.sources.tables import Layers

# made-up people: names that are alike only within a pair of letters
NAMES = {"a": "Anna Berg", "b": "Bruno Cato", "c": "Carla Dahl", "d": "Dario Egel"}


@pytest.fixture
def register(spark):
    layers = Layers.of_run(spark, job_folder(spark, "player-ids"))

    def run(*records):
        rows = [(p, i, NAMES.get(n, n), born) for p, i, n, born in records]
        df = spark.createDataFrame(rows, "provider int, provider_id long, player_name string, born string")
        df = df.selectExpr("provider", "provider_id", "player_name", "cast(born AS date) AS date_of_birth")
        return {(r.provider, r.provider_id): r.player_id for r in player_ids.register_players(df, layers).collect()}

    return run


def test_ids_stay_and_are_never_given_twice(register):
    first = [(1, 10, "a", "1990-01-01"), (2, 20, "a", "1990-01-01"), (1, 11, "b", "1991-01-01"), (2, 21, "c", "1992-01-01"), (1, 12, None, None)]
    ids = register(*first)
    assert sorted(set(ids.values())) == [1, 2, 3, 4] and ids[1, 10] == ids[2, 20]
    assert register(*first) == ids

    # provider 3 joins two players through a second birth date, and brings one new player
    joined = [(3, 30, "b", "1991-01-01"), (3, 30, "c", "1992-01-01"), (3, 31, "d", "1993-01-01")]
    later = register(*first, *joined)
    kept = min(ids[1, 11], ids[2, 21])
    assert later[1, 11] == later[2, 21] == later[3, 30] == kept
    assert later[3, 31] == 5 and later[1, 10] == ids[1, 10] and later[1, 12] == ids[1, 12]

    # without provider 3 the players are two again: one keeps the id, the other gets a new one, also
    # if the list is shorter than before; the ids of records that are gone stay taken
    split = register(*first[:4])
    assert sorted([split[1, 11], split[2, 21]]) == [kept, 6] and split[3, 31] == 5 and split[1, 12] == ids[1, 12]


def test_numbers_have_no_gaps(spark):
    rows = spark.range(0, 1000, 1, 7).where("id % 3 > 0 AND id > 200")
    got = player_ids.numbered(rows, 10, "n").collect()
    assert sorted(r.n for r in got) == list(range(11, 11 + len(got)))
    assert player_ids.numbered(rows.limit(0), 10, "n").count() == 0


def test_a_run_saves_records_and_new_players_once(register, monkeypatch):
    saved = []

    def save(df):
        out = df.checkpoint()
        saved.append(out.count())
        return out

    monkeypatch.setattr(player_ids, "materialize", save)
    records = [(1, 10, "a", "1990-01-01"), (2, 20, "a", "1990-01-01"), (1, 11, "b", "1991-01-01")]
    register(*records)
    assert sum(saved) == 3 + 2
    register(*records)
    assert sum(saved) == 3 + 2 + 3
