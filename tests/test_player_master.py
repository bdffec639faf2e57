"""The player master and id redirects agree with plain versions built on the player clusters."""

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from touchline.plans import linking
from touchline.plans.players import normalize_all
from touchline.session import materialize
from touchline.sources.raw import read_providers


@pytest.fixture(scope="module")
def players(spark):
    return materialize(normalize_all(*read_providers(spark, f"{data_root()}/odd")))


@pytest.fixture(scope="module")
def cluster_of(players):
    return {(r[0], r[1]): (r[2], r[3]) for r in linking.clusters(players).collect()}


def test_player_master(players, cluster_of):
    groups = {}
    for r in players.where("provider_id IS NOT NULL").collect():
        groups.setdefault(cluster_of[r["provider"], r["provider_id"]], []).append(r)

    def first(rows, field):
        found = [(r["provider"], r["provider_id"], r[field]) for r in rows if r[field] is not None]
        return min(found)[2] if found else None

    expected = {}
    for key, rows in groups.items():
        ids = [sorted({r["provider_id"] for r in rows if r["provider"] == k}) for k in (1, 2, 3)]
        nickname = first([r for r in rows if r["provider"] == 2], "nickname")
        name = first(rows, "player_name") if nickname is None else nickname
        expected[key] = (*ids, name, *[first(rows, f) for f in ("date_of_birth", "gender", "country")])
    got = linking.player_master(players).collect()
    assert len(got) == len(expected)
    assert {(r[0], r[1]): tuple(r)[2:] for r in got} == expected


def test_redirects_lead_from_old_clusters_to_new_ones(players, cluster_of):
    old = {(r[2], r[3]) for r in linking.clusters(players.where(F.col("provider") < 3)).collect()}
    expected = {(*player, *cluster_of[player]) for player in old if cluster_of[player] != player}
    got = [tuple(r) for r in linking.id_redirects(players).collect()]
    assert len(got) == len(set(got)) and set(got) == expected and expected
