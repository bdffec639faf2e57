"""Blend edge cases on small made-up provider records."""

import datetime as dt

import pytest

from touchline.plans import linking
from touchline.schemas import PLAYER, PLAYER_EXTRA

DOB = dt.date(1990, 5, 6)


def _p(spark, rows, extra=True):
    """Made-up provider rows: (provider_id, player_name, date_of_birth[, nickname])."""
    if extra:
        data = []
        for r in rows:
            nickname = r[3] if len(r) > 3 else None
            data.append((r[0], r[1], None, None, r[2], "male", "X", nickname, None, "X"))
        return spark.createDataFrame(data, PLAYER_EXTRA)
    data = [(i, n, None, None, d, "male", "X") for i, n, d in rows]
    return spark.createDataFrame(data, PLAYER)


def _crosswalk(spark, p1, p2, p3):
    recs = linking.blend_records(_p(spark, p1), _p(spark, p2), _p(spark, p3, extra=False))
    rows = linking.crosswalk_view(recs).collect()
    return sorted((tuple(r[1:]) for r in rows), key=repr), rows


@pytest.mark.parametrize(
    "a,b,rows",
    [
        ("abcd", "abxy", 2),  # score exactly 0.5 does not link
        ("abcde", "abcxy", 1),  # 0.6 links
        ("ANNA", "anna", 2),
        ("", "", 2),
        (None, "anna", 2),
        ("café", "cafe", 1),
    ],
)
def test_pairs_of_providers_1_and_2(spark, a, b, rows):
    got, _ = _crosswalk(spark, [(1, a, DOB)], [(2, b, DOB)], [])
    assert len(got) == rows


def test_same_name_without_birth_dates_stays_apart_with_one_id(spark):
    _, rows = _crosswalk(spark, [(1, "marta", None)], [(2, "marta", None)], [])
    assert len(rows) == 2
    assert rows[0]["global_player_id"] == rows[1]["global_player_id"]


def test_one_record_linking_two_spellings(spark):
    _, rows = _crosswalk(spark, [(1, "marta", DOB)], [(2, "marta", DOB), (3, "marty", DOB)], [])
    assert len(rows) == 2
    assert {r["provider_id2"] for r in rows} == {2, 3}
    assert len({r["global_player_id"] for r in rows}) == 1


def test_provider_3_links_through_provider_2(spark):
    got, _ = _crosswalk(spark, [(1, "aaaaaa", DOB)], [(2, "aaaabb", DOB)], [(3, "aabbbb", DOB)])
    assert [(r[2], r[3], r[4]) for r in got] == [(1, 2, 3)]


def test_provider_3_links_to_two_rows(spark):
    got, _ = _crosswalk(spark, [(1, "aaaaaa", DOB)], [(2, "aabbbb", DOB)], [(3, "aaaabb", DOB)])
    assert sorted(((r[2], r[3], r[4]) for r in got), key=repr) == sorted([(1, None, 3), (None, 2, 3)], key=repr)


def test_display_name_prefers_provider_2_nickname(spark):
    _, rows = _crosswalk(spark, [(1, "Peter Gulacsi", DOB, "Pete")], [(2, "Peter Gulacsi", DOB, "Gula")], [])
    assert [r["name"] for r in rows] == ["Gula"]
    _, rows = _crosswalk(spark, [(1, "Peter Gulacsi", DOB, "Pete")], [], [])
    assert [r["name"] for r in rows] == ["Peter Gulacsi"]


def test_repeated_records_multiply(spark):
    got, _ = _crosswalk(spark, [(1, "anna", DOB), (1, "anna", DOB)], [(2, "anna", DOB)] * 3, [])
    assert len(got) == 6
