"""Match feed edge cases on small made-up rows."""

import datetime as dt

from touchline.plans.matches import late_landings, match_info_latest, results
from touchline.schemas import MATCH_INFO, MATCH_SUMMARY

D = dt.date


def _ts(*args):
    return dt.datetime(*args, tzinfo=dt.timezone.utc)


def test_newest_landing_wins_and_results_need_both_sides(spark):
    info = spark.createDataFrame(
        [
            (1, "A", "B", "Old", D(2024, 1, 1), _ts(2024, 1, 2)),
            (1, "A", "B", "New", D(2024, 1, 3), _ts(2024, 1, 5)),
            (2, "A", "A", "Same", D(2024, 1, 4), _ts(2024, 1, 5)),
            (3, "A", "B", "Half", D(2024, 1, 6), _ts(2024, 1, 7)),
        ],
        MATCH_INFO,
    )
    stats = spark.createDataFrame(
        [
            (1, "A", 2, 5, 50, _ts(2024, 1, 5)),
            (1, "A", 0, 5, 50, _ts(2024, 1, 4)),
            (1, "B", 2, 5, 50, _ts(2024, 1, 5)),
            (2, "A", 1, 5, 50, _ts(2024, 1, 5)),
            (3, "A", 1, 5, 50, _ts(2024, 1, 7)),
        ],
        MATCH_SUMMARY,
    )
    latest = {r["match_id"]: r["venue"] for r in match_info_latest(info).collect()}
    assert latest == {1: "New", 2: "Same", 3: "Half"}
    res = [tuple(r) for r in results(info, stats).collect()]
    assert res == [(1, D(2024, 1, 3), "A", "B", 2, 2, "D")]


def test_late_landings_use_utc_days(spark):
    info = spark.createDataFrame(
        [
            (1, "A", "B", "P", D(2024, 1, 1), _ts(2024, 1, 31, 0, 0, 1)),  # 30 days and a second
            (2, "A", "B", "P", D(2024, 1, 1), _ts(2024, 1, 31, 0, 0, 0)),  # exactly 30 days: not late
            (3, "A", "B", "P", None, _ts(2025, 1, 1)),
        ],
        MATCH_INFO,
    )
    got = [(r["match_id"], r["delay_days"]) for r in late_landings(info).collect()]
    assert got == [(1, 30)]
