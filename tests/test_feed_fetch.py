"""Fetching runs on the executors through a pluggable transport (no network in tests)."""

from pyspark.sql import functions as F

from touchline.plans import feed
from touchline.sources import feed_fetch
from touchline.sources.feed_fetch import fetch_feed


def fake_transport(url: str, timeout: float):
    """Made-up responses for the test: one club answers with two lines, one is missing."""
    key = url.rsplit("/", 1)[-1]
    if key == "Missing":
        return 404, "Not Found"
    return 200, f"Rank,Club,Country,Level,Elo,From,To\nNone,{key},ALD,1,1500.5,2020-01-01,2020-06-30\n"


def test_fetch_then_land(spark):
    keys = spark.createDataFrame([(1, "Alpha"), (2, "Missing"), (3, "Beta")], "fetch_id long, club_key string")
    responses = fetch_feed(keys, "http://feed.invalid/{key}", transport=fake_transport, partitions=2)
    got = {r["fetch_id"]: r["status"] for r in responses.collect()}
    assert got == {1: 200, 2: 404, 3: 200}
    lines = feed.parsed_lines(feed.payload_lines(responses))
    rows = sorted((r["fetch_id"], r["Club"], r["Elo"]) for r in lines.collect())
    assert rows == [(1, "Alpha", 1500.5), (3, "Beta", 1500.5)]
    assert feed.feed_errors(responses).select("fetch_id").collect()[0][0] == 2
    assert responses.where(F.col("requested_at").isNull()).count() == 0


def test_unanswered_and_odd_requests(spark, tmp_path, monkeypatch):
    """Made-up clubs: each is asked once, names are escaped, and a request without an answer has no status."""
    monkeypatch.setattr(feed_fetch, "CLUBS_AT_ONCE", 3)
    log = str(tmp_path)

    def transport(url: str, timeout: float):
        import uuid

        with open(f"{log}/{uuid.uuid4().hex}", "w", encoding="utf-8") as file:
            file.write(url)
        if "late" in url:
            raise TimeoutError
        return 200, url

    names = ["a/b", "é&c", "late", "x", "y", "z", "1?2"]
    keys = spark.createDataFrame([*enumerate(names), (None, "no id"), (99, None)], "fetch_id long, club_key string")
    got = {r.club_key: (r.fetch_id, r.status, r.body) for r in fetch_feed(keys, "f/{key}", transport=transport, timeout=1).collect()}
    urls = [p.read_text(encoding="utf-8") for p in tmp_path.iterdir()]
    assert len(urls) == len(set(urls)) == len(got) == 8
    assert got["late"] == (2, None, None) and got["a/b"] == (0, 200, "f/a%2Fb") and got["no id"][0] is None
    assert fetch_feed(keys.limit(0), "f/{key}", transport=transport).count() == 0


def test_clubs_never_asked(spark, tmp_path):
    """Made-up teams: spaces do not matter, case does, and failed requests count as asked."""
    info = spark.createDataFrame([("FC A", "B"), ("FCA", None), ("  ", "b"), ("C D", "B")], "home_team string, away_team string")
    asked = spark.createDataFrame([("B", 500), (None, 200)], "club_key string, status int")
    due = feed.clubs_never_asked(info, asked)
    assert sorted(r.club_key for r in due.collect()) == ["CD", "FCA", "b"]

    def fetch(due):
        return due.selectExpr("club_key", "cast(hash(club_key) AS bigint) AS fetch_id", "404 AS status", "'x' AS body")

    assert feed.land_new_clubs(info, asked, fetch, str(tmp_path)).count() == 0
    assert spark.read.parquet(f"{tmp_path}/errors").count() == 3
