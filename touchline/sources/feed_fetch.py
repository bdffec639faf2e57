"""The rating feed as a Spark data source: one request per club, made on the executors.

``fetch_feed`` turns a DataFrame of keys into a DataFrame of responses
``(fetch_id, club_key, requested_at, status, body)``, the layout the landing job reads. It reads the
data source that ``feed_source`` defines, which can also be used by itself::

    spark.dataSource.register(feed_source(name="club_feed"))
    clubs = json.dumps([[1, "Ajax"], [2, "Porto"]])
    spark.read.format("club_feed").option("url", "http://host/{key}").option("requests", clubs).load()

Every partition asks for one group of clubs, so the number of groups bounds how many requests run at
once, and no response passes through Spark's driver. The transport is a plain function
``(url, timeout) -> (status, body)``, so callers can plug in their HTTP client or a stand-in. If it
raises an ``OSError``, as for a timeout or a refused connection, the response has a NULL status.

Each action on the result asks the feed again, so save the responses before using them.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Callable, Iterator
from urllib.parse import quote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from touchline.schemas import FEED_RESPONSE

Transport = Callable[[str, float], tuple[int, str]]

# Seconds to wait for one response.
DEFAULT_TIMEOUT = 100.0
# Clubs whose names go through Spark's driver at once; more are asked for in several reads.
CLUBS_AT_ONCE = 20_000


def http_get(url: str, timeout: float) -> tuple[int, str]:
    """GET with the standard library; HTTP errors come back as their status, not as exceptions."""
    import urllib.error
    import urllib.request

    try:
        with urllib.request.urlopen(url, timeout=timeout) as resp:
            return resp.status, resp.read().decode("utf-8", errors="replace")
    except urllib.error.HTTPError as err:
        return err.code, err.read().decode("utf-8", errors="replace")


class ClubGroup(InputPartition):
    """Requests of one task: pairs of fetch id and club key."""

    def __init__(self, requests: list[tuple[int | None, str]]) -> None:
        self.requests = requests


class FeedReader(DataSourceReader):
    def __init__(self, transport: Transport, url: str, requests: list, groups: int, timeout: float) -> None:
        self.transport, self.url, self.requests, self.groups, self.timeout = transport, url, requests, groups, timeout

    def partitions(self) -> list[ClubGroup]:
        groups = [self.requests[i :: self.groups] for i in range(self.groups)]
        return [ClubGroup(g) for g in groups if g] or [ClubGroup([])]

    def read(self, partition: ClubGroup) -> Iterator[tuple]:
        for fetch_id, key in partition.requests:
            at = dt.datetime.now(dt.timezone.utc)
            try:
                status, body = self.transport(self.url.format(key=quote(key, safe="")), self.timeout)
            except OSError:
                status, body = None, None
            yield fetch_id, key, at, status, body


def feed_source(transport: Transport = http_get, name: str = "club_feed") -> type[DataSource]:
    """A data source that asks through ``transport``.

    Options: ``url`` (contains ``{key}``), ``requests`` (JSON list of pairs of fetch id and club key),
    ``groups`` (partitions, 8 by default) and ``timeout`` in seconds.
    """
    called = name

    class FeedSource(DataSource):
        @classmethod
        def name(cls) -> str:
            return called

        def schema(self):
            return FEED_RESPONSE

        def reader(self, schema) -> FeedReader:
            get = self.options.get
            return FeedReader(
                transport, get("url"), json.loads(get("requests", "[]")), int(get("groups", "8")), float(get("timeout", DEFAULT_TIMEOUT))
            )

    return FeedSource


def fetch_feed(
    keys: DataFrame,
    url_template: str,
    *,
    key_col: str = "club_key",
    id_col: str = "fetch_id",
    transport: Transport = http_get,
    partitions: int = 8,
    timeout: float = DEFAULT_TIMEOUT,
) -> DataFrame:
    """One response row per key row; ``url_template`` contains ``{key}``. Rows without a key are left out."""
    spark = keys.sparkSession
    spark.dataSource.register(feed_source(transport))
    source = spark.read.format("club_feed").option("url", url_template).option("groups", partitions).option("timeout", timeout)
    wanted = keys.select(F.col(id_col).cast("bigint").alias("id"), F.col(key_col).cast("string").alias("key")).where("key IS NOT NULL")
    shares = max(1, -(-wanted.count() // CLUBS_AT_ONCE))
    responses = None
    for share in range(shares):
        asked = wanted.where(F.pmod(F.xxhash64("id", "key"), F.lit(shares)) == share).collect()
        part = source.option("requests", json.dumps([[r["id"], r["key"]] for r in asked])).load()
        responses = part if responses is None else responses.unionByName(part)
    return responses
