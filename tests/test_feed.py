"""Feed landing and quarantine agree with a line-by-line Python parse of the same bodies."""

import pytest
from pyspark.sql import functions as F

from tests.brute import feed_rows, malformed
from tests.compare import assert_same_rows, rows_of_spark
from tests.conftest import data_root
from touchline.plans import feed
from touchline.session import job_folder
from touchline.sources.raw import read_raw


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_feed_landing_and_quarantine(spark, folder):
    responses = read_raw(spark, f"{data_root()}/{folder}", "rating_feed")
    plain = [r.asDict() for r in responses.collect()]
    out = job_folder(spark, "feed-test")
    landed, errors = feed.land_feed(spark, responses, out)
    assert_same_rows(rows_of_spark(landed), feed_rows(plain), "landed")
    # the files read back give the same rows
    assert_same_rows(rows_of_spark(feed.read_landing(spark, f"{out}/landing")), feed_rows(plain), "read back")
    expected_errors = sorted(r["fetch_id"] for r in plain if r["status"] != 200 or not r["body"])
    assert sorted(r["fetch_id"] for r in errors.collect()) == expected_errors
    q = feed.malformed_lines(feed.payload_lines(responses))
    assert_same_rows(rows_of_spark(q), malformed(plain), "quarantine")


def test_one_file_per_response(spark, sf0001):
    responses = read_raw(spark, sf0001, "rating_feed")
    out = job_folder(spark, "feed-files")
    feed.land_feed(spark, responses, out)
    files = spark.read.text(f"{out}/landing").select(F.input_file_name().alias("f"), "fetch_id").distinct()
    per = files.groupBy("fetch_id").count().collect()
    assert per and all(r["count"] == 1 for r in per)
