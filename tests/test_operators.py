"""Unit tests of the building blocks: parsing, similarity, contracts, dedup, joins, files, tables."""

import datetime as dt
import os
import random
import uuid

import pytest
from pyspark.sql import types as T

from tests.compare import assert_same_rows, rows_of_spark
from touchline.functions.parsing import lenient_int, lenient_long, strict_date
from touchline.functions.similarity import name_similarity, names_similar
from touchline.operators.contract import SchemaMismatch, conform
from touchline.operators.dedup import latest_per_key, version_rank
from touchline.session import job_folder
from touchline.sources.tables import Layers, insert_overwrite, save_as_table


def _one_col(spark, values):
    return spark.createDataFrame([(v,) for v in values], "v string")


def test_lenient_parsing(spark):
    ids = ["12", " 12 ", "+5", "-7", "x", "ID-3", "99999999999999999999", "", None, "1.0"]
    got = [r[0] for r in _one_col(spark, ids).select(lenient_long("v")).collect()]
    assert got == [12, 12, 5, -7, None, None, None, None, None, None]
    jerseys = ["7", "07", "7.0", "7.9", "-0.5", ".5", "", "abc", "3000000000", None, "7."]
    got = [r[0] for r in _one_col(spark, jerseys).select(lenient_int("v")).collect()]
    assert got == [7, 7, 7, 7, 0, 0, None, None, None, None, 7]
    dates = ["2021-02-28", "2021-02-30", "2021-2-3", "1988/08/13", "2020-02-29", "", None]
    got = [r[0] for r in _one_col(spark, dates).select(strict_date("v")).collect()]
    assert got == [dt.date(2021, 2, 28), None, None, None, dt.date(2020, 2, 29), None, None]


# The names below are made up for the test.
@pytest.mark.parametrize(
    "a,b,score,linked",
    [
        ("abcd", "abxy", 0.5, False),
        ("abcde", "abcxy", 0.6, True),
        ("ANNA", "anna", 0.0, False),
        ("café", "cafe", 0.75, True),
        ("", "", None, None),
        (None, "x", None, None),
    ],
)
def test_name_similarity(spark, a, b, score, linked):
    df = spark.createDataFrame([(a, b)], "a string, b string")
    s, l = df.select(name_similarity("a", "b"), names_similar("a", "b")).first()
    assert s == score
    assert (l or None) == (linked or None)


def test_conform_names_the_bad_fields(spark):
    declared = T.StructType(
        [
            T.StructField("id", T.LongType()),
            T.StructField("p", T.StructType([T.StructField("name", T.StringType()), T.StructField("n", T.IntegerType())])),
        ]
    )
    ok = spark.createDataFrame([(1, ("a", 2))], declared)
    assert conform(ok.select("p", "id"), declared).columns == ["id", "p"]
    bad = spark.createDataFrame([("1", ("a", "2"), 3)], "id string, p struct<name:string,n:string>, extra int")
    with pytest.raises(SchemaMismatch) as err:
        conform(bad, declared, "t")
    problems = {(p.column_name, p.problem) for p in err.value.problems}
    assert problems == {("id", "mistyped"), ("p.n", "mistyped"), ("extra", "extra")}
    missing = spark.createDataFrame([(1,)], "id long")
    with pytest.raises(SchemaMismatch, match="p: missing"):
        conform(missing, declared)


def test_latest_per_key_and_version_rank(spark):
    rows = [
        ("A", 1, 10, "f1"),
        ("A", 1, 20, "f0"),
        ("A", 1, 20, "f2"),
        ("A", None, 5, "f1"),
        ("A", None, 6, None),
        ("B", 2, None, "f9"),
        ("B", 2, 1, "f0"),
    ]
    df = spark.createDataFrame(rows, "k string, d int, t int, f string")
    got = rows_of_spark(latest_per_key(df, ["k", "d"], ["t", "f"]))
    assert_same_rows(got, [("A", 1, 20, "f2"), ("A", None, 6, None), ("B", 2, 1, "f0")], "latest")
    ranks = {(r["k"], r["d"], r["t"], r["f"]): r["version"] for r in version_rank(df, ["k", "d"], ["t", "f"]).collect()}
    assert ranks[("B", 2, None, "f9")] == 2 and ranks[("A", 1, 10, "f1")] == 3


def _random_intervals(rng, keys, n):
    out = []
    for i in range(n):
        lo = dt.date(2015, 1, 1) + dt.timedelta(days=rng.randint(0, 3000))
        hi = None if rng.random() < 0.05 else lo + dt.timedelta(days=rng.randint(0, 400))
        out.append((rng.choice(keys), lo, hi, float(i)))
    return out


def test_layers_and_writes_by_name(spark):
    root = job_folder(spark, "tables-test")
    suffix = uuid.uuid4().hex[:6]
    layers = Layers(spark, root, f"b_{suffix}", f"s_{suffix}")
    layers.create_all()
    target = layers.bronze_table("raw_match_summary")
    df = spark.createDataFrame(
        [(dt.datetime(2024, 1, 1, 12), 3, 9, 55, "Team", 7)],
        "file_modification_time timestamp, goals int, shots int, possession int, team_id string, match_id long",
    )
    insert_overwrite(df, target)
    row = spark.table(target).first()
    assert (row["match_id"], row["team_id"], row["goals"]) == (7, "Team", 3)
    save_as_table(spark.table(target), f"s_{suffix}.copy_of_stats")
    assert spark.table(f"s_{suffix}.copy_of_stats").count() == 1
    assert os.path.isabs(root.replace("file:", ""))


def test_latest_per_key_ignores_partitioning(spark):
    rng = random.Random(11)
    rows = [
        (rng.choice(["a", "b", None]), rng.choice([1, 2, None]), rng.choice([1, 2, 3, None]), rng.choice(["x", "y", None]))
        for _ in range(400)
    ]
    df = spark.createDataFrame(rows, "k string, d int, t int, f string")
    results = []
    for parts in (1, 3, 17):
        out = latest_per_key(df.repartition(parts), ["k", "d"], ["t", "f"])
        results.append(sorted(rows_of_spark(out), key=repr))
    assert results[0] == results[1] == results[2]
    # the winner is the greatest (t, f) with NULLs lowest
    for k, d, t, f in results[0]:
        group = [(r[2], r[3]) for r in rows if r[0] == k and r[1] == d]
        key = lambda v: ((v[0] is not None, v[0] or 0), (v[1] is not None, v[1] or ""))
        assert max(group, key=key) == (t, f)
