"""The linking jobs agree with plain nested-loop versions of the same rules."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tests.brute import blend_rows, levenshtein, score
from tests.compare import assert_same_rows, rows_of_spark
from tests.conftest import data_root
from touchline.operators.linkage import similar_pairs
from touchline.plans import linking
from touchline.plans.players import normalize
from touchline.sources.raw import read_providers


def _records(df):
    return [r.asDict() for r in df.collect()]


def _hash_ids(spark, pairs):
    """Global ids for (name, dob) pairs, computed with Spark's own hash function."""
    schema = T.StructType([T.StructField("name", T.StringType()), T.StructField("dob", T.DateType())])
    df = spark.createDataFrame(pairs, schema).select(F.hash("name", "dob").cast("bigint").alias("h"))
    return [r["h"] for r in df.collect()]


def _expected_crosswalk(spark, p1, p2, p3):
    rows = blend_rows(p1, p2, p3)
    firsts = []
    for a, b, c in rows:
        recs = [r for r in (a, b, c) if r is not None]
        firsts.append(
            (
                next((r["player_name"] for r in recs if r["player_name"] is not None), None),
                next((r["date_of_birth"] for r in recs if r["date_of_birth"] is not None), None),
            )
        )
    ids = _hash_ids(spark, firsts) if firsts else []
    out = []
    for (a, b, c), gid in zip(rows, ids):
        name = next(
            (v for v in ((b or {}).get("nickname"), (a or {}).get("player_name"), (b or {}).get("player_name"),
                         (c or {}).get("player_name")) if v is not None),
            None,
        )
        dob = next((r["date_of_birth"] for r in (a, b, c) if r is not None and r["date_of_birth"] is not None), None)
        out.append((gid, name, dob, (a or {}).get("provider_id"), (b or {}).get("provider_id"), (c or {}).get("provider_id")))
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_crosswalk_matches_nested_loop_version(spark, folder):
    raw = read_providers(spark, f"{data_root()}/{folder}")
    p = [_records(normalize(df, k)) for k, df in zip((1, 2, 3), raw)]
    expected = _expected_crosswalk(spark, *p)
    actual = rows_of_spark(linking.crosswalk(*raw))
    assert_same_rows(actual, expected, f"crosswalk {folder}")


def test_blend_structs_and_ids(spark, sf0001):
    raw = read_providers(spark, sf0001)
    blend = linking.blend(*raw)
    cw = linking.crosswalk(*raw)
    assert blend.count() == cw.count()
    # an absent provider is a struct of NULLs, not a NULL struct
    assert blend.where(F.col("provider_3").isNull()).count() == 0
    ids = blend.select(
        "global_player_id",
        F.col("provider_1.provider_id").alias("a"),
        F.col("provider_2.provider_id").alias("b"),
        F.col("provider_3.provider_id").alias("c"),
    )
    assert_same_rows(
        rows_of_spark(ids),
        rows_of_spark(cw.select("global_player_id", "provider_id1", "provider_id2", "provider_id3")),
        "blend ids",
    )


# The names below are made up for the test.
EDGE_NAMES = [
    ("abcd", "abxy"),  # score exactly 0.5: no link
    ("abcde", "abcxy"),  # 0.6: link
    ("ANNA", "anna"),  # case counts
    ("", ""),  # two empty names never link
    ("café", "cafe"),  # accents count once per character: 0.75
    ("Peter Gulacsi", "Peter Gulasci"),
    ("Lucas Alexandre Galdino de Azevedo", "Lucas Galdino de Azevedo"),
    ("a", "a"),
    ("a", "b"),
    ("ab", "ba"),
    ("aaaaaa", "aaaabb"),
    ("aaaabb", "aabbbb"),
    ("\U0001F600ab", "\U0001F600ac"),  # a character outside the BMP counts once
    ("\U0001F600\U0001F600x", "\U0001F600yx"),
]


@pytest.mark.parametrize(
    "small_block,alphabet,longest",
    [(0, "aabbcdeé ", 9), (1_000_000, "aabbcdeé ", 9), (0, "abcdefghijklmnopqrstuvwxyzåöüß -", 30)],
)
def test_similar_pairs_equals_all_pairs_check(spark, small_block, alphabet, longest):
    rng = random.Random(7)

    def word():
        return "".join(rng.choice(alphabet) for _ in range(rng.randint(0, longest)))

    def variant(w):
        # a near copy: a few random edits, so that linked pairs exist for long names too
        chars = list(w)
        for _ in range(rng.randint(0, max(1, len(chars) // 3))):
            op = rng.random()
            pos = rng.randint(0, len(chars))
            if op < 0.4 and chars:
                chars[min(pos, len(chars) - 1)] = rng.choice(alphabet)
            elif op < 0.7:
                chars.insert(pos, rng.choice(alphabet))
            elif chars:
                del chars[min(pos, len(chars) - 1)]
        return "".join(chars)

    base = [word() for _ in range(150)]
    left = [f"{x}" for x, _ in EDGE_NAMES] + base
    right = [f"{y}" for _, y in EDGE_NAMES] + [variant(w) if rng.random() < 0.6 else word() for w in base]
    left.append(None)
    day = dt.date(1990, 1, 1)
    schema = T.StructType(
        [T.StructField("id", T.IntegerType()), T.StructField("name", T.StringType()), T.StructField("dob", T.DateType())]
    )
    ldf = spark.createDataFrame([(i, n, day if i % 9 else None) for i, n in enumerate(left)], schema)
    rdf = spark.createDataFrame([(i, n, day) for i, n in enumerate(right)], schema)
    got = similar_pairs(ldf, rdf, left_id="id", right_id="id", left_name="name", right_name="name",
                        left_block="dob", right_block="dob", small_block=small_block)
    got = got.toDF("l", "r", "score")
    expected = []
    for i, a in enumerate(left):
        if i % 9 == 0:
            continue
        for j, b in enumerate(right):
            s = score(a, b)
            if s is not None and s > 0.5:
                expected.append((i, j, s))
    assert_same_rows(rows_of_spark(got), expected, "similar_pairs")
    assert levenshtein("café", "cafe") == 1


@pytest.mark.parametrize("levels", [0, 1, 4])
def test_expand_copies_repeats_rows_exactly(spark, levels):
    df = spark.createDataFrame([("a", 1), ("b", 3), ("c", 5000), ("d", 40_000)], "k string, n long")
    out = linking.expand_copies(df, chunk=16, levels=levels)
    got = {r["k"]: r["count"] for r in out.groupBy("k").count().collect()}
    assert got == {"a": 1, "b": 3, "c": 5000, "d": 40_000}


def test_components_save_only_what_is_still_apart(spark, monkeypatch):
    groups = 40
    nodes = spark.range(3 * groups).select(F.col("id").alias("node"))
    edges = spark.range(groups).selectExpr("explode(array(struct(3*id a, 3*id+1 b), struct(3*id+1 a, 3*id+2 b), struct(3*id+2 a, 3*id b))) e").select("e.*")
    saved = []

    def save(df):
        out = df.checkpoint()
        saved.append(out.count())
        return out

    monkeypatch.setattr(linking, "materialize", save)
    labels = {r["node"]: r["label"] for r in linking.connected_components(nodes, edges).collect()}
    assert labels == {n: n - n % 3 for n in range(3 * groups)}
    assert sum(saved) == 5 * groups  # two of a group's three edges, which connect it, and the result


def test_components_of_a_long_chain(spark):
    nodes = spark.range(60).select(F.col("id").alias("node"))
    edges = spark.range(49).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    labels = {r["node"]: r["label"] for r in linking.connected_components(nodes, edges).collect()}
    assert labels == {n: 0 if n < 50 else n for n in range(60)}


@pytest.mark.parametrize("few", [0, 200_000])
@pytest.mark.parametrize("node", ["id", "concat('club ', lpad(id, 3, '0'))", "struct(id % 2 AS provider, id AS number)"])
def test_components_of_any_nodes_and_size(spark, monkeypatch, few, node):
    monkeypatch.setattr(linking, "LINKS_AT_ONCE", few)  # 0: all links are merged in rounds
    ids = spark.range(90)
    nodes = ids.selectExpr(f"{node} AS node")
    earlier = ids.where("id < 71").selectExpr("id + 9 AS later", f"{node} AS b")
    edges = ids.where("id >= 9 AND id < 80").selectExpr("id AS later", f"{node} AS a").join(earlier, "later")
    got = {r["node"]: r["label"] for r in linking.connected_components(nodes, edges).collect()}
    in_order = [r["node"] for r in ids.selectExpr("id", f"{node} AS node").orderBy("id").collect()]
    groups = {}
    for i, n in enumerate(in_order):
        groups.setdefault(i % 9 if i < 80 else i, []).append(n)
    assert got == {n: min(group) for group in groups.values() for n in group}
