"""Hard negatives against a search of all pairs, on small made-up vectors with odd rows."""

import math
import random

import pytest
from pyspark.sql import functions as F

from touchline.llm import hard_negatives as mining

SCHEMA = "vec_id long, embedding array<float>, label int, id string, key int, anchor string, vector string"


def plain_search(rows):
    found = []
    usable = [
        (i, [math.floor(256 * x) for x in v], label)
        for i, v, label, *_ in rows
        if None not in (i, v, label) and all(x is not None and math.isfinite(x) for x in v)
    ]
    for anchor, vector, label in usable:
        if anchor % 10:
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, v, strict=False)), i, other) for i, v, other in usable)
        positives = [(-s, i) for s, i, other in scored if other == label and i != anchor][:5]
        for score, positive in positives:
            fits = [(-s, i) for s, i, other in scored if other != label and 50 * score <= -100 * s <= 95 * score][:3]
            found += [(anchor, positive, rank, i, score, s) for rank, (s, i) in enumerate(fits, 1)]
    return sorted(found)


def vectors(seed, n, dims, labels):
    """Made-up vectors near a few centres, on a coarse grid so that scores tie, with copies and opposite ones."""
    rng = random.Random(seed)
    centers = [[rng.randint(-4, 4) / 4 for _ in range(dims)] for _ in range(4)]
    rows = []
    for i in range(n):
        v = [x + rng.randint(-2, 2) / 8 for x in rng.choice(centers)]
        rows.append((i, rows[-1][1] if i % 9 == 8 else v, rng.randrange(labels), "x", i, "y", "z"))
    return rows


@pytest.mark.parametrize("dims, labels", [(3, 2), (16, 5)])
def test_equals_a_search_of_all_pairs(spark, monkeypatch, dims, labels):
    monkeypatch.setattr(mining, "ANCHORS_AT_ONCE", 30)
    rows = vectors(dims, 700, dims, labels)
    odd = [
        (700, None, 1), (701, [None] * dims, 1), (710, [float("nan")] * dims, 1), (720, [float("inf")] * dims, 0),
        (730, rows[4][1], None), (None, rows[4][1], 1), (740, [0.0] * dims, 1), (750, [1.0], 1), (760, [], 1), (770, rows[4][1], 99),
    ]
    rows += [(*r, None, None, None, None) for r in odd]
    found = mining.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == plain_search(rows)


def test_no_rows_no_anchors_and_repeated_ids(spark):
    rows = vectors(1, 40, 4, 2)
    df = spark.createDataFrame(rows, SCHEMA)
    every_tenth = F.col("vec_id") % 10 == 0
    assert mining.hard_negatives(df.limit(0), every_tenth).count() == 0
    assert mining.hard_negatives(df, F.col("vec_id") < 0).count() == 0
    once = mining.hard_negatives(df, F.col("vec_id") == 10).select("anchor_id", "rank")
    twice = mining.hard_negatives(df.unionByName(df.where("vec_id = 10")), F.col("vec_id") == 10).select("anchor_id", "rank")
    assert twice.count() == 2 * once.count()


def test_the_tree_covers_its_rows_and_skips_most_of_them():
    import numpy as np

    rng = np.random.default_rng(2)
    centers = rng.normal(size=(40, 8)) * 3000
    points = np.floor(centers[rng.integers(0, 40, 4000)] + rng.normal(size=(4000, 8)) * 50)
    tree = mining.CoverTree(np.arange(4000), np.zeros(4000, np.int64), points)
    nodes, leaves = [tree.root], 0
    while nodes:
        node = nodes.pop()
        assert np.linalg.norm(tree.points[node.rows] - node.center, axis=1).max() <= node.radius + 1e-6
        assert not node.children or sorted(np.concatenate([c.rows for c in node.children])) == sorted(node.rows)
        leaves += not node.children
        nodes += node.children
    one = np.zeros(1, np.int64)
    asked = mining.Questions(points[:1], one, one, one, one, one + mining.LOWEST + 1, one - mining.LOWEST, True)
    best, opened = mining.Best(asked, 5), []
    add = best.add
    best.add = lambda *found: (opened.append(1), add(*found))
    tree.search(best)
    assert best.ids[0].tolist() == (1 + np.lexsort((np.arange(1, 4000), -(points[1:] @ points[0]))))[:5].tolist()
    assert len(opened) < leaves / 4
