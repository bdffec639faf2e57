"""Hard negatives for contrastive training: rows of another label that score just below a positive.

An anchor's positives are the rows of its own label with the greatest inner products. For each, the
negatives are the best rows of other labels whose score lies within a window below the positive's.

Vectors are searched in blocks of bounded size, one cover tree each. Every vector gets one more
component that brings all to the same norm; then the largest inner product belongs to the nearest
vector, and a node's covering radius bounds the scores of all rows below it. The search opens nodes
from the highest bound down, for many anchors at once. It skips nodes that lie outside an anchor's
window or below what the anchor has already found, and computes exact scores in the leaves. Anchors
travel to the blocks in shares of bounded size, so neither side is ever held whole.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.llm.joins import saved

#: Vector components are rounded down to multiples of 1 / SCALE, so that scores are whole numbers.
SCALE = 256
POSITIVES, NEGATIVES = 5, 3
#: Percent of the positive's score that a negative must reach and may not exceed.
WINDOW = (50, 95)
#: Rows under one cover tree, children per node, and rows of a leaf.
BLOCK_ROWS, CHILDREN, LEAF_ROWS = 8192, 8, 64
#: Rows of a saved file of vectors, where there are enough to keep all cores busy.
ROWS_IN_FILE = 500_000
#: Anchors sent to all blocks at once, and questions searched together within a block.
ANCHORS_AT_ONCE, ASKED_TOGETHER = 50_000, 256
LOWEST = -(1 << 62)

RESULT = "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint"


@dataclass
class Node:
    """Rows near a centre; ``radius`` covers them all. Leaves have no children."""

    center: np.ndarray
    radius: float
    rows: np.ndarray
    children: list[Node]


class CoverTree:
    """Rows (ids, labels, whole-number vectors) under nodes whose covering radii shrink level by level."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        self.ids, self.labels, self.vectors = ids, labels, vectors
        squares = np.einsum("ij,ij->i", vectors, vectors)
        self.points = np.column_stack([vectors, np.sqrt(squares.max() - squares)])
        self.root = self._node(np.arange(len(ids)), self.points[0])

    def _distance(self, rows: np.ndarray, center: np.ndarray) -> np.ndarray:
        return np.linalg.norm(self.points[rows] - center, axis=1)

    def _node(self, rows: np.ndarray, center: np.ndarray) -> Node:
        """The farthest row from all centres so far becomes the next centre; each row joins its nearest."""
        nearest = self._distance(rows, center)
        radius, owner, centers = float(nearest.max()), np.zeros(len(rows), np.int64), [center]
        if len(rows) <= LEAF_ROWS or not radius > 0:
            return Node(center, radius, rows, [])
        while len(centers) < CHILDREN and nearest.max() > 0:
            centers.append(self.points[rows[nearest.argmax()]])
            distance = self._distance(rows, centers[-1])
            owner[distance < nearest] = len(centers) - 1
            nearest = np.minimum(nearest, distance)
        return Node(center, radius, rows, [self._node(rows[owner == i], c) for i, c in enumerate(centers)])

    def search(self, best: Best) -> None:
        """Add this tree's rows to what each question has found so far."""
        vectors = best.asked.vectors[best.asked.of]
        length, order, queue = np.linalg.norm(vectors, axis=1), count(), []

        def reach(node: Node, who: np.ndarray) -> None:
            middle = vectors[who] @ node.center[:-1]
            spread = length[who] * node.radius * (1 + 1e-9) + 1e-3  # more than rounding can take away
            inside = middle - spread <= best.asked.high[who]
            if inside.any():
                bound = (middle + spread)[inside]
                heapq.heappush(queue, (-bound.max(), next(order), node, who[inside], bound))

        reach(self.root, np.arange(len(length)))
        while queue:
            _, _, node, who, bound = heapq.heappop(queue)
            who = who[bound >= best.bar(who)]
            if len(who) and node.children:
                for child in node.children:
                    reach(child, who)
            elif len(who):
                scores = (vectors[who] @ self.vectors[node.rows].T).astype(np.int64)
                best.add(who, scores, self.ids[node.rows], self.labels[node.rows])


@dataclass
class Questions:
    """What to search for: the vector ``vectors[of]`` of each question, its anchor's id and label, and
    the least and greatest score that it accepts, from the anchor's own label or from others."""

    vectors: np.ndarray
    of: np.ndarray
    key: np.ndarray
    id: np.ndarray
    label: np.ndarray
    low: np.ndarray
    high: np.ndarray
    own_label: bool

    def part(self, at: slice) -> Questions:
        columns = (self.of, self.key, self.id, self.label, self.low, self.high)
        return Questions(self.vectors, *[c[at] for c in columns], self.own_label)


class Best:
    """The first ``size`` rows for each question, by score and then id."""

    def __init__(self, asked: Questions, size: int) -> None:
        self.asked, self.size = asked, size
        self.scores = np.full((len(asked.key), size), LOWEST)
        self.ids = np.full((len(asked.key), size), np.iinfo(np.int64).max)

    def bar(self, who: np.ndarray) -> np.ndarray:
        """The least score that still counts."""
        return np.maximum(self.asked.low[who], self.scores[who, -1])

    def add(self, who: np.ndarray, scores: np.ndarray, ids: np.ndarray, labels: np.ndarray) -> None:
        fits = (scores >= self.bar(who)[:, None]) & (scores <= self.asked.high[who, None])
        own = labels == self.asked.label[who, None]
        fits &= (own & (ids != self.asked.id[who, None])) if self.asked.own_label else ~own
        some = fits.any(1)
        who, scores, fits = who[some], scores[some], fits[some]
        scores = np.concatenate([self.scores[who], np.where(fits, scores, LOWEST)], 1)
        ids = np.concatenate([self.ids[who], np.broadcast_to(ids, fits.shape)], 1)
        first = np.lexsort((ids, -scores))[:, : self.size]
        self.scores[who], self.ids[who] = np.take_along_axis(scores, first, 1), np.take_along_axis(ids, first, 1)


def _matrix(column: pa.Array) -> np.ndarray:
    """Vectors of one length as rows of whole numbers."""
    return np.floor(SCALE * column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1))


def _searcher(shared: Broadcast[Questions], size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = shared.value
        found = [Best(asked.part(slice(at, at + ASKED_TOGETHER)), size) for at in range(0, len(asked.key), ASKED_TOGETHER)]
        for batch in batches:
            for at in range(0, len(batch), BLOCK_ROWS):
                rows = batch.slice(at, BLOCK_ROWS)
                tree = CoverTree(rows.column("id").to_numpy(), rows.column("label").to_numpy(), _matrix(rows.column("vector")))
                for best in found:
                    tree.search(best)
        for best in found:
            which, place = np.nonzero(best.scores > LOWEST)
            columns = (best.asked.key[which], best.ids[which, place], best.scores[which, place])
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["key", "id", "score"])

    return search


def _first_rows(vectors: DataFrame, asked: Questions, size: int) -> DataFrame:
    """The first ``size`` rows for each question: key, rank, id, score."""
    shared = vectors.sparkSession.sparkContext.broadcast(asked)
    found = vectors.select("id", "label", "vector").mapInArrow(_searcher(shared, size), "key bigint, id bigint, score bigint")
    rank = F.row_number().over(Window.partitionBy("key").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= size)


def whole_vectors(rows: DataFrame, anchor: Column, id_col: str, label_col: str, vector_col: str) -> DataFrame:
    """Save the rows that take part, near labels together: key (unique), id, label, anchor, vector of one length."""
    vector = F.col(vector_col).cast("array<double>")
    named = rows.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"), anchor.alias("anchor"), vector.alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    valid = named.where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull()).where(finite)
    rows_in, length = valid.agg(F.count("*"), F.max(F.size("vector"))).first()
    padded = F.concat("vector", F.array_repeat(F.lit(0.0), F.greatest(F.lit(length or 0), F.lit(1)) - F.size("vector")))
    cores = rows.sparkSession.sparkContext.defaultParallelism
    files = max(1, min(rows_in // BLOCK_ROWS, 2 * cores), rows_in // ROWS_IN_FILE)
    ordered = valid.withColumn("vector", padded).repartitionByRange(files, "label", "id")
    return saved(ordered.withColumn("key", F.monotonically_increasing_id()), "whole-vectors")


def hard_negatives(
    rows: DataFrame, anchor: Column, id_col: str = "vec_id", label_col: str = "label", vector_col: str = "embedding"
) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score, negative_score for every row where `anchor` holds.

    Each anchor has up to POSITIVES positives and each of these up to NEGATIVES negatives; equal scores
    go by the smaller id. Rows with a null id, label or vector, or a null or non-finite component, take
    no part. Shorter vectors count as if zeros followed. Rows that repeat an id are rows of their own,
    but none is a positive of an anchor with that id. Other columns are ignored. Scores are exact while
    they and the squares of the vectors' norms stay below 2 ** 53.
    """
    vectors = whole_vectors(rows, anchor, id_col, label_col, vector_col)
    anchors = vectors.where("anchor")
    shares = -(-anchors.count() // ANCHORS_AT_ONCE)
    results = rows.sparkSession.createDataFrame([], RESULT)
    for share in range(shares):
        asked = anchors.where(F.pmod(F.xxhash64("key"), F.lit(shares)) == share).toArrow().combine_chunks()
        if not len(asked):
            continue
        key, ids, labels = (asked.column(c).to_numpy() for c in ("key", "id", "label"))
        every = np.arange(len(key))
        matrix, no_limit = _matrix(asked.column("vector").combine_chunks()), np.full(len(key), -LOWEST)
        best = _first_rows(vectors, Questions(matrix, every, key, ids, labels, 1 - no_limit, no_limit, True), POSITIVES)
        positives = saved(best.withColumn("question", F.monotonically_increasing_id()), "positives")

        # a negative's score lies between two parts of the positive's, which no score below 0 allows
        found = positives.where("score >= 0").select("question", "key", "score").toArrow()
        question, anchor_key, score = (found.column(c).to_numpy() for c in ("question", "key", "score"))
        of = np.argsort(key)[np.searchsorted(key, anchor_key, sorter=np.argsort(key))]
        low, high = -(-WINDOW[0] * score // 100), WINDOW[1] * score // 100
        best = _first_rows(vectors, Questions(matrix, of, question, ids[of], labels[of], low, high, False), NEGATIVES)
        negatives = best.select(F.col("key").alias("question"), "rank", F.col("id").alias("negative_id"), F.col("score").alias("negative_score"))
        named = positives.select("question", "key", F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
        rows_of = anchors.select("key", F.col("id").alias("anchor_id"))
        results = results.unionByName(saved(negatives.join(named, "question").join(rows_of, "key").select(results.columns), "hard-negatives"))
    return results
