"""Toxicity scores from the nearest labelled examples by exact TF-IDF cosine.

Examples are a bounded sample of labelled documents, EXAMPLES of each label. The terms that set
the two labels apart form the vocabulary; over it, every example is a unit vector of TF-IDF
weights in an inverted index whose posting lists are cut into blocks of BLOCK examples, each with
the largest weight of every term. For a text, blocks are visited in order of the best cosine they
could hold and the search stops when no block left can beat the NEIGHBOURS found, so the nearest
examples are exact. Their votes, weighted by closeness and by how many labelled documents an
example stands for, give the score; their ids are its evidence.
"""

from __future__ import annotations

from collections.abc import Callable
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.joins import saved
from touchline.llm.language import fold
from touchline.llm.words import small_slices, split_words
from touchline.sources.raw import read_raw

#: Labelled documents used per label; fewer if there are fewer.
EXAMPLES = 2000
NEIGHBOURS = 25
BLOCK = 64
#: A term enters the vocabulary if it occurs in this share of one label's examples ...
TERM_SHARE = 0.03
#: ... and goes with that label so clearly that among all terms no more than this many would by chance.
CHANCE_TERMS = 1.0
MAX_TERMS = 5000

_BREAKS = np.array([code < 128 and not chr(code).isalnum() for code in range(256)])


def _terms(texts: pa.Array) -> pa.Array:
    """Distinct terms of each text (runs of letters and digits, A-Z in lower case) as hashes."""
    lists = []
    for at, to in small_slices(texts):
        words = split_words(texts.slice(at, to - at), fold_case=True, breaks=_BREAKS)
        for a, b in zip(words.first[:-1], words.first[1:], strict=True):
            lists.append(np.unique(words.hash[a:b]).view(np.int64))
    return pa.array(lists, pa.list_(pa.int64()))


class Index:
    """Block-max inverted index over the examples' unit vectors."""

    def __init__(self, vocabulary: np.ndarray, idf: np.ndarray, ids: np.ndarray, toxic: np.ndarray, stands_for: np.ndarray, vectors: np.ndarray) -> None:
        order = np.lexsort((vectors > 0).T) if vectors.size else np.arange(len(ids))
        self.vocabulary, self.idf, vectors = vocabulary, idf, vectors[order]
        self.ids, self.toxic, self.stands_for = ids[order], toxic[order].astype(float), stands_for[order]
        self.blocks = -(-len(ids) // BLOCK)
        self.postings, self.weights, self.cuts = [], [], []
        self.most = np.zeros((len(vocabulary), self.blocks))
        for t in range(len(vocabulary)):
            docs = np.flatnonzero(vectors[:, t])
            self.postings.append(docs)
            self.weights.append(vectors[docs, t])
            self.cuts.append(np.searchsorted(docs, np.arange(self.blocks + 1) * BLOCK))
            np.maximum.at(self.most[t], docs // BLOCK, vectors[docs, t])
        none = ~vectors.any(1) if len(ids) else np.zeros(0, bool)
        total = self.stands_for.sum()
        self.prior = float((self.stands_for * self.toxic).sum() / total) if total else 0.0
        self.without = float(((self.stands_for * self.toxic)[none].sum() + self.prior) / (self.stands_for[none].sum() + 1))

    def nearest(self, terms: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The NEIGHBOURS closest examples and their cosines; ties go to the earlier example."""
        bound = weights @ self.most[terms]
        best, cosines = np.zeros(0, np.int64), np.zeros(0)
        for block in np.argsort(-bound, kind="stable"):
            if bound[block] <= 0 or (len(best) == NEIGHBOURS and bound[block] < cosines[-1]):
                break
            sums = np.zeros(BLOCK)
            for t, w in zip(terms, weights, strict=True):
                part = slice(*self.cuts[t][block : block + 2])
                sums[self.postings[t][part] - block * BLOCK] += w * self.weights[t][part]
            hit = np.flatnonzero(sums)
            best, cosines = np.append(best, hit + block * BLOCK), np.append(cosines, sums[hit])
            order = np.lexsort((best, -cosines))[:NEIGHBOURS]
            best, cosines = best[order], cosines[order]
        return best, cosines

    def vector(self, terms: np.ndarray, counts: np.ndarray) -> np.ndarray:
        weights = (1 + np.log(counts)) * self.idf[terms]
        return weights / np.sqrt((weights**2).sum())

    def score(self, terms: np.ndarray, counts: np.ndarray) -> tuple[float, list[int]]:
        best, cosines = self.nearest(terms, self.vector(terms, counts))
        votes = self.stands_for[best] / (1.05 - cosines)
        one = self.stands_for.mean()  # a single vote for the overall share keeps scores off 0 and 1
        return float(((votes * self.toxic[best]).sum() + one * self.prior) / (votes.sum() + one)), self.ids[best].tolist()


def _vocabulary_counts(texts: pa.Array, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, term and count of every vocabulary term that occurs."""
    words = split_words(texts, fold_case=True, breaks=_BREAKS)
    if not len(vocabulary):
        return (np.zeros(0, np.int64),) * 3
    coarse = np.zeros(1 << 16, bool)
    coarse[vocabulary >> np.uint64(48)] = True
    maybe = np.flatnonzero(coarse[words.hash >> np.uint64(48)])
    term = np.minimum(np.searchsorted(vocabulary, words.hash[maybe]), len(vocabulary) - 1)
    known = vocabulary[term] == words.hash[maybe]
    text = np.searchsorted(words.first, maybe[known], "right") - 1
    keys, counts = np.unique(text * len(vocabulary) + term[known], return_counts=True)
    return keys // len(vocabulary), keys % len(vocabulary), counts


def build_index(labelled: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> Index:
    """Index of examples drawn from `labels` (id, 0/1) whose texts are in `labelled`."""
    picks, stands_for = None, {}
    usable = labels.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("int").alias("toxic")).where("id IS NOT NULL AND toxic IN (0, 1)")
    sizes = {r["toxic"]: r["count"] for r in usable.groupBy("toxic").count().collect()}
    for label in (0, 1):
        part = usable.where(F.col("toxic") == label).orderBy(F.xxhash64("id"), "id").limit(EXAMPLES)
        stands_for[label] = max(1.0, sizes.get(label, 0) / EXAMPLES)
        picks = part if picks is None else picks.unionByName(part)
    texts = labelled.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    examples = saved(texts.join(F.broadcast(picks.dropDuplicates(["id"])), "id"), "labelled-examples")

    share = examples.groupBy("toxic").count().collect()
    n = {0: 0, 1: 0} | {r["toxic"]: r["count"] for r in share}
    terms = examples.select("toxic", F.explode(F.arrow_udf(_terms, "array<bigint>")("text")).alias("term"))
    # with continuity correction, so that rare terms are not overrated
    found = terms.groupBy("term").agg(F.count_if(F.col("toxic") == 1).alias("a"), F.count_if(F.col("toxic") == 0).alias("b"))
    all_n, tested = n[0] + n[1], max(1, found.count())
    least = NormalDist().inv_cdf(1 - CHANCE_TERMS / tested / 2) ** 2
    chi2 = F.expr(f"{all_n}D * power(greatest(abs(a * {n[0]}D - b * {n[1]}D) - {all_n / 2}D, 0), 2) / ({max(n[0], 1)}D * {max(n[1], 1)}D * (a + b) * greatest({all_n} - a - b, 1))")
    chosen = (
        found.where((F.col("a") >= TERM_SHARE * n[1]) | (F.col("b") >= TERM_SHARE * n[0]))
        .withColumn("chi2", chi2)
        .where(F.col("chi2") >= least)
        .orderBy(F.desc("chi2"), "term")
        .limit(MAX_TERMS)
        .collect()
    )
    frequency = {np.int64(r["term"]).view(np.uint64): r["a"] + r["b"] for r in chosen}
    vocabulary = np.array(sorted(frequency), np.uint64)
    idf = np.array([np.log(1 + all_n / frequency[t]) for t in vocabulary])

    def counts(batches):
        for batch in batches:
            text, term, count = _vocabulary_counts(batch.column("text"), vocabulary)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(text)), pa.array(term.astype(np.int64)), pa.array(count.astype(np.int64))], names=["id", "term", "n"]
            )

    ids = examples.select("id", "toxic").distinct().orderBy("id").collect()
    place = {r["id"]: k for k, r in enumerate(ids)}
    vectors = np.zeros((len(ids), len(vocabulary)))
    for r in examples.select("id", "text").mapInArrow(counts, "id bigint, term bigint, n bigint").toLocalIterator():
        vectors[place[r["id"]], r["term"]] = (1 + np.log(r["n"])) * idf[r["term"]]
    norm = np.sqrt((vectors**2).sum(1, keepdims=True))
    vectors /= np.where(norm > 0, norm, 1)
    toxic = np.array([r["toxic"] for r in ids], int)
    return Index(vocabulary, idf, np.array([r["id"] for r in ids], np.int64), toxic, np.array([stands_for[t] for t in toxic]), vectors)


def toxicity_scorer(spark: SparkSession, index: Index) -> Callable[[Column], Column]:
    """A column function text -> struct(score, evidence): 0 to 1, and ids of the nearest examples.

    Texts without a vocabulary term, null and empty ones included, get the share of toxic
    documents among examples that have none either, and no evidence.
    """
    shared = spark.sparkContext.broadcast(index)

    def scores(texts: pa.Array) -> pa.Array:
        index, known = shared.value, {}
        score, evidence = np.full(len(texts), index.without), [[] for _ in range(len(texts))]
        for at, to in small_slices(texts):
            text, term, count = _vocabulary_counts(texts.slice(at, to - at), index.vocabulary)
            cuts = np.flatnonzero(np.diff(text, prepend=-1, append=-1)) if len(text) else []
            for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                key = term[a:b].tobytes() + count[a:b].tobytes()
                if key not in known:
                    known[key] = index.score(term[a:b], count[a:b])
                score[at + text[a]], evidence[at + text[a]] = known[key]
        return pa.StructArray.from_arrays([pa.array(score), pa.array(evidence, pa.list_(pa.int64()))], ["score", "evidence"])

    return F.arrow_udf(scores, "score double, evidence array<bigint>")


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document, learned from labels outside fold 0 of 5."""
    docs, labels = (read_raw(spark, source_dir, name) for name in ("documents", "labels"))
    score = toxicity_scorer(spark, build_index(docs, labels.where(fold("doc_id", 5) != 0)))
    found = docs.select("doc_id", F.coalesce(fold("doc_id", 5) == 0, F.lit(False)).alias("held_out"), score("text").alias("found"))
    return found.select("doc_id", "held_out", "found.score", (F.col("found.score") >= 0.5).cast("int").alias("predicted"), "found.evidence")
