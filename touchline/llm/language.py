"""Language identification: multinomial naive Bayes over hashed character trigrams.

Texts are read as lower-case letters with everything else as a gap; each letter counts with its
two neighbours. Training counts trigrams per language over all labelled rows on the executors.
The log-probability matrix (languages x BUCKETS, a few hundred kilobytes each) is broadcast, and
each batch of texts is scored by looking up only the trigrams that occur in it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.words import small_batches, small_slices, text_bytes
from touchline.sources.raw import read_raw

BUCKETS = 1 << 16
#: Confidence grows with the text up to this many letters, so that long texts don't all score 1.
LETTERS = 100
UNDETERMINED = "und"


@cache
def _letters() -> np.ndarray:
    """Lower-case code of every letter; 0 for all other code points."""
    table = np.zeros(0x110000, np.uint32)
    for code in range(0x110000):
        char = chr(code)
        if char.isalpha():
            table[code] = ord(char.lower()[0])
    return table


def _trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of each letter's trigram, and where each text begins among them."""
    data, offsets = text_bytes(texts)
    heads = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[offsets]
    codes = _letters()[np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)]
    before, after = np.zeros_like(codes), np.zeros_like(codes)
    before[1:], after[:-1] = codes[:-1], codes[1:]
    inner = heads[(heads > 0) & (heads < len(codes))]
    before[inner], after[inner - 1] = 0, 0
    at = np.flatnonzero(codes)
    mixed = (before[at] * np.uint32(0x9E3779B1)) ^ (codes[at] * np.uint32(0x85EBCA77)) ^ (after[at] * np.uint32(0xC2B2AE3D))
    return (mixed * np.uint32(0x27D4EB2F)) >> np.uint32(16), np.searchsorted(at, heads)


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[str, np.ndarray] = {}
    for batch in small_batches(batches):
        buckets, first = _trigrams(batch.column("text"))
        langs = np.repeat(np.array(batch.column("lang").to_pylist(), object), np.diff(first))
        for lang in set(langs):
            totals[lang] = totals.get(lang, 0) + np.bincount(buckets[langs == lang], minlength=BUCKETS)
    for lang, counts in totals.items():
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(used), pa.string()), pa.array(used.astype(np.int32)), pa.array(counts[used])],
            names=["lang", "bucket", "n"],
        )


def train_language_model(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> tuple[list[str], np.ndarray]:
    """Languages in order and log P(trigram bucket | language), from every row with text and a language."""
    rows = labelled.select(F.col(text_col).cast("string").alias("text"), F.col(lang_col).cast("string").alias("lang"))
    counts = (
        rows.where("text IS NOT NULL AND lang IS NOT NULL")
        .mapInArrow(_counts, "lang string, bucket int, n bigint")
        .groupBy("lang", "bucket")
        .agg(F.sum("n").alias("n"))
        .toPandas()
    )
    langs = sorted(counts["lang"].unique())
    table = np.full((len(langs), BUCKETS), 0.5)
    table[np.searchsorted(langs, counts["lang"].to_numpy(str)) if langs else [], counts["bucket"].to_numpy(int)] += counts["n"]
    return langs, np.log(table / table.sum(1, keepdims=True)).astype(np.float32)


def language_detector(spark: SparkSession, langs: list[str], matrix: np.ndarray) -> Callable[[Column], Column]:
    """A column function text -> struct(lang_pred, score).

    `und` with score 0 stands for texts that are null or have no letter, and for a model that has
    seen no language. Equal likelihoods go to the first language in alphabetical order.
    """
    shared = spark.sparkContext.broadcast((langs, matrix))

    def score(texts: pa.Array) -> pa.Array:
        langs, matrix = shared.value
        best, sure = np.full(len(texts), UNDETERMINED, object), np.zeros(len(texts))
        for at, to in small_slices(texts) if langs else ():
            buckets, first = _trigrams(texts.slice(at, to - at))
            some = np.flatnonzero(np.diff(first))
            if not len(some):
                continue
            sums = np.stack([np.add.reduceat(row[buckets], first[some], dtype=np.float64) for row in matrix])
            letters = np.diff(first)[some]
            sums = (sums - sums.max(0)) * np.minimum(1, LETTERS / letters)
            best[at + some] = np.array(langs, object)[sums.argmax(0)]
            sure[at + some] = 1 / np.exp(sums).sum(0)
        return pa.StructArray.from_arrays([pa.array(best, pa.string()), pa.array(sure)], ["lang_pred", "score"])

    return F.arrow_udf(score, "lang_pred string, score double")


def fold(id_col: str, folds: int) -> Column:
    """Fold of a row by its id, the same in every run."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds


def detect_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language of every document, learned from the documents outside fold 2 of 4."""
    docs = read_raw(spark, source_dir, "documents")
    held_out = F.coalesce(fold("doc_id", 4) == 2, F.lit(False))
    detect = language_detector(spark, *train_language_model(docs.where(~held_out)))
    found = docs.select("doc_id", held_out.alias("held_out"), detect(F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", "found.lang_pred", "found.score")
