"""From raw documents to packed training sequences, one saved table per stage.

Each stage takes all documents that the one before it kept and returns them with the columns of
`documents`; the last returns the packed pieces with their token ids.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.decontaminate import benchmark_passages
from touchline.llm.joins import broadcast_if_small, saved
from touchline.llm.language import UNDETERMINED, language_detector, train_language_model
from touchline.llm.near_duplicates import near_duplicates
from touchline.llm.packing import pack_documents, read_tokenizer
from touchline.llm.secret_scan import redact_secrets
from touchline.sources.raw import read_raw

#: Documents whose best language gets less than this have no language that the model knows.
LANGUAGE_SCORE = 0.5
#: Documents that share this part of their passages, in percent, teach a model the same text again.
DUPLICATE_PERCENT = 80
ROW = "row_of_stage"


def identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that the labelled documents teach."""
    detect = language_detector(spark, *train_language_model(docs))
    found = docs.select(F.struct("*").alias("doc"), detect(F.col("text").cast("string")).alias("found"))
    known = (F.col("found.lang_pred") != UNDETERMINED) & (F.col("found.score") >= LANGUAGE_SCORE)
    return found.where(known).select("doc.*")


def with_row_keys(docs: DataFrame) -> DataFrame:
    """`docs` with the column ROW, a number of each row's own: doc_id where no row lacks or repeats one."""
    if docs.groupBy("doc_id").count().where("doc_id IS NULL OR count > 1").isEmpty():
        return docs.withColumn(ROW, F.col("doc_id"))
    return saved(docs.withColumn(ROW, F.monotonically_increasing_id()), "keyed-documents")


def without_rows(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """`docs` as given by `with_row_keys`, without the rows that `dropped` names and without their keys."""
    return docs.join(broadcast_if_small(saved(dropped.select(ROW), "dropped-rows")), ROW, "left_anti").drop(ROW)


def deduplicated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    docs = with_row_keys(docs)
    return without_rows(docs, near_duplicates(docs, ROW, percent=DUPLICATE_PERCENT).where("NOT kept"))


def decontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    docs = with_row_keys(docs)
    return without_rows(docs, benchmark_passages(docs, read_raw(spark, sf_dir, "benchmark"), ROW).distinct())


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, secrets masked and n_chars brought up to date."""
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents with token ids and their places in sequences; quoted control tokens stay text."""
    return pack_documents(docs, read_tokenizer(os.environ["TOKENIZER_DIR"]), with_ids=True, controls_as_text=True)


STAGES = [
    ("language", identified),
    ("near duplicates", deduplicated),
    ("benchmark decontamination", decontaminated),
    ("secrets", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over `documents`, each written as a table and read again by the next."""
    docs = read_raw(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
