"""Quality rules per document, and boilerplate lines by how many documents of a host repeat them.

One pass measures every text and hashes its normalised lines (words in lower case, white space
ignored). A line found in more than LINE_SHARE of a host's documents, and in at least
LINE_DOCUMENTS of them, is boilerplate and is taken away; exact copies of a text count once. A
document is rejected if less than KEPT_SHARE of its words remains.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.joins import broadcast_if_small, saved
from touchline.llm.words import mix, small_slices, spans_hash, split_words, windows_hash
from touchline.sources.raw import read_raw

LINE_SHARE = 0.1
LINE_DOCUMENTS = 10
KEPT_SHARE = 0.5
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True

MEASURES = "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint"


def _repeats(group: np.ndarray, value: np.ndarray) -> np.ndarray:
    """Places whose value occurred earlier in the same group."""
    order = np.lexsort((np.arange(len(value)), value, group))
    again = np.zeros(len(value), bool)
    same = (value[order[1:]] == value[order[:-1]]) & (group[order[1:]] == group[order[:-1]])
    again[order[1:][same]] = True
    return again


def _measure(texts: pa.Array) -> tuple[list[np.ndarray], np.ndarray, np.ndarray, np.ndarray]:
    """The MEASURES of each text, then text, hash and words of each line that has a word."""
    words = split_words(texts)
    n, (data, offsets), text = len(texts), (words.data, words.offsets), words.text
    heads = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    chars = np.bincount(text, heads[words.end] - heads[words.start], n).astype(np.int64)
    symbols = np.diff(np.concatenate([[0], np.cumsum(_SYMBOL[data])])[offsets])

    # lines as spans of bytes; a new text also begins a line
    line_start = np.union1d(np.flatnonzero(data == 10) + 1, offsets[:-1])
    line_start = line_start[line_start < len(data)]
    line_end = np.append(line_start[1:], len(data))
    line_end = line_end - ((data[line_end - 1] == 10) & (line_end > line_start)) if len(line_start) else line_end
    line = np.searchsorted(line_start, words.start, "right") - 1
    used, first = np.unique(line, return_index=True)
    of = text[first]
    exact = spans_hash(data, line_start[used], line_end[used])
    duplicates = np.bincount(of[_repeats(of, exact)], minlength=n)

    at, triple = windows_hash(words, 3)
    order = np.lexsort((triple, text[at]))
    same = (triple[order[1:]] == triple[order[:-1]]) & (text[at[order[1:]]] == text[at[order[:-1]]])
    twice = np.zeros(len(text) + 2, bool)
    for hit in (at[order[1:][same]], at[order[:-1][same]]):
        for k in range(3):
            twice[hit + k] = True
    repeated = np.bincount(text[twice[: len(text)]], minlength=n)

    folded = spans_hash(data, words.start, words.end, fold_case=True)
    place = np.arange(len(text)) - np.repeat(first, np.diff(np.append(first, len(text))))
    in_line = np.add.reduceat(mix(folded + place.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), first) if len(first) else folded
    return [np.diff(words.first), chars, symbols, duplicates, repeated], of, in_line, np.diff(np.append(first, len(text)))


def _measured(texts: pa.Array) -> pa.Array:
    parts = []
    for at, to in small_slices(texts):
        measures, of, lines, sizes = _measure(texts.slice(at, to - at))
        lists = pa.array(np.searchsorted(of, np.arange(to - at + 1)).astype(np.int32))
        struct = pa.StructArray.from_arrays([pa.array(lines.view(np.int64)), pa.array(sizes.astype(np.int64))], ["line", "words"])
        columns = [pa.array(m.astype(np.int64)) for m in measures] + [pa.ListArray.from_arrays(lists, struct)]
        parts.append(pa.StructArray.from_arrays(columns, [*(m.split()[0] for m in MEASURES.split(", ")), "lines"]))
    return pa.concat_arrays(parts) if parts else pa.array([], pa.struct([]))


def judge_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source") -> DataFrame:
    """One row per row of `docs`: id, the measures, base_failed, n_boilerplate_words, kept.

    Null texts count as empty and fail. Rows without a host form one host together. Ids are only
    carried along, so null and repeated ids are harmless. Other columns are ignored.
    """
    measure = F.arrow_udf(_measured, f"{MEASURES}, lines array<struct<line bigint, words bigint>>")
    rows = docs.select(
        F.col(id_col).alias("id"),
        F.coalesce(F.col(host_col).cast("string"), F.lit("")).alias("host"),
        measure(F.col(text_col).cast("string")).alias("m"),
    )
    measured = saved(rows.select(F.expr("uuid()").alias("row"), "id", "host", "m.*"), "text-measures")
    contents = measured.select("host", F.array_distinct("lines.line").alias("lines")).where("size(lines) > 0").distinct()
    hosts = contents.groupBy("host").agg(F.count("*").alias("documents"))
    common = (
        contents.select("host", F.explode("lines").alias("line"))
        .groupBy("host", "line")
        .agg(F.count("*").alias("n"))
        .where(F.col("n") >= LINE_DOCUMENTS)
        .join(hosts, "host")
        .where(F.col("n") > LINE_SHARE * F.col("documents"))
        .select("host", "line")
    )
    common = broadcast_if_small(saved(common, "common-lines"))
    lost = (
        measured.select("row", "host", F.inline("lines"))
        .join(common, ["host", "line"], "left_semi")
        .groupBy("row")
        .agg(F.sum("words").alias("n_boilerplate_words"))
    )
    failed = F.expr(f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEATED_PERCENT} * n_words")
    left = F.col("n_words") - F.coalesce("n_boilerplate_words", F.lit(0))
    return measured.join(lost, "row", "left").select(
        F.col("id").alias(id_col),
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"),
        F.coalesce("n_boilerplate_words", F.lit(0)).alias("n_boilerplate_words"),
        (~failed & (left >= KEPT_SHARE * F.col("n_words"))).alias("kept"),
    )


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality verdict on every document."""
    return judge_quality(read_raw(spark, source_dir, "documents"))
