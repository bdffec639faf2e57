"""Passages repeated word for word anywhere in the corpus, found and cut out.

A window is WINDOW consecutive words of one text; every word covered by a window whose words also
start anywhere else is removed. To avoid shuffling every window:

1. Each window is represented by its anchor, the smallest hash among its ANCHOR_WORDS-word runs.
   Equal windows have equal anchors, so an anchor counts at least as often as any of its windows.
   Neighbouring windows share anchors, which leaves one entry for about ten windows.
2. Every task counts its anchors in a count-min sketch; the sketches are added up and reduced to
   one bit per cell: seen twice or more. A sketch never counts too low, so nothing is lost; where
   it is overfull, the next step only has more to do.
3. Only windows whose anchor may be repeated are grouped exactly. Neighbouring windows with one
   anchor travel as one block: equal blocks are merged first, so a passage that a third of all
   documents share is one block, not a group of a third of all rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.joins import saved
from touchline.llm.words import mix, small_batches, split_words, windows_hash
from touchline.sources.raw import read_raw

WINDOW = 35
ANCHOR_WORDS = 16
#: Runs of ANCHOR_WORDS words in a window, and so the most neighbouring windows that share one.
SPAN = WINDOW - ANCHOR_WORDS + 1
SKETCH_ROWS = 2
#: Cells of a sketch row are 2**bits: about eight for every anchor, within these bounds.
SKETCH_BITS = 20, 29
SLICE_BITS = 18
#: Blocks that a task remembers to have sent already.
SENT = 1 << 20


def _sliding_min(x: np.ndarray, size: int) -> np.ndarray:
    width = 1
    while 2 * width <= size:
        x, width = np.minimum(x[:-width], x[width:]), 2 * width
    return np.minimum(x[: len(x) - (size - width)], x[size - width :]) if size > width else x


def _blocks(texts: pa.Array) -> tuple[np.ndarray, ...]:
    """Of neighbouring windows with one anchor: text, first word, first window, count, anchor, weight; then all windows' hashes."""
    words = split_words(texts)
    at, windows = windows_hash(words, WINDOW)
    if not len(at):
        return tuple(np.zeros(0, np.int64) for _ in range(4)) + (np.zeros(0, np.uint64), np.zeros(0, np.int64), windows)
    n = len(words.hash)
    runs = np.zeros(n, np.uint64)
    run_at, run_hash = windows_hash(words, ANCHOR_WORDS)
    runs[run_at] = run_hash
    anchor = _sliding_min(runs, SPAN)[at]
    # a run of words that recurs so closely that one block may hold two equal windows
    close = np.zeros(n + 1, np.int64)
    for step in range(1, SPAN + 1):
        close[1 : n - step + 1] |= runs[step:] == runs[:-step]
    close = np.cumsum(close)
    text = words.text[at]
    new = np.ones(len(at), bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])
    start = np.flatnonzero(new)
    new[(np.arange(len(at)) - np.repeat(start, np.diff(np.append(start, len(at))))) % SPAN == 0] = True
    start = np.flatnonzero(new)
    count = np.diff(np.append(start, len(at)))
    word = at[start]
    weight = 1 + (close[np.minimum(word + count + SPAN - 1, n)] > close[word])
    return text[start], word - words.first[text[start]], start, count, anchor[start], weight, windows


def _cells(anchors: np.ndarray, row: int, bits: int) -> np.ndarray:
    return (mix(anchors + np.uint64(row)) >> np.uint64(64 - bits)).astype(np.int64)


def _sketch(bits: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Slices of a task's sketch: cells seen once, then cells seen more often."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[list[np.ndarray]] = [[] for _ in range(SKETCH_ROWS)]
        for batch in small_batches(batches):
            _, _, _, _, anchors, weight, _ = _blocks(batch.column("text"))
            for row in range(SKETCH_ROWS):
                held[row].append(np.repeat(_cells(anchors, row, bits), weight).astype(np.uint32))
        for row, parts in enumerate(held):
            cells, n = np.unique(np.concatenate(parts) if parts else np.zeros(0, np.uint32), return_counts=True)
            cuts = np.searchsorted(cells, np.arange((1 << (bits - SLICE_BITS)) + 1) << SLICE_BITS)
            for part in np.flatnonzero(np.diff(cuts)):
                own = slice(cuts[part], cuts[part + 1])
                low, more = cells[own] & np.uint32((1 << SLICE_BITS) - 1), n[own] > 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row], pa.int32()), pa.array([int(part)], pa.int32()), pa.array([low[~more].tobytes()], pa.binary()), pa.array([low[more].tobytes()], pa.binary())],
                    names=["row", "part", "once", "more"],
                )

    return count


def _add_up(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen = np.zeros(1 << SLICE_BITS, np.uint8)
    for batch in batches:
        for once, more in zip(batch.column("once").to_pylist(), batch.column("more").to_pylist(), strict=True):
            cells = np.frombuffer(once, np.uint32)
            seen[cells] = np.minimum(seen[cells] + 1, 2)
            seen[np.frombuffer(more, np.uint32)] = 2
    yield pa.RecordBatch.from_arrays(
        [pa.array([key[0].as_py()], pa.int32()), pa.array([key[1].as_py()], pa.int32()), pa.array([np.packbits(seen > 1).tobytes()], pa.binary())],
        names=["row", "part", "bits"],
    )


def repeated_cells(docs: DataFrame, bits: int) -> np.ndarray:
    """One bit per sketch cell: whether anchors of the corpus fell into it twice or more."""
    slices = docs.select("text").mapInArrow(_sketch(bits), "row int, part int, once binary, more binary")
    merged = slices.groupBy("row", "part").applyInArrow(_add_up, "row int, part int, bits binary")
    table = np.zeros((SKETCH_ROWS, (1 << bits) // 8), np.uint8)
    size = (1 << SLICE_BITS) // 8
    for row in merged.toLocalIterator():
        table[row["row"], row["part"] * size : (row["part"] + 1) * size] = np.frombuffer(row["bits"], np.uint8)
    return table


def _suspects(cells, bits: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, sent = cells.value, np.zeros(0, np.uint64)
        for batch in small_batches(batches):
            text, word, start, count, anchors, weight, windows = _blocks(batch.column("text"))
            maybe = np.ones(len(text), bool)
            for row in range(SKETCH_ROWS):
                cell = _cells(anchors, row, bits)
                maybe &= (table[row][cell >> 3] >> (7 - (cell & 7)).astype(np.uint8)) & 1 == 1
            text, word, start, count = text[maybe], word[maybe], start[maybe], count[maybe]
            inner = np.cumsum(np.append(0, count))
            picked = np.repeat(start - inner[:-1], count) + np.arange(inner[-1])
            hashes = windows[picked]
            place = (picked - np.repeat(start, count)).astype(np.uint64)
            prints = np.add.reduceat(mix(hashes ^ mix(place)), inner[:-1]) if len(count) else hashes
            # a block's windows go along only where this task meets it first
            new = np.zeros(len(count), bool)
            new[np.unique(prints, return_index=True)[1]] = True
            new &= ~np.isin(prints, sent)
            sent = np.concatenate([sent[-SENT:], prints[new]])
            count = np.where(new, count, 0)
            hashes = hashes[np.repeat(new, np.diff(inner))]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("row").take(pa.array(text)),
                    pa.array(word.astype(np.int32)),
                    pa.array(prints.view(np.int64)),
                    pa.ListArray.from_arrays(pa.array(np.cumsum(np.append(0, count)).astype(np.int32)), pa.array(hashes.view(np.int64))),
                ],
                names=["row", "word", "block", "windows"],
            )

    return find


def _cut(texts: pa.Array, marks: pa.Array) -> pa.Array:
    """Words, removed words, and the kept words joined by single spaces."""
    out = []
    for text, found in zip(texts, marks, strict=True):
        words = (text.as_py() or "").encode().split()
        gone = 0
        if found.is_valid and len(found.values):
            word, mask = (found.values.field(k).to_numpy() for k in (0, 1))
            covered = np.zeros(len(words) + 1, np.int64)
            for k in range(SPAN):
                hit = word[(mask >> k) & 1 == 1] + k
                np.add.at(covered, hit, 1)
                np.add.at(covered, hit + WINDOW, -1)
            keep = np.cumsum(covered)[:-1] == 0
            gone = len(words) - int(keep.sum())
            words = [w for w, k in zip(words, keep.tolist(), strict=True) if k]
        out.append({"n_words": len(words) + gone, "n_removed": gone, "kept_text": b" ".join(words).decode()})
    return pa.array(out, pa.struct([("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept_text", pa.string())]))


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of `docs`: id, n_words, n_removed, kept_text (kept words joined by one space).

    Null texts have no words. All copies of a passage go, the first included. Ids are only carried
    along, so null and repeated ids are harmless. Other columns are ignored.
    """
    spark = docs.sparkSession
    # rows are told apart by id and text, so that the text is read anew in each pass, never saved
    key = F.xxhash64(F.col(id_col), F.col(text_col).cast("string"), F.length(text_col))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"), key.alias("row"))
    chars = rows.agg(F.sum(F.length("text"))).first()[0] or 0
    bits = int(np.clip(np.ceil(np.log2(chars / 10 + 1)), *SKETCH_BITS))
    cells = spark.sparkContext.broadcast(repeated_cells(rows, bits))

    found = rows.select("row", "text").mapInArrow(_suspects(cells, bits), "row bigint, word int, block bigint, windows array<bigint>")
    places = saved(found, "repeated-places")
    full = F.max_by("windows", F.size("windows")).alias("windows")
    blocks = saved(places.groupBy("block").agg(F.count("*").alias("n"), full), "repeated-blocks")
    repeated = blocks.select("n", F.explode("windows").alias("window")).groupBy("window").agg(F.sum("n").alias("times")).where("times > 1")
    # all windows of a block that occurs twice are repeated; those of the others are looked up
    single = blocks.where("n = 1").select("block", F.posexplode("windows").alias("k", "window"))
    masks = single.join(repeated, "window", "left_semi").groupBy("block").agg(F.expr("bit_or(shiftleft(1L, k))").alias("mask"))
    masks = masks.unionByName(blocks.where("n > 1").select("block", F.expr("shiftleft(1L, size(windows)) - 1").alias("mask")))
    marks = (
        places.select("row", "word", "block")
        .join(masks, "block")
        .select("row", "word", "mask")
        .distinct()
        .groupBy("row")
        .agg(F.collect_list(F.struct("word", "mask")).alias("marks"))
    )
    cut = F.arrow_udf(_cut, "n_words bigint, n_removed bigint, kept_text string")
    return rows.join(marks, "row", "left").select(F.col("id").alias(id_col), cut("text", "marks").alias("cut")).select(id_col, "cut.*")


def repeated_passage_removal(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of every document without passages of 35 words or more that occur elsewhere."""
    kept = remove_repeated_passages(read_raw(spark, source_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
