"""Benchmark passages inside documents, also with small edits, by q-gram counting and alignment.

Texts are compared as letters and digits only, A-Z in lower case. Each benchmark item is cut into
overlapping segments of SEGMENT characters. A segment of length m that occurs with at most k edits
shares at least m - q + 1 - k * q of its q-grams with the text (the q-gram lemma), all on nearby
diagonals, i.e. at nearly the same distance between place in the text and place in the segment.
So shared q-grams are counted in overlapping bands of diagonals, bands below the bound are
dropped, and what is left is verified by an alignment confined to the band.

Items of fewer than SHORT letters and digits would be found by chance if edits were allowed. They
are found only letter by letter, beginning and ending where a word does.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.words import small_batches, text_bytes
from touchline.sources.raw import read_raw

Q = 8
SEGMENT, STEP = 100, 50
#: Edits allowed per character of a segment.
EDIT_SHARE = 0.08
#: Items with fewer letters and digits than this are found only as a whole and without edits.
SHORT = 40
#: Benchmark text searched in one pass over the documents; a larger benchmark takes several passes.
BLOCK_BYTES = 1 << 24

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[ord("A") : ord("Z") + 1] += 32
_KEEP = np.array([code >= 128 or chr(code).isalnum() for code in range(256)])


def _grams(letters: np.ndarray) -> np.ndarray:
    """Every Q = 8 neighbouring bytes as one number."""
    n = max(0, len(letters) - Q + 1)
    return np.ndarray((n,), "<u8", np.ascontiguousarray(letters).data, 0, (1,)).copy() if n else np.zeros(0, np.uint64)


class Segments:
    """The segments of a block of benchmark items and an index from q-gram to its places."""

    def __init__(self, items: list[tuple[int, str]]) -> None:
        parts: list[np.ndarray] = []
        owner: list[int] = []
        for item, text in items:
            letters = _FOLD[np.frombuffer(text.encode(), np.uint8)]
            letters = letters[_KEEP[letters]]
            if len(letters) < Q:
                continue
            starts = range(0, len(letters) - SEGMENT + 1, STEP) if len(letters) > SEGMENT else [0]
            starts = sorted({*starts, max(0, len(letters) - SEGMENT)})
            parts += [letters[a : a + SEGMENT] for a in starts]
            owner += [item] * len(starts)
        self.item = np.array(owner, np.int64)
        self.length = np.array([len(p) for p in parts], np.int64)
        self.short = self.length < SHORT
        self.edits = np.where(self.short, 0, self.length * EDIT_SHARE).astype(np.int64)
        self.least = self.length - Q + 1 - self.edits * Q
        self.letters = np.zeros((len(parts), SEGMENT), np.uint8)
        for row, part in enumerate(parts):
            self.letters[row, : len(part)] = part
        grams = [_grams(p) for p in parts]
        every = np.concatenate(grams) if grams else np.zeros(0, np.uint64)
        order = np.argsort(every, kind="stable")
        self.gram, first = np.unique(every[order], return_index=True)
        self.first = np.append(first, len(every))
        self.segment = np.repeat(np.arange(len(parts)), [len(g) for g in grams])[order]
        self.place = np.concatenate([np.arange(len(g)) for g in grams])[order] if grams else order


def _aligned(segments: Segments, segment: np.ndarray, letters: np.ndarray, low: np.ndarray, begin: np.ndarray, end: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Fewest edits of each segment on the diagonals low to low + width, and where that match ends."""
    diagonals = np.arange(width + 1)
    cost = np.zeros((len(segment), width + 1), np.int32)
    length = segments.length[segment]
    best, place = np.full(len(segment), 1 << 20), np.zeros(len(segment), np.int64)
    for i in range(SEGMENT):
        at = low[:, None] + diagonals + i
        inside = (at >= begin[:, None]) & (at < end[:, None])
        differs = (letters[np.clip(at, 0, len(letters) - 1)] != segments.letters[segment, i][:, None]) | ~inside
        new = cost + differs
        new[:, :-1] = np.minimum(new[:, :-1], cost[:, 1:] + 1)
        cost = np.minimum.accumulate(new - diagonals, axis=1) + diagonals
        done = np.flatnonzero(length == i + 1)
        if len(done):
            k = cost[done].argmin(1)
            best[done], place[done] = cost[done, k], low[done] + k + i + 1
    return best, place


def _whole(segments: Segments, segment: np.ndarray, at: np.ndarray, letters: np.ndarray, kept: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Whether each short segment stands at `at` letter by letter, in one text and as whole words."""
    text = np.searchsorted(first, at, "right") - 1
    end = at + segments.length[segment]
    same = end <= first[text + 1]
    for i in range(SHORT - 1):
        here = np.minimum(at + i, len(letters) - 1)
        same &= (letters[here] == segments.letters[segment, i]) | (i >= segments.length[segment])
    # neighbouring letters of one word are also neighbours in the text as it was
    joined = np.append(np.diff(kept) == 1, False)
    cut_before = (at == first[text]) | ~joined[at - 1]
    cut_after = (end >= first[text + 1]) | ~joined[np.minimum(end, len(letters)) - 1]
    return same & cut_before & cut_after


def _search(shared) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segments: Segments = shared.value
        width = 2 * max(1, int(segments.edits.max(initial=0)))
        # a table over 22 bits of the q-gram sorts out most places before the exact lookup
        coarse = np.zeros(1 << 22, bool)
        spread = np.uint64(0x9E3779B97F4A7C15)
        coarse[(segments.gram * spread) >> np.uint64(42)] = True
        for batch in small_batches(batches):
            data, offsets = text_bytes(batch.column("text"))
            kept = np.flatnonzero(_KEEP[data])
            letters = _FOLD[data[kept]]
            first = np.searchsorted(kept, offsets)
            grams = _grams(letters)
            at = np.flatnonzero(coarse[(grams * spread) >> np.uint64(42)])
            # a match needs `least` shared q-grams within the length of a segment and its edits
            near = np.searchsorted(at, at + SEGMENT + width) - np.searchsorted(at, at - SEGMENT - width)
            at = at[near >= segments.least.min(initial=1)]
            entry = np.searchsorted(segments.gram, grams[at])
            entry[entry == len(segments.gram)] = 0
            known = segments.gram[entry] == grams[at]
            at, entry = at[known], entry[known]
            n = segments.first[entry + 1] - segments.first[entry]
            pick = np.repeat(segments.first[entry] - np.cumsum(n) + n, n) + np.arange(n.sum())
            at, segment = np.repeat(at, n), segments.segment[pick]
            head = segments.short[segment] & (segments.place[pick] == 0)
            short, short_at = segment[head], at[head]
            if len(short):
                whole = _whole(segments, short, short_at, letters, kept, first)
                short, short_at = short[whole], short_at[whole]
            long = ~segments.short[segment]
            at, segment, pick = at[long], segment[long], pick[long]
            diagonal = at - segments.place[pick] + SEGMENT
            # two rows of bands, shifted by half a band: any `edits` + 1 neighbouring diagonals lie within one
            band = np.concatenate([diagonal // width * 2, (diagonal + width // 2) // width * 2 + 1])
            keys, count = np.unique(np.tile(segment, 2) * (1 << 40) + band, return_counts=True)
            segment, band = keys >> 40, keys & ((1 << 40) - 1)
            enough = count >= segments.least[segment]
            segment, band = segment[enough], band[enough]
            low = (band >> 1) * width - (band & 1) * (width // 2) - SEGMENT
            text = np.clip(np.searchsorted(first, low + segments.length[segment] // 2, "right") - 1, 0, batch.num_rows - 1)
            edits, end = np.zeros(0, np.int64), np.zeros(0, np.int64)
            if len(segment):
                edits, end = _aligned(segments, segment, letters, low, first[text], first[text + 1], width)
            good = edits <= segments.edits[segment]
            segment, edits = np.append(segment[good], short), np.append(edits[good], np.zeros(len(short), np.int64))
            text = np.append(text[good], np.searchsorted(first, short_at, "right") - 1)
            end = np.append(end[good], short_at + segments.length[short])
            start = np.maximum(end - segments.length[segment], first[text])
            heads = np.cumsum((data & 0xC0) != 0x80) - 1
            begin_char, end_char = heads[kept[start]] if len(start) else start, heads[kept[end - 1]] + 1 if len(end) else end
            base = heads[np.minimum(offsets[text], len(data) - 1)] if len(text) else text
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id").take(pa.array(text)),
                    pa.array(segments.item[segment]),
                    pa.array((begin_char - base).astype(np.int64)),
                    pa.array((end_char - base).astype(np.int64)),
                    pa.array(edits.astype(np.int64)),
                ],
                names=["id", "item_id", "start", "end", "edits"],
            )

    return find


def benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text"
) -> DataFrame:
    """One row per document and benchmark item found in it: id, item_id, start, end, edits.

    start and end (code points, end exclusive) enclose all matched segments of the item, give or
    take the edits; edits is that of the closest segment. Items with fewer than Q letters and digits, a
    word or two, say nothing about a leak and are not searched. Null texts and items contain nothing;
    repeated items count once, rows that repeat a document id count as one document.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    items = benchmark.select(F.col(item_col).cast("long").alias("item"), F.col(item_text_col).cast("string").alias("text"))
    items = items.where("text IS NOT NULL AND item IS NOT NULL").distinct()
    blocks = max(1, ceil((items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / BLOCK_BYTES))
    found = None
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect()
        shared = spark.sparkContext.broadcast(Segments([(r["item"], r["text"]) for r in part]))
        hits = rows.mapInArrow(_search(shared), "id bigint, item_id bigint, start bigint, end bigint, edits bigint")
        found = hits if found is None else found.unionByName(hits)
    together = found.groupBy("id", "item_id").agg(F.min("start").alias("start"), F.max("end").alias("end"), F.min("edits").alias("edits"))
    return together.withColumnRenamed("id", id_col)


def leaked_benchmark_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Benchmark items found in documents, with their places."""
    return benchmark_passages(read_raw(spark, source_dir, "documents"), read_raw(spark, source_dir, "benchmark"))
