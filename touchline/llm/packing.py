"""Documents as token sequences of fixed length, with as few sequences as possible.

Each task tokenizes its documents and numbers its pieces within each length. Only how many pieces
have each length (at most `capacity` numbers) goes to the driver, where the whole instance is
packed by length: a Martello-Toth reduction first fixes small sets that provably dominate every
alternative, then best-fit decreasing packs the rest, with all equal pieces handled at once. The
plan says which pieces of a length, counted through all tasks, go to which sequence, so each piece
finds its place without a sort or shuffle of the documents.

Words repeat, and white space only separates them for the tokenizers meant here, so each distinct
word is tokenized once per Python worker and texts are put together from the words' ids.
"""

from __future__ import annotations

import os
import zlib
from collections import Counter
from collections.abc import Callable, Iterator
from functools import cache
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.llm.joins import broadcast_if_small, saved
from touchline.llm.words import Words, small_batches, split_words
from touchline.sources.raw import read_raw

CAPACITY = 4096
END_ID = 1
#: Distinct words whose ids a Python worker remembers, about 50 bytes each.
WORDS_KEPT = 600_000
WORDS_AT_ONCE = 4096
#: Written between words that are tokenized together; hardly any text holds it.
BETWEEN = "\x01"


@cache
def word_ids(content: str, controls_as_text: bool) -> WordIds:
    """The worker's own store, which lives on from task to task."""
    return WordIds(content, controls_as_text)


class WordIds:
    """Token ids of words, by the words' hashes."""

    def __init__(self, content: str, controls_as_text: bool = False) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a worker per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(content)
        self.tokenizer.encode_special_tokens = controls_as_text
        self.between = self.tokenizer.encode(BETWEEN, add_special_tokens=False).ids[0]
        self.hash = np.zeros(0, np.uint64)
        self.first, self.count, self.uses = (np.zeros(0, np.int64) for _ in range(3))
        self.ids = np.zeros(0, np.uint32)

    def _encode(self, words: Words, which: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Ids of single words, and how many each has, some thousands at a time."""
        for at in range(0, len(which), WORDS_AT_ONCE):
            part = which[at : at + WORDS_AT_ONCE]
            spans = zip(words.start[part].tolist(), words.end[part].tolist(), strict=True)
            texts = [words.data[a:b].tobytes().decode() for a, b in spans]
            joined = f" {BETWEEN} ".join(texts)
            if joined.count(BETWEEN) < len(texts):
                ids = np.array(self.tokenizer.encode_batch_fast([joined], add_special_tokens=False)[0].ids, np.uint32)
                ends = np.flatnonzero(ids == self.between)
                yield np.delete(ids, ends), np.diff(ends, prepend=-1, append=len(ids)) - 1
            else:
                lists = [found.ids for found in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
                yield np.array([i for ids in lists for i in ids], np.uint32), np.fromiter(map(len, lists), np.int64, len(lists))

    def _ids_of(self, entry: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of entries one after another, and where each begins."""
        count = self.count[entry]
        ends = np.append(0, np.cumsum(count))
        return self.ids[np.repeat(self.first[entry] - ends[:-1], count) + np.arange(ends[-1])], ends

    def _make_room(self) -> None:
        """Keep the words that came up again since the last time, or none if these are too many."""
        keep = np.flatnonzero(self.uses > 1)
        keep = keep[: len(keep) if len(keep) < WORDS_KEPT / 2 else 0]
        self.ids, ends = self._ids_of(keep)
        self.hash, self.count, self.first, self.uses = self.hash[keep], self.count[keep], ends[:-1], np.zeros(len(keep), np.int64)

    def tokens(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after another, and where each text begins."""
        words = split_words(column)
        distinct, example, which = np.unique(words.hash, return_index=True, return_inverse=True)
        if len(self.hash) > WORDS_KEPT:
            self._make_room()
        place = np.searchsorted(self.hash, distinct)
        new = np.append(self.hash, np.uint64(0))[place] != distinct
        new |= place == len(self.hash)
        if new.any():
            ids, counts = zip(*self._encode(words, example[new]), strict=True)
            count = np.concatenate(counts)
            first = len(self.ids) + np.cumsum(count) - count
            self.ids = np.concatenate([self.ids, *ids])
            place = place[new]
            self.hash = np.insert(self.hash, place, distinct[new])
            self.first, self.count, self.uses = (np.insert(a, place, b) for a, b in ((self.first, first), (self.count, count), (self.uses, 0)))
        entry = np.searchsorted(self.hash, distinct)
        self.uses[entry] += 1
        ids, ends = self._ids_of(entry[which])
        return ids, ends[words.first]


def _pieces(content: str, controls_as_text: bool, capacity: int, end_id: int, with_ids: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, task, seen = word_ids(content, controls_as_text), uuid4().hex, np.zeros(capacity + 1, np.int64)
        for batch in small_batches(batches):
            ids, first = words.tokens(batch.column("text"))
            rows: dict[str, list] = {name: [] for name in ("id", "piece", "start", "length", "ids_crc32", "number", "ids")}
            for doc, a, b in zip(batch.column("id").to_pylist(), first[:-1].tolist(), first[1:].tolist(), strict=True):
                own = np.append(ids[a:b], np.uint32(end_id)).astype("<u4")
                for piece, start in enumerate(range(0, len(own), capacity)):
                    part = own[start : start + capacity]
                    values = (doc, piece, start, len(part), zlib.crc32(part.tobytes()), int(seen[len(part)]), part.view(np.int32) if with_ids else None)
                    seen[len(part)] += 1
                    for name, value in zip(rows, values, strict=True):
                        rows[name].append(value)
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32())]
            arrays = [pa.array(column, kind) for column, kind in zip(rows.values(), types, strict=True)]
            yield pa.RecordBatch.from_arrays([*arrays, pa.array([task] * len(arrays[0]), pa.string())], names=[*rows, "task"])

    return cut


Pattern = tuple[tuple[int, ...], int]


def fix_dominating_sets(counts: np.ndarray, capacity: int) -> list[Pattern]:
    """Take from `counts` (pieces by length) sets that some best packing holds; returns them with how often.

    For a piece j, a set dominates if every other set that fits with j can be exchanged for it
    piece by piece: j alone if nothing fits; j with the largest piece that fits, a, if that fills
    the sequence or no two pieces fit; j, a and the largest piece b that still fits, if no three
    fit and no two pieces longer than b fit.
    """
    fixed: list[Pattern] = []
    for j in range(capacity, 0, -1):
        while counts[j]:
            room = capacity - j
            counts[j] -= 1
            sizes = np.flatnonzero(counts)
            smallest = np.repeat(sizes[:3], np.minimum(counts[sizes[:3]], 3))[:3]
            fits = sizes[sizes <= room]
            chosen: tuple[int, ...] | None = None
            if not len(fits):
                chosen = (j,)
            elif fits[-1] == room or smallest[:2].sum() > room or len(smallest) < 2:
                chosen = (j, int(fits[-1]))
            elif len(smallest) < 3 or smallest.sum() > room:
                a = int(fits[-1])
                counts[a] -= 1
                second = np.flatnonzero(counts[: room - a + 1])
                counts[a] += 1
                if len(second):
                    b = int(second[-1])
                    above = sizes[sizes > b][:2]
                    above = np.repeat(above, np.minimum(counts[above], 2))[:2]
                    if len(above) < 2 or above.sum() > room:
                        chosen = (j, a, b)
            counts[j] += 1
            if chosen is None:
                break
            need = Counter(chosen)
            times = min(int(counts[s]) // n for s, n in need.items())
            for s, n in need.items():
                counts[s] -= times * n
            fixed.append((chosen, times))
    return fixed


def best_fit(counts: np.ndarray, capacity: int) -> list[Pattern]:
    """Best-fit decreasing over pieces by length; equal sequences are kept as one entry."""
    bins: dict[int, list[Pattern]] = {}
    for size in range(capacity, 0, -1):
        left = int(counts[size])
        rooms = sorted(r for r in bins if r >= size) if left else []
        while left:
            room = rooms[0] if rooms else capacity
            pattern, times = bins[room].pop() if rooms else ((), left)
            if rooms and not bins[room]:
                del bins[room]
                rooms.pop(0)
            each = min(room // size, left)
            used = min(times, left // each)
            if pattern and times > used:
                if room not in bins:
                    rooms.insert(0, room)
                bins.setdefault(room, []).append((pattern, times - used))
            left -= used * each
            rest = room - each * size
            bins.setdefault(rest, []).append((pattern + (size,) * each, used))
            if rest >= size and rest not in rooms:
                rooms = sorted([*rooms, rest])
    return [entry for group in bins.values() for entry in group]


class Plan:
    """Sequence and offset of the n-th piece of each length."""

    def __init__(self, counts: np.ndarray, capacity: int) -> None:
        counts = counts.copy()
        patterns = fix_dominating_sets(counts, capacity) + best_fit(counts, capacity)
        given, rows, self.sequences = Counter(), [], 0
        for pattern, times in patterns:
            offset = 0
            for size, copies in Counter(pattern).items():
                rows.append((size, given[size], copies, self.sequences, offset))
                given[size] += copies * times
                offset += size * copies
            self.sequences += times
        table = np.array(sorted(rows), np.int64).reshape(-1, 5)
        self.key, self.from_number, self.copies, self.sequence, self.offset = (table[:, 0] << 44) + table[:, 1], *table[:, 1:].T

    def place(self, length: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        slot = np.searchsorted(self.key, (length << 44) + number, "right") - 1
        inside = number - self.from_number[slot]
        return self.sequence[slot] + inside // self.copies[slot], self.offset[slot] + inside % self.copies[slot] * length


def pack_documents(
    docs: DataFrame, tokenizer_json: str, id_col: str = "doc_id", text_col: str = "text", capacity: int = CAPACITY, end_id: int = END_ID,
    with_ids: bool = False, controls_as_text: bool = False,
) -> DataFrame:
    """One row per piece: id, piece, start, length, ids_crc32, sequence_id, offset, and ids if asked for.

    A document is its text's ids and `end_id`; null and empty texts are that id alone. Only longer
    documents are cut. `tokenizer_json` is the content of a tokenizer file whose tokenizer drops
    white space. Where a text quotes one of its control tokens, such as <|endoftext|>, that token results;
    with `controls_as_text` the quote stays ordinary text. Rows are packed one by one, so repeated and null ids are harmless.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    kinds = "id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, number bigint, ids array<int>, task string"
    pieces = saved(rows.mapInArrow(_pieces(tokenizer_json, controls_as_text, capacity, end_id, with_ids), kinds), "token-pieces")
    by_task = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    counts = np.zeros(capacity + 1, np.int64)
    for row in by_task.groupBy("length").agg(F.sum("n").alias("n")).collect():
        counts[row["length"]] = row["n"]
    plan = spark.sparkContext.broadcast(Plan(counts, capacity))

    def place(length: pa.Array, number: pa.Array) -> pa.Array:
        found = plan.value.place(length.to_numpy(), number.to_numpy())
        return pa.StructArray.from_arrays([pa.array(x) for x in found], ["sequence_id", "offset"])

    earlier = F.coalesce(F.sum("n").over(Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    earlier = broadcast_if_small(saved(by_task.select("length", "task", earlier.alias("earlier")), "piece-numbers"))
    at = F.arrow_udf(place, "sequence_id bigint, offset bigint")("length", F.col("number") + F.col("earlier"))
    placed = pieces.join(earlier, ["length", "task"]).withColumn("at", at)
    return placed.select(F.col("id").alias(id_col), "piece", "start", "length", "ids_crc32", "at.*", *["ids"] * with_ids)


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Packed sequences, sequence_id and ids, from the rows of `pack_documents` with ids."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return pieces.groupBy("sequence_id").agg(F.flatten(F.transform(parts, lambda p: p["ids"])).alias("ids"))


def read_tokenizer(folder: str, name: str = "word_bpe_49k.json") -> str:
    with open(f"{folder}/{name}", encoding="utf-8") as file:
        return file.read()


def packed_documents(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Places of all documents in packed sequences; the tokenizer's folder defaults to TOKENIZER_DIR."""
    return pack_documents(read_raw(spark, source_dir, "documents"), read_tokenizer(tokenizer_dir or os.environ["TOKENIZER_DIR"]))
