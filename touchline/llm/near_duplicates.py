"""Near-duplicate documents: neighbours in a forest of sorted MinHash signatures.

Every document becomes the set of its distinct 5-word shingles (A-Z in lower case; fewer words
count as one shingle; no word, no shingle). Documents whose sets are equal are merged first, so
thousands of copies cost one entry. The forest holds TREES sorted orders of the 64 MinHash
values, each beginning at another value. In each order a document's neighbours are those that
share its longest prefixes: how deep the prefix goes follows from how crowded that region is.
Documents that share at least DEPTH values are in the same region of an order. Neighbours there whose
signatures look similar are candidates; their full sets decide. A second search looks further, only
in regions that hold documents which are not connected yet. Large groups of copies are connected by
then without a list of their pairs.

A linked pair shares no region with a chance of about two in ten million at 85 % and one in a hundred
thousand at 80 %. A pair that shares one can still be too far apart in it, if the region is crowded or
divided between two tasks. The forest names all documents to which that may have happened, and a last
search compares them by parts of their sets: shingles are dealt by hash into so many parts that
linked documents must agree on more than SPARE_PARTS whole parts. The rarest of these is among those
that are left when each document ignores its SPARE_PARTS most common ones, so no link is lost.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.llm.joins import broadcast_if_small, saved
from touchline.llm.words import mix, small_batches, split_words, windows_hash
from touchline.plans.linking import connected_components
from touchline.sources.raw import read_raw

SHINGLE_WORDS = 5
VALUES = 64
TREES = 16
DEPTH = 3
NEIGHBOURS, FAR_NEIGHBOURS = 1, 8
#: How far below the asked similarity the estimate from signatures may lie, in standard errors; a link
#: is lost by that with a chance of about three in ten million.
MARGIN = 5
#: Parts that linked documents agree on beyond the first; each document ignores so many common ones.
SPARE_PARTS = 24
#: Values of the longer signatures in the last search, and documents of a part that are compared at once.
WIDE, PART_ROWS = 1024, 1000
#: Lowest parts known of each document there, by which a pair is told from one already found in a lower part.
LOWEST_PARTS = 16

_FACTORS = np.random.default_rng(5).integers(0, 1 << 63, VALUES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_WIDE_FACTORS = np.random.default_rng(6).integers(0, 1 << 63, WIDE, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def least_estimate(percent: int, values: int) -> float:
    """The least share of equal MinHash values with which two documents can still be linked."""
    share = percent / 100
    return share - MARGIN * (share * (1 - share) / values) ** 0.5


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """Sorted 64-bit hashes of each text's distinct shingles."""
    words = split_words(texts, fold_case=True)
    first, hashes = windows_hash(words, SHINGLE_WORDS)
    cuts = np.searchsorted(first, words.first)
    sets = [np.unique(hashes[a:b]) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
    for i in np.flatnonzero((np.diff(words.first) > 0) & (np.diff(words.first) < SHINGLE_WORDS)):
        whole = np.uint64(0)
        for h in words.hash[words.first[i] : words.first[i + 1]]:
            whole = mix(np.array([whole ^ h]))[0]
        sets[i] = np.array([whole], np.uint64)
    return sets


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        sets = shingle_sets(batch.column("text"))
        sizes = np.array([len(s) for s in sets], np.int64)
        some = np.flatnonzero(sizes)
        signature = np.zeros((len(sets), VALUES), ">u2")
        prints = np.zeros((2, len(sets)), np.uint64)
        if len(some):
            every, begin = np.concatenate(sets), np.concatenate([[0], np.cumsum(sizes[some])[:-1]])
            for k, factor in enumerate(_FACTORS):
                signature[some, k] = (np.minimum.reduceat(every * factor, begin) >> np.uint64(20)) & np.uint64(0xFFFF)
            prints[0, some] = np.add.reduceat(every, begin)
            prints[1, some] = np.add.reduceat(mix(every ^ _FACTORS[0]), begin)
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("id"),
                pa.array(sizes),
                pa.array(prints[0].view(np.int64)),
                pa.array(prints[1].view(np.int64)),
                pa.array([s.tobytes() for s in signature], pa.binary()),
            ],
            names=["id", "n_shingles", "print1", "print2", "signature"],
        )


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        sets = [pa.array(s.view(np.int64)) for s in shingle_sets(batch.column("text"))]
        column = pa.ListArray.from_arrays(np.cumsum([0, *map(len, sets)]).astype(np.int32), pa.concat_arrays(sets))
        yield pa.RecordBatch.from_arrays([batch.column("id"), column], names=["id", "shingles"])


def size_classes(percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Largest set size of each class, and how many shingles linked sets up to that size can differ in.

    Sets that can be linked are in the same class or in adjacent ones. Sets smaller than the first
    size are linked with equal sets only.
    """
    sizes = [] if percent >= 100 else [-(-percent // (100 - percent))]
    while sizes and sizes[-1] < 1 << 40:
        sizes.append(sizes[-1] * 100 // percent)
    largest = np.array(sizes, np.int64)
    return largest, 2 * largest * (100 - percent) // (100 + percent)


def _part_keys(percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    largest, differ = size_classes(percent)

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            found = zip(batch.column("id").to_pylist(), shingle_sets(batch.column("text")), strict=True)
            large = [(i, s) for i, s in found if len(largest) and len(s) >= largest[0]]
            if not large:
                continue
            ids, sets = np.array([i for i, _ in large], np.int64), [s for _, s in large]
            sizes, every = np.array([len(s) for s in sets]), np.concatenate(sets)
            sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(every ^ _FACTORS[1]))])
            for up in (0, 1):
                group = np.searchsorted(largest, sizes) + up
                parts = differ[group] + 1 + SPARE_PARTS
                first = np.cumsum(parts) - parts
                # sets are sorted, so each part is a run of them
                part = ((every >> np.uint64(32)) * np.repeat(parts, sizes).astype(np.uint64) >> np.uint64(32)).astype(np.int64)
                ends = np.concatenate([[0], np.cumsum(np.bincount(part + np.repeat(first, sizes), minlength=parts.sum()))])
                owner = np.repeat(np.arange(len(sets)), parts)
                place = (np.arange(len(owner)) - first[owner]) * len(largest) + group[owner]
                key = mix((sums[ends[1:]] - sums[ends[:-1]]) ^ mix(place.astype(np.uint64) + np.uint64(1)))
                columns = [pa.array(key.view(np.int64)), pa.array(ids[owner]), pa.array(np.full(len(owner), up, np.int8))]
                yield pa.RecordBatch.from_arrays(columns, names=["part", "id", "up"])

    return keys


def _wide_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The lowest bytes of WIDE MinHash values of each document."""
    for batch in small_batches(batches):
        wide = np.zeros((len(batch), WIDE), np.uint8)
        for i, shingles in enumerate(shingle_sets(batch.column("text"))):
            least = np.full(WIDE, np.iinfo(np.uint64).max)
            for at in range(0, len(shingles), WIDE):
                least = np.minimum(least, (shingles[at : at + WIDE, None] * _WIDE_FACTORS).min(0))
            wide[i] = (least >> np.uint64(20)) & np.uint64(0xFF)
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array([w.tobytes() for w in wide], pa.binary())], names=["id", "wide"])


def _lowest(column: pa.ListArray) -> np.ndarray:
    """The lists as rows of LOWEST_PARTS; shorter ones are filled up with the largest number."""
    sizes = column.value_lengths().to_numpy()
    out = np.full((len(column), LOWEST_PARTS), np.iinfo(np.int64).max)
    out[np.arange(LOWEST_PARTS) < sizes[:, None]] = column.flatten().to_numpy()
    return out


def _compared(least: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Pairs of rows of the same (part, low, high) that look alike; the rows come sorted by these.

    A pair is left out where the documents' lowest parts show that they also meet in a lower one.
    """

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = None
        for batch in batches:
            if not len(batch):
                continue
            rows = [batch.column(c).to_numpy(zero_copy_only=False) for c in ("part", "low", "high", "share", "id", "label")]
            rows.append(np.frombuffer(b"".join(batch.column("wide").to_pylist()), np.uint8).reshape(-1, WIDE))
            rows.append(_lowest(batch.column("lowest")))
            old = 0
            if kept is not None:
                old = len(kept[0])
                rows = [np.concatenate(x) for x in zip(kept, rows, strict=True)]
            part, low, high, share, ids, label, wide, lowest = rows
            starts = np.ones(len(part), bool)
            starts[1:] = (part[1:] != part[:-1]) | (low[1:] != low[:-1]) | (high[1:] != high[:-1])
            begin = np.flatnonzero(starts)[np.cumsum(starts) - 1]
            place = np.arange(len(part)) - begin
            for step in range(1, int(place.max(initial=0)) + 1):
                after = np.flatnonzero(place >= step)
                after = after[after >= old]
                before = after - step
                apart = (label[after] != label[before]) & ((low[after] == high[after]) | (share[after] != share[before]))
                after, before = after[apart], before[apart]
                alike = (wide[after] == wide[before]).mean(1) >= least
                after, before = after[alike], before[alike]
                met = (lowest[after][:, :, None] == lowest[before][:, None, :]).any(2) & (lowest[after] < part[after][:, None])
                new = ~met.any(1)
                a, b = ids[after[new]], ids[before[new]]
                if len(a):
                    yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], names=["a", "b"])
            kept = [x[begin[-1] :] for x in rows]

    return pairs


def part_pairs(docs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs of `sets` (id, label) with different labels that agree on a rare part.

    No pair that can be linked is left out, except for those whose signatures differ far more than
    their sets. Documents that share a part are compared in shares of about PART_ROWS.
    """
    texts = docs.join(broadcast_if_small(saved(sets.select("id"), "crowded-ids")), "id", "left_semi")
    parts = saved(texts.mapInArrow(_part_keys(percent), "part bigint, id bigint, up tinyint"), "set-parts")
    shared = parts.groupBy("part").agg(F.count("*").alias("n"), F.min("id").alias("low"), F.max("id").alias("high"))
    shared = shared.where("low <> high").select("part", "n")
    common_first = Window.partitionBy("id", "up").orderBy(F.desc("n"), "part")
    rare = parts.join(shared, "part").withColumn("place", F.row_number().over(common_first)).where(F.col("place") > SPARE_PARTS)
    members = saved(rare.select("part", "id").join(sets.select("id", "label"), "id"), "rare-parts")
    mixed = members.groupBy("part").agg(F.min("label").alias("first"), F.max("label").alias("last"), F.count("*").alias("n"))
    mixed = mixed.where("first <> last").select("part", F.ceil(F.col("n") / PART_ROWS).alias("shares"))
    meeting = members.join(mixed, "part")
    lowest = meeting.groupBy("id").agg(F.slice(F.sort_array(F.collect_set("part")), 1, LOWEST_PARTS).alias("lowest"))
    dealt = meeting.withColumn("share", F.pmod(F.xxhash64("id"), F.col("shares")))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("shares") - 1)))
    dealt = dealt.withColumns({"low": F.least("share", "other"), "high": F.greatest("share", "other")})
    wide = texts.mapInArrow(_wide_signatures, "id bigint, wide binary")
    place = ["part", "low", "high"]
    known = saved(wide.join(lowest, "id"), "compared-documents")
    rows = dealt.join(known, "id").select(*place, "share", "id", "label", "wide", "lowest").repartition(*place).sortWithinPartitions(*place)
    return rows.mapInArrow(_compared(least_estimate(percent, WIDE)), "a bigint, b bigint").distinct()


def _neighbours(reach: int, least: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Candidate pairs within `reach`, and as (a, null) each document that shares a region with one beyond it."""

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept, top, seen = None, None, 0

        def beyond(ids: np.ndarray) -> pa.RecordBatch:
            ids = np.unique(ids)
            return pa.RecordBatch.from_arrays([pa.array(ids), pa.nulls(len(ids), pa.int64())], names=["a", "b"])

        for batch in batches:
            if not len(batch):
                continue
            tree, ids, label = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("tree", "id", "label"))
            values = np.frombuffer(b"".join(batch.column("key").to_pylist()), np.uint16).reshape(-1, VALUES)
            region = np.column_stack([tree, values[:, :DEPTH]])
            top = region[0] if top is None else top
            # a region at the edge of a task can go on in the next one
            first = slice(max(0, reach + 1 - seen))
            yield beyond(ids[first][(region[first] == top).all(1)])
            seen += len(ids)
            old = 0
            if kept is not None:
                old = len(kept[0])
                ids, label, values, region = (np.concatenate(x) for x in zip(kept, (ids, label, values, region), strict=True))
            for step in range(1, min(reach + 1, len(ids) - 1) + 1):
                after = np.arange(max(old, step), len(ids))
                after = after[(region[after] == region[after - step]).all(1)]
                if step > reach:
                    yield beyond(np.concatenate([ids[after], ids[after - step]]))
                    continue
                after = after[label[after] != label[after - step]]
                after = after[(values[after] == values[after - step]).mean(1) >= least]
                a, b = ids[after], ids[after - step]
                yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], names=["a", "b"])
            kept = tuple(x[-reach - 1 :] for x in (ids, label, values, region))
        if kept is not None:
            yield beyond(kept[0][(kept[3] == kept[3][-1]).all(1)])

    return pairs


def forest_pairs(signatures: DataFrame, reach: int, least: float, connected: bool = False) -> DataFrame:
    """Pairs of ids near each other in one of the sorted orders whose labels differ; with a null `b`, ids
    that may have had a neighbour out of reach. If some are `connected`, regions of one label are left out."""
    whole, step = 2 * VALUES, 2 * VALUES // TREES
    orders = F.array(
        *[
            F.struct(
                F.lit(t).alias("tree"),
                F.expr(f"concat(substring(signature, {t * step + 1}, {whole}), substring(signature, 1, {t * step}))").alias("key"),
            )
            for t in range(TREES)
        ]
    )
    entries = signatures.select("id", "label", F.inline(orders))
    if connected:
        region = ["tree", F.substring("key", 1, 2 * DEPTH).alias("region")]
        labels = signatures.select("label", F.inline(orders)).groupBy(*region).agg(F.min("label").alias("low"), F.max("label").alias("high"))
        mixed = saved(labels.where("low <> high").select("tree", "region"), "mixed-regions")
        entries = entries.withColumn("region", region[1]).join(broadcast_if_small(mixed), ["tree", "region"], "left_semi").drop("region")
    ordered = entries.repartitionByRange("tree", "key", "id").sortWithinPartitions("tree", "key", "id")
    return ordered.mapInArrow(_neighbours(reach, least), "a bigint, b bigint").distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 85) -> DataFrame:
    """One row per row of `docs`: id, n_shingles, component_id, kept.

    Two documents are linked if 100 * shared shingles >= percent * all their shingles;
    component_id is the smallest id reachable by links, and only that document is kept. Null and
    blank texts have no shingles and are linked with nothing. Ids are integers, expected to be
    unique; rows that repeat an id get a result row each. Other columns are ignored.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    found = saved(
        docs.mapInArrow(_signatures, "id bigint, n_shingles bigint, print1 bigint, print2 bigint, signature binary"), "signatures"
    )
    same_set = ["n_shingles", "print1", "print2"]
    sets = saved(
        found.where("n_shingles > 0 AND id IS NOT NULL")
        .groupBy(*same_set)
        .agg(F.min("id").alias("id"), F.count("*").alias("copies"), F.min("signature").alias("signature")),
        "shingle-sets",
    )
    least = least_estimate(percent, VALUES)

    def shingles_of(pairs: DataFrame) -> DataFrame:
        ids = saved(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "near-ids")
        texts = docs.join(broadcast_if_small(ids), "id", "left_semi")
        return saved(texts.mapInArrow(_sets, "id bigint, shingles array<bigint>"), "near-shingles")

    def confirmed(pairs: DataFrame) -> DataFrame:
        shingles = shingles_of(pairs)
        left = shingles.select(F.col("id").alias("a"), F.col("shingles").alias("left"))
        right = shingles.select(F.col("id").alias("b"), F.col("shingles").alias("right"))
        both = F.size(F.array_intersect("left", "right"))
        shared = pairs.join(left, "a").join(right, "b").select("a", "b", both.alias("both"), (F.size("left") + F.size("right")).alias("sum"))
        return saved(shared.where(F.expr(f"100L * both >= {percent}L * (sum - both)")).select("a", "b"), "near-links")

    def labelled(links: DataFrame) -> DataFrame:
        nodes = saved(links.select(F.explode(F.array("a", "b")).alias("node")).distinct(), "linked-ids")
        return connected_components(nodes, links).withColumnRenamed("node", "id")

    # each search leaves to the next the documents that it could not compare with all others near them
    near = saved(forest_pairs(sets.select("id", "signature", F.col("id").alias("label")), NEIGHBOURS, least), "near-pairs")
    links = confirmed(near.where("b IS NOT NULL"))
    labels = labelled(links)
    for search in ("forest", "parts"):
        open_ids = near.where("b IS NULL").select(F.col("a").alias("id"))
        rest = sets.select("id", "signature").join(open_ids, "id").join(labels, "id", "left")
        rest = saved(rest.select("id", "signature", F.coalesce("label", "id").alias("label")), "open-sets")
        if rest.isEmpty():
            break
        if search == "forest":
            near = saved(forest_pairs(rest, FAR_NEIGHBOURS, least, connected=True), "near-pairs")
        else:
            near = saved(part_pairs(docs, rest, percent), "part-pairs")
        links = links.unionByName(confirmed(near.where("b IS NOT NULL")))
        labels = labelled(links)

    groups = sets.join(labels, "id", "left").where("copies > 1 OR label <> id")
    groups = saved(groups.select(*same_set, F.coalesce("label", "id").alias("component_id")), "near-groups")
    of_group = found.join(broadcast_if_small(groups), same_set, "left")
    component = F.coalesce("component_id", "id")
    return of_group.select(
        F.col("id").alias(id_col), "n_shingles", component.alias("component_id"), F.col("id").eqNullSafe(component).alias("kept")
    )


def near_duplicate_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate component of every document in `documents`."""
    return near_duplicates(read_raw(spark, source_dir, "documents"))
