"""Fuzzy record linkage: all pairs of records with equal block keys and similar names.

A pair links when both block keys are equal and non-NULL and ``score(a, b) > t`` (see
:mod:`touchline.functions.similarity`). ``similar_pairs`` compares names inside a block only,
and tells most pairs apart without computing their distance:

1. **Grid.** One crowded block (a placeholder birth date, say) would be compared in a single
   task. It is dealt over a grid instead: each name has a row as a left name and a column as a
   right name, so any two names meet in exactly one cell, and a cell's work is bounded however
   large the block is.
2. **Signature filter.** A name is a multiset of characters; tag the k-th occurrence of a
   character as token ``(char, k)`` so it becomes a set. ``d`` edits leave at most ``d`` tokens
   of either name without a partner, which a 128-bit signature per name checks by counting bits.
3. **Verify** each remaining pair with the exact score (bounded Levenshtein) where it is found.

The result is exact: no linked pair is missed and none is added. Only names are shuffled, never
the pairs that are compared, so the data moved grows with the records and not with their pairs.

Repeated rows count once here; callers that keep copies count them rather than linking each copy.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from touchline.functions.similarity import DEFAULT_THRESHOLD, bounded_distance, longer_length, max_distance


@F.pandas_udf(StructType().add("low", LongType()).add("high", LongType()))
def name_signature(names: pd.Series) -> pd.DataFrame:
    """A name's 128-bit signature, in which the k-th occurrence of each character sets a bit.

    A bit that only one of two names has stands for at least one token that only it has.
    """
    packed = bytearray()
    for name in names:
        seen, bits = {}, 0
        for ch in name:
            k = seen.get(ch, 0)
            seen[ch] = k + 1
            bits |= 1 << (ord(ch) + 43 * k) % 128
        packed += bits.to_bytes(16, "little")
    return pd.DataFrame(np.frombuffer(bytes(packed), "<i8").reshape(-1, 2), columns=["low", "high"])


# Blocks with at most this many names are never divided.
SMALL_BLOCK = 64

# Names of a crowded block that share a row or column of its grid.
GRID_NAMES = 1024


def similar_pairs(
    left: DataFrame,
    right: DataFrame,
    *,
    left_id: str,
    right_id: str,
    left_name: str,
    right_name: str,
    left_block: str,
    right_block: str,
    threshold: float = DEFAULT_THRESHOLD,
    small_block: int | None = None,
) -> DataFrame:
    """All ``(left_id, right_id, score)`` with equal blocks and ``score > threshold``, exactly."""
    both = left.select(
        F.lit(0).alias("__src"), F.col(left_id).alias("__id"), F.col(left_name).alias("__name"),
        F.col(left_block).alias("__block"),
    ).unionByName(
        right.select(
            F.lit(1).alias("__src"), F.col(right_id).alias("__id"), F.col(right_name).alias("__name"),
            F.col(right_block).alias("__block"),
        )
    )
    pairs = similar_pairs_across(
        both, source="__src", id_col="__id", name="__name", block="__block", threshold=threshold,
        small_block=SMALL_BLOCK if small_block is None else small_block,
    )
    return pairs.select(F.col("left_id").alias(left_id), F.col("right_id").alias(right_id), "score")


def candidate_pairs(
    records: DataFrame,
    *,
    source: str,
    id_col: str,
    name: str,
    block: str,
    threshold: float = DEFAULT_THRESHOLD,
    small_block: int = SMALL_BLOCK,
    grid_names: int = GRID_NAMES,
) -> DataFrame:
    """Every pair that can link, once, and the few others that pass the filters.

    Columns: ``__ls``, ``__lid``, ``__rs``, ``__rid`` and the names ``__ln`` and ``__rn``. Blocks of
    more than ``small_block`` names are dealt over a grid with ``grid_names`` to a line.
    """
    recs = records.select(
        F.col(source).alias("__s"), F.col(id_col).alias("__id"), F.col(name).alias("__name"), F.col(block).alias("__block")
    ).distinct()
    names = recs.where("__name IS NOT NULL AND __block IS NOT NULL AND length(__name) > 0")
    # One row per distinct block key (for birth dates, bounded by the calendar).
    sizes = names.groupBy("__block").agg(F.count("*").alias("__bsize"), F.min("__s").alias("__first"), F.max("__s").alias("__last"))
    sized = names.join(sizes.where("__first < __last"), "__block").withColumns(
        {"__len": F.length("__name"), "__sig": name_signature("__name")}
    )
    lines = F.when(F.col("__bsize") <= small_block, F.lit(1).cast("bigint")).otherwise(F.ceil(F.col("__bsize") / grid_names))
    own, every = F.pmod(F.xxhash64("__id"), lines), F.explode(F.sequence(F.lit(0).cast("bigint"), lines - 1))

    def side(names: DataFrame, short: str) -> DataFrame:
        columns = {"s": "__s", "id": "__id", "n": "__name", "len": "__len", "low": "__sig.low", "high": "__sig.high"}
        return names.select("__block", "__row", "__column", *[F.col(c).alias(f"__{short}{k}") for k, c in columns.items()])

    # a block's last source has no partner to its right, its first none to its left
    left = side(sized.where("__s < __last").withColumn("__row", own).withColumn("__column", every), "l")
    right = side(sized.where("__s > __first").withColumn("__column", own).withColumn("__row", every), "r")
    most = max_distance(F.greatest("__llen", "__rlen"), threshold)
    alone = lambda a, b: sum(F.bit_count(F.col(f"__{a}{half}").bitwiseAND(F.bitwise_not(f"__{b}{half}"))) for half in ("low", "high"))
    return (
        left.join(right, ["__block", "__row", "__column"])
        .where(F.col("__ls") < F.col("__rs"))
        # the distance is at least the difference in length
        .where(F.abs(F.col("__llen") - F.col("__rlen")) <= most)
        .where((alone("l", "r") <= most) & (alone("r", "l") <= most))
        .select("__ls", "__lid", "__rs", "__rid", "__ln", "__rn")
    )


def similar_pairs_across(
    records: DataFrame,
    *,
    source: str,
    id_col: str,
    name: str,
    block: str,
    threshold: float = DEFAULT_THRESHOLD,
    small_block: int = SMALL_BLOCK,
) -> DataFrame:
    """Linked pairs between records of different sources, in one pass over all sources.

    ``records`` has one row per ``(source, id)``. Returns ``left_source``, ``left_id``,
    ``right_source``, ``right_id`` and ``score`` with ``left_source < right_source``.
    """
    pairs = candidate_pairs(
        records, source=source, id_col=id_col, name=name, block=block, threshold=threshold, small_block=small_block
    )
    longer = longer_length("__ln", "__rn")
    distance = bounded_distance("__ln", "__rn", F.greatest(max_distance(longer, threshold), F.lit(0)))
    return (
        pairs.withColumn("__d", distance)
        .where(F.col("__d") >= 0)
        .withColumn("score", F.try_divide((longer - F.col("__d")).cast("double"), longer.cast("double")))
        .where(F.col("score") > F.lit(threshold))
        .select(
            F.col("__ls").alias("left_source"), F.col("__lid").alias("left_id"),
            F.col("__rs").alias("right_source"), F.col("__rid").alias("right_id"), "score",
        )
    )


def record_id(*cols: str) -> F.Column:
    """A content id for a record: two independent 64-bit hashes of all its columns.

    Identical records get the same id, so repeated rows are linked once and counted. The hash
    passes over NULLs, so which columns are NULL is hashed along.
    """
    nulls = F.concat(*[F.when(F.col(c).isNull(), "1").otherwise("0") for c in cols])
    return F.struct(F.xxhash64(nulls, *cols).alias("h1"), F.xxhash64(F.lit("touchline"), nulls, *cols).alias("h2"))
