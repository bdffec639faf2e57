"""Merkle manifest of a table: one root digest for all rows, and a proof for each row.

Every row becomes a leaf digest. The leaves of a group, in the order of their ids, are hashed in
pairs until one is left, the group's root; the roots of all groups are hashed likewise into the root
of the table. Whoever knows that root can check a row with the digests beside its way up.

A leaf's place in its group is written as a block number and BITS binary digits. Rows of a block are
nested into their parents digit by digit, so a block ends as one struct that holds its whole subtree.
All steps of a block happen in one task, over at most ``2 ** BITS`` leaves, however large the group.
Blocks are the leaves of the next storey. Digests above a block are passed down to it as a whole, and
a last transform and explode gives each leaf its proof.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.llm.joins import broadcast_if_small, saved
from touchline.sources.raw import read_raw

#: Binary digits of a leaf's place within its block.
BITS = 8
LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")

NO_STEPS = "cast(array() AS array<struct<before: string, after: string>>)"


def digest(*values: Column) -> Column:
    """Lower-case hex SHA-256 of the values written one after another."""
    return F.sha2(F.concat(*values), 256)


def leaf_digest(*values: Column) -> Column:
    """Digest of a row's values, each with its length in bytes, so that no two rows are written alike."""
    written = (F.concat(F.octet_length(v.cast("string")).cast("string"), F.lit(":"), v.cast("string")) for v in values)
    return digest(*[F.coalesce(w, F.lit("-")) for w in written])


def numbered(leaves: DataFrame) -> DataFrame:
    """Add ``place``, counted from 0 within the row's ``tree`` by (order, hash), and the tree's ``size``.

    Rows are sorted over all tasks; a small table tells how many rows of a tree lie in earlier tasks.
    """
    ordered = leaves.repartitionByRange("tree", "order", "hash").sortWithinPartitions("tree", "order", "hash")
    ordered = saved(ordered.withColumn("row", F.monotonically_increasing_id()), "ordered-leaves")
    task = F.shiftright("row", 33)
    runs = ordered.groupBy("tree", task.alias("task")).agg(F.min("row").alias("first"), F.count("*").alias("rows"))
    tree = Window.partitionBy("tree")
    earlier = F.sum("rows").over(tree.orderBy("task")) - F.col("rows")
    shifts = runs.select(F.col("tree").alias("of_tree"), "task", (earlier - F.col("first")).alias("shift"), F.sum("rows").over(tree).alias("size"))
    shifts = saved(shifts, "leaf-shifts")
    same = ordered["tree"].eqNullSafe(shifts["of_tree"]) & (task == shifts["task"])
    return ordered.join(broadcast_if_small(shifts), same).withColumn("place", F.col("row") + F.col("shift")).drop("of_tree", "task", "shift", "row")


def nested(leaves: DataFrame) -> DataFrame:
    """One row per block: tree, size, block, and ``node`` with the block's digest and its subtree.

    A tree that has one node left below a digit is complete; further digits leave it as it is.
    """
    digits = [f"digit_{i}" for i in range(BITS)]
    rows = leaves.select(
        "tree", "size", F.shiftright("place", BITS).alias("block"), F.struct("hash", "item").alias("node"),
        *[F.shiftright("place", i).bitwiseAND(F.lit(1)).cast("int").alias(d) for i, d in enumerate(digits)],
    ).repartition("tree", "block")
    for i, digit in enumerate(digits):
        pair = F.array_sort(F.collect_list(F.struct(digit, "node")))
        rows = rows.groupBy("tree", "size", "block", *digits[i + 1 :]).agg(F.transform(pair, lambda x: x["node"]).alias("below"))
        hashes = F.array_join("below.hash", "")
        parent = F.when(F.col("size") > 1 << i, F.sha2(hashes, 256)).otherwise(hashes)
        rows = rows.select("tree", "size", "block", *digits[i + 1 :], F.struct(parent.alias("hash"), "below").alias("node"))
    return rows


def _unnested(node: Column, steps: Column, digit: int = BITS - 1) -> Column:
    """Leaves below ``node`` in order, each with its way up: the digests before and after its own."""
    if digit < 0:
        return F.array(F.struct(node["hash"].alias("hash"), node["item"].alias("item"), steps.alias("path")))

    def child(below: Column, side: Column) -> Column:
        before = F.when(side == 1, node["below"][0]["hash"]).otherwise("")
        after = F.when((side == 0) & (F.size(node["below"]) == 2), F.get(node["below"], F.lit(1))["hash"]).otherwise("")
        step = F.when(F.col("size") > 1 << digit, F.array(F.struct(before.alias("before"), after.alias("after"))))
        return _unnested(below, F.concat(F.coalesce(step, F.expr(NO_STEPS)), steps), digit - 1)

    return F.flatten(F.transform(node["below"], child))


def _storeys(leaves: DataFrame) -> list[DataFrame]:
    """Blocks of leaves, blocks of these blocks, and so on until every tree is one block."""
    storeys = [saved(nested(leaves), "hashed-blocks")]
    while not storeys[-1].where(F.col("size") > 1 << BITS).isEmpty():
        below = storeys[-1].select("tree", F.ceil(F.col("size") / (1 << BITS)).alias("size"), F.col("block").alias("place"), "node.hash", F.col("block").alias("item"))
        storeys.append(saved(nested(below), "hashed-blocks"))
    return storeys


def _proven(storeys: list[DataFrame], above: DataFrame) -> DataFrame:
    """Leaves of the lowest storey with ``hash``, ``item``, their ``path`` and what ``above`` says of their tree.

    ``above`` has one row per tree: tree, path (from the tree's root on) and other columns.
    """
    more = [c for c in above.columns if c not in ("tree", "path")]
    above = above.withColumn("item", F.lit(0).cast("long"))
    for blocks in reversed(storeys):
        upper = above.select(F.col("tree").alias("of_tree"), F.col("item").alias("of_block"), "path", *more)
        found = blocks.join(upper, blocks["tree"].eqNullSafe(upper["of_tree"]) & (blocks["block"] == upper["of_block"]))
        above = found.select("tree", *more, F.inline(_unnested(F.col("node"), F.col("path"))))
    return above


def merkle_proofs(leaves: DataFrame, group_col: str, order_col: str, hash_col: str = "leaf") -> DataFrame:
    """All rows and columns of `leaves` with ``subroot``, ``root`` and ``path``.

    `hash_col` holds each row's digest. Groups ascend by `group_col`, null first; rows within a group
    by `order_col`, ties by digest, so the order in which rows arrive never matters. ``path`` lists the
    digests ``before`` and ``after`` the row's own at each step up; both are empty where a node goes up
    alone. An empty table gives no rows.
    """
    columns = F.struct(*[F.col(f"`{c}`") for c in leaves.columns])
    rows = leaves.select(F.col(group_col).alias("tree"), F.col(order_col).alias("order"), F.col(hash_col).alias("hash"), columns.alias("item"))
    storeys = _storeys(numbered(saved(rows, "leaves")))
    roots = storeys[-1].select(F.lit(0).alias("tree"), F.col("tree").alias("order"), "node.hash", F.struct(F.col("tree").alias("group")).alias("item"))
    upper = _storeys(numbered(roots))
    top = upper[-1].select("tree", F.expr(NO_STEPS).alias("path"), F.col("node.hash").alias("root"))
    groups = _proven(upper, top).select(F.col("item.group").alias("tree"), "path", "root", F.col("hash").alias("subroot"))
    return _proven(storeys, saved(groups, "group-roots")).select("item.*", "subroot", "root", "path")


def folded(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf's digest and its path."""
    return F.aggregate(path, leaf, lambda below, step: digest(step["before"], below, step["after"]))


def document_manifest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Leaf, roots and digest of the proof of every document, and whether its row, with one more in
    n_chars where 7 divides the CRC-32 of the id, still leads to the root."""
    docs = read_raw(spark, source_dir, "documents")
    changed = [F.col(c) + 1 if c == "n_chars" else F.col(c) for c in LEAF_COLUMNS]
    tampered = F.when(F.crc32(F.col("doc_id").cast("string")) % 7 == 0, leaf_digest(*changed))
    leaves = docs.select("doc_id", "lang", leaf_digest(*map(F.col, LEAF_COLUMNS)).alias("leaf"), tampered.alias("tampered"))
    proof = F.array_join(F.transform("path", lambda step: F.concat(step["before"], step["after"])), "")
    return merkle_proofs(leaves, "lang", "doc_id").select(
        "doc_id", "leaf", "subroot", "root", F.sha2(proof, 256).alias("proof_sha256"),
        folded(F.coalesce("tampered", "leaf"), F.col("path")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
