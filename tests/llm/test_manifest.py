"""Merkle manifests against a plain tree of hashes, for groups of many sizes."""

import hashlib

import pytest
from pyspark.sql import functions as F

from touchline.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, tree int, item string, path string"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]])


def levels(nodes):
    out = [nodes]
    while len(nodes) > 1:
        nodes = [digest(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)]
        out.append(nodes)
    return out


def way_up(tree, at):
    steps = []
    for level in tree[:-1]:
        other = level[at ^ 1] if at ^ 1 < len(level) else ""
        steps.append((other, "") if at % 2 else ("", other))
        at //= 2
    return steps


def plain_proofs(rows):
    groups = {}
    for row in rows:
        groups.setdefault(row[2], []).append(row)
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {}
    for g in order:
        ranked = sorted((row[0] is not None, row[0] or 0, leaf(row)) for row in groups[g])
        trees[g] = levels([h for *_, h in ranked])
    top = levels([trees[g][-1][0] for g in order])
    return sorted(
        (h, trees[g][-1][0], top[-1][0], tuple(way_up(trees[g], i) + way_up(top, at)))
        for at, g in enumerate(order)
        for i, h in enumerate(trees[g][0])
    )


@pytest.fixture(scope="module")
def rows():
    """Made-up rows: groups of 1 to 600 documents, null groups, nulls in every column, repeated ids and whole rows."""
    sizes = {"de": 1, "en": 600, "es": 2, "fr": 257, "É": 3, "": 5, None: 64}
    out, i = [], 0
    for lang, size in sizes.items():
        for _ in range(size):
            i += 1
            text = None if i % 11 == 0 else "" if i % 13 == 0 else f"text é {i}"
            out.append((i * 37 % 10007, None if i % 5 == 0 else "s", lang, None if i % 7 == 0 else i, text, i, "x", "y"))
    return [*out, out[3], out[3], (out[9][0], "other", "en", 1, "same id", 0, None, None), (None, None, "en", None, None, 0, None, None)]


def test_proofs_equal_those_of_a_plain_tree(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    leaves = docs.withColumn("leaf", manifest.leaf_digest(*map(F.col, manifest.LEAF_COLUMNS)))
    found = manifest.merkle_proofs(leaves.withColumnRenamed("path", "file"), "lang", "doc_id")
    got = found.select("leaf", "subroot", "root", "path", manifest.folded(F.col("leaf"), F.col("path")).alias("again")).collect()
    assert sorted((r.leaf, r.subroot, r.root, tuple(map(tuple, r.path))) for r in got) == plain_proofs(rows)
    assert all(r.again == r.root for r in got)


def test_a_changed_row_no_longer_leads_to_the_root(spark, rows):
    docs = spark.createDataFrame(rows[:40], SCHEMA).drop("path")
    leaves = docs.withColumn("leaf", manifest.leaf_digest(*map(F.col, manifest.LEAF_COLUMNS)))
    other = manifest.leaf_digest(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), F.concat(F.coalesce("text", F.lit("")), F.lit("!")))
    found = manifest.merkle_proofs(leaves.withColumn("other", other), "lang", "doc_id")
    assert found.where(manifest.folded(F.col("other"), F.col("path")) == F.col("root")).count() == 0


def test_empty_table_has_no_proofs(spark):
    leaves = spark.createDataFrame([], "doc_id long, lang string, leaf string")
    assert manifest.merkle_proofs(leaves, "lang", "doc_id").count() == 0


def test_documents_are_verified_unless_changed(spark, sf0001):
    got = manifest.document_manifest(spark, sf0001)
    changed = (F.crc32(F.col("doc_id").cast("string")) % 7 == 0) & F.col("n_chars").isNotNull()
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", changed.alias("changed"))
    assert got.count() == docs.count()
    assert got.join(docs, "doc_id").where("verified = changed").count() == 0
