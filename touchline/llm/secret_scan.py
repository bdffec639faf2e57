"""Secrets in texts: an inverted index of trigrams picks candidates, regular expressions confirm them.

For each rule the trigrams that every match must contain are read off its pattern: alternatives,
each a set of trigrams. Documents are indexed by those trigrams only; an alternative's postings are
intersected, and only documents in the result are searched with the rule. Rules without mandatory
trigrams search every text. Everything runs as Spark expressions.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from re import _parser as regex_tree

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.llm.joins import broadcast_if_small, saved
from touchline.sources.raw import read_raw


@dataclass(frozen=True)
class Rule:
    """Leftmost matches of `pattern` whose `group` has at least `chars` characters."""

    kind: str
    pattern: str
    chars: int
    group: int = 0


RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 8, 2),
    Rule("access", r"AKIA[A-Z0-9]+", 16),
    Rule("hex", r"[0-9a-f]{32,}", 32),
    # up to the end line or, without one, to the end of the text
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----[\s\S]*?(?:-----END [A-Z ]*PRIVATE KEY-----|(?![\s\S]))", 1),
    Rule("google_key", r"AIza[0-9A-Za-z_-]{35}", 39),
)
#: The kinds that the digest of `document_secrets` covers.
BASE_KINDS = ("assign", "access", "hex")


def mandatory_trigrams(pattern: str) -> list[frozenset[str]]:
    """Sets of lower-case trigrams of which every match contains at least one whole set; none if a match may do without."""

    def walk(tree, runs: list[tuple[str, ...]]) -> list[tuple[str, ...]]:
        for op, value in tree:
            name = str(op)
            if name == "LITERAL":
                runs = [(*r[:-1], r[-1] + chr(value)) for r in runs]
            elif name == "SUBPATTERN":
                runs = walk(value[-1], runs)
            elif name == "BRANCH":
                runs = [r for branch in value[1] for r in walk(branch, runs)]
            else:
                runs = [(*r, "") for r in runs]
        return runs

    sets = [frozenset(run.lower()[i : i + 3] for run in runs for i in range(len(run) - 2)) for runs in walk(regex_tree.parse(pattern), [("",)])]
    return [] if any(not s for s in sets) else sets


def candidates(docs: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """Rows (row) with the kinds whose mandatory trigrams they contain; rules that have none are left out."""
    queries = [(r.kind, n, t, len(s)) for r in rules for n, s in enumerate(mandatory_trigrams(r.pattern)) for t in sorted(s)]
    wanted = F.array(*[F.lit(t) for t in sorted({q[2] for q in queries})])
    folded = docs.select("row", F.lower("text").alias("text"))
    postings = folded.select("row", F.explode(F.filter(wanted, lambda t: F.contains("text", t))).alias("trigram"))
    table = docs.sparkSession.createDataFrame(queries, "kind string, alternative int, trigram string, size int")
    met = postings.distinct().join(F.broadcast(table), "trigram").groupBy("row", "kind", "alternative", "size").agg(F.count("*").alias("n"))
    return met.where("n = size").groupBy("row").agg(F.collect_set("kind").alias("kinds"))


def _with_candidates(docs: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    found = broadcast_if_small(saved(candidates(docs, rules), "secret-candidates"))
    return docs.join(found, "row", "left")


def _searched(rule: Rule) -> Column:
    """The text where the rule has to look at it, else null."""
    return F.when(F.array_contains("kinds", rule.kind), F.col("text")) if mandatory_trigrams(rule.pattern) else F.col("text")


def _row_key(id_col: str, text_col: str) -> Column:
    return F.xxhash64(F.col(id_col), F.col(text_col))


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """One row per row of `docs`: id and spans, an array of (start, order, kind, end).

    Offsets are code points, end exclusive; spans are sorted by start, then by the order of the
    rules. Null and empty texts have none. Ids are only carried along. Other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    rows = rows.select("id", "text", _row_key("id", "text").alias("row"))

    def matches(order: int, rule: Rule) -> Column:
        text, pattern = _searched(rule), F.lit(rule.pattern)
        found, gaps = F.regexp_extract_all(text, pattern, F.lit(0)), F.split(text, rule.pattern)
        return F.when(
            F.size(found) > 0,
            F.zip_with(
                found,
                F.slice(gaps, 1, F.size(found)),
                lambda m, gap: F.struct(
                    F.lit(order).alias("order"),
                    F.lit(rule.kind).alias("kind"),
                    F.length(gap).alias("gap"),
                    F.length(m).alias("chars"),
                    (F.length(F.regexp_extract(m, rule.pattern, rule.group)) >= rule.chars).alias("ok"),
                ),
            ),
        ).otherwise(F.expr("array()"))

    every = F.concat(*[matches(order, rule) for order, rule in enumerate(rules)])
    hits = _with_candidates(rows, rules).select("row", F.posexplode(every).alias("n", "hit")).select("row", "n", "hit.*").distinct()
    so_far = Window.partitionBy("row", "order").orderBy("n")
    end = F.sum(F.col("gap") + F.col("chars")).over(so_far)
    spans = hits.select("row", "order", "kind", "ok", (end - F.col("chars")).alias("start"), end.alias("end")).where("ok")
    by_row = spans.groupBy("row").agg(F.array_sort(F.collect_list(F.struct("start", "order", "kind", "end"))).alias("spans"))
    none = F.expr("cast(array() as array<struct<start:bigint,order:int,kind:string,end:bigint>>)")
    return rows.select("id", "row").join(by_row, "row", "left").select(F.col("id").alias(id_col), F.coalesce("spans", none).alias("spans"))


def redact_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rules: tuple[Rule, ...] = RULES, mark: str = "[SECRET]") -> DataFrame:
    """`docs` with every secret replaced by `mark`; all rows, all other columns and null texts stay as they are."""
    names = docs.columns
    rows = docs.select(F.struct("*").alias("whole"), F.col(text_col).cast("string").alias("text"), _row_key(id_col, text_col).alias("row"))
    marked = _with_candidates(rows, rules)

    def clean(rule: Rule) -> Column:
        text = _searched(rule)
        found, gaps = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0)), F.split(text, rule.pattern)
        long_enough = lambda m: F.length(F.regexp_extract(m, rule.pattern, rule.group)) >= rule.chars
        kept = F.transform(found, lambda m: F.when(long_enough(m), F.lit(mark)).otherwise(m))
        joined = F.array_join(F.zip_with(gaps, F.concat(kept, F.array(F.lit(""))), lambda gap, m: F.concat(gap, m)), "")
        return F.when(F.size(found) > 0, joined).otherwise(F.col("text"))

    for rule in rules:
        marked = marked.withColumn("text", clean(rule))
    return marked.select(*[F.col("text").alias(text_col) if n == text_col else F.col("whole")[n].alias(n) for n in names])


def document_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Secrets found in every document: counts, a digest of the base kinds' spans, and all spans."""
    found = find_secrets(read_raw(spark, source_dir, "documents"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select("doc_id", *map(count, BASE_KINDS), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
