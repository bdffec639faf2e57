"""Player linking across three providers: the blend, the id crosswalk and linkage reports.

The blend links provider 1 with provider 2 (full outer: equal birth date and similar
names), then the result with provider 3, which may link through either earlier provider.
Every qualifying pair is kept: no best-match step, no transitive closure. Each output row
carries each provider's record as a struct (all fields NULL when absent) and a global id,
the 32-bit Murmur3 hash of the first non-NULL name and birth date in provider order.

How it runs on Spark:

* Identical records are collapsed first and carry a copy count, so a record repeated many
  times is linked once; output rows are expanded back to their copies at the end.
* Pairs come from :func:`touchline.operators.linkage.similar_pairs_across`, which compares the
  names of equal birth dates and spreads the pairs of a crowded date over many tasks.
* The outer joins are rebuilt from pairs: matched pairs, plus records of each side with
  no partner. Provider 3 links to a provider 1+2 row through either record, so each record
  brings the provider 3 records linked to it as a list. The linked sets are formed from these
  lists in the last step: far more sets than records can exist, and none is shuffled or saved.
* A report names the fields that it needs; the others are left out before anything is linked.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.similarity import DEFAULT_THRESHOLD
from touchline.operators.contract import conform
from touchline.operators.graph import LINKS_AT_ONCE, linked_to_smallest
from touchline.operators.linkage import record_id, similar_pairs_across
from touchline.plans.players import normalize
from touchline.schemas import BLENDED_PLAYER, PLAYER, PLAYER_EXTRA, PLAYER_ID_TABLE
from touchline.session import job_folder, materialize
from touchline.sources.raw import read_providers
from touchline.sources.tables import Layers, insert_overwrite, save_as_table

EXTRA_FIELDS = tuple(f.name for f in PLAYER_EXTRA.fields)
BASE_FIELDS = tuple(f.name for f in PLAYER.fields)
CROSSWALK_FIELDS = ("player_name", "date_of_birth", "provider_id", "nickname")

# Multiplicities above this are expanded in steps so that no single task emits them all.
COPY_CHUNK = 4096
COPY_LEVELS = 2


def distinct_records(df: DataFrame, k: int) -> DataFrame:
    """Distinct records of provider ``k`` with their copy count: ``id{k}``, ``r{k}``, ``n{k}``."""
    cols = list(df.columns)
    return df.groupBy(*cols).agg(F.count("*").alias(f"n{k}")).select(
        record_id(*cols).alias(f"id{k}"),
        F.struct(*[F.col(c) for c in cols]).alias(f"r{k}"),
        F.col(f"n{k}"),
        F.col("player_name").alias(f"name{k}"),
        F.col("date_of_birth").alias(f"dob{k}"),
    )


def pairs_of(pairs: DataFrame, ka: int, kb: int) -> DataFrame:
    return pairs.where((F.col("left_source") == ka) & (F.col("right_source") == kb)).select(
        F.col("left_id").alias(f"id{ka}"), F.col("right_id").alias(f"id{kb}"), "score"
    )


def _null_side(k: int, struct_type) -> list[F.Column]:
    """An absent provider: NULL id and NULL record."""
    return [
        F.lit(None).cast("bigint").alias(f"id{k}"),
        F.lit(None).cast(struct_type).alias(f"r{k}"),
    ]


def blend_records(
    p1: DataFrame, p2: DataFrame, p3: DataFrame, threshold: float = DEFAULT_THRESHOLD, fields: tuple[str, ...] = EXTRA_FIELDS
) -> DataFrame:
    """Linked record sets before copy expansion: ``id1..3``, ``r1..3`` (NULL when absent), ``n`` copies.

    ``p1``..``p3`` are normalized provider lists. The distinct records and the linked pairs
    are each saved once (``materialize``) because every later join reads them again. The records
    keep only ``fields``, which must include the name and birth date; those that differ in other
    fields only become copies of each other. No row has more than ``COPY_CHUNK`` copies, save those
    that ``split_copies`` leaves whole.
    """
    def kept(df: DataFrame) -> DataFrame:
        return df.select(*[F.col(f) if f in df.columns else F.lit(None).cast(PLAYER_EXTRA[f].dataType).alias(f) for f in fields])

    records = distinct_records(kept(p1), 0).withColumn("src", F.lit(1))
    for k, df in ((2, p2), (3, p3)):
        records = records.unionByName(distinct_records(kept(df), 0).withColumn("src", F.lit(k)))
    # numbers are shorter than content ids; a record's links are kept as lists of them
    recs = materialize(records.withColumn("id0", F.monotonically_increasing_id()))

    def side(k: int) -> DataFrame:
        return recs.where(F.col("src") == k).select(
            F.col("id0").alias(f"id{k}"), F.col("r0").alias(f"r{k}"), F.col("n0").alias(f"n{k}")
        )

    t = recs.schema["r0"].dataType
    pairs = materialize(
        similar_pairs_across(
            recs.select("src", F.col("id0").alias("id"), F.col("name0").alias("name"), F.col("dob0").alias("dob")),
            source="src", id_col="id", name="name", block="dob", threshold=threshold,
        )
    )

    d1, d2, d3 = side(1), side(2), side(3)
    p12 = pairs_of(pairs, 1, 2).select("id1", "id2")

    def with_third(d: DataFrame, k: int) -> DataFrame:
        """Provider ``k``'s records, each with the provider 3 records linked to it."""
        linked = pairs_of(pairs, k, 3).join(d3, "id3").groupBy(f"id{k}").agg(F.collect_list(F.struct("id3", "r3", "n3")).alias("via"))
        return d.join(linked, f"id{k}", "left")

    def add_third(rows: DataFrame, via: Column) -> DataFrame:
        """Each row with each of ``via``, or as it is if there is none."""
        rows = rows.select("id1", "r1", "id2", "r2", "n", F.explode_outer(via).alias("c"))
        return rows.select("id1", "r1", "id2", "r2", "c.id3", "c.r3", (F.col("n") * F.coalesce("c.n3", F.lit(1))).alias("n"))

    v1, v2 = with_third(d1, 1), with_third(d2, 2)
    n12 = (F.col("n1") * F.col("n2")).alias("n")
    through1 = p12.join(d2, "id2").join(v1.where("via IS NOT NULL"), "id1").select("id1", "r1", "id2", "r2", n12, "via")
    # One that links through both records of a row joins it once, through the first.
    seen = F.coalesce("via.id3", F.array().cast("array<bigint>")).alias("seen")
    rest = F.filter("via", lambda c: ~F.array_contains("seen", c["id3"])).alias("rest")
    through2 = p12.join(v1.select("id1", "r1", "n1", seen), "id1").join(v2, "id2").select("id1", "r1", "id2", "r2", n12, "seen", rest)
    alone1 = v1.join(p12, "id1", "left_anti").select("id1", "r1", *_null_side(2, t), F.col("n1").alias("n"), "via")
    alone2 = v2.join(p12, "id2", "left_anti").select(*_null_side(1, t), "id2", "r2", F.col("n2").alias("n"), "via")
    with_ab = (
        add_third(through1, F.col("via"))
        .unionByName(add_third(through2.where("size(rest) > 0 OR size(seen) = 0"), F.col("rest")))
        .unionByName(add_third(alone1, F.col("via")))
        .unionByName(add_third(alone2, F.col("via")))
    )
    linked3 = pairs.where(F.col("right_source") == 3).select(F.col("right_id").alias("id3"))
    c_alone = d3.join(linked3, "id3", "left_anti").select(
        *_null_side(1, t), *_null_side(2, t), "id3", "r3", F.col("n3").alias("n")
    )
    rows = with_ab.unionByName(c_alone)
    most = math.prod(r[0] for r in recs.groupBy("src").agg(F.max("n0")).collect())
    # Splitting reads the rows several times, so they are saved, but only if a row can have that many copies.
    return rows if most <= COPY_CHUNK else split_copies(materialize(rows))


def split_copies(df: DataFrame, n: str = "n", chunk: int = COPY_CHUNK, levels: int | None = None) -> DataFrame:
    """Divide rows with many copies into several rows with fewer, so that no task has to repeat them all.

    Rows with more than ``chunk`` copies are split into at most ``chunk`` pieces of nearly
    equal count, spread round-robin over tasks, and split again until every piece holds at
    most ``chunk`` copies (``levels`` rounds cover up to ``chunk ** (levels + 1)`` copies,
    7e10 with the defaults). Rows with few copies skip all of that.
    """
    ready = [df.where(F.col(n) <= chunk)]
    rest = df.where(F.col(n) > chunk)
    for level in range(COPY_LEVELS if levels is None else levels):
        pieces = F.least(F.lit(chunk).cast("bigint"), F.ceil(F.col(n) / F.lit(chunk)).cast("bigint"))
        split = (
            rest.withColumn("__pieces", pieces)
            .withColumn("__i", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("__pieces") - 1)))
            .withColumn(
                n,
                F.floor(F.col(n) / F.col("__pieces")).cast("bigint")
                + F.when(F.col("__i") < F.col(n) % F.col("__pieces"), F.lit(1)).otherwise(F.lit(0)),
            )
            .drop("__pieces", "__i")
        )
        if level == 0:
            # spread the pieces once; later splits stay in the task that holds the piece
            split = split.repartition(max(chunk // 64, 1))
        ready.append(split.where(F.col(n) <= chunk))
        rest = split.where(F.col(n) > chunk)
    # pieces still above ``chunk`` after every level are expanded as they are: never dropped
    ready.append(rest)
    out = ready[0]
    for r in ready[1:]:
        out = out.unionByName(r)
    return out


def repeat_rows(df: DataFrame, n: str = "n") -> DataFrame:
    """Repeat each row ``n`` times, where it stands."""
    return df.withColumn("__c", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col(n)))).drop("__c", n)


def expand_copies(df: DataFrame, n: str = "n", chunk: int = COPY_CHUNK, levels: int | None = None) -> DataFrame:
    """Repeat each row ``n`` times without building a large array in any row."""
    return repeat_rows(split_copies(df, n, chunk, levels), n)


def global_player_id(r1: str = "r1", r2: str = "r2", r3: str = "r3", hash_name: str = "murmur3") -> F.Column:
    """Hash of the first non-NULL name and birth date in provider order.

    ``murmur3`` (the default) is Spark's 32-bit ``hash`` widened to bigint; unrelated people
    can collide. ``xxhash64`` gives a 64-bit id with far fewer collisions but other values.
    """
    name = F.coalesce(*[F.col(r)["player_name"] for r in (r1, r2, r3)])
    dob = F.coalesce(*[F.col(r)["date_of_birth"] for r in (r1, r2, r3)])
    if hash_name == "xxhash64":
        return F.xxhash64(name, dob)
    return F.hash(name, dob).cast("bigint")


def _provider_struct(r: str, fields) -> F.Column:
    return F.struct(*[F.col(r)[f].alias(f) for f in fields])


def blend_view(records: DataFrame) -> DataFrame:
    """Public blend rows (one per copy): global id and one struct per provider."""
    return repeat_rows(
        records.select(
            global_player_id().alias("global_player_id"),
            _provider_struct("r1", EXTRA_FIELDS).alias("provider_1"),
            _provider_struct("r2", EXTRA_FIELDS).alias("provider_2"),
            _provider_struct("r3", BASE_FIELDS).alias("provider_3"),
            "n",
        )
    )


def crosswalk_view(records: DataFrame) -> DataFrame:
    """Silver id table rows (one per copy): global id, display name, birth date, provider ids."""
    name = F.coalesce(
        F.col("r2")["nickname"], F.col("r1")["player_name"], F.col("r2")["player_name"], F.col("r3")["player_name"]
    )
    dob = F.coalesce(*[F.col(r)["date_of_birth"] for r in ("r1", "r2", "r3")])
    return repeat_rows(
        records.select(
            global_player_id().alias("global_player_id"),
            name.alias("name"),
            dob.alias("dob"),
            F.col("r1")["provider_id"].alias("provider_id1"),
            F.col("r2")["provider_id"].alias("provider_id2"),
            F.col("r3")["provider_id"].alias("provider_id3"),
            "n",
        )
    )


def normalized_providers(p1: DataFrame, p2: DataFrame, p3: DataFrame):
    return (
        conform(normalize(p1, 1), PLAYER_EXTRA, "provider_1_players"),
        conform(normalize(p2, 2), PLAYER_EXTRA, "provider_2_players"),
        conform(normalize(p3, 3), PLAYER, "provider_3_players"),
    )


def blend(p1: DataFrame, p2: DataFrame, p3: DataFrame) -> DataFrame:
    """The blend from raw provider lists."""
    return conform(blend_view(blend_records(*normalized_providers(p1, p2, p3))), BLENDED_PLAYER, "blended_player")


def crosswalk(p1: DataFrame, p2: DataFrame, p3: DataFrame) -> DataFrame:
    """The player id table from raw provider lists."""
    records = blend_records(*normalized_providers(p1, p2, p3), fields=CROSSWALK_FIELDS)
    return conform(crosswalk_view(records), PLAYER_ID_TABLE, "player_id_table")


# Reports on the blend.


def unmatched(records: DataFrame) -> DataFrame:
    """Records linked to no other provider, one row per copy."""
    present = sum(F.col(f"id{k}").isNotNull().cast("int") for k in (1, 2, 3))
    record = F.coalesce("r1", "r2", "r3")
    provider = F.when(F.col("id1").isNotNull(), 1).when(F.col("id2").isNotNull(), 2).otherwise(3)
    return repeat_rows(
        records.where(present == 1).select(
            provider.alias("provider"), *[record[c].alias(c) for c in ("provider_id", "player_name", "date_of_birth")], "n"
        )
    )


def conflicts(records: DataFrame) -> DataFrame:
    """Linked sets whose providers disagree on gender (first letter, any case) or country."""
    present = sum(F.col(f"id{k}").isNotNull().cast("int") for k in (1, 2, 3))
    g = [F.lower(F.substring(F.col(f"r{k}")["gender"], 1, 1)) for k in (1, 2, 3)]
    c = [F.col(f"r{k}")["country"] for k in (1, 2, 3)]

    def disagree(vals):
        arr = F.array_compact(F.array(*vals))
        return F.size(F.array_distinct(arr)) > 1

    out = records.where(present >= 2).select(
        global_player_id().alias("global_player_id"),
        F.col("r1")["provider_id"].alias("provider_id1"),
        F.col("r2")["provider_id"].alias("provider_id2"),
        F.col("r3")["provider_id"].alias("provider_id3"),
        disagree(g).alias("gender_conflict"),
        disagree(c).alias("country_conflict"),
        "n",
    )
    return repeat_rows(out.where(F.col("gender_conflict") | F.col("country_conflict")))


def id_collisions(records: DataFrame) -> DataFrame:
    """Global ids shared by more than one (name, birth date) pair."""
    pair = F.struct(
        F.coalesce(*[F.col(f"r{k}")["player_name"] for k in (1, 2, 3)]).alias("name"),
        F.coalesce(*[F.col(f"r{k}")["date_of_birth"] for k in (1, 2, 3)]).alias("dob"),
    )
    return (
        records.groupBy(global_player_id().alias("global_player_id"))
        .agg(F.count_distinct(pair).alias("pairs"))
        .where(F.col("pairs") > 1)
    )


def coverage(crosswalk_rows: DataFrame) -> DataFrame:
    """Crosswalk rows per combination of providers present."""
    return crosswalk_rows.groupBy(
        F.col("provider_id1").isNotNull().alias("has1"),
        F.col("provider_id2").isNotNull().alias("has2"),
        F.col("provider_id3").isNotNull().alias("has3"),
    ).agg(F.count("*").alias("rows"))


def linkable_records(normalized: DataFrame) -> DataFrame:
    """Distinct ``(provider, provider_id, player_name, date_of_birth)`` with no NULLs; the id is the triple."""
    return (
        normalized.where(
            F.col("provider_id").isNotNull() & F.col("player_name").isNotNull() & F.col("date_of_birth").isNotNull()
        )
        .select("provider", "provider_id", "player_name", "date_of_birth")
        .distinct()
        .withColumn("rid", F.struct("provider_id", "player_name", "date_of_birth"))
    )


def record_pairs(normalized: DataFrame, providers=(1, 2, 3), threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Linked pairs of distinct records between the given providers (exact, see ``similar_pairs_across``)."""
    recs = linkable_records(normalized.where(F.col("provider").isin(*providers)))
    return similar_pairs_across(
        recs, source="provider", id_col="rid", name="player_name", block="date_of_birth", threshold=threshold
    )


def best_matches(pairs12: DataFrame) -> DataFrame:
    """Pairs of provider 1 and 2 records that are each other's best candidate.

    A record's best candidate has the highest score, then the smaller provider id, then the
    smaller name. Each pair offers its two records to each other, and one aggregate (``min`` of a
    struct) keeps each record's best. It combines partially before the shuffle, so a record with
    very many candidates is never gathered into one group, and pairs are found only once.
    """
    p = pairs12.where((F.col("left_source") == 1) & (F.col("right_source") == 2))

    def offer(record: str, other: str) -> Column:
        rank = F.struct((-F.col("score")).alias("s"), F.col(f"{other}_id.provider_id").alias("i"),
                        F.col(f"{other}_id.player_name").alias("n"), F.col(f"{other}_id").alias("id"))
        return F.struct(F.col(f"{record}_source").alias("source"), F.col(f"{record}_id").alias("id"), rank.alias("b"))

    offers = p.select(F.explode(F.array(offer("left", "right"), offer("right", "left"))).alias("o")).select("o.*")
    best = materialize(offers.groupBy("source", "id").agg(F.min("b").alias("b")))
    of_left = best.where("source = 1").select(F.col("id").alias("l"), F.col("b.id").alias("r"), (-F.col("b.s")).alias("score"))
    of_right = best.where("source = 2").select(F.col("b.id").alias("l"), F.col("id").alias("r"))
    return of_left.join(of_right, ["l", "r"]).select(
        F.col("l.provider_id").alias("provider_id1"), F.col("r.provider_id").alias("provider_id2"), "score"
    )


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node of its connected component.

    ``nodes`` has a column ``node``; ``edges`` has ``a`` and ``b`` (same type as ``node``, see
    ``linked_to_smallest``). Tasks first reduce the edges that they hold to the few that connect the
    same nodes. If these are still many, rounds merge every node into the first of itself and its
    neighbours, in an order that is shuffled anew by a hash, so that long chains shrink as fast as dense
    groups. Only edges between nodes that are still apart go on. Once they are few, one task ends it.
    """
    def apart(links: DataFrame) -> DataFrame:
        return materialize(linked_to_smallest(links.where("a <> b")).where("a <> b"))

    links, merges = apart(edges), []
    while links.count() > LINKS_AT_ONCE:
        def placed(node: str) -> Column:
            return F.struct(F.xxhash64(F.lit(len(merges)), node).alias("place"), F.col(node).alias("node"))

        ends = links.select(F.explode(F.array(F.struct(F.col("a").alias("node"), F.col("b").alias("other")),
                                              F.struct(F.col("b").alias("node"), F.col("a").alias("other")))).alias("e")).select("e.*")
        first = ends.groupBy("node").agg(F.min(placed("other")).alias("first"))
        merge = materialize(first.select("node", F.least("first", placed("node"))["node"].alias("label")))
        merges.append(merge)
        for end in ("a", "b"):
            links = links.join(merge.withColumnRenamed("node", end), end).drop(end).withColumnRenamed("label", end)
        links = apart(links)
    labels = linked_to_smallest(links.coalesce(1)).select(F.col("b").alias("node"), F.col("a").alias("label"))
    if merges:
        # follow the merges from the last round back to the first
        while merges:
            later = labels.select(F.col("node").alias("label"), F.col("label").alias("last"))
            labels = materialize(merges.pop().join(later, "label", "left").select("node", F.coalesce("last", "label").alias("label")))
        smallest = labels.groupBy("label").agg(F.min("node").alias("smallest"))
        labels = labels.join(smallest, "label").select("node", F.col("smallest").alias("label"))
    return materialize(nodes.select("node").distinct().join(labels, "node", "left").select("node", F.coalesce("label", "node").alias("label")))


def record_links(normalized: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> tuple[DataFrame, DataFrame]:
    """The fuzzy-link graph over provider records: nodes ``(provider, provider_id)`` and links ``a``, ``b``."""
    nodes = (
        normalized.where(F.col("provider_id").isNotNull())
        .select(F.struct("provider", "provider_id").alias("node"))
        .distinct()
    )
    pairs = similar_pairs_across(
        linkable_records(normalized), source="provider", id_col="provider_id", name="player_name", block="date_of_birth", threshold=threshold
    )
    links = pairs.select(
        F.struct(F.col("left_source").alias("provider"), F.col("left_id").alias("provider_id")).alias("a"),
        F.struct(F.col("right_source").alias("provider"), F.col("right_id").alias("provider_id")).alias("b"),
    )
    return nodes, links


def clusters(normalized: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """One cluster per connected component of the fuzzy-link graph over provider records."""
    nodes, links = record_links(normalized, threshold)
    labels = connected_components(nodes, links)
    return labels.select(
        F.col("node.provider").cast("int").alias("provider"),
        F.col("node.provider_id").alias("provider_id"),
        F.col("label.provider").cast("int").alias("cluster_provider"),
        F.col("label.provider_id").alias("cluster_id"),
    )


def player_master(normalized: DataFrame) -> DataFrame:
    """One record per player (cluster of linked records) with every provider id it stands for.

    Each field is the first value present, by provider, provider id and value; the name is provider
    2's nickname if there is one, else a player name.
    """
    rows = normalized.where("provider_id IS NOT NULL").join(clusters(normalized), ["provider", "provider_id"])

    def first(value: str, present: str = "true") -> Column:
        ranked = F.when(F.col(value).isNotNull() & F.expr(present), F.struct("provider", "provider_id", F.col(value).alias("value")))
        return F.min(ranked)["value"]

    ids = [F.sort_array(F.collect_set(F.when(F.col("provider") == k, F.col("provider_id")))).alias(f"provider_ids{k}") for k in (1, 2, 3)]
    return rows.groupBy("cluster_provider", "cluster_id").agg(
        *ids,
        F.coalesce(first("nickname", "provider = 2"), first("player_name")).alias("name"),
        *[first(c).alias(c) for c in ("date_of_birth", "gender", "country")],
    )


def id_redirects(normalized: DataFrame) -> DataFrame:
    """Player ids of providers 1 and 2 that provider 3's list retires, and what replaces them.

    Links through provider 3 can only join the players known before, so they are applied to those
    players' ids instead of to all records again.
    """
    nodes, links = record_links(normalized)
    # both kinds of links are found at once but reduced apart, since a node of one kind differs from that of the other
    late = F.greatest("a.provider", "b.provider") == 3
    kinds = links.select(*[F.struct(late.cast("int").alias("late"), f"{end}.*").alias(end) for end in ("a", "b")])
    reduced = materialize(linked_to_smallest(kinds).where("a <> b"))

    def of_kind(late: int) -> DataFrame:
        return reduced.where(F.col("a.late") == late).select(*[F.struct(f"{end}.provider", f"{end}.provider_id").alias(end) for end in ("a", "b")])

    old = connected_components(nodes.where("node.provider < 3"), of_kind(0))

    def player(side: str) -> DataFrame:
        return old.select(F.col("node").alias(side), F.col("label").alias(f"{side}_player"))

    joined = of_kind(1).join(player("a"), "a", "left").join(player("b"), "b", "left")
    by_player = joined.select(F.coalesce("a_player", "a").alias("a"), F.coalesce("b_player", "b").alias("b"))
    players = old.select(F.col("label").alias("node")).unionByName(nodes.where("node.provider = 3"))
    new = connected_components(players, by_player)
    return new.where("node.provider < 3 AND node <> label").select(
        F.col("node.provider").cast("int").alias("old_provider"),
        F.col("node.provider_id").alias("old_id"),
        F.col("label.provider").cast("int").alias("new_provider"),
        F.col("label.provider_id").alias("new_id"),
    )


def name_linkage(normalized: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Links between providers 1 and 2 by id with their score.

    The candidate filter used here is exact, so no linked pair is lost: the result has full
    recall and exact scores.
    """
    pairs = record_pairs(normalized, providers=(1, 2), threshold=threshold)
    return pairs.select(
        F.col("left_id.provider_id").alias("provider_id1"), F.col("right_id.provider_id").alias("provider_id2"), "score"
    ).distinct()


# Runners.


def _records(spark: SparkSession, source_dir: str, *fields: str) -> DataFrame:
    """Linked record sets whose records have the name, the birth date and ``fields``."""
    providers = normalized_providers(*read_providers(spark, source_dir))
    return blend_records(*providers, fields=("player_name", "date_of_birth", *fields))


def run_entity_blend(spark: SparkSession, source_dir: str) -> DataFrame:
    return blend(*read_providers(spark, source_dir))


def entity_crosswalk_job(spark: SparkSession, p1: DataFrame, p2: DataFrame, p3: DataFrame, layers: Layers) -> DataFrame:
    """Build the crosswalk and overwrite the silver player id table."""
    out = crosswalk(p1, p2, p3)
    layers.create_databases()
    target = layers.create_table(layers.silver, "player_id_table", PLAYER_ID_TABLE)
    insert_overwrite(out, target)
    return spark.table(target)


def run_entity_crosswalk(spark: SparkSession, source_dir: str) -> DataFrame:
    layers = Layers.of_run(spark, job_folder(spark, "entity_crosswalk"))
    return entity_crosswalk_job(spark, *read_providers(spark, source_dir), layers)


def run_crosswalk_unmatched(spark: SparkSession, source_dir: str) -> DataFrame:
    return unmatched(_records(spark, source_dir, "provider_id"))


def run_crosswalk_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    return conflicts(_records(spark, source_dir, "provider_id", "gender", "country"))


def run_crosswalk_id_collisions(spark: SparkSession, source_dir: str) -> DataFrame:
    return id_collisions(_records(spark, source_dir))


def run_provider_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    return coverage(crosswalk_view(_records(spark, source_dir, *CROSSWALK_FIELDS[2:])))


def _normalized(spark: SparkSession, source_dir: str) -> DataFrame:
    from touchline.plans.players import normalize_all

    return normalize_all(*read_providers(spark, source_dir))


def run_crosswalk_best_match(spark: SparkSession, source_dir: str) -> DataFrame:
    return best_matches(record_pairs(_normalized(spark, source_dir), providers=(1, 2)))


def run_crosswalk_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    return clusters(_normalized(spark, source_dir))


def run_approx_name_linkage(spark: SparkSession, source_dir: str) -> DataFrame:
    return name_linkage(_normalized(spark, source_dir))


def run_player_master(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the player master and save it as a silver table."""
    layers = Layers.of_run(spark, job_folder(spark, "player_master"))
    layers.create_databases()
    save_as_table(player_master(_normalized(spark, source_dir)), layers.silver_table("player_master"))
    return spark.table(layers.silver_table("player_master"))


def run_player_id_redirects(spark: SparkSession, source_dir: str) -> DataFrame:
    return id_redirects(_normalized(spark, source_dir))
