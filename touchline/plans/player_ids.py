"""Permanent player ids: numbers without gaps that a player keeps as further provider lists arrive.

Hashed ids can collide. Here a register keeps the id of every provider record. Each run groups all
records into players; a player takes the smallest id that its records already have, and only players
without one get new numbers. An id that was given once never goes to another player.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.plans.linking import clusters
from touchline.schemas import PLAYER_ID_REGISTER
from touchline.session import materialize
from touchline.sources.tables import Layers, insert_overwrite, read_table, remove_stage

RECORD, PLAYER = ["provider", "provider_id"], ["cluster_provider", "cluster_id"]


def numbered(rows: DataFrame, after: int, name: str) -> DataFrame:
    """Add the column ``name`` with the numbers after ``after``, each used once and none left out.

    Every task numbers its own rows; only how many rows each task has is put in order.
    """
    rows = materialize(rows.withColumn("__row", F.monotonically_increasing_id()))
    task = F.shiftright("__row", 33).alias("__task")
    sizes = rows.groupBy(task).agg(F.count("*").alias("__n"), F.min("__row").alias("__first"))
    earlier = F.sum("__n").over(Window.orderBy("__task")) - F.col("__n") - F.col("__first")
    shifts = sizes.select("__task", earlier.alias("__shift"))
    placed = rows.withColumn("__task", task).join(shifts, "__task")
    return placed.withColumn(name, F.col("__row") + F.col("__shift") + F.lit(after + 1)).drop("__row", "__task", "__shift")


def register_players(normalized: DataFrame, layers: Layers) -> DataFrame:
    """Bring the register up to date with all provider records known now and return it.

    One row per record: its ``player_id``, the id that it got first, and the run that first saw it. If
    players turn out to be one, the smallest id stays and the others are never used again. If one
    turns out to be several, the player with the smallest record keeps the id. Records that are no
    longer delivered leave their last entry, so that their ids stay taken.
    """
    spark = normalized.sparkSession
    layers.create_databases()
    table = layers.create_table(layers.silver, "player_id_register", PLAYER_ID_REGISTER)
    known = read_table(spark, table)
    last_run, last_id = known.agg(F.coalesce(F.max("first_run"), F.lit(0)), F.coalesce(F.max("first_id"), F.lit(0))).first()
    records = materialize(clusters(normalized).join(known, RECORD, "left"))

    owner = F.min_by(F.struct(*PLAYER), F.struct(*RECORD)).alias("owner")
    taken = records.where("player_id IS NOT NULL").groupBy("player_id").agg(owner)
    kept = taken.groupBy("owner").agg(F.min("player_id").alias("id")).select("owner.*", "id")
    players = records.select(*PLAYER).distinct().join(kept, PLAYER, "left")
    fresh = numbered(players.where("id IS NULL").drop("id"), last_id, "id")
    ids = players.where("id IS NOT NULL").unionByName(fresh)
    current = records.drop("player_id").join(ids.withColumnRenamed("id", "player_id"), PLAYER).select(
        *RECORD, "player_id", F.coalesce("first_id", "player_id").alias("first_id"), F.coalesce("first_run", F.lit(last_run + 1)).alias("first_run")
    )
    gone = known.join(records, RECORD, "left_anti")
    stage = layers.stage_folder("player_id_register")
    current.unionByName(gone).write.parquet(stage)
    insert_overwrite(spark.read.schema(PLAYER_ID_REGISTER).parquet(stage), table)
    remove_stage(spark, stage)
    return read_table(spark, table)
