"""Incremental rating ingest: merge keeps history, replace keeps only new files, reruns change nothing."""

import datetime as dt
import os

import pytest
from touchline.session import job_folder
from touchline.sources.tables import Layers

HEADER = "Rank,Club,Country,Level,Elo,From,To\n"


def _land(folder: str, name: str, lines: list[str], when: dt.datetime) -> None:
    """Write a made-up landed rating file with the given modification time."""
    path = os.path.join(folder.replace("file:", ""), name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(HEADER + "".join(line + "\n" for line in lines))
    ts = when.replace(tzinfo=dt.timezone.utc).timestamp()
    os.utime(path, (ts, ts))


def _rows(df):
    return sorted((r["Club"], r["From"], r["Elo"]) for r in df.collect())


def _files(root: str) -> set[str]:
    top = root.replace("file:", "")
    return {os.path.join(d, f) for d, _, names in os.walk(top) for f in names if f.endswith(".parquet")}


def test_slice_that_loses_all_rows_is_emptied(spark):
    from touchline.schemas import MATCH_INFO
    from touchline.sources.tables import merge_slices, read_table

    layers = Layers.of_run(spark, job_folder(spark, "emptied-test"))
    layers.create_databases()
    table = layers.create_table(layers.bronze, "raw_match_info", MATCH_INFO)
    row = spark.createDataFrame([(1, "A", "B", "V", None, None)], MATCH_INFO)
    merge_slices(row, table, lambda stored: stored.unionByName(row), layers.stage_folder("one"))
    assert read_table(spark, table).count() == 1
    merge_slices(row, table, lambda stored: stored.where("false"), layers.stage_folder("two"))
    assert read_table(spark, table).count() == 0
