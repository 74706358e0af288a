"""CSV reading by header, catalog replacement and streaming jobs on small built inputs."""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile

import pytest
from fieldlens.sources import catalog as K


def write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(text)


def csv_folder():
    root = tempfile.mkdtemp(prefix="csv-")
    # made-up rows: reordered headers, a missing column, quotes, commas, Unicode and NA
    write(f"{root}/a.csv", 'gameId,frame.id,s,Note\n1,2,0.5,"plain"\n1,3,NA,"a, ""quoted"" note"\n')
    write(f"{root}/b/c.csv", 'Note,s,gameId,frame.id\n"Zoë ",1.25,2,7\n"",NA,2,8\n')
    write(f"{root}/d.csv", 'frame.id,gameId\n9,3\n')
    return root


def test_replace_table_refuses_missing_and_overwrites(spark):
    spark.sql("CREATE DATABASE IF NOT EXISTS replace_check")
    spark.sql("DROP TABLE IF EXISTS replace_check.t")
    with pytest.raises(ValueError):
        K.replace_table(spark, "t", spark.range(3), "replace_check")
    assert not spark.catalog.tableExists("replace_check.t")
    spark.range(5).write.saveAsTable("replace_check.t")
    K.replace_table(spark, "t", spark.range(2), "replace_check")
    assert sorted(r.id for r in spark.table("replace_check.t").collect()) == [0, 1]


def test_replace_partitions_touches_only_delivered(spark):
    spark.sql("DROP TABLE IF EXISTS part_check")
    rows = spark.createDataFrame([(g, i) for g in (1, 2, 3) for i in range(g * 2)], "game_id bigint, v bigint")
    K.write_partitioned(rows, "part_check", "game_id")
    delivery = spark.createDataFrame([(2, 100)], "game_id bigint, v bigint")
    for _ in range(2):
        K.replace_partitions(spark, "part_check", delivery, "game_id")
        counts = {r.game_id: r["count"] for r in spark.table("part_check").groupBy("game_id").count().collect()}
        assert counts == {1: 2, 2: 1, 3: 6}


def tracking_rows(plays=2, players=2, frames=6):
    base = dt.datetime(2030, 1, 1)
    rows = []
    for p in range(plays):
        for n in range(players):
            for f in range(1, frames + 1):
                event = "ball_snap" if f == 2 else ("pass_forward" if f == 4 else None)
                rows.append((base + dt.timedelta(seconds=f / 10), float(f + n), float(p), 1.0 + f * 0.3,
                             1.0, float(30 * f + n), event, 100 + n, f"P{n}", n, "home", f, 7, p))
    return rows
