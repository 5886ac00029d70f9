"""Numbering over many partitions, with a key that holds a third of all rows."""

from __future__ import annotations

import datetime as dt
import random

from hubflow.operators.numbering import assign_ids, global_position, page_rows


def test_positions_and_totals_over_many_partitions(spark):
    draw = random.Random(7)
    rows = [("hot" if i % 3 == 0 else None if i % 50 == 1 else draw.choice("abxyz") * 3, i, draw.randint(-5, 9), dt.datetime(2026, 1, 1)) for i in range(5000)]
    draw.shuffle(rows)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        df = spark.createDataFrame(rows, "k string, n long, w int, at timestamp").repartition(5)
        positions = {r["n"]: (r["position"], r["at"]) for r in global_position(df, ["k", "n"]).collect()}
        before = {r["n"]: r["total"] for r in global_position(df, ["k", "n"], "total", "w").collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    total = 0
    for position, (_, n, w, at) in enumerate(sorted(rows, key=lambda r: (r[0] is not None, r[0] or "", r[1]))):
        assert positions[n] == (position, at) and before[n] == total
        total += w


def test_ids_and_pages(spark):
    df = spark.range(7).toDF("n")
    assert [r["id"] for r in assign_ids(df, ["n"], 10).orderBy("n").collect()] == list(range(11, 18))
    assert [tuple(r)[1:] for r in page_rows(df, ["n"], 3).orderBy("n").collect()] == [(0, 0), (0, 1), (0, 2), (1, 0), (1, 1), (1, 2), (2, 0)]
    assert assign_ids(df.limit(0), ["n"], None).count() == 0
