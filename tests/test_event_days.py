"""Streams computed per event day: input that is late, out of order, repeated and read
across restarts gives what the whole table gives at once."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pyarrow.parquet as pq
import pytest
from hubflow.streaming.event_days import DAY, EventDays


def test_closed_days_are_read_and_reopened(spark, scratch_dir):
    computed = []

    def count(rows):
        computed.append(sorted(str(r[0]) for r in rows.select(DAY).distinct().collect()))
        return rows.groupBy(DAY).count()

    at = lambda day, hour: dt.datetime(2026, 1, day, hour)
    schema = spark.createDataFrame([], "id long, ts timestamp").schema
    days = EventDays(spark, f"{scratch_dir}/days", schema, count, 3600)
    assert days.results().count() == 0
    batches = [[(1, at(1, 3)), (2, None)], [(3, at(2, 0))], [(4, at(2, 1)), (5, at(3, 0))], [(6, at(1, 23))]]
    for number, rows in enumerate(batches):
        computed.clear()
        days.add(spark.createDataFrame(rows, schema), number)
        # The first day closes an hour after its end, and again once its late row is in.
        assert computed == {2: [["2026-01-01"]], 3: [["2026-01-01"]]}.get(number, [])
    computed.clear()
    assert sorted(r[0] for r in days.results().collect()) == [1, 1, 2, 2]
    assert computed == [["2026-01-02", "2026-01-03", "None"]]
    days.add(spark.createDataFrame(batches[-1], schema), 3)
    assert sorted(r[0] for r in days.results().collect()) == [1, 1, 2, 2]
