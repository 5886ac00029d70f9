"""Column profiles: every type is covered, and sketches stay within their stated errors."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import numpy as np
from pyspark.sql import functions as F

from hubflow.plans import datasets


def test_every_type_has_a_profile(spark):
    schema = "`a.b` int, flag boolean, day date, at timestamp, money decimal(8,2), raw binary, list array<int>, both struct<x: int, y: string>, tags map<string, int>, nothing string"
    rows = [(2, True, dt.date(2026, 1, 2), dt.datetime(2026, 1, 2, 3), Decimal("10.50"), b"\x01", [1, 2], (1, "a"), {"a": 1, "b": 2}, None),
            (10, False, dt.date(2025, 1, 2), None, Decimal("9.00"), b"\xff", [1], (1, None), {"b": 2, "a": 1}, None),
            (None, True, None, dt.datetime(2026, 1, 2, 3), None, None, None, (1, "a"), {}, None)]
    profile = {r["column_name"]: tuple(r)[1:] for r in datasets.profile_columns(spark.createDataFrame(rows, schema)).collect()}
    assert profile == {
        "a.b": (3, 1, 2, "2", "10"), "flag": (3, 0, 2, "false", "true"), "day": (3, 1, 2, "2025-01-02", "2026-01-02"),
        "at": (3, 1, 1, "2026-01-02 03:00:00", "2026-01-02 03:00:00"), "money": (3, 1, 2, "9.00", "10.50"), "raw": (3, 1, 2, "01", "FF"),
        "list": (3, 1, 2, "[1]", "[1, 2]"), "both": (3, 0, 2, "{1, null}", "{1, a}"), "tags": (3, 0, 2, None, None), "nothing": (3, 3, 0, None, None)}
    empty = datasets.profile_columns(spark.createDataFrame([], schema)).collect()
    assert len(empty) == 10 and all(tuple(r)[1:] == (0, 0, 0, None, None) for r in empty)


def test_sketches_stay_within_their_errors(spark):
    values = np.random.default_rng(6).lognormal(sigma=3, size=50_000)
    df = spark.createDataFrame([(float(v),) for v in values], "v double").repartition(7).withColumn("t", F.repeat(F.lit("x"), F.least(F.col("v"), F.lit(90)).cast("int")))
    rows = {r["column_name"]: r for r in datasets.sketch_columns(df).collect()}
    assert abs(rows["v"]["distinct_values"] / len(np.unique(values)) - 1) < 0.06
    for part, value in zip((0.25, 0.5, 0.75), rows["v"]["quartiles"]):
        assert abs((values <= value).mean() - part) <= 0.002
    assert (rows["t"]["nulls"], rows["t"]["quartiles"][2]) == (0, float(int(np.quantile(np.minimum(values, 90), 0.75))))
