"""Shard assignment obeys its laws: contiguous, gap-free, capped, and not too many shards."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from hubflow.plans import traffic

from frames import data_root
from frames import duck_connect


def check_laws(order_and_size: list[tuple], shard_of: dict, cap: int) -> None:
    shards = [shard_of[key] for key, _ in order_and_size]
    assert shards == sorted(shards), "shards are contiguous runs of the order"
    assert sorted(set(shards)) == list(range(len(set(shards)))), "numbered from 0 without gaps"
    totals, counts = {}, {}
    for (key, size), shard in zip(order_and_size, shards):
        totals[shard] = totals.get(shard, 0) + size
        counts[shard] = counts.get(shard, 0) + 1
    assert all(totals[s] <= cap or counts[s] == 1 for s in totals)
    total = sum(size for _, size in order_and_size)
    large = sum(size > cap for _, size in order_and_size)
    assert len(totals) <= 2 * math.ceil(total / cap) + large


@pytest.mark.parametrize("cap", [1, 500, 20_000, 1 << 26])
def test_built_rows(spark, cap):
    sizes = [10, 700, 3, 3, 25_000, 1, 499, 500, 501, 0, 64, 64, 64]
    rows = spark.createDataFrame([(i, s) for i, s in enumerate(sizes)], "k long, n long")
    got = {r.k: r.shard for r in traffic.assign_shards(rows, ["k"], F.col("n"), cap).collect()}
    check_laws(list(enumerate(sizes)), got, cap)


@pytest.mark.parametrize("scale,cap", [("sf0.01", 50_000), ("odd", 7_000), ("sf0.01", traffic.SHARD_BYTES)])
def test_tables(spark, scratch_dir, scale, cap):
    folder = os.path.join(data_root(), scale)
    got = {r.record_id: r.shard for r in traffic.shard_export(spark, folder, scratch_dir, cap).collect()}
    ordered = duck_connect(folder).sql(
        "SELECT record_id, octet_length(encode(conv_id)) + octet_length(encode(role)) "
        "+ coalesce(octet_length(encode(content)), 0) + 32 "
        "FROM (SELECT DISTINCT ON (record_id) * FROM model_requests) ORDER BY conv_id, turn, record_id").fetchall()
    assert set(got) == {r for r, _ in ordered}
    check_laws(ordered, got, cap)
    manifest = {r.shard: (r.rows, r.bytes) for r in spark.read.parquet(f"{scratch_dir}/manifest").collect()}
    assert sorted(manifest) == sorted(set(got.values()))
    assert sum(n for n, _ in manifest.values()) == len(got)
    assert len([d for d in os.listdir(f"{scratch_dir}/shards") if d.startswith("shard=")]) == len(manifest)
