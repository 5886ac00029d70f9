"""The mirror's state over stops, replays and any order of files, and its history at random moments."""

from __future__ import annotations

import os
import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from hubflow.operators.store import TableStore
from hubflow.plans import mirror_feed, reference_sql

from frames import assert_same_rows, duck_rows, spark_rows


@pytest.mark.parametrize("sets", [16, 1])
def test_stream_equals_one_run_over_all(spark, odd, scratch_dir, monkeypatch, sets):
    monkeypatch.setattr(mirror_feed, "SETS", sets)
    changes = pq.read_table(os.path.join(odd, "mirror_changes.parquet"))
    changes = changes.sort_by([("version", "descending")])
    folder, out = os.path.join(scratch_dir, "mirror_changes.parquet"), os.path.join(scratch_dir, "out")
    os.makedirs(folder)
    os.symlink(os.path.join(odd, "repositories.parquet"), os.path.join(scratch_dir, "repositories.parquet"))
    step = -(-len(changes) // 5)
    for number in range(5):
        path = os.path.join(folder, f"part-{number}.parquet")
        pq.write_table(changes.slice(number * step, step), path)
        os.utime(path, (1_700_000_000 + number, 1_700_000_000 + number))
        if number in (1, 4):
            got = mirror_feed.mirror_sync_stream(spark, scratch_dir, out, files_per_batch=1)
    _, expected = duck_rows(odd, reference_sql("mirror_sync_apply"))
    assert_same_rows(spark_rows(got), expected, "stream")
    # A stream without its checkpoint reads the whole feed once more.
    os.rename(f"{out}/_checkpoint", f"{out}/_lost")
    assert_same_rows(spark_rows(mirror_feed.mirror_sync_stream(spark, scratch_dir, out)), expected, "replayed")


def test_a_repeated_batch_is_not_stored_again(spark, odd, scratch_dir):
    out = f"{scratch_dir}/out"
    mirror_feed.mirror_sync_stream(spark, odd, out)
    version = TableStore(spark, f"{out}/store").version()
    # The stream stopped after storing its only batch, before it noted that.
    for name in ("0", ".0.crc"):
        os.rename(f"{out}/_checkpoint/commits/{name}", f"{scratch_dir}/{name}")
    mirror_feed.mirror_sync_stream(spark, odd, out)
    assert TableStore(spark, f"{out}/store").version() == version


def test_deleted_paths_stay_deleted(spark, scratch_dir):
    change = "change_id long, repo_path string, version long, op string, repo_type string, downloads long, description string, received_at timestamp"
    repos = spark.createDataFrame([(1, "MIR_a/x", "model", 5, "old"), (2, "own/y", "model", 1, None)], "repo_id long, path string, repo_type string, downloads long, description string")
    days = [[(5, "MIR_a/x", 5, "delete", None, None, None)], [(3, "MIR_a/x", 3, "upsert", "model", 9, "late")], [(7, "MIR_b/z", 1, "upsert", "code", 1, "small id"), (8, "MIR_b/z", 1, "upsert", None, 2, None)]]
    rows = [(*row, f"2026-11-0{day}T12:00:00Z") for day, batch in enumerate(days, 1) for row in batch]
    changes = spark.createDataFrame(rows, change.replace("received_at timestamp", "received_at string")).withColumn("received_at", F.col("received_at").cast("timestamp"))
    store = TableStore(spark, f"{scratch_dir}/store")
    mirror_feed.start_mirror(store, repos)
    names = []
    for day in (1, 2, 3, 3):
        done = mirror_feed.apply_pending_batches(store, changes.where(F.dayofmonth("received_at") <= day))
        names.append([r["batch_name"] for r in done.collect()])
    assert names == [["mirror-2026-11-01"], ["mirror-2026-11-02"], ["mirror-2026-11-03"], []]
    assert [tuple(r) for r in mirror_feed.mirror_catalog(store).collect()] == [("MIR_b/z", None, 2, None, 1, True)]


def test_history_at_random_moments(spark, odd):
    changes = {r["change_id"]: r for r in spark.read.parquet(f"{odd}/mirror_changes.parquet").collect()}
    history = spark.read.parquet(f"{odd}/mirror_changes.parquet").transform(mirror_feed.mirror_periods).collect()
    paths: dict[str, list] = {}
    for row in changes.values():
        paths.setdefault(row["repo_path"], []).append(row)
    draw = random.Random(2)
    for path in draw.sample(sorted(paths), 200):
        at = draw.choice(paths[path])["changed_at"]
        expected = max((r for r in paths[path] if r["changed_at"] <= at), key=lambda r: (r["version"], r["change_id"]))
        valid = [r["change_id"] for r in history if r["repo_path"] == path and r["valid_from"] <= at and (r["valid_to"] is None or r["valid_to"] > at)]
        assert valid == [expected["change_id"]]
