"""The conversation archive holds every message once across replays and restarts, in bounded files."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pyarrow.parquet as pq

from hubflow.plans import traffic

from frames import data_root

SCHEMA = ("record_id long, conv_id string, turn int, role string, content string, user_id long, "
          "model_name string, feature string, ts timestamp")


def rows(ids, day):
    # Made-up messages for the test.
    return [(i, f"c{i % 3}", i, "user", None if i % 5 == 0 else f"text {i}", 7, "m", "",
             dt.datetime(2026, 1, day, 12, 0, i % 60)) for i in ids]


def test_replays_and_copies(spark, scratch_dir):
    archive = f"{scratch_dir}/archive"
    first = spark.createDataFrame(rows(range(20), 1) + rows(range(5), 1), SCHEMA)
    second = spark.createDataFrame(rows(range(15, 40), 1) + rows(range(40, 50), 2), SCHEMA)
    traffic.archive_batch(first, archive, 0, max_records=7)
    traffic.archive_batch(second, archive, 1, max_records=7)
    traffic.archive_batch(second, archive, 1, max_records=7)
    got = traffic.archived_messages(spark, archive)
    ids = [r.record_id for r in got.select("record_id").collect()]
    assert sorted(ids) == list(range(50))
    assert {r.day for r in got.select("day").distinct().collect()} == {dt.date(2026, 1, 1), dt.date(2026, 1, 2)}
    files = glob.glob(f"{archive}/**/*.parquet", recursive=True)
    assert files and all(pq.ParquetFile(f).metadata.num_rows <= 7 for f in files)


def test_restart_adds_nothing(spark, scratch_dir):
    folder = os.path.join(data_root(), "odd")
    first = traffic.conversation_archive(spark, folder, scratch_dir).count()
    again = traffic.conversation_archive(spark, folder, scratch_dir).count()
    distinct = spark.read.parquet(f"{folder}/model_requests.parquet").select("record_id").distinct().count()
    assert first == again == distinct
