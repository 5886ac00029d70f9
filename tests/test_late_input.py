"""Streams whose input comes late, out of order or in many batches lose nothing."""

from __future__ import annotations

import datetime as dt
import os
import time

from hubflow.plans.usage import USAGE_SCHEMA, usage_event_dedup
from hubflow.streaming.micro_batches import batch_folder, run_until_caught_up
from hubflow.streaming.moderation import CHUNK_SCHEMA, RESULT_SCHEMA, latest_results, moderate_chunk_stream


def test_usage_files_newest_first_keep_every_event(spark, scratch_dir):
    start = dt.datetime(2026, 1, 1)

    def delivery(event: int, hours: int) -> tuple:
        return (event, event % 7, "space", 1, "i", 1.0, "minute", start, start + dt.timedelta(hours=hours))

    # Five files ten days apart, the newest read first; every tenth event comes again in the next file.
    files = [[delivery(e, 240 * f + e % 50) for e in range(60 * f, 60 * f + 60)]
             + [delivery(e, 240 * f + 1) for e in range(60 * (f - 1), 60 * f, 10) if f] for f in range(5)]
    table = os.path.join(scratch_dir, "usage_events.parquet")
    os.makedirs(table)
    for age, rows in enumerate(reversed(files)):
        part = os.path.join(scratch_dir, f"part-{age}")
        spark.createDataFrame(rows, USAGE_SCHEMA).coalesce(1).write.parquet(part)
        (name,) = [n for n in os.listdir(part) if n.endswith(".parquet")]
        os.link(os.path.join(part, name), os.path.join(table, name))
        os.utime(os.path.join(table, name), (1_700_000_000 + age, 1_700_000_000 + age))
    out = os.path.join(scratch_dir, "out")
    expected = {}
    for row in sum(files, []):
        expected[row[0]] = min(expected.get(row[0], row[8]), row[8])
    for _ in range(2):  # the second run finds nothing new
        got = usage_event_dedup(spark, scratch_dir, out, files_per_batch=1).collect()
        assert len(got) == 300 and {r["event_id"]: r["received_at"] for r in got} == expected
    assert len([n for n in os.listdir(os.path.join(out, "deliveries")) if n.startswith("batch_id=")]) == 5


def test_a_response_that_outlasts_the_timeout_is_one_response(spark, scratch_dir):
    # Made-up responses: "idiot" is split over a pause; another response keeps record 1's timeout firing.
    waves = [[(1, 0, "x" * 60 + " you id", False)], [(2, 0, "fine", True)], [(1, 1, "iot", False), (3, 0, "ok", True)],
             [(4, 0, "ok", True)], [(1, 2, " and more", True)]]
    results = moderate_chunk_stream(spark.readStream.schema(CHUNK_SCHEMA).parquet(f"{scratch_dir}/incoming/*/"), ["idiot"], timeout_ms=1)

    def write(batch, batch_id):
        batch.write.mode("overwrite").parquet(batch_folder(f"{scratch_dir}/results", batch_id))

    spark.conf.set("spark.sql.streaming.noDataMicroBatches.enabled", "false")
    try:
        for k, rows in enumerate(waves):
            spark.createDataFrame(rows, CHUNK_SCHEMA).write.parquet(f"{scratch_dir}/incoming/{k}")
            run_until_caught_up(results, f"{scratch_dir}/checkpoint", write)
            time.sleep(0.1)
    finally:
        spark.conf.set("spark.sql.streaming.noDataMicroBatches.enabled", "true")
    stored = spark.read.schema(RESULT_SCHEMA).parquet(f"{scratch_dir}/results/*")
    assert stored.where("record_id = 1").count() > 1
    got = {r[0]: tuple(r)[1:] for r in latest_results(stored).collect()}
    clean = (False, None, None)
    assert got == {1: (True, "idiot", 79), 2: clean, 3: clean, 4: clean}
