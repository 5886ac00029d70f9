"""Erasing accounts from the conversation archive leaves no trace of their texts and touches nothing else."""

from __future__ import annotations

import datetime as dt
import glob
import os

from hubflow.plans import traffic

SCHEMA = ("record_id long, conv_id string, turn int, role string, content string, user_id long, "
          "model_name string, feature string, ts timestamp")


def message(number, user, day):
    # Made-up messages for the test.
    return (number, "c", number, "user", f"text of {user}", user, "m", "", dt.datetime(2026, 1, day, 12))


def files(archive, day):
    return {path: os.stat(path).st_mtime_ns for path in glob.glob(f"{archive}/*/day=2026-01-0{day}/*.parquet")}


def test_only_days_with_erased_messages_change(spark, scratch_dir):
    archive = f"{scratch_dir}/archive"
    # User 9 has no account: day 1 is mixed, day 2 holds nothing else, day 3 is not concerned.
    batches = [[message(1, 7, 1), message(2, 9, 1), message(3, 9, 2)], [message(4, 9, 1), message(5, 7, 3), message(6, 8, 1)]]
    for number, rows in enumerate(batches):
        traffic.archive_batch(spark.createDataFrame(rows, SCHEMA), archive, number)
    users = spark.createDataFrame([(7,), (8,)], "user_id long")
    untouched = files(archive, 3)

    first = traffic.erase_messages(spark, archive, users, f"{scratch_dir}/first")
    assert sorted(tuple(r) for r in first.collect()) == [
        (dt.date(2026, 1, 1), 2, 2, 1), (dt.date(2026, 1, 2), 1, 0, 1), (dt.date(2026, 1, 3), 0, 1, 0)]
    left = traffic.archived_messages(spark, archive)
    assert sorted((r.record_id, r.content, r.day.day) for r in left.collect()) == [
        (1, "text of 7", 1), (5, "text of 7", 3), (6, "text of 8", 1)]
    assert files(archive, 3) == untouched
    for folder, _, names in os.walk(scratch_dir):
        for name in names:
            with open(os.path.join(folder, name), "rb") as file:
                assert b"text of 9" not in file.read(), name

    cleaned = [files(archive, day) for day in (1, 2, 3)]
    again = traffic.erase_messages(spark, archive, users, f"{scratch_dir}/again")
    assert sorted(tuple(r) for r in again.collect()) == [(dt.date(2026, 1, 1), 0, 2, 0), (dt.date(2026, 1, 3), 0, 1, 0)]
    assert [files(archive, day) for day in (1, 2, 3)] == cleaned
