"""Issued bills stay as they are; usage that comes later goes to the next one."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from hubflow.plans import usage


def test_a_rerun_leaves_bills_unchanged(spark, scratch_dir):
    ts = dt.datetime(2026, 11, 30, 23)
    event = lambda number, received, minutes, resource=1: (number, 7, "space", resource, "i", minutes, "minute", ts, received)
    in_time, late = dt.datetime(2026, 11, 30, 23, 30), dt.datetime(2026, 12, 1)
    folders = [f"{scratch_dir}/first", f"{scratch_dir}/later"]
    rows = [event(1, in_time, 90.0), event(1, late, 90.0), event(2, late, -30.0), event(3, late, 6.0, 2)]
    # The second run sees one more late event, and one received in time that the table did not have yet.
    for folder, events in zip(folders, [rows, [*rows, event(4, late, 60.0), event(5, in_time, 60.0)]]):
        spark.createDataFrame(events, usage.USAGE_SCHEMA).write.parquet(f"{folder}/usage_events.parquet")
        spark.createDataFrame([(1, "a", Decimal("2.0000")), (2, "b", Decimal("1.0000"))], "resource_id long, name string, price_per_hour decimal(12,4)").write.parquet(f"{folder}/resource_specs.parquet")
    bills = [sorted((r[1], float(r[3]), float(r[4]), float(r[5])) for r in usage.monthly_bills(spark, f, store_root=f"{scratch_dir}/store").collect()) for f in folders]
    assert bills == [[(1, 90.0, 3.0, -1.0), (2, 0.0, 0.0, 0.1)], [(1, 90.0, 3.0, 3.0), (2, 0.0, 0.0, 0.1)]]
