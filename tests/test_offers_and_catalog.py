"""Offer, address, release and account jobs on made-up rows with known answers."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from hubflow.plans import catalog

OFFER = "resource_id long, name string, resources string, cluster_id string, price_per_hour decimal(12,4), updated_at timestamp"
BEFORE, NOW = dt.datetime(2026, 1, 1), "2026-12-01T00:00:00Z"


def rows(df, *columns) -> list[tuple]:
    return sorted(map(tuple, (df.select(*columns) if columns else df).collect()), key=str)


def offers(spark, *some):
    return spark.createDataFrame([(i, name, spec, cluster, Decimal("1.0"), BEFORE) for i, name, spec, cluster in some], OFFER)


def column(spark, values, expression) -> list:
    return [r[0] for r in spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string").orderBy("i").select(expression).collect()]


def test_accounts_are_repaired_or_registered(spark):
    users = spark.createDataFrame([(4, "ann", "old", None, "", BEFORE)], "user_id long, username string, email string, nickname string, role_mask string, created_at timestamp")
    incoming = spark.createDataFrame([("ann", "new", "Ann", "admin", 1), ("bob", None, None, None, 2)], "username string, email string, nickname string, role_mask string, seq long")
    assert rows(catalog.upsert_repair(users, incoming, NOW), "user_id", "username", "email", "nickname", "role_mask", "created_at", "action") == [
        (4, "ann", "new", "Ann", "", BEFORE, "updated"), (5, "bob", None, "", "personal_user", dt.datetime(2026, 12, 1), "inserted")]


def test_snapshots_and_truncation(spark, odd, scratch_dir):
    tables = {"t": spark.range(3)}
    made = [rows(catalog.snapshot_tables(spark, {"t": df}, scratch_dir, "x"), "created", "rows_copied") for df in (tables["t"], spark.range(9))]
    assert made == [[(True, 3)], [(False, 0)]] and spark.read.parquet(f"{scratch_dir}/t_x").count() == 3
    assert catalog.reference_closure(["repositories"]) == ["repositories", "repo_assets", "repo_files"]
    left = {r["table_name"]: (r["in_closure"], r["rows_after"] == r["rows_before"], r["rows_after"]) for r in catalog.truncate_cascade(spark, odd).collect()}
    assert {t: v[2] for t, v in left.items() if v[0]} == {"repositories": 0, "repo_assets": 0, "repo_files": 0}
    assert all(v[1] for v in left.values() if not v[0]) and len(left) == 5
