"""Upstream licences with their start, repositories that a purge strands, and weekly cohorts, on known answers."""

from __future__ import annotations

import datetime as dt

from hubflow.plans import catalog, mirror_feed, traffic


def test_the_run_of_the_current_licence(spark):
    day = lambda n: dt.datetime(2026, 1, n)
    rows = [  # change_id, path, version, op, licence, day
        (1, "a", 1, "upsert", "MIT", 1), (2, "a", 2, "upsert", "apache", 2), (3, "a", 3, "upsert", "mit", 3),
        (4, "a", 4, "delete", "apache", 4), (5, "a", 5, "upsert", "Mit", 5), (6, "a", 5, "upsert", None, 6),
        (7, "gone", 1, "upsert", "mit", 1), (8, "gone", 2, "delete", None, 2), (9, "silent", 1, "upsert", None, 1),
        (10, "case", 1, "upsert", "É", 1), (11, "case", 2, "upsert", "é", 2)]
    changes = spark.createDataFrame([(*r[:5], day(r[5])) for r in [*rows, rows[2]]],
                                    "change_id long, repo_path string, version long, op string, license string, changed_at timestamp")
    got = mirror_feed.upstream_licenses(changes)
    assert sorted(tuple(r) for r in got.collect()) == [("a", "Mit", day(3)), ("case", "é", day(2))]


def test_stranded_repositories(spark):
    users = spark.createDataFrame([(1, "MIR_a"), (2, "b"), (3, "MIR_c")], "user_id long, username string")
    spaces = spark.createDataFrame([(10, 1, "MIR_x", True), (11, 1, "own", False), (12, 2, "MIR_y", True), (13, 2, "b", None),
                                    (14, 3, "MIR_z", None), (15, None, "MIR_n", True)],
                                   "namespace_id long, user_id long, path string, mirrored boolean")
    repos = spark.createDataFrame([(n, space, f"{path}{n}", source, False) for n, space, path, source in [
        (1, 10, "MIR_", "upstream"), (2, 10, "MIR_", "local"), (3, 10, "r", None), (4, 11, "r", "upstream"), (5, 12, "r", "local"),
        (6, 13, "r", "local"), (7, 14, "r", "local"), (8, 15, "r", "local"), (9, 99, "r", "local"), (10, None, "r", "local")]],
        "repo_id long, namespace_id long, path string, source string, private boolean")
    got = catalog.stranded_repositories(users, spaces, repos, "MIR_", "upstream")
    assert {r.repo_id: r.reason for r in got.collect()} == {
        2: "namespace", 3: "namespace", 4: "owner", 5: "namespace", 8: "namespace"}


def test_cohorts_cover_weeks_without_anyone(spark):
    seen = [(1, 4, 23), (1, 5, 0), (1, 25, 5), (2, 5, 1), (2, 5, 1), (3, 11, 23)]  # user, day of January 2026, hour
    activity = spark.createDataFrame([(u, dt.datetime(2026, 1, d, h)) for u, d, h in seen], "user_id long, ts timestamp")
    week = lambda day: dt.date(2026, 1, day)
    first = dt.date(2025, 12, 29)
    got = traffic.weekly_retention(activity)
    assert sorted(tuple(r) for r in got.collect()) == [
        (first, first, 1, 1, 1.0), (first, week(5), 1, 1, 1.0), (first, week(12), 1, 0, 0.0), (first, week(19), 1, 1, 1.0),
        (week(5), week(5), 2, 2, 1.0), (week(5), week(12), 2, 0, 0.0), (week(5), week(19), 2, 0, 0.0)]
    assert traffic.weekly_retention(activity.limit(0)).count() == 0
