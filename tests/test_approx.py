"""Sketch-based estimates stay within their stated error of the exact answer."""

from __future__ import annotations

import os

import pytest

from hubflow.plans import traffic

from frames import data_root
from frames import duck_connect


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_users_within_bounds(spark, scale):
    folder = os.path.join(data_root(), scale)
    got = {(r.model_name, r.day): r.users_est for r in traffic.distinct_users_approx(spark, folder).collect()}
    exact = dict(((m, d), n) for m, d, n in duck_connect(folder).sql(
        "SELECT model_name, CAST(ts AS DATE), count(DISTINCT user_id) FROM model_requests GROUP BY ALL").fetchall())
    assert set(got) == set(exact)
    errors = []
    for key, n in exact.items():
        if n <= 100:
            assert got[key] == n, key
        errors.append(abs(got[key] - n) / max(n, 1))
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_latency_quantiles_within_rank_error(spark, scale):
    folder = os.path.join(data_root(), scale)
    rows = traffic.request_latency_approx(spark, folder).collect()
    con = duck_connect(folder)
    values = {}
    for m, d, v in con.sql(
            "SELECT model_name, CAST(ts AS DATE), TRY_CAST(regexp_replace(latency, 's$', '') AS DOUBLE) AS v "
            "FROM (SELECT DISTINCT ON (record_id) * FROM model_requests) WHERE role = 'assistant' AND v IS NOT NULL"
    ).fetchall():
        values.setdefault((m, d), []).append(v)
    assert {(r.model_name, r.day) for r in rows} == set(values)
    assert len(rows) == 3 * len(values)
    for r in rows:
        xs = sorted(values[(r.model_name, r.day)])
        n = len(xs)
        lo = sum(x < r.value_s for x in xs) + 1
        hi = sum(x <= r.value_s for x in xs)
        slack = 0.01 * n + 1
        assert hi >= lo and lo <= r.quantile * n + slack and hi >= r.quantile * n - slack, (r, n, lo, hi)
