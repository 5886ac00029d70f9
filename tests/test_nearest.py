"""Blocked nearest-neighbour search gives the same ranks whatever the block size."""

from __future__ import annotations

import os

import numpy as np
import pytest

from hubflow.operators import nearest
from hubflow.operators.nearest import cosine_top_k, usable_vectors
from hubflow.plans import reference_sql
from hubflow.sources.tables import table_scan

from frames import data_root
from frames import assert_same_rows, duck_rows, spark_rows


@pytest.mark.parametrize("block_rows", [7, 37, 128])
def test_many_blocks_match_sql(spark, block_rows):
    folder = os.path.join(data_root(), "odd")
    vectors = usable_vectors(table_scan(spark, folder, "embeddings"), "vec_id", "embedding")
    got = cosine_top_k(vectors, 5, block_rows=block_rows)
    _, expected = duck_rows(folder, reference_sql("embedding_topk"))
    assert_same_rows(spark_rows(got), expected, f"blocks of {block_rows}")


def test_built_vectors(spark):
    rows = [(1, [1.0, 0.0]), (2, [1.0, 0.0]), (3, [0.0, 1.0]), (4, [0.0, 0.0]), (5, None),
            (6, [1.0, 1.0, 1.0]), (7, [-1.0, 0.0]), (8, [2.0, 2.0])]
    vectors = usable_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), "vec_id", "embedding")
    got = {(r.query_id, r.rank): (r.vec_id, round(r.cosine, 6))
           for r in cosine_top_k(vectors, 2, block_rows=2).collect()}
    assert got[(1, 1)] == (2, 1.0)
    assert got[(1, 2)] == (8, round(2 ** -0.5, 6))
    assert got[(3, 1)] == (8, round(2 ** -0.5, 6))
    assert got[(3, 2)] == (1, 0.0)
    assert {q for q, _ in got} == {1, 2, 3, 7, 8}


def test_most_clusters_are_skipped(spark, monkeypatch):
    """Vectors in tight clusters: the result is that of all pairs, though few clusters meet."""
    draw = np.random.default_rng(5)
    middles = draw.normal(size=(12, 24))
    vectors = np.concatenate([middles[np.arange(900) % 12] + 0.05 * draw.normal(size=(900, 24)), np.repeat(middles[:1], 40, 0), draw.normal(size=(5, 24))])
    seen = []
    reach = nearest.clusters_in_reach
    monkeypatch.setattr(nearest, "clusters_in_reach", lambda *args: seen.append(reach(*args)) or seen[-1])
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, v array<double>")
    got = nearest.cosine_top_k(nearest.usable_vectors(df, "vec_id", "v"), 4, block_rows=40).collect()
    norms = np.linalg.norm(vectors, axis=1)
    cosines = (vectors @ vectors.T) / np.outer(norms, norms)
    np.fill_diagonal(cosines, -np.inf)
    found = {}
    for row in got:
        found.setdefault(row["query_id"], {})[row["rank"]] = row["cosine"]
        assert abs(cosines[row["query_id"], row["vec_id"]] - row["cosine"]) < 1e-12
    best = -np.sort(-cosines, axis=1)[:, :4]
    assert all(np.allclose([found[i][rank] for rank in (1, 2, 3, 4)], best[i], atol=1e-12) for i in range(len(vectors)))
    visits = [len(r["reach"]) for r in seen[0].collect()]
    assert len(visits) == len(vectors) and np.mean(visits) < 5


def test_vectors_without_clusters_move_once_per_share(spark, monkeypatch):
    """Every cluster is in reach, yet a vector is sent to a fixed number of shares; copies rank by id."""
    draw = np.random.default_rng(6)
    vectors = draw.normal(size=(640, 16))
    vectors[100:400:3] = vectors[0]
    seen = []
    reach = nearest.clusters_in_reach
    monkeypatch.setattr(nearest, "clusters_in_reach", lambda *args: seen.append(reach(*args)) or seen[-1])
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, v array<double>")
    got = nearest.cosine_top_k(nearest.usable_vectors(df, "vec_id", "v"), 3, block_rows=10).collect()
    found = {(row["query_id"], row["rank"]): row["vec_id"] for row in got}
    assert len(got) == len(found) == 3 * len(vectors)
    assert [found[0, rank] for rank in (1, 2, 3)] == [100, 103, 106]
    assert [found[103, rank] for rank in (1, 2, 3)] == [0, 100, 106]
    sent = seen[0].selectExpr("size(reach) AS clusters", "size(others) AS shares").toPandas()
    assert sent["clusters"].max() > 30 and sent["shares"].max() == nearest.SHARES
