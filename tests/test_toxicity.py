"""The toxicity scorer meets its quality bar on held-out labelled documents."""

from __future__ import annotations

import os

import pytest

from hubflow.plans import datasets

from frames import data_root
from frames import duck_connect


def roc_auc(scores: list[float], labels: list[int]) -> float:
    """Probability that a random toxic document outscores a random clean one (ties count half)."""
    pos = [s for s, y in zip(scores, labels) if y == 1]
    neg = [s for s, y in zip(scores, labels) if y == 0]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_holdout_quality(spark, scratch_dir, scale):
    folder = os.path.join(data_root(), scale)
    result = {r.doc_id: (r.score, r.toxic_pred) for r in datasets.toxicity_scorer(spark, folder, scratch_dir).collect()}
    con = duck_connect(folder)
    docs = dict(con.sql("SELECT doc_id, text FROM documents").fetchall())
    assert set(result) == set(docs)
    assert all(0.0 <= s <= 1.0 for s, _ in result.values())
    assert all(result[d] == (0.0, False) for d, t in docs.items() if t is None)
    holdout = con.sql(
        "SELECT l.doc_id, l.toxic FROM labels l JOIN documents d USING (doc_id) "
        "WHERE l.toxic IS NOT NULL AND l.doc_id % 5 = 0").fetchall()
    scores = [result[d][0] for d, _ in holdout]
    labels = [y for _, y in holdout]
    assert roc_auc(scores, labels) >= 0.75
    toxic = [d for d, y in holdout if y == 1]
    assert sum(result[d][1] for d in toxic) >= 0.5 * len(toxic)
    metrics = spark.read.parquet(f"{scratch_dir}/holdout_metrics").first()
    assert metrics.roc_auc >= 0.75 and metrics.recall >= 0.5
    assert os.path.isdir(f"{scratch_dir}/model")
