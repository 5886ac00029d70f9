"""Whitening, hard negatives and text quality against plain computations, odd rows included."""

from __future__ import annotations

import collections
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from hubflow.llm.hard_negatives import hard_negatives
from hubflow.llm.quality_rules import MEASURES, judge, measure_texts, text_quality
from hubflow.llm.whitening import eigenvalues_above, on_grid, principal_components, whiten

NAN = float("nan")
# Columns ``x``, ``n`` and ``row`` clash with names that the operators use.
VECTORS = "vec_id long, embedding array<float>, label int, x int, n string, row int"


def rows_of(vectors: np.ndarray, labels) -> list[tuple]:
    return [(i, [float(c) for c in v], None if label is None else int(label), 1, "n", 2) for i, (v, label) in enumerate(zip(vectors, labels))]


@pytest.fixture(scope="module")
def embeddings(spark):
    """Close and distant vectors, copies of one of them, ties, and vectors that cannot be used."""
    draw = np.random.default_rng(11)
    vectors = draw.normal(size=(300, 12)) * np.linspace(0.2, 1, 12)
    vectors[200:240] = vectors[0]
    labels = draw.integers(0, 4, 300)
    odd = [(400, None, 1, 1, "n", 2), (401, [NAN] * 12, 1, 1, "n", 2), (402, [None] * 12, 1, 1, "n", 2), (403, [float("inf")] + [0.0] * 11, 1, 1, "n", 2), (404, [], 1, 1, "n", 2)]
    return spark.createDataFrame(rows_of(vectors, labels) + odd, VECTORS).cache()


def usable(df) -> list:
    return sorted((r for r in df.collect() if r["embedding"] and all(c is not None and np.isfinite(c) for c in r["embedding"])), key=lambda r: r["vec_id"])


def test_whitening(embeddings):
    rows = usable(embeddings)
    x = np.floor(64 * np.array([r["embedding"] for r in rows])).astype(int) + 1_000_000
    distinct = np.unique(x, axis=0)
    n, total = len(distinct), distinct.sum(0)
    values, directions = np.linalg.eigh(np.cov((distinct - total / n).T, bias=True))
    expected = ((x - total / n) @ directions / np.sqrt(values))[:, ::-1][:, :5]
    got = whiten(on_grid(embeddings, 64, 1_000_000), 5).orderBy("vec_id", "component").toPandas()
    assert got["vec_id"].tolist() == [r["vec_id"] for r in rows for _ in range(5)] and got["component"].tolist() == [1, 2, 3, 4, 5] * len(rows)
    found = got["whitened"].to_numpy().reshape(-1, 5)
    found = found * np.sign((found * expected).sum(0))
    assert np.abs(found - expected).max() < 1e-8
    assert (got["n"] == n).all() and got["deviation"].tolist() == ((n * x - total) ** 2).sum(1).repeat(5).tolist()
    assert np.abs(got["explained"].to_numpy()[:5] - values[::-1][:5] / values.sum()).max() < 1e-12 and got["identity_error"].max() < 1e-9


def test_whitening_of_few_and_uneven_vectors(spark, embeddings):
    some = [(1, [0.0, 1.0]), (2, [1.0, 0.0]), (2, [0.5, 0.5]), (3, [1.0]), (4, [2.0]), (5, [7.0] * 3)]
    df = spark.createDataFrame([(i, v, None, None, None, None) for i, v in some], VECTORS)
    got = sorted((r["vec_id"], r["component"], r["n"], round(abs(r["whitened"]), 6)) for r in whiten(on_grid(df, 64, 0)).collect())
    # Each length has its own components: one along the line of pairs, one for single numbers, none for the only triple.
    assert got == [(1, 1, 3, 1.224745), (2, 1, 3, 0.0), (2, 1, 3, 1.224745), (3, 1, 2, 1.0), (4, 1, 2, 1.0)]
    assert whiten(on_grid(embeddings.limit(0), 64, 0)).count() == 0


def test_equal_and_missing_eigenvalues(spark):
    draw = np.random.default_rng(12)
    basis = np.linalg.qr(draw.normal(size=(40, 40)))[0]
    matrix = basis @ np.diag([9.0] * 20 + [1.0] * 10 + [0.0] * 10) @ basis.T
    matrix = (matrix + matrix.T) / 2
    assert [eigenvalues_above(matrix, shift) for shift in (10, 5, 0.5)] == [0, 20, 30]
    values, vectors = principal_components(spark, {40: matrix}, 35)[40]
    assert np.abs(values - ([9.0] * 20 + [1.0] * 10)).max() < 1e-9
    assert np.abs(vectors.T @ vectors - np.eye(30)).max() < 1e-9 and np.abs(matrix @ vectors - vectors * values).max() < 1e-9


@pytest.mark.parametrize("block", [16_384, 37])
def test_hard_negatives(spark, embeddings, monkeypatch, block):
    monkeypatch.setattr("hubflow.llm.hard_negatives.BLOCK", block)
    df = embeddings.union(embeddings.where("vec_id = 10")).union(spark.createDataFrame([(None, [1.0] * 12, 1, 1, "n", 2), (500, [1.0] * 12, None, 1, "n", 2), (510, [1.0] * 3, 1, 1, "n", 2)], VECTORS))
    rows = [r for r in usable(embeddings)]
    x = np.floor(256 * np.array([r["embedding"] for r in rows])).astype(int)
    expected = []
    for i, anchor in enumerate(rows):
        if anchor["vec_id"] % 10:
            continue
        score = x @ x[i]
        order = sorted((j for j in range(len(rows)) if j != i), key=lambda j: (-score[j], rows[j]["vec_id"]))
        for p in [j for j in order if rows[j]["label"] == anchor["label"]][:4]:
            fit = [j for j in order if rows[j]["label"] != anchor["label"] and 70 * score[p] <= 100 * score[j] <= 100 * score[p]]
            expected += [(anchor["vec_id"], rows[p]["vec_id"], rank, rows[j]["vec_id"], score[p], score[j]) for rank, j in enumerate(fit[:3], 1)]
    got = hard_negatives(df, F.col("vec_id") % 10 == 0, positives=4, negatives=3, least=70)
    assert expected and sorted(map(tuple, got.collect())) == sorted(expected)


def test_hard_negatives_of_nothing(embeddings):
    assert hard_negatives(embeddings.limit(0), F.lit(True)).count() == 0
    assert hard_negatives(embeddings, F.lit(False)).count() == 0


def measures(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = list(zip(words, words[1:], words[2:]))
    counts, covered = collections.Counter(windows), set()
    for at, window in enumerate(windows):
        covered |= {at, at + 1, at + 2} if counts[window] > 1 else set()
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Made-up prose, a fifth of it spoilt in four ways, and odd texts."""
    draw = random.Random(13)
    words = ["".join(draw.choices("abcdeéß漢", k=draw.randint(2, 8))) for _ in range(900)]
    found = []
    for i in range(1500):
        own = draw.choices(words, k=draw.randint(60, 200))
        spoilt = {0: [w + "&&&" for w in own], 1: [w.upper() + "!!" for w in own[:30]] * 4, 2: [w for w in own[:8] for _ in range(20)], 3: " | ".join(own).split()}
        found.append(" ".join(spoilt.get(i % 20, own)) + ("\nsame line\nsame line\n \n \n" if i % 9 == 0 else ""))
    return [*found, None, "", " \n ", "one", "a b a b a b", "\x1c x\x85y　z", "漢 " * 50_000]


def test_text_quality(spark, texts, tmp_path):
    df = spark.createDataFrame([(i, t, 1, "q") for i, t in enumerate(texts)], "doc_id long, text string, n_words int, quality string")
    df.write.parquet(str(tmp_path / "documents.parquet"))
    got = {r["doc_id"]: r for r in text_quality(spark, str(tmp_path)).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        found = measures(text)
        failed = found[0] < 50 or 100 * found[4] > 50 * found[0]
        assert tuple(got[i][name] for name in MEASURES[:5]) == found and got[i]["base_failed"] == failed
        assert not (failed and got[i]["kept"])
    wrong = [i for i in range(1500) if got[i]["kept"] != (i % 20 > 3)]
    assert len(wrong) <= 15
    assert judge(measure_texts(df.limit(0))).count() == 0
