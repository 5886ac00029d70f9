"""The versioned table store after a failed commit, and vectors that have no direction."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from hubflow.operators.nearest import cosine_top_k, usable_vectors
from hubflow.operators.store import TableStore


def test_a_failed_commit_can_be_tried_again(spark, scratch_dir):
    store = TableStore(spark, f"{scratch_dir}/store")
    good = spark.range(3)
    store.commit({"a": good, "b": good}, meta={"step": 1})
    broken = good.select(F.raise_error(F.lit("made up for the test")).cast("long").alias("id"))
    with pytest.raises(Exception, match="made up for the test"):
        store.commit({"a": spark.range(9), "b": broken}, meta={"step": 2})
    assert (store.read("a").count(), store.meta()) == (3, {"step": 1})
    store.commit({"a": spark.range(5), "b": good}, meta={"step": 2})
    assert (store.read("a").count(), store.read("b").count(), store.meta()) == (5, 3, {"step": 2})


def test_a_commit_that_fails_while_it_is_published_can_be_tried_again(spark, scratch_dir):
    store = TableStore(spark, f"{scratch_dir}/store")
    store.commit({"a": spark.range(3)}, meta={"step": 1})
    # What an executor lost during publication leaves behind.
    os.makedirs(f"{scratch_dir}/store/_manifest/v=1/attempt=lost/_temporary/0")
    assert (store.version(), store.read("a").count()) == (0, 3)
    assert store.commit({"a": spark.range(5)}, meta={"step": 2}) == 1
    assert (store.version(), store.read("a").count(), store.meta()) == (1, 5, {"step": 2})


def test_vectors_without_a_direction_take_no_place(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [1.0, 0.0]), (2, [1.0, 0.1]), (3, [nan, 1.0]), (4, [inf, 1.0]), (5, [0.0, 0.0]), (6, None), (7, [0.0, 1.0])]
    vectors = usable_vectors(spark.createDataFrame(rows, "vec_id long, v array<double>"), "vec_id", "v")
    got = {(r["query_id"], r["rank"]): r["vec_id"] for r in cosine_top_k(vectors, 2).collect()}
    assert got == {(1, 1): 2, (1, 2): 7, (2, 1): 1, (2, 2): 7, (7, 1): 2, (7, 2): 1}
