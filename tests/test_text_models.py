"""Dictionary search against plain search, and models that are built once per task."""

from __future__ import annotations

import os
import random
import uuid

import pytest
from pyspark.sql import functions as F

from hubflow.operators.text_models import found_terms, model_scores
from hubflow.plans import traffic


def test_a_large_dictionary_finds_what_plain_search_finds(spark):
    draw = random.Random(3)
    word = lambda: "".join(draw.choices("abcdİé漢 ", k=draw.randint(2, 7)))
    terms = [word() for _ in range(100_000)] + ["", "ABC", "bca"]
    texts = [" ".join(word() for _ in range(30)) for _ in range(40)] + [None, "", "xabcax", "İ" * 9]
    lowered = {term.replace("İ", "i").lower() for term in terms} - {""}
    got = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, text string").repartition(3).select("id", found_terms("text", terms))
    assert {r[0]: r[1] for r in got.collect()} == {
        i: sorted(term for term in lowered if term in (text or "").replace("İ", "i").lower()) for i, text in enumerate(texts)}
    assert got.limit(0).count() == 0 and spark.range(1).select(found_terms(F.lit("some text"), [])).first()[0] == []


@pytest.mark.parametrize("returns", ["double", "array<float>"])
def test_a_model_is_built_once_per_task(spark, scratch_dir, returns):
    def build():
        open(os.path.join(scratch_dir, uuid.uuid4().hex), "w").close()

        def model(texts):
            assert 0 < len(texts) <= 7 and None not in texts
            return [float(len(t)) if returns == "double" else [float(len(t)), 1.0] for t in texts]

        return model

    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "10")
    try:
        texts = spark.range(200).select("id", F.when(F.col("id") % 9 > 0, F.repeat(F.lit("x"), F.col("id").cast("int"))).alias("text")).repartition(4)
        got = {r[0]: r[1] for r in texts.select("id", model_scores("text", build, returns, batch_texts=7).alias("s")).where("s is not null or id % 9 = 0").collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert got == {i: None if i % 9 == 0 else float(i) if returns == "double" else [float(i), 1.0] for i in range(200)}
    assert len(os.listdir(scratch_dir)) == 4


def test_long_messages_are_scored_in_parts(spark, scratch_dir):
    rows = [(1, "user", "quiet " * 500 + "LOUD WORDS" * 200), (1, "user", "quiet " * 500 + "LOUD WORDS" * 200), (2, "user", None), (3, "tool", ""), (4, "user", "Ab")]
    spark.createDataFrame(rows, "record_id long, role string, content string").write.parquet(f"{scratch_dir}/model_requests.parquet")
    got = {r["record_id"]: (r["parts"], r["score"]) for r in traffic.batch_score(spark, scratch_dir).collect()}
    assert got == {1: (3, 1.0), 2: (0, None), 3: (0, None), 4: (1, 0.5)}
