"""Checks of responses that arrive in chunks: odd chunks, letters with special lower case, and the work per response.

All responses here are made up for the tests.
"""

from __future__ import annotations

import sys

import pandas as pd

from hubflow.streaming import moderation
from hubflow.streaming.micro_batches import batch_folder, run_until_caught_up

LARGE_ID = 2**60 + 1


def test_odd_chunks(spark, scratch_dir):
    waves = [
        [(1, 0, None, False), (1, 1, "an ", False), (1, 1, "an ", False), (2, 0, "", True),
         (3, 2, "iot", True), (None, 0, "a clean one", True), (LARGE_ID, 0, "x" * 45 + "TRASH", False)],
        [(1, 2, "İDİOT", True), (3, 0, "y" * 99, False), (3, 1, "id", False), (LARGE_ID, 1, " and trash", True),
         (None, 0, "trash", True), (4, 0, "ΟΔΟΣ", True)],
    ]
    stream = spark.readStream.schema(moderation.CHUNK_SCHEMA).parquet(f"{scratch_dir}/incoming/*/")
    results = moderation.moderate_chunk_stream(stream, ["idiot", "trash", "οδοσ"])

    def write(batch, batch_id):
        batch.write.mode("overwrite").parquet(batch_folder(f"{scratch_dir}/results", batch_id))

    spark.conf.set("spark.sql.streaming.noDataMicroBatches.enabled", "false")
    try:
        for k, rows in enumerate(waves):
            spark.createDataFrame(rows, moderation.CHUNK_SCHEMA).coalesce(1).write.parquet(f"{scratch_dir}/incoming/{k}")
            run_until_caught_up(results, f"{scratch_dir}/checkpoint", write)
    finally:
        spark.conf.set("spark.sql.streaming.noDataMicroBatches.enabled", "true")
    got = spark.read.schema(moderation.RESULT_SCHEMA).parquet(f"{scratch_dir}/results/*").collect()
    assert sorted(map(tuple, got), key=str) == sorted([
        (1, True, "idiot", 8, 3), (2, False, None, None, 1), (3, True, "idiot", 104, 3), (4, True, "οδοσ", 4, 1),
        (LARGE_ID, True, "trash", 50, 2), (None, False, None, None, 1), (None, True, "trash", 5, 1)], key=str)


def test_each_code_point_is_lowered_on_its_own():
    every = [chr(i) for i in range(sys.maxunicode + 1)]
    assert moderation.lower_chars("".join(every)) == "".join("i" if c == "İ" else c.lower() for c in every)
    assert moderation.lower_chars("ΟΔΟΣ ΟΔΟΣ") == "οδοσ οδοσ"


def test_text_of_one_delivery_is_lowered_once(monkeypatch):
    class NewState:
        exists = hasTimedOut = False

        def remove(self) -> None:
            pass

    calls, lower = [], moderation.lower_term
    check = moderation._checker(["idiot"], 50, 1000)
    monkeypatch.setattr(moderation, "lower_term", lambda text: calls.append(text) or lower(text))
    chunks = pd.DataFrame({"chunk_no": range(40), "text": ["Some more"] * 39 + ["idiot"], "last": [False] * 39 + [True]})
    (found,) = check((7,), iter([chunks]), NewState())
    assert found.values.tolist() == [[7, True, "idiot", 356, 40]]
    assert len(calls) == 1
