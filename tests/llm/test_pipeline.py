"""The whole chain from documents to token ids, on made-up documents of which some must go."""

from __future__ import annotations

import random

import corpus_pipeline


def test_chain(spark, tmp_path):
    draw = random.Random(21)
    names = ["".join(draw.choices("abcdefghij", k=6)) for _ in range(2000)]
    text = lambda: " ".join(draw.choices(names, k=80))
    clean = {i: text() for i in range(300)}
    toxic = {i: " ".join(draw.sample(text().split() + ["vileword", "nastyterm", "foulname"] * 5, 95)) for i in range(300, 400)}
    copies = {400 + i: clean[i] + " end" for i in range(20)}
    passage = text()
    leaked = {420 + i: f"{text()} {passage} {text()}" for i in range(5)}
    odd = {430: None, 431: ""}
    rows = {**clean, **toxic, **copies, **leaked, **odd}
    folder = str(tmp_path)
    spark.createDataFrame([(i, t, None if i % 3 == 0 else f"s{i % 3}", 1) for i, t in rows.items()],
                          "doc_id long, text string, source string, categories int").write.parquet(f"{folder}/documents.parquet")
    # Every second document is labelled.
    spark.createDataFrame([(i, 3, int(i in toxic)) for i in rows if i % 2 == 0], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")

    result = corpus_pipeline.run(spark, folder).orderBy("start").collect()
    start = 0
    for row in result:
        assert row["start"] == start and row["n_tokens"] >= 1
        start += row["n_tokens"]
    left = {row["doc_id"] for row in result}
    assert not left & {*toxic, *copies, *leaked}
    # The mix takes 1.5 times all words and so leaves few documents out; most clean ones are there.
    assert len(left & {*clean}) >= 0.9 * len(clean)
