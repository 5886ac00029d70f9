"""The repository index finds words whatever their case and script, and reads only their rows."""

from __future__ import annotations

import math

from hubflow.plans import search

TEXTS = [(1, "org/Foo-7b_v2 foo FOO"), (2, "org/bar a small foo"), (3, "क्या été 42"), (4, "--- _ ---")]


def test_words_scores_and_ranking(spark, scratch_dir):
    texts = spark.createDataFrame(TEXTS, "repo_id long, text string")
    index = search.build_index(texts, scratch_dir)
    rows = {(r.word, r.repo_id): (r.occurrences, r.score) for r in spark.read.parquet(index).collect()}
    assert {word for word, repo in rows if repo == 1} == {"org", "foo", "7b", "v2"}
    assert {word for word, repo in rows if repo == 3} == {"क्या", "été", "42"}
    lengths = [6, 5, 3, 0]
    for repo, times in ((1, 3), (2, 1)):
        rarity = math.log(1 + (4 - 2 + 0.5) / (2 + 0.5))
        damping = 1.2 * (0.25 + 0.75 * lengths[repo - 1] / (sum(lengths) / 4))
        count, score = rows["foo", repo]
        assert count == times and math.isclose(score, rarity * times * 2.2 / (times + damping))
    assert [r.repo_id for r in search.search(spark, index, "FOO foo").collect()] == [1, 2]
    assert [r.repo_id for r in search.search(spark, index, "small Foo").collect()] == [2, 1]
    assert search.search(spark, index, "absent").count() == search.search(spark, index, "").count() == 0


def test_no_repositories(spark, scratch_dir):
    index = search.build_index(spark.createDataFrame([], "repo_id long, text string"), scratch_dir)
    assert spark.read.parquet(index).count() == 0


def test_a_word_filter_reaches_the_files(spark, scratch_dir):
    texts = spark.range(5000).selectExpr("id as repo_id", "concat('model w', id) as text")
    index = search.build_index(texts, scratch_dir)
    found = spark.read.parquet(index).where("word = 'w42'")
    assert "EqualTo(word,w42)" in found._jdf.queryExecution().toString()
    assert [r.repo_id for r in found.collect()] == [42]
