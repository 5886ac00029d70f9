"""A ranked full-text index of the public repositories.

The index holds one row per word and repository, scored by BM25, in files ordered by word:
a reader that filters on a word skips the files and row groups of all others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hubflow.session import work_dir
from hubflow.sources.tables import table_scan

WORD = r"[\p{L}\p{M}\p{Nd}]+"
SATURATION, LENGTH_WEIGHT = 1.2, 0.75  # the usual k1 and b of BM25
SORTED_PREFIX = 32


def words(text: Column | str) -> Column:
    """The lower-cased runs of letters, marks and decimal digits in a text."""
    return F.transform(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), F.lower)


def build_index(texts: DataFrame, out: str) -> str:
    """Index rows of ``repo_id`` (unique) and ``text``, and return the folder of the index.

    Texts are split once: the postings are written, and all statistics come from them.
    """
    spark = texts.sparkSession
    split = texts.select("repo_id", words("text").alias("words"))
    (split.select("repo_id", F.size("words").alias("length"), F.explode("words").alias("word"))
     .groupBy("word", "repo_id", "length").agg(F.count(F.lit(1)).alias("occurrences"))
     .write.parquet(f"{out}/postings"))
    postings = spark.read.parquet(f"{out}/postings")
    repos = texts.count()
    total = postings.agg(F.sum("occurrences").alias("n")).first()["n"] or 0
    average = F.lit(total / max(repos, 1))

    holders = postings.groupBy("word").agg(F.count(F.lit(1)).alias("holders"))
    rarity = F.log(1 + (repos - F.col("holders") + 0.5) / (F.col("holders") + 0.5))
    damping = SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * F.col("length") / average)
    score = rarity * F.col("occurrences") * (SATURATION + 1) / (F.col("occurrences") + damping)
    # A word that very many repositories hold spreads over several files, by repository.
    (postings.join(holders, "word").select("word", "repo_id", "occurrences", score.alias("score"))
     .repartitionByRange(F.substring("word", 1, SORTED_PREFIX), "repo_id").sortWithinPartitions("word", "repo_id")
     .write.parquet(f"{out}/index"))
    return f"{out}/index"


def search(spark: SparkSession, index: str, query: str, limit: int = 10) -> DataFrame:
    """The ``limit`` best repositories for a query: repo_id, score.  Reads only the rows of its words."""
    asked = [row["word"] for row in spark.range(1).select(F.explode(F.array_distinct(words(F.lit(query)))).alias("word")).collect()]
    return (spark.read.parquet(index).where(F.col("word").isin(asked)).groupBy("repo_id").agg(F.sum("score").alias("score"))
            .orderBy(F.col("score").desc(), "repo_id").limit(limit))


def repo_search_index(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The index over path and description of all public repositories."""
    repos = table_scan(spark, folder, "repositories").where(~F.col("private"))
    texts = repos.select("repo_id", F.concat("path", F.lit(" "), F.coalesce("description", F.lit(""))).alias("text"))
    return spark.read.parquet(build_index(texts, out or work_dir(spark, "repo_search_index")))
