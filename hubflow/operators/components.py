"""Connected components of a membership graph.

Nodes (for example repositories) are linked when they share a group key (for
example a content hash).  Instead of materializing node pairs, which grows with
the square of a popular key, every node is linked to the smallest node of each of
its keys; nodes that share no key take no further part.  Each round links the
neighbours of a node to the smallest of them instead, first the larger ones and
then the smaller ones, so that long chains collapse in a logarithmic number of
steps.  It ends when every linked node has one link, to the smallest node of its
component.  The tables between the steps are written to the shared work folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hubflow.session import work_dir

ROWS_PER_FILE = 500_000


def shared_key_links(members: DataFrame) -> DataFrame:
    """Links (a, b) from each node ``n`` to the smallest node b of each key ``k`` that it shares with others."""
    # The same condition and partitioning on both sides let Spark shuffle the members once.
    keyed = members.where("n is not null and k is not null").repartition("k")
    shared = keyed.groupBy("k").agg(F.min("n").alias("b"), F.max("n").alias("last")).where("b < last").select("k", "b")
    return keyed.join(shared.hint("merge"), "k").where("n != b").select(F.col("n").alias("a"), "b").distinct()


def connected_components(members: DataFrame, node: str, key: str) -> DataFrame:
    """``(node, component)`` where component is the smallest node linked to it.

    ``members`` holds one row per (node, key) membership; nodes without a shared
    key form their own component.
    """
    spark, folder = members.sparkSession, work_dir(members.sparkSession, "components")

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    edges = written(members.select(F.col(node).alias("n"), F.col(key).alias("k")).where("n is not null and k is not null"), "members")
    # No later table is longer than twice this one.  Small ones would take longer to open and commit, a file for each partition, than to compute.
    files = edges.count() // ROWS_PER_FILE + spark.sparkContext.defaultParallelism
    # Tables as long as the graph are joined by merging: compressed files look small enough to broadcast when they are not.
    links = written(shared_key_links(edges).coalesce(files), "links-0")
    step = 0
    while True:
        ends = links.select(F.col("a").alias("n"), F.col("b").alias("other"), F.lit(1).alias("down")).union(
            links.select("b", "a", F.lit(0)))
        around = written(ends.groupBy("n").agg(F.least("n", F.min("other")).alias("least"), F.sum("down").alias("down"),
                                               F.count("*").alias("links")).coalesce(files), f"around-{step}")
        if around.where("down > 0 and links > 1").isEmpty():
            break
        step += 1
        lowered = (links.join(around.select(F.col("n").alias("b"), "least").hint("merge"), "b")
                   .select("a", F.col("least").alias("b")).repartition("a"))
        least = lowered.groupBy("a").agg(F.min("b").alias("least"))
        others = lowered.join(least.hint("merge"), "a").select(F.when(F.col("b") == F.col("least"), F.col("a")).otherwise(F.col("b")).alias("a"),
                                                               F.col("least").alias("b"))
        links = written(others.distinct().coalesce(files), f"links-{step}")
    nodes = edges.select("n").distinct()
    return written(nodes.join(links.hint("merge"), nodes["n"] == links["a"], "left")
                   .select(F.col("n").alias(node), F.coalesce("b", "n").alias("component")).coalesce(files), "components")
