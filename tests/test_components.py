"""Connected components on graphs with known answers."""

from __future__ import annotations

from hubflow.operators.components import connected_components, shared_key_links


def test_only_nodes_that_share_a_key_are_linked(spark):
    members = spark.createDataFrame([(1, "x"), (2, "y"), (2, "y"), (5, "z"), (4, "z"), (3, "z"), (None, "x"), (6, None)], "n long, k string")
    assert sorted(map(tuple, shared_key_links(members).collect())) == [(4, 3), (5, 3)]


def test_a_chain_and_a_lone_node(spark):
    chain = [(n, key) for n in range(20) for key in (n, n + 1)]
    found = connected_components(spark.createDataFrame([*chain, (50, 99)], "n long, k long"), "n", "k")
    assert {r["n"]: r["component"] for r in found.collect()} == {n: 0 for n in range(20)} | {50: 50}


def test_a_small_graph_takes_few_files_however_many_partitions(spark):
    # Fixed partitions stand for a cluster that is set up for large tables.
    settings = {"spark.sql.shuffle.partitions": "50", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        found = connected_components(spark.createDataFrame([(n, n // 2) for n in range(200)], "n long, k long"), "n", "k")
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert {r["n"]: r["component"] for r in found.collect()} == {n: n // 2 * 2 for n in range(200)}
    assert len(found.inputFiles()) <= spark.sparkContext.defaultParallelism
