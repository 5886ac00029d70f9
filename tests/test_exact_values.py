"""Hand-made rows with known answers: rounding, JSON in text, sync of the mirrored catalog."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from hubflow.functions.json import is_json_object, json_append_value
from hubflow.plans.catalog import mirror_sync_state
from hubflow.plans.usage import to_charge


def test_charge_is_rounded_once(spark):
    # 228.332998200 / 60 = 3.80554997: rounding to seven places first would give 3.8056.
    sums = [Decimal("228.3329982"), Decimal("-228.3329982"), Decimal("0.0030000"), Decimal("-0.0030000"), None]
    df = spark.createDataFrame([(i, s) for i, s in enumerate(sums)], "i int, s decimal(27,7)")
    got = [r["c"] for r in df.select("i", to_charge(F.col("s")).alias("c")).orderBy("i").collect()]
    assert got == [Decimal("3.8055"), Decimal("-3.8055"), Decimal("0.0001"), Decimal("-0.0001"), None]


def test_only_a_single_object_is_a_json_object(spark):
    texts = {'{"log":"x"}': True, ' {"a":[1,{}]} ': True, '{"log":"x"} junk': False, '{"a":1}{"b":2}': False, '{"a":1},{"b":2}': False,
             '{}],[{}': False, '{}},{"x":{}': False, "[1]": False, '{"log":"x"': False, "": False}
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert {r["t"]: r["ok"] for r in df.select("t", is_json_object("t").alias("ok")).collect()} == texts


def test_append_keeps_quotes_and_backslashes(spark):
    import json

    values = ['say "hi"', "C:\\new\\1", "$1 and \\$2", "plain"]
    df = spark.createDataFrame([(v, a) for v in values for a in ('["a"]', "[]", '["a"] \n')], "v string, a string")
    for r in df.select("v", "a", json_append_value("a", F.col("v"))[0].alias("out")).collect():
        assert json.loads(r["out"]) == [*json.loads(r["a"]), r["v"]]


def test_a_path_outside_the_mirror_is_not_new(spark):
    repos = spark.createDataFrame([(1, "MIR_a/x", "model", 1, None), (2, "team/y", "model", 2, None)],
                                  "repo_id long, path string, repo_type string, downloads long, description string")
    winners = spark.createDataFrame([("team/y", "upsert", 2, "model", 5, None), ("MIR_a/z", "upsert", 1, "model", 0, None)],
                                    "repo_path string, op string, version long, repo_type string, downloads long, description string")
    got = {r["repo_path"]: r["is_new"] for r in mirror_sync_state(repos, winners).collect()}
    assert got == {"MIR_a/x": False, "team/y": False, "MIR_a/z": True}
