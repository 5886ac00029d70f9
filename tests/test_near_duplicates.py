"""Near-duplicate pairs against exact Jaccard similarity computed by brute force."""

from __future__ import annotations

import os
import re
from collections import defaultdict

import pytest

from hubflow.plans import datasets

from frames import data_root
from frames import duck_connect

SPACE = re.compile("[\t\n\x0b\f\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")


def shingles(text: str | None) -> set[tuple[str, ...]]:
    if text is None:
        return set()
    tokens = [t for t in SPACE.split(text.lower()) if t]
    if not tokens:
        return set()
    if len(tokens) < 5:
        return {tuple(tokens)}
    return {tuple(tokens[i:i + 5]) for i in range(len(tokens) - 4)}


def exact_similarities(docs: dict[int, str | None]) -> dict[tuple[int, int], float]:
    """Jaccard of every pair sharing at least one shingle, via an inverted index."""
    sets = {d: shingles(t) for d, t in docs.items()}
    index = defaultdict(list)
    for d, s in sets.items():
        for g in s:
            index[g].append(d)
    common = defaultdict(int)
    for ids in index.values():
        ids.sort()
        for i, a in enumerate(ids):
            for b in ids[i + 1:]:
                common[(a, b)] += 1
    return {(a, b): n / (len(sets[a]) + len(sets[b]) - n) for (a, b), n in common.items()}


def check(spark, docs: dict[int, str | None], scratch: str) -> None:
    frame = spark.createDataFrame(list(docs.items()), "doc_id bigint, text string")
    got = {(r.doc_a, r.doc_b): r.similarity_est for r in datasets.near_duplicate_pairs(frame, scratch).collect()}
    exact = exact_similarities(docs)
    strong = {p for p, j in exact.items() if j >= 0.8}
    assert all(a < b for a, b in got)
    assert len(got) == len(set(got))
    assert all(exact.get(p, 0.0) >= 0.7 for p in got), sorted(p for p in got if exact.get(p, 0.0) < 0.7)
    assert len(strong & set(got)) >= 0.9 * len(strong)
    for p, est in got.items():
        assert abs(est - exact[p]) <= 0.1


def test_built_rows(spark, scratch_dir):
    words = [f"w{i}" for i in range(400)]
    base = " ".join(words[:200])
    docs: dict[int, str | None] = {
        1: base,
        2: base,                                          # exact copy
        3: base.replace("w100", "changed"),               # one word changed
        4: base.upper(),                                  # same after lower-casing
        5: "\u3000".join(words[:200]),                  # ideographic spaces
        6: " ".join(words[200:400]),                      # unrelated
        7: " ".join(words[:120]),                         # a prefix: similarity about 0.6
        8: None,
        9: "",
        10: "   \t\n ",
        11: "short text here",
        12: "SHORT  text\there",                          # same short token list
        13: "short text",
    }
    check(spark, docs, scratch_dir)
    got = {(r.doc_a, r.doc_b) for r in datasets.near_duplicate_pairs(
        spark.createDataFrame(list(docs.items()), "doc_id bigint, text string"), scratch_dir + "/again").collect()}
    assert {(1, 2), (1, 4), (1, 5), (2, 4), (11, 12)} <= got
    assert not any(8 in p or 9 in p or 10 in p or 13 in p or 6 in p for p in got)


def test_large_copy_group(spark, scratch_dir):
    text = " ".join(f"t{i}" for i in range(50))
    docs = {i: text for i in range(1, 41)}
    docs.update({100 + i: f"other {i} " + " ".join(f"u{i}x{j}" for j in range(20)) for i in range(20)})
    check(spark, docs, scratch_dir)


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_tables(spark, scratch_dir, scale):
    folder = os.path.join(data_root(), scale)
    docs = dict(duck_connect(folder).sql("SELECT doc_id, text FROM documents").fetchall())
    got = {(r.doc_a, r.doc_b) for r in datasets.near_duplicate_documents(spark, folder, scratch_dir).collect()}
    exact = exact_similarities(docs)
    strong = {p for p, j in exact.items() if j >= 0.8}
    assert strong, "the tables hold near-duplicate documents"
    assert all(exact.get(p, 0.0) >= 0.7 for p in got)
    assert len(strong & got) >= 0.9 * len(strong)


def check_groups(spark, docs: dict[int, str | None], folder: str) -> dict[int, int]:
    """Groups keep one document each and are held together by similar pairs; returns doc_id to group."""
    spark.createDataFrame(list(docs.items()), "doc_id bigint, text string").write.mode("overwrite").parquet(f"{folder}/documents.parquet")
    rows = datasets.near_duplicate_groups(spark, folder, f"{folder}/out").collect()
    group = {r.doc_id: r.group_id for r in rows}
    members = defaultdict(list)
    for doc, g in group.items():
        members[g].append(doc)
    assert len(rows) == len(docs) and all(r.group_size == len(members[r.group_id]) and r.keep == (r.doc_id == min(members[r.group_id])) for r in rows)
    assert {r.doc_id for r in spark.read.parquet(f"{folder}/out/kept").collect()} == set(members)
    exact = exact_similarities(docs)
    strong = [p for p, j in exact.items() if j >= 0.8]
    assert sum(group[a] == group[b] for a, b in strong) >= 0.9 * len(strong)
    near = {d: d for d in docs}

    def root(d):
        while near[d] != d:
            d = near[d]
        return d

    for (a, b), j in exact.items():
        if j >= 0.7 and group[a] == group[b]:
            near[root(a)] = root(b)
    assert all(len({root(d) for d in ds}) == 1 for ds in members.values())
    return group


def test_groups_of_built_rows(spark, scratch_dir):
    base = [f"w{i}" for i in range(120)]
    near = {i: " ".join(base[:i] + [f"x{i}"] + base[i:]) for i in range(1, 119)}
    # A chain: neighbours are similar, the ends are not.
    chain = {200 + i: " ".join(f"c{j}" for j in range(4 * i, 4 * i + 100)) for i in range(30)}
    group = check_groups(spark, {**near, **chain, 300: None, 301: "", 302: " \n ", 303: "one", 304: "ONE\t"}, scratch_dir)
    assert {group[d] for d in near} == {1} and {group[d] for d in chain} == {200}
    assert [group[d] for d in range(300, 305)] == [300, 301, 302, 303, 303]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_groups_of_tables(spark, scratch_dir, scale):
    folder = os.path.join(data_root(), scale)
    check_groups(spark, dict(duck_connect(folder).sql("SELECT doc_id, text FROM documents").fetchall()), scratch_dir)


def test_buckets_are_read_without_the_whole_sets(spark, scratch_dir, capsys):
    docs = spark.createDataFrame([(1, "a b c d e f"), (2, "A b c d  e f"), (3, " "), (4, None)], "doc_id long, text string")
    _, sets = datasets.distinct_sets(docs, scratch_dir)
    buckets = datasets.signature_buckets(sets)
    buckets.explain()
    assert not re.search(r"\bs#\d", capsys.readouterr().out)
    assert {r["rep"] for r in buckets.collect()} == {1} and buckets.count() == datasets.BANDS


def test_only_sets_that_share_a_bucket_are_kept(spark, scratch_dir):
    base = [f"w{i}" for i in range(100)]
    docs = {1: " ".join(base), 2: " ".join(base[1:]), **{10 + i: " ".join(f"u{i}x{j}" for j in range(40)) for i in range(30)}}
    docs[50] = docs[10]
    group = check_groups(spark, docs, scratch_dir)
    assert group[2] == 1 and group[50] == 10 and group[11] == 11
    assert [len(r["s"]) for r in spark.read.parquet(f"{scratch_dir}/out/sets").orderBy("rep").collect()] == [96, 95]


def test_texts_are_spread_before_they_are_split(spark, capsys):
    docs = spark.createDataFrame([(1, "a b  c"), (2, " "), (3, None)], "doc_id long, text string")
    tokens = datasets.spread_tokens(docs)
    tokens.explain()
    # The plan lists the last step first: what stands below the exchange runs before it.
    after, before = capsys.readouterr().out.split("Exchange")
    assert "split(" in after and "split(" not in before
    assert [(r["doc_id"], r["_tokens"]) for r in tokens.collect()] == [(1, ["a", "b", "c"])]
