"""The walk through a neighbour graph against a plain version of it, query by query."""

from __future__ import annotations

import tracemalloc

import numpy as np

from hubflow.llm.similar_vectors import BEAM, COSINE, range_search


def graph(draw: np.random.Generator, members: int, width: int, links: int, groups: int) -> tuple[np.ndarray, np.ndarray]:
    """Vectors around some centres, each linked to random members."""
    vectors = draw.normal(size=(groups, width))[draw.integers(0, groups, members)] + 0.2 * draw.normal(size=(members, width))
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True), draw.integers(0, members, (members, links))


def search(units: np.ndarray, lists: np.ndarray, queries: np.ndarray) -> set[tuple[int, int]]:
    counts = np.full(len(units), lists.shape[1])
    return set(zip(*map(np.ndarray.tolist, range_search(units, np.cumsum(counts) - counts, counts, lists.ravel(), queries))))


def plain_search(units: np.ndarray, lists: np.ndarray, query: np.ndarray) -> set[int]:
    cosine = units @ query
    met, done = {int(np.argmax(units @ units.mean(0)))}, set()
    while new := set(sorted(met, key=lambda m: -cosine[m])[:BEAM]) - done:
        done |= new
        met |= {int(m) for n in new for m in lists[n]}
    while new := {m for m in met if cosine[m] >= COSINE} - done:
        done |= new
        met |= {int(m) for n in new for m in lists[n]}
    return {m for m in met if cosine[m] >= COSINE}


def test_search_reaches_what_a_plain_walk_reaches():
    draw = np.random.default_rng(5)
    for members, links in ((1, 1), (3, 2), (60, 1), (700, 3), (700, 12)):
        units, lists = graph(draw, members, 12, links, 9)
        queries = np.concatenate([units[:150], -units[:1]])
        expected = {(i, m) for i, query in enumerate(queries) for m in plain_search(units, lists, query)}
        assert search(units, lists, queries) == expected
    assert len(expected) > 150


def test_copies_are_found_from_each_other():
    units, lists = graph(np.random.default_rng(6), 200, 12, 8, 9)
    units[50:120] = units[50]
    assert {(i, m) for i in range(70) for m in range(50, 120)} <= search(units, lists, units[50:120])


def test_search_does_not_copy_the_vectors_of_all_pairs():
    units, lists = graph(np.random.default_rng(7), 600, 256, 40, 9)
    tracemalloc.start()
    try:
        search(units, lists, units[:300])
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 30 * units.nbytes
