"""Hard negatives for contrastive training, by bounded inner products.

An anchor's positives are the vectors of its own label that score highest with it.  For
each positive, its hard negatives are the best vectors of other labels that score nearly
as high as the positive but not higher.

Most pairs are ruled out by summaries.  A vector is cut into segments, and each segment
keeps its mean and its deviation.  The inner product of two vectors is then the products
of their means, give or take at most the products of their deviations.  Pairs that the
bounds of a few long segments leave open are bounded again with segments half as long,
and only what the last ones leave open is scored, in whole numbers.

Anchors and vectors are dealt into blocks, and every block of anchors meets every block
of vectors in one task, which returns a few candidates for each anchor.  So a common
label or many copies of one vector make no large task, and no pair becomes a row before
it is among the best of its block.

Defined results: vectors without an id or label, null vectors and those with null or
non-finite components take no part, nor do those too long for exact scores (a squared
length over ``LONGEST``).  Rows with equal ids are one vector, the one with the smallest
label, then components.  Vectors of different lengths are not compared.  Equal scores go
to the smaller id.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hubflow.session import work_dir

BLOCK = 16_384
TILE = 2_048
ANCHORS = 1_024
SEGMENTS = (4, 16, 32)
LONGEST = 2.0 ** 55

FOUND = "anchor_id long, place int, score long, vec_id long"


def whole_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """One usable row per vec_id: its label and ``x``, the components as ``floor(scale * component)``."""
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
                          F.transform("embedding", lambda c: c.cast("double") * scale).alias("v"))
    # A NaN sorts above every number, so the comparison leaves it out.
    usable = F.forall("v", lambda c: c.isNotNull() & (F.abs(c) < LONGEST))
    rows = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("v").isNotNull() & usable)
    rows = rows.withColumn("x", F.transform("v", lambda c: F.floor(c)))
    short = F.aggregate("x", F.lit(0.0), lambda total, c: total + c.cast("double") * c) < LONGEST
    return rows.where(short).groupBy("vec_id").agg(F.min(F.struct("label", "x")).alias("row")).select("vec_id", "row.*")


def summaries(x: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's segment means, times the root of the segment's length, and segment deviations."""
    cuts = np.linspace(0, x.shape[1], min(count, x.shape[1]) + 1).astype(int)
    lengths = np.diff(cuts)
    means = np.add.reduceat(x, cuts[:-1], axis=1) / lengths
    apart = x - np.repeat(means, lengths, axis=1)
    return means * np.sqrt(lengths), np.sqrt(np.add.reduceat(apart ** 2, cuts[:-1], axis=1))


class Best:
    """The ``count`` best candidates of every place so far: highest score first, then smallest id."""

    def __init__(self, places: int, count: int):
        self.count, self.rows = count, np.zeros((3, 0), np.int64)
        self.least = np.full(places, np.iinfo(np.int64).min)

    def add(self, place: np.ndarray, score: np.ndarray, vec_id: np.ndarray) -> None:
        rows = np.concatenate([self.rows, np.stack([place, score, vec_id])], 1)
        rows = rows[:, np.lexsort((rows[2], -rows[1], rows[0]))]
        first = np.searchsorted(rows[0], rows[0])
        rank = np.arange(rows.shape[1]) - first
        self.rows = rows[:, rank < self.count]
        last = rows[:, rank == self.count - 1]
        self.least[last[0]] = last[1]


def scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of whole-number vectors."""
    longest = np.sqrt((a.astype(float) ** 2).sum(1).max() * (b.astype(float) ** 2).sum(1).max())
    return (a.astype(float) @ b.T.astype(float)).astype(np.int64) if longest < 2 ** 52 else a @ b.T


def summarised(part: dict[str, np.ndarray]) -> tuple[np.ndarray, list]:
    """The length of each vector, and its summaries from the longest segments to the shortest."""
    x = part["x"].astype(float)
    return np.linalg.norm(x, axis=1), [summaries(x, count) for count in SEGMENTS]


def search(anchors: dict[str, np.ndarray], vectors: dict[str, np.ndarray], stored: tuple[np.ndarray, list], count: int, same_label: bool) -> np.ndarray:
    """Places, scores and ids of the best ``count`` vectors for every place of every anchor.

    A place takes scores from ``low`` to ``high`` (one row per anchor, one column per place).
    """
    low, high = anchors["low"], anchors["high"]
    places = low.shape[1]
    best = Best(low.size, count)
    (length, levels), (other_length, other_levels) = summarised(anchors), stored
    order = np.argsort(vectors["vec_id"])
    for begin in range(0, len(order), TILE):
        tile = order[begin:begin + TILE]
        open_ = (anchors["label"][:, None] == vectors["label"][tile]) == same_label
        open_ &= anchors["vec_id"][:, None] != vectors["vec_id"][tile]
        needed = np.maximum(low, best.least.reshape(low.shape)).min(1)[:, None]
        rounding = 1e-12 * np.outer(length, other_length[tile]) + 1e-6
        for (means, deviations), (other_means, other_deviations) in zip(levels, other_levels):
            # Vectors that no anchor has open any more are not bounded again.
            some = np.flatnonzero(open_.any(0))
            product = means @ other_means[tile[some]].T
            margin = deviations @ other_deviations[tile[some]].T + rounding[:, some]
            open_[:, some] &= (product + margin >= needed) & (product - margin <= high.max(1)[:, None])
        some = np.flatnonzero(open_.any(0))
        if not len(some):
            continue
        exact = scores(anchors["x"], vectors["x"][tile[some]])
        for place in range(places):
            least = np.maximum(low[:, place], best.least[place::places])[:, None]
            row, column = np.nonzero(open_[:, some] & (exact >= least) & (exact <= high[:, place, None]))
            best.add(row * places + place, exact[row, column], vectors["vec_id"][tile[some[column]]])
    return best.rows


def columns(table: pa.Table) -> dict[str, np.ndarray]:
    """A table's columns as arrays; lists of equal length become matrices."""
    whole = table.combine_chunks()
    return {name: whole[name].combine_chunks().flatten().to_numpy().reshape(len(whole), -1) if pa.types.is_list(whole.schema.field(name).type)
            else whole[name].to_numpy() for name in whole.column_names}


def best_partners(anchors: DataFrame, vectors: DataFrame, count: int, same_label: bool) -> DataFrame:
    """The best ``count`` vectors for each place of each anchor: anchor_id, place, score, vec_id.

    Anchors have columns vec_id, label, x, low and high; see ``search``.
    """
    shares = [max(1, math.ceil(part.count() / BLOCK)) for part in (anchors, vectors)]
    block = [F.pmod(F.xxhash64("vec_id"), F.lit(share)).cast("int") for share in shares]
    every = [F.explode(F.sequence(F.lit(0), F.lit(share - 1))) for share in shares]
    # Partners of the same label are searched label by label.
    keys = [F.size("x").alias("width"), (F.col("label") if same_label else F.lit(0).cast("long")).alias("among")]
    left = anchors.select(*keys, block[0].alias("a"), every[1].alias("b"), "vec_id", "label", "x", "low", "high")
    right = vectors.select(*keys, every[0].alias("a"), block[1].alias("b"), "vec_id", "label", "x")

    def meet(some: pa.Table, others: pa.Table) -> pa.Table:
        if not (len(some) and len(others)) or some["width"][0].as_py() == 0:
            return pa.table({"anchor_id": pa.array([], pa.int64()), "place": pa.array([], pa.int32()), "score": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64())})
        asked, given = columns(some), columns(others)
        stored, found = summarised(given), []
        for begin in range(0, len(some), ANCHORS):
            part = {name: column[begin:begin + ANCHORS] for name, column in asked.items()}
            place, score, vec_id = search(part, given, stored, count, same_label)
            anchor, place = np.divmod(place, part["low"].shape[1])
            found.append(pa.table({"anchor_id": part["vec_id"][anchor], "place": pa.array(place, pa.int32()), "score": score, "vec_id": vec_id}))
        return pa.concat_tables(found)

    by = ["width", "among", "a", "b"]
    found = left.groupBy(*by).cogroup(right.groupBy(*by)).applyInArrow(meet, FOUND)
    return ranked(found, ["anchor_id", "place"], count)


def ranked(found: DataFrame, by: list[str], count: int) -> DataFrame:
    order = Window.partitionBy(*by).orderBy(F.desc("score"), F.asc("vec_id"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def hard_negatives(vectors: DataFrame, is_anchor: Column, scale: int = 256, positives: int = 5, negatives: int = 5, least: int = 80) -> DataFrame:
    """For every anchor and each of its positives, the best negatives and their ranks from 1.

    A negative scores at least ``least`` percent of what the positive scores, and not more.
    """
    spark = vectors.sparkSession
    path = work_dir(spark, "whole-vectors")
    whole_vectors(vectors, scale).write.parquet(path)
    rows, anchors = spark.read.parquet(path), spark.read.parquet(path).where(is_anchor)
    anywhere = [F.array(F.lit(bound)).alias(name) for name, bound in (("low", -2 ** 62), ("high", 2 ** 62))]
    path = work_dir(spark, "positives")
    best_partners(anchors.select("*", *anywhere), rows, positives, True).write.parquet(path)
    partners = spark.read.parquet(path)

    # One place for each positive, up to the most that any anchor has; a place without one takes no score.
    chosen = partners.groupBy("anchor_id").agg(F.map_from_entries(F.collect_list(F.struct("rank", "score"))).alias("scored"))
    score = lambda place: F.try_element_at("scored", place)
    places = F.sequence(F.lit(1), F.lit(positives))
    # The smallest whole number of at least ``least`` percent; a score below zero has no such partner.
    low = lambda place: F.coalesce(F.call_function("div", score(place) * least + 99, F.lit(100)), F.lit(2 ** 62))
    asked = anchors.join(chosen.withColumnRenamed("anchor_id", "vec_id"), "vec_id").select(
        "vec_id", "label", "x", F.transform(places, low).alias("low"), F.transform(places, lambda place: F.coalesce(score(place), F.lit(-2 ** 62))).alias("high"))
    found = best_partners(asked, rows, negatives, False).select("anchor_id", (F.col("place") + 1).alias("place"), "rank", F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score"))
    positive = partners.select("anchor_id", F.col("rank").alias("place"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    return found.join(positive, ["anchor_id", "place"]).select("anchor_id", "positive_id", F.col("rank").cast("int"), "negative_id", "positive_score", "negative_score")
