"""Whitening of embeddings along their principal components.

The covariance of all distinct vectors is summed in two passes, one for the means and
one for products of centred entries.  Its largest eigenvalues are then found by contour
integration: inertia counts cut the spectrum into slices with a few eigenvalues each,
and every slice is a task of its own.  There, an integral over a circle around the
slice, taken as a sum of solutions with complex shifts, projects a block of vectors onto
the slice's eigenvectors, and a Rayleigh-Ritz step extracts them.  A slice is done when
it holds as many converged eigenvalues as the inertia counts say, so none is missed.

Only sums whose size depends on the length of the vectors, not on their number, reach
the driver.

Defined results: vectors that are null or hold null or non-finite entries are dropped,
as are those with entries beyond ``LIMIT``, which the grid of whole numbers cannot hold.
Vectors of different lengths have covariances of their own.  There are as many
components as positive eigenvalues, up to the number asked for; equal vectors alone
have none and give no rows.  Rows with equal ids are each whitened.  A deviation beyond
64 bits is null.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hubflow.llm.batches import list_column
from hubflow.session import work_dir
from hubflow.sources.tables import table_scan

LIMIT = 2.0 ** 31
COMPONENTS = 16
IN_SLICE = 6
NODES = 8
BLOCK = 16

WHITENED = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


class Fit(NamedTuple):
    """Count and sums of the distinct vectors of one length, and their covariance's largest eigenpairs."""
    n: int
    sums: np.ndarray
    values: np.ndarray
    directions: np.ndarray
    explained: np.ndarray


def on_grid(vectors: DataFrame, scale: int, offset: int) -> DataFrame:
    """The usable vectors as ``x``, whole numbers ``floor(scale * entry) + offset``."""
    scaled = vectors.select(F.col("vec_id").cast("long").alias("vec_id"),
                            F.transform("embedding", lambda c: c.cast("double") * scale).alias("v"))
    # A NaN sorts above every number, so the comparison leaves it out.
    usable = F.forall("v", lambda c: c.isNotNull() & (F.abs(c) < LIMIT))
    return scaled.where(F.col("v").isNotNull() & usable).select("vec_id", F.transform("v", lambda c: F.floor(c) + offset).alias("x"))


def matrices(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The vectors of a batch by length: their rows in the batch, and a matrix."""
    lists = batch.column("x")
    lengths = np.diff(lists.offsets.to_numpy())
    for width in np.unique(lengths[lengths > 0]):
        rows = np.flatnonzero(lengths == width)
        yield rows, lists.take(pa.array(rows)).flatten().to_numpy().reshape(-1, width)


def sums(fit_list: DataFrame) -> dict[int, tuple[int, np.ndarray]]:
    """For each length of vector, their number and the sum of each entry."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {}
        for batch in batches:
            for _, x in matrices(batch):
                totals[x.shape[1]] = totals.get(x.shape[1], 0) + np.append(x.sum(0), len(x))
        for width, total in totals.items():
            yield pa.RecordBatch.from_arrays([pa.array([width] * (width + 1), pa.int32()), pa.array(range(width + 1), pa.int32()), pa.array(total)], names=["width", "at", "total"])

    totals: dict[int, list[int]] = {}
    for row in fit_list.mapInArrow(add, "width int, at int, total long").groupBy("width", "at").agg(F.sum("total").alias("total")).orderBy("width", "at").collect():
        totals.setdefault(row["width"], []).append(row["total"])
    return {width: (total[-1], np.array(total[:-1])) for width, total in totals.items()}


def centred(x: np.ndarray, n: int, total: np.ndarray) -> np.ndarray:
    return (n * x - total) / n


def covariances(fit_list: DataFrame, totals: dict[int, tuple[int, np.ndarray]],
                features: Callable[[int, np.ndarray], np.ndarray] = lambda width, rows: rows) -> dict[int, np.ndarray]:
    """For each length, the mean product of all pairs of ``features`` of the centred vectors."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        products = {}
        for batch in batches:
            for _, x in matrices(batch):
                found = features(x.shape[1], centred(x, *totals[x.shape[1]]))
                products[x.shape[1]] = products.get(x.shape[1], 0) + found.T @ found
        for width, product in products.items():
            size = len(product)
            yield pa.RecordBatch.from_arrays([pa.array([width] * size, pa.int32()), pa.array(range(size), pa.int32()), list_column(pa.array(product.ravel()), np.full(size, size))], names=["width", "at", "line"])

    def total(lines: pd.DataFrame) -> pd.DataFrame:
        return lines[:1].assign(line=[np.sum(np.stack(lines["line"]), 0)])

    schema, found = "width int, at int, line array<double>", {}
    for row in fit_list.mapInArrow(add, schema).groupBy("width", "at").applyInPandas(total, schema).orderBy("width", "at").collect():
        found.setdefault(row["width"], []).append(row["line"])
    return {width: np.array(lines) / totals[width][0] for width, lines in found.items()}


def eigenvalues_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues exceed ``shift``: the positive ones of the blocks that elimination leaves on the diagonal."""
    rest, count = matrix - shift * np.eye(len(matrix)), 0
    while len(rest):
        head, side = rest[:BLOCK, :BLOCK], rest[BLOCK:, :BLOCK]
        values = np.linalg.eigvalsh(head)
        if np.abs(values).min() <= 1e-13 * np.abs(matrix).max():  # the shift hits an eigenvalue of a leading block
            return eigenvalues_above(matrix, shift + 1e-12 * np.abs(matrix).max())
        count += int((values > 0).sum())
        rest = rest[BLOCK:, BLOCK:] - side @ np.linalg.solve(head, side.T)
    return count


def slices(matrix: np.ndarray, wanted: int) -> list[tuple[float, float, int]]:
    """Intervals with a few eigenvalues each, from the top, until they hold ``wanted``: bounds and number."""
    top = float(np.abs(matrix).sum(1).max()) * 1.01
    floor = 1e-11 * top
    if top == 0:
        return []
    open_, done, held = [(floor, top, eigenvalues_above(matrix, floor))], [], 0
    while open_ and held < wanted:
        low, high, count = open_.pop()
        if count <= IN_SLICE or high - low < 1e-9 * top:
            if count:
                done.append((low, high, count))
                held += count
            continue
        # Cut where no eigenvalue is near, so that the contour separates the two sides well.
        for part in (0.5, 0.42, 0.58, 0.35, 0.65, 0.5):
            middle, margin = low + part * (high - low), 1e-3 * (high - low)
            above = eigenvalues_above(matrix, middle + margin)
            if above == eigenvalues_above(matrix, middle - margin):
                break
        above = eigenvalues_above(matrix, middle) - sum(n for least, _, n in done + open_ if least >= high)
        open_ += [(low, middle, count - above), (middle, high, above)]
    return done


def slice_vectors(matrix: np.ndarray, low: float, high: float, count: int) -> np.ndarray:
    """The eigenvectors whose eigenvalues lie between ``low`` and ``high``, as columns."""
    width, norm = len(matrix), np.abs(matrix).sum(1).max()
    points, weights = np.polynomial.legendre.leggauss(NODES)
    turns = np.exp(0.5j * np.pi * (1 - points))
    middle, radius = (low + high) / 2, (high - low) / 2
    block = np.random.default_rng(count).normal(size=(width, min(width, 2 * count + 4)))
    for _ in range(100):
        # Points below the real axis add the conjugate, so the real part stands for both.
        projected = sum(weight * (turn * np.linalg.solve((middle + radius * turn) * np.eye(width) - matrix, block)).real
                        for weight, turn in zip(weights, turns))
        basis = np.linalg.qr(projected)[0]
        values, mix = np.linalg.eigh(basis.T @ matrix @ basis)
        block = basis @ mix
        inside = (values > low) & (values <= high)
        left = np.linalg.norm(matrix @ block - block * values, axis=0)
        if inside.sum() == count and left[inside].max() < 1e-12 * norm:
            return block[:, inside]
    raise ArithmeticError(f"{count} eigenvalues between {low} and {high} did not converge")


def principal_components(spark: SparkSession, matrices_: dict[int, np.ndarray], wanted: int) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """The ``wanted`` largest eigenvalues of each matrix, falling, and their eigenvectors as columns."""
    def solve(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for row in part.itertuples():
                found = slice_vectors(shared.value[row.width], row.low, row.high, row.held)
                yield pd.DataFrame({"width": row.width, "vector": list(found.T)})

    tasks = [(width, *map(float, piece[:2]), piece[2]) for width, matrix in matrices_.items() for piece in slices(matrix, wanted)]
    if not tasks:
        return {}
    shared = spark.sparkContext.broadcast(matrices_)
    each = spark.createDataFrame(tasks, "width int, low double, high double, held int").repartition(len(tasks))
    vectors: dict[int, list] = {}
    for row in each.mapInPandas(solve, "width int, vector array<double>").collect():
        vectors.setdefault(row["width"], []).append(row["vector"])
    found = {}
    for width, rows in vectors.items():
        # A last Rayleigh-Ritz step over all slices makes their vectors orthogonal to each other too.
        basis = np.linalg.qr(np.array(rows).T)[0]
        values, mix = np.linalg.eigh(basis.T @ matrices_[width] @ basis)
        directions = (basis @ mix)[:, ::-1][:, :wanted]
        directions *= np.sign(np.take_along_axis(directions, np.abs(directions).argmax(0)[None], 0))
        found[width] = values[::-1][:wanted], directions
    return found


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """``vectors`` (vec_id, x) along each of their first ``components`` components, scaled to variance one."""
    spark = vectors.sparkSession
    path = work_dir(spark, "distinct-vectors")
    vectors.select("x").distinct().write.parquet(path)
    fit_list = spark.read.parquet(path)
    totals = sums(fit_list)
    spread = covariances(fit_list, totals)
    fits = {width: Fit(*totals[width], values, directions, values / np.trace(spread[width]))
            for width, (values, directions) in principal_components(spark, spread, components).items()}

    def along(width: int, rows: np.ndarray) -> np.ndarray:
        return rows @ fits[width].directions / np.sqrt(fits[width].values) if width in fits else rows[:, :0]

    checked = covariances(fit_list, totals, along)
    error = max((float(np.abs(matrix - np.eye(len(matrix))).max()) for matrix in checked.values() if len(matrix)), default=0.0)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, x in matrices(batch):
                fit = fits.get(x.shape[1])
                if fit is None:
                    continue
                apart, count = fit.n * x - fit.sums, len(fit.values)
                deviation = pa.array((apart ** 2).sum(1), mask=(apart.astype(float) ** 2).sum(1) >= 2.0 ** 63)
                again = pa.array(np.repeat(np.arange(len(x)), count))
                yield pa.RecordBatch.from_arrays([
                    batch.column("vec_id").take(pa.array(rows)).take(again), pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(x))),
                    pa.array(np.full(len(again), fit.n)), deviation.take(again), pa.array(along(x.shape[1], apart / fit.n).ravel()),
                    pa.array(np.tile(fit.explained, len(x))), pa.array(np.full(len(again), error))],
                    names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return vectors.mapInArrow(project, WHITENED)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every usable embedding along the first 16 principal components, on a grid of 64 steps a unit."""
    return whiten(on_grid(table_scan(spark, folder, "embeddings"), 64, 1_000_000))
