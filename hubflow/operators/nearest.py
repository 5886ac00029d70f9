"""Exact k nearest neighbours by cosine similarity, cluster by cluster.

Vectors are gathered around centres, and each cluster knows the widest angle between its
centre and a member.  A vector first looks for neighbours in a block of its own cluster.
The k-th best of them sets the angle within which a better one must lie, and by the triangle
inequality a cluster whose members are all further away is skipped.  The result is that
of comparing all pairs, which only vectors without any clusters make necessary.

The blocks are dealt to a few shares of the table.  Two shares meet in one cogroup task, so
each vector is moved once for every share and not for every block.  The number of shares
stays the same until one would hold more than ``SHARE_VALUES`` numbers.  A task scores its
share in small matrix products and gives the best k candidates per query.
Centres come from a bounded sample; they decide the cost, never the result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hubflow.session import work_dir

BLOCK_ROWS = 2048
MAX_CLUSTERS = 2048
SAMPLE = 20_000
ROUNDING = 1e-6
SHARES = 8
SHARE_VALUES = 10_000_000
# Rows of queries and of candidates in one matrix product.
QUERY_ROWS = 512
CANDIDATE_ROWS = 4096

NEIGHBOUR_SCHEMA = "query_id long, vec_id long, cosine double"
QUERY_SCHEMA = "id long, v array<double>, norm double, cluster int, share int, within double"


def usable_vectors(df: DataFrame, id_col: str, vec_col: str) -> DataFrame:
    """Vectors that take part: non-NULL, of the most common length (ties: longest), finite non-zero norm."""
    sized = df.select(F.col(id_col).alias("id"), F.col(vec_col).cast("array<double>").alias("v")).where(
        F.col("v").isNotNull())
    modal = (sized.groupBy(F.size("v").alias("_len")).count()
             .select(F.max_by("_len", F.struct("count", "_len")).alias("_len")))
    norm = F.sqrt(F.aggregate("v", F.lit(0.0), lambda acc, x: acc + x * x))
    # The modal length is one row: joining it by broadcast has a proven size bound.
    return (sized.join(F.broadcast(modal), F.size("v") == F.col("_len"))
            .select("id", "v", norm.alias("norm"))
            .where((F.col("norm") > 0) & (F.col("norm") < float("inf"))))  # NaN counts as larger than infinity


def _cosines(queries: pd.DataFrame) -> np.ndarray:
    """The cosine of every two rows, or minus infinity for rows of the same id."""
    v, norm, ids = np.stack(queries["v"].to_numpy()), queries["norm"].to_numpy(), queries["id"].to_numpy()
    cosines = (v @ v.T) / np.outer(norm, norm)
    cosines[(ids[:, None] == ids[None, :]) | ~np.isfinite(cosines)] = -np.inf
    return cosines


def _first_of_equal(candidates: pd.DataFrame, k: int) -> pd.DataFrame:
    """Without the copies of a vector that can be nobody's k best: ties go to the smallest ids."""
    v = np.stack(candidates["v"].to_numpy())
    _, same = np.unique(v.view(f"V{v.dtype.itemsize * v.shape[1]}").ravel(), return_inverse=True)
    place = candidates["id"].groupby(same).rank("dense", na_option="bottom")
    return candidates[(place <= k + 1).to_numpy()]


def _best(queries: pd.DataFrame, candidates: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` best candidates of each query that lie within its angle."""
    q, q_norm, q_id = np.stack(queries["v"].to_numpy()), queries["norm"].to_numpy(), queries["id"].to_numpy()
    c_id = candidates["id"].to_numpy()
    units, least = q / q_norm[:, None], np.cos(queries["within"].to_numpy()) - ROUNDING
    row, col, cosine = np.zeros(0, int), np.zeros(0, int), np.zeros(0)
    for start in range(0, len(candidates), CANDIDATE_ROWS):
        part = candidates.iloc[start:start + CANDIDATE_ROWS]
        c, c_norm = np.stack(part["v"].to_numpy()), part["norm"].to_numpy()
        hits = np.nonzero(units @ (c / c_norm[:, None]).T >= least[:, None])
        # A matrix product may round equal pairs differently; summed alone, they tie.
        for r, i in zip(*(np.array_split(hit, len(hits[0]) // 100_000 + 1) for hit in hits)):
            exact = np.einsum("ij,ij->i", q[r], c[i]) / (q_norm[r] * c_norm[i])
            use = np.isfinite(exact) & (q_id[r] != c_id[start + i])
            row, col = np.concatenate([row, r[use]]), np.concatenate([col, start + i[use]])
            cosine = np.concatenate([cosine, exact[use]])
            order = np.lexsort((c_id[col], -cosine, row))
            place = np.arange(len(order)) - np.searchsorted(row[order], row[order])
            last = order[place == k - 1]
            least[row[last]] = np.maximum(least[row[last]], cosine[last] - ROUNDING)
            row, col, cosine = (values[order[place < k]] for values in (row, col, cosine))
    return pd.DataFrame({"query_id": q_id[row], "vec_id": c_id[col], "cosine": cosine})


def _sample_centres(vectors: DataFrame, rows: int, clusters: int) -> np.ndarray:
    """Centres of unit length, by a few rounds of k-means over at most about ``SAMPLE`` vectors."""
    one_in = max(1, rows // SAMPLE)
    sample = vectors.where(F.pmod(F.xxhash64("id"), F.lit(one_in)) == 0).orderBy("id").select("v", "norm").toPandas()
    units = np.stack(sample["v"].to_numpy()) / sample["norm"].to_numpy()[:, None] if len(sample) else np.zeros((0, 1))
    centres = units[np.linspace(0, len(units) - 1, min(clusters, len(units))).astype(int)]
    for _ in range(6 if len(centres) > 1 else 0):
        nearest = np.argmax(units @ centres.T, axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, units)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(norms > 0, sums / np.where(norms > 0, norms, 1), centres)
    return centres


def _angles(part: pd.DataFrame, centres: np.ndarray) -> np.ndarray:
    units = np.stack(part["v"].to_numpy()) / part["norm"].to_numpy()[:, None]
    return np.arccos(np.clip(units @ centres.T, -1, 1))


def _gather(vectors: DataFrame, centres: np.ndarray) -> DataFrame:
    """Each vector with its nearest centre and the angle between them."""
    def place(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            if len(part):
                angles = _angles(part, centres)
                yield part.assign(cluster=angles.argmin(1).astype("int32"), angle=angles.min(1))

    return vectors.select("id", "v", "norm").mapInPandas(place, "id long, v array<double>, norm double, cluster int, angle double")


def _near(queries: pd.DataFrame, centres: np.ndarray, widths: np.ndarray) -> np.ndarray:
    """Whether each cluster may hold a vector within the angle ``within`` of each query."""
    return _angles(queries, centres) - widths <= queries["within"].to_numpy()[:, None] + ROUNDING


def clusters_in_reach(queries: DataFrame, centres: np.ndarray, widths: np.ndarray, lies_in: np.ndarray) -> DataFrame:
    """``queries`` with ``reach``, the other clusters that may hold a vector within the angle ``within``, and ``others``.

    ``others`` are the shares that hold a part of these clusters or of the query's own, as ``lies_in`` tells.
    """
    def look(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            if len(part):
                near, own = _near(part, centres, widths), (np.arange(len(part)), part["cluster"])
                near[own] = True
                others = near.astype("float32") @ lies_in.astype("float32") > 0
                near[own] = False
                yield part.assign(reach=[np.flatnonzero(row).astype("int32") for row in near],
                                  others=[np.flatnonzero(row).astype("int32") for row in others])

    return queries.mapInPandas(look, f"{QUERY_SCHEMA}, reach array<int>, others array<int>")


def cosine_top_k(vectors: DataFrame, k: int, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """query_id, rank, vec_id, cosine: the k most similar other vectors of every vector.

    ``vectors`` has columns id, v (array<double>) and norm (> 0).  Ranks order
    by similarity descending, then vec_id ascending.
    """
    spark, folder = vectors.sparkSession, work_dir(vectors.sparkSession, "neighbours")
    rows = vectors.count()
    centres = _sample_centres(vectors, rows, min(MAX_CLUSTERS, max(1, rows // block_rows)))
    _gather(vectors, centres).write.parquet(f"{folder}/clusters")
    gathered = spark.read.parquet(f"{folder}/clusters")
    # One row per cluster.
    sizes = {r["cluster"]: r for r in gathered.groupBy("cluster").agg(F.count(F.lit(1)).alias("rows"), F.max("angle").alias("width")).collect()}
    blocks = [math.ceil(sizes[c]["rows"] / block_rows) if c in sizes else 0 for c in range(len(centres))]
    widths = np.array([sizes[c]["width"] if c in sizes else -np.inf for c in range(len(centres))])

    # Blocks are numbered cluster by cluster; a share takes neighbouring ones with about as many rows as any other share.
    cluster_of = np.repeat(np.arange(len(centres)), blocks)
    block_sizes = np.array([sizes[c]["rows"] / blocks[c] for c in cluster_of])
    shares = max(SHARES, math.ceil(rows * centres.shape[1] / SHARE_VALUES))
    share_of = ((np.cumsum(block_sizes) - block_sizes / 2) * shares / max(rows, 1)).astype("int32")
    lies_in = np.zeros((len(centres), shares), bool)
    lies_in[cluster_of, share_of] = True

    def look_at_home(part: pd.DataFrame) -> pd.DataFrame:
        kth = np.partition(_cosines(part), -k, axis=1)[:, -k] if len(part) >= k else -1.0
        return part.assign(share=share_of[part["block"]], within=np.arccos(np.clip(kth, -1, 1))).drop(columns="block")

    of_cluster = lambda numbers: F.get(F.array(*map(F.lit, numbers or [0])), F.col("cluster"))
    block = of_cluster([int(n) for n in np.cumsum(blocks) - blocks]) + F.pmod(F.xxhash64("id"), of_cluster(blocks))
    homes = gathered.select("id", "v", "norm", "cluster", block.cast("int").alias("block")).groupBy("block")
    clusters_in_reach(homes.applyInPandas(look_at_home, QUERY_SCHEMA), centres, widths, lies_in).write.parquet(f"{folder}/queries")
    placed = spark.read.parquet(f"{folder}/queries")

    def meet(queries: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"query_id": [], "vec_id": [], "cosine": []})]
        if len(queries) and len(candidates):
            queries, candidates = queries.sort_values("cluster"), _first_of_equal(candidates, k)
            for start in range(0, len(queries), QUERY_ROWS):
                part = queries.iloc[start:start + QUERY_ROWS]
                near = _near(part, centres, widths).any(axis=0)
                found.append(_best(part, candidates[near[candidates["cluster"]]], k))
        return pd.concat(found[1:] or found)

    asking = placed.select("share", F.explode("others").alias("other"), "id", "v", "norm", "cluster", "within")
    # At most one row per share and cluster.
    wanted = placed.select(F.col("share").alias("asking"), F.explode(F.array_append("reach", F.col("cluster"))).alias("cluster")).distinct()
    # Read anew, so that the columns of both sides differ.
    asked = (spark.read.parquet(f"{folder}/queries").select("cluster", F.col("share").alias("other"), "id", "v", "norm")
             .join(F.broadcast(wanted), "cluster").select(F.col("asking").alias("share"), "other", "id", "v", "norm", "cluster"))
    found = asking.groupBy("share", "other").cogroup(asked.groupBy("share", "other")).applyInPandas(meet, NEIGHBOUR_SCHEMA)
    order = Window.partitionBy("query_id").orderBy(F.desc("cosine"), F.asc("vec_id"))
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", F.col("rank").cast("int"), "vec_id", "cosine"))
