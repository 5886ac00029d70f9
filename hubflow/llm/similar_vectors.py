"""Similar embeddings found with a flat neighbour graph.

Vectors go to the shards of their nearest cluster centres, to more shards the more
there are, so that two similar vectors nearly always share one.  In each
shard every vector is linked to near and to some far members, robustly pruned: a
member is left out if a closer one already leads there.  The lists of a vector from
all its shards are united into one flat graph.  A search enters a shard at its
medoid, walks greedily towards the query, and from there expands through every
member within range.  Each link is confirmed by its cosine in double precision and
counts in the first shard that both vectors are in.

Centres are fitted on a bounded sample; every vector is indexed and searched.  A
shard with many members, such as a cluster of copies, is cut into parts, and each
part is searched by the members of all parts.  ``audit_recall`` compares the links
of sampled vectors with those that brute force finds.

Defined results: vectors that are null, zero or hold null or non-finite numbers are linked
with nothing; those of each length are searched by themselves; rows with equal ids are one
vector, the one with the smallest components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hubflow.operators.components import connected_components
from hubflow.session import work_dir
from hubflow.sources.tables import table_scan

COSINE = 0.9
SHARD = 1_000
SAMPLE = 20_000
PART = 2_000
NEIGHBOURS = 24
NEAR = FAR = 48
ALPHA = 1.2
BEAM = 16
QUERIES = 512
PAIRS = 1_024

MEMBER = "vec_id bigint, unit binary, shard bigint, shards array<bigint>"


def unit_vectors(vectors: DataFrame) -> DataFrame:
    """The usable vectors, one per id, scaled to length one."""
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("v"))
    # A NaN sorts above every number, so this also leaves out non-finite ones.
    finite = F.forall("v", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    rows = rows.where(F.col("vec_id").isNotNull() & F.col("v").isNotNull() & finite & F.exists("v", lambda x: x != 0))
    return rows.groupBy("vec_id").agg(F.min("v").alias("v"))


def cluster_centres(vectors: DataFrame, count: int, width: int) -> np.ndarray:
    """Centres of a bounded sample by k-means."""
    parts = max(1, count // SAMPLE)
    rows = vectors.where(F.pmod(F.xxhash64("vec_id"), F.lit(parts)) == 0).where(F.size("v") == width).orderBy("vec_id").select("v").collect()
    sample = np.array([r["v"] for r in rows]).reshape(-1, width)
    sample /= np.abs(sample).max(1, keepdims=True)
    sample /= np.linalg.norm(sample, axis=1, keepdims=True)
    centres = sample[np.linspace(0, len(sample) - 1, max(1, min(count // SHARD, len(sample) // 20))).astype(int)]
    for _ in range(8):
        nearest = np.argmax(sample @ centres.T, 1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, sample)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(norms > 0, sums / np.maximum(norms, 1e-300), centres)
    return centres


def shards_each(centres: int) -> int:
    """How many shards a vector joins: one more for every four times as many centres.

    Of random pairs at a cosine of 0.9, at least 97 in 100 then share a shard.
    """
    return min(centres, centres.bit_length() // 2 + 1)


def place(vectors: DataFrame, centres: np.ndarray, width: int, first: int) -> DataFrame:
    """Each vector of length ``width`` once per shard, with all of its shards, numbered from ``first``."""
    overlap = shards_each(len(centres))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                units = np.array(batch.column("v").flatten()).reshape(-1, width)
                units = units / np.abs(units).max(1, keepdims=True)
                units /= np.linalg.norm(units, axis=1, keepdims=True)
                shards = np.argsort(-(units @ centres.T), axis=1, kind="stable")[:, :overlap] + first
                lists = pa.FixedSizeListArray.from_arrays(pa.array(np.repeat(shards, overlap, axis=0).ravel()), overlap)
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.repeat(np.array(batch.column("vec_id")), overlap)), pa.array([u.tobytes() for u in units for _ in range(overlap)]),
                    pa.array(shards.ravel()), lists.cast(pa.list_(pa.int64()))], names=["vec_id", "unit", "shard", "shards"])

    return vectors.where(F.size("v") == width).mapInArrow(assign, MEMBER)


def units_of(table: pa.Table) -> np.ndarray:
    return np.frombuffer(b"".join(table["unit"].to_pylist()), np.float64).reshape(table.num_rows, -1)


def pruned_neighbours(table: pa.Table) -> pa.Table:
    """The graph of one shard part: neighbours of each member, in both directions."""
    units, ids = units_of(table), table["vec_id"].to_numpy()
    n = len(ids)
    rows = np.arange(n)
    distance = np.sqrt(np.maximum(2 - 2 * (units @ units.T), 0))
    np.fill_diagonal(distance, np.inf)
    near = np.argpartition(distance, min(NEAR, n - 1), axis=1)[:, :NEAR]
    others = np.concatenate([near, np.random.default_rng(n).integers(0, n, (n, FAR))], 1)
    to = np.take_along_axis(distance, others, 1)
    order = np.argsort(to, axis=1, kind="stable")
    others, to = np.take_along_axis(others, order, 1), np.take_along_axis(to, order, 1)
    left, edges = np.isfinite(to), []
    for _ in range(NEIGHBOURS):
        pick = np.argmax(left, 1)
        some = left[rows, pick]
        chosen = others[rows, pick]
        edges.append(np.stack([rows[some], chosen[some]], 1))
        left[rows, pick] = False
        left &= ~(ALPHA * distance[chosen[:, None], others] < to) & (others != chosen[:, None])
    edges = np.concatenate(edges)
    return pa.table({"vec_id": ids[np.concatenate([edges[:, 0], edges[:, 1]])], "neighbour": ids[np.concatenate([edges[:, 1], edges[:, 0]])]})


def range_search(units: np.ndarray, begins: np.ndarray, counts: np.ndarray, targets: np.ndarray, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(query, member) pairs within range that a walk from the medoid reaches."""
    cosine = np.full((len(queries), len(units)), -2.0)
    met, done = np.zeros(cosine.shape, bool), np.zeros(cosine.shape, bool)
    medoid = int(np.argmax(units @ units.mean(0)))
    cosine[:, medoid] = queries @ units[medoid]

    def expand(query: np.ndarray, member: np.ndarray) -> None:
        done[query, member] = True
        many = counts[member]
        reached = targets[np.repeat(begins[member] - np.cumsum(many) + many, many) + np.arange(many.sum())]
        met[np.repeat(query, many), reached] = True
        query, reached = np.divmod(np.flatnonzero(met & (cosine == -2.0)), len(units))
        for at in range(0, len(query), PAIRS):  # the vectors of all pairs at once would take far more memory than the shard
            some = query[at:at + PAIRS], reached[at:at + PAIRS]
            cosine[some] = np.einsum("ij,ij->i", queries[some[0]], units[some[1]])

    beam = min(BEAM, len(units))
    walking = np.arange(len(queries))
    while len(walking):  # walk: expand the best members met so far until none of them is new
        best = np.argpartition(-cosine[walking], beam - 1, axis=1)[:, :beam]
        at, slot = np.nonzero(~done[walking[:, None], best] & (cosine[walking[:, None], best] > -2.0))
        expand(walking[at], best[at, slot])
        walking = walking[np.unique(at)]
    while True:  # widen: everything within range leads on
        query, member = np.nonzero((cosine >= COSINE) & ~done)
        if len(query) == 0:
            return np.nonzero(cosine >= COSINE)
        expand(query, member)


def earlier_shards(table: pa.Table) -> np.ndarray:
    """Per member the shards before this one that it is in too, and -1 in place of the others."""
    shards = table["shards"].combine_chunks().flatten().to_numpy().reshape(table.num_rows, -1)
    return np.where(shards < table["shard"].to_numpy()[:, None], shards, -1)


def linked_members(table: pa.Table) -> pa.Table:
    """Search one shard part: per vector the number of members in range that share no earlier shard with it, and a vector it is connected with."""
    indexed, asking = table.filter(table["indexed"]), table.filter(table["asking"])
    ids, query_ids = indexed["vec_id"].to_numpy(), asking["vec_id"].to_numpy()
    if len(ids) == 0 or len(query_ids) == 0:
        return pa.table({"vec_id": pa.array([], pa.int64()), "n": pa.array([], pa.int64()), "root": pa.array([], pa.int64())})
    units, earlier, query_earlier = units_of(indexed), earlier_shards(indexed), earlier_shards(asking)
    order = np.argsort(ids)
    lists = indexed["neighbours"].combine_chunks()
    sizes = np.diff(lists.offsets.to_numpy())
    targets = lists.flatten().to_numpy()
    at = np.minimum(np.searchsorted(ids, targets, sorter=order), len(ids) - 1)
    here = ids[order[at]] == targets  # other members of the flat graph are in other shards
    counts = np.bincount(np.repeat(np.arange(len(ids)), sizes)[here], minlength=len(ids))
    queries, pairs, counted = units_of(asking), [], []
    for begin in range(0, len(queries), QUERIES):
        query, member = range_search(units, np.cumsum(counts) - counts, counts, order[at[here]], queries[begin:begin + QUERIES])
        pairs.append(np.stack([query + begin, member]))
        met = np.zeros(len(query), bool)
        for shard in query_earlier[begin:begin + QUERIES].T:
            met |= (shard[query] >= 0) & (shard[query][:, None] == earlier[member]).any(1)
        counted.append(~met)
    query, member = np.concatenate(pairs, 1)
    other = (query_ids[query] != ids[member]) & np.concatenate(counted)
    everyone, place_of = np.unique(np.concatenate([query_ids, ids]), return_inverse=True)
    one, two = place_of[query], place_of[len(query_ids) + member]
    root = np.arange(len(everyone))
    while True:
        low = np.minimum(root[one], root[two])
        new = root.copy()
        np.minimum.at(new, one, low)
        np.minimum.at(new, two, low)
        new = new[new]
        if (new == root).all():
            break
        root = new
    n = np.zeros(len(everyone), np.int64)
    np.add.at(n, one[other], 1)
    found = np.nonzero((n > 0) | (root != np.arange(len(root))))[0]
    return pa.table({"vec_id": everyone[found], "n": n[found], "root": everyone[root[found]]})


def similar_vectors(vectors: DataFrame) -> DataFrame:
    """Per vector: vec_id, n_links (other vectors within range) and component_id (the smallest id linked with it)."""
    spark = vectors.sparkSession

    def written(df: DataFrame, name: str) -> DataFrame:
        path = work_dir(spark, name)
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    usable = written(unit_vectors(vectors), "vectors")
    widths = usable.groupBy(F.size("v").alias("width")).count().orderBy("width").collect()
    everyone = vectors.select(F.col("vec_id").cast("long").alias("vec_id")).distinct()
    if not widths:
        return everyone.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    placed, shards = None, 0
    for row in widths:
        centres = cluster_centres(usable, row["count"], row["width"])
        own = place(usable, centres, row["width"], shards)
        placed, shards = own if placed is None else placed.union(own), shards + len(centres)
    members = written(placed, "vector-shards")
    parts = members.groupBy("shard").agg(F.ceil(F.count("*") / PART).cast("long").alias("parts"))
    members = members.join(parts, "shard").withColumn("part", F.pmod(F.xxhash64("vec_id"), "parts"))
    edges = members.select("vec_id", "unit", "shard", "part").groupBy("shard", "part").applyInArrow(pruned_neighbours, "vec_id bigint, neighbour bigint")
    graph = written(edges.groupBy("vec_id").agg(F.collect_set("neighbour").alias("neighbours")), "vector-graph")
    whole = members.join(graph, "vec_id", "left").withColumn("neighbours", F.coalesce("neighbours", F.array().cast("array<bigint>")))
    # Part i is searched by part j: a vector is indexed in the tasks of its row and asks in those of its column.
    turns = whole.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    same = F.col("part") == F.col("other")
    indexed = turns.select("shard", F.col("part").alias("i"), F.col("other").alias("j"), "vec_id", "unit", "shards", "neighbours",
                           F.lit(True).alias("indexed"), same.alias("asking"))
    asking = turns.where(~same).select("shard", F.col("other").alias("i"), F.col("part").alias("j"), "vec_id", "unit", "shards",
                                       F.array().cast("array<bigint>").alias("neighbours"), F.lit(False).alias("indexed"), F.lit(True).alias("asking"))
    links = written(indexed.union(asking).groupBy("shard", "i", "j").applyInArrow(linked_members, "vec_id bigint, n bigint, root bigint"), "vector-links")
    groups = connected_components(links.select("vec_id", "root").union(links.select("root", "root")), "vec_id", "root")
    return (everyone.join(links.groupBy("vec_id").agg(F.sum("n").alias("n")), "vec_id", "left").join(groups, "vec_id", "left")
            .select("vec_id", F.coalesce("n", F.lit(0)).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id")))


def audit_recall(vectors: DataFrame, found: DataFrame, queries: int = 200) -> float:
    """The share of all links of some sampled vectors that ``found`` counts, by brute force over all vectors."""
    usable = unit_vectors(vectors)
    sample = usable.orderBy(F.xxhash64("vec_id")).limit(queries).collect()
    asked = {r["vec_id"]: np.array(r["v"]) for r in sample}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for vec_id, query in asked.items():
                near = sum(1 for other, v in zip(batch.column("vec_id").to_pylist(), batch.column("v").to_pylist()) if other != vec_id and len(v) == len(query)
                           and np.dot(query, v) >= COSINE * np.linalg.norm(query) * np.linalg.norm(v))
                yield pa.RecordBatch.from_pylist([{"vec_id": vec_id, "all": near}])

    exact = usable.mapInArrow(count, "vec_id bigint, all bigint").groupBy("vec_id").agg(F.sum("all").alias("all"))
    totals = exact.join(found, "vec_id").agg(F.sum("all").alias("all"), F.sum("n_links").alias("found")).first()
    return totals["found"] / totals["all"] if totals["all"] else 1.0


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The links and the group of each embedding."""
    return similar_vectors(table_scan(spark, folder, "embeddings")).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
