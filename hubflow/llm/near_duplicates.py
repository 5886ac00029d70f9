"""Near-duplicate documents by an inverted join over MinHash signature coordinates.

Each distinct shingle set gets a signature of ``COORDINATES`` values and is posted
under its (coordinate, value) pairs.  A coordinate combines two neighbouring minima:
one alone is often a common shingle that many unlike sets share, two seldom are.  Two
sets with a similarity of 0.8 agree in about 20 of 32 coordinates; pairs that agree in
``MATCHES`` or more are compared in full.  Postings that nothing else shares are skipped, and a set is
posted only under its rarest remaining pairs: with all but ``MATCHES`` - 1 of its
coordinates posted, no pair with enough agreement is missed.

A large group of near copies would make a row per pair.  So the sets under one
posting are first held against its most central set, which joins them into
candidate groups.  The groups are compared in full inside tasks of bounded size
that return links forming a forest, not every pair: first each block of a group
together with the group's most central set, then only the sets that this left
outside the group's largest part, with all others.

Joins with tables that grow with the corpus are merge joins.  Spark judges a table by
its compressed files, before arrays are exploded, and might otherwise send millions of
rows through the driver to every task.

Defined results: a text with fewer words than a shingle has one shingle, its
whole word sequence; a null text or one without words has none and is linked
with nothing; each row is judged by its own text, and rows without an id take
the smallest known id of their group, if any.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hubflow.llm.batches import byte_texts, list_column, text_slices
from hubflow.operators.components import connected_components
from hubflow.session import work_dir
from hubflow.sources.tables import table_scan

COORDINATES = 32
# P(fewer than 7 of 32 coordinates agree) is about 0.0001 at a similarity of 0.8.
MATCHES = 7
SIMILARITY_PERCENT = 80
# Two different sets can only be this similar if they have at least as many shingles.
SMALLEST_SET = SIMILARITY_PERCENT // (100 - SIMILARITY_PERCENT)
# Sets compared with each other in one task, and small groups' sets per task.
GROUP_BLOCK = 1_000
SETS_PER_TASK = 4_000
KNOWN_WORDS = 400_000

FACTORS = np.random.default_rng(2).integers(1, 1 << 62, COORDINATES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
MIX = np.uint64(0x9E3779B97F4A7C15)

FEATURES = "doc_id bigint, text_key bigint, n_shingles bigint, digest binary, signature array<int>"


class WordHashes(dict):
    """64-bit hashes of words, each computed once."""

    def __missing__(self, word: bytes) -> int:
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def shingle_set(text: bytes, size: int, hashes: WordHashes) -> np.ndarray:
    """The sorted distinct hashes of the text's shingles of ``size`` words."""
    words = text.lower().split()
    if len(words) < size:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(words), size)] if words else [], np.uint64)
    if len(hashes) > KNOWN_WORDS:
        hashes.clear()
    codes = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    n = len(codes) - size + 1
    shingles = codes[:n].copy()
    for offset in range(1, size):
        shingles = (shingles ^ (shingles >> np.uint64(31))) * MIX + codes[offset:offset + n]
    shingles = np.sort(shingles)
    return shingles[np.append(True, shingles[1:] != shingles[:-1])]


def set_features(docs: DataFrame, size: int) -> DataFrame:
    """Set size, digest and signature of each document."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for part in text_slices(batches):
            sets = [shingle_set(text, size, hashes) for text in byte_texts(part)]
            sizes = np.array([len(s) for s in sets], np.int64)
            full = np.nonzero(sizes)[0]
            minima = np.zeros((len(full), COORDINATES), np.uint64)
            if len(full):
                joined, begins = np.concatenate(sets), (np.cumsum(sizes) - sizes)[full]
                for coordinate, factor in enumerate(FACTORS):
                    minima[:, coordinate] = np.minimum.reduceat(joined * factor, begins)
            # Each minimum counts in two coordinates, with the one before it and the one after it.
            both = (minima ^ (minima >> np.uint64(31))) * MIX + np.roll(minima, -1, axis=1)
            signatures = ((both * MIX) >> np.uint64(32)).astype(np.uint32).view(np.int32)
            yield pa.RecordBatch.from_arrays([
                part.column("doc_id"), part.column("text_key"), pa.array(sizes),
                pa.array([hashlib.blake2b(s, digest_size=16).digest() if len(s) else None for s in sets], pa.binary()),
                list_column(pa.array(signatures.ravel()), np.where(sizes > 0, COORDINATES, 0)),
            ], names=["doc_id", "text_key", "n_shingles", "digest", "signature"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_key"), "text").mapInArrow(measure, FEATURES)


def _written(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table to the shared folder and read it back."""
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _agreeing(pairs: DataFrame, classes: DataFrame) -> DataFrame:
    """The pairs (a, b) of sets whose signatures agree in enough coordinates."""
    side = lambda name: classes.select(F.col("cid").alias(name), F.col("signature").alias(f"{name}_signature")).hint("merge")
    collisions = F.size(F.filter(F.zip_with("a_signature", "b_signature", lambda x, y: x == y), lambda same: same))
    return pairs.join(side("a"), "a").join(side("b"), "b").where(collisions >= MATCHES).select("a", "b")


def signature_posts(classes: DataFrame) -> DataFrame:
    """The postings (cid, central, posting) of each set that others share, without its ``MATCHES`` - 1 most common ones."""
    entries = classes.where(F.col("n_shingles") >= SMALLEST_SET).select("cid", F.posexplode("signature").alias("at", "value")).select(
        "cid", (F.shiftleft(F.col("at").cast("long"), 32) + F.col("value")).alias("posting"))
    shared = entries.groupBy("posting").agg(F.count("*").alias("n")).where("n > 1")
    rarest = F.array_sort(F.collect_list(F.struct("n", "posting")))
    return (entries.join(shared.hint("merge"), "posting").groupBy("cid").agg(rarest.alias("posts"), F.sum("n").alias("central"))
            .where(F.size("posts") >= MATCHES)
            .select("cid", "central", F.explode(F.expr(f"slice(posts, 1, size(posts) - {MATCHES - 1}).posting")).alias("posting")))


def candidate_groups(classes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Pairs of sets (a, b) that join all sets with enough agreeing coordinates, and the group of each linked set."""
    posts = _written(signature_posts(classes), "signature-posts")
    hubs = (posts.groupBy("posting").agg(F.max(F.struct("central", "cid")).alias("hub"), F.count("*").alias("n"))
            .where("n > 1").select("posting", F.col("hub.cid").alias("b")))
    held = posts.join(hubs.hint("merge"), "posting").where("cid != b").select("posting", F.col("cid").alias("a"), "b")
    close = _written(_agreeing(held.select("a", "b").distinct(), classes), "signature-links")
    # Sets unlike the central one may still be like others under the same posting.  Only
    # links between sets that are not yet in one group can change the groups.
    group = _groups(close)

    def grouped(df: DataFrame, name: str) -> DataFrame:
        of = group.select(F.col("cid").alias(name), F.col("component").alias("known")).hint("merge")
        return df.join(of, name, "left").withColumn(f"{name}_group", F.coalesce("known", name)).drop("known")

    apart = grouped(grouped(held, "a"), "b").where("a_group != b_group").select("posting", "a", "a_group")
    others = grouped(posts.select("posting", F.col("cid").alias("b")), "b")
    rest = (apart.join(others.hint("merge"), "posting").where("a_group != b_group")
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    further = _written(_agreeing(rest, classes), "further-links")
    return close.unionByName(further), _joined_groups(group, further)


def _groups(links: DataFrame) -> DataFrame:
    """The connected group of each linked set."""
    members = links.select(F.col("a").alias("cid"), F.col("b").alias("star")).union(links.select("b", "b"))
    return connected_components(members, "cid", "star")


def _joined_groups(groups: DataFrame, links: DataFrame) -> DataFrame:
    """The ``groups`` that _groups found, with those joined that ``links`` connect."""
    if links.isEmpty():
        return groups
    return _groups(groups.select(F.col("cid").alias("a"), F.col("component").alias("b")).union(links.select("a", "b")))


def full_sets(docs: DataFrame, classes: DataFrame, wanted: DataFrame, size: int) -> DataFrame:
    """The shingles of the sets whose ``cid`` is in ``wanted``, from the text of one document each."""
    wanted = wanted.select("cid").distinct().join(classes.select("cid", F.col("doc_id").alias("rep_id"), "digest").hint("merge"), "cid")
    texts = docs.select(F.col("doc_id").cast("long").alias("text_id"), "text")

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for part in text_slices(batches):
            found = [shingle_set(text, size, hashes) for text in byte_texts(part)]
            same = [hashlib.blake2b(s, digest_size=16).digest() == d for s, d in zip(found, part.column("digest").to_pylist())]
            rows = np.nonzero(same)[0]
            yield pa.RecordBatch.from_arrays([part.column("cid").take(pa.array(rows)),
                                              pa.array([found[r].tobytes() for r in rows], pa.binary())], names=["cid", "shingles"])

    return (texts.join(wanted.hint("merge"), texts["text_id"].eqNullSafe(wanted["rep_id"])).select("cid", "text", "digest")
            .mapInArrow(sets, "cid bigint, shingles binary"))


def compare_sets(table: pa.Table) -> pa.Table:
    """Links (a, b) that join the similar sets of each component in the table, beyond those of one ``part``."""
    # In order of ``cid`` the links lead to the smallest set, which leaves less to do when they are joined into groups.
    table = table.sort_by([("component", "ascending"), ("cid", "ascending")])
    cid, block, part = (table[c].to_numpy() for c in ("cid", "block", "part"))
    found = [np.frombuffer(s, np.uint64) for s in table["shingles"].to_pylist()]
    starts = np.nonzero(np.append(True, np.diff(table["component"].to_numpy()) != 0))[0]
    links = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    for begin, end in zip(starts, [*starts[1:], len(cid)]):
        _, first, own = np.unique(part[begin:end], return_index=True, return_inverse=True)
        root = similar_forest(found[begin:end], block[begin:end], first[own])
        joined = first[root[first] != first]
        links.append((cid[begin + joined], cid[begin + root[joined]]))
    return pa.table({"a": np.concatenate([a for a, _ in links]), "b": np.concatenate([b for _, b in links])})


def confirmed_groups(docs: DataFrame, classes: DataFrame, links: DataFrame, groups: DataFrame, size: int) -> DataFrame:
    """The group of each set that is similar in full to another, within the candidate ``groups`` that ``links`` form."""
    # Written once: all texts are read for it, and large groups need their sets twice.
    sets = _written(full_sets(docs, classes, groups, size), "full-sets")
    linked = links.groupBy(F.col("b").alias("cid")).agg(F.count("*").alias("n"))
    central = F.max(F.struct(F.coalesce("n", F.lit(0)), "cid"))["cid"].alias("hub")
    sizes = _written(groups.join(linked.hint("merge"), "cid", "left").groupBy("component").agg(F.count("*").alias("members"), central), "group-sizes")
    tasks = groups.count() // SETS_PER_TASK + 1
    blocks = F.ceil(F.col("members") / GROUP_BLOCK).cast("long")
    zero = F.lit(0).cast("long")
    own = F.pmod(F.xxhash64("cid"), blocks)
    placed = (groups.join(sizes.hint("merge"), "component")
              .withColumn("at", F.explode(F.when(F.col("cid") == F.col("hub"), F.sequence(zero, blocks - 1)).otherwise(F.array(own))))
              .withColumn("task", F.when(blocks == 1, F.concat(F.lit("small "), F.pmod(F.xxhash64("component"), F.lit(tasks))))
                          .otherwise(F.concat_ws(" ", "component", "at")))
              .select("cid", "component", zero.alias("block"), F.col("cid").alias("part"), "task"))

    def compared(placed: DataFrame) -> DataFrame:
        return _written(sets.join(placed.hint("merge"), "cid").groupBy("task")
                        .applyInArrow(compare_sets, "a bigint, b bigint"), "similar-sets")

    near = _groups(compared(placed))
    large = groups.join(sizes.where(F.col("members") > GROUP_BLOCK), "component").select("cid", "component")
    if large.isEmpty():
        return near
    return _joined_groups(near, compared(_outside_largest_part(large, near)))


def _outside_largest_part(groups: DataFrame, near: DataFrame) -> DataFrame:
    """Tasks that hold the sets outside their group's largest linked part, as found in ``near``, against all other sets of the group."""
    part = near.withColumnRenamed("component", "part").hint("merge")
    parts = _written(groups.join(part, "cid", "left").withColumn("part", F.coalesce("part", "cid")), "group-parts")
    largest = (parts.groupBy("component", "part").agg(F.count("*").alias("n")).groupBy("component")
               .agg(F.max(F.struct("n", "part")).alias("main"), F.sum("n").alias("members")).where("members > main.n"))
    inside = F.col("part") == F.col("main.part")
    outer = F.ceil((F.col("members") - F.col("main.n")) / GROUP_BLOCK).cast("long")
    inner = F.ceil(F.col("main.n") / GROUP_BLOCK).cast("long")
    place = F.xxhash64("cid")
    return (parts.join(largest, "component")
            .withColumn("block", F.when(inside, outer + F.pmod(place, inner)).otherwise(F.pmod(place, outer)))
            .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.when(inside, outer - 1).otherwise(outer + inner - 1))))
            .withColumn("task", F.concat_ws(" ", "component", F.least("block", "other"), F.greatest("block", "other")))
            .select("cid", "component", "block", "part", "task"))


def similar_forest(sets: list[np.ndarray], block: np.ndarray, root: np.ndarray) -> np.ndarray:
    """For each set the first set it is connected with by similar pairs, or by ``root`` from the start.

    With sets of two blocks only pairs across them are compared.
    """
    sizes = np.array([len(s) for s in sets])
    crossed = block.min() != block.max()
    values, codes = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), sizes)[np.argsort(codes, kind="stable")]  # the sets holding each value, value by value
    counts = np.bincount(codes, minlength=len(values))
    begins = np.cumsum(counts) - counts
    ends = np.cumsum(sizes)
    # Similarity is mutual, so across two blocks the sets of one are enough.
    for one in np.nonzero(block == block.min())[0]:
        own = codes[ends[one] - sizes[one]:ends[one]]
        many = counts[own]
        places = np.repeat(begins[own] - np.cumsum(many) + many, many) + np.arange(many.sum())
        common = np.bincount(owner[places], minlength=len(sets))
        similar = 100 * common >= SIMILARITY_PERCENT * (sizes + sizes[one] - common)
        if crossed:
            similar &= block != block[one]
        similar[one] = True
        reached = np.unique(root[similar])
        if len(reached) > 1:
            root = np.where(np.isin(root, reached), reached[0], root)
    return root


def near_duplicate_groups(docs: DataFrame, size: int = 5) -> DataFrame:
    """Per row of ``docs``: doc_id, text_key (a hash of its text), n_shingles, component (its group; null
    without words) and component_id (the group's smallest id)."""
    features = _written(set_features(docs, size), "shingle-features")
    classes = _written(features.where("digest is not null").groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"), F.first("signature").alias("signature"))
        .withColumn("cid", F.monotonically_increasing_id()), "shingle-sets")
    linked = confirmed_groups(docs, classes, *candidate_groups(classes), size)
    labelled = classes.join(linked.hint("merge"), "cid", "left").select("digest", "doc_id", F.coalesce("component", "cid").alias("component"))
    smallest = labelled.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = labelled.join(smallest.hint("merge"), "component").select("digest", "component_id", "component")
    return features.join(named.hint("merge"), "digest", "left").select(
        "doc_id", "text_key", "n_shingles", F.when(F.col("digest").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"), "component")


def one_per_group(docs: DataFrame, size: int = 5) -> DataFrame:
    """The document with the smallest id of each group, with all its columns; repeated rows stay once."""
    groups = near_duplicate_groups(docs, size)
    first = groups.where("component is not null").groupBy("component").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key")).alias("kept"))
    kept = first.select("kept.doc_id", "kept.text_key").union(groups.where("component is null").select("doc_id", "text_key")).distinct()
    row_id = lambda df: F.coalesce(df["doc_id"].cast("long"), F.lit(-1 << 63))
    kept = kept.select(row_id(kept).alias("_row_id"), F.col("text_key").alias("_row_key"))
    keyed = docs.withColumns({"_row_id": row_id(docs), "_row_key": F.xxhash64("text")})
    return keyed.join(kept, ["_row_id", "_row_key"], "left_semi").dropDuplicates(["_row_id", "_row_key"]).drop("_row_id", "_row_key")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of each document by the similarity of its two-word shingles."""
    groups = near_duplicate_groups(table_scan(spark, folder, "documents"), size=2)
    return groups.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))
