"""Mixing sources to target weights by entropy balancing.

Every document gets a rate at which the mix takes it.  Among all rates that give
each source its target number of words, those closest to "every document once"
(by relative entropy) grow or fall exponentially with a document's size:
``rate = exp(tilt * size / mean size)``, never above ``MOST``.  The tilts solve a
convex problem with one constraint per source; Newton steps find them, each step
a sum over the counts of documents by source and size.

Rates become whole copies by rounding their running sum from the smallest to the
largest documents of a source; what is then missing or left over is made up with
documents of fitting sizes.  Within documents of equal source and size a hash
decides, so that reruns agree and no document needs a place in a global order.

Defined results: a null text has no words; a null source is a source of its own,
the last one; rows with equal id and text are taken alike; no documents give an
empty mix.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hubflow.session import work_dir
from hubflow.sources.tables import table_scan

WEIGHTS = (5.0, 2.0, 1.0)
SHARE = 1.5
MOST = 2
# Documents of equal source and size that are ranked together.
RANKED = 5_000
# A source's words may miss the target by this much when its tilt is settled.
WORDS_OFF = 0.5

WORD = r"[^\x20\x09-\x0D]++"


def _stored(df: DataFrame, name: str) -> DataFrame:
    """Write a small table to the shared folder and read it back: cuts lineage, survives lost executors."""
    path = work_dir(df.sparkSession, f"mixing-{name}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def word_count() -> Column:
    return F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")


def draw() -> Column:
    """What decides between documents of equal source and size."""
    return F.xxhash64("doc_id", "text")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float) -> DataFrame:
    """Each source's number, words and target.

    The sources, in order, take the ``weights`` in turn and share ``share`` times
    all words; no target is above ``MOST`` times the source's words, and what that
    leaves over is shared again among the others.
    """
    everyone = Window.orderBy("full", "number").rowsBetween(Window.unboundedPreceding, -1)
    onward = Window.orderBy("full", "number").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    total = Window.partitionBy()
    sources = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
               .withColumn("number", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
               .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (F.col("number") % len(weights) + 1).cast("int")))
               .withColumn("most", (F.col("source_size") * MOST).cast("double"))
               .withColumn("full", F.col("most") / F.col("weight"))  # the share per weight that fills the source
               .withColumn("words", F.sum("source_size").over(total) * share))
    # Sources fill up in this order; a source is full if sharing among it and all later ones gives it more than it can take.
    level = (F.col("words") - F.coalesce(F.sum("most").over(everyone), F.lit(0.0))) / F.sum("weight").over(onward)
    return (sources.withColumn("level", level)
            .withColumn("level", F.max(F.when(F.col("full") >= F.col("level"), F.col("level"))).over(total))
            .select("source", "number", "source_size", F.least("most", F.coalesce(F.col("level") * F.col("weight"), F.col("most"))).alias("target")))


def newton_step(cells: DataFrame, state: DataFrame) -> DataFrame:
    """Move each unsettled tilt once, by Newton's rule or, where that leaves the bracket, to its middle."""
    share = F.col("size") / F.col("mean")
    rate = F.least(F.exp(F.col("tilt") * share), F.lit(float(MOST)))
    words = F.col("n") * F.col("size") * rate
    sums = (cells.select("number", "size", "n").join(state.where("not settled"), "number").groupBy("number")
            .agg((F.sum(words) - F.first("target")).alias("off"), F.sum(F.when(rate < MOST, words * share).otherwise(0.0)).alias("slope")))
    low = F.when(F.col("off") < 0, F.col("tilt")).otherwise(F.col("low"))
    high = F.when(F.col("off") > 0, F.col("tilt")).otherwise(F.col("high"))
    # On the logarithm of the words, which is closer to a line in the tilt than the words are.
    taken = F.col("off") + F.col("target")
    newton = F.when((F.col("slope") > 0) & (F.col("target") > 0), F.col("tilt") - F.log(taken / F.col("target")) * taken / F.col("slope"))
    step = F.when((newton > low) & (newton < high), newton).otherwise((low + high) / 2)
    done = F.col("off").isNull() | (F.abs("off") < WORDS_OFF) | (high - low < 1e-9)
    return state.join(sums, "number", "left").select(
        "number", "target", "mean", F.when(done, F.col("tilt")).otherwise(step).alias("tilt"),
        F.coalesce(low, "low").alias("low"), F.coalesce(high, "high").alias("high"), done.alias("settled"))


def solve_tilts(cells: DataFrame) -> DataFrame:
    """The tilt of each source that gives it its target."""
    state = _stored(cells.groupBy("number").agg(
        F.first("target").alias("target"), (F.sum(F.col("n") * F.col("size")) / F.sum("n")).alias("mean"),
        F.sum(F.col("n") * F.col("size") * MOST).alias("most"))
        .withColumns({"tilt": F.lit(0.0), "low": F.lit(-1e5), "high": F.lit(1e5), "settled": F.col("target") >= F.col("most") - WORDS_OFF})
        .withColumn("tilt", F.when(F.col("settled"), F.lit(1e5)).otherwise(F.col("tilt"))), "tilts")
    while state.where("not settled").limit(1).count():
        state = _stored(newton_step(cells, state), "tilts")
    return state.select("number", "mean", F.round("tilt", 9).alias("tilt"))


def whole_copies(cells: DataFrame, tilts: DataFrame) -> DataFrame:
    """How many copies the documents of each source and size give together."""
    upto = Window.partitionBy("number").orderBy("size")
    rate = F.when(F.col("size") == 0, 1.0).otherwise(F.least(F.exp(F.col("tilt") * F.col("size") / F.col("mean")), F.lit(float(MOST))))
    running = F.round(F.sum(F.col("n") * rate).over(upto)).cast("long")
    cells = (cells.join(tilts, "number").withColumn("running", running)
             .withColumn("copies", F.col("running") - F.coalesce(F.lag("running").over(upto), F.lit(0)))
             .select("number", "size", "n", "target", "copies"))
    while True:
        cells = _stored(cells, "copies")
        off = cells.groupBy("number").agg((F.first("target") - F.sum(F.col("copies") * F.col("size"))).alias("off"))
        spare = F.when(F.col("off") > 0, F.col("n") * MOST - F.col("copies")).otherwise(F.col("copies"))
        fitting = cells.join(off, "number").withColumn("spare", spare).where("spare > 0 and size > 0 and size <= abs(off)")
        change = fitting.groupBy("number").agg(F.max(F.struct("size", "spare", "off")).alias("c")).select(
            "number", F.col("c.size").alias("size"),
            (F.signum("c.off") * F.least("c.spare", F.floor(F.abs("c.off") / F.col("c.size")))).cast("long").alias("change"))
        change = _stored(change, "changes")
        if change.limit(1).count() == 0:
            return cells
        cells = cells.join(change, ["number", "size"], "left").select(
            "number", "size", "n", "target", (F.col("copies") + F.coalesce("change", F.lit(0))).alias("copies"))


def copy_rules(docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE) -> tuple[DataFrame, DataFrame]:
    """The sources with their targets, and for each source and size who gives how many copies.

    A document gives ``each`` copies, and one more if its draw is at most ``last``.
    """
    sizes = _stored(docs.select("source", word_count().alias("size"), draw().alias("draw")), "sizes")
    sources = _stored(source_targets(sizes, weights, share), "sources")
    numbered = sizes.join(sources, sizes["source"].eqNullSafe(sources["source"])).select("number", "size", "draw", "target")
    cells = _stored(numbered.groupBy("number", "size").agg(F.count("*").alias("n"), F.first("target").alias("target")), "cells")
    copies = whole_copies(cells, solve_tilts(cells)).select(
        "number", "size", F.floor(F.col("copies") / F.col("n")).alias("each"), (F.col("copies") % F.col("n")).alias("more"),
        F.ceil(F.col("n") / RANKED).alias("parts"))
    # The draw that the last of the documents with one more copy has: find its part, then rank that part alone.
    part = F.floor((F.col("draw").cast("double") / 2.0 ** 64 + 0.5) * F.col("parts"))
    drawn = numbered.join(copies.where("more > 0"), ["number", "size"]).withColumn("part", part)
    before = F.sum("here").over(Window.partitionBy("number", "size").orderBy("part")) - F.col("here")
    parts = (drawn.groupBy("number", "size", "part", "more").agg(F.count("*").alias("here")).withColumn("before", before)
             .where("before < more and more <= before + here").select("number", "size", "part", "before"))
    rank = F.row_number().over(Window.partitionBy("number", "size", "part").orderBy("draw"))
    last = (drawn.join(parts, ["number", "size", "part"]).withColumn("rank", rank).where("before + rank = more")
            .select("number", "size", F.col("draw").alias("last")))
    return sources, _stored(copies.join(last, ["number", "size"], "left").select("number", "size", "each", "last"), "rules")


def copies_of(rules: DataFrame, drawn: Column) -> Column:
    return (rules["each"] + F.when(drawn <= rules["last"], 1).otherwise(0)).cast("int")


def mixed_documents(docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE) -> DataFrame:
    """The mix itself: each document as often as it is taken, with the columns of ``docs``."""
    sources, rules = copy_rules(docs, weights, share)
    sources = sources.select(F.col("source").alias("_mix_source"), F.col("number").alias("_mix_number"))
    taken = (docs.join(sources, docs["source"].eqNullSafe(sources["_mix_source"]))
             .join(rules, (F.col("_mix_number") == rules["number"]) & (word_count() == rules["size"])))
    repeats = F.explode(F.array_repeat(F.lit(0), copies_of(rules, F.xxhash64(docs["doc_id"], docs["text"]))))
    return taken.select(*[docs[c] for c in docs.columns], repeats.alias("_mix_copy")).drop("_mix_copy")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes from each document, beside its source's size and target."""
    docs = table_scan(spark, folder, "documents")
    sources, rules = copy_rules(docs)
    sized = docs.select("doc_id", "source", word_count().alias("words"), draw().alias("drawn"))
    return (sized.join(sources, sized["source"].eqNullSafe(sources["source"]))
            .join(rules, (sources["number"] == rules["number"]) & (sized["words"] == rules["size"]))
            .select("doc_id", sized["words"].alias("size"), "source_size", "target",
                    (sized["words"] * copies_of(rules, F.col("drawn"))).alias("taken")))
