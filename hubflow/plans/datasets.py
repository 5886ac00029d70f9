"""Dataset preparation: format conversion, gathering sources, column profiles,
page cleaning, exact and near deduplication and label attachment.

Each step reads whole tables and writes its products (converted files,
deduplicated datasets, quarantines, backlogs) under a folder of its own run.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, MapType, NumericType, StringType, StructType, VariantType

from hubflow.operators.components import connected_components
from hubflow.operators.nearest import cosine_top_k, usable_vectors
from hubflow.session import work_dir
from hubflow.sources.tables import table_scan

# Unicode White_Space code points (the property's full list), as one class.
WHITE_SPACE = r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
EMAIL = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}"
MIN_CLEAN_CHARS = 50
MAX_CLEAN_CHARS = 100_000


# --------------------------------------------------------------------------- conversion
def convert_to_json_lines(df: DataFrame, out: str) -> DataFrame:
    """Write ``df`` as JSON Lines and read it back with its own schema.

    NULL fields are written explicitly; the read uses the original schema, so
    types survive.  Raises when the row counts differ.
    """
    df.write.mode("overwrite").option("ignoreNullFields", "false").json(out)
    back = df.sparkSession.read.schema(df.schema).option("mode", "FAILFAST").json(out)
    written, read = df.count(), back.count()
    if written != read:
        raise RuntimeError(f"JSON Lines round trip changed the row count: {written} written, {read} read")
    return back


def format_convert(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The documents table converted to JSON Lines and read back."""
    out = out or f"{work_dir(spark, 'format_convert')}/documents.jsonl"
    return convert_to_json_lines(table_scan(spark, folder, "documents"), out)


def source_collect(spark: SparkSession, folder: str) -> DataFrame:
    """Documents, raw pages and benchmark items as one dataset with their origin."""
    none = F.lit(None).cast("string")
    docs = table_scan(spark, folder, "documents").select(
        F.lit("documents").alias("origin"), F.col("doc_id").alias("origin_id"), "text", "lang", none.alias("url"))
    pages = table_scan(spark, folder, "pages").select(
        F.lit("pages").alias("origin"), F.col("page_id").alias("origin_id"), F.col("html").alias("text"),
        none.alias("lang"), "url")
    bench = table_scan(spark, folder, "benchmark").select(
        F.lit("benchmark").alias("origin"), F.col("item_id").alias("origin_id"), "text",
        none.alias("lang"), none.alias("url"))
    return docs.unionByName(pages).unionByName(bench)


# --------------------------------------------------------------------------- profile
def _in_order(column: Column, kind: DataType) -> Column | None:
    """What to compare for the smallest and largest value, or None where values have no order."""
    if isinstance(kind, BinaryType):
        return F.hex(column)
    return None if "map<" in kind.simpleString() or isinstance(kind, VariantType) else column


def _identity(column: Column, kind: DataType) -> Column:
    """A short value that is equal for equal values: long and nested ones become digests."""
    if isinstance(kind, (StringType, BinaryType)):
        return F.unhex(F.sha2(column.cast("binary"), 256))
    if isinstance(kind, MapType):
        column = F.array_sort(F.map_entries(column))
    if isinstance(kind, (ArrayType, MapType, StructType, VariantType)):
        return F.when(column.isNotNull(), F.unhex(F.sha2(F.to_json(F.struct(column.alias("v"))), 256)))
    return column


def _column_rows(df: DataFrame, measures: dict[str, Callable[[Column, DataType], Column]]) -> DataFrame:
    """One row per column of ``df`` with its measures, all taken in one pass."""
    fields = list(enumerate(df.schema.fields))
    column = lambda name: F.col("`" + name.replace("`", "``") + "`")
    stats = df.agg(F.count(F.lit(1)).alias("rows"), *[
        measure(column(field.name), field.dataType).alias(f"{name}_{i}") for i, field in fields for name, measure in measures.items()])
    return stats.select(F.inline(F.array(*[
        F.struct(F.lit(field.name).alias("column_name"), F.col("rows"), *[F.col(f"{name}_{i}").alias(name) for name in measures])
        for i, field in fields])))


def _extreme(pick: Callable[[Column], Column]) -> Callable[[Column, DataType], Column]:
    def measure(column: Column, kind: DataType) -> Column:
        ordered = _in_order(column, kind)
        return F.lit(None).cast("string") if ordered is None else pick(ordered).cast("string")

    return measure


RANGE = {"min_value": _extreme(F.min), "max_value": _extreme(F.max)}


def profile_columns(df: DataFrame) -> DataFrame:
    """Rows, NULLs, distinct values, minimum and maximum of every column, whatever its type.

    Distinct texts and nested values are counted by digest, so whole values are not
    shuffled.  Maps and variants have no order, hence no minimum or maximum.
    """
    return _column_rows(df, {
        "nulls": lambda column, kind: F.count_if(column.isNull()),
        "distinct_values": lambda column, kind: F.count_distinct(_identity(column, kind)), **RANGE})


def sketch_columns(df: DataFrame, distinct_error: float = 0.02, rank_error: float = 0.001) -> DataFrame:
    """A profile for tables too large to count exactly: every column in one pass, with no shuffle of values.

    ``distinct_values`` has a relative standard deviation of ``distinct_error``; the
    quartiles (of numbers, and of the lengths of texts) are off by at most ``rank_error``
    of all rows.  The sketches of all parts of the table are merged.
    """
    def quartiles(column: Column, kind: DataType) -> Column:
        if not isinstance(kind, (NumericType, StringType)):
            return F.lit(None).cast("array<double>")
        number = F.char_length(column) if isinstance(kind, StringType) else column
        return F.percentile_approx(number.cast("double"), [0.25, 0.5, 0.75], round(1 / rank_error))

    return _column_rows(df, {
        "nulls": lambda column, kind: F.count_if(column.isNull()),
        "distinct_values": lambda column, kind: F.approx_count_distinct(_identity(column, kind), distinct_error), **RANGE,
        "quartiles": quartiles})


def dataset_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per column of the documents table: rows, NULLs, distinct values, minimum and maximum."""
    return profile_columns(table_scan(spark, folder, "documents"))


def dataset_profile_approx(spark: SparkSession, folder: str) -> DataFrame:
    """The documents table's profile from mergeable sketches, with quartiles."""
    return sketch_columns(table_scan(spark, folder, "documents"))


# --------------------------------------------------------------------------- cleaning
def clean_pages(pages: DataFrame, min_chars: int = MIN_CLEAN_CHARS, max_chars: int = MAX_CLEAN_CHARS) -> DataFrame:
    """Markup stripped, white space collapsed, e-mail addresses masked, length checked."""
    stripped = F.regexp_replace("html", "<[^>]*>", "")
    spaced = F.trim(F.regexp_replace(stripped, WHITE_SPACE + "+", " "))
    masked = F.regexp_replace(spaced, EMAIL, "[EMAIL]")
    steps = pages.select("page_id", masked.alias("_text"))
    n = F.char_length("_text")
    rejected = (F.when(F.col("_text").isNull(), F.lit("strip_markup"))
                .when((n < min_chars) | (n > max_chars), F.lit("length_bounds")))
    return steps.select("page_id", F.when(rejected.isNull(), F.col("_text")).alias("clean_text"),
                        rejected.alias("rejected_by"))


def page_cleaning(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Cleaned text per page, with the rejecting step; rejects also go to a quarantine table."""
    out = out or work_dir(spark, "page_cleaning")
    pages = table_scan(spark, folder, "pages")
    cleaned = clean_pages(pages)
    (cleaned.where(F.col("rejected_by").isNotNull()).join(pages, "page_id")
     .select("page_id", "url", "html", "rejected_by").write.mode("overwrite").parquet(f"{out}/quarantine"))
    return cleaned


# --------------------------------------------------------------------------- exact dedup
def text_key(text: Column) -> Column:
    """A fixed-size grouping key for byte-equal texts (SHA-256 and byte length)."""
    return F.struct(F.sha2(text, 256).alias("h"), F.octet_length(text).alias("n"))


def deduplicate_documents(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(report, kept): one row per distinct non-NULL text, and the deduplicated documents.

    Texts are grouped by a 32-byte digest instead of the text itself, so the
    shuffle and the map-side partial aggregate carry small keys even for long
    texts; a text held by a third of all rows still combines map-side.
    """
    keyed = docs.where(F.col("text").isNotNull()).withColumn("_k", text_key(F.col("text")))
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    groups = keyed.groupBy("_k").agg(F.min("doc_id").alias("keeper_doc_id"), F.count(F.lit(1)).alias("copies"),
                                     F.min_by(row, "doc_id").alias("_row"))
    report = groups.select("keeper_doc_id", "copies", F.col("_k.n").cast("long").alias("bytes"),
                           (F.col("_k.n") * (F.col("copies") - 1)).cast("long").alias("saved_bytes"))
    kept = groups.select("_row.*").unionByName(docs.where(F.col("text").isNull()))
    return report, kept


def document_dedup(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Keeper, copies and bytes saved per distinct text; writes the deduplicated documents."""
    out = out or work_dir(spark, "document_dedup")
    report, kept = deduplicate_documents(table_scan(spark, folder, "documents"))
    kept.write.mode("overwrite").parquet(f"{out}/documents")
    return report


# --------------------------------------------------------------------------- labels
def attach_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    marked = labels.select("doc_id", "quality", "toxic", F.lit(True).alias("_l"))
    return docs.select("doc_id").join(marked, "doc_id", "left").select(
        "doc_id", "quality", "toxic", F.coalesce("_l", F.lit(False)).alias("labelled"))


def label_join(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Labels per document; the unlabelled backlog is written as its own table."""
    out = out or work_dir(spark, "label_join")
    docs = table_scan(spark, folder, "documents")
    joined = attach_labels(docs, table_scan(spark, folder, "labels"))
    (docs.join(joined.where(~F.col("labelled")).select("doc_id"), "doc_id")
     .write.mode("overwrite").parquet(f"{out}/unlabelled"))
    return joined


# --------------------------------------------------------------------------- near dedup
SHINGLE_TOKENS = 5
BANDS = 20
ROWS_PER_BAND = 5
NEAR_THRESHOLD = 0.8


def word_tokens(text: Column) -> Column:
    """Lower-cased text split on runs of white space, empty tokens dropped."""
    return F.filter(F.split(F.lower(text), WHITE_SPACE + "+"), lambda t: t != "")


def shingle_set(tokens: Column, k: int = SHINGLE_TOKENS) -> Column:
    """Distinct 64-bit hashes of the k-token shingles of a token array.

    ``tokens`` should be a column reference (not an expression), so that the
    per-position lambda reads it instead of recomputing it.  Fewer than k
    tokens make one shingle of all of them; no tokens make none.
    """
    n = F.size(tokens)
    grams = F.transform(F.sequence(F.lit(0), n - k), lambda i: F.xxhash64(F.slice(tokens, i + 1, k)))
    return F.array_distinct(
        F.when(tokens.isNull() | (n <= 0), F.array().cast("array<bigint>"))
        .when(n < k, F.array(F.xxhash64(tokens)))
        .otherwise(grams))


def minhash(shingles: Column, hashes: int) -> Column:
    """The MinHash signature of a set of 64-bit hashes.

    Each of ``hashes`` functions is ``x * a + b`` over 64-bit words with fixed
    odd multipliers; a vectorized UDF evaluates all of them on a whole set at
    once per document.
    """
    rng = np.random.default_rng(20_240_601)
    a = (rng.integers(1, 2**63 - 1, size=hashes, dtype=np.int64).astype(np.uint64) << np.uint64(1)) | np.uint64(1)
    b = rng.integers(0, 2**63 - 1, size=hashes, dtype=np.int64).astype(np.uint64)

    @F.pandas_udf("array<bigint>")
    def signature(sets: pd.Series) -> pd.Series:
        out = []
        with np.errstate(over="ignore"):
            for values in sets:
                x = np.asarray(values, dtype=np.int64).astype(np.uint64)
                mins = np.full(hashes, np.iinfo(np.uint64).max, dtype=np.uint64)
                for start in range(0, len(x), 4096):
                    block = x[start:start + 4096]
                    mins = np.minimum(mins, (a[:, None] * block[None, :] + b[:, None]).min(axis=1))
                out.append(mins.astype(np.int64))
        return pd.Series(out)

    return signature(shingles)


def jaccard(a: Column, b: Column) -> Column:
    return F.size(F.array_intersect(a, b)) / F.size(F.array_union(a, b))


def spread_tokens(docs: DataFrame) -> DataFrame:
    """The tokens of each document that has any, dealt over all tasks.

    Texts are moved before they are split, as their tokens take more space.  Those without
    tokens are found by a pattern: a filter on the tokens would split every text twice.
    """
    return (docs.select("doc_id", "text").where(F.col("text").rlike(f"(?!{WHITE_SPACE})(?s:.)")).repartition("doc_id")
            .select("doc_id", word_tokens(F.col("text")).alias("_tokens")))


def distinct_sets(docs: DataFrame, scratch: str, bands: int = BANDS, rows: int = ROWS_PER_BAND) -> tuple[DataFrame, DataFrame]:
    """The documents that have tokens, each with the smallest one of the same shingle set, and that one's buckets.

    Grouping is on a digest, so the shuffle carries small keys.  The digests are written
    under ``scratch`` once, with the bucket in each band of the MinHash signature.  The sets,
    which take more space than the texts, are not: few of them are ever compared.
    """
    (spread_tokens(docs).select("doc_id", shingle_set(F.col("_tokens")).alias("s"))
     .withColumn("_key", F.sha2(F.concat_ws(",", F.array_sort("s").cast("array<string>")), 256))
     .withColumn("_signature", minhash(F.col("s"), bands * rows))
     .withColumn("buckets", F.transform(F.sequence(F.lit(0), F.lit(bands - 1)),
                                        lambda b: F.xxhash64(b, F.slice("_signature", b * rows + 1, rows))))
     .select("doc_id", "_key", "buckets").write.mode("overwrite").parquet(f"{scratch}/signatures"))
    signatures = docs.sparkSession.read.parquet(f"{scratch}/signatures")
    reps = signatures.groupBy("_key").agg(F.min("doc_id").alias("rep"))
    members = signatures.select("doc_id", "_key").join(reps, "_key").select("doc_id", "rep")
    rep_sets = signatures.join(reps.select(F.col("rep").alias("doc_id")), "doc_id", "left_semi").select(
        F.col("doc_id").alias("rep"), "buckets")
    return members, rep_sets


def signature_buckets(rep_sets: DataFrame) -> DataFrame:
    """Each set's bucket in every band of its MinHash signature; similar sets share one with high probability."""
    return rep_sets.select("rep", F.posexplode("buckets").alias("band", "bucket"))


def compared_sets(docs: DataFrame, rep_sets: DataFrame, scratch: str) -> tuple[DataFrame, DataFrame]:
    """The buckets that several distinct sets share, and the shingles of these sets.

    Only such sets can be similar.  Their texts are split once more, so that no others have to be kept or moved.
    """
    spark, buckets = docs.sparkSession, signature_buckets(rep_sets)
    shared = (buckets.groupBy("band", "bucket").agg(F.min("rep").alias("first"), F.max("rep").alias("last"))
              .where("first < last").select("band", "bucket"))
    buckets.join(shared, ["band", "bucket"]).write.mode("overwrite").parquet(f"{scratch}/buckets")
    met = spark.read.parquet(f"{scratch}/buckets")
    texts = docs.select("doc_id", "text").join(met.select(F.col("rep").alias("doc_id")).distinct(), "doc_id", "left_semi")
    (texts.select("doc_id", word_tokens(F.col("text")).alias("_tokens"))
     .select(F.col("doc_id").alias("rep"), shingle_set(F.col("_tokens")).alias("s")).write.mode("overwrite").parquet(f"{scratch}/sets"))
    return met, spark.read.parquet(f"{scratch}/sets")


def similar_sets(candidates: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """The candidate pairs (ra, rb) whose full shingle sets have Jaccard similarity at least ``threshold``."""
    sets_a = sets.select(F.col("rep").alias("ra"), F.col("s").alias("sa"))
    sets_b = sets.select(F.col("rep").alias("rb"), F.col("s").alias("sb"))
    return (candidates.join(sets_a, "ra").join(sets_b, "rb")
            .select("ra", "rb", jaccard(F.col("sa"), F.col("sb")).alias("similarity_est"))
            .where(F.col("similarity_est") >= threshold))


def near_duplicate_pairs(docs: DataFrame, scratch: str, threshold: float = NEAR_THRESHOLD, bands: int = BANDS,
                         rows: int = ROWS_PER_BAND) -> DataFrame:
    """Pairs of documents whose shingle sets have Jaccard similarity at least ``threshold``.

    Documents with identical shingle sets are collapsed to one representative
    first, so LSH works on distinct sets and a large copy group cannot make a
    hot bucket; copies are paired at similarity 1 without banding.  Banding
    MinHash signatures (``bands`` x ``rows``) proposes candidate pairs of
    representatives: a pair at similarity 0.8 becomes a candidate with
    probability above 99.9%.  Every candidate is verified on the full shingle
    sets, so no reported pair is below ``threshold``.
    """
    members, rep_sets = distinct_sets(docs, scratch, bands, rows)
    buckets, sets = compared_sets(docs, rep_sets, scratch)
    candidates = (buckets.alias("x").join(buckets.alias("y"), ["band", "bucket"])
                  .where(F.col("x.rep") < F.col("y.rep"))
                  .select(F.col("x.rep").alias("ra"), F.col("y.rep").alias("rb")).distinct())
    verified = similar_sets(candidates, sets, threshold)
    same = rep_sets.select(F.col("rep").alias("ra"), F.col("rep").alias("rb"), F.lit(1.0).alias("similarity_est"))
    group_pairs = verified.unionByName(same)
    ma = members.select(F.col("doc_id").alias("da"), F.col("rep").alias("ra"))
    mb = members.select(F.col("doc_id").alias("db"), F.col("rep").alias("rb"))
    pairs = group_pairs.join(ma, "ra").join(mb, "rb").where(
        (F.col("ra") != F.col("rb")) | (F.col("da") < F.col("db")))
    return pairs.select(F.least("da", "db").alias("doc_a"), F.greatest("da", "db").alias("doc_b"), "similarity_est")


def near_duplicate_documents(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Document pairs with strongly overlapping word shingles (MinHash LSH, verified)."""
    out = out or work_dir(spark, "near_duplicate_documents")
    return near_duplicate_pairs(table_scan(spark, folder, "documents"), out)


def copy_groups(docs: DataFrame, scratch: str, threshold: float = NEAR_THRESHOLD) -> DataFrame:
    """The group of near copies that each document with tokens is in: doc_id, group_id.

    Thousands of near copies share their buckets, so their pairs are not listed.  Each set
    is first compared with the smallest one of each of its buckets, which joins nearly all
    copies.  Then a bucket's groups are compared through one member each.
    """
    spark = docs.sparkSession
    members, rep_sets = distinct_sets(docs, scratch)
    buckets, sets = compared_sets(docs, rep_sets, scratch)

    def grouped(links: DataFrame) -> DataFrame:
        alone = sets.select("rep", F.col("rep").alias("with"))
        return connected_components(links.select(F.col("rb").alias("rep"), F.col("ra").alias("with")).unionByName(alone), "rep", "with")

    firsts = buckets.groupBy("band", "bucket").agg(F.min("rep").alias("ra"))
    near_first = buckets.join(firsts, ["band", "bucket"]).where("rep <> ra").select("ra", F.col("rep").alias("rb")).distinct()
    similar_sets(near_first, sets, threshold).select("ra", "rb").write.mode("overwrite").parquet(f"{scratch}/first_links")
    first_links = spark.read.parquet(f"{scratch}/first_links")

    met = buckets.join(grouped(first_links), "rep").groupBy("band", "bucket", "component").agg(F.min("rep").alias("rep"))
    others = (met.alias("x").join(met.alias("y"), ["band", "bucket"]).where(F.col("x.rep") < F.col("y.rep"))
              .select(F.col("x.rep").alias("ra"), F.col("y.rep").alias("rb")).distinct())
    later_links = similar_sets(others.join(near_first, ["ra", "rb"], "left_anti"), sets, threshold).select("ra", "rb")
    # Sets that share no bucket are in no component.
    return members.join(grouped(first_links.unionByName(later_links)), "rep", "left").select(
        "doc_id", F.coalesce("component", "rep").alias("group_id"))


def near_duplicate_groups(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Every document with its group of near copies, of which the smallest doc_id is kept.

    The kept documents are written to ``<out>/kept``.
    """
    out = out or work_dir(spark, "near_duplicate_groups")
    docs = table_scan(spark, folder, "documents")
    groups = copy_groups(docs, out)
    sizes = groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    placed = docs.select("doc_id").join(groups.join(sizes, "group_id"), "doc_id", "left")
    group = F.coalesce("group_id", "doc_id")
    placed.select("doc_id", group.alias("group_id"), F.coalesce("group_size", F.lit(1)).alias("group_size"),
                  (group == F.col("doc_id")).alias("keep")).write.mode("overwrite").parquet(f"{out}/groups")
    result = spark.read.parquet(f"{out}/groups")
    docs.join(result.where("keep").select("doc_id"), "doc_id", "left_semi").write.mode("overwrite").parquet(f"{out}/kept")
    return result


# --------------------------------------------------------------------------- vectors
NEIGHBOURS = 5


def embedding_topk(spark: SparkSession, folder: str, k: int = NEIGHBOURS) -> DataFrame:
    """For every usable embedding, its k most cosine-similar other embeddings."""
    vectors = usable_vectors(table_scan(spark, folder, "embeddings"), "vec_id", "embedding")
    return cosine_top_k(vectors, k)


# --------------------------------------------------------------------------- toxicity scorer
HOLDOUT_MODULUS = 5
HASHED_FEATURES = 1 << 18


def labelled_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents with a toxicity label, marked as training or holdout (doc_id mod 5 = 0)."""
    return (docs.select("doc_id", "text").join(labels.select("doc_id", "toxic"), "doc_id")
            .where(F.col("toxic").isNotNull())
            .select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.col("toxic").cast("double").alias("label"),
                    (F.col("doc_id") % HOLDOUT_MODULUS == 0).alias("holdout")))


def train_toxicity_model(training: DataFrame):
    """Logistic regression over hashed word presence, L1-regularized, classes weighted to balance.

    Presence rather than counts keeps long documents from drowning the few
    words that matter, and the L1 penalty keeps only those words.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import HashingTF, RegexTokenizer

    share = training.agg(F.avg("label")).first()[0] or 0.5
    weighted = training.withColumn(
        "weight", F.when(F.col("label") == 1, F.lit(0.5 / max(share, 1e-9))).otherwise(F.lit(0.5 / max(1 - share, 1e-9))))
    pipeline = Pipeline(stages=[
        RegexTokenizer(inputCol="text", outputCol="tokens", pattern=r"\W+", toLowercase=True),
        HashingTF(inputCol="tokens", outputCol="features", numFeatures=HASHED_FEATURES, binary=True),
        LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight",
                           regParam=0.01, elasticNetParam=1.0, standardization=False, maxIter=200),
    ])
    return pipeline.fit(weighted)


def toxicity_scores(model, docs: DataFrame) -> DataFrame:
    """doc_id and score (probability of toxic); NULL text scores 0."""
    from pyspark.ml.functions import vector_to_array

    scored = model.transform(docs.where(F.col("text").isNotNull()).select("doc_id", "text"))
    return (scored.select("doc_id", vector_to_array("probability")[1].alias("score"))
            .unionByName(docs.where(F.col("text").isNull()).select("doc_id", F.lit(0.0).alias("score"))))


def best_f1_threshold(scored: DataFrame, bins: int = 1000) -> float:
    """The score cut with the highest F1 on ``scored`` (score, label), over ``bins`` even steps.

    Scores are first counted per step, so the ranking runs over at most
    ``bins`` + 1 rows whatever the data size.
    """
    binned = scored.groupBy(F.floor(F.col("score") * bins).alias("b")).agg(
        F.sum("label").alias("pos"), F.count(F.lit(1)).alias("n"))
    down = Window.orderBy(F.desc("b")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    everything = Window.partitionBy()
    cum = (binned.select("b", F.sum("pos").over(down).alias("tp"), F.sum("n").over(down).alias("predicted"),
                         F.sum("pos").over(everything).alias("all_pos"))
           .select((F.col("b") / bins).alias("threshold"),
                   (2 * F.col("tp") / (F.col("predicted") + F.col("all_pos"))).alias("f1")))
    best = cum.orderBy(F.desc("f1"), F.desc("threshold")).first()
    return float(best["threshold"]) if best is not None else 0.5


def holdout_metrics(scored: DataFrame, threshold: float) -> DataFrame:
    """ROC AUC, recall and precision of the holdout rows (score, label)."""
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    auc = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label",
                                        metricName="areaUnderROC").evaluate(scored)
    hit = (F.col("score") >= threshold).cast("double")
    return scored.agg(
        F.lit(auc).alias("roc_auc"),
        F.try_divide(F.sum(hit * F.col("label")), F.sum("label")).alias("recall"),
        F.try_divide(F.sum(hit * F.col("label")), F.sum(hit)).alias("precision"),
        F.lit(threshold).alias("threshold"),
        F.count(F.lit(1)).alias("holdout_rows"))


def toxicity_scorer(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Score every document for toxicity with a model trained on the labelled ones.

    Labelled documents with doc_id mod 5 = 0 are held out of training; the
    decision threshold maximizes F1 on the training rows.  The fitted model
    is saved under ``out``/model for the moderation stage, and the holdout
    ROC AUC, recall and precision under ``out``/holdout_metrics.
    """
    out = out or work_dir(spark, "toxicity_scorer")
    docs = table_scan(spark, folder, "documents", ["doc_id", "text"])
    rows = labelled_documents(docs, table_scan(spark, folder, "labels"))
    training = rows.where(~F.col("holdout"))
    model = train_toxicity_model(training)
    model.write().overwrite().save(f"{out}/model")
    scores = toxicity_scores(model, docs)
    labelled_scores = scores.join(rows.select("doc_id", "label", "holdout"), "doc_id")
    threshold = best_f1_threshold(labelled_scores.where(~F.col("holdout")))
    holdout_metrics(labelled_scores.where(F.col("holdout")), threshold).write.mode("overwrite").parquet(
        f"{out}/holdout_metrics")
    return scores.select("doc_id", "score", (F.col("score") >= threshold).alias("toxic_pred"))
