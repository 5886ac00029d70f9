"""Toxicity by a chain of linear classifiers.

The categories are predicted one after the other: the probability of each earlier
category is a feature of the later models.  For training these probabilities come
from models that have not seen the document (cross-validated over ``FOLDS``), as
they will when new documents are scored.

Features say which words and word beginnings a text holds, so that inflected and
compounded forms of a word count as well.  The models are fitted on a sample of
about ``SAMPLE`` labelled documents, drawn by a hash of the id; the words they use
are the ``FEATURES`` that tell the sample's categories apart best.  All documents
are scored, over their whole texts.

Defined results: a null text is empty; labels without a document, an id or a value
are left out; a category that the sample's labels do not vary in has that constant
probability; without labels nothing is toxic.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hubflow.llm.batches import text_slices
from hubflow.session import work_dir
from hubflow.sources.tables import table_scan

CATEGORIES = {"low_quality": "quality = 0", "toxic": "toxic = 1"}
SAMPLE = 12_000
FEATURES = 4_000
FOLDS = 3
LEAST_DOCS = 4
# The sample is small: more partitions would only slow the solver's steps down.
PARTITIONS = 4
# Words whose features a task remembers at a time.
KNOWN_WORDS = 400_000
WORD = re.compile(r"[^\W\d_]+")


def word_features(word: str) -> tuple[str, ...]:
    """A word and its beginnings of four and five letters."""
    return (word, *(f"{word[:n]}*" for n in (4, 5) if len(word) > n))


def text_features(text: str | None) -> set[str]:
    return {f for word in set(WORD.findall((text or "").lower())) for f in word_features(word)}


@dataclass
class Chain:
    """For each category the feature weights, the weights of earlier probabilities, the bias and the threshold."""

    vocabulary: dict[str, int] = field(default_factory=dict)
    weights: list[np.ndarray] = field(default_factory=list)
    earlier: list[np.ndarray] = field(default_factory=list)
    bias: list[float] = field(default_factory=list)
    threshold: list[float] = field(default_factory=list)

    def probabilities(self, texts: list[str | None], known: dict[str, tuple[int, ...]]) -> np.ndarray:
        """The probability of each category for each text; ``known`` remembers the features of words."""
        result = np.zeros((len(texts), len(self.weights)))
        for row, text in enumerate(texts):
            present: set[int] = set()
            for word in set(WORD.findall((text or "").lower())):
                found = known.get(word)
                if found is None:
                    found = known[word] = tuple(self.vocabulary[f] for f in word_features(word) if f in self.vocabulary)
                present.update(found)
            features = np.fromiter(present, np.int64, len(present))
            for category, weights in enumerate(self.weights):
                margin = self.bias[category] + weights[features].sum() + self.earlier[category] @ result[row, :category]
                result[row, category] = 1 / (1 + np.exp(-np.clip(margin, -500, 500)))
        return result


def labelled_sample(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The features of a bounded sample of labelled documents, with their categories and folds."""
    flags = [F.max(F.expr(rule).cast("double")).alias(name) for name, rule in CATEGORIES.items()]
    labels = labels.where("doc_id is not null and quality is not null and toxic is not null").groupBy("doc_id").agg(*flags)
    parts = max(1, labels.count() // SAMPLE)
    place = F.xxhash64("doc_id")
    chosen = labels.where(F.pmod(place, F.lit(parts)) == 0).withColumn("fold", F.pmod(F.floor(place / parts), F.lit(FOLDS)))
    features = F.udf(lambda text: sorted(text_features(text)), "array<string>", useArrow=True)
    path = work_dir(docs.sparkSession, "toxicity-sample")
    # The sample's ids are bounded by SAMPLE, so they may be sent to every task.
    (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").dropDuplicates(["doc_id"])
     .select("doc_id", "fold", *CATEGORIES, features("text").alias("features")).write.parquet(path))
    return docs.sparkSession.read.parquet(path)


def telling_features(sample: DataFrame) -> list[str]:
    """The features whose presence differs most between documents in and out of a category."""
    totals = sample.agg(F.count("*").alias("n"), *[F.sum(c).alias(c) for c in CATEGORIES]).first()
    counts = (sample.select(F.explode("features").alias("feature"), *CATEGORIES).groupBy("feature")
              .agg(F.count("*").alias("n"), *[F.sum(c).alias(c) for c in CATEGORIES]).where(F.col("n") >= LEAST_DOCS))
    scores = []
    for category in CATEGORIES:
        share = (totals[category] or 0.0) / max(totals["n"], 1)
        # How many standard deviations the category's count is off what chance gives.
        scores.append(F.abs(F.col(category) - F.col("n") * share) / F.sqrt(F.col("n") * max(share * (1 - share), 1e-9)))
    best = counts.orderBy(F.greatest(*scores, F.lit(0.0)).desc(), "feature").limit(FEATURES)
    return [r["feature"] for r in best.select("feature").collect()]


def best_threshold(probability: np.ndarray, truth: np.ndarray) -> float:
    """The probability from which on F1 is highest, half way to the next lower one."""
    order = np.argsort(-probability)
    hits = np.cumsum(truth[order])
    f1 = 2 * hits / (np.arange(1, len(order) + 1) + truth.sum())
    f1[:-1][probability[order][1:] == probability[order][:-1]] = 0
    at = int(np.argmax(f1))
    below = probability[order][at + 1] if at + 1 < len(order) else 0.0
    return float((probability[order][at] + below) / 2)


def train_chain(docs: DataFrame, labels: DataFrame) -> Chain:
    """Fit the chain on a sample of the labelled documents."""
    sample = labelled_sample(docs, labels)
    vocabulary = telling_features(sample)
    chain = Chain({feature: n for n, feature in enumerate(vocabulary)})
    if not vocabulary:
        for _ in CATEGORIES:
            _constant(chain, 0, 0.0)
        return chain
    spark = docs.sparkSession
    data = CountVectorizerModel.from_vocabulary(vocabulary, "features", "words", minTF=1.0).transform(sample).drop("features").coalesce(PARTITIONS).cache()
    cached, earlier = [data], []
    for category in CATEGORIES:
        values = {r[0] for r in data.select(category).distinct().collect()}
        if len(values) < 2:
            _constant(chain, len(vocabulary), values.pop())
            data = data.withColumn(f"p_{category}", F.lit(chain.bias[-1] > 0).cast("double"))
            earlier.append(f"p_{category}")
            continue
        inputs = VectorAssembler(inputCols=["words", *earlier], outputCol="inputs").transform(data).coalesce(PARTITIONS).cache()
        cached.append(inputs)
        model = LogisticRegression(featuresCol="inputs", labelCol=category, regParam=1e-3, maxIter=20, standardization=False)
        scored = []
        for fold in range(FOLDS):
            fitted = model.fit(inputs.where(F.col("fold") != fold))
            scored.append(fitted.transform(inputs.where(F.col("fold") == fold)).select(
                "doc_id", vector_to_array("probability")[1].alias(f"p_{category}")))
        unseen = scored[0]
        for part in scored[1:]:
            unseen = unseen.union(part)
        path = work_dir(spark, "toxicity-unseen")
        unseen.write.parquet(path)
        data = data.join(spark.read.parquet(path), "doc_id")
        whole = model.fit(inputs)
        weights = whole.coefficients.toArray()
        chain.weights.append(weights[:len(vocabulary)])
        chain.earlier.append(weights[len(vocabulary):])
        chain.bias.append(float(whole.intercept))
        pairs = np.array(data.select(f"p_{category}", category).collect())  # as many rows as the sample has
        chain.threshold.append(best_threshold(pairs[:, 0], pairs[:, 1]))
        earlier.append(f"p_{category}")
    for table in cached:
        table.unpersist()
    return chain


def _constant(chain: Chain, features: int, value: float) -> None:
    chain.weights.append(np.zeros(features))
    chain.earlier.append(np.zeros(len(chain.bias)))
    chain.bias.append(500.0 if value else -500.0)
    chain.threshold.append(0.5)


def free_name(docs: DataFrame, name: str = "categories") -> str:
    """``name``, or a longer one if ``docs`` has such a column."""
    while name.lower() in map(str.lower, docs.columns):
        name += "_found"
    return name


def score(docs: DataFrame, chain: Chain, name: str = "categories") -> DataFrame:
    """``docs`` with a new column ``name``: each category's probability and whether it applies."""
    names = list(CATEGORIES)
    kind = f"array<struct<{','.join(f'p_{n}:double,{n}:boolean' for n in names)}>>"[6:-1]
    schema = docs.select("*", F.lit(None).cast(kind).alias(name)).schema

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, tuple[int, ...]] = {}
        for part in text_slices(batches):
            if len(known) > KNOWN_WORDS:
                known.clear()
            found = chain.probabilities(part.column("text").to_pylist(), known)
            columns = [c for n in range(len(names)) for c in (pa.array(found[:, n]), pa.array(found[:, n] >= chain.threshold[n]))]
            labels = [f"{p}{n}" for n in names for p in ("p_", "")]
            yield pa.RecordBatch.from_arrays([*part.columns, pa.StructArray.from_arrays(columns, labels)], names=[*part.schema.names, name])

    return docs.mapInArrow(apply, schema)


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that are not toxic, with all their columns."""
    name = free_name(docs)
    return score(docs, train_chain(docs, labels), name).where(~F.col(name)["toxic"]).drop(name)


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The probability of each category for each document, and whether it is toxic."""
    docs = table_scan(spark, folder, "documents", ["doc_id", "text"])
    scored = score(docs, train_chain(docs, table_scan(spark, folder, "labels")))
    return scored.select("doc_id", "categories.*")
