"""From raw documents to token-id files for training a language model.

The stages run in order; each works on all documents that the one before it kept,
and all but the last return documents with their columns:

1. toxicity: toxic documents go;
2. near duplicates: one document of each group of near copies stays;
3. decontamination: documents that hold passages of the benchmark go;
4. mixing: documents are repeated or left out so that each source has its share;
5. token ids: the mix is written as token-id files and described as read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hubflow.llm.decontamination import drop_contaminated
from hubflow.llm.mixing import mixed_documents
from hubflow.llm.near_duplicates import one_per_group
from hubflow.llm.tokens import read_tokens, tokenizer_path, write_tokens
from hubflow.llm.toxicity import drop_toxic
from hubflow.session import work_dir
from hubflow.sources.tables import table_scan


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return drop_toxic(docs, table_scan(spark, folder, "labels"))


def without_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return one_per_group(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return drop_contaminated(docs, table_scan(spark, folder, "benchmark"))


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return mixed_documents(docs)


def as_token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return read_tokens(write_tokens(docs, tokenizer_path(), work_dir(spark, "token-ids")))


STAGES = [
    ("toxicity", without_toxic),
    ("near duplicates", without_copies),
    ("decontamination", without_benchmark),
    ("mixing", mixed),
    ("token ids", as_token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``, each written as Parquet and read back."""
    docs = table_scan(spark, folder, "documents")
    for name, stage in STAGES:
        path = work_dir(spark, f"corpus-{name.replace(' ', '-')}")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
