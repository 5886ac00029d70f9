"""Text quality by weak supervision.

Each rule looks at one measure of a text and votes that it is good, votes that it is
bad, or abstains.  No rule is right alone, and none is trusted more than its record
shows: expectation-maximisation over the votes of all documents estimates how often
each rule calls good texts and bad texts bad.  From those rates follows the
probability that a text is good, given all its votes.  An abstention says nothing.

Votes are counted per combination before anything leaves Spark.  There are at most
three to the power of the number of rules, however many documents there are.

Defined results: a null text has no words; a text without words gets no votes; rows with equal ids are judged each by itself; columns of any other
name are ignored.  An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hubflow.llm.batches import byte_texts, text_slices
from hubflow.session import work_dir
from hubflow.sources.tables import table_scan

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_shouts", "n_odd_words", "n_known_words"]
MEASURE_SCHEMA = "doc_id long, " + ", ".join(f"{name} long" for name in MEASURES)
WINDOW = 3
PLAIN = r"^\p{L}+(['’-]\p{L}+)*[.,;:?]?$"

# What each rule divides by what, the most that it calls good, and the least that it calls bad.
RULES = {
    "symbols": ("n_symbols", "n_words", 0.02, 0.2),
    "odd_words": ("n_odd_words", "n_words", 0.1, 0.3),
    "repeated_words": ("n_repeat_words", "n_words", 0.15, 0.4),
    "known_words": ("n_known_words", "n_words", 0.5, 0.75),
    "repeated_lines": ("n_dup_lines", "n_lines", 0.05, 0.3),
    "capitals": ("n_capitals", "word_chars", 0.15, 0.4),
    "shouts": ("n_shouts", "n_words", 0.05, 0.3),
    "long_words": ("word_chars", "n_words", 10.0, 15.0),
}
SHORT = 50


def grouped(*columns: np.ndarray) -> np.ndarray:
    """One number per row, equal where all ``columns`` (numbers from 0) are equal."""
    key, top = np.zeros(len(columns[0]), np.int64), 1
    for column in columns:
        size = int(column.max(initial=0)) + 1
        if top * size >= 2 ** 62:
            key = np.unique(key, return_inverse=True)[1]
            top = int(key.max(initial=0)) + 1
        key, top = key * size + column, top * size
    return key


def word_measures(words: list[list[bytes]]) -> list[np.ndarray]:
    """For each text, how many words lie in repeated windows, are no plain words, and have come before."""
    lengths = np.array([len(own) for own in words])
    text = np.repeat(np.arange(len(words)), lengths)
    coded = pa.array([word for own in words for word in own], pa.large_binary()).dictionary_encode()
    ids = coded.indices.to_numpy().astype(np.int64)
    odd = ~pc.match_substring_regex(coded.dictionary.cast(pa.large_string()), PLAIN).to_numpy(zero_copy_only=False)
    begins = np.flatnonzero(text[:1 - WINDOW] == text[WINDOW - 1:]) if len(ids) >= WINDOW else np.zeros(0, np.int64)
    windows = grouped(text[begins], *(ids[begins + step] for step in range(WINDOW)))
    _, window, counts = np.unique(windows, return_inverse=True, return_counts=True)
    repeated = np.zeros(len(ids), bool)
    for step in range(WINDOW):
        repeated[begins[counts[window] > 1] + step] = True
    known = np.ones(len(ids), bool)
    known[np.unique(grouped(text, ids), return_index=True)[1]] = False
    return [np.bincount(text[part], minlength=len(words)) for part in (repeated, odd[ids], known)]


def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        texts = byte_texts(batch)
        words = [text.split() for text in texts]  # bytes split at ASCII white space only
        lines = [[line for line in text.split(b"\n") if line.strip()] for text in texts]
        text = pc.fill_null(batch.column("text"), "")
        repeated, odd, known = word_measures(words)
        count = lambda pattern: pc.count_substring_regex(text, pattern)
        yield pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in (
            batch.column("doc_id"), [len(own) for own in words], pc.subtract(pc.utf8_length(text), count(r"[\x09-\x0D\x20]")),
            count(r"[#*$%&|<>]"), [len(own) - len(set(own)) for own in lines], repeated,
            [len(own) for own in lines], count(r"\p{Lu}"), count("!"), odd, known)], names=["doc_id", *MEASURES])


def measure_texts(documents: DataFrame) -> DataFrame:
    """Per document the measures that the rules judge, over its whole text."""
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(measured, MEASURE_SCHEMA)


def votes() -> dict[str, Column]:
    """Each rule's vote: 1 for good, -1 for bad, 0 when it abstains."""
    found = {name: F.when(F.col(of) > 0, F.when(F.col(part) <= good * F.col(of), 1).when(F.col(part) >= bad * F.col(of), -1))
             for name, (part, of, good, bad) in RULES.items()}
    return {name: F.coalesce(vote, F.lit(0)) for name, vote in found.items()}


def posterior_quality(cast: np.ndarray, counts: np.ndarray, rounds: int = 200) -> np.ndarray:
    """The probability that a text is good, for each row of votes that ``counts`` texts share.

    The start is that any bad vote makes a text probably bad.  Pseudo-counts keep every
    rate between its bounds, and a rule that hardly votes at somewhat better than chance.
    """
    good = np.where((cast < 0).any(1), 0.1, 0.9)
    for _ in range(rounds):
        before = good
        weights = np.stack([counts * good, counts * (1 - good)])
        share = (weights.sum(1) + 1) / (counts.sum() + 2)
        bad = (weights @ (cast < 0) + [[1], [4]]) / (weights @ (cast != 0) + [[10], [10]])
        likely = np.log(share)[:, None] + np.log(bad) @ (cast < 0).T + np.log1p(-bad) @ (cast > 0).T
        good = 1 / (1 + np.exp(np.clip(likely[1] - likely[0], -500, 500)))
        if np.abs(good - before).max(initial=0) < 1e-9:
            break
    return good


def judge(measures: DataFrame) -> DataFrame:
    """``measures`` with every rule's vote and ``quality``, the probability that the text is good."""
    voted = measures.withColumns({f"vote_{name}": vote for name, vote in votes().items()})
    names = [name for name in voted.columns if name.startswith("vote_")]
    patterns = voted.groupBy(*names).count().orderBy(*names).collect()
    cast = np.array([row[:-1] for row in patterns], int).reshape(-1, len(names))
    good = posterior_quality(cast, np.array([row[-1] for row in patterns], float))
    table = measures.sparkSession.createDataFrame(
        [(*row[:-1], float(quality)) for row, quality in zip(patterns, good)], ", ".join(f"{name} int" for name in names) + ", quality double")
    # At most one row for every combination of votes.
    return voted.join(F.broadcast(table), names)


def text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its measures, its quality, and whether it is kept.

    A text of fewer than 50 words, or with more than half of them in repeated windows, always goes.
    """
    path = work_dir(spark, "text-measures")
    measure_texts(table_scan(spark, folder, "documents")).write.parquet(path)
    failed = (F.col("n_words") < SHORT) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judge(spark.read.parquet(path)).select(
        "doc_id", *MEASURES[:5], failed.alias("base_failed"), (~failed & (F.col("quality") >= 0.5)).alias("kept"), "quality")
