"""Finding benchmark passages in a training corpus with a positional inverted index.

The index is split by documents, as search engines split theirs: a segment
covers a few megabytes of text and holds, for every benchmark word, the sorted
list of positions at which the word occurs.  Segments are written once and
searched without a shuffle.  A benchmark passage is looked up from its rarest
word (by the counts of the whole index): the positions of each further word,
shifted by its offset in the passage, are intersected with what is left.

Benchmarks of any size are searched in blocks whose words and passages fit in
memory; the matches of all blocks are then united per document.

Defined results: a null or empty text has no words and no matches; rows with
equal ``doc_id`` and equal text are one document; an item without an id goes by
the empty id; an empty benchmark matches nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hubflow.llm.batches import byte_texts, list_column, list_rows, text_slices
from hubflow.session import work_dir
from hubflow.sources.tables import table_scan

# Consecutive words of a benchmark item that count as a copied passage.
WINDOW_WORDS = 10
# A passage is near when all its words stand within this distance of its rarest one.
NEAR_WORDS = 15
# Characters of benchmark text searched at a time: bounds what each task holds.
ITEM_BLOCK_CHARS = 8_000_000
# Candidate positions examined at a time within a segment.
CANDIDATES = 4_000_000

# Words are runs of digits, letters a-z (A-Z are lower-cased) and non-ASCII characters.
WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32
                   for c in range(256))

SEGMENT = ("doc_ids array<bigint>, text_keys array<bigint>, n_words array<int>, "
           "terms array<int>, counts array<int>, positions array<int>")
MATCH = ("doc_id bigint, text_key bigint, n_words bigint, runs array<struct<start:bigint,end:bigint>>, "
         "items array<string>, near_items array<string>")


def words(text: bytes) -> list[bytes]:
    return text.translate(WORD_BYTES).split()


def build_index(docs: DataFrame, vocabulary: dict[bytes, int], path: str) -> DataFrame:
    """Write the positions of the vocabulary's words in ``docs`` as index segments."""

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            numbers, bases, lengths, base = [], [], [], 0
            for text in byte_texts(part):
                found = words(text)
                numbers.append(np.fromiter(map(vocabulary.get, found, repeat(-1)), np.int32, len(found)))
                bases.append(base)
                lengths.append(len(found))
                base += len(found) + NEAR_WORDS + 1  # no match may span two documents
            terms = np.concatenate(numbers)
            places = np.arange(len(terms)) + np.repeat(np.array(bases) - np.cumsum([0, *lengths[:-1]]), lengths)
            known = terms >= 0
            order = np.argsort(terms[known], kind="stable")
            unique, counts = np.unique(terms[known], return_counts=True)
            one = lambda values, kind: list_column(pa.array(values, kind), np.array([len(values)]))
            yield pa.RecordBatch.from_arrays([
                list_column(part.column("doc_id"), np.array([part.num_rows])),
                list_column(part.column("text_key"), np.array([part.num_rows])),
                one(lengths, pa.int32()), one(unique, pa.int32()), one(counts, pa.int32()),
                one(places[known][order], pa.int32()),
            ], names=["doc_ids", "text_keys", "n_words", "terms", "counts", "positions"])

    (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", text_key().alias("text_key"))
     .mapInArrow(segments, SEGMENT).write.parquet(path))
    return docs.sparkSession.read.schema(SEGMENT).parquet(path)


def text_key() -> Column:
    return F.xxhash64(F.coalesce(F.col("text"), F.lit("")))


def _present(keys: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Whether the sorted ``keys`` hold a value between ``low`` and ``high``, inclusive."""
    if len(keys) == 0:
        return np.zeros(len(low), bool)
    at = np.searchsorted(keys, low)
    return (at < len(keys)) & (keys[np.minimum(at, len(keys) - 1)] <= high)


def find_passages(index: DataFrame, passages: list[tuple[str, list[int]]], frequency: np.ndarray) -> DataFrame:
    """Exact and near matches of ``passages`` (item, word numbers), one row per indexed document."""
    width = max([1, *(len(p) for _, p in passages)])
    terms = np.full((len(passages), width), -1, np.int64)
    for row, (_, numbers) in enumerate(passages):
        terms[row, :len(numbers)] = numbers
    lengths = (terms >= 0).sum(1)
    rarity = np.where(terms >= 0, np.append(frequency, 0)[terms], np.iinfo(np.int64).max)
    offsets = np.argsort(rarity, axis=1, kind="stable")
    terms = np.take_along_axis(terms, offsets, 1)
    items = sorted({item for item, _ in passages})
    numbered = {item: number for number, item in enumerate(items)}
    item_of = np.array([numbered[item] for item, _ in passages], np.int64)

    def match(keys: np.ndarray, counts: np.ndarray, begins: np.ndarray, positions: np.ndarray,
              rows: np.ndarray) -> tuple[np.ndarray, ...]:
        """Start from the positions of each passage's rarest word and intersect word by word."""
        many = counts[rows]
        passage = np.repeat(rows, many)
        rarest = positions[np.repeat(begins[rows] - np.cumsum(many) + many, many) + np.arange(many.sum())].astype(np.int64)
        start, which = rarest - offsets[passage, 0], passage
        start, which = start[start >= 0], which[start >= 0]
        for column in range(1, width):
            term = terms[which, column]
            probe = (term << 32) + start + offsets[which, column]
            keep = (term < 0) | _present(keys, probe, probe)
            start, which = start[keep], which[keep]
        near, beside = rarest, passage
        for column in range(1, width):
            term = terms[beside, column]
            keep = (term < 0) | _present(keys, (term << 32) + np.maximum(near - NEAR_WORDS, 0), (term << 32) + near + NEAR_WORDS)
            near, beside = near[keep], beside[keep]
        return start, which, near, beside

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [list_rows(batch, name) for name in ("n_words", "terms", "counts", "positions")]
            for row, (n_words, known, counts, positions) in enumerate(zip(*columns)):
                n_words = n_words.astype(np.int64)
                bases = np.cumsum(n_words + NEAR_WORDS + 1) - (n_words + NEAR_WORDS + 1)
                keys = (np.repeat(known.astype(np.int64), counts) << 32) + positions
                slot = np.searchsorted(known, terms[:, 0])
                there = np.zeros(len(terms), bool) if len(known) == 0 else \
                    known[np.minimum(slot, len(known) - 1)] == terms[:, 0]
                many = np.where(there, np.append(counts, 0)[slot], 0).astype(np.int64)
                begins = np.append(np.cumsum(counts, dtype=np.int64) - counts, 0)[slot]
                wanted = np.nonzero(many)[0]
                blocks = np.cumsum(many[wanted]) // CANDIDATES
                found = [match(keys, many, begins, positions, wanted[blocks == b]) for b in np.unique(blocks)]
                start, which, near, beside = (np.concatenate([f[i] for f in found] or [np.zeros(0, np.int64)]) for i in range(4))
                yield _matches(batch, row, n_words, bases, start, start + lengths[which], item_of[which], near,
                               item_of[beside], items)

    return index.mapInArrow(search, MATCH)


def _matches(batch, row, n_words, bases, start, end, item, near, near_item, items) -> pa.RecordBatch:
    """Matches of one segment as a row per document."""
    change = np.zeros(int(bases[-1] + n_words[-1] + NEAR_WORDS + 2), np.int32)
    np.add.at(change, start, 1)
    np.add.at(change, end, -1)
    covered = np.diff((np.cumsum(change) > 0).astype(np.int8), prepend=0)
    first, last = np.nonzero(covered == 1)[0], np.nonzero(covered == -1)[0]
    doc = np.searchsorted(bases, first, "right") - 1
    runs = pa.StructArray.from_arrays([pa.array(first - bases[doc]), pa.array(last - bases[doc])], ["start", "end"])

    def named(places: np.ndarray, numbers: np.ndarray) -> pa.ListArray:
        pairs = np.unique(np.stack([np.searchsorted(bases, places, "right") - 1, numbers], 1), axis=0)
        return list_column(pa.array([items[n] for n in pairs[:, 1]], pa.string()), np.bincount(pairs[:, 0], minlength=len(bases)))

    return pa.RecordBatch.from_arrays([
        batch.column("doc_ids")[row].values, batch.column("text_keys")[row].values, pa.array(n_words),
        list_column(runs, np.bincount(doc, minlength=len(bases))), named(start, item), named(near, near_item),
    ], names=["doc_id", "text_key", "n_words", "runs", "items", "near_items"])


def benchmark_matches(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document: its words, the words inside copied passages, and the items they come from.

    Columns: doc_id, text_key, n_words, n_hit, items (exact passages) and
    near_items (all words of a passage close together, in any order).
    """
    spark = docs.sparkSession
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), "text").where("text is not null")
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = chars // ITEM_BLOCK_CHARS + 1
    found = []
    for block in range(blocks):
        texts = [(r["item"], words(r["text"].encode())) for r in
                 items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect()]
        vocabulary = {word: n for n, word in enumerate(sorted({w for _, text in texts for w in text}))}
        passages = {(item, tuple(map(vocabulary.get, text[at:at + WINDOW_WORDS])))
                    for item, text in texts if text for at in range(max(1, len(text) - WINDOW_WORDS + 1))}
        index = build_index(docs, vocabulary, work_dir(spark, "passage-index"))
        frequency = np.zeros(len(vocabulary), np.int64)
        counts = index.select(F.explode(F.arrays_zip("terms", "counts")).alias("p")).groupBy("p.terms").agg(F.sum("p.counts").alias("n"))
        for row in counts.collect():  # at most one row per word of the block
            frequency[row["terms"]] = row["n"]
        found.append(find_passages(index, sorted(passages), frequency))
    united = reduce(DataFrame.unionByName, found).groupBy("doc_id", "text_key").agg(
        F.max("n_words").alias("n_words"),
        F.array_sort(F.flatten(F.collect_set("runs"))).alias("runs"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("near_items")))).alias("near_items"))
    hit = F.expr("""aggregate(runs, named_struct('reached', 0L, 'n', 0L),
        (a, r) -> named_struct('reached', greatest(a.reached, r.end),
                               'n', a.n + greatest(0L, r.end - greatest(a.reached, r.start))), a -> a.n)""")
    return united.select("doc_id", "text_key", "n_words", hit.alias("n_hit"), "items", "near_items")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark passage, with all their columns."""
    hit = benchmark_matches(docs, benchmark).where("n_hit > 0").select(
        F.col("doc_id").alias("_hit_id"), F.col("text_key").alias("_hit_key"))
    return docs.join(hit, docs["doc_id"].eqNullSafe(hit["_hit_id"])
                     & (F.xxhash64(F.coalesce(docs["text"], F.lit(""))) == hit["_hit_key"]), "left_anti")


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document is copied from benchmark items, and from which."""
    matches = benchmark_matches(table_scan(spark, folder, "documents"), table_scan(spark, folder, "benchmark"))
    return matches.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
        F.size("near_items").cast("long").alias("n_near_items"))
