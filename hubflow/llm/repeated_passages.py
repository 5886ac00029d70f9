"""Removing passages that repeat across documents: a depth-limited radix sort of suffixes.

Two documents share a passage of ``LENGTH`` bytes exactly where two of their
suffixes agree in the first ``LENGTH`` bytes, so suffixes are only ordered to
that depth.  The most significant digit of a suffix is the ``GRAM``-byte string
with the smallest hash within its first ``LENGTH`` bytes: equal suffixes have the
same one, and neighbouring suffixes mostly share theirs, so that one entry stands
for a run of about 16 suffixes.

1. First pass: runs are grouped by their digit; digits that occur in one document
   only are dropped, which leaves a small part of the corpus.
2. Second pass: the bytes of the remaining runs are dealt by the digit, ordered in
   full, and the members of each equal group learn whether a document with a
   smaller id holds the same string.

Texts are packed into chunks of a few megabytes in a table bucketed by chunk, so
that results return to them without moving texts again.  A chunk sends each
distinct run once: a passage that a third of all documents share costs one entry
per chunk, not per document.

Defined results: a null text is empty; documents without an id count as the last
ones; rows with equal ids take nothing from each other.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hubflow.llm.batches import byte_texts, text_slices
from hubflow.session import work_dir
from hubflow.sources.tables import table_scan

LENGTH = 50
GRAM = 20
# Bytes of text for each group of digits that one task orders.
BUCKET_BYTES = 16_000_000
TILE = 1 << 15
LAST = np.iinfo(np.int64).max

M1, M2, M3 = (np.uint64(m) for m in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9))
CHUNK = "chunk bigint, doc_ids binary, lengths binary, data binary"
DOCUMENT = "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string"


def _mixed(parts: list[np.ndarray]) -> np.ndarray:
    """A 64-bit hash of 8-byte parts."""
    value = parts[0] * M1
    for part in parts[1:]:
        value ^= value >> np.uint64(31)
        value += part
        value *= M2
    value ^= value >> np.uint64(29)
    value *= M3
    return value


def _loads(data: np.ndarray) -> np.ndarray:
    """The 8 bytes from each place on, as numbers."""
    return np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))


class Chunk:
    """The suffix runs of a chunk of documents."""

    def __init__(self, doc_ids: bytes, lengths: bytes, data: bytes):
        self.doc_ids, self.lengths = np.frombuffer(doc_ids, "<i8"), np.frombuffer(lengths, "<i8")
        self.size = len(data)
        self.data = np.frombuffer(data + bytes(2 * LENGTH), np.uint8)
        self.ends = np.cumsum(self.lengths)
        loads, n = _loads(self.data), self.size
        order = np.empty(n + LENGTH, np.uint64)
        order[n:] = np.iinfo(np.uint64).max
        for at in range(0, n, TILE):
            to = min(at + TILE, n)
            order[at:to] = _mixed([loads[at + o:to + o] for o in (0, 8, GRAM - 8)])
        order &= np.uint64(0xFFFFFFFF00000000)
        order |= np.arange(len(order), dtype=np.uint64)
        span = 1
        while span * 2 <= LENGTH - GRAM + 1:
            order = np.minimum(order[:-span], order[span:])
            span *= 2
        rest = LENGTH - GRAM + 1 - span
        order = np.minimum(order[:n], order[rest:rest + n])
        anchor = (order & np.uint64(0xFFFFFFFF)).astype(np.int64)
        # A suffix of fewer than LENGTH bytes is not compared.
        short = np.zeros(n + 1, np.int32)
        np.add.at(short, np.maximum(self.ends - LENGTH + 1, self.ends - self.lengths), 1)
        np.add.at(short, self.ends, -1)
        anchor[np.cumsum(short[:n]) > 0] = -1
        starts = np.nonzero(np.diff(anchor, prepend=-2))[0]
        counts = np.diff(np.append(starts, n))
        whole = anchor[starts] >= 0
        self.starts, self.counts = starts[whole], counts[whole]
        at = anchor[self.starts]
        self.digits = _mixed([loads[at + GRAM - 8], loads[at + 8], loads[at]])
        self.distinct, self.which = np.unique(self.digits, return_inverse=True)
        self.doc = np.searchsorted(self.ends, self.starts, "right")

    def bucketed(self, digits: np.ndarray, buckets: int) -> Iterator[tuple[int, slice]]:
        """Where each bucket's part of the sorted ``digits`` lies."""
        bucket = bucket_of(digits, buckets)
        cuts = np.nonzero(np.diff(bucket, prepend=-1, append=-1))[0]
        for begin, end in zip(cuts, cuts[1:]):
            yield int(bucket[begin]), slice(begin, end)

    def shared_digits(self) -> np.ndarray:
        """Whether each distinct digit occurs in several of the chunk's documents."""
        low, high = np.full(len(self.distinct), LAST), np.full(len(self.distinct), -1)
        np.minimum.at(low, self.which, self.doc)
        np.maximum.at(high, self.which, self.doc)
        return low < high

    def select(self, repeated: np.ndarray) -> None:
        """Keep the runs with a repeated digit, and find the distinct ones among them."""
        kept = np.nonzero(repeated[self.which])[0]
        loads = _loads(self.data)
        first, last = self.starts[kept], self.starts[kept] + self.counts[kept] + LENGTH - 9
        # Loads past a run's end repeat its last eight bytes.
        content = _mixed([*(loads[np.minimum(first + o, last)] for o in range(0, 2 * LENGTH - GRAM, 8)),
                          self.counts[kept].astype(np.uint64)])
        ids = self.doc_ids[self.doc[kept]]
        order = np.lexsort((ids, content, self.digits[kept]))
        content, kept, ids = content[order], kept[order], ids[order]
        new = np.append(True, (content[1:] != content[:-1]) | (self.digits[kept][1:] != self.digits[kept][:-1]))[:len(kept)]
        self.runs, self.run_ids, self.sent = kept, ids, np.nonzero(new)[0]
        self.group = np.cumsum(new) - 1


def bucket_of(digits: np.ndarray, buckets: int) -> np.ndarray:
    return ((digits >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)


def pack_chunks(docs: DataFrame) -> DataFrame:
    """Write the texts as a table of chunks, bucketed by chunk."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk = TaskContext.get().partitionId() << 32
        for part in text_slices(batches):
            texts = byte_texts(part)
            row = {"chunk": chunk, "doc_ids": np.array(part.column("doc_id").fill_null(LAST), "<i8").tobytes(),
                   "lengths": np.array([len(t) for t in texts], "<i8").tobytes(), "data": b"".join(texts)}
            yield pa.RecordBatch.from_pylist([row])
            chunk += 1

    spark = docs.sparkSession
    name = f"text_chunks_{uuid.uuid4().hex}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(pack, CHUNK)
     .write.bucketBy(buckets, "chunk").option("path", work_dir(spark, "text-chunks")).saveAsTable(name))
    return spark.table(name)


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, Chunk]]:
    for batch in batches:
        for at in range(batch.num_rows):
            row = batch.slice(at, 1).to_pylist()[0]
            yield row, Chunk(row["doc_ids"], row["lengths"], row["data"])


def _joined(parts: list[dict] | None, kind: str) -> np.ndarray:
    """What the buckets answered to a chunk, in the order of its digits."""
    return np.concatenate([np.frombuffer(p["answer"], kind) for p in sorted(parts or [], key=lambda p: p["bucket"])] or [np.zeros(0, kind)])


def repeated_digits(chunks: DataFrame, buckets: int) -> DataFrame:
    """First pass: per chunk, which of its digits occur in several documents."""

    def digits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, chunk in _chunks(batches):
            low, shared = chunk.distinct.astype("<u4"), chunk.shared_digits()
            rows = [{"bucket": bucket, "chunk": row["chunk"], "digits": low[part].tobytes(), "shared": np.packbits(shared[part]).tobytes()}
                    for bucket, part in chunk.bucketed(chunk.distinct, buckets)]
            if rows:
                yield pa.RecordBatch.from_pylist(rows)

    def count(table: pa.Table) -> pa.Table:
        found = [np.frombuffer(d, "<u4") for d in table["digits"].to_pylist()]
        shared = [np.unpackbits(np.frombuffer(s, np.uint8), count=len(d)) for s, d in zip(table["shared"].to_pylist(), found)]
        digits, repeated = np.concatenate(found), np.concatenate(shared)
        order = np.argsort(digits)
        same = np.nonzero(digits[order][1:] == digits[order][:-1])[0]
        repeated[order[same]] = repeated[order[same + 1]] = 1
        ends = np.cumsum([len(d) for d in found])
        return pa.table({"chunk": table["chunk"], "bucket": table["bucket"],
                         "answer": pa.array([repeated[e - len(d):e].tobytes() for e, d in zip(ends, found)], pa.binary())})

    return (chunks.mapInArrow(digits, "bucket bigint, chunk bigint, digits binary, shared binary")
            .groupBy("bucket").applyInArrow(count, "chunk bigint, bucket bigint, answer binary"))


def earlier_strings(chunks: DataFrame, buckets: int) -> DataFrame:
    """Second pass: per distinct run of a chunk, a bit for each suffix that an earlier document holds."""

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, chunk in _chunks(batches):
            chunk.select(_joined(row["repeated"], "u1") > 0)
            sent = chunk.runs[chunk.sent]
            sizes = chunk.counts[sent] + LENGTH - 1
            places = np.repeat(chunk.starts[sent] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
            data, ends = chunk.data[places], np.append(0, np.cumsum(sizes))
            ids = chunk.run_ids[chunk.sent].astype("<i8")
            rows = [{"bucket": bucket, "chunk": row["chunk"], "data": data[ends[part.start]:ends[part.stop]].tobytes(),
                     "sizes": sizes[part].astype(np.uint8).tobytes(), "ids": ids[part].tobytes()}
                    for bucket, part in chunk.bucketed(chunk.digits[sent], buckets)]
            if rows:
                yield pa.RecordBatch.from_pylist(rows)

    def order(table: pa.Table) -> pa.Table:
        found = [np.frombuffer(s, np.uint8) for s in table["sizes"].to_pylist()]
        sizes = np.concatenate(found).astype(np.int64)
        ids = np.frombuffer(b"".join(table["ids"].to_pylist()), "<i8")
        loads = _loads(np.frombuffer(b"".join(table["data"].to_pylist()) + bytes(8), np.uint8))
        counts = sizes - LENGTH + 1
        slot = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        places = np.repeat(np.cumsum(sizes) - sizes, counts) + slot
        offsets = [*range(0, LENGTH - 8, 8), LENGTH - 8]
        suffix = np.argsort(_mixed([loads[places + o] for o in offsets]))
        sorted_places = places[suffix]
        new = np.ones(len(suffix), bool)
        new[1:] = False
        for offset in offsets:  # equal in all bytes, not only by hash
            part = loads[sorted_places + offset]
            new[1:] |= part[1:] != part[:-1]
        owner = np.repeat(ids, counts)[suffix]
        smallest = np.minimum.reduceat(owner, np.nonzero(new)[0])[np.cumsum(new) - 1]
        earlier = np.zeros(len(suffix), np.uint32)
        earlier[suffix] = smallest < owner
        bits = np.add.reduceat(earlier << slot.astype(np.uint32), np.cumsum(counts) - counts).astype("<u4")
        ends = np.cumsum([len(s) for s in found])
        return pa.table({"chunk": table["chunk"], "bucket": table["bucket"],
                         "answer": pa.array([bits[e - len(s):e].tobytes() for e, s in zip(ends, found)], pa.binary())})

    return (chunks.mapInArrow(runs, "bucket bigint, chunk bigint, data binary, sizes binary, ids binary")
            .groupBy("bucket").applyInArrow(order, "chunk bigint, bucket bigint, answer binary"))


def _with_answers(chunks: DataFrame, answers: DataFrame, name: str) -> DataFrame:
    """Return each chunk the answers of all buckets."""
    path = work_dir(chunks.sparkSession, f"passages-{name}")
    answers.write.parquet(path)
    stored = chunks.sparkSession.read.schema(answers.schema).parquet(path)
    return chunks.join(stored.groupBy("chunk").agg(F.collect_list(F.struct("bucket", "answer")).alias(name)), "chunk", "left")


def remove_repeats(docs: DataFrame, with_text: bool = False) -> DataFrame:
    """Cut from each document the bytes inside strings that also start in an earlier document.

    Returns doc_id, n_bytes, n_removed, n_spans (removed runs), kept_sha256 and,
    if asked for, the remaining bytes as ``kept``.
    """
    chunks = pack_chunks(docs)
    size = chunks.agg(F.sum(F.octet_length("data"))).first()[0] or 0
    buckets = size // BUCKET_BYTES + 1
    chunks = _with_answers(chunks, repeated_digits(chunks, buckets), "repeated")
    chunks = _with_answers(chunks, earlier_strings(chunks, buckets), "earlier")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, chunk in _chunks(batches):
            chunk.select(_joined(row["repeated"], "u1") > 0)
            bits = _joined(row["earlier"], "<u4")[chunk.group]
            # Of equal runs in a chunk the earliest was sent: for the others it is an earlier document.
            bits[chunk.run_ids > chunk.run_ids[chunk.sent][chunk.group]] = 0xFFFFFFFF
            counts = chunk.counts[chunk.runs]
            slot = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
            found = np.repeat(bits, counts) >> slot.astype(np.uint32) & np.uint32(1)
            places = (np.repeat(chunk.starts[chunk.runs], counts) + slot)[found > 0]
            change = np.zeros(chunk.size + 1, np.int32)
            change[places] += 1
            np.add.at(change, places + LENGTH, -1)
            removed = np.cumsum(change[:-1]) > 0
            rows = []
            for doc_id, end, length in zip(chunk.doc_ids.tolist(), chunk.ends.tolist(), chunk.lengths.tolist()):
                gone = removed[end - length:end]
                kept = chunk.data[end - length:end][~gone].tobytes()
                rows.append({"doc_id": None if doc_id == LAST else doc_id, "n_bytes": length, "n_removed": length - len(kept),
                             "n_spans": int(np.count_nonzero(gone[1:] & ~gone[:-1]) + gone[:1].sum()),
                             "kept_sha256": hashlib.sha256(kept).hexdigest(), "kept": kept})
            yield pa.RecordBatch.from_pylist(rows).select([*COLUMNS, "kept"] if with_text else COLUMNS)

    return chunks.mapInArrow(cut, DOCUMENT + ", kept binary" * with_text)


COLUMNS = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"]


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the passages that earlier documents hold."""
    return remove_repeats(table_scan(spark, folder, "documents"))
