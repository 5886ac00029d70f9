"""Writing documents as token-id files and reading them back.

Documents are ordered by id, encoded, and written as shards of bounded size.  A
shard is a sequence of self-contained segments of about a million ids, each
coded with :mod:`hubflow.llm.simple8b`.  A task that is run again writes a file
of its own; only the files named in the manifest, which Spark commits as a whole,
belong to the corpus.

Layout of a segment: five little-endian 64-bit numbers (documents, ids, blocks,
words, escaped ids), then document ids (int64), whether each id is known (bytes),
ids per document (int64), first word of each block (uint32), escaped ids and
words (uint64).

Defined results: a null text is empty and takes the end id alone; documents
without an id come first; rows with equal ids are ordered by a hash of their texts;
no documents give no files and no rows.
"""

from __future__ import annotations

import os
import re
import uuid
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from hubflow.llm import simple8b
from hubflow.llm.batches import text_slices
from hubflow.session import work_dir
from hubflow.sources.tables import table_scan

END_ID = 0
SEGMENT_IDS = 1_000_000
SHARD_CHARS = 64_000_000
# Encoded pieces that a task remembers at a time, in about 100 MB.
KNOWN_WORDS = 400_000

MANIFEST = "path string, shard bigint, part bigint, offset bigint, size bigint, n_docs bigint, n_ids bigint"
DOCUMENT = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"

# Kinds of characters.  Code points beyond the table are of the first kind.
OTHER, LETTER, MARK, SPACE, NEWLINE, WHITE = range(6)


def character_kind(char: str) -> int:
    if char in " \n":
        return SPACE if char == " " else NEWLINE
    if char.isspace():
        return WHITE
    if char.isalpha() and char < "\u0250":
        return LETTER
    return MARK if char.isascii() and not char.isdigit() else OTHER


KINDS = np.array([*(character_kind(chr(code)) for code in range(0x3001)), OTHER], np.uint8)
LETTERS = [chr(code) for code in np.flatnonzero(KINDS == LETTER)]
WORD = re.compile(f" ?[{''.join(LETTERS)}]+")
# Whether a piece begins between two characters of these kinds.
BEGINS = np.zeros((6, 6), bool)
BEGINS[[OTHER, LETTER, MARK], SPACE] = True
BEGINS_IN_WORDS = BEGINS.copy()
BEGINS_IN_WORDS[LETTER, [MARK, NEWLINE]] = True


class WordEncoder:
    """Encodes texts piece by piece, each distinct piece once.

    Byte-level BPE never joins characters across the start of a word that
    follows a space, across the end of a word's letters, or after a single line
    break, so the ids of a text are those of its pieces in a row.  White space in a
    row is one piece with the word after it, because its parts depend on each other.
    """

    def __init__(self, path: str):
        # Spark runs as many tasks as there are cores; threads of the library's own would only compete with them.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        # Some tokenizers put a space before every text, which the parts of a word must not get.
        whole, letter, mark = self._encode(["a.", "a", "."])
        self.in_words = whole == letter + mark
        # With nothing but byte-level splitting before the model, a word of letters can go to the model at once.
        self.plain = self.in_words and self.tokenizer.normalizer is None and isinstance(self.tokenizer.pre_tokenizer, ByteLevel)
        spelled = ByteLevel(add_prefix_space=False, use_regex=False)
        self.spelling = str.maketrans({char: spelled.pre_tokenize_str(char)[0][0] for char in [" ", *LETTERS]})
        self.known: dict[bytes, bytes] = {}

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [array("I", e.ids).tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_pieces(self, pieces: list[str]) -> list[bytes]:
        """The ids of pieces; words of letters skip the steps before the model where these change nothing but the spelling."""
        if not self.plain:
            return self._encode(pieces)
        tokenize, word, spelling = self.tokenizer.model.tokenize, WORD.fullmatch, self.spelling
        found = [array("I", [token.id for token in tokenize(piece.translate(spelling))]).tobytes() if word(piece) else None for piece in pieces]
        others = [i for i, ids in enumerate(found) if ids is None]
        for i, ids in zip(others, self._encode([pieces[i] for i in others])):
            found[i] = ids
        return found

    def _pieces(self, codes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Where the pieces of the texts that begin at ``starts`` begin."""
        kinds = KINDS[np.minimum(codes, len(KINDS) - 1)]
        begins = np.zeros(len(codes) + 1, bool)
        begins[1:-1] = (BEGINS_IN_WORDS if self.in_words else BEGINS).ravel()[kinds[:-1] * np.uint8(6) + kinds[1:]]
        if self.in_words:
            breaks = np.flatnonzero((kinds[1:-1] == NEWLINE) & (kinds[2:] == LETTER) & (kinds[:-2] < SPACE))
            begins[breaks + 2] = True
        begins[starts] = True
        return np.flatnonzero(begins[:-1])

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as unsigned 32-bit numbers."""
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        # Added tokens are found before a text is split, so they may lie across pieces.
        whole = [i for i, text in enumerate(texts) if any(token in text for token in self.added)]
        cut = list(texts)
        for i in whole:
            cut[i] = ""
        data = "".join(cut).encode("utf-32-le")
        starts = np.cumsum([0, *map(len, cut)])
        at = self._pieces(np.frombuffer(data, "<u4"), starts)
        offsets = pa.py_buffer(np.append(at, starts[-1]) * 4)
        pieces = pa.Array.from_buffers(pa.large_binary(), len(at), [None, offsets, pa.py_buffer(data)]).dictionary_encode()
        distinct = pieces.dictionary.to_pylist()
        coded = list(map(self.known.get, distinct))
        new = [i for i, ids in enumerate(coded) if ids is None]
        for i, ids in zip(new, self._encode_pieces([distinct[i].decode("utf-32-le") for i in new])):
            coded[i] = self.known[distinct[i]] = ids

        # The ids of all pieces in a row, taken from those of the distinct ones.
        which = pieces.indices.to_numpy()
        sizes = np.fromiter(map(len, coded), np.int64, len(coded)) // 4
        counts = sizes[which]
        ends = np.append(0, np.cumsum(counts))
        places = np.repeat((np.cumsum(sizes) - sizes)[which] - ends[:-1], counts) + np.arange(ends[-1])
        ids = np.frombuffer(b"".join(coded), np.uint32)[places].tobytes()
        bounds = (ends[np.searchsorted(at, starts)] * 4).tolist()
        found = [ids[begin:end] for begin, end in zip(bounds, bounds[1:])]
        for i, own in zip(whole, self._encode([texts[i] for i in whole])):
            found[i] = own
        return found


def pack_segment(doc_ids: pa.Array, ids: list[bytes]) -> tuple[bytes, int]:
    """A segment's bytes and its number of ids."""
    lengths = np.array([len(i) // 4 for i in ids], "<i8")
    words, blocks, escaped = simple8b.encode(np.frombuffer(b"".join(ids), "<u4"))
    known = np.array(doc_ids.is_valid(), np.uint8)
    sizes = np.array([len(ids), lengths.sum(), len(blocks), len(words), len(escaped)], "<i8")
    parts = [sizes, np.array(doc_ids.fill_null(0), "<i8"), known, lengths, blocks.astype("<u4"),
             escaped.astype("<u8"), words.astype("<u8")]
    return b"".join(p.tobytes() for p in parts), int(lengths.sum())


def unpack_segment(data: bytes) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """A segment's document ids, ids per document, and all ids in a row."""
    docs, n, blocks, words, escaped = np.frombuffer(data, "<i8", 5)
    parts, at = [], 40
    for kind, count in (("<i8", docs), ("u1", docs), ("<i8", docs), ("<u4", blocks), ("<u8", escaped), ("<u8", words)):
        parts.append(np.frombuffer(data, kind, count, at))
        at += parts[-1].nbytes
    ids = simple8b.decode(parts[5], parts[3], parts[4], int(n))
    return pa.array(parts[0], pa.int64(), mask=parts[1] == 0), parts[2], ids.astype("<u4")


def write_tokens(docs: DataFrame, tokenizer_file: str, path: str) -> DataFrame:
    """Write the ids of ``docs`` in order of ``doc_id`` under ``path``; returns the manifest of segments."""
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    chars = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    shards = max(spark.sparkContext.defaultParallelism, chars // SHARD_CHARS + 1)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId()
        encoder = WordEncoder(tokenizer_file)
        store, folder = fs.FileSystem.from_uri(path)
        name = f"ids-{shard:06d}-{uuid.uuid4().hex}.s8b"
        rows, at, end = [], 0, array("I", [END_ID]).tobytes()
        store.create_dir(folder, recursive=True)
        with store.open_output_stream(f"{folder}/{name}", compression=None) as out:
            for part in text_slices(batches, limit=3 * SEGMENT_IDS):
                ids = [i + end for i in encoder.encode(part.column("text").to_pylist())]
                data, n = pack_segment(part.column("doc_id"), ids)
                out.write(data)
                rows.append({"path": f"{path}/{name}", "shard": shard, "part": len(rows), "offset": at,
                             "size": len(data), "n_docs": len(ids), "n_ids": n})
                at += len(data)
        if rows:
            yield pa.RecordBatch.from_pylist(rows)

    # Spark samples the keys of a range partitioning on the driver, so they must be short.
    order = [F.col("doc_id").asc_nulls_first(), F.xxhash64("text")]
    (texts.repartitionByRange(shards, *order).sortWithinPartitions(*order)
     .mapInArrow(write, MANIFEST).write.parquet(f"{path}/manifest"))
    return spark.read.schema(MANIFEST).parquet(f"{path}/manifest")


def read_tokens(manifest: DataFrame) -> DataFrame:
    """Per document of the files: where its ids start in the corpus, how many they are, and their CRC-32."""
    shards = manifest.groupBy("shard").agg(F.sum("n_ids").alias("shard_ids"))
    before = F.sum("shard_ids").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    inside = F.sum("n_ids").over(Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    segments = (manifest.withColumn("inside", F.coalesce(inside, F.lit(0)))
                .join(shards.select("shard", F.coalesce(before, F.lit(0)).alias("before")), "shard")
                .select("path", "offset", "size", (F.col("before") + F.col("inside")).alias("start")))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                store, file = fs.FileSystem.from_uri(row["path"])
                with store.open_input_file(file) as source:
                    doc_ids, lengths, ids = unpack_segment(source.read_at(row["size"], row["offset"]))
                ends = np.cumsum(lengths)
                sums = [zlib.crc32(ids[end - length:end]) for end, length in zip(ends, lengths)]
                yield pa.RecordBatch.from_arrays(
                    [doc_ids, pa.array(row["start"] + ends - lengths), pa.array(lengths), pa.array(sums, pa.int64())],
                    names=["doc_id", "start", "n_tokens", "ids_crc32"])

    tasks = manifest.sparkSession.sparkContext.defaultParallelism * 4
    return segments.repartition(tasks, "path", "offset").mapInArrow(read, DOCUMENT)


def tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Encode all documents, write them as token-id files, and report each document as read back."""
    manifest = write_tokens(table_scan(spark, folder, "documents"), tokenizer_path(), work_dir(spark, "token-ids"))
    return read_tokens(manifest)
