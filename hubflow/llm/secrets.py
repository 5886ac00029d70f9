"""Finding credentials: fixed patterns, and formats learned by grammar inference.

Credentials that the fixed patterns find label their own kind.  The strings of each
kind form a prefix tree whose states are merged where the way they go on does not
differ by more than chance allows (the ALERGIA test); the result is a probabilistic
automaton of the kind's format.  Every other string in the corpus that could be a
credential is then scored by its likelihood per character under these automata, and
counts if it fits as well as all but the worst of the labelled ones.

The automata are fitted on at most ``LABELLED`` credentials per kind, taken by a hash
of the string; all texts are searched whole.

Defined results: a null text is empty; positions are code points, the end exclusive;
each row is judged by its own text; without labelled credentials only the fixed
patterns apply.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hubflow.llm.batches import text_slices
from hubflow.session import work_dir
from hubflow.sources.tables import table_scan

LABELLED = 3_000
# Longer strings are not learned from; they are still found.
LONGEST_LABEL = 128
MERGE_ALPHA = 0.05
FIT_QUANTILE = 0.02

ASSIGN = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
ACCESS = re.compile("AKIA[A-Z0-9]+")
HEX = re.compile("(?<![0-9a-f])[0-9a-f]{32,}")
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])(?=[0-9+/_=-]*[A-Za-z])[A-Za-z0-9+/_=-]{16,}(?![A-Za-z0-9+/_=-])")
KINDS = ("assign", "access", "hex")
# Cheap linear-time patterns that every text with a match has.
SIGNS = ("(?i)(password|passwd|secret|token|api_?key)", "AKIA", "[0-9a-f]{32}", "[A-Za-z0-9+/_=-]{16}")

SYMBOLS = {c: "h" for c in "abcdef"} | {c: "l" for c in "ghijklmnopqrstuvwxyz"} | \
    {c: "U" for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"} | {c: "9" for c in "0123456789"}
FOUND = "doc_id bigint, found array<struct<kind:string,start:int,end:int>>"


def symbols(value: str) -> str:
    """A string by character classes; other characters stand for themselves."""
    return "".join(SYMBOLS.get(c, c) for c in value)


def fixed_spans(text: str, signs: tuple[bool, ...] = (True, True, True)) -> list[tuple[int, int, int, str]]:
    """(start, kind number, end, credential) of the fixed patterns, in order."""
    found = []
    if signs[0]:
        found += [(m.start(), 0, m.end(), m[1]) for m in ASSIGN.finditer(text) if len(m[1]) >= 8]
    if signs[1]:
        found += [(m.start(), 1, m.end(), m[0]) for m in ACCESS.finditer(text) if len(m[0]) >= 16]
    if signs[2]:
        found += [(m.start(), 2, m.end(), m[0]) for m in HEX.finditer(text)]
    return sorted(found)


class Automaton:
    """A probabilistic automaton, learned from strings by merging prefix-tree states."""

    def __init__(self, strings: list[str]):
        self.ends: list[int] = [0]
        self.passed: list[int] = [0]
        self.steps: list[dict[str, list[int]]] = [{}]  # symbol: [next state, count]
        for string in strings:
            state = 0
            self.passed[0] += 1
            for symbol in symbols(string):
                step = self.steps[state].get(symbol)
                if step is None:
                    step = self.steps[state][symbol] = [len(self.ends), 0]
                    self.ends.append(0)
                    self.passed.append(0)
                    self.steps.append({})
                step[1] += 1
                state = step[0]
                self.passed[state] += 1
            self.ends[state] += 1
        self._merge()

    def _differ(self, a: int, n: int, b: int, m: int) -> bool:
        """Whether two shares differ by more than the Hoeffding bound allows."""
        return abs(a / n - b / m) > math.sqrt(0.5 * math.log(2 / MERGE_ALPHA)) * (1 / math.sqrt(n) + 1 / math.sqrt(m))

    def _compatible(self, one: int, other: int) -> bool:
        pairs = [(one, other)]
        while pairs:
            a, b = pairs.pop()
            n, m = self.passed[a], self.passed[b]
            if self._differ(self.ends[a], n, self.ends[b], m):
                return False
            for symbol in self.steps[a].keys() | self.steps[b].keys():
                left, right = self.steps[a].get(symbol), self.steps[b].get(symbol)
                if self._differ(left[1] if left else 0, n, right[1] if right else 0, m):
                    return False
                if left and right:
                    pairs.append((left[0], right[0]))
        return True

    def _fold(self, kept: int, merged: int) -> None:
        """Add the counts of the tree below ``merged`` to ``kept``."""
        pairs = [(kept, merged)]
        while pairs:
            a, b = pairs.pop()
            self.ends[a] += self.ends[b]
            self.passed[a] += self.passed[b]
            for symbol, (to, count) in self.steps[b].items():
                step = self.steps[a].get(symbol)
                if step is None:
                    self.steps[a][symbol] = [to, count]
                else:
                    step[1] += count
                    pairs.append((step[0], to))

    def _merge(self) -> None:
        red, blue = [0], [(0, s) for s in sorted(self.steps[0])]
        while blue:
            parent, symbol = blue.pop(0)
            state = self.steps[parent][symbol][0]
            if state in red:
                continue
            same = next((r for r in red if self._compatible(r, state)), None)
            if same is None:
                red.append(state)
            else:
                self.steps[parent][symbol][0] = same
                self._fold(same, state)
            blue = [(r, s) for r in red for s in sorted(self.steps[r]) if self.steps[r][s][0] not in red]

    def fit(self, value: str) -> float:
        """Log-likelihood per character; minus infinity for a string the format does not allow."""
        state, total = 0, 0.0
        for symbol in symbols(value):
            step = self.steps[state].get(symbol)
            if step is None:
                return -math.inf
            total += math.log(step[1] / self.passed[state])
            state = step[0]
        return (total + math.log(self.ends[state] / self.passed[state])) / (len(value) + 1) if self.ends[state] else -math.inf


def _signs(part: pa.RecordBatch) -> Iterator[tuple[bool, ...]]:
    """Which kinds each text can hold."""
    return zip(*[pc.match_substring_regex(part.column("text"), sign).to_pylist() for sign in SIGNS])


def learn_formats(docs: DataFrame) -> list[tuple[Automaton, float]]:
    """An automaton for each kind of credential in the corpus, and the likelihood that fitting strings reach."""

    def labelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            rows = [{"kind": kind, "value": value} for text, signs in zip(part.column("text").to_pylist(), _signs(part)) if any(signs[:3])
                    for _, kind, _, value in fixed_spans(text, signs) if len(value) <= LONGEST_LABEL]
            if rows:
                yield pa.RecordBatch.from_pylist(rows)

    path = work_dir(docs.sparkSession, "credentials")
    # Written once, so that the texts are searched once for all kinds.
    (docs.select(F.coalesce("text", F.lit("")).alias("text")).mapInArrow(labelled, "kind bigint, value string").distinct()
     .write.parquet(path))
    chosen = docs.sparkSession.read.parquet(path).withColumn("place", F.xxhash64("value"))
    # Those with the smallest hashes: bounded, and the same in every run.
    formats = []
    for kind in range(len(KINDS)):
        values = [r["value"] for r in chosen.where(F.col("kind") == kind).orderBy("place", "value").limit(LABELLED).collect()]
        if values:
            automaton = Automaton(values)
            fits = sorted(automaton.fit(v) for v in values)
            formats.append((automaton, fits[int(len(fits) * FIT_QUANTILE)]))
    return formats


def find_secrets(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: doc_id and the spans of credentials (kind, start, end), in order.

    Strings that only fit a learned format have the kind "format".
    """
    formats = learn_formats(docs)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            rows = []
            for text, signs in zip(part.column("text").to_pylist(), _signs(part)):
                fixed = fixed_spans(text, signs) if any(signs[:3]) else []
                spans = [(start, number, end, KINDS[number]) for start, number, end, _ in fixed]
                for m in CANDIDATE.finditer(text) if signs[3] and formats else ():
                    if not any(s < m.end() and m.start() < e for s, _, e, _ in fixed) and \
                            any(automaton.fit(m[0]) >= least for automaton, least in formats):
                        spans.append((m.start(), len(KINDS), m.end(), "format"))
                rows.append([{"kind": name, "start": start, "end": end} for start, _, end, name in sorted(spans)])
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(rows, kind)], names=["doc_id", "found"])

    return texts.mapInArrow(search, FOUND)


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """The credentials in each document: counts, a digest of the fixed kinds' spans, and all spans."""
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    of = lambda name: F.filter("found", lambda s: s["kind"] == name)
    return find_secrets(table_scan(spark, folder, "documents")).select(
        "doc_id", *[F.size(of(name)).cast("long").alias(f"n_{name}") for name in KINDS],
        F.sha2(listed(F.filter("found", lambda s: s["kind"] != "format")), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))
