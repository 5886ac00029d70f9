"""Dictionary checks on model responses while they stream in.

A response arrives as numbered chunks.  Per response, the state keeps the end of
the text delivered so far (in chunk order) and any chunks that arrived before
their predecessors.  Every time the delivered text reaches another multiple of the
buffer size, and once more when the last chunk is in, the text so far is
checked for dictionary terms.  A check only scans the new text plus enough of
the old to catch a term split across chunks, so a response costs time linear
in its length.  When the chunks of a response stop arriving, its timeout reports
what was found so far; chunks that still come later continue the same response,
and ``latest_results`` keeps the report that saw the most of it.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from hubflow.functions.text import lower_term

CHUNK_SCHEMA = "record_id long, chunk_no int, text string, last boolean"
RESULT_SCHEMA = "record_id long, flagged boolean, term string, detected_at_char int, chunks int"
STATE_SCHEMA = "tail string, length int, pending string, next_no int, last_no int, checked int, term string, at int"
RESULT_COLUMNS = pd.Index([field.split()[0] for field in RESULT_SCHEMA.split(", ")])


def lower_chars(text: str) -> str:
    """Lower-case code point by code point, keeping the length (as the batch checks do)."""
    # Only a capital sigma depends on its neighbours: at the end of a word it would get its final form.
    return lower_term(text.replace("Σ", "σ"))


def first_ending_term(lowered: str, start: int, end: int, terms: Sequence[str]) -> tuple[str, int] | None:
    """(term, end) of the occurrence within [start, end) that ends first; ties by term."""
    best = None
    for term in terms:
        pos = lowered.find(term, start, end)
        if pos >= 0:
            hit = (pos + len(term), term)
            if best is None or hit < best:
                best = hit
    return None if best is None else (best[1], best[0])


def _checker(terms: Sequence[str], buffer_chars: int, timeout_ms: int):
    words = sorted({lower_term(t) for t in terms})
    longest = max((len(t) for t in words), default=1)

    def run(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        (record_id,) = key
        # ``tail`` is the lower-cased end of the ``length`` characters delivered.
        if state.exists:
            tail, length, pending_json, next_no, last_no, checked, term, at = state.get
            pending = {int(k): v for k, v in json.loads(pending_json).items()}
        else:
            tail, length, pending, next_no, last_no, checked, term, at = "", 0, {}, 0, -1, 0, None, None

        def check(point: int) -> str | None:
            # Nothing ended at or before ``checked``, so a hit must end after it.
            begin = length - len(tail)
            found = first_ending_term(tail, max(0, checked - longest + 1 - begin), point - begin, words)
            return None if found is None else found[0]

        for batch in () if state.hasTimedOut else batches:
            for no, text, last in zip(batch["chunk_no"], batch["text"], batch["last"]):
                if int(no) >= next_no:
                    pending[int(no)] = text or ""
                if last:
                    last_no = int(no)
        delivered = []
        while next_no in pending:
            delivered.append(pending.pop(next_no))
            next_no += 1
        piece = lower_chars("".join(delivered))
        tail, length = tail + piece, length + len(piece)
        while term is None and checked + buffer_chars <= length:
            point = checked + buffer_chars
            term = check(point)
            at = point if term is not None else None
            checked = point
        tail = tail[max(0, checked - longest + 1 - (length - len(tail))):]

        done = 0 <= last_no < next_no
        if done:
            state.remove()
        else:
            state.update((tail, length, json.dumps(pending), next_no, last_no, checked, term, at))
            if not state.hasTimedOut:
                state.setTimeoutDuration(timeout_ms)
        if done or state.hasTimedOut:
            if term is None and checked < length:
                term = check(length)
                at = length if term is not None else None
            # A frame of plain objects is one block; a block per type would take far longer to build for each response.
            row = [record_id, term is not None, term, at, next_no]
            yield pd.DataFrame(np.array([row], dtype=object), columns=RESULT_COLUMNS)

    return run


def moderate_chunk_stream(chunks: DataFrame, terms: Sequence[str], buffer_chars: int = 50,
                          timeout_ms: int = 10 * 60 * 1000) -> DataFrame:
    """A result row per response: flagged, the first term to finish, and the check point that saw it.

    A response that paused for longer than the timeout has a row for each pause
    as well; ``latest_results`` reduces them to one.

    ``chunks`` (record_id, chunk_no, text, last) may be a stream or a batch;
    chunks of one response may come in any order and across micro-batches.
    Timeouts are processing-time; for runs that end when the input is drained
    (``availableNow``), turn off ``spark.sql.streaming.noDataMicroBatches.enabled``
    or the query keeps scheduling empty batches to look for timeouts.
    """
    return chunks.groupBy("record_id").applyInPandasWithState(
        _checker(list(terms), buffer_chars, timeout_ms), RESULT_SCHEMA, STATE_SCHEMA, "append",
        GroupStateTimeout.ProcessingTimeTimeout)


def latest_results(results: DataFrame) -> DataFrame:
    """One row per response: the one made after most of its chunks."""
    found = F.max_by(F.struct("flagged", "term", "detected_at_char"), "chunks")
    return results.groupBy("record_id").agg(found.alias("found")).select("record_id", "found.*")
