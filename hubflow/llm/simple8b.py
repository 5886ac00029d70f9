"""Simple-8b coding of whole numbers in 64-bit words.

The top four bits of a word select how many values it packs and how wide each
is; every word takes as many values as fit.  Values of 2**60 and above do not
fit a word: an escape word holds their place in a list of plain values.  Values
are coded in blocks of ``BLOCK``, each starting with a new word, and the place
of each block's first word is kept, so that blocks can be decoded on their own
and all of them at once with array operations.
"""

from __future__ import annotations

import numpy as np

BLOCK = 1024
# Values per word and bits per value, by selector; the last selector is the escape.
COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1, 1])
WIDTHS = np.array([1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60, 60])
ESCAPE = len(COUNTS) - 1
LIMITS = (np.uint64(1) << WIDTHS[:-1].astype(np.uint64)).astype(np.uint64)
# The narrowest fitting selector of each small value.
CLASS_OF = np.searchsorted(LIMITS, np.arange(1 << 16, dtype=np.uint64), side="right").astype(np.int8)


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The words, the first word of each block, and the escaped values."""
    values = np.ascontiguousarray(values, np.uint64)
    n = len(values)
    if n == 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.uint32), np.zeros(0, np.uint64)
    blocks = -(-n // BLOCK)
    # Width classes by block; past a block's end everything fits.
    width = np.zeros((blocks, BLOCK + COUNTS[0]), np.int8)
    classes = np.zeros(blocks * BLOCK, np.int8)
    classes[:n] = np.searchsorted(LIMITS, values, side="right") if values.max() >= CLASS_OF.size else CLASS_OF[values]
    width[:, :BLOCK] = classes.reshape(blocks, BLOCK)
    widest = {1: width}  # the widest class among as many values from each place on
    for span in (2, 4, 8, 16, 32):
        half = widest[span // 2]
        widest[span] = np.maximum(half[:, :-(span // 2)], half[:, span // 2:])
    selector = np.full((blocks, BLOCK), ESCAPE, np.int8)
    for choice in range(ESCAPE - 1, -1, -1):
        count = int(COUNTS[choice])
        span = 1 << (count.bit_length() - 1)
        reach = np.maximum(widest[span][:, :BLOCK], widest[span][:, count - span:count - span + BLOCK])
        selector[reach <= choice] = choice
    selector = selector.ravel()[:n]
    # Walk all blocks at once, word by word.
    at = np.arange(0, n, BLOCK)
    end = np.minimum(at + BLOCK, n)
    first = np.zeros(n, bool)
    while len(at):
        first[at] = True
        at = at + COUNTS[selector[at]]
        at, end = at[at < end], end[at < end]
    starts = np.nonzero(first)[0]
    chosen = selector[starts].astype(np.int64)
    words = chosen.astype(np.uint64) << np.uint64(60)
    padded = np.zeros((blocks, BLOCK + COUNTS[0]), np.uint64)
    whole = n // BLOCK
    padded[:whole, :BLOCK] = values[:whole * BLOCK].reshape(whole, BLOCK)
    padded[whole:, :n - whole * BLOCK] = values[whole * BLOCK:]
    flat = padded.ravel()
    for choice in np.unique(chosen[chosen < ESCAPE]):
        rows = np.nonzero(chosen == choice)[0]
        begin = starts[rows] + starts[rows] // BLOCK * COUNTS[0]
        packed = flat[begin]
        for slot in range(1, COUNTS[choice]):
            packed |= flat[begin + slot] << np.uint64(slot * WIDTHS[choice])
        words[rows] |= packed
    escaped = chosen == ESCAPE
    words[escaped] |= np.arange(escaped.sum(), dtype=np.uint64)
    firsts = np.searchsorted(starts, np.arange(0, n, BLOCK)).astype(np.uint32)
    return words, firsts, values[starts[escaped]]


def decode(words: np.ndarray, blocks: np.ndarray, escaped: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` values that :func:`encode` packed."""
    values = np.zeros(n + COUNTS[0], np.uint64)
    selector = (words >> np.uint64(60)).astype(np.int64)
    packed = words & np.uint64((1 << 60) - 1)
    before = np.cumsum(COUNTS[selector]) - COUNTS[selector]
    block = np.repeat(np.arange(len(blocks)), np.diff(np.append(blocks.astype(np.int64), len(words))))
    starts = before - before[blocks][block] + block * BLOCK if len(words) else before
    ends = np.minimum((block + 1) * BLOCK, n)
    for choice in np.unique(selector):
        rows = np.nonzero(selector == choice)[0]
        if choice == ESCAPE:
            values[starts[rows]] = escaped[packed[rows].astype(np.int64)]
            continue
        mask = np.uint64((1 << int(WIDTHS[choice])) - 1)
        for slot in range(COUNTS[choice]):
            rows = rows[starts[rows] + slot < ends[rows]]
            values[starts[rows] + slot] = (packed[rows] >> np.uint64(slot * WIDTHS[choice])) & mask
    return values[:n]
