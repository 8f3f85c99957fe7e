"""Words of many texts at once, as arrays.

A word is a longest run of characters other than the ASCII white space
0x20 and 0x09 to 0x0D.  Texts arrive as Arrow columns; their words and word
windows are hashed to 64 bits with array operations, so no Python object is
made for a word.  Equal words have equal hashes in every process.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLICE_BYTES = 1 << 21
#: For work that holds many arrays with an element for each word.
SHORT_SLICE_BYTES = 1 << 19
BLOCK_BYTES = 1 << 18

WORD_BYTES = np.ones(256, bool)
WORD_BYTES[[0x20, *range(0x09, 0x0E)]] = False
#: For words without punctuation: ASCII letters and digits, and all other characters from U+0080 on.
LETTER_BYTES = np.array([b >= 0x80 or chr(b).isalnum() for b in range(256)])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64))
_FOLDED_VALUE = _BYTE_VALUE.copy()
_FOLDED_VALUE[65:91] = _BYTE_VALUE[97:123]
_BASE = 0x9E3779B97F4A7C15
_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 to n of the hash base and of its inverse modulo 2**64."""
    global _powers
    if len(_powers[0]) <= n:
        tables = []
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            table = np.full(max(n + 1, BLOCK_BYTES + 1), base, np.uint64)
            table[0] = 1
            tables.append(np.cumprod(table, dtype=np.uint64))
        _powers = tuple(tables)
    return _powers


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of ``values[start:end]`` for each pair of bounds.

    Prefix sums of a polynomial make the cost independent of range lengths.
    """
    power, inverse = _power_tables(len(values))
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * power[: len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


class Words(NamedTuple):
    """Words of a column of texts, in order.

    ``data`` holds the texts' bytes; word i is ``data[start[i]:end[i]]``.
    Row r owns the words from ``first[r]`` up to ``first[r + 1]``.
    """

    data: np.ndarray
    text_start: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def row(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def hashes(self, fold_case: bool = False) -> np.ndarray:
        """A hash for each word; with ``fold_case``, A-Z count as a-z."""
        values = _FOLDED_VALUE if fold_case else _BYTE_VALUE
        out, at = np.empty(len(self.start), np.uint64), 0
        while at < len(out):
            low = self.start[at]
            to = max(at + 1, int(np.searchsorted(self.end, low + BLOCK_BYTES, side="right")))
            block = values[self.data[low : self.end[to - 1]]]
            out[at:to] = range_hashes(block, self.start[at:to] - low, self.end[at:to] - low)
            at = to
        return out

    def window_starts(self, size: int) -> np.ndarray:
        """Indices of the words that open a window of ``size`` words within their row."""
        left = np.repeat(self.first[1:], self.counts) - np.arange(len(self.start))
        return np.flatnonzero(left >= size)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in one array, and where each begins and the last ends; NULL is empty."""
    column = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    if not len(column) or data is None or not data.size:
        return np.empty(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def split_words(texts: pa.Array, word_bytes: np.ndarray = WORD_BYTES) -> Words:
    """Find the words of every text; a NULL text has none."""
    data, bounds = text_bytes(texts)
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = word_bytes[data]
    joined = np.zeros(len(data) + 1, bool)
    joined[1:] = inside[1:] & inside[:-1]
    joined[bounds] = False
    start = np.flatnonzero(inside & ~joined)
    end = np.flatnonzero(inside[:-1] & ~joined[1:]) + 1
    return Words(data, bounds, start, end, np.searchsorted(start, bounds))


def text_slices(batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of each piece hold at most ``limit`` bytes, or are one text.

    This bounds the memory that array operations take, whatever the mix of
    short and very long texts in a batch.
    """
    for batch in batches:
        sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        at = 0
        while at < batch.num_rows:
            before = sizes[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(sizes, before + limit, side="right")))
            yield batch.slice(at, to - at)
            at = to


def word_counts(docs: DataFrame, group: Column, fold_case: bool = True, word_bytes: np.ndarray = WORD_BYTES, once: bool = False) -> DataFrame:
    """How often each word occurs in the texts of each group, as (group, word, n); with ``once``, in how many of them.

    ``word`` is the word's hash as a signed 64-bit integer; ``group`` is a
    string column.  Repeats are added up before rows are exchanged.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, limit=2 * SLICE_BYTES):
            words = split_words(batch.column("text"), word_bytes)
            hashes, row = words.hashes(fold_case), words.row
            if once:
                _, kept = np.unique(mix(hashes + mix(row.astype(np.uint64))), return_index=True)
                hashes, row = hashes[kept], row[kept]
            groups = batch.column("group").dictionary_encode()
            codes = pc.fill_null(groups.indices, -1).to_numpy()
            for code in np.unique(codes):
                own, n = np.unique(hashes[(codes == code)[row]], return_counts=True)
                name = groups.dictionary[int(code)].as_py() if code >= 0 else None
                yield pa.RecordBatch.from_arrays([pa.array([name] * len(own), pa.string()), pa.array(own.view(np.int64)), pa.array(n)], ["group", "word", "n"])

    rows = docs.select(group.cast("string").alias("group"), "text").mapInArrow(run, "group string, word long, n long")
    return rows.groupBy("group", "word").agg(F.sum("n").alias("n"))


def most_frequent(counts: DataFrame, limit: int) -> Column:
    """A condition on ``n`` that holds for the most frequent rows of ``counts``, at most ``limit`` of them.

    Rows with nearly equal counts are taken together or not at all.
    """
    size = F.floor(16 * F.log2("n"))
    by_size = counts.groupBy(size.alias("size")).count().orderBy(F.desc("size")).toArrow().to_pandas()
    fitting = by_size["size"][by_size["count"].cumsum() <= limit]
    return size >= int(fitting.iloc[-1]) if len(fitting) else F.lit(False)


def shingles(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct shingles of each text, sorted, and where each text's begin and end.

    Letters A-Z count as a-z.  A text with fewer than ``size`` words has its
    whole sequence as its one shingle, and one without words has none.
    """
    words = split_words(texts)
    hashes = words.hashes(fold_case=True)
    starts = words.window_starts(size)
    ends = starts + size
    short = np.flatnonzero((words.counts > 0) & (words.counts < size))
    starts, ends = np.append(starts, words.first[short]), np.append(ends, words.first[short + 1])
    order = np.argsort(starts, kind="stable")
    starts, ends = starts[order], ends[order]
    value = range_hashes(hashes, starts, ends)
    row = words.row[starts]
    order = np.lexsort((value, row))
    value, row = value[order], row[order]
    new = np.ones(len(value), bool)
    new[1:] = (value[1:] != value[:-1]) | (row[1:] != row[:-1])
    value, row = value[new], row[new]
    return value, np.searchsorted(row, np.arange(len(texts) + 1))
