"""Remove passages that recur anywhere in a corpus.

A window of consecutive words recurs if the same words also start at another
place, in any document.  Windows are found in three steps:

1. Phrases about half as long as a window are picked by their content, so
   that equal windows pick the same phrase.  The phrases that occur twice or
   more are confirmed by counting.
2. Documents are dealt into shards.  Each shard compiles its confirmed phrases
   into an Aho-Corasick automaton over words and streams its documents through
   it.  Every window around an occurrence is a candidate, and candidates are
   counted over all shards.
3. Each shard removes the words that candidates found twice or more cover.

A shard only gets the phrases and windows that it holds, so the work grows in
proportion to the corpus.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.llm.storage import stored
from feedlake.llm.words import Words, range_hashes, split_words, text_slices

SHARD_DOCUMENTS = 1024
#: Windows that are searched at a time for their least phrase, since each is copied for it.
SEARCHED_WINDOWS = 1 << 14
#: Phrases of one automaton; three characters of seven bits can name all their words.
AUTOMATON_PHRASES = 1 << 16


def picked_phrases(words: Words, hashes: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """First words and hashes of the phrases picked from every window: those with the least hash in it."""
    size = (window + 1) // 2
    starts = words.window_starts(size)
    value = range_hashes(hashes, starts, starts + size)
    at = np.full(len(hashes), np.iinfo(np.uint64).max, np.uint64)
    at[starts] = value
    opens = words.window_starts(window)
    if not len(opens):
        return opens, value[:0]
    inside = np.lib.stride_tricks.sliding_window_view(at, window - size + 1)
    parts = np.split(opens, np.arange(SEARCHED_WINDOWS, len(opens), SEARCHED_WINDOWS))
    picked = np.unique(np.concatenate([part + inside[part].argmin(axis=1) for part in parts]))
    return picked, at[picked]


def _phrase_counts(docs: DataFrame, window: int) -> DataFrame:
    """(shard, hash, n): how often each shard picks each phrase, counted piece by piece."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            words = split_words(batch.column("text"))
            picked, value = picked_phrases(words, words.hashes(), window)
            shard = batch.column("shard").to_numpy()[words.row[picked]]
            order = np.lexsort((shard, value))
            value, shard = value[order], shard[order]
            first = np.flatnonzero(np.append(True, (value[1:] != value[:-1]) | (shard[1:] != shard[:-1]))) if len(value) else order
            yield pa.RecordBatch.from_arrays([pa.array(shard[first]), pa.array(value[first].view(np.int64)), pa.array(np.diff(np.append(first, len(value))))], ["shard", "hash", "n"])

    return docs.select("shard", "text").mapInArrow(run, "shard int, hash long, n long")


def _recurring(counts: DataFrame) -> DataFrame:
    """(shard, hash) of everything counted twice or more over all shards."""
    repeated = counts.groupBy("hash").agg(F.sum("n").alias("n")).filter("n > 1").select("hash")
    return counts.join(repeated, "hash").select("shard", "hash")


def _located(hashes: np.ndarray, phrases: np.ndarray, size: int) -> np.ndarray:
    """First words of all occurrences of phrases, which are given by the place of one occurrence each.

    An automaton reads the documents as text in which each word has three
    characters, so that no state has more than 128 ways on.  The first
    character of a word is never a later one of another.
    """
    found = [np.empty(0, np.int64)]
    for block in range(0, len(phrases), AUTOMATON_PHRASES):
        own = phrases[block : block + AUTOMATON_PHRASES]
        known = np.unique(hashes[own[:, None] + np.arange(size)])
        place = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
        code = np.where(known[place] == hashes, place + 1, 0)
        letters = np.stack([0x80 + (code >> 14), (code >> 7) & 127, code & 127], axis=1)
        text = letters.astype("<u4").tobytes().decode("utf-32-le")
        automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for at in own.tolist():
            automaton.add_word(text[3 * at : 3 * (at + size)])
        automaton.make_automaton()
        found.append(np.array([end for end, _ in automaton.iter(text)], np.int64) // 3 - size + 1)
    return np.unique(np.concatenate(found))


def _candidates(table: pa.Table, phrases: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and counts of the windows around all occurrences of the phrases in a shard."""
    size, values = (window + 1) // 2, [np.empty(0, np.uint64)]
    phrases = np.sort(phrases)
    words = split_words(table.column("text").combine_chunks())
    hashes = words.hashes()
    picked, value = picked_phrases(words, hashes, window)
    value, first = np.unique(value, return_index=True)
    places = picked[first][np.isin(value, phrases)]
    if len(places):
        at = _located(hashes, places, size)
        around = np.zeros(len(hashes) + 1, np.int64)
        np.add.at(around, np.maximum(at - (window - size), 0), 1)
        np.add.at(around, at + 1, -1)
        opens = words.window_starts(window)
        opens = opens[np.cumsum(around)[opens] > 0]
        values.append(range_hashes(hashes, opens, opens + window))
    return np.unique(np.concatenate(values), return_counts=True)


def _without(table: pa.Table, recurring: np.ndarray, window: int) -> Iterator[tuple[int, int, str]]:
    """Words, removed words and kept text of each document of a shard."""
    recurring = np.sort(recurring)
    for batch in text_slices(table.select(["text"]).combine_chunks().to_batches()):
        words = split_words(batch.column("text"))
        covered = np.zeros(len(words.start) + 1, np.int64)
        if len(recurring):
            opens = words.window_starts(window)
            value = range_hashes(words.hashes(), opens, opens + window)
            opens = opens[recurring[np.minimum(np.searchsorted(recurring, value), len(recurring) - 1)] == value]
            covered[opens] += 1
            np.subtract.at(covered, opens + window, 1)
        gone = np.cumsum(covered)[:-1] > 0
        data = words.data.tobytes()
        for row, (a, b) in enumerate(zip(words.first, words.first[1:])):
            kept = np.flatnonzero(~gone[a:b]) + a
            if len(kept) == b - a:
                text = b" ".join(data[words.text_start[row] : words.text_start[row + 1]].split())
            else:
                text = b" ".join([data[x:y] for x, y in zip(words.start[kept].tolist(), words.end[kept].tolist())])
            yield int(b - a), int(b - a - len(kept)), text.decode()


def remove_repeated(docs: DataFrame, window: int = 35) -> DataFrame:
    """Remove every word that a recurring window of ``window`` words covers.

    Takes ``doc_id`` and ``text`` of ``docs``.  Returns doc_id, n_words,
    n_removed and kept, the words that stay, joined by single spaces.
    Windows are judged on the input, not on what is left.  A NULL or empty
    text has no words; repeated rows remove each other if they are long enough.
    """
    shards = max(1, -(-docs.count() // SHARD_DOCUMENTS))
    dealt = docs.select("doc_id", "text").withColumn("shard", F.pmod(F.xxhash64("doc_id", "text"), F.lit(shards)).cast("int"))
    phrases = _recurring(stored(_phrase_counts(dealt, window), "phrases"))

    hash_values = lambda table: table.column("hash").combine_chunks().to_numpy().view(np.uint64)

    def locate(own: pa.Table, found: pa.Table) -> pa.Table:
        value, n = _candidates(own, hash_values(found), window) if own.num_rows else (np.empty(0, np.uint64), np.empty(0, np.int64))
        shard = found.column("shard")[0].as_py() if found.num_rows else 0
        return pa.table({"shard": pa.array(np.full(len(value), shard, np.int32)), "hash": pa.array(value.view(np.int64)), "n": pa.array(n.astype(np.int64))})

    windows = dealt.groupBy("shard").cogroup(phrases.groupBy("shard")).applyInArrow(locate, "shard int, hash long, n long")
    recurring = _recurring(stored(windows, "windows"))

    def remove(own: pa.Table, found: pa.Table) -> pa.Table:
        rows = list(_without(own, hash_values(found), window))
        n_words, n_removed, kept = zip(*rows) if rows else ((), (), ())
        return pa.table({"doc_id": own.column("doc_id"), "n_words": pa.array(n_words, pa.int64()), "n_removed": pa.array(n_removed, pa.int64()), "kept": pa.array(kept, pa.string())})

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    return dealt.groupBy("shard").cogroup(recurring.groupBy("shard")).applyInArrow(remove, f"doc_id {doc_id}, n_words long, n_removed long, kept string")


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Word counts of all ``documents`` under ``root`` without recurring passages, and a checksum of what stays."""
    kept = remove_repeated(spark.read.parquet(f"{root}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
