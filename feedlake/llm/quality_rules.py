"""Quality rules: texts whose characters and common words are unlike their language.

For every language, two reference histograms are built from all its texts:
over classes of characters, and over its most common words and the rest.  A
text fails if its own histograms lie far from those of every language, by
Jensen-Shannon distance.  Short texts have rough histograms, so a text is
only judged from a least number of words on, and how far its common words may
lie from a language's follows from that language's own texts of like length.
A text with hardly any common word always lies too far.  Texts that are too
short or repeat themselves for the most part fail before.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlake.llm.words import LETTER_BYTES, split_words, text_bytes, text_slices, word_counts

LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
JUDGED_WORDS = 80
COMMON_WORDS = 50
MOST_CHARACTER_DISTANCE = 0.25
#: A text with less than this part of a language's share of common words is unlike it, whatever its length.
LEAST_COMMON_PART = 0.1
#: Lengths are told apart by half powers of two; one with fewer texts than this has no limit of its own.
LENGTHS = 80
LEAST_TEXTS = 100
#: The limit lies this many times as far above the median distance as the lowest tenth lies below it.
SPREADS = 4
LEAST_SPREAD = 0.02
DISTANCE_STEPS = 500
SYMBOLS = b"#*$%&|<>"
#: Upper and lower case letters, digits, white space, punctuation, symbols, and bytes of other characters.
CLASSES = np.array(
    [6 if b >= 128 else 0 if chr(b).isupper() else 1 if chr(b).islower() else 2 if chr(b).isdigit() else 3 if chr(b).isspace() else 4 if chr(b) in ".,;:!?'\"()-" else 5 for b in range(256)]
)
N_CLASSES = 7


class Reference(NamedTuple):
    """Shares of character classes by language, and of common words (sorted by hash) and the rest.

    ``limits`` has the greatest word distance for each language and text length.
    """

    characters: np.ndarray
    words: np.ndarray
    shares: np.ndarray
    limits: np.ndarray


def distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance (0 to 1) of histograms in the last axis; an empty one is at distance 1."""
    p, q = np.broadcast_arrays(p, q)
    middle = (p + q) / 2
    part = lambda x: np.where(x > 0, x * np.log2(np.where(x > 0, x, 1) / np.where(middle > 0, middle, 1)), 0).sum(axis=-1)
    value = np.sqrt(np.clip((part(p) + part(q)) / 2, 0, 1))
    return np.where((p.sum(axis=-1) > 0) & (q.sum(axis=-1) > 0), value, 1.0)


def _class_counts(texts: pa.Array) -> np.ndarray:
    data, bounds = text_bytes(texts)
    return np.bincount(np.repeat(np.arange(len(texts)), np.diff(bounds)) * N_CLASSES + CLASSES[data], minlength=len(texts) * N_CLASSES).reshape(-1, N_CLASSES)


def _word_distances(texts: pa.Array, known: np.ndarray, shares: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distance of every text's common words from those of each language, and the text's place among ``LENGTHS``."""
    words = split_words(texts, LETTER_BYTES)
    hashes = words.hashes(fold_case=True)
    place = np.searchsorted(known, hashes)
    place[~np.isin(hashes, known)] = len(known)
    width = len(known) + 1
    common = np.bincount(words.row * width + place, minlength=len(texts) * width).reshape(-1, width)
    size = np.maximum(common.sum(axis=1), 1)
    return distance((common / size[:, None])[:, None], shares), np.minimum(2 * np.log2(size), LENGTHS - 1).astype(np.int64)


def _limits(known: DataFrame, langs: list[str], words: np.ndarray, shares: np.ndarray) -> np.ndarray:
    """The greatest distance for each language and length, from all texts of the language."""
    place = {lang: i for i, lang in enumerate(langs)}

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(langs), LENGTHS, DISTANCE_STEPS + 1), np.int64)
        for batch in text_slices(batches):
            far, length = _word_distances(batch.column("text"), words, shares)
            own = np.array([place[lang] for lang in batch.column("lang").to_pylist()], np.int64)
            np.add.at(total, (own, length, (far[np.arange(len(own)), own] * DISTANCE_STEPS).astype(np.int64)), 1)
        cells = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(total.ravel()[cells])], ["cell", "n"])

    few = shares * LEAST_COMMON_PART
    few[:, -1] = 1 - few[:, :-1].sum(axis=1)
    limits = np.repeat(distance(few, shares)[:, None], LENGTHS, axis=1)
    if langs:
        table = known.mapInArrow(run, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
        counts = np.zeros((len(langs), LENGTHS, DISTANCE_STEPS + 1), np.int64)
        counts.ravel()[table["cell"].to_numpy(np.int64)] = table["n"].to_numpy(np.int64)
        below = counts.cumsum(axis=2)
        quantile = lambda part: (below >= part * below[:, :, -1:]).argmax(axis=2) / DISTANCE_STEPS
        middle = quantile(0.5)
        own = middle + SPREADS * np.maximum(middle - quantile(0.1), LEAST_SPREAD)
        limits = np.where(below[:, :, -1] >= LEAST_TEXTS, np.minimum(own, limits), limits)
    return limits


def references(docs: DataFrame) -> Reference:
    """Reference histograms of every language in ``docs`` (text, lang).  Their size depends on the languages only."""

    def count_classes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            yield pa.RecordBatch.from_arrays([batch.column("lang"), pa.array(_class_counts(batch.column("text")).tolist(), pa.list_(pa.int64()))], ["lang", "classes"])

    known = docs.filter("lang IS NOT NULL AND text IS NOT NULL").select("text", "lang")
    classes = known.mapInArrow(count_classes, "lang string, classes array<long>")
    rows = classes.groupBy("lang").agg(*[F.sum(F.col("classes")[i]).alias(str(i)) for i in range(N_CLASSES)]).orderBy("lang").toPandas()
    counts = word_counts(known, F.col("lang"), word_bytes=LETTER_BYTES)
    total = counts.groupBy("group").agg(F.sum("n").alias("all"))
    # A word with a share of 1/2000 at least: there are 2000 such words in a language at most.
    # The totals have a row for each language, so that words are filtered where they lie, before they are ranked.
    common = counts.join(F.broadcast(total), "group").filter("2000 * n >= all").withColumn("place", F.row_number().over(Window.partitionBy("group").orderBy(F.desc("n"), "word")))
    top = common.filter(F.col("place") <= COMMON_WORDS).select("group", "word", (F.col("n") / F.col("all")).alias("share")).toPandas()
    words = np.unique(top["word"].to_numpy(np.int64).view(np.uint64))
    shares = np.zeros((len(rows), len(words) + 1))
    place = {lang: i for i, lang in enumerate(rows["lang"])}
    for lang, word, share in top.itertuples(index=False):
        shares[place[lang], np.searchsorted(words, np.uint64(word % (1 << 64)))] = share
    shares[:, -1] = 1 - shares.sum(axis=1)
    characters = rows.drop(columns="lang").to_numpy(float)
    return Reference(characters / np.maximum(characters.sum(axis=1, keepdims=True), 1), words, shares, _limits(known, list(place), words, shares))


def repeated_words(words: list[bytes]) -> int:
    """Words within three-word windows that occur twice or more."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    seen, covered, last = Counter(windows), 0, 0
    for i, window in enumerate(windows):
        if seen[window] > 1:
            covered += i + 3 - max(i, last)
            last = i + 3
    return covered


def judge(docs: DataFrame, reference: Reference) -> DataFrame:
    """Apply the rules to every whole text of ``docs`` (doc_id, text).

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines (lines with a
    word that equal an earlier line), n_repeat_words, base_failed, kept, and
    the distances character_distance and word_distance to the nearest
    language.  A NULL or empty text counts as no words and fails.  Without
    any reference, only the base rules apply.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            rows = []
            for text in batch.column("text").to_pylist():
                data = (text or "").encode()
                words = data.split()
                lines = [line for line in data.split(b"\n") if line.strip()]
                characters = len(text or "") - (len(data) - sum(map(len, words)))
                rows.append((len(words), characters, len(data) - len(data.translate(None, SYMBOLS)), len(lines) - len(set(lines)), repeated_words(words)))
            counts = np.array(rows, np.int64).T
            failed = (counts[0] < LEAST_WORDS) | (100 * counts[4] > MOST_REPEATED_PERCENT * counts[0])
            near, alike, unlike = np.zeros(len(rows)), np.zeros(len(rows)), np.zeros(len(rows), bool)
            if len(reference.characters):
                classes = _class_counts(batch.column("text"))
                near = distance((classes / np.maximum(classes.sum(axis=1, keepdims=True), 1))[:, None], reference.characters).min(axis=1)
                far, length = _word_distances(batch.column("text"), reference.words, reference.shares)
                alike, unlike = far.min(axis=1), (far > reference.limits[:, length].T).all(axis=1)
            odd = (counts[0] >= JUDGED_WORDS) & ((near > MOST_CHARACTER_DISTANCE) | unlike)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, counts), pa.array(failed), pa.array(~failed & ~odd), pa.array(near), pa.array(alike)], names)

    names = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "character_distance", "word_distance"]
    doc_id = docs.schema["doc_id"].dataType.simpleString()
    counts = ", ".join(f"{name} long" for name in names[1:6])
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {doc_id}, {counts}, base_failed boolean, kept boolean, character_distance double, word_distance double")


def judged_documents(spark: SparkSession, root: str) -> DataFrame:
    """Quality of all ``documents`` under ``root``, with references from the same texts."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return judge(docs, references(docs))
