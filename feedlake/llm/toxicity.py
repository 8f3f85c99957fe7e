"""Toxic passages as maximal-scoring segments, judged by extreme-value statistics.

Every word has a score: its log-odds between toxic and clean labelled
documents under a Dirichlet prior, if a likelihood-ratio test finds the word
clearly more often in toxic ones, or else a small penalty.  One linear scan finds all maximal-scoring segments of a text.
In clean text, segments that score s or more are expected about
``n * exp(-decay * s)`` times among n words; how much rarer than once a
document's segments are is the evidence that it is toxic.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.llm.storage import stored
from feedlake.llm.words import LETTER_BYTES, split_words, text_slices, word_counts

#: The prior: so many words as in all labelled texts, and half an occurrence of every word.
PRIOR_WORDS = 100.0
PRIOR_EACH = 0.5
#: Twice the log of the likelihood ratio; a word that is no sign of toxicity reaches it once in about 30,000 times.
LEAST_RATIO = 16.0
#: Labelled documents that a model is learned from at most.
MOST_LABELS = 1 << 18
PENALTY = 0.5
TOXIC_SCORE = 0.7


class Model(NamedTuple):
    """Hashes (sorted) and log-odds of toxic words, the decay of chance segments and the prior odds."""

    words: np.ndarray
    scores: np.ndarray
    decay: float
    prior_odds: float


def learnable(labels: DataFrame, most: int = MOST_LABELS) -> DataFrame:
    """doc_id and toxic of labels that are 0 or 1 and not held out.

    If there are more than ``most``, about so many are taken, picked by a hash
    of doc_id.
    """
    known = labels.filter("toxic IN (0, 1)").select("doc_id", "toxic").filter(~held_out())
    share = most / max(known.count(), 1)
    return known if share >= 1 else known.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)))


def train(docs: DataFrame, labels: DataFrame) -> Model:
    """Learn toxic words from the documents (doc_id, text) that ``labels`` (doc_id, toxic) covers.

    A text counts once, however many copies of it are labelled, and so does a
    word within a text.  The test holds for words that no clean text has.
    ``labels`` has a bounded number of rows (see ``learnable``), so it is sent to
    the texts, which stay where they are.
    """
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("key"))
    found = texts.join(F.broadcast(labels), "doc_id").groupBy("key", "toxic").agg(F.min("doc_id").alias("doc_id"))
    once = stored(found, "labelled")
    sizes = {r["toxic"]: r["n"] for r in once.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    odds = (sizes.get(1, 0) + 0.5) / (sizes.get(0, 0) + 0.5)
    labelled = texts.join(F.broadcast(once), ["doc_id", "key"])
    counts = word_counts(labelled, F.col("toxic"), word_bytes=LETTER_BYTES, once=True)
    of = lambda label: F.sum(F.when(F.col("group") == label, F.col("n")).otherwise(0))
    table = counts.groupBy("word").agg(of("1").alias("toxic"), of("0").alias("clean"))
    table = stored(table, "toxic-words")
    total = table.agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"), F.count("*").alias("words")).first()
    n1, n0 = float(total["toxic"] or 0), float(total["clean"] or 0)
    all_prior = PRIOR_WORDS + PRIOR_EACH * total["words"]
    prior = PRIOR_WORDS * (F.col("toxic") + F.col("clean")) / (n1 + n0 + 1) + PRIOR_EACH
    a, b = F.col("toxic") + prior, F.col("clean") + prior
    part = lambda n, all_: F.when(n > 0, n * F.log(n * (n1 + n0) / ((F.col("toxic") + F.col("clean")) * max(all_, 1.0)))).otherwise(0.0)
    clear = (
        table.withColumn("chance", b / (n0 + all_prior))
        .withColumn("score", F.log(a / (n1 + all_prior - a + 1)) - F.log(b / (n0 + all_prior - b + 1)))
        .withColumn("ratio", 2 * (part(F.col("toxic"), n1) + part(F.col("clean"), n0)))
        .filter((F.col("score") > 0) & (F.col("ratio") >= LEAST_RATIO))
        .select("word", "score", "chance")
        .toPandas()
    )
    words = clear["word"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(words)
    scores, chance = clear["score"].to_numpy(float)[order], clear["chance"].to_numpy(float)[order]
    return Model(words[order], scores, _decay(scores, chance), odds)


def _decay(scores: np.ndarray, chance: np.ndarray) -> float:
    """The positive rate at which the mean of exp(rate * score) over clean words is 1."""
    rest = 1 - chance.sum()
    low, high = 0.0, 64.0
    for _ in range(60):
        rate = (low + high) / 2
        exponents = np.minimum(rate * scores, 600)
        above = (chance * np.exp(exponents)).sum() + rest * np.exp(-rate * PENALTY) > 1
        low, high = (low, rate) if above else (rate, high)
    return low


def segments(at: np.ndarray, scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal-scoring segments, as first word, last word and score.

    ``at`` and ``scores`` are the places and scores of the words that score
    above zero; each word between them costs ``PENALTY``.  A new word joins
    the segments before it as long as that raises their score.  Each segment
    keeps a link to the last one before it that starts from a lower total, so
    none is passed over twice and the work grows with the number of words.
    """
    found: list[tuple[int, int, float, float, int]] = []  # first, last, total before it, total after it, link
    total, last = 0.0, -1
    for i, score in zip(at.tolist(), scores.tolist()):
        total -= PENALTY * (i - last - 1)
        first, before = i, total
        total, last = total + score, i
        lower = len(found) - 1
        while True:
            while lower >= 0 and found[lower][2] >= before:
                lower = found[lower][4]
            if lower < 0 or found[lower][3] >= total:
                break
            first, _, before, _, link = found[lower]
            del found[lower:]
            lower = link
        found.append((first, i, before, total, lower))
    return [(a, b, after - before) for a, b, before, after, _ in found]


def score(docs: DataFrame, model: Model) -> DataFrame:
    """Score every whole text of ``docs`` (doc_id, text).

    Returns doc_id, score (0 to 1), predicted (1 from ``TOXIC_SCORE`` on) and
    passages: first word, last word and score of each significant segment.  A
    NULL, empty or wordless text has no passage and a score from the prior
    alone.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            words = split_words(batch.column("text"), LETTER_BYTES)
            hashes = words.hashes(fold_case=True)
            place = np.minimum(np.searchsorted(model.words, hashes), max(len(model.words) - 1, 0))
            hits = np.flatnonzero(model.words[place] == hashes) if len(model.words) else np.empty(0, np.int64)
            bounds = np.searchsorted(hits, words.first)
            evidence, passages = np.zeros(batch.num_rows), [[] for _ in range(batch.num_rows)]
            for row in np.flatnonzero(np.diff(bounds)):
                own = hits[bounds[row] : bounds[row + 1]]
                chance = np.log(words.counts[row])
                for first, last, value in segments(own - words.first[row], model.scores[place[own]]):
                    if (rarity := model.decay * value - chance) > 0:
                        evidence[row] += rarity
                        passages[row].append({"first_word": first, "last_word": last, "score": value})
            odds = model.prior_odds * np.exp(np.minimum(evidence, 500))
            value = odds / (1 + odds)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(value), pa.array((value >= TOXIC_SCORE).astype(np.int32)), pa.array(passages, kind)],
                ["doc_id", "score", "predicted", "passages"],
            )

    kind = pa.list_(pa.struct([("first_word", pa.int64()), ("last_word", pa.int64()), ("score", pa.float64())]))
    doc_id = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {doc_id}, score double, predicted int, passages array<struct<first_word: long, last_word: long, score: double>>")


def held_out() -> Column:
    """Documents that are never learned from: those whose id's checksum leaves 1 when divided by 3."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of all ``documents`` under ``root``, learned from those of ``labels`` that are not held out."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    model = train(docs, learnable(spark.read.parquet(f"{root}/labels.parquet")))
    return score(docs, model).select("doc_id", held_out().alias("held_out"), "score", "predicted", "passages")
