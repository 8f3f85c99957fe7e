"""How likely texts are under models learned from the corpus.

Two models are learned.  A word model holds how often each word occurs.  A
context-mixing model predicts texts bit by bit: for each of several orders, a
table of hashed contexts (the bytes before) tells how often the next bit was
set.  The predictions are combined by weights, picked by a gate from the
bit's place and from how many of the contexts are known, and then refined by
what happened when the mix was this sure before.  Tables and weights are
learned from all training texts, and their size does not depend on how many
there are.

Bits with equal contexts get equal predictions, so each piece of the corpus
works once on every distinct sequence of bytes and weighs it by its count.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.llm.storage import stored
from feedlake.llm.words import SLICE_BYTES, split_words, text_bytes, text_slices, word_counts

ORDERS = 4
CONTEXTS = 1 << 13
FREQUENT_WORDS = 1 << 19
STEPS = 8
RATE = 0.3
BUCKETS = 48
GATES = 8 * (ORDERS + 1)


class Mixer(NamedTuple):
    """What predicts bits.

    ``odds[k, c, node]`` is the log-odds of a set bit after context c of order
    k + 1, where ``node`` holds the byte's earlier bits behind a 1, and
    ``known`` tells whether that was seen often enough.  ``weights`` has a row
    for each gate, and ``refined`` log-odds by the bit's place and the mix.
    """

    odds: np.ndarray
    known: np.ndarray
    weights: np.ndarray
    refined: np.ndarray


def byte_sequences(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each byte with the four before it as one number, and where each text's bytes begin.

    Zeros stand before a text, and one zero after it is coded as its end.
    """
    data, bounds = text_bytes(texts)
    rows, lengths = np.arange(len(texts)), np.diff(bounds)
    padded = np.zeros(len(data) + 5 * len(texts) + 4, np.int64)
    padded[np.arange(len(data)) + 5 * np.repeat(rows, lengths) + 4] = data
    key = padded[4:].copy()
    for back in range(1, 5):
        key |= padded[4 - back : len(padded) - back] << (8 * back)
    coded = np.arange(len(data) + len(texts)) + 4 * np.repeat(rows, lengths + 1)
    return key[coded], np.append(bounds[:-1] + rows, len(coded))


def _distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which distinct sequence each one is, and the distinct ones."""
    return pd.factorize(keys)


def _contexts(keys: np.ndarray) -> np.ndarray:
    """Hashed context of each order for byte sequences."""
    before, slots = keys >> 8, []
    for order in range(1, ORDERS + 1):
        context = (before & ((1 << 8 * order) - 1)).astype(np.uint64)
        slots.append(context if order == 1 else (context * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - 13))
    return np.stack(slots).astype(np.int64)


def _context_counts(docs: DataFrame) -> np.ndarray:
    """How often each byte follows each context, as [order, context, byte]."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(ORDERS * CONTEXTS * 256, np.int64)
        for batch in text_slices(batches, limit=2 * SLICE_BYTES):
            codes, keys = _distinct(byte_sequences(batch.column("text"))[0])
            n = np.bincount(codes, minlength=len(keys))
            for order, context in enumerate(_contexts(keys)):
                total[order * CONTEXTS * 256 :][: CONTEXTS * 256] += np.bincount(context * 256 + (keys & 255), n, CONTEXTS * 256).astype(np.int64)
        cells = np.flatnonzero(total)
        for at in range(0, len(cells), 1 << 16):
            own = cells[at : at + (1 << 16)]
            yield pa.RecordBatch.from_arrays([pa.array(own.astype(np.int32)), pa.array(total[own])], ["cell", "n"])

    cells = docs.select("text").mapInArrow(run, "cell int, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow().to_pandas()
    counts = np.zeros(ORDERS * CONTEXTS * 256, np.float32)
    counts[cells["cell"]] = cells["n"]
    return counts.reshape(ORDERS, CONTEXTS, 256)


def _bit_tables(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log-odds of each bit after each context and earlier bits, and whether there is enough to tell."""
    odds, known = np.zeros(counts.shape, np.float32), np.zeros(counts.shape, bool)
    for depth in range(7, -1, -1):
        halves = counts.reshape(*counts.shape[:2], 1 << depth, 2, -1).sum(axis=-1)
        nodes = slice(1 << depth, 2 << depth)
        odds[:, :, nodes] = np.log((halves[..., 1] + 0.02) / (halves[..., 0] + 0.02))
        known[:, :, nodes] = halves.sum(axis=-1) >= 3
    return odds, known


def _bits(keys: np.ndarray, mixer: Mixer) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each of the eight bits of the last bytes: the bit, the predictions of all orders, and the gate."""
    contexts, byte, orders = _contexts(keys), keys & 255, np.arange(ORDERS)[:, None]
    for place in range(8):
        node = (1 << place) | (byte >> (8 - place))
        seen = mixer.known[orders, contexts, node]
        yield (byte >> (7 - place)) & 1, mixer.odds[orders, contexts, node], place * (ORDERS + 1) + seen.sum(axis=0)


def _mixed(inputs: np.ndarray, gate: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return np.clip((inputs * weights[gate].T).sum(axis=0), -12, 12)


def _bucket(mixed: np.ndarray, place: int) -> np.ndarray:
    return place * BUCKETS + ((mixed + 12) * (BUCKETS / 24.001)).astype(np.int64)


def _learn_weights(docs: DataFrame, mixer: Mixer) -> Mixer:
    """Learn the weights online in every partition and average them; count what happened at each mix."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, seen = mixer.weights.copy(), np.zeros(GATES)
        happened = np.zeros((2, 8 * BUCKETS))
        for batch in text_slices(batches, limit=2 * SLICE_BYTES):
            codes, keys = _distinct(byte_sequences(batch.column("text"))[0])
            n = np.bincount(codes, minlength=len(keys)).astype(float)
            for step in range(STEPS):
                some, times = keys[step::STEPS], n[step::STEPS]
                for place, (bit, inputs, gate) in enumerate(_bits(some, mixer)):
                    mixed = _mixed(inputs, gate, weights)
                    p = 1 / (1 + np.exp(-mixed))
                    error, spread = (bit - p) * times, p * (1 - p) * times
                    scale = np.bincount(gate, spread * (inputs**2).sum(axis=0), GATES) + 1.0
                    for order in range(ORDERS):
                        weights[:, order] += RATE * np.bincount(gate, error * inputs[order], GATES) / scale
                    seen += np.bincount(gate, times, GATES)
                    for value in (0, 1):
                        happened[value] += np.bincount(_bucket(mixed, place), times * (bit == value), 8 * BUCKETS)
        values = np.concatenate([(weights * seen[:, None]).ravel(), seen, happened.ravel()])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(values), dtype=np.int32)), pa.array(values)], ["cell", "value"])

    sums = docs.select("text").mapInArrow(run, "cell int, value double").groupBy("cell").agg(F.sum("value").alias("value")).toArrow().to_pandas()
    values = np.zeros(GATES * (ORDERS + 1) + 2 * 8 * BUCKETS)
    values[sums["cell"]] = sums["value"]
    weights, seen, happened = np.split(values, [GATES * ORDERS, GATES * (ORDERS + 1)])
    weights = np.where(seen[:, None] > 0, weights.reshape(GATES, ORDERS) / np.maximum(seen, 1)[:, None], mixer.weights)
    never, ever = happened.reshape(2, -1)
    centre = np.tile((np.arange(BUCKETS) + 0.5) * 24 / BUCKETS - 12, 8)
    hope = 1 / (1 + np.exp(-centre))
    return mixer._replace(weights=weights, refined=np.log((ever + hope) / (never + 1 - hope)))


def learn_mixer(docs: DataFrame) -> Mixer:
    """Learn the context-mixing model from every ``text`` of ``docs``."""
    odds, known = _bit_tables(_context_counts(docs))
    start = Mixer(odds, known, np.full((GATES, ORDERS), 1 / ORDERS), np.zeros(8 * BUCKETS))
    return _learn_weights(docs, start)


def log2_likelihood(texts: pa.Array, mixer: Mixer) -> np.ndarray:
    """log2 of the probability of each text, with its end."""
    keys, bounds = byte_sequences(texts)
    codes, keys = _distinct(keys)
    total = np.zeros(len(keys))
    for place, (bit, inputs, gate) in enumerate(_bits(keys, mixer)):
        mixed = _mixed(inputs, gate, mixer.weights)
        final = (mixed + mixer.refined[_bucket(mixed, place)]) / 2
        total -= np.logaddexp(0, np.where(bit == 1, -final, final)) / np.log(2)
    return np.add.reduceat(total[codes], bounds[:-1]) if len(texts) else total


def score(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Score every whole text of ``docs`` (doc_id, text) by models learned from every text of ``training``.

    Returns doc_id, n_tokens (words and one end), n_known (those that occur in
    training), train_tokens, base_score (log10 probability under the word
    model, each count raised by one half), score (log10 probability of the
    text under the context-mixing model) and bits_per_byte.  A NULL or empty
    text is just an end.  Repeated rows each give a row.
    """
    counts = stored(word_counts(training, F.lit("all")).select("word", "n"), "word-counts")
    ends = training.count()
    sizes = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("tokens"), F.count("*").alias("words")).first()
    tokens, distinct = sizes["tokens"] + ends, sizes["words"] + (ends > 0)
    log_share = lambda n: np.log10((n + 0.5) / (tokens + 0.5 * (distinct + 1)))

    # The most frequent words, FREQUENT_WORDS at most, are looked up in each task, and the others joined.
    by_size = counts.groupBy(F.floor(16 * F.log2("n")).alias("size")).count().orderBy(F.desc("size")).toArrow().to_pandas()
    fitting = by_size["size"][by_size["count"].cumsum() <= FREQUENT_WORDS]
    is_frequent = F.floor(16 * F.log2("n")) >= (int(fitting.iloc[-1]) if len(fitting) else 1 << 20)
    frequent = counts.filter(is_frequent).toArrow().to_pandas()
    words = frequent["word"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(words)
    words, shares = words[order], log_share(frequent["n"].to_numpy(float)[order])
    model = docs.sparkSession.sparkContext.broadcast((words, shares, learn_mixer(training)))
    end_share = float(log_share(ends))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, shares, mixer = model.value
        for batch in text_slices(batches, limit=2 * SLICE_BYTES):
            own = split_words(batch.column("text"))
            hashes, n = own.hashes(fold_case=True), batch.num_rows
            place = np.minimum(np.searchsorted(words, hashes), max(len(words) - 1, 0))
            found = words[place] == hashes if len(words) else np.zeros(len(hashes), bool)
            rare = hashes[~found].view(np.int64)
            bits = log2_likelihood(batch.column("text"), mixer)
            size = np.diff(own.text_start) + 1
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("row"),
                    batch.column("doc_id"),
                    pa.array(own.counts + 1),
                    pa.array(np.bincount(own.row[found], minlength=n) + int(ends > 0)),
                    pa.array(np.bincount(own.row[found], shares[place[found]] if len(words) else None, n) + end_share),
                    pa.array(bits * np.log10(2)),
                    pa.array(-bits / size),
                    pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(np.bincount(own.row[~found], minlength=n))), pa.int32()), pa.array(rare)),
                ],
                ["row", "doc_id", "n_tokens", "n_known", "base_score", "score", "bits_per_byte", "rare"],
            )

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    schema = f"row long, doc_id {doc_id}, n_tokens long, n_known long, base_score double, score double, bits_per_byte double, rare array<long>"
    scored = stored(rows.mapInArrow(run, schema), "scores")
    rare = scored.select("row", F.explode("rare").alias("word")).join(counts.filter(~is_frequent), "word", "left")
    n = F.coalesce("n", F.lit(0))
    share = F.log10((n + 0.5) / F.lit(tokens + 0.5 * (distinct + 1)))
    added = rare.groupBy("row").agg(F.sum(share).alias("share"), F.count("n").alias("known"))
    return scored.join(added, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.coalesce("known", F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("base_score") + F.coalesce("share", F.lit(0.0))).alias("base_score"),
        "score",
        "bits_per_byte",
    )


def held_out() -> Column:
    """Documents that are never learned from: those whose id's checksum leaves 1 when divided by 5."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 1, F.lit(False))


def document_likelihoods(spark: SparkSession, root: str) -> DataFrame:
    """Likelihood of all ``documents`` under ``root``, learned from those that are not held out."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return score(docs, docs.filter(~held_out())).select("doc_id", held_out().alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte")
