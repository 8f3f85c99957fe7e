"""Benchmark items that leaked into documents, also in altered form.

Texts and items are cut into overlapping passages.  Passages become TF-IDF
vectors over hashed words, and a randomised singular value decomposition of
the items' passages maps them to a small latent space.  A text's passage near
one of an item there, by cosine, is a candidate.  The space keeps only a share
of each item's passage, so its cosines are measured against that share.  A
passage that has a rare sequence of words from an item is a candidate as well,
so copies are found however little of them the space keeps.  For a candidate,
the longest common subsequence of words tells how much of the item appears
around the passage in the same order, and its last part, where a question has
its answer, has to appear too.

Document frequencies come from all documents.  Items are handled in blocks,
each against all documents.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.llm.words import SHORT_SLICE_BYTES, range_hashes, split_words, text_slices

FEATURES = 1 << 15
RANK = 128
PASSAGE_WORDS = 40
STRIDE = PASSAGE_WORDS // 2
ITEM_BLOCK = 2000
LEAST_COSINE = 0.35
LEAST_SHARE = 0.6
LEAST_ANSWER_SHARE = 0.5
ANSWER_PART = 4
#: Words of a sequence; an item has one for every so many words.
SEQUENCE = 5
#: Passages compared with the items at a time, and cosines held at a time; they bound memory within a very long text.
PASSAGE_BLOCK = 4096
COSINE_BLOCK = 1 << 22


class Item(NamedTuple):
    """A benchmark item: its id and the hashes of its words."""

    item_id: int
    words: list[int]


class Index(NamedTuple):
    """Items by their passages and by their rare sequences.

    Item i owns the ``points`` from ``first[i]`` up to ``first[i + 1]``.
    ``sequences`` has, for each length in words, sorted hashes and their items.
    """

    items: list[Item]
    points: np.ndarray
    first: np.ndarray
    sequences: dict[int, tuple[np.ndarray, np.ndarray]]


def _features(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(49)).astype(np.int64)


def inverse_frequencies(docs: DataFrame) -> np.ndarray:
    """Log of the inverse share of all documents that have each feature."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(FEATURES + 1, np.int64)
        for batch in text_slices(batches, limit=SHORT_SLICE_BYTES):
            words = split_words(batch.column("text"))
            row, feature = words.row, _features(words.hashes(fold_case=True))
            for at in range(0, batch.num_rows, 256):
                low, high = words.first[at], words.first[min(at + 256, batch.num_rows)]
                has = np.zeros((256, FEATURES), bool)
                has[row[low:high] - at, feature[low:high]] = True
                total[:-1] += has.sum(axis=0)
            total[-1] += batch.num_rows
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(FEATURES + 1, dtype=np.int32)), pa.array(total)], ["feature", "n"])

    rows = docs.select("text").mapInArrow(run, "feature int, n long").groupBy("feature").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(FEATURES + 1)
    counts[rows["feature"].to_numpy()] = rows["n"].to_numpy()
    return np.log((counts[-1] + 1) / (counts[:-1] + 0.5)).astype(np.float32)


def _passages(hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last word (exclusive) of all passages; the texts' words begin at ``first``."""
    count = np.where(np.diff(first) > 0, np.maximum(1, -(-(np.diff(first) - STRIDE) // STRIDE)), 0)
    row = np.repeat(np.arange(len(count)), count)
    start = first[row] + STRIDE * (np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count))
    return start, np.minimum(start + PASSAGE_WORDS, first[row + 1])


def latent_space(texts: DataFrame, weights: np.ndarray) -> np.ndarray:
    """The leading right singular vectors of the passages' TF-IDF matrix, scaled by the features' weights.

    A random projection of the matrix, gathered by partition, finds the space
    that its rows span; a second pass over the rows turns it to the singular
    vectors.  Only features that the passages have take up memory here.
    """

    def gather(span: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
        """Sum up the passages' projections to ``span``, or to random directions and back; rows that are not zero, and their places."""
        back = span is None

        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            basis = np.random.default_rng(0).standard_normal((FEATURES, RANK), np.float32) if back else span
            total = np.zeros((FEATURES if back else RANK, RANK))
            for batch in text_slices(batches, limit=1 << 18):
                words = split_words(batch.column("text"))
                feature = _features(words.hashes(fold_case=True))
                start, end = _passages(feature, words.first)
                for a, b in zip(start.tolist(), end.tolist()):
                    own, weight = feature[a:b], weights[feature[a:b]]
                    point = weight @ basis[own] / max(float(np.linalg.norm(weight)), 1e-6)
                    if back:
                        np.add.at(total, own, np.outer(weight / max(float(np.linalg.norm(weight)), 1e-6), point))
                    else:
                        total += np.outer(point, point)
            cells = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(cells.astype(np.int32)), pa.array(total.ravel()[cells])], ["cell", "value"])

        sums = texts.select("text").mapInArrow(run, "cell int, value double").groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
        cells = sums["cell"].to_numpy()
        rows, place = np.unique(cells // RANK, return_inverse=True)
        out = np.zeros((len(rows), RANK))
        out[place, cells % RANK] = sums["value"].to_numpy()
        return rows, out

    space = np.zeros((FEATURES, RANK), np.float32)
    present, projected = gather(None)
    if len(present):
        own, _ = np.linalg.qr(projected)
        space[present, : own.shape[1]] = own
        directions, products = gather(space)
        square = np.zeros((RANK, RANK))
        square[directions] = products
        _, turn = np.linalg.eigh(square)
        space[present] = weights[present, None] * (space[present] @ turn)
    return space


def common_length(a: list[int], b: list[int]) -> int:
    """Length of the longest common subsequence, with one bit for each element of ``a``."""
    places: dict[int, int] = {}
    for i, x in enumerate(a):
        places[x] = places.get(x, 0) | 1 << i
    every = (1 << len(a)) - 1
    free = every
    for x in b:
        if hit := free & places.get(x, 0):
            free = (free + hit | free - hit) & every
    return len(a) - free.bit_count()


def _half_sums(space: np.ndarray, features: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sum of the words' points in each half passage; halves have at most STRIDE words and cover all words."""
    padded = np.vstack([space, np.zeros((1, space.shape[1]), space.dtype)])
    ends = np.append(starts[1:], len(features))
    out = np.empty((len(starts), space.shape[1]), space.dtype)
    for at in range(0, len(starts), PASSAGE_BLOCK):
        word = starts[at : at + PASSAGE_BLOCK, None] + np.arange(STRIDE)
        inside = word < ends[at : at + PASSAGE_BLOCK, None]
        points = np.where(inside, features[np.where(inside, word, 0)], len(space))
        out[at : at + PASSAGE_BLOCK] = sum(padded[points[:, i]] for i in range(STRIDE))
    return out


def _items(benchmark: DataFrame) -> list[Item]:
    table = benchmark.select("item_id", "text").toArrow()
    words = split_words(table.column("text").combine_chunks())
    hashes = words.hashes(fold_case=True)
    found = [Item(i, hashes[a:b].tolist()) for i, a, b in zip(table.column("item_id").to_pylist(), words.first, words.first[1:])]
    return [x for x in found if len(x.words) and x.item_id is not None]


def _index(items: list[Item], space: np.ndarray, weights: np.ndarray) -> Index:
    """Place the items' passages in the latent space and pick the rarest sequence of each stretch of an item."""
    points, first, sequences = [np.zeros((0, RANK), np.float32)], [0], {}
    for i, item in enumerate(items):
        hashes = np.array(item.words, np.uint64)
        features = _features(hashes)
        start, end = _passages(hashes, np.array([0, len(hashes)]))
        own = np.stack([space[features[a:b]].sum(axis=0) for a, b in zip(start, end)])
        length = np.sqrt([np.square(weights[features[a:b]]).sum() for a, b in zip(start, end)])
        # Scaled so that a full copy of the passage has a cosine of 1, whatever share of it the space keeps.
        points.append((own * (length / np.maximum(np.square(own).sum(axis=1), 1e-9))[:, None]).astype(np.float32))
        first.append(first[-1] + len(own))
        size = min(SEQUENCE, len(hashes))
        rarity = np.convolve(weights[features], np.ones(size), "valid")
        rarest = np.array([at + int(np.argmax(rarity[at : at + SEQUENCE])) for at in range(0, len(rarity), SEQUENCE)])
        sequences.setdefault(size, []).extend((x, i) for x in range_hashes(hashes, rarest, rarest + size).tolist())
    tables = {size: (np.array([x for x, _ in sorted(pairs)], np.uint64), np.array([i for _, i in sorted(pairs)])) for size, pairs in sequences.items()}
    return Index(items, np.concatenate(points), np.array(first), tables)


def _copied(hashes: np.ndarray, first: np.ndarray, start: np.ndarray, sequences: dict[int, tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """Passage and item, sorted, wherever a text has a sequence of an item; the passage is the last that begins before it."""
    found = [np.zeros((0, 2), np.int64)]
    for size, (known, owners) in sequences.items():
        at = np.arange(max(0, len(hashes) - size + 1))
        at = at[at + size <= first[np.searchsorted(first, at, side="right")]]
        windows = range_hashes(hashes, at, at + size)
        low = np.searchsorted(known, windows)
        hit = np.flatnonzero(known[np.minimum(low, len(known) - 1)] == windows)
        low, count = low[hit], np.searchsorted(known, windows[hit], side="right") - low[hit]
        owner = owners[np.repeat(low, count) + np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)]
        found.append(np.stack([np.repeat(np.searchsorted(start, at[hit], side="right") - 1, count), owner], axis=1))
    return np.unique(np.concatenate(found), axis=0)


def leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Find benchmark items in the whole texts of ``docs`` (doc_id, text).

    ``benchmark`` has (item_id, text).  Returns a row for each document and
    item that leaked into it: doc_id, item_id, cosine, shared (the share of
    the item's words that appear in order) and answer_shared (that of its last
    part), taken where the most is shared.  NULL and empty texts and items
    match nothing; repeated documents with one id give one row.
    """
    weights = inverse_frequencies(docs)
    space = latent_space(benchmark, weights)
    blocks = max(1, -(-benchmark.count() // ITEM_BLOCK))
    found = [_leaks_of(docs, _items(benchmark.filter(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == i)), space, weights) for i in range(blocks)]
    result = found[0]
    for more in found[1:]:
        result = result.unionByName(more)
    best = F.max(F.struct("shared", "answer_shared", "cosine")).alias("best")
    return result.groupBy("doc_id", "item_id").agg(best).select("doc_id", "item_id", "best.cosine", "best.shared", "best.answer_shared")


def _leaks_of(docs: DataFrame, items: list[Item], space: np.ndarray, weights: np.ndarray) -> DataFrame:
    """Leaks of one block of items in all documents, with a row for each passage that shows one."""
    shared = docs.sparkSession.sparkContext.broadcast((_index(items, space, weights), space, weights**2))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (items, points, own, sequences), space, squares = shared.value
        owner = np.repeat(np.arange(len(items)), np.diff(own))
        block = max(1, min(PASSAGE_BLOCK, COSINE_BLOCK // max(1, len(points))))
        for batch in text_slices(batches, limit=SHORT_SLICE_BYTES):
            words = split_words(batch.column("text"))
            hashes, rows = words.hashes(fold_case=True), []
            if len(hashes) and items:
                start, end = _passages(hashes, words.first)
                # Passages overlap by half, so each half is summed up once.
                halves = np.unique(np.concatenate([start, np.minimum(start + STRIDE, end - 1)]))
                features = _features(hashes)
                sums, sizes = _half_sums(space, features, halves), np.add.reduceat(squares[features], halves)
                at, second = np.searchsorted(halves, start), np.searchsorted(halves, np.minimum(start + STRIDE, end - 1))
                full = second != at
                # Lengths are those before the projection, so what lies outside the latent space counts as unlike.
                length = np.sqrt(sizes[at] + np.where(full, sizes[second], 0) + 1e-9)
                copied = _copied(hashes, words.first, start, sequences)
                for low in range(0, len(start), block):
                    part = slice(low, low + block)
                    near = (sums[at[part]] + sums[second[part]] * full[part, None]) @ points.T / length[part, None]
                    passages, places = np.nonzero(near >= LEAST_COSINE)
                    alike = np.stack([passages, owner[places]], axis=1)
                    exact = copied[slice(*np.searchsorted(copied[:, 0], [low, low + block]))] - [low, 0]
                    for passage, i in np.unique(np.concatenate([alike, exact]), axis=0).tolist():
                        item, first, last = items[i].words, start[low + passage], end[low + passage]
                        row = int(np.searchsorted(words.first, first, side="right")) - 1
                        around = hashes[max(words.first[row], first - len(item)) : min(words.first[row + 1], last + len(item))].tolist()
                        present = set(around)
                        if sum(x in present for x in item) < LEAST_SHARE * len(item):
                            continue
                        answer = item[-max(1, len(item) // ANSWER_PART) :]
                        share, answered = common_length(item, around) / len(item), common_length(answer, around) / len(answer)
                        if share >= LEAST_SHARE and answered >= LEAST_ANSWER_SHARE:
                            rows.append((row, items[i].item_id, float(near[passage, own[i] : own[i + 1]].max()), share, answered))
            row, item_id, cosine, share, last = zip(*rows) if rows else ((),) * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(row, pa.int64())), pa.array(item_id, pa.int64()), pa.array(cosine, pa.float64()), pa.array(share, pa.float64()), pa.array(last, pa.float64())],
                ["doc_id", "item_id", "cosine", "shared", "answer_shared"],
            )

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {doc_id}, item_id long, cosine double, shared double, answer_shared double")


def leaked_documents(spark: SparkSession, root: str) -> DataFrame:
    """Items of ``benchmark`` that appear in any of the ``documents`` under ``root``."""
    return leaks(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
