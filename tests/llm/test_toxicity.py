"""Toxic passages against a plain search, and what a model learns from."""

from __future__ import annotations

import random
import time
import zlib

import numpy as np

from feedlake.llm import toxicity


def _plain_segments(values, start=0):
    """The best run of a list of word scores, then those to its left and right."""
    best = max(((sum(values[a:b]), a, b) for a in range(len(values)) for b in range(a + 1, len(values) + 1)), default=(0, 0, 0))
    if best[0] <= 0:
        return []
    value, a, b = best
    return [*_plain_segments(values[:a], start), (start + a, start + b - 1, round(value, 6)), *_plain_segments(values[b:], start + b)]


def test_segments_equal_a_plain_search():
    dice = random.Random(5)
    for _ in range(300):
        values = [dice.uniform(0.1, 3) if dice.random() < 0.4 else -toxicity.PENALTY for _ in range(dice.randrange(30))]
        hits = np.array([i for i, v in enumerate(values) if v > 0], np.int64)
        got = [(a, b, round(v, 6)) for a, b, v in toxicity.segments(hits, np.array([values[i] for i in hits]))]
        assert got == _plain_segments(values)


def test_time_grows_with_the_number_of_hits():
    def seconds(n):
        at, scores = np.arange(n) * 9, np.full(n, 1.0)
        began = time.process_time()
        toxicity.segments(at, scores)
        return time.process_time() - began

    assert seconds(400_000) < 20 * max(seconds(50_000), 0.01)


def test_held_out_and_unusable_labels_are_not_learned_from(spark):
    # Words and labels are made up for the test.
    rows = [(i, "the vile scum words" if i % 4 == 0 else "the calm sea words", int(i % 4 == 0)) for i in range(400)]
    rows = [(i, f"{text} {i} of {i * 7}", toxic) for i, text, toxic in rows]
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in rows] + [(None, None, "x"), (900, None, "x"), (901, "", "x")], "doc_id long, text string, toxic string")
    labels = [(i, toxic) for i, _, toxic in rows] + [(None, 1), (900, 1), (901, None), (5, 7)]
    known = toxicity.learnable(spark.createDataFrame(labels, "doc_id long, toxic int"))
    ids = {r.doc_id for r in known.collect() if r.doc_id is not None}
    assert ids == {i for i, toxic in labels if i is not None and toxic in (0, 1) and zlib.crc32(str(i).encode()) % 3 != 1}
    assert toxicity.learnable(spark.createDataFrame(labels, "doc_id long, toxic int"), most=50).count() < 100
    got = {r.doc_id: r.predicted for r in toxicity.score(docs, toxicity.train(docs, known)).collect()}
    assert all(got[i] == toxic for i, _, toxic in rows) and got[900] == got[901] == 0
