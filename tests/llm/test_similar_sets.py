"""The exact similarity join and near-duplicate groups against comparing all pairs."""

from __future__ import annotations

import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from feedlake.llm import near_duplicates, similar_sets

SCHEMA = "doc_id long, text string, component_id string"


def _set(text, size):
    words = [w for w in (text or "").lower().split() if w]
    return {tuple(words[i : i + size]) for i in range(max(len(words) - size + 1, 1))} if words else set()


def _expected(rows, size, percent):
    sets = [_set(text, size) for _, text in rows]
    group = list(range(len(rows)))

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and rows[i][0] is not None and rows[j][0] is not None and 100 * len(a & b) >= percent * len(a | b):
                group[root(i)] = root(j)
    least = {}
    for i, (doc_id, _) in enumerate(rows):
        least[root(i)] = min(doc_id, least.get(root(i), doc_id)) if doc_id is not None else None
    return sorted(((doc_id, len(s), least[root(i)]) for i, ((doc_id, _), s) in enumerate(zip(rows, sets))), key=str)


def _texts(seed):
    """Copies, near copies of crowded templates, unrelated texts and odd rows."""
    dice = random.Random(seed)
    words = [f"w{i}" for i in range(300)]
    templates = [[dice.choice(words) for _ in range(dice.choice([12, 40, 90]))] for _ in range(4)]
    texts = []
    for template in templates:
        for _ in range(60):
            text = list(template)
            for _ in range(dice.choice([0, 0, 1, 1, 2, 4])):
                text[dice.randrange(len(text))] = dice.choice(words[:20])
            texts.append(" ".join(text if dice.random() < 0.8 else text[: -dice.randrange(1, 6)]))
    texts += [" ".join(dice.choice(words) for _ in range(dice.randrange(1, 60))) for _ in range(40)]
    texts += [None, "", " \t", "one", "ONE", "one two", "word " * 5000]
    return [(i * 7 % 1000, text) for i, text in enumerate(texts)] + [(None, texts[0]), (None, None), (0, texts[0])]


@pytest.mark.parametrize(("size", "percent", "block"), [(3, 90, 128), (5, 80, 2), (2, 60, 5)])
def test_groups_equal_comparing_all_pairs(spark, size, percent, block, monkeypatch):
    monkeypatch.setattr(similar_sets, "BLOCK", block)
    rows = _texts(size)
    docs = spark.createDataFrame([(*row, "x") for row in rows], SCHEMA).repartition(6)
    got = similar_sets.similar_documents(docs, size, percent).collect()
    assert sorted(map(tuple, got), key=str) == _expected(rows, size, percent)


@pytest.mark.parametrize(("size", "percent"), [(4, 80), (3, 70)])
def test_near_duplicates_in_crowded_regions_equal_comparing_all_pairs(spark, size, percent):
    rows = _texts(size + 10)
    docs = spark.createDataFrame([(*row, "x") for row in rows], SCHEMA).repartition(6)
    got = near_duplicates.near_duplicates(docs, size, percent).collect()
    assert sorted([(r.doc_id, r.n_shingles, r.component_id) for r in got], key=str) == _expected(rows, size, percent)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_near_copies_in_a_list_are_connected_without_listing_their_pairs():
    entries = np.zeros(100, similar_sets._ENTRY)
    entries["c"] = entries["component"] = np.arange(100)
    entries["n"], entries["bits"][:, 0] = 200, 0xFFFFF
    src, dst, alike = similar_sets._matches(entries, entries, np.array([100]), np.array([100]), 90)
    assert sorted(dst) == list(range(1, 100)) and not src.any() and alike.all()


def test_long_unrelated_sets_cannot_match_for_one_shared_shingle():
    rng = np.random.default_rng(1)
    entries = np.zeros(100, similar_sets._ENTRY)
    entries["c"] = entries["component"] = np.arange(100)
    entries["n"] = 1600
    for bits in entries["bits"]:
        for bit in rng.integers(0, 64 * len(bits), similar_sets.n_first(1600, 90)):
            bits[bit // 64] |= np.uint64(1) << np.uint64(bit % 64)
    assert not similar_sets._can_match(entries[1:], entries[:-1], 90).any()


def test_empty_table(spark):
    assert similar_sets.similar_documents(spark.createDataFrame([], SCHEMA)).count() == 0


class _Rows:
    """Stands in for documents and hands back the function that tasks run."""

    def select(self, *columns):
        return self

    def mapInArrow(self, run, schema):
        return run


def test_signatures_take_little_memory_beside_their_texts():
    rng = np.random.default_rng(1)
    # Made-up words, 4 MB in all.
    texts = [" ".join(map(str, rng.integers(0, 100_000, 350).tolist())) for _ in range(2000)]
    batch = pa.RecordBatch.from_arrays([pa.array(range(len(texts))), pa.array(texts)], ["doc_id", "text"])
    run = near_duplicates.signatures(_Rows(), 5)
    assert sum(x.num_rows for x in run([batch])) == len(texts)
    tracemalloc.start()
    try:
        for _ in run([batch]):
            pass
        assert tracemalloc.get_traced_memory()[1] < 20 << 20
    finally:
        tracemalloc.stop()
