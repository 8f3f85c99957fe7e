"""Alignment of two tokenizers against a plain version that compares all tokens of a text."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from feedlake.llm import alignment, bpe

TEXTS = [
    "a river runs past the old mill",
    "a river runs past the new mill",
    "  two spaces  and\ttabs \n\n lines  ",
    "Überraschung! naïve café, 東京 の 夜 🎉 it's",
    "ends with a space ",
    " ",
    "",
    None,
    "a mark ▁ that the second tokenizer reads as a space",
    "<|endoftext|> <s> </s> <0x41> are plain text",
    "a　wide space  and\x1cmore\x00",
    "a river runs past the old mill",
    "antidisestablishmentarianism " * 3000,
]


def _plain_tokens(text, library, model, size_of):
    """Tokens as (id, first byte, end byte) of both tokenizers, or None if a text has none."""
    if not text:
        return None
    a = library.encode(" " + text, add_special_tokens=False).ids
    b = model.encode(text)
    spelled = [bytes([int(p[1:-1], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode() for i in b for p in [model.id_to_piece(i)]]
    if b"".join(spelled) != (" " + text).encode():
        return None
    spans = []
    for ids, sizes in ((a, [size_of[i] for i in a]), (b, list(map(len, spelled)))):
        ends = np.cumsum(sizes).tolist()
        spans.append([(i, end - size, end) for i, end, size in zip(ids, ends, sizes)])
    return spans


@pytest.fixture(scope="module")
def expected():
    library = Tokenizer.from_str(bpe.read_tokenizer())
    library.encode_special_tokens = True
    model = sentencepiece.SentencePieceProcessor(model_proto=alignment.read_model())
    size_of = {i: len(t) for t, i in library.get_vocab().items()}
    links, groups = [], []
    for text in TEXTS:
        spans = _plain_tokens(text, library, model, size_of)
        if spans is None:
            links.append(None)
            groups.append("")
            continue
        a, b = spans
        own, low = [], 0
        for i, start, end in a:
            while b[low][2] <= start:
                low += 1
            at = low
            while at < len(b) and b[at][1] < end:
                own.append((i, b[at][0]))
                at += 1
        links.append((len(a), len(b), own))
        cuts = sorted({end for *_, end in a} & {end for *_, end in b})
        parts, start = [], 0
        for cut in cuts:
            parts.append("|".join(",".join(str(i) for i, s, _ in side if start <= s < cut) for side in (a, b)))
            start = cut
        groups.append(";".join(parts))
    documents = Counter(p for x in links if x for p in set(x[2]))
    highest = Counter()
    for (a, _), n in documents.items():
        highest[a] = max(highest[a], n)
    rows = []
    for i, (x, g) in enumerate(zip(links, groups)):
        n_a, n_b, own = x or (0, 0, [])
        best = sum(documents[p] == highest[p[0]] for p in own)
        digest = hashlib.sha256(g.encode()).hexdigest() if g else ""
        rows.append((i, n_a, n_b, g.count(";") + bool(g), len(own), best, sum(documents[p] for p in own), digest, g))
    return rows


@pytest.mark.parametrize("common", [1 << 19, 20])
def test_alignment_equals_comparing_all_tokens(spark, expected, common, monkeypatch):
    monkeypatch.setattr(alignment, "COMMON_PAIRS", common)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, n_a string").repartition(3)
    got = alignment.align(docs, bpe.read_tokenizer(), alignment.read_model())
    assert sorted(map(tuple, got.collect())) == expected


def test_odd_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert alignment.align(none, bpe.read_tokenizer(), alignment.read_model()).count() == 0
    same = spark.createDataFrame([(None, "one two"), (3, "one two"), (3, "one two")], "doc_id long, text string")
    rows = alignment.align(same, bpe.read_tokenizer(), alignment.read_model()).collect()
    assert len(rows) == 3 and {(r.n_links, r.count_sum) for r in rows} == {(2, 6)}


def test_pointers_reach_the_end_of_long_groups():
    ends_a, ends_b = np.append(np.arange(2, 2000, 2), 2000), np.append(np.arange(1, 2000, 2), 2000)
    last_a, last_b = alignment.terminal_tokens(ends_a, ends_b)
    assert set(last_a) == set(last_b) == {len(ends_a) - 1}
