"""Text operators hold little besides the texts they work on."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pyarrow as pa

from feedlake.llm.bpe import HEAD, RecentIds, read_tokenizer
from feedlake.llm.repeated_passages import picked_phrases
from feedlake.llm.token_files import LibraryEncoder
from feedlake.llm.words import split_words


def test_phrases_are_picked_from_few_windows_at_a_time():
    n = 1 << 18
    words = split_words(pa.array([" ".join(map(str, range(n)))]))
    hashes = words.hashes()
    picked_phrases(words, hashes, 35)
    tracemalloc.start()
    picked, value = picked_phrases(words, hashes, 35)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 120 * n
    assert len(picked) == len(value) and np.diff(picked).max() <= 18


def test_ids_of_old_words_are_forgotten():
    ids = RecentIds(lambda words: [b""] * len(words))
    for k in range(3):
        ids.learn({f"{k}-{i}" for i in range(100_000)})
    assert len(ids) <= 200_000


def test_new_pieces_go_to_the_library_as_one_text(monkeypatch):
    encoder, apart = LibraryEncoder(read_tokenizer()), []
    one_by_one = encoder._apart
    monkeypatch.setattr(encoder, "_apart", lambda pieces: apart.extend(pieces) or one_by_one(pieces))
    texts = ["plain words, é and 漢字", " opens with a space", "two  spaces \n and a line", "x", ""]
    expected = [np.array(encoder.tokenizer.encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in texts]
    assert encoder(texts) == expected
    assert all(p.endswith(HEAD) for p in apart)
