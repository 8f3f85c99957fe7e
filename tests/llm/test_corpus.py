"""Corpus operators on small texts, against plain Python versions and with odd rows."""

from __future__ import annotations

import hashlib
import os
import random
import zlib
from collections import Counter

import pytest
from tokenizers import Tokenizer

from feedlake.llm import bpe, contamination, language_model, languages, near_duplicates, quality_rules, repeated_passages, secret_spans, storage, token_files, toxicity

PROSE = "a river runs past the old mill and under seven stone bridges before it meets the grey sea near our quiet harbour town where boats rest at night and gulls wait for bread that children throw from walls every single morning"
SCHEMA = "doc_id long, text string, n_tokens string, lang string"
#: NULL, empty and very long texts, repeated rows and a NULL id; the extra column has the name of a result.
ROWS = [
    (1, PROSE, "x", "en"),
    (2, PROSE.upper(), None, "en"),
    (3, None, "x", None),
    (4, "", "x", "en"),
    (5, " \n\t", "x", None),
    (6, "le chat dort sur la chaise et la lune brille dans le ciel de la nuit", "x", "fr"),
    (6, "le chat dort sur la chaise et la lune brille dans le ciel de la nuit", "x", "fr"),
    (None, "no id <|endoftext|> é ü 🎉", "x", "en"),
    (8, PROSE + " and then again " + PROSE, "x", "en"),
    (9, "word " * 60000, "x", "en"),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_encoding_equals_the_library(docs, none):
    text = bpe.read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    library = Tokenizer.from_str(text)
    expected = []
    for doc_id, value, *_ in ROWS:
        ids = library.encode(value or "", add_special_tokens=False).ids
        expected.append((doc_id, len(ids), hashlib.sha256(library.decode(ids, skip_special_tokens=False).encode()).hexdigest(), ids))
    got = [(r.doc_id, r.n_tokens, r.decoded_sha256, r.ids) for r in bpe.encode(docs, text).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)
    assert bpe.encode(none, text).count() == 0


def test_repairs_agree_with_exact_merging():
    vocabulary = bpe.Vocabulary(bpe.read_tokenizer())
    words = ["a" * n for n in range(1, 40)] + ["onthtionere", "ééé", " whandthere", "x" * 200]
    assert [list(memoryview(x).cast("I")) for x in vocabulary.encode_words(words)] == [vocabulary.merge(w.encode()) for w in words]


def test_token_files_round_trip(spark, docs):
    path = storage.shared_path(spark, "tokens")
    token_files.write(docs, bpe.read_tokenizer(), path)
    rows = token_files.checksums(token_files.read(spark, path, "n_tokens", "ids")).orderBy("start").collect()
    library, start = Tokenizer.from_str(bpe.read_tokenizer()), 0
    expected = {}
    for doc_id, value, *_ in ROWS:
        ids = library.encode(value or "", add_special_tokens=False).ids + [token_files.END_ID]
        expected[doc_id] = (len(ids), zlib.crc32(b"".join(i.to_bytes(4, "little") for i in ids)))
    assert [r.doc_id for r in rows] == sorted((r[0] for r in ROWS), key=lambda x: (x is not None, x))
    for r in rows:
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, *expected[r.doc_id])
        start += r.n_tokens


def test_near_duplicates_link_repeats_and_case_variants(docs, none):
    got = {(r.doc_id, r.component_id, r.kept) for r in near_duplicates.near_duplicates(docs).collect()}
    assert {(1, 1, True), (2, 1, False), (3, 3, True), (4, 4, True), (6, 6, True), (8, 1, False), (None, None, True)} <= got
    assert near_duplicates.near_duplicates(none).count() == 0


def test_repeated_passages_match_counting(docs, none):
    texts = [(r[0], (r[1] or "").encode().split()) for r in ROWS]
    seen = Counter(tuple(w[i : i + 35]) for _, w in texts for i in range(len(w) - 34))
    expected = []
    for doc_id, words in texts:
        gone = {j for i in range(len(words) - 34) if seen[tuple(words[i : i + 35])] > 1 for j in range(i, i + 35)}
        expected.append((doc_id, len(words), len(gone), b" ".join(w for i, w in enumerate(words) if i not in gone).decode()))
    got = [tuple(r) for r in repeated_passages.remove_repeated(docs).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)
    assert repeated_passages.remove_repeated(none).count() == 0


def test_masking_keeps_rows_and_columns(spark, docs):
    # Made-up credentials for this test.
    rows = spark.createDataFrame([(1, 'é password = "abcdefgh123" end', "x", "en"), (2, None, None, None), (3, "token: a secret: abcdefgh", "x", "en")], SCHEMA)
    got = sorted(secret_spans.masked(rows).collect())
    assert [r.text for r in got] == ['é [secret]" end', None, "token: a [secret]"]
    assert secret_spans.masked(docs).count() == len(ROWS) and secret_spans.masked(docs).columns == docs.columns


def _trained(spark, labelled):
    rows = spark.createDataFrame([(i, *row) for i, row in enumerate(labelled)], "doc_id long, text string, toxic int")
    return toxicity.train(rows, rows.select("doc_id", "toxic"))


def test_toxic_words_are_found_in_long_texts(spark, docs, none):
    # Made-up labels: texts with the word "vile" are toxic.
    labelled = [(f"{PROSE} {i} vile", 1) for i in range(40)] + [(f"{PROSE} {i}", 0) for i in range(200)]
    model = _trained(spark, labelled)
    new = spark.createDataFrame([(1, f"{PROSE} Vile! {PROSE}"), (2, PROSE), (3, None)], "doc_id long, text string")
    assert {r.doc_id: r.predicted for r in toxicity.score(new, model).collect()} == {1: 1, 2: 0, 3: 0}
    assert toxicity.score(docs, model).count() == len(ROWS)


def test_rare_toxic_words_are_learned(spark):
    # Made-up labels: each of five invented insults is in eight toxic texts and in no clean one.
    insults = ["vileling", "scumlet", "trashkin", "idiotron", "foulster"]
    labelled = [(f"{PROSE} {i} {insults[i % 5]}", 1) for i in range(40)] + [(f"{PROSE} {i}", 0) for i in range(400)]
    model = _trained(spark, labelled)
    new = spark.createDataFrame([(i, f"you {x} and {x}") for i, x in enumerate([*insults, "river"])], "doc_id long, text string")
    assert {r.doc_id for r in toxicity.score(new, model).collect() if r.passages} == set(range(5))


def test_languages_are_told_apart(docs, none):
    # The one text that repeats a single word would make up nearly all of the English model.
    got = {r.doc_id: r.lang_pred for r in languages.identify(docs, languages.train(docs.filter("doc_id != 9"))).collect()}
    assert got[1] == "en" and got[6] == "fr" and got[3] == got[4] == got[5] == "und"
    assert {r.lang_pred for r in languages.identify(docs, languages.train(none)).collect()} == {"und"}


def test_quality_rules_count_repeats(docs, none):
    got = {r.doc_id: r for r in quality_rules.judge(docs, quality_rules.references(none)).collect()}
    assert got[9].n_repeat_words == 60000 and got[9].base_failed and not got[9].kept
    assert got[3].n_words == 0 and got[3].base_failed
    assert quality_rules.repeated_words(b"a b c x a b c".split()) == 6


def test_texts_without_common_words_fail(spark):
    # Made-up texts: a third of the words are common, but one text has rare words only.
    draw = random.Random(1)
    rare = lambda: "".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=7))
    common = [rare()[:4] for _ in range(60)]
    texts = [(i, " ".join(draw.choice(common) if i and draw.random() < 0.35 else rare() for _ in range(200)), "en") for i in range(300)]
    rows = spark.createDataFrame(texts, "doc_id long, text string, lang string")
    assert [r.doc_id for r in quality_rules.judge(rows, quality_rules.references(rows)).collect() if not r.kept] == [0]


def test_likelihoods_prefer_known_text(docs, none):
    got = {r.doc_id: r for r in language_model.score(docs, docs).collect()}
    assert got[3].n_tokens == 1 and got[1].n_known == got[1].n_tokens
    assert got[9].bits_per_byte < got[6].bits_per_byte
    assert language_model.score(docs, none).count() == len(ROWS)


def test_leaks_are_found_and_other_texts_left_alone(spark, docs, none):
    items = spark.createDataFrame([(7, " ".join(PROSE.split()[:30])), (8, "nothing of this appears anywhere else"), (9, None)], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in contamination.leaks(docs, items).collect()} == {(1, 7), (2, 7), (8, 7)}
    assert contamination.leaks(none, items).count() == 0


def test_copies_are_found_however_many_items_there_are(spark):
    # Made-up items of random words: 600 of 40 words, and one of 400.
    draw = random.Random(1)
    items = [(i, " ".join(f"w{draw.randrange(20000)}" for _ in range(400 if i == 600 else 40))) for i in range(601)]
    texts = spark.createDataFrame([(i, f"{PROSE} {text} {PROSE}") for i, text in items], "doc_id long, text string")
    got = {(r.doc_id, r.item_id) for r in contamination.leaks(texts, spark.createDataFrame(items, "item_id long, text string")).collect()}
    assert got == {(i, i) for i in range(601)}
