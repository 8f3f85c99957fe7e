"""The languages of a text as a mixture, estimated by expectation-maximisation.

Each learned language has a distribution over hashed three-byte sequences.  A
word's likelihood in a language is the product over its sequences, with the
white space around it.  Expectation-maximisation finds the proportions in
which a text's words come from the languages.  The set of languages is the
one whose likelihood, less a penalty for every language, is highest: the
search adds languages by proportion while that pays.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.llm.words import WORD_BYTES, split_words, text_slices

BINS = 1 << 16
ROUNDS = 12
PENALTY = 2.0
_LETTER = re.compile(r"[^\W\d_]")
_FOLD = np.arange(256, dtype=np.uint32)
_FOLD[65:91] += 32
_FOLD[~WORD_BYTES] = 32


def _grams(data: np.ndarray) -> np.ndarray:
    """Bin of the three bytes around each byte; white space is one symbol, also outside the data."""
    padded = np.full(len(data) + 2, 32, np.uint32)
    padded[1:-1] = _FOLD[data]
    key = padded[:-2] << 16 | padded[1:-1] << 8 | padded[2:]
    return (key * np.uint32(0x9E3779B1)) >> np.uint32(16)


def train(docs: DataFrame) -> dict[str, np.ndarray]:
    """Log-probability of each bin in each language, from ``text`` and ``lang`` of ``docs``.

    The result holds ``BINS`` numbers a language, however many documents there are.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            words = split_words(batch.column("text"))
            grams, langs = _grams(words.data), batch.column("lang").dictionary_encode()
            codes = np.repeat(langs.indices.to_numpy(), np.diff(words.text_start))
            for code, lang in enumerate(langs.dictionary.to_pylist()):
                n = np.bincount(grams[codes == code], minlength=BINS)
                bins = np.flatnonzero(n)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(bins), pa.string()), pa.array(bins.astype(np.int32)), pa.array(n[bins])], ["lang", "bin", "n"])

    rows = docs.filter("lang IS NOT NULL AND text IS NOT NULL").select("text", "lang").mapInArrow(run, "lang string, bin int, n long")
    table = rows.groupBy("lang", "bin").agg(F.sum("n").alias("n")).toPandas()
    model = {}
    for lang, own in table.groupby("lang"):
        counts = np.full(BINS, 0.1)
        counts[own["bin"]] += own["n"]
        model[lang] = np.log(counts / counts.sum()).astype(np.float32)
    return model


def _fit(likelihood: np.ndarray, first: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Proportions of the allowed languages in each text, and the texts' log-likelihoods.

    ``likelihood`` has a row for each word; text t owns rows ``first[t]`` up to ``first[t + 1]``.
    """
    counts = np.diff(first)
    share = (allowed / allowed.sum(axis=1, keepdims=True)).astype(np.float32)
    for _ in range(ROUNDS):
        joint = likelihood * np.repeat(share, counts, axis=0)
        joint /= joint.sum(axis=1, keepdims=True)
        share = np.add.reduceat(joint, first[:-1], axis=0) / counts[:, None].astype(np.float32)
    mixed = (likelihood * np.repeat(share, counts, axis=0)).sum(axis=1)
    return share, np.add.reduceat(np.log(mixed), first[:-1])


def proportions(likelihood: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Proportions of the chosen languages in each text; every text has words."""
    texts, languages = len(first) - 1, likelihood.shape[1]
    share, ceiling = _fit(likelihood, first, np.ones((texts, languages), bool))
    cost = PENALTY * np.log(np.diff(first) + 1.0)
    alone = np.add.reduceat(np.log(likelihood), first[:-1], axis=0)
    best, chosen = alone.max(axis=1) - cost, np.eye(languages)[alone.argmax(axis=1)]
    order = np.argsort(-share, axis=1)
    rank = np.argsort(order, axis=1)
    live = np.arange(texts)
    for size in range(2, languages + 1):
        live = live[ceiling[live] - size * cost[live] > best[live]]  # no larger set can be more likely than all languages
        if not live.size:
            break
        rows = np.concatenate([np.arange(first[t], first[t + 1]) for t in live])
        share, value = _fit(likelihood[rows], np.append(0, np.cumsum(np.diff(first)[live])), rank[live] < size)
        better = value - size * cost[live] > best[live]
        best[live[better]], chosen[live[better]] = (value - size * cost[live])[better], share[better]
    return chosen


def identify(docs: DataFrame, model: dict[str, np.ndarray]) -> DataFrame:
    """The languages of every whole text of ``docs`` (doc_id, text).

    Returns doc_id, lang_pred (the language with the largest proportion),
    score (that proportion) and languages (all chosen ones with their
    proportions).  A text that is NULL or has no letter gives ``und``, 0 and
    no languages, and so does every text if no language was learned.
    """
    names = sorted(model)
    table = np.stack([model[x] for x in names], axis=1) if names else np.zeros((BINS, 0), np.float32)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            words = split_words(batch.column("text"))
            texts = pc.fill_null(batch.column("text"), "").to_pylist()
            known = np.array([bool(names) and _LETTER.search(t) is not None for t in texts])
            lang, top, mix = ["und"] * len(texts), np.zeros(len(texts)), [[] for _ in texts]
            if known.any():
                sums = np.add.reduceat(table[_grams(words.data)], words.start, axis=0)
                likelihood = np.exp(np.maximum(sums - sums.max(axis=1, keepdims=True), -30))[np.repeat(known, words.counts)]
                share = proportions(likelihood, np.append(0, np.cumsum(words.counts[known])))
                for row, own in zip(np.flatnonzero(known), share):
                    lang[row], top[row] = names[own.argmax()], min(1.0, own.max())
                    mix[row] = [{"lang": names[i], "share": float(own[i])} for i in np.argsort(-own) if own[i] > 0]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(lang, pa.string()), pa.array(top), pa.array(mix, kind)], ["doc_id", "lang_pred", "score", "languages"])

    kind = pa.list_(pa.struct([("lang", pa.string()), ("share", pa.float64())]))
    doc_id = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {doc_id}, lang_pred string, score double, languages array<struct<lang: string, share: double>>")


def held_out() -> Column:
    """Documents that are never learned from: those whose id's checksum leaves 2 when divided by 4."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Languages of all ``documents`` under ``root``, learned from those that are not held out."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return identify(docs, train(docs.filter(~held_out()))).select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "languages")
