"""Alignment of the tokens that two tokenizers make of the same text, by pointer jumping.

Where tokens of both tokenizers end at the same byte, a text can be cut into
groups that hold the same bytes on either side.  Every token points to the
token that reaches farthest to the right among those it overlaps.  Following
these pointers, and replacing each by the pointer it leads to, doubles their
reach in every round, until all tokens of a group point to its last one.

Both tokenizers start a new token at a single space before a visible
character, so texts are first cut there, and each distinct piece is tokenized
and aligned once for many texts.

How many documents link two token ids is counted over the whole corpus.  The
most common pairs, a bounded number, are looked up in each task; all others
are joined.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from feedlake.llm.bpe import read_tokenizer
from feedlake.llm.storage import stored
from feedlake.llm.words import most_frequent, text_bytes, text_slices

#: Most pairs of token ids that a task looks up on its own.
COMMON_PAIRS = 1 << 19
KNOWN_PIECES = 1 << 18
KNOWN_BYTES = 1 << 24
SIZES = ["n_a", "n_b", "n_groups", "n_links"]
#: First bytes of characters that are never white space: visible ASCII, and lead bytes of blocks without spaces.
_VISIBLE = np.array([0x20 < b < 0x7F or b >= 0xC3 and b not in (0xE1, 0xE2, 0xE3) for b in range(256)])
_SPACE = "▁"


class Aligned(NamedTuple):
    """What is known of pieces: token, group and link counts, whether both tokenizers keep their bytes, and links.

    Piece i has the linked pairs ``pairs[first[i]:first[i + 1]]``, each
    ``id of a << 32 | id of b``, once for every link.
    """

    counts: np.ndarray
    kept: np.ndarray
    first: np.ndarray
    pairs: np.ndarray
    groups: list[str]


def _ragged(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Places starts[i], starts[i] + 1 ... for each i, ``sizes[i]`` of them."""
    ends = np.cumsum(sizes)
    return np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)


def terminal_tokens(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The last ``a`` token of the group of every ``a`` and every ``b`` token.

    Both arrays hold the rising ends of tokens that cover the same bytes from
    0 on.  Among tokens with the same end, the ``a`` token counts as the last.
    """
    n = len(ends_a)
    over = np.searchsorted(ends_b, ends_a)  # the b token with the last byte of each a token
    under = np.searchsorted(ends_a, ends_b)
    pointer = np.concatenate([np.where(ends_b[over] == ends_a, np.arange(n), n + over), under])
    while True:
        jumped = pointer[pointer]
        if np.array_equal(jumped, pointer):
            return pointer[:n], pointer[n:]
        pointer = jumped


class Aligner:
    """Tokenizes and aligns pieces of text, each of which opens with a space.

    ``byte_level`` is the JSON text of a byte-level BPE tokenizer file (its
    tokens are called a), ``sentences`` the content of a sentencepiece model
    (b), which puts a space before each text by itself.
    """

    def __init__(self, byte_level: str, sentences: bytes):
        self.a = Tokenizer.from_str(byte_level)
        self.a.no_truncation()
        self.a.no_padding()
        self.a.encode_special_tokens = True
        vocabulary = self.a.get_vocab(with_added_tokens=True)
        self.size_a = np.zeros(1 + max(vocabulary.values()), np.int64)
        for token, i in vocabulary.items():
            self.size_a[i] = len(token)  # one character stands for each byte
        self.b = sentencepiece.SentencePieceProcessor(model_proto=sentences)
        spelled = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.bytes_b = [bytes([int(p[1:-1], 16)]) if self.b.is_byte(i) else p.replace(_SPACE, " ").encode() for i, p in enumerate(spelled)]
        self.size_b = np.array([len(x) for x in self.bytes_b])
        #: Merging can't cross the start of a word if no token has a space after another character.
        self.cuts = not any(_SPACE in p.lstrip(_SPACE) for p in spelled)
        self.decimal = [str(i) for i in range(max(len(self.size_a), len(self.size_b)))]
        self.forget()

    def forget(self) -> None:
        self.places: dict[bytes, int] = {}
        self.bytes_known = 0
        self.known = Aligned(np.empty((0, 4), np.int64), np.empty(0, bool), np.zeros(1, np.int64), np.empty(0, np.int64), [])

    def look_up(self, pieces: list[bytes]) -> np.ndarray:
        """Places of distinct ``pieces`` in ``known``; new ones are aligned first."""
        if len(self.places) > KNOWN_PIECES or self.bytes_known > KNOWN_BYTES:
            self.forget()
        new = [p for p in pieces if p not in self.places]
        if new:
            own, old, n = self.align(new), self.known, len(self.places)
            self.known = Aligned(
                np.concatenate([old.counts, own.counts]),
                np.concatenate([old.kept, own.kept]),
                np.concatenate([old.first[:-1], own.first + old.first[-1]]),
                np.concatenate([old.pairs, own.pairs]),
                old.groups + own.groups,
            )
            self.places.update(zip(new, range(n, n + len(new))))
            self.bytes_known += sum(map(len, new))
        return np.array([self.places[p] for p in pieces], np.int64)

    def align(self, pieces: list[bytes]) -> Aligned:
        """Tokenize new pieces with both tokenizers and align their tokens."""
        texts = [p.decode() for p in pieces]
        ids_a = [x.ids for x in self.a.encode_batch_fast(texts, add_special_tokens=False)]
        ids_b = self.b.encode([t[1:] for t in texts], num_threads=1)
        spelled = self.bytes_b.__getitem__
        kept = np.array([b"".join(map(spelled, x)) == p for x, p in zip(ids_b, pieces)], bool)
        good = np.flatnonzero(kept)
        a, n_a = self._flat([ids_a[i] for i in good])
        b, n_b = self._flat([ids_b[i] for i in good])
        ends_a, ends_b = np.cumsum(self.size_a[a]), np.cumsum(self.size_b[b])
        last_a, last_b = terminal_tokens(ends_a, ends_b)
        ends = np.unique(last_a)  # a group for each

        low = np.searchsorted(ends_b, ends_a - self.size_a[a], side="right")
        links = np.searchsorted(ends_b, ends_a) - low + 1
        pairs = (np.repeat(a, links) << 32) | b[_ragged(low, links)]
        upto_a, upto_b = np.cumsum(n_a), np.cumsum(n_b)
        upto_group = np.searchsorted(ends, upto_a - 1, side="right")
        upto_pair = np.concatenate([[0], np.cumsum(links)])[upto_a]

        groups, bounds = [""] * len(pieces), [0, *upto_group.tolist()]
        each = self._named(a, b, ends + 1, np.searchsorted(last_b, ends, side="right"))
        for i, start, end in zip(good.tolist(), bounds, bounds[1:]):
            groups[i] = ";".join(each[start:end]) if end > start + 1 else each[start]

        def spread(upto: np.ndarray) -> np.ndarray:
            sizes = np.zeros(len(pieces), np.int64)
            sizes[good] = np.diff(upto, prepend=0)
            return sizes

        counts = np.stack([spread(upto_a), spread(upto_b), spread(upto_group), spread(upto_pair)], axis=1)
        return Aligned(counts, kept, np.concatenate([[0], np.cumsum(counts[:, 3])]), pairs, groups)

    def _named(self, a: np.ndarray, b: np.ndarray, ends_a: np.ndarray, ends_b: np.ndarray) -> list[str]:
        """Each group's ids as ``a1,a2|b1``; groups end before the given places in ``a`` and ``b``."""
        text_a, text_b = ([self.decimal[i] for i in x.tolist()] for x in (a, b))
        out, i, k = [], 0, 0
        for j, m in zip(ends_a.tolist(), ends_b.tolist()):
            left = text_a[i] if j == i + 1 else ",".join(text_a[i:j])
            out.append(left + "|" + (text_b[k] if m == k + 1 else ",".join(text_b[k:m])))
            i, k = j, m
        return out

    @staticmethod
    def _flat(ids: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
        return np.array([i for x in ids for i in x], np.int64), np.array([len(x) for x in ids], np.int64)


@lru_cache(maxsize=1)
def _aligner(byte_level: str, sentences: bytes) -> Aligner:
    return Aligner(byte_level, sentences)


class Links(NamedTuple):
    """The distinct linked pairs of each of some texts.

    ``row`` and ``pair`` (a place in ``pairs``) are sorted; ``times`` is how
    often the text links the pair.
    """

    row: np.ndarray
    pair: np.ndarray
    times: np.ndarray
    pairs: np.ndarray


def _weighted_distinct(keys: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys and the sum of the weights of each."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    new = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.empty(0, np.int64)
    return keys[new], np.add.reduceat(weights[order], new) if len(new) else weights[:0]


def align_texts(texts: pa.Array, aligner: Aligner) -> tuple[np.ndarray, list[str], Links]:
    """Counts (tokens a, tokens b, groups, links), the groups as text, and the linked pairs of each text.

    A NULL or empty text, and one whose bytes a tokenizer changes, has no
    tokens and no groups.
    """
    full = pc.greater(pc.fill_null(pc.binary_length(texts), 0), 0)
    spaced = pc.if_else(full, pc.binary_join_element_wise(" ", pc.fill_null(texts, ""), "").cast(pa.large_string()), "")
    data, bounds = text_bytes(spaced)
    cut = np.zeros(len(data) + 1, bool)
    if aligner.cuts and len(data) > 2:
        space = data == 0x20
        cut[1:-2] = space[1:-1] & ~space[:-2] & _VISIBLE[data[2:]]
    cut[bounds] = True
    starts = np.flatnonzero(cut[:-1])
    owner = np.searchsorted(starts, bounds)
    offsets = pa.py_buffer(np.append(starts, len(data)).astype(np.int64))
    pieces = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, offsets, pa.py_buffer(data)]).dictionary_encode()
    place = aligner.look_up(pieces.dictionary.to_pylist())
    known, code = aligner.known, pieces.indices.to_numpy()

    sums = lambda values: np.diff(np.concatenate([np.zeros((1, *values.shape[1:]), np.int64), np.cumsum(values, axis=0)])[owner], axis=0)
    piece = place[code]
    kept = sums((~known.kept[piece]).astype(np.int64)) == 0
    counts = sums(known.counts[piece]) * kept[:, None]
    named, each = known.groups, piece.tolist()
    groups = [";".join([named[i] for i in each[a:b]]) if k else "" for a, b, k in zip(owner.tolist(), owner[1:].tolist(), kept.tolist())]

    row = np.repeat(np.arange(len(texts)), np.diff(owner))
    live = kept[row]
    key, times = _weighted_distinct(row[live] * len(place) + code[live], np.ones(np.count_nonzero(live), np.int64))
    row, piece = key // max(len(place), 1), place[key % max(len(place), 1)]
    links = known.first[piece + 1] - known.first[piece]
    pairs, pair = np.unique(known.pairs[_ragged(known.first[piece], links)], return_inverse=True)
    key, times = _weighted_distinct(np.repeat(row, links) * len(pairs) + pair, np.repeat(times, links))
    return counts, groups, Links(key // max(len(pairs), 1), key % max(len(pairs), 1), times, pairs)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """pair, n (how many rows of ``aligned`` link it) and best (whether no pair with the same first id has more)."""
    counts = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("n"))
    counts = stored(counts, "pairs").withColumn("a", F.shiftright("pair", 32))
    highest = counts.groupBy("a").agg(F.max("n").alias("highest"))  # a row for each id of the vocabulary at most
    return counts.join(F.broadcast(highest), "a").select("pair", "n", (F.col("n") == F.col("highest")).alias("best"))


def _tokenized(docs: DataFrame, byte_level: str, sentences: bytes, groups_column: bool) -> DataFrame:
    """Counts, groups and distinct linked pairs of every text, with a number for each row."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(byte_level, sentences)
        for batch in text_slices(batches):
            sizes, groups, links = align_texts(batch.column("text"), aligner)
            bounds = pa.array(np.append(0, np.cumsum(np.bincount(links.row, minlength=batch.num_rows))), pa.int32())
            lists = [pa.ListArray.from_arrays(bounds, pa.array(x)) for x in (links.pairs[links.pair], links.times)]
            digests = [hashlib.sha256(g.encode()).hexdigest() if g else "" for g in groups]
            columns = [batch.column("row"), batch.column("doc_id"), *map(pa.array, sizes.T), pa.array(digests), *lists]
            yield pa.RecordBatch.from_arrays(columns + [pa.array(groups, pa.string())] * groups_column, names)

    names = ["row", "doc_id", *SIZES, "groups_sha256", "pairs", "times", *["groups"] * groups_column]
    doc_id = docs.schema["doc_id"].dataType.simpleString()
    schema = f"row long, doc_id {doc_id}, " + ", ".join(f"{x} long" for x in SIZES) + ", groups_sha256 string, pairs array<long>, times array<long>" + ", groups string" * groups_column
    return docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text").mapInArrow(run, schema)


def _valued(aligned: DataFrame, common: DataFrame) -> DataFrame:
    """n_best and count_sum of every row over its ``common`` pairs, and its other pairs."""
    table = common.toArrow().to_pandas().sort_values("pair")
    sent = aligned.sparkSession.sparkContext.broadcast(tuple(table[c].to_numpy() for c in ("pair", "n", "best")))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, n, best = sent.value
        for batch in batches:
            pairs, times = (batch.column(x).flatten().to_numpy() for x in ("pairs", "times"))
            row = np.repeat(np.arange(batch.num_rows), pc.list_value_length(batch.column("pairs")).to_numpy())
            place = np.minimum(np.searchsorted(known, pairs), max(len(known) - 1, 0))
            found = known[place] == pairs if len(known) else np.zeros(len(pairs), bool)
            place, own, often = place[found], row[found], times[found]
            each = lambda values: pa.array(np.bincount(own, values, batch.num_rows).astype(np.int64))
            bounds = pa.array(np.append(0, np.cumsum(np.bincount(row[~found], minlength=batch.num_rows))), pa.int32())
            rare = [pa.ListArray.from_arrays(bounds, pa.array(x[~found])) for x in (pairs, times)]
            yield pa.RecordBatch.from_arrays([batch.column("row"), each(best[place] * often), each(n[place] * often), *rare], ["row", "n_best", "count_sum", "pairs", "times"])

    return aligned.select("row", "pairs", "times").mapInArrow(run, "row long, n_best long, count_sum long, pairs array<long>, times array<long>")


def align(docs: DataFrame, byte_level: str, sentences: bytes, groups_column: bool = True) -> DataFrame:
    """Align the tokens of two tokenizers in every whole text of ``docs`` (doc_id, text).

    ``byte_level`` is the JSON text of a byte-level BPE tokenizer file, which
    encodes a space and the text, and ``sentences`` the content of a
    sentencepiece model.  Names of special tokens are plain text.  Returns
    doc_id, n_a and n_b (tokens), n_groups, n_links (overlapping pairs of an a
    and a b token), n_best (links whose ids are linked in as many documents as
    any link of their a id), count_sum (that number of documents, summed over
    links), groups_sha256 and, if ``groups_column``, the groups themselves, as
    ``a1,a2|b1;a3|b2,b3``.

    A NULL or empty text, and one that a tokenizer doesn't keep byte for byte,
    has zeros and an empty string.  Repeated rows each give a row and count as
    documents of their own.
    """
    aligned = stored(_tokenized(docs, byte_level, sentences, groups_column), "alignments")
    counts = stored(pair_counts(aligned), "pair-counts")
    is_common = most_frequent(counts, COMMON_PAIRS)
    valued = stored(_valued(aligned, counts.filter(is_common)), "valued")
    rare = valued.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("x")).select("row", F.col("x.pairs").alias("pair"), "x.times")
    best = F.when(F.col("best"), F.col("times")).otherwise(0)
    rest = rare.join(counts.filter(~is_common), "pair").select("row", best.alias("n_best"), (F.col("n") * F.col("times")).alias("count_sum"))
    totals = valued.select(*rest.columns).unionByName(rest).groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return aligned.join(totals, "row").select("doc_id", *SIZES, "n_best", "count_sum", "groups_sha256", *["groups"] * groups_column)


def read_model(path: str | None = None) -> bytes:
    """A sentencepiece model; by default ``piece_bpe_32k.model`` in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


def aligned_documents(spark: SparkSession, root: str) -> DataFrame:
    """Alignment of the tokens that two public tokenizers make of all ``documents`` under ``root``."""
    return align(spark.read.parquet(f"{root}/documents.parquet"), read_tokenizer(), read_model(), groups_column=False)
