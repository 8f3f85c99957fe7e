"""Byte-pair encoding by proposing tokens, checking neighbours and merging only what fails.

A tokenizer file lists merges by rank.  Encoding a word merges its pair of
lowest rank again and again.  Most words come out as their greedy longest
tokens, and that can be verified without merging: a sequence of tokens is the
encoding exactly if each two neighbours, on their own, would stay two tokens.
So an automaton proposes the longest tokens of all new words in one pass,
array operations test every pair of neighbours, and only the words with a
failing pair are merged step by step.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
import re
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession

from feedlake.llm.words import text_slices

#: Pieces and words whose ids a task remembers; a million of them take about 200 MB.
CACHED_PIECES = 1 << 17
#: Marks the first piece of a text, which no space precedes.  A lone surrogate is never part of a text.
HEAD = "\ud800"
LOCKSTEP_BYTES = 64
LOCKSTEP_WORDS = 4096
NEVER = np.iinfo(np.int64).max
#: Splits text into words before merging; the pattern belongs to the byte-level vocabulary format.
PRETOKEN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
_LOOSE_SPACE = re.compile(r" (?:\s|$)")
_OPENING_SPACE = re.compile(r" (?=\S)")


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabulary files.

    Printable Latin-1 characters stand for themselves; the other bytes, in
    order, take the characters from U+0100 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class Vocabulary:
    """Tokens, merges and special tokens of a byte-level BPE tokenizer file (its JSON text)."""

    def __init__(self, text: str):
        spec = json.loads(text)
        symbols = byte_symbols()
        ids = spec["model"]["vocab"]
        self.special = {x["content"]: x["id"] for x in spec.get("added_tokens", [])}
        size = 1 + max([*ids.values(), *self.special.values()])
        self.tokens = [b""] * size
        for token, i in ids.items():
            self.tokens[i] = bytes(symbols[c] for c in token)
        for token, i in self.special.items():
            self.tokens[i] = token.encode()
        self.byte_ids = {self.tokens[i][0]: i for i in ids.values() if len(self.tokens[i]) == 1}
        self.ids_of_bytes = np.array([self.byte_ids[b] for b in range(256)])

        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in spec["model"]["merges"]]
        left = np.array([ids[a] for a, _ in pairs], np.int64)
        right = np.array([ids[b] for _, b in pairs], np.int64)
        self.made = made = np.array([ids[a + b] for a, b in pairs], np.int64)
        self.merges = {(a, b): (rank, c) for rank, (a, b, c) in enumerate(zip(left.tolist(), right.tolist(), made.tolist()))}
        #: For each token, the merge that makes it: its rank (-1 for a byte) and its parts.
        self.rank = np.full(size, -1, np.int64)
        self.left, self.right = np.zeros(size, np.int64), np.zeros(size, np.int64)
        self.rank[made], self.left[made], self.right[made] = np.arange(len(pairs)), left, right
        keys = left * size + right
        order = np.argsort(keys, kind="stable")
        self.pair_keys, self.pair_ranks, self.size = keys[order], order, size
        #: Tokens that merging really leaves whole; pairs with others are always merged step by step.
        self.whole = np.bincount(made, minlength=size) <= 1
        self.whole[made] &= self.apart(left, right, joined=True)

        self.lengths = np.array([len(t) for t in self.tokens])
        self.automaton = ahocorasick.Automaton()
        for i in ids.values():
            self.automaton.add_word(self.tokens[i].decode("latin-1"), i)
        self.automaton.make_automaton()

    def pair_rank(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Rank of the merge of each pair, or NEVER."""
        keys = a * self.size + b
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == keys, self.pair_ranks[at], NEVER)

    def apart(self, a: np.ndarray, b: np.ndarray, joined: bool = False) -> np.ndarray:
        """Whether merging the bytes of each pair yields just these two tokens.

        Merges run in rank order, so undoing the later merge of the two
        tokens step by step visits every two pieces that ever met at the
        border.  They would have merged there if their merge ranks before
        those that took each of them away (on the left side, an equal rank
        wins, as merging goes from left to right).  With ``joined``, the
        final merge of the two whole tokens is left out.
        """
        result = np.ones(len(a), bool)
        live, first = np.arange(len(a)), joined
        left_gone, right_gone = np.full(len(a), NEVER), np.full(len(a), NEVER)
        while live.size:
            if not first:
                rank = self.pair_rank(a, b)
                crossed = (rank < left_gone) & (rank <= right_gone)
                result[live[crossed]] = False
            else:
                crossed = np.zeros(len(a), bool)
            first = False
            stay = ~crossed & ((self.rank[a] >= 0) | (self.rank[b] >= 0))
            live, a, b, left_gone, right_gone = live[stay], a[stay], b[stay], left_gone[stay], right_gone[stay]
            undo_left = self.rank[a] > self.rank[b]
            left_gone = np.where(undo_left, self.rank[a], left_gone)
            right_gone = np.where(undo_left, right_gone, self.rank[b])
            a, b = np.where(undo_left, self.right[a], a), np.where(undo_left, b, self.left[b])
        return result

    def merge(self, word: bytes) -> list[int]:
        """Encode one word of any length by exact merging."""
        ids: list[int | None] = [self.byte_ids[b] for b in word]
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        queue = [(self.merges[p][0], i, p) for i, p in enumerate(zip(ids, ids[1:])) if p in self.merges]
        heapq.heapify(queue)
        while queue:
            _, i, pair = heapq.heappop(queue)
            j = after[i]
            if j >= len(ids) or (ids[i], ids[j]) != pair:
                continue
            ids[i], ids[j], after[i] = self.merges[pair][1], None, after[j]
            if after[i] < len(ids):
                before[after[i]] = i
            for x, y in ((before[i], i), (i, after[i])):
                if x >= 0 and y < len(ids) and (p := (ids[x], ids[y])) in self.merges:
                    heapq.heappush(queue, (self.merges[p][0], x, p))
        return [i for i in ids if i is not None]

    def merge_all(self, words: list[bytes]) -> list[list[int]]:
        """Encode short words by exact merging, one merge of every word at a time.

        Each word is a row of symbols, padded with -1.  A step finds every
        row's leftmost pair of lowest rank, replaces it by the token it makes
        and moves the rest of the row up.
        """
        width = max(map(len, words)) + 1
        sizes = np.array([len(w) for w in words])
        ids = np.full((len(words), width), -1, np.int64)
        ids[np.arange(width) < sizes[:, None]] = self.ids_of_bytes[np.frombuffer(b"".join(words), np.uint8)]
        rank = np.where(ids[:, 1:] >= 0, self.pair_rank(ids[:, :-1], ids[:, 1:]), NEVER)
        done: list[list[int]] = [[]] * len(words)
        live = np.arange(len(words))
        while live.size:
            rows, at = np.arange(len(live)), rank.argmin(axis=1)
            lowest = rank[rows, at]
            for i in np.flatnonzero(lowest == NEVER):
                done[live[i]] = ids[i, : np.count_nonzero(ids[i] >= 0)].tolist()
            more = lowest < NEVER
            live, ids, rank, at, rows = live[more], ids[more], rank[more], at[more], rows[: more.sum()]
            ids[rows, at] = self.made[lowest[more]]
            column = np.arange(ids.shape[1] - 1)
            ids[:, :-1] = np.take_along_axis(ids, column + (column > at[:, None]), 1)
            ids[:, -1] = -1
            rank[:, :-1] = np.take_along_axis(rank, column[:-1] + (column[:-1] >= at[:, None]), 1)
            rank[:, -1] = NEVER
            for x in (at - 1, at):
                beside = (x >= 0) & (ids[rows, x + 1] >= 0)
                rank[rows[beside], x[beside]] = self.pair_rank(ids[rows[beside], x[beside]], ids[rows[beside], x[beside] + 1])
                rank[rows[~beside & (x >= 0)], x[~beside & (x >= 0)]] = NEVER
        return done

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Ids of words, as little-endian 32-bit integers.

        Proposes the longest tokens, checks all neighbours, and merges the
        words that fail.
        """
        raw = [w.encode() for w in words]
        joined = "\u0100".join([w.decode("latin-1") for w in raw])
        found = np.array([x for hit in self.automaton.iter_long(joined) for x in hit], np.int64).reshape(-1, 2)
        ends, ids = found[:, 0] + 1, found[:, 1]
        sizes = np.array([len(w) for w in raw], np.int64)
        starts = np.cumsum(sizes + 1) - sizes - 1
        owner = np.searchsorted(starts, ends - self.lengths[ids], side="right") - 1
        bad = np.bincount(owner, self.lengths[ids], minlength=len(raw)) != sizes
        bad[owner[~self.whole[ids]]] = True
        beside = np.flatnonzero(owner[:-1] == owner[1:])
        bad[owner[beside[~self.apart(ids[beside], ids[beside + 1])]]] = True

        bounds = (4 * np.searchsorted(owner, np.arange(len(raw) + 1))).tolist()
        proposed = ids.astype("<u4").tobytes()
        out = [proposed[a:b] for a, b in zip(bounds, bounds[1:])]
        short = np.flatnonzero(bad & (sizes <= LOCKSTEP_BYTES))
        short = short[np.argsort(sizes[short], kind="stable")]
        for at in range(0, len(short), LOCKSTEP_WORDS):
            block = short[at : at + LOCKSTEP_WORDS].tolist()
            for i, x in zip(block, self.merge_all([raw[i] for i in block])):
                out[i] = np.array(x, "<u4").tobytes()
        for i in np.flatnonzero(bad & (sizes > LOCKSTEP_BYTES)):
            out[i] = np.array(self.merge(raw[i]), "<u4").tobytes()
        return out

    def decode(self, ids: list[int]) -> str:
        """The text of token ids; bytes that are no valid UTF-8 become U+FFFD."""
        return b"".join(map(self.tokens.__getitem__, ids)).decode("utf-8", "replace")


class RecentIds(dict):
    """Ids by word.  When full, it forgets the words that came in one batch only."""

    def __init__(self, encode: Callable[[list[str]], list[bytes]], most: int = CACHED_PIECES):
        super().__init__()
        self.encode, self.most, self.again = encode, most, set()

    def learn(self, words: set[str]) -> None:
        """Make sure that the ids of all ``words`` are known."""
        new = words.difference(self)
        self.again |= words - new
        if len(self) > self.most:
            kept = {w: self[w] for w in self.again}
            self.clear()
            self.update(kept if len(kept) < self.most // 2 else {})
            self.again = set()
            new = words.difference(self)
        if new := list(new):
            self.update(zip(new, self.encode(new)))


def piece_text(piece: str) -> str:
    """The characters that a piece of ``TextEncoder`` stands for."""
    return piece[:-1] if piece.endswith(HEAD) else " " + piece


class TextEncoder(ABC):
    """Encodes whole texts, remembering the ids of recent pieces.

    A space before a visible character always opens a new word, so texts are
    first cut there, which is fast, and ``encode_pieces`` only sees pieces
    that are not yet known.  Special tokens are cut out before and have fixed
    ids.
    """

    def __init__(self, special: dict[str, int]):
        self.pieces = RecentIds(self.encode_pieces)
        self.special = {k: np.array([v], "<u4").tobytes() for k, v in special.items()}
        self.cut = re.compile("(" + "|".join(map(re.escape, sorted(special, key=len, reverse=True))) + ")") if special else None

    @staticmethod
    def _pieces(text: str) -> list[str]:
        """Cut at spaces that open a word.  A piece stands for itself after such a space; the first one ends in a mark."""
        pieces = _OPENING_SPACE.split(text) if _LOOSE_SPACE.search(text) else text.split(" ")
        pieces[0] += HEAD
        return pieces

    @abstractmethod
    def encode_pieces(self, pieces: list[str]) -> list[bytes]:
        """Ids of each piece as little-endian 32-bit integers."""

    def __call__(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian 32-bit integers."""
        plain = [bool(t) and not _LOOSE_SPACE.search(t) and not (self.cut and self.cut.search(t)) for t in texts]
        spaced = iter(self._encode_spaced([t for t, p in zip(texts, plain) if p]))
        others = iter(self._encode_any([t for t, p in zip(texts, plain) if not p]))
        return [next(spaced if p else others) for p in plain]

    def _encode_spaced(self, texts: list[str]) -> list[bytes]:
        """Ids of texts without special tokens in which every space opens a word.

        Array operations find the distinct pieces and put their ids in place.
        """
        if not texts:
            return []
        lists = pc.split_pattern(pa.array(texts, pa.string()), " ")
        bounds, pieces = lists.offsets.to_numpy(), lists.values
        inner = np.ones(len(pieces), bool)
        inner[bounds[:-1]] = False
        coded = pieces.filter(pa.array(inner)).dictionary_encode()
        names = coded.dictionary.to_numpy(zero_copy_only=False).tolist() + [p + HEAD for p in pieces.take(pa.array(bounds[:-1])).to_pylist()]
        self.pieces.learn(set(names))
        known = list(map(self.pieces.__getitem__, names))
        code = np.empty(len(pieces), np.int64)
        code[inner], code[bounds[:-1]] = coded.indices.to_numpy(), np.arange(len(names) - len(texts), len(names))

        sizes = np.array([len(x) // 4 for x in known], np.int64)
        n = sizes[code]
        reached = np.append(0, np.cumsum(n))
        at = np.repeat((np.cumsum(sizes) - sizes)[code] - reached[:-1], n) + np.arange(reached[-1])
        data, ends = np.frombuffer(b"".join(known), "<u4")[at].tobytes(), (4 * reached[bounds]).tolist()
        return [data[a:b] for a, b in zip(ends, ends[1:])]

    def _encode_any(self, texts: list[str]) -> list[bytes]:
        runs = []
        for text in texts:
            parts = self.cut.split(text) if self.cut and self.cut.search(text) else [text]
            runs.append([x if x in self.special else self._pieces(x) for x in parts])
        split = [run for own in runs for run in own if isinstance(run, list)]
        self.pieces.learn({piece for run in split for piece in run})
        known = self.pieces.__getitem__
        return [b"".join([self.special[run] if isinstance(run, str) else b"".join(map(known, run)) for run in own]) for own in runs]


class WordEncoder(TextEncoder):
    """Cuts pieces into words by the split pattern and encodes each recent word once."""

    def __init__(self, vocabulary: Vocabulary):
        self.words = RecentIds(vocabulary.encode_words)
        super().__init__(vocabulary.special)

    def encode_pieces(self, pieces: list[str]) -> list[bytes]:
        split = [PRETOKEN.findall(piece_text(piece)) for piece in pieces]
        self.words.learn({w for words in split for w in words})
        known = self.words.__getitem__
        return [b"".join(map(known, words)) for words in split]


@lru_cache(maxsize=1)
def _encoder(tokenizer: str) -> tuple[Vocabulary, TextEncoder]:
    vocabulary = Vocabulary(tokenizer)
    return vocabulary, WordEncoder(vocabulary)


def read_tokenizer(path: str | None = None) -> str:
    """JSON text of a tokenizer file; by default ``byte_bpe_50k.json`` in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def encode(docs: DataFrame, tokenizer: str, ids_column: bool = True) -> DataFrame:
    """Encode every whole text and decode it again.

    Takes ``doc_id`` and ``text`` of ``docs`` and the JSON text of a
    byte-level BPE tokenizer file.  Returns doc_id, n_tokens, ids_sha256 (of
    the decimal ids joined by commas), decoded_sha256 (of the decoded text)
    and, if ``ids_column``, the ids themselves.  A NULL or empty text has no
    tokens; repeated rows each give a row.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, encoder = _encoder(tokenizer)
        decimal = [str(i) for i in range(vocabulary.size)]
        for batch in text_slices(batches):
            ids = [np.frombuffer(x, "<u4") for x in encoder([t or "" for t in batch.column("text").to_pylist()])]
            sizes = [len(x) for x in ids]
            lists = [x.tolist() for x in ids]
            columns = [
                batch.column("doc_id"),
                pa.array(sizes, pa.int64()),
                pa.array([hashlib.sha256(",".join(map(decimal.__getitem__, x)).encode()).hexdigest() for x in lists]),
                pa.array([hashlib.sha256(vocabulary.decode(x).encode()).hexdigest() for x in lists]),
            ]
            if ids_column:
                bounds = pa.array(np.cumsum([0, *sizes]), pa.int32())
                columns.append(pa.ListArray.from_arrays(bounds, pa.array(np.concatenate([*ids, []]).astype(np.int32))))
            yield pa.RecordBatch.from_arrays(columns, names)

    names = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256", *["ids"] * ids_column]
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string" + ", ids array<int>" * ids_column)


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Token counts and checksums of all ``documents`` under ``root``, encoded and decoded."""
    return encode(spark.read.parquet(f"{root}/documents.parquet"), read_tokenizer(), ids_column=False)
