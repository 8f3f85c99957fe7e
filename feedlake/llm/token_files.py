"""Token ids in Parquet files that can be read in part.

Documents are stored in order of their ids, each with its list of token ids,
and with the place of its first token in the file.  Token ids, which repeat,
are dictionary-encoded; document ids and places, which rise, are
delta-encoded.  Row groups and pages have a set size, and page indexes let a
reader that wants some documents, or only lengths and places, skip the rest.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from feedlake.llm.bpe import CACHED_PIECES, HEAD, TextEncoder, piece_text, read_tokenizer
from feedlake.llm.storage import shared_path
from feedlake.llm.words import text_slices

END_ID = 2
JOINED_PIECES = 1 << 14
WRITER_OPTIONS = {
    "compression": "zstd",
    "parquet.writer.version": "v2",
    "parquet.block.size": str(64 << 20),
    "parquet.page.size": str(1 << 20),
    "parquet.page.row.count.limit": "2000",
    "parquet.enable.dictionary": "true",
    "parquet.enable.dictionary#doc_id": "false",
    "parquet.enable.dictionary#place": "false",
}


class LibraryEncoder(TextEncoder):
    """Encodes texts with the tokenizers library, which sees each recent piece of text once.

    Pieces that a space precedes go to the library as one text, which takes it
    about half the time.  Tokens stand for all bytes of a text, so their sizes
    tell which of them belong to a piece.
    """

    def __init__(self, tokenizer: str):
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        ids = self.tokenizer.get_vocab(with_added_tokens=False)
        self.sizes = np.zeros(max(ids.values()) + 1, np.int64)
        self.sizes[list(ids.values())] = [len(token) for token in ids]
        super().__init__({t.content: i for i, t in self.tokenizer.get_added_tokens_decoder().items()})
        self.pieces.most = CACHED_PIECES * 4

    def encode_pieces(self, pieces: list[str]) -> list[bytes]:
        first = [p for p in pieces if p.endswith(HEAD)]
        inner = [p for p in pieces if not p.endswith(HEAD)]
        found = dict(zip(first, self._apart(first))) if first else {}
        for at in range(0, len(inner), JOINED_PIECES):
            block = inner[at : at + JOINED_PIECES]
            found.update(zip(block, self._joined(block)))
        return [found[p] for p in pieces]

    def _joined(self, pieces: list[str]) -> list[bytes]:
        text = " " + " ".join(pieces)
        if self.cut and self.cut.search(text):
            return self._apart(pieces)
        ids = np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")
        reached = np.append(0, np.cumsum(self.sizes[ids]))
        ends = np.cumsum([0, *[len(p.encode()) + 1 for p in pieces]])
        bounds = np.searchsorted(reached, ends)
        if reached[-1] != ends[-1] or (reached[bounds] != ends).any():
            return self._apart(pieces)
        data, bounds = ids.tobytes(), (4 * bounds).tolist()
        return [data[a:b] for a, b in zip(bounds, bounds[1:])]

    def _apart(self, pieces: list[str]) -> list[bytes]:
        found = self.tokenizer.encode([piece_text(p) for p in pieces], is_pretokenized=True, add_special_tokens=False)
        ids = np.array(found.ids, "<u4").tobytes()
        bounds = (4 * np.searchsorted(np.array(found.word_ids, np.int64), np.arange(len(pieces) + 1))).tolist()
        return [ids[a:b] for a, b in zip(bounds, bounds[1:])]


@lru_cache(maxsize=1)
def _encoder(tokenizer: str) -> LibraryEncoder:
    return LibraryEncoder(tokenizer)


def write(docs: DataFrame, tokenizer: str, path: str) -> None:
    """Encode every whole text of ``docs`` (doc_id, text) and write the ids to the new folder ``path``.

    ``END_ID`` follows each document; a NULL or empty text has only that.
    Files hold doc_id, part (the rank of the file), place (ids before the
    document in its part), n_tokens and ids, by ascending doc_id, NULL first.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, place = _encoder(tokenizer), TaskContext.get().partitionId(), 0
        end = np.array([END_ID], "<u4").tobytes()
        for batch in text_slices(batches):
            ids = [x + end for x in encoder([t or "" for t in batch.column("text").to_pylist()])]
            bounds = np.cumsum([0, *[len(x) // 4 for x in ids]])
            lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(np.frombuffer(b"".join(ids), np.int32)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.full(len(ids), part, np.int32)), pa.array(place + bounds[:-1]), pa.array(np.diff(bounds)), lists],
                ["doc_id", "part", "place", "n_tokens", "ids"],
            )
            place += int(bounds[-1])

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(run, f"doc_id {doc_id}, part int, place long, n_tokens long, ids array<int>").write.options(**WRITER_OPTIONS).parquet(path)


def read(spark: SparkSession, path: str, *columns: str) -> DataFrame:
    """doc_id, start (the number of ids in all documents before it) and ``columns`` of written documents.

    Only the wanted columns are read.  The starts of parts come from a table
    with a row for each file, which is small enough to broadcast however many
    documents there are.
    """
    files = spark.read.parquet(path)
    sizes = files.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("first"))
    return files.join(F.broadcast(starts), "part").select("doc_id", (F.col("first") + F.col("place")).alias("start"), *columns)


def checksums(tokens: DataFrame) -> DataFrame:
    """doc_id, start, n_tokens and the CRC-32 of the ids as little-endian 32-bit integers."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("ids")
            values, bounds = lists.values.to_numpy().astype("<u4").tobytes(), (4 * lists.offsets.to_numpy().astype(np.int64)).tolist()
            sums = [zlib.crc32(memoryview(values)[a:b]) for a, b in zip(bounds, bounds[1:])]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("start"), batch.column("n_tokens"), pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    doc_id = tokens.schema["doc_id"].dataType.simpleString()
    return tokens.select("doc_id", "start", "n_tokens", "ids").mapInArrow(run, f"doc_id {doc_id}, start long, n_tokens long, ids_crc32 long")


def stored_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Write the tokens of all ``documents`` under ``root``, read them back and return their places and checksums."""
    path = shared_path(spark, "tokens")
    write(spark.read.parquet(f"{root}/documents.parquet"), read_tokenizer(), path)
    return checksums(read(spark, path, "n_tokens", "ids"))
