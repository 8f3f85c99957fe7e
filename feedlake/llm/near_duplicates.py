"""Near-duplicate documents by an LSH forest over MinHash signatures.

A document is the set of its distinct word shingles.  Equal sets are one
class from the start.  The signature of a class is cut into several keys of
minimum hashes, one for each tree of the forest.  Sorting all keys of a tree
puts similar classes side by side: the longer the common prefix, the more
similar.  Each class is paired with its next neighbours in every order, so
the depth at which two classes meet adapts to how crowded their region is,
and the number of pairs stays in proportion to the number of classes.  Pairs
are links only if their full sets are similar enough.

Where more classes share a prefix than are paired, a similar one may lie
beyond the next neighbours in all orders.  The classes of such crowded
regions are marked, and joined exactly through their rarest shingles.
"""

from __future__ import annotations

import hashlib
import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.llm.similar_sets import class_groups, linked_sets, profiles
from feedlake.llm.storage import sent_if_small, stored
from feedlake.llm.words import SHORT_SLICE_BYTES, mix, shingles, text_slices
from feedlake.operators.graph import connected_components

TREES = 16
DEPTH = 8
LEAST_DEPTH = 2
NEIGHBOURS = 2
_SEEDS = mix(np.arange(1, TREES * DEPTH + 1, dtype=np.uint64)) | np.uint64(1)


def _binary(data: bytes, bounds: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data)])


def signatures(docs: DataFrame, size: int) -> DataFrame:
    """doc_id, n_shingles, set_id (equal for equal sets) and the minimum hashes of every document."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, limit=SHORT_SLICE_BYTES):
            value, first = shingles(batch.column("text"), size)
            counts = np.diff(first)
            full = np.flatnonzero(counts)
            least = np.zeros((batch.num_rows, len(_SEEDS)), ">u4")
            for i, seed in enumerate(_SEEDS if len(full) else []):
                least[full, i] = np.minimum.reduceat(((value ^ seed) * seed) >> np.uint64(32), first[full])
            data = value.tobytes()
            sets = [hashlib.blake2b(data[8 * a : 8 * b], digest_size=16).digest() for a, b in zip(first, first[1:])]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").cast(pa.int64()),
                    pa.array(counts.astype(np.int64)),
                    pa.array(sets, pa.binary()),
                    _binary(least.tobytes(), np.arange(batch.num_rows + 1) * 4 * len(_SEEDS)),
                ],
                ["doc_id", "n_shingles", "set_id", "signature"],
            )

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_shingles long, set_id binary, signature binary")


def forest_neighbours(classes: DataFrame, least_similarity: float) -> DataFrame:
    """Pairs (src, dst) of classes that are neighbours in the sorted order of any tree.

    ``classes`` has (lead, n_shingles, signature).  Neighbours count if their
    keys share ``LEAST_DEPTH`` hashes at least and their set sizes allow the
    wanted similarity.  A class with even more such neighbours than are paired
    is also returned as a pair with itself.
    """
    width = 4 * DEPTH
    keys = classes.select(
        "lead", "n_shingles", F.explode(F.transform(F.sequence(F.lit(0), F.lit(TREES - 1)), lambda t: F.struct(t.alias("tree"), F.substring("signature", t * width + 1, F.lit(width)).alias("key")))).alias("x")
    ).select("x.tree", "x.key", "lead", "n_shingles")

    def pairs(tree, key, lead, size) -> pa.RecordBatch:
        src, dst = [lead[:0]], [lead[:0]]
        for step in range(1, NEIGHBOURS + 2):
            if len(lead) > step:
                near = (tree[step:] == tree[:-step]) & (key[step:, :LEAST_DEPTH] == key[:-step, :LEAST_DEPTH]).all(axis=1)
                a, b = size[step:], size[:-step]
                near &= np.minimum(a, b) >= least_similarity * np.maximum(a, b)
                ends = lead[:-step][near], lead[step:][near]
                src.append(ends[0] if step <= NEIGHBOURS else np.concatenate(ends))
                dst.append(ends[1] if step <= NEIGHBOURS else np.concatenate(ends))
        a, b = np.concatenate(src), np.concatenate(dst)
        none = pa.nulls(len(a))
        return pa.RecordBatch.from_arrays(
            [pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b)), none.cast(pa.int32()), none.cast(pa.binary()), none.cast(pa.int64())], names
        )

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            if not batch.num_rows:
                continue
            own = [
                batch.column("tree").to_numpy(),
                np.frombuffer(b"".join(batch.column("key").to_pylist()), ">u4").reshape(-1, DEPTH),
                batch.column("lead").to_numpy(),
                batch.column("n_shingles").to_numpy(),
            ]
            if last is None:
                yield border(own, slice(0, NEIGHBOURS + 1))
            else:
                own = [np.concatenate([a, b]) for a, b in zip(last, own)]
            yield pairs(*own)
            last = [x[-NEIGHBOURS - 1 :] for x in own]
        if last is not None:
            yield border(last, slice(None))

    def border(rows, part) -> pa.RecordBatch:
        tree, key, lead, size = (x[part] for x in rows)
        return pa.RecordBatch.from_arrays([pa.array(lead), pa.nulls(len(lead)).cast(pa.int64()), pa.array(tree), pa.array([k.tobytes() for k in key], pa.binary()), pa.array(size)], names)

    names = ["src", "dst", "tree", "key", "n_shingles"]
    schema = "src long, dst long, tree int, key binary, n_shingles long"
    found = stored(keys.repartitionByRange("tree", "key", "lead").sortWithinPartitions("tree", "key", "lead").mapInArrow(run, schema), "neighbours")
    # A few rows from both ends of each sorted partition, whose neighbours may lie in the next one.
    ends = found.filter("dst IS NULL").select("tree", "key", F.col("src").alias("lead"), "n_shingles").distinct()
    across = ends.coalesce(1).sortWithinPartitions("tree", "key", "lead").mapInArrow(run, schema)
    return found.unionByName(across).filter("dst IS NOT NULL").select("src", "dst").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Find groups of near-duplicate documents.

    Takes ``doc_id`` and ``text`` of ``docs``; other columns are ignored.
    Documents are linked if their shingle sets have a Jaccard similarity of
    ``percent`` or more.  Returns a row for each row of ``docs``: doc_id,
    n_shingles, component_id (the smallest doc_id that links reach) and kept
    (whether that is the document itself).  A document without words is
    linked with nothing, and one with a NULL doc_id stays alone, with a NULL
    component_id, and is kept.
    """
    all_docs = stored(signatures(docs, shingle_words), "signatures")
    named = all_docs.filter("doc_id IS NOT NULL AND n_shingles > 0")
    leads = named.groupBy("set_id").agg(F.min("doc_id").alias("lead"))
    heads = named.join(leads, "set_id").filter("doc_id = lead").dropDuplicates(["set_id"]).select("lead", "set_id", "n_shingles", "signature")
    found = stored(forest_neighbours(heads, percent / 100), "pairs")
    crowded = stored(found.filter("src = dst").select(F.col("src").alias("lead")), "crowded")
    inside = lambda end: crowded.select(F.col("lead").alias(end), F.lit(True).alias(f"{end}_crowded"))
    pairs = found.filter("src != dst").join(inside("src"), "src", "left").join(inside("dst"), "dst", "left")
    pairs = stored(pairs.filter("src_crowded IS NULL OR dst_crowded IS NULL").select("src", "dst"), "apart")
    classes = heads.select(F.col("lead").alias("c"), "lead", "set_id")
    links = linked_sets(pairs, classes, docs, shingle_words, percent)

    texts = docs.select(F.col("doc_id").cast("long").alias("lead"), "text").join(sent_if_small(crowded), "lead").withColumnRenamed("lead", "doc_id")
    among = profiles(texts, shingle_words, percent).select(F.col("doc_id").alias("c"), F.col("doc_id").alias("lead"), "set_id", F.col("n_shingles").alias("n"), "first", "bits")
    groups = class_groups(stored(among.join(classes.select("c", "set_id"), ["c", "set_id"], "left_semi").dropDuplicates(["c"]), "classes"), docs, shingle_words, percent)
    links = links.unionByName(groups.select(F.col("c").alias("src"), F.col("group").alias("dst")).filter("src != dst"))
    groups = connected_components(links).withColumnRenamed("v", "lead")

    reached = leads.join(groups, "lead", "left").select("set_id", F.coalesce("component", "lead").alias("component_id"))
    rows = all_docs.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("set_id")).alias("set_id"))
    rows = rows.join(reached, "set_id", "left").withColumn("component_id", F.coalesce(F.when(F.col("doc_id").isNotNull(), F.col("component_id")), "doc_id"))
    return rows.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near-duplicates among all ``documents`` under ``root``, by shingles of four words."""
    return near_duplicates(spark.read.parquet(f"{root}/documents.parquet"), shingle_words=4)
