"""Exact join of documents whose word shingles are nearly the same, skipping what set relations rule out.

A document is the set of its distinct shingles, and equal sets are one class.
Two sets that are similar enough share one of their first few shingles when
these are ordered from rare to common, so an index lists, for each shingle,
the classes that have it among their first ones, and where.

Two relations keep the work in proportion to the index.  *Within the lists:*
from the places of a shared shingle follows how much two sets can have in
common at most.  Lists are cut into blocks with their least and greatest
sizes and places, and blocks that can't match are skipped whole.  *Between
answers:* each class is first compared with the leader of its list.  If they
are linked, it belongs to the leader's group and takes over the group's
answers; afterwards it is compared only with classes of other groups.  So a
list of near copies, however long, needs one comparison for each of them.

Sets that are almost similar enough may still form many pairs.  These are
not listed: they only tell which classes lie in one *region*.  The whole sets
of a region are then compared block by block with matrix products, which
return no more links than join the classes of a block.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.llm.storage import sent_if_small, stored
from feedlake.llm.words import SHORT_SLICE_BYTES, SLICE_BYTES, most_frequent, shingles, text_slices
from feedlake.operators.graph import connected_components

#: Shingles that texts near each other share; they only set the order, so any number gives right results.
COMMON_SHINGLES = 1 << 20
LEAST_REPEATS = 3
BLOCK = 128
#: Whole sets are compared in blocks with at most so many shingles, and so many of these at a time.
BLOCK_SHINGLES = 1 << 17
PRODUCT_SHINGLES = 1 << 13
COMPARED = 1 << 20
#: The first shingles of a class set one of so many bits each.  With too few, long texts all look alike.
BITS = 1 << 10
#: A class in a list.
_ENTRY = np.dtype([("c", "<i8"), ("component", "<i8"), ("n", "<i8"), ("at", "<i8"), ("bits", "<u8", BITS // 64)])


def common_shingles(docs: DataFrame, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The most common shingles, sorted, and about how many texts have each.

    Only repeats among texts that lie together are counted, which finds all
    shingles common enough to matter without exchanging the others.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, limit=2 * SLICE_BYTES):
            parts = [shingles(part.column("text"), size)[0] for part in text_slices([batch], limit=SHORT_SLICE_BYTES)]
            value, n = np.unique(np.concatenate(parts), return_counts=True)
            kept = n >= LEAST_REPEATS
            yield pa.RecordBatch.from_arrays([pa.array(value[kept].view(np.int64)), pa.array(n[kept])], ["shingle", "n"])

    counts = stored(docs.select("text").mapInArrow(run, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n")), "common")
    table = counts.filter(most_frequent(counts, COMMON_SHINGLES)).toArrow().to_pandas()
    value = table["shingle"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(value)
    return value[order], table["n"].to_numpy(np.int64)[order]


def n_first(n: np.ndarray, percent: int) -> np.ndarray:
    """How many of its first shingles a set of n has to list, to share one of them with every set that it is linked with."""
    return n + percent * n // -100 + 1


def profiles(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """doc_id, n_shingles, set_id (equal for equal sets), first (the rarest shingles, of which similar sets share one) and their bits."""
    common = docs.sparkSession.sparkContext.broadcast(common_shingles(docs, size))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, n = common.value
        for batch in text_slices(batches, limit=SHORT_SLICE_BYTES):
            value, first = shingles(batch.column("text"), size)
            sizes, data = np.diff(first), value.tobytes()
            sets = [hashlib.blake2b(data[8 * a : 8 * b], digest_size=16).digest() for a, b in zip(first, first[1:])]
            wanted = np.where(100 * sizes >= percent * (sizes + 1), n_first(sizes, percent), 0)
            place = np.minimum(np.searchsorted(known, value), max(len(known) - 1, 0))
            times = np.where(known[place] == value, n[place], 0) if len(known) else np.zeros(len(value), np.int64)
            order = np.lexsort((value, times, np.repeat(np.arange(len(sizes)), sizes)))
            early = np.arange(len(value)) - np.repeat(first[:-1], sizes) < np.repeat(wanted, sizes)
            bounds, rarest = pa.array(np.append(0, np.cumsum(wanted)), pa.int32()), value[order][early]
            bits = np.zeros((len(sizes), BITS // 64), np.uint64)
            row, bit = np.repeat(np.arange(len(sizes)), wanted), rarest & np.uint64(BITS - 1)
            np.bitwise_or.at(bits, (row, (bit >> np.uint64(6)).astype(np.int64)), np.uint64(1) << (bit & np.uint64(63)))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").cast(pa.int64()),
                    pa.array(sizes.astype(np.int64)),
                    pa.array(sets, pa.binary()),
                    pa.ListArray.from_arrays(bounds, pa.array(rarest.view(np.int64))),
                    pa.array([b.tobytes() for b in bits], pa.binary()),
                ],
                ["doc_id", "n_shingles", "set_id", "first", "bits"],
            )

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_shingles long, set_id binary, first array<long>, bits binary")


def _can_link(percent: int, n: Column, at: Column, other_n: Column, other_at: Column) -> Column:
    """Whether sets can be similar enough if the first shingle they share has these places in them."""
    return F.least(n - at, other_n - other_at) * (100 + percent) >= percent * (n + other_n)


def shared_lists(index: DataFrame) -> DataFrame:
    """Rows (token, c, n, at) of ``index`` whose token others have too, each with the leader of its list.

    A list is in order of places, and its first class leads it.  Long lists
    may lie in several partitions; each part then has a leader of its own and
    is marked as ``open``.
    """

    def rows(columns: list[np.ndarray], leader: np.ndarray, open_: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([*map(pa.array, [*columns, *leader.T, open_])], names)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = leads = first_token = None  # the last row so far, the leader of its list, and the first token
        for batch in batches:
            if not batch.num_rows:
                continue
            own = np.stack([batch.column(x).to_numpy() for x in ("token", "c", "n", "at")])
            if held is None:
                first_token = own[0, 0]
            else:
                own = np.concatenate([held, own], axis=1)
            new = np.append(True, own[0, 1:] != own[0, :-1])
            start = np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))
            leader = own[1:, start].T.copy()
            if held is not None:
                leader[start == 0] = leads
            alone = new[:-1] & new[1:]
            if held is not None:
                alone[0] = new[1] and leads[0] == own[1, 0]
            kept = np.flatnonzero(~alone | (own[0, :-1] == first_token))
            yield rows(list(own[:, kept]), leader[kept], own[0, kept] == first_token)
            held, leads = own[:, -1:], leader[-1]
        if held is not None:
            yield rows(list(held), leads[None], np.array([True]))

    names = ["token", "c", "n", "at", "leader", "leader_n", "leader_at", "open"]
    order = ["token", "at", "c"]
    return index.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(run, ", ".join(f"{x} long" for x in names[:-1]) + ", open boolean")


def leader_pairs(lists: DataFrame, percent: int) -> DataFrame:
    """Distinct pairs (src, dst) of each class and the leaders of its lists, as far as they can be linked.

    The leaders of the parts of one list are paired with the first of them.
    """
    parts = lists.filter("open").select("token", F.struct("leader_at", "leader", "leader_n").alias("part")).distinct()
    tops = parts.groupBy("token").agg(F.min("part").alias("top"))
    between = parts.join(tops, "token").select(
        F.col("part.leader").alias("c"), F.col("part.leader_n").alias("n"), F.col("part.leader_at").alias("at"), "top.leader", "top.leader_n", "top.leader_at"
    )
    pairs = lists.select(*between.columns).unionByName(between).filter("c != leader")
    pairs = pairs.filter(_can_link(percent, *map(F.col, ("n", "at", "leader_n", "leader_at"))))
    return pairs.select(F.least("c", "leader").alias("src"), F.greatest("c", "leader").alias("dst")).distinct()


def _can_match(x: np.ndarray, y: np.ndarray, percent: int) -> np.ndarray:
    """Whether two entries of a list belong to different groups and can still be linked.

    Linked sets have so many of their first shingles in common (see
    ``plausible``) that the other first ones are few.  A bit that only one of
    them has set stands for at least one of these.
    """
    shared = -(-percent * (x["n"] + y["n"]) // (100 + percent))
    can = (x["component"] != y["component"]) & (np.minimum(x["n"] - x["at"], y["n"] - y["at"]) >= shared)
    at = np.flatnonzero(can)
    a, b = x[at], y[at]
    first_a, first_b = (n_first(v["n"], percent) for v in (a, b))
    common = shared[at] + np.minimum(first_a - a["n"], first_b - b["n"])
    others = lambda v, w: np.bitwise_count(v["bits"] & ~w["bits"]).sum(axis=1, dtype=np.int64)
    can[at] = (others(a, b) <= first_a - common) & (others(b, a) <= first_b - common)
    return can


def _joined(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fewest pairs that connect the same numbers as these do: each number with the least one that it reaches."""
    numbers, ends = np.unique(np.concatenate([src, dst]), return_inverse=True)
    a, b = ends.reshape(2, -1)
    least = np.arange(len(numbers))
    while True:
        low, new = np.minimum(least[a], least[b]), least.copy()
        for at in (a, b, least[a], least[b]):
            np.minimum.at(new, at, low)
        new = new[new]
        if (new == least).all():
            others = np.flatnonzero(least != np.arange(len(numbers)))
            return numbers[least[others]], numbers[others]
        least = new


def _alike(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Whether entries have clearly more bits in common than unrelated sets with as many bits."""
    n_x, n_y, both = (np.bitwise_count(bits).sum(axis=1, dtype=np.int64) for bits in (x["bits"], y["bits"], x["bits"] & y["bits"]))
    by_chance = n_x * n_y / BITS
    return both - by_chance > (np.minimum(n_x, n_y) - by_chance) / 5


def _matches(x: np.ndarray, y: np.ndarray, n_x: np.ndarray, n_y: np.ndarray, percent: int) -> list[np.ndarray]:
    """What can match between the entries x and y of each pair of blocks, which have these sizes: src, dst and alike.

    Near copies can form many pairs, so those that are ``alike`` are only
    connected.  Others, which share a shingle by chance, are few; each pair is
    returned, as most of them turn out to have nothing else in common.
    """
    alike, others = ([(x["c"][:0], x["c"][:0])] for _ in range(2))
    first_x, first_y, work = np.cumsum(n_x) - n_x, np.cumsum(n_y) - n_y, np.cumsum(n_x * n_y)
    at = 0
    while at < len(n_x):
        before = work[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(work, before + COMPARED, side="right")))
        size = (n_x * n_y)[at:to]
        each = np.arange(work[to - 1] - before) - np.repeat(work[at:to] - size - before, size)
        per, start_x, start_y = (np.repeat(v[at:to], size) for v in (n_y, first_x, first_y))
        i, j = start_x + each // per, start_y + each % per
        differ = x["component"][i] != y["component"][j]
        a, b = x[i[differ]], y[j[differ]]
        can = _can_match(a, b, percent)
        a, b = a[can], b[can]
        near = _alike(a, b)
        alike.append(_joined(a["c"][near], b["c"][near]))
        others.append((np.minimum(a["c"], b["c"])[~near], np.maximum(a["c"], b["c"])[~near]))
        at = to
    alike = _joined(*map(np.concatenate, zip(*alike)))
    src, dst = map(np.concatenate, zip(alike, *others))
    return [src, dst, np.arange(len(src)) < len(alike[0])]


def _blocks(entries: DataFrame, percent: int) -> DataFrame:
    """Lists cut into blocks of neighbouring entries: pairs (src, dst, alike) that can match within a block (see ``_matches``), and blocks.

    Only blocks whose list may go on elsewhere are returned, each with the
    bounds of its components, sizes and places.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            token = batch.column("token").to_numpy()
            own = np.empty(len(token), _ENTRY)
            for name in ("c", "component", "n", "at"):
                own[name] = batch.column(name).to_numpy()
            own["bits"] = np.frombuffer(b"".join(batch.column("bits").to_pylist()), "<u8").reshape(-1, BITS // 64)
            new = np.append(True, token[1:] != token[:-1])
            start = np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))
            cut = np.flatnonzero((np.arange(len(token)) - start) % BLOCK == 0)
            size = np.diff(np.append(cut, len(token)))
            found = _matches(own, own, size, size, percent)
            yield pa.RecordBatch.from_arrays([*map(pa.array, found), *[pa.nulls(len(found[0]), t) for t in kinds]], names)

            many = np.append(cut[1:] == start[cut[1:]], True)  # the next block opens another list
            going_on = ~(many & (cut == start[cut])) | (token[cut] == token[0]) | (token[cut] == token[-1])
            ends = np.append(cut, len(token))
            kept = np.flatnonzero(going_on)
            least, most = (lambda x, f=f: pa.array(f.reduceat(x, cut)[kept]) for f in (np.minimum, np.maximum))
            held = pa.array([own[ends[k] : ends[k + 1]].tobytes() for k in kept], pa.binary())
            component, n = own["component"], own["n"]
            bounds = [pa.array(token[cut][kept]), least(component), most(component), least(n), most(n), most(n - own["at"])]
            none = [pa.nulls(len(kept), t) for t in (pa.int64(), pa.int64(), pa.bool_())]
            yield pa.RecordBatch.from_arrays([*none, *bounds, held], names)

    kinds = [pa.int64()] * 6 + [pa.binary()]
    names = ["src", "dst", "alike", "token", "from_component", "to_component", "from_n", "to_n", "rest", "entries"]
    schema = "src long, dst long, alike boolean, " + ", ".join(f"{x} long" for x in names[3:-1]) + ", entries binary"
    order = ["token", "component", "n", "at", "c"]
    return entries.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(run, schema)


def regions_between_groups(lists: DataFrame, classes: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """c and region of classes that share a list with one they can be linked with, in another of the ``groups`` (v, component).

    Two such classes are in the same region.
    """
    known = classes.select("c", "bits").join(groups.withColumnRenamed("v", "c"), "c", "left").withColumn("component", F.coalesce("component", "c"))
    rows = lists.select("token", "c", "n", "at").join(known, "c")
    found = stored(_blocks(rows, percent).withColumn("block", F.monotonically_increasing_id()), "blocks")
    blocks = found.filter("entries IS NOT NULL")
    a, b = blocks.alias("a"), blocks.alias("b")
    col = F.col
    near = (
        (col("a.token") == col("b.token"))
        & (col("a.block") < col("b.block"))
        & ~((col("a.from_component") == col("b.to_component")) & (col("a.to_component") == col("b.from_component")))
        & (100 * col("a.to_n") >= percent * col("b.from_n"))
        & (100 * col("b.to_n") >= percent * col("a.from_n"))
        & (F.least("a.rest", "b.rest") * (100 + percent) >= percent * (col("a.from_n") + col("b.from_n")))
    )

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            sides = [np.frombuffer(b"".join(batch.column(x).to_pylist()), _ENTRY) for x in ("x", "y")]
            sizes = [pc.binary_length(batch.column(x)).to_numpy().astype(np.int64) // _ENTRY.itemsize for x in ("x", "y")]
            yield pa.RecordBatch.from_arrays([*map(pa.array, _matches(*sides, *sizes, percent))], ["src", "dst", "alike"])

    between = a.join(b, near).select(col("a.entries").alias("x"), col("b.entries").alias("y")).mapInArrow(run, "src long, dst long, alike boolean")
    pairs = stored(found.filter("src IS NOT NULL").select("src", "dst", "alike").unionByName(between).distinct(), "matches")
    others = stored(pairs.filter("NOT alike").select("src", "dst"), "other-matches")
    return connected_components(pairs.filter("alike").select("src", "dst").unionByName(plausible(others, classes, percent))).toDF("c", "region")


def _both_ends(pairs: DataFrame, values: DataFrame) -> DataFrame:
    """Each of ``pairs`` (src, dst) with x and y, the ``value`` of either end in ``values`` (c, value)."""
    ends = sent_if_small(pairs)
    left = values.withColumnsRenamed({"c": "src", "value": "x"}).join(ends, "src")
    right = values.withColumnsRenamed({"c": "dst", "value": "y"}).join(ends, "dst")
    return left.join(right, ["src", "dst"])


def plausible(pairs: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """``pairs`` without those whose first shingles rule out a link.

    If two sets share m shingles, all but k - 1 of these may lie behind the
    first |set| - m + k ones of either set.  So the first shingles, of which
    the index only needs one in common, must share as many as they exceed that
    limit by.
    """
    both = _both_ends(pairs, classes.select("c", F.struct("n", "first").alias("value")))
    shared = F.ceil(percent * (F.col("x.n") + F.col("y.n")) / (100 + percent))
    least = F.least(*[F.size(f"{v}.first") - F.col(f"{v}.n") + shared for v in ("x", "y")])
    return both.filter(F.size(F.array_intersect("x.first", "y.first")) >= least).select("src", "dst")


def whole_sets(wanted: DataFrame, docs: DataFrame, size: int) -> DataFrame:
    """c and all shingles of the ``wanted`` classes (c, lead, set_id), read from the documents that have their sets."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, limit=SHORT_SLICE_BYTES):
            value, first = shingles(batch.column("text"), size)
            data = value.tobytes()
            digests = [hashlib.blake2b(data[8 * a : 8 * b], digest_size=16).digest() for a, b in zip(first, first[1:])]
            same = pa.array([d == s for d, s in zip(digests, batch.column("set_id").to_pylist())], pa.bool_())
            sets = pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(value.view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column("c").filter(same), sets.filter(same)], ["c", "shingles"])

    texts = docs.select(F.col("doc_id").cast("long").alias("lead"), "text").join(sent_if_small(stored(wanted, "wanted")), "lead")
    return stored(texts.select("c", "set_id", "text").mapInArrow(run, "c long, shingles array<long>"), "shingles")


def linked_sets(pairs: DataFrame, classes: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Those of the stored ``pairs`` (src, dst) whose whole sets have 100 * intersection >= percent * union.

    ``classes`` (c, lead, set_id) tells which document has the set of a class.
    """
    ends = pairs.select(F.explode(F.array("src", "dst")).alias("c")).distinct()
    sets = whole_sets(classes.select("c", "lead", "set_id").join(ends, "c"), docs, size)
    shared = F.size(F.array_intersect("x", "y"))
    return _both_ends(pairs, sets.withColumnRenamed("shingles", "value")).filter(shared * (100 + percent) >= percent * (F.size("x") + F.size("y"))).select("src", "dst")


def _links(blocks: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs that connect all linked classes of different groups within one block, or between two.

    A block is one array: its number of classes, their ids, groups and sizes, and their shingles.
    """
    c, component, n = (np.concatenate([b[1 + i * b[0] : 1 + (i + 1) * b[0]] for b in blocks]) for i in range(3))
    _, token, times = np.unique(np.concatenate([b[1 + 3 * b[0] :] for b in blocks]), return_inverse=True, return_counts=True)
    # Only shingles of several sets count; they are numbered anew.
    number, row = (np.cumsum(times > 1) - 1)[token], np.repeat(np.arange(len(n)), n)
    several = np.flatnonzero(times[token] > 1)
    several = several[np.argsort(number[several], kind="stable")]
    number, row = number[several], row[several]
    top = blocks[0][0] if len(blocks) > 1 else len(n)
    low = top if len(blocks) > 1 else 0
    shared = np.zeros((top, len(n) - low), np.int64)
    for first in range(0, int(number[-1]) + 1 if len(number) else 0, PRODUCT_SHINGLES):
        a, b = np.searchsorted(number, (first, first + PRODUCT_SHINGLES))
        has = np.zeros((len(n), PRODUCT_SHINGLES), np.float32)
        has[row[a:b], number[a:b] - first] = 1
        shared += (has[:top] @ has[low:].T).astype(np.int64)
    linked = (shared * (100 + percent) >= percent * (n[:top, None] + n[low:])) & (component[:top, None] != component[low:])
    i, j = np.nonzero(linked)
    return _joined(c[i], c[low + j])


def links_in_regions(regions: DataFrame, groups: DataFrame, classes: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Pairs (src, dst) that connect all linked classes of a region (c, region) that are in different ``groups`` (v, component).

    Sets lie in order of regions and sizes and are cut into blocks.  Blocks
    of the same region are also compared with each other, unless their sizes
    or groups rule out a link.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            region, c, component, n = (batch.column(x).to_numpy() for x in ("region", "c", "component", "n"))
            ends, at = np.cumsum(n), 0
            while at < len(n):
                most = int(np.searchsorted(ends, ends[at] - n[at] + BLOCK_SHINGLES, side="right"))
                to = max(at + 1, min(at + BLOCK, most))
                own = slice(at, to)
                values = batch.column("shingles").slice(at, to - at).flatten().to_numpy()
                block = np.concatenate([[to - at], c[own], component[own], n[own], values])
                src, dst = _links([block], percent)
                yield pa.RecordBatch.from_arrays([pa.array(src), pa.array(dst), *[pa.nulls(len(src), t) for t in kinds]], names)
                if at == 0 or to == len(n) or region[at - 1] == region[at] or region[to - 1] == region[to]:
                    bounds = [region[at], region[to - 1], component[own].min(), component[own].max(), n[own].min(), n[own].max()]
                    yield pa.RecordBatch.from_arrays([*[pa.nulls(1, pa.int64())] * 2, *[pa.array([x]) for x in bounds], pa.array([block.tobytes()], pa.binary())], names)
                at = to

    def between(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for x, y in zip(batch.column("x"), batch.column("y")):
                found = _links([np.frombuffer(v.as_py(), np.int64) for v in (x, y)], percent)
                yield pa.RecordBatch.from_arrays([*map(pa.array, found)], ["src", "dst"])

    kinds = [pa.int64()] * 6 + [pa.binary()]
    names = ["src", "dst", "from_region", "to_region", "from_component", "to_component", "from_n", "to_n", "sets"]
    sets = whole_sets(classes.select("c", "lead", "set_id").join(regions, "c").select("c", "lead", "set_id"), docs, size)
    rows = sets.join(regions, "c").join(groups.toDF("c", "component"), "c", "left")
    rows = rows.select("region", F.size("shingles").cast("long").alias("n"), "c", F.coalesce("component", "c").alias("component"), "shingles")
    order = ["region", "n", "c"]
    schema = ", ".join(f"{x} long" for x in names[:-1]) + ", sets binary"
    found = stored(rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(run, schema).withColumn("block", F.monotonically_increasing_id()), "regions")

    blocks = found.filter("sets IS NOT NULL")
    ends = blocks.select("block", *names[4:-1], F.explode(F.array_distinct(F.array("from_region", "to_region"))).alias("region"))
    a, b, col = ends.alias("a"), ends.alias("b"), F.col
    near = (
        (col("a.region") == col("b.region"))
        & (col("a.block") < col("b.block"))
        & ~((col("a.from_component") == col("b.to_component")) & (col("a.to_component") == col("b.from_component")))
        & (100 * col("a.to_n") >= percent * col("b.from_n"))
        & (100 * col("b.to_n") >= percent * col("a.from_n"))
    )
    pairs = stored(a.join(b, near).select(col("a.block").alias("src"), col("b.block").alias("dst")).distinct(), "block-pairs")
    both = _both_ends(pairs, blocks.select(col("block").alias("c"), col("sets").alias("value")))
    return found.filter("src IS NOT NULL").select("src", "dst").unionByName(both.select("x", "y").mapInArrow(between, "src long, dst long"))


def class_groups(classes: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """c and group, the least class that links reach, for every class with a link.

    ``classes`` is a stored table of c, lead (the document with the set),
    set_id, n (shingles), first (the rarest ones) and their bits.
    """
    index = classes.select("c", "n", F.posexplode("first").alias("at", "token")).select("token", "c", "n", F.col("at").cast("long").alias("at"))
    lists = stored(shared_lists(index), "shared")
    tried = stored(leader_pairs(lists, percent), "leader-pairs")
    groups = connected_components(linked_sets(stored(plausible(tried, classes, percent), "plausible"), classes, docs, size, percent))
    regions = regions_between_groups(lists, classes, groups, percent)
    links = links_in_regions(regions, groups, classes, docs, size, percent)
    # Links between groups join these as wholes.
    return connected_components(groups.select(F.col("v").alias("src"), F.col("component").alias("dst")).unionByName(links)).toDF("c", "group")


def similar_documents(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Join documents with nearly the same shingles and return their groups.

    Takes ``doc_id`` and ``text`` of ``docs``; other columns are ignored.  Two
    documents are linked if 100 * intersection >= ``percent`` * union of their
    sets of distinct shingles; letters A-Z count as a-z.  Returns a row for
    each row of ``docs``: doc_id, n_shingles and component_id, the smallest
    doc_id that links reach.  A text with fewer words than a shingle is one
    shingle; one without words, or NULL, is linked with nothing.  A document
    with a NULL doc_id stays alone, with a NULL component_id.
    """
    rows = stored(profiles(docs, shingle_words, percent), "profiles")
    named = rows.filter("doc_id IS NOT NULL AND n_shingles > 0")
    classes = named.groupBy("set_id").agg(F.min(F.struct("doc_id", "n_shingles", "first", "bits")).alias("x"))
    classes = stored(classes.select(F.monotonically_increasing_id().alias("c"), "set_id", F.col("x.doc_id").alias("lead"), F.col("x.n_shingles").alias("n"), "x.first", "x.bits"), "classes")

    members = classes.select("c", "set_id", "lead").join(class_groups(classes, docs, shingle_words, percent), "c", "left").withColumn("group", F.coalesce("group", "c"))
    least = members.groupBy("group").agg(F.min("lead").alias("component_id"), F.count("*").alias("classes"))
    # Only classes that are linked with others need more than their own smallest id.
    reached = members.join(least.filter("classes > 1"), "group", "left").select("set_id", F.coalesce("component_id", "lead").alias("component_id"))
    out = rows.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("set_id")).alias("set_id")).join(reached, "set_id", "left")
    own = F.coalesce(F.when(F.col("doc_id").isNotNull(), F.col("component_id")), "doc_id")
    return out.select("doc_id", "n_shingles", own.alias("component_id"))


def similar_document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of all ``documents`` under ``root`` whose three-word shingles are alike by 90 percent or more."""
    return similar_documents(spark.read.parquet(f"{root}/documents.parquet"), shingle_words=3, percent=90)
