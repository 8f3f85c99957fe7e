"""Whitened principal components of embeddings by Golub-Kahan-Lanczos bidiagonalisation.

Embeddings become whole numbers first, so that sums over any number of rows
are exact and don't depend on their order.  The rows, less their mean, form a
tall matrix X that is never held in one place.  Each step multiplies X by a
direction v and its transpose by the resulting left vector u, and keeps both
families of vectors orthogonal to all earlier ones.  That turns X into a
small bidiagonal matrix, whose singular value decomposition gives the
principal directions and how far the rows deviate along them.

Left vectors have an entry for each row of the table.  They are not stored:
each is X times a short vector of weights, which is all that is kept, so that
one scan gives both products of a step and only a sum for each dimension
leaves a task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.llm.storage import stored

SCALE = 1024
OFFSET = 100_000
#: Entries are held within these bounds, far beyond those of any embedding.
LARGEST = float(1 << 52)
BLOCK_NUMBERS = 1 << 20
#: A direction is found once its remainder is below this share of the gap to the next one.
TOLERANCE = 1e-11


class Axes(NamedTuple):
    """Number and sums of the rows, and the directions (one in each row) with the variance along each."""

    n: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    all_variance: float


def fixed_point(vectors: DataFrame) -> DataFrame:
    """vec_id and ``x``, the entries of each embedding as 64-bit integers: floor(1024 * entry) + 100000.

    Rows without an embedding, and those with a NULL or non-finite entry, are
    left out.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("embedding")
            flat = lists.flatten().cast(pa.float64())
            sizes = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
            first = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
            values = pc.fill_null(flat, np.nan).to_numpy(zero_copy_only=False)
            bad = np.concatenate([[0], np.cumsum(~np.isfinite(values))])
            whole = (sizes > 0) & (bad[first[1:]] == bad[first[:-1]])
            x = np.clip(np.floor(SCALE * np.where(np.isfinite(values), values, 0.0)), -LARGEST, LARGEST).astype(np.int64) + OFFSET
            arrays = pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(x))
            keep = pa.array(whole)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id").filter(keep), arrays.filter(keep)], ["vec_id", "x"])

    vec_id = vectors.schema["vec_id"].dataType.simpleString()
    return vectors.select("vec_id", "embedding").mapInArrow(run, f"vec_id {vec_id}, x array<long>")


def _blocks(batch: pa.RecordBatch, width: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Pieces of a batch of bounded size, each with its vectors as a matrix."""
    rows = max(1, BLOCK_NUMBERS // width)
    for at in range(0, batch.num_rows, rows):
        part = batch.slice(at, rows)
        yield part, part.column("x").flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _summed(rows: DataFrame, width: int, of_block: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """The sum of ``of_block`` over all rows; a task sends a number for each place of its own sum."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for _, x in _blocks(batch, width):
                own = of_block(x)
                total = own if total is None else total + own
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total), dtype=np.int32)), pa.array(total)], ["place", "value"])

    sums = rows.select("x").mapInArrow(run, f"place int, value {kind}").groupBy("place").agg(F.sum("value").alias("value"))
    found = sums.toPandas().sort_values("place")
    return found["value"].to_numpy(np.int64 if kind == "long" else np.float64)


def bidiagonalise(multiply: Callable[[np.ndarray], np.ndarray], width: int, energy: float, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The leading right singular vectors and singular values of a matrix X.

    ``multiply(v)`` gives the transpose of X times X v, and ``energy`` is the
    sum of all squared entries of X.  Steps go on until the ``wanted``
    largest values have settled, or until nothing of X is left.
    """
    random = np.random.default_rng(7)
    right, weights, images = np.empty((0, width)), np.empty((0, width)), np.empty((0, width))
    small = np.zeros((width, width))

    def apart(v: np.ndarray) -> tuple[np.ndarray, float]:
        """What is left of ``v`` beside the right vectors, at length 1, and its length before."""
        for _ in range(3):
            v = v - right.T @ (right @ v)
        size = float(np.linalg.norm(v))
        return v / size if size else v, size

    v, restarted = apart(random.standard_normal(width))[0], False
    for k in range(width):
        right = np.vstack([right, v])
        image = multiply(v)
        shared = weights @ image  # products of X v with the earlier left vectors
        size = np.sqrt(max(float(v @ image - shared @ shared), 0.0))
        small[:k, k], small[k, k] = shared, size
        captured = float((small**2).sum())
        if size <= 1e-7 * np.sqrt(energy / width):  # X v lies within the earlier left vectors
            weights, images = np.vstack([weights, np.zeros(width)]), np.vstack([images, np.zeros(width)])
        else:
            weights = np.vstack([weights, (v - shared @ weights) / size])
            images = np.vstack([images, (image - shared @ images) / size])
        v, beyond = apart(images[-1])
        left, values, turned = np.linalg.svd(small[: k + 1, : k + 1])
        if energy - captured <= 1e-13 * energy:
            break
        if beyond <= 1e-10 * values[0]:  # the steps so far are closed; look for what they can't reach
            v, restarted = apart(random.standard_normal(width))[0], True
        elif not restarted and k >= wanted:
            gaps = np.abs(np.diff(values[: wanted + 1]))
            if (beyond * np.abs(left[k, :wanted]) <= TOLERANCE * np.minimum(gaps, np.concatenate([[np.inf], gaps[:-1]]))).all():
                break
    return (turned @ right)[:wanted], values[:wanted]


def fit(rows: DataFrame, components: int) -> Axes | None:
    """Principal directions of ``rows`` (x); None if there are no rows.

    All vectors must have the same length.  Directions along which the rows
    don't vary are left out.
    """
    found = rows.agg(F.count("*").alias("n"), F.max(F.size("x")).alias("width")).first()
    n, width = found["n"], found["width"]
    if not n:
        return None
    sums = _summed(rows, width, lambda x: x.sum(axis=0), "long")
    mean = sums / n
    energy = float(_summed(rows, width, lambda x: ((x - mean) ** 2).sum(axis=0)).sum())

    def multiply(v: np.ndarray) -> np.ndarray:
        def product(x: np.ndarray) -> np.ndarray:
            centred = x - mean
            return centred.T @ (centred @ v)

        return _summed(rows, width, product)

    if not energy:
        return Axes(n, sums, np.empty((0, width)), np.empty(0), 0.0)
    directions, values = bidiagonalise(multiply, width, energy, min(components, width))
    real = values > 1e-7 * values[0]
    return Axes(n, sums, directions[real], values[real] ** 2 / n, energy / n)


def deviations(x: np.ndarray, n: int, sums: np.ndarray) -> list[int | None]:
    """For each row the exact sum of (n * x - sums) ** 2; None if it doesn't fit 64 bits."""
    apart = n * x - sums
    if not apart.size or float(np.abs(apart).max()) ** 2 * x.shape[1] < 2.0**62:
        return (apart * apart).sum(axis=1).tolist()
    return [v if v < 1 << 63 else None for v in (sum(a * a for a in row) for row in apart.tolist())]


def whitened(vectors: DataFrame, components: int = 8) -> DataFrame:
    """Coordinates of every embedding along the principal directions, scaled to variance 1.

    Takes ``vec_id`` and ``embedding`` of ``vectors``; other columns are
    ignored.  Rows whose embedding is NULL, empty or has a NULL or non-finite
    entry are left out, and so are those whose length is not the most common
    one (the longer of two equally common ones).  Repeated rows count as often
    as they occur.  Returns a row for each remaining row and component, by
    falling variance: vec_id, component (from 1), n (the number of remaining
    rows), deviation (exact sum of (n * x - sums) ** 2; NULL beyond 64 bits),
    whitened, explained (the component's share of all variance) and
    identity_error (how far the covariance of ``whitened`` is from the
    identity).  There are fewer components if the rows vary along fewer
    directions, and no rows if they don't vary at all.
    """
    rows = stored(fixed_point(vectors), "vectors")
    lengths = rows.groupBy(F.size("x").alias("width")).count().agg(F.max(F.struct("count", "width")).alias("most")).first()["most"]
    rows = rows.filter(F.size("x") == (lengths["width"] if lengths else 0))
    axes = fit(rows, components)
    vec_id = rows.schema["vec_id"].dataType.simpleString()
    schema = f"vec_id {vec_id}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if axes is None or not len(axes.variances):
        return rows.sparkSession.createDataFrame([], schema)
    n, sums, width, found = axes.n, axes.sums, len(axes.sums), len(axes.variances)
    mean, turn = sums / n, (axes.directions / np.sqrt(axes.variances)[:, None]).T
    covariance = _summed(rows, width, lambda x: (((x - mean) @ turn).T @ ((x - mean) @ turn)).ravel()).reshape(found, found) / n
    error = float(np.abs(covariance - np.eye(found)).max())
    explained = axes.variances / axes.all_variance

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, x in _blocks(batch, width):
                each = np.repeat(np.arange(len(x)), found)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("vec_id").take(pa.array(each)),
                        pa.array(np.tile(np.arange(1, found + 1, dtype=np.int32), len(x))),
                        pa.array(np.full(len(each), n)),
                        pa.array(deviations(x, n, sums), pa.int64()).take(pa.array(each)),
                        pa.array(((x - mean) @ turn).ravel()),
                        pa.array(np.tile(explained, len(x))),
                        pa.array(np.full(len(each), error)),
                    ],
                    ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
                )

    return rows.mapInArrow(run, schema)


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The first eight whitened components of all ``embeddings`` under ``root``."""
    return whitened(spark.read.parquet(f"{root}/embeddings.parquet"))
