"""Whitening embeddings: principal components scaled to unit variance, from exact integer sums.

1. Components become whole steps of 1/256, and each distinct vector counts once.
2. A task shifts the vectors of a stretch to be non-negative and stores each bit
   of each dimension across all rows as packed words.  The number of rows where
   bit a of one dimension and bit b of another are both set, times 2^(a+b),
   summed over all bits, is the exact sum of products of the two dimensions.
3. Spark adds up the tasks' sums, which are as many as pairs of dimensions.  They
   are centred as integers, and only then turned into a covariance matrix in
   double precision, whose eigenvectors are the components.

Defined results: vectors that are null or hold a null or non-finite component
are left out.  Vectors of each length are fitted on their own.  Components
without any variance have whitened values of zero.  Each component points to
where its largest coefficient is positive.  Rows that repeat an id are whitened
each.  Vector components beyond 65,536 count as that.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wrenchbay.llm.steps import LIMIT, STEPS, by_width, usable_vectors, whole_steps

_STRETCH = 65_536
_TOTAL = pa.decimal128(38, 0)


@dataclass
class Whitening:
    n: int  # distinct vectors
    sums: list[int]  # per dimension
    scaled: np.ndarray  # one column per component: unit eigenvector over the root of its eigenvalue
    explained: list[float]  # share of all variance per component
    identity_error: float


def product_sums(x: np.ndarray) -> np.ndarray:
    """For rows of integers, the exact sums over all rows of the products of any two columns (as Python integers)."""
    n, width = x.shape
    low = x.min(axis=0)
    shifted = x - low
    planes, dims, weights = [], [], []
    for d in range(width):
        for bit in range(int(shifted[:, d].max()).bit_length()):
            plane = np.packbits((shifted[:, d] >> bit & 1).astype(bool))
            planes.append(np.pad(plane, (0, -len(plane) % 8)).view(np.uint64))
            dims.append(d)
            weights.append(1 << bit)
    products = np.zeros((width, width), dtype=object)
    if planes:
        words, at, weight = np.array(planes), np.array(dims), np.array(weights, dtype=object)
        both = np.zeros((len(words), len(words)), dtype=np.int64)
        for i in range(len(words)):
            both[i, i:] = np.bitwise_count(words[i] & words[i:]).sum(axis=1, dtype=np.int64)
        both = np.maximum(both, both.T)
        starts = np.flatnonzero(np.r_[True, at[1:] != at[:-1]])
        per_dim = np.add.reduceat(np.add.reduceat(both * weight[:, None] * weight[None, :], starts, axis=0), starts, axis=1)
        used = at[starts]
        products[np.ix_(used, used)] = per_dim
    totals, low = shifted.sum(axis=0).astype(object), low.astype(object)
    return products + np.outer(low, totals) + np.outer(totals, low) + n * np.outer(low, low)


def _add_up(batches) -> Iterator[pa.RecordBatch]:
    """Per length of vector: the rows, the sum of each dimension and of each product, over the task."""
    held: dict[int, list[np.ndarray]] = {}
    sums: dict[int, np.ndarray] = {}

    def take_in(width: int) -> None:
        x = np.concatenate(held.pop(width))
        x = np.concatenate([np.ones((len(x), 1), dtype=np.int64), x], axis=1)  # products with 1 are counts and sums
        sums[width] = sums.get(width, 0) + product_sums(x)

    for batch in batches:
        for width, rows in by_width(batch.column(0)):
            x = batch.column(0).take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False).reshape(len(rows), width)
            held.setdefault(width, []).append(x.astype(np.int64))
            if sum(map(len, held[width])) >= _STRETCH:
                take_in(width)
    for width in list(held):
        take_in(width)
    for width, total in sums.items():
        i, j = np.triu_indices(width + 1)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(i), width, dtype=np.int32)), pa.array(i.astype(np.int32)), pa.array(j.astype(np.int32)),
             pa.array([Decimal(v) for v in total[i, j]], _TOTAL)], names=["width", "i", "j", "total"])


def fit_whitening(embeddings: DataFrame, components: int = 4, vector: str = "embedding") -> dict[int, Whitening]:
    """By length of vector, the whitening fitted on the distinct vectors."""
    steps = usable_vectors(embeddings, vector).filter(F.size(vector) > 0).select(F.transform(vector, lambda v: F.greatest(F.least(
        F.floor(F.greatest(F.least(v.cast("double"), F.lit(float(LIMIT))), F.lit(-float(LIMIT))) * STEPS), F.lit(LIMIT)), F.lit(-LIMIT)).cast("int")).alias("x"))
    found = steps.distinct().mapInArrow(_add_up, "width int, i int, j int, total decimal(38,0)").groupBy("width", "i", "j").agg(
        F.sum("total").cast("decimal(38,0)").alias("total")).toArrow()
    tables: dict[int, np.ndarray] = {}
    for width, i, j, total in zip(*(c.to_pylist() for c in found.columns)):
        own = tables.setdefault(width, np.zeros((width + 1, width + 1), dtype=object))
        own[i, j] = own[j, i] = int(total)
    return {width: _solve(own, components) for width, own in tables.items()}


def _solve(sums: np.ndarray, components: int) -> Whitening:
    n, totals = sums[0, 0], sums[0, 1:]
    centred = n * sums[1:, 1:] - np.outer(totals, totals)
    covariance = (centred / (n * n)).astype(np.float64)
    values, vectors = np.linalg.eigh(covariance)
    values, vectors = values[::-1][:components], vectors[:, ::-1][:, :components]
    vectors = vectors * np.where(vectors[np.abs(vectors).argmax(axis=0), np.arange(vectors.shape[1])] < 0, -1.0, 1.0)
    trace = float(np.trace(covariance))
    varied = values > trace * 1e-13
    scaled = np.where(varied, vectors / np.sqrt(np.where(varied, values, 1.0)), 0.0)
    error = np.abs(scaled.T @ covariance @ scaled - np.diag(varied.astype(np.float64))).max()
    return Whitening(n, totals.tolist(), scaled, [float(v / trace) if trace else 0.0 for v in np.where(varied, values, 0.0)], float(error))


def whiten_vectors(embeddings: DataFrame, fitted: dict[int, Whitening], key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(key, width, whitened, deviation) per vector; deviation is the sum over dimensions of (n x - sum)^2, null beyond 64 bits."""
    rows = usable_vectors(embeddings, vector).filter(F.size(vector) > 0).select(F.col(key), F.col(vector).alias("_vector"))

    def whiten(batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for width, at in by_width(batch.column(1)):
                own, fit = batch.take(pa.array(at)), fitted[width]
                x = whole_steps(own.column(1), width)
                values = (x - np.array([s / fit.n for s in fit.sums])) @ fit.scaled
                # The squares are spread out so that only the last steps need more than 64 bits.
                wide = width * int(np.abs(x).max(initial=0)) * max(map(abs, fit.sums)) >= 1 << 62
                with_sums = x.astype(object) @ np.array(fit.sums, dtype=object) if wide else x @ np.array(fit.sums, dtype=np.int64)
                rest = sum(s * s for s in fit.sums)
                apart = [fit.n * (fit.n * a - 2 * b) + rest for a, b in zip((x * x).sum(axis=1).tolist(), with_sums.tolist())]
                offsets = np.arange(0, values.size + 1, values.shape[1], dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [own.column(0), pa.array(np.full(len(x), width, dtype=np.int32)), pa.ListArray.from_arrays(offsets, values.ravel()),
                     pa.array([a if a < 1 << 63 else None for a in apart], pa.int64())],
                    names=[key, "width", "whitened", "deviation"])

    return rows.mapInArrow(whiten, f"`{key}` {rows.schema[0].dataType.simpleString()}, width int, whitened array<double>, deviation long")


def whitened_components(embeddings: DataFrame) -> DataFrame:
    """(vec_id, component, n, deviation, whitened, explained, identity_error): one row per vector and component."""
    fitted = fit_whitening(embeddings)
    model = embeddings.sparkSession.createDataFrame(
        [(w, k + 1, f.n, f.explained[k], f.identity_error) for w, f in fitted.items() for k in range(len(f.explained))],
        "width int, component int, n long, explained double, identity_error double")
    rows = whiten_vectors(embeddings, fitted).select("vec_id", "width", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    # The model holds a few rows for each length of vector.
    return rows.withColumn("component", F.col("at") + 1).join(F.broadcast(model), ["width", "component"]).select(
        "vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error")
