"""Near-duplicate embeddings by counting collisions in one-dimensional projections.

Equal vectors count as one with a weight, so a group of copies costs no more
than a single vector, however large it is.

1. Every vector is projected on many random directions and dealt to the cells
   of those few in which it lies furthest out.  Vectors at the wanted cosine
   share a cell all but surely, while unrelated ones rarely do.
2. Within a cell, vectors are projected on a second set of directions.  One
   projection is sorted, and only neighbours within a wide reach of each other
   go on; then all projections count in how many narrower windows a pair collides.
3. Pairs that reach a count are verified by their cosine in double precision.
   Reach, window and count follow from the recall wanted at the threshold cosine.
4. A pair is counted in the first cell that both vectors share.  A cell returns
   links per vector and a star per group, never its pairs.

The number of directions grows with the table, so cells keep their size, and the
number of cells per vector grows with it, so that recall does not fall: at any
size, a pair at the threshold cosine is missed with a probability of 1.01e-4 at
most (1e-4 for sharing no cell and 1e-6 within one), and closer pairs less often.
Tables of up to `CELL_ROWS` vectors are one cell.  A crowded cell, such as that of
many near copies, is dealt out as a triangle of blocks.

Vectors of each length have directions and cells of their own.  Defined results:
null and zero vectors, and those with a null or non-finite component, link with
nothing.  Rows that repeat an id each follow their own vector.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, comb, log, sqrt
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wrenchbay.llm.near_text import merge_labels
from wrenchbay.operators.graph import component_roots
from wrenchbay.session import checkpoint_root

CELL_ROWS = 2_000
PROJECTIONS = 24
_BLOCK_ROWS = 10_000
# Half widths in standard deviations of a pair's difference, and what share of pairs lies beyond the reach.
_WINDOW, _REACH, _BEYOND = 2.576, 5.1, 3.4e-7


def cell_rule(total: int, cosine: float, miss: float = 1e-4) -> tuple[int, int]:
    """(directions, cells per vector) at which a pair at `cosine` shares no cell with probability `miss` at most.

    A vector lies in the same share of all cells however many there are, and so
    beyond the same place on each direction.  The number of cells that a pair
    shares is close to a Poisson variable, which is zero with probability exp(-mean).
    """
    if total <= CELL_ROWS:
        return 1, 1
    normal, steps = NormalDist(), 1000
    share = CELL_ROWS / total
    edge, apart = -normal.inv_cdf(share), sqrt(max(1 - cosine * cosine, 1e-9))
    both = sum(normal.cdf((-cosine * normal.inv_cdf(share * (i + 0.5) / steps) - edge) / apart) for i in range(steps)) / steps
    each = ceil(log(1 / miss) / both)
    return ceil(each / share), each


def furthest_cells(x: np.ndarray, axes: np.ndarray, each: int) -> np.ndarray:
    """Per row the `each` directions in which it lies furthest out."""
    return np.argpartition(-(x.astype(np.float32) @ axes), each - 1, axis=1)[:, :each].astype(np.int32)


def collision_rule(cosine: float, projections: int = PROJECTIONS, miss: float = 1e-6) -> tuple[float, int]:
    """(half window, least count) at which a pair at `cosine` is missed with probability `miss` at most.

    The difference of such unit vectors in a Gaussian projection has variance
    2 (1 - cosine); the window holds 99 percent of it.  The miss includes pairs
    beyond the reach in the sorted projection.
    """
    held, missed = 0.99, _BEYOND
    for least in range(projections + 1):
        missed += comb(projections, least) * held**least * (1 - held) ** (projections - least)
        if missed > miss:
            break
    return _WINDOW * float(np.sqrt(2 * max(1 - cosine, 1e-9))), least


def colliding_pairs(x: np.ndarray, window: float, least: int, seed: int = 5) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs (i < j) of unit vectors that collide in at least `least` projections."""
    axes = np.random.default_rng(seed).standard_normal((x.shape[1], PROJECTIONS)).astype(np.float32)
    axes *= np.sqrt(x.shape[1]) / np.linalg.norm(axes, axis=0)  # a long axis would spread pairs further
    places = x.astype(np.float32) @ axes
    order = np.argsort(places[:, 0], kind="stable")
    places = np.ascontiguousarray(places[order].T)
    last = np.searchsorted(places[0], places[0] + window * (_REACH / _WINDOW), side="right")
    step = max(16, (1 << 20) // max(len(x), 1))
    for i in range(0, len(x), step):
        j = min(i + step, len(x))
        end = int(last[j - 1])
        count = np.zeros((j - i, end - i), dtype=np.uint8)
        for place in places:
            count += np.abs(place[i:j, None] - place[None, i:end]) <= window
        a, b = np.nonzero(count >= least)
        after = b > a
        yield order[a[after] + i], order[b[after] + i]


def _unit(x: np.ndarray) -> np.ndarray:
    """The rows scaled to length one, in double precision."""
    x = x.astype(np.float64)
    x /= np.abs(x).max(axis=1, keepdims=True)
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def _link_cell(cosine: float, window: float, least: int):
    def link(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        cell, low, high = (k.as_py() for k in key)
        ids, block, copies = (table[c].to_numpy() for c in ("vec_id", "block", "copies"))
        cells = table["cells"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        x = _unit(table["x"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1))
        label, links = np.arange(len(ids)), np.zeros(len(ids), dtype=np.int64)
        for a, b in colliding_pairs(x, window, least):
            for i in range(0, len(a), 50_000):
                p, q = a[i: i + 50_000], b[i: i + 50_000]
                near = np.einsum("ij,ij->i", x[p], x[q]) >= cosine
                near &= (block[p] != block[q]) | (low == high)
                p, q = p[near], q[near]
                shared = (cells[p][:, :, None] == cells[q][:, None, :]).any(axis=2)
                first = np.where(shared, cells[p], np.iinfo(np.int32).max).min(axis=1) == cell
                p, q = p[first], q[first]
                np.add.at(links, p, copies[q])
                np.add.at(links, q, copies[p])
                merge_labels(label, p, q)
        own = np.flatnonzero(links)
        return pa.table({"vec_id": ids[own], "links": links[own], "root": ids[label[own]]})

    return link


def near_vector_groups(embeddings: DataFrame, cosine: float = 0.95, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every vector; links join vectors of at least `cosine`."""
    checkpoint_root(embeddings.sparkSession)
    rows = embeddings.select(F.col(key).alias("vec_id"), F.col(vector).alias("x"))
    usable = rows.filter("vec_id IS NOT NULL AND size(x) > 0").filter(F.forall(
        "x", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))).filter(F.exists("x", lambda v: v != 0))
    sizes = {r["n"]: r["count"] for r in usable.groupBy(F.size("x").alias("n")).count().collect()}
    # Per length: its first cell, its directions and the cells of each vector.
    plan, cells, copies = {}, 0, 0
    for width, total in sorted(sizes.items()):
        directions, each = cell_rule(total, cosine)
        plan[width] = cells, directions, each
        cells, copies = cells + directions, copies + total * each
    named = usable.withColumn("address", F.unhex(F.md5(F.col("x").cast("string"))))
    classes = named.groupBy("address").agg(
        F.min("vec_id").alias("vec_id"), F.count(F.lit(1)).alias("copies"), F.first("x").alias("x"))

    def deal(batches) -> Iterator[pa.RecordBatch]:
        axes = {}
        for batch in batches:
            widths = batch.column("x").value_lengths().to_numpy()
            for width in np.unique(widths).tolist():
                first, directions, each = plan[width]
                if width not in axes:
                    axes[width] = np.random.default_rng(3).standard_normal((width, directions)).astype(np.float32)
                own = batch.filter(pa.array(widths == width))
                step = max(16, min(1000, (1 << 26) // directions))
                for i in range(0, len(own), step):
                    part = own.slice(i, step)
                    x = _unit(part.column("x").flatten().to_numpy().reshape(len(part), width))
                    cells = furthest_cells(x, axes[width], each) + np.int32(first)
                    yield pa.RecordBatch.from_arrays([*part.columns, pa.array(list(cells))], names=[*part.schema.names, "cells"])

    kind = rows.schema["x"].dataType.simpleString()
    dealt = classes.mapInArrow(deal, f"address binary, vec_id long, copies long, x {kind}, cells array<int>").checkpoint()
    spread = dealt.drop("address").withColumn("cell", F.explode("cells"))
    # At most 50,000 cells can hold this many rows, whatever the size of the table.
    crowd = max(_BLOCK_ROWS, copies // 50_000)
    crowded = spread.groupBy("cell").count().filter(F.col("count") > crowd).select(
        "cell", F.ceil(F.col("count") / crowd).cast("int").alias("blocks"))
    blocks = F.coalesce("blocks", F.lit(1))
    spread = spread.join(F.broadcast(crowded), "cell", "left").withColumn("block", F.pmod(F.xxhash64("vec_id"), blocks).cast("int"))
    spread = spread.withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    window, least = collision_rule(cosine)
    linked = spread.select(
        "cell", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "vec_id", "copies", "cells", "x"
    ).groupBy("cell", "low", "high").applyInArrow(
        _link_cell(cosine, window, least), "vec_id long, links long, root long").checkpoint()

    roots = component_roots(linked.select(F.col("vec_id").alias("a"), F.col("root").alias("b")))
    links = linked.groupBy("vec_id").agg(F.sum("links").alias("links"))
    groups = (
        dealt.select("address", "vec_id", "copies").join(links, "vec_id", "left").join(roots.withColumnRenamed("a", "vec_id"), "vec_id", "left")
        .select("address", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("b", "vec_id").alias("root"))
    )
    address = F.when(F.col("vec_id").isNotNull(), F.unhex(F.md5(F.col("x").cast("string"))))
    return (
        rows.select("vec_id", address.alias("address")).join(groups, "address", "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("root", "vec_id").alias("component_id"))
        .withColumn("kept", F.col("vec_id") == F.col("component_id"))
    )
