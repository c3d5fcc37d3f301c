"""Near-duplicate texts by SimHash, with a vantage-point tree over the fingerprints.

A fingerprint is the bitwise majority of the XXH64 hashes of a text's word
shingles.  Texts with equal fingerprints form one class; only one row per
class goes on.  Classes within a few bits of each other are found exactly:

1. A vantage-point tree is built on the driver from a bounded sample.  Each
   node halves the space by Hamming distance to its vantage point.
2. Every fingerprint lives in one leaf and visits each leaf that its
   surrounding ball overlaps: by the triangle inequality, both fingerprints of
   a close pair meet in the leaf where either of them lives.
3. Within a leaf the same halving goes on, down to blocks small enough to
   compare.  Leaves expected to be large are dealt out as a grid of residents
   by visitors, so one task never holds a whole hot leaf.
4. A leaf returns a star per group of linked fingerprints, never its pairs;
   the stars are joined into components.

The tree only decides where fingerprints meet, so the sample affects speed,
not results.  Defined results: null and empty texts have fingerprint zero and
are linked like any other text.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wrenchbay.operators.graph import component_roots
from wrenchbay.session import checkpoint_root

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
_BLOCK = 1 << 21  # fingerprints pairs compared at once


def simhash(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The text's 64-bit fingerprint, unsigned; ASCII capitals and white space do not count."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    hashed = xxhash.xxh64_intdigest
    shingles = map(b" ".join, zip(*(words[i:] for i in range(min(shingle_words, len(words))))))
    hashes = np.fromiter((hashed(s, SEED) for s in shingles), dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for i in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(hashes[i: i + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, bits): the fingerprint of every text as a signed long."""

    @F.pandas_udf("long")
    def bits(texts):
        import pandas as pd

        return pd.Series(np.array([simhash(t, shingle_words) for t in texts], dtype=np.uint64).astype(np.int64))

    return docs.select(F.col(key).alias("doc_id"), bits(F.col(text)).alias("bits"))


def _apart(a: np.ndarray, b) -> np.ndarray:
    return np.bitwise_count(a ^ b).astype(np.int16)


def build_tree(sample: np.ndarray, total: int, max_bits: int, leaf_rows: int = 20_000, block_rows: int = 200_000) -> dict:
    """A vantage-point tree from sampled fingerprints; arrays per node.

    `leaf` holds, for leaves, how many blocks of residents and of visitors are
    to be expected at `total` fingerprints.
    """
    scale = total / max(len(sample), 1)
    nodes: list[list[int]] = []
    leaves: list[tuple[int, int]] = []

    def grow(home: np.ndarray, visit: np.ndarray) -> int:
        """Index of the new node; leaves are numbered -1, -2 and so on."""
        best = None
        if len(home) * scale > leaf_rows and len(home) >= 64:
            for vantage in home[:: max(1, len(home) // 8)][:8]:
                near, guests = _apart(home, vantage), _apart(visit, vantage)
                for radius in np.unique(np.quantile(near, (0.4, 0.5, 0.6)).astype(int)):
                    inside = (near <= radius).mean()
                    if 0.2 <= inside <= 0.8:
                        both = ((guests <= radius + max_bits) & (guests > radius - max_bits)).mean()
                        best = min(best or (9.0,), (float(both), int(vantage), int(radius)))
        if best is None:
            leaves.append((int(len(home) * scale // block_rows) + 1, int(len(visit) * scale // (4 * block_rows)) + 1))
            return -len(leaves)
        _, vantage, radius = best
        at = len(nodes)
        nodes.append([radius, 0, 0, vantage])
        near, guests = _apart(home, np.uint64(vantage)), _apart(visit, np.uint64(vantage))
        nodes[at][1] = grow(home[near <= radius], visit[guests <= radius + max_bits])
        nodes[at][2] = grow(home[near > radius], visit[guests > radius - max_bits])
        return at

    root = grow(sample, sample)
    return {"root": root, "nodes": nodes, "leaves": leaves}


def _leaves_of(values: np.ndarray, tree: dict, slack: int) -> Iterator[tuple[int, np.ndarray]]:
    """(leaf, indexes of the values that live in it, or with slack, that it may matter to)."""
    stack = [(tree["root"], np.arange(len(values)))]
    while stack:
        node, own = stack.pop()
        if not len(own):
            continue
        if node < 0:
            yield -node - 1, own
            continue
        radius, inner, outer, vantage = tree["nodes"][node]
        apart = _apart(values[own], np.uint64(vantage))
        stack += [(inner, own[apart <= radius + slack]), (outer, own[apart > radius - slack])]


def close_pairs(values: np.ndarray, home: np.ndarray, visit: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs (resident, visitor) at most `max_bits` apart, in blocks; prunes by the triangle inequality."""
    stack = [(home, visit)]
    while stack:
        home, visit = stack.pop()
        if not len(home) or not len(visit):
            continue
        if len(home) > 64:
            vantage = values[home[len(home) // 2]]
            near, guests = _apart(values[home], vantage), _apart(values[visit], vantage)
            radius = int(np.median(near))
            radius -= (near <= radius).all()
            inner = near <= radius
            if inner.any():
                stack += [(home[inner], visit[guests <= radius + max_bits]), (home[~inner], visit[guests > radius - max_bits])]
                continue
        step = max(1, _BLOCK // len(home))
        for i in range(0, len(visit), step):
            part = visit[i: i + step]
            a, b = np.nonzero(np.bitwise_count(values[home][:, None] ^ values[part][None, :]) <= max_bits)
            other = home[a] != part[b]
            if other.any():
                yield home[a[other]], part[b[other]]


def merge_labels(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the groups of each a and b; `label` points every item to its group's first item."""
    while True:
        x, y = label[a], label[b]
        open_ = x != y
        if not open_.any():
            return
        a, b = a[open_], b[open_]
        np.minimum.at(label, np.maximum(x, y)[open_], np.minimum(x, y)[open_])
        while (label[label] != label).any():
            label[:] = label[label]


def close_classes(classes: DataFrame, max_bits: int = MAX_BITS, sample_rows: int = 20_000, leaf_rows: int = 20_000) -> DataFrame:
    """(a, b): links that connect all classes (bits, head) at most `max_bits` apart, by their heads."""
    total = classes.count()
    share = min(1.0, sample_rows / max(total, 1))
    steps = 1_000_000
    picked = classes.filter(F.pmod(F.xxhash64("bits"), F.lit(steps)) < int(share * steps) + 1).select("bits").toPandas()
    sample = np.sort(picked["bits"].to_numpy(dtype=np.int64)).view(np.uint64)
    tree = build_tree(sample, total, max_bits, leaf_rows)

    def deal(batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits, heads = batch.column("bits").to_numpy(), batch.column("head").to_numpy()
            values = bits.view(np.uint64)
            mixed = (values * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(33)
            for resident, slack in ((True, 0), (False, max_bits)):
                for leaf, own in _leaves_of(values, tree, slack):
                    rows, columns = tree["leaves"][leaf]
                    for k in range(columns if resident else rows):
                        r = mixed[own] % np.uint64(rows) if resident else np.full(len(own), k)
                        c = np.full(len(own), k) if resident else mixed[own] % np.uint64(columns)
                        cell = (r.astype(np.int64) * columns + c.astype(np.int64)) * len(tree["leaves"]) + leaf
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(cell), pa.array(bits[own]), pa.array(heads[own]), pa.array(np.full(len(own), resident))],
                            names=["cell", "bits", "head", "resident"])

    def link(table: pa.Table) -> pa.Table:
        bits, first, place = np.unique(table["bits"].to_numpy(), return_index=True, return_inverse=True)
        heads, resident = table["head"].to_numpy()[first], table["resident"].to_numpy()
        label = np.arange(len(bits))
        for a, b in close_pairs(bits.view(np.uint64), place[resident], place[~resident], max_bits):
            merge_labels(label, a, b)
        linked = np.nonzero(label != np.arange(len(label)))[0]
        return pa.table({"a": heads[linked], "b": heads[label[linked]]})

    dealt = classes.select("bits", "head").mapInArrow(deal, "cell long, bits long, head long, resident boolean")
    return dealt.groupBy("cell").applyInArrow(link, "a long, b long")


def near_text_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = SHINGLE_WORDS,
                     max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, fingerprint, component_id): the least id reachable over links of at most `max_bits` bits."""
    checkpoint_root(docs.sparkSession)
    marked = fingerprints(docs, key, text, shingle_words).checkpoint()
    classes = marked.filter("doc_id IS NOT NULL").groupBy("bits").agg(F.min("doc_id").alias("head")).checkpoint()
    roots = component_roots(close_classes(classes, max_bits)).select(F.col("a").alias("head"), F.col("b").alias("root"))
    named = classes.join(roots, "head", "left").select("bits", F.coalesce("root", "head").alias("component_id"))
    return marked.join(named, "bits", "left").select(
        "doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")


def keep_first_of_group(docs: DataFrame) -> DataFrame:
    """One row of each group of near duplicates, that with the least id; columns are unchanged.

    Ids may repeat or be null: rows are told apart by a number of their own, and
    those without an id come last.  The numbered rows are stored, as numbers given
    anew on a second reading could differ.
    """
    place = f"{checkpoint_root(docs.sparkSession)}/numbered-{uuid.uuid4().hex}"
    docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")).write.parquet(place)
    rows = docs.sparkSession.read.parquet(place)
    groups = near_text_groups(rows.select("row", F.col("doc.text").alias("text")), key="row").select(
        F.col("doc_id").alias("row"), "component_id")
    named = rows.select("row", F.col("doc.doc_id").alias("doc_id")).join(groups, "row")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row"))
    kept = named.groupBy("component_id").agg(first.alias("first")).select("first.row")
    dropped = groups.select("row").join(kept, "row", "left_anti")
    return rows.join(dropped, "row", "left_anti").select("doc.*")
